"""Feature aggregations over the raw table.

Variant A: per (category, state) over all history, plus one table-wide card
velocity. Variant B: per category over one calendar quarter (or every quarter
at once). Every measure is a combinable aggregate, so hot categories, states or
cards are absorbed by map-side partial aggregation before the shuffle.

Ratios are rounded half away from zero with exact integer arithmetic
(``rounded_ratio``), never through a float.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.numbers import half_away_div, rounded_ratio, scaled_decimal
from cardlake.functions.quarters import in_quarter, quarter_bounds, quarter_label
from cardlake.functions.times import ntz_literal
from cardlake.schemas import QUARTER_SNAPSHOT_COLUMNS, STATE_SNAPSHOT_COLUMNS

MEAN_AMOUNT_LIMIT = 10 ** 6  # a variant A mean at or above this does not fit decimal(10,4)


def mean_amount(total: Column, n: Column) -> Column:
    """Mean of ``n`` amounts with the sum ``total``, rounded half away from zero to 6 places and then to 4."""
    cents = (total * 100).cast("decimal(38,0)")
    micro = half_away_div(cents * 10_000, n)        # mean in 10^-6 units
    return scaled_decimal(half_away_div(micro, F.lit(100)), 4, 20)


def _bounded(value: Column, limit: int, what: str) -> Column:
    """Fail the job, whatever the ANSI setting, when ``|value|`` reaches ``limit``."""
    return F.when(F.abs(value) >= F.lit(limit), F.raise_error(F.lit(f"{what} does not fit its column"))).otherwise(value)


def category_state_features(raw: DataFrame) -> DataFrame:
    """Variant A measures per (category, state); NULL keys form their own groups."""
    avg_amt = _bounded(mean_amount(F.sum("amt"), F.count("amt")), MEAN_AMOUNT_LIMIT, "avg_amt").cast("decimal(10,4)")
    return raw.groupBy("category", "state").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        avg_amt.alias("avg_amt"),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
        rounded_ratio(F.sum("is_fraud"), F.count("is_fraud"), 4, 6).alias("fraud_rate"),
    ).select("category", "state", "total_transactions", "avg_amt", "fraud_count", "fraud_rate")


def state_feature_history(raw: DataFrame, until: dt.datetime | str) -> DataFrame:
    """Variant A features as each quarterly run up to ``until`` would have found them.

    A run takes place at the first instant of each quarter and knows the rows with an
    earlier ``ingested_at``. The raw table is summed up once per quarter of loading; these
    few sums then count in every later run, so the work does not grow with the number of runs.
    """
    loaded = raw.where(F.col("ingested_at") < ntz_literal(until))
    sums = loaded.groupBy(quarter_label("ingested_at").alias("loaded_in"), "category", "state").agg(
        F.count("*").alias("n"), F.sum("amt").alias("amt"), F.count("amt").alias("n_amt"),
        F.sum("is_fraud").alias("fraud"), F.count("is_fraud").alias("n_fraud"))
    first_use = loaded.groupBy("cc_num").agg(F.min("ingested_at").alias("first"))
    new_cards = first_use.groupBy(quarter_label("first").alias("loaded_in")).agg(F.count("*").alias("cards"))
    cards = _in_later_runs(new_cards, until).groupBy("batch_run_ts").agg(F.sum("cards").alias("cards"))
    features = _in_later_runs(sums, until).groupBy("batch_run_ts", "category", "state").agg(
        F.sum("n").alias("total_transactions"),
        _bounded(mean_amount(F.sum("amt"), F.sum("n_amt")), MEAN_AMOUNT_LIMIT, "avg_amt").cast("decimal(10,4)").alias("avg_amt"),
        F.sum("fraud").cast("bigint").alias("fraud_count"),
        rounded_ratio(F.sum("fraud"), F.sum("n_fraud"), 4, 6).alias("fraud_rate"))
    in_run = F.sum("total_transactions").over(Window.partitionBy("batch_run_ts"))
    # One row per quarter of history, so the broadcast stays small.
    return features.join(F.broadcast(cards), "batch_run_ts").withColumns({
        "avg_velocity_per_card": rounded_ratio(in_run, F.col("cards"), 2, 8),
        "quarter_label": quarter_label("batch_run_ts"),
    }).select(*STATE_SNAPSHOT_COLUMNS)


def _in_later_runs(sums: DataFrame, until: dt.datetime | str) -> DataFrame:
    """``sums`` once for each first instant of a quarter (``batch_run_ts``) after ``loaded_in``."""
    bounded = sums.withColumn("next", quarter_bounds("loaded_in")["next_quarter_start"]).where(F.col("next") <= ntz_literal(until))
    runs = F.sequence("next", ntz_literal(until), F.expr("INTERVAL '3' MONTH"))
    return bounded.withColumn("batch_run_ts", F.explode(runs)).drop("next", "loaded_in")


def card_txn_counts(raw: DataFrame) -> DataFrame:
    """Rows per card number; NULL card numbers form one card."""
    return raw.groupBy("cc_num").agg(F.count(F.lit(1)).alias("card_txn_count"))


def card_last_day_activity(raw: DataFrame) -> DataFrame:
    """``id``, ``txns_last_day``, ``amt_last_day``: the card's uses in the 24 hours before each transaction.

    Uses at the same instant do not count. NULL card numbers form one card. A
    transaction without event time has NULL in both and counts for no other.
    """
    time = F.col("trans_date_trans_time")
    uses = raw.where(time.isNotNull()).select("id", "cc_num", "trans_date_trans_time", "amt")
    # A card's uses are cut into days, so a hot card is spread over tasks; each use is also seen by the day after its own.
    seen = uses.select("*", F.posexplode(F.array(F.to_date(time), F.date_add(F.to_date(time), 1))).alias("later", "day"))
    before = """OVER (PARTITION BY cc_num, day ORDER BY trans_date_trans_time
        RANGE BETWEEN INTERVAL '86400' SECOND PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"""
    active = seen.select("id", "later", F.expr(f"count(*) {before}").alias("txns_last_day"), F.expr(f"sum(amt) {before}").alias("amt_last_day"))
    timeless = raw.where(time.isNull()).select("id", F.lit(None).cast("bigint"), F.lit(None).cast("decimal(22,2)"))
    return active.where("later = 0").drop("later").union(timeless)


def avg_card_velocity(raw: DataFrame) -> DataFrame:
    """One row: rows per distinct card (NULL one card), to 2 places; no row on empty input."""
    per_card = card_txn_counts(raw)
    return (
        per_card.agg(
            rounded_ratio(F.sum("card_txn_count"), F.count(F.lit(1)), 2, 8).alias("avg_velocity_per_card"))
        .where(F.col("avg_velocity_per_card").isNotNull())
    )


def approx_card_velocity(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows per card from a HyperLogLog++ estimate of distinct cards; for very large tables.

    One pass, no shuffle of card numbers: each task keeps a fixed-size sketch.
    """
    cards = F.approx_count_distinct("cc_num", rsd) + F.max(F.col("cc_num").isNull().cast("int"))
    return (
        raw.agg(F.count(F.lit(1)).alias("_rows"), cards.alias("_cards"))
        .where(F.col("_rows") > 0)
        .select((F.col("_rows") / F.col("_cards")).cast("double").alias("avg_velocity_per_card"))
    )


def attach_velocity(features: DataFrame, velocity: DataFrame) -> DataFrame:
    """Copy the one-row velocity onto every feature row as a scalar subquery (no join)."""
    return features.withColumn("avg_velocity_per_card", velocity.select("avg_velocity_per_card").scalar())


def state_features_with_velocity(raw: DataFrame) -> DataFrame:
    return attach_velocity(category_state_features(raw), avg_card_velocity(raw))


def stamp_state_snapshot(features: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Label variant A features with the run's quarter and instant, in stored column order."""
    ts = ntz_literal(run_ts)
    return features.withColumns({
        "quarter_label": quarter_label(ts),
        "batch_run_ts": ts,
    }).select(*STATE_SNAPSHOT_COLUMNS)


def _quarter_measures() -> list[Column]:
    fraud = F.sum("is_fraud")
    total = F.count(F.lit(1))
    return [
        mean_amount(F.sum("amt"), F.count("amt")).cast("decimal(12,4)").alias("avg_amt"),
        total.alias("total_transactions"),
        fraud.cast("bigint").alias("fraud_count"),
        rounded_ratio(fraud, total, 6, 8).alias("fraud_rate"),
        rounded_ratio(F.sum("city_pop"), F.count("city_pop"), 2, 12).alias("avg_city_pop"),
    ]


def category_quarter_features(raw: DataFrame, quarter: str) -> DataFrame:
    """Variant B measures per category over the rows of one quarter."""
    return in_quarter(raw, quarter).groupBy("category").agg(*_quarter_measures())


def category_quarter_backfill(raw: DataFrame) -> DataFrame:
    """Variant B measures per (quarter, category) for every quarter in one pass."""
    labelled = raw.where(F.col("trans_date_trans_time").isNotNull()).withColumn(
        "quarter_label", quarter_label("trans_date_trans_time"))
    return labelled.groupBy("quarter_label", "category").agg(*_quarter_measures())


def stamp_quarter_snapshot(features: DataFrame, run_ts: dt.datetime | str, created_at: dt.datetime,
                           quarter: str | None = None) -> DataFrame:
    """Label variant B features with their quarter, the run instant and the write instant."""
    label = F.lit(quarter) if quarter is not None else F.col("quarter_label")
    return features.withColumns({
        "batch_quarter": label,
        "run_timestamp": ntz_literal(run_ts),
        "created_at": ntz_literal(created_at),
    }).select(*QUARTER_SNAPSHOT_COLUMNS)


def quarter_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per event quarter, NULL for rows without an event time."""
    return (
        raw.groupBy(quarter_label("trans_date_trans_time").alias("quarter_label"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def feature_run_row_counts(raw: DataFrame, quarter: str) -> DataFrame:
    """Rows loaded, rows in the quarter, and rows each variant would write, in one scan."""
    from cardlake.functions.quarters import parse_quarter

    start, end = parse_quarter(quarter)
    ts = F.col("trans_date_trans_time")
    in_q = (ts >= ntz_literal(start)) & (ts < ntz_literal(end))
    groups = raw.groupBy("category", "state").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(in_q).alias("nq"))
    per_category = groups.groupBy("category").agg(
        F.sum("n").alias("n"), F.sum("nq").alias("nq"), F.count(F.lit(1)).alias("pairs"))
    return per_category.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce(F.sum("nq"), F.lit(0)).cast("bigint").alias("in_quarter"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("written_a"),
        F.count_if(F.col("nq") > 0).cast("bigint").alias("written_b"),
    )
