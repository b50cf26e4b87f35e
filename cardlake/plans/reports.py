"""Named reports over a warehouse folder.

Each report takes ``(spark, root)``, reads the tables it needs from
``<root>/<table>.parquet`` and returns a lazy DataFrame. Reports with a
parameter (a quarter, a run instant, a limit) take it as a keyword argument;
the defaults below are the values used for the shipped examples and the
regression tests, and any other value may be passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.numbers import lenient_from_parts, lenient_parts
from cardlake.functions.quarters import in_quarter, quarter_bounds as bounds_of, quarter_label as label_of
from cardlake.operators import checks, dedup, features, history, lookup
from cardlake.operators.coerce import coerce
from cardlake.operators.decode import decode_messages
from cardlake.operators.encode import encode_rows, records_to_messages
from cardlake.operators.validate import reason_counts, reasons_by_load, rejected, type_messages
from cardlake.plans import ingest
from cardlake.plans.warehouse import CSV_LINES, MESSAGES, QUARANTINED, QUARTER_STORE, RAW_TABLE, STATE_STORE, read_table
from cardlake.schemas import FIELDS, LOOKUP_COLUMNS, RAW_COLUMNS
from cardlake.sources.csv_drops import read_drop_lines, scan_records
from cardlake.plans.warehouse import table_path
from cardlake.sources.messages import read_messages

EXAMPLE_QUARTER = "2026-Q2"
EXAMPLE_RUN_TS = dt.datetime(2026, 10, 15, 0, 0, 0)
EXAMPLE_CHECK_NOW = dt.datetime(2026, 10, 2, 0, 0, 0)
EXAMPLE_LOOKUP_QUARTER = "2025-Q3"
EXAMPLE_LOOKUP_STATE = "ca"

TYPED_COLUMNS = ["partition_id", "msg_offset", *FIELDS]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_TABLE)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_messages(spark, table_path(root, MESSAGES))


def _records(spark: SparkSession, root: str, keep_cells: bool = False) -> DataFrame:
    return scan_records(read_drop_lines(spark, table_path(root, CSV_LINES)), keep_cells=keep_cells)


# Variant A features ---------------------------------------------------------

def category_state_features(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate, fraud count, mean amount and volume per category and state over all history."""
    return features.category_state_features(_raw(spark, root))


def card_txn_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions per card number."""
    return features.card_txn_counts(_raw(spark, root))


def card_last_day_activity(spark: SparkSession, root: str) -> DataFrame:
    """How often and for how much each card was used in the day before each transaction."""
    return features.card_last_day_activity(_raw(spark, root))


def avg_card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Average stored transactions per card, one figure for the table."""
    return features.avg_card_velocity(_raw(spark, root))


def approx_card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Average transactions per card from an estimated distinct card count."""
    return features.approx_card_velocity(_raw(spark, root))


def attach_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Category and state features with the table-wide card velocity on every row."""
    return features.state_features_with_velocity(_raw(spark, root))


def stamp_state_snapshot(spark: SparkSession, root: str, run_ts: dt.datetime = EXAMPLE_RUN_TS) -> DataFrame:
    """One variant A snapshot as a run at ``run_ts`` would append it."""
    return features.stamp_state_snapshot(features.state_features_with_velocity(_raw(spark, root)), run_ts)


def state_snapshot_history(spark: SparkSession, root: str, until: dt.datetime = EXAMPLE_RUN_TS) -> DataFrame:
    """The variant A rows of each past quarterly run that the store lacks, from the rows known at the time."""
    known = read_table(spark, root, STATE_STORE).select("batch_run_ts").distinct()
    history = features.state_feature_history(_raw(spark, root), until)
    return history.join(known, "batch_run_ts", "left_anti").select(*LOOKUP_COLUMNS)


def feature_run_row_counts(spark: SparkSession, root: str, quarter: str = EXAMPLE_QUARTER) -> DataFrame:
    """Rows loaded, rows in the quarter and rows each variant writes."""
    return features.feature_run_row_counts(_raw(spark, root), quarter)


# Checks -----------------------------------------------------------------------

def check_raw_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Input check of a feature run: the raw table holds rows."""
    return checks.check_not_empty(_raw(spark, root))


def check_output_fresh(spark: SparkSession, root: str, now: dt.datetime = EXAMPLE_CHECK_NOW) -> DataFrame:
    """Output check of a feature run: the A store holds rows from the last day."""
    return checks.check_fresh(read_table(spark, root, STATE_STORE), now)


def check_unique_trans_num(spark: SparkSession, root: str) -> DataFrame:
    """Transaction keys stored more than once; empty when the key rule holds."""
    return dedup.duplicate_keys(_raw(spark, root))


# Message decoding and typing ------------------------------------------------

def decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every message with ``parsed`` and its 22 fields as text."""
    return decode_messages(_messages(spark, root))


def _lenient(spark: SparkSession, root: str, via_double: bool) -> DataFrame:
    decoded = decode_messages(_messages(spark, root)).where(F.col("parsed"))
    parts = decoded.select("partition_id", "msg_offset",
                           lenient_parts("cc_num").alias("cc"), lenient_parts("unix_time").alias("ut"))
    cc = lenient_from_parts(F.col("cc"), via_double)
    ut = lenient_from_parts(F.col("ut"), via_double)
    return parts.select(
        "partition_id", "msg_offset",
        cc["value"].alias("cc_num"), ut["value"].alias("unix_time"),
        cc["overflow"].alias("cc_num_overflow"), ut["overflow"].alias("unix_time_overflow"),
    )


def lenient_integers(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers and epochs repaired exactly from message text, with overflow flags."""
    return _lenient(spark, root, via_double=False)


def lenient_integers_via_double(spark: SparkSession, root: str) -> DataFrame:
    """The same repair through a 64-bit float, as older loaders did."""
    return _lenient(spark, root, via_double=True)


def _coerced(spark: SparkSession, root: str, profile: str) -> DataFrame:
    decoded = decode_messages(_messages(spark, root)).where(F.col("parsed"))
    return coerce(decoded, profile)


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages typed under the default (A) limits, with refused fields."""
    return _coerced(spark, root, "A")


def coerce_types_profile_b(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages typed under the variant B limits, with refused fields."""
    return _coerced(spark, root, "B")


def reject_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be stored, with the payload and the reasons."""
    typed = type_messages(_messages(spark, root))
    return rejected(typed).select("partition_id", "msg_offset", "value", "reasons")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Refused messages per reason."""
    return reason_counts(reject_invalid(spark, root))


# De-duplication and loading -------------------------------------------------

def dedup_first_valid(spark: SparkSession, root: str) -> DataFrame:
    """First accepted message per transaction key in log order; keyless messages all kept."""
    classified = ingest.classify_messages(_messages(spark, root), None)
    return classified.where(F.col("status") == dedup.STORED).select(*TYPED_COLUMNS)


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated messages whose key the raw table does not hold yet."""
    classified = ingest.classify_messages(_messages(spark, root), _raw(spark, root))
    return classified.where(F.col("status") == dedup.STORED).select(*TYPED_COLUMNS)


def ingest_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages consumed, refused, skipped as duplicates and newly stored by one load."""
    return ingest.status_counts(ingest.classify_messages(_messages(spark, root), _raw(spark, root)))


def ingest_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted message a load skips, with the cause and the key's earliest message."""
    classified = ingest.classify_messages(_messages(spark, root), _raw(spark, root))
    dups = classified.where(F.col("status").isin(dedup.ALREADY_STORED, dedup.REPEATED_IN_LOAD))
    earlier = ~F.col("_is_first")
    return dups.select(
        "partition_id", "msg_offset", "trans_num", F.col("status").alias("cause"),
        F.when(earlier, F.col("_first.partition_id")).alias("first_partition_id"),
        F.when(earlier, F.col("_first.msg_offset")).alias("first_msg_offset"),
    )


def lost_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent transactions whose content differs from the row that was kept, with the fields that differ."""
    raw = _raw(spark, root)
    return history.lost_corrections(ingest.classify_messages(_messages(spark, root), raw), raw)


def quarantine_reasons_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per load and reason, to watch data quality over time."""
    return reasons_by_load(read_table(spark, root, QUARANTINED))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw-table rows as JSON messages of strings, for replay into the topic."""
    return encode_rows(_raw(spark, root))


# CSV drops --------------------------------------------------------------------

def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The CSV drops parsed into text records matched by header name."""
    return _records(spark, root)


def csv_drop_rejects(spark: SparkSession, root: str) -> DataFrame:
    """CSV records that cannot be stored, with the refused fields."""
    typed = ingest.type_records(_records(spark, root))
    return typed.where(F.size("reasons") > 0).select("file_name", "record_no", "reasons")


def csv_drop_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records read, refused, skipped as duplicates and newly stored by one load of the drops."""
    lines = read_drop_lines(spark, table_path(root, CSV_LINES))
    counts = ingest.status_counts(ingest.classify_records(scan_records(lines), _raw(spark, root)))
    files = lines.agg(F.count_distinct("file_name")).scalar()
    return counts.select(
        files.cast("bigint").alias("files"), F.col("consumed").alias("records"), "rejected", "already_stored", "repeated_in_load", "stored")


def csv_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each CSV record as one unkeyed JSON message of strings."""
    return records_to_messages(_records(spark, root, keep_cells=True)).select("file_name", "record_no", "value")


# Lookups ----------------------------------------------------------------------

def features_filter(spark: SparkSession, root: str, quarter: str | None = EXAMPLE_LOOKUP_QUARTER,
                    state: str | None = EXAMPLE_LOOKUP_STATE) -> DataFrame:
    """Feature rows filtered by quarter label and state, as the feature service answers."""
    return lookup.filter_features(read_table(spark, root, STATE_STORE), quarter, state)


def features_recent_topk(spark: SparkSession, root: str, limit: int = lookup.DEFAULT_LIMIT) -> DataFrame:
    """The newest feature rows first, cut to ``limit``."""
    return lookup.recent_features(read_table(spark, root, STATE_STORE), limit)


def features_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the most recent feature run."""
    return lookup.latest_features(read_table(spark, root, STATE_STORE))


def features_latest_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The most recent feature run ordered by category, then state, NULLs last."""
    return lookup.sort_features(lookup.latest_features(read_table(spark, root, STATE_STORE)))


def features_summary(spark: SparkSession, root: str) -> DataFrame:
    """The latest-run lookup as one envelope row: its quarter, its row count and its rows."""
    return lookup.summarize(lookup.sort_features(lookup.latest_features(read_table(spark, root, STATE_STORE))))


def features_search(spark: SparkSession, root: str, quarter: str | None = EXAMPLE_LOOKUP_QUARTER,
                    state: str | None = EXAMPLE_LOOKUP_STATE, limit: int = lookup.DEFAULT_LIMIT) -> DataFrame:
    """A whole lookup as the feature service answers it: filters, newest first, limit and envelope."""
    return lookup.search_features(read_table(spark, root, STATE_STORE), quarter, state, limit)


def feature_quarter_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each category and state moved from one quarter's final run to the next quarter's."""
    return history.quarter_changes(read_table(spark, root, STATE_STORE))


# Quarters -----------------------------------------------------------------------

def quarter_label(spark: SparkSession, root: str) -> DataFrame:
    """Each stored transaction's event quarter."""
    return _raw(spark, root).select("id", label_of("trans_date_trans_time").alias("quarter_label"))


def quarter_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First instant and next quarter's first instant of every label in the two stores."""
    labels = (read_table(spark, root, STATE_STORE).select(F.col("quarter_label").alias("quarter"))
              .unionByName(read_table(spark, root, QUARTER_STORE).select(F.col("batch_quarter").alias("quarter")))
              .distinct())
    b = bounds_of("quarter")
    return labels.select("quarter", b["quarter_start"].alias("quarter_start"),
                         b["next_quarter_start"].alias("next_quarter_start"))


def quarter_filter(spark: SparkSession, root: str, quarter: str = EXAMPLE_QUARTER) -> DataFrame:
    """Stored transactions whose event time falls in the quarter."""
    return in_quarter(_raw(spark, root), quarter).select("id", *RAW_COLUMNS)


def quarter_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions per event quarter."""
    return features.quarter_row_counts(_raw(spark, root))


def category_quarter_features(spark: SparkSession, root: str, quarter: str = EXAMPLE_QUARTER) -> DataFrame:
    """Variant B features of one quarter."""
    return features.category_quarter_features(_raw(spark, root), quarter)


def category_quarter_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Variant B features of every quarter in one pass."""
    return features.category_quarter_backfill(_raw(spark, root))
