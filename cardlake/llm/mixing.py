"""Mix the sources of a corpus to target weights, in blocks of words.

Each source's words are packed, in a fixed pseudorandom order of its
documents, into blocks of a fixed number of words. A source gets as many slots
as its target needs. Each slot falls into an output shard at random, so the
source counts of a shard are multinomial draws while each source's total stays
exact. A slot's number is mapped to a block through a pseudorandom permutation
of the source's block numbers; a source that is used more than once goes through a
new permutation each time. Slots and blocks are then joined by block number.

The pieces of documents that lie in each block are kept too, so that the text
of a shard, or of the whole mix, can be put together from the slots.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import SPACE_CLASS, stored, text_or_empty, with_offsets

PERMUTATION_STEPS = 8
SPACES = " \t\n\v\f\r"  # the characters of SPACE_CLASS
RUN = 1 << 12  # slots that one row of the slot generator stands for

SLOTS_PER_TASK = 1 << 19


@dataclass(frozen=True)
class Mixture:
    """``documents``: what the mix takes of each row. ``slots``: the block that fills each slot of each shard.

    ``sources``: the target and the numbers of blocks and slots of each source. ``pieces``: the words in each
    block, as doc_id, first_word (from 0) and words; ``start``, the number of words before the document in its
    source, tells apart documents that share an id.
    """

    documents: DataFrame
    slots: DataFrame
    sources: DataFrame
    pieces: DataFrame
    block_words: int


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.5,
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 2,
    block_words: int = 64,
    shard_slots: int = 1 << 14,
    seed: int = 11,
) -> Mixture:
    """Mix ``docs`` so that sources share ``share`` times all words by weight.

    Sources in code point order, NULL last, weigh ``weights`` in turn. No target
    exceeds ``max_repeats`` times the source's words; the excess goes to the
    other sources by weight. ``documents`` has one row per row of ``docs``:
    doc_id, size, source, source_size, target, taken. A NULL or blank text has size 0
    and nothing is taken of it. The result depends on ``seed`` and the rows only.
    """
    rows = stored(
        docs.select(
            docs[id_column].alias("doc_id"),
            docs[source_column].cast("string").alias("source"),
            _word_count(text_or_empty(docs, text_column)).alias("size"),
        ),
        "mix-rows",
    )
    sources = stored(_targets(rows, share, weights, max_repeats, block_words), "mix-sources")
    numbered = stored(
        rows.join(sources.select("source", "source_no"), rows["source"].eqNullSafe(sources["source"]))
        .select("source_no", "doc_id", "size"),
        "mix-numbered",
    )
    placed = stored(with_offsets(numbered, "source_no", "size", ["doc_id", "size"], "start"), "mix-placed")
    slots = _slots(sources, shard_slots, seed)
    pieces = _pieces(placed, block_words)
    taken = (
        pieces.join(_uses(slots), ["source_no", "block"])
        .groupBy("source_no", "start")
        .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    )
    # Rows without words share their start with the next row, so they are told apart by size.
    taken = taken.withColumn("has_words", F.lit(True))
    documents = (
        placed.withColumn("has_words", F.col("size") > 0)
        .join(taken, ["source_no", "start", "has_words"], "left")
        .join(sources, "source_no")
        .select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
    return Mixture(documents, slots, sources, pieces, block_words)


def mixed_texts(
    docs: DataFrame, mixed: Mixture, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The rows of ``docs`` with the words that ``mixed``, made from them, takes.

    A document's n-th row has the words of those of its blocks that are used n
    times or more, so each word comes exactly as often as the mix takes it. A row
    with all words has the text as it was. Documents without words come once.
    """
    used = (
        mixed.pieces.join(_uses(mixed.slots), ["source_no", "block"], "left")
        .groupBy("source_no", "start", "doc_id")
        .agg(F.sum("words").alias("size"), F.sort_array(F.collect_list(F.struct("block", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("blocks"))
        .join(mixed.sources.select("source_no", "source"), "source_no")
        .select(
            # Structs are equal where both hold NULL.
            F.struct("source", "doc_id", "size").alias("_key"),
            "start",
            (F.col("start") % mixed.block_words).cast("int").alias("_lead"),
            F.transform("blocks", lambda block: block["uses"]).alias("_uses"),
        )
    )
    # Rows of one source, id and size are matched one to one, in any fixed order. They meet
    # by that key alone, by which the texts are dealt already, so no text is moved twice.
    used = used.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("start", "_lead", "_uses"))).alias("_rows"))
    text = text_or_empty(docs, text_column)
    key = F.struct(docs[source_column].cast("string").alias("source"), docs[id_column].alias("doc_id"), _word_count(text).alias("size"))
    keyed = docs.withColumn("_key", key)
    worded = keyed.where("_key.size > 0").withColumn("_nth", F.row_number().over(Window.partitionBy("_key").orderBy(F.xxhash64(text_column))))
    matched = worded.join(used, "_key").withColumn("_row", F.get("_rows", F.col("_nth") - 1)).drop("_rows")
    matched = matched.withColumns({"_lead": F.col("_row._lead"), "_uses": F.col("_row._uses")}).where(F.array_max("_uses") > 0)
    copies = matched.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max("_uses"))))
    whole = F.array_min("_uses") >= F.col("_copy")
    part = _words_of_blocks(F.col(text_column).cast("string"), F.col("_lead"), mixed.block_words, lambda at: F.get("_uses", at) >= F.col("_copy"))
    taken = copies.withColumn(text_column, F.when(whole, F.col(text_column)).otherwise(part))
    return taken.select(docs.columns).union(keyed.where("_key.size = 0").select(docs.columns))


def _words_of_blocks(text: Column, lead: Column, block_words: int, chosen: Callable[[Column], Column]) -> Column:
    """The words of a text that lie in the chosen blocks, with the white space after each.

    ``lead`` words of other documents come first in the text's first block; as many
    stand-ins are put before the text while it is cut and taken off again.
    """
    cut = F.regexp_extract_all(
        F.concat(F.repeat(F.lit("x "), lead), F.ltrim(text, F.lit(SPACES))),
        F.lit(f"(?:[^{SPACE_CLASS}]++[{SPACE_CLASS}]*+){{1,{block_words}}}+"), F.lit(0),
    )
    own = F.transform(cut, lambda words, at: F.when(~chosen(at), "").when(at == 0, F.substring(words, 2 * lead + 1, F.length(words))).otherwise(words))
    return F.array_join(own, "")


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")).cast("long")


def _uses(slots: DataFrame) -> DataFrame:
    """How many slots each block fills; blocks that fill none are missing."""
    return slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))


def _targets(rows: DataFrame, share: float, weights: tuple[int, ...], max_repeats: int, block_words: int) -> DataFrame:
    """One row per source with its target.

    With ``level`` words per unit of weight, a source gets the smaller of
    weight * level and its limit. The level at which all targets add up is
    found by going through the sources in the order in which they reach their
    limits. The windows run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("limit", F.col("source_size").cast("double") * max_repeats)
    )
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("source_no"), F.col("level")))).over(everything)["level"]
    target = F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))
    blocks = F.ceil(F.col("source_size") / block_words)
    return (
        levels.withColumn("target", target)
        .withColumn("blocks", blocks)
        # A block holds source_size / blocks words on average: the last one may be short.
        .withColumn("slots", F.coalesce(F.round(F.try_divide(F.col("target") * blocks, "source_size")), F.lit(0)).cast("long"))
        .select("source", "source_no", "source_size", "target", "blocks", "slots")
    )


def _slots(sources: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """(source_no, slot, shard, block) for each slot of the mix."""
    total = sources.agg(F.sum("slots")).first()[0] or 0
    runs = (
        sources.where(F.col("slots") > 0)
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {RUN}"))))
        .repartition(1 + total // SLOTS_PER_TASK, "source_no", "run")
    )
    first = F.col("run") * RUN
    slots = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + RUN, "slots") - 1)))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source_no", "slot"), F.lit(-(-total // shard_slots) or 1))
    turn, index = F.expr("slot div blocks"), F.expr("slot % blocks")
    block = _permuted(index, F.col("blocks"), [F.lit(seed), F.col("source_no"), turn])
    return stored(slots.select("source_no", "slot", shard.alias("shard"), block.alias("block")), "mix-slots")


def _permuted(index: Column, size: Column, keys: list[Column]) -> Column:
    """A pseudorandom permutation of 0 .. size-1: in each step numbers are paired, and a hash of the pair decides on a swap."""
    def step(number: Column, step_no: Column) -> Column:
        mate = F.pmod(F.xxhash64(*keys, step_no) % size - number, size)
        swap = F.xxhash64(*keys, step_no, F.greatest(number, mate)) % 2 != 0
        return F.when(swap, mate).otherwise(number)

    return F.aggregate(F.array(*map(F.lit, range(PERMUTATION_STEPS))), index, step)


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """The blocks that each document's words fall into, with the words in each."""
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    pieces = placed.where(F.col("size") > 0).select("source_no", "start", "doc_id", end.alias("end"), F.explode(blocks).alias("block"))
    first = F.greatest("start", F.col("block") * block_words)
    return pieces.select(
        "source_no", "block", "doc_id", "start", (first - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("words"),
    )
