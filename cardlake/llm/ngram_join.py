"""Link documents whose sets of word n-grams are similar, with PartEnum signatures.

Two sets in a band of sizes are similar only if they differ in at most ``k``
elements. The hash range of the elements is cut into groups of parts. If two
sets differ in at most ``k`` elements, then in some group they differ in so few
that a subset of its parts is free of differences. A signature stands for the
elements in one such subset; sets that share none cannot be similar.

1. Each document gets its set's size, a fingerprint and its signatures. Equal
   sets are represented by one document from here on.
   Similar sets share more signatures than needed, by a known number, so each
   document leaves out that many: those without elements, then those that most
   documents share, such as the signatures inside a common passage.
2. Documents that share signatures are candidates. If a few share a signature, the
   pairs must share as many as similar sets do, and their counts of elements in 256
   hash ranges must not differ too much, which rules out most pairs that are not
   similar; if many share it, all are linked to the smallest. The connected
   components are the groups of candidates.
3. Within a group, sets are compared exactly, in blocks. The first pass compares
   each block with itself and the group's smallest document. Sets that it connects
   to that document need no comparison with each other any more; the second pass
   compares the others with every block. Neither the pairs nor a whole group ever
   meet in a task, and a large group of near copies is done after the first pass.
4. The components of these links are the result. To count all links of a document,
   the sets of each component are compared with each other, again in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import join_few, stored, text_or_empty
from cardlake.llm.components import connected_components

BAND_GROWTH = 1.25   # the least growth of the sizes from one band to the next
BLOCK = 256          # documents of a group that are compared with each other at once
PACK_ROWS = 2048     # rows of small groups that share a task's call
FEW = 8              # documents of one signature whose pairs are looked at singly
RANGES = 256         # hash ranges whose elements are counted
SIGNATURE_BITS = 48  # enough to make chance matches rare; they are ruled out later
KNOWN_WORDS = 300_000


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when 100 * intersection >= percent * union; elements are n-grams of ``words`` words."""

    words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class Band:
    """How sets of ``low`` to ``high`` elements are signed."""

    number: int
    high: int
    groups: int
    parts: int
    free: np.ndarray    # the subsets of parts that may be free of differences
    spare: int          # groups beyond those needed: similar sets share more signatures than this


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (an invertible multiply-and-shift mix)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct n-grams, A-Z lower-cased.

    A text with fewer words is one n-gram; one without words has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(_word_hashes) > KNOWN_WORDS:
        _word_hashes.clear()
    hashes = np.fromiter(map(_word_hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    grams = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        grams = _mixed(grams * np.uint64(3) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(grams)


@cache
def _edges_of_bands(percent: int) -> list[int]:
    """The first size of each band. Bands grow so fast that similar sets lie in the same or in neighbouring bands."""
    growth = max(BAND_GROWTH, 100 / percent)
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * growth)))
    return edges


@cache
def band(number: int, similarity: Similarity) -> Band | None:
    """The scheme of a band; None where similar sets must be equal."""
    edges = _edges_of_bands(similarity.percent)
    low, high = edges[number], edges[number + 1] - 1
    # |A| + |B| - 2 * shared <= (|A| + |B|) * (100 - percent) / (100 + percent), and neither exceeds `high`.
    differences = 2 * high * (100 - similarity.percent) // (100 + similarity.percent)
    if differences == 0:
        return None
    # Of the schemes with few enough signatures, the one whose signatures stand for the most elements.
    limit = 20 + min(1.6 * differences, max(differences + 1, 0.2 * low))
    best = (0.0, 0, 0, 0)
    for allowed in range(min(differences, 4) + 1):
        groups = -(-(differences + 1) // (allowed + 1))
        for parts in range(allowed + 2, allowed + 5) if allowed else (1,):
            if groups * math.comb(parts, allowed) <= limit:
                best = max(best, (low * (parts - allowed) / parts / groups, groups, parts, allowed))
    _, groups, parts, allowed = best
    spare = groups // 3
    free = np.array(list(combinations(range(parts), parts - allowed)))
    return Band(number, high, groups + spare, parts, free, spare)


def signatures(elements: np.ndarray, similarity: Similarity) -> list[tuple[int, int, np.ndarray]]:
    """(band, how many more may be left out, signatures) for the set's own band, and the next if a similar set can lie there.

    Signatures without elements come first in the order of leaving out, so they are missing already.
    """
    size = len(elements)
    edges = _edges_of_bands(similarity.percent)
    own = int(np.searchsorted(edges, size, "right")) - 1
    found = []
    for number in (own, own + 1):
        scheme = band(number, similarity)
        if scheme is None or number > own and 100 * size < similarity.percent * edges[number]:
            continue
        cells = scheme.groups * scheme.parts
        # Equal ranges of the hash are the parts, so a sorted set has each part's elements together.
        limits = np.searchsorted(elements, _limits(cells))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(elements ^ np.uint64(0x9E3779B97F4A7C15)))])
        parts = np.diff(sums[limits]).reshape(scheme.groups, scheme.parts)
        counts = np.diff(limits).reshape(scheme.groups, scheme.parts)[:, scheme.free].sum(axis=2).ravel()
        marks = parts[:, scheme.free].sum(axis=2, dtype=np.uint64).ravel()
        marks = _mixed(marks ^ _mixed(np.arange(marks.size, dtype=np.uint64) + np.uint64(number << 40)))
        left_out = np.flatnonzero(counts == 0)[: scheme.spare]
        found.append((number, scheme.spare - len(left_out), np.delete(marks, left_out) >> np.uint64(64 - SIGNATURE_BITS)))
    return found


@cache
def _limits(cells: int) -> np.ndarray:
    return np.array([(i << 64) // cells for i in range(cells)] + [(1 << 64) - 1], np.uint64)


def similar_components(
    docs: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text", count_links: bool = True
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, n_links, component_id.

    ``component_id`` is the smallest doc_id reachable over similar documents,
    the document itself included. ``n_links`` is the number of other documents that
    are similar to this one, copies included; it is left out unless ``count_links``, since
    it takes a comparison of all sets of a component. Documents without words are
    linked with nothing. A NULL id gives a NULL component and links nothing; rows
    that share an id share a component.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), text_or_empty(docs, text_column).alias("text"))
    digest = F.xxhash64("text")
    repeated = stored(
        texts.where("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("x"), F.max(digest).alias("y")).where("x <> y").select("doc_id", F.lit(True).alias("again")),
        "ids-of-several-texts",
    )
    if repeated.isEmpty():
        return _components(texts, similarity, count_links)
    # Each text of such an id is a document of its own, with a number below all usual ids, until the components are known.
    number = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(-(1 << 63))
    marked = join_few(texts, repeated, "doc_id", "left").withColumn("number", F.when(F.col("again"), number).otherwise(F.col("doc_id")))
    names = stored(marked.where("again").select("number", F.col("doc_id").alias("id")).distinct(), "numbers-of-texts")
    found = _components(marked.select(F.col("number").alias("doc_id"), "text"), similarity, count_links)
    named = stored(found.join(names.withColumnRenamed("number", "doc_id"), "doc_id", "left"), "numbered-components")
    joined = named.where("id is not null and n_shingles > 0").select("component_id", F.min("component_id").over(Window.partitionBy("id")).alias("least"))
    merged = connected_components(joined.select(F.col("component_id").alias("a"), F.col("least").alias("b")))
    named = named.join(merged.withColumnRenamed("node", "component_id"), "component_id", "left").select(
        *[name for name in found.columns if name not in ("doc_id", "component_id")], F.coalesce("id", "doc_id").alias("doc_id"), F.coalesce("component", "component_id").alias("group")
    )
    least = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    ).select(found.columns)


def _components(texts: DataFrame, similarity: Similarity, count_links: bool) -> DataFrame:
    """``similar_components`` of texts whose ids are their own."""
    signed = stored(texts.mapInArrow(lambda batches: _measure(batches, similarity), "doc_id long, n_shingles long, mark long, counts binary"), "signed")
    marked = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(marked.groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "set-classes")
    candidates = _candidate_groups(texts, marked, classes, similarity)
    links = stored(_links(texts, candidates, similarity), "similar-links")
    components = stored(connected_components(links), "similar-components")
    of_class = classes.join(components.withColumnRenamed("node", "first"), "first", "left").withColumn("component", F.coalesce("component", "first"))
    if count_links:
        linked = stored(_link_counts(texts, components, classes, similarity), "link-counts")
        of_class = of_class.join(linked, "first", "left").withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("copies") - 1)
    is_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    n_links = [F.when(is_set, F.col("n_links")).otherwise(0).alias("n_links")] if count_links else []
    return signed.drop("counts").join(of_class.drop("first", "copies", "linked"), ["n_shingles", "mark"], "left").select(
        "doc_id", "n_shingles", *n_links, F.when(is_set, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _measure(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Each set's size, fingerprint, and elements per hash range (255 at most, which only weakens the bound)."""
    for batch in batches:
        sizes, marks, counts = [], [], []
        for text in batch.column("text"):
            elements = shingle_set(text.as_py(), similarity.words)
            sizes.append(len(elements))
            marks.append(np.bitwise_xor.reduce(_mixed(elements + np.uint64(1))) if len(elements) else np.uint64(0))
            counts.append(np.minimum(np.diff(np.searchsorted(elements, _limits(RANGES))), 255).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(marks, np.uint64).view(np.int64)), pa.array(counts, pa.binary())],
            names=["doc_id", "n_shingles", "mark", "counts"],
        )


def _sign(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """A row for each signature of each document."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            signed = [
                (owner, *found) for owner, text in zip(part.column("doc_id").to_pylist(), part.column("text"))
                for found in signatures(shingle_set(text.as_py(), similarity.words), similarity)
            ]
            if signed:
                owners, bands, spare, marks = zip(*signed)
                sizes = [len(found) for found in marks]
                columns = [np.concatenate(marks).view(np.int64), np.repeat(np.array(owners, np.int64), sizes)]
                columns += [np.repeat(np.array(values, np.int32), sizes) for values in (bands, spare)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["signature", "doc_id", "band", "spare"])


def _candidate_groups(texts: DataFrame, marked: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """(first, component) of the sets that may be similar to others, directly or over others."""
    # Copies of a set need no signatures of their own; leaving them out moves fewer texts than looking the others up.
    copies = stored(marked.select("doc_id").distinct().join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_anti"), "set-copies")
    firsts = join_few(texts.where("doc_id is not null"), copies, "doc_id", "left_anti")
    signed = firsts.mapInArrow(lambda batches: _sign(batches, similarity), "signature long, doc_id long, band int, spare int")
    same = Window.partitionBy("signature")
    sharing = stored(
        signed.withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same), "sharing": F.count("*").over(same)})
        .where("first < last").drop("first", "last"),
        "shared-signatures",
    )
    # Similar sets share more than `spare` signatures, so a set that shares fewer with all others together is similar to none.
    of_set = Window.partitionBy("doc_id", "band")
    counted = sharing.withColumns({"shared": F.count("*").over(of_set), "n_frequent": F.count_if(F.col("sharing") > FEW).over(of_set)})
    # All sets leave out signatures in one order, so the last one that two similar sets share stays in both.
    most_shared = of_set.orderBy(F.desc("sharing"), "signature")
    sharing = stored(counted.withColumn("place", F.row_number().over(most_shared)).where("shared > spare").drop("shared"), "signatures-of-candidates")
    frequent = stored(
        sharing.where((F.col("sharing") > FEW) & (F.col("place") > F.col("spare")))
        .select("signature", "doc_id").withColumns({"a": F.min("doc_id").over(same), "sharing": F.count("*").over(same)}),
        "frequent-signatures",
    )
    stars = frequent.where((F.col("sharing") > FEW) & (F.col("doc_id") > F.col("a"))).select("a", F.col("doc_id").alias("b")).distinct()
    # Of the signatures that two similar sets share, at most `n_frequent` are frequent; the others must be among the rare ones.
    least = (F.col("spare") + 1 - F.col("n_frequent")).alias("least")
    rare = _pairs(sharing.where(F.col("sharing") <= FEW).select("signature", "band", "doc_id", least))
    enough = rare.groupBy("a", "b", "band").agg(F.count("*").alias("shared"), F.min("least").alias("least")).where("shared >= least")
    others = _pairs(frequent.where(F.col("sharing") <= FEW).select("signature", F.lit(0).alias("band"), "doc_id", F.lit(0).alias("least")))
    pairs = enough.select("a", "b").union(others.select("a", "b")).distinct()
    heads = marked.select("doc_id", "n_shingles", "counts").dropDuplicates(["doc_id"])
    for side in ("a", "b"):
        pairs = pairs.join(heads.toDF(side, f"size_{side}", f"counts_{side}"), side)
    likely = pairs.mapInPandas(lambda batches: _likely(batches, similarity), "a long, b long")
    return stored(connected_components(stars.union(likely)).withColumnRenamed("node", "first"), "candidate-groups")


def _pairs(rows: DataFrame) -> DataFrame:
    """(a, b, band, least) for each two documents that share a signature; ``least`` is the greater one of both."""
    sets = rows.groupBy("signature", "band").agg(F.collect_set(F.struct("doc_id", "least")).alias("sets")).where(F.size("sets") > 1)
    one = sets.select("band", F.explode("sets").alias("one"), "sets")
    both = one.select("band", "one", F.explode(F.filter("sets", lambda other: other["doc_id"] > F.col("one.doc_id"))).alias("other"))
    return both.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"), "band", F.greatest("one.least", "other.least").alias("least"))


def _likely(batches: Iterator[pd.DataFrame], similarity: Similarity) -> Iterator[pd.DataFrame]:
    """Leave out pairs whose counts differ by more than the elements of similar sets can."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[name]), np.uint8).reshape(-1, RANGES).astype(np.int16) for name in ("counts_a", "counts_b"))
        differences = np.abs(left - right).sum(axis=1, dtype=np.int64)
        sizes = (batch["size_a"] + batch["size_b"]).to_numpy()
        yield batch.loc[differences * (100 + similarity.percent) <= sizes * (100 - similarity.percent), ["a", "b"]]


def _links(texts: DataFrame, candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """(a, b) of similar sets: enough links to connect all that are connected."""
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = stored(
        candidates.join(sizes, "component").select(F.col("first").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("first"), "blocks").alias("block")),
        "candidate-blocks",
    )
    packs = max(1, -(-placed.count() // PACK_ROWS))
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # Small groups share a call; each block of a large one has a call of its own, with the group's smallest document.
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.xxhash64("component", "i"))
    own = F.when(F.col("doc_id") == F.col("component"), every_block).otherwise(F.array("block"))
    near = stored(_compared(_with_sets(texts, placed, similarity).withColumn("i", F.explode(own)).withColumn("j", F.col("i")), pack, similarity), "block-links")
    large = placed.where("blocks > 1")
    reached = connected_components(near.join(large.select(F.col("doc_id").alias("b")), "b", "left_semi").select("a", "b"))
    apart = stored(
        large.join(reached.withColumnRenamed("node", "doc_id"), ["doc_id", "component"], "left_anti").where("doc_id <> component"), "unconnected"
    )
    if apart.isEmpty():
        return near
    # The unconnected ones of a group form new blocks, and each of these meets all of the group's blocks.
    fresh = apart.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("fresh"))
    rows = large.join(fresh, "component").join(apart.select("doc_id", F.lit(True).alias("is_apart")).distinct(), "doc_id", "left")
    sets = _with_sets(texts, rows, similarity)
    meets = sets.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("fresh") - 1))).withColumn("j", F.col("block"))
    mine = sets.where("is_apart").withColumn("i", F.pmod(F.xxhash64(F.lit("fresh"), "doc_id"), "fresh")).withColumn("j", F.explode(every_block))
    return near.union(_compared(meets.union(mine), F.xxhash64("component", "i", "j"), similarity))


def _link_counts(texts: DataFrame, components: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """(first, linked): how many documents with other sets each set is similar to.

    Similar sets lie in one component, whose blocks are compared two by two.
    """
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    nodes = components.join(sizes, "component").join(classes.select(F.col("first").alias("node"), "copies"), "node")
    placed = stored(
        nodes.select(F.col("node").alias("doc_id"), "component", "copies", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")), "component-blocks"
    )
    packs = max(1, -(-placed.count() // PACK_ROWS))
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.xxhash64("component", "i", "j"))
    meets = _with_sets(texts, placed, similarity).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    meets = meets.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).withColumn("pack", pack)
    counted = meets.select("pack", "component", "i", "j", "block", "doc_id", "copies", "elements").groupBy("pack").applyInPandas(
        lambda rows: _count_links(rows, similarity), "first long, linked long"
    )
    return counted.groupBy("first").agg(F.sum("linked").alias("linked"))


def _with_sets(texts: DataFrame, placed: DataFrame, similarity: Similarity) -> DataFrame:
    """``placed`` with the elements of each document's set."""
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in placed.schema if field.name != "doc_id")
    return join_few(texts, placed, "doc_id", "inner").mapInPandas(lambda batches: _sets(batches, similarity), f"doc_id long, {kinds}, elements binary")


def _compared(sets: DataFrame, pack: Column, similarity: Similarity) -> DataFrame:
    """The links among the sets of each (component, i, j)."""
    return sets.withColumn("pack", pack).select("pack", "component", "i", "j", "doc_id", "elements").groupBy("pack").applyInPandas(
        lambda rows: _compare(rows, similarity), "a long, b long"
    )


def _sets(batches: Iterator[pd.DataFrame], similarity: Similarity) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.iloc[start : start + 512]
            yield part.assign(elements=[shingle_set(text, similarity.words).tobytes() for text in part["text"]]).drop(columns="text")


def _compare(rows: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    found = []
    for _, group in rows.groupby(["component", "i", "j"], sort=False):
        group = group.drop_duplicates("doc_id")
        if len(group) > 1:
            found += similar_forest(group["doc_id"].to_numpy(), [np.frombuffer(e, np.uint64) for e in group["elements"]], similarity.percent)
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _count_links(rows: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    """The similar documents that each set of two blocks has in the other block, or in its own if both are the same."""
    found = []
    for (_, i, j), group in rows.groupby(["component", "i", "j"], sort=False):
        group = group.drop_duplicates("doc_id")
        similar = similar_pairs([np.frombuffer(e, np.uint64) for e in group["elements"]], similarity.percent)
        np.fill_diagonal(similar, False)
        if i != j:
            blocks = group["block"].to_numpy()
            similar &= blocks[:, None] != blocks[None, :]
        found.append(pd.DataFrame({"first": group["doc_id"].to_numpy(), "linked": similar @ group["copies"].to_numpy()}))
    return pd.concat(found)


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of some sets are similar, as a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, elements, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of one set only are in no intersection.
    elements, owners = elements[uses[elements] > 1], owners[uses[elements] > 1]
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    numbers = np.cumsum(np.concatenate([[0], np.diff(elements) > 0])) if len(elements) else elements
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(numbers[-1]) + 1 if len(numbers) else 0, 4096):
        start, stop = np.searchsorted(numbers, [first, first + 4096])
        table = np.zeros((len(sets), min(4096, int(numbers[-1]) + 1 - first)), np.float32)
        table[owners[start:stop], numbers[start:stop] - first] = 1
        shared += table @ table.T
    shared = shared.astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def similar_forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the similar pairs among some sets to connect all that are connected."""
    similar = similar_pairs(sets, percent)
    forest, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        reached = [root] if waiting[root] else []
        waiting[root] = False
        while reached:
            node = reached.pop()
            for other in np.flatnonzero(similar[node] & waiting):
                waiting[other] = False
                forest.append((int(ids[node]), int(ids[other])))
                reached.append(other)
    return forest
