"""A manifest of a dataset as a tree of digests, with a proof for every row.

The rows of each source, in the order of their ids, are the leaves of a tree whose
nodes digest up to three nodes below them; the sources' roots are the leaves of one
more tree, whose root stands for the dataset. With the digests beside its way up
(its proof), any row can be checked against the root alone.

Trees are cut into superblocks of neighbouring nodes, six levels deep. Going
up, each superblock is reduced to its top. Going down, every superblock meets the
few nodes outside it that its proofs need, so one task finishes the proofs of its
leaves and folds the received leaves up to the root. No task sees a whole source.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import stored

RUN = 3  # nodes under one node
LEVELS = 6  # of a superblock, which then holds 729 nodes

NODES = "tree long, place long, size long, digest binary"
WAYS = "tree long, place long, before array<binary>, after array<binary>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) over the values: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def merkle_proofs(
    rows: DataFrame, id_column: str = "doc_id", source_column: str = "source", leaf_column: str = "leaf", received_column: str | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """One row per row: doc_id, leaf, subroot, root, proof, folded_root.

    ``leaf`` holds the row's digest (``row_digest``), ``received_column`` that of the
    copy to be checked, if there is one. ``subroot`` is the root of the row's source.
    ``proof`` joins the digests beside the way from the leaf to the root, 32 bytes
    each, level by level, left to right. ``folded_root`` is what the received leaf and
    the proof give: the root, if the copy is intact.

    Leaves ascend by id, NULLs first; rows that share an id ascend by digest. Sources
    ascend bytewise, a NULL source before all others. An empty table gives no rows.
    """
    given = stored(
        rows.select(
            rows[id_column].alias("doc_id"), rows[source_column].cast("string").alias("source"),
            F.unhex(rows[leaf_column]).alias("digest"), F.unhex(rows[received_column or leaf_column]).alias("received"),
        ),
        "manifest-rows",
    )
    sources = _numbered(given.select("source", F.lit(0).cast("long").alias("tree")).distinct(), "source")
    sources = stored(sources.select(F.col("source").alias("name"), F.col("place").alias("source_no")), "manifest-sources")
    leaves = given.join(sources, given["source"].eqNullSafe(sources["name"])).withColumnRenamed("source_no", "tree")
    leaves = stored(_numbered(leaves.select("tree", "doc_id", "digest", "received"), "doc_id", "digest"), "manifest-leaves")

    layers = _layers(leaves, levels)
    subroots = layers.pop().select("tree", F.col("digest").alias("subroot"))
    upper = _layers(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).alias("size"), F.col("subroot").alias("digest")
    ), levels)
    top = upper.pop()
    nothing = F.array().cast("array<binary>")
    ways = top.select("tree", "place", nothing.alias("before"), nothing.alias("after"))
    for nodes in reversed(upper):
        ways = _ways_down(nodes, ways, levels)
    ways = ways.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after")
    for nodes in reversed(layers[1:]):
        ways = _ways_down(nodes, ways, levels)

    kind = leaves.schema["doc_id"].dataType
    blocks = leaves.withColumns({"block": _block(levels), "doc_id": F.col("doc_id").cast("string")}).groupBy("tree", "block")
    proved = blocks.cogroup(ways.groupBy("tree", "place")).applyInPandas(
        lambda nodes, above: _prove(nodes, above, levels), "tree long, doc_id string, digest binary, proof binary, folded_root string"
    )
    root = top.select(F.lower(F.hex("digest"))).scalar()
    return proved.join(subroots, "tree").select(
        F.col("doc_id").cast(kind), F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), root.alias("root"),
        "proof", "folded_root",
    )


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / RUN**levels).cast("long")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, from 0 in ``order`` within each ``tree``, and ``size``, the tree's number of rows.

    The rows are first dealt into ranges of (tree, order). Only the ranges' sizes are
    summed up per tree, so a tree with most of the rows still spreads over many tasks.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "ranges")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"), F.sum("rows").over(tree).alias("size")
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranges.withColumn("within", within).join(sizes, ["tree", "part"]).withColumn("place", F.col("start") + F.col("within")).drop(
        "part", "start", "within"
    )


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, the tops of those and so on, until each tree has one node."""
    layers = [nodes.select("tree", "place", "size", "digest")]
    while True:
        tops = layers[-1].withColumn("block", _block(levels)).groupBy("tree", "block").applyInPandas(lambda nodes: _top(nodes, levels), NODES)
        layers.append(stored(tops, "manifest-tops"))
        if layers[-1].where("size > 1").isEmpty():
            return layers


def _ways_down(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """For each node the digests before and after it on every level up to the root; ``above`` has those of the superblocks' tops."""
    blocks = nodes.withColumn("block", _block(levels)).groupBy("tree", "block")
    return stored(blocks.cogroup(above.groupBy("tree", "place")).applyInPandas(lambda own, outer: _extend(own, outer, levels), WAYS), "manifest-ways")


def _hash(digests: list[bytes]) -> bytes:
    return hashlib.sha256("".join(map(bytes.hex, digests)).encode()).digest()


def _reduce(nodes: pd.DataFrame, levels: int) -> list[list[bytes]]:
    """The digests of one superblock by level, from its nodes to its top."""
    block = [[bytes(digest) for digest in nodes.sort_values("place")["digest"]]]
    whole_tree = nodes["size"].iloc[0] <= RUN**levels
    while len(block[-1]) > 1 if whole_tree else len(block) <= levels:
        below = block[-1]
        block.append([_hash(below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return block


def _beside(block: list[list[bytes]], place: int) -> tuple[list[bytes], list[bytes]]:
    """The digests before and after a node's way up, joined for each level."""
    before, after = [], []
    for level in block[:-1]:
        start = place - place % RUN
        before.append(b"".join(level[start:place]))
        after.append(b"".join(level[place + 1 : start + RUN]))
        place //= RUN
    return before, after


def _top(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    tree, place, size = (int(nodes[name].iloc[0]) for name in ("tree", "block", "size"))
    return pd.DataFrame({"tree": [tree], "place": [place], "size": [-(-size // RUN**levels)], "digest": [_reduce(nodes, levels)[-1][0]]})


def _extend(nodes: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    block, outer = _reduce(nodes, levels), above.iloc[0]
    rows = []
    for i, place in enumerate(sorted(nodes["place"])):
        before, after = _beside(block, i)
        rows.append((outer["tree"], place, before + list(outer["before"]), after + list(outer["after"])))
    return pd.DataFrame(rows, columns=["tree", "place", "before", "after"])


def _prove(leaves: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    block, outer = _reduce(leaves, levels), above.iloc[0]
    leaves = leaves.sort_values("place")
    proofs, folded = [], []
    for i, received in enumerate(leaves["received"]):
        before, after = _beside(block, i)
        before += outer["before"].tolist()
        after += outer["after"].tolist()
        node = bytes(received)
        for left, right in zip(before, after):
            node = _hash([left, node, right])
        proofs.append(b"".join(left + right for left, right in zip(before, after)))
        folded.append(node.hex())
    return leaves[["tree", "doc_id", "digest"]].assign(proof=proofs, folded_root=folded)
