"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

The Karmarkar-Karp differencing method: every group of equal texts starts as a
partial partition with its bytes in one part and the others empty. The two
partial partitions with the largest spread are combined again and again, the
fullest part of one with the emptiest of the other, which cancels their
differences. Groups are dealt to tasks by hash; each task differences its own
groups, and the tasks' results, a few sums each, are differenced in turn.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import shipped_if_small, stored, text_or_empty, with_offsets

GROUPS_PER_TASK = 50_000


def balanced_shards(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1; a NULL text counts as empty.
    Equal texts share a shard. ``slot`` numbers the rows of each shard from 0
    without gaps. A group larger than a shard's fair share fills a shard alone.
    """
    text = text_or_empty(docs, text_column)
    rows = stored(
        docs.select(
            docs[id_column].alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
        ),
        "shard-rows",
    )
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), "shard-groups")
    tasks = max(1, -(-groups.count() // groups_per_task))
    parts = stored(
        groups.withColumn("task", F.pmod("text_key", F.lit(tasks))).groupBy("task").applyInPandas(
            lambda group: _difference_groups(group, shards), "text_key long, task long, part int, bytes long"
        ),
        "shard-parts",
    )
    placed = parts.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).groupBy().applyInPandas(
        lambda sums: _difference_tasks(sums, shards), "task long, part int, shard int"
    )
    homes = stored(parts.join(placed, ["task", "part"]).select("text_key", "shard"), "shard-homes")
    sharded = stored(rows.join(shipped_if_small(homes), "text_key").withColumn("one", F.lit(1)), "shard-placed")
    numbered = with_offsets(sharded, "shard", "one", ["doc_id", "text_key"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))


def difference(partials: np.ndarray) -> np.ndarray:
    """Combine partial partitions (rows of part sums) into one.

    Returns, for each row and part, the part of the whole that it goes to.
    """
    count, parts = partials.shape
    order = np.argsort(-partials, axis=1, kind="stable")
    heap = []
    for i in range(count):
        sums = partials[i, order[i]].tolist()
        heap.append((sums[-1] - sums[0], i, sums, list(range(i * parts, (i + 1) * parts))))
    heapq.heapify(heap)
    # Parts that were put together form a tree; `into` points from a part to the one that took it in.
    into = np.arange(count * parts)
    while len(heap) > 1:
        _, i, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heap[0]
        into[other_nodes[::-1]] = nodes
        joined = sorted(zip(map(int.__add__, sums, reversed(other_sums)), nodes), reverse=True)
        sums, nodes = [s for s, _ in joined], [n for _, n in joined]
        heapq.heapreplace(heap, (sums[-1] - sums[0], i, sums, nodes))
    final = np.empty(count * parts, np.int32)
    final[heap[0][3]] = np.arange(parts)
    while True:
        further = into[into]
        if np.array_equal(further, into):
            break
        into = further
    whole = np.empty((count, parts), np.int32)
    np.put_along_axis(whole, order, final[into].reshape(count, parts), axis=1)
    return whole


def _difference_groups(groups: pd.DataFrame, shards: int) -> pd.DataFrame:
    groups = groups.sort_values(["bytes", "text_key"], ascending=False, ignore_index=True)
    partials = np.zeros((len(groups), shards), np.int64)
    partials[:, 0] = groups["bytes"]
    return groups.assign(part=difference(partials)[:, 0])[["text_key", "task", "part", "bytes"]]


def _difference_tasks(sums: pd.DataFrame, shards: int) -> pd.DataFrame:
    table = sums.pivot(index="task", columns="part", values="bytes").reindex(columns=range(shards), fill_value=0)
    table = table.fillna(0).astype("int64").sort_index()
    whole = difference(table.to_numpy())
    return pd.DataFrame(
        {"task": np.repeat(table.index.to_numpy(), shards), "part": np.tile(np.arange(shards), len(table)), "shard": whole.ravel()}
    )
