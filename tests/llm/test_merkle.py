"""Compare the manifest with one built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from cardlake.llm.merkle import merkle_proofs, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings level by level as (before, after)."""
    ways, levels = [[] for _ in nodes], [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        for i, way in enumerate(ways):
            at = i // 3 ** (len(levels) - 1)
            start = at - at % 3
            way.append(("".join(below[start:at]), "".join(below[at + 1 : start + 3])))
        levels.append([sha("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels[-1][0], ways


def plain_proofs(rows):
    sources = {}
    for doc_id, source, leaf, received in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, doc_id, received))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([row[2] for row in sorted(sources[name])]) for name in names}
    root, outer = plain_tree([trees[name][0] for name in names])
    expected = []
    for name, above in zip(names, outer):
        for (_, _, leaf, doc_id, received), way in zip(sorted(sources[name]), trees[name][1]):
            node = received
            for before, after in way + above:
                node = sha(before + node + after)
            expected.append((doc_id, leaf, trees[name][0], root, "".join(b + a for b, a in way + above), node))
    return expected


def test_equals_plain_tree(spark):
    """Small superblocks give several layers of them."""
    sizes = {None: 1, "": 3, "a": 4, "été": 10, "z": 28, "Z": 2, "hot": 95}
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 7
            leaf = sha(str(doc_id))
            rows.append((doc_id * 2**50 % (2**61 - 1), source, leaf, sha("changed") if doc_id % 5 == 0 else leaf))
    rows += [(None, "a", sha("x"), sha("x")), (7, "a", sha("y"), sha("y")), (7, "a", sha("y"), sha("y"))]
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string").withColumn("place", F.lit("clash")).repartition(4)
    found = merkle_proofs(frame, received_column="received", levels=2)
    found = [tuple(r) for r in found.withColumn("proof", F.lower(F.hex("proof"))).collect()]
    key = lambda row: (row[0] is not None, row[0] or 0, row[1:])
    assert sorted(found, key=key) == sorted(plain_proofs(rows), key=key)


def test_lone_row_and_no_rows(spark):
    frame = spark.createDataFrame([(1, None, None, "é\n")], "doc_id long, source string, lang string, text string")
    digests = frame.select("doc_id", "source", row_digest(*map(F.col, frame.columns)).alias("leaf"))
    leaf = sha("1:1--3:é\n")
    assert [tuple(r) for r in merkle_proofs(digests).collect()] == [(1, leaf, leaf, leaf, b"", leaf)]
    assert merkle_proofs(digests.limit(0)).count() == 0
