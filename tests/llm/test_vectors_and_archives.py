"""Compare vector search with all scores, and read archives back."""

import hashlib
import io
import math
import random
import zlib

import numpy as np
import pytest

from cardlake.llm.vector_search import quantized, top_k
from cardlake.llm.warc import inflated, mark_revisits, normalise_archives, page_record, read_archives, records_of, write_archives


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 50)])
def test_top_k_equals_all_scores(spark, blocks, monkeypatch):
    monkeypatch.setattr("cardlake.llm.vector_search.QUERY_BLOCK", blocks[0])
    monkeypatch.setattr("cardlake.llm.vector_search.CANDIDATE_BLOCK", blocks[1])
    random.seed(3)
    vectors = [(i, [random.gauss(0, 0.2) for _ in range(20)]) for i in range(300)]
    vectors += [(i, vectors[i % 7][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (420, [1.0, None]), (440, [float("nan")]), (460, [float("inf")])]
    frame = quantized(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    ints = {row["vec_id"]: row["vector"] for row in frame.collect()}
    assert set(ints) == {i for i, _ in vectors}
    assert all(ints[i] == [math.floor(64 * float(np.float32(x))) for x in vector] for i, vector in vectors)
    expected = []
    for query in (i for i in ints if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[query], ints[i])), i) for i in ints if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, top_k(frame.where("vec_id % 20 = 0"), frame).collect())) == sorted(expected)


def test_few_or_no_candidates(spark):
    frame = quantized(spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in top_k(frame.where("vec_id = 0"), frame).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_k(frame.where("vec_id = 0"), frame.where("vec_id = 0")).count() == 0
    assert top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_archives_return_every_page(spark):
    long_page, copies = "<p>é漢 " * 60, (5, 9, 2**60 + 1)
    pages = [(5, "http://a/ü b", long_page), (3, None, long_page), (9, "http://c", long_page), (7, "x\r\ny", "short"), (8, "x", "short"), (1, "e", None), (2, "\n", "\r\n\r\n" * 40), (None, "n", long_page), (2**60 + 1, "l", long_page)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {r["page_id"]: r for r in read_archives(normalise_archives(write_archives(frame, mark_revisits(frame)))).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if page_id in copies else ("response", None))
        assert bytes(row["payload"]) == (b"" if page_id in copies else payload)
    none = frame.limit(0)
    assert read_archives(normalise_archives(write_archives(none, mark_revisits(none)))).count() == 0


def test_streams_of_one_or_many_members():
    records = [page_record(i, "u", bytes([i]) * i * 9999, None, "2024-01-01T00:00:00Z") for i in range(9)]
    pack = lambda data: (lambda c: c.compress(data) + c.flush())(zlib.compressobj(wbits=31))
    for stream in (pack(b"".join(records)), b"".join(map(pack, records))):
        assert list(records_of(inflated(io.BytesIO(stream)))) == records
    with pytest.raises(ValueError):
        list(records_of(inflated(io.BytesIO(pack(records[3][:-9])))))
