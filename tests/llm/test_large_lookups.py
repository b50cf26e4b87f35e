"""Lookups too large to be shipped give the same rows, and keep most other rows out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from cardlake.llm import common
from cardlake.llm.common import join_few, may_match, stored
from cardlake.llm.ngram_join import similar_components


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookups_give_the_same_rows(spark, monkeypatch, how):
    ids = spark.range(-500, 4000).withColumn("id", F.when(F.col("id") != 7, F.col("id")))
    df = ids.select("id", F.concat(F.lit("text "), "id").alias("text"))
    found = spark.range(0, 4000, 9).select("id") if how == "left_anti" else spark.range(0, 4000, 9).select("id", (F.col("id") * 2).alias("value"))
    lookup = stored(found, "lookup")
    small = sorted(map(tuple, join_few(df, lookup, "id", how).collect()), key=repr)
    monkeypatch.setattr(common, "SHIPPED_ROWS", 10)
    assert sorted(map(tuple, join_few(df, lookup, "id", how).collect()), key=repr) == small
    assert {"inner": 445, "left": 4500, "left_anti": 4055}[how] == len(small)


def test_the_bitmap_lets_few_other_rows_through(spark):
    marked = may_match(spark.range(200_000), spark.range(0, 200_000, 100), "id", "passes")
    assert marked.where("id % 100 = 0 AND NOT passes").count() == 0
    assert marked.where("passes").count() < 2_020


def test_similar_documents_with_large_lookups(docs, monkeypatch):
    expected = sorted(map(tuple, similar_components(docs).select("doc_id", "n_shingles", "component_id").collect()))
    monkeypatch.setattr(common, "SHIPPED_ROWS", 3)
    assert sorted(map(tuple, similar_components(docs).select("doc_id", "n_shingles", "component_id").collect())) == expected
