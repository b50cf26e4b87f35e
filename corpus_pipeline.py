"""Prepare a corpus for training: from raw documents to piece ids in five stages.

Each stage takes the documents that the one before it kept and is written to
Parquet before the next one starts, so a failed run loses one stage at most. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import language
from cardlake.llm.common import join_few, stored
from cardlake.llm.exact_dedup import exact_dedup
from cardlake.llm.mixing import mix_sources, mixed_texts
from cardlake.llm.ngram_join import similar_components
from cardlake.llm.pieces import encode_and_decode
from cardlake.plans.warehouse import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; only the short list of ids is moved."""
    return join_few(docs, stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter."""
    labelled = language.identify_languages(docs, language.fit(docs))
    return _without(docs, labelled.where(F.col("lang_pred") == language.UNDETERMINED))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return _without(docs, exact_dedup(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return _without(docs, similar_components(docs, count_links=False).where("component_id <> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out words, by blocks, so that the sources reach their target weights.

    A document comes whole as often as the mix takes all of its words, and once more
    with the words that are taken again. Documents without words come once.
    """
    measured = docs.withColumn("_length", F.char_length("text"))
    mixed = mixed_texts(measured, mix_sources(docs))
    length = F.char_length("text")
    return mixed.withColumn("n_chars", F.when(length < F.col("_length"), length).otherwise(F.col("n_chars"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, and the text that they decode to."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", drop_unreadable),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
