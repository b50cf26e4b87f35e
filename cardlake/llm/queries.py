"""Corpus reports over a folder of tables: each takes ``(spark, root)`` and covers all rows and whole texts.

Rows are split for learning by a checksum of their id: a quarter of the rows is
held out and never learned from. Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import language, quality, toxicity
from cardlake.llm.exact_dedup import exact_dedup
from cardlake.llm.mixing import mix_sources
from cardlake.llm.ngram_join import Similarity, similar_components
from cardlake.llm.pieces import encode_and_decode
from cardlake.llm.sharding import balanced_shards
from cardlake.llm.token_counts import token_counts
from cardlake.llm.vector_search import quantized, top_k
from cardlake.llm.warc import mark_revisits, normalise_archives, read_archives, write_archives
from cardlake.plans.warehouse import read_table

TOKEN_LIMIT = 512
GOOD = 0.7
TOXIC = 0.5
SHARDS = 8


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score, predicted: the quality of each document, learned from the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit(docs.where(~held_out(docs["doc_id"])), labels)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out(scored["doc_id"]).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit: token counts of each document, to plan context lengths."""
    counts = token_counts(read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: how many words of each document the mix takes."""
    mixed = mix_sources(read_table(spark, root, "documents")).documents
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """query_id, rank, vec_id, score: the 20 best matches of every twentieth vector among all others."""
    vectors = quantized(read_table(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_shingles, n_links, component_id: groups of documents that share nine tenths of their word triples."""
    return similar_components(read_table(spark, root, "documents"), Similarity(words=3, percent=90))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, as read back from the pages' web archives."""
    pages = read_table(spark, root, "pages")
    archives = write_archives(pages, mark_revisits(pages))
    return read_archives(normalise_archives(archives)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256: which of equal documents stays."""
    return exact_dedup(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard: shards of nearly equal bytes for training."""
    sharded = balanced_shards(read_table(spark, root, "documents"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score: the main language of each document."""
    docs = read_table(spark, root, "documents")
    labelled = language.identify_languages(docs, language.fit(docs.where(~held_out(docs["doc_id"]))))
    return labelled.select("doc_id", held_out(labelled["doc_id"]).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: digests of each document's piece ids and of the text they give."""
    coded = encode_and_decode(read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how toxic each document is, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs.where(~unseen), labels))
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
