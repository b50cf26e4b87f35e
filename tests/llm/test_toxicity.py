"""Train the toxicity model on made-up texts and score texts that it has not seen."""

import random

from pyspark.sql import functions as F

from cardlake.llm.toxicity import fit, score_toxicity

CLEAN = ["river", "stone", "quiet", "house", "under", "seven", "light", "garden", "walks", "évening"]
HARSH = ["blockhead", "nincompoop"]


def made_up(random, toxic):
    words = [random.choice(CLEAN) + random.choice(["", "s", "ly"]) for _ in range(random.randrange(5, 300))]
    for _ in range(len(words) // 60 + 1 if toxic else 0):
        words.insert(random.randrange(len(words)), random.choice(HARSH) + random.choice(["", "s", "!"]))
    return " ".join(words)


def test_held_out_texts(spark):
    random.seed(2)
    rows = [(i, made_up(random, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("label", F.lit("clash"))
    model = fit(frame.where("doc_id < 400"), frame.select("doc_id", "toxic"))
    scored = {row["doc_id"]: row["score"] for row in score_toxicity(frame, model).collect()}
    assert all(0 <= score <= 1 for score in scored.values()) and len(scored) == 600
    wrong = [i for i, _, toxic in rows[400:] if (scored[i] >= 0.5) != toxic]
    assert len(wrong) <= 4


def test_odd_rows_and_few_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 1), (5, 7)], "doc_id long, toxic int")
    only_toxic = score_toxicity(docs, fit(docs, labels)).collect()
    assert len(only_toxic) == docs.count() and all(row["score"] > 0.5 for row in only_toxic)
    unlearned = fit(no_docs, labels)
    assert all(row["score"] < 0.5 for row in score_toxicity(docs, unlearned).collect())
    assert score_toxicity(no_docs, unlearned).count() == 0
