"""Score how toxic a text is with a linear classifier over character n-grams.

A text is the set of its n-grams of three to five characters, letters in lower
case; spaces, digits and ASCII punctuation all read as spaces, so that words count
with their ends. Every n-gram is scaled by its naive Bayes log-count ratio: how much
more often toxic texts hold it than others. A logistic regression over the
scaled n-grams then weighs them against each other. n-grams share 2^20 hashed
places, which bounds the model whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored, text_or_empty

LENGTHS = range(3, 6)
PLACE_BITS = 20
DOUBT = 3.0


@dataclass
class ToxicityModel:
    """The weight of each hashed n-gram, its log-count ratio included, and the offset of their sum."""

    weights: np.ndarray
    offset: float


def ngrams(text: str, chosen: np.ndarray | None = None) -> np.ndarray:
    """The places of the text's n-grams, each once; with ``chosen`` only those that it marks."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(letters < ord("A"), ord(" "), letters).astype(np.uint64)
    code, found = np.zeros(len(letters) + 1, np.uint64), []
    for length in range(1, min(LENGTHS.stop, len(letters) + 1)):
        code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[length - 1 :] + np.uint64(1)
        if length in LENGTHS:
            places = ((code ^ (code >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - PLACE_BITS)).astype(np.int32)
            found.append(places if chosen is None else places[chosen[places]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each place: the log of its share among toxic texts over its share among others, both smoothed by one.

    A ratio that chance alone would often give (within ``DOUBT`` standard errors of zero) counts as zero.
    """
    counts, totals = [], []
    for label in (1, 0):
        own = [text for text, its in zip(texts, labels) if its == label]
        counts.append(1.0 + np.bincount(np.concatenate(own), minlength=1 << PLACE_BITS))
        totals.append(len(own) + 2)
    ratios = np.log(counts[0] / totals[0]) - np.log(counts[1] / totals[1])
    errors = np.sqrt(1 / counts[0] + 1 / counts[1] - 1 / totals[0] - 1 / totals[1])
    return np.where(np.abs(ratios) > DOUBT * errors, ratios, 0).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 0.05, decay: float = 1e-3) -> ToxicityModel:
    """Fit on texts labelled 1 (toxic) or 0. With one label only, every text gets the score of that label."""
    labels = np.asarray(labels, np.float32)
    share = float(labels.mean()) if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(1 << PLACE_BITS, np.float32), 4.0 if share else -4.0)
    places = [ngrams(text) for text in texts]
    ratios = log_count_ratios(places, labels)
    places = [own[ratios[own] != 0] for own in places]
    weights, offset = np.zeros(len(ratios), np.float32), 0.0
    # Steps shrink with the slopes seen so far at each place, since most n-grams are rare.
    seen, seen_offset = np.full(len(ratios), 1e-6, np.float32), 1e-6
    random = np.random.default_rng(0)
    for _ in range(epochs):
        order = random.permutation(len(places))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            held = np.concatenate([places[i] for i in rows])
            text = np.repeat(np.arange(len(rows)), [len(places[i]) for i in rows])
            sums = np.bincount(text, weights[held] * ratios[held], minlength=len(rows)) + offset
            error = _share(sums) - labels[rows]
            error *= np.where(labels[rows] > 0.5, 0.5 / share, 0.5 / (1 - share)) / len(rows)
            own, where = np.unique(held, return_inverse=True)
            slope = np.bincount(where, error[text] * ratios[held], minlength=len(own)) + decay * weights[own]
            seen[own] += slope**2
            weights[own] -= rate * slope / np.sqrt(seen[own])
            seen_offset += error.sum() ** 2
            offset -= rate * error.sum() / np.sqrt(seen_offset)
    return ToxicityModel(weights * ratios, float(offset))


def _share(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """Each text's score between 0 and 1; a text without any known n-gram gets the share of the offset."""
    chosen = model.weights != 0
    return _share(np.array([model.weights[ngrams(text, chosen)].sum(dtype=np.float64) for text in texts]) + model.offset)


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    sample_rows: int = 1500, longest_text: int = 1 << 15,
) -> ToxicityModel:
    """Train on at most ``sample_rows`` rows per label (0 and 1) with texts of 1 to ``longest_text`` bytes.

    A hash of the id chooses the rows, whatever the size of the tables. Rows
    without text or label are not used; without any row every text is scored as clean.
    """
    marked = labels.select(labels[id_column].alias("doc_id"), labels[label_column].cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text")).where(F.octet_length("text").between(1, longest_text))
    known = stored(texts.select("doc_id").join(marked, "doc_id").distinct(), "toxicity-labels")
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    chosen = stored(known.where("label = 0").orderBy(*order).limit(sample_rows).union(
        known.where("label = 1").orderBy(*order).limit(sample_rows)), "toxicity-sample")
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").select("text", "label").toPandas()
    return train(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, higher is more toxic).

    Whole texts are scored; a NULL text counts as empty, and an empty one gets
    the score of a text in which nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(docs[id_column].alias("doc_id"), text_or_empty(docs, text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rate, f"doc_id {kind}, score double")
