"""Score the quality of whole texts with a small convolutional network over bytes.

Learned filters look at overlapping chunks of bytes, from the first to the last
byte of a text. A chunk's input is its bytes and whether it comes again a few
bytes later, as in text that repeats words. Each filter's strongest response in
the text is kept, and the responses are combined into one probability.

Applying a filter to a byte is a table look-up, so all of it runs in numpy on
whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import shipped_if_small, stored, text_or_empty

CHUNK, STEP = 8, 4
FILTERS = 12
ECHO_LAGS = range(2, 25)
BYTES_AT_ONCE = 4 << 20


@dataclass
class QualityModel:
    """``filters``: weight of each byte value at each place of a chunk; ``echo``: that of a chunk that comes again."""

    filters: np.ndarray  # (CHUNK, 256, FILTERS)
    echo: np.ndarray     # (FILTERS,)
    bias: np.ndarray     # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    offset: float


def _chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of each chunk, whether it comes again, first chunk of each text).

    Each text is followed by at least one chunk's length of NUL bytes, so all its
    bytes are in a chunk and none is shared with another text.
    """
    room = [len(t) + CHUNK + -len(t) % STEP for t in texts]
    data = np.frombuffer(b"".join(t.ljust(size, b"\0") for t, size in zip(texts, room)) + bytes(64), np.uint8)
    count = (len(data) - 64) // STEP
    chunks = np.ndarray((count, CHUNK), np.uint8, data, strides=(STEP, 1))
    words = lambda lag: np.ndarray((count,), np.uint64, data, offset=lag, strides=(STEP,))
    again = np.zeros(count, bool)
    for lag in ECHO_LAGS:
        same = words(0) == words(lag)
        again |= same & (words(8) == words(lag + 8))
    again &= words(0) != 0
    return chunks, again, np.cumsum([0, *room[:-1]]) // STEP


def _responses(model: QualityModel, chunks: np.ndarray, again: np.ndarray) -> np.ndarray:
    found = model.filters[0].take(chunks[:, 0], axis=0)
    for place in range(1, CHUNK):
        found += model.filters[place].take(chunks[:, place], axis=0)
    found[again] += model.echo
    return found


def _pooled(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    chunks, again, starts = _chunks(texts)
    return np.maximum(np.maximum.reduceat(_responses(model, chunks, again), starts, axis=0) + model.bias, 0)


def score(model: QualityModel, texts: list[str]) -> np.ndarray:
    """The probability that each text is of good quality."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    scores, start = [np.empty(0)], 0
    while start < len(encoded):
        stop, held = start, 0
        while stop < len(encoded) and (held == 0 or held + len(encoded[stop]) < BYTES_AT_ONCE):
            held += len(encoded[stop]) + 1
            stop += 1
        scores.append(1 / (1 + np.exp(-(_pooled(model, encoded[start:stop]) @ model.weights + model.offset).astype(np.float64))))
        start = stop
    return np.concatenate(scores)


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Fit the network by gradient descent (Adam); both classes weigh the same."""
    random = np.random.default_rng(seed)
    shapes = [(CHUNK, 256, FILTERS), (FILTERS,), (FILTERS,), (FILTERS,), (1,)]
    values = [random.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
    values[3] = np.where(np.arange(FILTERS) % 2, 0.3, -0.3).astype(np.float32)
    labels = np.asarray(labels, np.float32)
    share = labels.mean() if len(labels) else 0.5
    if not 0 < share < 1:  # nothing to tell apart
        return QualityModel(values[0] * 0, values[1] * 0, values[2] * 0, values[3], float(share > 0.5 or not len(labels)))
    prepared = [t.encode("utf-8", "surrogatepass") for t in texts]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    rounds = 0
    for epoch in range(epochs):
        order = random.permutation(len(prepared))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            rounds += 1
            for value, (mean, square), slope in zip(values, moments, _slopes(values, [prepared[i] for i in rows], labels[rows], share)):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                step = rate * (1 - epoch / epochs)
                value -= step * (mean / (1 - 0.9**rounds)) / (np.sqrt(square / (1 - 0.999**rounds)) + 1e-6)
    return QualityModel(*values[:4], float(values[4][0]))


def _slopes(values: list[np.ndarray], texts: list[bytes], labels: np.ndarray, share: float) -> list[np.ndarray]:
    """The gradient of the loss; only the strongest chunk of each filter and text takes part."""
    model = QualityModel(*values[:4], float(values[4][0]))
    chunks, again, starts = _chunks(texts)
    found = _responses(model, chunks, again)
    ends = np.append(starts[1:], len(chunks))
    strongest = np.array([found[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
    places = np.arange(FILTERS)
    response = found[strongest, places] + model.bias
    pooled = np.maximum(response, 0)
    guess = 1 / (1 + np.exp(-(pooled @ model.weights + model.offset)))
    error = (guess - labels) * np.where(labels > 0.5, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    inner = error[:, None] * model.weights * (response > 0)
    filters = np.zeros_like(model.filters)
    for place in range(CHUNK):
        np.add.at(filters[place], (chunks[strongest, place], places[None, :]), inner)
    return [filters, (inner * again[strongest]).sum(axis=0), inner.sum(axis=0), pooled.T @ error, np.array([error.sum()])]


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    sample_rows: int = 1200, longest_text: int = 1 << 15,
) -> QualityModel:
    """Train on at most ``sample_rows`` rows per label (0 and 1) with texts of at most ``longest_text`` bytes.

    The rows are chosen by a hash of their id; rows without text or label are
    not used. The bounds hold for any size of the tables.
    """
    marked = labels.select(labels[id_column].alias("doc_id"), labels[label_column].cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text")).where(F.octet_length("text").between(1, longest_text))
    hashed = stored(texts.select("doc_id", F.xxhash64("doc_id").alias("order")).join(marked, "doc_id"), "quality-order")
    chosen = [hashed.where(F.col("label") == label).orderBy("order", "doc_id").limit(sample_rows) for label in (0, 1)]
    chosen = stored(chosen[0].union(chosen[1]).distinct(), "quality-sample")
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy("order", "doc_id").select("text", "label").toPandas()
    return train(sample["text"].tolist(), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, higher is better).

    Whole texts are scored. A NULL text counts as empty; empty texts get the
    score of a text without any trait.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(docs[id_column].alias("doc_id"), text_or_empty(docs, text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rate, f"doc_id {kind}, score double")
