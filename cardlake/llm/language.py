"""Label the languages of texts, word by word, and name each text's main language.

The scripts of a word's letters narrow down its languages. Each word is scored
by its letter n-grams under every language that is left; the Viterbi path over
these scores, with a penalty for each switch, labels spans of one language.
The language of most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored, text_or_empty

UNDETERMINED = "und"
WORD = regex.compile(r"\p{L}+")
# First code points of script ranges; a range ends where the next one starts.
SCRIPTS = {
    "Latin": 0x41, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600, "Indic": 0x900,
    "Thai": 0xE00, "Tibetan": 0xF00, "Georgian": 0x10A0, "Hangul Jamo": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780,
    "Latin extended": 0x1E00, "Greek extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400, "Hangul": 0xAC00, "other": 0xD7B0,
}
SCRIPT_STARTS = np.array(list(SCRIPTS.values()))
CELLS = 1 << 16          # n-grams are counted in this many hash cells per language
SWITCH_PENALTY = 8.0
WORD_LIMIT = 4.0         # the most that one word can speak for one language over another
FOREIGN_LETTER = 20.0    # speaks against a language that does not use the letter's script; more than two switches cost
KNOWN_WORDS = 300_000
WORDS_AT_ONCE = 1_000_000


@dataclass
class LanguageModel:
    """``scores``: log-probability of each n-gram cell by language; ``scripts``: which languages use a script."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    known_scores: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self):
        return {"languages": self.languages, "scores": self.scores, "scripts": self.scripts, "known": {}, "known_scores": []}


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram cells (1 to 4 letters, word edges included) of each word, their word's number, and letters' scripts."""
    text = " " + " ".join(words) + " "
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    edge = codes == 32
    owner = np.cumsum(edge) - 1
    cells, owners = [], []
    hashed = np.zeros(len(codes), np.uint64)
    inner = np.zeros(len(codes), np.int64)
    for size in range(1, 5):
        last = len(codes) - size + 1
        hashed = hashed[:last] * np.uint64(0x100000001B3) + codes[size - 1 :]
        # Edges may be the first or last letter of an n-gram, not an inner one.
        inner = inner[:last] + (edge[size - 2 : size - 2 + last] if size > 2 else 0)
        fits = (inner == 0) & ~(edge[:last] & edge[size - 1 :])
        mixed = (hashed ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        cells.append((mixed[fits] >> np.uint64(48)).astype(np.int64))
        owners.append(owner[:last][fits])
    letters = ~edge
    scripts = np.searchsorted(SCRIPT_STARTS, codes[letters], "right") - 1
    return np.concatenate(cells), np.concatenate(owners), np.maximum(scripts, 0), owner[letters]


def train(texts: pd.Series, languages: pd.Series) -> LanguageModel:
    """Count n-grams and scripts of the words of labelled texts."""
    names = sorted(languages.unique())
    counts = np.full((CELLS, len(names)), 0.05)
    scripts = np.zeros((len(SCRIPTS), len(names)))
    for number, name in enumerate(names):
        for text in texts[languages == name]:
            if words := WORD.findall(text):
                cells, _, used, _ = _grams(words)
                counts[:, number] += np.bincount(cells, minlength=CELLS)
                scripts[:, number] += np.bincount(used, minlength=len(SCRIPTS))
    scores = np.log(counts / counts.sum(axis=0))
    return LanguageModel(names, scores.astype(np.float32), scripts > 0.001 * np.maximum(scripts.sum(axis=0), 1))


def _word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """A column per language, and the number of letters."""
    cells, owners, scripts, letters_of = _grams(words)
    count = len(words)
    sums = np.empty((count, len(model.languages)), np.float32)
    excluded = np.empty_like(sums)
    told_apart = model.scripts.any(axis=1)  # scripts that no language uses speak against none
    for number in range(len(model.languages)):
        sums[:, number] = np.bincount(owners, model.scores[cells, number], count)
        excluded[:, number] = np.bincount(letters_of, (told_apart & ~model.scripts[:, number])[scripts], count)
    excluded *= FOREIGN_LETTER
    sums -= excluded
    lengths = np.fromiter(map(len, words), np.float32, count)
    # The limit holds for what n-grams say; a script rules a language out however short the word is.
    excluded -= excluded.min(axis=1, keepdims=True)
    return np.column_stack([np.maximum(sums - sums.max(axis=1, keepdims=True), -WORD_LIMIT) - excluded, lengths])


def _paths(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best language of each word; texts are consecutive stretches of ``scores``, all followed at once."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts longer than each position
    came_from = np.empty(scores.shape, np.uint8)
    same = np.arange(scores.shape[1], dtype=np.uint8)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for at in range(longest):
        live = running[at]
        now = total[:live]
        best = now.argmax(axis=1)
        switched = now[np.arange(live), best][:, None] - SWITCH_PENALTY
        came_from[starts[:live] + at] = np.where(now >= switched, same, best[:, None].astype(np.uint8))
        total[:live] = np.maximum(now, switched) + scores[starts[:live] + at]
    labels = np.empty(len(scores), np.uint8)
    current = total.argmax(axis=1).astype(np.uint8)
    for at in range(longest - 1, -1, -1):
        live = running[at]
        labels[starts[:live] + at] = current[:live]
        current[:live] = came_from[starts[:live] + at, current[:live]]
    return labels


def label_words(model: LanguageModel, texts: list[str]) -> tuple[list[list[str]], np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words, the numbers of words before each text, and every word's language number and letters."""
    words = [WORD.findall(text) for text in texts]
    known = model.known
    if len(known) > KNOWN_WORDS:
        known.clear()
        model.known_scores.clear()
    new = [word for word in set().union(*words) if word not in known]
    if new:
        known.update(zip(new, range(len(known), len(known) + len(new))))
        model.known_scores.append(_word_scores(model, new))
    if len(model.known_scores) > 1:
        model.known_scores[:] = [np.concatenate(model.known_scores)]
    sizes = np.array([len(found) for found in words], np.int64)
    ends = np.cumsum(sizes)
    ids = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
    found = model.known_scores[0][ids] if len(ids) else np.empty((0, len(model.languages) + 1), np.float32)
    scores, letters = found[:, :-1], found[:, -1]
    return words, np.concatenate([[0], ends]), _paths(scores, ends - sizes, sizes), letters


def spans(model: LanguageModel, text: str) -> list[tuple[int, int, str]]:
    """(start, end, language) of the stretches of one language in a text, by character."""
    _, _, labels, _ = label_words(model, [text])
    found: list[tuple[int, int, str]] = []
    for word, label in zip(WORD.finditer(text), labels):
        name = model.languages[label]
        if found and found[-1][2] == name:
            found[-1] = (found[-1][0], word.end(), name)
        else:
            found.append((word.start(), word.end(), name))
    return found


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Each text's language and the share of its letters in spans of that language; ``und`` and 0 without letters."""
    names, shares = [], []
    start = 0
    while start < len(texts):
        stop, held = start, 0
        while stop < len(texts) and (held == 0 or held + len(texts[stop]) < WORDS_AT_ONCE * 5):
            held += len(texts[stop]) + 1
            stop += 1
        _, bounds, labels, letters = label_words(model, texts[start:stop])
        count, kinds = stop - start, len(model.languages)
        owner = np.repeat(np.arange(count), np.diff(bounds))
        by_language = np.bincount(owner * kinds + labels, letters, count * kinds).reshape(count, kinds)
        total = by_language.sum(axis=1)
        names += [model.languages[best] if letters_of else UNDETERMINED for best, letters_of in zip(by_language.argmax(axis=1), total)]
        shares.append(by_language.max(axis=1) / np.maximum(total, 1))
        start = stop
    return names, np.concatenate(shares) if shares else np.empty(0)


def fit(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", sample_texts: int = 500, longest_text: int = 1 << 15
) -> LanguageModel:
    """Train on at most ``sample_texts`` distinct texts per language, each of at most ``longest_text`` characters.

    The texts are chosen by a hash; only hashes are sorted. Rows without text or
    language are not used. Without any, nothing can be predicted but ``und``.
    """
    rows = labelled.select(labelled[text_column].alias("text"), labelled[language_column].alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED) & F.char_length("text").between(1, longest_text))
    rows = rows.withColumn("order", F.xxhash64("text"))
    keys = stored(rows.select("lang", "order").distinct(), "language-keys")
    names = [row[0] for row in keys.select("lang").distinct().orderBy("lang").collect()]
    if not names:
        return train(pd.Series([""]), pd.Series([UNDETERMINED]))
    chosen = reduce(DataFrame.union, [keys.where(F.col("lang") == name).orderBy("order").limit(sample_texts) for name in names])
    texts = rows.join(F.broadcast(stored(chosen, "language-sample")), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))
    sample = texts.orderBy("lang", "order").select("text", "lang").toPandas()
    return train(sample["text"], sample["lang"])


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score.

    Every whole text is labelled. ``score`` is the share of letters in spans of
    the predicted language. A text that is NULL or has no letter is ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = predict(shared.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(shares, pa.float64())], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(docs[id_column].alias("doc_id"), text_or_empty(docs, text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")
