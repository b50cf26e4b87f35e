"""Count the tokens of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; the distinct new ones of a batch are held as one
ragged array of symbols. In each round every sequence applies its lowest-rank
pair, all at once, until no pair of any sequence has a rank; the symbols that
are left are the tokens. Words that were counted before are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame

from cardlake.llm.common import text_or_empty

# The split pattern of the vocabulary; white space is what Unicode calls so.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
# A space before anything but white space always starts a pre-token. Texts with
# no other spaces can be cut at every space.
WORD_START = regex.compile(rf" (?=[^{WHITE}\s])")
OTHER_SPACE = re.compile(r" (?:\s|\Z)")
KNOWN_WORDS = 800_000
FIRST = " "  # marks the first stretch of a text; the others never start with a space
NO_RANK = np.int64(1 << 40)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary in a tokenizer JSON file gives them."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        ids, merges = model["model"]["vocab"], model["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right = (np.array([ids[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.width = np.int64(max(ids.values()) + 1)
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.array([ids[letter] for letter in _byte_letters()], np.int64)
        special = [t["content"] for t in model.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token's text counts as one token."""
        words, fixed = [], []
        for text in texts:
            parts = self.special.split(text) if self.special and self.special.search(text) else [text]
            fixed.append(len(parts) - 1)
            words.append([word for part in parts for word in self._words(part)] if len(parts) > 1 else self._words(text))
        new = {word for word in set().union(*words) if word not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*words)
        self._learn(list(new))
        return [extra + sum(map(self.known.__getitem__, found)) for extra, found in zip(fixed, words)]

    @staticmethod
    def _words(text: str) -> list[str]:
        """Stretches that are tokenised alone, each without the space before it.

        The first stretch has none and is marked by one.
        """
        first, *others = WORD_START.split(text) if OTHER_SPACE.search(text) else text.split(" ")
        if first:
            others.append(FIRST + first)
        return others

    def _learn(self, words: list[str]) -> None:
        tokens = [PRE_TOKEN.findall(w[len(FIRST) :] if w.startswith(FIRST) else " " + w) for w in words]
        distinct = list(set().union(*tokens))
        counts = dict(zip(distinct, self.merge_counts([t.encode("utf-8", "surrogatepass") for t in distinct]).tolist()))
        self.known.update((word, sum(map(counts.__getitem__, found))) for word, found in zip(words, tokens))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge_counts(self, sequences: list[bytes]) -> np.ndarray:
        """The symbols left of each (non-empty) byte sequence after all merges."""
        left = np.array([len(s) for s in sequences], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), left)
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(symbols[:-1], symbols[1:]), NO_RANK)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            left[owner[starts]] = sizes
            active = np.repeat(lowest < NO_RANK, sizes)
            symbols, owner, rank, lowest = symbols[active], owner[active], rank[active], np.repeat(lowest, sizes)[active]
            if not len(symbols):
                break
            merge = rank == lowest
            # In a run of one repeated symbol, every second pair merges.
            if (merge[1:] & merge[:-1]).any():
                place = np.arange(len(merge))
                begins = merge & ~np.concatenate([[False], merge[:-1]])
                merge &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            symbols[merge] = self.merged[rank[merge]]
            kept = ~np.concatenate([[False], merge[:-1]])
            changed = (merge | np.append(merge[1:], False) | np.append(merge[2:], [False, False]))[kept]
            symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
            at = np.flatnonzero(changed)
            following = np.minimum(at + 1, len(symbols) - 1)
            same = (owner[following] == owner[at]) & (following > at)
            rank[at] = np.where(same, self._rank(symbols[at], symbols[following]), NO_RANK)
        return left


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens.

    Whole texts are counted without begin or end tokens. A NULL text counts as
    empty, and an empty text has no tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                counts = counter.count(part.column("text").to_pylist())
                sizes = pa.compute.binary_length(part.column("text")).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_column].alias("doc_id"), text_or_empty(docs, text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
