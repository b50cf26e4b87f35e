"""Encode whole texts with a SentencePiece BPE model, exactly, and decode them again.

Encoding does not merge pair by pair. It walks through a word and takes the
longest piece at each position, found with an Aho-Corasick automaton. A piece
may follow another only if merging the text of both gives just these two. If no
piece fits, the walk goes back and takes a shorter one; a bitfield marks the
positions from which no end can be reached, so none is tried twice.

Words are encoded on their own, since no piece of the vocabulary holds a space
mark after another character, and are looked up when they come again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from cardlake.llm.common import text_or_empty

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
KNOWN_WORDS = 300_000
KNOWN_PAIRS = 300_000
OUTPUT_BYTES = 8 << 20


class UnsupportedModel(ValueError):
    """The model uses a feature that word-wise merging cannot reproduce."""


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        if (
            rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or not spec.trainer_spec.byte_fallback or any(p.type == USER_DEFINED for p in spec.pieces)
            or any(MARK in piece.lstrip(MARK) or not pieces.keys() >= set(piece) for piece in pieces)
        ):
            raise UnsupportedModel("only BPE models with byte fallback, plain normalisation and no inner space marks")
        self.ids = pieces
        self.pieces = [p.piece for p in spec.pieces]
        self.scores = {piece: spec.pieces[i].score for piece, i in pieces.items()}
        self.byte_ids = [0] * 256
        self.surfaces = []
        for i, p in enumerate(spec.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
            self.surfaces.append(
                bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                else b"" if p.type == CONTROL
                else spec.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                else p.piece.replace(MARK, " ").encode()
            )
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            if self._merged(piece) == [piece]:  # others are never the result of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {piece: self._shorter(piece) for piece in self.automaton}
        # Merging crosses a gap between two characters only if some piece holds both in a row.
        self.joined = {a + b for piece in pieces for a, b in zip(piece, piece[1:])}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}  # by word
        self.parts: dict[str, bytes] = {}  # by stretch of a word that merging cannot cross

    def _shorter(self, piece: str) -> str | None:
        """The longest usable piece that `piece` starts with, other than itself."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.automaton), None)

    def _merged(self, text: str) -> list[str]:
        """Merge the characters of a short text, best score first and leftmost among equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        pair = (left, right)
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) > KNOWN_PAIRS:
                self.pairs.clear()
            fits = self.pairs[pair] = self._merged(left + right) == [left, right]
        return fits

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose neighbouring characters all occur together in some piece."""
        longest: dict[int, str] = {}
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece  # matches come by their ends, so the last is the longest
        found: list[str] = []
        pairs, shorter = self.pairs, self.shorter
        failed = 0  # a bitfield of positions
        at, size, last, piece = 0, len(text), None, longest[0]
        while at < size:
            while piece is not None:
                if not failed >> (at + len(piece)) & 1:
                    fits = last is None or pairs.get((last, piece))
                    if fits or fits is None and self._fits(last, piece):
                        break
                piece = shorter[piece]
            if piece is not None:
                found.append(piece)
                at += len(piece)
                last, piece = piece, longest.get(at)
            else:
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else None
        return found

    def _part_ids(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            if len(part) > 1:
                ids = [self.ids[piece] for piece in self.split(part)]
            elif part in self.ids:
                ids = [self.ids[part]]
            else:
                ids = [self.byte_ids[b] for b in part.encode("utf-8", "surrogatepass")]
            found = self.parts[part] = array("i", ids).tobytes()
        return found

    def _word_ids(self, word: str) -> bytes:
        """The ids of a word with its space marks, as 32-bit integers."""
        joined = self.joined
        if joined.issuperset(map(add, word, word[1:])):
            return self._part_ids(word)
        cuts = [end for end, pair in enumerate(map(add, word, word[1:]), 1) if pair not in joined]
        return b"".join(self._part_ids(word[start:end]) for start, end in zip([0, *cuts], [*cuts, len(word)]))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without begin and end ids."""
        if not text:
            return np.empty(0, np.int32)
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = _space_led(" " + text)
        else:
            words = text.split(" ")
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
            self.parts.clear()
        for word in words:
            if word not in known:
                known[word] = self._word_ids(MARK + word.replace(" ", MARK))
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid UTF-8 become replacement characters."""
        if not len(ids):
            return ""
        data = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        if self.pieces[ids[0]].startswith(MARK):
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return "".join(_lenient(data))


def _space_led(text: str) -> list[str]:
    """Cut a text that starts with a space before each run of spaces; the first space of each run is left out."""
    words, start = [], 0
    while start < len(text):
        end = start
        while end < len(text) and text[end] == " ":
            end += 1
        end = text.find(" ", end)
        end = len(text) if end < 0 else end
        words.append(text[start + 1 : end])
        start = end
    return words


def _lenient(data: bytes) -> Iterator[str]:
    """Decode UTF-8 with one replacement character for each byte that starts no valid character."""
    at = 0
    while at < len(data):
        for size in (1, 2, 3, 4):
            try:
                yield data[at : at + size].decode()
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            yield "�"
            at += 1


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (array of int), decoded (the text that the ids give).

    Whole texts are encoded without begin and end ids. A NULL text counts as
    empty, and an empty text has no ids.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            start, held, found, texts = 0, 0, [], []
            for row, text in enumerate(batch.column("text")):
                found.append(codec.encode(text.as_py()))
                texts.append(codec.decode(found[-1]))
                held += found[-1].nbytes
                if held > OUTPUT_BYTES or row == batch.num_rows - 1:
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, len(found)), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"]
                    )
                    start, held, found, texts = row + 1, 0, [], []

    rows = docs.select(docs[id_column].alias("doc_id"), text_or_empty(docs, text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(code, f"doc_id {kind}, ids array<int>, decoded string")
