"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns may be kept, given another role, deleted
or inserted. The rows of a conversation stream through one task in the order of
their turns; a shortest-path search carries the cheapest edits for each role that
the repaired part may end with from one Arrow batch to the next. Which edit led
where is kept for every row until the conversation ends; of long conversations,
these notes and the rows are spilled to a file of the task, so memory stays
bounded whatever a conversation's length.
"""

from __future__ import annotations

import hashlib
import io
import pickle
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import stored, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Edits, and what each costs. Keeping is free; a truncated turn that stays costs extra.
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# What the repaired part ends with so far, as the initial of its last role.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: "", ASSISTANT: "", USER: INSERT, SYSTEM: INSERT * 2}
# An ending that costs this much more than another can't win it back: any later part fits
# the other ending after one deletion and at most two insertions.
HOPELESS = 11

SPILLED_BYTES = 32 << 20
FRAME_BYTES = 8 << 20

REPAIRED = "conversation string, place long, turn string, edit string, fault string, given_role string, role string, text string"
SUMMARY = "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, repaired_sha256 string"


def repair_conversations(
    turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per turn, inserted ones included: conv_id, place, turn, edit, fault, given_role, role, text.

    ``place`` numbers a conversation's rows from 0. ``edit`` is K (kept), R (other
    role), D (deleted) or I (inserted with an empty text); without the rows marked D,
    role and text are the repaired conversation. Of equally cheap repairs, the one
    whose edits come first in ASCII order is taken.

    ``fault`` is the first that holds of: blank, duplicate (role and text came
    before), truncated (the last character is not one of ``.!?``). Blank and duplicate
    turns are always deleted. Rows are ordered by turn, NULLs first, then by role and
    text. A NULL role or text counts as empty; rows with a NULL conversation id form
    one conversation. An empty table gives an empty result.
    """
    rows = turns.select(
        turns[conversation_column].alias("conversation"), turns[turn_column].alias("turn"),
        text_or_empty(turns, role_column).alias("role"), text_or_empty(turns, text_column).alias("text"),
    )
    content = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    came = F.struct("turn")  # a NULL field sorts first, as in the order of turns
    repeated = stored(
        rows.groupBy("conversation", content.alias("content")).agg(F.min(came).alias("first"), F.count("*").alias("copies")).where("copies > 1"),
        "repeated-turns",
    )
    same = rows["conversation"].eqNullSafe(repeated["conversation"]) & (content == repeated["content"])
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", BLANK).when(repeated["first"] < F.struct(rows["turn"]), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    marked = rows.join(repeated, same, "left").select(
        rows["conversation"].cast("string").alias("conversation"), rows["turn"], "role", "text", fault.alias("fault")
    )
    ordered = marked.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    repaired = ordered.withColumn("turn", F.col("turn").cast("string")).mapInPandas(_repair, REPAIRED)
    return repaired.select(
        F.col("conversation").cast(rows.schema["conversation"].dataType).alias("conv_id"), "place",
        F.col("turn").cast(rows.schema["turn"].dataType), "edit", "fault", "given_role", "role", "text",
    )


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits, repaired_sha256.

    ``repaired`` is the result of ``repair_conversations`` itself, whose rows come in
    order. ``gaps`` counts the integers missing between the smallest and the largest
    turn, ``illegal`` the neighbouring turns as given whose roles do not follow each
    other. The digest covers the repaired ``role:text`` entries, joined by line feeds.
    """
    kind = repaired.schema["conv_id"].dataType
    texts = repaired.withColumns({"conversation": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")})
    summary = texts.select("conversation", "turn", "edit", "fault", "given_role", "role", "text").mapInPandas(_summarise, SUMMARY)
    return summary.withColumn("conversation", F.col("conversation").cast(kind)).withColumnRenamed("conversation", "conv_id")


@cache
def advance(endings: tuple, initial: str, fault: str | None) -> tuple[tuple, dict]:
    """Take one more turn into account.

    ``endings`` holds (ending, cost above the cheapest, place of its edits in ASCII
    order). Returns the new endings, and for each of them the ending before and the
    edits since. There are only a few different arguments, so the results are kept.
    """
    best: dict[str, tuple] = {}
    for before, cost, place in endings:
        ending, inserted = before, ""
        for _ in range(3):
            ways = [(DELETE, ending)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((RENAME, NEXT[ending]))
                if initial == NEXT[ending] or (initial == SYSTEM and ending == START):
                    ways.append((KEEP, initial))
            for edit, after in ways:
                stays = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
                way = (cost + len(inserted) * COSTS[INSERT] + COSTS[edit] + stays, place, inserted + edit, before)
                best[after] = min(best.get(after, way), way)
            ending, inserted = NEXT[ending], inserted + INSERT
    cheapest = min(way[0] for way in best.values())
    alive = {after: way for after, way in best.items() if way[0] - cheapest < HOPELESS}
    in_order = sorted(alive, key=lambda after: alive[after][1:3])
    return (
        tuple((after, alive[after][0] - cheapest, place) for place, after in enumerate(in_order)),
        {after: (way[3], way[2]) for after, way in alive.items()},
    )


class _Notes:
    """A conversation's rows and the search's notes on them, in blocks that are spilled when they grow."""

    def __init__(self) -> None:
        self.rows, self.steps, self.size = [], [], 0
        self.file, self.blocks = None, []

    def add(self, row: tuple, step: dict) -> None:
        self.rows.append(row)
        self.steps.append(step)
        self.size += 100 + len(row[2]) + len(row[3])
        if self.size > SPILLED_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.blocks.append((self._write(self.rows), self._write(self.steps)))
            self.rows, self.steps, self.size = [], [], 0

    def _write(self, values: list) -> int:
        start = self.file.seek(0, io.SEEK_END)
        pickle.dump(values, self.file, pickle.HIGHEST_PROTOCOL)
        return start

    def _read(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def edited(self, ending: str) -> Iterator[tuple[tuple, str]]:
        """Each row with its edits, on the way that leads to ``ending``."""
        edits, ending = _backwards(self.steps, ending)
        chosen = []
        for rows, steps in reversed(self.blocks):
            earlier, ending = _backwards(self._read(steps), ending)
            chosen.append((rows, self._write(earlier)))
        for rows, own in reversed(chosen):
            yield from zip(self._read(rows), self._read(own))
        yield from zip(self.rows, edits)
        if self.file:
            self.file.close()


def _backwards(steps: list[dict], ending: str) -> tuple[list[str], str]:
    edits = []
    for step in reversed(steps):
        ending, edit = step[ending]
        edits.append(edit)
    return edits[::-1], ending


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*(frame[name].tolist() for name in frame.columns))


def _framed(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1])
        if size > FRAME_BYTES:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _framed((row for _, turns in groupby(_rows(frames), itemgetter(0)) for row in _repaired(turns)), _names(REPAIRED))


def _repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    endings, notes, previous = ((START, 0, 0),), _Notes(), None
    for row in turns:
        conversation, turn, role, text, fault = row
        if row[:4] == previous and fault != BLANK:
            fault = DUPLICATE
        previous = row[:4]
        endings, step = advance(endings, role[:1], fault)
        notes.add((conversation, turn, role, text, fault), step)
    cost = {ending: extra + len(CLOSING[ending]) * COSTS[INSERT] for ending, extra, _ in endings}
    last = min(endings, key=lambda end: (cost[end[0]], end[2]))[0]
    place, ending = 0, START
    for (_, turn, role, text, fault), edits in notes.edited(last):
        for edit in edits:
            if edit == INSERT:
                ending = NEXT[ending]
                yield conversation, place, None, edit, None, None, ROLES[ending], ""
            else:
                if edit != DELETE:
                    ending = role[:1] if edit == KEEP else NEXT[ending]
                yield conversation, place, turn, edit, fault, role, ROLES[ending] if edit == RENAME else role, text
            place += 1
    for edit in CLOSING[last]:
        ending = NEXT[ending]
        yield conversation, place, None, edit, None, None, ROLES[ending], ""
        place += 1


def _summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _framed((_summary(conversation, turns) for conversation, turns in groupby(_rows(frames), itemgetter(0))), _names(SUMMARY))


def _summary(conversation: str | None, turns: Iterator[tuple]) -> tuple:
    faults, cost, illegal = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0
    edits, digest, joint = io.StringIO(), hashlib.sha256(), b""
    before = first = latest = None
    distinct = 0
    for _, turn, edit, fault, given_role, role, text in turns:
        edits.write(edit)
        cost += COSTS[edit]
        if edit != DELETE:
            digest.update(joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            joint = b"\n"
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + given_role[:1] not in ("su", "ua", "au")
        before = given_role[:1]
        if turn is not None and turn != latest:
            first, latest, distinct = first if distinct else turn, turn, distinct + 1
    gaps = int(latest) - int(first) + 1 - distinct if distinct else 0
    return conversation, gaps, *faults.values(), illegal, cost, edits.getvalue(), digest.hexdigest()
