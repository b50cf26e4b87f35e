"""Compare the conversation repair with a plain recursive search. All turns are made up for the test."""

import hashlib
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from cardlake.llm import conversations
from cardlake.llm.conversations import repair_conversations, summarise_repairs

SPACE = " \t\n\x0b\x0c\r"


def plain_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(turns, faults):
    """The least (cost, edits) from each turn on, found backwards."""

    @cache
    def rest(i, ending, inserted):
        ways = []
        if i == len(turns) and ending in ("", "a"):
            ways.append((0, ""))
        following = "a" if ending == "u" else "u"
        steps = [(3, "I", following, i, inserted + 1)] if inserted < 3 else []
        if i < len(turns):
            extra = 3 if faults[i] == "truncated" else 0
            steps.append((4, "D", ending, i + 1, 0))
            if faults[i] not in ("blank", "duplicate"):
                steps.append((3 + extra, "R", following, i + 1, 0))
                initial = turns[i][1][:1]
                if initial == following or (initial == "s" and ending == ""):
                    steps.append((extra, "K", initial, i + 1, 0))
        for cost, edit, after, where, inserts in steps:
            tail = rest(where, after, inserts)
            if tail:
                ways.append((cost + tail[0], edit + tail[1]))
        return min(ways, default=None)

    return rest(0, "", 0)


def plain_summary(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults = plain_faults(turns)
    cost, edits = plain_repair(tuple(turns), tuple(faults))
    lines, ending, rows = [], "", iter(turns)
    for edit in edits:
        following = "assistant" if ending == "u" else "user"
        role, text = (following, "") if edit == "I" else next(rows)[1:]
        if edit != "D":
            role = following if edit == "R" else role
            lines.append(f"{role}:{text}")
            ending = role[:1]
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [t[1][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    random.seed(5)
    rows = []
    for conversation in range(700):
        for _ in range(random.randrange(1, 9)):
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = random.choice(["yes.", "no!", "well", "and so on ...", "", " \n", "été?", "cut off here"]) + random.choice(["", "", " "])
            rows.append((conversation, random.choice([None, *range(12)]), role, text))
    return rows


@pytest.mark.parametrize("spilled", [conversations.SPILLED_BYTES, 250])
def test_equals_recursive_search(turns, spilled, monkeypatch):
    """Also with notes that are spilled after a few rows."""
    monkeypatch.setattr(conversations, "SPILLED_BYTES", spilled)
    monkeypatch.setattr(conversations, "FRAME_BYTES", 2000)
    for conversation in range(700):
        own = sorted(((t, r, x) for c, t, r, x in turns if c == conversation), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        given = [("c", None if t is None else str(t), r, x, f) for (t, r, x), f in zip(own, plain_faults(own))]
        summary = conversations._summary("c", ((c, *rest[1:]) for c, *rest in conversations._repaired(iter(given))))
        assert summary[1:] == plain_summary(own), own


def test_all_conversations_at_once(spark, turns):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash")).repartition(5)
    found = {row[0]: tuple(row)[1:] for row in summarise_repairs(repair_conversations(frame)).collect()}
    grouped = {}
    for conversation, *turn in turns:
        grouped.setdefault(conversation, []).append(tuple(turn))
    assert found == {conversation: plain_summary(own) for conversation, own in grouped.items()}


def test_repaired_rows_and_nulls(spark):
    rows = [(1, 0, "user", "Hello."), (1, 2, None, "Hi."), (None, None, "assistant", None), (9007199254740993, 1, "user", "Why?")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(repair_conversations(frame).collect(), key=lambda r: (r["conv_id"] or 0, r["place"]))
    assert [(r["conv_id"], r["turn"], r["edit"], r["fault"], r["role"], r["text"]) for r in found] == [
        (None, None, "D", "blank", "assistant", ""),
        (1, 0, "K", None, "user", "Hello."), (1, 2, "R", None, "assistant", "Hi."),
        (9007199254740993, 1, "K", None, "user", "Why?"), (9007199254740993, None, "I", None, "assistant", ""),
    ]
    assert repair_conversations(frame.limit(0)).count() == 0 == summarise_repairs(repair_conversations(frame.limit(0))).count()
