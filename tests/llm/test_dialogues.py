"""Conversation repair against a search through all edits."""

import random
from functools import cache

from shoptide.llm.dialogues import cheapest_edits, examined, repair_conversations, repaired


def searched(codes):
    """Least cost and first edits in the alphabet, by trying every edit everywhere."""

    @cache
    def rest(k, last, inserts):
        found = [(0, "")] if k == len(codes) and last in "-a" else []
        turn = "a" if last == "u" else "u"
        steps = [(5, "I", k, turn, inserts + 1)] if inserts < 2 else []
        if k < len(codes):
            role, mark = codes[k]
            steps.append((2, "D", k + 1, last, 0))
            more = 5 if mark == "~" else 0
            if mark != "!":
                steps.append((1 + more, "R", k + 1, turn, 0))
                if last + role in ("-s", "-u", "su", "ua", "au"):
                    steps.append((more, "K", k + 1, role, 0))
        for cost, edit, at, seen, run in steps:
            more, edits = rest(at, seen, run)
            found.append((cost + more, edit + edits))
        return min(found, default=(1 << 30, ""))

    return rest(0, "-", 0)


def test_cheapest_edits():
    rng = random.Random(11)
    for size in [*range(7)] * 60 + [40]:
        codes = tuple(rng.choice("suuaa-") + rng.choice("....!~") for _ in range(size))
        assert cheapest_edits(codes) == searched(codes), codes


def test_long_conversations():
    assert cheapest_edits(("u!",) * 30_000) == (60_000, "D" * 30_000)
    cost, edits = cheapest_edits(("u.", "a.", "a~") * 5_000)
    assert (cost, edits) == (10_000, "KKD" * 5_000)


def test_faults_are_counted_once():
    # Made-up turns with one fault each, and a gap in their numbers.
    turns = [(1, "system", "Be brief."), (2, "user", "Hi?"), (2, "user", "Hi?"), (3, "assistant", " \n"), (6, "assistant", "Well, ")]
    found = examined(turns)
    assert [found[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 2]
    assert (found["cost"], found["audit"]) == (8, "RRDDD")
    assert repaired([("tool", "a."), ("user", "b.")], "RID") == [{"role": "user", "text": "a."}, {"role": "assistant", "text": ""}]


def test_odd_rows(spark):
    # Made-up turns: nulls in every column, repeated rows, a conversation without turns.
    rows = [(1, None, None, None, 0), (1, 2, "user", "a.", 0), (1, 2, "user", "a.", 0), (1, 3, "assistant", "b.", 0), (None, 1, "user", "c" * 100_000 + ".", 0), (4, 1, "", "d.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    assert set(got) == {1, None, 4, 9}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].cost, got[1].audit) == (0, 1, 1, 4, "DKDK")
    assert [tuple(t) for t in got[1].repaired] == [("user", "a."), ("assistant", "b.")]
    assert (got[9].gaps, got[9].cost, got[9].audit, got[9].repaired) == (0, 0, "", [])
    assert (got[None].cost, got[None].audit, got[4].audit) == (2, "D", "D")
    assert repair_conversations(turns.limit(0)).collect() == []
