"""Repaired conversations follow the cheapest edits of an exhaustive search."""

import hashlib
import random
from functools import lru_cache

import pytest

from tidewater.llm.conversations import cheapest_edits, digests, repaired

SCHEMA = "turn long, role string, text string, conv_id string, audit string"


def exhaustive(turns):
    """Cheapest edits by trying all, up to two inserted turns in a row."""
    wanted = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(at, last, inserted):
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def way(cost, letter, at, last, inserted=0):
            more, letters = rest(at, last, inserted)
            ways.append((cost + more, letter + letters))

        if inserted < 2:
            way(3, "I", at, wanted[last], inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            way(4, "D", at + 1, last)
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                way(3 + extra, "R", at + 1, wanted[last])
                if initial == wanted[last] or (initial == "s" and last == ""):
                    way(extra, "K", at + 1, initial)
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 11, 12, 13, 24, 50])
def test_edits_equal_an_exhaustive_search(length):
    rnd = random.Random(length)
    for _ in range(60 if length < 20 else 8):
        turns = tuple((rnd.choice(["s", "u", "u", "a", "a", "t", ""]), rnd.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(length))
        assert cheapest_edits(turns) == exhaustive(turns), turns


# Made-up chat turns.
CHATS = [
    (1, "user", "How far is it?", "good"), (2, "assistant", "Two miles.", "good"),
    (1, "user", "Any news?", "doubled"), (1, "user", "Any news?", "doubled"), (4, "assistant", "None. \n", "doubled"),
    (None, "system", "Be brief.", "odd"), (3, None, None, "odd"), (3, "tool", "It is 5 o'clock", "odd"), (9, "user", "Thanks!", "odd"),
    (1, "assistant", "", "blank"), (2, "user", None, "blank"),
    (1, "user", "No id?", None), (2, "assistant", "word " * 200_000 + ".", None),
]


def test_repaired_turns_and_diagnosis(spark):
    diagnosis, turns = repaired(spark.createDataFrame([(*row, "own column") for row in CHATS], SCHEMA))
    found = {r["conv_id"]: r for r in diagnosis.collect()}
    assert {c: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for c, r in found.items()} == {
        "good": (0, 0, 0, 0, 0, 0, "KK"), "doubled": (2, 0, 1, 0, 1, 4, "KDK"), "odd": (5, 1, 0, 1, 3, 11, "KDDKI"),
        "blank": (0, 2, 0, 0, 0, 8, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    kept = {}
    for r in turns.orderBy("conv_id", "position").collect():
        kept.setdefault(r["conv_id"], []).append((r["position"], r["role"], r["text"]))
    assert kept["odd"] == [(1, "system", "Be brief."), (2, "user", "Thanks!"), (3, "assistant", "")]
    assert kept["doubled"] == [(1, "user", "Any news?"), (2, "assistant", "None. \n")] and "blank" not in kept
    sums = {r["conv_id"]: r["sha256"] for r in digests(turns).collect()}
    assert sums == {c: hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in rows).encode()).hexdigest() for c, rows in kept.items()}


def test_empty_table(spark):
    diagnosis, turns = repaired(spark.createDataFrame([], SCHEMA))
    assert diagnosis.collect() == [] and turns.collect() == [] and digests(turns).collect() == []
