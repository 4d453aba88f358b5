"""Repair conversations whose turns are lost, doubled, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant
turns in pairs, or no turn at all. Its edits are the cheapest way through a
lattice: a node is a number of turns read and the role written last, and an arc
keeps, reroles, deletes or inserts a turn at an integer cost. The auction
algorithm for shortest paths finds it. A path grows from the start along arcs
that are tight, which means that the prices of their ends differ by their cost.
At a node without a tight arc it raises the node's price to the cheapest way on
and steps back. Prices never exceed the true remaining cost, so once the path
has arrived it is cheapest; as it takes the first tight arc by letter, it is
also the first of all cheapest ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import materialize

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3

#: What was written last: nothing, or a system, user or assistant turn; and the turn to write next after each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Edits that complete a conversation after its last turn, and their cost.
ENDINGS = ("", "II", "I", "")
END_COSTS = tuple(INSERT * len(edits) for edits in ENDINGS)

#: Turns that the auction handles at once: its time grows with the square of a stretch.
STRETCH = 12

FAULTS = ("blank", "duplicate", "truncated")


def written(state: int, initial: str) -> int | None:
    """The state after a turn with this initial is kept, or None if it can't stand here."""
    role = INITIALS.get(initial)
    return role if role == NEXT[state] or (role == SYSTEM and state == NOTHING) else None


def arcs(turns: list[tuple[str, str]], node: tuple[int, int]) -> Iterator[tuple[int, str, tuple[int, int]]]:
    """Cost, letter and end of each arc that leaves a node; a turn is its role's initial and its fault."""
    at, state = node
    initial, fault = turns[at]
    yield DELETE, "D", (at + 1, state)
    yield INSERT, "I", (at, NEXT[state])
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        yield REROLE + extra, "R", (at + 1, NEXT[state])
        kept = written(state, initial)
        if kept is not None:
            yield KEEP + extra, "K", (at + 1, kept)


def auction(turns: list[tuple[str, str]], start: int, prices: dict[tuple[int, int], int]) -> tuple[int, str, int]:
    """Cost, edits and last state of the cheapest path over the turns; ``prices`` has those of all ends, and is kept."""
    path, edits = [(0, start)], []
    while path[-1][0] < len(turns):
        node = path[-1]
        least, letter, end = min((cost + prices.get(end, 0), letter, end) for cost, letter, end in arcs(turns, node))
        if prices.get(node, 0) < least:
            prices[node] = least
            if edits:
                path.pop()
                edits.pop()
        else:
            path.append(end)
            edits.append(letter)
    return prices.get((0, start), 0), "".join(edits), path[-1][1]


@lru_cache(maxsize=1 << 14)
def stretch_edits(turns: tuple[tuple[str, str], ...], onward: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """The auction's result from each state, given the cost that is left after the stretch by last state."""
    prices = {(len(turns), state): price for state, price in enumerate(onward)}
    return [auction(list(turns), state, prices) for state in range(4)]


def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equal ones the first in alphabetical order.

    Long conversations are solved stretch by stretch from their end. Each
    stretch is solved from every state, with what is left after it as its final
    prices, and the stretches are then joined from the start. Final prices
    count from the lowest, as the auction climbs to them in small steps.
    """
    onward, solved, paid = END_COSTS, [], 0
    for at in reversed(range(0, len(turns), STRETCH)):
        low = min(onward)
        paid += low
        solved.append(stretch_edits(turns[at : at + STRETCH], tuple(cost - low for cost in onward)))
        onward = [cost for cost, _, _ in solved[-1]]
    state, edits = NOTHING, []
    for paths in reversed(solved):
        _, letters, state = paths[state]
        edits.append(letters)
    return paid + onward[NOTHING], "".join(edits) + ENDINGS[state]


def judged_turns(turns: DataFrame) -> DataFrame:
    """The turns with their first fault: blank, duplicate (role and text seen earlier) or truncated (no end mark)."""
    text = F.col("text")
    rows = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(seen)).withColumn(
        "fault", F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


ORDER = ("role", "text", "copy")


def _diagnosed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order; only two short texts per turn are held."""
    def summary(conv: object, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
        known = [n for n in numbers if n is not None]
        pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:], strict=False)]
        cost, audit = cheapest_edits(tuple(turns))
        return {"conv_id": conv, "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
                **{fault: sum(f == fault for _, f in turns) for fault in FAULTS},
                "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs), "cost": cost, "audit": audit}

    current, numbers, turns = None, [], []
    for batch in batches:
        done = []
        for conv, number, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns and conv != current:
                done.append(summary(current, numbers, turns))
                numbers, turns = [], []
            current = conv
            numbers.append(number)
            turns.append((initial, fault or ""))
        yield pa.RecordBatch.from_pylist(done, schema)
    if turns:
        yield pa.RecordBatch.from_pylist([summary(current, numbers, turns)], schema)


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns."""
    conv, audit, at, position, state = None, "", 0, 0, NOTHING

    def inserted() -> Iterator[dict]:
        nonlocal at, position, state
        while audit[at : at + 1] == "I":
            at, position, state = at + 1, position + 1, NEXT[state]
            yield {"conv_id": conv, "position": position, "role": ROLES[state], "text": ""}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                done.extend(inserted())
                conv, audit, at, position, state = row["conv_id"], row["audit"], 0, 0, NOTHING
                continue
            done.extend(inserted())
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            state = NEXT[state] if edit == "R" else written(state, row["role"][:1])
            position += 1
            done.append({"conv_id": conv, "position": position, "role": ROLES[state] if edit == "R" else row["role"], "text": row["text"]})
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist(list(inserted()), schema)


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Diagnosis and repaired turns of conversations (columns conv_id, turn, role, text).

    The diagnosis has a row per conversation: gaps (missing turn numbers), the
    turns by first fault (blank, duplicate, truncated), illegal (neighbours
    other than system-user, user-assistant and assistant-user), the cost of the
    cheapest edits and their letters as audit: K keep, R give the other role, D
    delete, I insert an empty turn. The repaired turns have conv_id, position
    (from 1), role and text, and each task holds its conversations in order.

    Turns go by number, nulls first, and equal numbers by role and text. Null
    roles and texts are empty ones. A null conv_id is a conversation of its
    own. Repeated rows are duplicates. Other columns are ignored, and empty
    tables give empty results. A conversation streams through one task, which
    keeps its initials and faults but not its texts.
    """
    rows = materialize(judged_turns(turns))
    ident = rows.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", *FAULTS, "illegal", "cost"))
    numbered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *ORDER)
    diagnosis = materialize(_mapped(
        numbered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"), _diagnosed,
        f"conv_id {ident}, {counts}, audit string"))
    both = rows.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", *ORDER).unionByName(
        diagnosis.select("conv_id", "audit"), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), *ORDER)
    return diagnosis, _mapped(both, _edited, f"conv_id {ident}, position long, role string, text string")


def _mapped(rows: DataFrame, function, schema: str) -> DataFrame:
    """mapInArrow with a function that also gets the Arrow schema of its result."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(lambda batches: function(batches, arrow), schema)


def _digested(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 1:
                if digest:
                    done.append({"conv_id": current, "sha256": digest.hexdigest()})
                current, digest = conv, hashlib.sha256()
            digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, "sha256": digest.hexdigest()}], schema)


def digests(repaired_turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns as role:text on lines of their own.

    Takes the repaired turns as :func:`repaired` returns them, in their order.
    """
    ident = repaired_turns.schema["conv_id"].dataType.simpleString()
    return _mapped(repaired_turns, _digested, f"conv_id {ident}, sha256 string")
