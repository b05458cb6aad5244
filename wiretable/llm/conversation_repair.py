"""Repairs conversations whose turns are damaged or out of order, at the least cost.

A repaired conversation has an optional system turn, then user and assistant turns by turns. Turns
are kept, given another role or deleted, and empty ones inserted. The cheapest edits are found by a
depth-first branch-and-bound search with an explicit stack: the costs that the remaining turns need
at least bound each branch from below, the best complete repair so far from above, and a table of
the best way to each place and role drops worse ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: So many turns are searched at once, and so many characters are held before results are passed on.
BLOCK_TURNS = 500
HELD_CHARACTERS = 8 << 20
WHITE_SPACE = " \t\n\x0b\f\r"

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: The initial of the last role so far ("" before the first), and that of the role that must come next.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")


class Turn(NamedTuple):
    """`bad` turns, which are blank or repeat an earlier one, must be deleted."""

    role: str
    text: str
    bad: bool
    truncated: bool


def edits(turn: Turn, last: str) -> list[tuple[str, int, str]]:
    """Edits that a turn allows after a role: letter, cost and the last role then."""
    found = [(DELETE, DELETE_COST, last)]
    if not turn.bad:
        initial, due = turn.role[:1], NEXT_ROLE[last]
        found.append((REROLE, REROLE_COST + turn.truncated * TRUNCATED_COST, due))
        if initial == due or initial == "s" and last == "":
            found.append((KEEP, turn.truncated * TRUNCATED_COST, initial))
    return found


def least_costs(turns: list[Turn], goals: tuple[str, ...]) -> list[dict[str, float]]:
    """For each place and last role, the least cost of all edits from there to one of the goals."""
    costs = {last: 0.0 if last in goals else float("inf") for last in NEXT_ROLE}
    bounds = []
    for turn in [None, *reversed(turns)]:
        if turn:
            costs = {last: min(cost + costs[then] for _, cost, then in edits(turn, last)) for last in NEXT_ROLE}
        # No repair inserts more than two turns in a row.
        for _ in range(2):
            costs = {last: min(costs[last], INSERT_COST + costs[due]) for last, due in NEXT_ROLE.items()}
        bounds.append(costs)
    return bounds[::-1]


def cheapest_edits(turns: list[Turn], starts: dict[str, tuple[int, str]], goals: tuple[str, ...]) -> tuple[int, str, str]:
    """Cost, letters and last role of the cheapest edits, of equal ones the first in ASCII order.

    `starts` has the cost and letters of what comes before, by last role.
    """
    bounds = least_costs(turns, goals)
    best = (float("inf"), "", "")
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    order = lambda node: (node[0] + bounds[node[2]][node[3]], node[1])
    stack = sorted(((cost, letters, 0, last) for last, (cost, letters) in starts.items()), key=order, reverse=True)
    while stack:
        cost, letters, place, last = stack.pop()
        least = cost + bounds[place][last]
        if least > best[0] or least == best[0] and letters > best[1][: len(letters)]:
            continue
        if reached.get((place, last), (cost, letters + "~")) <= (cost, letters):
            continue
        reached[place, last] = (cost, letters)
        if place == len(turns) and last in goals:
            best = min(best, (cost, letters, last))
        branches = [(cost + INSERT_COST, letters + INSERT, place, NEXT_ROLE[last])]
        if place < len(turns):
            branches += [(cost + more, letters + letter, place + 1, then) for letter, more, then in edits(turns[place], last)]
        # The most promising branch is taken first.
        stack += sorted((b for b in branches if order(b)[0] < float("inf")), key=order, reverse=True)
    return best


def apply_edits(turns: list[Turn], letters: str, last: str) -> tuple[list[dict[str, str]], int, str]:
    """The repaired turns, how many turns the letters use up, and the last role."""
    found, used = [], 0
    for letter in letters:
        turn = None if letter == INSERT else turns[used]
        used += turn is not None
        if letter == DELETE:
            continue
        role = turn.role if letter == KEEP else ROLES[NEXT_ROLE[last]]
        found.append({"role": role, "text": turn.text if turn else ""})
        last = role[0]
    return found, used, last


def repair(turns: Iterator[Turn]) -> Iterator[tuple[list[dict[str, str]], int, str]]:
    """Repaired turns, cost and letters of a conversation, in parts; the last part has the cost.

    A long conversation is searched block by block with the best way to each last role, and what
    these ways have in common is passed on, so its length doesn't matter for memory.
    """
    ways, last, held = {"": (0, "")}, "", []
    block = list(islice(turns, BLOCK_TURNS))
    while block:
        following = list(islice(turns, BLOCK_TURNS))
        found = [cheapest_edits(block, ways, (goal,) if following else COMPLETE) for goal in (NEXT_ROLE if following else ("",))]
        ways = {goal: (cost, letters) for cost, letters, goal in found if cost < float("inf")}
        held += block
        common = os.path.commonprefix([letters for _, letters in ways.values()])
        done, used, last = apply_edits(held, common, last)
        held = held[used:]
        cost = min(cost for cost, _ in ways.values())
        yield done, cost, common
        ways = {goal: (cost, letters[len(common) :]) for goal, (cost, letters) in ways.items()}
        block = following


def repair_conversations(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Find the faults of all conversations and repair them.

    Turns are taken in order of `turn`, NULL first, then by role and text. Of each turn the first
    fault counts: blank, duplicate of an earlier role and text, or truncated (no `.`, `!` or `?` at
    its end). NULL roles and texts count as empty ones. Rows without a conversation are one together.

    Returns `conversation`, `part` and `turns` (repaired, as role and text). Long conversations have
    several parts, numbered from 0. The last part also has `parts`, and for the whole conversation
    `gaps` (missing turn numbers), `blank`, `duplicate`, `truncated`, `illegal` (pairs of roles that
    may not follow each other), `cost` and `audit`, a letter for each edit: K, R, D or I. An empty
    table has no conversations.
    """
    rows = df.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))],
    )
    # Both orders are made within the partitions that this deals out, so texts are shuffled once.
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    stripped = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    rows = rows.repartition("conversation").select(
        "*",
        (stripped == "").alias("blank"),
        (F.row_number().over(same) > 1).alias("again"),
        (~F.right(stripped, F.lit(1)).isin(".", "!", "?")).alias("open"),
    )
    rows = rows.sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")
    totals = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType(
        [rows.schema["conversation"], *T._parse_datatype_string("part int, turns array<struct<role:string,text:string>>, parts int, " + ", ".join(f"{x} long" for x in totals) + ", audit string")]
    )
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    column_types = [None, pa.int32(), turns_type, pa.int32(), *[pa.int64()] * len(totals), pa.string()]

    def counted(rows: Iterator[tuple], count: dict[str, int]) -> Iterator[Turn]:
        """The turns of one conversation, whose faults are counted on the way."""
        number = before = None
        for _, turn, role, text, blank, again, truncated in rows:
            if turn is not None:
                count["gaps"] += turn - number - 1 if number not in (None, turn) else 0
                number = turn
            count["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            count["blank"] += blank
            count["duplicate"] += again and not blank
            count["truncated"] += truncated and not again and not blank
            yield Turn(role, text, blank or again, truncated and not again and not blank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.null()
        held: list[tuple] = []

        def rows_of() -> Iterator[tuple]:
            nonlocal names
            for batch in batches:
                names = batch.schema.field(0).type
                for k in range(0, batch.num_rows, 1000):
                    yield from zip(*(c.to_pylist() for c in batch.slice(k, 1000).columns))

        def flush() -> pa.RecordBatch:
            found = pa.record_batch([pa.array(c, t or names) for c, t in zip(zip(*held), column_types)], schema.names)
            held.clear()
            return found

        size = 0
        for name, rows in groupby(rows_of(), key=lambda r: r[0]):
            count, audit, part = dict.fromkeys(totals, 0), [], 0
            for turns, cost, letters in repair(counted(rows, count)):
                if part:
                    held.append((name, part - 1, done, *[None] * (len(totals) + 2)))
                done, part = turns, part + 1
                audit.append(letters)
                count["cost"] = int(cost)
                size += sum(len(t["text"]) for t in turns) + 100
                if held and size > HELD_CHARACTERS:
                    yield flush()
                    size = 0
            held.append((name, part - 1, done, part, *count.values(), "".join(audit)))
        if held:
            yield flush()

    return rows.mapInArrow(run, schema)
