"""Conversation repair, compared with a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from wiretable.llm import conversation_repair


def all_repairs(turns, place=0, inserted=0, cost=0, letters="", roles="", lines=()):
    """Every edited form of a short conversation, with at most two turns inserted in a row."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if place == len(turns):
        yield cost, letters, roles, lines
    else:
        role, text, bad, truncated = turns[place]
        yield from all_repairs(turns, place + 1, 0, cost + 3, letters + "D", roles, lines)
        if not bad:
            yield from all_repairs(turns, place + 1, 0, cost + truncated, letters + "K", roles + (role[:1] or "?"), (*lines, (role, text)))
            for new in ("user", "assistant"):
                yield from all_repairs(turns, place + 1, 0, cost + 2 + truncated, letters + "R", roles + new[0], (*lines, (new, text)))
    if inserted < 2:
        for new in ("user", "assistant"):
            yield from all_repairs(turns, place, inserted + 1, cost + 2, letters + "I", roles + new[0], (*lines, (new, "")))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, counts = set(), [], defaultdict(int)
    for _, role, text in rows:
        blank = not re.search("[^\x20\x09-\x0d]", text)
        again = not blank and (role, text) in seen
        truncated = not blank and not again and re.search("[^\x20\x09-\x0d][\x20\x09-\x0d]*\\Z", text)[0][0] not in ".!?"
        seen.add((role, text))
        turns.append((role, text, blank or again, truncated))
        for name, value in (("blank", blank), ("duplicate", again), ("truncated", truncated)):
            counts[name] += value
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, _, lines = min(x for x in all_repairs(turns) if re.fullmatch("(s?(ua)+)?", x[2]))
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, letters, list(lines)


def test_equals_search_over_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conversation in range(250):
        for _ in range(rng.randrange(1, 5)):
            turn = rng.choice([None, 0, 1, 2, 3, 7])
            rows.append((conversation, turn, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]), rng.choice(["Yes.", "No!", "open", "", " \n", None, "Why? \t", "Well, "])))
    df = spark.createDataFrame(rows, "id long, turn int, role string, text string").withColumn("part", F.lit(1))
    found = conversation_repair.repair_conversations(df, "id", "turn", "role", "text").collect()
    want = defaultdict(list)
    for conversation, *row in rows:
        want[conversation].append(row)
    assert len(found) == len(want)
    for r in found:
        got = (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns])
        assert got == expected(want[r.conversation]), want[r.conversation]


def test_blocks_of_a_long_conversation_give_the_same_repair(monkeypatch):
    rng = random.Random(8)
    for _ in range(40):
        turns = [conversation_repair.Turn(rng.choice(["user", "assistant", "system"]), str(k), rng.random() < 0.1, rng.random() < 0.2) for k in range(60)]
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 1000)
        [(whole, cost, letters)] = conversation_repair.repair(iter(turns))
        monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 7)
        parts = list(conversation_repair.repair(iter(turns)))
        assert len(parts) == 9
        assert ([t for p in parts for t in p[0]], parts[-1][1], "".join(p[2] for p in parts)) == (whole, cost, letters)


def test_long_and_missing_conversations(spark):
    long = spark.range(3000).selectExpr("cast(null as string) as id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    found = conversation_repair.repair_conversations(long, "id", "turn", "role", "text").orderBy("part").collect()
    assert [r.part for r in found] == list(range(6)) and found[-1].parts == 6
    assert sum(len(r.turns) for r in found) == 3000 and found[-1].audit == "K" * 3000 and found[-1].cost == 0
    assert conversation_repair.repair_conversations(long.limit(0), "id", "turn", "role", "text").count() == 0
