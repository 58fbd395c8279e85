"""Conversation repair against a search over all edits, on short conversations made up here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from fleetscope.llm import dialogues

TURNS = "id long, turn int, role string, text string, place string, again int"


def flaws(rows):
    """First fault of each (role, text), in order."""
    found, seen = [], set()
    for role, text in rows:
        shown = text.rstrip(dialogues.BLANKS)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, letters, repaired rows) by trying edits in order of cost and letters; whole results are judged at the end."""
    wrong, queue = flaws(rows), [(0, "", 0, ())]
    while queue:
        cost, letters, at, out = heapq.heappop(queue)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, out
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            if letters[-2:] != "II":
                heapq.heappush(queue, (cost + 2, letters + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, out))
            if wrong[at] in ("", "truncated"):
                more = cost + (wrong[at] == "truncated")
                heapq.heappush(queue, (more, letters + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (more + 2, letters + "R", at + 1, (*out, (role, rows[at][1]))))


def test_repairs_are_the_cheapest_edits(spark):
    rng = random.Random(5)
    # Made-up turns, many of them damaged on purpose.
    texts = ["Yes.", "No", "Why? ", " \t", "", "One more!", "And"]
    made = {k: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for k in range(150)}
    made |= {900: [("user", "Again.")] * 7, 901: [("assistant", f"Part {k}.") for k in range(6)]}
    rows = [(k, turn * 2, role, text, "x", 1) for k, own in made.items() for turn, (role, text) in enumerate(own)]
    rows += [(None, None, None, None, None, None), (None, 3, "user", "Hello.", None, None)]
    made[None] = [("", ""), ("user", "Hello.")]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    found = {row.id: row for row in dialogues.audits(turns, "id", "turn", "role", "text").collect()}
    edits = dialogues.repair(turns, "id", "turn", "role", "text").orderBy("id", "place").collect()
    assert found.keys() == made.keys()
    for key, own in made.items():
        cost, letters, out = cheapest(own)
        row, wrong = found[key], flaws(own)
        assert (row.cost, row.audit) == (cost, letters), own
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(wrong.count(name) for name in ("blank", "duplicate", "truncated"))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:], strict=False)]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == (0 if key is None else len(own) - 1)
        assert [(e.role, e.text) for e in edits if e.id == key and e.edit != "D"] == list(out)


def test_long_runs_and_empty_tables(spark):
    # A made-up conversation in which one side repeats itself.
    long = spark.range(5000).selectExpr("1 as id", "id as turn", "'user' as role", "if(id < 4000, 'Same.', concat(id, '.')) as text")
    row = dialogues.audits(long, "id", "turn", "role", "text").first()
    assert (row.duplicate, row.illegal, row.cost) == (3999, 4999, 3999 * 3 + 500 * 2 + 2)
    assert row.audit.count("D") == 3999
    empty = spark.createDataFrame([], TURNS)
    assert dialogues.audits(empty, "id", "turn", "role", "text").count() == 0
    assert dialogues.repair(empty, "id", "turn", "role", "text").count() == 0
