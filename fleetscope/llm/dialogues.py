"""Structure repair of conversations: the cheapest edits that make their turns alternate lawfully.

A lawful conversation is empty, or an optional system turn and then pairs of a user and an assistant turn. Every row is a
symbol: the initial of its role and its fault. Reading a symbol changes what a conversation may go on with, at a cost; so
a symbol is a small matrix over those states, and equal consecutive symbols, a run, are one power of it. Costs are
carried back from the end run by run, and the edits are then chosen from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANKS = " \t\n\x0b\x0c\r"
#: Costs of the edits; a truncated row that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What the rows so far end with: nothing, a system, a user or an assistant turn; and the turn that can always follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Least cost of ending after each state, by inserted turns.
CLOSING = (0, 2 * INSERT, INSERT, 0)

FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

Symbol = tuple[str, str]


def fault(text: Column, seen: Column) -> Column:
    """A row's first fault: ``blank``, ``duplicate`` (``seen`` before), ``truncated``, or an empty string."""
    visible = F.rtrim(text, F.lit(BLANKS))
    ended = F.right(visible, F.lit(1)).isin(".", "!", "?")
    return F.when(visible == "", "blank").when(seen, "duplicate").when(~ended, "truncated").otherwise("")


def choices(state: int, symbol: Symbol) -> Iterator[tuple[str, int, int]]:
    """Edits of a row in ``state`` as (letter, cost, next state), in the order of their letters."""
    initial, flaw = symbol
    yield "D", DELETE, state
    if flaw in ("blank", "duplicate"):
        return
    extra = TRUNCATED if flaw else 0
    if initial == "s" and state == START:
        yield "K", extra, SYSTEM
    elif initial == ROLES[FOLLOWS[state]][0]:
        yield "K", extra, FOLLOWS[state]
    yield "R", REROLE + extra, FOLLOWS[state]


@lru_cache(None)
def power(symbol: Symbol, exponent: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from each state to each other over 2 ** exponent equal rows, inserted turns included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in range(4)) for j in range(4)) for i in range(4))
    costs = [[float("inf")] * 4 for _ in range(4)]
    for first in range(4):
        state = first
        for inserted in range(3):
            for _, cost, after in choices(state, symbol):
                costs[first][after] = min(costs[first][after], inserted * INSERT + cost)
            state = FOLLOWS[state]
    return tuple(map(tuple, costs))


@lru_cache(1 << 16)
def ahead(symbol: Symbol, rows: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least cost still to come before ``rows`` equal rows, by state, given that after them; the smallest is 0."""
    exponent = 0
    while rows >> exponent:
        if rows >> exponent & 1:
            after = tuple(min(cost + rest for cost, rest in zip(own, after, strict=True)) for own in power(symbol, exponent))
        exponent += 1
    return tuple(cost - min(after) for cost in after)


@lru_cache(1 << 16)
def choose(state: int, symbol: Symbol, after: tuple[float, ...]) -> tuple[str, int, int]:
    """The cheapest edits of one row, the first by letters among equals: (letters, cost, next state)."""
    letters, spent = "", 0
    before = [min(cost + rest for cost, rest in zip(own, after, strict=True)) for own in power(symbol, 0)]
    while True:
        found = {letter: (cost, then) for letter, cost, then in choices(state, symbol) if cost + after[then] == before[state]}
        if "D" not in found and INSERT + before[FOLLOWS[state]] == before[state]:
            letters, spent, state = letters + "I", spent + INSERT, FOLLOWS[state]
            continue
        letter = min(found)
        return letters + letter, spent + found[letter][0], found[letter][1]


def audit(runs: list[tuple[Symbol, int]]) -> Iterator[tuple[str, int]]:
    """Edits of each row as (letters, cost), and last the turns inserted at the end."""
    after = [CLOSING]
    for symbol, rows in reversed(runs):
        after.append(ahead(symbol, rows, after[-1]))
    state = START
    for symbol, rows in runs:
        after.pop()
        for left in range(rows - 1, -1, -1):
            letters, cost, state = choose(state, symbol, ahead(symbol, left, after[-1]))
            yield letters, cost
    yield "I" * (CLOSING[state] // INSERT), CLOSING[state]


def repaired(rows: Iterator[tuple], report: dict) -> Iterator[tuple[str, str, str]]:
    """Edits of one conversation as (letter, role, text) in order; ``report`` receives its figures.

    ``rows`` holds the conversation twice, as (again, turn, flaw, role, text): first without texts, to find the edits
    from its symbols alone, then with them. So no more than a run's symbol and length is kept.
    """
    runs, last, latest, letters, state = [], None, None, None, START
    report |= dict.fromkeys(FIGURES, 0)
    for again, turn, flaw, role, text in rows:
        if not again:
            symbol = (role[:1], flaw)
            if runs and runs[-1][0] == symbol:
                runs[-1] = (symbol, runs[-1][1] + 1)
            else:
                runs.append((symbol, 1))
            if flaw:
                report[flaw] += 1
            report["illegal"] += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            if turn is not None:
                report["gaps"] += turn - latest - 1 if latest is not None and turn > latest else 0
                latest = turn
            continue
        letters = letters or audit(runs)
        own, cost = next(letters)
        report["cost"] += cost
        for letter in own:
            if letter == "D":
                yield letter, role, text
            elif letter == "K":
                state = SYSTEM if state == START and role[:1] == "s" else FOLLOWS[state]
                yield letter, role, text
            else:
                state = FOLLOWS[state]
                yield letter, ROLES[state], text if letter == "R" else ""
    own, cost = next(letters)
    report["cost"] += cost
    for letter in own:
        state = FOLLOWS[state]
        yield letter, ROLES[state], ""


def streamed(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Conversations in order, each twice: without texts, then with them."""
    rows = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    ).repartition("id")
    # Both windows and the order below lie within the partitions by id, so texts are shuffled once.
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    rows = rows.withColumn("earlier", earlier).withColumn("place", place)
    rows = rows.withColumn("flaw", fault(F.col("text"), F.col("earlier") > 1))
    twice = rows.withColumn("again", F.explode(F.array(F.lit(False), F.lit(True))))
    twice = twice.withColumn("text", F.when(F.col("again"), F.col("text")))
    return twice.sortWithinPartitions("id", "again", "place").select("id", "again", "turn", "flaw", "role", "text")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Consecutive rows of each conversation, read as they come."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, own in groupby(rows, key=lambda row: row[0]):
        yield key, (row[1:] for row in own)


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in Arrow batches of at most ``size``."""
    while held := list(islice(rows, size)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), schema, strict=True)], schema)


def repair(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """The edits of every conversation in order: columns id, place (from 1), edit, role, text.

    ``edit`` is K for a kept row, R for one with a new role, I for an inserted turn with an empty text, D for a row that
    goes; without the D rows the result is the repaired table. Rows are taken by turn, null first, then by role and
    text. Rows that are blank, or whose role and text came before, must go; null roles and texts are empty ones. A null
    id is a conversation like any other. Other columns are ignored. An empty table gives an empty one.
    """
    ordered = streamed(turns, id_column, turn_column, role_column, text_column)
    columns = StructType([ordered.schema["id"], *StructType.fromDDL("place long, edit string, role string, text string")])
    schema = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((key, place, *edit) for key, rows in conversations(batches) for place, edit in enumerate(repaired(rows, {}), 1))
        yield from record_batches(edits, schema, 4096)

    return ordered.mapInArrow(run, columns)


def audits(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """One row a conversation: its faults, what its repair costs, the edits' letters and a digest of the repaired turns.

    Columns: id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal
    (neighbouring roles that may not follow each other), cost, audit, repaired_sha256 (of ``role:text`` lines). The edits
    and the handling of odd rows are those of :func:`repair`. A conversation streams through one task, which keeps its
    symbols but never its texts.
    """
    ordered = streamed(turns, id_column, turn_column, role_column, text_column)
    figures = ", ".join(f"{name} long" for name in FIGURES)
    columns = StructType([ordered.schema["id"], *StructType.fromDDL(f"{figures}, audit string, repaired_sha256 string")])
    schema = to_arrow_schema(columns)

    def audited(key: object, rows: Iterator[tuple]) -> tuple:
        report, letters, digest, line = {}, [], hashlib.sha256(), ""
        for letter, role, text in repaired(rows, report):
            letters.append(letter)
            if letter != "D":
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
        return key, *report.values(), "".join(letters), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches((audited(key, rows) for key, rows in conversations(batches)), schema, 256)

    return ordered.mapInArrow(run, columns)
