"""Document fingerprints that keep edit distance: a randomised edit embedding, sampled.

A pointer walks over a text's characters. At each step the character under it is written down, and a random bit shared
by all texts, chosen by the step's number and the character, says whether the pointer moves on. Two walks that fall out
of step after an insertion or deletion soon meet again, so texts at a small edit distance write strings at a small
Hamming distance. The fingerprint samples SLOTS places of the written string, the same ones for texts of like length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from fleetscope.operators.components import connected_components
from fleetscope.sources.storage import materialize

SLOTS = 256
#: Share of places at which fingerprints of unrelated texts agree.
CHANCE = 0.12
#: Steps after which the random bits repeat.
PERIOD = 1 << 13
#: Slots compared at once to find candidates; a fingerprint has SLOTS / BAND such bands.
BAND = 8
WALK_CHARACTERS = 16 << 20
#: Members of a group compared with each other at once, about; larger groups are cut into parts of this size.
BLOCK_ROWS = 1000


class Walk:
    def __init__(self, seed: int = 29) -> None:
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (PERIOD, 256), dtype=np.uint8)
        self.moves[:, 0] = 0  # symbol 0 stands behind the end of every text
        self.codes = rng.integers(1, 256, 1 << 16).astype(np.uint8)
        self.seed = seed
        self.records: list[tuple[int, int, int]] = []
        self.steps = 0

    def sampled(self, steps: int) -> dict[int, list[tuple[int, int]]]:
        """By step: the slots that sample it if the walk gets that far, each with a number to mix in.

        Each slot gives every step a random weight and samples the lightest step of the walk, so walks of like length
        sample the same steps.
        """
        while self.steps < steps:
            rng = np.random.default_rng((self.seed, self.steps))
            weights = rng.random((4096, SLOTS), dtype=np.float32)
            if not self.steps:
                self.least = np.full(SLOTS, np.inf, np.float32)
            running = np.minimum.accumulate(np.concatenate([self.least[None], weights]), axis=0)
            step, slot = np.nonzero(weights < running[:-1])
            self.records += zip((step + self.steps).tolist(), slot.tolist(), rng.integers(0, 16, len(step)).tolist(), strict=True)
            self.least, self.steps = running[-1], self.steps + 4096
        out: dict[int, list[tuple[int, int]]] = {}
        for step, slot, salt in self.records:
            out.setdefault(step, []).append((slot, salt))
        return out

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """SLOTS hexadecimal digits, as numbers, of each text; those of an empty text are 0."""
        found = np.zeros((len(texts), SLOTS), np.uint8)
        sizes = np.array([len(text) for text in texts])
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        data = np.zeros(starts[-1], np.uint8)
        for text, start, size in zip(texts, starts, sizes, strict=False):
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            data[start : start + size] = self.codes[points & 0xFFFF]
        live = np.flatnonzero(sizes)
        at, end = starts[live], starts[live] + sizes[live]
        sampled = self.sampled(int(sizes.max(initial=0)) * 2 + 4096)
        step = 0
        while len(live):
            if step >= self.steps:
                sampled = self.sampled(self.steps * 2)
            symbol = data.take(at)
            for slot, salt in sampled.get(step, ()):
                on = at < end
                found[live[on], slot] = ((symbol[on].astype(np.int64) * 0x9E3779B1 >> 12) ^ salt) & 15
            at += self.moves[step % PERIOD].take(symbol)
            step += 1
            if not step % 64:
                on = at < end
                if not on.all():
                    live, at, end = live[on], at[on], end[on]
        return found


def fingerprints(docs: DataFrame, text_columns: list[str]) -> DataFrame:
    """``docs`` with each text column replaced by its fingerprint, SLOTS hexadecimal digits; a null text is empty.

    Equal texts get equal fingerprints. All other columns stay.
    """
    walks: list[Walk] = []

    @F.arrow_udf("string")
    def digits(column: pa.Array) -> pa.Array:
        if not walks:
            walks.append(Walk())
        texts, out, start = [text or "" for text in column.to_pylist()], [], 0
        letters = np.frombuffer(b"0123456789abcdef", np.uint8)
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= WALK_CHARACTERS):
                size += len(texts[end])
                end += 1
            out += [row.tobytes().decode() for row in letters[walks[0].fingerprints(texts[start:end])]]
            start = end
        return pa.array(out, pa.string())

    return docs.select(*[digits(c).alias(c) if c in text_columns else docs[c] for c in docs.columns])


@F.arrow_udf(DoubleType())
def likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    """Share of places at which two fingerprints agree, less what chance gives: 0 for unrelated texts, 1 for equal ones."""
    rows = [np.frombuffer("".join(column.to_pylist()).encode(), np.uint8).reshape(-1, SLOTS) for column in (first, second)]
    agree = (rows[0] == rows[1]).mean(axis=1)
    return pa.array(np.maximum(0.0, (agree - CHANCE) / (1 - CHANCE)))


def most_apart(least: float) -> int:
    """The largest number of places at which fingerprints may differ for a likeness of ``least``; -1 if there is none."""
    return max((n for n in range(SLOTS + 1) if max(0.0, (1 - n / SLOTS - CHANCE) / (1 - CHANCE)) >= least), default=-1)


@F.arrow_udf(IntegerType())
def apart(first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of places at which two fingerprints differ."""
    rows = [np.frombuffer("".join(column.to_pylist()).encode(), np.uint8).reshape(-1, SLOTS) for column in (first, second)]
    return pa.array(np.count_nonzero(rows[0] != rows[1], axis=1).astype(np.int32))


def joined_pairs(digits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Pairs of rows of ``digits`` at most ``most`` places apart, as few as connect all rows that such pairs connect.

    Rows already connected aren't compared again, so a crowd of near copies is settled by its first row.
    """
    root, pairs = np.arange(len(digits)), []
    for at in range(len(digits) - 1):
        rest = at + 1 + np.flatnonzero(root[at + 1 :] != root[at])
        near = rest[np.count_nonzero(digits[rest] != digits[at], axis=1) <= most]
        met, first = np.unique(root[near], return_index=True)
        pairs += [(at, int(one)) for one in near[first]]
        root[np.isin(root, met)] = root[at]
    return pairs


def block_edges(members: DataFrame, most: int) -> DataFrame:
    """Edges (a, b) that connect, within each block of ``members`` (block, node, print), all that are near each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(table: pa.Table) -> pa.RecordBatch:
            blocks = table["block"].to_numpy()
            digits = np.frombuffer("".join(table["print"].to_pylist()).encode(), np.uint8).reshape(-1, SLOTS)
            bounds = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            pairs = [(i + start, j + start) for start, stop in zip(bounds, bounds[1:], strict=False) for i, j in joined_pairs(digits[start:stop], most)]
            ends = np.array(pairs, np.int64).reshape(-1, 2)
            nodes = table["node"].combine_chunks()
            return pa.record_batch([nodes.take(pa.array(ends[:, 0])), nodes.take(pa.array(ends[:, 1]))], ["a", "b"])

        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            blocks = table["block"].to_numpy()
            last = int(np.argmax(blocks == blocks[-1]))  # the last block may go on in the next batch
            if last:
                yield edges(table.slice(0, last))
            waiting = table.slice(last)
        if waiting is not None:
            yield edges(waiting)

    kind = members.schema["node"].dataType.simpleString()
    return members.repartition("block").sortWithinPartitions("block").mapInArrow(run, f"a {kind}, b {kind}")


def near_links(distinct: DataFrame, least: float) -> DataFrame:
    """Edges that connect all rows of ``distinct`` (node, print) that share a band and have a likeness of ``least``.

    In each group that shares a band, all are compared with the one of smallest id, the leader. The number of places at
    which two differ is a distance, so members whose distances to the leader lie further apart than ``most`` can't be
    near each other. Those left with a possible partner outside the leader's reach are compared among themselves, large
    groups in blocks that bring every two of them together.
    """
    spark, most = distinct.sparkSession, most_apart(least)
    bands = F.transform(F.sequence(F.lit(1), F.lit(SLOTS), F.lit(BAND)), lambda at: F.xxhash64(at, F.substring("print", at, BAND)))
    keys = distinct.select("node", F.explode(bands).alias("key"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = materialize(spark, keys.join(leaders, "key"), "shared-bands")
    pairs = shared.where("node != lead").select("node", "lead").distinct()
    prints = distinct.select("node", "print")
    pairs = pairs.join(prints, "node").join(prints.select(F.col("node").alias("lead"), F.col("print").alias("lead_print")), "lead")
    pairs = materialize(spark, pairs.select("node", "lead", apart("print", "lead_print").alias("apart")), "leader-distances")
    placed = shared.join(pairs, ["node", "lead"])
    outside = placed.where(F.col("apart") > most).groupBy("key").agg(F.min("apart").alias("nearest"))
    open_ = placed.join(outside, "key").where(F.col("apart") >= F.col("nearest") - most).select("key", "node")
    open_ = materialize(spark, open_, "open-members")
    sizes = open_.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS)
    dealt = open_.join(sizes, "key").select("key", "node", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).alias("own"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("parts = 1 or own != other")
    block = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    members = dealt.select("node", block.alias("block")).join(prints, "node").select("block", "node", "print")
    led = pairs.where(F.col("apart") <= most).select(F.col("node").alias("a"), F.col("lead").alias("b"))
    return led.union(block_edges(members, most))


def with_classes(prints: DataFrame, id_column: str, print_column: str, least: float = 0.8) -> DataFrame:
    """``prints`` with a column ``class``, which replaces one of that name: the smallest id that near copies lead to.

    Near copies are fingerprints that agree in a whole band and have a likeness of ``least`` or more. Rows without a
    fingerprint or an id get their own id. ``prints`` is read several times, so it should be a stored table.
    """
    known = prints.select(F.col(id_column).alias("id"), F.col(print_column).alias("print")).where("id is not null and print is not null")
    distinct = materialize(prints.sparkSession, known.groupBy("print").agg(F.min("id").alias("node")), "distinct-prints")
    named = distinct.join(connected_components(near_links(distinct, least)), "node", "left")
    named = named.select(F.col("print").alias(print_column), F.coalesce("component", "node").alias("class"))
    return prints.drop("class").join(named, print_column, "left").withColumn("class", F.coalesce("class", id_column))


def near_copies(prints: DataFrame, id_column: str, print_column: str, least: float = 0.8) -> DataFrame:
    """Columns (id, class) of :func:`with_classes` for every row of ``prints``."""
    rows = prints.select(F.col(id_column).alias("id"), F.col(print_column).alias("print"))
    return with_classes(materialize(prints.sparkSession, rows, "prints"), "id", "print", least).select("id", "class")
