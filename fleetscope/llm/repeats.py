"""Exact removal of long passages that occur more than once in a corpus.

A byte goes when a string of LENGTH bytes around it also starts anywhere else. Every such string contains an anchor: the
run of GRAM bytes with the smallest hash among all runs inside it. Equal strings have equal anchors at the same distance
from their start, so only strings around equal anchors need comparing.

The stretch of text around an anchor that holds all strings of this anchor is compared as a whole first: stretches that
occur twice are repeated throughout. The remaining stretches around one anchor are merged as in merging the
Burrows-Wheeler transforms of separate shards. Each stretch is a shard of its own; an interleave of all shards is refined
column by column, from the end to the start, by a stable partition on the byte before the suffixes sorted so far. Along
with the order go the lengths of common prefixes, which show where strings of LENGTH bytes repeat. No suffix is sorted
anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.batches import by_piece, flat_text, lean, map_text
from fleetscope.sources.storage import materialize

LENGTH = 200
GRAM = 64
#: Runs of GRAM bytes in a string of LENGTH bytes, and so the most strings that can share one anchor.
RUNS = LENGTH - GRAM + 1
COLUMNS = RUNS - 1 + LENGTH
#: Strings hashed at a time; longer texts go piece by piece.
BLOCK = 1 << 17
POSITION = np.uint64(BLOCK * 2 - 1)
#: Not a byte of UTF-8, so padding never equals text.
PADDING = 0xFF
#: Stretches around one anchor that a single task merges; beyond, their strings are spread over tasks and counted.
CROWD = 20_000
BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Polynomial hashes modulo 2^64 of all substrings of a text, from one running sum."""

    def __init__(self) -> None:
        size = BLOCK + LENGTH + 1
        self.codes = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        factors = np.full(size, BASE, np.uint64)
        inverse = np.full(size, pow(BASE, -1, 2**64), np.uint64)
        factors[0] = inverse[0] = 1
        self.powers, self.inverse = np.cumprod(factors), np.cumprod(inverse)

    def sums(self, text: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[text] * self.powers[: len(text)])])

    def between(self, sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        mixed = (sums[stop] - sums[start]) * self.inverse[: len(sums)][start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(BASE)
        return mixed ^ (mixed >> np.uint64(29))


def anchors(text: np.ndarray, rolling: RollingHash) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor of a text: its hash, that of its stretch, and its place.

    A place packs where the stretch starts, the anchor's distance from there, and the number of strings less one.
    """
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        own = text[at : at + BLOCK + LENGTH - 1]
        sums = rolling.sums(own)
        runs = rolling.between(sums, slice(0, len(own) - GRAM + 1), slice(GRAM, None))
        # The smallest hash of each string's runs, the leftmost of equals: positions sit in the low bits.
        low = (runs & ~POSITION) | np.arange(len(runs), dtype=np.uint64)
        width = 1
        while width * 2 <= RUNS:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < RUNS:
            low = np.minimum(low[: width - RUNS], low[RUNS - width :])
        place = (low & POSITION).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.concatenate([first[1:], [len(place)]]) - 1
        stretch = rolling.between(sums, first, last + LENGTH)
        yield runs[place[first]], stretch, ((at + first) << 16) | ((place[first] - first) << 8) | (last - first)


def anchor_rows(texts: DataFrame, counted: bool) -> DataFrame:
    """Anchors of all ``texts`` (id, text) as (gram, stretch, id, place), or counted by batch as (gram, stretch, n)."""
    rolling: list[RollingHash] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not rolling:
            rolling.append(RollingHash())
        data, offsets = flat_text(batch.column("text"))
        found, owners = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], [np.zeros(0, np.int64)]
        for i in range(batch.num_rows):
            for part in anchors(data[offsets[i] : offsets[i + 1]], rolling[0]):
                found.append(part)
                owners.append(np.full(len(part[0]), i))
        gram, stretch, place = (np.concatenate(column) for column in zip(*found, strict=True))
        keys = [pa.array(gram.view(np.int64)), pa.array(stretch.view(np.int64))]
        if not counted:
            owner = batch.column("id").take(pa.array(np.concatenate(owners)))
            return pa.record_batch([*keys, owner, pa.array(place)], ["gram", "stretch", "id", "place"])
        table = pa.table(keys, ["gram", "stretch"]).group_by(["gram", "stretch"]).aggregate([([], "count_all")])
        return table.rename_columns(["gram", "stretch", "n"]).combine_chunks().to_batches()[0] if len(table) else pa.record_batch([*keys, pa.array([], pa.int64())], ["gram", "stretch", "n"])

    tail = "n long" if counted else f"id {texts.schema['id'].dataType.simpleString()}, place long"
    return map_text(texts, "text", run, f"gram long, stretch long, {tail}")


def merge_stretches(columns: np.ndarray) -> np.ndarray:
    """Where strings repeat among aligned stretches: (RUNS, stretches), true if LENGTH bytes from there occur twice.

    ``columns`` holds the byte of every stretch at each of COLUMNS aligned positions, with PADDING outside it.
    """
    n = columns.shape[1]
    order = np.arange(n)
    differs = np.full(n + 1, COLUMNS)  # first column in which a suffix differs from the one before it in the order
    differs[0] = differs[n] = -1
    repeated = np.zeros((RUNS, n), bool)
    for at in range(COLUMNS - 1, -1, -1):
        before = columns[at][order]
        if (before != before[0]).any():
            moved = np.argsort(before, kind="stable")
            new = differs[moved]
            same = before[moved[1:]] == before[moved[:-1]]
            apart = np.flatnonzero(same & (moved[1:] != moved[:-1] + 1)) + 1
            if len(apart):  # others lay between these two: the least of the common prefixes in between holds
                ranges = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
                new[apart] = np.minimum.reduceat(differs, ranges)[::2]
            new[1:][~same] = at
            order, differs[:n] = order[moved], new
            differs[0] = -1
        if at < RUNS:
            long = differs >= at + LENGTH
            repeated[at, order[long[:-1] | long[1:]]] = True
    return repeated


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true in each row: (row, first, last)."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def merged_ranges(stretches: DataFrame) -> DataFrame:
    """Byte ranges (id, start, stop) of repeated strings in the ``stretches`` that occur once."""
    id_type = stretches.schema["id"].dataType.simpleString()

    def solve(table: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        place, n = table["place"].to_numpy(), table["n"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum((place & 255) + LENGTH)])
        begin = RUNS - 1 - ((place >> 8) & 255)  # anchors line up in column RUNS - 1
        rows = np.full((len(place), COLUMNS), PADDING, np.uint8)
        for i in range(len(place)):
            rows[i, begin[i] : begin[i] + offsets[i + 1] - offsets[i]] = data[offsets[i] : offsets[i + 1]]
        first, last = begin[:, None], (begin + (place & 255))[:, None]
        own = (np.arange(RUNS) >= first) & (np.arange(RUNS) <= last) & (n == 1)[:, None]
        repeated = merge_stretches(np.ascontiguousarray(rows.T)).T & own
        row, first, last = runs_of(repeated)
        shift = (place >> 16)[row] - begin[row]
        ids = table["id"].combine_chunks().take(pa.array(row))
        return pa.record_batch([ids, pa.array(shift + first), pa.array(shift + last + LENGTH)], ["id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1])) if batch.num_rows else 0
            if cut or (waiting and waiting[-1].column("gram")[-1].as_py() != grams[-1]):
                whole = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
                if whole.num_rows:
                    yield solve(whole)
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return stretches.repartition("gram").sortWithinPartitions("gram").mapInArrow(lean(run), f"id {id_type}, start long, stop long")


def counted_ranges(stretches: DataFrame) -> DataFrame:
    """The same as ``merged_ranges`` for anchors with any number of stretches, whose strings are counted.

    Hashes only choose the strings that may occur twice, so that few travel whole; their bytes decide.
    """
    each = F.expr(f"transform(sequence(0, cast(place & 255 as int)), i -> xxhash64(gram, substring(bytes, i + 1, {LENGTH})))")
    hashes = stretches.select("id", "place", F.posexplode(each).alias("at", "hash"))
    alike = hashes.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    places = hashes.join(alike, "hash").groupBy("id", "place").agg(F.collect_set("at").alias("places"))
    strings = stretches.join(places, ["id", "place"]).select("id", "place", "n", "bytes", F.explode("places").alias("at"))
    strings = strings.select("id", "place", "n", "at", F.expr(f"substring(bytes, at + 1, {LENGTH})").alias("string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    start = F.shiftright("place", 16) + F.col("at")
    return strings.where("n = 1").join(twice, "string").select("id", start.alias("start"), (start + LENGTH).alias("stop"))


def cut_stretches(texts: DataFrame, crowded: bool) -> DataFrame:
    """The bytes of the stretches that ``texts`` (id, text, asked) asks for: (gram, id, place, n, bytes).

    ``crowded`` chooses between those at crowded anchors and all others.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_text(batch.column("text"))
        asked = batch.column("asked")
        owner = pa.compute.list_parent_indices(asked)
        flat = asked.flatten()
        chosen = pa.compute.equal(flat.field("crowded"), crowded)
        owner, flat = owner.filter(chosen), flat.filter(chosen)
        place = flat.field("place").to_numpy(zero_copy_only=False).astype(np.int64)
        start = offsets[:-1][owner.to_numpy(zero_copy_only=False)] + (place >> 16)
        found = [data[a:b].tobytes() for a, b in zip(start, start + (place & 255) + LENGTH, strict=True)]
        columns = [flat.field("gram"), batch.column("id").take(owner), flat.field("place"), flat.field("n"), pa.array(found, pa.binary())]
        return pa.record_batch(columns, ["gram", "id", "place", "n", "bytes"])

    schema = f"gram long, id {texts.schema['id'].dataType.simpleString()}, place long, n long, bytes binary"
    return map_text(texts, "text", run, schema)


def with_repeats(docs: DataFrame, id_column: str, text_column: str, crowd: int = CROWD) -> DataFrame:
    """``docs`` with a column ``repeats``: the byte ranges (start, stop) to remove from each text, sorted and disjoint.

    Ranges are maximal and refer to the UTF-8 bytes of the whole text; they are judged on the input, so every copy of a
    passage is covered. Texts that are null or shorter than LENGTH bytes, and rows without an id, have none, though the
    latter count as copies. Rows that share an id must be equal; they are copies of each other. A column named
    ``repeats`` is replaced, all others stay.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    around = Window.partitionBy("gram")
    counted = anchor_rows(texts, counted=True).repartition("gram").groupBy("gram", "stretch").agg(F.sum("n").alias("n"))
    stretches = counted.withColumn("kinds", F.count("*").over(around)).where("n > 1 or kinds > 1")
    placed = anchor_rows(texts, counted=False).where("id is not null")
    found = materialize(spark, placed.join(stretches.hint("shuffle_hash"), ["gram", "stretch"]), "repeats")

    last = F.col("place").bitwiseAND(F.lit(255)) + LENGTH
    start = F.shiftright("place", 16)
    settled = found.where("n > 1").groupBy("id").agg(F.collect_list(F.struct(start.alias("start"), (start + last).alias("stop"))).alias("settled"))
    # One copy stands for all equal stretches.
    once = found.where("kinds > 1").groupBy("gram", "stretch", "n", "kinds").agg(F.min(F.struct("id", "place")).alias("at"))
    ask = F.struct("gram", F.col("at.place").alias("place"), "n", (F.col("kinds") > crowd).alias("crowded"))
    asked = once.groupBy(F.col("at.id").alias("id")).agg(F.collect_list(ask).alias("asked"))
    wanted = settled.join(asked, "id", "full").select(F.col("id").alias("_key"), "settled", "asked")

    # In one column, those of the table can't clash with the ones added here.
    kept = docs.drop("repeats").select(F.struct("*").alias("row"))
    own_id = F.col("row")[id_column]
    joined = kept.join(wanted.hint("shuffle_hash"), own_id == F.col("_key"), "left")
    asking = joined.select(own_id.alias("id"), F.col("row")[text_column].alias("text"), "asked")
    ranges = merged_ranges(cut_stretches(asking, crowded=False))
    if not found.where(F.col("kinds") > crowd).isEmpty():
        ranges = ranges.union(counted_ranges(materialize(spark, cut_stretches(asking, crowded=True), "crowded-stretches")))
    more = ranges.groupBy(F.col("id").alias("_own")).agg(F.collect_list(F.struct("start", "stop")).alias("more"))
    whole = joined.join(more.hint("shuffle_hash"), own_id == F.col("_own"), "left")
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    every = F.concat(F.coalesce("settled", none), F.coalesce("more", none))
    return whole.select("row.*", join_ranges(every).alias("repeats"))


@F.arrow_udf(T.ArrayType(T.StructType().add("start", T.LongType()).add("stop", T.LongType())))
def join_ranges(ranges: pa.Array) -> pa.Array:
    """Sorted ranges with those that touch or overlap made one."""
    owner = pa.compute.list_parent_indices(ranges).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = ranges.flatten()
    start = flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
    stop = flat.field("stop").to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    if len(owner):
        # Shifting each row's ranges past those of the rows before makes one running maximum serve all rows.
        span = int(stop.max()) + 2
        reach = np.maximum.accumulate(stop + owner * span)
        first = np.flatnonzero(np.concatenate([[True], (start + owner * span)[1:] > reach[:-1]]))
        stop = reach[np.concatenate([first[1:], [len(owner)]]) - 1] - owner[first] * span
        owner, start = owner[first], start[first]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ranges)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "stop"]))


def outside(text: pa.Array, repeats: pa.Array, whole_characters: bool) -> list[bytes]:
    """The bytes of each text outside its ranges, one after another."""
    data, offsets = flat_text(text)
    bounds, flat = repeats.offsets.to_numpy(), repeats.values
    start, stop = flat.field("start").to_numpy(), flat.field("stop").to_numpy()
    out = []
    for i in range(len(text)):
        own, pick = data[offsets[i] : offsets[i + 1]], slice(bounds[i], bounds[i + 1])
        begins, ends = start[pick].tolist(), stop[pick].tolist()
        if whole_characters:  # continuation bytes of UTF-8 lie between 0x80 and 0xBF
            for k in range(len(begins)):
                while begins[k] < ends[k] and own[begins[k]] & 0xC0 == 0x80:
                    begins[k] += 1
                while begins[k] < ends[k] < len(own) and own[ends[k]] & 0xC0 == 0x80:
                    ends[k] -= 1
        out.append(b"".join(own[a:b].tobytes() for a, b in zip([0, *ends], [*begins, len(own)], strict=True)))
    return out


@F.arrow_udf(T.BinaryType())
def kept_bytes(text: pa.Array, repeats: pa.Array) -> pa.Array:
    """What stays of each text, byte by byte; a cut may fall inside a character."""
    return by_piece(lambda *own: pa.array(outside(*own, whole_characters=False), pa.binary()), text, repeats)


@F.arrow_udf(T.StringType())
def kept_text(text: pa.Array, repeats: pa.Array) -> pa.Array:
    """What stays of each text, where characters that are not wholly repeated stay whole."""
    return by_piece(lambda *own: pa.array([one.decode() for one in outside(*own, whole_characters=True)], pa.string()), text, repeats)
