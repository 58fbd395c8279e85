"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into segments of two, and each segment is mapped to its number of set bits. A bit that
differs changes one of these counts by one at most, so the Manhattan distance of the counts never exceeds the number of
differing bits. Fingerprints that may be near each other therefore meet in a cell of the grid of counts when each also
visits the cells one step away. Those that meet are verified exactly, bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.batches import flat_text, map_text
from fleetscope.operators.components import connected_components
from fleetscope.sources.storage import materialize

SEED = 42
#: Fingerprints link when at most so many bits differ. Two steps of one meet half-way; the search relies on it.
MAX_BITS = 2


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's shingles, repeats included; words are split at ASCII white space, A-Z in lower case.

    A text of fewer words is one shingle, and one without words has fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(b" ".join(parts), SEED)
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts])
    starts = [0, *ends[:-words].tolist()]
    stops = (ends[words - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, text_column: str, words: int = 3) -> DataFrame:
    """Columns (id, fingerprint) with the 64 bits as a signed long; a null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_text(batch.column("text"))
        raw = data[offsets[0] : offsets[-1]].tobytes()
        offsets = (offsets - offsets[0]).tolist()
        found = np.array([fingerprint(raw[a:b], words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.uint64)
        return pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return map_text(rows, "text", run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment (0, 1 or 2), themselves packed into two bits each."""
    low = bits.bitwiseAND(F.lit(0x5555555555555555))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(0x5555555555555555))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_cells(own: Column) -> Column:
    """A grid cell, given as packed segment counts, and all cells one step away from it, as an array."""

    def steps(at: Column) -> Column:
        count = F.call_function("shiftrightunsigned", own, at).bitwiseAND(F.lit(3))
        # In binary, 0 and 1 differ in the last bit, 1 and 2 in both.
        return F.array(
            F.when(count < 2, own.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))),
            F.when(count > 0, own.bitwiseXOR(F.call_function("shiftleft", F.lit(3).cast("long"), at))),
        )

    return F.array_compact(F.concat(F.array(own), F.flatten(F.transform(F.sequence(F.lit(0), F.lit(62), F.lit(2)), steps))))


def bit_neighbours(bits: Column) -> Column:
    """The fingerprint and all values that differ from it in one bit, as an array."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k)))
    return F.concat(F.array(bits), flips)


def links(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) between nodes of ``distinct`` (node, fingerprint) that connect all fingerprints within MAX_BITS.

    Fingerprints that share no grid cell with another are dropped first. The rest are grouped by each value at most one
    bit away from them: two fingerprints share such a value exactly when they differ in at most two bits. Every member
    of a group is linked to the group's first, never to all others, so a crowd of near copies costs no more than its size.
    """
    spark = distinct.sparkSession
    # Every fingerprint visits dozens of cells, so the small tables are dealt out before they grow.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = distinct.repartition(parts).select("fingerprint", segment_counts(F.col("fingerprint")).alias("own"))
    cells = counted.select("fingerprint", F.explode(grid_cells(F.col("own"))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    met = cells.join(shared.where("low < high").select("cell"), "cell", "left_semi").select("fingerprint").distinct()
    near = materialize(spark, distinct.join(met, "fingerprint", "left_semi"), "near-fingerprints")
    near = near.repartition(parts)
    spread = near.select("node", "fingerprint", F.explode(bit_neighbours(F.col("fingerprint"))).alias("middle"))
    hubs = spread.groupBy("middle").agg(F.min(F.struct("node", "fingerprint")).alias("hub"))
    pairs = spread.join(hubs, "middle").where(F.col("hub.node") < F.col("node"))
    exact = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub.fingerprint"))) <= MAX_BITS
    return pairs.where(exact).select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, words: int = 3) -> DataFrame:
    """Columns (id, fingerprint, component) for every row of ``docs``.

    ``fingerprint`` is the 64 bits as a signed long; ``component`` the smallest id that links of at most MAX_BITS
    differing bits lead to, a row's own included. Repeated rows come back repeated. A null id never names a component
    unless its whole component has no other. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = materialize(spark, fingerprints(docs, id_column, text_column, words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("node"))
    # Only fingerprints whose documents have an id take part in links; the smallest id stands for each.
    merged = connected_components(links(distinct.where("node is not null")))
    named = distinct.join(merged, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component")
