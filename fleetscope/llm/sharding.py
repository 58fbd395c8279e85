"""Shards of near equal bytes by histogram sort.

Documents are ordered by a hash of their text, then one of their id. The keys at which one shard ends and the next begins
are found by counting: exact bytes below a set of candidate keys are summed over all partitions, and the candidates are
refined around each boundary until it is near enough. Only then do the documents themselves move, once.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.sources.storage import materialize

#: Bits of a key that each round of counting resolves, and rounds for each of the two parts of the key.
DIGIT, ROUNDS = 12, 5
BITS = DIGIT * ROUNDS
#: Share of a shard by which a boundary may be off before it splits the copies of a text.
SPLIT_ABOVE = 0.2
#: Documents that one task numbers.
BLOCK_ROWS = 20_000


def key_part(column: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - BITS)


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys (text part, id part) at which shards 1, 2, ... begin, for ``keys`` (major, minor, size).

    Each round brings at most (shards - 1) * 2^DIGIT sums to the driver. Boundaries lie between two texts, so copies of
    a text stay in one shard, unless that would put a boundary off by more than SPLIT_ABOVE of a shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    near = tolerance * total / shards
    # Per open boundary: bytes that should lie below it, the digits fixed so far as one number, and bytes below those.
    pending = {j: (total * j / shards, 0, 0) for j in range(1, shards)} if total else {}
    found = dict.fromkeys(range(1, shards), (0, 0))
    for level in range(1, 2 * ROUNDS + 1):
        if not pending:
            break
        major = level <= ROUNDS
        column, shift = ("major", BITS - DIGIT * level) if major else ("minor", BITS - DIGIT * (level - ROUNDS))
        digit = F.shiftright(F.col(column), shift).bitwiseAND(F.lit((1 << DIGIT) - 1))
        if level == 1:
            prefix = F.lit(0).cast("long")
        elif major:
            prefix = F.shiftright(F.col("major"), shift + DIGIT)
        else:
            rest = F.shiftright(F.col("minor"), shift + DIGIT) if level > ROUNDS + 1 else F.lit(0)
            prefix = F.concat_ws(":", F.col("major"), rest)
        open_prefixes = {state[1] for state in pending.values()}
        sums = keys.where(prefix.isin(list(open_prefixes))).groupBy(prefix.alias("prefix"), digit.alias("digit")).agg(F.sum("size").alias("size"))
        histogram = defaultdict(list)
        for row in sums.collect():
            histogram[row.prefix].append((row.digit, row.size))
        following = {}
        for j, (goal, at, below) in pending.items():
            for value, size in sorted(histogram[at]):
                if below + size < goal:
                    below += size
                    continue
                before, after = goal - below, below + size - goal
                # Once all digits of its first part are fixed, a key stands for one text.
                enough = max(near, SPLIT_ABOVE * total / shards) if level == ROUNDS else near
                if min(before, after) <= enough or level == 2 * ROUNDS:
                    edge = value if before <= after else value + 1
                    found[j] = boundary(at, edge, level)
                else:
                    following[j] = (goal, refined(at, value, level), below)
                break
        pending = following
    return [found[j] for j in range(1, shards)]


def refined(at: int | str, digit: int, level: int) -> int | str:
    """The prefix that the next round of counting looks into."""
    if level < ROUNDS:
        return (at << DIGIT) | digit
    if level == ROUNDS:
        return f"{(at << DIGIT) | digit}:0"
    major, rest = at.split(":")
    return f"{major}:{(int(rest) << DIGIT) | digit}"


def boundary(at: int | str, edge: int, level: int) -> tuple[int, int]:
    """The smallest key whose digits reach ``edge`` after the prefix ``at``."""
    if level <= ROUNDS:
        return ((at << DIGIT) + edge) << (BITS - DIGIT * level), 0
    major, rest = map(int, at.split(":"))
    return major, ((rest << DIGIT) + edge) << (BITS - DIGIT * (level - ROUNDS))


def shard(docs: DataFrame, id_column: str, text_column: str, shards: int = 24, tolerance: float = 0.002) -> DataFrame:
    """``docs`` with columns size, shard (from 0) and slot (gapless from 0 in each shard).

    A document's size is its UTF-8 bytes plus 8; a null text has none. Rows with equal texts stay in one shard; only a text
    whose copies would put a boundary off by more than SPLIT_ABOVE of a shard is split, and then rows equal in id too stay
    together. Otherwise boundaries are off by ``tolerance`` of a shard or by one text. Columns of these names are
    replaced, all others stay.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot")
    size = (F.coalesce(F.octet_length(text_column), F.lit(0)) + 8).cast("long")
    major, minor = key_part(text_column), key_part(id_column)
    keys = materialize(spark, docs.select(major.alias("major"), minor.alias("minor"), size.alias("size")), "shard-keys")
    place = F.lit(0)
    for first, second in splitters(keys, shards, tolerance):
        place = place + F.when((F.col("_major") > first) | ((F.col("_major") == first) & (F.col("_minor") >= second)), 1).otherwise(0)
    blocks = -(-keys.count() // (shards * BLOCK_ROWS)) or 1
    block = F.pmod(F.col("_minor"), F.lit(blocks))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("shard", place.cast("int")).withColumn("_block", block)

    counts = placed(keys.withColumnsRenamed({"major": "_major", "minor": "_minor"})).groupBy("shard", "_block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("_block")) - F.col("rows")
    starts = counts.select("shard", "_block", before.alias("_before"))
    rows = placed(docs.select(F.struct("*").alias("row"), size.alias("size"), major.alias("_major"), minor.alias("_minor")))
    order = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_major", "_minor"))
    numbered = rows.withColumn("_order", order).join(starts, ["shard", "_block"])
    slot = (F.col("_before") + F.col("_order") - 1).cast("long")
    return numbered.select("row.*", "size", "shard", slot.alias("slot"))
