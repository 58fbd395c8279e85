"""Mixing text sources to target weights by Pareto order sampling, with DataFrame functions alone.

A source's target is a number of words. Documents first get the whole copies that are certain; the words left over are
one more copy of some. A document's odds for it grow with its length, as long texts hold more that short ones don't
repeat. Each document draws a random number, turned into odds and divided by its own, and those with the smallest
quotients win until the next would exceed the source's words; documents that still fit fill the rest, long ones first.
Draws are hashes of the ids, so the same table gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.sources.storage import materialize

#: Parts into which each refinement splits the range of quotients, and the number of refinements.
PARTS, LEVELS = 4096, 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size, mean) with each source's ``target``.

    Sources in code point order, null last, take ``weights`` in turn. They divide ``share`` times all words by weight; a
    target stops at ``most`` times its source's size, and what is cut off goes to the others by weight. One row a
    source passes through one task.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    every = Window.partitionBy()
    rows = sizes.withColumn("weight", F.element_at(cycle, place % len(weights) + 1)).withColumn("cap", most * F.col("source_size"))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # Words a unit of weight gets if exactly the sources before this one are stopped; the true figure is the largest.
    unit = (share * F.sum("source_size").over(every) - stopped) / open_weight
    target = F.least("cap", F.col("weight") * F.max("unit").over(every))
    return rows.withColumn("unit", unit).select("source", "source_size", "mean", target.alias("target"))


def odds_quotient(draw: Column, chance: Column, length: Column) -> Column:
    """The draw's odds divided by the document's, q, as q / (1 + q): the same order, but between 0 and 1.

    The document's odds are those of its source's ``chance`` times its ``length``, that of the source's mean being 1.
    """
    won = draw * (1 - chance)
    return won / (won + (1 - draw) * chance * length)


def fillers(left: DataFrame) -> DataFrame:
    """Per source, the ids that fill its gap: of ``left`` (_source, id, size, quotient, gap), all of which would fit alone.

    Sizes are gone through from the largest down, and each gives as many documents as still fit. So what is missing in
    the end is less than any document left out. A source is one row here, with its distinct sizes.
    """
    counts = left.groupBy("_source", "gap", "size").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("_source", "gap").agg(F.sort_array(F.collect_list(F.struct("size", F.col("n").alias("n"))), asc=False).alias("sizes"))
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.array().cast("array<struct<size:bigint,n:bigint>>").alias("taken"))

    def take(state: Column, one: Column) -> Column:
        n = F.least(one["n"], F.floor(state["gap"] / one["size"]))
        taken = F.when(n > 0, F.concat(state["taken"], F.array(F.struct(one["size"].alias("size"), n.alias("n"))))).otherwise(state["taken"])
        return F.struct((state["gap"] - n * one["size"]).alias("gap"), taken.alias("taken"))

    taken = sizes.select(F.col("_source").alias("_from"), F.inline(F.aggregate("sizes", start, take)["taken"]))
    taken = materialize(left.sparkSession, taken.withColumnRenamed("size", "_size"), "mix-fill")
    most = taken.agg(F.max("n")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("_source", "size").orderBy("quotient", "id"))
    first = left.select("_source", "size", "quotient", "id").withColumn("place", place).where(F.col("place") <= int(most))
    chosen = first.join(taken, F.col("_source").eqNullSafe(F.col("_from")) & (F.col("size") == F.col("_size"))).where("place <= n")
    return chosen.groupBy(F.col("_source").alias("_last_source")).agg(F.collect_list("id").alias("last"))


def choices(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row a source: its target, certain copies, chance of one more, the largest winning quotient and the last winners.

    The winners' limit is found like a digit at a time: words are summed by part of the range of quotients, and only
    the part in which the target is reached is looked at more closely. So no task ever sorts a source.
    """
    spark = sized.sparkSession
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean"))
    targets = source_targets(sizes, weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(ratio + 1e-12)
    plan = targets.withColumn("certain", certain).withColumn("chance", F.greatest(ratio - certain, F.lit(0.0)))
    plan = materialize(spark, plan.withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size")), "mix-plan")

    same = F.col("source").eqNullSafe(F.col("_source"))
    quotient = odds_quotient(F.col("draw"), F.col("chance"), F.col("size") / F.col("mean"))
    open_sources = plan.where("chance > 0").select(F.col("source").alias("_source"), "chance", "mean", "missing")
    ranked = sized.where("size > 0").join(open_sources, same).select("source", "id", "size", "missing", quotient.alias("quotient"))
    rows = ranked
    for level in range(1, LEVELS + 1):
        part = F.floor(F.col("quotient") * PARTS**level)
        parts = rows.groupBy("source", "missing", part.alias("part")).agg(F.sum("size").alias("words"))
        reached = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        crossed = parts.withColumn("reached", reached).where("reached > missing").groupBy("source").agg(F.min(F.struct("part", "reached", "words", "missing")).alias("at"))
        left = F.col("at.missing") - (F.col("at.reached") - F.col("at.words"))
        crossed = materialize(spark, crossed.select(F.col("source").alias("_source"), F.col("at.part").alias("part"), left.alias("left")), "mix-part")
        rows = rows.join(crossed, same & (part == F.col("part"))).select("source", "id", "size", "quotient", F.col("left").alias("missing"))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("quotient"))
    winners = rows.withColumn("reached", reached).where("reached <= missing").groupBy("source").agg(F.max("quotient").alias("limit"), F.max("reached").alias("reached"))
    ends = crossed.join(winners, same, "left").select(
        "_source",
        F.coalesce("limit", F.col("part") / PARTS**LEVELS - 1e-15).alias("limit"),
        (F.col("left") - F.coalesce("reached", F.lit(0))).alias("gap"),
    )
    ends = materialize(spark, ends, "mix-limit")
    last = fillers(ranked.join(ends, same).where((F.col("quotient") > F.col("limit")) & (F.col("size") <= F.col("gap"))))
    full = plan.join(ends, same, "left").drop("_source")
    full = full.join(last, F.col("source").eqNullSafe(F.col("_last_source")), "left")
    return materialize(
        spark, full.select("source", "source_size", "mean", "target", "certain", "chance", F.coalesce("limit", F.lit(-1.0)).alias("limit"), "last"), "mix-choices"
    )


def mix(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with columns size, source_size, target and copies: how often the mix takes each document.

    Sizes are words; a null text has none and is taken only with its source's certain copies. Null is a source like any
    other. A source's words never exceed its target, and miss it by less than any document it left out. Rows that share an
    id are taken alike. An
    empty table gives an empty mix. Columns of these four names are replaced, all others stay.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 12) + 0.5) / 2**52
    key = F.col(source_column).alias("source")
    sized = docs.select(F.col(id_column).alias("id"), key, word_count(F.col(text_column)).alias("size"), draw.alias("draw"))
    chosen = choices(materialize(docs.sparkSession, sized, "mix-sizes"), weights, share, most)
    # In one column, those of the table can't clash with the plan's.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), word_count(F.col(text_column)).alias("size"), draw.alias("draw"))
    rows = rows.join(chosen, F.col("row")[source_column].eqNullSafe(F.col("source")))
    wins = (F.col("chance") > 0) & (F.col("size") > 0) & (odds_quotient(F.col("draw"), F.col("chance"), F.col("size") / F.col("mean")) <= F.col("limit"))
    extra = (wins | F.coalesce(F.array_contains("last", F.col("id")), F.lit(False))).cast("long")
    return rows.select("row.*", "size", "source_size", "target", (F.col("certain") + extra).alias("copies"))
