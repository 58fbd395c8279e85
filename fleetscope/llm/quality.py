"""Quality rules whose limits adapt to each language and source, with DataFrame functions alone.

Every document gets a few figures, such as its share of repeated words. Their distributions are summarised by sketches
with buckets of equal ratio, kept as plain counts: two sketches merge by adding, and any quantile is right within
ACCURACY. A figure far outside the middle half of its language and source marks a document as poor.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.sources.storage import materialize

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Relative error of the sketches' quantiles.
ACCURACY = 0.01
#: Judged figures, each with the least width its middle half counts as, so that sources of equal texts keep some room.
FIGURES = {"word_length": 0.5, "symbol_share": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}
#: How many widths a figure may lie above the upper quartile; word length may lie as far below the lower one too.
REACH = 3.0
#: Documents a source needs in a language for limits of its own; others share their language's, or all documents'.
LEAST_DOCUMENTS = 200


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, however often it stands in inner functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in runs of three that occur twice or more, the first occurrence included."""

    def starts(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda i: F.struct(F.xxhash64(own[i], own[i + 1], own[i + 2]).alias("run"), i.alias("at")))

    def shared(runs: Column) -> Column:
        return F.filter(runs, lambda run, i: (run["run"] == F.get(runs, i - 1)["run"]) | (run["run"] == F.get(runs, i + 1)["run"]))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, one: total + one)

    def count(own: Column) -> Column:
        places = once(F.sort_array(starts(own)), lambda runs: F.sort_array(F.transform(shared(runs), lambda run: run["at"])))
        return F.when(F.size(own) > 3, once(places, covered)).otherwise(F.lit(0).cast("long"))

    return once(words, count)


def measured(docs: DataFrame, id_column: str, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """Columns id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != "")
    by_word = once(words, lambda own: F.struct(F.size(own).cast("long").alias("n_words"), repeated_words(own).alias("n_repeat_words")))
    by_line = once(lines, lambda own: F.struct(F.size(own).cast("long").alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))
    return rows.select(
        "id",
        "lang",
        "source",
        F.char_length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        by_word.alias("by_word"),
        by_line.alias("by_line"),
    ).select("id", "lang", "source", "word_chars", "n_symbols", "by_word.*", "by_line.*")


def figures() -> dict[str, Column]:
    """The judged figures of documents that have words."""
    return {
        "word_length": F.col("word_chars") / F.col("n_words"),
        "symbol_share": F.col("n_symbols") / F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_words": F.col("n_repeat_words") / F.col("n_words"),
    }


def sketch(rows: DataFrame) -> DataFrame:
    """Documents by lang, source, figure and bucket; sums over any of the first two are sketches too."""
    growth = math.log((1 + ACCURACY) / (1 - ACCURACY))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("figure"), value.alias("value")) for name, value in figures().items()]))
    found = rows.select("lang", "source", each.alias("one")).select("lang", "source", "one.*")
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / growth))
    return found.groupBy("lang", "source", "figure", bucket.alias("bucket")).agg(F.count("*").alias("documents"))


def limits(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the number of documents, and the lowest and highest value of every figure that is not far out."""
    merged = counts.groupBy(*keys, "figure", "bucket").agg(F.sum("documents").alias("documents"))
    whole = Window.partitionBy(*keys, "figure")
    below = F.sum("documents").over(whole.orderBy(F.col("bucket").asc_nulls_first()))
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise((1 - ACCURACY) * F.exp(F.col("bucket") * math.log((1 + ACCURACY) / (1 - ACCURACY))))
    ranked = merged.select(*keys, "figure", value.alias("value"), below.alias("below"), F.sum("documents").over(whole).alias("documents"))
    quartile = {q: F.min(F.when(F.col("below") >= q * F.col("documents"), F.col("value"))) for q in (0.25, 0.75)}
    found = ranked.groupBy(*keys, "figure").agg(F.max("documents").alias("documents"), quartile[0.25].alias("low"), quartile[0.75].alias("high"))
    least = F.element_at(F.create_map(*[F.lit(x) for pair in FIGURES.items() for x in pair]), F.col("figure"))
    room = REACH * F.greatest(F.col("high") - F.col("low"), least)
    span = F.struct((F.col("low") - room).alias("low"), (F.col("high") + room).alias("high"))
    return found.groupBy(*keys).agg(F.max("documents").alias("documents"), *[F.max(F.when(F.col("figure") == name, span)).alias(name) for name in FIGURES])


def adapted(counts: DataFrame) -> DataFrame:
    """Limits for every lang and source, from the smallest of its own, its language's and all sketches that suffices."""
    own = limits(counts, ["lang", "source"])
    spoken = limits(counts, ["lang"]).select(F.col("lang").alias("_lang"), F.struct("documents", *FIGURES).alias("spoken"))
    every = limits(counts, []).select(F.struct(*FIGURES).alias("every"))
    joined = own.join(spoken, F.col("lang").eqNullSafe(F.col("_lang"))).join(every, F.lit(True))

    def chosen(name: str) -> Column:
        shared = F.when(F.col("spoken.documents") >= LEAST_DOCUMENTS, F.col(f"spoken.{name}")).otherwise(F.col(f"every.{name}"))
        return F.when(F.col("documents") >= LEAST_DOCUMENTS, F.col(name)).otherwise(shared)

    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *[chosen(name).alias(name) for name in FIGURES])


def judge(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    lang_column: str,
    source_column: str,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """One row a document: its figures, ``base_failed``, ``kept`` and ``outlying``, the figures that are far out.

    Columns: id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, base_failed, outlying,
    kept. Documents with fewer than ``least_words`` words, or with more than ``most_repeated`` percent of their words in
    repeated runs of three, fail before any limit is asked, and don't shape the limits. A null text has no words; null is
    a language and a source like any other. Rows that repeat are judged as often. Other columns are ignored. An empty
    table gives an empty one.
    """
    rows = measured(docs, id_column, text_column, lang_column, source_column)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = materialize(docs.sparkSession, rows.withColumn("base_failed", failed), "quality-figures")
    bounds = materialize(docs.sparkSession, adapted(sketch(rows.where("not base_failed"))), "quality-limits")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    flags = []
    for name, value in figures().items():
        far = value > F.col(f"{name}.high")
        if name == "word_length":
            far |= value < F.col(f"{name}.low")
        flags.append(F.when(~F.col("base_failed") & far, F.lit(name)))
    judged = rows.join(bounds, same, "left").withColumn("outlying", F.array_compact(F.array(*flags)))
    kept = ~F.col("base_failed") & (F.size("outlying") == 0)
    return judged.withColumn("kept", kept).drop("_lang", "_source", *FIGURES)
