"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the corpus tables) and returns the documents that it keeps, with the same
columns; the last returns the sequences. ``run`` stores every stage's result before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import jobs, mixing, packing, repeats, simhash, toxicity
from fleetscope.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the threshold."""
    machine = jobs.toxicity_machine(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.scorer(spark, machine)(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, "doc_id", "text", words=3)
    dropped = found.where("id > component").select(F.col("id").alias("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also stand elsewhere; a document of which nothing is left stays, with an empty text."""
    found = repeats.with_repeats(docs, "doc_id", "text")
    cut = found.withColumn("text", F.when(F.size("repeats") > 0, repeats.kept_text("text", "repeats")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    mixed = mixing.mix(docs, "doc_id", "text", "source").where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and lay their pieces into sequences of fixed length."""
    return packing.pack(docs, "doc_id", "text", jobs.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result is the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
