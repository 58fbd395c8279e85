"""The package's jobs over a folder of corpus tables, each (spark, folder) -> DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding)
and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm import chat, dialogues, edits, language, mixing, negatives, neighbours, packing, quality, repeats, sharding, simhash, toxicity
from fleetscope.llm.batches import id_remainder
from fleetscope.sources.storage import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by id, is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    net = language.train(docs.where(~held_out), "doc_id", "text", "lang")
    found = language.predict(docs, net, "doc_id", "text").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them, by id, is held out from training."""
    docs, held_out = table(spark, folder, "documents"), id_remainder("doc_id", 4) == 2
    machine = toxicity_machine(docs.where(~held_out), table(spark, folder, "labels"))
    found = toxicity.score(docs, machine, "doc_id", "text").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_machine(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine | None:
    """A machine trained on the documents that have a label."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    return toxicity.train(labelled, "doc_id", "text", "toxic")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text", words=3)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), text.alias("fingerprint"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in passages of 200 bytes or more, and a digest of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = repeats.with_repeats(docs, "doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, one: total + one["stop"] - one["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(repeats.kept_bytes("text", "repeats"), 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    docs = table(spark, folder, "documents")
    return packing.pack(docs, "doc_id", "text", tokenizer_file(), with_tokens=False).withColumnRenamed("id", "doc_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; 24 shards of near equal bytes, copies of a text together."""
    found = sharding.shard(table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text", shards=24)
    return found.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, by its source's weight."""
    found = mixing.mix(table(spark, folder, "documents").select("doc_id", "text", "source"), "doc_id", "text", "source")
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    asks = F.col("vec_id") % 50 == 0
    return neighbours.nearest(table(spark, folder, "embeddings"), "vec_id", "embedding", asks).withColumnRenamed("id", "vec_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their texts."""
    found = chat.format_chats(turns, "conv_id", "turn", "role", "text").withColumn("read", chat.digests("formatted", "learned"))
    return found.select(F.col("id").alias("conv_id"), "read.*", F.char_length("formatted").cast("long").alias("formatted_chars"))


def edit_likeness(chained: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike a text's is to its edit's and to the next text's.

    ``chained`` holds documents in order, cut into chains: columns doc_id, text, edited, chain, place (in the chain) and
    closing, true for a chain's last row, which repeats the first document of the next chain and is not returned.
    ``class`` is the smallest doc_id that near copies among the texts lead to.
    """
    rows = chained.select(
        "doc_id",
        "chain",
        "place",
        "closing",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("text").alias("fingerprint"),
        F.col("edited").alias("edited_fingerprint"),
    )
    prints = materialize(rows.sparkSession, edits.fingerprints(rows, ["fingerprint", "edited_fingerprint"]), "edit-fingerprints")
    following = F.lead("fingerprint").over(Window.partitionBy("chain").orderBy("place"))
    paired = prints.withColumn("following", following).where("not closing")
    return edits.with_classes(paired, "doc_id", "fingerprint").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        edits.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        edits.likeness("fingerprint", "following").alias("near_next"),
        "class",
    )


def repair_digests(turns: DataFrame, every: DataFrame) -> DataFrame:
    """What the repair of each conversation found and did; conversations of ``every`` without turns left have zeros."""
    found = dialogues.audits(turns, "conv_id", "turn", "role", "text").withColumnRenamed("id", "conv_id")
    filled = {name: F.coalesce(name, F.lit(0).cast("long")) for name in dialogues.FIGURES}
    filled |= {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))}
    return every.select("conv_id").distinct().join(found, "conv_id", "left").withColumns(filled)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document, and whether it meets the fixed rules and the limits of its language and source."""
    found = quality.judge(table(spark, folder, "documents"), "doc_id", "text", "lang", "source").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "outlying")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """The ten hardest negatives of every hundredth whole-number vector for each of its five nearest of the same label."""
    found = negatives.hard_negatives(vectors, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
