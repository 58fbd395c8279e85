"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component) for every node of ``edges`` (a, b): component is the smallest node reachable.

    Each pass points every node's larger neighbours, then its smaller ones, to the smallest node it sees, until every
    edge leads straight to a component's smallest node. Chains so shorten by a constant factor a pass, and a table
    never holds more edges than the first. Self-loops and repeated edges do no harm; an empty table gives none.
    """
    spark = edges.sparkSession

    def star(table: DataFrame, larger: bool) -> DataFrame:
        both = table.select("a", "b").union(table.select(F.col("b"), F.col("a"))) if larger else table
        near = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        joined = both.join(near, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        own = near.where("a > low").select("a", F.col("low").alias("b"))
        return joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own).distinct()

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, before = materialize(spark, current, "edges"), None
    while True:
        # A table in which no node has two smaller neighbours and none of these has one itself is a set of stars.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
        current = materialize(spark, star(star(current, True), False), "edges")
