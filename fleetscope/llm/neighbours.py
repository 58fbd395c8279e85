"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are grown on a bounded sample: each node splits its vectors at the median of a random projection. Every row is
then filed into one leaf of each tree. A query walks all trees through one priority queue that always opens the branch
nearest to the query next, and the vectors of the leaves it reaches are ranked exactly. How many leaves a query opens is
measured on the sample, so that the forest finds the wanted share of true neighbours there.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.batches import bounded_sample

TREES = 4
#: Rows a leaf should hold, and sampled rows that a split needs at least.
LEAF_ROWS, LEAST_SAMPLED = 512, 8
#: Queries, and rows of a leaf, that meet in one task at a time.
QUERY_BLOCK, PART_ROWS = 20_000, 50_000


@dataclass
class Forest:
    """Complete binary trees of equal depth, node k's children being 2k + 1 and 2k + 2."""

    directions: np.ndarray  # (trees, nodes, dimensions)
    medians: np.ndarray  # (trees, nodes)
    depth: int
    opened: int = 0
    fullest: float = 1.0  # share of the sample in the leaf that holds most

    @property
    def inner(self) -> int:
        return (1 << self.depth) - 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered through all trees: (vectors, trees)."""
        out = np.empty((len(vectors), len(self.medians)), np.int64)
        for t in range(len(self.medians)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[t, node]) > self.medians[t, node]
                node = 2 * node + 1 + side
            out[:, t] = node - self.inner + (t << self.depth)
        return out

    def search(self, vector: np.ndarray, limit: int) -> list[int]:
        """The first ``limit`` leaves in the order in which the shared queue reaches them."""
        margins = self.directions @ vector - self.medians if self.depth else None
        queue = [(0.0, t, 0) for t in range(len(self.medians))]
        found: list[int] = []
        while queue and len(found) < limit:
            far, t, node = heapq.heappop(queue)
            while node < self.inner:
                margin = float(margins[t, node])
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (far + margin * margin, t, 4 * node + 3 - near))
                node = near
            found.append(node - self.inner + (t << self.depth))
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def grow(sample: np.ndarray, rows: int, k: int, recall: float, seed: int = 23) -> Forest:
    """A forest for ``rows`` vectors grown on the unit vectors ``sample``; ``recall`` sets how many leaves a query opens."""
    rng = np.random.default_rng(seed)
    depth = max(0, min(int(np.ceil(np.log2(max(1, rows / LEAF_ROWS)))), int(np.log2(max(1, len(sample) / LEAST_SAMPLED)))))
    inner = (1 << depth) - 1
    directions = unit(rng.normal(size=(TREES * max(1, inner), sample.shape[1]))).reshape(TREES, -1, sample.shape[1])[:, :inner]
    medians = np.zeros((TREES, inner))
    for t in range(TREES):
        members = {0: sample}
        for node in range(inner):
            own = members.pop(node)
            along = own @ directions[t, node]
            medians[t, node] = np.median(along) if len(own) else 0.0
            members[2 * node + 1], members[2 * node + 2] = own[along <= medians[t, node]], own[along > medians[t, node]]
    forest = Forest(directions, medians, depth)
    every = TREES << depth
    filed, ranks = forest.leaves(sample), []
    forest.fullest = np.bincount(filed.ravel()).max() / len(sample)
    for at in rng.permutation(len(sample))[:200]:
        likeness = sample @ sample[at]
        likeness[at] = -2
        reached = np.empty(every, np.int64)
        reached[forest.search(sample[at], every)] = np.arange(every)
        ranks.append(reached[filed[np.argsort(-likeness)[:k]]].min(axis=1))
    forest.opened = int(np.quantile(np.concatenate(ranks), recall)) + 1 if ranks else every
    return forest


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    is_query: Column,
    k: int = 5,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Columns (query_id, rank, id, score): the ``k`` nearest found of each row for which ``is_query`` holds.

    All rows but the query's own are candidates; score is the cosine in double precision, ties go to the smaller id.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those of another length than
    the first sampled one. Of equal vectors only the k + 1 smallest ids can ever be returned, so only they are filed. At
    most ``sample_rows`` vectors reach the driver. The sample bounds the number of leaves, so leaves grow with the table;
    each is searched in parts of about ``part_rows`` rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    sample = bounded_sample(rows, "id", sample_rows).select("vector").toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    size = len(sample[0])
    rows = rows.where(F.size("vector") == size)
    same = sample.filter(pa.compute.equal(pa.compute.list_value_length(sample), size))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    grown = grow(unit(matrix(same)), total, k, recall)
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(grown))
    blocks, parts = -(-asking // QUERY_BLOCK) or 1, int(np.ceil(grown.fullest * total / part_rows))

    def visits(search: bool):
        def run(batches):
            forest = cloudpickle.loads(shared.value)
            for batch in batches:
                own = unit(matrix(batch.column("vector")))
                if search:
                    found = [forest.search(vector, forest.opened) for vector in own]
                    owner, leaf = np.repeat(np.arange(len(own)), [len(f) for f in found]), np.array([x for f in found for x in f], np.int64)
                else:
                    leaf = forest.leaves(own).ravel()
                    owner = np.repeat(np.arange(len(own)), TREES)
                for at in range(0, len(leaf), 20_000):
                    pick = pa.array(owner[at : at + 20_000])
                    yield pa.record_batch([pa.array(leaf[at : at + 20_000]), batch.column("id").take(pick), batch.column("vector").take(pick)], ["leaf", "id", "vector"])

        return run

    def rank(members: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = members["id"].to_numpy(), queries["id"].to_numpy()
        if not len(ids) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own, wanted = matrix(members["vector"]), matrix(queries["vector"])
        lengths, out = np.sqrt((own * own).sum(axis=1)), []
        for at in range(0, len(wanted), 1024):
            rough = unit(wanted[at : at + 1024]) @ (own / lengths[:, None]).T
            for i, row in enumerate(rough, at):
                row[ids == asked[i]] = -2
                least = np.partition(row, -k)[-k] if len(row) > k else -1.5
                pick = np.flatnonzero(row >= max(least - 1e-9, -1.5))
                exact = (own[pick] * wanted[i]).sum(axis=1) / (lengths[pick] * np.sqrt((wanted[i] * wanted[i]).sum()))
                best = np.lexsort((ids[pick], -exact))[:k]
                out.append((np.full(len(best), asked[i]), ids[pick][best], exact[best]))
        query, found, score = (np.concatenate(column) for column in zip(*out, strict=True))
        return pa.table({"query_id": query, "id": found, "score": score})

    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    filed = rows.select("id", "vector").withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy").mapInArrow(visits(False), "leaf long, id long, vector array<double>")
    filed = filed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    filed = filed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = rows.where("asks").select("id", "vector").repartition("id").mapInArrow(visits(True), "leaf long, id long, vector array<double>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["leaf", "part", "block"]
    met = filed.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(rank, "query_id long, id long, score double")
    once = met.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return once.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
