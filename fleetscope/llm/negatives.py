"""Hard negatives: for an anchor and a near row of its label, the rows of other labels that are almost as near.

Rows lie in a tree of split points: each row goes to the child whose split point is nearest, and each split point keeps
the range of its distances to every sibling's rows. A search looks for the best rows whose score lies in a window. Seen
from the anchor that window is a ring, and a sibling is passed over when the ring misses its ranges. The rows that are
left are scored one by one, so results are exact.

Scores are inner products. With one more component that brings every row to the same length, a score fixes a distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.batches import bounded_sample
from fleetscope.sources.storage import materialize

#: Children of a node, levels of the tree, and rows from which split points are drawn.
FANOUT, DEPTH, SAMPLE_ROWS = 8, 2, 4096
LEAVES = FANOUT**DEPTH
#: Most rows of a leaf, and most searches, that meet in one task; a fuller leaf is read in several parts.
PART_ROWS, SEARCH_ROWS = 50_000, 20_000
#: Scores held at a time while a leaf is ranked.
CELLS = 4_000_000


@dataclass
class SplitTree:
    """Split points by level: ``points[l]`` is (nodes of level l, FANOUT, dimensions); ``length`` is that of all rows.

    ``near`` and ``far`` hold, per leaf and level, the least and greatest distance of the leaf's rows to each split point
    of the node above it: (LEAVES, DEPTH, FANOUT).
    """

    points: list[np.ndarray]
    length: float
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the component that gives all of them the same length."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors * vectors).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def file(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each row, and its distances to the split points it passed: (rows, DEPTH, FANOUT)."""
        own, node = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        passed = np.empty((len(vectors), DEPTH, FANOUT))
        for level, points in enumerate(self.points):
            for at in np.unique(node):
                rows = np.flatnonzero(node == at)
                passed[rows, level] = distances(own[rows], points[at])
            node = node * FANOUT + passed[:, level].argmin(axis=1)
        return node, passed

    def reached(self, vectors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which leaves can hold rows at a distance from ``inner`` to ``outer`` of each vector: (vectors, LEAVES)."""
        own = np.hstack([vectors, np.zeros((len(vectors), 1))])
        open_ = np.repeat(np.isfinite(self.near[:, 0, 0])[None], len(vectors), axis=0)
        for level, points in enumerate(self.points):
            below = LEAVES // FANOUT**level
            for at in range(len(points)):
                leaves = slice(at * below, (at + 1) * below)
                away = distances(own, points[at])[:, None]
                least = np.maximum(self.near[leaves, level] - away, away - self.far[leaves, level]).max(axis=2)
                most = (away + self.far[leaves, level]).min(axis=2)
                slack = 1e-6 * (1 + outer[:, None])
                open_[:, leaves] &= (least <= outer[:, None] + slack) & (most >= inner[:, None] - slack)
        return open_


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (rows * rows).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(square, 0))


def grow(sample: np.ndarray, length: float, seed: int = 29) -> SplitTree:
    """A tree whose split points are sampled rows; each is chosen far from those before it among a few drawn."""
    rng, tree = np.random.default_rng(seed), SplitTree([], length)
    rows, node = tree.lifted(sample), np.zeros(len(sample), np.int64)
    for level in range(DEPTH):
        points = np.zeros((FANOUT**level, FANOUT, rows.shape[1]))
        for at in range(len(points)):
            own = rows[node == at] if (node == at).any() else rows
            drawn = own[rng.integers(len(own), size=8 * FANOUT)]
            points[at, 0] = drawn[0]
            for k in range(1, FANOUT):
                points[at, k] = drawn[distances(drawn, points[at, :k]).min(axis=1).argmax()]
        tree.points.append(points)
        child = np.array([distances(row[None], points[at])[0].argmin() for row, at in zip(rows, node, strict=True)], np.int64)
        node = node * FANOUT + child
    return tree


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def best(found: pa.Table, searches: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of ``found`` for each search, within its window."""
    if not found.num_rows or not searches.num_rows:
        return pa.table({"search": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    found = found.sort_by("id")
    ids, labels, own = found["id"].to_numpy(), found["label"].to_numpy(), matrix(found["vector"])
    asked, low, high = searches["anchor"].to_numpy(), searches["low"].to_numpy(), searches["high"].to_numpy()
    wanted, label = matrix(searches["vector"]), searches["anchor_label"].to_numpy()
    step, picked = max(1, CELLS // max(1, len(ids))), []
    for at in range(0, len(asked), step):
        part = slice(at, at + step)
        scores = wanted[part] @ own.T
        fits = (labels == label[part, None]) == same_label
        fits &= (ids != asked[part, None]) & (scores >= low[part, None]) & (scores <= high[part, None])
        scores[~fits] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(scores), 1), -np.inf)
        above = scores > least
        # Of equal scores at the border the smaller ids, which come first, fill the places left.
        level = fits & (scores == least)
        above |= level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
        search, row = np.nonzero(above)
        picked.append((search + at, row, scores[search, row]))
    search, row, score = (np.concatenate(column) for column in zip(*picked, strict=True))
    return pa.table({"search": searches["search"].to_numpy()[search], "id": ids[row], "score": score})


def in_windows(filed: DataFrame, tree: SplitTree, parts: dict[int, int], searches: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each search, with their scores: columns search, id, score, rank.

    ``searches`` has columns search, anchor, anchor_label, vector, low and high; the window is low <= score <= high. Each
    search first visits the leaf that its anchor lies in. If that holds ``k`` rows of the window, the last of them
    narrows the window for all other leaves.
    """
    spark = filed.sparkSession
    searches = materialize(spark, searches, "negative-searches")
    blocks = max(1, -(-searches.count() // SEARCH_ROWS))
    schema = f"leaf long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in searches.schema)}"
    pieces = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in parts.items() for x in pair]), F.col("leaf"))
    rows = filed.withColumn("part", F.pmod(F.xxhash64("id"), pieces)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def visits(home: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = matrix(batch.column("vector"))
                leaf = tree.file(vectors)[0]
                if home:
                    search = np.arange(len(leaf))
                else:
                    square = tree.length**2 + (vectors * vectors).sum(axis=1)
                    inner, outer = (np.sqrt(np.maximum(square - 2 * batch.column(side).to_numpy(), 0)) for side in ("high", "low"))
                    open_ = tree.reached(vectors, inner, outer)
                    open_[np.arange(len(leaf)), leaf] = False
                    search, leaf = np.nonzero(open_)
                for at in range(0, len(leaf), 10_000):
                    taken = batch.take(pa.array(search[at : at + 10_000]))
                    yield pa.record_batch([pa.array(leaf[at : at + 10_000]), *taken.columns], ["leaf", *batch.schema.names])

        return run

    def ranked(asked: DataFrame, home: bool) -> DataFrame:
        sent = asked.repartition("search").mapInArrow(visits(home), schema).where(F.col("leaf").isin(list(parts)))
        sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
        sent = sent.withColumn("block", F.pmod(F.xxhash64("search"), F.lit(blocks)).cast("int"))
        met = rows.groupBy("leaf", "part", "block").cogroup(sent.groupBy("leaf", "part", "block"))
        return met.applyInArrow(lambda found, wanted: best(found, wanted, same_label, k), "search long, id long, score double")

    near = materialize(spark, ranked(searches, True), "negative-home")
    order = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    last = near.withColumn("rank", order).where(F.col("rank") == k).select("search", F.col("score").alias("least"))
    narrowed = searches.join(last, "search", "left").withColumn("low", F.greatest("low", "least")).select(*searches.columns)
    every = near.unionByName(ranked(narrowed, False))
    return every.withColumn("rank", order).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    id_column: str,
    vector_column: str,
    label_column: str,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the ``positives`` rows of its label with the largest inner product. For each of them come
    the ``negatives`` best rows of other labels whose score is between ``share`` percent of the positive's. Ties go to the
    smaller id. Anchors or positives without such rows give none. Ids and labels are integers; labels, ids and vectors
    that are null, empty vectors and those with null or non-finite components take no part, nor do vectors of another
    length than most sampled ones. Scores are sums in double precision, exact for whole numbers below 2 ** 53. Rows that
    share an id count as one: that with the smallest label and vector. Other columns are ignored.
    """
    spark = rows.sparkSession
    taken = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable(F.col(vector_column)))
    one = F.min(F.struct(F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"), is_anchor.alias("anchors")))
    taken = materialize(spark, taken.groupBy(F.col(id_column).cast("long").alias("id")).agg(one.alias("one")).select("id", "one.*"), "negative-rows")
    sample = bounded_sample(taken, "id", SAMPLE_ROWS).select("vector").toArrow()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    sizes = pa.compute.list_value_length(sample)
    size = pa.compute.mode(sizes)[0]["mode"].as_py()
    taken = taken.where(F.size("vector") == size)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    tree = grow(matrix(sample.filter(pa.compute.equal(sizes, size))), float(np.sqrt(taken.agg(F.max(square)).first()[0])))

    def filing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(matrix(batch.column("vector")))[0] if batch.num_rows else np.zeros(0, np.int64)
            yield pa.record_batch([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, counts = np.full((LEAVES, DEPTH * FANOUT), np.inf), np.zeros((LEAVES, DEPTH * FANOUT)), np.zeros(LEAVES, np.int64)
        for batch in batches:
            if batch.num_rows:
                leaf, passed = tree.file(matrix(batch.column("vector")))
                passed = passed.reshape(len(leaf), -1)
                np.minimum.at(near, leaf, passed)
                np.maximum.at(far, leaf, passed)
                counts += np.bincount(leaf, minlength=LEAVES)
        leaf, point = (index.ravel() for index in np.indices(near.shape))
        used = counts[leaf] > 0
        yield pa.record_batch([pa.array(x[used]) for x in (leaf, point, near.ravel(), far.ravel(), counts[leaf])], ["leaf", "point", "near", "far", "rows"])

    filed = materialize(spark, taken.mapInArrow(filing, "leaf long, id long, label long, vector array<double>, anchors boolean"), "negative-leaves")
    measured = taken.mapInArrow(ranges, "leaf long, point long, near double, far double, rows long").groupBy("leaf", "point")
    tree.near, tree.far, parts = np.full((LEAVES, DEPTH, FANOUT), np.inf), np.zeros((LEAVES, DEPTH, FANOUT)), {}
    for leaf, point, near, far, count in measured.agg(F.min("near"), F.max("far"), F.sum("rows")).collect():
        tree.near[leaf, point // FANOUT, point % FANOUT], tree.far[leaf, point // FANOUT, point % FANOUT] = near, far
        parts[leaf] = -(-count // PART_ROWS)

    anchors = filed.where("anchors").select(F.col("id").alias("search"), F.col("id").alias("anchor"), F.col("label").alias("anchor_label"), "vector")
    anchors = anchors.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    stored = filed.select("leaf", "id", "label", "vector")
    close = in_windows(stored, tree, parts, anchors, True, positives)
    close = materialize(spark, close.select(F.col("search").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")), "negative-positives")
    window = [(F.lit(float(side)) * F.col("positive_score") / 100).alias(name) for side, name in zip(share, ("low", "high"), strict=True)]
    pair = close.withColumn("search", F.col("anchor") * positives + F.col("place") - 1)
    windows = pair.where("positive_score >= 0").join(anchors.drop("search", "low", "high"), "anchor").select("search", "anchor", "anchor_label", "vector", *window)
    mined = in_windows(stored, tree, parts, windows, False, negatives)
    found = mined.select("search", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    return pair.join(found, "search").select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
