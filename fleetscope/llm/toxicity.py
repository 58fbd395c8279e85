"""Toxicity scores from a factorization machine over hashed terms.

Every distinct term of a text switches on one hashed feature. The machine adds a weight for each feature and, through a
short latent vector for each, a weight for every pair of them; a pair such as an insult and the mention of a group can
so count for more than its parts. It is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.batches import bounded_sample, flat_text, map_text

BUCKETS = 1 << 18
LATENT = 4
THRESHOLD = 0.3
#: Standard deviations from chance at which a term takes part in the training, alone or for its pair with another.
TELLING, TELLING_PAIR = 3.0, 6.0
#: Terms, the commonest of those that tell nothing alone, whose pairs are counted.
PAIRED = 2048
#: Letters in lower case, everything else in ASCII a blank; bytes of other scripts stay as they are.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> set[bytes]:
    return set(text.translate(FOLD).split())


def buckets(words: set[bytes], known: dict[bytes, int]) -> list[int]:
    """Hashed feature of each word; ``known`` remembers words across texts and is emptied when it grows large."""
    if len(known) > 200_000:
        known.clear()
    out = []
    for word in words:
        at = known.get(word)
        if at is None:
            at = known[word] = zlib.crc32(word) & (BUCKETS - 1)
        out.append(at)
    return out


class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the product of their latent vectors)."""

    def __init__(self, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.table = np.zeros((BUCKETS, 1 + LATENT), np.float32)
        self.table[:, 1:] = rng.normal(0, 0.01, (BUCKETS, LATENT))

    def raw(self, features: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores before the sigmoid of texts whose features lie one after another, ``starts`` and ``sizes`` apart."""
        rows = self.table[features]
        rows = np.concatenate([rows, np.zeros((1, rows.shape[1]), np.float32)])
        sums = np.add.reduceat(rows, starts) * (sizes > 0)[:, None]
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts) * (sizes > 0)[:, None]
        # Dividing the pair part by the number of terms keeps long texts from outweighing their content.
        active = np.maximum(1, np.add.reduceat(np.append(self.table[features, 0] != 0, False).astype(np.int64), starts) * (sizes > 0))
        pairs = 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares.sum(axis=1)) / active
        return self.bias + sums[:, 0] + pairs

    def fit(self, texts: list[np.ndarray], targets: np.ndarray, epochs: int = 12, seed: int = 11) -> None:
        """AdaGrad on the logistic loss, one text at a time; only the bias and the features of the text move."""
        rng = np.random.default_rng(seed)
        share = float(np.clip(targets.mean(), 1e-3, 1 - 1e-3))
        self.bias = float(np.log(share / (1 - share)))
        seen, seen_bias = np.full_like(self.table, 1e-3), 1.0
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                own = texts[i]
                rows = self.table[own]
                total = rows.sum(axis=0)
                pairs = 0.5 * ((total[1:] ** 2).sum() - (rows[:, 1:] ** 2).sum()) / max(1, len(own))
                error = 1 / (1 + np.exp(-np.clip(self.bias + total[0] + pairs, -30, 30))) - targets[i]
                seen_bias += error**2
                self.bias -= 0.5 * error / np.sqrt(seen_bias)
                grad = np.empty_like(rows)
                grad[:, 0] = error
                grad[:, 1:] = error * (total[1:] - rows[:, 1:]) / max(1, len(own))
                grad += 1e-4 * rows
                seen[own] += grad**2
                self.table[own] = rows - 0.2 * grad / np.sqrt(seen[own])


def train(
    labelled: DataFrame, id_column: str, text_column: str, label_column: str, sample_rows: int = 12000
) -> FactorizationMachine | None:
    """Fit on at most ``sample_rows`` documents with a 0/1 label; None when there are none.

    Only telling terms take part: those that texts of label 1 hold more or less often than chance allows, and common ones
    for which that is true of a pair. The weights of all others would merely store the labels of single documents.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")
    ).where("text is not null and label in (0, 1)")
    known: dict[bytes, int] = {}

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_text(batch.column("text"))
        raw = data.tobytes()
        found = [np.unique(np.array(buckets(terms(raw[a:b]), known), np.int32)).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.record_batch([batch.column("id").cast(pa.string()), batch.column("label"), pa.array(found, pa.binary())], ["id", "label", "features"])

    sample = map_text(bounded_sample(rows, "id", sample_rows), "text", hashed, "id string, label int, features binary")
    got = sorted(sample.collect())
    if not got:
        return None
    texts = [np.frombuffer(row.features, np.int32) for row in got]
    targets = np.array([row.label for row in got], np.float64)
    telling = telling_terms(texts, targets)
    machine = FactorizationMachine()
    machine.table[~telling] = 0
    machine.fit([own[telling[own]] for own in texts], targets)
    return machine


def deviations(own: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """How many standard deviations counts in texts of label 1 lie from what chance gives."""
    return (own - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1))


def telling_terms(texts: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Which features tell something of the label, alone or in a pair of two that tell nothing alone."""
    share, none = targets.mean(), np.zeros(0, np.int32)
    total = np.bincount(np.concatenate(texts), minlength=BUCKETS)
    own = np.bincount(np.concatenate([texts[i] for i in np.flatnonzero(targets)] or [none]), minlength=BUCKETS)
    telling = np.abs(deviations(own, total, share)) >= TELLING
    common = np.argsort(np.where(telling, 0, -total), kind="stable")[:PAIRED]
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    both, toxic = np.zeros((2, len(common), len(common)), np.float32)
    for at in range(0, len(texts), 1000):
        held = np.zeros((len(texts[at : at + 1000]), len(common)), np.float32)
        for row, features in zip(held, texts[at : at + 1000], strict=True):
            known = place[features]
            row[known[known >= 0]] = 1
        both += held.T @ held
        held = held[targets[at : at + 1000] > 0]
        toxic += held.T @ held
    np.fill_diagonal(toxic, both.diagonal() * share)
    telling[common[(np.abs(deviations(toxic, both, share)) >= TELLING_PAIR).any(axis=1)]] = True
    return telling


def scorer(spark: SparkSession, machine: FactorizationMachine | None) -> Callable[[Column], Column]:
    """A column function from whole texts to how likely they are toxic, from 0 to 1.

    A null text counts as empty and gets the base rate; without a machine every text gets 0.
    """
    if machine is None:
        return lambda text: F.lit(0.0)
    model = spark.sparkContext.broadcast(cloudpickle.dumps(machine))
    loaded: list[FactorizationMachine] = []
    known: dict[bytes, int] = {}

    @F.arrow_udf("double")
    def chance(column: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(pickle.loads(model.value))
        data, offsets = flat_text(column)
        out = []
        for at in range(0, len(column), 500):
            ends = offsets[at : at + 501].tolist()
            found = [buckets(terms(data[a:b].tobytes()), known) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes = np.array([len(own) for own in found])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            features = np.fromiter((one for own in found for one in own), np.int64, int(sizes.sum()))
            out.append(1 / (1 + np.exp(-np.clip(loaded[0].raw(features, starts, sizes).astype(np.float64), -30, 30))))
        # Idle workers stay beside their executor, so they hold no more than they need.
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return chance


def score(docs: DataFrame, machine: FactorizationMachine | None, id_column: str, text_column: str) -> DataFrame:
    """Columns (id, score, predicted): how likely each whole text is toxic, and whether that reaches THRESHOLD.

    Other columns are ignored; repeated rows score alike.
    """
    chance = scorer(docs.sparkSession, machine)(F.col(text_column))
    scored = docs.select(F.col(id_column).alias("id"), chance.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
