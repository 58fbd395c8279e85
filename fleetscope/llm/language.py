"""Language identification with a byte convolutional network trained in numpy.

A text is read as UTF-8 bytes in windows of fixed length. Filters of several widths slide over each window, max pooling
keeps every filter's strongest response, and a softmax layer turns the pooled responses into language probabilities.
A document's prediction is the softmax of the mean logits of all its windows, so the whole text counts.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.batches import bounded_sample, flat_text, map_text

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Filter positions in a window; the window itself is longer by the widest filter's reach.
POSITIONS = 256
WINDOW = POSITIONS + max(WIDTHS) - 1
SPACE = 32


def windows(data: np.ndarray) -> np.ndarray:
    """The bytes of one text as rows of WINDOW bytes, the last padded with spaces; no text gives one blank row."""
    rows = max(1, -(-len(data) // WINDOW))
    out = np.full(rows * WINDOW, SPACE, np.uint8)
    out[: len(data)] = data
    return out.reshape(rows, WINDOW)


class ByteConvNet:
    """Filters of each width as tables indexed by (offset in the filter, byte): a convolution over one-hot bytes."""

    def __init__(self, labels: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.tables = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def responses(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Each filter's response at each position: (windows, POSITIONS, FILTERS)."""
        out = table[0].take(rows[:, :POSITIONS], axis=0)
        for k in range(1, len(table)):
            out += table[k].take(rows[:, k : k + POSITIONS], axis=0)
        return out

    def logits(self, rows: np.ndarray) -> np.ndarray:
        pooled = []
        for table in self.tables:
            out = self.responses(rows, table)
            while out.shape[1] > 1:  # max pooling by halves keeps the passes long and contiguous
                half = out.shape[1] // 2
                out = np.maximum(out[:, :half], out[:, half:])
            pooled.append(out[:, 0])
        return np.concatenate(pooled, axis=1) @ self.weights + self.bias

    def fit(self, rows: np.ndarray, targets: np.ndarray, epochs: int = 8, batch: int = 64, seed: int = 7) -> None:
        """Adam on the cross-entropy; only the position that won the pooling passes a gradient to its filter."""
        rng = np.random.default_rng(seed)
        params = [*self.tables, self.weights, self.bias]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // batch)):
                x, y, n = rows[part], targets[part], len(part)
                at = [self.responses(x, table) for table in self.tables]
                best = [out.argmax(axis=1) for out in at]
                pooled = np.concatenate([out.max(axis=1) for out in at], axis=1)
                error = softmax(pooled @ self.weights + self.bias)
                error[np.arange(n), y] -= 1
                error /= n
                back = error @ self.weights.T
                grads = []
                for i, table in enumerate(self.tables):
                    grad, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(len(table)):
                        np.add.at(grad[k], (x[np.arange(n)[:, None], best[i] + k], np.arange(FILTERS)), own)
                    grads.append(grad)
                grads += [pooled.T @ error, error.sum(axis=0)]
                step += 1
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    labelled: DataFrame, id_column: str, text_column: str, label_column: str, sample_rows: int = 4000
) -> ByteConvNet | None:
    """Fit the network on at most ``sample_rows`` labelled documents, four windows spread over each; None without any.

    A shortened copy of each window is added, so that short texts are known too.
    """
    rows = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    ).where("text is not null and label is not null")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_text(batch.column("text"))
        found = []
        for i in range(batch.num_rows):
            own = windows(data[offsets[i] : offsets[i + 1]])
            found.append(own[np.unique(np.linspace(0, len(own) - 1, 4).astype(int))].tobytes())
        return pa.record_batch([batch.column("id").cast(pa.string()), batch.column("label"), pa.array(found, pa.binary())], ["id", "label", "bytes"])

    sample = map_text(bounded_sample(rows, "id", sample_rows), "text", cut, "id string, label string, bytes binary")
    got = sorted(sample.collect())
    if not got:
        return None
    labels = sorted({row.label for row in got})
    net, rng = ByteConvNet(labels), np.random.default_rng(3)
    parts = [np.frombuffer(row.bytes, np.uint8).reshape(-1, WINDOW) for row in got]
    x = np.concatenate(parts)
    y = np.repeat([labels.index(row.label) for row in got], [len(p) for p in parts])
    short = x.copy()
    short[np.arange(WINDOW) >= rng.integers(8, WINDOW, len(x))[:, None]] = SPACE
    net.fit(np.concatenate([x, short]), np.concatenate([y, y]))
    return net


def predict(docs: DataFrame, net: ByteConvNet | None, id_column: str, text_column: str) -> DataFrame:
    """Columns (id, lang_pred, score): the likeliest language of each whole text and its probability.

    A null text, one without any letter, or a missing network gives ``und`` with score 0. Other columns of ``docs`` are
    ignored, and repeated rows are predicted alike.
    """
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), has_letter.alias("lettered"))
    if net is None:
        return rows.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = rows.schema["id"].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(net))
    loaded: list[ByteConvNet] = []

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not loaded:
            loaded.append(pickle.loads(model.value))
        own, n = loaded[0], batch.num_rows
        data, offsets = flat_text(batch.column("text"))
        counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
        starts = np.concatenate([[0], np.cumsum(counts)])
        flat = np.full(starts[-1] * WINDOW, SPACE, np.uint8)
        for i in range(n):
            flat[starts[i] * WINDOW :][: offsets[i + 1] - offsets[i]] = data[offsets[i] : offsets[i + 1]]
        grid = flat.reshape(-1, WINDOW)
        logits = np.concatenate([own.logits(grid[i : i + 64]) for i in range(0, len(grid), 64)])
        chance = softmax(np.add.reduceat(logits, starts[:-1]) / counts[:, None])
        lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
        names = np.where(lettered, np.array(own.labels, object)[chance.argmax(axis=1)], UNDETERMINED)
        best = np.where(lettered, chance.max(axis=1).astype(np.float64), 0.0)
        return pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(best)], ["id", "lang_pred", "score"])

    return map_text(rows, "text", score, f"id {id_type}, lang_pred string, score double")
