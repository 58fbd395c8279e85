"""Text columns inside Arrow tasks: flat byte views, bounded pieces and small bounded training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one numpy step works on, so that a task's memory does not depend on the lengths of its texts.
PIECE_BYTES = 8 << 20


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts as one array, and the n + 1 offsets between them; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets.astype(np.int64)


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold at most ``size`` bytes of text each, or one row."""
    _, offsets = flat_text(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def lean(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task`` for ``mapInArrow``, with the memory that Arrow keeps after use given back to the system at its end.

    Idle workers stay beside their executor while later steps run, so what they hold counts against its memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


def by_piece(step: Callable[..., pa.Array], text: pa.Array, *others: pa.Array) -> pa.Array:
    """``step`` over bounded slices of the columns, its results as one array.

    So the objects made for single texts never add up to a whole batch. As with :func:`lean`, unused memory is given back.
    """
    batch = pa.record_batch([text, *others], [str(k) for k in range(1 + len(others))])
    found = [step(*piece.columns) for piece in pieces(batch, "0")] or [step(text, *others)]
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(found)


def map_text(
    df: DataFrame, column: str, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """``df`` with each bounded slice of its rows passed through ``step``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                yield step(piece)

    return df.mapInArrow(lean(run), schema)


def bounded_sample(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, those whose hashed ids are smallest; the same ids give the same sample.

    The ids are chosen over the id column alone, so no text travels to the driver.
    """
    order = F.xxhash64(F.lit("sample"), F.col(id_column))
    chosen = df.where(F.col(id_column).isNotNull()).select(id_column).orderBy(order, id_column).limit(rows).collect()
    return df.where(F.col(id_column).isin([row[0] for row in chosen])) if chosen else df.limit(0)


def id_remainder(id_column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of the id written as text: a split that does not depend on row order."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus
