"""Trajectory windows that stay parallel when one vehicle id holds a large share of all rows.

A trajectory is one vehicle's pings ordered by (timestamp, lat, lon). Spark's window functions run over one
partition key at a time, so a plain ``Window.partitionBy("vehicle_id")`` would sort a shared placeholder id in a single
task. Here every window is partitioned by (vehicle, time slice) instead, and the slice boundaries are stitched with a
summary table that has one row per non-empty (vehicle, slice):

* :func:`with_previous` gives each row the previous row's values: ``lag`` inside the slice, and for the first row of a
  slice the last row of the previous non-empty slice.
* :func:`with_next` is the mirror image with ``lead``.
* :func:`carry_forward` gives each row the last non-NULL value of a column at or before it, across slices.

The summary tables grow with vehicles x slices, not with pings per vehicle, and are joined back on the layout key, so
the large side is never shuffled again; adaptive execution broadcasts them when they turn out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.clean import LAYOUT, TRAJECTORY_ORDER


def _slice_window() -> Window:
    return Window.partitionBy(*LAYOUT).orderBy(*TRAJECTORY_ORDER)


def with_previous(df: DataFrame, columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the previous row of the trajectory, NULL on the first row."""
    w = _slice_window()
    framed = df.withColumns(
        {"_slice_rank": F.row_number().over(w), **{f"_lag_{c}": F.lag(c).over(w) for c in columns}}
    )
    last = df.groupBy(*LAYOUT).agg(
        F.max_by(F.struct(*columns), F.struct(*TRAJECTORY_ORDER)).alias("_edge")
    )
    carry = last.select(
        *LAYOUT, F.lag("_edge").over(Window.partitionBy("_v").orderBy("_bucket")).alias("_carry")
    )
    joined = framed.join(carry, list(LAYOUT), "left")
    first = F.col("_slice_rank") == 1
    return joined.withColumns(
        {f"{prefix}{c}": F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")) for c in columns}
    ).drop("_slice_rank", "_carry", *[f"_lag_{c}" for c in columns])


def with_next(df: DataFrame, columns: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the next row of the trajectory, NULL on the last row."""
    w = _slice_window()
    framed = df.withColumns(
        {
            "_slice_rank": F.row_number().over(w.orderBy(*[F.col(c).desc() for c in TRAJECTORY_ORDER])),
            **{f"_lead_{c}": F.lead(c).over(w) for c in columns},
        }
    )
    first = df.groupBy(*LAYOUT).agg(
        F.min_by(F.struct(*columns), F.struct(*TRAJECTORY_ORDER)).alias("_edge")
    )
    carry = first.select(
        *LAYOUT, F.lead("_edge").over(Window.partitionBy("_v").orderBy("_bucket")).alias("_carry")
    )
    joined = framed.join(carry, list(LAYOUT), "left")
    last = F.col("_slice_rank") == 1
    return joined.withColumns(
        {f"{prefix}{c}": F.when(last, F.col("_carry")[c]).otherwise(F.col(f"_lead_{c}")) for c in columns}
    ).drop("_slice_rank", "_carry", *[f"_lead_{c}" for c in columns])


def carry_forward(df: DataFrame, value: str, output: str) -> DataFrame:
    """Add ``output``: the last non-NULL ``value`` at or before each row of the trajectory (NULL before the first)."""
    running = Window.partitionBy(*LAYOUT).orderBy(*TRAJECTORY_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    framed = df.withColumn("_within", F.last(value, ignorenulls=True).over(running))
    edge = (
        df.where(F.col(value).isNotNull())
        .groupBy(*LAYOUT)
        .agg(F.max_by(F.col(value), F.struct(*TRAJECTORY_ORDER)).alias("_edge"))
    )
    # Every non-empty slice takes the last edge value of the slices before it, even when it has none of its own.
    earlier = Window.partitionBy("_v").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        df.select(*LAYOUT)
        .distinct()
        .join(edge, list(LAYOUT), "left")
        .select(*LAYOUT, F.last("_edge", ignorenulls=True).over(earlier).alias("_carry"))
    )
    return (
        framed.join(carried, list(LAYOUT), "left")
        .withColumn(output, F.coalesce(F.col("_within"), F.col("_carry")))
        .drop("_within", "_carry")
    )
