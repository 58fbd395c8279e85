"""Layout and inspection helpers: clustering pings by vehicle in time order, previews and SQL views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.clean import PING_KEY, TRAJECTORY_ORDER, with_layout
from fleetscope.profile import DEFAULT_PROFILE, Profile


def cluster_by_vehicle(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows unchanged, laid out by (vehicle, time slice) and sorted in trajectory order inside each partition.

    Needs ``local_s`` (local epoch seconds). Hot vehicle ids are spread over finer slices, so no partition holds a
    shared id's whole history.
    """
    laid_out = with_layout(df, profile)
    return laid_out.sortWithinPartitions("_v", "_bucket", *TRAJECTORY_ORDER).drop("_v", "_bucket")


def preview(df: DataFrame, columns: Sequence[str] | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` rows of chosen columns in ping-key order (a top-n, so the same rows every time)."""
    cols = list(columns) if columns else df.columns
    order = [F.col(c).asc_nulls_first() for c in PING_KEY if c in df.columns] or [F.col(cols[0])]
    return df.orderBy(*order).select(*cols).limit(n)


def register_view(df: DataFrame, name: str = "taxi") -> str:
    """Expose a table to SQL as a temporary view; returns the view name."""
    df.createOrReplaceTempView(name)
    return name
