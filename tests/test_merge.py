"""The per-folder merge report against an actual fold of the merge operator over the first folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators import clean as C
from fleetscope.plans.audit import MergedPings, folder_batches, merge_folders
from fleetscope.sources.feeds import raw_reports
from oracle import assert_same_rows


def test_stored_table_ends_as_clean_pings_and_a_replay_changes_nothing(spark, sf001):
    raw = raw_reports(spark, sf001)
    table = merge_folders(raw)
    merged = [tuple(r) for r in table.read().select(*C.CLEAN_COLUMNS).collect()]
    assert_same_rows(merged, [tuple(r) for r in C.clean_pings(raw).collect()])
    opened = MergedPings.open(spark, table.root)
    assert (opened.current, opened.versions) == (table.current, table.versions)
    table = opened
    batches = folder_batches(raw)
    folder = batches.agg(F.min("folder")).first()[0]
    batch = batches.where(F.col("folder") == folder)
    dates = [r[0] for r in batch.select("date_only").distinct().collect()]
    table.merge(batch, "again", dates)
    assert_same_rows([tuple(r) for r in table.read().select(*C.CLEAN_COLUMNS).collect()], merged)
    again = table.report().where("folder = 'again'").first()
    assert again["rows_in"] == batch.count() and again["new_keys"] == again["replaced"] == 0
