"""Merging small files: readers keep their rows, files keep to their sizes, and nothing is done twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from gamepulse.plans import compaction
from gamepulse.plans.compaction import FileSizes
from gamepulse.sources.tables import append_rows, read_any, read_table

TABLE = ("game_events", "day", "event_id", "event_time_utc")


@pytest.fixture
def loaded(spark):
    """A table of five loads; a tenth of its rows has no time, so no day either."""
    out = tempfile.mkdtemp(prefix="gamepulse-test-")
    events = read_table(spark, data_dir("sf0.001"), "game_events").where("event_time_utc < '2025-01-20'")
    events = events.withColumn("day", F.when(F.col("event_id") % 10 != 0, F.to_date("event_time_utc")))
    for part in range(5):
        append_rows(spark, events.where(F.col("event_id") % 5 == part), out, "game_events", "day")
    return out, rows_of(events)


def files_by_day(spark, out):
    found = {}
    for row in compaction.stored_files(spark, out, "game_events", "day").collect():
        found.setdefault(row["day"], []).append(row["bytes"])
    return found


def test_large_days_become_several_files_within_the_sizes(spark):
    out = tempfile.mkdtemp(prefix="gamepulse-test-")
    rows = spark.range(150_000).select(
        F.col("id").alias("event_id"), F.xxhash64("id").alias("event_time_utc"),
        F.when(F.col("id") % 3 == 0, F.lit("2025-01-01")).otherwise("2025-01-02").cast("date").alias("day"))
    for part in range(8):
        append_rows(spark, rows.where(F.col("event_id") % 8 == part), out, "game_events", "day")
    sizes = FileSizes(pair=350_000, most=700_000)
    assert compaction.merge_small_files(spark, out, *TABLE, sizes, pieces_at_once=2) == 2
    stored = read_any(spark, f"{out}/game_events")
    assert stored.count() == 150_000 and stored.exceptAll(rows).count() == 0
    files = files_by_day(spark, out)
    assert max(map(len, files.values())) > 1
    for found in files.values():
        assert max(found) <= sizes.most and (len(found) == 1 or sum(sorted(found)[:2]) >= sizes.pair)
