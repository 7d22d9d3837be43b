"""Versions of KPI tables, erasure, late parents and quick lookups: laws, stops and plans."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gamepulse.plans import corrections
from gamepulse.sources.schemas import GAME_TABLES
from gamepulse.sources.tables import publish_together, read_any, read_table


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def odd_weeks(spark):
    """The first weeks of the odd tables, with all their nulls and repeated rows."""
    source, out = data_dir("odd"), fresh()
    rows = {s.name: read_table(spark, source, s.name) for s in GAME_TABLES}
    publish_together(spark, {s.name: rows[s.name].where(
        F.coalesce(F.col(s.time_column) < "2025-01-20", F.lit(True))) if s.time_column and s.name != "players" else rows[s.name]
        for s in GAME_TABLES}, out)
    return out


def fresh() -> str:
    return tempfile.mkdtemp(prefix="gamepulse-test-")


def killed(*_args, **_named):
    raise KeyboardInterrupt("stopped")


def test_repaired_links_name_sessions_and_stay(spark):
    source, out, again = data_dir("odd"), fresh(), fresh()
    corrections.repair_links(spark, source, out)
    sessions = read_table(spark, source, "play_sessions")
    for name in ("game_events", "purchases"):
        stored = read_table(spark, out, name)
        lost = stored.where("session_id IS NOT NULL").join(sessions, "session_id", "left_anti")
        assert lost.count() == 0
    publish_together(spark, {n: read_table(spark, out, n) for n in ("game_events", "purchases")}
                     | {"play_sessions": sessions}, again)
    second = corrections.repair_links(spark, again, fresh())
    assert second.where("NOT old_session_id <=> new_session_id").count() == 0


def test_repaired_links_take_the_latest_session_of_the_last_day(spark):
    def at(text):
        return datetime.fromisoformat(f"2025-03-{text}")

    columns = "session_id bigint, player_id bigint, session_start_utc timestamp_ntz, session_end_utc timestamp_ntz, duration_sec bigint"
    sessions = spark.createDataFrame([
        (12, 1, at("01 09:00"), None, None), (11, 1, at("01 09:00"), None, None), (13, 1, at("01 23:00"), None, None),
        (14, 2, at("01 10:00"), None, None)], columns)
    events = spark.createDataFrame([
        (1, 1, None, at("01 09:00")), (2, 1, 99, at("02 22:59")), (3, 1, None, at("02 23:01")), (4, 1, None, at("01 08:59")),
        (5, 1, 14, at("01 12:00")), (6, None, None, at("01 12:00")), (7, 1, None, None)],
        "event_id bigint, player_id bigint, session_id bigint, event_time_utc timestamp_ntz").withColumn(
            "received_at_utc", F.col("event_time_utc"))
    purchases = spark.createDataFrame([(1, 2, 98, at("02 10:00"), 5)], "purchase_id bigint, player_id bigint, "
                                      "session_id bigint, purchase_time_utc timestamp_ntz, price_eur bigint")
    found = {(r["kind"], r["item_id"]): r["new_session_id"] for r in corrections.session_links(sessions, events, purchases).collect()}
    assert found == {("event", 1): 11, ("event", 2): 13, ("event", 3): None, ("event", 4): None, ("event", 6): None,
                     ("event", 7): None, ("purchase", 1): 14}
