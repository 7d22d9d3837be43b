"""Jobs without a single SQL answer: checked by brute force, round trips and laws."""

from __future__ import annotations

import contextlib
import datetime
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of
from gamepulse.functions import unit_hash
from gamepulse.operators import gameplay, kpis, models, sampling
from gamepulse.operators.cleaning import merged_sessions
from gamepulse.plans import publish
from gamepulse.sources.conform import conform
from gamepulse.sources.schemas import PLAY_SESSIONS, PURCHASES
from gamepulse.sources import tables
from gamepulse.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="gamepulse-test-")


def test_unit_hash_matches_duckdb_md5(spark):
    df = spark.createDataFrame([(1,), (123456789012345,), (-7,)], "k bigint")
    got = [r.u for r in df.select(unit_hash("quota", "k").alias("u")).orderBy("k").collect()]
    con = duckdb.connect()
    want = [con.execute(
        f"select ('0x' || substr(md5('quota:{k}'), 1, 8))::BIGINT / 4294967296.0").fetchone()[0]
        for k in (-7, 1, 123456789012345)]
    assert got == pytest.approx(want)


def test_conform_parses_text_and_fills_defaults(spark):
    # Made-up raw rows: one valid, one with unparsable numbers and a zoned time.
    raw = spark.createDataFrame(
        [("1", "10", None, "2025-01-02T03:04:05Z", "prod_a", "Pack", "EUR", "199", "199", "x", "DE"),
         ("2", "oops", "5", "2025-01-02T12:00:00+09:00", "prod_b", "Pack", "EUR", "1.5", None,
          None, None)],
        "purchase_id string, player_id string, session_id string, purchase_time_utc string, "
        "product_id string, product_type string, currency_code string, price_local string, "
        "price_eur string, platform string, country_code string")
    out = {r.purchase_id: r for r in conform(raw, PURCHASES).collect()}
    assert out[1].quantity == 1 and out[1].grants_soft_amount is None
    assert out[1].purchase_time_utc.isoformat() == "2025-01-02T03:04:05"
    assert out[2].player_id is None and out[2].price_local is None and out[2].price_eur is None
    assert out[2].purchase_time_utc.isoformat() == "2025-01-02T03:00:00"


@pytest.fixture
def no_small_tables(spark):
    """Spark takes every table for a large one."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_export_and_dashboard_rerun_identically(spark, root):
    out = fresh()
    first = rows_of(publish.build_dashboard_data(spark, root, out))
    counts = {r.table_name: r.row_count for r in publish.export_kpi_tables(spark, root, out).collect()}
    assert counts["dau_daily"] == kpis.daily_active_users(spark, root).count()
    second = rows_of(publish.build_dashboard_data(spark, root, out))
    assert first == second
    assert not [e for e in os.listdir(out) if e.startswith("_staging")
                for _ in os.listdir(os.path.join(out, e))]


def test_backfill_replaces_only_the_range(spark, root):
    out = fresh()
    publish.export_kpi_tables(spark, root, out)
    before = {r.day: r.dau for r in tables.read_any(spark, f"{out}/dau_daily").collect()}
    rows = publish.backfill_kpi_days(spark, root, out, "2025-03-01", "2025-03-31").collect()
    assert {r.day for r in rows} <= {f"2025-03-{d:02d}" for d in range(1, 32)}
    after = {r.day: r.dau for r in tables.read_any(spark, f"{out}/dau_daily").collect()}
    assert after == before


def _stage_source(spark, root, name, order_col, pieces):
    """Write a table as several files in arrival order, like a landing folder."""
    src = fresh()
    # A single window over a small test table is fine here.
    df = read_table(spark, root, name).withColumn(
        "_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        (df.where(F.col("_piece") == i).drop("_piece").coalesce(1)
         .write.mode("append").parquet(f"{src}/{name}"))
    return src


def test_approx_distinct_counts_within_bounds(spark, root):
    exact = {r.day: r.dau for r in kpis.daily_active_users(spark, root).collect()}
    for r in kpis.approx_daily_active_users(spark, root).collect():
        assert abs(r.dau_estimate - exact[r.day]) <= max(1, 0.06 * exact[r.day])
    sessions = read_table(spark, root, "play_sessions")
    merged = {r.month: r.mau_estimate for r in
              kpis.approx_mau_from_sketches(kpis.daily_player_sketches(sessions)).collect()}
    direct = {r.month: r.mau_estimate for r in kpis.approx_mau(sessions).collect()}
    assert merged == direct


def test_heavy_hitters_against_brute_force(spark, root):
    got = gameplay.approx_top_event_players(spark, root).collect()
    con = duck(root)
    want = con.execute("SELECT player_id, COUNT(*) c FROM game_events GROUP BY 1 "
                       "ORDER BY c DESC, player_id LIMIT 20").fetchall()
    assert [(r.player_id, r.event_estimate) for r in got] == [tuple(w) for w in want]


def test_duration_quantiles_are_true_ranks(spark, root):
    rows = gameplay.session_duration_quantiles(spark, root).collect()
    sessions = merged_sessions(read_table(spark, root, "play_sessions"))
    durations = {}
    for r in sessions.where("duration_sec is not null").collect():
        durations.setdefault(r.session_day.isoformat(), []).append(r.duration_sec)
    for r in rows:
        values = sorted(durations[r.day])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
        assert r.p50 <= r.p90 <= r.p99


def test_assignment_is_repeatable_under_repartitioning(spark, root):
    players = read_table(spark, root, "players")
    a = rows_of(sampling.assign_variants(players))
    b = rows_of(sampling.assign_variants(players.repartition(7, "country_code")))
    assert a == b
    shares = {}
    for r in a:
        shares[r[2]] = shares.get(r[2], 0) + 1
    assert shares["Control"] > shares["A"] and shares["Control"] > shares["B"]


def test_features_are_set_beside_players_without_joins(spark):
    players = spark.createDataFrame([(1, 5), (2, None)], "player_id long, a long")
    parts = [spark.createDataFrame([(1, 7), (3, 8)], "player_id long, b long"),
             spark.createDataFrame([(2, True)], "player_id long, c boolean")]
    out = models.beside(players, parts)
    assert rows_of(out) == [(1, 5, 7, None), (2, None, None, True)]
    assert "Join" not in out._jdf.queryExecution().toString()


def test_models_beat_their_held_out_targets(spark, root):
    def auc(rows, label, prob):
        pos = [r[prob] for r in rows if r[label]]
        neg = [r[prob] for r in rows if not r[label]]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        return wins / (len(pos) * len(neg))

    churn = [r for r in models.churn_risk_model(spark, root).collect() if r.held_out]
    assert auc(churn, "churned", "churn_probability") >= 0.70
    forecast = models.dau_forecast(spark, root).collect()
    errors = [abs(r.dau_forecast - r.dau_actual) / r.dau_actual for r in forecast if r.dau_actual]
    assert len(forecast) == 14 and sum(errors) / len(errors) <= 0.25


def test_kpi_tables_publish_and_read_back_as_csv(spark, root):
    out = fresh()
    publish.export_kpi_tables(spark, root, out)
    parquet_series = rows_of(publish.build_dashboard(spark, out))
    csv_out = fresh()
    counts = publish.export_kpis(spark, root, csv_out, fmt="csv").collect()
    assert {r.table_name for r in counts} == set(publish.KPI_TABLES)
    assert rows_of(publish.build_dashboard(spark, csv_out, fmt="csv")) == parquet_series
    back = read_table(spark, csv_out, "ab_retention", fmt="csv")
    assert rows_of(back) == rows_of(read_table(spark, out, "ab_retention"))


def test_failed_publish_leaves_the_earlier_table(spark, root):
    publish_atomically = tables.publish_atomically
    out = fresh()
    good = spark.range(5).withColumnRenamed("id", "n")
    publish_atomically(spark, good, out, "numbers")
    failing = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id"))
        .alias("n"))
    with pytest.raises(Exception):
        publish_atomically(spark, failing, out, "numbers")
    assert sorted(r.n for r in tables.read_any(spark, f"{out}/numbers").collect()) == [0, 1, 2, 3, 4]
    publish_atomically(spark, spark.range(2).withColumnRenamed("id", "n"), out, "numbers")
    assert sorted(r.n for r in tables.read_any(spark, f"{out}/numbers").collect()) == [0, 1]


def files_under(folder: str) -> dict[str, int]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**", recursive=True, include_hidden=True)}


def session_row(spark, session: int, start: str, end: str | None):
    """A made-up session."""
    given = {"session_id": F.lit(session).cast("long"), "player_id": F.lit(1).cast("long"),
             "session_start_utc": F.lit(start).cast("timestamp_ntz"), "session_end_utc": F.lit(end).cast("timestamp_ntz")}
    return spark.range(1).select(*[given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in PLAY_SESSIONS.schema])


def test_quota_above_the_stated_maximum_stops_the_job(spark):
    pool = spark.sql("select date'2025-01-01' as day, id as player_id from range(5)")
    assert sampling.quota_sample(pool, F.lit(2), 3).count() == 2
    with pytest.raises(Exception, match="max_quota"):
        sampling.quota_sample(pool, F.lit(4), 3).collect()


def test_large_day_is_written_as_several_files(spark):
    out = fresh()
    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit(1).alias("day"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        tables.write_table(rows, f"{out}/t", partition_by="day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{out}/t/day=1/*.parquet")) > 1
