"""Laws that every result must satisfy, whatever the data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from gamepulse.functions import week_text
from gamepulse.operators import enrich, kpis, quality, retention, sampling
from gamepulse.operators.cleaning import session_activity
from gamepulse.sources.tables import GameData


@pytest.fixture(scope="module")
def data(spark):
    return GameData(spark, data_dir("sf0.01"))


def test_dau_never_exceeds_wau_or_mau(spark, data):
    s = data.play_sessions
    d = kpis.dau(s).withColumn("week", week_text(F.to_date("day"))).withColumn(
        "month", F.substring("day", 1, 7))
    joined = d.join(kpis.wau(s), "week").join(kpis.mau(s), "month")
    assert joined.count() == d.count()
    assert joined.where((F.col("dau") > F.col("wau")) | (F.col("dau") > F.col("mau"))).count() == 0


def test_retention_ratios_and_cohort_sizes(spark, data):
    s, a = data.play_sessions, data.experiment_assignments
    for mode in ("sessions", "players"):
        r = retention.retention(a, s, mode)
        bad = r.where(" or ".join(f"d{n}_retention < 0 or d{n}_retention > 1" for n in (1, 7, 30)))
        assert bad.count() == 0
    cohorts = retention.experiment_cohorts(a, s)
    players = {row.experiment_name: row.n for row in
               cohorts.groupBy("experiment_name").agg(F.count("*").alias("n")).collect()}
    sizes = {row.experiment_name: row.n for row in retention.retention(a, s, "players")
             .groupBy("experiment_name").agg(F.sum("cohort_size").alias("n")).collect()}
    assert sizes == players
    sessions = session_activity(s).join(cohorts, "player_id").groupBy("experiment_name").count()
    weighted = {row.experiment_name: row.n for row in retention.retention(a, s, "sessions")
                .groupBy("experiment_name").agg(F.sum("cohort_size").alias("n")).collect()}
    assert weighted == {row.experiment_name: row["count"] for row in sessions.collect()}


def test_results_do_not_depend_on_partitioning(spark, data):
    players = data.players
    a = rows_of(sampling.pack_teams(players))
    b = rows_of(sampling.pack_teams(players.repartition(11, "platform")))
    assert a == b
    seats = [r[0] for r in a]
    assert len(seats) == len(set(seats))
    leaders = {}
    for r in a:
        leaders[r[1]] = leaders.get(r[1], 0) + int(r[3])
    assert set(leaders.values()) == {1}


def test_quota_sample_meets_quota(spark, data):
    pool = sampling.eligible_days(data.players, data.play_sessions)
    picked = sampling.quota_sample(pool, F.dayofmonth("day") * 10, 310)
    sizes = pool.groupBy("day").agg(F.count("*").alias("pool"))
    got = picked.groupBy("day").agg(F.count("*").alias("n")).join(sizes, "day", "right")
    wrong = got.where(F.coalesce("n", F.lit(0)) != F.least(F.col("pool"),
                                                         F.dayofmonth("day") * 10))
    assert wrong.count() == 0


def test_clean_data_has_no_violations_of_planted_kind(spark, data):
    members = data.team_memberships
    leaders = quality.conditional_duplicates(members, "team_memberships", ["team_id"],
                                             F.col("is_leader"))
    assert rows_of(leaders.select("key_text", "occurrences")) == rows_of(
        quality.multiple_leaders(members).select(F.col("team_id").cast("string"), "leader_rows"))


def test_stratified_weights(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "player_id").withColumn(
        "platform", F.when(F.col("player_id") % 2 == 0, "iOS").otherwise("Android"))
    out = sampling.weighted_split(df, "player_id", {"iOS": [("x", 1)], "Android": [("y", 1), ("z", 0)]},
                                  "test", by="platform")
    got = {(r.platform, r.segment) for r in out.select("platform", "segment").distinct().collect()}
    assert got == {("iOS", "x"), ("Android", "y")}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from(["2024-12-30", "2025-01-01", "2025-01-05", "2025-01-06",
                                 "2024-02-29", "2023-01-01", "2026-12-31"]), min_size=1, max_size=6))
def test_week_labels_match_python_strftime(spark, days):
    import datetime as dt
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        "d", week_text(F.to_date("d")).alias("w"))
    for r in df.collect():
        assert r.w == dt.date.fromisoformat(r.d).strftime("%Y-%W")


def test_with_season_and_sequence_ids(spark):
    df = spark.createDataFrame([("2025-01-01",), ("2025-03-02",), ("2024-12-31",)], "d string")
    got = [r.season_id for r in enrich.with_season(df.withColumn("d", F.to_date("d")), "d")
           .orderBy("d").collect()]
    assert got == [0, 1, 2]
    ids = sampling.with_sequence_id(spark.range(0, 500).withColumn("k", F.col("id") * 7 % 500),
                                    ["k"], F.floor(F.col("k") / 50), "n")
    assert sorted(r.n for r in ids.collect()) == list(range(1, 501))
    assert all(r.n == r.k + 1 for r in ids.collect())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=8),
       st.sampled_from(["quota", "spend", "teams", "split", "engagement", "shop_pricing_v1"]))
def test_unit_hash_equals_md5_rule(spark, keys, salt):
    import hashlib

    from gamepulse.functions import unit_hash
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r.k: r.u for r in df.select("k", unit_hash(salt, "k").alias("u")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"{salt}:{k}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert got[k] == pytest.approx(want, abs=1e-15)
        assert 0.0 <= got[k] < 1.0


def test_lookup_join_with_a_hot_key_equals_a_plain_join(spark):
    from gamepulse.operators.joins import hot_keys, lookup_join
    # Made-up facts: key 7 holds most rows, key 9 has no dimension row, one key is NULL.
    facts = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 != 0, F.lit(7)).when(F.col("id") == 3, F.lit(None))
        .when(F.col("id") == 6, F.lit(9)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("row"))
    dims = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("attr"))
    assert [r.k for r in hot_keys(facts, "k").collect()] == [7]
    want = rows_of(facts.join(dims, "k", "left").select("row", "k", "attr"))
    got = rows_of(lookup_join(facts, dims, "k").select("row", "k", "attr"))
    assert got == want


def test_violation_summary_agrees_with_the_detailed_reports(spark):
    root = data_dir("odd")
    summary = {(r.check, r.table_name, r.column_name): r.violations
               for r in quality.validate_all_tables(spark, root).collect()}
    data = GameData(spark, root)
    for r in quality.required_null_report(data).collect():
        assert summary[("null", r.table_name, r.column_name)] == r.null_count
    dups = {}
    for r in quality.duplicate_key_report_of(data).collect():
        dups[r.table_name] = dups.get(r.table_name, 0) + 1
    for (check, table, _), n in summary.items():
        if check == "duplicate_key":
            assert n == dups.get(table, 0)
    orphans = {}
    for r in quality.orphan_report(data).collect():
        orphans[(r.child_table, r.column_name)] = orphans.get((r.child_table, r.column_name), 0) + r.child_rows
    for (check, table, column), n in summary.items():
        if check == "orphan":
            assert n == orphans.get((table, column), 0)
    assert summary[("multiple_leader", "team_memberships", "is_leader")] == \
        quality.multiple_leaders(data.team_memberships).count()
