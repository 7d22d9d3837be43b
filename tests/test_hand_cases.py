"""Small hand-built cases with answers worked out by hand.

The sessions cover New Year (week 2024-53, week 2025-00), day 1, 7 and 30
returns, a last-second session, a player without assignment and an assigned
player who never plays.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamepulse.functions import month_name, week_text
from gamepulse.operators import activity, enrich, kpis, quality, reports, retention, sampling
from gamepulse.operators.gameplay import chunked_running, gap_windows
from gamepulse.sources.schemas import EXPERIMENT_ASSIGNMENTS, PLAY_SESSIONS, PURCHASES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SESSIONS = [
    (1, 1, "2024-12-30 10:00:00"), (2, 1, "2024-12-31 09:00:00"), (3, 1, "2024-12-31 20:00:00"),
    (4, 1, "2025-01-06 12:00:00"), (5, 1, "2025-01-29 12:00:00"), (6, 2, "2024-12-30 23:59:59"),
    (7, 3, "2025-01-01 00:00:00"), (8, 3, "2025-01-02 18:00:00"), (9, 4, "2025-01-05 18:00:00"),
    (10, 5, "2025-01-01 18:00:00"),
]
ASSIGNED = [(1, "A"), (2, "A"), (4, "A"), (3, "Control"), (6, "B")]


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [(s, p, ts(t)) + (None,) * 8 for s, p, t in SESSIONS]
    return spark.createDataFrame(rows, PLAY_SESSIONS.schema)


@pytest.fixture(scope="module")
def assignments(spark):
    rows = [("shop_pricing_v1", p, v, ts("2024-12-01 00:00:00")) for p, v in ASSIGNED]
    return spark.createDataFrame(rows, EXPERIMENT_ASSIGNMENTS.schema)


@pytest.fixture(scope="module")
def purchases(spark):
    def row(pid, when, cents, qty):
        return (pid, 1, None, ts(when), "prod_x", "Pack", "EUR", cents, cents, qty, None, None,
                None, None)
    rows = [row(1, "2024-12-31 10:00:00", 199, 1), row(2, "2024-12-31 11:00:00", 999, 2),
            row(3, "2025-01-02 10:00:00", 499, 1), row(3, "2025-01-02 10:00:00", 499, 1)]
    return spark.createDataFrame(rows, PURCHASES.schema)


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_dau(sessions):
    assert as_dict(kpis.dau(sessions), "day", "dau") == {
        "2024-12-30": 2, "2024-12-31": 1, "2025-01-01": 2, "2025-01-02": 1, "2025-01-05": 1,
        "2025-01-06": 1, "2025-01-29": 1}


def test_wau_uses_monday_first_calendar_weeks(sessions):
    assert as_dict(kpis.wau(sessions), "week", "wau") == {
        "2024-53": 2, "2025-00": 3, "2025-01": 1, "2025-04": 1}


def test_mau_and_month_names(sessions):
    named = reports.with_month_name(kpis.mau(sessions))
    assert {(r.month, r.mau, r.month_name) for r in named.collect()} == {
        ("2024-12", 2, "Dec"), ("2025-01", 4, "Jan")}


def test_daily_revenue_ignores_quantity_and_counts_replays_once(purchases):
    assert as_dict(kpis.daily_revenue_of(purchases), "day", "revenue_eur") == {
        "2024-12-31": pytest.approx(11.98), "2025-01-02": pytest.approx(4.99)}


def _retention_rows(assignments, sessions, mode):
    df = retention.retention(assignments, sessions, mode)
    return {(r.variant, r.cohort_first_day): (r.cohort_size, r.day1_active, r.day7_active,
                                              r.day30_active) for r in df.collect()}


def test_session_retention_counts_sessions(assignments, sessions):
    assert _retention_rows(assignments, sessions, "sessions") == {
        ("A", "2024-12-30"): (6, 2, 1, 1), ("A", "2025-01-05"): (1, 0, 0, 0),
        ("Control", "2025-01-01"): (2, 1, 0, 0)}


def test_player_retention_counts_players(assignments, sessions):
    assert _retention_rows(assignments, sessions, "players") == {
        ("A", "2024-12-30"): (2, 1, 1, 1), ("A", "2025-01-05"): (1, 0, 0, 0),
        ("Control", "2025-01-01"): (1, 1, 0, 0)}


def test_variant_summary_matches_without_case(assignments, sessions):
    for mode, want in (("sessions", [0.5, 1 / 6, None]), ("players", [1.0, 0.25, None])):
        rows = retention.variant_summary(retention.retention(assignments, sessions, mode)).collect()
        assert [r.variant for r in rows] == ["control", "A", "B"]
        got = [r.avg_d1_retention for r in rows]
        assert got[:2] == pytest.approx(want[:2]) and got[2] is None


def test_month_name_passes_other_text_through(spark):
    df = spark.createDataFrame([(m,) for m in ["2025-01", "2025", "2025-xx", "2025-00", "2025-13"]],
                               "month string")
    got = [r[0] for r in df.select(month_name("month")).collect()]
    assert got == ["Jan", "2025", "2025-xx", "2025-00", "2025-13"]


def test_week_label_differs_from_iso_week(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit("1990-01-01")),
                                                      F.to_date(F.lit("2040-12-31")))).alias("d"))
    labels = days.select("d", week_text("d").alias("w")).collect()
    mismatches = [r for r in labels if r.w != r.d.strftime("%Y-%W")]
    assert not mismatches


def test_constraint_checks_find_planted_violations(spark):
    members = spark.createDataFrame(
        [(1, 1, 10, ts("2025-01-01 00:00:00"), None, True),
         (2, 2, 10, ts("2025-01-01 00:00:00"), ts("2025-01-05 00:00:00"), True),
         (3, 3, 11, ts("2025-01-01 00:00:00"), None, False),
         (3, 4, None, None, None, None)],
        "membership_id bigint, player_id bigint, team_id bigint, joined_at_utc timestamp_ntz, "
        "left_at_utc timestamp_ntz, is_leader boolean")
    assert [(r.team_id, r.leader_rows) for r in quality.multiple_leaders(members).collect()] == [(10, 2)]
    dups = quality.duplicate_keys(members, "team_memberships", ["membership_id"]).collect()
    assert [(r.key_text, r.occurrences) for r in dups] == [("3", 2)]
    nulls = {r.column_name: r.null_count for r in quality.null_counts(
        members, "team_memberships", ["team_id", "joined_at_utc", "is_leader"]).collect()}
    assert nulls == {"team_id": 1, "joined_at_utc": 1, "is_leader": 1}
    teams = spark.createDataFrame([(10,)], "team_id bigint")
    orphans = quality.orphans(members, "team_memberships", "team_id", teams, "team_id").collect()
    assert [(r.missing_value, r.child_rows) for r in orphans] == [(11, 1)]


def test_eligible_days_and_quota_sample(spark):
    players = spark.createDataFrame(
        [(1, ts("2025-01-01 05:00:00")), (2, ts("2025-01-02 05:00:00")),
         (3, ts("2025-01-03 05:00:00")), (4, ts("2025-01-05 05:00:00"))],
        "player_id bigint, created_at_utc timestamp_ntz")
    sessions = spark.createDataFrame(
        [(1, ts("2025-01-03 10:00:00")), (2, ts("2025-01-02 10:00:00")),
         (3, ts("2025-01-09 10:00:00")), (4, ts("2025-01-02 10:00:00"))],
        "player_id bigint, session_start_utc timestamp_ntz")
    pool = sampling.eligible_days(players, sessions, "2025-01-01", "2025-01-04")
    sizes = as_dict(pool.groupBy("day").count(), "day", "count")
    assert {str(k): v for k, v in sizes.items()} == {
        "2025-01-01": 1, "2025-01-02": 2, "2025-01-03": 2, "2025-01-04": 1}
    quotas = F.element_at(F.array(F.lit(5), F.lit(1), F.lit(0), F.lit(1)), F.dayofmonth("day"))
    picked = sampling.quota_sample(pool, quotas, 5)
    got = {str(k): v for k, v in as_dict(picked.groupBy("day").count(), "day", "count").items()}
    assert got == {"2025-01-01": 1, "2025-01-02": 1, "2025-01-04": 1}


def test_pack_teams_cycles_capacities(spark):
    players = spark.range(1, 8).withColumnRenamed("id", "player_id")
    seated = sampling.pack_teams(players, capacities=(3, 2, 5)).collect()
    sizes = {}
    for r in seated:
        sizes[r.team_no] = sizes.get(r.team_no, 0) + 1
    assert sizes == {1: 3, 2: 2, 3: 2}
    assert sum(r.is_leader for r in seated) == 3
    assert sorted(r.player_id for r in seated) == list(range(1, 8))


def test_calendar_factors_around_a_release(spark):
    days = spark.createDataFrame([(f"2025-{(dt.date(2025, 1, 1) + dt.timedelta(n - 1)):%m-%d}",)
                                  for n in range(57, 64)], "day string")
    releases = spark.createDataFrame([(dt.datetime(2025, 3, 1, 15, 0),)],
                                     "released_at_utc timestamp_ntz")
    got = [r.factor for r in enrich.calendar_factors(days, releases).orderBy("day").collect()]
    assert got == pytest.approx([1, 1.1, 1.2, 1.4, 1.2, 1.1, 1])


def test_scale_to_peak_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1,), (3,), (4,)], "x long")
    assert sorted(r.scaled for r in enrich.scale_to_peak(df, "x", 10).collect()) == [2, 8, 10]


def test_session_times_from_local_clock(spark):
    local = spark.createDataFrame([(1, ts("2025-01-01 22:30:00"), "UTC-8", 20),
                                   (2, ts("2025-01-01 22:30:00"), "nowhere", 20)],
                                  "session_id bigint, local_start timestamp_ntz, time_zone string, "
                                  "duration_sec bigint")
    rows = {r.session_id: r for r in enrich.session_times(local).collect()}
    assert rows[1].utc_start == ts("2025-01-02 06:30:00")
    assert rows[1].utc_end == ts("2025-01-02 06:31:00")
    assert rows[1].zone_label == "UTC-8"
    assert rows[2].utc_start is None and rows[2].zone_label is None


def test_signup_seasons(spark):
    players = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1) + dt.timedelta(days=n)) for i, n in enumerate([0, 59, 60, 179])],
        "player_id bigint, created_at_utc timestamp_ntz")
    got = [r.season_id for r in enrich.signup_seasons(players).orderBy("player_id").collect()]
    assert got == [1, 1, 2, 3]


def test_match_timeline_and_events(spark):
    matches = spark.createDataFrame([(1, 7, ts("2025-01-01 12:00:01"), 60),
                                     (2, 7, ts("2025-01-01 12:05:00"), 120)],
                                    "match_id bigint, session_id bigint, order_time timestamp_ntz, "
                                    "duration_sec bigint")
    sessions = spark.createDataFrame([(7, ts("2025-01-01 12:00:00"))],
                                     "session_id bigint, session_start_utc timestamp_ntz")
    plan = enrich.match_timeline(matches, sessions).orderBy("match_no").collect()
    assert [(r.planned_start, r.planned_end) for r in plan] == [
        (ts("2025-01-01 12:00:30"), ts("2025-01-01 12:01:30")),
        (ts("2025-01-01 12:01:40"), ts("2025-01-01 12:03:40"))]
    finished = spark.createDataFrame(
        [(1, 9, 7, "solo", 3, ts("2025-01-01 12:00:30"), ts("2025-01-01 12:01:30"), "win", 25)],
        "match_id bigint, player_id bigint, session_id bigint, game_mode string, level bigint, "
        "start_time timestamp_ntz, end_time timestamp_ntz, match_outcome string, soft_delta bigint")
    rows = {r.event_type: r for r in enrich.match_events(finished).collect()}
    assert rows["match_start"].match_outcome is None and rows["match_start"].soft_delta == 0
    assert rows["match_end"].soft_delta == 25 and rows["match_end"].metadata_json == '{"note":"match_ended"}'


def test_running_level_counts_earlier_level_ups_only(spark):
    flags = spark.createDataFrame([(1, i, ts(f"2025-01-0{1 + i // 2} 1{i}:00:00"), f)
                                   for i, f in enumerate([0, 1, 0, 1])],
                                  "player_id bigint, match_id bigint, t timestamp_ntz, _up int")
    ranked = chunked_running(flags, ["player_id"], ["t", "match_id"], F.to_date("t"), "_up")
    got = [(r.seq, r.flags_before + 1) for r in ranked.orderBy("seq").collect()]
    assert got == [(1, 1), (2, 1), (3, 2), (4, 2)]


def test_gap_windows_across_hour_boundaries(spark):
    # An event chain with 20-minute gaps crosses three hour chunks; a 31-minute gap splits.
    times = ["2025-01-01 10:50:00", "2025-01-01 11:10:00", "2025-01-01 11:30:00",
             "2025-01-01 11:50:00", "2025-01-01 12:10:00", "2025-01-01 12:41:00",
             "2025-01-01 13:11:00"]
    events = spark.createDataFrame([(1, ts(t), i if i < 3 else None) for i, t in enumerate(times)],
                                   "player_id bigint, event_time_utc timestamp_ntz, match_id bigint")
    got = [(r.window_start, r.window_end, r.events, r.matches)
           for r in gap_windows(events, 1800).orderBy("window_start").collect()]
    assert got == [(ts(times[0]), ts(times[4]), 5, 3), (ts(times[5]), ts(times[6]), 2, 0)]


def test_price_orders_drop_unknown_products(spark):
    orders = spark.createDataFrame([(1, "hard_large"), (2, "nothing")], "purchase_id bigint, sku string")
    catalogue = spark.createDataFrame([("prod_hard_large", "HardPack", 1999, 0, 300, True)],
                                      "product_id string, product_type string, price_eur bigint, "
                                      "grants_soft_amount bigint, grants_hard_amount bigint, "
                                      "is_active boolean")
    rows = enrich.price_orders(orders, catalogue).collect()
    assert [(r.purchase_id, r.product_id, r.price_eur, r.grants_hard_amount, r.currency_code,
             r.quantity) for r in rows] == [(1, "prod_hard_large", 1999, 300, "EUR", 1)]


def test_significance_pools_control_spellings(spark):
    rows = spark.createDataFrame(
        [("e", "Control", "2025-01-01", 50, 10), ("e", "control", "2025-01-02", 50, 10),
         ("e", "A", "2025-01-01", 100, 30), ("f", "B", "2025-01-01", 10, 1)],
        "experiment_name string, variant string, cohort_first_day string, cohort_size bigint, "
        "day7_active bigint")
    out = retention.retention_significance(rows, 7).collect()
    assert [(r.experiment_name, r.variant, r.n) for r in out] == [("e", "A", 100)]
    r = out[0]
    assert r.rate == pytest.approx(0.3) and r.control_rate == pytest.approx(0.2)
    p = 50 / 200
    z = 0.1 / (p * (1 - p) * (1 / 100 + 1 / 100)) ** 0.5
    assert r.z == pytest.approx(z)
    assert r.p_value == pytest.approx(0.102470, abs=1e-6)


def test_session_player_mismatch_finds_planted_rows(spark):
    from gamepulse.operators.gameplay import session_player_mismatch
    from gamepulse.sources.schemas import GAME_EVENTS

    def event(eid, player, session):
        return (eid, player, session, ts("2025-01-01 10:00:00"), "match_start") + (None,) * 8 + (
            ts("2025-01-01 10:00:01"),)

    events = spark.createDataFrame(
        [event(1, 1, 10), event(2, 2, 10), event(3, 2, 10), event(4, None, 10), event(5, 1, None),
         event(6, 1, 99), event(2, 2, 10)], GAME_EVENTS.schema)
    sessions = spark.createDataFrame([(10, 1, ts("2025-01-01 09:00:00")) + (None,) * 8],
                                     PLAY_SESSIONS.schema)
    got = sorted(tuple(r) for r in session_player_mismatch(events, sessions).collect())
    assert got == [(2, 2, 10, 1), (3, 2, 10, 1), (4, None, 10, 1)]


def test_concurrency_counts_players_once_and_not_across_a_handover(spark):
    def at(text):
        return ts(f"2025-03-{text}")

    runs = [(1, 1, at("01 10:00"), at("01 10:40")), (2, 1, at("01 10:10"), at("01 10:20")),  # overlapping sessions of one player
            (3, 2, at("01 10:40"), at("01 11:00")),  # starts as the first player stops
            (4, 3, at("01 23:50"), at("02 00:10")), (5, 4, at("02 00:00"), at("02 00:05")),
            (6, 5, at("01 10:00"), None), (7, 5, at("01 10:00"), at("01 10:00")), (8, None, at("01 10:00"), at("01 10:30"))]
    sessions = spark.createDataFrame(runs, "session_id bigint, player_id bigint, session_start_utc timestamp_ntz, "
                                     "session_end_utc timestamp_ntz").withColumn("duration_sec", F.lit(None).cast("long"))
    got = [(r.day.day, r.peak_players, r.peak_at_utc, round(r.mean_players * 1440)) for r in activity.concurrency(sessions).collect()]
    assert got == [(1, 1, at("01 10:00"), 70), (2, 2, at("02 00:00"), 15)]
    assert activity.concurrency(sessions.limit(0)).collect() == []


def test_unusual_days_need_history_and_a_large_distance(spark):
    values = [10, 12] * 14 + [17, 16, 1, 11]
    daily = spark.createDataFrame([("dau", dt.date(2025, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                  "metric string, day date, value bigint")
    got = [(r.expected, r.spread, r.alert) for r in activity.unusual_days(daily).collect()]
    assert got[:28] == [(None, None, None)] * 28
    assert got[28] == (11.0, 1.0, "high")
    assert [g[2] for g in got[29:]] == ["none", "low", "none"]
