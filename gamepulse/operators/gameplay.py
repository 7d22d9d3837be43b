"""Play-behaviour KPIs over sessions and events.

Per-player sequences (gap sessionisation, running level) are the one place
where a window would have to see all of a player's rows, and the load-test
account alone holds a tenth of all events.  Those operators therefore work
in time chunks: each ``(player, hour)`` or ``(player, day)`` chunk is
ordered on its own, and only a small per-chunk (or per-local-window)
summary is ordered per player.  No task ever sorts more than one chunk of
one player's raw rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import day_text, epoch_micros, month_text, utc_date
from gamepulse.operators.cleaning import (events_once, merged_players, merged_sessions,
                                          purchases_once)
from gamepulse.operators.joins import lookup_join
from gamepulse.session import checkpoint_root
from gamepulse.sources.tables import GameData

EUR = 100.0  # cents per euro
# Event columns a finished-match summary needs.
MATCH_COLUMNS = ["player_id", "session_id", "event_time_utc", "event_type", "game_mode",
                 "match_outcome", "level", "match_id", "soft_delta"]


def _norm(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def session_lengths(sessions: DataFrame) -> DataFrame:
    """Sessions started, sessions closed, total and mean duration per UTC start day."""
    merged = merged_sessions(sessions, [])
    out = merged.groupBy(day_text("session_day").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("duration_sec").alias("closed_sessions"),
        F.sum("duration_sec").alias("total_duration_sec"))
    return (out.withColumn("avg_duration_sec", F.try_divide(
        F.col("total_duration_sec").cast("double"), F.col("closed_sessions")))
        .orderBy("day"))


def duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of closed-session length per UTC start day.

    ``percentile_approx`` keeps a bounded sketch per day; a rank error of
    1/``accuracy`` stays well inside one percent.
    """
    closed = merged_sessions(sessions, []).where(F.col("duration_sec").isNotNull())
    out = closed.groupBy(day_text("session_day").alias("day")).agg(
        F.count(F.lit(1)).alias("closed_sessions"),
        F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return out.select("day", "closed_sessions", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")).orderBy("day")


def finished_matches(events: DataFrame) -> DataFrame:
    """One row per finished match from its earliest end event (ties: smaller event_id).

    ``events`` are canonical events (type already normalised).  Returns
    ``match_id, player_id, session_id, end_time, game_mode, match_outcome,
    level, soft_delta`` with mode and outcome trimmed and lower-cased.
    """
    ends = events.where((F.col("event_type") == "match_end") & F.col("match_id").isNotNull())
    first = ends.groupBy("match_id").agg(F.min(F.struct(
        "event_time_utc", "event_id", "player_id", "session_id",
        _norm("game_mode").alias("game_mode"), _norm("match_outcome").alias("match_outcome"),
        "level", "soft_delta")).alias("e"))
    return first.select("match_id", "e.player_id", "e.session_id",
                        F.col("e.event_time_utc").alias("end_time"), "e.game_mode",
                        "e.match_outcome", "e.level", "e.soft_delta")


def outcome_rates(events: DataFrame) -> DataFrame:
    """Finished matches and win, loss and draw rates per game mode."""
    m = finished_matches(events_once(events, MATCH_COLUMNS))
    out = m.groupBy("game_mode").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("match_outcome") == "win").alias("wins"),
        F.count_if(F.col("match_outcome") == "loss").alias("losses"),
        F.count_if(F.col("match_outcome") == "draw").alias("draws"))
    return out.withColumn("win_rate", F.col("wins") / F.col("matches")).orderBy("game_mode")


def currency_balances(events: DataFrame) -> DataFrame:
    """Soft currency earned, spent and bought, and net hard currency, per player."""
    ev = events_once(events, ["player_id", "soft_delta", "soft_currency_purchased", "hard_delta"])

    def total(expr):
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    out = ev.groupBy("player_id").agg(
        total(F.when(F.col("soft_delta") > 0, F.col("soft_delta"))).alias("soft_earned"),
        total(F.when(F.col("soft_delta") < 0, -F.col("soft_delta"))).alias("soft_spent"),
        total(F.col("soft_currency_purchased")).alias("soft_purchased"),
        total(F.col("hard_delta")).alias("hard_balance"))
    return out.select(
        "player_id", "soft_earned", "soft_spent", "soft_purchased",
        (F.col("soft_earned") - F.col("soft_spent") + F.col("soft_purchased")).alias("soft_balance"),
        "hard_balance")


def grant_reconciliation(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Currency purchases should have granted against what store-grant events granted."""
    qty = F.coalesce(F.col("quantity"), F.lit(1))
    expected = purchases_once(
        purchases, ["quantity", "grants_soft_amount", "grants_hard_amount"]).groupBy("player_id").agg(
        F.sum(F.col("grants_soft_amount") * qty).alias("expected_soft"),
        F.sum(F.col("grants_hard_amount") * qty).alias("expected_hard"))
    granted = (events_once(events, ["player_id", "event_type", "soft_currency_purchased",
                                    "hard_delta"])
               .where(F.col("event_type") == "store_grant")
               .groupBy("player_id").agg(F.sum("soft_currency_purchased").alias("granted_soft"),
                                         F.sum("hard_delta").alias("granted_hard")))
    out = expected.join(granted, "player_id", "full")
    cols = ["expected_soft", "granted_soft", "expected_hard", "granted_hard"]
    out = out.select("player_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    return out.withColumn("balanced", (F.col("expected_soft") == F.col("granted_soft"))
                          & (F.col("expected_hard") == F.col("granted_hard")))


def lateness(events: DataFrame) -> DataFrame:
    """Per event day: events, over an hour late, over a day late, future-dated, max delay."""
    ev = events_once(events, ["event_time_utc"]).where(F.col("event_time_utc").isNotNull()
                                                       & F.col("received_at_utc").isNotNull())
    delay = epoch_micros("received_at_utc") - epoch_micros("event_time_utc")
    ev = ev.select("event_day", delay.alias("delay_us"))
    return (ev.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us") > 3600 * 1_000_000).alias("late_1h"),
        F.count_if(F.col("delay_us") > 86400 * 1_000_000).alias("late_1d"),
        F.count_if(F.col("delay_us") < 0).alias("future_dated"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_sec"))
        .orderBy("event_day"))


def gap_windows(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Rebuild play sessions from events: a gap over ``gap_seconds`` starts a new window.

    Events are ordered only inside ``(player, hour)`` chunks, where a lag
    marks gaps, and folded into local windows.  Local windows are few per
    player (at most one per gap length), so a per-player lag over them joins
    local windows across hour boundaries and a running sum numbers the final
    windows.  Distinct matches are counted by aggregation, never by
    collecting ids into one row, so an endless bot window stays distributed.
    """
    ev = (events.where(F.col("event_time_utc").isNotNull() & F.col("player_id").isNotNull())
          .select("player_id", "event_time_utc", "match_id",
                  F.date_trunc("hour", "event_time_utc").alias("chunk")))
    gap_us = gap_seconds * 1_000_000
    t = epoch_micros("event_time_utc")
    in_chunk = Window.partitionBy("player_id", "chunk").orderBy("event_time_utc")
    prev = F.lag(t).over(in_chunk)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (t - prev > gap_us), 1).otherwise(0))
    checkpoint_root(events.sparkSession)
    # Both the windows and the match counts read these rows; a checkpoint on
    # the shared folder computes them once and cuts the lineage.
    ev = ev.withColumn("local_no", F.sum("_new").over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new").checkpoint()
    local = ev.groupBy("player_id", "chunk", "local_no").agg(
        F.min("event_time_utc").alias("start"), F.max("event_time_utc").alias("end"),
        F.count(F.lit(1)).alias("events"))
    by_player = Window.partitionBy("player_id").orderBy("start")
    prev_end = F.lag("end").over(by_player)
    local = local.withColumn("_new", F.when(
        prev_end.isNull() | (epoch_micros("start") - epoch_micros(prev_end) > gap_us), 1)
        .otherwise(0))
    local = local.withColumn("gid", F.sum("_new").over(
        by_player.rowsBetween(Window.unboundedPreceding, Window.currentRow))).checkpoint()
    windows = local.groupBy("player_id", "gid").agg(
        F.min("start").alias("window_start"), F.max("end").alias("window_end"),
        F.sum("events").cast("long").alias("events"))
    matches = (ev.where(F.col("match_id").isNotNull())
               .select("player_id", "chunk", "local_no", "match_id").distinct()
               .join(local.select("player_id", "chunk", "local_no", "gid"),
                     ["player_id", "chunk", "local_no"])
               .groupBy("player_id", "gid").agg(F.count_distinct("match_id").alias("matches")))
    return (windows.join(matches, ["player_id", "gid"], "left")
            .select("player_id", "window_start", "window_end", "events",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def daily_player_summary(sessions: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per player and UTC day with play, match, currency and purchase totals."""
    s = merged_sessions(sessions, ["player_id"]).groupBy("player_id", F.col("session_day").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_sec").alias("play_sec"))
    ev = events_once(events, ["player_id", "event_time_utc", "event_type", "match_id",
                              "match_outcome", "soft_delta"])
    is_end = F.col("event_type") == "match_end"
    e = ev.groupBy("player_id", F.col("event_day").alias("day")).agg(
        F.count_distinct(F.when(is_end, F.col("match_id"))).alias("matches"),
        F.count_distinct(F.when(is_end & (_norm("match_outcome") == "win"), F.col("match_id")))
        .alias("wins"),
        F.sum(F.when(F.col("soft_delta") > 0, F.col("soft_delta"))).alias("soft_earned"))
    p = purchases_once(purchases, []).groupBy("player_id", utc_date("purchase_time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price_eur").alias("cents"))
    out = s.join(e, ["player_id", "day"], "full").join(p, ["player_id", "day"], "full")
    zero = F.lit(0)
    return out.select(
        "player_id", "day",
        F.coalesce("sessions", zero).cast("long").alias("sessions"),
        F.coalesce("play_sec", zero).cast("long").alias("play_sec"),
        F.coalesce("matches", zero).cast("long").alias("matches"),
        F.coalesce("wins", zero).cast("long").alias("wins"),
        F.coalesce("soft_earned", zero).cast("long").alias("soft_earned"),
        F.coalesce("purchases", zero).cast("long").alias("purchases"),
        F.coalesce(F.col("cents").cast("double") / EUR, F.lit(0.0)).alias("revenue_eur"))


def version_adoption(sessions: DataFrame, releases: DataFrame) -> DataFrame:
    """Daily share of sessions per client version and days since that version's release."""
    merged = merged_sessions(sessions, ["client_version"])
    per = merged.groupBy("session_day", "client_version").agg(F.count(F.lit(1)).alias("sessions"))
    day_total = F.sum("sessions").over(Window.partitionBy("session_day"))
    rel = releases.groupBy("client_version").agg(
        F.min(utc_date("released_at_utc")).alias("released"))
    out = per.join(rel, "client_version", "left")
    return (out.select(day_text("session_day").alias("day"), "client_version", "sessions",
                       (F.col("sessions") / day_total).alias("share"),
                       F.datediff("session_day", "released").cast("long").alias("days_since_release"))
            .orderBy("day", "client_version"))


def session_player_mismatch(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events whose session exists but belongs to another player.

    The check runs on distinct ``(session, event player)`` pairs, so a
    session with millions of events is one row; only the few mismatched
    pairs are joined back to the event rows, by broadcast when their counted
    number is small.
    """
    checkpoint_root(events.sparkSession)
    ev = (events_once(events, ["player_id", "session_id"]).where(F.col("session_id").isNotNull())
          .select("event_id", F.col("player_id").alias("event_player_id"), "session_id")
          .checkpoint())
    ss = merged_sessions(sessions, ["player_id"]).select(
        "session_id", F.col("player_id").alias("session_player_id"))
    pairs = ev.select("session_id", "event_player_id").distinct()
    bad = (pairs.join(ss, "session_id")
           .where(~F.col("event_player_id").eqNullSafe(F.col("session_player_id")))
           .select(F.col("session_id").alias("_s"), F.col("event_player_id").alias("_p"),
                   "session_player_id")
           .checkpoint())
    cond = (ev["session_id"] == bad["_s"]) & ev["event_player_id"].eqNullSafe(bad["_p"])
    return ev.join(bad, cond).select("event_id", "event_player_id", "session_id",
                                      "session_player_id")


def dau_by_segment(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Daily active users by the player's country and platform."""
    pdays = (sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
             .select("player_id", utc_date("session_start_utc").alias("d")).distinct())
    dims = merged_players(players).select("player_id", "country_code", "platform")
    return (pdays.join(dims, "player_id", "left")
            .groupBy(day_text("d").alias("day"), "country_code", "platform")
            .agg(F.count(F.lit(1)).alias("dau"))
            .orderBy("day", "country_code", "platform"))


def heavy_event_players(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the most event rows, repeats included.

    Counts combine per partition before the shuffle (one row per player per
    task), then a distributed top-k keeps ``k`` rows per task.  The counts
    are exact, which more than meets a heavy-hitter error bound.
    """
    counts = (events.where(F.col("player_id").isNotNull()).groupBy("player_id")
              .agg(F.count(F.lit(1)).alias("event_estimate")))
    return counts.orderBy(F.col("event_estimate").desc(), "player_id").limit(k)


def chunked_running(rows: DataFrame, part: list[str], order: list[str], chunk: Column,
                    flag: str | None = None) -> DataFrame:
    """Row number within ``part`` by ``order``, and the count of earlier flagged rows.

    ``chunk`` must be non-decreasing in ``order`` (a day or hour of the
    ordering time).  Adds ``seq`` (1-based) and, with ``flag``, ``flags_before``.
    The input is checkpointed once to the shared checkpoint folder, because
    both the per-chunk totals and the per-row ranks read it.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumn("_chunk", chunk).checkpoint()
    keys = part + ["_chunk"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    if flag:
        aggs.append(F.sum(flag).alias("_f"))
    chunks = rows.groupBy(*keys).agg(*aggs)
    # One row per chunk: ordering a part's chunks is cheap even for a hot part.
    cw = (Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))).orderBy("_chunk")
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_nb", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cols = ["_nb"]
    if flag:
        chunks = chunks.withColumn("_fbc", F.coalesce(F.sum("_f").over(before), F.lit(0)))
        cols.append("_fbc")
    w = Window.partitionBy(*keys).orderBy(*order)
    out = rows.withColumn("_local", F.row_number().over(w))
    if flag:
        out = out.withColumn("_fb", F.coalesce(F.sum(flag).over(
            w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = out.join(chunks.select(*keys, *cols), keys)
    out = out.withColumn("seq", (F.col("_nb") + F.col("_local")).cast("long"))
    if flag:
        out = out.withColumn("flags_before", (F.col("_fbc") + F.col("_fb")).cast("long"))
    return out.drop("_chunk", "_local", "_nb", "_fb", "_fbc")


def match_levels(events: DataFrame) -> DataFrame:
    """Every match with its player, start ``t``, number ``seq``, ``level`` and whether it levelled ``up``.

    A player's level is 1 plus the level-ups in their earlier matches.  Matches
    come from one aggregation over the events: the earliest start row gives
    player and time, and any level-up row flags the match.
    """
    typed = events.where(F.col("match_id").isNotNull()).withColumn("_t", _norm("event_type"))
    is_start = F.col("_t") == "match_start"
    matches = (typed.where(is_start | (F.col("_t") == "level_up")).groupBy("match_id").agg(
        F.min(F.when(is_start, F.struct("event_time_utc", "event_id", "player_id"))).alias("s"),
        F.max((F.col("_t") == "level_up").cast("int")).alias("up"))
        .where(F.col("s").isNotNull())
        .select("match_id", "s.player_id", F.col("s.event_time_utc").alias("t"), "up"))
    ranked = chunked_running(matches, ["player_id"], ["t", "match_id"], F.date_trunc("hour", "t"), "up")
    return ranked.withColumn("level", (F.col("flags_before") + 1).cast("long")).drop("flags_before")


def running_levels(events: DataFrame) -> DataFrame:
    """``player_id, match_id, match_no, level``: each player's level at every match."""
    return match_levels(events).select("player_id", "match_id", F.col("seq").alias("match_no"), "level")


def level_difficulty(events: DataFrame, quit_before: datetime) -> DataFrame:
    """Per level: players, those who advanced or quit, and the median number of matches to advance.

    A player who did not advance has quit if their last match began before
    ``quit_before``; otherwise they are still on the level.
    """
    reached = match_levels(events).groupBy("level", "player_id").agg(
        F.max("up").alias("up"), F.count(F.lit(1)).alias("matches"), F.max("t").alias("last"))
    advanced = F.col("up") == 1
    return (reached.groupBy("level").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(advanced).alias("advanced"),
        F.count_if(~advanced & (F.col("last") < F.lit(quit_before).cast("timestamp_ntz"))).alias("quit"),
        F.median(F.when(advanced, F.col("matches"))).alias("median_matches"))
        .select("level", "players", "advanced", "quit", (F.col("quit") / F.col("players")).alias("quit_rate"), "median_matches")
        .orderBy("level"))


FUNNEL_STEPS = ("account", "session", "match", "purchase")


def new_player_steps(players: DataFrame, sessions: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """How many players of each channel and campaign get from account to session, match and purchase.

    A step is reached at its first occurrence at or after the step before.  Each
    fact table is reduced to one time per player before the next one is read.
    """
    people = merged_players(players).select(
        "player_id", "acquisition_channel", "acquisition_campaign", F.col("created_at_utc").alias("account"))
    facts = (
        merged_sessions(sessions, ["player_id"]).select("player_id", F.col("session_start_utc").alias("at")),
        events_once(events, ["player_id", "event_type", "event_time_utc"]).where("event_type = 'match_end'")
        .select("player_id", F.col("event_time_utc").alias("at")),
        purchases_once(purchases, []).select("player_id", F.col("purchase_time_utc").alias("at")))
    checkpoint_root(players.sparkSession)
    reached = people.select("player_id", F.col("account").alias("since"))
    for name, fact in zip(FUNNEL_STEPS[1:], facts):
        # The join reads its rows several times; two columns are cheap to keep.
        reached = (lookup_join(fact.checkpoint(), reached, "player_id").where(F.col("at") >= F.col("since"))
                   .groupBy("player_id").agg(F.min("at").alias("since")))
        people = people.join(reached.withColumnRenamed("since", name), "player_id", "left")
    group = ["acquisition_channel", "acquisition_campaign"]
    counts = people.groupBy(*group).agg(F.count(F.lit(1)).alias("all"), F.array(
        F.count(F.lit(1)), *[F.count(name) for name in FUNNEL_STEPS[1:]]).alias("reached"))
    return (counts.select(*group, "all", F.posexplode("reached").alias("at", "players"))
            .select(*group, (F.col("at") + 1).cast("long").alias("step_no"),
                    F.get(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("at")).alias("step"), "players",
                    (F.col("players") / F.col("all")).alias("share"))
            .orderBy(*group, "step_no"))


def currency_flows(events: DataFrame) -> DataFrame:
    """Virtual currency that enters and leaves the game per month, event type and spending sink.

    ``sink`` is a field of the event's metadata; text that is not valid JSON from
    beginning to end has none.
    """
    sink = F.when(F.try_parse_json("metadata_json").isNotNull(), F.get_json_object("metadata_json", "$.sink"))
    # Only the sink travels on, not the metadata, which can be kilobytes.
    once = events_once(events.withColumn("metadata_json", sink), [
        "player_id", "event_type", "event_time_utc", "metadata_json", "soft_delta", "soft_currency_purchased", "hard_delta"])

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))
    soft = F.col("soft_delta")
    return once.groupBy(month_text("event_day").alias("month"), "event_type", F.col("metadata_json").alias("sink")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("player_id").alias("players"),
        (total(F.when(soft > 0, soft)) + total(F.col("soft_currency_purchased"))).alias("soft_in"),
        total(F.when(soft < 0, -soft)).alias("soft_out"), total(F.col("hard_delta")).alias("hard_net")
    ).orderBy("month", "event_type", "sink")


# Jobs over a stored data set -------------------------------------------------

def session_length_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily session counts and play time."""
    return session_lengths(GameData(spark, root).play_sessions)


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate session length percentiles per day."""
    return duration_quantiles(GameData(spark, root).play_sessions)


def match_outcome_rates_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches and outcome rates per game mode."""
    return outcome_rates(GameData(spark, root).game_events)


def currency_balance_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Virtual currency flows and balances per player."""
    return currency_balances(GameData(spark, root).game_events)


def currency_grant_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Expected against granted purchase currency per player."""
    d = GameData(spark, root)
    return grant_reconciliation(d.purchases, d.game_events)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event lateness per event day."""
    return lateness(GameData(spark, root).game_events)


def sessionize_events_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Play sessions rebuilt from events with a 30-minute gap."""
    events = GameData(spark, root).game_events
    return gap_windows(events_once(events, ["player_id", "event_time_utc", "match_id"]), 1800)


def player_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player and day: sessions, play time, matches, wins, currency and purchases."""
    d = GameData(spark, root)
    return daily_player_summary(d.play_sessions, d.game_events, d.purchases)


def client_version_adoption_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily session share per client version."""
    d = GameData(spark, root)
    return version_adoption(d.play_sessions, d.client_releases)


def event_session_player_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Events attached to another player's session."""
    d = GameData(spark, root)
    return session_player_mismatch(d.game_events, d.play_sessions)


def dau_by_country_platform(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users by player country and platform."""
    d = GameData(spark, root)
    return dau_by_segment(d.play_sessions, d.players)


def approx_top_event_players(spark: SparkSession, root: str) -> DataFrame:
    """The twenty heaviest event producers."""
    return heavy_event_players(GameData(spark, root).game_events, 20)


def level_progression(spark: SparkSession, root: str, quit_before: datetime = datetime(2025, 5, 31)) -> DataFrame:
    """Where players get stuck and quit, and how many matches each level takes."""
    return level_difficulty(GameData(spark, root).game_events, quit_before)


def running_player_level(spark: SparkSession, root: str) -> DataFrame:
    """Level of every player at every match."""
    return running_levels(GameData(spark, root).game_events)


def new_player_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Where new players drop out between account and first purchase, per channel and campaign."""
    d = GameData(spark, root)
    return new_player_steps(d.players, d.play_sessions, d.game_events, d.purchases)


def currency_flows_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly currency in- and outflows by event type and sink."""
    return currency_flows(GameData(spark, root).game_events)


_EVENTS = """(SELECT * EXCLUDE (event_type, rn), lower(trim(event_type)) AS event_type,
  CAST(event_time_utc AS DATE) AS event_day FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at_utc,
      player_id DESC NULLS LAST, session_id DESC NULLS LAST, event_time_utc DESC NULLS LAST,
      event_type DESC NULLS LAST, game_mode DESC NULLS LAST, match_outcome DESC NULLS LAST,
      level DESC NULLS LAST, match_id DESC NULLS LAST, soft_delta DESC NULLS LAST,
      soft_currency_purchased DESC NULLS LAST, hard_delta DESC NULLS LAST,
      metadata_json DESC NULLS LAST) AS rn
  FROM game_events WHERE event_id IS NOT NULL) WHERE rn = 1)"""

_SESSIONS = """(SELECT * EXCLUDE (rn), CAST(session_start_utc AS DATE) AS session_day FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY
      session_end_utc IS NOT NULL DESC, session_end_utc DESC NULLS LAST,
      duration_sec DESC NULLS LAST, player_id DESC NULLS LAST,
      session_start_utc DESC NULLS LAST, client_version DESC NULLS LAST,
      build_number DESC NULLS LAST, country_code DESC NULLS LAST, platform DESC NULLS LAST,
      entry_point DESC NULLS LAST, season_id DESC NULLS LAST) AS rn
  FROM play_sessions WHERE session_id IS NOT NULL) WHERE rn = 1)"""

SESSION_LENGTH_BY_DAY_SQL = f"""
SELECT strftime(session_day, '%Y-%m-%d') AS day, COUNT(*) AS sessions,
       COUNT(duration_sec) AS closed_sessions, SUM(duration_sec) AS total_duration_sec,
       SUM(duration_sec)::DOUBLE / NULLIF(COUNT(duration_sec), 0) AS avg_duration_sec
FROM {_SESSIONS} GROUP BY 1
"""

MATCH_OUTCOME_RATES_BY_MODE_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} WHERE event_type = 'match_end' AND match_id IS NOT NULL),
m AS (SELECT * FROM (SELECT match_id, lower(trim(game_mode)) AS game_mode,
                            lower(trim(match_outcome)) AS outcome,
                            ROW_NUMBER() OVER (PARTITION BY match_id
                                               ORDER BY event_time_utc, event_id) AS rn FROM e)
      WHERE rn = 1)
SELECT game_mode, COUNT(*) AS matches, COUNT(*) FILTER (WHERE outcome = 'win') AS wins,
       COUNT(*) FILTER (WHERE outcome = 'loss') AS losses,
       COUNT(*) FILTER (WHERE outcome = 'draw') AS draws,
       (COUNT(*) FILTER (WHERE outcome = 'win'))::DOUBLE / COUNT(*) AS win_rate
FROM m GROUP BY 1
"""

CURRENCY_BALANCE_PER_PLAYER_SQL = f"""
SELECT player_id,
       COALESCE(SUM(soft_delta) FILTER (WHERE soft_delta > 0), 0) AS soft_earned,
       COALESCE(-SUM(soft_delta) FILTER (WHERE soft_delta < 0), 0) AS soft_spent,
       COALESCE(SUM(soft_currency_purchased), 0) AS soft_purchased,
       COALESCE(SUM(soft_delta) FILTER (WHERE soft_delta > 0), 0)
         - COALESCE(-SUM(soft_delta) FILTER (WHERE soft_delta < 0), 0)
         + COALESCE(SUM(soft_currency_purchased), 0) AS soft_balance,
       COALESCE(SUM(hard_delta), 0) AS hard_balance
FROM {_EVENTS} GROUP BY 1
"""

_ONCE = """(SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id
      ORDER BY purchase_time_utc, price_eur NULLS LAST, player_id, session_id, product_id) AS rn
  FROM purchases WHERE purchase_id IS NOT NULL AND purchase_time_utc IS NOT NULL) WHERE rn = 1)"""

CURRENCY_FLOWS_BY_MONTH_SQL = f"""
SELECT strftime(event_day, '%Y-%m') AS month, event_type,
       CASE WHEN json_valid(metadata_json) THEN json_extract_string(metadata_json, '$.sink') END AS sink,
       COUNT(*) AS events, COUNT(DISTINCT player_id) AS players,
       COALESCE(SUM(soft_delta) FILTER (WHERE soft_delta > 0), 0) + COALESCE(SUM(soft_currency_purchased), 0) AS soft_in,
       COALESCE(-SUM(soft_delta) FILTER (WHERE soft_delta < 0), 0) AS soft_out, COALESCE(SUM(hard_delta), 0) AS hard_net
FROM {_EVENTS} GROUP BY ALL
"""

NEW_PLAYER_FUNNEL_SQL = f"""
WITH p AS (SELECT player_id, acquisition_channel AS c, acquisition_campaign AS g, created_at_utc AS t1 FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY created_at_utc, country_code DESC NULLS LAST,
               platform DESC NULLS LAST, device_model DESC NULLS LAST, os_version DESC NULLS LAST,
               acquisition_channel DESC NULLS LAST, acquisition_campaign DESC NULLS LAST) AS rn
             FROM players WHERE player_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT player_id, MIN(session_start_utc) AS t2 FROM p JOIN {_SESSIONS} USING (player_id) WHERE session_start_utc >= t1 GROUP BY 1),
m AS (SELECT player_id, MIN(event_time_utc) AS t3 FROM s JOIN {_EVENTS} USING (player_id)
      WHERE event_type = 'match_end' AND event_time_utc >= t2 GROUP BY 1),
b AS (SELECT player_id, MIN(purchase_time_utc) AS t4 FROM m JOIN {_ONCE} USING (player_id) WHERE purchase_time_utc >= t3 GROUP BY 1),
n AS (SELECT c, g, COUNT(*) AS n1, COUNT(t2) AS n2, COUNT(t3) AS n3, COUNT(t4) AS n4
      FROM p LEFT JOIN s USING (player_id) LEFT JOIN m USING (player_id) LEFT JOIN b USING (player_id) GROUP BY 1, 2)
SELECT c AS acquisition_channel, g AS acquisition_campaign, step_no, step, players, players / n1 AS share FROM (
  SELECT *, unnest([1, 2, 3, 4]) AS step_no, unnest(['account', 'session', 'match', 'purchase']) AS step,
         unnest([n1, n2, n3, n4]) AS players FROM n)
"""

CURRENCY_GRANT_RECONCILIATION_SQL = f"""
WITH x AS (SELECT player_id, SUM(grants_soft_amount * COALESCE(quantity, 1)) AS es,
                  SUM(grants_hard_amount * COALESCE(quantity, 1)) AS eh
           FROM {_ONCE} GROUP BY 1),
g AS (SELECT player_id, SUM(soft_currency_purchased) AS gs, SUM(hard_delta) AS gh
      FROM {_EVENTS} WHERE event_type = 'store_grant' GROUP BY 1)
SELECT COALESCE(x.player_id, g.player_id) AS player_id,
       COALESCE(x.es, 0)::BIGINT AS expected_soft, COALESCE(g.gs, 0)::BIGINT AS granted_soft,
       COALESCE(x.eh, 0)::BIGINT AS expected_hard, COALESCE(g.gh, 0)::BIGINT AS granted_hard,
       COALESCE(x.es, 0) = COALESCE(g.gs, 0) AND COALESCE(x.eh, 0) = COALESCE(g.gh, 0) AS balanced
FROM x FULL OUTER JOIN g ON x.player_id = g.player_id
"""

LATE_EVENT_REPORT_SQL = f"""
WITH e AS (SELECT event_day, epoch_us(received_at_utc) - epoch_us(event_time_utc) AS d
           FROM {_EVENTS} WHERE event_time_utc IS NOT NULL AND received_at_utc IS NOT NULL)
SELECT event_day, COUNT(*) AS events, COUNT(*) FILTER (WHERE d > 3600000000) AS late_1h,
       COUNT(*) FILTER (WHERE d > 86400000000) AS late_1d, COUNT(*) FILTER (WHERE d < 0) AS future_dated,
       CAST(floor(MAX(d) / 1000000.0) AS BIGINT) AS max_delay_sec
FROM e GROUP BY 1
"""

SESSIONIZE_EVENTS_BY_GAP_SQL = f"""
WITH e AS (SELECT player_id, event_time_utc, match_id FROM {_EVENTS}
           WHERE event_time_utc IS NOT NULL AND player_id IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(event_time_utc) OVER w IS NULL
                      OR event_time_utc - LAG(event_time_utc) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS nw
      FROM e WINDOW w AS (PARTITION BY player_id ORDER BY event_time_utc)),
g AS (SELECT *, SUM(nw) OVER (PARTITION BY player_id ORDER BY event_time_utc
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid FROM f)
SELECT player_id, MIN(event_time_utc) AS window_start, MAX(event_time_utc) AS window_end,
       COUNT(*) AS events, COUNT(DISTINCT match_id) AS matches
FROM g GROUP BY player_id, gid
"""

PLAYER_DAILY_SUMMARY_SQL = f"""
WITH s AS (SELECT player_id, session_day AS day, COUNT(*) AS sessions, SUM(duration_sec) AS play_sec
           FROM {_SESSIONS} GROUP BY 1, 2),
e AS (SELECT player_id, event_day AS day,
             COUNT(DISTINCT match_id) FILTER (WHERE event_type = 'match_end') AS matches,
             COUNT(DISTINCT match_id) FILTER (WHERE event_type = 'match_end'
                                              AND lower(trim(match_outcome)) = 'win') AS wins,
             SUM(soft_delta) FILTER (WHERE soft_delta > 0) AS soft_earned
      FROM {_EVENTS} GROUP BY 1, 2),
p AS (SELECT player_id, CAST(purchase_time_utc AS DATE) AS day, COUNT(*) AS purchases,
             SUM(price_eur) AS cents FROM {_ONCE} GROUP BY 1, 2),
k AS (SELECT player_id, day FROM s UNION SELECT player_id, day FROM e
      UNION SELECT player_id, day FROM p)
SELECT k.player_id, k.day, COALESCE(s.sessions, 0) AS sessions, COALESCE(s.play_sec, 0) AS play_sec,
       COALESCE(e.matches, 0) AS matches, COALESCE(e.wins, 0) AS wins,
       COALESCE(e.soft_earned, 0) AS soft_earned, COALESCE(p.purchases, 0) AS purchases,
       COALESCE(p.cents::DOUBLE / 100.0, 0.0) AS revenue_eur
FROM k LEFT JOIN s ON k.player_id IS NOT DISTINCT FROM s.player_id AND k.day IS NOT DISTINCT FROM s.day
LEFT JOIN e ON k.player_id IS NOT DISTINCT FROM e.player_id AND k.day IS NOT DISTINCT FROM e.day
LEFT JOIN p ON k.player_id IS NOT DISTINCT FROM p.player_id AND k.day IS NOT DISTINCT FROM p.day
"""

CLIENT_VERSION_ADOPTION_BY_DAY_SQL = f"""
WITH s AS (SELECT session_day, client_version, COUNT(*) AS sessions FROM {_SESSIONS} GROUP BY 1, 2),
r AS (SELECT client_version, MIN(CAST(released_at_utc AS DATE)) AS released FROM client_releases
      GROUP BY 1)
SELECT strftime(s.session_day, '%Y-%m-%d') AS day, s.client_version, s.sessions,
       s.sessions::DOUBLE / SUM(s.sessions) OVER (PARTITION BY s.session_day) AS share,
       s.session_day - r.released AS days_since_release
FROM s LEFT JOIN r ON s.client_version = r.client_version
"""

EVENT_SESSION_PLAYER_MISMATCH_SQL = f"""
SELECT e.event_id, e.player_id AS event_player_id, e.session_id, s.player_id AS session_player_id
FROM {_EVENTS} e JOIN {_SESSIONS} s ON e.session_id = s.session_id
WHERE e.player_id IS DISTINCT FROM s.player_id
"""

DAU_BY_COUNTRY_PLATFORM_SQL = """
WITH pd AS (SELECT DISTINCT player_id, CAST(session_start_utc AS DATE) AS d FROM play_sessions
            WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL),
p AS (SELECT player_id, NULLIF(upper(trim(country_code)), '') AS country_code, platform FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY created_at_utc) AS rn
        FROM players WHERE player_id IS NOT NULL) WHERE rn = 1)
SELECT strftime(pd.d, '%Y-%m-%d') AS day, p.country_code, p.platform, COUNT(*) AS dau
FROM pd LEFT JOIN p USING (player_id) GROUP BY 1, 2, 3
"""

RUNNING_PLAYER_LEVEL_SQL = """
WITH t AS (SELECT *, lower(trim(event_type)) AS et FROM game_events WHERE match_id IS NOT NULL),
s AS (SELECT match_id, player_id, event_time_utc AS t FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY match_id ORDER BY event_time_utc, event_id) AS rn
        FROM t WHERE et = 'match_start') WHERE rn = 1),
u AS (SELECT DISTINCT match_id, 1 AS up FROM t WHERE et = 'level_up'),
m AS (SELECT s.*, COALESCE(u.up, 0) AS up FROM s LEFT JOIN u USING (match_id))
SELECT player_id, match_id,
       ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY t, match_id) AS match_no,
       1 + COALESCE(SUM(up) OVER (PARTITION BY player_id ORDER BY t, match_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS level
FROM m
"""

LEVEL_PROGRESSION_SQL = f"""
WITH l AS ({RUNNING_PLAYER_LEVEL_SQL}),
t AS (SELECT match_id, MIN(event_time_utc) FILTER (WHERE lower(trim(event_type)) = 'match_start') AS t,
             MAX(CASE WHEN lower(trim(event_type)) = 'level_up' THEN 1 ELSE 0 END) AS up
      FROM game_events WHERE match_id IS NOT NULL GROUP BY 1),
p AS (SELECT level, player_id, MAX(up) AS up, COUNT(*) AS n, MAX(t) AS last FROM l JOIN t USING (match_id) GROUP BY 1, 2)
SELECT level, COUNT(*) AS players, COUNT(*) FILTER (WHERE up = 1) AS advanced,
       COUNT(*) FILTER (WHERE up = 0 AND last < TIMESTAMP '2025-05-31') AS quit,
       COUNT(*) FILTER (WHERE up = 0 AND last < TIMESTAMP '2025-05-31') / COUNT(*) AS quit_rate,
       MEDIAN(n) FILTER (WHERE up = 1) AS median_matches
FROM p GROUP BY 1
"""
