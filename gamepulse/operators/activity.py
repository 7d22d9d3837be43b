"""How busy the game is over time: rolling active users, players at the same moment, unusual days.

All of these turn activity into steps, +1 where something begins and -1 where it
ends, and add the steps up over time.  Steps of the same moment are summed
first, so what is added up in order is small: one row per calendar day, or the
moments of one quarter of an hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import day_text, epoch_micros, utc_date
from gamepulse.operators.cleaning import events_once, merged_sessions, purchases_once
from gamepulse.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def every_day(first_last: DataFrame) -> DataFrame:
    """``day`` from the first to the last, given one row with the dates ``first`` and ``last``."""
    return (first_last.where(F.col("first").isNotNull())
            .select(F.explode(F.sequence("first", "last")).alias("day")))


def rolling_actives(sessions: DataFrame) -> DataFrame:
    """``day, dau, active_7d, active_30d, stickiness`` for each day with a player in its last 30 days.

    A day on which a player is active makes them count until their next active
    day or the end of the window, whichever comes first.  So each active day is
    counted once, however many windows it lies in.
    """
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    active = valid.select("player_id", utc_date("session_start_utc").alias("day")).distinct()
    # A player has at most one row per day here, however many sessions they had.
    following = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    lengths = {"dau": 1, "active_7d": 7, "active_30d": 30}
    steps = active.withColumn("next", following).select("day", F.explode(F.array(*[
        F.struct(F.lit(name).alias("window"), F.least("next", F.date_add("day", n)).alias("until"))
        for name, n in lengths.items()])).alias("w")).select("day", "w.*")
    begins = steps.groupBy("day").agg(*[F.count_if(F.col("window") == n).alias(n) for n in lengths])
    ends = steps.groupBy(F.col("until").alias("day")).agg(*[(-F.count_if(F.col("window") == n)).alias(n) for n in lengths])
    days = every_day(active.agg(F.min("day").alias("first"), F.max("day").alias("last")))
    changes = begins.unionByName(ends).groupBy("day").agg(*[F.sum(n).alias(n) for n in lengths])
    so_far = Window.orderBy("day")
    return (days.join(changes, "day", "left")
            .select("day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in lengths])
            .where("active_30d > 0")
            .select(day_text("day").alias("day"), *lengths, (F.col("dau") / F.col("active_30d")).alias("stickiness"))
            .orderBy("day"))


def concurrency(sessions: DataFrame, slice_minutes: int = 15) -> DataFrame:
    """``day, peak_players, peak_at_utc, mean_players``: players in the game at the same moment.

    Sessions last from their start to just before their end; those without a
    later end are left out.  A player with overlapping sessions counts once.
    Sessions are cut at every quarter of an hour, and each quarter is worked out
    on its own, so neither a very active player nor a busy day is one task's
    work.  ``slice_minutes`` must divide a day.
    """
    width = slice_minutes * 60_000_000
    runs = (merged_sessions(sessions, ["player_id"])
            .select("player_id", epoch_micros("session_start_utc").alias("a"), epoch_micros("session_end_utc").alias("b"))
            .where("player_id IS NOT NULL AND b > a"))
    number = F.explode(F.sequence(F.floor(F.col("a") / width), F.floor((F.col("b") - 1) / width)))
    cut = runs.withColumn("slice", number).select(
        "player_id", "slice", F.greatest("a", F.col("slice") * width).alias("a"),
        F.least("b", (F.col("slice") + 1) * width).alias("b"))
    # Of each session only the time after the player's earlier ones is new.
    earlier = Window.partitionBy("player_id", "slice").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = cut.withColumn("a", F.greatest("a", F.max("b").over(earlier))).where("b > a")
    steps = (new.select("slice", F.explode(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("b").alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("slice", "s.at").agg(F.sum("s.step").alias("step")))
    in_order = Window.partitionBy("slice").orderBy("at")
    levels = steps.select("slice", "at", F.sum("step").over(in_order).alias("players"),
                          F.lead("at").over(in_order).alias("until"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("slice") * width / DAY_MICROS).cast("int"))
    # A slice ends with nobody left in it, so its last moment belongs to the next one.
    return (levels.where("until IS NOT NULL").groupBy(day.alias("day")).agg(
        F.max(F.struct("players", (-F.col("at")).alias("before"))).alias("peak"),
        F.sum(F.col("players") * (F.col("until") - F.col("at"))).alias("played"))
        .select("day", F.col("peak.players").alias("peak_players"),
                F.timestamp_micros(-F.col("peak.before")).cast("timestamp_ntz").alias("peak_at_utc"),
                (F.col("played") / DAY_MICROS).alias("mean_players")).orderBy("day"))


def _median(values: Column) -> Column:
    """The median of an array without NULLs."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(daily: DataFrame, history: int = 28, factor: float = 5.0) -> DataFrame:
    """Compare each value of daily series with the days before it.

    ``daily`` has one row per ``metric`` and ``day``, without gaps, with its
    ``value``.  ``expected`` is the median of the ``history`` days before and
    ``spread`` the median distance from it; ``alert`` is 'high' or 'low' for a
    value more than ``factor`` spreads away, else 'none'.  All three are NULL
    until there is enough history.  Medians keep one bad day from hiding the next.
    """
    before = Window.partitionBy("metric").orderBy("day").rowsBetween(-history, -1)
    seen = daily.withColumn("seen", F.collect_list("value").over(before))
    known = seen.withColumn("expected", F.when(F.size("seen") == history, _median(F.col("seen"))))
    spread = _median(F.transform("seen", lambda x: F.abs(x - F.col("expected"))))
    distance = F.col("value") - F.col("expected")
    return (known.withColumn("spread", F.when(F.col("expected").isNotNull(), spread))
            .select("metric", "day", "value", "expected", "spread",
                    F.when(distance > factor * F.col("spread"), "high").when(-distance > factor * F.col("spread"), "low")
                    .when(F.col("expected").isNotNull(), "none").alias("alert")).orderBy("metric", "day"))


def daily_metrics(sessions: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """``metric, day, value`` of active users, revenue in cents and events, for every day in use.

    The days run from the first to the last with a session or purchase; a metric
    without anything on a day is 0 there.  Events on other days, such as those
    from devices with a wrong clock, are left out.
    """
    played = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    series = {
        "dau": played.groupBy(utc_date("session_start_utc").alias("day")).agg(F.count_distinct("player_id").alias("value")),
        "revenue_cents": purchases_once(purchases, []).groupBy(utc_date("purchase_time_utc").alias("day")).agg(
            F.sum("price_eur").alias("value")),
        "events": events_once(events, ["event_time_utc"]).groupBy(F.col("event_day").alias("day")).agg(
            F.count(F.lit(1)).alias("value"))}
    starts = sessions.select(utc_date("session_start_utc").alias("day")).unionByName(
        purchases.where(F.col("purchase_id").isNotNull()).select(utc_date("purchase_time_utc").alias("day")))
    days = every_day(starts.agg(F.min("day").alias("first"), F.max("day").alias("last")))
    values = reduce(DataFrame.unionByName, [df.withColumn("metric", F.lit(name)) for name, df in series.items()])
    return (days.withColumn("metric", F.explode(F.array(*map(F.lit, series)))).join(values, ["metric", "day"], "left")
            .select("metric", "day", F.coalesce(F.col("value").cast("long"), F.lit(0)).alias("value")))


# Jobs over a stored data set -------------------------------------------------

def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Players of the last 1, 7 and 30 days, for each day."""
    return rolling_actives(read_table(spark, root, "play_sessions"))


def peak_concurrent_players(spark: SparkSession, root: str) -> DataFrame:
    """Each day's largest number of players at the same moment, to plan server capacity."""
    return concurrency(read_table(spark, root, "play_sessions"))


def daily_kpi_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days whose activity, revenue or event volume is far from the four weeks before."""
    return unusual_days(daily_metrics(*(read_table(spark, root, n) for n in ("play_sessions", "game_events", "purchases"))))


ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT player_id, CAST(session_start_utc AS DATE) AS d FROM play_sessions
           WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(d) FROM a), (SELECT MAX(d) FROM a), INTERVAL 1 DAY)) AS DATE) AS day),
n AS (SELECT day, COUNT(DISTINCT player_id) FILTER (WHERE d = day) AS dau,
             COUNT(DISTINCT player_id) FILTER (WHERE d > day - 7) AS active_7d, COUNT(DISTINCT player_id) AS active_30d
      FROM days JOIN a ON d <= day AND d > day - 30 GROUP BY 1)
SELECT strftime(day, '%Y-%m-%d') AS day, dau, active_7d, active_30d, dau / active_30d AS stickiness FROM n
"""

# The number of players can only grow where a session starts or a day begins.
PEAK_CONCURRENT_PLAYERS_SQL = """
WITH s AS (SELECT player_id, session_start_utc AS a, b FROM (
             SELECT *, session_end_utc AS b, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY
               session_end_utc IS NOT NULL DESC, session_end_utc DESC, duration_sec DESC NULLS LAST) AS rn
             FROM play_sessions WHERE session_id IS NOT NULL) WHERE rn = 1 AND b > session_start_utc AND player_id IS NOT NULL),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM s),
moments AS (SELECT a AS t FROM s UNION SELECT day FROM days),
n AS (SELECT t, COUNT(DISTINCT player_id) AS players FROM moments JOIN s ON a <= t AND t < b GROUP BY 1),
peaks AS (SELECT date_trunc('day', t) AS day, players, t, ROW_NUMBER() OVER (
            PARTITION BY date_trunc('day', t) ORDER BY players DESC, t) AS rn FROM n),
cut AS (SELECT player_id, day, GREATEST(a, day) AS a, LEAST(b, day + INTERVAL 1 DAY) AS b
        FROM s JOIN days ON a < day + INTERVAL 1 DAY AND b > day),
own AS (SELECT *, MAX(b) OVER (PARTITION BY player_id, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e FROM cut),
played AS (SELECT day, SUM(GREATEST(epoch_us(b) - GREATEST(epoch_us(a), COALESCE(epoch_us(e), 0)), 0)) AS us FROM own GROUP BY 1)
SELECT CAST(day AS DATE) AS day, players AS peak_players, t AS peak_at_utc, us / 86400000000 AS mean_players
FROM peaks JOIN played USING (day) WHERE rn = 1
"""

DAILY_KPI_ALERTS_SQL = """
WITH p AS (SELECT CAST(purchase_time_utc AS DATE) AS d, price_eur FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY purchase_time_utc, price_eur NULLS LAST) AS rn
             FROM purchases WHERE purchase_id IS NOT NULL AND purchase_time_utc IS NOT NULL) WHERE rn = 1),
e AS (SELECT CAST(event_time_utc AS DATE) AS d FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at_utc, event_time_utc DESC NULLS LAST) AS rn
        FROM game_events WHERE event_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT CAST(session_start_utc AS DATE) AS d, player_id FROM play_sessions WHERE session_start_utc IS NOT NULL),
bounds AS (SELECT MIN(d) AS a, MAX(d) AS b FROM (SELECT d FROM s UNION ALL SELECT d FROM p)),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
v AS (SELECT 'dau' AS metric, d AS day, COUNT(DISTINCT player_id) AS value FROM s GROUP BY d
      UNION ALL SELECT 'revenue_cents', d, SUM(price_eur) FROM p GROUP BY d UNION ALL SELECT 'events', d, COUNT(*) FROM e GROUP BY d),
f AS (SELECT m.metric, day, CAST(COALESCE(value, 0) AS BIGINT) AS value
      FROM days CROSS JOIN (VALUES ('dau'), ('revenue_cents'), ('events')) m(metric) LEFT JOIN v USING (metric, day)),
x AS (SELECT t.metric, t.day, t.value, h.value AS old, MEDIAN(h.value) OVER (PARTITION BY t.metric, t.day) AS expected
      FROM f t JOIN f h ON h.metric = t.metric AND h.day < t.day AND h.day >= t.day - 28
      WHERE t.day >= (SELECT a FROM bounds) + 28),
y AS (SELECT metric, day, ANY_VALUE(expected) AS expected, MEDIAN(ABS(old - expected)) AS spread FROM x GROUP BY 1, 2)
SELECT metric, day, value, expected, spread, CASE WHEN value - expected > 5 * spread THEN 'high'
  WHEN expected - value > 5 * spread THEN 'low' WHEN expected IS NOT NULL THEN 'none' END AS alert
FROM f LEFT JOIN y USING (metric, day)
"""
