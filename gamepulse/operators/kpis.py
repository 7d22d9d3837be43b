"""Active-user and revenue KPIs.

Distinct counts do not add up across days, so weekly and monthly actives are
never derived from daily ones.  Every count starts from one narrow
``(player_id, day)`` projection of the sessions: Parquet reads only those
two columns, and Spark's distinct-count plan combines per partition before
each shuffle, so the hot load-test account costs one row per day, not one
per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import day_text, month_text, utc_date, week_text
from gamepulse.operators.cleaning import purchases_once
from gamepulse.sources.tables import read_table


def dau(sessions: DataFrame) -> DataFrame:
    """``day, dau``: distinct players with a session starting on each UTC day."""
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    return (valid.groupBy(day_text(utc_date("session_start_utc")).alias("day"))
            .agg(F.count_distinct("player_id").alias("dau"))
            .orderBy("day"))


def wau(sessions: DataFrame) -> DataFrame:
    """``week, wau``: distinct players per Monday-first calendar week ('YYYY-WW')."""
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    return (valid.groupBy(week_text(utc_date("session_start_utc")).alias("week"))
            .agg(F.count_distinct("player_id").alias("wau"))
            .orderBy("week"))


def mau(sessions: DataFrame) -> DataFrame:
    """``month, mau``: distinct players per UTC calendar month ('YYYY-MM')."""
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    return (valid.groupBy(month_text(utc_date("session_start_utc")).alias("month"))
            .agg(F.count_distinct("player_id").alias("mau"))
            .orderBy("month"))


def monthly_flows(sessions: DataFrame) -> DataFrame:
    """How monthly active users change: ``month, active, new_players, retained, returned, lost``.

    A player active in a month is new if it is their first one, retained if they
    were active in the month before too, and otherwise returned.  ``lost`` counts
    those active in the month before but not in this one.  Every month from the
    first to the last active one has a row.
    """
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    month = F.trunc(utc_date("session_start_utc"), "month")
    active = valid.select("player_id", month.alias("month")).distinct()
    # A player has at most one row per month here, however many sessions they had.
    before = F.lag("month").over(Window.partitionBy("player_id").orderBy("month"))
    kind = (F.when(before.isNull(), "new_players").when(before == F.add_months("month", -1), "retained")
            .otherwise("returned"))
    counts = active.withColumn("kind", kind).groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("new_players", "retained", "returned")])
    every = (counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull())
             .select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month")))
    # From here on there is one row per calendar month.
    filled = every.join(counts, "month", "left").na.fill(0)
    last = F.lag("active", 1, 0).over(Window.orderBy("month"))
    return (filled.withColumn("lost", last - F.col("retained"))
            .select(month_text("month").alias("month"), "active", "new_players", "retained", "returned", "lost")
            .orderBy("month"))


def daily_revenue_of(purchases: DataFrame) -> DataFrame:
    """``day, revenue_eur``: euro cents summed per UTC purchase day, divided by 100.

    Each purchase counts once.  Cents are summed as integers and divided
    only at the end, so no rounding error accumulates.
    """
    once = purchases_once(purchases, [])
    return (once.groupBy(day_text(utc_date("purchase_time_utc")).alias("day"))
            .agg((F.sum("price_eur").cast("double") / F.lit(100.0)).alias("revenue_eur"))
            .orderBy("day"))


# Sketch precision: 2^14 registers give a relative standard error near 0.8%.
HLL_LG_K = 14


def approx_dau(sessions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``day, dau_estimate`` from a fixed-size HyperLogLog sketch per day."""
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    return (valid.groupBy(day_text(utc_date("session_start_utc")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k))
                 .cast("double").alias("dau_estimate"))
            .orderBy("day"))


def daily_player_sketches(sessions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``day (date), sketch``: one mergeable HyperLogLog sketch of players per day.

    These partial states can be stored and unioned into any longer period
    without rereading sessions.
    """
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    return (valid.groupBy(utc_date("session_start_utc").alias("day"))
            .agg(F.hll_sketch_agg("player_id", lg_k).alias("sketch")))


def approx_mau_from_sketches(day_sketches: DataFrame) -> DataFrame:
    """``month, mau_estimate`` by unioning stored daily sketches."""
    return (day_sketches.groupBy(month_text("day").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))
                 .cast("double").alias("mau_estimate"))
            .orderBy("month"))


def approx_mau(sessions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``month, mau_estimate`` from raw sessions, one sketch per month."""
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    return (valid.groupBy(month_text(utc_date("session_start_utc")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k))
                 .cast("double").alias("mau_estimate"))
            .orderBy("month"))


# Jobs over a stored data set -------------------------------------------------

def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users of the data set at ``root``."""
    return dau(read_table(spark, root, "play_sessions"))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active users (Monday-first calendar weeks) of the data set at ``root``."""
    return wau(read_table(spark, root, "play_sessions"))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active users of the data set at ``root``."""
    return mau(read_table(spark, root, "play_sessions"))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross revenue in euros of the data set at ``root``."""
    return daily_revenue_of(read_table(spark, root, "purchases"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based daily active users, for very large session tables."""
    return approx_dau(read_table(spark, root, "play_sessions"))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active users merged from per-day sketches."""
    return approx_mau_from_sketches(daily_player_sketches(read_table(spark, root, "play_sessions")))


def active_player_flows_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Players who are new, stayed, came back or left, per month."""
    return monthly_flows(read_table(spark, root, "play_sessions"))


ACTIVE_PLAYER_FLOWS_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT player_id, CAST(date_trunc('month', session_start_utc) AS DATE) AS m FROM play_sessions
           WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series((SELECT MIN(m) FROM a), (SELECT MAX(m) FROM a), INTERVAL 1 MONTH)) AS DATE) AS m),
seen AS (SELECT months.m, p.player_id,
                bool_or(a.m = months.m) AS now, bool_or(a.m = months.m - INTERVAL 1 MONTH) AS last, bool_or(a.m < months.m) AS ever
         FROM months CROSS JOIN (SELECT DISTINCT player_id FROM a) p JOIN a ON a.player_id = p.player_id GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS month, COUNT(*) FILTER (WHERE now) AS active, COUNT(*) FILTER (WHERE now AND NOT ever) AS new_players,
       COUNT(*) FILTER (WHERE now AND last) AS retained, COUNT(*) FILTER (WHERE now AND ever AND NOT last) AS returned,
       COUNT(*) FILTER (WHERE last AND NOT now) AS lost
FROM seen GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT strftime(CAST(session_start_utc AS DATE), '%Y-%m-%d') AS day,
       COUNT(DISTINCT player_id) AS dau
FROM play_sessions
WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT strftime(CAST(session_start_utc AS DATE), '%Y-%W') AS week,
       COUNT(DISTINCT player_id) AS wau
FROM play_sessions
WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(CAST(session_start_utc AS DATE), '%Y-%m') AS month,
       COUNT(DISTINCT player_id) AS mau
FROM play_sessions
WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

# Each purchase once: earliest time, then the smallest known price.
PURCHASES_ONCE_SQL = """
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id
      ORDER BY purchase_time_utc, price_eur NULLS LAST, player_id, session_id, product_id) AS rn
  FROM purchases
  WHERE purchase_id IS NOT NULL AND purchase_time_utc IS NOT NULL)
WHERE rn = 1
"""

DAILY_REVENUE_SQL = f"""
SELECT strftime(CAST(purchase_time_utc AS DATE), '%Y-%m-%d') AS day,
       CAST(SUM(price_eur) AS DOUBLE) / 100.0 AS revenue_eur
FROM ({PURCHASES_ONCE_SQL})
GROUP BY 1 ORDER BY 1
"""
