"""Row enrichment: calendar factors, rescaling, seasons, player attributes,
local-to-UTC times, match timelines, match events and order pricing.

Lookups that are small by nature (releases, the product catalogue) are
joined on equality after expanding them, never with a range condition, so
Spark plans hash joins rather than nested loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import utc_date
from gamepulse.operators.cleaning import merged_players
from gamepulse.operators.joins import lookup_join
from gamepulse.operators.kpis import dau
from gamepulse.sources.tables import GameData

# Calendar multipliers: summer dip and year-end lift by day of year (inclusive
# ranges), and the lift at 0, 1 and 2 days from a client release.
SEASONAL_FACTORS = ((150, 240, 0.8), (330, 364, 1.3))
RELEASE_FACTORS = {0: 1.4, 1: 1.2, 2: 1.1}
SEASON_START = "2025-01-01"
SEASON_LENGTH_DAYS = 60
LEAD_IN_SEC = 30
GAP_SEC = 10


def calendar_factors(daily: DataFrame, releases: DataFrame, day_col: str = "day") -> DataFrame:
    """Adds ``factor``: the product of seasonal and release multipliers, rounded to 6 places.

    Each release becomes one row per day within two days of it; those rows
    meet the daily table on an equi-join.
    """
    d = F.to_date(F.col(day_col))
    n = F.dayofyear(d)
    seasonal = F.lit(1.0)
    for lo, hi, f in SEASONAL_FACTORS:
        seasonal = seasonal * F.when(n.between(lo, hi), F.lit(f)).otherwise(F.lit(1.0))
    offsets = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(v).alias("f"))
                        for k0, v in RELEASE_FACTORS.items() for k in ({k0, -k0})])
    near = (releases.select(utc_date("released_at_utc").alias("rel"))
            .where(F.col("rel").isNotNull())
            .select("rel", F.explode(offsets).alias("o"))
            .select(F.date_add("rel", F.col("o.k")).alias("_d"), F.col("o.f").alias("f"))
            .groupBy("_d").agg(F.product("f").alias("release_factor")))
    tagged = daily.withColumn("_d", d).join(near, "_d", "left")
    factor = F.round(seasonal * F.coalesce("release_factor", F.lit(1.0)), 6)
    return tagged.withColumn("factor", factor).drop("_d", "release_factor")


def scale_to_peak(df: DataFrame, col: str, peak: int, out: str = "scaled") -> DataFrame:
    """Rescale ``col`` so its maximum becomes ``peak``, rounding half to even.

    The maximum is a scalar subquery: computed once, then read by every row.
    """
    top = df.agg(F.max(col)).scalar()
    scaled = F.bround(F.try_divide(F.lit(peak) * F.col(col).cast("double"), top), 0)
    return df.withColumn(out, scaled.cast("long"))


def with_season(df: DataFrame, day_col: str, start: str = SEASON_START,
                length: int = SEASON_LENGTH_DAYS, out: str = "season_id") -> DataFrame:
    """Adds the ``length``-day season of ``day_col`` counted from 1 at ``start``."""
    season = F.floor(F.datediff(F.col(day_col), F.to_date(F.lit(start))) / F.lit(length)) + 1
    return df.withColumn(out, season.cast("long"))


def signup_seasons(players: DataFrame, start: str = SEASON_START,
                   length: int = SEASON_LENGTH_DAYS) -> DataFrame:
    """``player_id, signup_day, season_id``: the 60-day season of each signup day."""
    base = (players.where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(utc_date(F.min("created_at_utc")).alias("signup_day")))
    return with_season(base, "signup_day", start, length).select(
        "player_id", "signup_day", "season_id")


def with_player_attrs(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Copy the clean player country and platform onto fact rows (repeats kept).

    A player with a large share of the rows (the load-test account) is joined
    by broadcast of its one dimension row, so no task receives all of them.
    """
    dims = merged_players(players).select(
        "player_id", F.col("country_code").alias("player_country"),
        F.col("platform").alias("player_platform"))
    return lookup_join(facts, dims, "player_id")


def session_times(local: DataFrame) -> DataFrame:
    """UTC start and end and the 'UTC±h' label from local start, zone text and duration.

    Input columns: ``session_id, local_start, time_zone, duration_sec``.  The
    zone is 'UTC' followed by a signed whole hour, white space ignored; a
    missing or unreadable zone gives NULLs.  Sessions last at least 60 s.
    """
    zone = F.regexp_replace(F.col("time_zone"), r"\s", "")
    hours = F.when(zone.rlike(r"^UTC[+-][0-9]{1,2}$"), F.substring(zone, 4, 10).try_cast("int"))
    start = F.col("local_start") - F.make_dt_interval(hours=hours)
    seconds = F.greatest(F.coalesce(F.col("duration_sec"), F.lit(60)), F.lit(60))
    end = start + F.make_dt_interval(secs=seconds)
    label = F.when(hours.isNotNull(), F.format_string("UTC%+d", hours))
    return local.select("session_id", start.alias("utc_start"),
                        F.when(hours.isNotNull(), end).alias("utc_end"), label.alias("zone_label"))


def match_timeline(matches: DataFrame, sessions: DataFrame, lead_in: int = LEAD_IN_SEC,
                   gap: int = GAP_SEC) -> DataFrame:
    """Lay matches out on their session's clock.

    ``matches`` has ``match_id, session_id, order_time, duration_sec``;
    ``sessions`` has ``session_id, session_start_utc``.  Match 1 starts after
    the lead-in, each next one ``gap`` seconds after the previous ends.
    """
    joined = matches.join(sessions.select("session_id", "session_start_utc"), "session_id")
    w = Window.partitionBy("session_id").orderBy("order_time", "match_id")
    before = F.coalesce(F.sum(F.col("duration_sec") + gap).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.col("session_start_utc") + F.make_dt_interval(secs=F.lit(lead_in) + before)
    out = joined.select("match_id", "session_id", F.row_number().over(w).cast("long").alias("match_no"),
                        start.alias("planned_start"), "duration_sec")
    return out.select("match_id", "session_id", "match_no", "planned_start",
                      (F.col("planned_start") + F.make_dt_interval(secs=F.col("duration_sec")))
                      .alias("planned_end"))


def match_events(matches: DataFrame) -> DataFrame:
    """The start and end event rows of each finished match.

    ``matches`` has ``match_id, player_id, session_id, game_mode, level,
    start_time, end_time, match_outcome, soft_delta``.
    """
    common = [F.col(c) for c in ("match_id",)]

    def row(kind, time, outcome, soft, note):
        return F.struct(F.lit(kind).alias("event_type"), time.alias("event_time_utc"),
                        outcome.alias("match_outcome"), soft.alias("soft_delta"),
                        F.to_json(F.struct(F.lit(note).alias("note"))).alias("metadata_json"))

    pair = F.array(
        row("match_start", F.col("start_time"), F.lit(None).cast("string"), F.lit(0).cast("long"),
            "match_started"),
        row("match_end", F.col("end_time"), F.col("match_outcome"), F.col("soft_delta").cast("long"),
            "match_ended"))
    out = matches.select(*common, "player_id", "session_id", "game_mode", "level",
                         F.explode(pair).alias("e"))
    return out.select("match_id", "e.event_type", "player_id", "session_id", "e.event_time_utc",
                      "game_mode", "e.match_outcome", "level", "e.soft_delta",
                      F.lit(0).cast("long").alias("hard_delta"), "e.metadata_json")


def price_orders(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Price ``purchase_id, sku`` orders from the catalogue; unknown products are dropped."""
    cat = catalogue.select("product_id", "product_type", "price_eur", "grants_soft_amount",
                           "grants_hard_amount")
    keyed = orders.select("purchase_id", F.concat(F.lit("prod_"), F.col("sku")).alias("product_id"))
    return keyed.join(cat, "product_id", "inner").select(
        "purchase_id", "product_id", "product_type", "price_eur", "grants_soft_amount",
        "grants_hard_amount", F.lit("EUR").alias("currency_code"),
        F.lit(1).cast("long").alias("quantity"))


# Jobs over a stored data set -------------------------------------------------

def calendar_factor_tags(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users tagged with calendar and release multipliers."""
    d = GameData(spark, root)
    return calendar_factors(dau(d.play_sessions), d.client_releases).orderBy("day")


def scale_series_to_peak(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users rescaled to a peak of 15,000."""
    return scale_to_peak(dau(GameData(spark, root).play_sessions), "dau", 15000).orderBy("day")


def season_of_signup_day(spark: SparkSession, root: str) -> DataFrame:
    """The 60-day season of every player's signup day."""
    return signup_seasons(GameData(spark, root).players)


def enrich_facts_with_player(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with their player's clean country and platform."""
    d = GameData(spark, root)
    return with_player_attrs(d.purchases.select("purchase_id", "player_id"), d.players).select(
        "purchase_id", "player_id", "player_country", "player_platform")


CALENDAR_FACTOR_TAGS_SQL = """
WITH d AS (SELECT CAST(session_start_utc AS DATE) AS dd, COUNT(DISTINCT player_id) AS dau
           FROM play_sessions WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
           GROUP BY 1),
r AS (SELECT d.dd, product(CASE abs(d.dd - CAST(c.released_at_utc AS DATE))
                           WHEN 0 THEN 1.4 WHEN 1 THEN 1.2 WHEN 2 THEN 1.1 END) AS rf
      FROM d JOIN client_releases c ON abs(d.dd - CAST(c.released_at_utc AS DATE)) <= 2
      GROUP BY 1)
SELECT strftime(d.dd, '%Y-%m-%d') AS day, d.dau,
       round((CASE WHEN dayofyear(d.dd) BETWEEN 150 AND 240 THEN 0.8 ELSE 1.0 END)
             * (CASE WHEN dayofyear(d.dd) BETWEEN 330 AND 364 THEN 1.3 ELSE 1.0 END)
             * COALESCE(r.rf, 1.0), 6) AS factor
FROM d LEFT JOIN r USING (dd)
"""

SCALE_SERIES_TO_PEAK_SQL = """
WITH d AS (SELECT strftime(CAST(session_start_utc AS DATE), '%Y-%m-%d') AS day,
                  COUNT(DISTINCT player_id) AS dau
           FROM play_sessions WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
           GROUP BY 1)
SELECT day, dau, CAST(round_even(15000.0 * dau / (SELECT MAX(dau) FROM d), 0) AS BIGINT) AS scaled
FROM d
"""

SEASON_OF_SIGNUP_DAY_SQL = """
SELECT player_id, CAST(MIN(created_at_utc) AS DATE) AS signup_day,
       CAST(floor((CAST(MIN(created_at_utc) AS DATE) - DATE '2025-01-01') / 60) + 1 AS BIGINT)
         AS season_id
FROM players WHERE player_id IS NOT NULL GROUP BY player_id
"""

ENRICH_FACTS_WITH_PLAYER_SQL = """
SELECT o.purchase_id, o.player_id, p.country_code AS player_country, p.platform AS player_platform
FROM purchases o LEFT JOIN (
  SELECT player_id, NULLIF(upper(trim(country_code)), '') AS country_code, platform FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY created_at_utc) AS rn
    FROM players WHERE player_id IS NOT NULL) WHERE rn = 1) p USING (player_id)
"""
