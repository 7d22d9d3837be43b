"""Experiment cohorts, A/B retention and experiment health checks.

Retention plan.  Joining every session to every assignment of its player,
as a direct SQL statement would, multiplies the largest table by the number
of experiments.  Instead the sessions are reduced to one row per player
first:

1. count sessions per ``(player_id, day)`` (partial aggregation: the hot
   load-test account becomes one row per day before any shuffle);
2. join each player's first play day and fold the counts into one row per
   player: the lifetime total and the count on exactly day N;
3. join the merged assignments on ``player_id`` and sum per experiment,
   variant and first day.

Two retention modes share the plan.  ``sessions`` mode counts sessions, the
definition the dashboard's A/B table uses: ``cohort_size`` is the cohort's
lifetime session count and ``dayN_active`` the sessions on day N.  ``players`` mode counts
each player once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions import day_text, utc_date, week_text
from gamepulse.functions.stats import chi_square_p_udf, normal_p_udf
from gamepulse.operators.cleaning import (first_session_day, merged_assignments, merged_players,
                                          session_activity)
from gamepulse.sources.tables import read_table

RETENTION_DAYS = (1, 7, 30)


def experiment_cohorts(assignments: DataFrame, sessions: DataFrame) -> DataFrame:
    """``experiment_name, variant, player_id, first_day`` for assigned players who played."""
    merged = merged_assignments(assignments).select("experiment_name", "variant", "player_id")
    return merged.join(first_session_day(sessions), "player_id", "inner").select(
        "experiment_name", "variant", "player_id", "first_day")


def _per_player(counts: DataFrame, first: DataFrame, days, weight_sessions: bool) -> DataFrame:
    """One row per player: lifetime weight and weight on exactly each day N."""
    joined = counts.join(first, "player_id", "inner")
    offset = F.datediff("day", "first_day")
    if weight_sessions:
        aggs = [F.sum("n").alias("total")]
        aggs += [F.sum(F.when(offset == d, F.col("n")).otherwise(0)).alias(f"d{d}") for d in days]
    else:
        aggs = [F.lit(1).cast("long").alias("total")]
        aggs += [F.max(F.when(offset == d, 1).otherwise(0)).cast("long").alias(f"d{d}")
                 for d in days]
    return joined.groupBy("player_id", "first_day").agg(*aggs)


def retention(assignments: DataFrame, sessions: DataFrame, mode: str = "sessions",
              days=RETENTION_DAYS) -> DataFrame:
    """A/B retention per experiment, variant and cohort first day.

    ``mode='sessions'`` reproduces session-weighted retention; ``'players'``
    counts players.  A cohort too young for day N shows 0, not NULL.
    """
    if mode not in ("sessions", "players"):
        raise ValueError("mode is 'sessions' or 'players'")
    first = first_session_day(sessions)
    if mode == "sessions":
        counts = session_activity(sessions).groupBy("player_id", "day").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = (sessions.where(F.col("player_id").isNotNull()
                                 & F.col("session_start_utc").isNotNull())
                  .select("player_id", utc_date("session_start_utc").alias("day"))
                  .distinct().withColumn("n", F.lit(1).cast("long")))
    per_player = _per_player(counts, first, days, mode == "sessions")
    merged = merged_assignments(assignments).select("experiment_name", "variant", "player_id")
    cohort = merged.join(per_player, "player_id", "inner")
    sums = [F.sum("total").cast("long").alias("cohort_size")]
    sums += [F.sum(f"d{d}").cast("long").alias(f"day{d}_active") for d in days]
    out = cohort.groupBy("experiment_name", "variant", "first_day").agg(*sums)
    rates = [F.try_divide(F.col(f"day{d}_active").cast("double"), F.col("cohort_size"))
             .alias(f"d{d}_retention") for d in days]
    return (out.select("experiment_name", "variant", day_text("first_day").alias("cohort_first_day"),
                       "cohort_size", *[f"day{d}_active" for d in days], *rates)
            .orderBy("experiment_name", "variant", "cohort_first_day"))


def retention_by_segment(sessions: DataFrame, segments: DataFrame, segment: str,
                         days=RETENTION_DAYS) -> DataFrame:
    """Player retention per player segment and weekly cohort of first play.

    ``segments`` has ``player_id`` and the ``segment`` column (one row per
    player); players without a row form the NULL segment.
    """
    first = first_session_day(sessions)
    pdays = (sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
             .select("player_id", utc_date("session_start_utc").alias("day")).distinct()
             .withColumn("n", F.lit(1).cast("long")))
    per_player = _per_player(pdays, first, days, False)
    members = per_player.join(segments.select("player_id", segment), "player_id", "left")
    sums = [F.count(F.lit(1)).alias("players")]
    sums += [F.sum(f"d{d}").cast("long").alias(f"day{d}_active") for d in days]
    out = members.groupBy(segment, week_text("first_day").alias("cohort_week")).agg(*sums)
    rates = [(F.col(f"day{d}_active") / F.col("players")).alias(f"d{d}_retention") for d in days]
    return (out.select(segment, "cohort_week", "players", *[f"day{d}_active" for d in days], *rates)
            .orderBy(segment, "cohort_week"))


def variant_summary(retention_rows: DataFrame, variants=("control", "A", "B"),
                    column: str = "d1_retention") -> DataFrame:
    """Unweighted mean of ``column`` per listed variant, matched without case.

    Rows of all experiments are pooled.  A listed variant with no rows gets
    NULL.
    """
    spark = retention_rows.sparkSession
    listed = spark.createDataFrame([(v, i) for i, v in enumerate(variants)],
                                   "variant string, ord int")
    means = (retention_rows.groupBy(F.lower("variant").alias("_key"))
             .agg(F.avg(column).alias("avg_d1_retention")))
    return (listed.join(means,
                        F.lower(listed["variant"]) == means["_key"], "left")
            .orderBy("ord").select(listed["variant"], "avg_d1_retention"))


def retention_curve(sessions: DataFrame, horizon: int = 30) -> DataFrame:
    """Player retention from day 0 to ``horizon`` per weekly cohort of first play."""
    first = first_session_day(sessions).withColumn("cohort_week", week_text("first_day"))
    pdays = (sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
             .select("player_id", utc_date("session_start_utc").alias("day")).distinct())
    offsets = (pdays.join(first, "player_id")
               .select("cohort_week", F.datediff("day", "first_day").alias("day_n"))
               .where(F.col("day_n").between(0, horizon)))
    active = offsets.groupBy("cohort_week", "day_n").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("players"))
    grid = sizes.select("cohort_week", "players",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("day_n"))
    return (grid.join(active, ["cohort_week", "day_n"], "left")
            .select("cohort_week", F.col("day_n").cast("long").alias("day_n"), "players",
                    F.coalesce("active", F.lit(0)).cast("long").alias("active"))
            .withColumn("retention", F.col("active") / F.col("players"))
            .orderBy("cohort_week", "day_n"))


def retention_significance(player_retention_rows: DataFrame, day: int = 7) -> DataFrame:
    """Two-proportion z test of each variant's day-N retention against control.

    Cohort days are pooled per experiment and variant.  The control is the
    variant named 'control' in any case.
    """
    pooled = (player_retention_rows.groupBy("experiment_name", "variant")
              .agg(F.sum("cohort_size").cast("long").alias("n"),
                   F.sum(f"day{day}_active").cast("long").alias("x")))
    is_control = F.lower("variant") == "control"
    # Spellings of the control that differ only in case are one control.
    control = pooled.where(is_control).groupBy("experiment_name").agg(
        F.sum("n").alias("nc"), F.sum("x").alias("xc"))
    tests = pooled.where(~is_control).join(control, "experiment_name", "inner")
    p = (F.col("x") + F.col("xc")) / (F.col("n") + F.col("nc"))
    rate = F.col("x") / F.col("n")
    control_rate = F.col("xc") / F.col("nc")
    se = F.sqrt(p * (1 - p) * (1 / F.col("n") + 1 / F.col("nc")))
    z = F.when((p > 0) & (p < 1), (rate - control_rate) / se)
    out = tests.select("experiment_name", "variant", "n", rate.alias("rate"),
                       control_rate.alias("control_rate"),
                       (rate - control_rate).alias("diff"), z.alias("z"))
    return (out.withColumn("p_value", F.when(F.col("z").isNotNull(), normal_p_udf("z")))
            .orderBy("experiment_name", "variant"))


def sample_ratio_check(assignments: DataFrame, planned: DataFrame) -> DataFrame:
    """Observed variant split against the planned weights, with a chi-square test."""
    plan = (planned.select("experiment_name", F.trim("variant").alias("variant"), "weight_pct")
            .where(F.col("experiment_name").isNotNull() & F.col("variant").isNotNull())
            .dropDuplicates(["experiment_name", "variant"]))
    counts = (merged_assignments(assignments).groupBy("experiment_name", "variant")
              .agg(F.count(F.lit(1)).alias("assigned")))
    rows = plan.join(counts, ["experiment_name", "variant"], "left").withColumn(
        "assigned", F.coalesce("assigned", F.lit(0)).cast("long"))
    per_exp = rows.groupBy("experiment_name").agg(
        F.sum("weight_pct").alias("_wsum"), F.sum("assigned").alias("_total"),
        F.count(F.lit(1)).alias("_k"))
    rows = rows.join(per_exp, "experiment_name")
    expected_share = F.col("weight_pct") / F.col("_wsum")
    rows = rows.select("experiment_name", "variant", "assigned", "_total", "_k",
                       expected_share.alias("expected_share"),
                       F.try_divide(F.col("assigned").cast("double"), F.col("_total"))
                       .alias("observed_share"))
    e = F.col("expected_share") * F.col("_total")
    cell = F.try_divide((F.col("assigned") - e) * (F.col("assigned") - e), e)
    chi = rows.groupBy("experiment_name").agg(F.sum(cell).alias("chi_square"))
    out = rows.join(chi, "experiment_name")
    return (out.withColumn("p_value", chi_square_p_udf("chi_square", (F.col("_k") - 1).cast("double")))
            .select("experiment_name", "variant", "assigned", "expected_share", "observed_share",
                    "chi_square", "p_value")
            .orderBy("experiment_name", "variant"))


# Jobs over a stored data set -------------------------------------------------

def first_session_days(spark: SparkSession, root: str) -> DataFrame:
    """Each player's first play day."""
    return first_session_day(read_table(spark, root, "play_sessions"))


def session_activity_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct session with its player and UTC start day."""
    return session_activity(read_table(spark, root, "play_sessions"))


def experiment_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Assigned players who played, with experiment, variant and first day."""
    return experiment_cohorts(read_table(spark, root, "experiment_assignments"),
                              read_table(spark, root, "play_sessions"))


def session_retention_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Session-weighted day 1, 7 and 30 retention per experiment, variant and first day."""
    return retention(read_table(spark, root, "experiment_assignments"),
                     read_table(spark, root, "play_sessions"), "sessions")


def player_retention_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Player day 1, 7 and 30 retention per experiment, variant and first day."""
    return retention(read_table(spark, root, "experiment_assignments"),
                     read_table(spark, root, "play_sessions"), "players")


def variant_d1_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean session day-1 retention for the dashboard's variants control, A and B."""
    return variant_summary(session_retention_by_variant(spark, root), ("control", "A", "B"))


def retention_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Day 1, 7 and 30 player retention per platform and weekly cohort of first play."""
    players = read_table(spark, root, "players")
    return retention_by_segment(read_table(spark, root, "play_sessions"),
                                merged_players(players).select("player_id", "platform"), "platform")


def retention_curve_by_first_week(spark: SparkSession, root: str) -> DataFrame:
    """Day 0 to 30 player retention per weekly cohort of first play."""
    return retention_curve(read_table(spark, root, "play_sessions"))


def retention_significance_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Day-7 player retention of each variant tested against its control."""
    return retention_significance(player_retention_by_variant(spark, root), 7)


def experiment_sample_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    """Sample ratio mismatch check of every planned experiment."""
    return sample_ratio_check(read_table(spark, root, "experiment_assignments"),
                              read_table(spark, root, "experiment_variants"))


FIRST_SESSION_DAY_SQL = """
SELECT player_id, CAST(MIN(session_start_utc) AS DATE) AS first_day
FROM play_sessions
WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
GROUP BY player_id
"""

SESSION_ACTIVITY_DAYS_SQL = """
SELECT session_id, player_id, CAST(session_start_utc AS DATE) AS day FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id
                               ORDER BY session_start_utc, player_id) AS rn
  FROM play_sessions
  WHERE session_id IS NOT NULL AND player_id IS NOT NULL AND session_start_utc IS NOT NULL)
WHERE rn = 1
"""

MERGED_ASSIGNMENTS_SQL = """
SELECT experiment_name, player_id, variant, assigned_at_utc, conflicting FROM (
  SELECT experiment_name, player_id, trim(variant) AS variant, assigned_at_utc,
         COUNT(DISTINCT trim(variant)) OVER (PARTITION BY experiment_name, player_id) > 1
           AS conflicting,
         ROW_NUMBER() OVER (PARTITION BY experiment_name, player_id
                            ORDER BY assigned_at_utc, trim(variant)) AS rn
  FROM experiment_assignments
  WHERE experiment_name IS NOT NULL AND player_id IS NOT NULL
    AND variant IS NOT NULL AND assigned_at_utc IS NOT NULL)
WHERE rn = 1
"""

EXPERIMENT_COHORTS_SQL = f"""
SELECT a.experiment_name, a.variant, a.player_id, f.first_day
FROM ({MERGED_ASSIGNMENTS_SQL}) a JOIN ({FIRST_SESSION_DAY_SQL}) f USING (player_id)
"""

# Direct statement: every distinct session of a member joined to its cohort.
SESSION_RETENTION_BY_VARIANT_SQL = f"""
SELECT c.experiment_name, c.variant, strftime(c.first_day, '%Y-%m-%d') AS cohort_first_day,
       COUNT(*) AS cohort_size,
       COUNT(*) FILTER (WHERE s.day = c.first_day + 1) AS day1_active,
       COUNT(*) FILTER (WHERE s.day = c.first_day + 7) AS day7_active,
       COUNT(*) FILTER (WHERE s.day = c.first_day + 30) AS day30_active,
       (COUNT(*) FILTER (WHERE s.day = c.first_day + 1))::DOUBLE / COUNT(*) AS d1_retention,
       (COUNT(*) FILTER (WHERE s.day = c.first_day + 7))::DOUBLE / COUNT(*) AS d7_retention,
       (COUNT(*) FILTER (WHERE s.day = c.first_day + 30))::DOUBLE / COUNT(*) AS d30_retention
FROM ({EXPERIMENT_COHORTS_SQL}) c JOIN ({SESSION_ACTIVITY_DAYS_SQL}) s USING (player_id)
GROUP BY 1, 2, 3
"""

PLAYER_RETENTION_BY_VARIANT_SQL = f"""
WITH pd AS (SELECT DISTINCT player_id, CAST(session_start_utc AS DATE) AS day FROM play_sessions
            WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL),
m AS (
  SELECT c.experiment_name, c.variant, c.first_day, c.player_id,
         MAX(CASE WHEN pd.day = c.first_day + 1 THEN 1 ELSE 0 END) AS a1,
         MAX(CASE WHEN pd.day = c.first_day + 7 THEN 1 ELSE 0 END) AS a7,
         MAX(CASE WHEN pd.day = c.first_day + 30 THEN 1 ELSE 0 END) AS a30
  FROM ({EXPERIMENT_COHORTS_SQL}) c JOIN pd USING (player_id)
  GROUP BY 1, 2, 3, 4)
SELECT experiment_name, variant, strftime(first_day, '%Y-%m-%d') AS cohort_first_day,
       COUNT(*) AS cohort_size, SUM(a1)::BIGINT AS day1_active, SUM(a7)::BIGINT AS day7_active,
       SUM(a30)::BIGINT AS day30_active,
       SUM(a1)::DOUBLE / COUNT(*) AS d1_retention, SUM(a7)::DOUBLE / COUNT(*) AS d7_retention,
       SUM(a30)::DOUBLE / COUNT(*) AS d30_retention
FROM m GROUP BY 1, 2, 3
"""

VARIANT_D1_SUMMARY_SQL = f"""
WITH r AS ({SESSION_RETENTION_BY_VARIANT_SQL}),
l(variant, ord) AS (VALUES ('control', 0), ('A', 1), ('B', 2))
SELECT l.variant, (SELECT AVG(d1_retention) FROM r WHERE lower(r.variant) = lower(l.variant))
       AS avg_d1_retention
FROM l ORDER BY ord
"""

RETENTION_CURVE_BY_FIRST_WEEK_SQL = f"""
WITH f AS (SELECT player_id, first_day, strftime(first_day, '%Y-%W') AS cohort_week
           FROM ({FIRST_SESSION_DAY_SQL})),
pd AS (SELECT DISTINCT player_id, CAST(session_start_utc AS DATE) AS day FROM play_sessions
       WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL),
sizes AS (SELECT cohort_week, COUNT(*) AS players FROM f GROUP BY 1),
grid AS (SELECT cohort_week, players, n AS day_n FROM sizes, range(0, 31) t(n)),
act AS (SELECT f.cohort_week, pd.day - f.first_day AS day_n, COUNT(*) AS active
        FROM f JOIN pd USING (player_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.day_n, g.players, COALESCE(a.active, 0) AS active,
       COALESCE(a.active, 0)::DOUBLE / g.players AS retention
FROM grid g LEFT JOIN act a USING (cohort_week, day_n)
"""

RETENTION_BY_PLATFORM_SQL = f"""
WITH f AS ({FIRST_SESSION_DAY_SQL}),
pd AS (SELECT DISTINCT player_id, CAST(session_start_utc AS DATE) AS day FROM play_sessions
       WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL),
p AS (SELECT player_id, platform FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY created_at_utc) AS rn
        FROM players WHERE player_id IS NOT NULL) WHERE rn = 1),
m AS (SELECT f.player_id, f.first_day,
             MAX(CASE WHEN pd.day = f.first_day + 1 THEN 1 ELSE 0 END) AS a1,
             MAX(CASE WHEN pd.day = f.first_day + 7 THEN 1 ELSE 0 END) AS a7,
             MAX(CASE WHEN pd.day = f.first_day + 30 THEN 1 ELSE 0 END) AS a30
      FROM f JOIN pd USING (player_id) GROUP BY 1, 2)
SELECT p.platform, strftime(m.first_day, '%Y-%W') AS cohort_week, COUNT(*) AS players,
       SUM(a1)::BIGINT AS day1_active, SUM(a7)::BIGINT AS day7_active,
       SUM(a30)::BIGINT AS day30_active, SUM(a1)::DOUBLE / COUNT(*) AS d1_retention,
       SUM(a7)::DOUBLE / COUNT(*) AS d7_retention, SUM(a30)::DOUBLE / COUNT(*) AS d30_retention
FROM m LEFT JOIN p USING (player_id) GROUP BY 1, 2
"""
