"""Repeatable assignment, splitting, sampling and ordering of players and sessions.

Randomness comes from ``unit_hash``, a keyed hash of each row's own values,
so the same rows are chosen under any partitioning, on any engine.  Global
orderings (team packing, sequence numbers) never run in one task: rows are
ranked inside ordered chunks and each chunk's offset comes from a running
sum over the small chunk table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import day_text, unit_hash, utc_date
from gamepulse.operators.cleaning import session_activity
from gamepulse.operators.gameplay import chunked_running
from gamepulse.operators.joins import lookup_join
from gamepulse.operators.revenue import lifetime_spend
from gamepulse.session import checkpoint_root
from gamepulse.sources.tables import GameData

# Default experiment: variant shares of the pricing test, in order.
PRICING_EXPERIMENT = "shop_pricing_v1"
PRICING_VARIANTS = (("Control", 0.5), ("A", 0.25), ("B", 0.25))
# Engagement segments and their shares, in order.
ENGAGEMENT_SEGMENTS = (("casual", 0.7), ("midcore", 0.2), ("heavy", 0.1))
# Session sampling rate per spend segment.
SPEND_RATES = {"nonpayer": 0.0, "minnow": 0.01, "dolphin": 0.03, "whale": 0.10}
# Team capacities, cycled, and the tier of each capacity.
TEAM_CAPACITIES = (5, 25, 45)
WINDOW_START = "2025-01-01"
WINDOW_END = "2025-06-29"


def pick_label(u: Column, weights) -> Column:
    """The first label whose cumulative normalised weight exceeds ``u``.

    Weights are divided by their sum; all-zero weights mean equal shares.
    Lower bounds are inclusive, upper bounds exclusive.
    """
    labels = [w[0] for w in weights]
    values = [float(w[1]) for w in weights]
    total = sum(values)
    shares = [v / total for v in values] if total > 0 else [1.0 / len(values)] * len(values)
    expr = None
    running = 0.0
    for label, share in zip(labels[:-1], shares[:-1]):
        running += share
        cond = u < F.lit(running)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def distinct_players(players: DataFrame) -> DataFrame:
    """``player_id, created_at_utc``: each non-NULL player once, earliest creation kept."""
    return (players.where(F.col("player_id").isNotNull()).groupBy("player_id")
            .agg(F.min("created_at_utc").alias("created_at_utc")))


def assign_variants(players: DataFrame, experiment: str = PRICING_EXPERIMENT,
                    variants=PRICING_VARIANTS) -> DataFrame:
    """One assignment per player by keyed hash, dated at account creation."""
    base = distinct_players(players)
    return base.select(F.lit(experiment).alias("experiment_name"), "player_id",
                       pick_label(unit_hash(experiment, "player_id"), variants).alias("variant"),
                       F.col("created_at_utc").alias("assigned_at_utc"))


def weighted_split(df: DataFrame, key: str, weights, salt: str, label: str = "segment",
                   by: str | None = None) -> DataFrame:
    """Label each distinct ``key`` by a weight table, repeatably.

    ``weights`` is a list of ``(label, weight)``.  With ``by``, ``weights``
    maps each stratum value to its own list, and a row of a stratum missing
    from the map gets NULL; keys are then distinct per ``(by, key)``.
    """
    if by is None:
        ids = df.where(F.col(key).isNotNull()).select(key).distinct()
        return ids.select(key, pick_label(unit_hash(salt, key), weights).alias(label))
    ids = df.where(F.col(key).isNotNull()).select(by, key).distinct()
    u = unit_hash(salt, key)
    expr = None
    for stratum, table in weights.items():
        cond = F.col(by) == F.lit(stratum)
        expr = (F.when(cond, pick_label(u, table)) if expr is None
                else expr.when(cond, pick_label(u, table)))
    return ids.select(by, key, expr.alias(label))


def eligible_days(players: DataFrame, sessions: DataFrame, start: str = WINDOW_START,
                  end: str = WINDOW_END) -> DataFrame:
    """One row per player and day from account creation to last session, inside the window.

    Rows whose range is empty are dropped before ``sequence`` (which would
    count down).
    """
    created = distinct_players(players).select("player_id", utc_date("created_at_utc").alias("lo"))
    last = (sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
            .groupBy("player_id").agg(utc_date(F.max("session_start_utc")).alias("hi")))
    spans = created.join(last, "player_id").select(
        "player_id", F.greatest("lo", F.to_date(F.lit(start))).alias("a"),
        F.least("hi", F.to_date(F.lit(end))).alias("b"), "lo", "hi")
    spans = spans.where((F.col("lo") <= F.col("hi")) & (F.col("a") <= F.col("b")))
    return spans.select("player_id", F.explode(F.sequence("a", "b")).alias("day"))


def quota_sample(pool: DataFrame, quota: Column, max_quota: int, salt: str = "quota") -> DataFrame:
    """Exactly ``min(quota, pool size)`` players per day, without replacement.

    Players are ranked per day by ``u(salt:day:player_id)`` then player_id.
    ``max_quota`` is the largest quota of any day; as a literal it lets Spark
    keep only that many rows per day in each task before the shuffle.  A
    larger quota stops the job instead of cutting the sample short.
    """
    quota = F.when(quota <= max_quota, quota).when(quota.isNotNull(), F.raise_error(F.concat(
        F.lit(f"a quota is over max_quota={max_quota}: "), quota.cast("string"))))
    ranked = pool.withColumn("_u", unit_hash(salt, day_text("day"), "player_id")).withColumn(
        "_q", quota)
    w = Window.partitionBy("day").orderBy("_u", "player_id")
    ranked = ranked.withColumn("_rank", F.row_number().over(w))
    return (ranked.where(F.col("_rank") <= max_quota).where(F.col("_rank") <= F.col("_q"))
            .select("day", "player_id"))


def spend_segments(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """``player_id, spend_segment`` from lifetime spend: nonpayer, minnow, dolphin, whale."""
    spend = lifetime_spend(players, purchases)
    t = F.col("total_spend_eur")
    seg = (F.when(t == 0, "nonpayer").when(t < 20, "minnow").when(t < 100, "dolphin")
           .otherwise("whale"))
    return spend.select("player_id", seg.alias("spend_segment"))


def stratified_sessions(sessions: DataFrame, players: DataFrame, purchases: DataFrame,
                        rates=None, salt: str = "spend") -> DataFrame:
    """Keep each session at its player's spend-segment rate, repeatably."""
    rates = rates or SPEND_RATES
    # No segment keeps a session whose hash is at or above the largest rate,
    # so those rows are dropped before they meet the player table.
    top = max(float(v) for v in rates.values())
    checkpoint_root(sessions.sparkSession)
    acts = (session_activity(sessions).select("session_id", "player_id")
            .where(unit_hash(salt, "session_id") < F.lit(top)).checkpoint())
    segs = spend_segments(players, purchases)
    # The load-test account's sessions would all meet its one segment row in
    # one task; the lookup join broadcasts such hot players instead.
    joined = lookup_join(acts, segs, "player_id").withColumn(
        "spend_segment", F.coalesce("spend_segment", F.lit("nonpayer")))
    rate = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])
    return (joined.where(unit_hash(salt, "session_id") < F.coalesce(
        rate[F.col("spend_segment")], F.lit(0.0)))
        .select("session_id", "player_id", "spend_segment"))


def global_rank(df: DataFrame, order: list[str], chunk: Column) -> DataFrame:
    """Adds ``seq``: 1-based rank over the whole frame by ``order``.

    ``chunk`` must be non-decreasing in ``order``; each chunk is ranked in its
    own task and offset by the row counts of earlier chunks.
    """
    return chunked_running(df, [], order, chunk)


def pack_teams(players: DataFrame, capacities=TEAM_CAPACITIES, salt: str = "teams",
               buckets: int = 4096) -> DataFrame:
    """Seat shuffled players into teams whose capacities cycle; seat 1 leads.

    With the global position p of a player, the team and seat follow in
    closed form from the capacity cycle, so no per-team state is needed.
    """
    ids = players.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    ids = ids.withColumn("_u", unit_hash(salt, "player_id"))
    ranked = global_rank(ids, ["_u", "player_id"], F.floor(F.col("_u") * buckets))
    cycle = sum(capacities)
    offset = (F.col("seq") - 1) % cycle
    rounds = F.floor((F.col("seq") - 1) / cycle)
    team_in_cycle = None
    seat = None
    tier = None
    start = 0
    for i, cap in enumerate(capacities):
        cond = offset < start + cap
        t_expr, s_expr, tier_val = F.lit(i + 1), offset - start + 1, F.lit(i)
        if team_in_cycle is None:
            team_in_cycle, seat, tier = F.when(cond, t_expr), F.when(cond, s_expr), F.when(cond, tier_val)
        else:
            team_in_cycle, seat = team_in_cycle.when(cond, t_expr), seat.when(cond, s_expr)
            tier = tier.when(cond, tier_val)
        start += cap
    team_no = rounds * len(capacities) + team_in_cycle
    return ranked.select("player_id", team_no.cast("long").alias("team_no"),
                         seat.cast("long").alias("seat_no"), (seat == 1).alias("is_leader"),
                         tier.cast("long").alias("tier_level"))


def with_sequence_id(df: DataFrame, order_by: list[str], chunk, name: str = "seq") -> DataFrame:
    """Adds gap-free ids from 1 in ``order_by`` order.

    ``chunk`` is a column non-decreasing in that order (an hour of a time
    column, a hash bucket of a random key) that splits the ranking into
    tasks.
    """
    return global_rank(df, order_by, chunk).withColumnRenamed("seq", name)


def session_sequence(sessions: DataFrame) -> DataFrame:
    """``session_id, seq``: gap-free numbers from 1 by start time, then session_id."""
    valid = sessions.where(F.col("session_id").isNotNull() & F.col("player_id").isNotNull()
                           & F.col("session_start_utc").isNotNull())
    starts = valid.groupBy("session_id").agg(F.min("session_start_utc").alias("start"))
    ranked = global_rank(starts, ["start", "session_id"], F.date_trunc("minute", "start"))
    return ranked.select("session_id", "seq")


# Jobs over a stored data set -------------------------------------------------

def assign_experiment_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pricing experiment assignment of every player."""
    return assign_variants(GameData(spark, root).players)


def weighted_segment_split(spark: SparkSession, root: str) -> DataFrame:
    """Engagement segment of every player by the 70/20/10 weight table."""
    return weighted_split(GameData(spark, root).players, "player_id", ENGAGEMENT_SEGMENTS,
                          "engagement")


def eligible_player_days(spark: SparkSession, root: str) -> DataFrame:
    """Days each player could play inside the 180-day window."""
    d = GameData(spark, root)
    return eligible_days(d.players, d.play_sessions)


def daily_quota_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ten times the day of month players drawn from each day's eligible pool."""
    d = GameData(spark, root)
    pool = eligible_days(d.players, d.play_sessions)
    return quota_sample(pool, F.dayofmonth("day") * 10, 310)


def spend_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sessions sampled at their player's spend-segment rate."""
    d = GameData(spark, root)
    return stratified_sessions(d.play_sessions, d.players, d.purchases)


def pack_players_into_teams(spark: SparkSession, root: str) -> DataFrame:
    """All players seated into teams of cycling capacity 5, 25, 45."""
    return pack_teams(GameData(spark, root).players)


def sequence_ids_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free sequence numbers of sessions by start time."""
    return session_sequence(GameData(spark, root).play_sessions)


def _u_sql(text: str) -> str:
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT / 4294967296.0)"


ASSIGN_EXPERIMENT_VARIANTS_SQL = f"""
SELECT 'shop_pricing_v1' AS experiment_name, player_id,
       CASE WHEN {_u_sql("'shop_pricing_v1:' || player_id::VARCHAR")} < 0.5 THEN 'Control'
            WHEN {_u_sql("'shop_pricing_v1:' || player_id::VARCHAR")} < 0.75 THEN 'A'
            ELSE 'B' END AS variant,
       MIN(created_at_utc) AS assigned_at_utc
FROM players WHERE player_id IS NOT NULL GROUP BY player_id
"""

WEIGHTED_SEGMENT_SPLIT_SQL = f"""
SELECT player_id,
       CASE WHEN {_u_sql("'engagement:' || player_id::VARCHAR")} < 0.7 THEN 'casual'
            WHEN {_u_sql("'engagement:' || player_id::VARCHAR")} < 0.7 + 0.2 THEN 'midcore'
            ELSE 'heavy' END AS segment
FROM (SELECT DISTINCT player_id FROM players WHERE player_id IS NOT NULL)
"""

ELIGIBLE_PLAYER_DAYS_SQL = """
WITH p AS (SELECT player_id, CAST(MIN(created_at_utc) AS DATE) AS lo FROM players
           WHERE player_id IS NOT NULL GROUP BY 1),
s AS (SELECT player_id, CAST(MAX(session_start_utc) AS DATE) AS hi FROM play_sessions
      WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL GROUP BY 1)
SELECT p.player_id, CAST(d AS DATE) AS day
FROM p JOIN s USING (player_id),
     generate_series(greatest(p.lo, DATE '2025-01-01')::TIMESTAMP,
                     least(s.hi, DATE '2025-06-29')::TIMESTAMP, INTERVAL 1 DAY) t(d)
WHERE p.lo <= s.hi
"""

DAILY_QUOTA_SAMPLE_SQL = f"""
SELECT day, player_id FROM (
  SELECT day, player_id,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY
           {_u_sql("'quota:' || strftime(day, '%Y-%m-%d') || ':' || player_id::VARCHAR")},
           player_id) AS rk
  FROM ({ELIGIBLE_PLAYER_DAYS_SQL}))
WHERE rk <= 10 * dayofmonth(day)
"""

SEQUENCE_IDS_BY_TIME_SQL = """
SELECT session_id, ROW_NUMBER() OVER (ORDER BY start, session_id) AS seq
FROM (SELECT session_id, MIN(session_start_utc) AS start FROM play_sessions
      WHERE session_id IS NOT NULL AND player_id IS NOT NULL AND session_start_utc IS NOT NULL
      GROUP BY 1)
"""

PACK_PLAYERS_INTO_TEAMS_SQL = f"""
WITH r AS (SELECT player_id, ROW_NUMBER() OVER (
             ORDER BY {_u_sql("'teams:' || player_id::VARCHAR")}, player_id) - 1 AS p
           FROM (SELECT DISTINCT player_id FROM players WHERE player_id IS NOT NULL)),
c AS (SELECT player_id, p // 75 AS k, p % 75 AS o FROM r)
SELECT player_id,
       3 * k + CASE WHEN o < 5 THEN 1 WHEN o < 30 THEN 2 ELSE 3 END AS team_no,
       CASE WHEN o < 5 THEN o + 1 WHEN o < 30 THEN o - 4 ELSE o - 29 END AS seat_no,
       (CASE WHEN o < 5 THEN o + 1 WHEN o < 30 THEN o - 4 ELSE o - 29 END) = 1 AS is_leader,
       CASE WHEN o < 5 THEN 0 WHEN o < 30 THEN 1 ELSE 2 END AS tier_level
FROM c
"""
