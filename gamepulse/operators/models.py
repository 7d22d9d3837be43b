"""Player models: churn risk, payer propensity, engagement clusters, DAU forecast.

Features are built with joins and aggregates over the whole tables, one row
per player, and the models are Spark ML estimators, so training scales out
with the player count.  Early-behaviour models only see a player's first
seven days (``first_day`` .. ``first_day + 6``) and their players row;
labels come strictly after that window.  Players whose keyed hash
``u('split:' + player_id)`` is at least 0.8 are held out of training, so the
same players are held out on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import day_text, unit_hash, utc_date
from gamepulse.operators.cleaning import (events_once, first_session_day, merged_players,
                                          merged_sessions, purchases_once)
from gamepulse.operators.gameplay import MATCH_COLUMNS, finished_matches
from gamepulse.operators.enrich import calendar_factors
from gamepulse.operators.kpis import dau
from gamepulse.session import checkpoint_root
from gamepulse.sources.tables import GameData

HOLD_OUT_SALT = "split"
HOLD_OUT_FROM = 0.8
FEATURE_DAYS = 7


def beside(players: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """``players`` with the columns of all ``parts``; each of them has at most one row per ``player_id``.

    The parts are completed one after the other and then grouped, where a join
    for each of them would sort them all at once in the same task.
    """
    parts = [part.checkpoint() for part in parts]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, players.withColumn("_asked", F.lit(True)))
    values = [F.max(c).alias(c) for c in rows.columns if c != "player_id"]
    return rows.groupBy("player_id").agg(*values).where("_asked").drop("_asked")


def early_features(players: DataFrame, sessions: DataFrame, events: DataFrame,
                   purchases: DataFrame, cohort: DataFrame, days: int = FEATURE_DAYS) -> DataFrame:
    """First-week behaviour per cohort player (``player_id, first_day``).

    Only rows dated ``first_day`` .. ``first_day + days - 1`` are used.  All
    counts default to 0; amounts enter as ``log1p`` to tame heavy tails.
    """
    def window_rows(df, day_col):
        offset = F.datediff(day_col, "first_day")
        return df.join(cohort, "player_id").where((offset >= 0) & (offset < days))

    # Every source is first folded to one row per player and day, so the
    # cohort join never carries raw rows (the load-test account stays small).
    s = window_rows(merged_sessions(sessions, ["player_id"]).groupBy("player_id", "session_day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_sec").alias("sec")), "session_day").groupBy(
        "player_id").agg(
        F.sum("n").alias("sessions"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.sum("sec"), F.lit(0)).alias("play_sec"),
        F.max(F.datediff("session_day", "first_day")).alias("last_active_offset"))
    # Event counts and match counts both read the deduplicated events; the
    # checkpoint runs that shuffle once.
    checkpoint_root(events.sparkSession)
    ev = events_once(events, MATCH_COLUMNS + ["hard_delta"]).checkpoint()
    e = window_rows(ev.groupBy("player_id", "event_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == "level_up").alias("ups"),
        F.count_if(F.col("event_type") == "currency_spend").alias("sp"),
        F.sum(F.when(F.col("soft_delta") > 0, F.col("soft_delta"))).alias("soft")),
        "event_day").groupBy("player_id").agg(
        F.sum("n").alias("events"), F.sum("ups").alias("level_ups"), F.sum("sp").alias("spends"),
        F.coalesce(F.sum("soft"), F.lit(0)).alias("soft_earned"))
    m = window_rows(finished_matches(ev).groupBy("player_id", utc_date("end_time").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("match_outcome") == "win").alias("w")),
        "d").groupBy("player_id").agg(F.sum("n").alias("matches"), F.sum("w").alias("wins"))
    p = window_rows(purchases_once(purchases, []).groupBy(
        "player_id", utc_date("purchase_time_utc").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_eur").alias("c")), "d").groupBy(
        "player_id").agg(F.sum("n").alias("purchases"),
                         F.coalesce(F.sum("c"), F.lit(0)).alias("cents"))
    dims = merged_players(players).select(
        "player_id", (F.col("platform") == "iOS").cast("double").alias("ios"),
        (F.col("acquisition_channel") == "Organic").cast("double").alias("organic"))
    out = beside(cohort.select("player_id", "first_day"), [s, e, m, p, dims])
    counts = ["sessions", "active_days", "play_sec", "events", "level_ups", "spends",
              "soft_earned", "matches", "wins", "purchases", "cents"]
    out = out.fillna(0, subset=counts).fillna(-1, subset=["last_active_offset"]).fillna(
        0.0, subset=["ios", "organic"])
    for c in counts:
        out = out.withColumn(f"log_{c}", F.log1p(F.col(c).cast("double")))
    out = out.withColumn("win_share", F.try_divide(F.col("wins").cast("double"), F.col("matches")))
    out = out.withColumn("win_share", F.coalesce("win_share", F.lit(0.0)))
    out = out.withColumn("held_out", unit_hash(HOLD_OUT_SALT, "player_id") >= HOLD_OUT_FROM)
    return out


FEATURES = ["log_sessions", "log_active_days", "log_play_sec", "log_events", "log_level_ups",
            "log_spends", "log_soft_earned", "log_matches", "log_wins", "log_purchases",
            "log_cents", "last_active_offset", "win_share", "ios", "organic"]


def _classify(features: DataFrame, label: str, prob: str) -> DataFrame:
    """Fit a regularised logistic regression on training players and score everyone."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", probabilityCol="_p",
                            regParam=0.01, elasticNetParam=0.0, maxIter=100)
    checkpoint_root(features.sparkSession)
    # Training iterates over the data many times; a checkpoint on the shared
    # folder computes the features once and cuts their long lineage.
    data = features.withColumn("_y", F.col(label).cast("double")).checkpoint()
    model = Pipeline(stages=[assembler, scaler, lr]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("player_id", label, vector_to_array("_p")[1].alias(prob), "held_out")


def churn_risk(players, sessions, events, purchases, last_first_day: str = "2025-05-30") -> DataFrame:
    """Probability that a new player has no session on days 8 to 30 after first play."""
    cohort = first_session_day(sessions).where(F.col("first_day") <= F.to_date(F.lit(last_first_day)))
    feats = early_features(players, sessions, events, purchases, cohort)
    pdays = (sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
             .select("player_id", utc_date("session_start_utc").alias("d")).distinct())
    offset = F.datediff("d", "first_day")
    returned = (pdays.join(cohort, "player_id").where(offset.between(7, 29))
                .select("player_id").distinct().withColumn("_back", F.lit(True)))
    labelled = beside(feats, [returned]).withColumn("churned", F.col("_back").isNull())
    return _classify(labelled, "churned", "churn_probability")


def payer_propensity(players, sessions, events, purchases,
                     last_first_day: str = "2025-04-30") -> DataFrame:
    """Probability that a player purchases on days 8 to 60 after first play."""
    cohort = first_session_day(sessions).where(F.col("first_day") <= F.to_date(F.lit(last_first_day)))
    feats = early_features(players, sessions, events, purchases, cohort)
    bought = purchases_once(purchases, []).select("player_id", utc_date("purchase_time_utc").alias("d"))
    offset = F.datediff("d", "first_day")
    payers = (bought.join(cohort, "player_id").where(offset.between(7, 59))
              .select("player_id").distinct().withColumn("_paid", F.lit(True)))
    labelled = beside(feats, [payers]).withColumn("will_pay", F.col("_paid").isNotNull())
    return _classify(labelled, "will_pay", "pay_probability")


def engagement_clusters(sessions: DataFrame, events: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means engagement segments, named casual, midcore and heavy by centre intensity."""
    s = merged_sessions(sessions, ["player_id"]).where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("session_day").alias("active_days"),
        F.coalesce(F.sum("duration_sec"), F.lit(0)).alias("play_sec"))
    m = finished_matches(events_once(events, MATCH_COLUMNS)).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"))
    feats = s.join(m, "player_id", "left").fillna(0, subset=["matches"])
    cols = ["sessions", "active_days", "play_sec", "matches"]
    for c in cols:
        feats = feats.withColumn(f"_l{c}", F.log1p(F.col(c).cast("double")))
    assembler = VectorAssembler(inputCols=[f"_l{c}" for c in cols], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    km = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed)
    checkpoint_root(feats.sparkSession)
    feats = feats.checkpoint()
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    scored = model.transform(feats)
    intensity = scored.groupBy("cluster").agg(F.avg("_lsessions").alias("_i"),
                                              F.avg("_lplay_sec").alias("_j"))
    names = ["casual", "midcore", "heavy"]
    # One row per cluster: ranking k rows in a single window is cheap.
    ranked = intensity.select("cluster", F.row_number().over(
        Window.orderBy(F.col("_i") + F.col("_j"))).alias("_rank"))
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.least(F.col("_rank"), F.lit(3)))
    return (scored.join(ranked, "cluster").select(
        "player_id", *cols, F.col("cluster").cast("long").alias("cluster"), label.alias("segment")))


def forecast_dau(sessions: DataFrame, releases: DataFrame, train_until: str = "2025-06-15",
                 start: str = "2025-06-16", end: str = "2025-06-29", fade_days: float = 14.0) -> DataFrame:
    """Forecast daily active users for ``start..end`` from days up to ``train_until``.

    Daily actives are divided by their known calendar multipliers (season and
    release proximity, releases up to ``train_until`` only); a log-linear
    trend is fitted by least squares to that adjusted series and projected,
    then the multipliers are applied again.  Every day counts, with a weight
    that falls to a third for each ``fade_days`` of age.
    The fit is a few scalar aggregates, so nothing leaves the cluster.
    """
    cutoff = F.to_date(F.lit(train_until))
    known = releases.where(utc_date("released_at_utc") <= cutoff)
    daily = calendar_factors(dau(sessions), known).select(
        F.to_date("day").alias("d"), "dau", "factor")
    train = (daily.where((F.col("d") <= cutoff) & (F.col("dau") > 0))
             .select(F.datediff("d", cutoff).cast("double").alias("t"),
                     F.log(F.col("dau") / F.col("factor")).alias("y"))
             .withColumn("w", F.exp(F.col("t") / fade_days)))

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("w") * value) / F.sum("w")
    t, y = F.col("t"), F.col("y")
    spread = weighted_mean(t * t) - weighted_mean(t) * weighted_mean(t)
    shared = weighted_mean(t * y) - weighted_mean(t) * weighted_mean(y)
    slope = train.agg(F.when(spread > 0, shared / spread).otherwise(0.0)).scalar()
    mean_t = train.agg(weighted_mean(t)).scalar()
    mean_y = train.agg(weighted_mean(y)).scalar()
    spark = sessions.sparkSession
    horizon = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)),
                                                         F.to_date(F.lit(end)))).alias("d"))
    horizon = calendar_factors(horizon, known, "d")
    t = F.datediff("d", cutoff).cast("double")
    level = F.exp(mean_y + slope * (t - mean_t)) * F.col("factor")
    actual = daily.select("d", F.col("dau").alias("dau_actual"))
    return (horizon.join(actual, "d", "left")
            .select(day_text("d").alias("day"), F.greatest(level, F.lit(0.0)).alias("dau_forecast"),
                    F.coalesce("dau_actual", F.lit(0)).cast("long").alias("dau_actual"))
            .orderBy("day"))


# Jobs over a stored data set -------------------------------------------------

def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of players who first played by 2025-05-30."""
    d = GameData(spark, root)
    return churn_risk(d.players, d.play_sessions, d.game_events, d.purchases)


def payer_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Purchase propensity of players who first played by 2025-04-30."""
    d = GameData(spark, root)
    return payer_propensity(d.players, d.play_sessions, d.game_events, d.purchases)


def engagement_segment_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Unsupervised casual, midcore and heavy segments."""
    d = GameData(spark, root)
    return engagement_clusters(d.play_sessions, d.game_events)


def dau_forecast(spark: SparkSession, root: str) -> DataFrame:
    """DAU forecast for 2025-06-16 .. 2025-06-29 from the days before."""
    d = GameData(spark, root)
    return forecast_dau(d.play_sessions, d.client_releases)
