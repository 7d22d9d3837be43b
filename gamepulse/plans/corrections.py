"""Correcting loaded tables: erasing players, loading rows whose parents arrived late, repairing session links.

All tables that a correction touches switch together
(:mod:`gamepulse.sources.versions`), so a stop at any point leaves them as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import utc_date
from gamepulse.operators.cleaning import events_once, merged_sessions, purchases_once
from gamepulse.operators.joins import lookup_join
from gamepulse.plans.loading import JSON_TIMES, as_quarantined, check_rows, with_day, with_reason
from gamepulse.session import checkpoint_root, work_folder
from gamepulse.sources.conform import conform
from gamepulse.sources.schemas import GAME_TABLES, SPECS, TableSpec
from gamepulse.sources.tables import read_table, write_version
from gamepulse.sources.versions import Version, current, joined, read_version, switch_to

#: Sessions come first, as other tables refer to them.
PLAYER_TABLES = ("play_sessions", "players", "team_memberships", "game_events", "purchases", "experiment_assignments")
RECEIPT = "erasure_receipt"


def erase_players(spark: SparkSession, root: str, out_root: str, requested: DataFrame) -> DataFrame:
    """Remove the players in ``requested`` (column ``player_id``) from all tables that name players.

    The tables are read from ``root`` and published without these players under
    ``out_root``, which may be the same folder.  Where all rows of a session are
    gone, other rows lose their reference to it; nothing else changes, and
    repeated rows stay repeated.  Returns the receipt published with them:
    ``player_id, table_name, rows_erased``, with 0 where a player had no rows.
    """
    checkpoint_root(spark)
    root, out_root = root.rstrip("/"), out_root.rstrip("/")
    since = current(spark, out_root)
    ids = requested.where(F.col("player_id").isNotNull()).select("player_id").distinct().checkpoint()
    marked = ids.withColumn("_erase", F.lit(True))
    versions: dict[str, Version] = {}
    counts, gone = [], None
    for name in PLAYER_TABLES:
        rows = read_table(spark, root, name)
        flagged = lookup_join(rows, marked, "player_id")
        kept = flagged.where(F.col("_erase").isNull()).drop("_erase")
        if name == "play_sessions":
            gone = (flagged.where("_erase").select("session_id").distinct()
                    .join(kept.select("session_id"), "session_id", "left_anti").withColumn("_gone", F.lit(True)).checkpoint())
        elif "session_id" in rows.columns:
            kept = kept.join(gone, "session_id", "left").withColumn(
                "session_id", F.when(F.col("_gone").isNull(), F.col("session_id"))).select(*rows.columns)
        kept, day = with_day(kept, SPECS[name])
        versions[name] = write_version(spark, kept, out_root, name, day)
        counts.append(rows.select("player_id").groupBy("player_id").agg(F.count(F.lit(1)).alias("rows_erased"))
                      .join(ids, "player_id", "left_semi").withColumn("table_name", F.lit(name)))
    every = ids.select("player_id", F.explode(F.array(*map(F.lit, PLAYER_TABLES))).alias("table_name"))
    receipt = every.join(reduce(DataFrame.unionByName, counts), ["player_id", "table_name"], "left").select(
        "player_id", "table_name", F.coalesce("rows_erased", F.lit(0)).cast("long").alias("rows_erased"))
    versions[RECEIPT] = write_version(spark, receipt, out_root, RECEIPT)
    switch_to(spark, out_root, versions, since)
    return read_version(spark, out_root, RECEIPT, versions[RECEIPT])


def _from_quarantine(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantined rows as ``reason`` and the table's columns."""
    return rows.select("reason", F.from_json("row_json", spec.schema, JSON_TIMES).alias("r")).select("reason", "r.*")


def recheck_quarantine(spark: SparkSession, root: str, arrived: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load rows that ``arrived``, by table, and quarantined ones with nothing wrong any more.

    ``root`` holds tables and quarantine as loaded.  Tables are taken up parents
    first, so one pass is enough: a released session releases its events in turn.
    Released rows become further files of their table; loaded ones are not
    written again.  Arrived rows must have keys that are not loaded yet.  Returns
    ``table_name, quarantined, released, remaining``, where the first counts the
    rows in quarantine before.
    """
    checkpoint_root(spark)
    root = root.rstrip("/")
    since = current(spark, root)
    versions, summary = dict(since.tables), []
    for spec in GAME_TABLES:
        name, quarantine = spec.name, f"_quarantine/{spec.name}"
        held = read_version(spark, root, quarantine, since.tables[quarantine])
        # Only a missing parent can arrive later.
        lost = F.col("reason").startswith("orphan ")
        again = with_reason(spark, _from_quarantine(held.where(lost), spec), spec, root, versions).checkpoint()
        released = again.where(F.col("_reason").isNull())
        before, freed = held.count(), released.count()
        summary.append((name, before, freed, before - freed))
        if freed:
            rows, day = with_day(released, spec)
            versions[name] = joined(versions[name], write_version(spark, rows, root, name, day))
            kept = again.where(F.col("_reason").isNotNull()).select(F.col("_reason").alias("reason"), *spec.column_names)
            versions[quarantine] = write_version(spark, held.where(~lost).unionByName(as_quarantined(kept, spec)), root, quarantine)
        if arrived and name in arrived:
            fresh = dict(versions)
            check_rows(spark, conform(arrived[name], spec), spec, root, fresh)
            versions |= {n: joined(versions[n], fresh[n]) for n in (name, quarantine)}
    changed = {n: v for n, v in versions.items() if v != since.tables[n]}
    if changed:
        switch_to(spark, root, changed, since)
    return spark.createDataFrame(summary, "table_name string, quarantined bigint, released bigint, remaining bigint")


REPAIRS = "session_link_repairs"


def session_links(sessions: DataFrame, events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sessions for events and purchases whose own is NULL or not stored.

    Returns ``kind, item_id, player_id, old_session_id, new_session_id`` for each
    of them.  The new session is the one that the player started last before the
    item, if that was at most 24 hours earlier, and otherwise NULL.
    """
    checkpoint_root(sessions.sparkSession)
    starts = merged_sessions(sessions, ["player_id"]).select("session_id", "player_id", F.col("session_start_utc").alias("at"))
    items = events_once(events, ["player_id", "session_id", "event_time_utc"]).select(
        F.lit("event").alias("kind"), F.col("event_id").alias("item_id"), "player_id", "session_id", F.col("event_time_utc").alias("at")
    ).unionByName(purchases_once(purchases, ["session_id"]).select(
        F.lit("purchase").alias("kind"), F.col("purchase_id").alias("item_id"), "player_id", "session_id",
        F.col("purchase_time_utc").alias("at")))
    # Few sessions are missing, so Spark can send their ids to all tasks instead of moving every item.
    missing = (events.select("session_id").unionByName(purchases.select("session_id")).distinct()
               .join(starts, "session_id", "left_anti").where(F.col("session_id").isNotNull())
               .select(F.col("session_id").alias("_id"), F.lit(True).alias("_missing")).checkpoint())
    # Items without a session get different keys, lest they all meet in one task; any match is right for them.
    link = F.coalesce("session_id", F.xxhash64("item_id"))
    broken = (items.join(missing, link == F.col("_id"), "left")
              .where(F.col("session_id").isNull() | F.col("_missing")).drop("_id", "_missing").checkpoint())
    # A session can serve items of its own day and of the next one.
    started = starts.join(broken.select("player_id").distinct(), "player_id", "left_semi").select(
        "player_id", "at", F.explode(F.array(utc_date("at"), F.date_add(utc_date("at"), 1))).alias("day"),
        F.struct("at", "session_id").alias("session"))
    both = started.unionByName(broken.select("player_id", "at", utc_date("at").alias("day"), F.struct(
        "kind", "item_id", F.col("session_id").alias("old_session_id")).alias("item")), allowMissingColumns=True)
    # Of sessions that start together the smallest id comes last.
    in_order = (Window.partitionBy("player_id", "day").orderBy("at", F.col("item").isNotNull(), F.desc("session.session_id"))
                .rowsBetween(Window.unboundedPreceding, 0))
    latest = F.last("session", ignorenulls=True).over(in_order)
    return (both.withColumn("latest", latest).where(F.col("item").isNotNull())
            .select("item.kind", "item.item_id", "player_id", "item.old_session_id", F.when(
                F.col("latest.at") >= F.col("at") - F.expr("INTERVAL 24 HOURS"), F.col("latest.session_id")).alias("new_session_id")))


def repair_links(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Publish events and purchases with repaired session links under ``out_root``, and the list of repairs.

    Each event and purchase is stored once; nothing but ``session_id`` changes.
    """
    root, out_root = root.rstrip("/"), out_root.rstrip("/")
    since = current(spark, out_root)
    sessions, events, purchases = (read_table(spark, root, n) for n in ("play_sessions", "game_events", "purchases"))
    versions = {REPAIRS: write_version(spark, session_links(sessions, events, purchases), out_root, REPAIRS)}
    repairs = read_version(spark, out_root, REPAIRS, versions[REPAIRS])
    for name, kind, rows in (("game_events", "event", events_once(events)), ("purchases", "purchase", purchases_once(purchases))):
        key = f"{kind}_id"
        new = repairs.where(F.col("kind") == kind).select(F.col("item_id").alias(key), "new_session_id", F.lit(True).alias("_new"))
        linked = rows.join(new, key, "left").withColumn(
            "session_id", F.when(F.col("_new"), F.col("new_session_id")).otherwise(F.col("session_id")))
        linked, day = with_day(linked, SPECS[name])
        versions[name] = write_version(spark, linked, out_root, name, day)
    switch_to(spark, out_root, versions, since)
    return repairs


def repair_session_links(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Give events and purchases without a valid session the one they belong to."""
    return repair_links(spark, root, out_root or work_folder(spark, "repaired-links"))


REPAIR_SESSION_LINKS_SQL = """
WITH s AS (SELECT session_id, player_id, session_start_utc AS a FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY session_end_utc IS NOT NULL DESC,
               session_end_utc DESC, duration_sec DESC NULLS LAST) AS rn
             FROM play_sessions WHERE session_id IS NOT NULL) WHERE rn = 1),
i AS (SELECT 'event' AS kind, event_id AS item_id, player_id, session_id, event_time_utc AS t FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at_utc) AS rn
        FROM game_events WHERE event_id IS NOT NULL) WHERE rn = 1
      UNION ALL SELECT 'purchase', purchase_id, player_id, session_id, purchase_time_utc FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY purchase_id ORDER BY purchase_time_utc, price_eur NULLS LAST) AS rn
        FROM purchases WHERE purchase_id IS NOT NULL AND purchase_time_utc IS NOT NULL) WHERE rn = 1),
b AS (SELECT * FROM i WHERE session_id IS NULL OR session_id NOT IN (SELECT session_id FROM s))
SELECT kind, item_id, b.player_id, b.session_id AS old_session_id, arg_max(s.session_id, (a, -s.session_id)) AS new_session_id
FROM b LEFT JOIN s ON s.player_id = b.player_id AND a <= t AND a >= t - INTERVAL 24 HOUR
GROUP BY ALL
"""
