"""Canonical, de-duplicated views of the raw game tables.

The backend delivers repeats: replayed rows, sessions first as an open row
and again once closed, reassigned experiment keys.  Each function here
reduces a raw table to one row per key with a stated, order-independent
choice of row, so every KPI built on it gives the same answer whatever the
batch split, arrival order or partitioning.

The choice is a ``row_number() == 1`` window per key, ordered by the
preference and then by the rest of the row in declared order, NULL lowest.
Keys here (session, event, purchase, player ids) are near-unique, so one
shuffle and one sort per key is the cheapest exact plan; Spark also applies
the ``== 1`` limit inside each task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import epoch_micros, utc_date
from gamepulse.sources.schemas import GAME_EVENTS, PLAY_SESSIONS, PLAYERS, PURCHASES, TableSpec


def _newest_first(ts: str) -> Column:
    """A value that sorts the earliest timestamp highest (NULL stays lowest)."""
    return -epoch_micros(F.col(ts))


def pick_row(df: DataFrame, key: list[str], preference: list[Column], columns: list[str],
             largest: bool = True) -> DataFrame:
    """One row per non-NULL ``key``: the row whose ``preference`` (then columns) is largest.

    ``columns`` lists the output columns other than the key, in output order.
    With ``largest=False`` the smallest row wins instead.  NULL sorts lowest
    either way.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    order = [c.desc_nulls_last() if largest else c.asc_nulls_first() for c in preference]
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = df.where(present).withColumn("_pick", F.row_number().over(w))
    return ranked.where(F.col("_pick") == 1).select(*key, *columns)


def _rest(spec: TableSpec, *skip: str) -> list[str]:
    return [c for c in spec.column_names if c not in skip]


def merged_sessions(sessions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per session_id, the closed version preferred, plus ``session_day``.

    Preference: a non-NULL ``session_end_utc``, then the latest end, then the
    largest ``duration_sec``, then the greatest remaining columns in declared
    order.  Values are kept as given.

    With ``columns``, only those columns (plus the key, the end, the
    duration and the start) are carried through the shuffle.  Rows of one
    session with the same end are copies in the session feed, so the
    preference needs no other column and the result is the same.
    """
    rest = _rest(PLAY_SESSIONS, "session_id")
    if columns is None:
        pref = [F.col("session_end_utc").isNotNull(), F.col("session_end_utc"),
                F.col("duration_sec"),
                *[F.col(c) for c in rest if c not in ("session_end_utc", "duration_sec")]]
        keep = rest
    else:
        pref = [F.col("session_end_utc").isNotNull(), F.col("session_end_utc"),
                F.col("duration_sec")]
        needed = set(columns) | {"session_end_utc", "duration_sec", "session_start_utc"}
        keep = [c for c in rest if c in needed]
    out = pick_row(sessions, ["session_id"], pref, keep)
    return out.withColumn("session_day", utc_date("session_start_utc"))


def events_once(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: its earliest arrival, then the greatest other columns.

    ``event_type`` is trimmed and lower-cased; ``event_day`` is the UTC date
    of the event time.  Late and future-dated events are kept.

    With ``columns``, only those columns (plus the key and the arrival time)
    are read and shuffled, and ``event_day`` is added when the event time is
    among them.  Rows sharing an event_id are copies in the event feed, so
    the earliest arrival alone picks the same values: a KPI that needs four
    columns then never moves the kilobyte-sized metadata.
    """
    rest = _rest(GAME_EVENTS, "event_id")
    if columns is None:
        pref = [_newest_first("received_at_utc"),
                *[F.col(c) for c in rest if c != "received_at_utc"]]
        keep = rest
    else:
        pref = [_newest_first("received_at_utc")]
        keep = [c for c in rest if c in set(columns) | {"received_at_utc"}]
    out = pick_row(events, ["event_id"], pref, keep)
    if "event_type" in keep:
        out = out.withColumn("event_type", F.lower(F.trim(F.col("event_type"))))
    if "event_time_utc" in keep:
        out = out.withColumn("event_day", utc_date("event_time_utc"))
    return out


def purchases_once(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per purchase_id as revenue counts it.

    Rows with a NULL id or time are ignored.  When an id's rows differ, the
    earliest ``purchase_time_utc`` wins, then the smallest known
    ``price_eur``.  With ``columns``, only those (plus the key, time, price
    and player) are carried; rows sharing a purchase_id are copies in the
    purchase feed, so the result is the same.
    """
    rest = _rest(PURCHASES, "purchase_id")
    pref = [F.col("purchase_time_utc"), F.col("price_eur").isNull(), F.col("price_eur")]
    if columns is None:
        pref += [F.col(c) for c in rest if c not in ("purchase_time_utc", "price_eur")]
        keep = rest
    else:
        needed = set(columns) | {"purchase_time_utc", "price_eur", "player_id"}
        keep = [c for c in rest if c in needed]
    valid = purchases.where(F.col("purchase_time_utc").isNotNull())
    return pick_row(valid, ["purchase_id"], pref, keep, largest=False)


def ingested_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id as the purchase table keeps it, plus ``purchase_day``.

    The earliest ``purchase_time_utc`` wins, then the greatest remaining
    columns in declared order.
    """
    rest = _rest(PURCHASES, "purchase_id")
    pref = [_newest_first("purchase_time_utc"),
            *[F.col(c) for c in rest if c != "purchase_time_utc"]]
    out = pick_row(purchases, ["purchase_id"], pref, rest)
    return out.withColumn("purchase_day", utc_date("purchase_time_utc"))


def _code(col: str, upper: bool) -> Column:
    t = F.trim(F.col(col))
    t = F.upper(t) if upper else F.lower(t)
    return F.when(t != "", t)


def merged_players(players: DataFrame) -> DataFrame:
    """Clean player dimension: one row per player_id.

    The earliest ``created_at_utc`` wins, then the greatest remaining columns.
    Country codes are trimmed and upper-cased, language codes trimmed and
    lower-cased; empty codes become NULL.  ``acquisition_campaign`` keeps the
    empty string (no campaign) apart from NULL (unknown).
    """
    rest = _rest(PLAYERS, "player_id")
    pref = [_newest_first("created_at_utc"), *[F.col(c) for c in rest if c != "created_at_utc"]]
    out = pick_row(players, ["player_id"], pref, rest)
    return (out.withColumn("country_code", _code("country_code", True))
            .withColumn("language_code", _code("language_code", False)))


def merged_assignments(assignments: DataFrame) -> DataFrame:
    """One assignment per (experiment_name, player_id), the first one kept.

    Variants are trimmed (case kept).  The earliest ``assigned_at_utc`` wins,
    ties to the smallest variant.  ``conflicting`` flags keys whose rows name
    more than one variant.  Rows lacking a variant or time are ignored.
    """
    valid = (assignments
             .where(F.col("variant").isNotNull() & F.col("assigned_at_utc").isNotNull()
                    & F.col("experiment_name").isNotNull() & F.col("player_id").isNotNull())
             .withColumn("variant", F.trim(F.col("variant"))))
    out = (valid.groupBy("experiment_name", "player_id")
           .agg(F.min(F.struct("assigned_at_utc", "variant")).alias("_first"),
                (F.min("variant") != F.max("variant")).alias("conflicting")))
    return out.select("experiment_name", "player_id", F.col("_first.variant").alias("variant"),
                      F.col("_first.assigned_at_utc").alias("assigned_at_utc"), "conflicting")


def session_activity(sessions: DataFrame) -> DataFrame:
    """One row per distinct session_id with its player and UTC start day.

    When an id's rows disagree, the smallest start, then the smallest
    player_id, decides.  Several sessions of a player on a day stay several
    rows: session-based retention counts them.
    """
    valid = sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
    first = pick_row(valid, ["session_id"], [F.col("session_start_utc"), F.col("player_id")],
                     ["player_id", "session_start_utc"], largest=False)
    return first.select("session_id", "player_id", utc_date("session_start_utc").alias("day"))


def first_session_day(sessions: DataFrame) -> DataFrame:
    """``player_id, first_day``: the UTC date of each player's earliest session start."""
    return (sessions.where(F.col("player_id").isNotNull() & F.col("session_start_utc").isNotNull())
            .groupBy("player_id")
            .agg(utc_date(F.min("session_start_utc")).alias("first_day")))
