"""Publishing the KPI tables, the dashboard data, backfills and the nightly refresh.

Tables are published as versions (:mod:`gamepulse.sources.versions`): computed in
full, then shown to readers together in one step.  A run that stops midway
leaves the previous tables in place, and a rerun on the same input writes
identical ones, so the nightly job restarts by simply running again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions import utc_date
from gamepulse.operators.kpis import daily_revenue_of, dau, mau, wau
from gamepulse.operators.reports import DASHBOARD_VARIANTS, chart_series_from, with_month_name
from gamepulse.operators.retention import retention, variant_summary
from gamepulse.plans.loading import load_tables
from gamepulse.session import use_utc, work_folder
from gamepulse.sources.schemas import spec_of
from gamepulse.sources.tables import is_stored, publish_together, read_any, read_table, write_version
from gamepulse.sources.versions import Switch, Version, current, read_version, switch_to

KPI_TABLES = ("dau_daily", "wau_weekly", "mau_monthly", "revenue_daily", "ab_retention")


def export_kpis(spark: SparkSession, root: str, publish_root: str,
                fmt: str = "parquet") -> DataFrame:
    """Compute the five dashboard KPIs and publish each as a table under ``publish_root``.

    Sessions are scanned once: the narrow projection every KPI needs
    (session, player, start) is persisted and shared.  ``fmt`` is
    ``parquet`` or ``csv``.  All five tables switch together.  Returns ``table_name, row_count`` of the written tables.
    """
    with kpi_results(spark, root) as results:
        publish_together(spark, results, publish_root, fmt=fmt)
    return published_counts(spark, publish_root, KPI_TABLES, fmt)


@contextmanager
def kpi_results(spark: SparkSession, root: str, before: datetime | None = None) -> Iterator[dict[str, DataFrame]]:
    """The five KPI tables by name, while the sessions they share stay in memory or on disk.

    With ``before``, only sessions, purchases and assignments from before that
    time (UTC) count, as in a run at that time.
    """
    def known(name: str, column: str) -> DataFrame:
        rows = read_table(spark, root, name)
        return rows if before is None else rows.where(F.col(column) < F.lit(before).cast("timestamp_ntz"))
    sessions = (known("play_sessions", "session_start_utc")
                .select("session_id", "player_id", "session_start_utc").persist(StorageLevel.MEMORY_AND_DISK))
    results = {
        "dau_daily": dau(sessions),
        "wau_weekly": wau(sessions),
        "mau_monthly": mau(sessions),
        "revenue_daily": daily_revenue_of(known("purchases", "purchase_time_utc")),
        "ab_retention": retention(known("experiment_assignments", "assigned_at_utc"), sessions, "sessions"),
    }
    try:
        yield {name: df.coalesce(1) for name, df in results.items()}
    finally:
        sessions.unpersist()


# Versions of the KPI tables -----------------------------------------------------

HISTORY = "kpi_publish_history"


def _version_of(name: str, folder: str) -> Version:
    return Version(spec_of(name).schema.json(), "parquet", [folder])


def _history(spark: SparkSession, publish_root: str, switch: Switch) -> DataFrame:
    """The history as it was with ``switch``; empty before the first version."""
    spec = spec_of(HISTORY)
    if HISTORY not in switch.tables:
        return spark.createDataFrame([], spec.schema)
    return read_version(spark, publish_root, HISTORY, switch.tables[HISTORY]).select(*spec.column_names)


def publish_version(spark: SparkSession, root: str, publish_root: str, run_time: datetime) -> DataFrame:
    """Publish the KPI tables as a run at ``run_time`` (UTC) knows them and return the history.

    The tables and the history, which says how many rows each version has and how
    many of them the version before lacks, switch together.  A run time that is
    in the history already changes nothing.
    """
    use_utc(spark)
    publish_root = publish_root.rstrip("/")
    since = current(spark, publish_root)
    history = _history(spark, publish_root, since)
    at = F.lit(run_time).cast("timestamp_ntz")
    # Five small rows per version.
    last = history.groupBy("table_name").agg(F.max_by("folder", "version").alias("folder"), F.max("version").alias("version"),
                                             F.bool_or(F.col("run_time_utc") == at).alias("done")).collect()
    if any(r["done"] for r in last):
        return history
    with kpi_results(spark, root, run_time) as results:
        versions = {name: write_version(spark, df, publish_root, name) for name, df in results.items()}
    earlier = {r["table_name"]: _version_of(r["table_name"], r["folder"]) for r in last}
    number = max((r["version"] for r in last), default=0) + 1
    rows = history.withColumn("is_current", F.lit(False))
    for name, version in versions.items():
        new = read_version(spark, publish_root, name, version)
        old = read_version(spark, publish_root, name, earlier[name]) if name in earlier else new.limit(0)
        same = reduce(and_, [new[c].eqNullSafe(old[c]) for c in new.columns])
        changed = new.join(old, same, "left_anti").agg(F.count(F.lit(1)).alias("changed_rows"))
        rows = rows.unionByName(new.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(number).cast("long").alias("version"), at.alias("run_time_utc"), "row_count",
            changed.scalar().alias("changed_rows"), F.lit(True).alias("is_current"), F.lit(version.folders[0]).alias("folder")))
    versions[HISTORY] = write_version(spark, rows.coalesce(1), publish_root, HISTORY)
    return _history(spark, publish_root, switch_to(spark, publish_root, versions, since))


def read_kpi_version(spark: SparkSession, publish_root: str, name: str, version: int) -> DataFrame:
    """Table ``name`` as version ``version`` has it, current or not."""
    publish_root = publish_root.rstrip("/")
    found = _history(spark, publish_root, current(spark, publish_root)).where(
        (F.col("table_name") == name) & (F.col("version") == version)).first()
    if found is None:
        raise KeyError(f"version {version} of {name} was never published")
    return read_version(spark, publish_root, name, _version_of(name, found["folder"]))


def roll_back(spark: SparkSession, publish_root: str, version: int) -> DataFrame:
    """Give readers all five KPI tables of ``version`` again, in one step; returns the history.

    No version is changed or removed, so a later one can be chosen again in the same way.
    """
    publish_root = publish_root.rstrip("/")
    since = current(spark, publish_root)
    history = _history(spark, publish_root, since)
    chosen = {r["table_name"]: _version_of(r["table_name"], r["folder"])
              for r in history.where(F.col("version") == version).collect()}
    if set(chosen) != set(KPI_TABLES):
        raise KeyError(f"version {version} was never published")
    marked = history.withColumn("is_current", F.col("version") == version)
    chosen[HISTORY] = write_version(spark, marked.coalesce(1), publish_root, HISTORY)
    return _history(spark, publish_root, switch_to(spark, publish_root, chosen, since))


def published_counts(spark: SparkSession, publish_root: str, names, fmt: str = "parquet") -> DataFrame:
    frames = [read_table(spark, publish_root, n, fmt=fmt).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_dashboard(spark: SparkSession, publish_root: str, variants=DASHBOARD_VARIANTS,
                    fmt: str = "parquet") -> DataFrame:
    """Dashboard data from the published KPI tables; written next to them.

    Writes ``mau_with_month_name``, ``variant_d1_summary`` and
    ``dashboard_chart_series`` and returns the chart series as written.
    """
    t = {n: read_table(spark, publish_root, n, fmt=fmt) for n in KPI_TABLES}
    named = with_month_name(t["mau_monthly"])
    summary = variant_summary(t["ab_retention"], variants)
    series = chart_series_from(t["dau_daily"], t["wau_weekly"], named, t["revenue_daily"], summary, variants)
    publish_together(spark, {"mau_with_month_name": named.coalesce(1), "variant_d1_summary": summary.coalesce(1),
                             "dashboard_chart_series": series.coalesce(1)}, publish_root, fmt=fmt)
    return read_table(spark, publish_root, "dashboard_chart_series", fmt=fmt)


def backfill_days(spark: SparkSession, root: str, publish_root: str, start: str,
                  end: str) -> DataFrame:
    """Recompute DAU and revenue for ``start..end`` and replace only those days.

    Input rows are filtered on their UTC day before any aggregation, so a
    day-partitioned source is pruned to the range.  Published rows of other
    days are carried over unchanged.
    """
    since = current(spark, publish_root.rstrip("/"))
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    sessions = read_table(spark, root, "play_sessions")
    sessions = sessions.where(utc_date("session_start_utc").between(lo, hi))
    purchases = read_table(spark, root, "purchases")
    new_dau = dau(sessions)
    new_rev = daily_revenue_of(purchases).where(F.to_date("day").between(lo, hi))
    in_range = F.to_date("day").between(lo, hi)
    publish_together(spark, {
        name: read_any(spark, f"{publish_root}/{name}").where(~in_range).unionByName(fresh)
        .orderBy("day").coalesce(1)
        for name, fresh in (("dau_daily", new_dau), ("revenue_daily", new_rev))}, publish_root, since=since)
    out = (read_any(spark, f"{publish_root}/dau_daily").where(in_range)
           .join(read_any(spark, f"{publish_root}/revenue_daily").where(in_range), "day", "full"))
    return out.select("day", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                      "revenue_eur").orderBy("day")


def refresh(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Nightly refresh: validated load, KPI tables, dashboard data, in that order."""
    loaded = f"{warehouse.rstrip('/')}/loaded"
    kpis = f"{warehouse.rstrip('/')}/kpis"
    load_tables(spark, root, loaded)
    export_kpis(spark, loaded, kpis)
    return build_dashboard(spark, kpis)


# Jobs over a stored data set -------------------------------------------------

def export_kpi_tables(spark: SparkSession, root: str, publish_root: str | None = None) -> DataFrame:
    """Publish the five KPI tables of the data set at ``root``."""
    return export_kpis(spark, root, publish_root or work_folder(spark, "kpis"))


def build_dashboard_data(spark: SparkSession, root: str,
                         publish_root: str | None = None) -> DataFrame:
    """Dashboard data from published KPI tables, publishing them first when absent."""
    publish_root = publish_root or work_folder(spark, "kpis")
    if not all(is_stored(spark, f"{publish_root}/{n}") for n in KPI_TABLES):
        export_kpis(spark, root, publish_root)
    return build_dashboard(spark, publish_root)


def backfill_kpi_days(spark: SparkSession, root: str, publish_root: str | None = None,
                      start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """Recompute March 2025 in the published daily KPI tables."""
    publish_root = publish_root or work_folder(spark, "kpis")
    if not all(is_stored(spark, f"{publish_root}/{n}") for n in ("dau_daily", "revenue_daily")):
        export_kpis(spark, root, publish_root)
    return backfill_days(spark, root, publish_root, start, end)


def nightly_kpi_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The scheduled refresh over the raw tables at ``root``."""
    return refresh(spark, root, warehouse or work_folder(spark, "warehouse"))
