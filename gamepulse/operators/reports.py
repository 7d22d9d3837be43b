"""Dashboard data: month names on MAU and the five chart series.

The charts are small (one row per day, week, month or variant), so the
series are plain selects stacked with ``unionByName``; positions come from a
row number per chart ordered by the period key, never by the month name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.functions import month_name
from gamepulse.operators.kpis import (DAILY_ACTIVE_USERS_SQL, DAILY_REVENUE_SQL,
                                     WEEKLY_ACTIVE_USERS_SQL, daily_revenue_of, dau, mau, wau)
from gamepulse.operators.retention import VARIANT_D1_SUMMARY_SQL, retention, variant_summary
from gamepulse.sources.tables import GameData

DASHBOARD_VARIANTS = ("control", "A", "B")


def with_month_name(mau_rows: DataFrame) -> DataFrame:
    """Adds ``month_name`` (Jan..Dec) to ``month, mau`` rows; other labels pass through."""
    return mau_rows.withColumn("month_name", month_name("month"))


def dashboard_series(sessions: DataFrame, purchases: DataFrame, assignments: DataFrame,
                     variants=DASHBOARD_VARIANTS) -> DataFrame:
    """The five chart series computed from the raw tables."""
    summary = variant_summary(retention(assignments, sessions, "sessions"), variants)
    return chart_series_from(dau(sessions), wau(sessions), with_month_name(mau(sessions)),
                             daily_revenue_of(purchases), summary, variants)


def chart_series_from(dau_rows, wau_rows, mau_named, revenue_rows, summary_rows,
                      variants=DASHBOARD_VARIANTS) -> DataFrame:
    """Chart series from already computed KPI tables (published or fresh)."""
    spark = dau_rows.sparkSession
    order = spark.createDataFrame([(v, i + 1) for i, v in enumerate(variants)],
                                  "variant string, position bigint")
    variant_rows = summary_rows.join(order, "variant").select(
        F.lit("variant_d1").alias("chart"), "position", F.col("variant").alias("category"),
        F.col("avg_d1_retention").cast("double").alias("value"))

    def series(df, chart, order_col, category, value):
        w = Window.partitionBy(F.lit(chart)).orderBy(order_col)
        return df.select(F.lit(chart).alias("chart"),
                         F.row_number().over(w).cast("long").alias("position"),
                         F.col(category).cast("string").alias("category"),
                         F.col(value).cast("double").alias("value"))

    return (series(dau_rows, "dau", "day", "day", "dau")
            .unionByName(series(wau_rows, "wau", "week", "week", "wau"))
            .unionByName(series(mau_named, "mau", "month", "month_name", "mau"))
            .unionByName(series(revenue_rows, "revenue", "day", "day", "revenue_eur"))
            .unionByName(variant_rows))


# Jobs over a stored data set -------------------------------------------------

def mau_with_month_name(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active users with English month abbreviations."""
    return with_month_name(mau(GameData(spark, root).play_sessions))


def dashboard_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Data behind the five dashboard bar charts."""
    d = GameData(spark, root)
    return dashboard_series(d.play_sessions, d.purchases, d.experiment_assignments)


MAU_WITH_MONTH_NAME_SQL = """
SELECT month, mau, CASE WHEN len(string_split(month, '-')) = 2
                             AND regexp_matches(string_split(month, '-')[2], '^[0-9]+$')
                             AND TRY_CAST(string_split(month, '-')[2] AS INTEGER) BETWEEN 1 AND 12
                        THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']
                             [TRY_CAST(string_split(month, '-')[2] AS INTEGER)]
                        ELSE month END AS month_name
FROM (SELECT strftime(CAST(session_start_utc AS DATE), '%Y-%m') AS month,
             COUNT(DISTINCT player_id) AS mau
      FROM play_sessions WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL
      GROUP BY 1)
"""

DASHBOARD_CHART_SERIES_SQL = f"""
SELECT 'dau' AS chart, ROW_NUMBER() OVER (ORDER BY day) AS position, day AS category,
       dau::DOUBLE AS value FROM ({DAILY_ACTIVE_USERS_SQL})
UNION ALL
SELECT 'wau', ROW_NUMBER() OVER (ORDER BY week), week, wau::DOUBLE FROM ({WEEKLY_ACTIVE_USERS_SQL})
UNION ALL
SELECT 'mau', ROW_NUMBER() OVER (ORDER BY month), month_name, mau::DOUBLE
FROM ({MAU_WITH_MONTH_NAME_SQL})
UNION ALL
SELECT 'revenue', ROW_NUMBER() OVER (ORDER BY day), day, revenue_eur FROM ({DAILY_REVENUE_SQL})
UNION ALL
SELECT 'variant_d1', CASE variant WHEN 'control' THEN 1 WHEN 'A' THEN 2 ELSE 3 END, variant,
       avg_d1_retention FROM ({VARIANT_D1_SUMMARY_SQL})
"""
