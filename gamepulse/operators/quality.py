"""Constraint checks that return violations instead of failing a load.

Parquet stores no keys or NOT NULL rules, so the declared constraints of
``sources.schemas`` are checked by jobs.  Every check aggregates before it
joins: orphan detection first counts child rows per reference value, so a
player with millions of events costs one row in the anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import work_folder
from gamepulse.sources.schemas import GAME_TABLES, SPECS, TableSpec
from gamepulse.sources.tables import GameData, publish_atomically, read_any


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``table_name, column_name, null_count`` for each listed column, zeros included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(c).alias("column_name"),
                 F.col(c).cast("long").alias("null_count"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count")


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """``table_name, key_text, occurrences`` for key values held by two or more rows."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    counts = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where("occurrences > 1").select(
        F.lit(table).alias("table_name"),
        F.concat_ws(":", *[F.col(k).cast("string") for k in key]).alias("key_text"),
        "occurrences")


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Non-NULL reference values of ``child.column`` with no parent row.

    Returns ``child_table, column_name, missing_value, child_rows``.
    """
    refs = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref"))
            .agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("_ref"))
    missing = refs.join(keys, "_ref", "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("column_name"),
                          F.col("_ref").cast("long").alias("missing_value"), "child_rows")


def conditional_duplicates(df: DataFrame, table: str, key: list[str], where) -> DataFrame:
    """Key values held by two or more of the rows that satisfy ``where``.

    A partial unique rule ("one leader row per team") is a duplicate-key
    check over the rows the rule covers.
    """
    return duplicate_keys(df.where(where), table, key)


def multiple_leaders(memberships: DataFrame) -> DataFrame:
    """``team_id, leader_rows`` for teams with two or more leader rows, past leaders included."""
    return (memberships.where(F.col("team_id").isNotNull() & (F.col("is_leader") == F.lit(True)))
            .groupBy("team_id").agg(F.count(F.lit(1)).alias("leader_rows"))
            .where("leader_rows >= 2"))


def _specs(tables) -> list[TableSpec]:
    return [SPECS[t] if isinstance(t, str) else t for t in tables]


def required_null_report(data: GameData, tables=GAME_TABLES) -> DataFrame:
    return _union([null_counts(data.table(s.name), s.name,
                               [c for c in s.column_names if c in s.required])
                   for s in _specs(tables)])


def duplicate_key_report_of(data: GameData, tables=GAME_TABLES) -> DataFrame:
    return _union([duplicate_keys(data.table(s.name), s.name, list(s.key)) for s in _specs(tables)])


def orphan_report(data: GameData, tables=GAME_TABLES) -> DataFrame:
    frames = []
    for s in _specs(tables):
        for ref in s.references:
            frames.append(orphans(data.table(s.name), s.name, ref.column,
                                  data.table(ref.parent), ref.parent_column))
    return _union(frames)


def violation_summary(data: GameData, tables=GAME_TABLES) -> DataFrame:
    """Every check over every table, one row per check target, zero counts included."""
    specs = _specs(tables)
    nulls = required_null_report(data, specs).select(
        F.lit("null").alias("check"), "table_name", "column_name",
        F.col("null_count").alias("violations"))
    dups = []
    for s in specs:
        found = duplicate_keys(data.table(s.name), s.name, list(s.key))
        dups.append(found.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("duplicate_key").alias("check"), F.lit(s.name).alias("table_name"),
            F.lit(",".join(s.key)).alias("column_name"), "violations"))
    orphan_rows = []
    for s in specs:
        for ref in s.references:
            found = orphans(data.table(s.name), s.name, ref.column, data.table(ref.parent),
                            ref.parent_column)
            orphan_rows.append(found.agg(F.coalesce(F.sum("child_rows"), F.lit(0))
                                         .cast("long").alias("violations")).select(
                F.lit("orphan").alias("check"), F.lit(s.name).alias("table_name"),
                F.lit(ref.column).alias("column_name"), "violations"))
    frames = [nulls, *dups, *orphan_rows]
    if any(s.name == "team_memberships" for s in specs):
        leaders = multiple_leaders(data.table("team_memberships")).agg(
            F.count(F.lit(1)).alias("violations")).select(
            F.lit("multiple_leader").alias("check"), F.lit("team_memberships").alias("table_name"),
            F.lit("is_leader").alias("column_name"), "violations")
        frames.append(leaders)
    return _union(frames)


# Jobs over a stored data set -------------------------------------------------

def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every required column of every game table."""
    return required_null_report(GameData(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, per game table."""
    return duplicate_key_report_of(GameData(spark, root))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Reference values with no parent row, for every declared reference."""
    return orphan_report(GameData(spark, root))


def multiple_leader_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams with more than one leader row."""
    return multiple_leaders(GameData(spark, root).team_memberships)


def validate_all_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run every check, write the violation summary table and return it.

    The summary is published as ``violation_summary`` under ``out_root``
    (a fresh work folder when not given); all checks are reported even when
    some find violations.
    """
    out_root = out_root or work_folder(spark, "validation")
    summary = violation_summary(GameData(spark, root)).coalesce(1)
    path = publish_atomically(spark, summary, out_root, "violation_summary")
    return read_any(spark, path)


REQUIRED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {s.name}"
    for s in GAME_TABLES for c in s.column_names if c in s.required)

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, concat_ws(':', {', '.join(f'CAST({k} AS VARCHAR)' for k in s.key)})"
    f" AS key_text, COUNT(*) AS occurrences FROM {s.name} "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in s.key)} "
    f"GROUP BY {', '.join(s.key)} HAVING COUNT(*) > 1"
    for s in GAME_TABLES)

ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS child_table, '{r.column}' AS column_name, c.{r.column} AS missing_value, "
    f"COUNT(*) AS child_rows FROM {s.name} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}) GROUP BY c.{r.column}"
    for s in GAME_TABLES for r in s.references)

MULTIPLE_LEADER_TEAMS_SQL = """
SELECT team_id, COUNT(*) AS leader_rows FROM team_memberships
WHERE team_id IS NOT NULL AND is_leader
GROUP BY team_id HAVING COUNT(*) >= 2
"""
