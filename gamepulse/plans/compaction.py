"""Merging the many small files that frequent small loads leave in a table stored by day.

Each load adds its own files to the days it touches, and readers pay for every
file they open.  Merging writes new files for the days that need it and then
switches readers to them (:mod:`gamepulse.sources.versions`), so readers get the
same rows before, during and after, and a stop leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root
from gamepulse.sources.tables import with_parts, write_version
from gamepulse.sources.versions import Version, current, read_version, switch_to

MB = 1 << 20


@dataclass(frozen=True)
class FileSizes:
    """No two files of a day together hold less than ``pair``, and none more than ``most`` bytes."""

    pair: int = 128 * MB
    most: int = 256 * MB

    @property
    def aim(self) -> int:
        """The most that a merged file should hold, with room for rows that compress less well than before."""
        return self.most * 7 // 8


def stored_files(spark: SparkSession, root: str, name: str, by: str) -> DataFrame:
    """``by, path, bytes, rows`` of every file that readers of table ``name`` open."""
    rows = read_version(spark, root, name, current(spark, root).tables[name])
    return rows.select(by, "_metadata.file_path", "_metadata.file_size").groupBy(by, F.col("file_path").alias("path")).agg(
        F.max("file_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def days_to_merge(files: DataFrame, by: str, sizes: FileSizes) -> DataFrame:
    """``by, pieces``: the days whose files break ``sizes``, and into how many files each goes."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy("bytes"))
    per_day = files.withColumn("rank", rank).groupBy(by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("total"), F.max("bytes").alias("largest"),
        F.sum(F.when(F.col("rank") <= 2, F.col("bytes"))).alias("two_smallest"))
    broken = ((F.col("files") > 1) & (F.col("two_smallest") < sizes.pair)) | (F.col("largest") > sizes.most)
    return per_day.where(broken).select(by, F.ceil(F.col("total") / sizes.aim).cast("int").alias("pieces"))


def merge_small_files(spark: SparkSession, root: str, name: str, by: str, key: str, sort_by: str,
                      sizes: FileSizes = FileSizes(), pieces_at_once: int = 4096) -> int:
    """Merge the files of table ``name`` within each ``by`` day until they keep to ``sizes``; the days rewritten.

    Rows are dealt to files by a hash of ``key`` and sorted by ``sort_by`` in
    each.  Large tables are merged in several steps of about ``pieces_at_once``
    files, each of which readers get as soon as it is complete; a run after a
    stop goes on with the days that are left.  If another run changes the table
    meanwhile, :class:`gamepulse.sources.versions.PublishedMeanwhile` is raised
    and the table keeps that run's rows.
    """
    root, merged = root.rstrip("/"), 0
    # One row per day.
    todo = days_to_merge(stored_files(spark, root, name, by), by, sizes).orderBy(by).collect()
    while todo:
        step, pieces = [], 0
        while todo and (not step or pieces + todo[0]["pieces"] <= pieces_at_once):
            day = todo.pop(0)
            step.append((day[by], pieces, day["pieces"]))
            pieces += day["pieces"]
        _merge_days(spark, root, name, by, key, sort_by, step, pieces)
        merged += len(step)
    return merged


def _merge_days(spark: SparkSession, root: str, name: str, by: str, key: str, sort_by: str,
                days: list[tuple], pieces: int) -> None:
    """Rewrite these ``days``, each given with the number of its first file and how many it gets."""
    since = current(spark, root)
    old: Version = since.tables[name]
    rows = read_version(spark, root, name, old)
    plan = spark.createDataFrame(days, f"_day {rows.schema[by].dataType.simpleString()}, _first int, _pieces int")
    # The filter on the days themselves keeps the others from being read.
    known = [d for d, *_ in days if d is not None]
    chosen = rows.where(F.col(by).isin(known) | (F.col(by).isNull() & F.lit(len(known) < len(days))))
    dealt = (chosen.join(F.broadcast(plan), F.col(by).eqNullSafe(F.col("_day")))
             .repartitionById(pieces, (F.col("_first") + F.pmod(F.xxhash64(key), F.col("_pieces"))).cast("int"))
             .select(*rows.columns).sortWithinPartitions(by, sort_by))
    new = write_version(spark, dealt, root, name, by, balance=False)
    parts = [folder.rsplit("/", 1)[1] for folder in new.folders]
    switch_to(spark, root, {name: with_parts(old, new, parts)}, since)


def compact(spark: SparkSession, root: str, name: str, by: str, key: str, sort_by: str,
            sizes: FileSizes = FileSizes()) -> DataFrame:
    """Merge the small files of a table and report ``by, rows, files_before, files_after`` for each day."""
    checkpoint_root(spark)
    before = stored_files(spark, root, name, by).groupBy(by).agg(F.count("path").alias("files_before")).checkpoint()
    merge_small_files(spark, root, name, by, key, sort_by, sizes)
    after = stored_files(spark, root, name, by).groupBy(by).agg(
        F.sum("rows").alias("rows"), F.count("path").alias("files_after"))
    return (after.join(before.withColumnRenamed(by, "_day"), F.col(by).eqNullSafe(F.col("_day")))
            .select(by, "rows", "files_before", "files_after"))
