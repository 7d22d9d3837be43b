"""Reading, writing and publishing stored tables.

A data set is a folder.  Tables come as raw exports, a Parquet file
``<name>.parquet`` or a folder ``<name>/`` of Parquet parts, or they were
published by this library (:mod:`gamepulse.sources.versions`), in which case
readers get the version that the newest switch names.  Tables are always read
with their declared schema, never inferred, so an empty table still has columns
and a missing table is an error.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from gamepulse.session import use_utc
from gamepulse.sources.schemas import TableSpec, spec_of
from gamepulse.sources.versions import (Switch, Version, current, entries, hadoop_path, joined,
                                        read_version, switch_to)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    fs, jpath = hadoop_path(spark, path)
    fs.delete(jpath, True)


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the raw and published tables under ``root``, sorted.

    Names that start with '_' or '.' are bookkeeping, not tables.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no data set at {root}")
    names = {n.removesuffix(".parquet") for n in entries(spark, root)} | set(current(spark, root.rstrip("/")).tables)
    return sorted(n for n in names if not n.startswith(("_", ".")))


def published(spark: SparkSession, path: str) -> tuple[str, str, Version] | None:
    """Data set folder, name and current version of the published table at ``path``.

    The name is the path's last part, or its last two as in ``_quarantine/purchases``.
    """
    parts = path.rstrip("/").split("/")
    for length in (1, 2):
        root, name = "/".join(parts[:-length]), "/".join(parts[-length:])
        version = current(spark, root).tables.get(name) if root else None
        if version:
            return root, name, version
    return None


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was published or written at ``path``."""
    return published(spark, path) is not None or holds_data(spark, path)


def read_table(spark: SparkSession, root: str, name: str,
               spec: TableSpec | None = None, fmt: str = "parquet", partition: str | None = None) -> DataFrame:
    """Scan a stored table by name with its declared schema.

    Game tables and published KPI tables are both declared.  ``fmt`` is the
    format of raw exports, ``parquet`` or ``csv`` (with a header row).  Every
    stored row is returned unchanged, repeats included.  The column that a
    partitioned layout adds (such as ``day``) is not part of the declared schema
    and is dropped unless named as ``partition``; the declared order is kept.
    """
    use_utc(spark)
    root, spec = root.rstrip("/"), spec or spec_of(name)
    columns = [*spec.column_names, *([partition] if partition else [])]
    version = current(spark, root).tables.get(name)
    if version:
        return read_version(spark, root, name, version).select(*columns)
    path = next((p for p in (f"{root}/{name}", f"{root}/{name}.{fmt}") if path_exists(spark, p)), None)
    if path is None:
        raise FileNotFoundError(f"table {name!r} is not stored under {root}")
    schema = spec.schema.add(partition, "date") if partition else spec.schema
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    try:
        df = reader.format(fmt).load(path)
    except AnalysisException as exc:  # an empty folder has no files to list
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*columns)


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """Read a table this library wrote (its own schema is stored with it)."""
    use_utc(spark)
    found = published(spark, path)
    return read_version(spark, *found) if found else spark.read.parquet(path)


class GameData:
    """Lazy handles on the tables of one data set folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: str | None = None, fmt: str = "parquet", sort_by: tuple[str, ...] = (),
                balance: bool = True) -> None:
    """Bulk-write ``df`` as Parquet (or CSV with a header), optionally partitioned.

    Rows are first rebalanced on the partition column: small days share a
    task and become one file each, large ones are split over several tasks.
    With ``sort_by``, each file is sorted by these columns, so that readers can
    skip those parts of it that a filter on them excludes.  With ``balance=False``
    rows stay in the tasks that ``df`` deals them to, each writing one file a day.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if fmt not in ("parquet", "csv"):
        raise ValueError("fmt must be 'parquet' or 'csv'")
    if partition_by is not None:
        balanced = df.hint("rebalance", partition_by) if balance else df
        if sort_by:
            balanced = balanced.sortWithinPartitions(partition_by, *sort_by)
        writer = balanced.write.partitionBy(partition_by)
    else:
        writer = df.write
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.mode(mode).format(fmt).save(path)


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has anything but the traces of a write that was stopped."""
    return any(not name.startswith(("_", ".")) for name in entries(spark, path))


def write_version(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by: str | None = None,
                  fmt: str = "parquet", sort_by: tuple[str, ...] = (), layout: dict | None = None,
                  balance: bool = True) -> Version:
    """Write ``df`` as a new version of table ``name``, which no reader gets before a switch to it."""
    folder = f"_tables/{name}/_version={uuid.uuid4().hex[:12]}x"
    write_table(df, f"{root}/{folder}", "overwrite", partition_by, fmt, sort_by, balance)
    folders = [folder] if partition_by is None else [
        f"{folder}/{part}" for part in entries(spark, f"{root}/{folder}") if "=" in part]
    return Version(df.schema.json(), fmt, folders, layout or {})


def publish_together(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                     partition_by: str | None = None, fmt: str = "parquet",
                     parts: list[str] | None = None, since: Switch | None = None, note: dict | None = None) -> Switch:
    """Replace tables under ``root``, all of them or, if the run stops before, none.

    With ``parts``, folder names such as ``day=2025-01-31``, only these parts of
    partitioned tables are replaced; those without rows are emptied and all
    others keep their files.  ``since`` and ``note`` are as in
    :func:`gamepulse.sources.versions.switch_to`.
    """
    root = root.rstrip("/")
    if parts is not None:
        since = since or current(spark, root)
    versions = {n: write_version(spark, df, root, n, partition_by, fmt) for n, df in tables.items()}
    if parts is not None:
        versions = {n: with_parts(since.tables.get(n), v, parts) for n, v in versions.items()}
    return switch_to(spark, root, versions, since, note)


def with_parts(old: Version | None, new: Version, parts: list[str]) -> Version:
    """``old`` with these of its parts replaced by those of ``new``."""
    kept = [f for f in old.folders if f.rsplit("/", 1)[1] not in set(parts)] if old else []
    return replace(new, folders=kept + new.folders)


def append_rows(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by: str | None = None) -> Switch:
    """Add the rows of ``df`` to the published table ``name`` as further files; the first call makes the table."""
    root = root.rstrip("/")
    since = current(spark, root)
    new = write_version(spark, df, root, name, partition_by)
    old = since.tables.get(name)
    return switch_to(spark, root, {name: joined(old, new) if old else new}, since)


def publish_atomically(spark: SparkSession, df: DataFrame, root: str, name: str,
                       partition_by: str | None = None, fmt: str = "parquet") -> str:
    """Replace the one table ``name`` under ``root``; see :func:`publish_together`."""
    publish_together(spark, {name: df}, root, partition_by, fmt)
    return f"{root.rstrip('/')}/{name}"
