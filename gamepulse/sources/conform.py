"""Give raw rows a declared schema.

Raw feeds arrive as text (CSV, JSON exports) with some columns missing.
``conform`` parses every declared column with the ``try_`` functions, so a
malformed value becomes NULL for the quality checks to report instead of
failing the whole load, fills omitted columns with their declared default
(or NULL), and keeps an explicit NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.session import use_utc
from gamepulse.sources.schemas import TableSpec


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text (with 'Z' or an offset) as a zone-less UTC timestamp.

    The session time zone is UTC, so parsing to an instant and dropping the
    zone yields UTC wall time; an offset such as '+09:00' is applied, not
    ignored.
    """
    return F.try_to_timestamp(F.trim(text)).cast(T.TimestampNTZType())


def _parse(col: Column, source_type: T.DataType, target: T.DataType) -> Column:
    if source_type == target:
        return col
    if isinstance(target, T.TimestampNTZType):
        if isinstance(source_type, T.StringType):
            return parse_utc_timestamp(col)
        return col.cast(target)
    if isinstance(source_type, T.StringType):
        return F.trim(col).try_cast(target) if not isinstance(target, T.StringType) else col
    return col.try_cast(target)


def _default(value: str, target: T.DataType) -> Column:
    return F.lit(value).cast(target)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``df`` in the declared schema of ``spec``, one output row per input row."""
    use_utc(df.sparkSession)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, target in spec.columns:
        if name in present:
            cols.append(_parse(F.col(name), present[name], target).alias(name))
        elif name in spec.defaults:
            cols.append(_default(spec.defaults[name], target).alias(name))
        else:
            cols.append(F.lit(None).cast(target).alias(name))
    return df.select(*cols)
