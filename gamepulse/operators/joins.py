"""Lookup joins that stay balanced when one key holds a large share of the rows.

A fact table joined to a dimension (one row per key) on a sort-merge plan
sends every row of a key to one task.  ``lookup_join`` first counts rows per
key (a partial aggregate), takes the keys holding more than ``hot_share`` of
all rows -- at most ``1 / hot_share`` of them, a proven bound -- and joins
those rows to their few dimension rows by broadcast, without a shuffle.  Rows
without a key go with them, as they match nothing.  All other rows take the
ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root

DEFAULT_HOT_SHARE = 0.01


def hot_keys(facts: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows of ``facts`` (at most 1/hot_share)."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") > total * F.lit(hot_share)).select(key)


def lookup_join(facts: DataFrame, dims: DataFrame, key: str,
                hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``facts`` left-joined to ``dims`` on ``key``; ``dims`` has one row per key.

    The hot-key set is computed once and checkpointed; the three uses below
    read that small table.
    """
    checkpoint_root(facts.sparkSession)
    hot = hot_keys(facts, key, hot_share).checkpoint()
    hot_dims = dims.join(F.broadcast(hot), key, "left_semi")
    hot_rows = (facts.join(F.broadcast(hot), key, "left_semi").unionByName(facts.where(F.col(key).isNull()))
                .join(F.broadcast(hot_dims), key, "left"))
    other_rows = facts.where(F.col(key).isNotNull()).join(F.broadcast(hot), key, "left_anti").join(dims, key, "left")
    return hot_rows.unionByName(other_rows)
