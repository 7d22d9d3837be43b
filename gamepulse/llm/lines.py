"""Removing lines that many documents repeat: licences, menus, footers.

Every line becomes a hash.  The hashes are range-partitioned and sorted by
document, so that each task streams through all occurrences of its lines and
sees the first one, which stays.  What comes back per document is not text but
a bitmap of its lines, compressed to the runs that go.

Everything here is column expressions; texts never leave Spark's engine.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read_corpus, small_table
from gamepulse.operators.joins import hot_keys

SPACES = " \t\n\v\f\r"
#: Lines that make up a larger share of all lines are counted before they are moved.
HOT_SHARE = 1e-4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _runs(places: Column) -> Column:
    """Sorted, distinct line numbers as runs ``start, end``, both included."""
    starts = F.filter(places, lambda p, i: (i == 0) | (F.get(places, i - 1) != p - 1))
    ends = F.filter(places, lambda p, i: F.coalesce(F.get(places, i + 1) != p + 1, F.lit(True)))
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20,
                   min_docs: int = 3) -> DataFrame:
    """``doc, text_hash, runs``: the lines that each document loses, as runs of line numbers from 0.

    Lines are compared without ASCII white space at their ends and with A-Z in
    lower case.  Those of at least ``min_chars`` characters in at least
    ``min_docs`` documents go, except from the document with the largest
    ``key``.  Documents that lose nothing are left out.  Rows with equal keys
    count as one document, and so do all without a key, which comes last.
    """
    small = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    line = F.btrim("line", F.lit(SPACES))
    # A second hash tells apart the few lines among trillions that share the first one.
    lines = small_table(
        docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"),
                    F.posexplode(F.split(small, "\n")).alias("place", "line"))
        .where(F.length(line) >= min_chars)
        .select("doc", "text_hash", "place", F.xxhash64(line).alias("hash"), F.hash(line).alias("check")), "line-hashes")

    hot = F.broadcast(small_table(hot_keys(lines, "hash", HOT_SHARE), "frequent-lines"))
    same = Window.partitionBy("hash", "check")
    newest_first = same.orderBy(F.desc("doc"))
    streamed = (lines.join(hot, "hash", "left_anti").repartitionByRange("hash")
                .withColumn("nth", F.dense_rank().over(newest_first))
                .withColumn("docs", F.max("nth").over(same))
                .where((F.col("nth") > 1) & (F.col("docs") >= min_docs)))

    # Of a line that fills a large part of the corpus, only counts are moved.
    frequent = lines.join(hot, "hash", "left_semi")
    counted = frequent.groupBy("hash", "check").agg(
        F.max("doc").alias("newest"), F.count_distinct(F.struct("doc")).alias("docs")).where(F.col("docs") >= min_docs)
    settled = (frequent.join(F.broadcast(counted), ["hash", "check"])
               .where(~F.col("doc").eqNullSafe(F.col("newest"))))

    columns = ["doc", "text_hash", "place"]
    return (streamed.select(columns).union(settled.select(columns)).groupBy("doc", "text_hash")
            .agg(_runs(F.sort_array(F.collect_set("place"))).alias("runs")))


def without_runs(lines: Column, runs: Column) -> Column:
    """``lines`` without those in ``runs``."""
    def kept(i: Column) -> Column:
        start = F.coalesce(F.get(runs, i - 1)["end"] + 1, F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(runs, i)["start"], F.size(lines)) - start)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), kept))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before; a NULL or empty text has one empty line
    and stays as it is.  A text that loses all lines becomes empty.  Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    runs = small_table(repeated_lines(docs, key, text, min_chars, min_docs), "repeated-lines")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"))
    found = rows.join(runs, F.col("_key").eqNullSafe(F.col("doc")) & (F.col("_hash") == F.col("text_hash")), "left")
    whole = F.col("row")[text]
    lines = F.split(whole, "\n")
    lost = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"] + 1)
    return found.select(
        F.col("row")
        .withField("n_lines", F.coalesce(F.size(lines), F.lit(1)).cast("long"))
        .withField("n_dropped", F.coalesce(lost, F.lit(0)).cast("long"))
        .withField(text, F.when(F.col("runs").isNull(), whole).otherwise(
            F.array_join(_let(lines, lambda all_lines: without_runs(all_lines, F.col("runs"))), "\n"))).alias("row")).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, with a checksum of the text that stays."""
    kept = drop_repeated_lines(read_corpus(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
