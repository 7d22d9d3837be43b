"""Reading the corpus tables, and choosing bounded training samples from them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.session import work_folder


#: Bytes of text that Python functions get at once, so that long texts don't add up.
BATCH_BYTES = 8 << 20


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """The stored table ``name`` of the corpus under ``root``.

    From then on the session hands texts to Python in batches of ``BATCH_BYTES``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_held_out_fold(doc_id: str | Column) -> Column:
    """True for the quarter of documents that no model learns from; NULL for a NULL id."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.crc32(text.cast("binary")) % 4 == 2


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int, max_classes: int) -> DataFrame:
    """About ``per_class`` rows of each label value, chosen by a hash of ``key``.

    The same rows are chosen on every run.  Rows without a label or key never
    take part.  The result holds at most about ``max_classes * per_class`` rows
    whatever the size of the input; more label values than that are an error.
    """
    known = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = known.groupBy(label).count().orderBy(label).limit(max_classes + 1).collect()
    if len(counts) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} values")
    position = F.xxhash64(F.lit("sample"), F.col(key)).cast("double") / F.lit(2.0 ** 64) + 0.5
    chosen = F.lit(False)
    for row in counts:
        chosen = chosen | ((F.col(label) == F.lit(row[label]))
                           & (position < F.lit(per_class / row["count"])))
    return known.where(chosen)


def with_fields(docs: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``docs`` with these fields of the struct ``made``, in place of columns of the same names."""
    rows = docs.select(F.struct("*").alias("row"), made.alias("made"))
    row = F.col("row")
    for name in names:
        row = row.withField(name, F.col("made")[name])
    return rows.select(row.alias("row")).select("row.*")


def small_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Spark then knows its exact size and broadcasts it in joins only if it is
    below the session's limit.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ranges of keys with equally many rows that are told apart.
RANGES = 256


def with_next(docs: DataFrame, key: str, block_rows: int = 4096) -> tuple[DataFrame, Window]:
    """``docs`` in blocks of neighbouring keys, each with the first row of the next block.

    Over the returned window ``F.lead`` gives the row with the next key, after
    the last one the first.  The added rows have ``_borrowed`` set; drop them
    afterwards.  Blocks hold about ``block_rows`` rows, so no task sorts more.
    Keys may lie unevenly: the blocks are equal parts of ranges that each have
    one in ``RANGES`` of the rows.  A NULL key comes before all others.
    """
    shares = [i / RANGES for i in range(RANGES + 1)]
    cuts, rows = docs.agg(F.percentile_approx(key, shares, 100 * RANGES), F.count(key)).first()
    cuts = sorted({*(cuts or [0])})
    parts = max(1, rows // RANGES // block_rows)
    starts = F.array(*map(F.lit, cuts))
    place = F.size(F.filter(starts, lambda cut: cut <= F.col(key))) - 1
    width = F.greatest(F.lit(1), F.ceil((F.get(starts, place + 1) - F.get(starts, place)) / parts))
    block = F.coalesce(F.greatest(place, F.lit(0)) * F.lit(1 << 32) + F.when(F.col(key) >= F.lit(cuts[0]), F.coalesce(
        F.floor((F.col(key) - F.get(starts, place)) / width), F.lit(0))).otherwise(0), F.lit(-1)).cast("long")
    heads = docs.select(block.alias("_block"), F.col(key).alias("_head")).groupBy("_block").agg(
        F.min("_head").alias("_head"))
    order = Window.orderBy("_block")
    last = Window.orderBy(F.desc("_block"))
    heads = small_table(heads.select("_head", F.coalesce(
        F.lag("_block").over(order), F.first("_block").over(last)).alias("_into")), "block-heads")
    borrowed = (docs.join(heads, F.col(key).eqNullSafe(F.col("_head")))
                .select(*docs.columns, F.col("_into").alias("_block"), F.lit(True).alias("_borrowed")))
    blocks = docs.select("*", block.alias("_block"), F.lit(False).alias("_borrowed")).union(borrowed)
    return blocks, Window.partitionBy("_block").orderBy("_borrowed", key, *[c for c in docs.columns if c != key])
