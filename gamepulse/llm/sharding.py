"""Splitting a corpus into shards below a byte limit by extendible hashing.

A directory maps the first bits of a document's hash to its shard.  A shard over
the limit, and only that one, splits in two on the next bit.  Adding documents
later splits the shards they overfill and leaves the others as they are.

Shards are found from hashes and sizes alone.  Each document then looks up its
shard in the directory, so texts move only once, to the files of their shard.
:func:`assign_shards` finds the shard of every row, and :func:`write_shards`
stores the rows in one folder per shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read_corpus, small_table
from gamepulse.session import work_folder

#: Bytes of text that one task writes.  Larger shards get several files.
FILE_BYTES = 8 << 20
#: The directory is sent to every executor, which bounds the number of shards.
MOST_SHARDS = 4_000_000


def _prefix(hashed: Column, depth: int | Column) -> Column:
    """The first ``depth`` bits of a hash, as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", hashed, 64 - depth))


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """``part, depth, prefix, shard_bytes, shard_docs``: the shards of ``rows`` (``part, hash, bytes``).

    Each part of the rows has a directory of its own.  A shard is the shortest
    prefix of hash bits whose rows fit ``max_bytes``, or a single row.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # Sizes are summed for so many bits at once; only what is still too large goes further.
    step = 4 + math.ceil(math.log2(max(2, total / max_bytes)))
    fits, found, above = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1), [], 0
    while True:
        depth = min(64, above + step)
        slots = rows.groupBy("part", _prefix(F.col("hash"), depth).alias("slot")).agg(
            F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n"))
        levels = slots.select("part", "slot", "b", "n", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("depth"))
        sizes = small_table(
            levels.groupBy("part", "depth", F.call_function("shiftrightunsigned", F.col("slot"), depth - F.col("depth")).alias("prefix"))
            .agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_docs")), "shard-sizes")
        over = sizes.where(~fits)
        split = over.select("part", (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("half"))
        found.append(sizes.where(fits & (F.col("depth") == 0)))
        found.append(sizes.where(fits).withColumn("half", F.shiftright("prefix", 1))
                     .join(split, ["part", "depth", "half"], "left_semi").select(sizes.columns))
        rest = over.where(F.col("depth") == depth).select("part", "prefix")
        if depth == 64 or rest.isEmpty():
            found.append(over.where(F.col("depth") == 64))
            break
        rows = rows.withColumn("prefix", _prefix(F.col("hash"), depth)).join(rest, ["part", "prefix"], "left_semi").drop("prefix")
        above = depth
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return small_table(result, "shard-directory")


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``bytes, shard, shard_bytes, shard_docs``.

    ``shard`` is the path of hash bits that leads to the shard, so the shard of a
    key is the one whose path its hash starts with.  ``bytes`` is the text's
    UTF-8 length; a NULL text has 0.  No shard is over ``max_bytes`` unless it
    holds one single document.  A key whose rows alone exceed the limit gets
    shards of its own, ``k<hash>-<path>``, in which its rows lie by their place in
    ``docs``; so do all rows without a key.  ``docs`` is read twice and must keep
    its order, as stored tables do.  Columns with the names of the new ones are replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
                       F.xxhash64(F.col(key)).alias("key_hash"), F.xxhash64(F.monotonically_increasing_id()).alias("place_hash"))
    sized = small_table(rows.drop("row"), "document-sizes")
    # At most total bytes / max_bytes keys are that large.
    large = small_table(sized.groupBy("key_hash").agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n"))
                        .where((F.col("b") > max_bytes) & (F.col("n") > 1))
                        .select("key_hash", F.hex("key_hash").alias("own")), "large-keys")

    def parted(given: DataFrame) -> DataFrame:
        return given.join(F.broadcast(large), "key_hash", "left").withColumns({
            "part": F.coalesce("own", F.lit("")), "hash": F.when(F.col("own").isNull(), F.col("key_hash")).otherwise(F.col("place_hash"))})

    shards = directory(parted(sized).select("part", "hash", "bytes"), max_bytes)
    if shards.count() > MOST_SHARDS:
        raise ValueError(f"more than {MOST_SHARDS} shards; raise max_bytes")
    depths = [r[0] for r in shards.select("depth").distinct().collect()] or [0]
    bits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    path = F.when(F.col("part") == "", bits).otherwise(F.concat(F.lit("k"), "part", F.lit("-"), bits))
    found = (parted(rows).withColumn("depth", F.explode(F.array(*map(F.lit, depths))))
             .withColumn("prefix", _prefix(F.col("hash"), F.col("depth")))
             .join(F.broadcast(shards), ["part", "depth", "prefix"]))
    row = F.col("row").withField("bytes", F.col("bytes")).withField("shard", path)
    return found.select(row.withField("shard_bytes", F.col("shard_bytes")).withField("shard_docs", F.col("shard_docs"))
                        .alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Store the rows of :func:`assign_shards` under ``path`` and return them as stored.

    Each shard is a folder ``folder=s<shard>`` of Parquet files; ``path`` must not exist yet.
    """
    files = F.ceil(F.col("shard_bytes") / FILE_BYTES)
    part = F.pmod(F.xxhash64(*sharded.columns), F.greatest(files, F.lit(1)))
    (sharded.withColumns({"folder": F.concat(F.lit("s"), "shard"), "_part": part})
     .repartition("folder", "_part").drop("_part").write.partitionBy("folder").parquet(path))
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path).select(*sharded.columns)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, stored in shards of at most 64 MiB of text."""
    return write_shards(assign_shards(read_corpus(spark, root), max_bytes=64 << 20), work_folder(spark, "shards"))
