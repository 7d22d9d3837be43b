"""Mixing sources to target weights by repeating documents a Poisson number of times.

Each document draws how often it appears from a Poisson distribution whose mean
is its source's target repetition rate.  The draw inverts the distribution at a
point hashed from the document, so a rerun gives the same mixture without any
state shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read_corpus, small_table


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                     smoothing: float = 0.5, source: str = "source", text: str = "text") -> DataFrame:
    """``source, rate``: how often each document of a source should appear on average.

    ``weights`` gives each source's share of the mixture's characters; sources
    that it leaves out get none.  Without it a source's share is its share of
    the corpus to the power ``smoothing``, which lifts small sources.  The
    mixture is about as long as the corpus.  A NULL source is one of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = (sizes.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")))
                 .drop("name").where(F.col("weight") > 0))
    sizes = small_table(sizes, "source-sizes")
    if weights is None:
        total = F.lit(sizes.agg(F.sum("size")).first()[0])
    else:
        total = F.lit(docs.agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)).first()[0])
    shares = F.lit(sizes.agg(F.sum("weight")).first()[0])
    return sizes.select("source", (F.col("weight") / shares * total / F.col("size")).alias("rate"))


def poisson_levels(rates: DataFrame) -> DataFrame:
    """``source, levels``: each rate's cumulative Poisson probabilities of 0, 1, 2, ... copies.

    The list ends where less than about 1e-12 of the probability is left.
    """
    last = F.ceil(F.col("rate") + 8 * F.sqrt("rate") + 16).cast("int")
    upto = Window.partitionBy("source").orderBy("copies")
    log_factorial = F.sum(F.ln(F.greatest("copies", F.lit(1)))).over(upto)
    return (rates.select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("copies"))
            .withColumn("chance", F.exp(F.col("copies") * F.ln("rate") - F.col("rate") - log_factorial))
            .withColumn("level", F.sum("chance").over(upto))
            .groupBy("source").agg(F.sort_array(F.collect_list("level")).alias("levels")))


def unit_point(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5,
                seed: int = 1, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` repeated to the target weights and shuffled globally, with the columns of ``docs``.

    See :func:`repetition_rates` for the target.  A document may appear several
    times or not at all.  Equal rows draw the same number of copies each.  An
    empty input gives an empty result; NULL texts count as empty.
    """
    if docs.isEmpty():
        return docs
    levels = small_table(poisson_levels(repetition_rates(docs, weights, smoothing, source, text)),
                         "copy-levels").withColumnRenamed("source", "_source")
    rows = docs.select(F.struct("*").alias("_doc"), F.col(source).alias("_by"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("_point"))
    point = unit_point(F.col("_point"))
    copies = F.size(F.filter("levels", lambda level: level <= point))
    repeated = (rows.join(levels, F.col("_by").eqNullSafe(F.col("_source")))
                .withColumn("_copies", copies).where("_copies > 0")
                .select("_doc", "_point", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
                .select("_doc", F.xxhash64("_point", "_copy").alias("_order")))
    return repeated.repartition("_order").sortWithinPartitions("_order").select("_doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents mixed so that sources weigh in by the square root of their size."""
    return mix_sources(read_corpus(spark, root), smoothing=0.5)
