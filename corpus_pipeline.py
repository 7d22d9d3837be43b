"""From raw documents to packed training sequences, stage by stage.

Good documents stay, one of each near-duplicate group; personal data becomes
pseudonyms; sources are mixed to their target weights; the mixture is packed.
Each stage's result is stored before the next one reads it, so a stage that
fails can be repeated on what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import mixing, packing, pseudonyms, ranking, simhash
from gamepulse.llm.corpus import read_corpus
from gamepulse.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a quality ranking, learned from the stored labels, scores 0.7 or more."""
    learned = ranking.learn_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return (ranking.score_quality(docs, learned).where(F.col("score") >= ranking.CUT)
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonyms in place of personal data; ``n_chars`` follows the new text."""
    hidden = pseudonyms.pseudonymise(docs, pseudonyms.DEFAULT_KEY)
    return hidden.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources weigh in by the square root of their size."""
    return mixing.mix_sources(docs, smoothing=0.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2,048 tokens.

    Python processes still hold what the stages before needed, so they remember fewer words here.
    """
    return packing.pack_corpus(docs, packing.default_tokenizer(), remembered_words=600_000)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result of the last one."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
