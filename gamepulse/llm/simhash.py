"""Near-duplicate documents by SimHash fingerprints and an index over their bytes.

A fingerprint condenses a text's word shingles into 64 bits; texts that share
most shingles differ in few bits.  Fingerprints at most ``d`` bits apart differ
in at most ``d`` of their eight bytes, so they share at least ``8 - d`` bytes at
equal positions.  The index lists every fingerprint under each choice of
``8 - d`` positions with their bytes: only pairs that reach this count of shared
bytes meet, and their exact bit distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.components import connected_components
from gamepulse.llm.corpus import read_corpus
from gamepulse.operators.joins import lookup_join
from gamepulse.session import checkpoint_root

BYTES = 8
#: Hashes whose bits are counted at once, and members of a list compared pair by pair.
BLOCK = 1 << 14
PAIRWISE = 2048


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for NULL or a text without words.

    Words are separated by ASCII white space, with A-Z in lower case.  A bit is
    set if more than half of the shingles' hashes have it.  A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        n = min(BLOCK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for _, s in zip(range(n), shingles)),
                             dtype="<u8", count=n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, BYTES), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with a ``simhash`` column: the fingerprint's bits as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((simhash(t, shingle_words) for t in texts), dtype="<u8", count=len(texts))
        return pd.Series(prints.view("<i8"))
    return docs.withColumn("simhash", of(F.col(text)))


def _close_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of every two sorted, different fingerprints at most ``distance`` bits apart."""
    if len(prints) <= PAIRWISE:
        apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
        return np.nonzero(np.triu(apart <= distance, 1))
    # A long list shares all bytes but a few: look up each way to flip up to
    # `distance` of the bits that vary, instead of comparing all pairs.
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    bits = [np.uint64(1 << i) for i in range(64) if int(varying) >> i & 1]
    left, right = [], []
    for n in range(1, distance + 1):
        for flip in combinations(bits, n):
            other = prints ^ np.bitwise_or.reduce(np.array(flip))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            found = np.nonzero((prints[at] == other) & (other > prints))[0]
            left.append(found)
            right.append(at[found])
    return np.concatenate(left), np.concatenate(right)


def spanning_links(members: np.ndarray, distance: int) -> list[dict]:
    """Links that connect what the close pairs of one list connect, one per member at most."""
    prints = np.unique(np.asarray(members, dtype="<i8").view("<u8"))
    left, right = _close_pairs(prints, distance)
    label = np.arange(len(prints))
    while True:
        new = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    signed = prints.view("<i8")
    return [{"a": int(signed[i]), "b": int(signed[label[i]])} for i in np.nonzero(label < np.arange(len(prints)))[0]]


def close_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` joining all fingerprints (column ``simhash``) within ``distance`` bits.

    Not every close pair is listed, but any two that are connected through
    close pairs are connected through the links.  The lists of the index are
    bounded: their members share all but ``distance`` bytes.
    """
    if not 0 <= distance < BYTES:
        raise ValueError("distance must be between 0 and 7 bits")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(BYTES), BYTES - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(lists: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(members, distance) for members in lists])

    listed = (prints.where(F.col("simhash").isNotNull()).select("simhash").distinct()
              .select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in signed]))
                      .alias("positions", "shared"))
              .groupBy("positions", "shared").agg(F.collect_list("simhash").alias("members"))
              .where(F.size("members") > 1))
    return (listed.select(F.explode(links("members")).alias("link")).select("link.a", "link.b").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``key, simhash, component_id``: one row per row of ``docs``, grouped by close fingerprints.

    ``component_id`` is the smallest key that a document reaches through
    fingerprints at most ``distance`` bits apart, its own included.  Equal texts
    are always together; texts without words all have fingerprint 0.  Rows with
    a NULL key get their group's smallest key, or NULL if it has none.
    """
    checkpoint_root(docs.sparkSession)
    prints = (fingerprints(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")),
                           "_text", shingle_words).select("_key", "simhash").checkpoint())
    groups = prints.groupBy("simhash").agg(F.min("_key").alias("least")).checkpoint()
    parts = connected_components(close_fingerprints(groups, distance)).withColumnRenamed("node", "simhash")
    linked = groups.join(parts, "simhash")
    joint = linked.groupBy("component").agg(F.min("least").alias("joint"))
    relabelled = linked.join(joint, "component").select("simhash", "joint")
    least = (groups.join(relabelled, "simhash", "left")
             .select("simhash", F.coalesce("joint", "least").alias("component_id")))
    # Thousands of exact copies share a fingerprint; they must not meet in one task.
    return lookup_join(prints, least, "simhash").select(F.col("_key").alias(key), "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest key.

    Rows with equal keys but different texts are told apart by their texts.
    """
    marked = docs.select("*", F.xxhash64(text).alias("_hash"))
    found = near_duplicates(marked.select(F.struct(key, "_hash").alias("_id"), text), "_id", text,
                            shingle_words, distance)
    kept = (found.where(F.col("_id") == F.col("component_id"))
            .select(F.col(f"_id.{key}").alias("_kept"), F.col("_id._hash").alias("_kept_hash")).distinct())
    return (marked.join(kept, F.col(key).eqNullSafe(F.col("_kept")) & (F.col("_hash") == F.col("_kept_hash")),
                        "left_semi")
            .dropDuplicates([key, "_hash"]).drop("_hash"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hex and its near-duplicate group."""
    found = near_duplicates(read_corpus(spark, root), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")
