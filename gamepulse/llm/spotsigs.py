"""Fingerprints of documents from the words that follow common words.

Common words such as "the" or "und" are spread over running prose but rare in
menus, lists and advertisements.  Each one anchors a signature: a chain of the
next content words.  Texts with the same prose share most signatures whatever
surrounds it.  Common words are listed for four languages and counted in the
corpus for others.  In a text with hardly any of them every word is an anchor.

To find similar texts in a whole corpus, signature sets are partitioned by
length, as sets of very different lengths cannot be similar.  Within a length,
sets are compared only if they share one of their rarest signatures: two sets
that agree in most signatures cannot differ in all of these.

Everything here is column expressions; texts never leave Spark's engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.components import connected_components
from gamepulse.llm.corpus import read_corpus, small_table, with_next
from gamepulse.operators.joins import lookup_join
from gamepulse.session import checkpoint_root

#: Classes by hash in which signatures are counted, to tell common from rare ones.
COUNTERS = 1 << 16
#: Sets with which all others that share a rare signature are compared first.
CENTRES = 8
#: Common words of English, French, German and Spanish prose.
ANCHORS = """the a an and of to in is are was for it that on by be as at or with from
le la les un une des du et est en que pour dans au
der die das den dem ein eine und ist zu von mit für auf
el los las una y es de con por para se lo no""".split()
#: A word that makes up this share of all words in a corpus is common there, so at most 500 are.
COMMON_SHARE = 0.002
#: A text with fewer signatures than one in so many words has hardly any common words.
SPARSE = 25


def words_of(text: Column) -> Column:
    """The text's words in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """``ANCHORS`` and the most frequent words of ``docs``."""
    counts = small_table(docs.select(F.explode(words_of(F.col(text))).alias("w")).groupBy("w").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = (counts.where((F.col("count") >= COMMON_SHARE * total) & F.col("w").rlike(r"^\p{L}+$"))
             .collect())
    return sorted({*ANCHORS, *(r["w"] for r in found)})


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """The text's signatures as an array of hashes, each once.

    A signature is an anchor with the next two content words, of which the
    second may follow up to two further anchors.  The first word of a text
    counts as an anchor, so only texts without a word, NULL included, have none.
    If anchors are too rare to cover the text, all chains of three words are
    signatures.
    """
    def anchored(w: Column, i: Column, all_words: Column) -> Column:
        after = [F.get(all_words, i + k) for k in range(1, 5)]
        second = F.when(~after[1].isin(anchors), after[1]).when(~after[2].isin(anchors), after[2]).otherwise(after[3])
        return F.when((i == 0) | (w.isin(anchors) & ~after[0].isin(anchors)), F.xxhash64(w, after[0], second))

    def chains(all_words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(all_words) - 3, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(3)]))

    def chosen(all_words: Column) -> Column:
        found = F.filter(F.transform(all_words, lambda w, i: anchored(w, i, all_words)), lambda s: s.isNotNull())
        # The first word's signature says nothing about the rest, unless it is an anchor itself.
        extra = F.when(F.get(all_words, F.lit(0)).isin(anchors), 0).otherwise(1)
        return _let(found, lambda s: F.when(
            (F.size(s) - extra) * SPARSE < F.size(all_words), chains(all_words)).otherwise(s))

    return F.array_distinct(_let(words_of(text), lambda all_words: F.when(
        F.size(all_words) > 0, chosen(all_words)).otherwise(F.array().cast("array<bigint>"))))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones."""
    common = F.size(F.array_intersect(one, other))
    return _let(common, lambda n: F.coalesce(n / F.nullif(F.size(one) + F.size(other) - n, F.lit(0)), F.lit(1.0)))


def set_hash(signature_set: Column) -> Column:
    """A number that is equal for equal signature sets."""
    return F.xxhash64(F.sort_array(signature_set))


def fingerprint(hashed: Column) -> Column:
    """The fingerprint of a text, from the hash of its signatures."""
    return F.lower(F.hex(hashed))


def rarest(own: Column, counts: Column, threshold: float) -> Column:
    """The rarest signatures of a set, so many that similar sets have one of theirs in common.

    ``counts`` has the number of signatures in each of ``COUNTERS`` classes by
    hash.  A signature in a crowded class counts as common.
    """
    kept = F.size(own) - F.ceil(F.size(own) * threshold - 1e-9).cast("int") + 1
    return _let(counts, lambda numbers: F.transform(
        F.slice(F.sort_array(F.transform(own, lambda s: F.struct(
            F.get(numbers, F.pmod(s, F.lit(COUNTERS)).cast("int")).alias("n"), s.alias("s")))), 1, kept),
        lambda counted: counted["s"]))


def signature_counts(sets: DataFrame) -> DataFrame:
    """One row with ``counts``, as :func:`rarest` takes them: a list of ``COUNTERS`` numbers."""
    counted = (sets.select(F.explode("own").alias("s")).groupBy(F.pmod("s", F.lit(COUNTERS)).alias("class"))
               .count().select("class", "count"))
    every = sets.sparkSession.range(COUNTERS).select(F.col("id").alias("class"), F.lit(0).cast("long").alias("count"))
    return (counted.union(every).groupBy("class").agg(F.sum("count").alias("count"))
            .agg(F.sort_array(F.collect_list(F.struct("class", "count"))).alias("c"))
            .select(F.transform("c", lambda c: c["count"]).alias("counts")))


def parity(own: Column) -> Column:
    """64 bits, each set if an odd number of the signatures fall on it."""
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(s, F.lit(64)).cast("int"))))


def _can_match(one: Column, other: Column, threshold: float) -> Column:
    """Whether two sets can be similar if the signature at these places is the first they share.

    ``place`` counts the rarer signatures before it, none of which they share then.
    Each bit in which their ``parity`` differs is a signature that only one of them has.
    """
    both = one["length"] + other["length"]
    left = F.least(one["length"] - one["place"], other["length"] - other["place"])
    return ((left >= both * (threshold / (1 + threshold)) - 1e-6)
            & (F.bit_count(one["parity"].bitwiseXOR(other["parity"])) <= both * ((1 - threshold) / (1 + threshold)) + 1e-6))


def _by_hash(sets: DataFrame) -> DataFrame:
    """``sets`` dealt out by hash and kept so, which spares joins on it from moving all sets again."""
    spark = sets.sparkSession
    checkpoint_root(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # A checkpoint of an adaptive plan does not know how its rows are dealt out.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return sets.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "hashed").checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are at least ``threshold`` similar.

    ``sets`` stay where :func:`_by_hash` put them; only those that are an end of a pair are moved.
    """
    pairs = small_table(pairs, "signature-pairs")
    one, other = (sets.select(F.col("hashed").alias(c), F.col("own").alias(f"own_{c}")) for c in "ab")
    sizes = F.size("own_a"), F.size("own_b")
    # Large groups have the same few sets as b in most pairs.
    return (lookup_join(pairs, other, "b").join(one, "a")
            .where(F.when(F.least(*sizes) >= threshold * F.greatest(*sizes),
                          likeness(F.col("own_a"), F.col("own_b")) >= threshold)).select("a", "b"))


def similar_sets(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``hashed, similar``: the smallest hash that each set reaches through similar sets.

    ``sets`` has one row per set ``own`` with its hash ``hashed``.  Sets without
    a similar one are left out, and so are empty ones.  Sets meet if they are of
    similar length and share one of their rarest signatures.  All that meet at
    one are first compared with a few of them; only sets that this leaves
    unconnected are then compared with each other, so large groups of similar
    sets are cheap.
    """
    sets = _by_hash(sets)
    counts = small_table(signature_counts(sets), "signature-counts")
    # The parity is made before the signatures become rows, once per set.
    listed = sets.where(F.size("own") > 0).withColumns({"counts": counts.scalar(), "parity": parity(F.col("own"))}).select(
        "hashed", "parity", F.size("own").alias("length"),
        F.posexplode(rarest(F.col("own"), F.col("counts"), threshold)).alias("place", "s"))
    # Few of them occur twice; knowing these first spares moving all others again.
    shared = small_table(listed.groupBy("s").count().where("count > 1").select("s"), "shared-signatures")
    length_class = F.floor(F.log("length") / F.log(F.lit(1 / threshold)))
    # Edits make rare signatures that no other set has.  The sets with the fewest of
    # these are closest to what copies have in common, so others are compared with them.
    met = small_table(
        listed.join(shared, "s").withColumn("typical", F.count("s").over(Window.partitionBy("hashed")))
        .select(F.struct("typical", "hashed", "length", "place", "parity").alias("one"), F.explode(F.array(
            F.xxhash64("s", length_class), F.xxhash64("s", length_class + 1))).alias("part")), "signature-parts")
    by_rank = Window.partitionBy("part").orderBy(F.desc("one"))
    centres = (met.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= CENTRES)
               .select("part", F.col("one").alias("other")))
    stars = (met.join(centres, "part")
             .where((F.col("one") < F.col("other")) & _can_match(F.col("one"), F.col("other"), threshold))
             .select(F.col("one.hashed").alias("a"), F.col("other.hashed").alias("b")).distinct())
    links = _similar(stars, sets, threshold).checkpoint()
    known = met.select("part", "one", F.col("one.hashed").alias("node")).join(
        connected_components(links), "node", "left").select("part", "one", F.coalesce("component", "node").alias("group"))
    apart = known.groupBy("part").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    known = small_table(known.join(apart.select("part", "least"), "part"), "unconnected-parts")
    others = known.where("group > least").select("part", F.col("one").alias("other"), F.col("group").alias("other_group"))
    pairs = (others.join(known, "part")
             .where((F.col("other_group") > F.col("group")) & _can_match(F.col("one"), F.col("other"), threshold))
             .select(F.col("other.hashed").alias("a"), F.col("one.hashed").alias("b")).distinct())
    links = links.union(_similar(pairs, sets, threshold))
    return connected_components(links).select(F.col("node").alias("hashed"), F.col("component").alias("similar"))


def with_similar(signed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``signed`` with ``similar``, which is equal for rows connected through similar sets.

    ``signed`` has each text's signatures as ``own`` and their hash as ``hashed``.
    """
    found = similar_sets(signed.select("hashed", "own").dropDuplicates(["hashed"]), threshold)
    return (lookup_join(signed.drop("own"), found, "hashed")
            .withColumn("similar", F.coalesce("similar", "hashed")))


def fingerprints_under_edits(spark: SparkSession, root: str) -> DataFrame:
    """How each document's fingerprint holds when its last quarter is replaced.

    The replacement is the beginning of the document with the next id.
    ``similar`` is a fingerprint common to all documents that are connected
    through texts with at least 0.8 of their signatures in common.
    """
    docs = read_corpus(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    anchors = common_words(docs)
    rows, window = with_next(docs, "doc_id")
    size = F.length("text")
    replaced = F.floor(size / 4).cast("int")
    edited = F.concat(F.left("text", size - replaced), F.left(F.lead("text").over(window), replaced))
    signed = rows.withColumn("edited", edited).select(
        "doc_id", "text", "_block", "_borrowed", size.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        signatures(F.col("text"), anchors).alias("own"), signatures(F.col("edited"), anchors).alias("after"))
    compared = small_table(
        signed.withColumn("next", F.lead("own").over(window)).where(~F.col("_borrowed"))
        .select("doc_id", "n_chars", "edited_sha256", "own", set_hash(F.col("own")).alias("hashed"),
                fingerprint(set_hash(F.col("after"))).alias("edited_fingerprint"),
                likeness(F.col("own"), F.col("after")).alias("near_edited"),
                likeness(F.col("own"), F.col("next")).alias("near_next")), "signatures")
    return with_similar(compared).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("hashed")).alias("fingerprint"),
        "edited_fingerprint", "near_edited", "near_next", fingerprint(F.col("similar")).alias("similar"))
