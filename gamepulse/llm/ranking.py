"""Document quality from preferences: which of two documents is the better one?

Every pair of a good and a bad labelled document is a preference.  A
Bradley-Terry model gives each document a strength, linear in the measured
shape of its text, so that the better one of a pair likely has the higher
strength.  Strengths are comparable across the corpus; the cut between good and
bad lies at the quantile that the labels' shares suggest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import in_held_out_fold
from gamepulse.llm.measures import RATES, corpus_with_labels, labelled_rates, measure_all, rates

CUT = 0.7


@dataclass(frozen=True)
class QualityRanking:
    """Strength is ``rates @ weights``; ``threshold`` is the strength of a score of 0.7."""

    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 that rise with the strength."""
        above = np.clip(features @ self.weights - self.threshold, -500, 500)
        return 1 / (1 + np.exp(-above) * (1 - CUT) / CUT)


#: Bins per unit of strength, and the strength beyond which all share a bin.
FINE, FAR = 16, 64


def sums_by_strength(known: DataFrame, inputs: list[Column], weights: np.ndarray) -> dict[int, tuple[np.ndarray, ...]]:
    """Per label: number, sum and sum of products of the inputs of all documents of about the same strength."""
    size = len(inputs)
    rows = known.select("quality", *[x.alias(f"x{i}") for i, x in enumerate(inputs)])
    strength = sum((F.col(f"x{i}") * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    place = F.floor(F.greatest(F.lit(-FAR), F.least(F.lit(FAR), strength)) * FINE)
    upper = np.triu_indices(size)
    # At most 2 * FAR * FINE + 1 rows per label, whatever the size of the corpus.
    table = rows.groupBy("quality", place.alias("place")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(f"x{i}") for i in range(size)]).alias("x"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in zip(*upper)]).alias("xx")).orderBy("quality", "place").collect()
    found = {}
    for label in (0, 1):
        part = [r for r in table if r["quality"] == label]
        products = np.zeros((len(part), size, size))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = [r["xx"] for r in part]
        found[label] = np.array([r["n"] for r in part], dtype=float), np.array([r["x"] for r in part]), products
    return found


def preference_loss(sums: dict[int, tuple[np.ndarray, ...]], weights: np.ndarray,
                    decay: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad document, its slope and its curvature."""
    (n_bad, x_bad, xx_bad), (n_good, x_good, xx_good) = sums[0], sums[1]
    lead = np.subtract.outer(x_good @ weights / n_good, x_bad @ weights / n_bad)
    doubt = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
    spread, pairs = doubt * (1 - doubt), n_good.sum() * n_bad.sum()
    loss = n_good @ np.logaddexp(0, -lead) @ n_bad / pairs + decay / 2 * weights @ weights
    slope = (n_good @ doubt @ x_bad - doubt @ n_bad @ x_good) / pairs + decay * weights
    mixed = x_good.T @ spread @ x_bad
    curve = (np.tensordot(spread @ n_bad, xx_good, 1) + np.tensordot(n_good @ spread, xx_bad, 1) - mixed - mixed.T) / pairs
    return float(loss), slope, curve + decay * np.eye(len(weights))


def learn_ranking(known: DataFrame, steps: int = 30, decay: float = 1e-3) -> QualityRanking:
    """Fit the strengths to the preferences between all good and all bad documents in ``known``.

    Each pair adds the logistic loss of its difference in rates.  Documents of
    about the same strength are summed up by Spark, so every pair counts without
    being formed.  Without documents of both labels nothing can be preferred and
    all score 0.7.
    """
    known = known.where(F.col("quality").isin(0, 1))
    seen = known.agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good"),
                     *[f(r).alias(f"{f.__name__}_{r}") for r in RATES for f in (F.avg, F.stddev_pop)]).first()
    if not seen["good"] or not seen["bad"]:
        return QualityRanking(np.zeros(len(RATES)), 0.0)
    scale = np.array([seen[f"stddev_pop_{r}"] for r in RATES]) + 1e-3
    inputs = [(F.col(r) - seen[f"avg_{r}"]) / float(width) for r, width in zip(RATES, scale)]
    weights, best, step = np.zeros(len(RATES)), (np.inf, None), np.zeros(len(RATES))
    for _ in range(steps):
        loss, slope, curve = preference_loss(sums_by_strength(known, inputs, weights), weights, decay)
        if loss < best[0]:
            best, step = (loss, weights), -np.linalg.solve(curve, slope)
        else:
            step = step / 2
        if np.abs(step).max() < 1e-3:
            break
        weights = best[1] + step
    # Sums differ in their last digits with the order of the rows.
    weights = np.round(best[1] / scale, 6)
    strength = sum((F.col(r) * float(w) for r, w in zip(RATES, weights)), F.lit(0.0))
    # The last of as many documents as are bad, and the next one.
    shares = [(seen["bad"] + half) / (seen["bad"] + seen["good"]) for half in (-0.5, 0.5)]
    return QualityRanking(weights, float(np.mean(known.agg(F.percentile_approx(strength, shares, 100_000)).first()[0])))


def score_quality(docs: DataFrame, ranking: QualityRanking, text: str = "text") -> DataFrame:
    """``docs`` with the ``score`` of each whole text; NULL counts as empty.

    A column ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(rates(measure_all(texts))))
    return docs.withColumn("score", score(F.col(text)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityRanking:
    """Learn from all labelled documents outside the held-out fold."""
    return learn_ranking(labelled_rates(docs, labels))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs, labels = corpus_with_labels(spark, root)
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return scored.select("doc_id", F.coalesce(in_held_out_fold("doc_id"), F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
