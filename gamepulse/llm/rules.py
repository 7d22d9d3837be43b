"""Quality rules whose thresholds come from an isolation forest.

Fixed rules on single counts miss texts that are odd in a combination of ways.
Each measured rate is a rule: it counts by how far a text leaves the range that
nearly all good documents keep to.  The forest splits documents at random places
along these excesses; texts that few splits set apart from all others are
anomalous.  How short a path is too short is calibrated on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import sample_per_class, with_fields
from gamepulse.llm.measures import COUNTS, RATES, corpus_with_labels, labelled_rates, measure_all, rates

RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Share of good documents that may lie beyond either end of a rule's range, and
#: bad documents per good one among those that the trees grow on.
TAIL, BAD_SHARE = 0.002, 0.05


def expected_path(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over so many rows isolates one of them."""
    n = np.maximum(np.asarray(rows, dtype=float), 2)
    return np.where(np.asarray(rows) > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0)


@dataclass(frozen=True)
class IsolationForest:
    """Trees in heap order: the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    ``feature`` is -1 at leaves, where ``value`` is the expected path length.
    """

    feature: np.ndarray
    value: np.ndarray
    normal: float
    threshold: float = 1.0

    def anomaly(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the fewer splits set the text apart."""
        paths = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(features), dtype=np.int64)
            while (inner := feature[node] >= 0).any():
                right = features[rows, np.maximum(feature[node], 0)] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            paths += value[node]
        return 2.0 ** (-paths / len(self.feature) / self.normal)


def grow_forest(features: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 0) -> IsolationForest:
    """Grow each tree on a random choice of ``rows`` rows, splitting until rows stand alone."""
    rng = np.random.default_rng(seed)
    rows = min(rows, len(features))
    depth = max(1, int(np.ceil(np.log2(max(2, rows)))))
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1)
    value = np.zeros(feature.shape)
    for tree in range(trees):
        waiting = [(0, 0, features[rng.choice(len(features), rows, replace=False)])]
        while waiting:
            node, level, part = waiting.pop()
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
            varied = np.nonzero(high > low)[0]
            if level == depth or not len(varied):
                value[tree, node] = level + expected_path(len(part))
                continue
            k = rng.choice(varied)
            feature[tree, node], value[tree, node] = k, (at := rng.uniform(low[k], high[k]))
            right = part[:, k] >= at
            waiting += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]
    return IsolationForest(feature, value, float(expected_path(rows)) or 1.0)


def best_cut(values: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The cut that misjudges the smallest share of both labels together.

    ``good`` and ``bad`` say how many documents have each of the ascending ``values``.
    """
    cuts = np.append(values[:-1] + np.diff(values) / 2, values[-1] + 1e-9)
    return float(cuts[np.argmin(1 - np.cumsum(good) / good.sum() + np.cumsum(bad) / bad.sum())])


def calibrate(forest: IsolationForest, features: np.ndarray, labels: np.ndarray) -> IsolationForest:
    """Set the threshold that misjudges the smallest share of both labels together."""
    values, place = np.unique(forest.anomaly(features), return_inverse=True)
    good, bad = (np.bincount(place[labels == q], minlength=len(values)) for q in (1, 0))
    return replace(forest, threshold=best_cut(values, good, bad)) if good.any() and bad.any() else forest


@dataclass(frozen=True)
class Rules:
    """The range of each rate and the forest that judges what lies beyond."""

    low: np.ndarray
    high: np.ndarray
    forest: IsolationForest

    def excess(self, features: np.ndarray) -> np.ndarray:
        """How far each rate lies outside its range; 0 within."""
        return np.maximum(0, features - self.high) + np.maximum(0, self.low - features)

    def anomaly(self, features: np.ndarray) -> np.ndarray:
        """The forest's verdict on the excesses, between 0 and 1."""
        return self.forest.anomaly(self.excess(features))


def fit_rules(features: np.ndarray, quality: np.ndarray, ranges: np.ndarray | None = None) -> Rules:
    """Ranges from the good documents unless given, and a forest in which bad ones are rare.

    Without good documents there is no range to leave, and nothing is anomalous.
    """
    good, bad = features[quality == 1], features[quality == 0]
    width = features.shape[1]
    if not len(good):
        return Rules(np.full(width, -np.inf), np.full(width, np.inf),
                     IsolationForest(np.full((1, 1), -1), np.ones((1, 1)), 1.0))
    rules = Rules(*(np.quantile(good, [TAIL, 1 - TAIL], axis=0) if ranges is None else ranges), None)
    common = np.concatenate((good, bad[:int(len(good) * BAD_SHARE)]))
    forest = calibrate(grow_forest(rules.excess(common)), rules.excess(features), quality)
    return Rules(rules.low, rules.high, forest)


def ranges_of(good: DataFrame) -> np.ndarray | None:
    """The lower and the upper end that nearly all rows of ``good`` keep to, for each of the ``RATES``."""
    rows = good.count()
    if not rows:
        return None
    at = np.array([TAIL, 1 - TAIL]) * (rows - 1)
    before = np.floor(at)
    shares = np.minimum(np.concatenate((before + 0.5, before + 1.5)) / rows, 1).tolist()
    found = np.array(good.agg(*[F.percentile_approx(r, shares, 100_000) for r in RATES]).first())
    return (found[:, :2] + (found[:, 2:] - found[:, :2]) * (at - before)).T


def learn_rules(docs: DataFrame, labels: DataFrame, tree_rows: int = 5000) -> Rules:
    """Fit the rules to all labelled documents outside the held-out fold.

    Ranges and threshold come from all of them.  An isolation forest grows each
    tree on a few hundred random documents, which are drawn from about
    ``tree_rows`` of each label.
    """
    known = labelled_rates(docs, labels)
    drawn = sample_per_class(known, "quality", "doc_id", tree_rows, max_classes=2).toPandas().sort_values(["doc_id", "quality", *RATES])
    rules = fit_rules(drawn[list(RATES)].to_numpy(), drawn["quality"].to_numpy(), ranges_of(known.where("quality = 1")))

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(np.round(rules.anomaly(np.column_stack(columns)), 4))
    # At most 10,001 values.
    seen = known.groupBy(anomaly(*RATES).alias("value")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).toPandas().sort_values("value")
    if not seen["good"].any() or not seen["bad"].any():
        return rules
    return replace(rules, forest=replace(rules.forest, threshold=best_cut(*(seen[c].to_numpy() for c in ("value", "good", "bad")))))


def apply_rules(docs: DataFrame, rules: Rules, text: str = "text") -> DataFrame:
    """``docs`` with its ``COUNTS``, ``anomaly``, ``base_failed`` and ``kept``.

    Texts under 50 words, or with over half of their words in repeated
    passages, fail at once; the forest judges the others.  Columns of ``docs``
    with the names of the new ones are replaced.
    """
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", anomaly double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = measure_all(texts)
        return counts.assign(anomaly=rules.anomaly(rates(counts)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_fields(docs, judge(F.col(text)), [*COUNTS, "anomaly"])
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < rules.forest.threshold)))


def documents_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs, labels = corpus_with_labels(spark, root)
    return (apply_rules(docs.select("doc_id", "text"), learn_rules(docs, labels))
            .select("doc_id", *RULES, "base_failed", "kept", "anomaly"))
