"""Counts that describe the shape of a text: words, symbols, repeated lines and passages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.corpus import in_held_out_fold, read_corpus, small_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_echoes", "n_capitals", "n_digits", "n_marks")
SYMBOLS, MARKS, SPACES = b"#*$%&|<>", b"!?;:=_{}[]\\^~", b" \t\n\v\f\r"
#: Bytes counted at once.
BLOCK = 1 << 20


def measure(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero for NULL.

    Words are runs between ASCII white space and ``word_chars`` their code
    points.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` the words inside three-word windows that occur at
    least twice, and ``n_echoes`` words equal to the one before.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    seen = np.zeros(256, dtype=np.int64)
    for start in range(0, len(data), BLOCK):
        seen += np.bincount(np.frombuffer(data, np.uint8, min(BLOCK, len(data) - start), start), minlength=256)

    def total(characters: Iterable[int]) -> int:
        return int(seen[list(characters)].sum())

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, inside = Counter(windows), bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                inside[i:i + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (len(words), len(data) - total(range(0x80, 0xC0)) - total(SPACES), total(SYMBOLS),
            len(lines) - len(set(lines)), repeated, len(lines), sum(map(eq, words, words[1:])),
            total(range(65, 91)), total(range(48, 58)), total(MARKS))


def measure_all(texts: pd.Series) -> pd.DataFrame:
    """One row of ``COUNTS`` per text."""
    return pd.DataFrame([measure(t) for t in texts], columns=list(COUNTS), dtype="int64")


def rates(counts: pd.DataFrame) -> np.ndarray:
    """What share of a text is unusual in each way, whatever its length: one row per text."""
    words, chars = counts["n_words"].clip(lower=1), counts["word_chars"].clip(lower=1)
    return np.column_stack([
        np.sqrt(counts["n_symbols"] / chars), np.sqrt(counts["n_capitals"] / chars),
        np.sqrt(counts["n_digits"] / chars), np.sqrt(counts["n_marks"] / chars),
        np.sqrt(counts["n_repeat_words"] / words), np.sqrt(counts["n_echoes"] / words),
        np.sqrt(counts["n_dup_lines"] / counts["n_lines"].clip(lower=1)),
        np.minimum(counts["word_chars"] / words, 40) / 10, np.exp(-counts["n_words"] / 50)]).astype(float)


#: Names for the columns of :func:`rates`.
RATES = ("symbols", "capitals", "digits", "marks", "repeats", "echoes", "copied_lines", "word_length", "shortness")


def labelled_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` and the ``RATES`` of every labelled document, measured once.

    Documents of the held-out fold never take part.
    """
    @F.pandas_udf(", ".join(f"{r} double" for r in RATES))
    def rated(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(rates(measure_all(texts)), columns=list(RATES))
    learned_from = ~in_held_out_fold("doc_id")
    # Texts are measured where they are; only their rates meet the labels.
    measured = docs.where(learned_from).select("doc_id", rated("text").alias("m")).select("doc_id", "m.*")
    known = labels.where(learned_from & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    return small_table(measured.join(known, "doc_id").select("doc_id", "quality", *RATES), "labelled-rates")


def corpus_with_labels(spark, root: str) -> tuple[DataFrame, DataFrame]:
    """The documents and their quality labels."""
    return read_corpus(spark, root), read_corpus(spark, root, "labels")
