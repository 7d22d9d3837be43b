"""Rearranging documents so that a model learns to fill in their middle.

A document is cut at two unit boundaries and its parts are reordered between
marks.  A unit is a word with the white space before it.  Boundaries are found
in the text's UTF-8 bytes, eight at a time: as 64-bit words, arithmetic marks
every byte that ends a unit, bit counts say how many each word has, and a search
in their running sum leads to the word, and then the byte, where a unit ends.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read_corpus, with_fields

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes examined at once, which bounds the memory for a long text.
BLOCK = 1 << 22


def _bytes(value: int) -> np.uint64:
    """A word with ``value`` in each of its eight bytes."""
    return np.uint64(value * 0x0101010101010101)


HIGH, LOW = _bytes(0x80), _bytes(0x7F)
# Added to a byte below 0x80, these reach its high bit from a tab, from the
# first character after a carriage return, or from any character but zero on.
FROM_TAB, AFTER_RETURN, FROM_ONE = _bytes(0x80 - 0x09), _bytes(0x80 - 0x0E), LOW


def unit_ends(words: np.ndarray, following: int) -> np.ndarray:
    """The high bit of each byte in ``words`` that is not white space but is followed by it.

    ``words`` holds little-endian UTF-8 and ``following`` the byte after them.
    """
    low = words & LOW
    blank = (((low + FROM_TAB) & ~(low + AFTER_RETURN)) | ~((low ^ _bytes(0x20)) + FROM_ONE)) & ~words & HIGH
    after = np.append(blank[1:], np.uint64(0x80 if following in b" \t\n\v\f\r" else 0))
    return ~blank & (blank >> np.uint64(8) | after << np.uint64(56)) & HIGH


class Units:
    """Where the units of a text end, for any number of them."""

    def __init__(self, data: bytes):
        self.size = len(data)
        # White space after the text ends its last word.
        padded = data + b" " * (-len(data) % 8)
        ends = [unit_ends(np.frombuffer(padded, "<u8", min(BLOCK, len(padded) - at) // 8, at), (padded[at + BLOCK:at + BLOCK + 1] or b" ")[0])
                for at in range(0, len(padded), BLOCK)]
        self.ends = np.concatenate(ends) if ends else np.zeros(0, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)
        self.words = int(self.before[-1]) if len(self.before) else 0
        # White space at the end of the text is a unit of its own.
        self.count = self.words + (data[-1:] in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))

    def end(self, n: int) -> int:
        """The number of bytes in the first ``n`` units."""
        if n == 0:
            return 0
        if n > self.words:
            return self.size
        at = int(np.searchsorted(self.before, n))
        marks = int(self.ends[at])
        for _ in range(n - 1 - int(self.before[at - 1] if at else 0)):
            marks &= marks - 1
        return 8 * at + (marks & -marks).bit_length() // 8


def rearrange(text: str, draws: tuple[int, int, int, int], share: int = 50,
              suffix_first: int = 80) -> tuple[str, int, str, int | None, int | None]:
    """The text to train on, its units, form and characters of prefix and middle.

    The first two ``draws`` cut the text, the third decides whether it is
    rearranged (``share`` percent), the last whether the suffix comes first
    (``suffix_first`` percent of these).  The ``plain`` form is the text itself;
    empty texts and those that contain a mark always have it.
    """
    data = text.encode("utf-8", "surrogatepass")
    units = Units(data)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= share:
        return text, units.count, "plain", None, None
    cuts = sorted(units.end(draw % (units.count + 1)) for draw in draws[:2])
    prefix, middle, suffix = (data[a:b].decode("utf-8", "surrogatepass") for a, b in zip([0, *cuts], [*cuts, None]))
    if draws[3] % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", units.count, "spm", len(prefix), len(middle)
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", units.count, "psm", len(prefix), len(middle)


def draws_of(key: str | Column, seed: int = 42) -> list[Column]:
    """Four numbers below 2^32 that depend on ``seed`` and the row's key alone; NULL counts as empty."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """``docs`` with rearranged texts and ``n, form, prefix_chars, middle_chars``.

    ``n`` counts units, the next three describe what :func:`rearrange` did; the
    lengths are NULL for the plain form.  A NULL text becomes an empty one.  Rows with equal keys are cut
    alike.  Columns of ``docs`` with the names of the new ones are replaced.
    """
    names = [text, "n", "form", "prefix_chars", "middle_chars"]

    @F.pandas_udf(f"`{text}` string, n long, form string, prefix_chars long, middle_chars long")
    def apply(texts: pd.Series, *draws: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t or "", d, share, suffix_first) for t, *d in zip(texts, *draws)]
        found = pd.DataFrame(rows, columns=names)
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return with_fields(docs, apply(F.col(text), *draws_of(key, seed)), names)


def restore(text: Column, form: Column) -> Column:
    """The original text, from its rearranged ``text`` and ``form``."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(text, start, -1), end, 1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, MIDDLE), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, MIDDLE), between(SUFFIX, PREFIX)))
            .otherwise(text))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged, with checksums of the new text and of the original rebuilt from it."""
    def checksum(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)
    made = fill_in_middle(read_corpus(spark, root).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("text")).alias("output_sha256"),
                       checksum(restore(F.col("text"), F.col("form"))).alias("restored_sha256"))
