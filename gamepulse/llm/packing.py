"""Packing documents into training sequences of a fixed token length.

Texts become token ids; only documents longer than a sequence are cut.  The
pieces are dealt into large groups that are packed side by side on the cluster:
best fit first, then a local search that moves and exchanges pieces between
sequences with room left, always towards fuller ones, until sequences empty.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import default_tokenizer, read_corpus
from gamepulse.llm.tokens import REMEMBERED_WORDS, pack_ids, word_tokenizer
from gamepulse.session import checkpoint_root

#: Pieces packed together.  Each group leaves one sequence partly empty at most
#: when short pieces abound, so groups of thousands lose next to nothing.
GROUP_PIECES = 20_000


def token_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", sequence_tokens: int = 2048,
                 end_id: int = 0, keep_ids: bool = True, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """``docs`` without its text but with one row per piece of it.

    ``piece`` counts from 0, ``start`` is the number of ids before it and
    ``length`` its own.  ``ids`` holds little-endian unsigned 32-bit token ids
    and ``ids_crc32`` their checksum; without ``keep_ids``, ``ids`` is NULL and
    Python passes on next to nothing.  Each document ends with ``end_id``, so an
    empty or NULL text is one piece of one token.  Columns of ``docs`` with the
    names of the new ones are replaced.  Each Python process remembers the ids
    of ``remembered_words`` words, which take about 200 bytes each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = pack_ids([end_id]), 4 * sequence_tokens

    def pieces(ids: bytes) -> list[dict]:
        parts = (ids[i:i + step] for i in range(0, len(ids), step))
        return [{"length": len(p) // 4, "ids_crc32": zlib.crc32(p), "ids": p if keep_ids else None} for p in parts]

    @F.pandas_udf("array<struct<length:long,ids_crc32:long,ids:binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        encode = word_tokenizer(definition.value, remembered_words).encode
        return pd.Series([pieces(encode(t or "") + end) for t in texts], index=texts.index, dtype=object)

    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids_crc32", "ids")]
    return (docs.select(*kept, cut(F.col(text)).alias("_pieces"))
            .select(*kept, F.posexplode("_pieces").alias("piece", "_piece"))
            .select(*kept, "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"), "_piece.*"))


class Bins:
    """Pieces in bins of equal capacity; ``place[i]`` is the bin of piece ``i``."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths.astype(np.int64), capacity
        self.place = np.zeros(len(lengths), dtype=np.int64)
        self.free = self._best_fit()

    def _best_fit(self) -> np.ndarray:
        """Place pieces from longest to shortest where the least room remains."""
        free: list[int] = []
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set while some bin has room r
        for i in np.argsort(-self.lengths, kind="stable").tolist():
            size = int(self.lengths[i])
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, b = self.capacity, len(free)
                free.append(room)
            self.place[i], free[b] = b, room - size
            if free[b]:
                by_room[free[b]].append(b)
                rooms |= 1 << free[b]
        return np.array(free, dtype=np.int64)

    def _put(self, pieces: list[int], b: int) -> None:
        for i in pieces:
            self.free[self.place[i]] += self.lengths[i]
            self.place[i] = b
            self.free[b] -= self.lengths[i]

    def _improve(self, source: int, open_pieces: np.ndarray) -> bool:
        """Fill another bin further at the expense of ``source``; False if nothing helps.

        Any step that leaves the other bin fuller than both were before raises
        the sum of squared fills.
        """
        own = open_pieces[self.place[open_pieces] == source]
        others = open_pieces[self.place[open_pieces] != source]
        if not len(others):
            return False
        rooms, fill = self.free[self.place[others]], self.capacity - self.free[source]
        shortest, pairs = int(self.lengths[others].min()), None
        for x in own[np.argsort(-self.lengths[own])].tolist():
            size = int(self.lengths[x])
            # Move: the other bin ends up fuller than this one was.
            fits = np.nonzero((rooms >= size) & (self.capacity - rooms + size > fill))[0]
            if len(fits):
                self._put([x], int(self.place[others[fits[np.argmin(rooms[fits])]]]))
                return True
            # One for one: a longer piece replaces a shorter one that then fits here.
            gain = size - self.lengths[others]
            fits = np.nonzero((gain > 0) & (gain <= rooms) & (self.capacity - rooms + gain > fill))[0]
            if len(fits):
                y = int(others[fits[np.argmin((rooms - gain)[fits])]])
                there = int(self.place[y])
                self._put([y], source)
                self._put([x], there)
                return True
            # Two for one: x replaces two neighbours by length in one bin.
            if size <= 2 * shortest:
                continue
            if pairs is None:
                pairs = others[np.lexsort((self.lengths[others], self.place[others]))]
            first, second = pairs[:-1], pairs[1:]
            gain = size - self.lengths[first] - self.lengths[second]
            room = self.free[self.place[first]]
            fits = np.nonzero((self.place[first] == self.place[second]) & (gain > 0) & (gain <= room)
                              & (self.capacity - room + gain > fill))[0]
            if len(fits):
                k = fits[np.argmin((room - gain)[fits])]
                there = int(self.place[first[k]])
                self._put([int(first[k]), int(second[k])], source)
                self._put([x], there)
                return True
        return False

    def local_search(self) -> None:
        """Improve from the emptiest bin on until no fewer bins are possible or nothing helps.

        A bin for which nothing helps is left until all others were tried; it gets
        another chance if anything changed since.  Every step raises the sum of
        squared fills, so the search ends.
        """
        fewest = -(-int(self.lengths.sum()) // self.capacity)
        stuck, changed = np.zeros(len(self.free), dtype=bool), False
        while (self.free < self.capacity).sum() > fewest:
            rooms = np.where(stuck | (self.free == self.capacity), 0, self.free)
            source = int(rooms.argmax())
            if not rooms[source]:
                if not changed:
                    return
                stuck[:], changed = False, False
            elif self._improve(source, np.nonzero(self.free[self.place] > 0)[0]):
                changed = True
            else:
                stuck[source] = True


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it for each length; bins are filled without gaps."""
    bins = Bins(lengths, capacity)
    bins.local_search()
    order = np.argsort(bins.place, kind="stable")
    ends = np.cumsum(lengths[order])
    place = bins.place[order]
    first = np.concatenate(([True], place[1:] != place[:-1]))
    before = ends - lengths[order]
    offsets = np.empty(len(lengths), dtype=np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return bins.place, offsets


def pack(pieces: DataFrame, sequence_tokens: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: few sequences, filled without gaps.

    ``length`` must be between 1 and ``sequence_tokens``.  Pieces are dealt
    evenly into groups by their row, so repeated keys do not meet in one task.
    """
    checkpoint_root(pieces.sparkSession)
    rows = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, round(rows.count() / group_pieces))
    lengths = rows.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))

    def place(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(part["length"].to_numpy(), sequence_tokens)
        return pd.DataFrame({"_row": part["_row"], "sequence_id": bins * groups + int(group[0]),
                             "offset": offsets})

    placed = lengths.groupBy("_group").applyInPandas(place, "_row long, sequence_id long, offset long")
    return rows.join(placed, "_row").drop("_row")


def pack_corpus(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 2048,
                remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Where each piece of each document lies: sequence and offset, with a checksum of its ids."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file, "text", sequence_tokens, keep_ids=False,
                          remembered_words=remembered_words)
    return pack(pieces.drop("ids"), sequence_tokens)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_corpus(read_corpus(spark, root), default_tokenizer())
