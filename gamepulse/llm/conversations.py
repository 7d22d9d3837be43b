"""Repairing conversations that lost, repeated or mixed up turns.

A training conversation is an optional system turn and then user and assistant
in turn.  The cheapest edits that give this form are a shortest path through its
few states, one step per turn.  Turns of the same role and fault take the same
step: a matrix of costs, of which min-plus powers are kept, so a run of any
length costs a few products.  Matrices also join up the blocks into which long
conversations are cut, so no task needs a whole one in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gamepulse.llm.corpus import small_table

#: States: nothing yet, after the system, after the user, after the assistant.
STATES = range(4)
#: Where a kept turn of each role leads from a state; other roles have to change.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The role that a new or changed turn must have in each state, and where it leads.
MISSING, NEXT = "uuau", (2, 2, 3, 2)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What it costs to end in each state, and the edits for it.
END, END_EDITS = (0, 10, 5, 0), ("", "IuIa", "Ia", "")
#: Turns of one conversation that are looked at together.
BLOCK_BITS = 16
SPACES, NOT_BLANK = " \t\n\v\f\r", r"[^\x20\x09-\x0D]"


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``edit, next state, cost`` for a turn, in alphabetical order.

    ``symbol`` is ``d`` for a turn that must go, otherwise its role's initial,
    or ``x``, in upper case if it is truncated.
    """
    yield "D-", state, DELETE
    if symbol != "d":
        extra = TRUNCATED if symbol.isupper() else 0
        if state in KEPT.get(symbol.lower(), ()):
            yield "K.", KEPT[symbol.lower()][state], extra
        yield "R" + MISSING[state], NEXT[state], REROLE + extra


def _product(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one[:, :, None] + other[None]).min(axis=1)


@lru_cache(maxsize=None)
def power(symbol: str, doublings: int) -> np.ndarray:
    """The least cost between any two states over ``2 ** doublings`` turns of ``symbol``."""
    if doublings:
        half = power(symbol, doublings - 1)
        return _product(half, half)
    costs = np.full((4, 4), 1 << 40)
    for start in STATES:
        state = start
        for inserted in range(3):  # more than two in a row lead back to the same states
            for _, there, cost in _edits(symbol, state):
                costs[start, there] = min(costs[start, there], cost + inserted * INSERT)
            state = NEXT[state]
    return costs


def block_costs(symbols: str) -> np.ndarray:
    """The least cost between any two states over all turns, run by run."""
    total = np.where(np.eye(4, dtype=bool), 0, 1 << 40)
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        for doublings in range(length.bit_length()):
            if length >> doublings & 1:
                total = _product(total, power(symbol, doublings))
    return total


@lru_cache(maxsize=None)
def choices(symbol: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For one turn: the costs before it and, for each state, the cheapest edits and where they lead.

    Costs are those still to come, less the smallest of them, so long runs soon
    meet the same ones again.  Of equally cheap edits the alphabetically first count.
    """
    before = (power(symbol, 0) + np.array(after)).min(axis=1).tolist()

    def cheapest(state: int) -> tuple[str, int]:
        found = [(edit, there) for edit, there, cost in _edits(symbol, state) if cost + after[there] == before[state]]
        if before[state] == INSERT + before[NEXT[state]] and (not found or found[0][0] > "I"):
            more, there = cheapest(NEXT[state])
            return f"I{MISSING[state]}{more}", there
        return found[0]
    return tuple(b - min(before) for b in before), tuple(map(cheapest, STATES))


def unroll(symbols: str, after: list[int], starts: range = STATES) -> list[dict]:
    """The edits of every turn, joined by commas, and the last state, for each state to start from."""
    costs, steps = tuple(a - min(after) for a in after), []
    for symbol in reversed(symbols):
        costs, step = choices(symbol, costs)
        steps.append(step)
    found = []
    for state in starts:
        edits = []
        for step in reversed(steps):
            edit, state = step[state]
            edits.append(edit)
        found.append({"edits": ",".join(edits), "state": state})
    return found


@F.pandas_udf(ArrayType(LongType()))
def _costs_of(symbols: pd.Series) -> pd.Series:
    return pd.Series([block_costs(s).ravel() for s in symbols], index=symbols.index, dtype=object)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs_after(blocks: pd.Series) -> pd.Series:
    """For the blocks of each conversation, the costs still to come after each of them."""
    def after(costs: np.ndarray) -> list:
        found = [np.array(END)]
        for block in costs[:0:-1]:
            found.append((np.asarray(block).reshape(4, 4) + found[-1]).min(axis=1))
        return found[::-1]
    return pd.Series([after(b) for b in blocks], index=blocks.index, dtype=object)


@F.pandas_udf(ArrayType(StructType([StructField("edits", StringType()), StructField("state", LongType())])))
def _unrolled(symbols: pd.Series, after: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series([unroll(s, list(a), range(1) if f else STATES) for s, a, f in zip(symbols, after, first)],
                     index=symbols.index, dtype=object)


def ordered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The turns with their place ``at``, which rises within a conversation, and their ``fault``.

    Turns of equal number are ordered by role and a hash of the text; NULL comes first, and a
    NULL role or text is a space.  A turn is ``blank``, else a ``duplicate`` of
    an earlier one with its role and text, else ``truncated`` if it does not end
    with a full stop, question or exclamation mark.
    """
    order = ["conversation", "turn", "role", "text_hash"]
    known = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                         F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    placed = small_table(known.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(*order)
                         .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "placed-turns")
    # Each place occurs once, so this join stays even however often a text repeats.
    first = placed.groupBy("conversation", "role", "text_hash").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    ends = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return placed.join(first, "at", "left").select(
        "conversation", "at", "turn", "role", "text",
        F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(F.col("first").isNull(), "duplicate")
        .when(~ends.isin(".", "!", "?"), "truncated").alias("fault"))


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """``at, edits`` for each of the :func:`ordered_turns`: what to do before, with and, for the last one, after it.

    An edit is a letter and the initial of the new role: ``I`` inserts, ``R``
    changes the role, ``K.`` keeps and ``D-`` deletes.
    """
    initial = F.left("role", F.lit(1))
    symbol = F.when(initial.isin(*KEPT), initial).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "d")
              .when(F.col("fault") == "truncated", F.upper(symbol)).otherwise(symbol))
    blocks = (turns.groupBy("conversation", F.shiftright("at", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("turns"))
              .select("conversation", F.col("turns")[0]["at"].alias("start"), F.col("turns.at").alias("at"),
                      F.array_join("turns.symbol", "").alias("symbols")))
    blocks = small_table(blocks.withColumn("costs", _costs_of("symbols")), "conversation-blocks")

    # From here on a conversation is a few numbers for each of its blocks.
    listed = blocks.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("start", "costs"))).alias("b"))
    after = listed.select(F.posexplode(F.arrays_zip(F.col("b.start").alias("start"), _costs_after("b.costs").alias("after")))
                          .alias("nth", "b"), (F.size("b") - 1).alias("last")).select("b.*", "nth", "last")
    unrolled = small_table(blocks.join(after, "start").select(
        "conversation", "start", "at", (F.col("nth") == F.col("last")).alias("last"),
        _unrolled("symbols", "after", F.col("nth") == 0).alias("ways")), "conversation-edits")
    chained = (unrolled.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("start", F.col("ways.state").alias("state")))).alias("b"))
               .select(F.explode(F.aggregate(
                   "b", F.struct(F.lit(0).cast("long").alias("state"), F.array().cast("array<struct<start:long,state:long>>").alias("taken")),
                   lambda s, b: F.struct(F.get(b["state"], s["state"]).alias("state"),
                                         F.array_append(s["taken"], F.struct(b["start"].alias("start"), s["state"].alias("state"))).alias("taken")),
                   lambda s: s["taken"])).alias("b")).select("b.*"))
    way = F.get("ways", F.col("state"))
    closing = F.when(F.col("last"), F.get(F.array(*map(F.lit, END_EDITS)), way["state"])).otherwise("")
    return (unrolled.join(chained, "start").select(F.explode(F.arrays_zip(
        F.col("at"), F.split(F.concat(way["edits"], closing), ",").alias("edits"))).alias("e")).select("e.*"))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The edits that repair each conversation at the least cost, in order of ``at, nth``.

    ``edit`` is K for a turn kept as it is, R for one whose role changes, I for
    an inserted turn without text and D for a deleted one; all but the last make
    up the repaired conversation.  ``role`` and ``text`` are those after the
    edit, ``turn, given_role`` and ``fault`` describe the turn before it and are
    NULL for an inserted one.  Blank and repeated turns are always deleted.
    Further columns are left out.  Rows without a conversation form one together.
    """
    known = small_table(ordered_turns(turns, conversation, turn, role, text), "ordered-turns")
    edits = cheapest_edits(known).select("at", F.explode(F.transform(
        F.sequence(F.lit(0), (F.length("edits") / 2 - 1).cast("int")),
        lambda i: F.struct(i.alias("nth"), F.substr("edits", i * 2 + 1, F.lit(1)).alias("edit"),
                           F.substr("edits", i * 2 + 2, F.lit(1)).alias("new")))).alias("e")).select("at", "e.*")
    given = F.col("edit") != "I"
    return known.join(edits, "at").select(
        F.col("conversation").alias(conversation), "at", "nth", "edit", F.when(given, F.col("fault")).alias("fault"),
        F.when(given, F.col("turn")).alias("turn"), F.when(given, F.col("role")).alias("given_role"),
        F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(given, F.col("text")).otherwise("").alias("text"))


class Report:
    """What :func:`repair` found and did in one conversation, updated edit by edit."""

    COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    COLUMNS = [StructField(n, LongType()) for n in NUMBERS] + [
        StructField(n, StringType()) for n in ("audit", "repaired_sha256")]

    def __init__(self) -> None:
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = self.kept = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.digest = bytearray(), hashlib.sha256()

    def add(self, edit: str, fault: str | None, turn: int | None, given_role: str | None, role: str, text: str) -> None:
        self.audit += edit.encode()
        self.cost += self.COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.kept += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + given_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = given_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def report(edits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of :func:`repair`: its faults, the cost and letters of the edits, and a checksum.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles must
    not follow each other.  The checksum is over the repaired turns as
    ``role:text``, one per line.  Turns stream through in order, so only the
    letters of a conversation are held in memory.
    """
    schema = StructType([edits.schema[conversation], *Report.COLUMNS])
    columns = ["edit", "fault", "turn", "given_role", "role", "text"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = open_report = arrow = None
        for batch in batches:
            done = []
            arrow = batch.schema.field(0).type
            for key, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if open_report is None or key != current:
                    if open_report is not None:
                        done.append((current, *open_report.row()))
                    current, open_report = key, Report()
                open_report.add(*edit)
            yield _as_batch(done, schema, arrow)
        if open_report is not None:
            yield _as_batch([(current, *open_report.row())], schema, arrow)

    return (edits.repartition(conversation).sortWithinPartitions(conversation, "at", "nth")
            .select(conversation, *columns).mapInArrow(summarise, schema))


def _as_batch(rows: list[tuple], schema: StructType, key_type: pa.DataType) -> pa.RecordBatch:
    types = [key_type, *[pa.int64()] * len(Report.NUMBERS), pa.string(), pa.string()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)
