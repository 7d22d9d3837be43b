"""Repairing conversations, against a search over all edits of turns made up for these tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from gamepulse.llm import conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def search(turns):
    """``cost, letters, repaired turns`` by trying edits from the cheapest on; ``turns`` are ``role, text, fault``."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, list(out)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        options = [(5, "I", 0, r, (ROLES[r], "")) for r in "ua"]
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 2, letters + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options += [(extra, "K", 1, role[:1], (role, text)), *((1 + extra, "R", 1, r, (ROLES[r], text)) for r in "ua")]
        for price, letter, step, r, turn in options:
            if (last, r) in FOLLOWS:
                heapq.heappush(queue, (cost + price, letters + letter, i + step, r, out + (turn,)))


def test_runs_cost_and_edits_against_the_search():
    rng = random.Random(2)
    for _ in range(1500):
        symbols = "".join(rng.choice("dsuaxSUAX") * rng.choice((1, 1, 1, 4)) for _ in range(rng.randrange(1, 8)))
        turns = [(ROLES.get(c.lower(), "user"), "t", "blank" if c == "d" else "truncated" if c.isupper() else None) for c in symbols]
        cost, letters, _ = search(turns)
        way = conversations.unroll(symbols, list(conversations.END), range(1))[0]
        edits = way["edits"].replace(",", "") + conversations.END_EDITS[way["state"]]
        assert (cost, letters) == ((conversations.block_costs(symbols) + conversations.END).min(axis=1)[0], edits[::2])


def test_long_runs_take_few_products():
    assert (conversations.block_costs("u" * 1_000_000) + conversations.END).min(axis=1)[0] == 500_000


@pytest.mark.parametrize("block_bits", [16, 1])
def test_repair_and_report(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)  # one: blocks of two turns
    rng = random.Random(3)
    rows = [(None if c == 0 else c, None if rng.random() < 0.05 else t, rng.choice([*ROLES.values(), None]),
             rng.choice([None, "", " \n", "Yes.", "Cut off", f"Text {c} {t}! "]), "extra", "x")
            for c in range(30) for t in range(rng.randrange(1, 12))]
    rows += [(99, t, ("user", "assistant")[t % 2], f"Turn {t}.", "", "") for t in range(0, 600, 3)] + rows[5:8]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, edit string")
    found = {r["conv_id"]: r for r in conversations.report(conversations.repair(turns)).collect()}
    ordered = defaultdict(list)
    for r in sorted(conversations.ordered_turns(turns).collect(), key=lambda r: r["at"]):
        ordered[r["conversation"]].append(r)
    assert set(found) == set(ordered) == {r[0] for r in rows}
    for key, given in ordered.items():
        numbers = [r["turn"] for r in given]
        assert numbers == sorted(numbers, key=lambda n: (n is not None, n))
        seen = set()
        for r in given:
            text = r["text"].strip()
            fault = "blank" if not text else "duplicate" if (r["role"], r["text"]) in seen else None if text[-1] in ".!?" else "truncated"
            assert r["fault"] == fault
            seen.add((r["role"], r["text"]))
        cost, letters, repaired = search([(r["role"], r["text"], r["fault"]) for r in given])
        got = found[key]
        assert (got["cost"], got["audit"]) == (cost, letters)
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        known = {n for n in numbers if n is not None}
        assert got["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        pairs = [a["role"][0] + b["role"][0] for a, b in zip(given, given[1:])]
        assert got["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got["blank"] + got["duplicate"] + got["truncated"] == sum(r["fault"] is not None for r in given)
    assert conversations.report(conversations.repair(turns.limit(0))).collect() == []
