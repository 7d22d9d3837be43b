"""Removing repeated lines, against a plain count over rows made up for these tests."""

import random
import re
from collections import defaultdict

import pytest

from gamepulse.llm import lines

SCHEMA = "doc_id long, text string, n_lines string, runs string, hash string"


def plain(rows, min_chars, min_docs):
    """The wanted rows ``doc_id, text, n_lines, n_dropped``."""
    def keys(text):
        return [re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", re.sub("[A-Z]", lambda m: m[0].lower(), line))
                for line in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc, text in rows:
        for key in keys(text):
            holders[key].add(-1 if doc is None else doc)
    for doc, text in rows:
        given = (text or "").split("\n")
        kept = [line for line, key in zip(given, keys(text)) if not (
            len(key) >= min_chars and len(holders[key]) >= min_docs and (-1 if doc is None else doc) != max(holders[key]))]
        yield doc, text if len(kept) == len(given) else "\n".join(kept), len(given), len(given) - len(kept)


@pytest.mark.parametrize("share", [1e-4, 0.05, 1.0])
def test_repeated_lines_against_plain_counting(spark, monkeypatch, share):
    # From the second share on, some or all lines count as rare; the result must not change.
    monkeypatch.setattr(lines, "HOT_SHARE", share)
    rng = random.Random(1)
    pool = [f"{w} line {w}" for w in ("Été", "all", "MIT", "b", "menu", "x" * 30)]
    rows = [(rng.choice([None, i, i, i]), "\n".join(rng.choice(pool).swapcase() + rng.choice(["", " ", "\t\r", "\xa0"])
                                                    for _ in range(rng.randrange(9)))) for i in range(40)]
    rows += [(41, None), (42, ""), (43, " \n\t"), (44, "menu line menu\n" * 20_000), rows[3], rows[3], (rows[5][0], "All line all")]
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    found = lines.drop_repeated_lines(docs, min_chars=9, min_docs=3)
    assert found.columns == ["doc_id", "text", "n_lines", "runs", "hash", "n_dropped"]
    got = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain(rows, 9, 3), key=repr)
    assert sum(r[3] for r in got) > 50
    assert lines.drop_repeated_lines(docs.limit(0)).collect() == []


def test_only_runs_are_returned_per_document(spark):
    shared = "a sentence that three documents share"
    docs = spark.createDataFrame([(i, f"{shared}\n{shared}\nown {i}\n{shared}") for i in range(3)], "doc_id long, text string")
    got = {r["doc"]: [tuple(run) for run in r["runs"]] for r in lines.repeated_lines(docs).collect()}
    assert got == {0: [(0, 1), (3, 3)], 1: [(0, 1), (3, 3)]}
