"""Rearranged documents, against a regular expression and their own restoration."""

import random
import re

from pyspark.sql import functions as F

from gamepulse.llm import infilling

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def test_unit_ends_against_a_regular_expression(monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK", 16)  # many blocks even in short texts
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(" \t\n\r\x0e\x08\x1caé中🎉\x89\xa0b\0!", k=rng.randrange(40)))
        found, units = UNIT.findall(text), infilling.Units(text.encode())
        assert units.count == len(found)
        for n in range(len(found) + 1):
            assert units.end(n) == len("".join(found[:n]).encode())


def test_forms_and_cuts():
    text = " one two\nthree  "
    assert infilling.rearrange(text, (1, 3, 0, 0)) == ("<S>  <P> one<M> two\nthree", 4, "spm", 4, 10)
    assert infilling.rearrange(text, (3, 1, 49, 80)) == ("<P> one<S>  <M> two\nthree", 4, "psm", 4, 10)
    assert infilling.rearrange(text, (1, 3, 50, 0)) == (text, 4, "plain", None, None)
    assert infilling.rearrange("a <M> b", (1, 3, 0, 0))[2] == infilling.rearrange("", (1, 3, 0, 0))[2] == "plain"
    assert infilling.rearrange("a", (0, 2, 0, 0)) == ("<S>a<P><M>", 1, "spm", 0, 0)


def test_every_text_can_be_restored(spark):
    texts = [None, "", " ", "x", "a <S> b", "word " * 100_000, "é 中 🎉 < P> <", *(f"some text with {i} words" for i in range(60))]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, form string, made string")
    made = infilling.fill_in_middle(docs.withColumn("original", F.coalesce("text", F.lit(""))))
    assert made.columns == ["doc_id", "text", "form", "made", "original", "n", "prefix_chars", "middle_chars"]
    rows = made.withColumn("restored", infilling.restore(F.col("text"), F.col("form"))).collect()
    assert len(rows) == len(texts) and all(r["restored"] == r["original"] for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert all(r["n"] == len(UNIT.findall(r["original"])) for r in rows)
    assert infilling.fill_in_middle(docs.limit(0)).collect() == []
