"""Finding secrets in texts: known credential formats, and values too hard to guess.

Known formats are matched as they are.  Beyond them, whatever a text presents as
a password or key is judged by how many guesses an attacker needs: the cheapest
way to write the value as words, dates, repeats, keyboard walks and arbitrary
characters.  Placeholders such as ``password123`` are cheap, real secrets are not.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import default_tokenizer, read_corpus

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "guess")
#: Names that announce a credential, alone or at the end of a longer name, and the value after them.
ANNOUNCED = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_ -]?key)
        ["']?\s{0,4}(?:[:=]>?|\bis\b)\s{0,4}
        (?:"([^\s"]{6,})"|'([^\s']{6,})'|["']?([^\s"'<>,;]{6,}))""",
    re.ASCII | re.IGNORECASE | re.VERBOSE)
#: One of these is in every text that names a credential.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

#: Common parts of weak passwords, most frequent first.
PASSWORD_WORDS = """password admin welcome login letmein master hello dragon monkey sunshine princess football
baseball shadow superman batman iloveyou trustno secret token changeme default example sample test user
guest root pass word love summer winter spring autumn monday friday computer internet server database
company service account private public key value string none null true false your here insert replace""".split()
WORD_BITS = {w: math.log2(i + 2) for i, w in enumerate(PASSWORD_WORDS)}
#: Shorter words cost more than their letters.
SHORTEST_WORD = 3
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
DAYS_BITS = math.log2(200 * 365)
#: Guesses needed, as a power of two, from which a value counts as a secret.
HARD_TO_GUESS = 45.0


def vocabulary_bits(tokenizer_file: str) -> dict[str, float]:
    """Guesses for each whole word in a tokenizer's vocabulary, as a power of two.

    Vocabularies list their words from frequent to rare, so a word's place says
    how many words an attacker tries before it.  Those of weak passwords come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokens = json.load(f)["model"]["vocab"]
    words = [t.removesuffix("</w>") for t in sorted(tokens, key=tokens.get) if t.endswith("</w>")]
    plain = (w for w in words if len(w) >= SHORTEST_WORD and w.isascii() and w.isalpha())
    return {w: math.log2(i + 2) for i, w in enumerate(dict.fromkeys([*PASSWORD_WORDS, *plain]))}


def _character_bits(c: str) -> float:
    if c.isdigit():
        return math.log2(10)
    return math.log2(26) if c.isascii() and c.isalpha() else math.log2(33)


def _run_lengths(value: str, step: str) -> list[int]:
    """For each start, the length of the run that repeats a character or walks along ``step`` either way."""
    at = [step.find(c) for c in value]
    runs, way = [1] * len(value), None
    for i in range(len(value) - 2, -1, -1):
        if not step:
            move = 0 if value[i] == value[i + 1] else None
        else:
            move = at[i + 1] - at[i] if min(at[i], at[i + 1]) >= 0 and abs(at[i + 1] - at[i]) == 1 else None
        if move is not None:
            runs[i] = runs[i + 1] + 1 if move == way else 2
        way = move
    return runs


def guess_bits(value: str, enough: float = math.inf, words: dict[str, float] = WORD_BITS) -> float:
    """Guesses for ``value`` as a power of two, by its cheapest division into spans.

    ``least[i]`` is the cost of the first ``i`` characters.  Every span costs
    what finding it among its kind takes, and one bit for the choice of kind;
    ``words`` has the costs of words.
    Divisions that cost ``enough`` are not followed further; if all do, the
    result is infinite.
    """
    low = "".join(c.lower()[0] for c in value)
    runs = [_run_lengths(low, row) for row in ("", *KEY_ROWS)]
    least, longest = [0.0] + [math.inf] * len(value), max(map(len, words), default=0)
    for i, c in enumerate(value):
        if least[i] >= enough:
            continue
        spans = [(1, _character_bits(c))]
        for n in range(SHORTEST_WORD, min(longest, len(value) - i) + 1):
            if (word := low[i:i + n]) in words:
                spans.append((n, words[word] + 1 + (value[i:i + n] != word)))
        if found := DATE.match(value, i):
            spans.append((len(found[0]), DAYS_BITS + 1))
        for lengths in runs:
            if (n := lengths[i]) >= 3:
                spans += [(k, math.log2(len(KEY_ROWS) * 10 * k) + 1) for k in {3, n // 2, n} if k >= 3]
        for length, bits in spans:
            least[i + length] = min(least[i + length], least[i] + bits)
    return least[-1]


def find_secrets(text: str | None, hard_to_guess: float = HARD_TO_GUESS,
                 words: dict[str, float] = WORD_BITS) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each secret, in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are the known formats; ``guess`` marks
    announced values that are too hard to guess, or of which a known format
    covers only a part.
    """
    text = text or ""
    lower = text.lower()
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if any(hint in lower for hint in HINTS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
        known = list(spans)
        for m in ANNOUNCED.finditer(text):
            start, end = m.span(m.lastindex)
            near = [(a, b) for _, a, b in known if a < end and start < b]
            if not any(a <= start and end <= b for a, b in near) and (
                    near or guess_bits(text[start:end], hard_to_guess, words) >= hard_to_guess):
                spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text: str = "text", hard_to_guess: float = HARD_TO_GUESS,
                 words: dict[str, float] = WORD_BITS) -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of each secret in the whole text.

    ``words`` says how hard words are to guess, see :func:`vocabulary_bits`.
    NULL and empty texts have no secrets.  A column ``secrets`` is replaced.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, hard_to_guess, words)]
                          for t in texts], index=texts.index, dtype=object)
    return docs.withColumn("secrets", scan(F.col(text)))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(read_corpus(spark, root).select("doc_id", "text"), words=vocabulary_bits(default_tokenizer()))
    known = F.filter("secrets", lambda s: s["kind"] != "guess")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
