"""Language identification by a small recurrent network over bytes.

A gated recurrent unit reads a text's bytes forwards and another one backwards;
at every byte their two states together give the chance of each language.  A
document's language is the one with the highest mean chance over all its bytes.
The network reads windows of a fixed length side by side, so its time and memory
per byte do not depend on how long a text is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import in_held_out_fold, read_corpus, sample_per_class, with_fields

WINDOW, HIDDEN = 64, 6
#: Windows that the network reads at once.
BATCH = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, computed in place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    raised = np.exp(x - x.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


class GatedUnit:
    """One direction.  ``table`` holds what each byte adds to the three gates.

    Arrays hold one row per unit and one column per window, which numpy
    processes fastest.
    """

    def __init__(self, rng: np.random.Generator):
        self.table = rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
        self.loop = rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def forward(self, steps: np.ndarray, memory: list | None = None) -> np.ndarray:
        """States (time, unit, window) after each step; ``memory`` gets what the way back needs."""
        state = np.zeros((HIDDEN, steps.shape[1]), np.float32)
        states = np.empty((len(steps), *state.shape), np.float32)
        for t, codes in enumerate(steps):
            given, kept = self.table.take(codes, axis=1), self.loop @ state
            gates = _sigmoid(given[:2 * HIDDEN] + kept[:2 * HIDDEN])
            reset, update = gates[:HIDDEN], gates[HIDDEN:]
            fresh = 2 * _sigmoid(2 * (given[2 * HIDDEN:] + reset * kept[2 * HIDDEN:])) - 1
            if memory is not None:
                memory.append((state, kept[2 * HIDDEN:], reset, update, fresh))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    def backward(self, steps: np.ndarray, memory: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``table`` and ``loop``, given those of the states, back through time."""
        d_table, d_loop = np.zeros_like(self.table.T), np.zeros_like(self.loop)
        d_state = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            before, kept, reset, update, fresh = memory[t]
            d_state = d_state + slopes[t]
            d_fresh = d_state * (1 - update) * (1 - fresh ** 2)
            d_update = d_state * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * kept * reset * (1 - reset)
            d_kept = np.concatenate((d_reset, d_update, d_fresh * reset))
            np.add.at(d_table, steps[t], np.concatenate((d_reset, d_update, d_fresh)).T)
            d_loop += d_kept @ before.T
            d_state = d_state * update + self.loop.T @ d_kept
        return d_table.T, d_loop


class LanguageNetwork:
    """Two directions and the layer that turns their states into languages."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = GatedUnit(rng), GatedUnit(rng)
        self.out = rng.normal(0, 0.3, (len(languages), 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def chances(self, steps: np.ndarray) -> np.ndarray:
        """The chance of each language (second axis) at each step of each window."""
        return _softmax(self.out[:, :HIDDEN] @ self.ahead.forward(steps)
                        + self.out[:, HIDDEN:] @ self.back.forward(steps[::-1])[::-1] + self.bias)

    def gradients(self, steps: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss over all steps; ``wanted`` is each window's language."""
        memory, reverse = [], []
        states = np.concatenate((self.ahead.forward(steps, memory),
                                 self.back.forward(steps[::-1], reverse)[::-1]), axis=1)
        slopes = _softmax(self.out @ states + self.bias)
        slopes[:, wanted, np.arange(len(wanted))] -= 1
        slopes /= steps.size
        d_states = self.out.T @ slopes
        return [*self.ahead.backward(steps, memory, d_states[:, :HIDDEN]),
                *self.back.backward(steps[::-1], reverse, d_states[::-1, HIDDEN:]),
                np.tensordot(slopes, states, ((0, 2), (0, 2))), slopes.sum(axis=(0, 2))[:, None]]

    def train(self, windows: np.ndarray, wanted: np.ndarray, rounds: int = 250, size: int = 128,
              rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches with as many windows of each language."""
        rng = np.random.default_rng(seed)
        weights = [self.ahead.table, self.ahead.loop, self.back.table, self.back.loop, self.out, self.bias]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        by_language = [np.nonzero(wanted == k)[0] for k in range(len(self.languages))]
        for turn in range(1, rounds + 1):
            chosen = np.array([rng.choice(by_language[i % len(by_language)]) for i in range(turn * size, (turn + 1) * size)])
            for w, g, m, v in zip(weights, self.gradients(windows[chosen].T, wanted[chosen]), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)

    def identify(self, texts: list[str]) -> np.ndarray:
        """Each text's chance of each language: the mean over all of its bytes."""
        data = [t.encode("utf-8", "surrogatepass") or b" " for t in texts]
        windows = np.array([-(-len(d) // WINDOW) for d in data])
        total = np.zeros((len(texts), len(self.languages)))
        codes = np.frombuffer(b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, windows)), np.uint8)
        codes, owner = codes.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), windows)
        for start in range(0, len(codes), BATCH):
            steps = np.ascontiguousarray(codes[start:start + BATCH].T)
            pooled = (self.chances(steps) * (steps > 0)[:, None]).sum(axis=0)
            np.add.at(total, owner[start:start + BATCH], pooled.T)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def as_windows(texts: list[str]) -> np.ndarray:
    """The first window of each text, as byte codes."""
    return np.stack([np.frombuffer(t.encode("utf-8", "surrogatepass")[:WINDOW].ljust(WINDOW, b" "), np.uint8)
                     for t in texts])


def learn_languages(docs: DataFrame, per_language: int = 400, windows: int = 8,
                    max_languages: int = 500) -> LanguageNetwork | None:
    """Train on ``windows`` passages from about ``per_language`` documents of each language.

    The passages lie evenly over the whole texts and never come from the held-out
    fold.  Every language is learned; more than ``max_languages`` are an error, as
    the sample is held in memory.  Returns None if there is nothing to learn from.
    """
    known = docs.where(~in_held_out_fold("doc_id") & (F.length("text") > 0)).select("doc_id", "lang", "text")
    chosen = sample_per_class(known, "lang", "doc_id", per_language, max_languages)
    at = F.expr(f"transform(sequence(0, {windows - 1}), "
                f"i -> substring(text, cast(1 + i * length(text) / {windows} as int), {WINDOW}))")
    rows = chosen.select("lang", F.explode(at).alias("passage")).orderBy("lang", "passage").collect()
    if not rows:
        return None
    network = LanguageNetwork(sorted({r["lang"] for r in rows}))
    number = {lang: i for i, lang in enumerate(network.languages)}
    network.train(as_windows([r["passage"] for r in rows]), np.array([number[r["lang"]] for r in rows]),
                  rounds=max(250, 15 * len(number)))
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``, the pooled chance.

    A NULL text or one without a letter is ``und`` with score 0.  Columns of
    ``docs`` with these names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=texts.index)
        lettered = texts[[network is not None and any(map(str.isalpha, t or "")) for t in texts]]
        if len(lettered):
            chances = network.identify(lettered.tolist())
            found.loc[lettered.index, "lang_pred"] = [network.languages[k] for k in chances.argmax(axis=1)]
            found.loc[lettered.index, "score"] = chances.max(axis=1)
        return found
    return with_fields(docs, identify(F.col(text)), ["lang_pred", "score"])


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    docs = read_corpus(spark, root)
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", F.coalesce(in_held_out_fold("doc_id"), F.lit(False)).alias("held_out"),
                        "lang_pred", "score")
