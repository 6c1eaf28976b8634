"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of UTF-8 bytes in both directions and labels every
position; a text's probabilities are the mean over all its positions.  Training
is backpropagation through time in numpy on windows of a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.llm.common import held_out, labelled_sample, slices
from songtrail.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_ROWS = 1_000  # of each language
SAMPLE_CHARS = 400
WINDOW = 64
TRAIN_WINDOW = 32
LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether the text holds a letter; signs such as ½ or ² match the pattern but are none."""
    return any(found.group().isalpha() for found in LETTER.finditer(text or ""))


def _softsign(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: bends like tanh and costs a seventh of it; its slope is (1 - |result|) ** 2."""
    x /= np.abs(x) + np.float32(1)
    return x


def _run(wx: np.ndarray, u: np.ndarray, steps: np.ndarray, keep: bool = False):
    """Hidden states of one direction, by (time, unit, sequence); steps holds byte values by (time, sequence).

    Sequences lie along the last axis, so every gate is one contiguous block.
    A gate is (1 + softsign(x)) / 2.
    """
    size = u.shape[1]
    h = np.zeros((size, steps.shape[1]), dtype=np.float32)
    out = np.empty((len(steps), *h.shape), dtype=np.float32)
    saved = []
    for t, x in enumerate(steps.astype(np.intp)):
        a = np.take(wx, x, axis=1, mode="clip")
        g = u @ h
        a[: 2 * size] += g[: 2 * size]
        gates = _softsign(a[: 2 * size])
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        z, r = gates[:size], gates[size:]
        a[2 * size :] += r * g[2 * size :]
        n = _softsign(a[2 * size :])
        if keep:
            saved.append((h, z, r, n, g[2 * size :]))
        h = n + z * (h - n)
        out[t] = h
    return out, saved


def _back(u: np.ndarray, steps: np.ndarray, saved: list, d_out: np.ndarray, d_wx: np.ndarray, d_u: np.ndarray) -> None:
    """Adds one direction's gradients, from the last step to the first."""
    size = u.shape[1]
    dh = np.zeros_like(d_out[0])
    inputs = np.empty((3 * size, *steps.shape), dtype=np.float32)
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, n, gn = saved[t]
        dh = dh + d_out[t]
        dn = dh * (1 - z) * (1 - np.abs(n)) ** 2
        slope = [0.5 * (1 - np.abs(2 * gate - 1)) ** 2 for gate in (z, r)]
        da = np.concatenate([dh * (h - n) * slope[0], dn * gn * slope[1], dn])
        dg = da.copy()
        dg[2 * size :] *= r
        inputs[:, t] = da
        d_u += dg @ h.T
        dh = dh * z + u.T @ dg
    byte = steps.reshape(-1)
    for k, row in enumerate(inputs.reshape(3 * size, -1)):
        d_wx[k] += np.bincount(byte, row, 256)


def _shares(w: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Softmax over the languages at each position."""
    p = w["out"] @ states
    p += w["bias"][:, None]
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Probability of each language at each position, by (time, language, sequence)."""
        w = self.weights
        ahead, _ = _run(w["wx1"], w["u1"], steps)
        behind, _ = _run(w["wx2"], w["u2"], steps[::-1])
        return _shares(w, np.concatenate([ahead, behind[::-1]], axis=1))

    def score(self, texts: pd.Series, block: int = 2048) -> pd.DataFrame:
        """Best language and its probability for each text; a text without letters has none."""
        raw = [(t or "").encode(errors="replace") for t in texts]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        windows = -(-sizes // WINDOW)
        padded = np.zeros(int(windows.sum()) * WINDOW, dtype=np.uint8)
        starts = np.concatenate([[0], np.cumsum(windows)[:-1]]) * WINDOW
        for r, at in zip(raw, starts, strict=True):
            padded[at : at + len(r)] = np.frombuffer(r, dtype=np.uint8)
        rows = padded.reshape(-1, WINDOW)
        filled = np.full(len(rows), WINDOW)
        some = np.flatnonzero(windows)
        filled[np.cumsum(windows)[some] - 1] = sizes[some] - (windows[some] - 1) * WINDOW
        sums = np.zeros((len(rows), len(self.languages)))
        for k in range(0, len(rows), block):
            p = self.positions(np.ascontiguousarray(rows[k : k + block].T))
            p *= (np.arange(WINDOW)[:, None] < filled[k : k + block])[:, None, :]
            sums[k : k + block] = p.sum(axis=0).T
        total = np.zeros((len(raw), len(self.languages)))
        np.add.at(total, np.repeat(np.arange(len(raw)), windows), sums)
        share = total / np.maximum(sizes, 1)[:, None]
        known = np.array([has_letter(t) for t in texts], dtype=bool)
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        best = np.where(known, share.argmax(axis=1), len(self.languages))
        score = np.where(known, share.max(axis=1), 0.0).clip(0, 1)
        return pd.DataFrame({"lang": names[best], "score": score}, index=texts.index)


def train(texts: list[str], langs: list[str], hidden: int = 8, steps: int = 300, batch: int = 128, seed: int = 5) -> LanguageModel:
    """Adam on the mean cross-entropy of all positions of random windows."""
    names = sorted(set(langs)) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    raw = [np.frombuffer(t.encode(errors="replace"), dtype=np.uint8) for t in texts]
    usable = [k for k, r in enumerate(raw) if len(r) >= 8]
    groups = [[k for k in usable if langs[k] == name] for name in names]
    w = {
        "wx1": rng.normal(0, 0.3, (3 * hidden, 256)),
        "wx2": rng.normal(0, 0.3, (3 * hidden, 256)),
        "u1": rng.normal(0, 0.3, (3 * hidden, hidden)),
        "u2": rng.normal(0, 0.3, (3 * hidden, hidden)),
        "out": rng.normal(0, 0.3, (len(names), 2 * hidden)),
        "bias": np.zeros(len(names)),
    }
    w = {k: v.astype(np.float32) for k, v in w.items()}
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    model = LanguageModel(names, w)
    present = [k for k, g in enumerate(groups) if g]
    if len(present) < 2:
        return model
    for step in range(1, steps + 1):
        target = rng.choice(present, batch)
        x = np.zeros((TRAIN_WINDOW, batch), dtype=np.uint8)
        for b, k in enumerate(target):
            r = raw[rng.choice(groups[k])]
            at = rng.integers(0, max(1, len(r) - TRAIN_WINDOW + 1))
            piece = np.resize(r[at : at + TRAIN_WINDOW], TRAIN_WINDOW)
            x[:, b] = piece
        ahead, saved1 = _run(w["wx1"], w["u1"], x, keep=True)
        behind, saved2 = _run(w["wx2"], w["u2"], x[::-1], keep=True)
        states = np.concatenate([ahead, behind[::-1]], axis=1)
        p = _shares(w, states)
        p[:, target, np.arange(batch)] -= 1
        p /= p.shape[0] * batch
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = np.tensordot(p, states, ([0, 2], [0, 2]))
        grads["bias"] = p.sum(axis=(0, 2))
        d_states = w["out"].T @ p
        _back(w["u1"], x, saved1, d_states[:, :hidden], grads["wx1"], grads["u1"])
        _back(w["u2"], x[::-1], saved2, d_states[::-1, hidden:], grads["wx2"], grads["u2"])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit(docs: DataFrame, limit: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from one random piece each of about ``limit`` texts of every language outside the held-out third."""
    sample = labelled_sample(docs, docs.where(F.col("text").isNotNull()), "lang", limit, each=True)
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(3)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS))
    rows = sample.select("doc_id", F.col("label").alias("lang"), F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    rows = rows.where("text is not null").toPandas().sort_values("doc_id")
    return train(rows.text.tolist(), rows.lang.tolist())


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the whole text's language and its score; ``und`` and 0 where it has no letter or is null."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.score(part) for part in slices(texts, 4 << 20)]
            yield pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": []})

    return predict(text)


def identify_documents(spark, root: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, root, "documents")
    model = fit(docs)
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
