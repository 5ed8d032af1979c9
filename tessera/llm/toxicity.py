"""Toxicity scores from a small recurrent network over overlapping windows.

A word enters as a few numbers: for the word itself and for each of its
beginnings of 3 to 8 bytes, how much more often toxic documents hold it. A
bidirectional gated recurrent network reads a window of words, attention pools
its states, and the highest window score is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import arrow
from tessera.llm.quality import descend, labelled_sample
from tessera.llm.wordhash import Texts, byte_values, mixed, powers

WINDOW, STRIDE = 32, 16
BEGINNINGS = range(3, 9)
HIDDEN = 8
CHUNK = 512  # windows read at a time, so that their states stay in the processor's cache
OTHER = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])
LETTERS = byte_values(OTHER, fold=True)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each run of letters, hashes of it and of its beginnings, one row
    each; a run's beginning of its full length or more is 0. And the first run
    of each text."""
    runs = texts.runs(OTHER, LETTERS)
    power, inverse = powers(len(texts.raw) + 1)
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(LETTERS[texts.raw] * power[:-1], dtype="u8")])
    blank = np.concatenate([[0], np.cumsum(OTHER[texts.raw])])
    found = [runs.hash]
    for n in BEGINNINGS:
        end = np.minimum(runs.start + n, len(texts.raw))
        part = mixed((sums[end] - sums[runs.start]) * inverse[runs.start] + np.uint64(n))
        inside = (runs.start + n <= texts.bounds[runs.doc + 1]) & (blank[end] == blank[runs.start])
        found.append(np.where(inside, part, np.uint64(0)))
    return np.stack(found), runs.bounds


class Evidence:
    """How much more often toxic documents hold a word or beginning: the log
    odds of the label among documents with it, less those among all. ``docs``
    has the different hashes of each document."""

    def __init__(self, docs: list[np.ndarray], toxic: np.ndarray, least: int = 3, prior: float = 4.0):
        keys = np.concatenate([d[d != 0] for d in docs] or [np.zeros(0, "u8")])
        label = np.repeat(toxic, [np.count_nonzero(d) for d in docs] or [0])
        self.keys, at, count = np.unique(keys, return_inverse=True, return_counts=True)
        bad, share = np.bincount(at, label, minlength=len(self.keys)), min(max(toxic.mean(), 1e-3), 0.999)
        odds = (bad + prior * share) / (count - bad + prior * (1 - share)) * (1 - share) / share
        often = count >= least
        self.keys, self.value = self.keys[often], np.log(odds[often]).astype("f4")

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(hashes.shape, "f4")
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.value[at], np.float32(0))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Both directions of the recurrent network, attention and output."""

    def __init__(self, inputs: int, seed: int = 3):
        draw, h = np.random.RandomState(seed), HIDDEN
        self.p = {k: (draw.randn(*shape) * 0.3).astype("f4") for k, shape in (
            ("Wf", (inputs + 1, 3 * h)), ("Uf", (h, 3 * h)), ("Wb", (inputs + 1, 3 * h)), ("Ub", (h, 3 * h)),
            ("a", (2 * h,)), ("o", (2 * h,)), ("c", (1,)))}

    def _read(self, x: np.ndarray, U: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each of the steps of x (steps, windows, 3 * HIDDEN)."""
        h, state = HIDDEN, np.zeros((x.shape[1], HIDDEN), "f4")
        gate, candidate = np.ascontiguousarray(U[:, :2 * h]), np.ascontiguousarray(U[:, 2 * h:])
        states = np.empty((len(x), x.shape[1], h), "f4")
        for t in range(len(x)):
            gates = sigmoid(x[t, :, :2 * h] + state @ gate)
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(x[t, :, 2 * h:] + (r * state) @ candidate)
            if keep is not None:
                keep.append((state, z, r, new))
            state = state + z * (new - state)
            states[t] = state
        return states

    def forward(self, words: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window. ``words``: inputs of all words, the last
        of them the padding; ``windows``: indexes of words (steps, windows)."""
        p = self.p
        tables = {d: np.einsum("wi,ij->wj", words, p["W" + d][:-1]) + p["W" + d][-1] for d in "fb"}
        if keep is not None or not windows.size:
            return self._windows(tables, windows, keep)
        return np.concatenate([self._windows(tables, windows[:, at:at + CHUNK])
                               for at in range(0, windows.shape[1], CHUNK)])

    def _windows(self, tables: dict[str, np.ndarray], windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        p, both = self.p, []
        for d, table in tables.items():
            steps = windows if d == "f" else windows[::-1]
            tape = None if keep is None else keep.setdefault(d, [])
            states = self._read(table[steps], p["U" + d], tape)
            both.append(states if d == "f" else states[::-1])
        states = np.concatenate(both, 2)
        energy = np.einsum("tnh,h->tn", states, p["a"])
        share = np.exp(energy - energy.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if keep is not None:
            keep |= {"states": states, "share": share, "pooled": pooled}
        return pooled @ p["o"] + p["c"]

    def gradients(self, words: np.ndarray, windows: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss, by back-propagation through time."""
        keep: dict = {}
        p, h = self.p, HIDDEN
        error = (sigmoid(self.forward(words, windows, keep)) - y) / len(y)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["o"], g["c"] = keep["pooled"].T @ error, np.array([error.sum()], "f4")
        pooled = error[:, None] * p["o"]
        states, share = keep["states"], keep["share"]
        energy = share * (np.einsum("tnh,nh->tn", states, pooled) - (keep["pooled"] * pooled).sum(1))
        g["a"] = np.einsum("tn,tnh->h", energy, states)
        above = share[:, :, None] * pooled + energy[:, :, None] * p["a"]
        for d, own in (("f", above[:, :, :h]), ("b", above[::-1, :, h:])):
            U, steps = p["U" + d], windows if d == "f" else windows[::-1]
            back = np.zeros_like(own[0])
            for t in range(len(steps) - 1, -1, -1):
                state, z, r, new = keep[d][t]
                back = back + own[t]
                dn = back * z * (1 - new ** 2)
                dr = (dn @ U[:, 2 * h:].T) * state * r * (1 - r)
                dz = back * (new - state) * z * (1 - z)
                gates = np.concatenate([dz, dr], 1)
                g["U" + d][:, :2 * h] += state.T @ gates
                g["U" + d][:, 2 * h:] += (r * state).T @ dn
                x = words[steps[t]]
                whole = np.concatenate([gates, dn], 1)
                g["W" + d][:-1] += x.T @ whole
                g["W" + d][-1] += whole.sum(0)
                back = back * (1 - z) + gates @ U[:, :2 * h].T + (dn @ U[:, 2 * h:].T) * r
        return g


def cut(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over all words of each text: indexes of words
    (WINDOW, windows), -1 beyond the text's end, and the text of each window.
    A text without words has one empty window."""
    length = np.diff(bounds)
    number = np.maximum(1, -(-(length - WINDOW) // STRIDE) + 1)
    doc = np.repeat(np.arange(len(length)), number)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    at = start + np.arange(WINDOW)[:, None]
    return np.where(at < length[doc], at + bounds[doc], -1), doc


class Model:
    """Evidence, network and the line that makes a probability of its score."""

    def __init__(self, evidence: Evidence, network: Network, slope: float = 1.0, offset: float = 0.0):
        self.evidence, self.network, self.slope, self.offset = evidence, network, slope, offset

    def inputs(self, hashes: np.ndarray) -> np.ndarray:
        """Inputs of words, each different word looked up once; then padding."""
        _, first, at = np.unique(hashes[0], return_index=True, return_inverse=True)
        found = self.evidence(hashes[:, first]).T
        return np.concatenate([found[at], np.zeros((1, len(hashes)), "f4")])

    def margin(self, texts: Texts) -> np.ndarray:
        hashes, bounds = features(texts)
        windows, doc = cut(bounds)
        score = self.network.forward(self.inputs(hashes), windows)
        return np.maximum.reduceat(score, np.flatnonzero(np.diff(doc, prepend=-1)))

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(np.clip(self.slope * self.margin(texts) + self.offset, -30, 30)).astype("f8")


def fit(texts: list[str | None], toxic: list[int], rounds: int = 3, steps: int = 120, seed: int = 3) -> Model:
    """Train on labelled documents.

    Half of them give the evidence of words, the other half trains the network
    on it. Which windows of a toxic document are toxic isn't known: in each
    round the highest one counts as such, and of the others the highest
    windows are the counter-examples.
    """
    y = np.array(toxic, "f4")
    half = np.random.RandomState(seed).permutation(len(y)) % 2 == 0
    words = [np.unique(features(Texts(pa.array([t], pa.string())))[0]) for t, h in zip(texts, half) if h]
    model = Model(Evidence(words, y[half] if words else np.zeros(1)), Network(1 + len(BEGINNINGS), seed))
    rest = np.flatnonzero(~half)
    if not len(rest) or y[rest].min() == y[rest].max():
        model.slope, model.offset = 0.0, -3.0
        return model
    found = [features(Texts(pa.array([texts[i]], pa.string())))[0] for i in rest]
    hashes, bounds = np.concatenate(found, 1), np.cumsum([0, *(f.shape[1] for f in found)])
    x, label = model.inputs(hashes), y[rest]
    windows, doc = cut(bounds)
    draw, p = np.random.RandomState(seed), model.network.p
    m, v = {k: np.zeros_like(a) for k, a in p.items()}, {k: np.zeros_like(a) for k, a in p.items()}
    score, step = x.sum(1)[windows].max(0), 0
    for _ in range(rounds):
        order = np.lexsort((-score, doc))
        top = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
        bad, clean = top[label > 0], top[label == 0]
        others = np.flatnonzero(label[doc] == 0)
        for _ in range(steps):
            step += 1
            some = np.concatenate([draw.choice(bad, 64), draw.choice(clean, 64), draw.choice(others, 128)])
            used, at = np.unique(windows[:, some], return_inverse=True)
            slopes = model.network.gradients(x[used], at.reshape(WINDOW, -1), np.repeat([1, 0], [64, 192]).astype("f4"))
            for k, g in slopes.items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g ** 2
                p[k] -= 0.01 * m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-7)
        score = model.network.forward(x, windows)
    best = np.maximum.reduceat(score, np.flatnonzero(np.diff(doc, prepend=-1))).astype("f8")
    scale = best.std() + 1e-9
    line = descend(np.stack([best / scale, np.ones(len(best))], 1), label, decay=1e-3, rate=0.05)
    model.slope, model.offset = max(line[0] / scale, 1e-6), float(line[1])
    return model


def held_out(key: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and
    ``held_out`` to every document.

    Whole texts are scored. The network learns from ``sample_rows`` rows of
    ``labels`` (doc_id, toxic) at most, none of them held out. A null or empty
    text is scored as one window without words. Columns of these names are
    replaced.
    """
    texts, toxic = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), "toxic", sample_rows)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, toxic))
    schema = arrow.with_fields(docs, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrow.slices(whole, 1 << 20):
                score = model.value.score(Texts(batch.column("text")))
                yield arrow.append(batch, score=pa.array(score), predicted=pa.array((score >= threshold).astype("i4")))

    return docs.mapInArrow(run, schema).withColumn("held_out", held_out(F.col("doc_id")))
