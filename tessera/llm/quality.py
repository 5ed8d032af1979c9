"""Quality rules for documents: counts against fixed limits, and a calibrated
classifier on hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import arrow
from tessera.llm.wordhash import BLANK, Texts, byte_values, mixed

BITS = 12  # of the hash of an n-gram, for words and characters each
MIN_WORDS, MAX_REPEATED_PERCENT, MIN_SCORE = 10, 20, 0.3
SYMBOL = np.isin(np.arange(256), [*b"#*$%&|<>"])
LINE_END = np.arange(256) == 10
WORDS, FOLDED, LINES = byte_values(BLANK), byte_values(BLANK, fold=True), byte_values(LINE_END)


def repeats(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs in its group."""
    _, at, count = np.unique(mixed(keys + groups.astype("u8")), return_inverse=True, return_counts=True)
    return count[at]


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """What the rules look at, for each text; see :func:`apply_rules`."""
    raw, n = texts.raw, len(texts.bounds) - 1
    words = texts.runs(BLANK, WORDS)
    windows, first = words.sequences(5)
    again = first[repeats(words.doc[first], windows) > 1]
    change = np.zeros(len(words.hash) + 1, "i8")
    np.add.at(change, again, 1)
    np.add.at(change, again + 5, -1)
    covered = np.cumsum(change)[:-1] > 0
    lines = texts.runs(LINE_END, LINES)
    # a line counts if it has a word: if a word starts before the next line does
    if len(lines.start):
        after = np.searchsorted(words.start, np.append(lines.start[1:], len(raw)))
        full = after > np.searchsorted(words.start, lines.start)
        key, doc = lines.hash[full], lines.doc[full]
        different = np.unique(mixed(key + doc.astype("u8")), return_index=True)[1]
        double = np.bincount(doc, minlength=n) - np.bincount(doc[different], minlength=n)
    else:
        double = np.zeros(n, "i8")
    return {"n_words": np.diff(words.bounds), "word_chars": texts.total(~BLANK[raw] & (raw & 0xC0 != 0x80)),
            "n_symbols": texts.total(SYMBOL[raw]), "n_dup_lines": double,
            "n_repeat_words": np.bincount(words.doc[covered], minlength=n)}


def grams(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Text and hashed feature of all character 3-grams, words and word pairs."""
    raw, shift = texts.raw.astype("u4"), np.uint64(64 - BITS)
    doc = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    chars = ((raw[:-2] * 0x10101 + raw[1:-1] * 0x3779B1 + raw[2:] * 0x9E3779B1) * np.uint32(0x85EBCA6B)
             >> np.uint32(32 - BITS)) if len(raw) > 2 else np.zeros(0, "u4")
    same = doc[:len(chars)] == doc[2:]
    words = texts.runs(BLANK, FOLDED)
    pairs, first = words.sequences(2)
    return [(doc[:len(chars)][same], chars[same].astype("i8")),
            (np.concatenate([words.doc, words.doc[first]]),
             (np.concatenate([words.hash, pairs]) >> shift).astype("i8") + (1 << BITS))]


@dataclass
class Model:
    """Weights of n-grams, whose shares of a text are the features, and the
    line that calibrates the sum to a probability."""

    weight: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, texts: Texts) -> np.ndarray:
        n, total = len(texts.bounds) - 1, self.bias
        for doc, feature in grams(texts):
            count = np.maximum(np.bincount(doc, minlength=n), 1)
            total = total + np.bincount(doc, self.weight[feature], minlength=n) / count
        return total

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(texts) + self.offset, -30, 30)))


def descend(x: np.ndarray, y: np.ndarray, decay: float, steps: int = 250, rate: float = 0.02) -> np.ndarray:
    """Logistic regression by gradient descent with adaptive steps; the last
    column of ``x`` isn't decayed."""
    w, m, v = np.zeros((3, x.shape[1]), x.dtype)
    free = np.append(np.ones(x.shape[1] - 1), 0).astype(x.dtype)
    y = y.astype(x.dtype)
    for step in range(1, steps + 1):
        slope = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) @ x / len(y) + decay * free * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w


def fit(texts: list[str | None], good: list[int]) -> Model:
    """Train on four fifths of the rows and calibrate on the others."""
    y, rows = np.array(good, float), len(texts)
    if rows < 10 or y.min() == y.max():  # nothing to tell apart
        return Model(np.zeros(2 << BITS), 0.0, 0.0, 20.0 if not rows or y.mean() >= 0.5 else -20.0)
    x = np.zeros((rows, (2 << BITS) + 1), "f4")
    for i, text in enumerate(texts):
        for _, feature in grams(Texts(pa.array([text], pa.string()))):
            x[i, :-1] += np.bincount(feature, minlength=2 << BITS) / max(1, len(feature))
    mean, spread = x.mean(0), x.std(0) + 1e-4
    x -= mean
    x /= spread * 50
    x[:, -1] = 1
    held = np.random.RandomState(1).permutation(rows) % 5 == 4
    w = descend(x[~held], y[~held], decay=1e-4).astype(float)
    del x
    weight = w[:-1] / spread[:-1] / 50
    model = Model(weight, float(w[-1] - weight @ mean[:-1]))
    margin = np.concatenate([model.margin(Texts(pa.array([texts[i]], pa.string()))) for i in np.flatnonzero(held)])
    if y[held].min() < y[held].max():
        scale = margin.std() + 1e-9
        line = descend(np.stack([margin / scale, np.ones(len(margin))], 1), y[held], decay=1e-3, rate=0.05)
        model.slope, model.offset = max(line[0] / scale, 1e-6), float(line[1])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list, list]:
    """Texts and labels of up to ``rows`` labelled documents, by hash of the id.
    The ids are few by that bound, so they go to the documents, not the reverse."""
    some = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").orderBy("doc_id", "text").collect()
    return [r["text"] for r in found], [r[label] for r in found]


def apply_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, min_score: float = MIN_SCORE) -> DataFrame:
    """Add the rules' counts and verdict to every document.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in five-word windows that occur twice or more.
    ``base_failed``: under 10 words, or over 20 percent of them repeated.
    ``score``: the classifier's calibrated probability of good quality.
    ``kept``: not base_failed, and a score of ``min_score`` or more.

    The classifier learns from ``sample_rows`` rows of ``labels`` (doc_id,
    quality) at most. A null text has no words. Columns of these names are
    replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*labelled_sample(docs, labels, "quality", sample_rows)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = arrow.with_fields(docs, *(T.StructField(n, T.LongType()) for n in names),
                               T.StructField("base_failed", T.BooleanType()), T.StructField("score", T.DoubleType()),
                               T.StructField("kept", T.BooleanType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrow.slices(whole, 1 << 20):
                texts = Texts(batch.column("text"))
                found, score = counts(texts), model.value.score(texts)
                failed = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                yield arrow.append(batch, **{n: pa.array(found[n].astype("i8")) for n in names},
                                   base_failed=pa.array(failed), score=pa.array(score),
                                   kept=pa.array(~failed & (score >= min_score)))
        pa.default_memory_pool().release_unused()  # the process stays for later tasks

    return docs.mapInArrow(run, schema)
