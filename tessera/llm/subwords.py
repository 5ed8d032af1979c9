"""A quality classifier on learned vectors of words and parts of words.

Words, pairs of words and the 3- to 5-letter parts of words, with the blanks
around them, are hashed to rows of one table of vectors; all pairs of equal
words share a row, so that repetition counts whatever the word. A document is
the mean of its vectors, and a softmax layer judges it. Both are trained together by
stochastic gradient descent. The layer is linear, so for scoring each vector is
multiplied with it beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import arrow
from tessera.llm.quality import labelled_sample
from tessera.llm.toxicity import held_out
from tessera.llm.wordhash import BLANK, Texts, byte_values

BITS, DIMS = 15, 10  # of the hash, and of the vectors
PARTS = (3, 4, 5)  # bytes in a part of a word
ALWAYS, REPEATED = 0, 1  # rows for what every text has, and for pairs of equal words
LETTER = np.where(BLANK, 32, np.arange(256)).astype("u4")
WORDS = byte_values(BLANK)


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and table row of every feature, in several pieces."""
    n, shift = len(texts.bounds) - 1, np.uint64(64 - BITS)
    yield np.arange(n), np.full(n, ALWAYS)
    words = texts.runs(BLANK, WORDS)
    pairs, first = words.sequences(2)
    yield words.doc, (words.hash >> shift).astype("i8")
    again = words.hash[first] == words.hash[first + 1] if len(first) else first > 0
    yield words.doc[first], np.where(again, REPEATED, (pairs >> shift).astype("i8"))
    letter = LETTER[texts.raw]
    doc = np.repeat(np.arange(n, dtype="i4"), np.diff(texts.bounds))
    inside = np.append(0, np.cumsum(letter != 32, dtype="i4"))
    total = letter
    for size in range(2, PARTS[-1] + 1):
        total = total[:-1] * np.uint32(0x01000193) + letter[size - 1:]
        if size in PARTS and len(total):
            at = np.flatnonzero((inside[size - 1:len(total) + size - 1] - inside[1:len(total) + 1] == size - 2)
                                & (doc[:len(total)] == doc[size - 1:]))
            part = total[at]
            yield doc[at], ((part ^ part >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)).astype("i8")


class Model:
    """What each row of the table adds to the odds of good quality."""

    def __init__(self, vectors: np.ndarray, layer: np.ndarray):
        self.weight = (vectors @ (layer[:, 1] - layer[:, 0])).astype("f8")

    def score(self, texts: Texts) -> np.ndarray:
        n = len(texts.bounds) - 1
        total, count = np.zeros(n), np.zeros(n)
        for doc, row in features(texts):
            total += np.bincount(doc, self.weight[row], minlength=n)
            count += np.bincount(doc, minlength=n)
        return 1 / (1 + np.exp(-np.clip(total / count, -30, 30)))


def fit(texts: list[str | None], good: list[int], passes: int = 6, rate: float = 3.0, seed: int = 7) -> Model:
    """Train vectors and layer, one document at a time."""
    documents = []
    for text in texts:
        count = sum(np.bincount(row, minlength=1 << BITS) for _, row in features(Texts(pa.array([text], pa.string()))))
        rows = np.flatnonzero(count)
        documents.append((rows, (count[rows] / count.sum()).astype("f4")))
    draw = np.random.RandomState(seed)
    vectors = draw.uniform(-1 / DIMS, 1 / DIMS, (1 << BITS, DIMS)).astype("f4")
    layer = np.zeros((DIMS, 2), "f4")
    steps = passes * len(documents)
    for step, at in enumerate(i for _ in range(passes) for i in draw.permutation(len(documents))):
        rows, share = documents[at]
        mean = share @ vectors[rows]
        odds = np.exp(mean @ layer - (mean @ layer).max())
        error = odds / odds.sum()
        error[good[at]] -= 1
        error *= rate * (1 - step / steps)
        vectors[rows] -= np.outer(share, layer @ error)
        layer -= np.outer(mean, error)
    return Model(vectors, layer)


def classify_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, the probability of good quality), ``predicted``
    (1 from ``threshold`` on) and ``held_out`` to every document.

    Whole texts are scored. The model learns from ``sample_rows`` rows of
    ``labels`` (doc_id, quality) at most, none of them held out. A null or empty
    text has only the feature that every text has; without labels all scores
    are 0.5. Columns of these names are replaced.
    """
    sample = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), "quality", sample_rows)
    model = docs.sparkSession.sparkContext.broadcast(fit(*sample))
    schema = arrow.with_fields(docs, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrow.slices(whole, 1 << 20):
                score = model.value.score(Texts(batch.column("text")))
                yield arrow.append(batch, score=pa.array(score), predicted=pa.array((score >= threshold).astype("i4")))

    return docs.mapInArrow(run, schema).withColumn("held_out", held_out(F.col("doc_id")))
