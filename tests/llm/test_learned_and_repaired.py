"""Clustering, conversation repair and the quality classifier against plain
versions, on rows made up for the tests."""

import hashlib
import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import clustering, dialogue, subwords
from tessera.llm.wordhash import Texts


def plain_clusters(rows, k, rounds, dims, scale, seed):
    """Measure every distance in every round."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        found = [(place(v)[1], v) for _, v in kept]
        for j in range(len(centroids)):
            members = [v for c, v in found if c == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return [(i, place(v)[1], place(v)[0]) for i, v in kept], centroids


@pytest.mark.parametrize("k, rounds, dims", [(5, 6, 3), (16, 3, 4), (60, 2, 2)])
def test_clusters_equal_measuring_everything(spark, k, rounds, dims):
    draw = np.random.RandomState(k)
    rows = [(i, draw.normal(i % 7, 0.3, dims).tolist()) for i in range(300)]
    odd = [(1, rows[0][1]), (1, rows[0][1]), (None, [0.0] * dims), (2, None), (3, []), (4, [1.0]), (5, [None] * dims),
           (6, [float("nan")] * dims), (7, [float("inf")] * dims), (8, [-0.01] * dims)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string")
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows + odd]
    want, centroids = plain_clusters(single, k, rounds, dims, 64, 1)
    assigned, found = clustering.cluster_vectors(vectors, k=k, rounds=rounds, dims=dims)
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert found.tolist() == centroids
    assert sorted(map(tuple, assigned.collect()), key=key) == sorted(want, key=key)
    described = clustering.describe_clusters(assigned, found).collect()
    assert len(described) == len(want) and {r["inertia"] for r in described} == {sum(d for *_, d in want)}
    for r in described:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assigned, found = clustering.cluster_vectors(vectors, k=16, rounds=2, dims=2)
    assert len(found) == 2 and sorted(r["distance"] for r in assigned.collect()) == [0, 0]
    assert clustering.describe_clusters(*clustering.cluster_vectors(vectors.limit(0), dims=2)).count() == 0


def test_bounds_rule_centroids_out():
    vectors = np.array([[0, 0], [1000, 0]])
    history = np.array([[[0, 0], [1000, 0]], [[300, 0], [1000, 0]], [[2, 0], [1000, 0]]])  # moves away and returns
    *_, bounds, measured = clustering.nearest(vectors, np.zeros(2, int), np.zeros((2, 2), int), np.zeros((2, 2), int), history[:1])
    cluster, distance, bounds, measured = clustering.nearest(vectors, np.array([0, 1]), bounds, measured, history)
    assert cluster.tolist() == [0, 1] and distance.tolist() == [4, 0]
    assert measured.tolist() == [[2, 0], [0, 2]]  # only the own centroid was measured again


def every_repair(rows):
    """Cheapest edits of rows by trying all of them, with up to two turns
    inserted at each place; roles of changed and inserted turns are tried too."""
    gaps = [("", 0, "")] + [(r, 2 * len(r), "I" * len(r)) for r in ("u", "a", "ua", "au")]
    options = []
    for initial, fault in rows:
        found = [("", 3, "D")]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            found += [("u", 2 + extra, "R"), ("a", 2 + extra, "R"), (initial or "?", int(extra), "K")]
        options += [gaps, found]
    for choice in itertools.product(*options, gaps):
        roles = "".join(c[0] for c in choice)
        pairs = roles[1:] if roles.startswith("s") else roles
        if not roles or pairs and pairs == "ua" * (len(pairs) // 2):
            yield sum(c[1] for c in choice), "".join(c[2] for c in choice)


def test_repairs_are_the_cheapest():
    kinds = [(i, f) for i in ("s", "u", "a", "t") for f in ("", "truncated")] + [("u", "blank"), ("a", "duplicate")]
    for n in (0, 1, 2):
        for rows in itertools.product(kinds, repeat=n):
            assert dialogue.cheapest_edits([*rows]) == min(every_repair(rows))
    draw = np.random.RandomState(4)
    for _ in range(25):
        rows = [kinds[i] for i in draw.randint(0, len(kinds), 3)]
        assert dialogue.cheapest_edits(rows) == min(every_repair(rows))


def test_conversations_are_repaired(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Well"),
            (2, None, "user", "A."), (2, 3, "user", "B."), (3, 0, "user", None), (4, 0, None, "x."), (None, 7, "assistant", "n.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id long")
    repairs = dialogue.repair_conversations(turns, every)
    found = {r["conv_id"]: r for r in repairs.collect()}
    assert len(found) == 6 == repairs.count()
    assert [*found[1]][1:8] == [2, 0, 1, 1, 1, 4, "KKDK"]
    assert [*found[2]][1:8] == [0, 0, 0, 0, 1, 2, "KR"] and found[2]["repaired"][1]["role"] == "assistant"
    assert [*found[3]][1:8] == [0, 1, 0, 0, 0, 3, "D"] and found[3]["repaired"] == []
    assert [*found[4]][1:8] == [0, 0, 0, 0, 0, 3, "D"]
    assert [*found[5]][1:8] == [0, 0, 0, 0, 0, 0, ""]
    assert found[None]["audit"] == "IK" and [t["text"] for t in found[None]["repaired"]] == ["", "n."]
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in dialogue.digest_repairs(repairs).collect()}
    assert hashes[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Well").hexdigest()
    assert hashes[5] == hashlib.sha256(b"").hexdigest()


def test_long_conversations_are_repaired():
    cost, edits = dialogue.cheapest_edits([("u", ""), ("a", "")] * 20000 + [("u", "")])
    assert (cost, edits) == (2, "K" * 40001 + "I")


def test_quality_is_learned_and_repetition_counts(spark):
    draw = np.random.RandomState(3)
    words = [bytes(draw.randint(97, 123, 5).tolist()).decode() for _ in range(500)]

    def text(bad):
        chosen = [words[i] for i in draw.randint(0, 500, draw.randint(15, 90))]
        return " ".join(chosen if not bad else [chosen[0]] * 40 if bad == 1 else [w + "$$" for w in chosen])

    kinds = draw.permutation([0] * 300 + [1] * 50 + [2] * 50).tolist()
    texts, good = [text(k) for k in kinds], [int(k == 0) for k in kinds]
    score = subwords.fit(texts[:300], good[:300]).score(Texts(pa.array(texts[300:])))
    assert ((score >= 0.7) == np.array(good[300:], bool)).mean() > 0.97
    rows = [(i, t, 7) for i, t in enumerate([None, "", " ", "x" * 5000, *texts[:40]])] + [(None, "a b", 7), (5, texts[1], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i + 4, g) for i, g in enumerate(good[:40])] + [(None, 1), (9, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scored = subwords.classify_quality(docs, known).collect()
        assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scored)
        assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in scored)
    assert subwords.classify_quality(docs.where(F.lit(False)), labels).count() == 0
