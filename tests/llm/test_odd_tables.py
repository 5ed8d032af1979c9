"""Operators on tables whose columns have the names they use themselves, and on
documents without an id. All texts are made up."""

from collections import Counter
from math import exp, factorial

from pyspark.sql import functions as F

from tessera.llm import mixing, privacy, similarity

NAMES = ["steps", "copy", "of_source", "place", "draw", "copies", "doc", "terms", "_key", "key", "values", "term"]


def test_own_column_names_in_the_table(spark):
    rows = [(i, f"w{i} lake ann@mail.example", "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    named = docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in NAMES})
    plain, mixed = mixing.mix_sources(docs).collect(), mixing.mix_sources(named).collect()
    assert Counter((r["doc_id"], r["copy"]) for r in plain) == Counter((r["doc_id"], r["copy"]) for r in mixed)
    assert all(r[n] == f"{n}{r['doc_id']}" for r in mixed for n in NAMES if n != "copy")
    spans = {r["doc_id"]: r["spans"] for r in privacy.personal_data(docs).collect()}
    named = named.drop("_key")  # columns with a leading underscore are the operator's own
    for r in privacy.personal_data(named).collect():
        assert r["spans"] == spans[r["doc_id"]] and r["terms"] == f"terms{r['doc_id']}"


def test_number_of_copies_follows_the_distribution(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    weights = {"a": 2.0, "b": 1.0}
    rates = {r["source"]: r["rate"] for r in mixing.source_rates(docs, weights).collect()}
    draws = docs.select("doc_id", "source", mixing.uniform(7, "doc_id", "text").alias("draw")).collect()
    want = Counter()
    for r in draws:  # count up until the distribution function passes the draw
        n, below = 0, exp(-rates[r["source"]])
        while below <= r["draw"]:
            n += 1
            below += exp(-rates[r["source"]]) * rates[r["source"]] ** n / factorial(n)
        if n:
            want[r["doc_id"]] = n
    assert Counter(r["doc_id"] for r in mixing.mix_sources(docs, weights).collect()) == want


def test_documents_without_an_id_link(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[i:i + 150]) for i in (0, 12, 24)]  # each is like the next, the outer two aren't alike
    for ids in ([1, None, 3], [None, 2, 3], [None, None, None]):
        rows = [*zip(ids, chain), (9, "something else entirely here")]
        found = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80, words=4).collect()
        smallest = min((i for i in ids if i), default=None)
        assert Counter((r["doc_id"], r["component_id"], r["n_shingles"]) for r in found) == Counter(
            [*((i, smallest, 147) for i in ids), (9, 9, 1)])
