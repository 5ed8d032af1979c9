"""Property graphs as DataFrames: one frame per node label, one ``(src,
dst)`` frame per edge type. Patterns are at most two hops, so joins
suffice.

Movie graph: ``movies(movie_id, title, released)``, ``people(person_id,
name)``, ``acted_in(src=person_id, dst=movie_id)``.

Bank graph: customers keyed by account number, banks by branch code,
transactions by id; ``MADE`` (customer -> transaction) and
``PROCESSED_BY`` (transaction -> bank) edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import dedup_by_key
from tessera.session import scratch_path


def _pick(movies: DataFrame, newest: bool) -> DataFrame:
    dated = movies.where(F.col("released").isNotNull())
    key = F.struct((-F.col("released")) if newest else F.col("released"), F.col("movie_id"))
    return dated.agg(F.min_by(F.struct("movie_id", "title", "released"), key).alias("m")) \
        .where(F.col("m").isNotNull()) \
        .select(F.lit("newest" if newest else "oldest").alias("which"), "m.movie_id",
                "m.title", "m.released")


def extreme_movies(movies: DataFrame) -> DataFrame:
    """Oldest and newest dated film (ties to the smallest id); undated
    films are never chosen."""
    return _pick(movies, False).unionByName(_pick(movies, True))


def valid_edges(acted_in: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct ``ACTED_IN`` edges whose two ends exist as nodes."""
    return (acted_in.select("src", "dst").distinct()
            .join(people.select(F.col("person_id").alias("src")), "src", "left_semi")
            .join(movies.select(F.col("movie_id").alias("dst")), "dst", "left_semi"))


def avg_cast_size(movies: DataFrame, people: DataFrame, acted_in: DataFrame) -> DataFrame:
    """Mean ``ACTED_IN`` in-degree over films with at least one edge."""
    per_film = valid_edges(acted_in, people, movies).groupBy("dst").agg(
        F.count(F.lit(1)).alias("cast"))
    return per_film.agg(F.avg(F.col("cast").cast("double")).alias("avg_actors"))


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Films per release year (NULL included), ascending, NULL last."""
    return (movies.groupBy("released").agg(F.count(F.lit(1)).alias("movies"))
            .orderBy(F.asc_nulls_last("released")))


def longest_career(movies: DataFrame, people: DataFrame, acted_in: DataFrame) -> DataFrame:
    """The person (by node, not name) with the largest span between first
    and last dated film; ties to the smallest person id."""
    dated = movies.where(F.col("released").isNotNull()).select(
        F.col("movie_id").alias("dst"), "released")
    spans = (valid_edges(acted_in, people, movies).join(dated, "dst")
             .groupBy("src").agg(F.min("released").alias("first_year"),
                                 F.max("released").alias("last_year")))
    best = spans.agg(F.min_by(F.struct("src", "first_year", "last_year"), F.struct(
        (F.col("first_year") - F.col("last_year")).alias("neg_span"), F.col("src").alias("id")))
        .alias("b")).where(F.col("b").isNotNull())
    return (best.select(F.col("b.src").alias("person_id"), "b.first_year", "b.last_year")
            .join(people.select("person_id", "name"), "person_id", "left")
            .select("person_id", "name", F.col("first_year").cast("int"),
                    F.col("last_year").cast("int"),
                    (F.col("last_year") - F.col("first_year")).cast("int").alias("career_span")))


BANK_RECORD_COLUMNS = ["transaction_id", "account_number", "customer_name", "transaction_type",
                       "amount", "currency", "transaction_date", "bank_name", "branch_code",
                       "status", "created_at"]


def build_transaction_graph(records: DataFrame, order: str,
                            existing: dict | None = None) -> dict[str, DataFrame]:
    """Nodes and edges from flat transaction records.

    Customers are merged on account number and banks on branch code, the
    first record (by ``order``) supplying their properties; stored nodes
    win over new ones. Transactions are keyed by id, so replaying records
    creates no duplicates.
    """
    existing = existing or {}
    def first_seen(cols, key):
        keep = list(dict.fromkeys(cols + [order]))
        out = dedup_by_key(records.select(*keep), key, F.col(order))
        return out.select(*key, *[c for c in cols if c not in key])

    customers = first_seen(["account_number", "customer_name"], ["account_number"])
    banks = first_seen(["branch_code", "bank_name"], ["branch_code"])
    txns = first_seen(["transaction_id", "transaction_type", "amount", "currency",
                       "transaction_date", "status", "created_at"], ["transaction_id"])
    made = records.select(F.col("account_number").alias("src"),
                          F.col("transaction_id").alias("dst")).distinct()
    processed = records.select(F.col("transaction_id").alias("src"),
                               F.col("branch_code").alias("dst")).distinct()
    graph = {"Customer": customers, "Bank": banks, "Transaction": txns, "MADE": made,
             "PROCESSED_BY": processed}
    keys = {"Customer": ["account_number"], "Bank": ["branch_code"],
            "Transaction": ["transaction_id"], "MADE": ["src", "dst"],
            "PROCESSED_BY": ["src", "dst"]}
    for name, old in existing.items():
        new = graph[name].join(old.select(*keys[name]), keys[name], "left_anti")
        graph[name] = old.unionByName(new)
    return graph


def flatten_transactions(graph: dict[str, DataFrame]) -> DataFrame:
    """Customer -> Transaction -> Bank paths as 11-column rows."""
    return (graph["MADE"].withColumnRenamed("src", "account_number")
            .withColumnRenamed("dst", "transaction_id")
            .join(graph["Customer"], "account_number")
            .join(graph["Transaction"], "transaction_id")
            .join(graph["PROCESSED_BY"].withColumnRenamed("src", "transaction_id")
                  .withColumnRenamed("dst", "branch_code"), "transaction_id")
            .join(graph["Bank"], "branch_code")
            .select(*BANK_RECORD_COLUMNS))


def separation(people: DataFrame, movies: DataFrame, acted_in: DataFrame, person_id: int | None = None) -> DataFrame:
    """``person_id``, ``name`` and ``hops``, the number of shared films between
    a person and the chosen one, for everyone who can be reached.

    The chosen person is by default the one with the most films, ties by id.
    The search goes out by one hop at a time: the films of the people found
    last, then the casts of those films. Films and people are taken only once,
    and a film's cast is never paired with itself, so each edge is used twice
    whatever the size of casts. Every hop is written to the shared folder.
    """
    spark, path = people.sparkSession, scratch_path(people.sparkSession, "separation")
    valid_edges(acted_in, people, movies).write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    if person_id is None:
        most = edges.groupBy("src").count().orderBy(F.desc("count"), "src").first()
        person_id = most and most["src"]
    people.where(F.col("person_id") == F.lit(person_id)).select(F.col("person_id").alias("src")).distinct().write.parquet(
        f"{path}/people/hops=0")
    films, hops, found = edges.select("dst").limit(0), 0, True
    while found:
        latest = spark.read.parquet(f"{path}/people/hops={hops}")
        edges.join(latest, "src", "left_semi").select("dst").distinct().join(films, "dst", "left_anti").write.parquet(
            f"{path}/films/hops={hops}")
        casts = edges.join(spark.read.parquet(f"{path}/films/hops={hops}"), "dst", "left_semi").select("src").distinct()
        films = spark.read.parquet(f"{path}/films").select("dst")
        known = spark.read.parquet(f"{path}/people").select("src")
        hops += 1
        casts.join(known, "src", "left_anti").write.parquet(f"{path}/people/hops={hops}")
        found = not spark.read.parquet(f"{path}/people/hops={hops}").isEmpty()
    reached = spark.read.parquet(f"{path}/people").select(F.col("src").alias("person_id"), F.col("hops").cast("int"))
    return reached.join(people.select("person_id", "name"), "person_id").select("person_id", "name", "hops")
