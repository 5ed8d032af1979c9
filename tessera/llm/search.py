"""Exact top-k search by BM25 over an inverted index with block-max pruning.

Documents are indexed once, in shards of bounded size: for each term the
documents that hold it and how often. Queries then visit every shard. Short
posting lists are added up entry by entry. Long ones are traversed only in
pivots: blocks of neighbouring documents where what is added up so far and the
block maxima of the long lists together reach the k-th best score so far. Scores
use statistics of the whole corpus, so the best of all shards are the best of
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import arrow
from tessera.llm.repeats import distinct_documents
from tessera.llm.toxicity import LETTERS, OTHER
from tessera.llm.wordhash import Texts
from tessera.session import scratch_path

K1, B = 1.2, 0.75
DOC_BLOCK = 64
FREQUENT = 0.05  # share of a shard's documents from which on a term's list is kept as a full row
SHARD_BYTES, SHARD_DOCS = 32 << 20, 1 << 16  # text and documents of a shard
QUERY_TERMS = 1 << 20  # terms of the queries that are sent to the tasks at a time
QUERY_BLOCK = 256  # queries that visit a shard together
SLACK = 1e-4  # for sums of single precision
SHARD = "terms binary, length binary, doc binary, count binary, ids binary, words binary"


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of each term in a text, and the words of each text."""
    runs = texts.runs(OTHER, LETTERS)
    order = np.lexsort((runs.hash, runs.doc))
    term, doc = runs.hash[order], runs.doc[order]
    first = np.flatnonzero((np.diff(term, prepend=~term[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
    return doc[first], term[first], np.diff(first, append=len(term)), np.diff(runs.bounds)


def alike(doc: np.ndarray, term: np.ndarray, count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """An order of documents in which neighbours share their leading frequent
    term, so mostly their language, and have similar lengths. Then the maxima
    of a block say more about each of its documents."""
    lists = np.bincount(term)
    frequent = np.zeros(len(lists), bool)
    frequent[np.argsort(-lists, kind="stable")[:64]] = True
    some = np.flatnonzero(frequent[term])
    some = some[np.lexsort((-count[some], doc[some]))]
    some = some[np.diff(doc[some], prepend=-1) != 0]
    leading = np.full(len(words), -1)
    leading[doc[some]] = term[some]
    return np.lexsort((words, leading))


def index_shard(ids: np.ndarray, parts: list[tuple]) -> pa.RecordBatch:
    """One row: the posting lists of some documents, by term, then document."""
    doc, term, count, words = (np.concatenate(p) for p in zip(*parts))
    terms, term = np.unique(term, return_inverse=True)
    order = alike(doc, term, count, words)
    place = np.empty(len(ids), "i8")
    place[order] = np.arange(len(ids))
    doc = place[doc]
    by_term = np.argsort(term * len(ids) + doc)
    columns = [terms, np.bincount(term, minlength=len(terms)).astype("i4"), doc[by_term].astype("u2"),
               count[by_term].astype("i4"), ids[order], words[order].astype("i4")]
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                      names=[c.split()[0] for c in SHARD.split(", ")])


def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the documents (id, text) of one task."""
    ids, parts, held, size = [], [], 0, 0
    for whole in batches:
        for piece in arrow.slices(whole, 1 << 20):
            if parts and (size + piece.nbytes > SHARD_BYTES or held + piece.num_rows > SHARD_DOCS):
                yield index_shard(np.concatenate(ids), parts)
                ids, parts, held, size = [], [], 0, 0
            doc, *rest = term_counts(Texts(piece.column(1)))
            parts.append((doc + held, *rest))
            ids.append(piece.column(0).to_numpy())
            held, size = held + piece.num_rows, size + piece.nbytes
    if parts:
        yield index_shard(np.concatenate(ids), parts)


@dataclass
class Queries:
    """Some queries: entries from ``start`` on are the terms of each, as places
    in ``terms``, with their weights."""

    ids: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class Shard:
    """Posting lists with the impact of each entry.

    Lists of frequent terms are kept as full rows, cut into blocks of
    neighbouring documents, with the highest impact in each block.
    """

    def __init__(self, row: dict[str, bytes], mean_words: float):
        self.terms, self.length, doc, count, self.ids, words = (
            np.frombuffer(row[c], t) for c, t in zip(row, ("u8", "i4", "u2", "i4", "i8", "i4")))
        self.start = np.cumsum(self.length, dtype="i8") - self.length
        self.doc = doc.astype("i8")
        self.impact = count * (K1 + 1) / (count + (K1 * (1 - B + B * words / mean_words))[self.doc])
        self.blocks = -(-len(self.ids) // DOC_BLOCK)
        often = np.flatnonzero(self.length > len(self.ids) * FREQUENT)
        self.frequent = np.full(len(self.terms), -1)
        self.frequent[often] = np.arange(len(often))
        self.full = np.zeros((self.blocks, len(often), DOC_BLOCK), "f4")
        term = np.repeat(np.arange(len(self.length)), self.length)
        some = np.flatnonzero(self.frequent[term] >= 0)
        self.full[self.doc[some] // DOC_BLOCK, self.frequent[term[some]], self.doc[some] % DOC_BLOCK] = self.impact[some]
        self.most = np.ascontiguousarray(self.full.max(2).T)
        by_doc = np.argsort(doc, kind="stable")  # the same entries by document, to score one exactly
        self.doc_term, self.doc_impact = term[by_doc], self.impact[by_doc]
        self.doc_start = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(self.ids)))])
        self.weight = np.zeros(len(self.terms))  # of each term in the query at hand

    def add_lists(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The weighted impacts of some lists, added up by document."""
        length = self.length[term]
        entry = np.arange(length.sum()) + np.repeat(self.start[term] - np.cumsum(length) + length, length)
        return np.bincount(self.doc[entry], self.impact[entry] * np.repeat(weight, length), self.blocks * DOC_BLOCK)

    def exact(self, docs: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores that are the same for the same text in any shard."""
        self.weight[term] = weight
        length = self.doc_start[docs + 1] - self.doc_start[docs]
        first = np.cumsum(length) - length
        entry = np.arange(length.sum()) + np.repeat(self.doc_start[docs] - first, length)
        scores = np.add.reduceat(self.weight[self.doc_term[entry]] * self.doc_impact[entry], first)
        self.weight[term] = 0
        return scores


class Best:
    """The k best documents of each query so far; of equal scores the smaller id wins."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.zeros(queries)
        self.found = [(np.zeros(0, "i8"), np.zeros(0))] * queries

    def offer(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.found[query][0], docs]), np.concatenate([self.found[query][1], scores])
        best = np.lexsort((docs, -scores))[:self.k]
        self.found[query] = docs[best], scores[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]


def search_shard(shard: Shard, queries: Queries, best: Best) -> None:
    """Offer each query the best documents of a shard."""
    if not len(shard.terms) or not len(queries.terms):
        return
    at = np.minimum(np.searchsorted(shard.terms, queries.terms), len(shard.terms) - 1)
    at[shard.terms[at] != queries.terms] = -1
    for low in range(0, len(queries.ids), QUERY_BLOCK):
        some = range(low, min(low + QUERY_BLOCK, len(queries.ids)))
        asked, scores = [], np.empty((len(some), shard.blocks * DOC_BLOCK), "f4")
        weights = np.zeros((len(some), len(shard.most)), "f4")
        for i, query in enumerate(some):
            span = slice(queries.start[query], queries.start[query + 1])
            term, weight = at[queries.term[span]], queries.weight[span]
            term, weight = term[term >= 0], weight[term >= 0]
            row = shard.frequent[term]
            weights[i, row[row >= 0]] = weight[row >= 0]
            scores[i] = shard.add_lists(term[row < 0], weight[row < 0])
            asked.append((term, weight))
        # Pivots: blocks in which a document may still reach the threshold.
        highest = scores.reshape(len(some), -1, DOC_BLOCK).max(2) + weights @ shard.most
        least = best.least[low:low + len(some)] * (1 - SLACK)
        pivots = (highest > 0) & (highest >= least[:, None])
        for block in np.flatnonzero(pivots.any(0)):
            open_ = np.flatnonzero(pivots[:, block])
            scores[open_, block * DOC_BLOCK:(block + 1) * DOC_BLOCK] += weights[open_] @ shard.full[block]
        for i, query in enumerate(some):
            docs = np.flatnonzero((scores[i] > 0) & (scores[i] >= least[i]))
            if len(docs) > best.k:
                found = scores[i, docs]
                docs = docs[found >= np.partition(found, -best.k)[-best.k] * (1 - SLACK)]
            if len(docs):
                best.offer(query, shard.ids[docs], shard.exact(docs, *asked[i]))


def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, terms and counts of each query."""
    for whole in batches:
        for piece in arrow.slices(whole, 1 << 20):
            doc, term, count, _ = term_counts(Texts(piece.column(1)))
            ends = np.searchsorted(doc, np.arange(piece.num_rows + 1)).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(term.view("i8"))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(count.astype("i4")))], names=["query_id", "terms", "counts"])


def top_documents(docs: DataFrame, is_query: Column, k: int = 10, terms_at_once: int = QUERY_TERMS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k``
    best documents for each query.

    Queries are the whole texts of the rows where ``is_query`` holds, searched
    in all rows, themselves included. Terms are runs of letters, A-Z as a-z.
    Of equal scores the smaller id ranks first. Documents that share no term
    with a query aren't results; rows without an id or text are neither
    results nor queries. Rows that repeat an id and text are one document;
    different texts under one id are queries of their own, with ``k`` results
    each. Queries with about ``terms_at_once`` terms in all are sent to the
    tasks at a time.
    """
    spark = docs.sparkSession
    path, schema = scratch_path(spark, "search"), "query long, query_id long, doc_id long, score double"
    docs = distinct_documents(docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL"))
    # A shard is one large row; in files of their own few are in memory at once.
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index_texts, SHARD).write.option(
        "maxRecordsPerFile", 1).parquet(f"{path}/index")
    docs.where(is_query).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        query_terms, "query_id long, terms array<long>, counts array<int>").write.parquet(f"{path}/queries")
    index, asked = spark.read.schema(SHARD).parquet(f"{path}/index"), spark.read.parquet(f"{path}/queries")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["terms"], "i8")),
                                                  pa.array(np.frombuffer(row["length"], "i4"))], names=["term", "documents"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(w, "i4") for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, words))]), pa.array([sum(int(w.sum()) for w in words)])],
                                             names=["documents", "words"])

    total = index.select("words").mapInArrow(totals, "documents long, words long").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    size = asked.agg(F.sum(F.size("terms"))).first()[0]
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    documents, mean_words = total["documents"], total["words"] / total["documents"]
    index.select("terms", "length").mapInArrow(frequencies, "term long, documents int").groupBy("term").agg(
        F.sum("documents").alias("documents")).write.parquet(f"{path}/terms")
    known = spark.read.parquet(f"{path}/terms")
    blocks, sent_before = -(-size // terms_at_once), 0
    block = F.pmod(F.xxhash64("query_id", "terms"), F.lit(blocks))
    for number in range(blocks):
        some = asked.where(block == number).toArrow().combine_chunks()
        if not some.num_rows:
            continue
        lists = some.column("terms").combine_chunks()
        terms, term = np.unique(lists.flatten().to_numpy().view("u8"), return_inverse=True)
        held = spark.createDataFrame(pd.DataFrame({"term": terms.view("i8")}), "term long").join(known, "term").toPandas()
        held = held.set_index("term")["documents"].reindex(terms.view("i8")).to_numpy()
        weight = np.log(1 + (documents - held + 0.5) / (held + 0.5))[term] * some.column("counts").combine_chunks().flatten().to_numpy()
        start = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sent = spark.sparkContext.broadcast(Queries(some.column("query_id").to_numpy(), start, terms, term, weight))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, first=sent_before) -> Iterator[pa.RecordBatch]:
            queries = sent.value
            best = Best(len(queries.ids), k)
            for batch in batches:
                for at in range(batch.num_rows):
                    search_shard(Shard(batch.slice(at, 1).to_pylist()[0], mean_words), queries, best)
            query = np.repeat(np.arange(len(queries.ids)), [len(d) for d, _ in best.found])
            yield pa.RecordBatch.from_arrays([
                pa.array(first + query), pa.array(queries.ids[query]), pa.array(np.concatenate([d for d, _ in best.found])),
                pa.array(np.concatenate([s for _, s in best.found]))], names=["query", "query_id", "doc_id", "score"])

        index.mapInArrow(run, schema).write.parquet(f"{path}/found/block={number}")
        sent_before += some.num_rows
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = spark.read.schema(schema).parquet(f"{path}/found/*")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")
