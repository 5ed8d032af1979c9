"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join is a grouped prefix join. All shingles have one order, rare ones
first. Two sets that are similar enough share a shingle among the first few of
both, so only these prefixes are compared. Documents of the same size and
prefix form a group, and only groups are listed by shingle; pairs of groups
that sizes and positions rule out are dropped before members are verified on
their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import arrow
from tessera.llm.components import connected_components
from tessera.llm.wordhash import BLANK, Texts, byte_values, mixed
from tessera.session import scratch_path

WORDS = byte_values(BLANK, fold=True)
SKETCH_BITS = 24
BLOCK = 1 << 16
PIVOTS = 8
PARITY_LONGS = 8


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-word shingles of each text, and the text of each. A
    text with fewer words has one shingle of all its words, without words none."""
    runs = texts.runs(BLANK, WORDS)
    hashes, first = runs.sequences(n)
    doc, length = runs.doc[first], np.diff(runs.bounds)
    for m in range(1, n):
        some, first = runs.sequences(m)
        few = length[runs.doc[first]] == m
        hashes, doc = np.append(hashes, mixed(some[few] + np.uint64(m))), np.append(doc, runs.doc[first[few]])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype("i8")


def parities(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """For each set (``size`` hashes from ``start`` on), whether the number of
    its shingles in each of 64 * PARITY_LONGS bins is odd. Two sets differ in
    at least as many shingles as bits."""
    some, bits = size > 0, np.zeros((len(size), PARITY_LONGS), "u8")
    place = hashes % np.uint64(64 * PARITY_LONGS)
    for i in range(PARITY_LONGS if some.any() else 0):
        one = np.where(place >> np.uint64(6) == i, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
        bits[some, i] = np.bitwise_xor.reduceat(one, start[some])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * PARITY_LONGS, pa.int32()), pa.array(bits.ravel().view("i8")))


def shingle_counts(docs: DataFrame, n: int, bits: int) -> np.ndarray:
    """About how many shingles fall into each of ``2 ** bits`` buckets, up to
    255. It orders shingles, which needs no exact counts; its size is fixed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(1 << bits, "u1"), [], 0

        def add() -> None:
            bucket, more = np.unique(np.concatenate(held), return_counts=True)
            total[bucket] = np.minimum(total[bucket] + more, 255)

        for whole in batches:
            for batch in arrow.slices(whole, 1 << 20):
                held.append(buckets(shingle_sets(Texts(batch.column(0)), n)[0], bits).astype("i4"))
                size += len(held[-1])
                if size > 1 << 20:
                    add()
                    held, size = [], 0
        if held:
            add()
        for at in range(0, 1 << bits, BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array([at // BLOCK], pa.int32()), pa.array(
                [total[at:at + BLOCK].tobytes()], pa.binary())], names=["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                some = np.frombuffer(counts, "u1")
                old = sums.get(block)
                sums[block] = some if old is None else np.minimum(old.astype("u2") + some, 255).astype("u1")
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int32()), pa.array(
            [s.tobytes() for s in sums.values()], pa.binary())], names=["block", "counts"])

    schema, total = "block int, counts binary", np.zeros(1 << bits, "u1")
    for row in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(merge, schema).collect():
        total[row["block"] * BLOCK:][:BLOCK] = np.frombuffer(row["counts"], "u1")
    return total


def prefixes(docs: DataFrame, n: int, percent: int, bits: int) -> DataFrame:
    """Per document: ``doc_id``, ``unnamed`` (a hash of its text if it has no id), ``size`` of its set, ``node`` (a hash of the
    set; null if empty), its ``parity`` bits, ``group`` (of the prefix) and ``prefix``."""
    order = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, n, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrow.slices(whole, 1 << 20):
                hashes, doc = shingle_sets(Texts(batch.column("text")), n)
                size = np.bincount(doc, minlength=batch.num_rows)
                by = np.lexsort((hashes, order.value[buckets(hashes, bits)], doc))
                start = np.cumsum(size) - size
                parity, hashes = parities(hashes, start, size), hashes[by]
                taken = size - (percent * size + 99) // 100 + (size > 0)
                early = np.arange(len(doc)) - start[doc] < taken[doc]
                ends = np.concatenate([[0], np.cumsum(taken)])
                node, group = np.zeros((2, batch.num_rows), "u8")
                np.add.at(node, doc, mixed(hashes))
                np.add.at(group, doc[early], mixed(hashes[early]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("unnamed"), pa.array(size, pa.int64()),
                     pa.array(mixed(node + size.astype("u8")).view("i8"), mask=size == 0), parity, pa.array(group.view("i8")),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[early].view("i8")))],
                    names=["doc_id", "unnamed", "size", "node", "parity", "group", "prefix"])

    return docs.select("doc_id", "text", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, unnamed long, size long, node long, parity array<long>, group long, prefix array<long>")


def possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes, and positions of a common shingle, leave room for a link."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(*(s - F.col(f"{x}.at") for s, x in zip(sizes, (a, b))))
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * most >= percent * (sizes[0] + sizes[1])))


def alike(a: str, b: str, percent: int) -> Column:
    """Whether parities leave room for a link: they never rule out a true one."""
    apart = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_LONGS)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node").select(
        "node", F.col("first_id").alias("doc_id"), "unnamed")
    texts = docs.select("doc_id", "text").join(wanted.drop("unnamed"), "doc_id").select("text", "node").union(
        docs.where("doc_id IS NULL").select("text", F.xxhash64("text").alias("unnamed")).join(
            wanted.where("doc_id IS NULL"), "unnamed").select("text", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in arrow.slices(whole, 1 << 20):
                hashes, doc = shingle_sets(Texts(batch.column("text")), n)
                size, node = np.bincount(doc, minlength=batch.num_rows), np.zeros(batch.num_rows, "u8")
                np.add.at(node, doc, mixed(hashes))
                own = mixed(node + size.astype("u8")).view("i8") == batch.column("node").to_numpy()
                sets = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                                pa.array(hashes.view("i8")))
                yield pa.RecordBatch.from_arrays([batch.column("node"), sets], names=["node", "set"]).filter(pa.array(own))

    path = scratch_path(docs.sparkSession, "sets")
    texts.mapInArrow(run, "node long, set array<long>").write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where((100 + percent) * common >= percent * (F.size("set_a") + F.size("set_b"))).select("a", "b").distinct()


def ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is ``percent`` or more; A-Z count as a-z. The
    component is the smallest id among all documents connected by links.

    Equal sets are one node. In each list of groups that share a prefix
    shingle, nodes are first compared with a few pivots; then pairs that are
    still in different components are compared, so that a large group of near
    copies costs about as many comparisons as it has rows; members that few
    others resemble are ruled out by the parities of their sets. No link
    between components is missed.

    Ids are of any type that has an order. A null or empty text has no
    shingles and is its own component. Rows without an id link like any other;
    a component of such rows only has a null id.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "similar")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    found = stored(prefixes(docs, words, percent, sketch_bits), "prefixes")
    nodes = stored(found.where("node IS NOT NULL").groupBy("node", "size", "group", "parity").agg(
        F.min("doc_id").alias("first_id"), F.min("unnamed").alias("unnamed")), "nodes")
    groups = found.where("size > 0").select("size", "group", "prefix").distinct()
    entries = groups.select("*", F.posexplode("prefix").alias("at", "shingle")).select(
        "size", "group", "at", "shingle", F.get("prefix", F.col("at") - 1).alias("previous"))
    lists = stored(entries.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1").drop("n"), "lists")

    # Pairs of groups: each with up to PIVOTS others of its list, then each node with its group's head.
    heads = nodes.groupBy("size", "group").agg(F.min("node").alias("head"))
    turn = F.xxhash64("group", "size")
    pivots = lists.groupBy("shingle", F.pmod(turn, F.lit(PIVOTS)).alias("turn")).agg(
        F.min_by(F.struct("size", "group", "at"), turn).alias("p")).select("shingle", "p.*")
    pairs = lists.alias("l").join(pivots.alias("p"), (F.col("l.shingle") == F.col("p.shingle")) & possible("l", "p", percent)
                                  & ((F.col("l.group") != F.col("p.group")) | (F.col("l.size") != F.col("p.size"))))
    pairs = pairs.select("l.size", "l.group", F.col("p.size").alias("size_p"), F.col("p.group").alias("group_p")).distinct()
    across = pairs.join(heads, ["size", "group"]).join(
        heads.toDF("size_p", "group_p", "head_p"), ["size_p", "group_p"]).select(*ordered("head", "head_p"))
    inside = nodes.join(heads, ["size", "group"]).where("node != head").select(*ordered("node", "head"))
    tried = stored(across.union(inside).distinct(), "tried")
    links = stored(verified(tried, docs, nodes, words, percent), "links")
    roots = connected_components(links)

    # What is left: members of one list or group in different components.
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = lists.join(placed, ["size", "group"]).select("shingle", "node", "size", "parity", "at", "previous", "root").union(
        placed.join(inside.select("a").union(inside.select("b")).distinct().toDF("node"), "node", "left_semi").select(
            F.xxhash64("size", "group").alias("shingle"), "node", "size", "parity", F.lit(0).alias("at"),
            F.lit(None).cast("long").alias("previous"), "root"))
    members = stored(members, "members")
    largest = members.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.max_by("root", "count").alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    mixed_lists = members.join(largest, "shingle")
    # Two that share the shingle before as well meet in the list of that one.
    new = F.coalesce(F.col("x.previous") != F.col("y.previous"), F.lit(True))
    rest = mixed_lists.where("root != largest").alias("x").join(mixed_lists.alias("y"), (
        F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & new & possible("x", "y", percent)
        & alike("x", "y", percent))
    rest = stored(rest.select(*ordered("x.node", "y.node")).distinct().join(tried, ["a", "b"], "left_anti"), "rest")
    links = stored(links.union(verified(rest, docs, nodes, words, percent)), "all_links")
    roots = connected_components(links)

    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = placed.join(smallest, "root").select("node", "component_id")
    return found.join(known, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
