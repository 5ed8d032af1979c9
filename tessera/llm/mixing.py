"""Mixing the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... as an
    array, up to where nothing measurable is left. Summed in logarithms, so
    that large means don't underflow."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    first = F.struct(F.array(F.exp(-mean)).alias("steps"), (-mean).alias("log"))
    return F.aggregate(
        F.sequence(F.lit(1), last), first,
        lambda x, k: F.struct(
            F.array_append(x["steps"], F.element_at(x["steps"], -1)
                           + F.exp(x["log"] + F.log(mean) - F.log(k.cast("double")))).alias("steps"),
            (x["log"] + F.log(mean) - F.log(k.cast("double"))).alias("log")),
        lambda x: x["steps"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """Per source, its characters and the mean number of copies of each document.

    ``weights`` gives target shares of all characters; a source that it
    doesn't name gets 0. Without it all sources that have text weigh the
    same. ``size`` is the size of the result as a multiple of the input.
    """
    chars = F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0))
    found = docs.groupBy("source").agg(chars.alias("chars"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
    found = found.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    rate = (size * F.sum("chars").over(everything) * F.col("weight")
            / F.sum("weight").over(everything) / F.col("chars"))
    return found.select(
        "source", "chars", F.when(F.col("weight") > 0, rate).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                seed: int = 7) -> DataFrame:
    """Repeat documents so that each source gets its target share, in random order.

    The number of copies of a document is the inverse of the Poisson
    distribution with its source's rate at a hash of the document, so reruns
    agree and no counter is shared between tasks. ``copy`` numbers the copies
    from 1, in place of a column of that name. A null source is a source like any other; sources without text
    and documents that draw 0 are left out; an empty table stays empty.

    The rates, one row per source, are written first: Spark then knows their
    size and sends them to all tasks only if they are small.
    """
    path = scratch_path(docs.sparkSession, "rates")
    rates = source_rates(docs, weights, size)
    rates.select(F.col("source").alias("of_source"),
                 F.when(F.col("rate") > 0, poisson_steps(F.col("rate"))).alias("steps")).write.parquet(path)
    steps = docs.sparkSession.read.parquet(path)
    whole = docs.select(F.struct(*docs.columns).alias("doc"))  # keeps its columns apart from those added here
    drawn = whole.withColumn("draw", uniform(seed, "doc.doc_id", "doc.text")).join(
        steps, F.col("doc.source").eqNullSafe(F.col("of_source")))
    copies = F.size(F.filter("steps", lambda s: s <= F.col("draw")))
    kept = drawn.withColumn("copies", copies).where("steps IS NOT NULL AND copies > 0")
    rows = kept.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy", "doc.text")
    mixed = rows.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copy"), "copy")
