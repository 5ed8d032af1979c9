"""Table maintenance on immutable files: staged tables, keyed updates,
upserts, inserts of missing keys, deletes and dense surrogate keys.

Parquet files cannot be changed in place, so every operator returns the new
contents; callers write them to a new location and repoint readers. A path
that a plan is reading is never overwritten.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_if_stored


@contextlib.contextmanager
def staging_table(spark: SparkSession, df: DataFrame, name: str):
    """A session table: filled once (checkpointed to shared storage, so it
    survives executor loss), usable by name inside the block, dropped on
    exit. Plans built inside the block stay valid afterwards."""
    from tessera.session import checkpoint_root
    checkpoint_root(spark)
    view = f"{name}_{uuid.uuid4().hex[:8]}"
    filled = df.checkpoint(eager=True)
    filled.createOrReplaceTempView(view)
    try:
        yield spark.table(view)
    finally:
        spark.catalog.dropTempView(view)


def last_per_key(df: DataFrame, key, order: str) -> DataFrame:
    """The row with the largest ``order`` per key, as a partial aggregate
    (``max_by``), so a key with very many rows is combined map-side."""
    from tessera.operators.relational import pick_by
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(pick_by(F.struct(*others), F.col(order), "last").alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, key, order: str) -> DataFrame:
    """The row with the smallest ``order`` per key (``min_by``)."""
    from tessera.operators.relational import pick_by
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(pick_by(F.struct(*others), F.col(order), "first").alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def audit_updates(target: DataFrame, updates: DataFrame, key: str, order: str) -> DataFrame:
    """``updates`` with their ``outcome``: ``unknown`` if ``target`` has no such
    key, ``superseded`` if a later update (by ``order``) has the same key, else
    ``applied``. ``order`` differs between the updates of a key."""
    last = updates.groupBy(key).agg(F.max(order).alias("_last")).join(target.select(key), key, "left_semi")
    outcome = F.when(F.col("_last").isNull(), "unknown").when(F.col(order) < F.col("_last"), "superseded").otherwise("applied")
    return updates.join(last, key, "left").select(*updates.columns, outcome.alias("outcome"))


def apply_audited(target: DataFrame, audited: DataFrame, key: str, set_cols: list[str]) -> DataFrame:
    """``target`` with ``set_cols`` taken from the applied updates among
    ``audited``, the result of :func:`audit_updates`."""
    applied = audited.where("outcome = 'applied'").select(
        key, F.lit(True).alias("_m"), *[F.col(c).alias(f"_new_{c}") for c in set_cols])
    joined = target.join(applied, key, "left")
    return joined.select(*[F.when(F.col("_m"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in set_cols else F.col(c) for c in target.columns])


def count_outcomes(audited: DataFrame) -> dict:
    """The number of updates with a known key (``applied``, superseded ones
    included) and of those without (``unknown``)."""
    unknown = F.col("outcome") == "unknown"
    return audited.agg(F.count_if(~unknown).alias("applied"), F.count_if(unknown).alias("unknown")).first().asDict()


def update_from(target: DataFrame, updates: DataFrame, key: str, order: str,
                set_cols: list[str]) -> tuple[DataFrame, dict]:
    """Batch update: for every target row whose key has updates, take
    ``set_cols`` from the last update (by ``order``). Unknown keys are
    ignored. Returns the new contents and the counts of :func:`count_outcomes`."""
    audited = audit_updates(target, updates.select(key, order, *set_cols), key, order)
    return apply_audited(target, audited, key, set_cols), count_outcomes(audited)


def update_where(target: DataFrame, predicate: F.Column, values: dict) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; a NULL predicate
    leaves the row unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    return target.withColumns({c: F.when(hit, F.lit(v) if not isinstance(v, F.Column) else v)
                               .otherwise(F.col(c)).cast(target.schema[c].dataType)
                               for c, v in values.items()})


def delete_where(target: DataFrame, predicate: F.Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def upsert(target: DataFrame, incoming: DataFrame, key) -> DataFrame:
    """Replace target rows whose key occurs in ``incoming``, insert the rest,
    keep target-only rows (``ON CONFLICT DO UPDATE``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return target.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)


def new_rows(incoming: DataFrame, existing: DataFrame, key) -> DataFrame:
    """Anti join: incoming rows whose key is not yet stored."""
    keys = [key] if isinstance(key, str) else list(key)
    return incoming.join(existing.select(*keys).distinct(), keys, "left_anti")


def insert_missing(existing: DataFrame, incoming: DataFrame, key, order: str) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: the rows to append -- the first incoming row
    per key (by ``order``) for keys that are not stored yet."""
    first = first_per_key(incoming, key, order).select(*incoming.columns)
    return new_rows(first, existing, key)


def dense_ids(values: DataFrame, col: str, id_col: str, start: F.Column | int = 0,
              num_buckets: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` densely in ascending order,
    ``start + 1 .. start + n``, without a single-partition window: values
    are range-partitioned into buckets, materialized, numbered within their
    bucket, and shifted by the sizes of the buckets before them."""
    spark = values.sparkSession
    from tessera.session import checkpoint_root
    checkpoint_root(spark)
    ranges = [num_buckets] if num_buckets else []  # by default adaptive execution sizes them by the data
    bucketed = (values.select(col).distinct().repartitionByRange(*ranges, col)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = bucketed.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(col)))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .select(col, (start_col + F.col("_offset") + F.col("_rn")).cast("long").alias(id_col)))


def assign_keys(incoming: DataFrame, existing: DataFrame | None, natural_key: str,
                surrogate: str) -> DataFrame:
    """Surrogate ids for the values of ``natural_key``: stored values keep
    their ids, new values continue densely from the largest stored id, in
    code-point order. Returns only the new ``(natural_key, surrogate)`` rows."""
    values = incoming.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    if existing is None:
        return dense_ids(values, natural_key, surrogate, 0)
    fresh = new_rows(values, existing, natural_key)
    top = existing.agg(F.coalesce(F.max(surrogate), F.lit(0))).scalar()
    return dense_ids(fresh, natural_key, surrogate, top)


class VersionedTable:
    """A Parquet table whose every change is written to a new version
    folder. Each complete version adds an entry to a pointer table and readers
    take the newest; entries are never replaced, so an interrupted write
    leaves the version before it in place. Version folders carry a random suffix, so a rerun after a crash
    never collides with a partial folder. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _pointer(self):
        stored = read_if_stored(self.spark, f"{self.root}/current", "version int, path string")
        return stored and stored.orderBy(F.desc("version"), "path").first()

    @property
    def path(self) -> str | None:
        head = self._pointer()
        return head["path"] if head else None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and point readers at it. ``df``
        may read the current version: that folder is never touched."""
        head = self._pointer()
        version = (head["version"] if head else 0) + 1
        path = f"{self.root}/versions/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        (self.spark.createDataFrame([(version, path)], "version int, path string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/current"))
        return self.spark.read.parquet(path)


class FlightSummaryStore:
    """Flights plus a stored per-airport flight count that is recomputed
    after every insert, update or delete, so it never goes stale."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or scratch_path(spark, "flight_store")
        self.flights = VersionedTable(spark, f"{root}/flights")
        self.summary_table = VersionedTable(spark, f"{root}/flights_per_airport")

    def _refresh(self) -> None:
        from tessera.operators.airline import flights_per_airport
        self.summary_table.replace(flights_per_airport(self.flights.read()))

    def load(self, flights: DataFrame) -> None:
        self.flights.replace(flights)
        self._refresh()

    def insert(self, rows: DataFrame) -> None:
        self.flights.replace(self.flights.read().unionByName(rows))
        self._refresh()

    def update(self, predicate: F.Column, values: dict) -> None:
        self.flights.replace(update_where(self.flights.read(), predicate, values))
        self._refresh()

    def delete(self, predicate: F.Column) -> None:
        self.flights.replace(delete_where(self.flights.read(), predicate))
        self._refresh()

    def summary(self) -> DataFrame:
        return self.summary_table.read()


def lookup_key(fact: DataFrame, dim: DataFrame, natural_key: str, dim_name: str,
               surrogate: str) -> DataFrame:
    """Replace ``natural_key`` in ``fact`` with the dimension's surrogate id
    (left join: unknown names get NULL)."""
    from tessera.sources.tables import broadcast_if_bounded
    d = dim.select(F.col(dim_name).alias(natural_key), surrogate)
    return fact.join(broadcast_if_bounded(d, 1_000_000), natural_key, "left").drop(natural_key)


def ensure_table(spark: SparkSession, name: str, columns_ddl: str,
                 defaults: dict | None = None, location: str | None = None) -> None:
    """Create the table's database (layer) and the table itself if absent.
    ``columns_ddl`` is ``"id BIGINT, status STRING"``; ``defaults`` maps a
    column to a SQL default used when an insert omits the column."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    cols = []
    for part in columns_ddl.split(","):
        col_name = part.strip().split()[0]
        default = (defaults or {}).get(col_name)
        cols.append(part.strip() + (f" DEFAULT {default}" if default is not None else ""))
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet{where}")


def define_view(spark: SparkSession, name: str, query) -> DataFrame:
    """A named live query: ``query`` is SQL text or a DataFrame."""
    df = spark.sql(query) if isinstance(query, str) else query
    df.createOrReplaceTempView(name)
    return spark.table(name)


def explode_multivalued(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """First normal form: one row per trimmed, non-empty piece of ``col``
    split on the literal ``sep``; repeated pieces of one row count once."""
    import re
    others = [c for c in df.columns if c != col]
    pieces = F.array_distinct(F.filter(F.transform(F.split(F.col(col), re.escape(sep)),
                                                   lambda x: F.trim(x)),
                                       lambda x: x != ""))
    return df.select(*others, F.explode(pieces).alias(col))


def decompose(df: DataFrame, dependencies: dict) -> dict:
    """Second/third normal form by declared functional dependencies
    ``{determinant: [dependent, ...]}`` (a determinant is a column or a
    tuple of columns). Returns, per determinant, the entity table (one row
    per determinant value with its dependents when they are unique) and the
    violations (determinant values with more than one dependent tuple)."""
    out = {}
    for det, deps in dependencies.items():
        key = [det] if isinstance(det, str) else list(det)
        pairs = df.select(*key, *deps).distinct()
        counts = pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        entity = pairs.join(counts.where("_n = 1").select(*key), key, "left_semi")
        out["_".join(key)] = {"entity": entity,
                              "violations": counts.where("_n > 1").withColumnRenamed("_n", "variants")}
    return out


def denormalize(fact: DataFrame, dims: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """One wide table: ``fact`` inner-joined with each ``(dimension, keys)``."""
    out = fact
    for dim, keys in dims:
        out = out.join(dim, keys)
    return out


def replace_rows(df: DataFrame, path: str) -> None:
    """Delete everything at ``path`` and load ``df`` there (overwrite).
    Refuses when ``df`` itself reads from ``path``: its files would be
    removed before they are read; write a new version instead
    (``VersionedTable``)."""
    target = path.rstrip("/")
    if any(f.split("://")[-1].startswith(target.split("://")[-1] + "/") for f in df.inputFiles()):
        raise ValueError(f"{path} is read by the plan being written; write a new version instead")
    df.write.mode("overwrite").parquet(path)
