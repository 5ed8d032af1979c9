"""Table access: a folder of Parquet tables, the catalog, or JDBC."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import schemas
from tessera.sources.keyranges import range_borders, range_predicates


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet``.

    Tables with a declared schema are read with it; column pruning and
    filters still reach the Parquet scan because nothing here is eager.
    """
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            raise
        return None


def read_catalog_or_jdbc(spark: SparkSession, name: str, url: str | None = None,
                         partition_col: str | None = None, lower: int | None = None,
                         upper: int | None = None, num_partitions: int = 64,
                         properties: dict | None = None, borders: list[str] | None = None,
                         collation: str | None = None) -> DataFrame:
    """Full scan of a catalog table, or of a table in an external database.

    With ``url`` the table is read over JDBC; with ``partition_col`` the scan
    is split into ``num_partitions`` key ranges read in parallel by the
    executors instead of one connection. A number or date column is split
    evenly between its bounds. A text column is split at ``borders``, by
    default those that cut its keys into parts of similar size; see
    :mod:`tessera.sources.keyranges`, also for ``collation``.
    """
    if url is None:
        return spark.table(name)
    properties = properties or {}

    def scan(table: str):
        return spark.read.format("jdbc").options(url=url, dbtable=table, **properties)

    if partition_col is None:
        return scan(name).load()
    keys = f"(SELECT {partition_col} FROM {name}) keys"
    if borders is None and isinstance(scan(keys).load().schema[0].dataType, T.StringType):
        borders = range_borders(scan(keys).load(), partition_col, num_partitions)
    if borders is not None:
        return spark.read.jdbc(url, name, predicates=range_predicates(borders, partition_col, collation),
                               properties=properties)
    if lower is None or upper is None:
        ends = scan(f"(SELECT min({partition_col}) AS lo, max({partition_col}) AS hi FROM {name}) ends").load().first()
        lower, upper = ends["lo"], ends["hi"]
    if lower is None or upper is None:
        return scan(name).load()
    return scan(name).options(partitionColumn=partition_col, lowerBound=str(lower), upperBound=str(upper),
                              numPartitions=str(num_partitions)).load()


_BOUNDED: dict[str, bool] = {}


def broadcast_if_bounded(df: DataFrame, max_rows: int = 200_000,
                         key: str | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows. A larger input is returned
    unchanged and the planner falls back to a shuffled join (or adaptive
    execution broadcasts it later if it turns out small). ``key`` caches the
    verdict for an immutable input within the Python process.
    """
    ok = _BOUNDED.get(key) if key else None
    if ok is None:
        ok = df.limit(max_rows + 1).count() <= max_rows
        if key:
            _BOUNDED[key] = ok
    return F.broadcast(df) if ok else df


def dimension(spark: SparkSession, data_dir: str, name: str,
              max_rows: int = 200_000) -> DataFrame:
    """A small dimension table (airports, aircrafts, seats), broadcast when
    its size check passes."""
    return broadcast_if_bounded(read_table(spark, data_dir, name), max_rows,
                                key=table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Redistribute ``df`` round-robin when its scan yields fewer partitions
    than the session's default parallelism (a few large files or row groups),
    so costly per-row work that follows runs on every core. Inputs that are
    already split finely enough are returned unchanged, without a shuffle."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
