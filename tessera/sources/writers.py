"""Sinks: Parquet tables, CSV exports, text lines and laid-out tables.

All writers are distributed: executors write their partitions in parallel
and nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, target: str, is_path: bool = True, **jdbc) -> None:
    """Append rows to a Parquet path, a catalog table, or (with ``url`` in
    ``jdbc``) a table of an external database."""
    if jdbc.get("url"):
        props = {k: v for k, v in jdbc.items() if k != "url"}
        df.write.mode("append").jdbc(jdbc["url"], target, properties=props)
    elif is_path:
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").saveAsTable(target)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header row, UTF-8, quotes escaped by doubling."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("encoding", "UTF-8").csv(path))


def write_lines(df: DataFrame, path: str, line: F.Column,
                partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """One formatted text line per row, optionally one folder per value of
    ``partition_by``."""
    cols = [line.alias("value")] + [F.col(c) for c in (partition_by or [])]
    w = df.select(*cols).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


ROWS_PER_FILE = 5_000_000


def _files(df: DataFrame) -> int:
    """One file for every 5 million rows, and one for each core at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_FILE)


def write_monthly(df: DataFrame, path: str, part_col: str, order_col: str,
                  num_partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Partition folders by ``part_col`` with rows sorted by ``order_col``
    inside every file. Range partitioning on ``(part_col, order_col)`` splits
    a large month over several tasks instead of one; unless ``num_partitions``
    is given, their number follows the size of the data."""
    (df.repartitionByRange(num_partitions or _files(df), part_col, order_col)
     .sortWithinPartitions(part_col, order_col)
     .write.mode(mode).partitionBy(part_col).parquet(path))


def write_clustered(df: DataFrame, path: str, sort_by: list[str],
                    bucket_by: list[str] | None = None, num_buckets: int = 64,
                    bloom_columns: list[str] | None = None, table: str | None = None,
                    num_partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Lay a table out for point lookups: range-clustered and sorted by
    ``sort_by`` so per-file and per-row-group min/max statistics (and
    optional Parquet bloom filters) let a lookup skip most files. With
    ``bucket_by`` and ``table`` the rows are also bucketed in the catalog so
    repeated joins on that key need no shuffle."""
    out = df.repartitionByRange(num_partitions or _files(df), *sort_by).sortWithinPartitions(*sort_by)
    w = out.write.mode(mode)
    for c in bloom_columns or []:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if bucket_by and table:
        w.bucketBy(num_buckets, *bucket_by).sortBy(*sort_by).option("path", path).saveAsTable(table)
    else:
        w.parquet(path)
