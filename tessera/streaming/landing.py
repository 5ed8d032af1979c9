"""Incremental file ingestion.

``ingest_folder`` is a checkpointed file stream: every run (``availableNow``)
picks up the CSV files that arrived since the last run, appends their rows
to a raw table with the source file name, and moves each loaded file to an
archive folder. ``ingest_new_objects`` keeps an explicit ledger of loaded
object keys instead: only keys missing from the ledger are read, and a load
becomes visible only once its keys are in the ledger, so a crash between
the two writes never duplicates rows.
"""

from __future__ import annotations

import contextlib
import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_if_stored


def ingest_folder(spark: SparkSession, landing: str, schema, target: str, archive: str,
                  checkpoint: str, glob: str = "*.csv", max_files_per_trigger: int | None = None):
    """Append every new CSV file under ``landing`` matching ``glob`` to the
    Parquet table ``target`` (with ``source_file``), and move all loaded files
    to ``archive``. Returns the finished streaming query.

    The stream moves the files of a batch when the next one starts. So after
    the files are loaded, an empty file of this run's own starts one more
    batch, and is removed afterwards.
    """
    def drain():
        reader = (spark.readStream.schema(schema).option("header", True).option("escape", '"')
                  .option("pathGlobFilter", glob).option("cleanSource", "archive")
                  .option("sourceArchiveDir", archive))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.csv(landing).withColumn("source_file", F.col("_metadata.file_name"))
        q = (rows.writeStream.format("parquet").outputMode("append")
             .option("path", target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    query = drain()
    with _empty_file(spark, f"{landing.rstrip('/')}/{glob.replace('*', f'end-of-run-{uuid.uuid4().hex}')}"):
        drain()
    return query


@contextlib.contextmanager
def _empty_file(spark: SparkSession, path: str):
    """A new, empty file in any storage that Spark can write to, while the block runs."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = file.getFileSystem(spark._jsc.hadoopConfiguration())
    storage.create(file, False).close()
    try:
        yield
    finally:
        storage.delete(file, False)


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded per target table and source file."""
    parts = [df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "source_file", "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_objects(spark: SparkSession, prefix: str, glob: str = "*.csv") -> DataFrame:
    """Object keys under ``prefix`` with size and modification time; file
    contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(prefix)
            .select(F.col("path").alias("filekey"), "length", "modificationTime"))


def ingest_new_objects(spark: SparkSession, prefix: str, schema, target: str, ledger: str,
                       glob: str = "*.csv", keys_per_load: int = 10_000) -> DataFrame:
    """Load the CSV objects under ``prefix`` whose key is not yet in the
    ``ledger`` table, then record their keys. A changed object whose key is
    already recorded is not reloaded. Returns the keys loaded by this run.

    The reader needs paths, so the driver holds ``keys_per_load`` keys at a
    time. Each such load is recorded by itself: after an interruption the next
    run goes on with the keys that are left."""
    keys, done = list_objects(spark, prefix, glob).select("filekey"), read_if_stored(spark, ledger)
    fresh = keys if done is None else keys.join(done.select("filekey"), "filekey", "left_anti")
    layout, loads = "filekey string, load_id string", []
    for some in itertools.batched((r["filekey"] for r in fresh.toLocalIterator()), keys_per_load):
        loads.append(uuid.uuid4().hex)
        rows = (spark.read.schema(schema).option("header", True).option("escape", '"').csv([*some])
                .withColumn("_filekey", F.col("_metadata.file_path"))
                .withColumn("_load_id", F.lit(loads[-1])))
        rows.write.mode("append").parquet(target)
        spark.createDataFrame([(key, loads[-1]) for key in some], layout).write.mode("append").parquet(ledger)
    if not loads:
        return spark.createDataFrame([], layout)
    return spark.read.schema(layout).parquet(ledger).where(F.col("load_id").isin(loads))


def loaded_rows(spark: SparkSession, target: str, ledger: str) -> DataFrame:
    """Rows of committed loads only: those whose load is in the ledger, which
    receives all keys of a load at once. Rows of a load interrupted before
    its ledger entry are hidden."""
    rows = spark.read.parquet(target)
    loads = spark.read.parquet(ledger).select(F.col("load_id").alias("_load_id")).distinct()
    return rows.join(loads, "_load_id", "left_semi")
