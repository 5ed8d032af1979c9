"""Registration of promo codes: a table with column defaults that takes
batches of new codes and keeps out rows that break its rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import tables as tbl
from tessera.operators.quality import validate
from tessera.session import scratch_path

COLUMNS = ("promo_id BIGINT, code STRING, discount_percent INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
           "max_uses INT, used_count INT, is_active INT, created_by BIGINT")
GIVEN = ["code", "discount_percent", "valid_to", "created_by"]


def broken_rules() -> dict[str, Column]:
    """What makes a row unfit for the table."""
    return {"bad_discount": ~F.coalesce(F.col("discount_percent").between(1, 100), F.lit(False)),
            **{f"missing_{c}": F.col(c).isNull() for c in ("code", "valid_to", "created_by")}}


def register_promocodes(spark: SparkSession, batch: DataFrame, database: str, order: str,
                        run_at: dt.datetime = dt.datetime(1998, 1, 1)) -> DataFrame:
    """Add the new codes of ``batch`` to ``database.promocodes``.

    The table is created if it is absent. ``batch`` has the columns in
    ``GIVEN`` and ``order``; the others take their defaults, ``valid_from`` the
    time ``run_at``. Of several sound rows with one code the first by ``order``
    counts. Codes that are stored already stay as they are. New ids continue
    the stored ones without gaps, by ``order``. Other rows go to
    ``database.promocodes_rejected`` with the rules they break, among them
    ``code_taken``. Returns the table.

    The new rows are settled in a staged copy before the table is touched.
    """
    table, rejects = f"{database}.promocodes", f"{database}.promocodes_rejected"
    tbl.ensure_table(spark, table, COLUMNS, {"used_count": 0, "is_active": 1})
    tbl.ensure_table(spark, rejects, "code STRING, discount_percent INT, valid_to TIMESTAMP_NTZ, created_by BIGINT, "
                                     "position BIGINT, reasons ARRAY<STRING>")
    spark.sql(f"ALTER TABLE {table} ALTER COLUMN valid_from SET DEFAULT TIMESTAMP_NTZ'{run_at:%Y-%m-%d %H:%M:%S}'")
    sound, broken = validate(batch.select(*GIVEN, F.col(order).cast("long").alias("position")), broken_rules())
    stored = spark.table(table)
    path = scratch_path(spark, "promocodes")
    tbl.insert_missing(stored, sound, "code", "position").write.parquet(path)
    new = spark.read.parquet(path)
    last = stored.agg(F.coalesce(F.max("promo_id"), F.lit(0))).first()[0]
    ids = tbl.dense_ids(new, "position", "promo_id", last)
    taken = sound.join(new.select("position"), "position", "left_anti").withColumn("reasons", F.array(F.lit("code_taken")))
    names = [*GIVEN, "position", "reasons"]
    broken.select(*names).unionByName(taken.select(*names)).write.insertInto(rejects)
    new.join(ids, "position").select("promo_id", *GIVEN).createOrReplaceTempView("new_promocodes")
    spark.sql(f"INSERT INTO {table} (promo_id, {', '.join(GIVEN)}) SELECT * FROM new_promocodes")
    spark.catalog.dropTempView("new_promocodes")
    return spark.table(table)
