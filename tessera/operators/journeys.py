"""Journeys over several flights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def busiest_airport(flights: DataFrame) -> str | None:
    """The departure airport with the most flights, ties by code."""
    first = flights.groupBy("departure_airport").count().orderBy(F.desc("count"), "departure_airport").first()
    return first and first["departure_airport"]


def earliest_arrivals(flights: DataFrame, airports: DataFrame, origin: str | None = None,
                      start: dt.datetime | None = None) -> DataFrame:
    """The earliest scheduled arrival at every airport that can be reached from
    ``origin`` by flights departing at ``start`` or later, with any number of
    connections and no minimum time between them.

    ``origin`` is by default the airport with the most departures, ``start`` the
    first departure of all. Cancelled flights don't count.

    Being at an airport earlier never hurts, so one time per airport is enough.
    Each step takes the flights that can be caught at the airports reached, or
    reached earlier, in the step before, and keeps the improved arrivals. It
    ends when nothing improves: after as many steps as the longest of the best
    journeys has flights. Only these times, a row per airport and step, are
    written and joined with the flights.
    """
    spark, path = flights.sparkSession, scratch_path(flights.sparkSession, "arrivals")
    origin = origin or busiest_airport(flights)
    start = start or flights.agg(F.min("scheduled_departure")).first()[0]
    legs = flights.where("status != 'Cancelled'").select(
        "departure_airport", "scheduled_departure", "arrival_airport", "scheduled_arrival")
    spark.createDataFrame([(origin, start)], "airport string, time timestamp_ntz").write.parquet(f"{path}/step=0")
    step, improved = 0, True
    while improved:
        latest = spark.read.parquet(f"{path}/step={step}")
        known = spark.read.parquet(path).groupBy("airport").agg(F.min("time").alias("known"))
        caught = legs.join(latest, (F.col("departure_airport") == F.col("airport")) & (F.col("scheduled_departure") >= F.col("time")))
        arrivals = caught.groupBy(F.col("arrival_airport").alias("airport")).agg(F.min("scheduled_arrival").alias("time"))
        step += 1
        arrivals.join(known, "airport", "left").where("known IS NULL OR time < known").select("airport", "time").write.parquet(
            f"{path}/step={step}")
        improved = not spark.read.parquet(f"{path}/step={step}").isEmpty()
    best = spark.read.parquet(path).groupBy("airport").agg(F.min("time").alias("earliest_arrival"))
    return best.where(F.col("airport") != origin).join(
        airports.select(F.col("airport_code").alias("airport"), "airport_name"), "airport", "left").select(
        F.col("airport").alias("airport_code"), "airport_name", "earliest_arrival")
