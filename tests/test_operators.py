"""Operators on small hand-built rows, with odd rows (NULLs, repeats, ties,
empty input) and hand-derived expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tessera.functions.numeric import round_ratio, rounded_mean
from tessera.functions.text import array_mean, email_domain, int_array
from tessera.operators import airline, promotions, sessions, tables


def test_round_ratio_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1001, 100), (-1001, 100), (1, 3), (2, 3), (5, 0), (None, 2)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1, "decimal(10,1)"))
           .collect()]
    assert got == [Decimal("10.0"), Decimal("-10.0"), Decimal("0.3"), Decimal("0.7"), None, None]
    df2 = spark.createDataFrame([(Decimal("10.01"),), (Decimal("10.02"),)], "x decimal(10,2)")
    assert df2.agg(rounded_mean("x")).first()[0] == Decimal("10.02")


def test_text_helpers(spark):
    df = spark.createDataFrame([("a@b.example", "5 4  3"), ("no-at", ""), (None, None)],
                               "email string, g string")
    rows = df.select(email_domain("email").alias("d"), int_array("g").alias("a")).collect()
    assert [r["d"] for r in rows] == ["b.example", None, None]
    assert rows[0]["a"] == [5, 4, 3] and rows[1]["a"] == []
    assert df.select(array_mean(F.array(F.lit(5), F.lit(4)))).first()[0] == 4.5


def _promos(spark):
    # ten sample promo codes: (discount, max_uses, valid_from, valid_to)
    rows = [(5, None, "2025-01-01", "2025-12-31"), (10, 100, "2025-01-01", "2025-03-01"),
            (15, 50, "2025-02-01", "2025-02-28"), (20, 10, "2024-01-01", "2024-12-31"),
            (25, 5, "2025-01-15", "2025-06-15"), (10, 100, "2025-03-01", "2025-04-01"),
            (30, 20, "2025-02-10", "2025-02-20"), (40, 1, "2024-06-01", "2024-12-31"),
            (50, 5, "2025-02-15", "2025-02-15"), (20, 30, "2024-12-01", "2025-01-31")]
    return spark.createDataFrame(rows, "discount_percent int, max_uses int, valid_from string, "
                                       "valid_to string") \
        .withColumn("valid_from", F.to_date("valid_from")).withColumn("valid_to", F.to_date("valid_to"))


def test_discount_bands(spark):
    got = {r.band: (r.codes, r.min_discount, r.max_discount, r.limited)
           for r in promotions.discount_band_stats(_promos(spark)).collect()}
    assert got == {"1-9": (1, 5, 5, 0), "10-29": (6, 10, 25, 6), "30-49": (2, 30, 40, 2),
                   "50+": (1, 50, 50, 1)}


def test_validity_stats(spark):
    got = {r.status: (r.codes, r.avg_discount, r.limited)
           for r in promotions.validity_stats(_promos(spark), "2025-02-15").collect()}
    assert got == {"active": (6, Decimal("22.50"), 5), "expired": (3, Decimal("26.67"), 3),
                   "not_yet_active": (1, Decimal("10.00"), 1)}


def test_session_counts_and_summary(spark):
    s = spark.createDataFrame([(1, 10), (2, 0), (3, 30), (3, 30)], "session_id long, duration_sec long")
    e = spark.createDataFrame([(1,), (1,), (2,), (9,)], "session_id long")
    counts = {r.session_id: (r.duration_sec, r.event_count)
              for r in sessions.session_event_counts(s, e).collect()}
    assert counts == {1: (10, 2), 2: (0, 1), 3: (30, 0)}
    kept = sessions.filter_positive(sessions.session_event_counts(s, e))
    r = sessions.session_summary(kept).first()
    assert (r.avg_duration_sec, r.avg_event_count) == (10.0, 2.0)
    r = sessions.session_summary(kept.where("false")).first()
    assert (r.avg_duration_sec, r.avg_event_count) == (None, None)


def test_update_delete_upsert(spark):
    users = spark.createDataFrame([(i, f"u{i}", 20 + i) for i in range(1, 11)] + [(None, "nobody", 1)],
                                  "id long, name string, age int")
    updated = tables.update_where(users, F.col("id") == 2, {"age": 29})
    kept = tables.delete_where(updated, F.col("id") == 10)
    got = {r.id: r.age for r in kept.collect()}
    assert got[2] == 29 and 10 not in got and None in got and len(got) == 10
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k long, v string")
    incoming = spark.createDataFrame([(1, "new"), (3, "add")], "k long, v string")
    assert sorted(tuple(r) for r in tables.upsert(target, incoming, "k").collect()) == [
        (1, "new"), (2, "keep"), (3, "add")]


def test_update_from_last_wins_and_counts(spark):
    flights = spark.createDataFrame([(1, "Delayed"), (2, "On Time"), (3, "Arrived")],
                                    "flight_id long, status string")
    updates = spark.createDataFrame([(1, "Cancelled", 1), (2, "Delayed", 2), (2, "On Time", 3),
                                     (0, "Cancelled", 4), (-1, "Cancelled", 5)],
                                    "flight_id long, status string, seq long")
    new, counts = tables.update_from(flights, updates, "flight_id", "seq", ["status"])
    assert {r.flight_id: r.status for r in new.collect()} == {1: "Cancelled", 2: "On Time",
                                                              3: "Arrived"}
    assert counts == {"applied": 3, "unknown": 2}


def test_insert_missing_keeps_stored_then_first(spark):
    stored = spark.createDataFrame([(1, "stored")], "k long, v string")
    incoming = spark.createDataFrame([(1, "again", 1), (2, "first", 1), (2, "second", 2)],
                                     "k long, v string, seq long")
    got = tables.insert_missing(stored, incoming, "k", "seq").select("k", "v").collect()
    assert [tuple(r) for r in got] == [(2, "first")]


def test_dense_ids_are_dense_and_ordered(spark):
    values = spark.createDataFrame([(f"n{i:03d}",) for i in range(200)] + [("n005",), (None,)],
                                   "name string").where(F.col("name").isNotNull())
    ids = tables.dense_ids(values, "name", "id", 10, num_buckets=7)
    got = sorted((r.name, r.id) for r in ids.collect())
    assert [i for _, i in got] == list(range(11, 211))


def test_replace_rows_refuses_its_own_input(spark, tmp_out):
    path = f"{tmp_out}/t"
    tables.replace_rows(spark.createDataFrame([(1,)], "k int"), path)
    tables.replace_rows(spark.createDataFrame([(2,), (3,)], "k int"), path)
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [2, 3]
    with pytest.raises(ValueError):
        tables.replace_rows(spark.read.parquet(path).where("k > 2"), path)


def test_broken_contacts_give_no_phones(spark):
    # made-up contact data
    contacts = ['{"phone": "+1, +2 ,,+1"}', '{"phone": "+3"} tail', '{"phone": "+4"', '{"email": "a@b.example"}', "", None,
                '{"phone": "+5"}, {}', '{"phone": "+6"}] [1']
    tickets = spark.createDataFrame([(str(i), c) for i, c in enumerate(contacts)], "ticket_no string, contact_data string")
    found = airline.passenger_phones(tickets)
    assert sorted(map(tuple, found.collect())) == [("0", "+1"), ("0", "+2")]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
