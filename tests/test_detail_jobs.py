"""Deliveries, capsules, sales statistics, exact CSV files, no-shows and account
statements on small rows made up for the tests."""

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tessera.operators import ledger
from tessera.plans import airline, capsules, shop
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("query, sql", [(airline.no_show_report, airline.NO_SHOW_REPORT_SQL),
                                        (shop.sales_stats_mart, shop.SALES_STATS_MART_SQL)], ids=["no_shows", "sales"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert len(assert_same(query(spark, data_dir), sql, data_dir)) > 1


AWKWARD = [None, "", " ", " a ", "a,b", '"', 'a"b', '""', "\\", "a\\", '\\"', "a\nb", "\r\n", "\r", "#x", "null", "\x00", " ", "é🙂", ',"']


def test_capsules_are_loaded_once(spark, tmp_out):
    rows = [{"capsule_serial": 1, "type": "Dragon", "original_launch": "2010-12-08T15:43:00", "reuse_count": 0},
            {"capsule_serial": 2, "type": "Dragon", "reuse_count": 3}, {"capsule_serial": 3, "type": None, "reuse_count": 1}]
    os.makedirs(f"{tmp_out}/in")
    with open(f"{tmp_out}/in/a.json", "w") as file:
        json.dump(rows, file, indent=1)
    for _ in range(2):
        found = capsules.run_capsule_report(spark, f"{tmp_out}/in", f"{tmp_out}/ns").collect()
        launch = dt.datetime(2010, 12, 8, 15, 43)
        assert [tuple(r) for r in found] == [("Dragon", 2, 1, launch, launch, 1.5)]
    assert sorted(r["capsule_serial"] for r in spark.read.parquet(f"{tmp_out}/ns/reports/unlaunched").collect()) == [2, 3]


def test_sales_stats_keep_ids_and_take_changes(spark, data_root, tmp_out):
    data_dir = os.path.join(data_root, "odd")
    shop.sales_stats_mart(spark, data_dir, tmp_out)
    stored = lambda: {r["period"]: r for r in shop.refresh_sales_stats(spark, tmp_out).collect()}
    first = stored()
    assert first == stored() and sorted(r["stat_id"] for r in first.values()) == [*range(1, len(first) + 1)]
    spark.createDataFrame([("o-new", dt.datetime(2030, 1, 1))], "order_id string, order_date timestamp_ntz").write.mode(
        "append").parquet(f"{tmp_out}/dds/orders")
    items = spark.read.parquet(f"{tmp_out}/dds/order_items")
    items.limit(1).withColumns({"item_id": F.lit("i"), "order_id": F.lit("o-new")}).select(items.columns).write.mode(
        "append").parquet(f"{tmp_out}/dds/order_items")
    later = stored()
    assert later.pop(dt.date(2030, 1, 1))["stat_id"] == len(first) + 1 and later == first


def test_sales_are_summed_once(spark, data_root, tmp_out, monkeypatch):
    plans, assign = [], shop.tbl.assign_keys

    def watched(incoming, *rest):
        plans.append(incoming._jdf.queryExecution().optimizedPlan().toString())
        return assign(incoming, *rest)

    monkeypatch.setattr(shop.tbl, "assign_keys", watched)
    for _ in range(2):
        shop.sales_stats_mart(spark, os.path.join(data_root, "odd"), tmp_out)
    assert len(plans) == 2 and not any("Aggregate" in plan or "order_items" in plan for plan in plans)


def test_no_shows(spark):
    at = dt.datetime(2026, 1, 1)
    flights = spark.createDataFrame([(1, at), (2, None), (3, at), (4, at)], "flight_id long, actual_departure timestamp_ntz")
    legs = spark.createDataFrame([("a", 1, D("10.50")), ("b", 1, D("7.00")), ("a", 3, D("1.00")), ("a", 2, D("2.00"))],
                                 "ticket_no string, flight_id long, amount decimal(10,2)")
    passes = spark.createDataFrame([("b", 1), ("a", 3), ("x", 1)], "ticket_no string, flight_id long")
    found = airline.ops.no_show_report(flights, legs, passes).orderBy("flight_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 1, D("10.50")), (3, 1, 1, 0, D("0.00"))]


def test_statements_and_suspicious_withdrawals(spark):
    day = lambda n: dt.datetime(2026, 1, n, 12)
    rows = [(1, 1, day(1), "deposit", 10000), (1, 2, day(1), "withdraw", 5000), (1, 3, day(1), "withdraw", 5001),
            (1, 4, day(4), "withdraw", 2501), (1, 5, day(4), "view", 3), (1, 6, None, "deposit", 100), (1, 7, None, "withdraw", None)]
    txns = spark.createDataFrame([(a, e, t, k, c and D(c) / 100) for a, e, t, k, c in rows],
                                 "account long, event_id long, ts timestamp_ntz, txn_type string, amount decimal(12,2)")
    book = ledger.guarded_ledger(txns, [F.asc_nulls_last("ts"), F.asc("event_id")])
    odd = {r["event_id"]: (r["balance_before"], r["accepted"]) for r in ledger.suspicious_withdrawals(book).collect()}
    assert odd == {3: (D("50.00"), False), 4: (D("50.00"), True)}
    found = [tuple(map(lambda v: float(v) if isinstance(v, D) else v, r[1:])) for r in
             map(tuple, ledger.daily_statements(book).orderBy(F.asc_nulls_last("day")).collect())]
    assert found == [(dt.date(2026, 1, 1), 0, 100, 50, 1, 50), (dt.date(2026, 1, 2), 50, 0, 0, 0, 50),
                     (dt.date(2026, 1, 3), 50, 0, 0, 0, 50), (dt.date(2026, 1, 4), 50, 0, 25.01, 0, 24.99),
                     (None, 24.99, 1, 0, 0, 25.99)]
    assert spark_rows(ledger.daily_statements(book.limit(0))) == []
