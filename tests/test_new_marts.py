"""Journeys, actor separation, shared orders, segments, key ranges and promo
codes: against expected-result SQL, plain searches and hand-made cases."""

import datetime as dt
import os
import uuid
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, journeys, segments, shop
from tessera.plans import airline, promotions, warehouse
from tessera.plans import segments as segment_plans
from tessera.plans import shop as shop_plans
from tessera.sources.keyranges import key_ranges, range_borders, range_predicates
from tessera.sources.tables import read_table
from tests.oracle import assert_same

CASES = [(airline.earliest_arrivals, airline.EARLIEST_ARRIVALS_SQL),
         (shop_plans.products_bought_together, shop_plans.PRODUCTS_BOUGHT_TOGETHER_SQL),
         (segment_plans.customer_segments_mart, segment_plans.CUSTOMER_SEGMENTS_SQL)]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, query, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert len(assert_same(query(spark, data_dir), sql, data_dir)) > 1


def test_key_ranges_hold_every_row_once(spark, sf001):
    for r in warehouse.text_key_ranges(spark, sf001).groupBy("table_name").agg(
            F.sum("row_count").alias("rows"), F.count("*").alias("n"), F.min("row_share").alias("low"),
            F.max("row_share").alias("high"), F.max("range_no").alias("last")).collect():
        assert r["rows"] == read_table(spark, sf001, r["table_name"]).count() and r["n"] == r["last"] == 16
        assert 0.5 / 16 <= r["low"] <= r["high"] <= 1.5 / 16


def test_key_ranges_of_odd_keys(spark):
    keys = ["", "it's", "Z", "a", "é", "日本", "🙂", *(f"k{i}" for i in range(93)), *["hot"] * 60, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    found = key_ranges(df, "k", 10).orderBy("range_no").collect()
    assert [r["range_no"] for r in found] == [*range(1, len(found) + 1)] and len(found) > 4
    for r in found:
        assert r["row_count"] == sum(k is not None and r["lower_key"] <= k <= r["upper_key"] for k in keys)
    assert sum(r["row_count"] for r in found) == len(keys) - 2
    parts = [df.where(p).count() for p in range_predicates(range_borders(df, "k", 10), "k")]
    assert sum(parts) == len(keys) and len(parts) == len(found)
    assert key_ranges(df.limit(39), "k", 10).count() == 1 and key_ranges(df.limit(0), "k", 10).count() == 0
    assert range_predicates([], "k") == ["1 = 1"]


def test_earliest_arrivals_need_a_slow_first_flight(spark):
    at = lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)
    rows = [("A", 0, "B", 5, "Arrived"), ("A", 1, "C", 2, "Arrived"), ("C", 2, "B", 3, "On Time"), ("B", 4, "D", 5, "Delayed"),
            ("D", 5, "A", 6, "Arrived"), ("D", 5, "X", 6, "Cancelled"), ("D", 4, "E", 5, "Arrived"), ("F", 0, "G", 1, "Arrived")]
    flights = spark.createDataFrame([(a, at(b), c, at(d), s) for a, b, c, d, s in rows],
                                    "departure_airport string, scheduled_departure timestamp_ntz, arrival_airport string, "
                                    "scheduled_arrival timestamp_ntz, status string")
    airports = spark.createDataFrame([("B", "Bee"), ("C", "Sea")], "airport_code string, airport_name string")
    found = {r[0]: r[1:] for r in journeys.earliest_arrivals(flights, airports, "A").collect()}
    assert found == {"B": ("Bee", at(3)), "C": ("Sea", at(2)), "D": (None, at(5))}
    later = {r[0]: r[2] for r in journeys.earliest_arrivals(flights, airports, "A", at(1)).collect()}
    assert later == {"B": at(3), "C": at(2), "D": at(5)}
    assert {r[0] for r in journeys.earliest_arrivals(flights, airports).collect()} == {"A", "E"}  # from D
    assert journeys.earliest_arrivals(flights, airports, "X").count() == 0
    assert journeys.earliest_arrivals(flights.limit(0), airports).count() == 0


def test_separation_equals_a_plain_search(spark):
    draw = np.random.RandomState(6)
    edges = {(int(p), int(m)) for p, m in zip(draw.randint(0, 60, 70), draw.randint(0, 45, 70))} | {(i, 99) for i in range(20)}
    people = spark.createDataFrame([(i, f"n{i % 5}") for i in range(62)], "person_id long, name string")
    movies = spark.createDataFrame([(i,) for i in [*range(40), 99]], "movie_id long")
    acted = spark.createDataFrame([*edges, (1, 99), (500, 99)], "src long, dst long")
    casts = {}
    for p, m in edges:
        if m < 40 or m == 99:
            casts.setdefault(m, set()).add(p)
    films = Counter(p for cast in casts.values() for p in cast)
    start = min(films, key=lambda p: (-films[p], p))

    def search(first):
        hops, latest = {first: 0}, {first}
        while latest:
            latest = {q for c in casts.values() if c & latest for q in c} - set(hops)
            hops.update(dict.fromkeys(latest, max(hops.values()) + 1))
        return hops

    for chosen, want in ((None, search(start)), (61, {61: 0}), (500, {})):
        got = graph.separation(people, movies, acted, chosen).collect()
        assert {r["person_id"]: r["hops"] for r in got} == want and len(got) == len(want)
    assert max(search(start).values()) > 2
    assert graph.separation(people, movies, acted.limit(0)).count() == 0


def test_one_large_order_is_paired_completely(spark):
    orders = {"big": range(40), "small": [1, 2, 2], "single": [5]}
    items = spark.createDataFrame([(o, str(p)) for o, ps in orders.items() for p in ps], "order_id string, product_id string")
    products = spark.createDataFrame([(str(i), f" Name  {i:02d}") for i in range(40)], "product_id string, product_name string")
    for block in (7, 1000):
        found = {(r["product_a"], r["product_b"]): r for r in shop.bought_together(items, products, block).collect()}
        assert set(found) == {(f"name {a:02d}", f"name {b:02d}") for a, b in combinations(range(40), 2)}
        assert found["name 01", "name 02"]["orders_together"] == 2
        assert found["name 01", "name 02"]["lift"] == 2 * 3 / (2 * 2) and found["name 03", "name 05"]["lift"] == 3 / 2


def test_values_are_ranked_without_a_single_partition(spark):
    draw = np.random.RandomState(8).randint(0, 50, 400).tolist()
    below = segments.count_below(spark.createDataFrame([(v,) for v in [*draw, None]], "v int"), "v").collect()
    assert {r["v"]: r["below"] for r in below} == {v: sum(x < v for x in draw) for v in draw}


def test_segments_of_nobody(spark, sf001):
    customers, orders = read_table(spark, sf001, "customer"), read_table(spark, sf001, "orders")
    assert segments.customer_segments(customers.limit(0), orders).count() == 0


def test_promocodes_keep_ids_defaults_and_rejects(spark):
    end, database = dt.datetime(2027, 1, 1), f"promo_test_{uuid.uuid4().hex[:8]}"
    schema = "code string, discount_percent int, valid_to timestamp_ntz, created_by long, n long"
    first = [("A", 5, end, 1, 30), ("A", 6, end, 1, 20), ("B", 0, end, 1, 1), (None, 5, None, 1, 2), ("C", 100, end, 1, 10)]
    later = [("C", 50, end, 2, 1), ("D", 7, end, 2, 5), ("B", 1, end, 2, 4), ("E", None, end, None, 6)]
    promotions.register_promocodes(spark, spark.createDataFrame(first, schema), database, "n")
    table = promotions.register_promocodes(spark, spark.createDataFrame(later, schema), database, "n", dt.datetime(2026, 5, 1))
    rows = table.orderBy("promo_id").collect()
    assert [(r["promo_id"], r["code"], r["discount_percent"]) for r in rows] == [(1, "C", 100), (2, "A", 6), (3, "B", 1), (4, "D", 7)]
    assert [r["valid_from"] for r in rows] == [dt.datetime(1998, 1, 1)] * 2 + [dt.datetime(2026, 5, 1)] * 2
    assert {(r["max_uses"], r["used_count"], r["is_active"]) for r in rows} == {(None, 0, 1)}
    rejected = {(r["code"], r["position"]): r["reasons"] for r in spark.table(f"{database}.promocodes_rejected").collect()}
    assert rejected == {("A", 30): ["code_taken"], ("B", 1): ["bad_discount"], (None, 2): ["missing_code", "missing_valid_to"],
                        ("C", 1): ["code_taken"], ("E", 6): ["bad_discount", "missing_created_by"]}
