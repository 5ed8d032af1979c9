"""Airline queries against their expected-result SQL at sf0.01 and on the odd
tables (nulls, repeated rows and keys)."""

import os

import pytest

from tessera.plans import airline as plans
from tests.oracle import assert_same

CASES = [
    ("seat_class_mix", plans.SEAT_CLASS_MIX_SQL),
    ("fare_stats", plans.FARE_STATS_SQL),
    ("monthly_bookings", plans.MONTHLY_BOOKINGS_SQL),
    ("airport_destinations", plans.AIRPORT_DESTINATIONS_SQL),
    ("low_traffic_airports", plans.LOW_TRAFFIC_AIRPORTS_SQL),
    ("ticket_sales_breakdown", plans.TICKET_SALES_BREAKDOWN_SQL),
    ("airport_delay_stats", plans.AIRPORT_DELAY_STATS_SQL),
    ("flight_load", plans.FLIGHT_LOAD_SQL),
    ("weekday_load", plans.WEEKDAY_LOAD_SQL),
    ("delayed_flights_named", plans.DELAYED_FLIGHTS_NAMED_SQL),
    ("route_schedule_export", plans.ROUTE_SCHEDULE_EXPORT_SQL),
    ("route_avg_fare", plans.ROUTE_AVG_FARE_SQL),
    ("top_routes", plans.TOP_ROUTES_SQL),
    ("top_passengers", plans.TOP_PASSENGERS_SQL),
    ("passenger_boardings", plans.PASSENGER_BOARDINGS_SQL),
    ("flights_from_city", plans.FLIGHTS_FROM_CITY_SQL),
    ("one_stop_routes", plans.ONE_STOP_ROUTES_SQL),
    ("above_average_delay", plans.ABOVE_AVERAGE_DELAY_SQL),
    ("seat_lookup", plans.SEAT_LOOKUP_SQL),
    ("flights_per_airport_summary", plans.FLIGHTS_PER_AIRPORT_SUMMARY_SQL),
    ("flights_monthly_layout", plans.FLIGHTS_MONTHLY_LAYOUT_SQL),
    ("boarding_pass_seat_layout", plans.BOARDING_PASS_SEAT_LAYOUT_SQL),
    ("undeparted_flights", plans.UNDEPARTED_FLIGHTS_SQL),
    ("flights_by_status", plans.FLIGHTS_BY_STATUS_SQL),
    ("bookings_in_period", plans.BOOKINGS_IN_PERIOD_SQL),
    ("passenger_phones", plans.PASSENGER_PHONES_SQL),
    ("passenger_email_domains", plans.PASSENGER_EMAIL_DOMAINS_SQL),
    ("route_number_dependency", plans.ROUTE_NUMBER_DEPENDENCY_SQL),
    ("ticket_legs_wide", plans.TICKET_LEGS_WIDE_SQL),
    ("flights_per_airport", plans.FLIGHTS_PER_AIRPORT_SQL),
    ("route_delay_stats", plans.ROUTE_DELAY_STATS_SQL),
    ("seat_lookup_on_layout", plans.SEAT_LOOKUP_ON_LAYOUT_SQL),
    ("flights_in_month", plans.FLIGHTS_IN_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(plans, name)(spark, data_dir)
    ordered = name in ("weekday_load", "top_routes", "top_passengers", "flights_per_airport")
    assert_same(df, sql, data_dir, ordered=ordered)


def test_table_functions(spark, sf001):
    from pyspark.sql import functions as F
    from tessera.sources.tables import read_table
    all_stats = {r.departure_airport: r for r in plans.airport_delay_stats(spark, sf001).collect()}
    code = sorted(all_stats)[0]
    one = spark.sql("SELECT * FROM airport_delay_stats(:c)", args={"c": code}).collect()
    assert len(one) == 1 and one[0] == all_stats[code]
    assert spark.sql("SELECT * FROM airport_delay_stats('???')").count() == 0
    routes = plans.one_stop_routes(spark, sf001)
    origin = routes.first().origin_airport
    via_sql = spark.sql("SELECT * FROM one_stop_routes(:c)", args={"c": origin})
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, routes.collect()))
    flights = read_table(spark, sf001, "flights")
    other = flights.where(F.col("departure_airport") != origin).first().departure_airport
    assert spark.sql("SELECT * FROM one_stop_routes(:c)", args={"c": other}).count() == \
        plans.one_stop_routes(spark, sf001, other).count()


def test_flights_in_month_prunes_partitions(spark, sf001):
    df = plans.flights_in_month(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "(yyyymm#" in plan
