"""Airline queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir, **params)`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the tests run both and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import airline as ops
from tessera.operators import journeys
from tessera.operators import tables as tbl
from tessera.plans import sqltext as q
from tessera.session import scratch_path
from tessera.sources.tables import dimension, read_if_stored, read_table
from tessera.sources import writers


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _dim(spark, data_dir, name):
    return dimension(spark, data_dir, name)


# --------------------------------------------------------------------------

def seat_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat count, per-class counts and shares, and sorted seat numbers per aircraft."""
    return ops.seat_class_mix(_t(spark, data_dir, "seats"))


SEAT_CLASS_MIX_SQL = f"""
SELECT aircraft_code, count(*) AS seats_count,
  count(*) FILTER (WHERE fare_conditions = 'Business') AS business_seats,
  count(*) FILTER (WHERE fare_conditions = 'Economy') AS economy_seats,
  count(*) FILTER (WHERE fare_conditions = 'Comfort') AS comfort_seats,
  {q.ratio("count(*) FILTER (WHERE fare_conditions = 'Business') * 100", "count(*)", 1, "DECIMAL(4,1)")} AS business_percent,
  {q.ratio("count(*) FILTER (WHERE fare_conditions = 'Economy') * 100", "count(*)", 1, "DECIMAL(4,1)")} AS economy_percent,
  {q.ratio("count(*) FILTER (WHERE fare_conditions = 'Comfort') * 100", "count(*)", 1, "DECIMAL(4,1)")} AS comfort_percent,
  list_sort(list(seat_no)) AS seats_array
FROM seats GROUP BY aircraft_code
"""


def fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight fare minimum, maximum, mean, range, median and sorted fares."""
    return ops.fare_stats(_t(spark, data_dir, "ticket_flights"))


FARE_STATS_SQL = f"""
SELECT flight_id, min(amount) AS min_amount, max(amount) AS max_amount,
  {q.mean("amount", 2, "DECIMAL(14,2)")} AS avg_amount,
  CAST(max(amount) - min(amount) AS DECIMAL(11,2)) AS amount_dif,
  quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
  list_sort(list(amount)) AS amount_array
FROM ticket_flights GROUP BY flight_id
"""


def monthly_bookings(spark: SparkSession, data_dir: str, with_array: bool = True) -> DataFrame:
    """Bookings per month number (years merged): count, sum, mean, sorted amounts."""
    return ops.monthly_bookings(_t(spark, data_dir, "bookings"), with_array)


MONTHLY_BOOKINGS_SQL = f"""
SELECT CAST(month(book_date) AS INTEGER) AS book_month, count(*) AS book_count,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS book_total_amount,
  {q.mean("total_amount", 2, "DECIMAL(14,2)")} AS book_avg_amount,
  list_sort(list(total_amount)) AS total_amount_array
FROM bookings GROUP BY 1
"""


def airport_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, distinct destinations and sorted destination codes per origin."""
    return ops.airport_destinations(_t(spark, data_dir, "flights"))


AIRPORT_DESTINATIONS_SQL = """
SELECT departure_airport, count(*) AS flights_count,
  count(DISTINCT arrival_airport) AS unique_arrival_airport_count,
  list_sort(list(DISTINCT arrival_airport)) AS arrival_airport_array
FROM flights GROUP BY departure_airport
"""


def low_traffic_airports(spark: SparkSession, data_dir: str, below: int = 150) -> DataFrame:
    """Airports with fewer than ``below`` departures."""
    return ops.low_traffic_airports(_t(spark, data_dir, "flights"),
                                    _dim(spark, data_dir, "airports"), below)


LOW_TRAFFIC_AIRPORTS_SQL = """
SELECT a.airport_name, f.departure_airport, count(f.flight_no) AS flights_count
FROM flights f JOIN airports a ON f.departure_airport = a.airport_code
GROUP BY f.departure_airport, a.airport_name
HAVING count(f.flight_no) < 150
"""


def ticket_sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg counts and mean fares over seven grouping sets of class, month, airport name."""
    return ops.ticket_sales_breakdown(_t(spark, data_dir, "ticket_flights"),
                                      _t(spark, data_dir, "flights"),
                                      _dim(spark, data_dir, "airports"))


TICKET_SALES_BREAKDOWN_SQL = f"""
SELECT tf.fare_conditions, CAST(month(f.scheduled_departure) AS INTEGER) AS departure_month,
  a.airport_name, count(*) AS total_count,
  {q.mean("tf.amount", 2, "DECIMAL(14,2)")} AS avg_amount
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
JOIN airports a ON a.airport_code = f.departure_airport
GROUP BY GROUPING SETS ((tf.fare_conditions), (departure_month), (a.airport_name),
  (tf.fare_conditions, departure_month), (tf.fare_conditions, a.airport_name),
  (departure_month, a.airport_name), ())
"""


def airport_delay_stats(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Departure delay min, max and mean per airport; also registers the SQL
    table function ``airport_delay_stats(code)``."""
    flights = _t(spark, data_dir, "flights")
    register_airport_delay_stats(spark, flights)
    if code is not None:
        return spark.sql("SELECT * FROM airport_delay_stats(:code)", args={"code": code})
    return ops.airport_delay_stats(flights)


def register_airport_delay_stats(spark: SparkSession, flights: DataFrame,
                                 name: str = "airport_delay_stats") -> None:
    """SQL table function ``name(code)`` over ``flights``. The code filter
    is pushed below the aggregate into the scan."""
    view = f"{name}_by_airport"
    ops.airport_delay_stats(flights).createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(code STRING)
        RETURNS TABLE (departure_airport STRING, min_delay DECIMAL(18,6),
                       max_delay DECIMAL(18,6), avg_delay DECIMAL(18,2))
        RETURN SELECT departure_airport, min_delay, max_delay, avg_delay
               FROM {view} WHERE departure_airport = {name}.code""")


AIRPORT_DELAY_STATS_SQL = f"""
SELECT departure_airport,
  {q.us_to_seconds(f"min({q.delay_us()})")} AS min_delay,
  {q.us_to_seconds(f"max({q.delay_us()})")} AS max_delay,
  {q.ratio(f"sum({q.delay_us()})", f"count({q.delay_us()}) * 1000000", 2, "DECIMAL(18,2)")} AS avg_delay
FROM flights GROUP BY departure_airport
"""


def flight_load(spark: SparkSession, data_dir: str, match_flight: bool = False) -> DataFrame:
    """Per flight: seats, occupied seats and load percentage."""
    return ops.flight_load(_t(spark, data_dir, "flights"), _dim(spark, data_dir, "seats"),
                           _t(spark, data_dir, "boarding_passes"),
                           _t(spark, data_dir, "ticket_flights"), match_flight)


_FLIGHT_LOAD_CTE = f"""
seat_counts AS (SELECT aircraft_code, count(*) AS total_seats FROM seats GROUP BY aircraft_code),
occupied AS (
  SELECT tf.flight_id, count(DISTINCT bp.seat_no) AS occupied_seats
  FROM ticket_flights tf JOIN boarding_passes bp ON bp.ticket_no = tf.ticket_no
  GROUP BY tf.flight_id),
loads AS (
  SELECT f.flight_id, f.scheduled_departure, sc.total_seats,
    coalesce(o.occupied_seats, 0) AS occupied_seats,
    {q.ratio("coalesce(o.occupied_seats, 0) * 100", "sc.total_seats", 2, "DECIMAL(8,2)")} AS load_percentage
  FROM flights f JOIN seat_counts sc ON sc.aircraft_code = f.aircraft_code
  LEFT JOIN occupied o ON o.flight_id = f.flight_id)
"""

FLIGHT_LOAD_SQL = f"WITH {_FLIGHT_LOAD_CTE} SELECT * FROM loads"


def weekday_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-flight load percentage per weekday (Sunday = 0)."""
    return ops.weekday_load(flight_load(spark, data_dir))


WEEKDAY_LOAD_SQL = f"""WITH {_FLIGHT_LOAD_CTE}
SELECT CAST(dayofweek(scheduled_departure) AS INTEGER) AS day_of_week,
  {q.mean("load_percentage", 2, "DECIMAL(8,2)")} AS avg_load_percentage
FROM loads GROUP BY 1 ORDER BY 1
"""


def delayed_flights_named(spark: SparkSession, data_dir: str,
                          airport_codes: list[str] | None = None,
                          threshold: int = 10) -> DataFrame:
    """Stage flights from chosen airports with their delay in minutes in a
    session table, list those delayed beyond ``threshold`` with the airport
    name, then drop the staging table."""
    flights = _t(spark, data_dir, "flights")
    airports = _dim(spark, data_dir, "airports")
    if airport_codes is None:
        chosen = airports.join(ops.city_with_most_airports(airports), "city", "left_semi")
    else:
        chosen = airports.where(F.col("airport_code").isin(list(airport_codes)))
    with tbl.staging_table(spark, ops.stage_delays(flights, chosen), "staged_flights") as staged:
        return ops.delayed_flights_named(staged, airports, threshold)


DELAYED_FLIGHTS_NAMED_SQL = f"""
WITH top_city AS (SELECT city FROM airports GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
chosen AS (SELECT airport_code FROM airports WHERE city IN (SELECT city FROM top_city)),
staged AS (
  SELECT flight_id, departure_airport, arrival_airport,
    {q.ratio(q.delay_us(), "60000000", 0, "INTEGER")} AS delay_minutes
  FROM flights WHERE departure_airport IN (SELECT airport_code FROM chosen))
SELECT s.flight_id, s.departure_airport, s.arrival_airport, a.airport_name AS departure_airport_name,
  s.delay_minutes
FROM staged s JOIN airports a ON a.airport_code = s.departure_airport
WHERE s.delay_minutes > 10
"""


def route_schedule_export(spark: SparkSession, data_dir: str, departure_name: str | None = None,
                          arrival_name: str | None = None, out_path: str | None = None) -> DataFrame:
    """Flights between two named airports with times, model and mean fare,
    written as CSV with a header to ``out_path`` (a new scratch folder when
    not given). Returns the exported rows."""
    flights = _t(spark, data_dir, "flights")
    airports = _dim(spark, data_dir, "airports")
    if departure_name is None or arrival_name is None:
        route = ops.busiest_route_names(flights, airports)
    else:
        route = spark.createDataFrame([(departure_name, arrival_name)],
                                      "departure_airport_name string, arrival_airport_name string")
    rows = ops.route_schedule(flights, _dim(spark, data_dir, "aircrafts"),
                              _t(spark, data_dir, "ticket_flights"), airports, route)
    writers.write_csv(rows.orderBy("scheduled_departure", "flight_id"),
                      out_path or scratch_path(spark, "route_schedule_csv"))
    return rows


ROUTE_SCHEDULE_EXPORT_SQL = f"""
WITH named AS (
  SELECT f.*, d.airport_name AS departure_airport_name, a.airport_name AS arrival_airport_name
  FROM flights f JOIN airports d ON d.airport_code = f.departure_airport
  JOIN airports a ON a.airport_code = f.arrival_airport),
route AS (
  SELECT departure_airport_name, arrival_airport_name FROM named
  GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT n.departure_airport_name, n.arrival_airport_name, n.flight_id, n.flight_no,
  n.scheduled_departure, n.scheduled_arrival, ac.model,
  {q.mean("tf.amount", 2, "DECIMAL(14,2)")} AS avg_amount
FROM named n JOIN route r USING (departure_airport_name, arrival_airport_name)
JOIN aircrafts ac ON ac.aircraft_code = n.aircraft_code
JOIN ticket_flights tf ON tf.flight_id = n.flight_id
GROUP BY ALL
"""


def apply_status_updates(spark: SparkSession, flights: DataFrame, updates: DataFrame,
                         out_path: str | None = None) -> tuple[DataFrame, dict]:
    """Apply a batch of ``(flight_id, new_status, seq)`` updates to flights:
    the last update per id wins, unknown ids are reported and skipped. The
    new table is written to a new location (never over the input) and read
    back; every update is kept with its outcome in ``<out_path>_updates``.
    Returns the new table and ``{"applied", "unknown"}`` counts."""
    path = out_path or scratch_path(spark, "flights_updated")
    writers.write_table(tbl.audit_updates(flights, updates, "flight_id", "seq"), f"{path}_updates")
    audited = spark.read.parquet(f"{path}_updates").withColumnRenamed("new_status", "status")
    writers.write_table(tbl.apply_audited(flights, audited, "flight_id", ["status"]), path)
    return spark.read.parquet(path), tbl.count_outcomes(audited)


def route_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per departure and arrival city."""
    return ops.route_avg_fare(_t(spark, data_dir, "ticket_flights"),
                              _t(spark, data_dir, "flights"), _dim(spark, data_dir, "airports"))


_ROUTE_LEGS = """
legs AS (
  SELECT d.city AS departure_city, a.city AS arrival_city, tf.amount
  FROM ticket_flights tf JOIN flights f ON f.flight_id = tf.flight_id
  JOIN airports d ON d.airport_code = f.departure_airport
  JOIN airports a ON a.airport_code = f.arrival_airport)
"""

ROUTE_AVG_FARE_SQL = f"""WITH {_ROUTE_LEGS}
SELECT departure_city, arrival_city, {q.mean("amount", 2, "DECIMAL(14,2)")} AS avg_amount
FROM legs GROUP BY 1, 2
"""


def top_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` city pairs with the most legs sold."""
    return ops.top_routes(_t(spark, data_dir, "ticket_flights"), _t(spark, data_dir, "flights"),
                          _dim(spark, data_dir, "airports"), k)


TOP_ROUTES_SQL = f"""WITH {_ROUTE_LEGS}
SELECT departure_city, arrival_city, count(*) AS tickets_sold
FROM legs GROUP BY 1, 2 ORDER BY tickets_sold DESC, 1, 2 LIMIT 5
"""


def top_passengers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` passengers with the most flight legs."""
    return ops.top_passengers(_t(spark, data_dir, "tickets"),
                              _t(spark, data_dir, "ticket_flights"), k)


TOP_PASSENGERS_SQL = """
SELECT t.passenger_id, count(*) AS flights_count
FROM tickets t JOIN ticket_flights tf ON tf.ticket_no = t.ticket_no
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def passenger_boardings(spark: SparkSession, data_dir: str, ids: list[str] | None = None,
                        below: int = 100) -> DataFrame:
    """Boarding numbers below ``below`` of the given passengers (default: the
    two with the most tickets)."""
    tickets = _t(spark, data_dir, "tickets")
    if ids is None:
        chosen = ops.frequent_passengers(tickets, 2)
    else:
        chosen = spark.createDataFrame([(i,) for i in ids], "passenger_id string")
    # both choices are small by construction: a top-2 or a literal list
    return ops.passenger_boardings(_t(spark, data_dir, "boarding_passes"), tickets,
                                   _dim(spark, data_dir, "seats"),
                                   _t(spark, data_dir, "bookings"), chosen, below,
                                   ids_bounded=True)


PASSENGER_BOARDINGS_SQL = """
WITH ids AS (SELECT passenger_id FROM tickets GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2)
SELECT bp.boarding_no, t.passenger_id
FROM boarding_passes bp JOIN tickets t ON t.ticket_no = bp.ticket_no
JOIN seats s ON s.seat_no = bp.seat_no
JOIN bookings b ON b.book_ref = t.book_ref
WHERE t.passenger_id IN (SELECT passenger_id FROM ids) AND bp.boarding_no < 100
"""


def flights_from_city(spark: SparkSession, data_dir: str, city: str | None = None,
                      view_name: str = "flights_from_city") -> DataFrame:
    """Flights departing from any airport of ``city``, registered as a view."""
    df = ops.flights_from_city(_t(spark, data_dir, "flights"), _dim(spark, data_dir, "airports"),
                               city)
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


FLIGHTS_FROM_CITY_SQL = """
SELECT flight_id, flight_no, scheduled_departure, scheduled_arrival, departure_airport,
  arrival_airport, status, aircraft_code
FROM flights WHERE departure_airport IN (
  SELECT airport_code FROM airports WHERE city = (
    SELECT city FROM airports GROUP BY city ORDER BY count(*) DESC, city LIMIT 1))
"""


def one_stop_routes(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Distinct one-stop routes from ``origin`` (default: the busiest
    departure airport) with names; also registers the SQL table function
    ``one_stop_routes(code)``."""
    flights = _t(spark, data_dir, "flights")
    airports = _dim(spark, data_dir, "airports")
    register_one_stop_routes(spark, flights, airports)
    if origin is None:
        origin_df = ops.busiest_departure_airport(flights)
    else:
        origin_df = spark.createDataFrame([(origin,)], "origin_airport string")
    return ops.one_stop_routes(flights, airports, origin_df, origin_bounded=True)


def register_one_stop_routes(spark: SparkSession, flights: DataFrame, airports: DataFrame,
                             name: str = "one_stop_routes") -> None:
    """SQL table function ``name(code)``: one-stop routes from ``code``."""
    origins = flights.select(F.col("departure_airport").alias("origin_airport")).distinct()
    ops.one_stop_routes(flights, airports, origins).createOrReplaceTempView(f"{name}_all")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(code STRING)
        RETURNS TABLE (origin_airport STRING, connection_airport STRING,
                       destination_airport STRING, origin_airport_name STRING,
                       connection_airport_name STRING, destination_airport_name STRING)
        RETURN SELECT * FROM {name}_all WHERE origin_airport = {name}.code""")


ONE_STOP_ROUTES_SQL = """
WITH origin AS (SELECT departure_airport AS code FROM flights GROUP BY 1
                ORDER BY count(*) DESC, 1 LIMIT 1),
pairs AS (SELECT DISTINCT departure_airport, arrival_airport FROM flights),
r AS (
  SELECT DISTINCT p1.departure_airport AS origin_airport, p1.arrival_airport AS connection_airport,
    p2.arrival_airport AS destination_airport
  FROM pairs p1 JOIN pairs p2 ON p2.departure_airport = p1.arrival_airport
  WHERE p1.departure_airport = (SELECT code FROM origin)
    AND p2.arrival_airport <> p1.departure_airport)
SELECT r.*, o.airport_name AS origin_airport_name, c.airport_name AS connection_airport_name,
  d.airport_name AS destination_airport_name
FROM r JOIN airports o ON o.airport_code = r.origin_airport
JOIN airports c ON c.airport_code = r.connection_airport
JOIN airports d ON d.airport_code = r.destination_airport
"""


def above_average_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed flights delayed strictly more than the mean departed flight."""
    return ops.above_average_delay(_t(spark, data_dir, "flights"))


ABOVE_AVERAGE_DELAY_SQL = f"""
WITH d AS (SELECT flight_id, departure_airport, arrival_airport, {q.delay_us()} AS us
           FROM flights WHERE actual_departure IS NOT NULL)
SELECT flight_id, departure_airport, arrival_airport, {q.us_to_seconds("us")} AS delay
FROM d WHERE us::HUGEINT * (SELECT count(*) FROM d) > (SELECT sum(us)::HUGEINT FROM d)
"""


def seat_lookup(spark: SparkSession, data_dir: str, seat: str = "13A") -> DataFrame:
    """Every boarding pass for one seat number."""
    return ops.seat_lookup(_t(spark, data_dir, "boarding_passes"), seat)


SEAT_LOOKUP_SQL = """
SELECT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes WHERE seat_no = '13A'
"""


def flights_per_airport_summary(spark: SparkSession, data_dir: str,
                                store_path: str | None = None) -> DataFrame:
    """Stored count of flights per departure airport over the current
    flights; returns the stored summary."""
    store = tbl.FlightSummaryStore(spark, store_path or scratch_path(spark, "flights_store"))
    store.load(_t(spark, data_dir, "flights"))
    return store.summary()


FLIGHTS_PER_AIRPORT_SUMMARY_SQL = """
SELECT departure_airport, count(flight_id) AS flight_count FROM flights GROUP BY 1
"""


def flights_monthly_layout(spark: SparkSession, data_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Write flights partitioned by year-month and sorted by flight id within
    files; returns one row per written partition."""
    path = out_path or scratch_path(spark, "flights_monthly")
    writers.write_monthly(ops.with_yyyymm(_t(spark, data_dir, "flights")), path,
                          "yyyymm", "flight_id")
    return ops.partition_summary(spark.read.parquet(path))


FLIGHTS_MONTHLY_LAYOUT_SQL = """
SELECT CAST(year(scheduled_departure) * 100 + month(scheduled_departure) AS INTEGER) AS yyyymm,
  count(*) AS flights, min(flight_id) AS min_flight_id, max(flight_id) AS max_flight_id
FROM flights GROUP BY 1
"""


def boarding_pass_seat_layout(spark: SparkSession, data_dir: str,
                              out_path: str | None = None) -> DataFrame:
    """Rewrite boarding passes clustered by seat number; returns the table
    read back."""
    path = out_path or scratch_path(spark, "passes_by_seat")
    writers.write_clustered(_t(spark, data_dir, "boarding_passes"), path, ["seat_no", "flight_id"],
                            bloom_columns=["seat_no"])
    return spark.read.parquet(path).select("ticket_no", "flight_id", "boarding_no", "seat_no")


BOARDING_PASS_SEAT_LAYOUT_SQL = """
SELECT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes
"""


def undeparted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights without an actual departure time."""
    return ops.undeparted_flights(_t(spark, data_dir, "flights"))


UNDEPARTED_FLIGHTS_SQL = """
SELECT flight_id, flight_no, status, scheduled_departure, departure_airport, arrival_airport
FROM flights WHERE actual_departure IS NULL
"""


def flights_by_status(spark: SparkSession, data_dir: str,
                      statuses=("Delayed", "Cancelled")) -> DataFrame:
    """Flights whose status is in ``statuses``."""
    return ops.flights_by_status(_t(spark, data_dir, "flights"), statuses)


FLIGHTS_BY_STATUS_SQL = """
SELECT flight_id, flight_no, status, scheduled_departure FROM flights
WHERE status IN ('Delayed', 'Cancelled')
"""


def bookings_in_period(spark: SparkSession, data_dir: str, lo: str = "2026-01-01",
                       hi: str = "2026-01-31") -> DataFrame:
    """Bookings made between two dates, both included."""
    return ops.bookings_in_period(_t(spark, data_dir, "bookings"), lo, hi)


BOOKINGS_IN_PERIOD_SQL = """
SELECT book_ref, book_date, total_amount FROM bookings
WHERE CAST(book_date AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
"""


def passenger_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per phone number in a ticket's contact data."""
    return ops.passenger_phones(_t(spark, data_dir, "tickets"))


PASSENGER_PHONES_SQL = """
WITH p AS (
  SELECT ticket_no, trim(unnest(string_split(json_extract_string(contact_data, '$.phone'), ','))) AS phone
  FROM tickets WHERE json_valid(contact_data))
SELECT DISTINCT ticket_no, phone FROM p WHERE phone <> ''
"""


def passenger_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per e-mail domain of the contact data."""
    return ops.passenger_email_domains(_t(spark, data_dir, "tickets"))


PASSENGER_EMAIL_DOMAINS_SQL = """
WITH e AS (
  SELECT CASE WHEN json_valid(contact_data) THEN json_extract_string(contact_data, '$.email') END AS email
  FROM tickets)
SELECT string_split(email, '@')[2] AS domain, count(*) AS tickets
FROM e GROUP BY 1 ORDER BY tickets DESC, domain NULLS LAST
"""


def route_number_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and aircraft per flight number; numbers with more than one
    break the declared dependency."""
    return ops.route_number_dependency(_t(spark, data_dir, "flights"))


ROUTE_NUMBER_DEPENDENCY_SQL = """
SELECT flight_no, count(DISTINCT (departure_airport, arrival_airport)) AS route_count,
  count(DISTINCT aircraft_code) AS aircraft_count,
  CASE WHEN count(DISTINCT (departure_airport, arrival_airport)) = 1 THEN min(departure_airport) END
    AS departure_airport,
  CASE WHEN count(DISTINCT (departure_airport, arrival_airport)) = 1 THEN min(arrival_airport) END
    AS arrival_airport
FROM flights GROUP BY flight_no
"""


def ticket_legs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket legs with ticket, booking and flight attributes in one table."""
    return ops.ticket_legs_wide(_t(spark, data_dir, "ticket_flights"),
                                _t(spark, data_dir, "tickets"), _t(spark, data_dir, "bookings"),
                                _t(spark, data_dir, "flights"))


TICKET_LEGS_WIDE_SQL = """
SELECT tf.ticket_no, tf.flight_id, t.book_ref, b.book_date, t.passenger_id, t.passenger_name,
  tf.fare_conditions, tf.amount, f.flight_no, f.scheduled_departure, f.departure_airport,
  f.arrival_airport, f.status
FROM ticket_flights tf JOIN tickets t ON t.ticket_no = tf.ticket_no
JOIN bookings b ON b.book_ref = t.book_ref JOIN flights f ON f.flight_id = tf.flight_id
"""


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per flight."""
    return ops.approx_fare_quantiles(_t(spark, data_dir, "ticket_flights"))


def approx_route_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs and approximate distinct passengers per directed route."""
    return ops.approx_route_passengers(_t(spark, data_dir, "ticket_flights"),
                                       _t(spark, data_dir, "tickets"),
                                       _t(spark, data_dir, "flights"))


def flights_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per airport code, busiest first (ties by code)."""
    from tessera.operators.relational import value_counts
    flights = _t(spark, data_dir, "flights")
    return value_counts(flights, "departure_airport").withColumnRenamed("count", "flights")


FLIGHTS_PER_AIRPORT_SQL = """
SELECT departure_airport, count(*) AS flights FROM flights GROUP BY 1
ORDER BY flights DESC, departure_airport NULLS LAST
"""


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay statistics per directed route."""
    return ops.route_delay_stats(_t(spark, data_dir, "flights"))


ROUTE_DELAY_STATS_SQL = f"""
SELECT departure_airport, arrival_airport, count({q.delay_us()}) AS departed,
  {q.us_to_seconds(f"min({q.delay_us()})")} AS min_delay,
  {q.us_to_seconds(f"max({q.delay_us()})")} AS max_delay,
  {q.ratio(f"sum({q.delay_us()})", f"count({q.delay_us()}) * 1000000", 2, "DECIMAL(18,2)")} AS avg_delay
FROM flights GROUP BY 1, 2
"""


def seat_lookup_on_layout(spark: SparkSession, data_dir: str, seat: str = "13A",
                          layout_path: str | None = None) -> DataFrame:
    """Seat lookup served from the seat-clustered pass layout (written first
    when ``layout_path`` does not hold it yet): min/max statistics and bloom
    filters let the scan skip files and row groups without the seat."""
    path = layout_path or scratch_path(spark, "passes_by_seat")
    passes = read_if_stored(spark, path)
    if passes is None:
        writers.write_clustered(_t(spark, data_dir, "boarding_passes"), path, ["seat_no", "flight_id"],
                                bloom_columns=["seat_no"])
        passes = spark.read.parquet(path)
    return ops.seat_lookup(passes, seat)


SEAT_LOOKUP_ON_LAYOUT_SQL = SEAT_LOOKUP_SQL


def flights_in_month(spark: SparkSession, data_dir: str, month: int | None = None,
                     layout_path: str | None = None) -> DataFrame:
    """Flights scheduled in one year-month (``yyyymm``; default the busiest
    month, ties to the earliest), read from the month-partitioned layout so
    only that month's folder is listed and scanned."""
    path = layout_path or scratch_path(spark, "flights_monthly")
    table = read_if_stored(spark, path)
    if table is None:
        writers.write_monthly(ops.with_yyyymm(_t(spark, data_dir, "flights")), path,
                              "yyyymm", "flight_id")
        table = spark.read.parquet(path)
    if month is None:
        # one small aggregate row; the month then prunes partitions statically
        month = (table.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.desc("n"), "yyyymm").first()["yyyymm"])
    return table.where(F.col("yyyymm") == int(month)).select(
        "flight_id", "flight_no", "scheduled_departure", "departure_airport",
        "arrival_airport", "status", "yyyymm")


FLIGHTS_IN_MONTH_SQL = """
WITH f AS (SELECT *, CAST(year(scheduled_departure) * 100 + month(scheduled_departure) AS INTEGER)
             AS yyyymm FROM flights),
m AS (SELECT yyyymm FROM f GROUP BY 1 ORDER BY count(*) DESC, yyyymm LIMIT 1)
SELECT flight_id, flight_no, scheduled_departure, departure_airport, arrival_airport, status, yyyymm
FROM f WHERE yyyymm = (SELECT yyyymm FROM m)
"""


def earliest_arrivals(spark: SparkSession, data_dir: str, origin: str | None = None,
                      start: dt.datetime | None = None) -> DataFrame:
    """Earliest scheduled arrival at every airport within reach of ``origin``."""
    return journeys.earliest_arrivals(_t(spark, data_dir, "flights"), _t(spark, data_dir, "airports"), origin, start)


EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE o AS (
  SELECT departure_airport AS code, (SELECT min(scheduled_departure) FROM flights) AS start
  FROM flights GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
c AS (
  SELECT f.flight_id, f.arrival_airport, f.scheduled_arrival FROM flights f, o
  WHERE f.status <> 'Cancelled' AND f.departure_airport = o.code AND f.scheduled_departure >= o.start
  UNION
  SELECT f.flight_id, f.arrival_airport, f.scheduled_arrival
  FROM c JOIN flights f ON f.departure_airport = c.arrival_airport AND f.scheduled_departure >= c.scheduled_arrival
  WHERE f.status <> 'Cancelled')
SELECT c.arrival_airport AS airport_code, a.airport_name, min(c.scheduled_arrival) AS earliest_arrival
FROM c LEFT JOIN airports a ON a.airport_code = c.arrival_airport
WHERE c.arrival_airport <> (SELECT code FROM o) GROUP BY 1, 2
"""


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets sold, passengers boarded and no-shows per departed flight."""
    return ops.no_show_report(*(_t(spark, data_dir, t) for t in ("flights", "ticket_flights", "boarding_passes")))


NO_SHOW_REPORT_SQL = """
SELECT t.flight_id, count(*) AS sold, count(b.ticket_no) AS boarded, count(*) FILTER (WHERE b.ticket_no IS NULL) AS no_shows,
  CAST(coalesce(sum(t.amount) FILTER (WHERE b.ticket_no IS NULL), 0) AS DECIMAL(20,2)) AS no_show_fares
FROM ticket_flights t LEFT JOIN boarding_passes b ON b.ticket_no = t.ticket_no AND b.flight_id = t.flight_id
WHERE t.flight_id IN (SELECT flight_id FROM flights WHERE actual_departure IS NOT NULL) GROUP BY 1
"""
