"""Airline analytics over flights, tickets, legs, passes, seats and airports.

Every operator takes DataFrames and returns a lazy DataFrame. Where an
aggregate shrinks the data (legs per flight: hundreds to one), fact tables
are aggregated *before* they meet flights or airports, so the wide shuffles
carry partial sums instead of raw legs; where it would not (legs or passes
per ticket: about one), they join directly and save a shuffle. Groups that
can be very large (a hub airport, a frequent flyer) are only ever counted or
summed, which Spark combines map-side. Dimensions (airports, aircrafts,
seats) are small and are broadcast by the caller after a size check (see
``tessera.sources.tables.dimension``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import delay_micros, delay_minutes, weekday0, yyyymm
from tessera.functions.numeric import round_ratio, rounded_mean
from tessera.functions.text import is_json
from tessera.operators.tables import explode_multivalued

FARE_CLASSES = ("Business", "Economy", "Comfort")


# --------------------------------------------------------------------------
# helpers
# --------------------------------------------------------------------------

def legs_per_flight(ticket_flights: DataFrame, by=("flight_id",)) -> DataFrame:
    """Partial aggregate of ticket legs: leg count and exact amount sum."""
    return ticket_flights.groupBy(*by).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("amount").alias("amount_sum"))


def sorted_with_repeats(value_col: str, count_col: str) -> F.Column:
    """Aggregate over ``(value, count)`` rows: the values ascending, each
    repeated ``count`` times. Collecting distinct values with multiplicity
    keeps the shuffled state bounded by the number of distinct values."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(value_col).alias("v"),
                                                  F.col(count_col).alias("n"))))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def _names(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(F.col("airport_code").alias(f"{prefix}_airport"),
                           F.col("airport_name").alias(f"{prefix}_airport_name"),
                           F.col("city").alias(f"{prefix}_city"))


def departure_delay_us(flights: DataFrame) -> F.Column:
    return delay_micros("actual_departure", "scheduled_departure")


def _us_to_seconds(us) -> F.Column:
    return (us.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")


# --------------------------------------------------------------------------
# aggregations
# --------------------------------------------------------------------------

def seat_class_mix(seats: DataFrame) -> DataFrame:
    """Per aircraft: seat count, count and percentage (1 dp) of each fare
    class, and the seat numbers sorted as text."""
    counts = [F.count_if(F.col("fare_conditions") == c).alias(f"{c.lower()}_seats")
              for c in FARE_CLASSES]
    g = seats.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("seats_count"), *counts,
        F.sort_array(F.collect_list("seat_no")).alias("seats_array"))
    pct = [round_ratio(F.col(f"{c.lower()}_seats") * 100, F.col("seats_count"), 1,
                       "decimal(4,1)").alias(f"{c.lower()}_percent") for c in FARE_CLASSES]
    return g.select("aircraft_code", "seats_count",
                    *[f"{c.lower()}_seats" for c in FARE_CLASSES], *pct, "seats_array")


def fare_stats(ticket_flights: DataFrame) -> DataFrame:
    """Per flight: min, max, mean (2 dp), range, interpolated median and the
    sorted fares (repeats kept)."""
    g = ticket_flights.groupBy("flight_id").agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        rounded_mean("amount", 2, "decimal(14,2)").alias("avg_amount"),
        F.percentile(F.col("amount").cast("double"), 0.5).alias("median_amount"),
        F.sort_array(F.collect_list("amount")).alias("amount_array"))
    return g.select("flight_id", "min_amount", "max_amount", "avg_amount",
                    (F.col("max_amount") - F.col("min_amount")).cast("decimal(11,2)")
                    .alias("amount_dif"),
                    "median_amount", "amount_array")


def monthly_bookings(bookings: DataFrame, with_array: bool = True) -> DataFrame:
    """Per month number of booking (years merged): count, sum, mean (2 dp)
    and, unless ``with_array`` is False, every amount ascending.

    Bookings are first reduced to ``(month, amount, n)`` so the shuffle and
    the per-month state grow with the distinct amounts, not the bookings.
    """
    by_amount = (bookings.groupBy(F.month("book_date").alias("book_month"),
                                  F.col("total_amount"))
                 .agg(F.count(F.lit(1)).alias("n")))
    aggs = [F.sum("n").alias("book_count"),
            F.sum(F.col("total_amount") * F.col("n")).cast("decimal(20,2)")
            .alias("book_total_amount")]
    if with_array:
        aggs.append(sorted_with_repeats("total_amount", "n").alias("total_amount_array"))
    g = by_amount.groupBy("book_month").agg(*aggs)
    cols = [F.col("book_month").cast("int"), F.col("book_count").cast("long"),
            "book_total_amount",
            round_ratio(F.col("book_total_amount"), F.col("book_count"), 2,
                        "decimal(14,2)").alias("book_avg_amount")]
    if with_array:
        cols.append("total_amount_array")
    return g.select(*cols)


def airport_destinations(flights: DataFrame) -> DataFrame:
    """Per departure airport: flights, distinct destinations, sorted codes."""
    return flights.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("flights_count"),
        F.count_distinct("arrival_airport").alias("unique_arrival_airport_count"),
        F.sort_array(F.collect_set("arrival_airport")).alias("arrival_airport_array"))


def low_traffic_airports(flights: DataFrame, airports: DataFrame,
                         below: int = 150) -> DataFrame:
    """Airports with fewer than ``below`` departures (``count(flight_no)``);
    airports without departures are absent."""
    per_airport = flights.groupBy("departure_airport").agg(
        F.count("flight_no").alias("flights_count"))
    return (per_airport.join(airports, per_airport.departure_airport == airports.airport_code)
            .where(F.col("flights_count") < below)
            .select("airport_name", "departure_airport", "flights_count"))


def ticket_sales_breakdown(ticket_flights: DataFrame, flights: DataFrame,
                           airports: DataFrame) -> DataFrame:
    """Leg count and mean fare (2 dp) over the seven grouping sets of fare
    class, departure month and departure airport name (singles, pairs and
    the total; not the triple)."""
    per_flight = legs_per_flight(ticket_flights, ("flight_id", "fare_conditions"))
    facts = (per_flight
             .join(flights.select("flight_id", "scheduled_departure", "departure_airport"),
                   "flight_id")
             .join(airports.select(F.col("airport_code").alias("departure_airport"),
                                   "airport_name"), "departure_airport")
             .select("fare_conditions",
                     F.month("scheduled_departure").alias("departure_month"),
                     "airport_name", "legs", "amount_sum"))
    fc, mo, an = F.col("fare_conditions"), F.col("departure_month"), F.col("airport_name")
    sets = [[fc], [mo], [an], [fc, mo], [fc, an], [mo, an], []]
    g = facts.groupingSets(sets, fc, mo, an).agg(
        F.sum("legs").alias("total_count"), F.sum("amount_sum").alias("amount_sum"))
    return g.select("fare_conditions", F.col("departure_month").cast("int"), "airport_name",
                    F.col("total_count").cast("long"),
                    round_ratio(F.col("amount_sum"), F.col("total_count"), 2,
                                "decimal(14,2)").alias("avg_amount"))


def airport_delay_stats(flights: DataFrame, code: str | None = None) -> DataFrame:
    """Per departure airport: min, max and mean (2 dp) departure delay in
    seconds, undeparted flights skipped; ``code`` restricts to one airport."""
    f = flights if code is None else flights.where(F.col("departure_airport") == code)
    us = departure_delay_us(f)
    g = f.groupBy("departure_airport").agg(
        F.min(us).alias("min_us"), F.max(us).alias("max_us"),
        F.sum(us.cast("decimal(20,0)")).alias("sum_us"), F.count(us).alias("n"))
    return g.select("departure_airport",
                    _us_to_seconds(F.col("min_us")).alias("min_delay"),
                    _us_to_seconds(F.col("max_us")).alias("max_delay"),
                    round_ratio(F.col("sum_us"), F.col("n") * F.lit(1_000_000), 2,
                                "decimal(18,2)").alias("avg_delay"))


def occupied_seats(boarding_passes: DataFrame, ticket_flights: DataFrame,
                   match_flight: bool = False) -> DataFrame:
    """Per flight: distinct seat numbers of passes held by its tickets.

    By default a ticket's passes for *any* of its legs count towards each
    of its flights (ticket-number join); ``match_flight`` counts only the
    pass issued for that flight.
    """
    if match_flight:
        return boarding_passes.groupBy("flight_id").agg(
            F.count_distinct("seat_no").alias("occupied_seats"))
    # a ticket holds about one pass, so passes join legs directly; the
    # distinct count is planned as a (flight, seat) aggregate, then a count
    pairs = (ticket_flights.select("ticket_no", "flight_id")
             .join(boarding_passes.select("ticket_no", "seat_no"), "ticket_no"))
    return pairs.groupBy("flight_id").agg(F.count_distinct("seat_no").alias("occupied_seats"))


def flight_load(flights: DataFrame, seats: DataFrame, boarding_passes: DataFrame,
                ticket_flights: DataFrame, match_flight: bool = False) -> DataFrame:
    """Per flight whose aircraft has seats: total seats, occupied seats (0
    when nobody boarded) and the load percentage (2 dp, may exceed 100)."""
    # one row per aircraft of the (size-checked) seats table
    seat_counts = seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("total_seats"))
    occ = occupied_seats(boarding_passes, ticket_flights, match_flight)
    base = (flights.select("flight_id", "scheduled_departure", "aircraft_code")
            .join(seat_counts, "aircraft_code"))
    out = base.join(occ, "flight_id", "left").select(
        "flight_id", "scheduled_departure", F.col("total_seats").cast("long"),
        F.coalesce("occupied_seats", F.lit(0)).cast("long").alias("occupied_seats"))
    return out.withColumn("load_percentage", round_ratio(
        F.col("occupied_seats") * 100, F.col("total_seats"), 2, "decimal(8,2)"))


def weekday_load(flight_loads: DataFrame) -> DataFrame:
    """Unweighted mean (2 dp) of rounded per-flight load percentages per
    weekday of scheduled departure, Sunday = 0, in weekday order."""
    return (flight_loads.groupBy(weekday0("scheduled_departure").alias("day_of_week"))
            .agg(rounded_mean("load_percentage", 2, "decimal(8,2)").alias("avg_load_percentage"))
            .orderBy("day_of_week"))


def sales_by_route(ticket_flights: DataFrame, flights: DataFrame,
                   airports: DataFrame) -> DataFrame:
    """Legs and amount sums per (departure city, arrival city)."""
    per_flight = legs_per_flight(ticket_flights)
    return (per_flight
            .join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
            .join(_names(airports, "departure").select("departure_airport", "departure_city"),
                  "departure_airport")
            .join(_names(airports, "arrival").select("arrival_airport", "arrival_city"),
                  "arrival_airport")
            .groupBy("departure_city", "arrival_city")
            .agg(F.sum("legs").alias("legs"), F.sum("amount_sum").alias("amount_sum")))


def route_avg_fare(ticket_flights: DataFrame, flights: DataFrame,
                   airports: DataFrame) -> DataFrame:
    """Mean fare (2 dp) per departure and arrival city."""
    return sales_by_route(ticket_flights, flights, airports).select(
        "departure_city", "arrival_city",
        round_ratio(F.col("amount_sum"), F.col("legs"), 2, "decimal(14,2)").alias("avg_amount"))


def top_routes(ticket_flights: DataFrame, flights: DataFrame, airports: DataFrame,
               k: int = 5) -> DataFrame:
    """The ``k`` city pairs with the most legs sold; ties by city names."""
    return (sales_by_route(ticket_flights, flights, airports)
            .select("departure_city", "arrival_city",
                    F.col("legs").cast("long").alias("tickets_sold"))
            .orderBy(F.desc("tickets_sold"), "departure_city", "arrival_city")
            .limit(k))


def top_passengers(tickets: DataFrame, ticket_flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` passenger ids with the most legs; ties by id. A ticket has
    about one leg, so legs join tickets directly; the count per passenger is
    combined map-side, which absorbs very frequent flyers."""
    return (ticket_flights.select("ticket_no")
            .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
            .groupBy("passenger_id").agg(F.count(F.lit(1)).alias("flights_count"))
            .orderBy(F.desc("flights_count"), "passenger_id")
            .limit(k))


def frequent_passengers(tickets: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` passenger ids holding the most tickets; ties by id."""
    return (tickets.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("tickets"))
            .orderBy(F.desc("tickets"), "passenger_id").limit(k).select("passenger_id"))


def passenger_boardings(boarding_passes: DataFrame, tickets: DataFrame, seats: DataFrame,
                        bookings: DataFrame, ids: DataFrame, below: int = 100,
                        ids_bounded: bool = False) -> DataFrame:
    """``(boarding_no, passenger_id)`` for passengers in ``ids`` (a one-column
    DataFrame) with boarding number below ``below``. Seats join on seat
    number alone, so a pass repeats once per aircraft having that seat.
    ``ids_bounded`` says ``ids`` is already small by construction (a top-k);
    otherwise its size is checked before it is broadcast."""
    from tessera.sources.tables import broadcast_if_bounded
    wanted = ids.select("passenger_id").distinct()
    wanted = F.broadcast(wanted) if ids_bounded else broadcast_if_bounded(wanted, 100_000)
    chosen = tickets.select("ticket_no", "book_ref", "passenger_id").join(wanted, "passenger_id")
    passes = boarding_passes.where(F.col("boarding_no") < below).select(
        "ticket_no", "boarding_no", "seat_no")
    return (passes.join(chosen, "ticket_no")
            .join(seats.select("seat_no"), "seat_no")
            .join(bookings.select("book_ref"), "book_ref")
            .select("boarding_no", "passenger_id"))


# --------------------------------------------------------------------------
# filters and joins
# --------------------------------------------------------------------------

def city_with_most_airports(airports: DataFrame) -> DataFrame:
    """One-row DataFrame: the city with the most airports (ties: first in
    code-point order)."""
    return (airports.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "city").limit(1).select("city"))


def flights_from_airports(flights: DataFrame, chosen_airports: DataFrame) -> DataFrame:
    """Semi join: flights departing from any airport in ``chosen_airports``."""
    return flights.join(
        chosen_airports.select(F.col("airport_code").alias("departure_airport")),
        "departure_airport", "left_semi")


def flights_from_city(flights: DataFrame, airports: DataFrame,
                      city: str | None = None) -> DataFrame:
    """Flights departing from any airport of ``city`` (default: the city
    with the most airports)."""
    if city is None:
        chosen = airports.join(city_with_most_airports(airports), "city", "left_semi")
    else:
        chosen = airports.where(F.col("city") == city)
    return flights_from_airports(flights, chosen).select(
        "flight_id", "flight_no", "scheduled_departure", "scheduled_arrival",
        "departure_airport", "arrival_airport", "status", "aircraft_code")


def stage_delays(flights: DataFrame, chosen_airports: DataFrame) -> DataFrame:
    """Staging rows: flights from the chosen airports with their delay in
    whole minutes (NULL when not departed)."""
    return flights_from_airports(flights, chosen_airports).select(
        "flight_id", "departure_airport", "arrival_airport",
        "scheduled_departure", "scheduled_arrival",
        delay_minutes("actual_departure", "scheduled_departure").alias("delay_minutes"))


def delayed_flights_named(staged: DataFrame, airports: DataFrame,
                          threshold: int = 10) -> DataFrame:
    """Staged flights delayed strictly more than ``threshold`` minutes, with
    the departure airport's name."""
    return (staged.where(F.col("delay_minutes") > threshold)
            .join(airports.select(F.col("airport_code").alias("departure_airport"),
                                  F.col("airport_name").alias("departure_airport_name")),
                  "departure_airport")
            .select("flight_id", "departure_airport", "arrival_airport",
                    "departure_airport_name", "delay_minutes"))


def busiest_route_names(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """One row: the ordered pair of airport names with the most flights."""
    return (flights.select("departure_airport", "arrival_airport")
            .join(_names(airports, "departure").select("departure_airport",
                                                       "departure_airport_name"),
                  "departure_airport")
            .join(_names(airports, "arrival").select("arrival_airport", "arrival_airport_name"),
                  "arrival_airport")
            .groupBy("departure_airport_name", "arrival_airport_name")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "departure_airport_name", "arrival_airport_name")
            .limit(1).drop("n"))


def route_schedule(flights: DataFrame, aircrafts: DataFrame, ticket_flights: DataFrame,
                   airports: DataFrame, route: DataFrame) -> DataFrame:
    """Per flight between the airport names in the one-row ``route``
    (``departure_airport_name``, ``arrival_airport_name``): number, times,
    aircraft model and mean fare (2 dp). Flights without legs drop out."""
    named = (flights
             .join(_names(airports, "departure").select("departure_airport",
                                                        "departure_airport_name"),
                   "departure_airport")
             .join(_names(airports, "arrival").select("arrival_airport", "arrival_airport_name"),
                   "arrival_airport")
             .join(F.broadcast(route.limit(1)), ["departure_airport_name", "arrival_airport_name"]))
    # only the route's legs are aggregated
    fares = legs_per_flight(ticket_flights.join(named.select("flight_id"), "flight_id", "left_semi"))
    return (named.join(aircrafts.select("aircraft_code", "model"), "aircraft_code")
            .join(fares, "flight_id")
            .select("departure_airport_name", "arrival_airport_name", "flight_id", "flight_no",
                    "scheduled_departure", "scheduled_arrival", "model",
                    round_ratio(F.col("amount_sum"), F.col("legs"), 2, "decimal(14,2)")
                    .alias("avg_amount")))


def busiest_departure_airport(flights: DataFrame) -> DataFrame:
    """One row: the departure airport with the most flights (ties: smallest
    code), as ``origin_airport``."""
    return (flights.groupBy("departure_airport").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "departure_airport").limit(1)
            .select(F.col("departure_airport").alias("origin_airport")))


def one_stop_routes(flights: DataFrame, airports: DataFrame, origin: DataFrame,
                    origin_bounded: bool = False) -> DataFrame:
    """Distinct origin -> connection -> destination airports with one stop
    from the airport in the one-row ``origin`` (``origin_airport``), the
    destination differing from the origin, with the three names. Timing is
    ignored and directly served destinations stay.

    The flights are reduced to distinct airport pairs first, so the self
    join works on the route network (bounded by airports squared), not on
    the flights.
    """
    pairs = flights.select("departure_airport", "arrival_airport").distinct()
    from tessera.sources.tables import broadcast_if_bounded
    origin = F.broadcast(origin) if origin_bounded else broadcast_if_bounded(origin, 100_000)
    first = (pairs.join(origin,
                        pairs.departure_airport == origin.origin_airport)
             .select("origin_airport", F.col("arrival_airport").alias("connection_airport")))
    second = pairs.select(F.col("departure_airport").alias("connection_airport"),
                          F.col("arrival_airport").alias("destination_airport"))
    routes = (first.join(second, "connection_airport")
              .where(F.col("destination_airport") != F.col("origin_airport"))
              .select("origin_airport", "connection_airport", "destination_airport")
              .distinct())
    names = airports.select("airport_code", "airport_name")
    for role in ("origin", "connection", "destination"):
        routes = routes.join(
            names.select(F.col("airport_code").alias(f"{role}_airport"),
                         F.col("airport_name").alias(f"{role}_airport_name")),
            f"{role}_airport")
    return routes.select("origin_airport", "connection_airport", "destination_airport",
                         "origin_airport_name", "connection_airport_name",
                         "destination_airport_name")


def above_average_delay(flights: DataFrame) -> DataFrame:
    """Departed flights whose delay is strictly above the mean delay of all
    departed flights. The comparison ``delay * n > sum`` is exact."""
    departed = flights.where(F.col("actual_departure").isNotNull()).select(
        "flight_id", "departure_airport", "arrival_airport",
        departure_delay_us(flights).alias("delay_us"))
    total = departed.agg(F.sum("delay_us").cast("decimal(38,0)")).scalar()
    n = departed.agg(F.count(F.lit(1)).cast("decimal(38,0)")).scalar()
    return (departed.where(F.col("delay_us").cast("decimal(38,0)") * n > total)
            .select("flight_id", "departure_airport", "arrival_airport",
                    _us_to_seconds(F.col("delay_us")).alias("delay")))


def seat_lookup(boarding_passes: DataFrame, seat: str = "13A") -> DataFrame:
    """All boarding passes issued for one seat number."""
    return boarding_passes.where(F.col("seat_no") == seat).select(
        "ticket_no", "flight_id", "boarding_no", "seat_no")


def undeparted_flights(flights: DataFrame) -> DataFrame:
    """Flights without an actual departure time, whatever their status."""
    return flights.where(F.col("actual_departure").isNull()).select(
        "flight_id", "flight_no", "status", "scheduled_departure",
        "departure_airport", "arrival_airport")


def flights_by_status(flights: DataFrame, statuses=("Delayed", "Cancelled")) -> DataFrame:
    """Flights whose status is in ``statuses`` (case-sensitive)."""
    return flights.where(F.col("status").isin(list(statuses))).select(
        "flight_id", "flight_no", "status", "scheduled_departure")


def bookings_in_period(bookings: DataFrame, lo: str = "2026-01-01",
                       hi: str = "2026-01-31") -> DataFrame:
    """Bookings whose calendar date lies in ``[lo, hi]``. Written as a
    half-open timestamp range so the bounds reach the Parquet scan."""
    start = F.lit(lo).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(hi).cast("date"), 1).cast("timestamp_ntz")
    return bookings.where((F.col("book_date") >= start) & (F.col("book_date") < end)).select(
        "book_ref", "book_date", "total_amount")


def flights_per_airport(flights: DataFrame) -> DataFrame:
    """Flights per departure airport (non-null ``flight_id``), all statuses."""
    return flights.groupBy("departure_airport").agg(
        F.count("flight_id").alias("flight_count"))


# --------------------------------------------------------------------------
# contacts and modelling
# --------------------------------------------------------------------------

def passenger_phones(tickets: DataFrame) -> DataFrame:
    """One row per ticket and different phone number in the contact data's
    ``phone`` field, split on commas and trimmed; empty pieces are dropped.
    Contact data that isn't JSON as a whole gives none. Tickets have one row
    each, so numbers are compared within a row and nothing is shuffled."""
    phone = F.when(is_json("contact_data"), F.get_json_object("contact_data", "$.phone"))
    return explode_multivalued(tickets.select("ticket_no", phone.alias("phone")), "phone")


def passenger_email_domains(tickets: DataFrame) -> DataFrame:
    """Tickets per e-mail domain (NULL when there is no e-mail or no @),
    most frequent first."""
    email = F.get_json_object("contact_data", "$.email")
    return (tickets.groupBy(F.get(F.split(email, "@"), 1).alias("domain"))
            .agg(F.count(F.lit(1)).alias("tickets"))
            .orderBy(F.desc("tickets"), F.asc_nulls_last("domain")))


def route_number_dependency(flights: DataFrame) -> DataFrame:
    """Check ``flight_no -> (departure, arrival)`` and ``flight_no ->
    aircraft``: per number the distinct routes and aircraft, and its route
    when it has exactly one."""
    g = flights.groupBy("flight_no").agg(
        F.count_distinct("departure_airport", "arrival_airport").alias("route_count"),
        F.count_distinct("aircraft_code").alias("aircraft_count"),
        F.min(F.struct("departure_airport", "arrival_airport")).alias("r"))
    one = F.col("route_count") == 1
    return g.select("flight_no", "route_count", "aircraft_count",
                    F.when(one, F.col("r.departure_airport")).alias("departure_airport"),
                    F.when(one, F.col("r.arrival_airport")).alias("arrival_airport"))


def ticket_legs_wide(ticket_flights: DataFrame, tickets: DataFrame, bookings: DataFrame,
                     flights: DataFrame) -> DataFrame:
    """Denormalized legs: each leg with its ticket, booking and flight."""
    return (ticket_flights
            .join(tickets.select("ticket_no", "book_ref", "passenger_id", "passenger_name"),
                  "ticket_no")
            .join(bookings.select("book_ref", "book_date"), "book_ref")
            .join(flights.select("flight_id", "flight_no", "scheduled_departure",
                                 "departure_airport", "arrival_airport", "status"),
                  "flight_id")
            .select("ticket_no", "flight_id", "book_ref", "book_date", "passenger_id",
                    "passenger_name", "fare_conditions", "amount", "flight_no",
                    "scheduled_departure", "departure_airport", "arrival_airport", "status"))


def approx_fare_quantiles(ticket_flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per flight: exact leg count and approximate fare quartiles (each a
    real fare; rank error at most ``n / accuracy``)."""
    g = ticket_flights.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("flight_id", "legs", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                           for i, n in enumerate(("q25", "q50", "q75"))])


def approx_route_passengers(ticket_flights: DataFrame, tickets: DataFrame,
                            flights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per directed route: exact legs and an estimate of distinct passengers.

    Each flight gets a mergeable HyperLogLog sketch of its passengers right
    after legs meet tickets; flights (one row each, not legs) then join the
    flight table, and the sketches of a route are merged. ``lg_k`` = 14
    gives a relative standard error of about 0.8%.
    """
    per_flight = (ticket_flights.select("ticket_no", "flight_id")
                  .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
                  .groupBy("flight_id")
                  .agg(F.count(F.lit(1)).alias("legs"),
                       F.hll_sketch_agg("passenger_id", lg_k).alias("sketch")))
    return (per_flight
            .join(flights.select("flight_id", "departure_airport", "arrival_airport"),
                  "flight_id")
            .groupBy("departure_airport", "arrival_airport")
            .agg(F.sum("legs").cast("long").alias("legs"),
                 F.hll_union_agg("sketch").alias("sketch"))
            .select("departure_airport", "arrival_airport", "legs",
                    F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1))
                    .alias("approx_passengers")))


# --------------------------------------------------------------------------
# layouts
# --------------------------------------------------------------------------

def with_yyyymm(flights: DataFrame, ts_col: str = "scheduled_departure") -> DataFrame:
    return flights.withColumn("yyyymm", yyyymm(ts_col))


def partition_summary(table: DataFrame) -> DataFrame:
    """One row per ``yyyymm`` partition: rows and the flight id range."""
    return table.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("flights"), F.min("flight_id").alias("min_flight_id"),
        F.max("flight_id").alias("max_flight_id"))


def last_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the row with the largest ``order`` per ``key``."""
    w = Window.partitionBy(key).orderBy(F.desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per directed route: departed flights and the minimum, maximum and mean
    (2 dp) departure delay in seconds; routes with no departed flight have
    zero flights and NULL delays."""
    us = departure_delay_us(flights)
    g = flights.groupBy("departure_airport", "arrival_airport").agg(
        F.count(us).alias("departed"), F.min(us).alias("min_us"), F.max(us).alias("max_us"),
        F.sum(us.cast("decimal(20,0)")).alias("sum_us"))
    return g.select("departure_airport", "arrival_airport", "departed",
                    _us_to_seconds(F.col("min_us")).alias("min_delay"),
                    _us_to_seconds(F.col("max_us")).alias("max_delay"),
                    round_ratio(F.col("sum_us"), F.col("departed") * F.lit(1_000_000), 2,
                                "decimal(18,2)").alias("avg_delay"))


def no_show_report(flights: DataFrame, ticket_flights: DataFrame, boarding_passes: DataFrame) -> DataFrame:
    """Per departed flight with tickets: ``sold`` legs, ``boarded`` ones (those
    with a pass for this very leg), ``no_shows`` and the sum of their fares."""
    departed = flights.where(F.col("actual_departure").isNotNull()).select("flight_id")
    passes = boarding_passes.select("ticket_no", "flight_id", F.lit(True).alias("boarded"))
    legs = ticket_flights.select("ticket_no", "flight_id", "amount").join(departed, "flight_id", "left_semi").join(
        passes, ["ticket_no", "flight_id"], "left")
    missing = F.col("boarded").isNull()
    return legs.groupBy("flight_id").agg(
        F.count("*").alias("sold"), F.count("boarded").alias("boarded"), F.count_if(missing).alias("no_shows"),
        F.coalesce(F.sum(F.when(missing, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("no_show_fares"))
