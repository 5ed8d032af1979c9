"""Declared schemas of the landed tables.

Reading with a declared schema skips inference and fails early when a file
drifts from what the jobs expect.
"""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRPORTS = _schema(("airport_code", S), ("airport_name", S), ("city", S),
                   ("timezone", S), ("longitude", D), ("latitude", D))
AIRCRAFTS = _schema(("aircraft_code", S), ("model", S), ("range_km", I))
SEATS = _schema(("aircraft_code", S), ("seat_no", S), ("fare_conditions", S))
FLIGHTS = _schema(("flight_id", L), ("flight_no", S), ("scheduled_departure", TS),
                  ("scheduled_arrival", TS), ("departure_airport", S),
                  ("arrival_airport", S), ("status", S), ("aircraft_code", S),
                  ("actual_departure", TS), ("actual_arrival", TS))
BOOKINGS = _schema(("book_ref", S), ("book_date", TS), ("total_amount", MONEY))
TICKETS = _schema(("ticket_no", S), ("book_ref", S), ("passenger_id", S),
                  ("passenger_name", S), ("contact_data", S))
TICKET_FLIGHTS = _schema(("ticket_no", S), ("flight_id", L),
                         ("fare_conditions", S), ("amount", MONEY))
BOARDING_PASSES = _schema(("ticket_no", S), ("flight_id", L), ("boarding_no", I),
                          ("seat_no", S))

SHOP_PRODUCTS = _schema(("product_id", S), ("product_name", S))
SHOP_ORDERS = _schema(("order_id", S), ("order_date", TS))
SHOP_ORDER_ITEMS = _schema(("item_id", S), ("order_id", S), ("product_id", S),
                           ("quantity", I), ("price", D), ("total_price", D))

SENSOR_MESSAGES = _schema(("key", T.BinaryType()), ("value", T.BinaryType()),
                          ("topic", S), ("partition", I), ("offset", L),
                          ("timestamp", TS), ("timestampType", I))

# Schemas of tables this library's tables are read from when a job is handed
# a folder of Parquet files, by table name.
BY_NAME = {
    "airports": AIRPORTS, "aircrafts": AIRCRAFTS, "seats": SEATS,
    "flights": FLIGHTS, "bookings": BOOKINGS, "tickets": TICKETS,
    "ticket_flights": TICKET_FLIGHTS, "boarding_passes": BOARDING_PASSES,
    "shop_products": SHOP_PRODUCTS, "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS, "sensor_messages": SENSOR_MESSAGES,
}
