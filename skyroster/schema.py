"""Declared schemas of the stored tables and the raw feeds.

Tables are always read with these schemas, never by inference.  Ids are
64-bit, capacity is 32-bit and times are wall-clock timestamps without zone.
"""

from pyspark.sql import types as T

AIRPORTS = T.StructType([
    T.StructField("iata", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("international_status", T.BooleanType()),
])

AIRCRAFT = T.StructType([
    T.StructField("aircraft_id", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

PASSENGERS = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("passenger_name", T.StringType()),
])

FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("airline", T.StringType()),
    T.StructField("source_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("departure_time", T.TimestampNTZType()),
    T.StructField("arrival_time", T.TimestampNTZType()),
    T.StructField("aircraft_id", T.StringType()),
])

RESERVATIONS = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
])

# Every raw feed: one row per delivered line of one file (batch).
FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "airports": AIRPORTS,
    "aircraft": AIRCRAFT,
    "passengers": PASSENGERS,
    "flights": FLIGHTS,
    "reservations": RESERVATIONS,
}

FEEDS = ("airport_feed", "aircraft_feed", "flight_log", "booking_log")

# Declared maximum lengths of text columns (characters, trailing spaces
# excluded), as enforced when lines are loaded.
MAX_LEN = {
    "iata": 3,
    "airport_name": 255,
    "country": 255,
    "aircraft_id": 64,
    "airline": 255,
    "model": 255,
    "passenger_name": 1000,
    "source_airport": 3,
    "destination_airport": 3,
}
