"""Audits of stored tables: row rules, broken references and cross-table rules.

A rule fails only when its condition is false; a null operand passes, as a
SQL CHECK constraint does.  Each audit returns one row per broken rule, so an
empty result means the table is clean.  Dimension lookups are equi-joins that
AQE turns into broadcasts when the dimension is small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroster.operators.rotations import continuity_violations, turnaround_violations


def _rules(df: DataFrame, key: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, broken rule) from named failure conditions, in one pass."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(*key, F.explode(flags).alias("rule"))


def check_airports(airports: DataFrame) -> DataFrame:
    """Empty name or country; a code that is not three upper-case characters."""
    iata = F.col("iata")
    return _rules(airports, ["iata"], [
        ("name_empty", F.length("airport_name") == 0),
        ("country_empty", F.length("country") == 0),
        ("code_format", (F.length(iata) != 3) | (iata != F.upper(iata))),
    ])


def check_aircraft(aircraft: DataFrame) -> DataFrame:
    """Negative capacity; empty id, model or airline."""
    return _rules(aircraft, ["aircraft_id"], [
        ("capacity_negative", F.col("capacity") < 0),
        ("id_empty", F.length("aircraft_id") == 0),
        ("model_empty", F.length("model") == 0),
        ("airline_empty", F.length("airline") == 0),
    ])


def check_passengers(passengers: DataFrame) -> DataFrame:
    """Empty passenger names (a null or blank name passes)."""
    return passengers.filter(F.length("passenger_name") == 0).select(
        "passenger_id", F.lit("name_empty").alias("rule"))


def check_flights(flights: DataFrame) -> DataFrame:
    """Same airport at both ends; empty airline; departure not before arrival."""
    return _rules(flights, ["flight_id"], [
        ("same_airports", F.col("source_airport") == F.col("destination_airport")),
        ("airline_empty", F.length("airline") == 0),
        ("time_order", ~(F.col("departure_time") < F.col("arrival_time"))),
    ])


def orphan_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights naming an airport or aircraft that does not exist (exact text)."""
    codes = airports.select(F.col("iata").alias("_code"))
    ids = aircraft.select(F.col("aircraft_id").alias("_code"))

    def unknown(column: str, keys: DataFrame, rule: str) -> DataFrame:
        candidates = flights.filter(F.col(column).isNotNull()).select("flight_id", F.col(column).alias("value"))
        return candidates.join(keys, candidates["value"] == keys["_code"], "left_anti").select(
            "flight_id", F.lit(rule).alias("rule"), "value")

    return (unknown("source_airport", codes, "unknown_source")
            .unionByName(unknown("destination_airport", codes, "unknown_destination"))
            .unionByName(unknown("aircraft_id", ids, "unknown_aircraft")))


def orphan_reservations(reservations: DataFrame, passengers: DataFrame, flights: DataFrame) -> DataFrame:
    """Reservations naming a passenger or flight that does not exist."""
    res = reservations.select("passenger_id", "flight_id")
    no_passenger = res.join(passengers.select("passenger_id"), "passenger_id", "left_anti") \
        .withColumn("rule", F.lit("unknown_passenger"))
    no_flight = res.join(flights.select("flight_id"), "flight_id", "left_anti") \
        .withColumn("rule", F.lit("unknown_flight"))
    return no_passenger.unionByName(no_flight).select("passenger_id", "flight_id", "rule")


def _with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    src = airports.select(F.col("iata").alias("source_airport"), F.col("country").alias("source_country"),
                          F.col("international_status").alias("source_international"))
    dst = airports.select(F.col("iata").alias("destination_airport"),
                          F.col("country").alias("destination_country"),
                          F.col("international_status").alias("destination_international"))
    return flights.join(src, "source_airport").join(dst, "destination_airport")


def international_violations(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights between countries touching an airport not cleared for that."""
    legs = _with_airports(flights.select("flight_id", "source_airport", "destination_airport"), airports)
    between = F.col("source_country") != F.col("destination_country")
    domestic = (F.col("source_international") == F.lit(False)) | (F.col("destination_international") == F.lit(False))
    return legs.filter(between & domestic).select(
        "flight_id", "source_airport", "destination_airport", "source_country", "destination_country")


def airline_mismatches(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights whose airline differs from that of their aircraft (exact text)."""
    planes = aircraft.select("aircraft_id", F.col("airline").alias("aircraft_airline"))
    return (flights.select("flight_id", "aircraft_id", F.col("airline").alias("flight_airline"))
            .join(planes, "aircraft_id")
            .filter(F.col("flight_airline") != F.col("aircraft_airline"))
            .select("flight_id", "aircraft_id", "flight_airline", "aircraft_airline"))


def seats_booked(reservations: DataFrame, name: str = "seats_booked") -> DataFrame:
    """Reservations per flight (flights without bookings have no row)."""
    return reservations.groupBy("flight_id").agg(F.count(F.lit(1)).alias(name))


def overbooked_flights(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flights holding more reservations than their aircraft has seats."""
    planes = aircraft.filter(F.col("capacity").isNotNull()).select("aircraft_id", "capacity")
    return (flights.select("flight_id", "aircraft_id")
            .join(planes, "aircraft_id")
            .join(seats_booked(reservations), "flight_id")
            .filter(F.col("seats_booked") > F.col("capacity"))
            .select("flight_id", "aircraft_id", "capacity", "seats_booked"))


def full_audit(airports: DataFrame, aircraft: DataFrame, passengers: DataFrame,
               flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Every stored-table audit as one violations list (entity, row_key, rule)."""

    def tagged(df: DataFrame, entity: str, key: Column, rule: Column | None = None) -> DataFrame:
        return df.select(F.lit(entity).alias("entity"), key.cast("string").alias("row_key"),
                         (rule if rule is not None else F.col("rule")).alias("rule"))

    pair_key = F.concat_ws(",", F.col("passenger_id").cast("string"), F.col("flight_id").cast("string"))
    parts = [
        tagged(check_airports(airports), "airports", F.col("iata")),
        tagged(check_aircraft(aircraft), "aircraft", F.col("aircraft_id")),
        tagged(check_passengers(passengers), "passengers", F.col("passenger_id")),
        tagged(check_flights(flights), "flights", F.col("flight_id")),
        tagged(orphan_flights(flights, airports, aircraft), "flights", F.col("flight_id")),
        tagged(orphan_reservations(reservations, passengers, flights), "reservations", pair_key),
        tagged(international_violations(flights, airports), "flights", F.col("flight_id"), F.lit("international")),
        tagged(airline_mismatches(flights, aircraft), "flights", F.col("flight_id"), F.lit("airline_mismatch")),
        tagged(overbooked_flights(flights, aircraft, reservations), "flights", F.col("flight_id"),
               F.lit("overbooked")),
        tagged(continuity_violations(flights), "flights", F.col("flight_id"), F.lit("continuity")),
        tagged(turnaround_violations(flights), "flights", F.col("flight_id"), F.lit("turnaround")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Plain SQL statements of the audits, over tables registered under their names.

CHECK_AIRPORTS_SQL = """
SELECT iata, 'name_empty' AS rule FROM airports WHERE length(airport_name) = 0
UNION ALL SELECT iata, 'country_empty' FROM airports WHERE length(country) = 0
UNION ALL SELECT iata, 'code_format' FROM airports WHERE length(iata) <> 3 OR iata <> upper(iata)
"""

CHECK_AIRCRAFT_SQL = """
SELECT aircraft_id, 'capacity_negative' AS rule FROM aircraft WHERE capacity < 0
UNION ALL SELECT aircraft_id, 'id_empty' FROM aircraft WHERE length(aircraft_id) = 0
UNION ALL SELECT aircraft_id, 'model_empty' FROM aircraft WHERE length(model) = 0
UNION ALL SELECT aircraft_id, 'airline_empty' FROM aircraft WHERE length(airline) = 0
"""

CHECK_PASSENGERS_SQL = """
SELECT passenger_id, 'name_empty' AS rule FROM passengers WHERE length(passenger_name) = 0
"""

CHECK_FLIGHTS_SQL = """
SELECT flight_id, 'same_airports' AS rule FROM flights WHERE source_airport = destination_airport
UNION ALL SELECT flight_id, 'airline_empty' FROM flights WHERE length(airline) = 0
UNION ALL SELECT flight_id, 'time_order' FROM flights WHERE NOT (departure_time < arrival_time)
"""

ORPHAN_FLIGHTS_SQL = """
SELECT flight_id, 'unknown_source' AS rule, source_airport AS value FROM flights
 WHERE source_airport IS NOT NULL AND source_airport NOT IN (SELECT iata FROM airports)
UNION ALL SELECT flight_id, 'unknown_destination', destination_airport FROM flights
 WHERE destination_airport IS NOT NULL AND destination_airport NOT IN (SELECT iata FROM airports)
UNION ALL SELECT flight_id, 'unknown_aircraft', aircraft_id FROM flights
 WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT aircraft_id FROM aircraft)
"""

ORPHAN_RESERVATIONS_SQL = """
SELECT passenger_id, flight_id, 'unknown_passenger' AS rule FROM reservations r
 WHERE NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = r.passenger_id)
UNION ALL SELECT passenger_id, flight_id, 'unknown_flight' FROM reservations r
 WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = r.flight_id)
"""

INTERNATIONAL_VIOLATIONS_SQL = """
SELECT f.flight_id, f.source_airport, f.destination_airport, s.country AS source_country,
       d.country AS destination_country
FROM flights f JOIN airports s ON s.iata = f.source_airport JOIN airports d ON d.iata = f.destination_airport
WHERE s.country <> d.country AND (s.international_status = false OR d.international_status = false)
"""

AIRLINE_MISMATCHES_SQL = """
SELECT f.flight_id, f.aircraft_id, f.airline AS flight_airline, a.airline AS aircraft_airline
FROM flights f JOIN aircraft a ON a.aircraft_id = f.aircraft_id
WHERE f.airline <> a.airline
"""

OVERBOOKED_FLIGHTS_SQL = """
SELECT f.flight_id, f.aircraft_id, a.capacity, s.seats_booked
FROM flights f JOIN aircraft a ON a.aircraft_id = f.aircraft_id
JOIN (SELECT flight_id, count(*) AS seats_booked FROM reservations GROUP BY flight_id) s
  ON s.flight_id = f.flight_id
WHERE a.capacity IS NOT NULL AND s.seats_booked > a.capacity
"""
