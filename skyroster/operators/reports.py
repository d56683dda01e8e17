"""Reports over the stored tables: flight board, fleet, itineraries, traffic.

A flight is *reportable* when both its airports exist and an aircraft row
matches it on both ``aircraft_id`` and ``airline`` (exact text; nulls never
match), so a flight whose airline differs from its aircraft's does not appear
on the board.  Bookings are aggregated per flight before any join, which keeps
the fact table out of the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroster.functions.durations import US_PER_HOUR, duration_minutes, elapsed_us, minutes_between, \
    whole_hours_half_even
from skyroster.operators.audits import seats_booked
from skyroster.operators.hot_keys import HOT_THRESHOLD, split_by_heat, with_next, with_running_counts, with_running_sums

def board_order() -> list[Column]:
    """Departure time (missing times last), then flight id."""
    return [F.col("departure_time").asc_nulls_last(), F.col("flight_id")]


def reportable_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights with airport names, model, capacity and duration in minutes."""
    src = airports.select(F.col("iata").alias("source_airport"), F.col("airport_name").alias("source_airport_name"))
    dst = airports.select(F.col("iata").alias("destination_airport"),
                          F.col("airport_name").alias("dest_airport_name"))
    planes = aircraft.select("aircraft_id", "airline", "model", "capacity")
    return (flights.join(src, "source_airport")
            .join(dst, "destination_airport")
            .join(planes, ["aircraft_id", "airline"])
            .withColumn("duration", duration_minutes(F.col("departure_time"), F.col("arrival_time"))))


def flight_board(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per reportable flight with seats booked, in departure order."""
    board = reportable_flights(flights, airports, aircraft).join(
        seats_booked(reservations, "seats_full"), "flight_id", "left")
    return board.select(
        "flight_id", "airline", "source_airport_name", "dest_airport_name", "departure_time", "arrival_time",
        "duration", "aircraft_id", "model", "capacity",
        F.coalesce("seats_full", F.lit(0)).cast("bigint").alias("seats_full"),
    ).orderBy(*board_order())


def fleet_utilisation(aircraft: DataFrame, flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per aircraft, idle ones included: flights, hours, average load."""
    per_flight = (flights.select("flight_id", "aircraft_id", "airline",
                                 elapsed_us(F.col("departure_time"), F.col("arrival_time")).alias("us"))
                  .join(seats_booked(reservations, "seats"), "flight_id", "left"))
    per_aircraft = per_flight.groupBy("aircraft_id", "airline").agg(
        F.count(F.lit(1)).alias("n"), F.sum("us").alias("us"),
        F.sum(F.coalesce("seats", F.lit(0))).alias("seats"))
    joined = aircraft.join(per_aircraft, ["aircraft_id", "airline"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.select(
        "aircraft_id", "airline", "model", n.cast("bigint").alias("num_flights"),
        F.when(n == 0, F.lit(0).cast("bigint")).otherwise(whole_hours_half_even(F.col("us"))).alias("flight_hours"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.col("seats") / n).cast("double").alias("avg_seats_full"),
        "capacity",
    ).orderBy("aircraft_id")


ITINERARY_COLUMNS = ["flight_id", "airline", "source_airport_name", "dest_airport_name", "departure_time",
                     "arrival_time", "duration", "aircraft_id", "model"]


def require_passenger(passengers: DataFrame, passenger_id: int) -> str | None:
    """The passenger's name; raises ``KeyError`` naming the id when unknown."""
    rows = passengers.filter(F.col("passenger_id") == F.lit(passenger_id)).select("passenger_name").take(1)
    if not rows:
        raise KeyError(f"unknown passenger_id {passenger_id}")
    return rows[0][0]


def passenger_itinerary(passengers: DataFrame, reservations: DataFrame, flights: DataFrame,
                        airports: DataFrame, aircraft: DataFrame, passenger_id: int) -> DataFrame:
    """One passenger's reportable booked flights in departure order."""
    require_passenger(passengers, passenger_id)
    booked = reservations.filter(F.col("passenger_id") == F.lit(passenger_id)).select("flight_id")
    legs = reportable_flights(flights, airports, aircraft).join(booked, "flight_id")
    return legs.select(*ITINERARY_COLUMNS).orderBy(*board_order())


def all_itineraries(passengers: DataFrame, reservations: DataFrame, flights: DataFrame,
                    airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Every known passenger's reportable booked flights, in one job."""
    legs = reportable_flights(flights, airports, aircraft).select(*ITINERARY_COLUMNS)
    known = reservations.join(passengers.select("passenger_id"), "passenger_id", "left_semi")
    return (known.select("passenger_id", "flight_id").join(legs, "flight_id")
            .select("passenger_id", *ITINERARY_COLUMNS)
            .orderBy(F.col("passenger_id"), *board_order()))


def route_load_factors(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per directed route: flights, seats offered, seats booked, load factor."""
    planes = aircraft.select("aircraft_id", "airline", "capacity")
    matched = (flights.select("flight_id", "aircraft_id", "airline", "source_airport", "destination_airport")
               .join(planes, ["aircraft_id", "airline"])
               .join(seats_booked(reservations, "seats"), "flight_id", "left"))
    out = matched.groupBy("source_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("capacity").cast("bigint").alias("seats_offered"),
        F.sum(F.coalesce("seats", F.lit(0))).cast("bigint").alias("seats_booked"))
    offered = F.col("seats_offered")
    return out.withColumn("load_factor", F.when(offered != 0, F.col("seats_booked") / offered).cast("double"))


def airline_summary(aircraft: DataFrame, flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per airline value of aircraft or flights: fleet, flights, hours, bookings."""
    per_flight = (flights.select("flight_id", "airline",
                                 elapsed_us(F.col("departure_time"), F.col("arrival_time")).alias("us"))
                  .join(seats_booked(reservations, "seats"), "flight_id", "left"))
    from_flights = per_flight.select("airline", F.lit(0).alias("a"), F.lit(1).alias("f"), "us",
                                     F.coalesce("seats", F.lit(0)).alias("seats"))
    from_aircraft = aircraft.select("airline", F.lit(1).alias("a"), F.lit(0).alias("f"),
                                    F.lit(None).cast("bigint").alias("us"), F.lit(0).cast("bigint").alias("seats"))
    out = from_aircraft.unionByName(from_flights).groupBy("airline").agg(
        F.sum("a").cast("bigint").alias("aircraft"), F.sum("f").cast("bigint").alias("flights"),
        F.sum("us").alias("us"), F.sum("seats").cast("bigint").alias("seats_booked"))
    hours = F.coalesce(F.col("us").cast("double") / F.lit(float(US_PER_HOUR)), F.lit(0.0))
    return out.select("airline", "aircraft", "flights", hours.alias("flight_hours"), "seats_booked")


def airport_daily_traffic(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per airport and calendar day: departures, arrivals, departing passengers."""
    seats = seats_booked(reservations, "seats")
    deps = (flights.filter(F.col("source_airport").isNotNull() & F.col("departure_time").isNotNull())
            .select("flight_id", F.col("source_airport").alias("airport"),
                    F.to_date("departure_time").alias("day"))
            .join(seats, "flight_id", "left")
            .select("airport", "day", F.lit(1).alias("d"), F.lit(0).alias("a"),
                    F.coalesce("seats", F.lit(0)).alias("p")))
    arrs = (flights.filter(F.col("destination_airport").isNotNull() & F.col("arrival_time").isNotNull())
            .select(F.col("destination_airport").alias("airport"), F.to_date("arrival_time").alias("day"),
                    F.lit(0).alias("d"), F.lit(1).alias("a"), F.lit(0).cast("bigint").alias("p")))
    return deps.unionByName(arrs).groupBy("airport", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"),
        F.sum("p").cast("bigint").alias("passengers_departing"))


def top_routes_by_bookings(flights: DataFrame, reservations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` directed routes by booked seats (ties by airports, binary order)."""
    per_route = (flights.filter(F.col("source_airport").isNotNull() & F.col("destination_airport").isNotNull())
                 .select("flight_id", "source_airport", "destination_airport")
                 .join(seats_booked(reservations, "seats"), "flight_id", "left")
                 .groupBy("source_airport", "destination_airport")
                 .agg(F.sum(F.coalesce("seats", F.lit(0))).cast("bigint").alias("booked"),
                      F.count(F.lit(1)).alias("flights")))
    order = [F.col("booked").desc(), F.col("source_airport"), F.col("destination_airport")]
    best = per_route.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "source_airport", "destination_airport", "booked", "flights")


def _trips(reservations: DataFrame, flights: DataFrame) -> DataFrame:
    legs = flights.filter(F.col("departure_time").isNotNull()).select(
        "flight_id", "source_airport", "destination_airport", "departure_time", "arrival_time")
    return reservations.select("passenger_id", "flight_id").join(legs, "flight_id")


def passenger_connections(reservations: DataFrame, flights: DataFrame,
                          hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Each passenger's consecutive booked flights with connection time.

    A passenger with very many bookings is split by departure minute so that
    no single task orders all of their flights (``skyroster.operators.hot_keys``).
    """
    trips = with_next(_trips(reservations, flights), "passenger_id", ["departure_time", "flight_id"],
                      ["flight_id", "departure_time", "source_airport"], "departure_time", hot_threshold)
    return trips.filter(F.col("next_flight_id").isNotNull()).select(
        "passenger_id", "flight_id", "next_flight_id",
        minutes_between(F.col("arrival_time"), F.col("next_departure_time")).alias("connection_minutes"),
        (F.col("destination_airport") == F.col("next_source_airport")).alias("same_airport"))


def passenger_double_bookings(reservations: DataFrame, flights: DataFrame,
                              hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Per passenger, pairs of booked flights whose flying times overlap.

    Pairs are counted, never built: for flight ``i`` the number of flights
    overlapping it is ``#(departures before arr_i) - #(arrivals at or before
    dep_i) - 1``, both read from running counts over the passenger's time
    ordered departure and arrival events.  Running counts of a passenger with
    very many bookings are split by minute (``skyroster.operators.hot_keys``).
    """
    legs = flights.filter(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
                          & (F.col("departure_time") < F.col("arrival_time"))).select(
        "flight_id", "departure_time", "arrival_time")
    trips = reservations.select("passenger_id", "flight_id").join(legs, "flight_id")
    # Event kinds, in the order applied at equal times: an arrival (0) counts
    # for a departure query at that time (1); an arrival query (2) precedes
    # departures (3) at that time.
    events = trips.select("passenger_id", "flight_id", F.explode(F.array(
        F.struct(F.col("arrival_time").alias("t"), F.lit(0).alias("kind")),
        F.struct(F.col("departure_time").alias("t"), F.lit(1).alias("kind")),
        F.struct(F.col("arrival_time").alias("t"), F.lit(2).alias("kind")),
        F.struct(F.col("departure_time").alias("t"), F.lit(3).alias("kind")),
    )).alias("e")).select("passenger_id", "flight_id", "e.t", "e.kind")
    counted = with_running_counts(events, "passenger_id", ["t", "kind", "flight_id"],
                                  {"arrivals": F.col("kind") == 0, "departures": F.col("kind") == 3}, "t",
                                  hot_threshold).filter(F.col("kind").isin(1, 2))
    per_flight = counted.groupBy("passenger_id", "flight_id").agg(
        (F.sum(F.when(F.col("kind") == 2, F.col("departures")).otherwise(0))
         - F.sum(F.when(F.col("kind") == 1, F.col("arrivals")).otherwise(0)) - 1).alias("overlaps"))
    return (per_flight.groupBy("passenger_id")
            .agg((F.sum("overlaps") / 2).cast("bigint").alias("overlapping_pairs"),
                 F.count_if(F.col("overlaps") > 0).alias("flights_involved"))
            .filter(F.col("overlapping_pairs") > 0))


# Longest ground time between two flights of one trip.
MAX_CONNECTION_MINUTES = 24 * 60


def passenger_trip_chains(reservations: DataFrame, flights: DataFrame,
                          max_connection_minutes: float = MAX_CONNECTION_MINUTES,
                          hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Each passenger's booked flights chained into trips.

    Flights are taken in departure order; a flight continues the trip of the
    one before it when it leaves from the airport where that one landed, at
    most ``max_connection_minutes`` after it landed and not before.  One row
    per trip: first flight, origin, destination, legs, first departure, last
    arrival and total travel minutes.  Flights without both times are left
    out.  Trip numbers are running counts of trip breaks, so no passenger's
    flights are gathered in one group (``skyroster.operators.hot_keys``).
    Passengers with very many bookings are set apart once, before all steps, so
    that the flights of all others are dealt out once for all of them.
    """
    legs = flights.filter(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()).select(
        "flight_id", "source_airport", "destination_airport", "departure_time", "arrival_time")
    ordinary, hot = split_by_heat(reservations.select("passenger_id", "flight_id"), "passenger_id", hot_threshold)
    chains = _chained(hot.join(legs, "flight_id"), max_connection_minutes, 0)
    return chains if ordinary is None else _chained(ordinary.join(legs, "flight_id"), max_connection_minutes, None).unionByName(chains)


def _chained(trips: DataFrame, max_connection_minutes: float, hot_threshold: int | None) -> DataFrame:
    """Booked flights chained into trips."""
    order = ["departure_time", "flight_id"]
    linked = with_next(trips, "passenger_id", order, ["source_airport", "departure_time"], "departure_time",
                       hot_threshold)
    gap = minutes_between(F.col("arrival_time"), F.col("next_departure_time"))
    continues = F.coalesce((F.col("destination_airport") == F.col("next_source_airport")) & (gap >= 0)
                           & (gap <= F.lit(float(max_connection_minutes))), F.lit(False))
    marked = linked.withColumn("_break", F.when(continues, 0).otherwise(1))
    numbered = with_running_sums(marked, "passenger_id", order, {"_upto": F.col("_break")}, "departure_time",
                                 hot_threshold).withColumn("trip_no", F.col("_upto") - F.col("_break") + 1)
    first = F.struct(*[F.col(c) for c in order])
    return (numbered.groupBy("passenger_id", "trip_no").agg(
        F.min_by("flight_id", first).alias("first_flight_id"),
        F.min_by("source_airport", first).alias("origin"),
        F.max_by("destination_airport", first).alias("destination"),
        F.count(F.lit(1)).alias("legs"),
        F.min("departure_time").alias("departure_time"),
        F.max_by("arrival_time", first).alias("arrival_time"))
        .withColumn("travel_minutes", minutes_between(F.col("departure_time"), F.col("arrival_time")))
        .select("passenger_id", "first_flight_id", "origin", "destination", "legs", "departure_time",
                "arrival_time", "travel_minutes"))


# Plain SQL statements of the reports, over tables registered under their names.

_SEATS_SQL = "(SELECT flight_id, count(*) AS seats FROM reservations GROUP BY flight_id)"

_REPORTABLE_SQL = """
SELECT f.flight_id, f.airline, s.airport_name AS source_airport_name, d.airport_name AS dest_airport_name,
       f.departure_time, f.arrival_time,
       CAST(round((epoch_us(f.arrival_time) - epoch_us(f.departure_time)) / 60000000.0) AS INTEGER) AS duration,
       f.aircraft_id, a.model, a.capacity
FROM flights f JOIN airports s ON s.iata = f.source_airport JOIN airports d ON d.iata = f.destination_airport
JOIN aircraft a ON a.aircraft_id = f.aircraft_id AND a.airline = f.airline
"""

FLIGHT_BOARD_SQL = f"""
SELECT r.*, coalesce(b.seats, 0) AS seats_full
FROM ({_REPORTABLE_SQL}) r LEFT JOIN {_SEATS_SQL} b ON b.flight_id = r.flight_id
ORDER BY departure_time NULLS LAST, flight_id
"""

FLEET_UTILISATION_SQL = f"""
SELECT a.aircraft_id, a.airline, a.model, count(f.flight_id) AS num_flights,
       CASE WHEN count(f.flight_id) = 0 THEN 0
            ELSE CAST(round_even(sum(epoch_us(f.arrival_time) - epoch_us(f.departure_time)) / 3600000000.0, 0)
                      AS BIGINT) END AS flight_hours,
       CASE WHEN count(f.flight_id) = 0 THEN 0.0
            ELSE sum(coalesce(b.seats, 0)) / count(f.flight_id) END AS avg_seats_full,
       a.capacity
FROM aircraft a
LEFT JOIN flights f ON f.aircraft_id = a.aircraft_id AND f.airline = a.airline
LEFT JOIN {_SEATS_SQL} b ON b.flight_id = f.flight_id
GROUP BY a.aircraft_id, a.airline, a.model, a.capacity
ORDER BY a.aircraft_id
"""

ALL_ITINERARIES_SQL = f"""
SELECT r.passenger_id, x.flight_id, x.airline, x.source_airport_name, x.dest_airport_name, x.departure_time,
       x.arrival_time, x.duration, x.aircraft_id, x.model
FROM reservations r JOIN ({_REPORTABLE_SQL}) x ON x.flight_id = r.flight_id
WHERE r.passenger_id IN (SELECT passenger_id FROM passengers)
ORDER BY r.passenger_id, x.departure_time NULLS LAST, x.flight_id
"""

ROUTE_LOAD_FACTORS_SQL = f"""
SELECT f.source_airport, f.destination_airport, count(*) AS flights, sum(a.capacity) AS seats_offered,
       sum(coalesce(b.seats, 0)) AS seats_booked,
       CASE WHEN sum(a.capacity) <> 0 THEN sum(coalesce(b.seats, 0)) / sum(a.capacity) END AS load_factor
FROM flights f JOIN aircraft a ON a.aircraft_id = f.aircraft_id AND a.airline = f.airline
LEFT JOIN {_SEATS_SQL} b ON b.flight_id = f.flight_id
GROUP BY f.source_airport, f.destination_airport
"""

AIRLINE_SUMMARY_SQL = f"""
WITH names AS (SELECT airline FROM aircraft UNION SELECT airline FROM flights),
fleet AS (SELECT airline, count(*) AS n FROM aircraft GROUP BY airline),
flown AS (SELECT f.airline, count(*) AS n,
                 sum(epoch_us(f.arrival_time) - epoch_us(f.departure_time)) / 3600000000.0 AS hours,
                 sum(coalesce(b.seats, 0)) AS seats
          FROM flights f LEFT JOIN {_SEATS_SQL} b ON b.flight_id = f.flight_id GROUP BY f.airline)
SELECT n.airline, coalesce(a.n, 0) AS aircraft, coalesce(f.n, 0) AS flights,
       coalesce(f.hours, 0.0) AS flight_hours, coalesce(f.seats, 0) AS seats_booked
FROM names n LEFT JOIN fleet a ON a.airline IS NOT DISTINCT FROM n.airline
LEFT JOIN flown f ON f.airline IS NOT DISTINCT FROM n.airline
"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH moves AS (
  SELECT f.source_airport AS airport, CAST(f.departure_time AS DATE) AS day, 1 AS d, 0 AS a,
         coalesce(b.seats, 0) AS p
  FROM flights f LEFT JOIN {_SEATS_SQL} b ON b.flight_id = f.flight_id
  WHERE f.source_airport IS NOT NULL AND f.departure_time IS NOT NULL
  UNION ALL
  SELECT destination_airport, CAST(arrival_time AS DATE), 0, 1, 0 FROM flights
  WHERE destination_airport IS NOT NULL AND arrival_time IS NOT NULL)
SELECT airport, day, sum(d) AS departures, sum(a) AS arrivals, sum(p) AS passengers_departing
FROM moves GROUP BY airport, day
"""

TOP_ROUTES_BY_BOOKINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY booked DESC, source_airport, destination_airport) AS INTEGER) AS rank,
       source_airport, destination_airport, booked, flights
FROM (SELECT f.source_airport, f.destination_airport, sum(coalesce(b.seats, 0)) AS booked, count(*) AS flights
      FROM flights f LEFT JOIN {_SEATS_SQL} b ON b.flight_id = f.flight_id
      WHERE f.source_airport IS NOT NULL AND f.destination_airport IS NOT NULL
      GROUP BY f.source_airport, f.destination_airport) t
ORDER BY rank LIMIT 10
"""

PASSENGER_CONNECTIONS_SQL = """
SELECT * FROM (
  SELECT r.passenger_id, f.flight_id,
         lead(f.flight_id) OVER w AS next_flight_id,
         (epoch_us(lead(f.departure_time) OVER w) - epoch_us(f.arrival_time)) / 60000000.0 AS connection_minutes,
         f.destination_airport = lead(f.source_airport) OVER w AS same_airport
  FROM reservations r JOIN flights f ON f.flight_id = r.flight_id
  WHERE f.departure_time IS NOT NULL
  WINDOW w AS (PARTITION BY r.passenger_id ORDER BY f.departure_time, f.flight_id)
) t WHERE next_flight_id IS NOT NULL
"""
