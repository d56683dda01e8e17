"""What schedule changes mean for booked passengers, and which direct routes they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.functions.durations import US_PER_HOUR, elapsed_us
from skyroster.operators.hot_keys import HOT_THRESHOLD
from skyroster.operators.reports import passenger_connections, passenger_trip_chains

MOVABLE = ["source_airport", "destination_airport", "departure_time", "arrival_time"]


def moved_flights(flights: DataFrame, new_flights: DataFrame) -> DataFrame:
    """Flights that leave or land elsewhere or at another time than before: their ``old_`` and ``new_`` values."""
    old = flights.select("flight_id", *[F.col(c).alias(f"old_{c}") for c in MOVABLE])
    new = new_flights.select("flight_id", *[F.col(c).alias(f"new_{c}") for c in MOVABLE])
    same = F.lit(True)
    for c in MOVABLE:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return old.join(new, "flight_id").filter(~same)


def lost_connections(reservations: DataFrame, flights: DataFrame, new_flights: DataFrame,
                     hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Connections that worked with the old flights and fail with the new ones: passenger_id, flight_id, next_flight_id.

    A connection works when the next flight leaves from where the first one landed, and not before it landed.
    """
    worked = passenger_connections(reservations, flights, hot_threshold).filter(
        F.col("same_airport") & (F.col("connection_minutes") >= 0)).select("passenger_id", "flight_id", "next_flight_id")
    lands = new_flights.select("flight_id", F.col("destination_airport").alias("lands_at"), F.col("arrival_time").alias("landed"))
    leaves = new_flights.select(F.col("flight_id").alias("next_flight_id"), F.col("source_airport").alias("leaves_from"), F.col("departure_time").alias("left"))
    works = F.coalesce((F.col("lands_at") == F.col("leaves_from")) & (F.col("landed") <= F.col("left")), F.lit(False))
    return worked.join(lands, "flight_id").join(leaves, "next_flight_id").filter(~works).select("passenger_id", "flight_id", "next_flight_id")


def passenger_notices(reservations: DataFrame, flights: DataFrame, new_flights: DataFrame,
                      hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Each booking whose flight moved: old and new airports and times, and how many of the passenger's connections with it are lost.

    Repeated reservations count once; a flight that only changes its airline or aircraft tells nobody.
    """
    booked = reservations.select("passenger_id", "flight_id").distinct()
    lost = (lost_connections(booked, flights, new_flights, hot_threshold)
            .select("passenger_id", F.explode(F.array("flight_id", "next_flight_id")).alias("flight_id"))
            .groupBy("passenger_id", "flight_id").agg(F.count(F.lit(1)).alias("lost_connections")))
    values = [f"{age}_{c}" for c in MOVABLE for age in ("old", "new")]
    return (booked.join(moved_flights(flights, new_flights), "flight_id").join(lost, ["passenger_id", "flight_id"], "left")
            .select("passenger_id", "flight_id", *values, F.coalesce("lost_connections", F.lit(0)).cast("bigint").alias("lost_connections")))


def missing_direct_routes(reservations: DataFrame, flights: DataFrame, hot_threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Airports that passengers travel between only by changing flights: origin, destination, trips, passengers and avg_hours.

    Trips are those of ``passenger_trip_chains`` over flights with both airports and times.
    A pair that any flight joins directly, booked or not, is left out.
    """
    known = flights.dropna(subset=MOVABLE)
    trips = passenger_trip_chains(reservations.select("passenger_id", "flight_id").distinct(), known, hot_threshold=hot_threshold)
    direct = flights.select(F.col("source_airport").alias("origin"), F.col("destination_airport").alias("destination")).distinct()
    return (trips.filter(F.col("origin") != F.col("destination")).join(direct, ["origin", "destination"], "left_anti")
            .groupBy("origin", "destination", "passenger_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(elapsed_us(F.col("departure_time"), F.col("arrival_time"))).alias("us"))
            .groupBy("origin", "destination")
            .agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("passengers"),
                 (F.sum("us") / F.sum("trips") / F.lit(float(US_PER_HOUR))).alias("avg_hours")))
