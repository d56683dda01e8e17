"""Approximate statistics with stated error bounds, as mergeable aggregates.

Both use sketches that Spark merges map-side (HyperLogLog++ and Greenwald-
Khanna quantile summaries), so a hot airport or airline never gathers its
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.functions.durations import minutes_between

# Relative standard deviation of the distinct-count sketch: a 5% relative
# error bound is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / accuracy (0.01 % of n).
QUANTILE_ACCURACY = 10_000


def approx_passengers_per_airport(reservations: DataFrame, flights: DataFrame) -> DataFrame:
    """Per departure airport: exact bookings and estimated distinct passengers."""
    legs = flights.filter(F.col("source_airport").isNotNull()).select(
        "flight_id", F.col("source_airport").alias("airport"))
    return (reservations.select("passenger_id", "flight_id").join(legs, "flight_id")
            .groupBy("airport")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.approx_count_distinct("passenger_id", DISTINCT_RSD).cast("double").alias("passengers")))


def approx_duration_percentiles(flights: DataFrame) -> DataFrame:
    """Per airline: flights with times, and approximate median and 90th percentile minutes."""
    minutes = minutes_between(F.col("departure_time"), F.col("arrival_time"))
    timed = flights.select("airline", minutes.alias("m")).filter(F.col("m").isNotNull())
    q = F.percentile_approx("m", [0.5, 0.9], QUANTILE_ACCURACY)
    return (timed.groupBy("airline").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
            .select("airline", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
