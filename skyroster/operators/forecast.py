"""Seat demand forecast: learn seats sold per flight from schedule features.

Each flight's label is its number of reservations.  Features describe the
flight as scheduled: how busy its route and airports are (scheduled flights
on the route, departures from its source and arrivals at its destination -
counts that need no labels, so held-out flights leak nothing), its airline and
aircraft model (small categories), capacity, planned duration and the
departure's hour, weekday and month.  Seats sold are right-skewed (most
flights are lightly booked, a few are full), so a gradient-boosted tree
ensemble is trained with Spark ML on ``log1p(seats)`` and its predictions are
mapped back, which tracks the typical flight rather than the mean.  The split
into training and held-out flights is a deterministic hash of the flight id;
the held-out flights measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.functions.durations import minutes_between
from skyroster.operators.audits import seats_booked

CATEGORICAL = ["airline", "model"]
TRAFFIC = ["route_flights", "source_departures", "destination_arrivals"]
NUMERIC = ["capacity", "duration", "dep_hour", "dep_weekday", "dep_month"]
# One flight in this many is held out for evaluation.
HOLDOUT_BUCKETS = 5


def demand_features(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per flight with a known aircraft: features and the seats sold."""
    planes = aircraft.select("aircraft_id", "model", "capacity")
    route = flights.groupBy("source_airport", "destination_airport").agg(
        F.count(F.lit(1)).cast("double").alias("route_flights"))
    departures = flights.groupBy("source_airport").agg(F.count(F.lit(1)).cast("double").alias("source_departures"))
    arrivals = flights.groupBy("destination_airport").agg(
        F.count(F.lit(1)).cast("double").alias("destination_arrivals"))
    dep = F.col("departure_time")
    return (flights.filter(dep.isNotNull())
            .join(planes, "aircraft_id")
            .join(route, ["source_airport", "destination_airport"], "left")
            .join(departures, "source_airport", "left")
            .join(arrivals, "destination_airport", "left")
            .join(seats_booked(reservations, "seats"), "flight_id", "left")
            .select("flight_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in TRAFFIC],
                    F.col("capacity").alias("seat_limit"),
                    F.coalesce("capacity", F.lit(-1)).cast("double").alias("capacity"),
                    F.coalesce(minutes_between(dep, F.col("arrival_time")), F.lit(0.0)).alias("duration"),
                    F.hour(dep).cast("double").alias("dep_hour"),
                    F.dayofweek(dep).cast("double").alias("dep_weekday"),
                    F.month(dep).cast("double").alias("dep_month"),
                    F.coalesce("seats", F.lit(0)).cast("double").alias("label"),
                    (F.abs(F.xxhash64("flight_id")) % HOLDOUT_BUCKETS == 0).alias("held_out")))


def demand_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    # Indexes follow frequency, so trees may split them as numbers; as categories
    # their number would be limited.
    ranks = SQLTransformer(statement="SELECT *, " + ", ".join(f"{c}_ix + 0 AS {c}_rank" for c in CATEGORICAL)
                           + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"{c}_rank" for c in CATEGORICAL] + TRAFFIC + NUMERIC,
                                outputCol="features")
    # Shallow trees with at least 20 flights per leaf: the signal is weak and
    # deeper trees learn noise.
    model = GBTRegressor(featuresCol="features", labelCol="log_label", maxIter=30, maxDepth=3,
                         minInstancesPerNode=20, seed=7)
    return Pipeline(stages=[*indexers, ranks, assembler, model])


def seat_demand_forecast(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Predicted seats for every flight, trained on the flights not held out.

    Columns: flight_id, held_out, seats (actual), predicted_seats (from 0 to the
    capacity, where that is known).
    """
    data = demand_features(flights, aircraft, reservations).withColumn("log_label", F.log1p("label")).cache()
    model = demand_pipeline().fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    clipped = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.col("seat_limit"))
    return scored.select("flight_id", "held_out", F.col("label").cast("bigint").alias("seats"),
                         clipped.alias("predicted_seats"))


def forecast_error(scored: DataFrame) -> DataFrame:
    """Mean absolute error on held-out flights: model vs. the training mean."""
    train_mean = scored.filter(~F.col("held_out")).agg(F.avg("seats")).first()[0] or 0.0
    held = scored.filter(F.col("held_out"))
    return held.agg(F.avg(F.abs(F.col("predicted_seats") - F.col("seats"))).alias("model_mae"),
                    F.avg(F.abs(F.lit(train_mean) - F.col("seats"))).alias("mean_mae"),
                    F.count(F.lit(1)).alias("held_out_flights"))
