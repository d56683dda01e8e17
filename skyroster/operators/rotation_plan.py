"""The whole schedule dealt anew to sound rotations, with the fewest aircraft of each airline and model.

At every airport, a departure takes an aircraft that landed early enough, the longest
waiting first, and a new one only if none is left.  Which one waits longest follows from
counts: with ``d`` departures so far, ``m`` of them by new aircraft, the next is the
aircraft of landing ``d - m``; and ``m`` is the most by which departures ever exceeded the
landings that were ready.  Counts are taken per minute first, so no task orders all events
of a busy airport.  Linked legs are then numbered by doubling: each leg knows the leg one
step back, then 2, 4, 8 steps back, until all know the first of their rotation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroster.functions.durations import US_PER_MINUTE, epoch_us
from skyroster.operators.rotations import MIN_GROUND_MINUTES
from skyroster.session import new_output_dir

ORDER = ["time", "lands", "flight_id"]  # a landing is of use only after its time


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_output_dir(rows.sparkSession, "rotation-plan")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _so_far(events: DataFrame, combine: Callable[[Column], Column], values: dict[str, Column], upto: int) -> DataFrame:
    """Add each value combined over all events of the same stand up to ``upto`` rows from this one."""
    events = events.withColumn("minute", F.floor(F.col("time") / US_PER_MINUTE))
    minutes = events.groupBy("stand", "minute").agg(*[combine(value).alias(f"_{name}") for name, value in values.items()])
    before = Window.partitionBy("stand").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("stand", "minute", *[combine(F.col(f"_{name}")).over(before).alias(f"_{name}") for name in values])
    within = Window.partitionBy("stand", "minute").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, upto)
    joined = events.withColumns({f"__{name}": combine(value).over(within) for name, value in values.items()}).join(minutes, ["stand", "minute"])
    both = {name: _together(combine, F.col(f"_{name}"), F.col(f"__{name}")) for name in values}
    return joined.withColumns(both).drop("minute", *[f"{mark}{name}" for name in values for mark in ("_", "__")])


def _together(combine: Callable[[Column], Column], a: Column, b: Column) -> Column:
    """Two sums or two maxima as one; a missing one counts as 0."""
    a, b = F.coalesce(a, F.lit(0)), F.coalesce(b, F.lit(0))
    return a + b if combine is F.sum else F.greatest(a, b)


def linked_legs(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Each leg with the leg that its aircraft flies before it (null for the first): flight_id, airline, model, previous_id.

    Legs have an aircraft of their own airline, two airports, and leave before they land.
    """
    legs = (flights.join(aircraft.select("aircraft_id", "airline", "model"), ["aircraft_id", "airline"])
            .filter(F.col("source_airport").isNotNull() & F.col("destination_airport").isNotNull() & (F.col("departure_time") < F.col("arrival_time"))))

    def event(airport: str, time: Column, lands: bool) -> Column:
        return F.struct(F.struct("airline", "model", F.col(airport).alias("airport")).alias("stand"), time.alias("time"), F.lit(lands).alias("lands"))

    ready = epoch_us(F.col("arrival_time")) + F.lit(int(MIN_GROUND_MINUTES) * US_PER_MINUTE)
    both = F.array(event("source_airport", epoch_us(F.col("departure_time")), False), event("destination_airport", ready, True))
    events = legs.select("flight_id", F.explode(both).alias("event")).select("flight_id", "event.*")

    counted = _stored(_so_far(events, F.sum, {"landings": F.col("lands").cast("bigint"), "departures": (~F.col("lands")).cast("bigint")}, 0))
    lacking = F.col("departures") - F.col("landings")
    new = _so_far(counted, F.max, {"new_before": lacking}, -1)
    leaving = new.filter(~F.col("lands")).select(
        "flight_id", "stand", F.when(lacking <= F.col("new_before"), F.col("departures") - F.col("new_before")).alias("landing"))
    landed = counted.filter("lands").select("stand", F.col("landings").alias("landing"), F.col("flight_id").alias("previous_id"))
    return leaving.join(landed, ["stand", "landing"], "left").select("flight_id", "stand.airline", "stand.model", "previous_id")


def rotation_plan(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """One row per leg: flight_id, airline, model, rotation (its first flight's id) and leg_no from 1."""
    legs = _stored(linked_legs(flights, aircraft).select(
        "flight_id", "airline", "model", F.coalesce("previous_id", "flight_id").alias("rotation"),
        F.col("previous_id").isNotNull().cast("int").alias("back")))
    while True:
        further = legs.select(F.col("flight_id").alias("rotation"), F.col("rotation").alias("_first"), F.col("back").alias("_more"))
        ahead = legs.join(further, "rotation")
        if ahead.filter("_more > 0").isEmpty():
            return legs.select("flight_id", "airline", "model", "rotation", (F.col("back") + 1).cast("int").alias("leg_no"))
        legs = _stored(ahead.select("flight_id", "airline", "model", F.col("_first").alias("rotation"), (F.col("back") + F.col("_more")).alias("back")))
