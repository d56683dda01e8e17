"""Earliest arrivals between all airports, changing flights where needed.

Flights are passed once in order of departure: a flight can be caught from every origin
whose earliest arrival at its airport is not after its departure.  As flights take time,
no later flight changes what an earlier one could use.  Origins are dealt into blocks;
every block gets all useful flights, sorted by Spark, and streams them past the earliest
arrivals of its own origins, so memory depends on the number of airports alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroster.functions.durations import epoch_us

ARRIVALS_SCHEMA = "from_airport string, to_airport string, arrival_us bigint, flight_ids array<bigint>"
_ARRIVALS = pa.schema([("from_airport", pa.string()), ("to_airport", pa.string()), ("arrival_us", pa.int64()), ("flight_ids", pa.list_(pa.int64()))])
NEVER = np.iinfo(np.int64).max
ROUTE = ["source_airport", "destination_airport"]


def bookable_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flights between two known airports, with sound times and room for one more booking."""
    codes = airports.select("iata").distinct()
    booked = reservations.select("passenger_id", "flight_id").distinct().groupBy("flight_id").agg(F.count(F.lit(1)).alias("booked"))
    sound = flights.filter((F.col("source_airport") != F.col("destination_airport")) & (F.col("departure_time") < F.col("arrival_time")))
    for end in ROUTE:
        sound = sound.join(codes.withColumnRenamed("iata", end), end, "left_semi")
    full = F.coalesce(F.col("booked") >= F.col("capacity"), F.lit(False))  # an empty flight and an unknown capacity have room
    return (sound.join(aircraft.select("aircraft_id", "capacity"), "aircraft_id", "left").join(booked, "flight_id", "left")
            .filter(~full).select("flight_id", *ROUTE, "departure_time", "arrival_time"))


class _Block:
    """Earliest arrivals from the origins of one block, and the flight that each came with."""

    def __init__(self, origins: list[str], start: int) -> None:
        self.origins = origins
        self.arrival: dict[str, np.ndarray] = {}
        self.flight: dict[str, np.ndarray] = {}
        self.source: dict[str, np.ndarray] = {}
        for place, origin in enumerate(origins):
            self._at(origin)[place] = start

    def _at(self, airport: str) -> np.ndarray:
        if airport not in self.arrival:
            self.arrival[airport] = np.full(len(self.origins), NEVER)
            self.flight[airport] = np.zeros(len(self.origins), np.int64)
            self.source[airport] = np.empty(len(self.origins), object)
        return self.arrival[airport]

    def fly(self, flight: int, source: str, destination: str, departure: int, arrival: int) -> None:
        if source in self.arrival:
            earlier = (self.arrival[source] <= departure) & (self._at(destination) > arrival)
            if earlier.any():
                self.arrival[destination][earlier] = arrival
                self.flight[destination][earlier] = flight
                self.source[destination][earlier] = source

    def journeys(self) -> Iterator[pa.RecordBatch]:
        for place, origin in enumerate(self.origins):
            rows = []
            for airport, arrivals in self.arrival.items():
                if airport != origin and arrivals[place] != NEVER:
                    flights, at = [], airport
                    while at != origin:
                        flights.append(int(self.flight[at][place]))
                        at = self.source[at][place]
                    rows.append({"from_airport": origin, "to_airport": airport, "arrival_us": int(arrivals[place]), "flight_ids": flights[::-1]})
            yield pa.RecordBatch.from_pylist(rows, _ARRIVALS)


def earliest_arrivals(flights: DataFrame, start: dt.datetime, blocks: int) -> DataFrame:
    """For each ordered pair of airports that a journey joins, its earliest arrival and the flights of one such journey.

    ``flights`` comes from ``bookable_flights``.  Journeys start at or after ``start``;
    each flight leaves at or after the landing of the one before.
    """
    start_us = (start - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    legs = flights.select("flight_id", *ROUTE, epoch_us(F.col("departure_time")).alias("departure"), epoch_us(F.col("arrival_time")).alias("arrival"))
    # A flight is of no use if another one of its route leaves no earlier and lands no later.
    later = Window.partitionBy(*ROUTE).orderBy(F.desc("departure"), "arrival", "flight_id").rowsBetween(Window.unboundedPreceding, -1)
    useful = legs.filter(F.col("departure") >= start_us).withColumn("_best", F.min("arrival").over(later)).filter(
        F.col("_best").isNull() | (F.col("_best") > F.col("arrival"))).drop("_best")

    origins = useful.select("source_airport").distinct().select(
        F.pmod(F.xxhash64("source_airport"), F.lit(blocks)).cast("bigint").alias("block"), F.lit(None).cast("bigint").alias("flight_id"), "source_airport",
        F.lit(None).cast("string").alias("destination_airport"), F.lit(None).cast("bigint").alias("departure"), F.lit(None).cast("bigint").alias("arrival"))
    for_all = useful.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"), "flight_id", *ROUTE, "departure", "arrival")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, origins_here, block = None, [], None
        for batch in batches:
            for now, flight, source, destination, departure, arrival in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if now != number:
                    if block:
                        yield from block.journeys()
                    number, origins_here, block = now, [], None
                if flight is None:
                    origins_here.append(source)
                    continue
                block = block or _Block(origins_here, start_us)
                block.fly(flight, source, destination, departure, arrival)
        if block:
            yield from block.journeys()

    in_order = origins.union(for_all).repartition(blocks, "block").sortWithinPartitions("block", F.col("departure").asc_nulls_first())
    arrival_time = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("arrival_us") / F.lit(1_000_000)).cast("decimal(18,6)"))
    return in_order.mapInArrow(scan, ARRIVALS_SCHEMA).select("from_airport", "to_airport", arrival_time.alias("arrival_time"), "flight_ids")
