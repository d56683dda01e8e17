"""New seats for the surplus passengers of overbooked flights.

Passengers may only move to a later flight between the same two airports, so each route
is settled on its own: its surplus bookings choose one after another.  Only routes with
surplus bookings are gathered, and of them only flights that have a free seat.  Full
flights, and flights that a passenger already holds, are skipped by pointers to the next
flight to try, so a route takes little more than one step per booking.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroster.functions.durations import NO_TIME_US, epoch_us

MOVES_SCHEMA = "passenger_id bigint, flight_id bigint, new_flight_id bigint"
ROUTE = ["source_airport", "destination_airport"]
SURPLUS, OPEN, HELD = "surplus", "open", "held"


def _next(skips: dict[int, int], place: int) -> int:
    """The first place from ``place`` on that is not skipped."""
    end = place
    while end in skips:
        end = skips[end]
    while place != end:
        skips[place], place = end, skips[place]
    return end


def choose_flights(surplus: list[tuple[int, int, int]], flights: list[tuple[int, int, int]], held: list[tuple[int, int]]) -> list[int | None]:
    """For each surplus booking of one route, in order, the flight that it moves to, or None.

    ``surplus`` are (departure, flight, passenger), ``flights`` (departure, flight, free
    seats), all sorted; ``held`` are (passenger, flight).
    """
    departures, free = [f[0] for f in flights], [f[2] for f in flights]
    place_of = {f[1]: place for place, f in enumerate(flights)}
    full: dict[int, int] = {}
    own: dict[int, dict[int, int]] = defaultdict(dict)
    for passenger, flight in held:
        own[passenger][place_of[flight]] = place_of[flight] + 1
    chosen = []
    for departure, _, passenger in surplus:
        place, before = bisect_right(departures, departure), None
        while place != before:
            before, place = place, _next(own[passenger], _next(full, place))
        if place == len(flights):
            chosen.append(None)
            continue
        own[passenger][place] = place + 1
        free[place] -= 1
        if not free[place]:
            full[place] = place + 1
        chosen.append(flights[place][1])
    return chosen


def _settle_route(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("departure", "ascending"), ("flight_id", "ascending"), ("passenger_id", "ascending")]).to_pylist()
    of = lambda kind, *names: [tuple(r[name] for name in names) for r in rows if r["kind"] == kind]
    surplus = of(SURPLUS, "departure", "flight_id", "passenger_id")
    chosen = choose_flights(surplus, of(OPEN, "departure", "flight_id", "free"), of(HELD, "passenger_id", "flight_id"))
    return pa.table({"passenger_id": pa.array([s[2] for s in surplus], pa.int64()), "flight_id": pa.array([s[1] for s in surplus], pa.int64()), "new_flight_id": pa.array(chosen, pa.int64())})


def rebook_overbooked(flights: DataFrame, aircraft: DataFrame, reservations: DataFrame) -> DataFrame:
    """Every booking that an overbooked flight gives up, and the flight it moves to (null if there is none).

    Flights give up the highest passenger ids.  Given-up bookings choose in the order of
    their flight's departure, flight id and passenger id, and take the earliest later
    flight of the same route with a free seat.
    """
    bookings = reservations.select("passenger_id", "flight_id").distinct()
    seats = F.greatest("capacity", F.lit(0)).cast("bigint")
    known = flights.join(aircraft.filter(F.col("capacity").isNotNull()).select("aircraft_id", seats.alias("seats")), "aircraft_id")
    loads = known.join(bookings.groupBy("flight_id").agg(F.count(F.lit(1)).alias("booked")), "flight_id", "left").select(
        "flight_id", *ROUTE, epoch_us(F.col("departure_time")).alias("departure"), (F.col("seats") - F.coalesce("booked", F.lit(0))).alias("free"))

    highest = Window.partitionBy("flight_id").orderBy(F.desc("passenger_id"))
    surplus = bookings.join(loads.filter("free < 0"), "flight_id").withColumn("_n", F.row_number().over(highest)).filter("_n <= -free").drop("_n")
    can_move = F.col("source_airport").isNotNull() & F.col("destination_airport").isNotNull() & (F.col("departure") != NO_TIME_US)
    moving = surplus.filter(can_move)
    open_ = loads.filter("free > 0").filter(can_move).join(moving.select(*ROUTE).distinct(), ROUTE, "left_semi")
    held = bookings.join(open_, "flight_id").join(moving.select("passenger_id", *ROUTE).distinct(), ["passenger_id", *ROUTE], "left_semi")

    columns = [*ROUTE, "departure", "flight_id", "passenger_id", "free"]
    rows = moving.select(F.lit(SURPLUS).alias("kind"), *columns).union(held.select(F.lit(HELD), *columns)).union(
        open_.withColumn("passenger_id", F.lit(None).cast("bigint")).select(F.lit(OPEN), *columns))
    moved = rows.groupBy(*ROUTE).applyInArrow(_settle_route, MOVES_SCHEMA)
    stuck = surplus.filter(~can_move).select("passenger_id", "flight_id", F.lit(None).cast("bigint").alias("new_flight_id"))
    return moved.union(stuck)
