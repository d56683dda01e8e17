"""Log state without rule checks: last well-formed change wins.

These plans treat every well-formed line as applied, whatever the verdict of
its file.  They give the merged tables and the per-line questions asked
against "the state just before this line": is the flight live, is the seat
held, how full is the flight, what name is the passenger known by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.operators.audits import seats_booked
from skyroster.plans.lines import well_formed_booking_changes, well_formed_flight_changes
from skyroster.plans.ordered import LINE_ORDER, previous_in_key, sum_before
from skyroster.schema import FLIGHTS
from skyroster.session import stored

FLIGHT_VALUES = [f.name for f in FLIGHTS.fields if f.name != "flight_id"]
PAIR = ["passenger_id", "flight_id"]


def _last_by_line(cols: list[str]):
    return F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in LINE_ORDER]))


def merge_flight_changes(flights: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Stored flights with the last well-formed change per flight applied.

    Repeated deliveries are not removed first: the latest line per flight is
    the same however often a line is seen, so one aggregation does both.
    """
    changes = well_formed_flight_changes(flight_log, distinct=False)
    last = changes.groupBy("flight_id").agg(_last_by_line(["action", *FLIGHT_VALUES]).alias("c"))
    kept = flights.join(last.select("flight_id"), "flight_id", "left_anti")
    updated = last.filter(F.col("c.action") != "DELETE").select(
        "flight_id", *[F.col(f"c.{c}").alias(c) for c in FLIGHT_VALUES])
    return kept.select("flight_id", *FLIGHT_VALUES).unionByName(updated)


def merge_booking_changes(reservations: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Stored reservations with the last well-formed change per seat applied.

    Repeated deliveries are not removed first: the latest line per seat is the
    same however often a line is seen, so one aggregation does both.
    """
    changes = well_formed_booking_changes(booking_log, distinct=False)
    last = changes.groupBy(*PAIR).agg(_last_by_line(["action"]).alias("c"))
    kept = reservations.select(*PAIR).distinct().join(last.select(*PAIR), PAIR, "left_anti")
    held = last.filter(F.col("c.action") == "CREATE").select(*PAIR)
    return kept.unionByName(held)


def register_new_passengers(booking_log: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passenger ids first seen in CREATE lines: first name, requests, names used."""
    creates = well_formed_booking_changes(booking_log).filter(F.col("action") == "CREATE") \
        .join(passengers.select("passenger_id"), "passenger_id", "left_anti")
    per_name = creates.groupBy("passenger_id", "passenger_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*LINE_ORDER)).alias("first"))
    return per_name.groupBy("passenger_id").agg(
        F.min_by("passenger_name", "first").alias("first_name"),
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("distinct_names"))


def _flight_live_before(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Well-formed flight lines with ``live_before`` under merge semantics."""
    prev = previous_in_key(["flight_id"], "action")
    stored = flights.select("flight_id", F.lit(True).alias("_stored"))
    return (changes.withColumn("_prev", prev).join(stored, "flight_id", "left")
            .withColumn("live_before", F.when(F.col("_prev").isNull(), F.coalesce("_stored", F.lit(False)))
                        .otherwise(F.col("_prev") != "DELETE"))
            .drop("_prev", "_stored"))


def missing_flight_deletes(flights: DataFrame, flight_log: DataFrame) -> DataFrame:
    """DELETE lines naming no live flight in the merged state before them."""
    lines = _flight_live_before(flights, well_formed_flight_changes(flight_log))
    return lines.filter((F.col("action") == "DELETE") & ~F.col("live_before")).select(
        "batch_id", "line_no", "flight_id")


def booked_flight_delete_requests(flight_log: DataFrame, reservations: DataFrame) -> DataFrame:
    """DELETE lines targeting a flight that holds reservations."""
    deletes = well_formed_flight_changes(flight_log).filter(F.col("action") == "DELETE")
    return deletes.join(seats_booked(reservations, "bookings"), "flight_id").select(
        "batch_id", "line_no", "flight_id", "bookings")


def undersized_aircraft_updates(flights: DataFrame, flight_log: DataFrame, aircraft: DataFrame,
                                reservations: DataFrame) -> DataFrame:
    """UPDATE lines of live flights moving more bookings than seats onto an aircraft."""
    lines = _flight_live_before(flights, well_formed_flight_changes(flight_log))
    planes = aircraft.filter(F.col("capacity").isNotNull()).select("aircraft_id", "capacity")
    return (lines.filter((F.col("action") == "UPDATE") & F.col("live_before"))
            .join(planes, "aircraft_id")
            .join(seats_booked(reservations), "flight_id")
            .filter(F.col("seats_booked") > F.col("capacity"))
            .select("batch_id", "line_no", "flight_id", "aircraft_id", "capacity", "seats_booked"))


def _seat_lines(reservations: DataFrame, changes: DataFrame) -> DataFrame:
    """Well-formed booking lines with ``held_before`` and the seat change they make."""
    stored = reservations.select(*PAIR).distinct().withColumn("_stored", F.lit(True))
    prev = previous_in_key(PAIR, "action")
    lines = changes.withColumn("_prev", prev).join(stored, PAIR, "left")
    held_before = F.when(F.col("_prev").isNull(), F.coalesce("_stored", F.lit(False))) \
        .otherwise(F.col("_prev") == "CREATE")
    held_after = F.col("action") == "CREATE"
    return (lines.withColumn("held_before", held_before)
            .withColumn("delta", held_after.cast("int") - F.col("held_before").cast("int"))
            .drop("_prev", "_stored"))


def missing_booking_deletes(reservations: DataFrame, booking_log: DataFrame) -> DataFrame:
    """DELETE lines for seats not held in the merged state before them."""
    lines = _seat_lines(reservations, well_formed_booking_changes(booking_log))
    return lines.filter((F.col("action") == "DELETE") & ~F.col("held_before")).select(
        "batch_id", "line_no", "passenger_id", "flight_id")


def flight_capacity(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Capacity per stored flight from its aircraft row (null when unknown)."""
    return flights.select("flight_id", "aircraft_id").join(
        aircraft.select("aircraft_id", "capacity"), "aircraft_id").select("flight_id", "capacity")


def full_flight_requests(reservations: DataFrame, booking_log: DataFrame, flights: DataFrame,
                         aircraft: DataFrame) -> DataFrame:
    """CREATE lines made when the flight is already full in the merged state.

    A flight with fewer stored bookings and requests together than seats never
    fills, so seats are only followed on the others.
    """
    changes = stored(well_formed_booking_changes(booking_log).select(*LINE_ORDER, "action", *PAIR), "booking-changes")
    requests = changes.filter(F.col("action") == "CREATE").groupBy("flight_id").agg(F.count(F.lit(1)).alias("requests"))
    # One row per flight that may fill: its capacity and stored bookings.
    info = stored(flight_capacity(flights, aircraft).filter(F.col("capacity").isNotNull())
                  .join(seats_booked(reservations, "stored_seats"), "flight_id", "left").join(requests, "flight_id")
                  .filter(F.coalesce("stored_seats", F.lit(0)) + F.col("requests") >= F.col("capacity")).drop("requests"), "filling-flights")
    booked, changes = (rows.join(info.select("flight_id"), "flight_id", "left_semi") for rows in (reservations, changes))
    lines = sum_before(_seat_lines(booked, changes), ["flight_id"], F.col("delta"), "logged")
    taken = F.coalesce("stored_seats", F.lit(0)) + F.col("logged")
    return (lines.filter(F.col("action") == "CREATE")
            .join(info, "flight_id")
            .withColumn("seats_taken", taken.cast("bigint"))
            .filter((F.col("seats_taken") > 0) & (F.col("seats_taken") >= F.col("capacity")))
            .select("batch_id", "line_no", "flight_id", "seats_taken", "capacity"))


def name_conflicts(booking_log: DataFrame, passengers: DataFrame) -> DataFrame:
    """CREATE lines using a known passenger id under a different name."""
    creates = well_formed_booking_changes(booking_log).filter(F.col("action") == "CREATE").select(
        "batch_id", "line_no", "passenger_id", F.col("passenger_name").alias("line_name"))
    first = creates.groupBy("passenger_id").agg(
        F.min_by("line_name", F.struct(*LINE_ORDER)).alias("first_name"),
        F.min(F.struct(*LINE_ORDER)).alias("first_line"))
    stored = passengers.select("passenger_id", F.col("passenger_name").alias("stored_name"),
                               F.lit(True).alias("is_stored"))
    judged = creates.join(first, "passenger_id").join(stored, "passenger_id", "left")
    is_stored = F.coalesce("is_stored", F.lit(False))
    known = F.when(is_stored, F.col("stored_name")).otherwise(F.col("first_name"))
    later = is_stored | (F.struct(*LINE_ORDER) != F.col("first_line"))
    return (judged.withColumn("known_name", known)
            .filter(later & ~F.col("known_name").eqNullSafe(F.col("line_name")))
            .select("batch_id", "line_no", "passenger_id", "known_name", "line_name"))
