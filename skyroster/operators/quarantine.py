"""Splitting the stored tables into consistent tables and quarantined rows.

A row is condemned by the row and reference rules of the audits, and a row that refers to
a condemned one goes with it.  References lead from flights to airports and aircraft, and
from reservations to passengers and flights, so one step per level settles all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroster.operators import audits
from skyroster.sources.tables import Tables

KEYS = {
    "airports": ["iata"],
    "aircraft": ["aircraft_id"],
    "passengers": ["passenger_id"],
    "flights": ["flight_id"],
    "reservations": ["passenger_id", "flight_id"],
}
FAULTS_SCHEMA = "entity string, row_key string, rule string"


def row_key(entity: str) -> Column:
    """A row's key as text; the parts of a reservation's key are joined by a comma."""
    return F.concat_ws(",", *[F.col(name).cast("string") for name in KEYS[entity]])


def _lost(rows: DataFrame, column: str, condemned: DataFrame, rule: str) -> DataFrame:
    """Rows that refer to a condemned one."""
    gone = condemned.select(F.col(condemned.columns[0]).alias(column)).distinct()
    return rows.join(gone, column, "left_semi").withColumn("rule", F.lit(rule))


def condemned_rows(tables: Tables) -> dict[str, DataFrame]:
    """For each table, the keys of its condemned rows and every rule that condemns them."""
    t = tables
    airports, aircraft, passengers = audits.check_airports(t.airports), audits.check_aircraft(t.aircraft), audits.check_passengers(t.passengers)
    legs = t.flights.select("flight_id", "source_airport", "destination_airport", "aircraft_id")
    flights = [
        audits.check_flights(t.flights),
        audits.orphan_flights(t.flights, t.airports, t.aircraft),
        audits.international_violations(t.flights, t.airports).withColumn("rule", F.lit("international")),
        audits.airline_mismatches(t.flights, t.aircraft).withColumn("rule", F.lit("airline_mismatch")),
        _lost(legs, "source_airport", airports, "lost_source"),
        _lost(legs, "destination_airport", airports, "lost_destination"),
        _lost(legs, "aircraft_id", aircraft, "lost_aircraft"),
    ]
    flights = reduce(DataFrame.union, [found.select("flight_id", "rule") for found in flights])
    reservations = [
        audits.orphan_reservations(t.reservations, t.passengers, t.flights),
        _lost(t.reservations, "passenger_id", passengers, "lost_passenger"),
        _lost(t.reservations, "flight_id", flights, "lost_flight"),
    ]
    reservations = reduce(DataFrame.union, [found.select("passenger_id", "flight_id", "rule") for found in reservations])
    return {"airports": airports, "aircraft": aircraft, "passengers": passengers, "flights": flights, "reservations": reservations}


def faults(tables: Tables) -> DataFrame:
    """All condemned rows as one list: entity, row_key and rule."""
    found = [rows.select(F.lit(entity).alias("entity"), row_key(entity).alias("row_key"), "rule") for entity, rows in condemned_rows(tables).items()]
    return reduce(DataFrame.union, found).distinct()


def split_rows(tables: Tables, found: DataFrame) -> tuple[Tables, dict[str, DataFrame]]:
    """The rows of each table that no fault names, and those that one does; ``found`` comes from ``faults``."""

    def part(entity: str, rows: DataFrame, how: str) -> DataFrame:
        named = found.filter(F.col("entity") == entity).select(F.col("row_key").alias("_key")).distinct()
        return rows.join(named, row_key(entity) == F.col("_key"), how)

    every = tables.as_dict().items()
    return Tables(**{entity: part(entity, rows, "left_anti") for entity, rows in every}), {entity: part(entity, rows, "left_semi") for entity, rows in every}
