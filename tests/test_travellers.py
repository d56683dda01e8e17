"""Notices of moved flights: what is told, and which connections count as lost."""

import datetime as dt

import pytest

from skyroster.operators.reports import passenger_trip_chains
from skyroster.operators.travellers import passenger_notices

FLIGHTS = "flight_id long, source_airport string, destination_airport string, departure_time timestamp_ntz, arrival_time timestamp_ntz"


def _at(hour):
    return dt.datetime(2026, 3, 1, hour)


def test_lost_connections_are_told_on_both_flights(spark):
    old = [(1, "A", "B", _at(8), _at(9)), (2, "B", "C", _at(10), _at(11)), (3, "C", "D", _at(12), _at(13)), (4, "D", "E", _at(14), None), (5, "X", "Y", _at(1), _at(2))]
    new = [(1, "A", "B", _at(9), _at(11)), (2, "B", "C", _at(10), _at(12)), *old[2:]]  # 1 now lands after 2 leaves; 2 lands as 3 leaves
    booked = [(7, 1), (7, 2), (7, 3), (7, 4), (7, 1), (8, 1), (9, 5)]
    tables = spark.createDataFrame(booked, "passenger_id long, flight_id long"), spark.createDataFrame(old, FLIGHTS)
    found = passenger_notices(*tables, spark.createDataFrame(new, FLIGHTS)).collect()
    assert sorted((r.passenger_id, r.flight_id, r.lost_connections) for r in found) == [(7, 1, 1), (7, 2, 1), (8, 1, 0)]
    assert {(r.old_arrival_time, r.new_arrival_time) for r in found if r.flight_id == 1} == {(_at(9), _at(11))}
    assert passenger_notices(*tables, tables[1]).collect() == []


@pytest.mark.parametrize("hot_threshold", [1, 100])
def test_trips_of_odd_bookings(spark, hot_threshold):
    flights = [(1, "A", "B", _at(8), _at(9)), (2, "B", "C", _at(10), _at(11)), (3, "C", "D", _at(12), _at(13)), (4, "D", "E", _at(14), None), (5, "X", "Y", _at(1), _at(2))]
    booked = [(7, 1), (7, 2), (7, 3), (7, 4), (7, None), (7, 99), (None, 1), (None, 2), (8, 5), (9, 1), (9, 3)]
    trips = passenger_trip_chains(spark.createDataFrame(booked, "passenger_id long, flight_id long"), spark.createDataFrame(flights, FLIGHTS), hot_threshold=hot_threshold)
    assert {(r.passenger_id, r.first_flight_id, r.origin, r.destination, r.legs) for r in trips.collect()} == {
        (7, 1, "A", "D", 3), (None, 1, "A", "C", 2), (8, 5, "X", "Y", 1), (9, 1, "A", "B", 1), (9, 3, "C", "D", 1)}
