"""Physical plans: no all-pairs joins, no per-row Python, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from skyroster import jobs

PLAIN_JOBS = [
    "parse_airport_feed", "parse_flight_log", "parse_booking_log", "malformed_feed_lines", "flight_log_type_errors",
    "duplicate_feed_keys", "duplicate_deliveries", "late_batches", "check_airports", "check_aircraft",
    "check_passengers", "check_flights", "orphan_flights", "orphan_reservations", "international_violations",
    "airline_mismatches", "overbooked_flights", "rotation_legs", "continuity_violations", "turnaround_violations",
    "rotation_verdicts", "aircraft_ground_times", "flight_board", "fleet_utilisation", "all_itineraries",
    "route_load_factors", "airline_summary", "airport_daily_traffic", "top_routes_by_bookings",
    "passenger_connections", "passenger_double_bookings", "missing_direct_routes", "approx_passengers_per_airport",
    "approx_duration_percentiles", "register_new_passengers", "missing_flight_deletes", "missing_booking_deletes",
    "interior_delete_requests", "booked_flight_delete_requests", "undersized_aircraft_updates", "full_flight_requests", "name_conflicts",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_all_pairs_joins_and_no_python(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for operator in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas", "MapInPandas"]:
        assert operator not in text, f"{name}: {operator}"


def test_board_reads_only_needed_columns(spark, data_root):
    text = plan(jobs.flight_board(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<flight_id:bigint>" in text
    assert "ReadSchema: struct<iata:string,airport_name:string>" in text


def test_itinerary_filter_reaches_the_scan(spark, data_root):
    text = plan(jobs.passenger_itinerary(spark, os.path.join(data_root, "sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(passenger_id,500)" in line for line in pushed)


def test_passengers_with_many_bookings_are_set_apart_once_for_all_steps_of_a_trip(spark, data_root):
    trips = jobs.passenger_trip_chains(spark, os.path.join(data_root, "sf0.001"))
    assert trips._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti") == 1
