"""Every job against the sequential model, on real and deliberately odd tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from skyroster import jobs
import sequential_model as M

DATASETS = ["sf0.01", "odd"]
_MODELS: dict[str, M.Data] = {}


def model(root, name):
    if name not in _MODELS:
        _MODELS[name] = M.Data(os.path.join(root, name))
    return _MODELS[name]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same(actual, expected):
    a = Counter(tuple(norm(x) for x in r) for r in actual)
    e = Counter(tuple(norm(x) for x in r) for r in expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"


SIMPLE = {
    "parse_airport_feed": M.parse_airport_feed,
    "parse_aircraft_feed": M.parse_aircraft_feed,
    "parse_flight_log": M.parse_flight_log,
    "parse_booking_log": M.parse_booking_log,
    "malformed_feed_lines": M.malformed_feed_lines,
    "flight_log_type_errors": M.flight_log_type_errors,
    "duplicate_feed_keys": M.duplicate_feed_keys,
    "late_batches": M.late_batches,
    "duplicate_deliveries": M.duplicate_deliveries,
    "daily_feed_quality": M.daily_feed_quality,
    "check_airports": M.check_airports,
    "check_aircraft": M.check_aircraft,
    "check_passengers": M.check_passengers,
    "check_flights": M.check_flights,
    "orphan_flights": M.orphan_flights,
    "orphan_reservations": M.orphan_reservations,
    "international_violations": M.international_violations,
    "airline_mismatches": M.airline_mismatches,
    "overbooked_flights": M.overbooked_flights,
    "rotation_legs": M.rotation_legs,
    "continuity_violations": M.continuity_violations,
    "turnaround_violations": M.turnaround_violations,
    "rotation_verdicts": M.rotation_verdicts,
    "aircraft_ground_times": M.aircraft_ground_times,
    "all_itineraries": M.all_itineraries,
    "route_load_factors": M.route_load_factors,
    "airline_summary": M.airline_summary,
    "airport_daily_traffic": M.airport_daily_traffic,
    "top_routes_by_bookings": M.top_routes_by_bookings,
    "passenger_connections": M.passenger_connections,
    "passenger_double_bookings": M.passenger_double_bookings,
    "passenger_trip_chains": M.passenger_trip_chains,
    "missing_direct_routes": M.missing_direct_routes,
    "passenger_notices": M.passenger_notices,
    "airport_reachability": M.airport_reachability,
    "merge_flight_changes": M.merge_flight_changes,
    "merge_booking_changes": M.merge_booking_changes,
    "register_new_passengers": M.register_new_passengers,
    "missing_flight_deletes": lambda d: M.flight_line_questions(d)[0],
    "interior_delete_requests": lambda d: M.flight_line_questions(d)[1],
    "booked_flight_delete_requests": lambda d: M.flight_line_questions(d)[2],
    "undersized_aircraft_updates": lambda d: M.flight_line_questions(d)[3],
    "missing_booking_deletes": lambda d: M.booking_line_questions(d)[0],
    "full_flight_requests": lambda d: M.booking_line_questions(d)[1],
    "name_conflicts": lambda d: M.booking_line_questions(d)[2],
    "load_airport_feed": lambda d: M.load_dimension(d, "airport_feed")[0],
    "airport_feed_verdicts": lambda d: M.load_dimension(d, "airport_feed")[1],
    "load_aircraft_feed": lambda d: M.load_dimension(d, "aircraft_feed")[0],
    "aircraft_feed_verdicts": lambda d: M.load_dimension(d, "aircraft_feed")[1],
    "apply_booking_log": lambda d: list(M.replay_bookings(d)[0]),
    "booking_log_passengers": lambda d: list(M.replay_bookings(d)[1].items()),
    "booking_log_verdicts": lambda d: M.replay_bookings(d)[2],
    "apply_flight_log": lambda d: M.replay_flights(d)[0],
    "flight_log_verdicts": lambda d: M.replay_flights(d)[1],
    "booking_log_rejections": lambda d: M.replay_bookings(d)[3],
    "flight_log_rejections": lambda d: M.replay_flights(d)[2],
}

ORDERED = {
    "flight_board": M.flight_board,
    "fleet_utilisation": M.fleet_utilisation,
    "passenger_itinerary": lambda d: M.passenger_itinerary(d, 500),
    "flight_board_text": M.flight_board_text,
    "fleet_report_text": M.fleet_report_text,
    "itinerary_text": lambda d: M.itinerary_text(d, 500),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SIMPLE))
def test_job_matches_model(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    actual = rows(getattr(jobs, name)(spark, folder))
    same(actual, SIMPLE[name](model(data_root, dataset)))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_job_matches_model(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    actual = rows(getattr(jobs, name)(spark, folder))
    expected = [tuple(norm(x) for x in r) for r in ORDERED[name](model(data_root, dataset))]
    assert actual == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_full_audit_is_union_of_audits(spark, data_root, dataset):
    d = model(data_root, dataset)
    expected = [("airports", r[0], r[1]) for r in M.check_airports(d)]
    expected += [("aircraft", r[0], r[1]) for r in M.check_aircraft(d)]
    expected += [("passengers", str(r[0]), r[1]) for r in M.check_passengers(d)]
    expected += [("flights", str(r[0]), r[1]) for r in M.check_flights(d)]
    expected += [("flights", str(r[0]), r[1]) for r in M.orphan_flights(d)]
    expected += [("reservations", f"{r[0]},{r[1]}", r[2]) for r in M.orphan_reservations(d)]
    expected += [("flights", str(r[0]), "international") for r in M.international_violations(d)]
    expected += [("flights", str(r[0]), "airline_mismatch") for r in M.airline_mismatches(d)]
    expected += [("flights", str(r[0]), "overbooked") for r in M.overbooked_flights(d)]
    expected += [("flights", str(r[1]), "continuity") for r in M.continuity_violations(d)]
    expected += [("flights", str(r[1]), "turnaround") for r in M.turnaround_violations(d)]
    same(rows(jobs.full_audit(spark, os.path.join(data_root, dataset))), expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_estimates_within_bounds(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    d = model(data_root, dataset)
    exact = M.passengers_per_airport(d)
    got = {r.airport: r for r in jobs.approx_passengers_per_airport(spark, folder).collect()}
    assert set(got) == set(exact)
    for airport, (bookings, distinct) in exact.items():
        assert got[airport].bookings == bookings
        assert abs(got[airport].passengers - distinct) <= 0.05 * distinct
    durations = M.durations_by_airline(d)
    got = {r.airline: r for r in jobs.approx_duration_percentiles(spark, folder).collect()}
    assert set(got) == set(durations)
    for airline, values in durations.items():
        n = len(values)
        assert got[airline].flights == n
        for q, value in [(0.5, got[airline].p50), (0.9, got[airline].p90)]:
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_store_tables_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    d = model(data_root, "odd")
    counts = {r.table_name: r.rows for r in jobs.store_tables(spark, folder).collect()}
    assert counts == {name: len(getattr(d, name)) for name in
                      ["airports", "aircraft", "passengers", "flights", "reservations"]}


def test_late_batches_where_files_are_late(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    expected = M.late_batches(M.Data(folder))
    assert expected
    same(rows(jobs.late_batches(spark, folder)), expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_hot_passengers_split_by_minute_give_the_same_answers(spark, data_root, dataset):
    from skyroster.operators import reports
    from skyroster.sources.tables import read_tables
    t = read_tables(spark, os.path.join(data_root, dataset))
    d = model(data_root, dataset)
    # A threshold of 50 bookings sends the system passenger (and a few
    # others) through the split path.
    same(rows(reports.passenger_connections(t.reservations, t.flights, hot_threshold=50)),
         M.passenger_connections(d))
    same(rows(reports.passenger_double_bookings(t.reservations, t.flights, hot_threshold=50)),
         M.passenger_double_bookings(d))
    same(rows(reports.passenger_trip_chains(t.reservations, t.flights, hot_threshold=50)),
         M.passenger_trip_chains(d))
    from skyroster.operators import travellers
    same(rows(travellers.missing_direct_routes(t.reservations, t.flights, hot_threshold=50)), M.missing_direct_routes(d))
