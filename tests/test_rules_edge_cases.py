"""Rule boundaries on small tables built here.

Every table and feed line below is made up for the test.  The base state:
airports AAA and BBB (country X, international), CCC (X, domestic) and DDD
(Y, international); aircraft T0, T1, T2 (airline Red, 0, 1 and 2 seats) and
U9 (Blue, 9 seats); flights of T2 on 2024-05-01: 1 AAA-BBB 06:00-07:00,
2 BBB-CCC 09:00-10:00, 3 CCC-AAA 12:00-12:30; no bookings.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyroster import jobs, schema

T = dt.datetime


def _table(rows, spark_schema):
    fields = []
    for f in spark_schema.fields:
        kind = {"StringType": pa.string(), "BooleanType": pa.bool_(), "IntegerType": pa.int32(),
                "LongType": pa.int64(), "TimestampNTZType": pa.timestamp("us")}[type(f.dataType).__name__]
        fields.append(pa.field(f.name, kind))
    pa_schema = pa.schema(fields)
    return pa.Table.from_pylist([dict(zip(pa_schema.names, r)) for r in rows], schema=pa_schema)


BASE_FLIGHTS = [
    (1, "Red", "AAA", "BBB", T(2024, 5, 1, 6), T(2024, 5, 1, 7), "T2"),
    (2, "Red", "BBB", "CCC", T(2024, 5, 1, 9), T(2024, 5, 1, 10), "T2"),
    (3, "Red", "CCC", "AAA", T(2024, 5, 1, 12), T(2024, 5, 1, 12, 30), "T2"),
]


def make_tables(flight_files=(), booking_files=(), airport_files=(), aircraft_files=(), flights=None,
                reservations=(), passengers=()):
    folder = tempfile.mkdtemp(prefix="edge-")
    tables = {
        "airports": [("AAA", "Alpha", "X", True), ("BBB", "Beta", "X", True), ("CCC", "Gamma", "X", False),
                     ("DDD", "Delta", "Y", True)],
        "aircraft": [("T0", "Red", "Zero", 0), ("T1", "Red", "One", 1), ("T2", "Red", "Two", 2),
                     ("U9", "Blue", "Nine", 9)],
        "passengers": list(passengers),
        "flights": BASE_FLIGHTS if flights is None else flights,
        "reservations": list(reservations),
    }
    for name, rows in tables.items():
        pq.write_table(_table(rows, schema.TABLES[name]), os.path.join(folder, f"{name}.parquet"))
    for name, files in [("flight_log", flight_files), ("booking_log", booking_files),
                        ("airport_feed", airport_files), ("aircraft_feed", aircraft_files)]:
        rows = [(b + 1, n + 1, T(2024, 1, 1) + dt.timedelta(hours=b), line)
                for b, lines in enumerate(files) for n, line in enumerate(lines)]
        pq.write_table(_table(rows, schema.FEED), os.path.join(folder, f"{name}.parquet"))
    return folder


def verdicts(spark, job, folder):
    return [(r.batch_id, r.accepted, r.first_bad_line) for r in getattr(jobs, job)(spark, folder).orderBy(
        "batch_id").collect()]


def create(fid, src, dst, dep, arr, aircraft, airline="Red"):
    return f"CREATE,{fid},{airline},{src},{dst},{dep},{arr},{aircraft}"


D = "2024-05-01"


@pytest.mark.parametrize("dep,accepted", [("13:30", False), ("13:30:01", True)])
def test_sixty_minutes_on_the_ground_fails_and_one_second_more_passes(spark, dep, accepted):
    folder = make_tables([[create(10, "AAA", "BBB", f"{D} {dep}", f"{D} 15:00", "T2")]])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, accepted, None if accepted else 1)]


def test_leg_leaving_from_elsewhere_breaks_continuity_even_if_deleted_later(spark):
    line = create(10, "BBB", "AAA", f"{D} 15:00", f"{D} 16:00", "T2")
    folder = make_tables([[line], [line, "DELETE,10"]])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, False, 1), (2, False, 1)]


def test_two_legs_are_never_judged_but_a_third_is(spark):
    a = create(10, "AAA", "BBB", f"{D} 06:00", f"{D} 07:00", "U9", "Blue")
    b = create(11, "AAA", "BBB", f"{D} 06:30", f"{D} 07:30", "U9", "Blue")
    c = create(12, "AAA", "BBB", f"{D} 09:00", f"{D} 10:00", "U9", "Blue")
    folder = make_tables([[a, b], [c]])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, True, None), (2, False, 1)]


def test_international_rule_and_airline_mismatch(spark):
    folder = make_tables([[create(10, "CCC", "DDD", f"{D} 06:00", f"{D} 07:00", "U9", "Blue")],
                          [create(11, "AAA", "DDD", f"{D} 06:00", f"{D} 07:00", "U9", "Blue")],
                          [create(12, "AAA", "DDD", f"{D} 06:00", f"{D} 07:00", "T1", "Blue")]])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, False, 1), (2, True, None), (3, False, 1)]


def test_interior_delete_fails_unless_an_end_goes_first(spark):
    folder = make_tables([["DELETE,2"], ["DELETE,1", "DELETE,2"]])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, False, 1), (2, True, None)]
    assert sorted(r.flight_id for r in jobs.apply_flight_log(spark, folder).collect()) == [3]


def test_booked_and_missing_deletes_and_update_of_unknown_flight(spark):
    folder = make_tables([["DELETE,3"], ["DELETE,99"], [f"UPDATE,99,Red,AAA,BBB,{D} 20:00,{D} 21:00,T2"]],
                         reservations=[(7, 3)])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, False, 1), (2, False, 1), (3, True, None)]
    assert sorted(r.flight_id for r in jobs.apply_flight_log(spark, folder).collect()) == [1, 2, 3]


def test_update_moving_bookings_onto_a_smaller_aircraft_fails(spark):
    folder = make_tables([[f"UPDATE,1,Red,AAA,BBB,{D} 06:00,{D} 07:00,T1"]], reservations=[(7, 1), (8, 1)])
    assert verdicts(spark, "flight_log_verdicts", folder) == [(1, False, 1)]


def test_flight_full_and_cancel_before_third(spark):
    folder = make_tables(booking_files=[["CREATE,1,7,Ann", "CREATE,1,8,Bo", "CREATE,1,9,Cy"],
                                        ["CREATE,1,7,Ann", "CREATE,1,8,Bo", "DELETE,1,7,Ann", "CREATE,1,9,Cy"]])
    assert verdicts(spark, "booking_log_verdicts", folder) == [(1, False, 3), (2, True, None)]
    assert sorted(tuple(r) for r in jobs.apply_booking_log(spark, folder).collect()) == [(8, 1), (9, 1)]


def test_zero_seat_aircraft_accepts_one_booking(spark):
    flights = BASE_FLIGHTS + [(4, "Red", "AAA", "BBB", T(2024, 5, 2, 6), T(2024, 5, 2, 7), "T0")]
    folder = make_tables(booking_files=[["CREATE,4,7,Ann"], ["CREATE,4,8,Bo"]], flights=flights)
    assert verdicts(spark, "booking_log_verdicts", folder) == [(1, True, None), (2, False, 1)]


def test_repeated_booking_and_names(spark):
    folder = make_tables(booking_files=[["CREATE,1,7,Ann", "CREATE,1,7,Ann"], ["CREATE,2,7,Ann", "CREATE,3,7,Anne"],
                                        ["CREATE,2,8,Ann", "CREATE,3,9,Ann"], ["CREATE,9,1,Cy"]])
    assert verdicts(spark, "booking_log_verdicts", folder) == [(1, False, 2), (2, False, 2), (3, True, None),
                                                               (4, False, 1)]


def test_cancel_under_another_name_keeps_the_passenger(spark):
    folder = make_tables(booking_files=[["CREATE,1,7,Ann"], ["DELETE,1,7,Someone Else"]])
    assert verdicts(spark, "booking_log_verdicts", folder) == [(1, True, None), (2, True, None)]
    assert jobs.apply_booking_log(spark, folder).count() == 0
    assert [tuple(r) for r in jobs.booking_log_passengers(spark, folder).collect()] == [(7, "Ann")]


def test_airport_feed_files_are_all_or_nothing(spark):
    folder = make_tables(airport_files=[["EEE,Echo,X,true", "abc,Lower,X,true"], ["1A2,Digits,X,TRUE"],
                                        ["ABCD,Long,X,true"], ["FFF,Flag,X,yes"], ["", "GGG,Gee,X,false"],
                                        ["   "]])
    assert verdicts(spark, "airport_feed_verdicts", folder) == [
        (1, False, 2), (2, True, None), (3, False, 1), (4, False, 1), (5, True, None), (6, False, 1)]
    codes = sorted(r.iata for r in jobs.load_airport_feed(spark, folder).collect())
    assert codes == ["1A2", "AAA", "BBB", "CCC", "DDD", "GGG"]
    malformed = {(r.batch_id, r.rule) for r in jobs.malformed_feed_lines(spark, folder).collect()}
    assert malformed == {(4, "bad_boolean"), (6, "field_count")}


def test_report_rounding_and_formatting(spark):
    flights = BASE_FLIGHTS + [(4, "Red", "AAA", "BBB", T(2024, 5, 3, 6), T(2024, 5, 3, 6, 2, 30), "T1")]
    flights += [(20 + i, "Blue", "AAA", "BBB", T(2024, 6, 1 + i, 6), T(2024, 6, 1 + i, 7), "U9") for i in range(8)]
    folder = make_tables(flights=flights, reservations=[(7, 20)], passengers=[(7, "Ann")])
    fleet = {r.aircraft_id: r for r in jobs.fleet_utilisation(spark, folder).collect()}
    assert fleet["T2"].flight_hours == 2 and fleet["T0"].num_flights == 0 and fleet["T0"].avg_seats_full == 0.0
    board = {r.flight_id: r for r in jobs.flight_board(spark, folder).collect()}
    assert board[4].duration == 3
    text = {r.aircraft_id: r.text for r in jobs.fleet_report_text(spark, folder).collect()}
    assert text["U9"].splitlines()[0] == "U9    (Nine): Blue"
    assert text["U9"].splitlines()[3] == "    Average passengers: (0.12/9)"
    lines = [r.text for r in jobs.itinerary_text(spark, folder, passenger_id=7).collect()]
    assert lines == ["Itinerary for 7 (Ann)", "Flight 20   (Blue):",
                     "    [2024-06-01 06:00:00] - [2024-06-01 07:00:00] (60 minutes)",
                     "    Alpha -> Beta (U9: Nine)"]
    with pytest.raises(KeyError, match="99"):
        jobs.passenger_itinerary(spark, folder, passenger_id=99)


def test_a_file_of_empty_lines_is_accepted_with_no_lines(spark):
    folder = make_tables(flight_files=[[""], ["DELETE,1"]], booking_files=[["", ""]], airport_files=[[""]])
    assert [tuple(r) for r in jobs.flight_log_verdicts(spark, folder).orderBy("batch_id").collect()] == [
        (1, True, None, 0), (2, True, None, 1)]
    assert [tuple(r) for r in jobs.booking_log_verdicts(spark, folder).collect()] == [(1, True, None, 0)]
    assert [tuple(r) for r in jobs.airport_feed_verdicts(spark, folder).collect()] == [(1, True, None, 0)]
