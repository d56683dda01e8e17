"""Whole updates, histories, repairs and plans against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import sequential_model as M
from sequential_model import FLIGHT_COLUMNS as FLIGHT
from sequential_model import table
from skyroster import jobs, schema
from skyroster.functions.fields import parse_int, parse_long, parse_time
from skyroster.operators import rebooking, rotation_repairs
from skyroster.sources.tables import read_table, read_tables, read_together
from test_jobs_match_model import same

@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_loads_start_from_a_folder_of_files(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    stored = read_table(spark, folder, "airports").count()
    delivered = tmp_path / "files" / "feed=airport_feed" / "batch_id=1"
    delivered.mkdir(parents=True)
    # Made-up airports.
    (delivered / "new.csv").write_bytes(b"QQ1,New Field,Nowhere,true\r\nQQ2,Other Field,Nowhere,false\r\n")
    files = str(tmp_path / "files")
    assert jobs.load_airport_feed(spark, folder, feeds_dir=files).count() == stored + 2
    same(jobs.load_all_feeds(spark, folder, feeds_dir=files).collect(), jobs.flight_board(spark, folder).collect())


def reads(df):
    """How often a plan reads one of the frames made from rows."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")


def test_flight_versions(spark, folder):
    d = M.Data(folder)
    final, verdicts, _ = M.replay_flights(d)
    accepted = {batch for batch, ok, *_ in verdicts if ok}
    state = {r["flight_id"]: tuple(r[c] for c in FLIGHT[1:]) for r in d.flights}
    current, versions = {f: (None, v) for f, v in state.items()}, []
    files = defaultdict(list)
    for line in d.lines("flight_log"):
        files[line["batch_id"]].append(M.split(line["line"]))
    for batch in sorted(accepted & files.keys()):
        for fields in files[batch]:
            flight = M.p_int(fields[1])
            if fields[0].upper() == "DELETE":
                del state[flight]
            elif fields[0].upper() == "CREATE" or flight in state:
                state[flight] = (fields[2], fields[3], fields[4], M.p_time(fields[5]), M.p_time(fields[6]), fields[7])
        for flight in {M.p_int(fields[1]) for fields in files[batch]}:
            since, values = current.get(flight, (None, None))
            if values != state.get(flight):
                if values is not None:
                    versions.append((flight, since, batch, *values))
                current[flight] = (batch, state.get(flight))
    versions += [(flight, since, None, *values) for flight, (since, values) in current.items() if values is not None]
    got = jobs.flight_history(spark, folder).collect()
    same(got, versions)
    same([(r.flight_id, *tuple(r)[3:]) for r in got if r.to_batch_id is None], final)


def _sound(legs):
    return not any(M.rotation_faults(legs))


def test_longest_sound_chain_equals_trying_all_subsets():
    draw, day = random.Random(8), dt.datetime(2026, 1, 1)
    minutes = lambda time: None if time is None else int((time - day).total_seconds() * 1_000_000)
    for case in range(1500):
        rare = lambda value: None if draw.random() < (0, 0.15)[case % 2] else value
        legs = []
        for number in range(draw.randrange(2, 8)):
            start = draw.randrange(0, 900, 30)
            legs.append({"aircraft_id": "P", "flight_id": number, "source_airport": rare(draw.choice("AB")), "destination_airport": rare(draw.choice("AB")),
                         "departure_time": rare(day + dt.timedelta(minutes=start)), "arrival_time": rare(day + dt.timedelta(minutes=start + draw.randrange(-30, 120, 30)))})
        legs.sort(key=M._sort_key)
        kept = rotation_repairs.longest_sound_chain([(r["source_airport"], r["destination_airport"], minutes(r["departure_time"]), minutes(r["arrival_time"])) for r in legs])
        assert _sound([legs[place] for place in kept]), legs
        best = next(size for size in range(len(legs), 0, -1) if any(_sound(list(some)) for some in combinations(legs, size)))
        assert len(kept) == best, legs


def test_rotations_without_the_listed_legs_are_sound(spark, folder):
    flights = M.load(folder, "flights")
    unsound = {aircraft: len(legs) for aircraft, legs in M.rotations(flights).items() if not _sound(legs)}
    got = jobs.rotation_repairs(spark, folder).collect()
    assert {r.aircraft_id: r.legs for r in got} == unsound and len(got) == len(unsound)
    assert all(r.removals == len(r.flight_ids) and 1 <= r.removals <= r.legs - 2 for r in got)
    removed = {flight for r in got for flight in r.flight_ids}
    assert all(_sound(legs) for legs in M.rotations([r for r in flights if r["flight_id"] not in removed]).values())


def _one_by_one(flights, aircraft, reservations):
    seats = {r["aircraft_id"]: max(r["capacity"], 0) for r in aircraft if r["capacity"] is not None}
    held = defaultdict(set)
    for r in reservations:
        held[r["flight_id"]].add(r["passenger_id"])
    free, surplus = {}, []
    by_id = {f["flight_id"]: f for f in flights}
    for number, f in by_id.items():
        if f["aircraft_id"] in seats:
            free[number] = seats[f["aircraft_id"]] - len(held[number])
            surplus += [(f["departure_time"] or dt.datetime.max, number, p) for p in sorted(held[number])[::-1][: max(-free[number], 0)]]
    moves = []
    for departure, number, passenger in sorted(surplus):
        f = by_id[number]
        later = [(g["departure_time"], g["flight_id"]) for g in flights if f["source_airport"] and f["destination_airport"] and f["source_airport"] == g["source_airport"]
                 and f["destination_airport"] == g["destination_airport"] and g["departure_time"] and g["departure_time"] > departure
                 and free.get(g["flight_id"], 0) > 0 and passenger not in held[g["flight_id"]]]
        chosen = min(later)[1] if later else None
        if chosen is not None:
            free[chosen] -= 1
            held[chosen].add(passenger)
        moves.append((passenger, number, chosen))
    return moves


def test_rebooking_equals_choosing_one_by_one(spark, folder):
    d = M.Data(folder)
    same(jobs.rebook_overbooked(spark, folder).collect(), _one_by_one(d.flights, d.aircraft, d.reservations))


def test_rebooking_of_crowded_routes(spark, data_root):
    draw, day = random.Random(3), dt.datetime(2026, 1, 1)
    flights = [(i, "X", draw.choice("AB"), draw.choice(["C", "D", None]), draw.choice([None, *[day + dt.timedelta(hours=h) for h in range(12)]]), None, f"P{draw.randrange(6)}") for i in range(80)]
    aircraft = [(f"P{i}", "X", "M", capacity) for i, capacity in enumerate([0, 3, 8, 12, None])]
    reservations = [(draw.choice([500, *range(30)]), draw.randrange(80)) for _ in range(500)]
    stored = read_tables(spark, os.path.join(data_root, "sf0.001"))
    frames = [spark.createDataFrame(rows, like.schema) for rows, like in ((flights, stored.flights), (aircraft, stored.aircraft), (reservations, stored.reservations))]
    moves = _one_by_one(table(flights, FLIGHT), table(aircraft, ["aircraft_id", "airline", "model", "capacity"]), table(reservations, ["passenger_id", "flight_id"]))
    assert len({new for *_, new in moves}) > 5
    same(rebooking.rebook_overbooked(*frames).collect(), moves)


def test_earliest_arrivals(spark, folder):
    d, start = M.Data(folder), jobs.SEARCH_START
    capacity, booked = {r["aircraft_id"]: r["capacity"] for r in d.aircraft}, Counter(flight for _, flight in {(r["passenger_id"], r["flight_id"]) for r in d.reservations})
    codes = {r["iata"] for r in d.airports}
    usable = {f["flight_id"]: f for f in d.flights if {f["source_airport"], f["destination_airport"]} <= codes and f["source_airport"] != f["destination_airport"]
              and f["departure_time"] and f["arrival_time"] and start <= f["departure_time"] < f["arrival_time"]
              and not (booked[f["flight_id"]] and capacity.get(f["aircraft_id"]) is not None and booked[f["flight_id"]] >= capacity[f["aircraft_id"]])}
    in_order = sorted(usable.values(), key=lambda f: f["departure_time"])
    expected = {}
    for origin in {f["source_airport"] for f in in_order}:
        arrival = {origin: start}
        for f in in_order:
            if arrival.get(f["source_airport"], dt.datetime.max) <= f["departure_time"]:
                arrival[f["destination_airport"]] = min(arrival.get(f["destination_airport"], dt.datetime.max), f["arrival_time"])
        expected |= {(origin, airport): time for airport, time in arrival.items() if airport != origin}
    got = jobs.earliest_arrivals(spark, folder).collect()
    assert len(got) == len(expected) and {(r.from_airport, r.to_airport): r.arrival_time for r in got} == expected
    for r in got:
        at, time = r.from_airport, start
        for f in map(usable.get, r.flight_ids):
            assert f["source_airport"] == at and f["departure_time"] >= time
            at, time = f["destination_airport"], f["arrival_time"]
        assert (at, time) == (r.to_airport, r.arrival_time)


def test_quarantine_takes_what_depends_on_a_faulty_row(spark, folder, tmp_path):
    d = M.Data(folder)
    faults = {("airports", key, rule) for key, rule in M.check_airports(d)} | {("aircraft", key, rule) for key, rule in M.check_aircraft(d)}
    faults |= {("passengers", str(key), rule) for key, rule in M.check_passengers(d)}
    gone = lambda entity: {key for of, key, _ in faults if of == entity}
    faults |= {("flights", str(row[0]), row[1]) for row in [*M.check_flights(d), *M.orphan_flights(d)]}
    faults |= {("flights", str(row[0]), "international") for row in M.international_violations(d)} | {("flights", str(row[0]), "airline_mismatch") for row in M.airline_mismatches(d)}
    for column, entity, rule in (("source_airport", "airports", "lost_source"), ("destination_airport", "airports", "lost_destination"), ("aircraft_id", "aircraft", "lost_aircraft")):
        faults |= {("flights", str(f["flight_id"]), rule) for f in d.flights if f[column] in gone(entity)}
    key = lambda r: f"{r['passenger_id']},{r['flight_id']}"
    faults |= {("reservations", f"{passenger},{flight}", rule) for passenger, flight, rule in M.orphan_reservations(d)}
    for column, entity, rule in (("passenger_id", "passengers", "lost_passenger"), ("flight_id", "flights", "lost_flight")):
        faults |= {("reservations", key(r), rule) for r in d.reservations if str(r[column]) in gone(entity)}
    same(jobs.quarantine_stored_rows(spark, folder, out_dir=str(tmp_path / "q")).collect(), faults)

    kept = f"{tmp_path}/q/tables"
    read_together(spark, kept)
    for audit in (jobs.check_airports, jobs.check_aircraft, jobs.check_passengers, jobs.check_flights, jobs.orphan_flights, jobs.orphan_reservations, jobs.international_violations, jobs.airline_mismatches):
        assert audit(spark, kept).isEmpty(), audit
    for name, stored in read_tables(spark, folder).as_dict().items():
        parts = read_table(spark, kept, name).union(read_table(spark, f"{tmp_path}/q/quarantine", name))
        assert parts.exceptAll(stored).isEmpty() and parts.count() == stored.count()


def test_a_carriage_return_is_no_part_of_a_number_or_time(spark):
    texts = [("100",), (" 7 ",), ("100\r",), ("7\n",), ("2026-01-01 10:00",), ("2026-01-01 10:00\r",), ("5\u0085",)]
    parsed = spark.createDataFrame(texts, "t string").select("t", parse_int(F.col("t")), parse_long(F.col("t")), parse_time(F.col("t"))).collect()
    assert [r[0] for r in parsed if any(value is not None for value in r[1:])] == ["100", " 7 ", "2026-01-01 10:00"]
