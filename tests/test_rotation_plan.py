"""New rotations hold every leg once, are sound, and are as few as can be."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

import sequential_model as M
from skyroster import jobs

GROUND = timedelta(minutes=60)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_plan_is_sound_and_smallest(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    d = M.Data(folder)
    planes = {(r["aircraft_id"], r["airline"]): r["model"] for r in d.aircraft}
    legs = {r["flight_id"]: r for r in d.flights
            if (r["aircraft_id"], r["airline"]) in planes and None not in (r["airline"], *[r[c] for c in M.MOVABLE]) and r["departure_time"] < r["arrival_time"]}
    rotations, events = defaultdict(dict), defaultdict(list)
    found = jobs.rotation_plan(spark, folder).collect()
    assert sorted(r.flight_id for r in found) == sorted(legs)
    for r in found:
        leg = legs[r.flight_id]
        assert (r.airline, r.model) == (leg["airline"], planes[leg["aircraft_id"], leg["airline"]])
        rotations[r.rotation][r.leg_no] = r
        events[r.airline, r.model, leg["source_airport"]].append((leg["departure_time"], 0, 1))
        events[r.airline, r.model, leg["destination_airport"]].append((leg["arrival_time"] + GROUND, 1, -1))
    for rotation in rotations.values():
        assert sorted(rotation) == list(range(1, len(rotation) + 1))
        assert len({(r.airline, r.model) for r in rotation.values()}) == 1
        for number in range(2, len(rotation) + 1):
            before, after = legs[rotation[number - 1].flight_id], legs[rotation[number].flight_id]
            assert before["destination_airport"] == after["source_airport"]
            assert after["departure_time"] - before["arrival_time"] > GROUND
    fewest = 0
    for times in events.values():
        lacking = most = 0
        for _, _, change in sorted(times):
            lacking += change
            most = max(most, lacking)
        fewest += most
    assert len(rotations) == fewest and max(map(len, rotations.values())) > 2
