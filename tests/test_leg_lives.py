"""Ranges that make up a leg's life, and deletions inside rotations against a plain replay."""

import random

from pyspark.sql import functions as F

from skyroster.plans.leg_lives import covering_ranges, interior_delete_requests

FLIGHTS = "flight_id long, departure_time timestamp_ntz, aircraft_id string"
LOG = "batch_id long, line_no int, received_at timestamp_ntz, line string"


def test_covering_ranges_hold_every_place_once(spark):
    lives = [(start, end) for start in range(17) for end in range(start, 17)]
    rows = spark.createDataFrame(lives, "start long, end long").withColumn("ranges", covering_ranges(F.col("start"), F.col("end"), 4))
    for row in rows.collect():
        held = [place for level, number in row.ranges for place in range(number << level, (number + 1) << level)]
        assert sorted(held) == list(range(row.start, row.end))
        assert len(row.ranges) <= 8


def test_interior_deletes_match_a_plain_replay(spark):
    draw = random.Random(5)
    planes = ["P", "P", "P", "Q", None]
    flights = {i: (draw.choice([None, *range(10, 20)]), draw.choice(planes)) for i in range(12)}
    stored = [(i, None if hour is None else f"2026-03-01 {hour}:00:00", plane) for i, (hour, plane) in flights.items()]
    log, expected = [], set()
    for number in range(400):
        batch, line, flight = number // 7 * 1000, number % 7 + 1, draw.randrange(18)
        if draw.random() < 0.5:
            log.append((batch, line, None, f"delete,{flight}"))
            hour, plane = flights.pop(flight, (None, None))
            legs = [(h is None, h or 0, f) for f, (h, p) in flights.items() if p == plane]
            if plane and legs and min(legs) < (hour is None, hour or 0, flight) < max(legs):
                expected.add((batch, line, flight, plane))
        else:
            flights[flight] = draw.randrange(10, 20), draw.choice(["P", "P", "Q"])
            log.append((batch, line, None, f"{draw.choice(['CREATE', 'UPDATE'])},{flight},Red,AAA,BBB,2026-03-01 {flights[flight][0]}:00,2026-03-01 23:00,{flights[flight][1]}"))
    table = spark.createDataFrame(stored, "flight_id long, departure_time string, aircraft_id string").withColumn("departure_time", F.col("departure_time").cast("timestamp_ntz"))
    found = interior_delete_requests(spark.createDataFrame([*log, log[3]], LOG), table)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 20
    assert interior_delete_requests(spark.createDataFrame([], LOG), table).collect() == []
    assert interior_delete_requests(spark.createDataFrame(log, LOG), spark.createDataFrame([], FLIGHTS)).count() > 0
