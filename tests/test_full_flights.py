"""Requests for full flights, and which flights are followed for them."""

import datetime as dt

from skyroster import schema
from skyroster.plans import merge


def test_seats_are_followed_only_on_flights_that_may_fill(spark, monkeypatch):
    """Made-up requests, one of them delivered twice."""
    noon = dt.datetime(2024, 1, 1, 12)
    lines = ["CREATE,10,2,Bea", "CREATE,10,3,Cy", "DELETE,10,1,Ann", "CREATE,10,4,Di", "CREATE,10,5,Ed", "CREATE,11,2,Bea", "CREATE,12,2,Bea", "CREATE,12,3,Cy",
             "CREATE,13,2,Bea", "CREATE,14,2,Bea", "CREATE,x,2,Bea", ""]
    rows = [(1 + n // 4, 1 + n % 4, noon, line) for n, line in enumerate(lines)]
    log = spark.createDataFrame([*rows, rows[1]], schema.FEED)
    flights = spark.createDataFrame([(f, "Red", "AAA", "BBB", noon, noon, plane) for f, plane in ((10, "two"), (11, "big"), (12, "none"), (13, "unknown"))], schema.FLIGHTS)
    aircraft = spark.createDataFrame([("two", "Red", "J", 2), ("big", "Red", "J", 100), ("none", "Red", "J", 0), ("unknown", "Red", "J", None)], schema.AIRCRAFT)
    reservations = spark.createDataFrame([(1, 10), (1, 11)], schema.RESERVATIONS)
    followed, sum_before = set(), merge.sum_before

    def follow(changes, *rest):
        followed.update(r.flight_id for r in changes.select("flight_id").collect())
        return sum_before(changes, *rest)

    monkeypatch.setattr(merge, "sum_before", follow)
    found = merge.full_flight_requests(reservations, log, flights, aircraft).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 10, 2, 2), (1, 4, 10, 2, 2), (2, 1, 10, 3, 2), (2, 4, 12, 1, 0)]
    assert followed == {10, 12}
