"""The fewest legs to remove from an unsound rotation so that it becomes sound.

What stays is the longest sound chain of legs.  Whether a leg may stand between two
others depends on both of them, but only through the kind of each link: the airports or
times meet, clash, or are unknown on the far side, which excuses the leg.  So for every
leg and every kind of link into it, the longest chain that ends there is found from the
best chains so far, looked up by landing airport.  Landings far enough before a departure
come out of a heap.  An aircraft's legs are sorted once and passed once.
"""

from __future__ import annotations

import heapq
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.functions.durations import NO_TIME_US, US_PER_MINUTE, epoch_us
from skyroster.operators.rotations import MIN_GROUND_MINUTES, rotation_verdicts

REPAIRS_SCHEMA = "aircraft_id string, legs bigint, removals bigint, flight_ids array<bigint>"
GROUND_US = int(MIN_GROUND_MINUTES * US_PER_MINUTE)

# How a link looks from the leg that it leads to.
EXCUSED, MEETS, CLASHES = "excused", "meets", "clashes"
ANYWHERE = object()  # stands for every landing airport


class _Chains:
    """The longest chain for each landing airport, by kinds of the link into its last leg."""

    def __init__(self) -> None:
        self.best: dict[tuple, dict] = {}

    def add(self, kinds: tuple[str, str], airport: str | None, chain: tuple) -> None:
        best = self.best.setdefault(kinds, {})
        for place in (airport, ANYWHERE):
            if place not in best or best[place][0] < chain[0]:
                best[place] = chain

    def find(self, kinds: tuple[str, str], place) -> tuple | None:
        return self.best.get(kinds, {}).get(place)


def _passes(kind: str, next_known: bool, link: str) -> bool:
    """Whether a leg with this kind of link into it may have such a link out of it."""
    return kind == EXCUSED or not next_known or (kind == MEETS and link == MEETS)


def longest_sound_chain(legs: list[tuple[str | None, str | None, int | None, int | None]]) -> list[int]:
    """Places of the legs that stay; ``legs`` are (source, destination, departure, arrival) in rotation order.

    Times are in microseconds.  A chain is (length, leg, chain before it).
    """
    landed, rested, timeless = _Chains(), _Chains(), _Chains()  # all legs; those landed long enough ago; those without arrival
    waiting: list = []
    longest = None
    for number, (source, destination, departure, arrival) in enumerate(legs):
        while departure is not None and waiting and waiting[0][0] + GROUND_US < departure:
            _, _, landing, chains = heapq.heappop(waiting)
            for kinds, chain in chains.items():
                rested.add(kinds, landing, chain)
        found = {(EXCUSED, EXCUSED): (1, number, None)}
        # Chains are looked up by what the link is at least: a link that meets may also be taken for one that clashes.
        places = [(None, EXCUSED), (ANYWHERE, CLASHES)] + ([(source, MEETS)] if source is not None else [])
        times = [(timeless, EXCUSED), (landed, CLASHES)] + ([(rested, MEETS)] if departure is not None else [])
        for kinds in landed.best:
            for (place, by_place), (chains, by_time) in product(places, times):
                if _passes(kinds[0], source is not None, by_place) and _passes(kinds[1], departure is not None, by_time):
                    before = chains.find(kinds, place)
                    if before and before[0] + 1 > found.get((by_place, by_time), (0,))[0]:
                        found[by_place, by_time] = (before[0] + 1, number, before)
        for kinds, chain in found.items():
            landed.add(kinds, destination, chain)
            if arrival is None:
                timeless.add(kinds, destination, chain)
            longest = chain if longest is None or chain[0] > longest[0] else longest
        if arrival is not None:
            heapq.heappush(waiting, (arrival, number, destination, found))
    kept = []
    while longest:
        _, leg, longest = longest
        kept.append(leg)
    return kept[::-1]


def _repair(key: tuple, legs: pa.Table) -> pa.Table:
    rows = legs.sort_by([("departure", "ascending"), ("flight_id", "ascending")]).to_pylist()
    time = lambda us: None if us == NO_TIME_US else us
    kept = set(longest_sound_chain([(r["source_airport"], r["destination_airport"], time(r["departure"]), time(r["arrival"])) for r in rows]))
    removed = [row["flight_id"] for place, row in enumerate(rows) if place not in kept]
    return pa.table({"aircraft_id": [key[0].as_py()], "legs": [len(rows)], "removals": [len(removed)], "flight_ids": pa.array([removed], pa.list_(pa.int64()))})


def rotation_repairs(flights: DataFrame) -> DataFrame:
    """Each unsound rotation with its number of legs and a smallest set of legs whose removal makes it sound.

    Only the legs of unsound rotations leave Spark, each aircraft's as one group.
    """
    unsound = rotation_verdicts(flights).filter(~F.col("sound")).select("aircraft_id")
    legs = flights.join(unsound, "aircraft_id", "left_semi").select(
        "aircraft_id", "flight_id", "source_airport", "destination_airport", epoch_us(F.col("departure_time")).alias("departure"), epoch_us(F.col("arrival_time")).alias("arrival"))
    return legs.groupBy("aircraft_id").applyInArrow(_repair, REPAIRS_SCHEMA)
