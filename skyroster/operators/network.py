"""The scheduled route network: reachability with fewest legs.

Breadth-first search from every airport at once.  Each round joins the newest
frontier with the edge list and keeps only pairs not reached before, so every
pair is produced in exactly one round (its fewest-legs round).  The number of
rounds is the network's diameter.  Each round's result is checkpointed to the
shared checkpoint folder so that lineage stays one round deep and a lost
executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.session import checkpoint_root


def route_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct directed edges between two different known airports."""
    codes = airports.select("iata")
    legs = flights.select(F.col("source_airport").alias("a"), F.col("destination_airport").alias("b")) \
        .filter(F.col("a") != F.col("b"))
    known_a = legs.join(codes, legs["a"] == codes["iata"], "left_semi")
    known_b = known_a.join(codes, known_a["b"] == codes["iata"], "left_semi")
    return known_b.distinct()


def airport_reachability(flights: DataFrame, airports: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every (from, to) pair reachable over the route network, with fewest hops."""
    spark = flights.sparkSession
    checkpoint_root(spark)
    edges = route_edges(flights, airports).checkpoint()
    frontier = edges.select(F.col("a").alias("from_airport"), F.col("b").alias("to_airport")) \
        .filter(F.col("from_airport") != F.col("to_airport"))
    reached = frontier.withColumn("hops", F.lit(1)).checkpoint()
    frontier = reached.select("from_airport", "to_airport")
    hops = 1
    while max_rounds is None or hops < max_rounds:
        hops += 1
        step = (frontier.join(edges, frontier["to_airport"] == edges["a"])
                .select("from_airport", F.col("b").alias("to_airport"))
                .filter(F.col("from_airport") != F.col("to_airport"))
                .distinct())
        new = step.join(reached, ["from_airport", "to_airport"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new.withColumn("hops", F.lit(hops))).checkpoint()
        frontier = new
    return reached.select("from_airport", "to_airport", F.col("hops").cast("int").alias("hops"))
