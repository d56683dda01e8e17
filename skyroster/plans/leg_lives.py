"""Which legs an aircraft had at any point of the flight log, without replaying it.

Every leg lives from the log line that brings it to the one that changes or deletes it.
The log is cut into ranges of 1, 2, 4, ... lines, and each life is put together from the
fewest of them: about two of each length.  Per aircraft and range, only the first and the
last leg are kept.  A point of the log lies in one range of each length, so the ends of a
rotation at that point are the first and last legs over these few ranges.  A leg that no
line touches is a single range, and all such legs of an aircraft become one row before
they are shuffled, so no task ever holds an aircraft's legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroster.functions.durations import epoch_us
from skyroster.plans.blocks import assign_blocks, block_bounds
from skyroster.plans.lines import well_formed_flight_changes
from skyroster.plans.ordered import LINE_ORDER

# Bits of a line's number within its block of files.
LINE_BITS = 31


def covering_ranges(start: Column, end: Column, levels: int) -> Column:
    """The fewest ranges that make up ``start`` to ``end`` (exclusive), as an array of (level, number).

    Range ``number`` of a level holds the ``2**level`` places from ``number * 2**level`` on.
    Places go from 0 to ``2**levels``.
    """

    def at_level(level: int) -> list[Column]:
        first = F.shiftright(start + F.lit((1 << level) - 1), level)
        last = F.shiftright(end, level)
        return [F.when((first < last) & (F.pmod(edge, F.lit(2)) == 1), F.struct(F.lit(level).alias("level"), number.alias("number")))
                for edge, number in ((first, first), (last, last - 1))]

    return F.array_compact(F.array(*[piece for level in range(levels + 1) for piece in at_level(level)]))


def interior_delete_requests(flight_log: DataFrame, flights: DataFrame) -> DataFrame:
    """DELETE lines that take a leg from between two others: batch_id, line_no, flight_id and its aircraft_id.

    Stored flights are changed by all earlier well-formed lines, whether or not their
    file would be accepted.  Legs are in order of departure, missing times last, then flight id.
    """
    bounds = block_bounds(flight_log)
    levels = LINE_BITS + len(bounds).bit_length()
    leg = F.struct(epoch_us(F.col("departure_time")).alias("departure"), "flight_id")
    changes, _ = assign_blocks(well_formed_flight_changes(flight_log), bounds=bounds)
    in_block = F.row_number().over(Window.partitionBy("block_id").orderBy(*LINE_ORDER))
    changes = changes.select(
        *LINE_ORDER, "action", "flight_id", "aircraft_id", leg.alias("leg"),
        (F.shiftleft(F.col("block_id").cast("bigint"), LINE_BITS) + in_block).alias("place"))
    stored = flights.select(
        F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("int").alias("line_no"), F.lit("CREATE").alias("action"),
        "flight_id", "aircraft_id", leg.alias("leg"), F.lit(-1).cast("bigint").alias("place"))

    by_flight = Window.partitionBy("flight_id").orderBy("place")
    steps = (stored.unionByName(changes)
             .withColumn("next_place", F.lead("place").over(by_flight))
             .withColumn("before", F.lag(F.struct("action", "aircraft_id", "leg")).over(by_flight)))

    lives = steps.filter((F.col("action") != "DELETE") & F.col("aircraft_id").isNotNull())
    end = F.coalesce(F.col("next_place") + 1, F.lit(1 << levels))
    ends = (lives.select("aircraft_id", "leg", F.explode(covering_ranges(F.col("place") + 1, end, levels)).alias("range"))
            .groupBy("aircraft_id", "range.level", "range.number").agg(F.min("leg").alias("first"), F.max("leg").alias("last")))

    deletes = steps.filter((F.col("action") == "DELETE") & (F.col("before.action") != "DELETE") & F.col("before.aircraft_id").isNotNull())
    around = F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright("place", level).alias("number")) for level in range(levels + 1)])
    return (deletes.select(*LINE_ORDER, "flight_id", "before.aircraft_id", "before.leg", F.explode(around).alias("range"))
            .select("*", "range.level", "range.number").join(ends, ["aircraft_id", "level", "number"])
            .groupBy(*LINE_ORDER, "flight_id", "aircraft_id", "leg").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .filter((F.col("first") < F.col("leg")) & (F.col("leg") < F.col("last")))
            .select(*LINE_ORDER, "flight_id", "aircraft_id"))
