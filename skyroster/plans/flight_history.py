"""Every version that flights have had as accepted log files changed them.

A file takes effect as a whole, so each flight has one state per file that names it: its
values, or none while it does not exist.  Neighbouring equal states are one version,
valid from the file that brought it up to the file that replaced or deleted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroster.plans.flight_replay import FlightReplay
from skyroster.plans.merge import FLIGHT_VALUES

VERSIONS_SCHEMA = (
    "flight_id bigint, from_batch_id bigint, to_batch_id bigint, airline string, source_airport string, "
    "destination_airport string, departure_time timestamp_ntz, arrival_time timestamp_ntz, aircraft_id string"
)


def flight_history(replay: FlightReplay, flights: DataFrame) -> DataFrame:
    """One row per version: flight_id, from_batch_id, to_batch_id and the flight's values.

    ``from_batch_id`` is null for stored flights that no file has changed yet,
    ``to_batch_id`` for versions that still hold.
    """
    accepted = replay.lines.join(replay.verdicts.filter("accepted").select("batch_id"), "batch_id", "left_semi")
    exists = F.col("action").isin("CREATE", "DELETE")
    sets = F.col("action").isin("CREATE", "UPDATE")
    values = F.struct(*FLIGHT_VALUES)
    # The last line that creates or deletes says whether a flight exists after the file, the last one with values what it is.
    by_file = accepted.groupBy("flight_id", "batch_id").agg(
        F.max_by(F.when(exists, F.col("action") == "CREATE"), F.when(exists, F.col("line_no"))).alias("exists"),
        F.max_by(F.when(sets, values), F.when(sets, F.col("line_no"))).alias("set_to"))
    stored = flights.select("flight_id", F.lit(None).cast("bigint").alias("batch_id"), F.lit(True).alias("exists"), values.alias("set_to"))

    in_order = Window.partitionBy("flight_id").orderBy(F.col("batch_id").asc_nulls_first())
    state = F.when(F.last("exists", ignorenulls=True).over(in_order), F.last("set_to", ignorenulls=True).over(in_order))
    states = stored.unionByName(by_file).withColumn("state", state)
    changes = states.withColumn("before", F.lag("state").over(in_order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return (changes.withColumn("to_batch_id", F.lead("batch_id").over(in_order)).filter(F.col("state").isNotNull())
            .select("flight_id", F.col("batch_id").alias("from_batch_id"), "to_batch_id", "state.*"))
