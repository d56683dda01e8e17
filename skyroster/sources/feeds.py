"""Raw feeds: delivered lines of comma-separated files, and their typed forms.

A feed row is one line of one delivered file (``batch_id``), numbered from 1
within the file (``line_no``).  A file delivered twice repeats its rows
exactly, so every reader first keeps one row per ``(batch_id, line_no)``.
Empty lines are skipped; a line of spaces is a one-field line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroster import schema
from skyroster.functions.fields import csv_fields, field, parse_flag, parse_int, parse_long, parse_time
from skyroster.session import bytes_setting, setting
from skyroster.storage import path_exists

FEED_KEY = ["batch_id", "line_no"]

# Tasks that list the folders of delivered files; by default Spark starts one for each of up to 10,000 folders.
LISTING_TASKS = 64


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed table, read with the declared feed schema."""
    return spark.read.schema(schema.FEED).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed_files(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Delivered text files as feed rows: feed, batch_id, line_no, received_at and line.

    Files lie in ``folder`` as ``feed=<name>/batch_id=<number>/<any name>``, one for each
    delivered batch.  A carriage return, a line feed or both end a line.  Large files are
    read by several tasks: lines are numbered within each part, and the parts' line counts
    give where its numbers start.  ``received_at`` is the file's modification time.  Rows of
    one feed, without the feed column, are what every feed job takes.  With ``name``, only
    that feed's folder is listed and read.
    """
    file, part = "_metadata.file_path", "_metadata.file_block_start"
    folder = folder.rstrip("/")
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS)):
        files = spark.read.option("basePath", folder).text(f"{folder}/feed={name}" if name else folder)
    lines = files.select(
        F.col("feed").cast("string").alias("feed"), F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col(file).alias("file"), F.col(part).alias("part"), F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("position"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("line"))
    # Files that Spark never splits start at line 1 and need not be read for it.
    split_from = min(bytes_setting(spark, f"spark.sql.files.{limit}") for limit in ("maxPartitionBytes", "openCostInBytes"))
    parts = lines.filter(F.col("size") > split_from).groupBy("file", "part").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file", "part", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("file", "part").orderBy("position"))
    return lines.withColumn("within", within).join(starts, ["file", "part"], "left").select(
        "feed", "batch_id", (F.coalesce("before", F.lit(0)) + F.col("within")).cast("int").alias("line_no"), "received_at", "line")


def feed_of_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed's rows from a folder of delivered text files, as every feed job takes them.

    Only that feed's files are read; a folder without any gives an empty feed.
    """
    if not path_exists(spark, f"{folder.rstrip('/')}/feed={name}"):
        return spark.createDataFrame([], schema.FEED)
    return read_feed_files(spark, folder, name).drop("feed")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per ``(batch_id, line_no)``; repeated deliveries count once.

    Copies of a line are identical, so this is a plain aggregation that Spark
    combines map-side before the shuffle.
    """
    return feed.dropDuplicates(FEED_KEY)


def split_lines(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Non-empty lines with their CSV ``fields`` and ``n_fields``.

    With ``distinct=False`` repeated deliveries are kept, for consumers whose
    result does not change when a line is seen twice (last-change-wins merges).
    """
    lines = (distinct_lines(feed) if distinct else feed).filter(F.length("line") > 0)
    return lines.withColumn("fields", csv_fields(F.col("line"))).withColumn("n_fields", F.size("fields"))


def parse_airport_feed(feed: DataFrame) -> DataFrame:
    """Typed airport fields, one row per delivered non-empty line."""
    f = F.col("fields")
    return split_lines(feed).select(
        "batch_id", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
        field(f, 1).alias("iata"), field(f, 2).alias("airport_name"), field(f, 3).alias("country"),
        parse_flag(field(f, 4)).alias("international_status"),
    )


def parse_aircraft_feed(feed: DataFrame) -> DataFrame:
    """Typed aircraft fields, one row per delivered non-empty line."""
    f = F.col("fields")
    return split_lines(feed).select(
        "batch_id", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
        field(f, 1).alias("aircraft_id"), field(f, 2).alias("airline"), field(f, 3).alias("model"),
        parse_int(field(f, 4)).alias("capacity"),
    )


def parse_flight_log(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed flight changes in file and line order (ragged: DELETE has 2 fields)."""
    f = F.col("fields")
    return split_lines(feed, distinct).select(
        "batch_id", "line_no", F.upper(field(f, 1)).alias("action"),
        F.col("n_fields").cast("int").alias("n_fields"),
        parse_long(field(f, 2)).alias("flight_id"),
        field(f, 3).alias("airline"), field(f, 4).alias("source_airport"),
        field(f, 5).alias("destination_airport"),
        parse_time(field(f, 6)).alias("departure_time"), parse_time(field(f, 7)).alias("arrival_time"),
        field(f, 8).alias("aircraft_id"),
    )


def parse_booking_log(feed: DataFrame, distinct: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed booking changes in file and line order (the flight comes first).

    ``keep`` names extra feed columns to carry along (such as an event time).
    """
    f = F.col("fields")
    return split_lines(feed, distinct).select(
        *keep, "batch_id", "line_no", F.upper(field(f, 1)).alias("action"),
        F.col("n_fields").cast("int").alias("n_fields"),
        parse_long(field(f, 2)).alias("flight_id"), parse_long(field(f, 3)).alias("passenger_id"),
        field(f, 4).alias("passenger_name"),
    )
