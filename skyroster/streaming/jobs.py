"""Streaming jobs: live seat counts, hourly booking activity, feed health and
continuous all-or-nothing replay of the change logs.

Each job reads its feed as a stream and writes what every micro-batch adds to
versioned tables under ``state_dir``, which survive restarts.  It returns the final
result over everything read so far, however late or often a file was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroster import schema
from skyroster.functions.fields import csv_fields
from skyroster.plans import booking_replay, flight_replay
from skyroster.plans.lines import BOOKING_ACTIONS, shape_fault, well_formed_booking_changes
from skyroster.plans.merge import PAIR
from skyroster.plans.ordered import LINE_ORDER
from skyroster.session import stored
from skyroster.sources.feeds import parse_booking_log
from skyroster.sources.tables import Tables
from skyroster.streaming.sinks import Versions, feed_stream, run_available


def stream_seat_counts(spark: SparkSession, source: str, reservations: DataFrame, state_dir: str,
                       feed: str | None = "booking_log") -> DataFrame:
    """Held seats per flight from the booking log stream, last change per seat winning.

    Each micro-batch adds its last well-formed line per seat; the latest of all of
    them decides.  A repeated line changes nothing, as the latest line stays the same.
    """
    order = F.struct(*LINE_ORDER)
    seats = Versions(spark, f"{state_dir}/seats",
                     "passenger_id long, flight_id long, action string, batch_id long, line_no int")

    def add(rows: DataFrame, epoch: int) -> None:
        last = well_formed_booking_changes(rows, distinct=False).groupBy(*PAIR).agg(
            F.max_by("action", order).alias("action"), F.max(order).alias("at"))
        seats.write(last.select(*PAIR, "action", "at.*"), epoch)

    run_available(feed_stream(spark, source, feed).writeStream.foreachBatch(add), f"{state_dir}/checkpoint")
    # Stored seats have no line and so come before all lines.  One shuffle by flight serves both counts, and no task
    # has to hold seats before it.
    changes = reservations.select(*PAIR, F.lit("CREATE").alias("action")).unionByName(seats.all(), allowMissingColumns=True)
    changes = changes.select(*PAIR, *LINE_ORDER, (F.col("action") == "CREATE").alias("held")).repartition("flight_id")
    return (changes.groupBy(*PAIR).agg(F.max_by("held", order).alias("held")).filter("held")
            .groupBy("flight_id").agg(F.count(F.lit(1)).alias("seats")))


class _FirstDeliveries:
    """Remembers which lines earlier micro-batches brought, for as long as the state is kept."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.seen = Versions(spark, f"{state_dir}/seen", "feed string, batch_id long, line_no int")

    def of(self, rows: DataFrame, epoch: int) -> DataFrame:
        """The rows of a micro-batch, each line once, without lines already brought."""
        key = ["feed", *LINE_ORDER]
        earlier = self.seen.all(before=epoch).join(rows.select("feed", "batch_id").distinct(), ["feed", "batch_id"],
                                                   "left_semi")
        fresh = rows.dropDuplicates(key).join(earlier, key, "left_anti").checkpoint()
        self.seen.write(fresh.select(*key), epoch)
        return fresh


def stream_booking_activity(spark: SparkSession, source: str, state_dir: str,
                            feed: str | None = "booking_log") -> DataFrame:
    """Per clock hour of arrival: well-formed creates and deletes, malformed
    lines and seat-hold lines of the system passenger.

    Every micro-batch adds its counts per hour, late files to their own hour.
    """
    action, passenger = F.col("action"), F.col("passenger_id")
    ok = ((F.col("n_fields") == 4) & action.isin(*BOOKING_ACTIONS) & F.col("flight_id").isNotNull()
          & passenger.isNotNull())
    counts = {"creates": ok & (action == "CREATE"), "deletes": ok & (action == "DELETE"), "malformed": ~ok,
              "hold_lines": ok & (passenger == 500)}
    hours = Versions(spark, f"{state_dir}/hours", "window_start timestamp_ntz, " + ", ".join(f"{c} long" for c in counts))
    deliveries = _FirstDeliveries(spark, state_dir)

    def add(rows: DataFrame, epoch: int) -> None:
        fresh = deliveries.of(rows.withColumn("feed", F.lit("booking_log")), epoch)
        lines = parse_booking_log(fresh, distinct=False, keep=("received_at",))
        per_hour = lines.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
            *[F.count_if(condition).alias(name) for name, condition in counts.items()])
        hours.write(per_hour, epoch)

    run_available(feed_stream(spark, source, feed).writeStream.foreachBatch(add), f"{state_dir}/checkpoint")
    return hours.all().groupBy("window_start").agg(*[F.sum(name).alias(name) for name in counts])


def daily_feed_quality(spark: SparkSession, source: str, state_dir: str,
                       feeds: tuple[str, ...] = ("airport_feed", "aircraft_feed", "flight_log", "booking_log")
                       ) -> DataFrame:
    """Per feed and landing day: files, non-empty lines, empty lines, malformed lines.

    The feeds are read as one union of streams.  Every micro-batch adds the
    statistics of its lines per file; files are summed up per day at the end.
    """
    streams = [feed_stream(spark, source, name).withColumn("feed", F.lit(name)) for name in feeds]
    lines = streams[0]
    for stream in streams[1:]:
        lines = lines.unionByName(stream)
    counts = ("lines", "empty_lines", "malformed")
    files = Versions(spark, f"{state_dir}/files", "feed string, batch_id long, landed timestamp_ntz, "
                     + ", ".join(f"{c} long" for c in counts))
    deliveries = _FirstDeliveries(spark, state_dir)

    def add(rows: DataFrame, epoch: int) -> None:
        filled = F.length("line") > 0
        fields = deliveries.of(rows, epoch).withColumn("fields", F.when(filled, csv_fields(F.col("line")))) \
            .withColumn("n_fields", F.size("fields"))
        bad = F.lit(False)
        for name in feeds:
            bad = F.when(filled & (F.col("feed") == name), shape_fault(name).isNotNull()).otherwise(bad)
        files.write(fields.withColumn("bad", bad).groupBy("feed", "batch_id").agg(
            F.min("received_at").alias("landed"), F.count_if(filled).alias("lines"),
            F.count_if(~filled).alias("empty_lines"), F.count_if("bad").alias("malformed")), epoch)

    run_available(lines.writeStream.foreachBatch(add), f"{state_dir}/checkpoint")
    per_file = files.all().groupBy("feed", "batch_id").agg(
        F.min("landed").alias("landed"), *[F.sum(c).alias(c) for c in counts])
    return per_file.groupBy("feed", F.to_date("landed").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), *[F.sum(c).cast("bigint").alias(c) for c in counts])


class _LogReplayer:
    """Lands streamed log lines and re-judges files from the earliest new batch."""

    def __init__(self, spark: SparkSession, state_dir: str, replay) -> None:
        self.spark = spark
        self.landed = Versions(spark, f"{state_dir}/landed", schema.FEED.simpleString()[7:-1].replace(":", " "))
        self.verdicts = Versions(spark, f"{state_dir}/verdicts",
                                 "batch_id long, accepted boolean, first_bad_line int, lines long")
        self.replay = replay

    def all_lines(self) -> DataFrame:
        return self.landed.all()

    def decided(self) -> DataFrame:
        """The verdicts so far; none before the first file."""
        latest = self.verdicts.latest()
        return self.verdicts.all() if latest is None else latest

    def __call__(self, rows: DataFrame, epoch: int) -> None:
        rows = rows.select("batch_id", "line_no", "received_at", "line")
        if rows.isEmpty():
            return
        self.landed.write(rows, epoch)
        first_new = rows.agg(F.min("batch_id")).first()[0]
        known = self.verdicts.latest()
        decided = self.replay(self.all_lines(), known, first_new if known is not None else None)
        self.verdicts.write(decided, epoch)


def stream_booking_log(spark: SparkSession, source: str, tables: Tables, state_dir: str,
                       feed: str | None = "booking_log", max_files_per_trigger: int | None = None
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply booking log files as they land: (reservations, passengers, verdicts).

    Each micro-batch lands its rows and re-judges every file from the
    smallest batch id it brought, so a late file takes its batch-id place;
    earlier verdicts are kept.  Per-file verdicts are published per epoch.
    """

    def replay(lines: DataFrame, known: DataFrame | None, from_batch: int | None) -> DataFrame:
        return booking_replay.replay_booking_log(lines, tables.reservations, tables.passengers, tables.flights,
                                                 tables.aircraft, known=known, from_batch=from_batch).verdicts

    replayer = _LogReplayer(spark, state_dir, replay)
    run_available(feed_stream(spark, source, feed, max_files_per_trigger).writeStream.foreachBatch(replayer),
                  f"{state_dir}/checkpoint")
    verdicts = replayer.decided()
    # Both tables are made from these lines.
    lines = stored(booking_replay._prepare(replayer.all_lines(), tables.reservations, tables.passengers,
                                           tables.flights, tables.aircraft), "booking-lines")
    result = booking_replay.BookingReplay(verdicts, lines)
    return (booking_replay.applied_reservations(result, tables.reservations),
            booking_replay.applied_passengers(result, tables.passengers), verdicts)


def stream_flight_log(spark: SparkSession, source: str, tables: Tables, state_dir: str,
                      feed: str | None = "flight_log", max_files_per_trigger: int | None = None
                      ) -> tuple[DataFrame, DataFrame]:
    """Apply flight log files as they land: (flights, verdicts)."""

    def replay(lines: DataFrame, known: DataFrame | None, from_batch: int | None) -> DataFrame:
        return flight_replay.replay_flight_log(lines, tables.flights, tables.airports, tables.aircraft,
                                               tables.reservations, known=known, from_batch=from_batch).verdicts

    replayer = _LogReplayer(spark, state_dir, replay)
    run_available(feed_stream(spark, source, feed, max_files_per_trigger).writeStream.foreachBatch(replayer),
                  f"{state_dir}/checkpoint")
    verdicts = replayer.decided()
    lines = flight_replay._prepare(replayer.all_lines(), tables.flights, tables.airports, tables.aircraft,
                                   tables.reservations)
    result = flight_replay.FlightReplay(verdicts, lines)
    return flight_replay.applied_flights(result, tables.flights), verdicts
