"""Jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored tables and raw feeds as Parquet
(``<name>.parquet``).  Jobs that publish tables or text write them to a new
folder under the shared checkpoint root (or to ``out_dir`` when given) and
return the result read back from what was written, so a returned DataFrame
never depends on recomputing the job.  Jobs that load feeds take them from
``feeds_dir`` when given, a folder of delivered text files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroster import schema
from skyroster.operators import audits, estimates, forecast, journeys, network, quarantine, rebooking, render, reports, rotation_plan as planning, rotation_repairs as repairs, rotations, travellers
from skyroster.plans import booking_replay, deliveries, dimension_load, flight_history as history, flight_replay, full_load, keys, leg_lives, lines, merge
from skyroster.session import new_output_dir
from skyroster.sources import feeds as feed_io
from skyroster.sources.tables import Tables, check_new_folder, check_together, read_table, read_tables, write_table, write_tables, write_together

# The passenger used when an itinerary job is run without one: the system
# passenger that holds seats across the fleet.
SYSTEM_PASSENGER = 500
SEARCH_START = dt.datetime(2026, 6, 1)  # from when on journeys are searched


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return read_tables(spark, tables_dir)


def _feed(spark: SparkSession, tables_dir: str, name: str, feeds_dir: str | None = None) -> DataFrame:
    return feed_io.feed_of_files(spark, feeds_dir, name) if feeds_dir else feed_io.read_feed(spark, tables_dir, name)


def _feeds(spark: SparkSession, tables_dir: str, feeds_dir: str | None = None) -> dict[str, DataFrame]:
    return {name: _feed(spark, tables_dir, name, feeds_dir) for name in schema.FEEDS}


def _publish(spark: SparkSession, df: DataFrame, name: str, tables_dir: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` in a new folder and read it back typed."""
    target = out_dir or new_output_dir(spark, name)
    write_table(df, target, name, tables_dir)
    return read_table(spark, target, name)


# -- sources ---------------------------------------------------------------

def parse_airport_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_io.parse_airport_feed(_feed(spark, tables_dir, "airport_feed"))


def parse_aircraft_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_io.parse_aircraft_feed(_feed(spark, tables_dir, "aircraft_feed"))


def parse_flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_io.parse_flight_log(_feed(spark, tables_dir, "flight_log"))


def parse_booking_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_io.parse_booking_log(_feed(spark, tables_dir, "booking_log"))


def store_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five typed tables to a new folder and count what reads back."""
    target = out_dir or new_output_dir(spark, "tables")
    t = _t(spark, tables_dir)
    counts = []
    for name, df in t.as_dict().items():
        write_table(df, target, name, tables_dir)
        counts.append(read_table(spark, target, name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# -- feed checks -------------------------------------------------------------

def malformed_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.malformed_feed_lines(_feeds(spark, tables_dir))


def flight_log_type_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.flight_log_type_errors(_feed(spark, tables_dir, "flight_log"))


def duplicate_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return keys.duplicate_feed_keys(_feed(spark, tables_dir, "airport_feed"), t.airports,
                                    _feed(spark, tables_dir, "aircraft_feed"), t.aircraft)


def late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_batches(_feeds(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.duplicate_deliveries(_feeds(spark, tables_dir))


# -- audits ------------------------------------------------------------------

def check_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_airports(_t(spark, tables_dir).airports)


def check_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_aircraft(_t(spark, tables_dir).aircraft)


def check_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_passengers(_t(spark, tables_dir).passengers)


def check_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.check_flights(_t(spark, tables_dir).flights)


def orphan_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.orphan_flights(t.flights, t.airports, t.aircraft)


def orphan_reservations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.orphan_reservations(t.reservations, t.passengers, t.flights)


def international_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.international_violations(t.flights, t.airports)


def airline_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.airline_mismatches(t.flights, t.aircraft)


def overbooked_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return audits.overbooked_flights(t.flights, t.aircraft, t.reservations)


def full_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All audits as one violations table, written to a new folder."""
    t = _t(spark, tables_dir)
    violations = audits.full_audit(t.airports, t.aircraft, t.passengers, t.flights, t.reservations)
    target = out_dir or new_output_dir(spark, "audit")
    violations.write.mode("errorifexists").parquet(target)
    return spark.read.schema("entity string, row_key string, rule string").parquet(target)


# -- rotations ---------------------------------------------------------------

def rotation_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotations.rotation_legs(_t(spark, tables_dir).flights)


def continuity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotations.continuity_violations(_t(spark, tables_dir).flights)


def turnaround_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotations.turnaround_violations(_t(spark, tables_dir).flights)


def rotation_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotations.rotation_verdicts(_t(spark, tables_dir).flights)


def aircraft_ground_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotations.aircraft_ground_times(_t(spark, tables_dir).flights)


def rotation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole schedule dealt anew to as few aircraft of each airline and model as it takes."""
    t = _t(spark, tables_dir)
    return planning.rotation_plan(t.flights, t.aircraft)


def rotation_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.rotation_repairs(_t(spark, tables_dir).flights)


# -- repairs and plans ---------------------------------------------------------

def quarantine_stored_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the consistent rows of all tables, and the quarantined ones apart; return why each row is quarantined.

    Below the new folder, ``faults`` lists the broken rules, ``quarantine`` holds the
    condemned rows in full and ``tables`` the five consistent tables.
    """
    target = (out_dir or new_output_dir(spark, "quarantine")).rstrip("/")
    check_new_folder(target, tables_dir)
    t = _t(spark, tables_dir)
    quarantine.faults(t).write.parquet(f"{target}/faults")
    found = spark.read.schema(quarantine.FAULTS_SCHEMA).parquet(f"{target}/faults")
    kept, condemned = quarantine.split_rows(t, found)
    write_tables(condemned, f"{target}/quarantine", tables_dir)
    write_together(spark, kept.as_dict(), f"{target}/tables", tables_dir)
    return found


def rebook_overbooked(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rebooking.rebook_overbooked(t.flights, t.aircraft, t.reservations)


def earliest_arrivals(spark: SparkSession, tables_dir: str, start: dt.datetime = SEARCH_START) -> DataFrame:
    t = _t(spark, tables_dir)
    flights = journeys.bookable_flights(t.flights, t.airports, t.aircraft, t.reservations)
    return journeys.earliest_arrivals(flights, start, int(spark.conf.get("spark.sql.shuffle.partitions")))


# -- reports -----------------------------------------------------------------

def flight_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.flight_board(t.flights, t.airports, t.aircraft, t.reservations)


def fleet_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.fleet_utilisation(t.aircraft, t.flights, t.reservations)


def passenger_itinerary(spark: SparkSession, tables_dir: str, passenger_id: int = SYSTEM_PASSENGER) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.passenger_itinerary(t.passengers, t.reservations, t.flights, t.airports, t.aircraft,
                                       passenger_id)


def all_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.all_itineraries(t.passengers, t.reservations, t.flights, t.airports, t.aircraft)


def flight_board_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The printable flight board, also written as plain text in board order."""
    text = render.flight_board_text(flight_board(spark, tables_dir))
    render.write_text(text, out_dir or new_output_dir(spark, "board-text"))
    return text


def fleet_report_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The printable fleet report, also written as plain text in aircraft order."""
    text = render.fleet_report_text(fleet_utilisation(spark, tables_dir))
    render.write_text(text, out_dir or new_output_dir(spark, "fleet-text"))
    return text


def itinerary_text(spark: SparkSession, tables_dir: str, passenger_id: int = SYSTEM_PASSENGER,
                   out_dir: str | None = None) -> DataFrame:
    """One passenger's printable itinerary, also written as plain text."""
    t = _t(spark, tables_dir)
    itinerary = reports.passenger_itinerary(t.passengers, t.reservations, t.flights, t.airports, t.aircraft,
                                            passenger_id)
    text = render.itinerary_text(t.passengers, itinerary, passenger_id)
    render.write_text(text, out_dir or new_output_dir(spark, "itinerary-text"), "line_no")
    return text


def route_load_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.route_load_factors(t.flights, t.aircraft, t.reservations)


def airline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.airline_summary(t.aircraft, t.flights, t.reservations)


def airport_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.airport_daily_traffic(t.flights, t.reservations)


def top_routes_by_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.top_routes_by_bookings(t.flights, t.reservations)


def passenger_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.passenger_connections(t.reservations, t.flights)


def passenger_trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.passenger_trip_chains(t.reservations, t.flights)


def missing_direct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return travellers.missing_direct_routes(t.reservations, t.flights)


def passenger_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.passenger_double_bookings(t.reservations, t.flights)


def airport_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return network.airport_reachability(t.flights, t.airports)


def approx_passengers_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return estimates.approx_passengers_per_airport(t.reservations, t.flights)


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_duration_percentiles(_t(spark, tables_dir).flights)


def seat_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecast.seat_demand_forecast(t.flights, t.aircraft, t.reservations)


def seat_demand_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the seat demand model next to a predict-the-mean baseline."""
    return forecast.forecast_error(seat_demand_forecast(spark, tables_dir))


# -- merges and per-line checks ----------------------------------------------

def merge_flight_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    merged = merge.merge_flight_changes(t.flights, _feed(spark, tables_dir, "flight_log"))
    return _publish(spark, merged, "flights", tables_dir, out_dir)


def merge_booking_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    merged = merge.merge_booking_changes(t.reservations, _feed(spark, tables_dir, "booking_log"))
    return _publish(spark, merged, "reservations", tables_dir, out_dir)


def register_new_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.register_new_passengers(_feed(spark, tables_dir, "booking_log"), _t(spark, tables_dir).passengers)


def missing_flight_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.missing_flight_deletes(_t(spark, tables_dir).flights, _feed(spark, tables_dir, "flight_log"))


def missing_booking_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.missing_booking_deletes(_t(spark, tables_dir).reservations,
                                         _feed(spark, tables_dir, "booking_log"))


def interior_delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_lives.interior_delete_requests(_feed(spark, tables_dir, "flight_log"),
                                              _t(spark, tables_dir).flights)


def booked_flight_delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.booked_flight_delete_requests(_feed(spark, tables_dir, "flight_log"),
                                               _t(spark, tables_dir).reservations)


def undersized_aircraft_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merge.undersized_aircraft_updates(t.flights, _feed(spark, tables_dir, "flight_log"), t.aircraft,
                                             t.reservations)


def full_flight_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return merge.full_flight_requests(t.reservations, _feed(spark, tables_dir, "booking_log"), t.flights,
                                      t.aircraft)


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.name_conflicts(_feed(spark, tables_dir, "booking_log"), _t(spark, tables_dir).passengers)


# -- all-or-nothing loads and replays ----------------------------------------

def airport_feed_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_load.airport_feed_verdicts(_t(spark, tables_dir).airports,
                                                _feed(spark, tables_dir, "airport_feed"))


def airport_feed_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected airport feed files: first failing line and the first rule it breaks."""
    return dimension_load.airport_feed_rejections(_t(spark, tables_dir).airports,
                                                  _feed(spark, tables_dir, "airport_feed"))


def aircraft_feed_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected aircraft feed files: first failing line and the first rule it breaks."""
    return dimension_load.aircraft_feed_rejections(_t(spark, tables_dir).aircraft,
                                                   _feed(spark, tables_dir, "aircraft_feed"))


def aircraft_feed_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_load.aircraft_feed_verdicts(_t(spark, tables_dir).aircraft,
                                                 _feed(spark, tables_dir, "aircraft_feed"))


def load_airport_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      feeds_dir: str | None = None) -> DataFrame:
    feed = _feed(spark, tables_dir, "airport_feed", feeds_dir)
    return _publish(spark, dimension_load.load_airports(_t(spark, tables_dir).airports, feed).table, "airports", tables_dir, out_dir)


def load_aircraft_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       feeds_dir: str | None = None) -> DataFrame:
    feed = _feed(spark, tables_dir, "aircraft_feed", feeds_dir)
    return _publish(spark, dimension_load.load_aircraft(_t(spark, tables_dir).aircraft, feed).table, "aircraft", tables_dir, out_dir)


def _booking_replay(spark: SparkSession, tables_dir: str, feeds_dir: str | None = None) -> booking_replay.BookingReplay:
    t = _t(spark, tables_dir)
    return booking_replay.replay_booking_log(_feed(spark, tables_dir, "booking_log", feeds_dir), t.reservations,
                                             t.passengers, t.flights, t.aircraft)


def booking_log_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _booking_replay(spark, tables_dir).verdicts


def booking_log_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected booking log files: first failing line and the first rule it breaks."""
    return _booking_replay(spark, tables_dir).rejections


def _publish_bookings(spark: SparkSession, passengers: DataFrame, reservations: DataFrame, tables_dir: str,
                      out_dir: str | None) -> DataFrame:
    """Write passengers and reservations to a new folder, together or not at all; return the reservations."""
    target = out_dir or new_output_dir(spark, "bookings")
    write_together(spark, {"passengers": passengers, "reservations": reservations}, target, tables_dir)
    return read_table(spark, check_together(spark, target), "reservations")


def apply_booking_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      feeds_dir: str | None = None) -> DataFrame:
    """Replay the booking log; write passengers and reservations together."""
    t = _t(spark, tables_dir)
    replay = _booking_replay(spark, tables_dir, feeds_dir)
    return _publish_bookings(spark, booking_replay.applied_passengers(replay, t.passengers),
                             booking_replay.applied_reservations(replay, t.reservations), tables_dir, out_dir)


def booking_log_passengers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Passengers after the booking log replay (both tables are written)."""
    target = out_dir or new_output_dir(spark, "bookings")
    apply_booking_log(spark, tables_dir, target)
    return read_table(spark, check_together(spark, target), "passengers")


def _flight_replay(spark: SparkSession, tables_dir: str, feeds_dir: str | None = None) -> flight_replay.FlightReplay:
    t = _t(spark, tables_dir)
    return flight_replay.replay_flight_log(_feed(spark, tables_dir, "flight_log", feeds_dir), t.flights, t.airports,
                                           t.aircraft, t.reservations)


def flight_log_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_replay(spark, tables_dir).verdicts


def flight_log_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected flight log files: first failing line and the first rule it breaks."""
    return _flight_replay(spark, tables_dir).rejections


def apply_flight_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     feeds_dir: str | None = None) -> DataFrame:
    """Replay the flight log; write the new flights table to a new folder."""
    t = _t(spark, tables_dir)
    replay = _flight_replay(spark, tables_dir, feeds_dir)
    return _publish(spark, flight_replay.applied_flights(replay, t.flights), "flights", tables_dir, out_dir)


def passenger_notices(spark: SparkSession, tables_dir: str, feeds_dir: str | None = None) -> DataFrame:
    """Apply the flight log, then tell every passenger whose booked flight moved."""
    t = _t(spark, tables_dir)
    return travellers.passenger_notices(t.reservations, t.flights, apply_flight_log(spark, tables_dir, feeds_dir=feeds_dir))


def flight_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every flight, with the files that brought and ended it, written to a new folder."""
    target = out_dir or new_output_dir(spark, "flight-history")
    check_new_folder(target, tables_dir)
    history.flight_history(_flight_replay(spark, tables_dir), _t(spark, tables_dir).flights).write.parquet(target)
    return spark.read.schema(history.VERSIONS_SCHEMA).parquet(target)


def load_all_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None, feeds_dir: str | None = None) -> DataFrame:
    """Bring all tables up to date from all four feeds; return the new flight board.

    The five new tables and what became of every file are written to a new folder, which
    counts only once all of them are there.
    """
    target = out_dir or new_output_dir(spark, "airline")
    t = full_load.load_all_feeds(spark, _t(spark, tables_dir), _feeds(spark, tables_dir, feeds_dir), target, tables_dir)
    return reports.flight_board(t.flights, t.airports, t.aircraft, t.reservations)


def load_deliveries(spark: SparkSession, tables_dir: str, deliveries: list[str], out_dirs: list[str] | None = None) -> DataFrame:
    """Load one folder of delivered text files after the other; return what became of every file.

    Each run starts from the tables that the run before wrote and writes new ones, to a
    folder of its own.  A file that was refused isn't tried again.  ``run`` counts from 1.
    """
    results = []
    for run, folder in enumerate(deliveries, 1):
        target = out_dirs[run - 1] if out_dirs else new_output_dir(spark, f"airline-{run}")
        full_load.load_all_feeds(spark, _t(spark, tables_dir), _feeds(spark, tables_dir, folder), target, tables_dir)
        results.append(full_load.loaded_files(spark, target).select("feed", "batch_id", F.lit(run).alias("run"), "accepted", "first_bad_line"))
        tables_dir = target
    return reduce(DataFrame.unionByName, results)


# -- resumable replays -------------------------------------------------------

def progress_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A progress folder that stays the same for the same job and input folder."""
    import hashlib
    from skyroster.session import lasting_root
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{lasting_root(spark)}/progress/{job}-{digest}"


def resume_flight_log(spark: SparkSession, tables_dir: str, progress_dir: str | None = None,
                      stop_after: int | None = None, budget: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Replay the flight log durably: a stopped run continues where it stopped.

    Each block of files is judged once and its verdicts committed under
    ``progress_dir``; a restart on the same inputs skips committed blocks.
    The flights table is published only once every block is committed.
    """
    from skyroster.plans.blocks import DEFAULT_BUDGET
    from skyroster.plans.progress import Progress
    t = _t(spark, tables_dir)
    folder = progress_dir or progress_folder(spark, "resume_flight_log", tables_dir)
    replay = flight_replay.replay_flight_log(_feed(spark, tables_dir, "flight_log"), t.flights, t.airports,
                                             t.aircraft, t.reservations, budget or DEFAULT_BUDGET,
                                             Progress(spark, folder), stop_after)
    return _publish(spark, flight_replay.applied_flights(replay, t.flights), "flights", tables_dir, out_dir)


def resume_booking_log(spark: SparkSession, tables_dir: str, progress_dir: str | None = None,
                       stop_after: int | None = None, budget: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Replay the booking log durably: a stopped run continues where it stopped.

    Passengers and reservations are published together, once every block of
    files is committed.
    """
    from skyroster.plans.blocks import DEFAULT_BUDGET
    from skyroster.plans.progress import Progress
    t = _t(spark, tables_dir)
    folder = progress_dir or progress_folder(spark, "resume_booking_log", tables_dir)
    replay = booking_replay.replay_booking_log(_feed(spark, tables_dir, "booking_log"), t.reservations,
                                               t.passengers, t.flights, t.aircraft, budget or DEFAULT_BUDGET,
                                               Progress(spark, folder), stop_after)
    return _publish_bookings(spark, booking_replay.applied_passengers(replay, t.passengers),
                             booking_replay.applied_reservations(replay, t.reservations), tables_dir, out_dir)


# -- streaming ---------------------------------------------------------------

def _stream_state(spark: SparkSession, job: str, tables_dir: str, state_dir: str | None) -> str:
    return state_dir or progress_folder(spark, job, tables_dir)


def stream_seat_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Held seats per flight from the booking log read as a stream."""
    from skyroster.streaming import jobs as streams
    return streams.stream_seat_counts(spark, tables_dir, _t(spark, tables_dir).reservations,
                                      _stream_state(spark, "stream_seat_counts", tables_dir, state_dir))


def stream_booking_activity(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly booking and cancellation requests from the booking log stream."""
    from skyroster.streaming import jobs as streams
    return streams.stream_booking_activity(
        spark, tables_dir, _stream_state(spark, "stream_booking_activity", tables_dir, state_dir))


def daily_feed_quality(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Files, lines, empty and malformed lines per feed and landing day, from the feed streams."""
    from skyroster.streaming import jobs as streams
    return streams.daily_feed_quality(spark, tables_dir,
                                      _stream_state(spark, "daily_feed_quality", tables_dir, state_dir))


def stream_booking_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Apply booking log files as they land; publish passengers and reservations."""
    from skyroster.streaming import jobs as streams
    reservations, passengers, _ = streams.stream_booking_log(
        spark, tables_dir, _t(spark, tables_dir), _stream_state(spark, "stream_booking_log", tables_dir, state_dir))
    return _publish_bookings(spark, passengers, reservations, tables_dir, out_dir)


def stream_flight_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Apply flight log files as they land; publish the flights table."""
    from skyroster.streaming import jobs as streams
    flights, _ = streams.stream_flight_log(spark, tables_dir, _t(spark, tables_dir),
                                           _stream_state(spark, "stream_flight_log", tables_dir, state_dir))
    return _publish(spark, flights, "flights", tables_dir, out_dir)
