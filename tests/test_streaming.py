"""Streaming jobs against the model, and against batch replays when files land one by one."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import sequential_model as M
from skyroster import jobs, schema
from skyroster.sources.tables import Tables, read_tables
from skyroster.streaming import jobs as streams
from test_jobs_match_model import model, rows, same


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_seat_counts(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    got = rows(jobs.stream_seat_counts(spark, folder, state_dir=tempfile.mkdtemp(prefix="stream-")))
    same(got, M.seat_counts(model(data_root, dataset)))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_booking_activity(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    got = rows(jobs.stream_booking_activity(spark, folder, state_dir=tempfile.mkdtemp(prefix="stream-")))
    same(got, M.booking_activity(model(data_root, dataset)))


def _land_files(source: str, feed: str, files_per_part: int) -> str:
    """Split a feed into Parquet files written in landing order (by arrival time)."""
    table = pq.read_table(os.path.join(source, f"{feed}.parquet"))
    rows_ = sorted(table.to_pylist(), key=lambda r: (r["received_at"], r["batch_id"], r["line_no"]))
    landing = tempfile.mkdtemp(prefix="landing-")
    batches: list[int] = []
    for r in rows_:
        if r["batch_id"] not in batches:
            batches.append(r["batch_id"])
    # Hold back every third file until the end, so those files land after
    # files with higher batch ids and must take their batch-id place.
    batches = [b for i, b in enumerate(batches) if i % 3 != 1] + [b for i, b in enumerate(batches) if i % 3 == 1]
    for i in range(0, len(batches), files_per_part):
        part = set(batches[i:i + files_per_part])
        chunk = [r for r in rows_ if r["batch_id"] in part]
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), os.path.join(landing, f"part-{i:06d}.parquet"))
        # The landing time of each file is its position: later parts are listed later.
        os.utime(os.path.join(landing, f"part-{i:06d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return landing


@pytest.mark.parametrize("log", ["booking_log", "flight_log"])
def test_log_stream_with_files_landing_one_by_one(spark, data_root, log):
    folder = os.path.join(data_root, "odd")
    landing = _land_files(folder, log, 8 if log == "booking_log" else 2)
    tables = read_tables(spark, folder)
    state = tempfile.mkdtemp(prefix="stream-")
    if log == "booking_log":
        reservations, passengers, verdicts = streams.stream_booking_log(spark, landing, tables, state, feed=None,
                                                                        max_files_per_trigger=1)
        held, names, model_verdicts, _ = M.replay_bookings(model(data_root, "odd"))
        same(rows(reservations), list(held))
        same(rows(passengers), list(names.items()))
    else:
        flights, verdicts = streams.stream_flight_log(spark, landing, tables, state, feed=None,
                                                      max_files_per_trigger=1)
        model_flights, model_verdicts, _ = M.replay_flights(model(data_root, "odd"))
        same(rows(flights), model_flights)
    same(rows(verdicts), model_verdicts)


@pytest.mark.parametrize("job", ["stream_booking_log", "stream_flight_log"])
def test_log_stream_matches_batch_replay(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.01")
    batch = jobs.apply_booking_log if job == "stream_booking_log" else jobs.apply_flight_log
    got = Counter(tuple(r) for r in getattr(jobs, job)(spark, folder, state_dir=tempfile.mkdtemp()).collect())
    assert got == Counter(tuple(r) for r in batch(spark, folder).collect())


def test_both_tables_come_from_lines_that_were_read_once(spark, tmp_path):
    """A made-up log of one file."""
    noon = dt.datetime(2024, 1, 1, 12)
    spark.createDataFrame([(1, 1, noon, "CREATE,10,1,Ann")], schema.FEED).write.parquet(f"{tmp_path}/log")
    made = {"flights": [(10, "Red", "AAA", "BBB", noon, noon + dt.timedelta(hours=1), "jet")], "aircraft": [("jet", "Red", "J", 100)]}
    tables = Tables(**{name: spark.createDataFrame(made.get(name, []), getattr(schema, name.upper()))
                       for name in ("airports", "aircraft", "passengers", "flights", "reservations")})
    reservations, passengers, _ = streams.stream_booking_log(spark, f"{tmp_path}/log", tables, f"{tmp_path}/state", feed=None)
    assert (rows(reservations), rows(passengers)) == ([(1, 10)], [(1, "Ann")])
    for table in (reservations, passengers):
        assert not [file for file in table.inputFiles() if "/landed/" in file]


def test_stored_and_logged_seats_are_counted_together(spark, tmp_path):
    """Made-up seats: one stored twice, one cancelled, one cancelled and booked again, one new; no join holds them a second time."""
    noon = dt.datetime(2024, 1, 1, 12)
    log = ["DELETE,10,2,Bob", "DELETE,10,3,Cy", "CREATE,10,3,Cy", "CREATE,11,1,Ann", "DELETE,12,1,Ann"]
    spark.createDataFrame([(1, n, noon, line) for n, line in enumerate(log, 1)], schema.FEED).write.parquet(f"{tmp_path}/log")
    stored = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 10), (1, 12)], schema.RESERVATIONS)
    seats = streams.stream_seat_counts(spark, f"{tmp_path}/log", stored, f"{tmp_path}/state", feed=None)
    same(rows(seats), [(10, 2), (11, 1)])
    assert "Join" not in seats._jdf.queryExecution().executedPlan().toString()
