"""A replay stopped after some blocks and restarted ends like one uninterrupted run."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skyroster import jobs
from skyroster.plans.progress import StopRequested


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", ["resume_flight_log", "resume_booking_log"])
def test_restart_after_stop_matches_uninterrupted(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    budget = 150 if job == "resume_flight_log" else 4000
    fn = getattr(jobs, job)
    whole = _rows(fn(spark, folder, progress_dir=tempfile.mkdtemp(prefix="progress-"), budget=budget))
    progress = tempfile.mkdtemp(prefix="progress-")
    stops = 0
    while True:
        try:
            resumed = fn(spark, folder, progress_dir=progress, budget=budget, stop_after=2)
            break
        except StopRequested:
            stops += 1
    assert stops >= 2
    assert _rows(resumed) == whole
    apply = jobs.apply_flight_log if job == "resume_flight_log" else jobs.apply_booking_log
    assert _rows(apply(spark, folder)) == whole


@pytest.mark.parametrize("job", ["resume_flight_log", "resume_booking_log"])
def test_files_that_came_since_are_applied(spark, data_root, tmp_path, job):
    """The log grows by a file in its middle, then by one at its end, in the same folder."""
    source, log = os.path.join(data_root, "odd"), job.removeprefix("resume_")
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), tmp_path / name)
    whole = pq.read_table(f"{source}/{log}.parquet")
    batches = sorted(set(whole["batch_id"].to_pylist()))
    resume, apply = getattr(jobs, job), getattr(jobs, f"apply_{log}")
    progress = tempfile.mkdtemp(prefix="progress-")
    budget = whole.num_rows // 3
    os.unlink(tmp_path / f"{log}.parquet")
    for absent in ([batches[len(batches) // 2], batches[-1]], [batches[-1]], []):
        rows = whole
        for batch in absent:
            rows = rows.filter(pc.not_equal(rows["batch_id"], batch))
        pq.write_table(rows, tmp_path / f"{log}.parquet")
        assert _rows(resume(spark, str(tmp_path), progress_dir=progress, budget=budget)) == _rows(apply(spark, str(tmp_path))), absent
