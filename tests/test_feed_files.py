"""Delivered text files read as feed rows; the lines are made up for the tests."""
from skyroster.sources.feeds import read_feed_files

STORED = [("AAA", "Alpha", "X", True)]
COLUMNS = "iata string, airport_name string, country string, international_status boolean"


def _deliver(folder, feed, batch, content: bytes):
    target = folder / f"feed={feed}" / f"batch_id={batch}"
    target.mkdir(parents=True)
    (target / "delivery.csv").write_bytes(content)


def test_line_ends_and_numbers(spark, tmp_path):
    _deliver(tmp_path, "airport_feed", 1, b"a\n\n  \nb\n")
    _deliver(tmp_path, "airport_feed", 2, b'x,"1"\r\n\r\ny\r\n')
    got = sorted((r.batch_id, r.line_no, r.line) for r in read_feed_files(spark, str(tmp_path)).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "  "), (1, 4, "b"), (2, 1, 'x,"1"'), (2, 2, ""), (2, 3, "y")]


def test_a_file_read_by_several_tasks_keeps_its_numbers(spark, tmp_path):
    lines = [f"line {i} é" for i in range(1, 5001)]
    _deliver(tmp_path, "flight_log", 7, "\r\n".join(lines).encode() + b"\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        got = {r.line_no: r.line for r in read_feed_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(enumerate(lines, 1))


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    for batch in range(1, 151):
        _deliver(tmp_path, "airport_feed", batch, b"a\nb\n")
    spark.sparkContext.setJobGroup("listing", "list delivered files")
    try:
        feed = read_feed_files(spark, str(tmp_path), "airport_feed")
    finally:
        spark.sparkContext.setJobGroup("tests", "tests")
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages) < 150
    assert feed.count() == 300
