"""Half-written progress of a stopped run never blocks or misleads the next one."""

from skyroster.plans.progress import VERDICTS_SCHEMA, Progress


def test_half_written_folders_are_ignored(spark, tmp_path):
    (tmp_path / "plans" / "0stopped").mkdir(parents=True)
    (tmp_path / "blocks" / "0-stopped").mkdir(parents=True)
    progress = Progress(spark, str(tmp_path))
    assert progress.decided() is None
    assert progress.bounds(lambda: [5, 9]) == [5, 9]
    progress.commit(0, spark.createDataFrame([(1, True, None, None)], VERDICTS_SCHEMA))
    again = Progress(spark, str(tmp_path))
    assert again.bounds(lambda: [7]) == [5, 9]
    assert list(again.committed()) == [0]
    assert [r.batch_id for r in again.decided().collect()] == [1]
