"""CSV splitting in Spark agrees with Python's csv module on arbitrary lines."""

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyroster.functions.fields import csv_fields, parse_long, parse_time

LINES = st.lists(st.text(alphabet='ab ,"', min_size=1, max_size=12), min_size=200, max_size=200)


@settings(max_examples=3, deadline=None)
@given(LINES)
def test_split_matches_python_csv(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [next(csv.reader([s])) for s in lines]


def test_integer_and_time_parsing(spark):
    texts = [" +12 ", "-7", "1.5", "12a", "", "99999999999999999999", "2026-01-01 10:00", "2026-02-30 10:00",
             "2026-01-01 10:00:59", "2026-01-01 24:00", "2026-1-01 10:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_long(F.col("t")).alias("n"), parse_time(F.col("t")).alias("ts")).collect()
    assert [r.n for r in rows[:6]] == [12, -7, None, None, None, None]
    assert [r.ts is not None for r in rows[6:]] == [True, False, True, False, False]
