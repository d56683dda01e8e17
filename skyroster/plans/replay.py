"""Shared pieces of the all-or-nothing replays.

A file of a feed or log is accepted when none of its lines fails against the
state left by the stored tables, the files accepted before it and its own
earlier lines; a rejected file changes nothing.  Every replay reports one
verdict per file: ``batch_id``, ``accepted``, ``first_bad_line`` (the
smallest failing line, null when accepted) and ``lines`` (distinct non-empty
lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_list_from(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """batch_id and its number of non-empty lines, from de-duplicated non-empty ``lines``.

    Files holding only empty lines still get a row (with 0 lines); the list of
    batch ids is an aggregation that combines map-side to one row per file, so
    the raw feed is never shuffled line by line again.
    """
    counted = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    return (feed.select("batch_id").distinct().join(counted, "batch_id", "left")
            .select("batch_id", F.coalesce("lines", F.lit(0)).alias("lines")))
