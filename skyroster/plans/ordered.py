"""Order-aware helpers over log lines keyed by ``(batch_id, line_no)``.

Log lines are applied in file order, then line order.  Running totals per key
are split in two levels so that one hot key (a flight every file touches) is
never summed line by line in a single task: lines are first totalled per
``(key, batch_id)`` with a map-side combined aggregation, totals of earlier
files come from a window over those small per-file rows, and only a file's own
lines are summed line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_ORDER = ["batch_id", "line_no"]


def sum_before(lines: DataFrame, key: list[str], value: Column, out: str,
               file_weight: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over lines with the same key that come
    earlier in log order.

    With ``file_weight`` (a 0/1 column constant within a file), lines of
    earlier files count only when their file's weight is 1, while earlier lines
    of the line's own file always count.
    """
    lines = lines.withColumn("_v", value.cast("bigint"))
    weight = F.lit(1) if file_weight is None else file_weight
    per_file = lines.groupBy(*key, "batch_id").agg(
        F.sum(F.col("_v") * weight.cast("bigint")).alias("_file_total"))
    earlier_files = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_file.withColumn("_prior", F.coalesce(F.sum("_file_total").over(earlier_files), F.lit(0))) \
        .drop("_file_total")
    earlier_lines = Window.partitionBy(*key, "batch_id").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    within = lines.withColumn("_within", F.coalesce(F.sum("_v").over(earlier_lines), F.lit(0)))
    return within.join(prior, [*key, "batch_id"]).withColumn(
        out, (F.col("_prior") + F.col("_within")).cast("bigint")).drop("_v", "_prior", "_within")


def previous_in_key(key: list[str], column: str) -> Column:
    """The value of ``column`` on the previous line with the same key."""
    return F.lag(column).over(Window.partitionBy(*key).orderBy(*LINE_ORDER))
