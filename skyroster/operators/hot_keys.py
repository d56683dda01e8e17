"""Ordered windows that stay balanced when one key holds a large share of rows.

A window partitioned by a key sorts all of that key's rows in one task.  The
system passenger, for instance, holds seats across the whole fleet.  These
helpers first find *hot* keys (more than ``threshold`` rows, counted with a
map-side combined aggregation; at most ``rows / threshold`` such keys exist,
so their list is small enough to broadcast).  Rows of ordinary keys use the
plain window.  Rows of hot keys are split by a time bucket (the minute of
their timestamp): each ``(key, bucket)`` is ordered locally, and one small
summary row per ``(key, bucket)`` carries what crosses bucket borders.  A
key's summary has at most one row per minute of the schedule's time span,
however much data there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroster.functions.durations import minute_of

# Rows per key above which a key's rows are split by time bucket.
HOT_THRESHOLD = 1_000_000


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows (at most rows/threshold of them)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold).select(key)


def split_by_heat(df: DataFrame, key: str, threshold: int | None) -> tuple[DataFrame | None, DataFrame | None]:
    """(rows of ordinary keys, rows of hot keys); with ``threshold <= 0`` every
    key is hot and there are no ordinary rows (None), and with ``threshold``
    None every key is ordinary."""
    if threshold is None:
        return df, None
    if threshold <= 0:
        return None, df
    hot = F.broadcast(hot_keys(df, key, threshold))
    return df.join(hot, key, "left_anti"), df.join(hot, key, "left_semi")


def _join_on_bucket(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join per-bucket summaries back; rows without a time share the null bucket."""
    summary = summary.withColumnRenamed(key, "_key").withColumnRenamed("_bucket", "_sbucket")
    cond = (rows[key] == summary["_key"]) & rows["_bucket"].eqNullSafe(summary["_sbucket"])
    return rows.join(summary, cond).drop("_key", "_sbucket")


def with_next(df: DataFrame, key: str, order: list[str], carry: list[str], ts: str,
              threshold: int | None = HOT_THRESHOLD) -> DataFrame:
    """Add ``next_<c>`` for every ``c`` in ``carry``: the values of the next
    row of the same key in ``order`` (null for a key's last row)."""
    row = F.struct(*[F.col(c) for c in order + [c for c in carry if c not in order]])

    def finish(frame: DataFrame, nxt: Column) -> DataFrame:
        out = frame.withColumn("_next", nxt)
        for c in carry:
            out = out.withColumn(f"next_{c}", F.col(f"_next.{c}"))
        return out.drop("_next")

    cold, hot = split_by_heat(df, key, threshold)
    plain = None if cold is None else finish(cold, F.lead(row).over(Window.partitionBy(key).orderBy(*order)))
    if hot is None:
        return plain
    bucketed = hot.withColumn("_bucket", minute_of(F.col(ts)))
    local = bucketed.withColumn("_local", F.lead(row).over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    firsts = bucketed.groupBy(key, "_bucket").agg(F.min(row).alias("_first"))
    following = firsts.withColumn("_following", F.lead("_first").over(
        Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last())))
    joined = _join_on_bucket(local, following.select(key, "_bucket", "_following"), key)
    split = finish(joined, F.coalesce("_local", "_following")).drop("_bucket", "_local", "_following")
    return split if plain is None else plain.unionByName(split)


def with_running_sums(df: DataFrame, key: str, order: list, sums: dict[str, Column], ts: str,
                      threshold: int | None = HOT_THRESHOLD) -> DataFrame:
    """Add, for each ``name: value``, the sum of ``value`` over rows of the same
    key up to and including this one in ``order``.

    ``order`` must sort rows with a missing ``ts`` last, as buckets do.
    """
    cold, hot = split_by_heat(df, key, threshold)
    upto = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = cold
    if cold is not None:
        for name, value in sums.items():
            plain = plain.withColumn(name, F.sum(value).over(upto))
    if hot is None:
        return plain
    bucketed = hot.withColumn("_bucket", minute_of(F.col(ts)))
    local_upto = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = bucketed.groupBy(key, "_bucket").agg(*[F.sum(value).alias(f"_t_{name}") for name, value in sums.items()])
    earlier = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    for name in sums:
        totals = totals.withColumn(f"_p_{name}", F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)))
    split = _join_on_bucket(bucketed, totals.select(key, "_bucket", *[f"_p_{n}" for n in sums]), key)
    for name, value in sums.items():
        split = split.withColumn(name, F.sum(value).over(local_upto) + F.col(f"_p_{name}"))
    split = split.drop("_bucket", *[f"_p_{n}" for n in sums])
    return split if plain is None else plain.unionByName(split)


def with_running_counts(df: DataFrame, key: str, order: list, counted: dict[str, Column], ts: str,
                        threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Add, for each ``name: condition``, the number of rows of the same key up
    to and including this one in ``order`` for which the condition holds.

    ``order`` must sort rows with a missing ``ts`` last, as buckets do.
    """
    flags = {name: F.when(cond, 1).otherwise(0) for name, cond in counted.items()}
    return with_running_sums(df, key, order, flags, ts, threshold)
