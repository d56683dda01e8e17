"""Reproducible shuffling of rows into shards of equal row count.

Rows get gapless global numbers, a keyed Feistel permutation of those numbers
shuffles them, and the permuted number alone tells a row's shard and its slot
there.  Any row's place can so be computed again from its number, the number of
rows and the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUCKETS = 1024  # parts that are numbered on their own
ROUNDS = 4
SHORT_WALK = 16


def number_rows(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with ``row_number`` (0 to n - 1, no gaps) and ``row_count`` (n).

    The numbers depend on the rows' values only, never on partitioning.  Rows are
    dealt into buckets by the hash of all columns and ordered within their bucket;
    equal rows are counted before any shuffle and numbered as one run, so a row
    repeated very often burdens no task.  Columns must be of types that can be
    grouped; nulls count as values.
    """
    columns = rows.columns
    counted = (
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
        .withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    )
    in_order = W.orderBy("__bucket")
    starts = (
        counted.groupBy("__bucket").agg(F.sum("__copies").alias("__size"))  # at most `buckets` rows
        .withColumn("__start", F.sum("__size").over(in_order) - F.col("__size"))
        .withColumn("row_count", F.sum("__size").over(in_order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
        .drop("__size")
    )
    before = F.sum("__copies").over(W.partitionBy("__bucket").orderBy(*columns).rowsBetween(W.unboundedPreceding, 0))
    numbered = counted.withColumn("__before", before - F.col("__copies")).join(F.broadcast(starts), "__bucket")
    first = F.col("__start") + F.col("__before")
    return numbered.select(
        *columns, F.explode(F.sequence(first, first + F.col("__copies") - 1)).alias("row_number"), "row_count"
    )


def permuted(number: Column, count: Column, seed: int = 0) -> Column:
    """The place of ``number`` in a keyed permutation of 0 to ``count`` - 1.

    The Feistel network permutes the smallest square that holds ``count`` numbers.
    A number that lands outside the range is sent through again until it lands
    inside (cycle walking), which takes at most as many steps as numbers lie outside.
    """
    side = F.ceil(F.sqrt(count)).cast("long")
    once = _feistel(number, side, seed)

    def walk(start: Column, steps: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1).cast("long"), steps), start, lambda at, _: F.when(at < count, at).otherwise(_feistel(at, side, seed)))

    # Nearly every walk is short; only the rest pays for the full bound.
    short = walk(once, F.lit(SHORT_WALK).cast("long"))
    return F.when(once < count, once).when(short < count, short).otherwise(walk(short, side * side - count + 1))


def _feistel(number: Column, side: Column, seed: int) -> Column:
    left, right = F.floor(number / side), F.pmod(number, side)
    for turn in range(ROUNDS):
        left, right = right, F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), right), side), side)
    return left * side + right


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts of shards differ by one at most.  Equal rows are interchangeable.
    Columns of ``rows`` named shard or slot are replaced.  An empty table stays empty.
    """
    numbered = number_rows(rows.drop("shard", "slot", "row_number", "row_count"))
    place = numbered.withColumn("__place", permuted(F.col("row_number"), F.col("row_count"), seed))
    return place.select(
        *[c for c in numbered.columns if c not in ("row_number", "row_count")],
        F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder per shard, its rows in slot order, to the new folder ``folder``."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
