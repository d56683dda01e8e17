"""Key clashes on the dimension feeds, ignoring file verdicts.

A feed line's key clashes when it is already stored, or when an earlier line
of the same feed (by batch and line) carries it.  The earliest line per key is
an aggregation, so a key repeated on many lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.functions.fields import field
from skyroster.plans.ordered import LINE_ORDER
from skyroster.sources.feeds import split_lines


def feed_key_clashes(feed_df: DataFrame, feed: str, stored_keys: DataFrame) -> DataFrame:
    """feed, batch_id, line_no, key_value, clash for one dimension feed."""
    lines = split_lines(feed_df).filter(F.col("n_fields") == 4).select(
        "batch_id", "line_no", field(F.col("fields"), 1).alias("key_value"))
    first = lines.groupBy("key_value").agg(F.min(F.struct(*LINE_ORDER)).alias("first"))
    stored = stored_keys.select(F.col(stored_keys.columns[0]).alias("key_value")).distinct() \
        .withColumn("stored", F.lit(True))
    judged = lines.join(first, "key_value").join(stored, "key_value", "left")
    clash = F.when(F.col("stored"), F.lit("stored")).when(
        F.struct(*LINE_ORDER) != F.col("first"), F.lit("earlier_line"))
    return judged.select(F.lit(feed).alias("feed"), "batch_id", "line_no", "key_value", clash.alias("clash")) \
        .filter(F.col("clash").isNotNull())


def duplicate_feed_keys(airport_feed: DataFrame, airports: DataFrame, aircraft_feed: DataFrame,
                        aircraft: DataFrame) -> DataFrame:
    """Key clashes of the airport and aircraft feeds."""
    return feed_key_clashes(airport_feed, "airport_feed", airports.select("iata")).unionByName(
        feed_key_clashes(aircraft_feed, "aircraft_feed", aircraft.select("aircraft_id")))
