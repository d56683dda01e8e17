"""Shards are even, gapless and the same however the rows are partitioned."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyroster.llm.sharding import assign_shards, permuted, write_shards


@pytest.mark.parametrize("count", [1, 2, 3, 10, 97, 1000])
def test_permutation_keeps_every_number(spark, count):
    got = [r.p for r in spark.range(count).select(permuted(F.col("id"), F.lit(count).cast("long"), seed=3).alias("p")).collect()]
    assert sorted(got) == list(range(count))
    assert count < 10 or got != sorted(got)


def test_even_gapless_shards_with_nulls_and_repeated_rows(spark):
    rows = [(i, f"t{i % 7}") for i in range(300)] + [(None, None)] * 150 + [(5, "t5")] * 50
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    first, again = (sorted(assign_shards(f, 7).collect(), key=str) for f in (frame, frame.repartition(13)))
    assert first == again
    assert Counter((r.doc_id, r.text) for r in first) == Counter(rows)
    slots = defaultdict(list)
    for r in first:
        slots[r["shard"]].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_table_and_written_shards(spark, tmp_path):
    frame = spark.range(20).withColumn("shard", F.lit("old"))
    assert assign_shards(frame.limit(0), 4).collect() == []
    write_shards(assign_shards(frame, 4), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=3")).count() == 5
