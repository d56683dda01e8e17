"""Exact de-duplication by a minimal perfect hash index.

Every distinct text of a history has a slot in the index.  The slot holds the text's
full digest and says which row stays for it.  Rows whose digest equals that of their
slot are repeats of that row; all others are grouped among themselves.  Without a
history of its own, half of a table's rows are the history of the other half, and each
slot adds up what both halves hold of its text.  Texts are equal when they are identical
after lower-casing A-Z; null counts as empty.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroster.llm import perfect_hash
from skyroster.session import new_output_dir

BUCKET_ROWS = 8192  # rows of the history, on average, that one part of the index stands for
NO_KEY = np.iinfo(np.int64).min  # stands for null, which ranks lowest


def text_digest(text: str) -> Column:
    """SHA-256 of the lower-cased text in UTF-8."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest of (key, digest) rows: the largest key and the number of rows."""
    return digests.groupBy("digest").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


INDEX = "bucket long, fields array<binary>, field_bits array<long>, digests binary, keep_ids binary, group_sizes binary"


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index of a history's distinct digests, one row per bucket.

    ``groups`` comes from ``digest_groups``.  Digests are distinct and spread by
    their hash, so buckets are of even size however often a text repeats.
    """

    def build(_: tuple, bucket: pa.Table) -> pa.Table:
        keys = _as_words(bucket["digest"])
        fields = perfect_hash.build(keys)
        order = np.argsort(perfect_hash.slots(fields, keys))
        return pa.table({
            "bucket": bucket["bucket"][:1],
            "fields": pa.array([[np.packbits(f).tobytes() for f in fields]], pa.list_(pa.binary())),
            "field_bits": pa.array([[len(f) for f in fields]], pa.list_(pa.int64())),
            "digests": pa.array([keys[order].tobytes()], pa.binary()),
            "keep_ids": pa.array([_keys(bucket)[order].tobytes()], pa.binary()),
            "group_sizes": pa.array([bucket["group_size"].to_numpy()[order].tobytes()], pa.binary()),
        })

    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, INDEX)


def look_up(groups: DataFrame, index: DataFrame, buckets: int, add_up: bool = False) -> DataFrame:
    """``groups`` with the row that stays for each digest, its group's size, and whether the history knows it.

    With ``add_up``, index and groups are parts of one table: the largest key of both
    stays, sizes are added, and the digests that only the index holds are listed too.
    """

    def match(_: tuple, bucket: pa.Table, entries: pa.Table) -> pa.Table:
        digests, keep, size = _as_words(bucket["digest"]), _keys(bucket), bucket["group_size"].to_numpy().copy()
        known = np.zeros(bucket.num_rows, bool)
        for entry in entries.to_pylist():
            fields = [np.unpackbits(np.frombuffer(f, np.uint8), count=n).astype(bool) for f, n in zip(entry["fields"], entry["field_bits"], strict=True)]
            slots = perfect_hash.slots(fields, digests)
            held, held_keep, held_size = _as_words([entry["digests"]]), *(np.frombuffer(entry[name], np.int64).copy() for name in ("keep_ids", "group_sizes"))
            known = (slots >= 0) & (held[slots] == digests).all(axis=1)
            if add_up:
                held_keep[slots[known]] = np.maximum(held_keep[slots[known]], keep[known])
                held_size[slots[known]] += size[known]
                digests, keep, size = (np.concatenate([ours[~known], theirs]) for ours, theirs in ((digests, held), (keep, held_keep), (size, held_size)))
                known = np.zeros(len(keep), bool)
            else:
                keep[known], size[known] = held_keep[slots[known]], held_size[slots[known]]
        rows = pa.Array.from_buffers(pa.binary(perfect_hash.DIGEST_BYTES), len(digests), [None, pa.py_buffer(digests.tobytes())])
        return pa.table({"digest": rows.cast(pa.binary()), "keep_id": pa.array(keep, mask=keep == NO_KEY), "group_size": size, "in_history": known})

    left = groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket")
    return left.cogroup(index.groupBy("bucket")).applyInArrow(match, "digest binary, keep_id long, group_size long, in_history boolean")


def _keys(groups: pa.Table) -> np.ndarray:
    return groups["keep_id"].fill_null(NO_KEY).to_numpy().copy()


def _as_words(digests: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    joined = b"".join(digests if isinstance(digests, list) else digests.to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, perfect_hash.DIGEST_BYTES // 8)


def resolve_copies(documents: DataFrame, history: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``documents``: key, digest, keep_id, group_size, in_history and kept.

    ``history`` has the same key and text columns.  ``keep_id`` is the largest key among
    the history's rows of that text, or, for texts new to it, among ``documents``;
    ``group_size`` counts those rows.  A row is kept when it has that key.  Null keys
    rank lowest; a group without any key keeps its rows as equals.  An empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    digests = _stored(documents, key, text)
    if history is None:
        early = F.pmod(F.xxhash64("key"), F.lit(2)) == 0
        past, fresh = digests.where(early), digests.where(~early)
    else:
        past, fresh = _stored(history, key, text), digests
    buckets = past.count() // BUCKET_ROWS + 1
    build_index(digest_groups(past), buckets).write.parquet(index := new_output_dir(spark, "text-index"))
    found = look_up(digest_groups(fresh), spark.read.parquet(index), buckets, add_up=history is None)
    found.write.parquet(folder := new_output_dir(spark, "copies"))
    return digests.join(spark.read.parquet(folder), "digest").select(
        F.col("key").alias(key), "digest", "keep_id", "group_size", "in_history", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def _stored(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Key and digest of every row, written once: texts are read and hashed a single time."""
    folder = new_output_dir(documents.sparkSession, "digests")
    documents.select(F.col(key).cast("long").alias("key"), text_digest(text).alias("digest")).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def drop_copies(documents: DataFrame, history: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row for each distinct text, all columns as they are.

    Rows equal in key and text are copies too: one of them stays.
    """
    resolved = resolve_copies(documents, history, key, text).select(F.col(key).alias("__key"), F.col("digest").alias("__digest"), "kept")
    by_key = resolved.groupBy("__key").agg(F.count(F.lit(1)).alias("rows"), F.bool_or("kept").alias("kept")).where("kept")
    by_key.write.parquet(folder := new_output_dir(documents.sparkSession, "kept-keys"))
    by_key = documents.sparkSession.read.parquet(folder)
    of_key = lambda keys: documents[key].cast("long").eqNullSafe(keys["__key"])
    single, several = by_key.where("rows = 1"), by_key.where("rows > 1")
    rows = documents.join(single, of_key(single), "leftsemi")
    if several.isEmpty():
        return rows
    # Rows that share a key are told apart by their digests.
    repeats = documents.join(several, of_key(several), "leftsemi").withColumn("__digest_here", text_digest(text))
    winners = resolved.where("kept").select("__key", "__digest").distinct()
    same = repeats[key].cast("long").eqNullSafe(winners["__key"]) & (repeats["__digest_here"] == winners["__digest"])
    return rows.union(repeats.join(winners, same, "leftsemi").dropDuplicates([key, "__digest_here"]).select(*documents.columns))
