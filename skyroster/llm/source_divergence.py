"""How much the sources of each language differ in the words they use.

A source's weight of a term is its share of all the source's terms, in billionths, with
a little added for every term so that none is zero.  The distance of two sources is the
sum of their weights' differences over all terms that the language keeps.

Counts are kept as sorted (term id, count) arrays, in blocks of bounded size.  Every
unordered pair of sources brings its two arrays of a block together in one small merge,
which prices the terms that both sources or one of them use; terms that neither uses all
cost the same and are only counted.  One merge serves both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyroster.llm.words import slices, split_words
from skyroster.session import new_output_dir

LEAST_DOCUMENTS = 30  # of a language, that a term must stand in to be kept
TOP_TERMS = 50
UNIT = 1_000_000_000
ADDED = 5  # to every count
BLOCK_TERMS = 1 << 16  # terms, on average, that one merge holds of each source
TEXT_BYTES = 1 << 23  # of texts counted together
BATCH_ROWS = 1 << 15  # of counts handed to Spark at a time

# What each byte of a text becomes: A-Z in lower case, other ASCII but letters a space; bytes of other characters stay.
_TERM_BYTES = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts in one array, and where each text's terms start (one entry more than texts).

    A term is a run of ASCII letters and characters outside ASCII; only A-Z are lower-cased.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    letters = _TERM_BYTES[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(letters)))


def _count_slice(lang: pa.Array, source: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Occurrences and documents of each term in each group of these documents."""
    terms, starts = split_terms(texts)
    coded = terms.dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    once = pa.table({"row": rows, "term": coded.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    groups = pa.table({"lang": lang.take(once["row"]), "source": source.take(once["row"]), "term": once["term"], "n": once["count_all"]})
    counted = groups.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
    columns = [counted["lang"], counted["source"], coded.dictionary.take(counted["term"].combine_chunks()), counted["n_sum"], counted["n_count"]]
    return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], ["lang", "source", "term", "count", "documents"])


def count_terms(documents: DataFrame) -> DataFrame:
    """lang, source, term, count and documents for every term of every group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=TEXT_BYTES):
                counts = _count_slice(part["lang"], part["source"], part["text"])
                yield from (counts.slice(at, BATCH_ROWS) for at in range(0, counts.num_rows, BATCH_ROWS))

    counted = documents.mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def weight(count: Column, total: Column, kept: Column) -> Column:
    """A term's weight from its count, the count of all kept terms and their number; null where none is kept."""
    wide = lambda number: number.cast("decimal(20)")
    return F.call_function("div", F.lit(UNIT).cast("decimal(10)") * (wide(count) + ADDED), F.nullif(wide(total) + ADDED * wide(kept), F.lit(0))) + 1


def weights(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """The same for an array of counts; long division by thousands keeps every step within 64 bits."""
    below = total + ADDED * kept
    whole, rest = np.divmod(counts + ADDED, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digit
    return whole + 1


def gallop(short: np.ndarray, long: np.ndarray, stride: int = 256) -> np.ndarray:
    """The place in ``long`` of each entry of ``short``, or -1; both are sorted and without repeats.

    For every few entries, steps that double find the stretch of ``long`` that can hold
    them, and a binary search places them in it.
    """
    places = np.full(len(short), -1, np.int64)
    low = 0
    for at in range(0, len(short), stride):
        wanted, step = short[at : at + stride], 1
        while low + step < len(long) and long[low + step] <= wanted[-1]:
            step *= 2
        stretch = long[low : low + step + 1]
        found = np.searchsorted(stretch, wanted)
        hit = found < len(stretch)
        hit[hit] = stretch[found[hit]] == wanted[hit]
        places[at : at + stride][hit] = low + found[hit]
        low += int(found[-1])
    return places


def price(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], totals: tuple[int, int], kept: int) -> tuple[int, int]:
    """The distance of two (term ids, counts) arrays over the terms of either, and the number of these terms."""
    if len(a[0]) > len(b[0]):
        a, b, totals = b, a, totals[::-1]
    places = gallop(a[0], b[0])
    shared = places >= 0
    none = np.zeros(1, np.int64)
    of_a, of_b = weights(a[1], totals[0], kept), weights(b[1], totals[1], kept)
    only_b = np.ones(len(b[0]), bool)
    only_b[places[shared]] = False
    distance = np.abs(of_a[shared] - of_b[places[shared]]).sum()
    distance += np.abs(of_a[~shared] - weights(none, totals[1], kept)).sum() + np.abs(of_b[only_b] - weights(none, totals[0], kept)).sum()
    return int(distance), len(a[0]) + int(only_b.sum())


PAIR = ["lang", "a", "b", "block"]


def _merge(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    either = left if left.num_rows else right
    total_a, total_b, kept = (either[name][0].as_py() for name in ("total_a", "total_b", "kept"))
    sides = [(t["ids"][0].values.to_numpy(), t["counts"][0].values.to_numpy()) if t.num_rows else (np.zeros(0, np.int64),) * 2 for t in (left, right)]
    distance, terms = price(*sides, (total_a, total_b), kept)
    return pa.table({"lang": [key[0]], "a": [key[1]], "b": [key[2]], "distance": [distance], "terms": [terms]})


def compare_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of each language: its distance to every other one, and the terms it uses more than the language does.

    ``documents`` has lang, source and text; null counts as empty, other columns are
    ignored.  Returns lang, source, part, item, value and rank: with part ``pair``, item
    is another source and value the distance; with part ``term``, item is a term and
    value the weight it has above the language's.  Ranks count from 1 by falling value,
    ties by item; of terms, ``top_terms`` are listed.  Repeated rows count each.  A
    language whose terms all stand in fewer than ``least_documents`` documents keeps no
    term; its sources have distance 0.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = _stored(count_terms(texts), "term-counts")
    by_language = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"))
    kept = _stored(by_language.where(F.col("documents") >= least_documents).select("lang", "term", "lang_count", F.monotonically_increasing_id().alias("id")), "kept-terms")
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_count").alias("lang_total"))
    used = _stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "id", "count", "lang_count"), "used-terms")

    groups = texts.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
    groups = groups.join(languages, "lang", "left").na.fill(0, ["total", "kept", "lang_total"])
    groups = _stored(groups, "sources")

    side = lambda name: groups.select("lang", F.col("source").alias(name), F.col("total").alias(f"total_{name}"), *(["kept"] if name == "a" else []))
    pairs = side("a").join(side("b"), "lang").where("a < b")
    blocks = kept.count() // BLOCK_TERMS + 1
    arrays = used.groupBy("lang", "source", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "count"))).alias("terms"))
    arrays = arrays.select("lang", "source", "block", F.col("terms.id").alias("ids"), F.col("terms.count").alias("counts"))
    of = lambda name: arrays.withColumnRenamed("source", name).join(pairs, ["lang", name]).select(*PAIR, "ids", "counts", "total_a", "total_b", "kept")
    other = of("b").toDF(*of("b").columns)  # columns of their own, as both sides come from the same tables
    merged = of("a").groupBy(*PAIR).cogroup(other.groupBy(*PAIR)).applyInArrow(_merge, "lang string, a string, b string, distance long, terms long")
    merged = merged.groupBy("lang", "a", "b").agg(F.sum("distance").alias("distance"), F.sum("terms").alias("terms"))

    unused = lambda name: weight(F.lit(0), F.col(f"total_{name}"), F.col("kept"))
    absent = (F.col("kept") - F.coalesce("terms", F.lit(0))) * F.abs(unused("a") - unused("b"))
    priced = pairs.join(merged, ["lang", "a", "b"], "left").withColumn("value", F.coalesce("distance", F.lit(0)) + F.coalesce(absent, F.lit(0)))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    by_source = priced.select("lang", both.alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    more = used.join(groups, ["lang", "source"]).withColumn("value", weight(F.col("count"), F.col("total"), F.col("kept")) - weight(F.col("lang_count"), F.col("lang_total"), F.col("kept")))
    by_term = more.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = by_term.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return by_source.withColumn("rank", F.row_number().over(order)).union(ranked)


def _stored(table: DataFrame, name: str) -> DataFrame:
    folder = new_output_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)
