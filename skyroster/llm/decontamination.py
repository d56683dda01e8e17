"""Benchmark passages in documents, copied or slightly edited.

Edit distance between word sequences is hard to search by, Hamming distance is not.
A random walk along a sequence (the embedding of Chakraborty, Goldenberg and Koucky)
writes out one word per step and moves on or waits, as that word's random bit says:
after an edit, two walks soon fall into step again, so few edits leave most steps
equal.  Windows are walked several times, by as many steps as the passage has room for;
the words at sampled steps form a key, and windows that share a key are candidates.

Many edits in a short passage can part all of its walks, and a few words are too short
for one.  So each passage is also split into one run of words more than it may have
edits: at least one run stays untouched, and a document that holds it is a candidate
too.  The exact edit distance between passage and document decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.llm.words import hash_runs, hash_words, slices, split_words, spread
from skyroster.session import new_output_dir

PART_WORDS, PART_STEP = 32, 8  # longer texts are searched by passages of so many words, a new one every few words
MOST_WORDS = 64  # texts up to here are also searched whole, as edits spread over all of a text may leave no passage alike
EDITS = 0.2  # share of a passage's words that may be inserted, removed or replaced

WALKS = 12
STEPS = (8, 16, 24)  # of a walk; a passage takes the most that cannot lead out of it
SAMPLED = 3  # of every 8 steps, which form a key
LEAST_PASSED = 3  # words; walks that hardly moved on say little

# Only stretches of a document that hold one of the benchmark's runs are walked.
RUN_WORDS = 4  # the most words that are looked up of a run
RUN_BITS = 1 << 24
MARGIN_WORDS = MOST_WORDS + int(EDITS * MOST_WORDS) + 1
CORE_WORDS = 256  # of a stretch, without its margins

_SAMPLES = [{int(step) + first for first in range(0, STEPS[-1], 8) for step in np.random.default_rng([walk, first]).choice(8, SAMPLED, replace=False)} for walk in range(WALKS)]


def walk_keys(words: np.ndarray, starts: np.ndarray, lengths: tuple[int, ...] = STEPS) -> np.ndarray:
    """The keys of all walks from each start after each of ``lengths`` steps; ``words`` go on for the most steps after every start."""
    keys = [np.zeros(0, np.uint64)]
    for walk in range(WALKS):
        coins = spread(words ^ np.uint64(0xA0761D6478BD642F * (walk + 1) % 2**64))
        at, key = starts.copy(), np.full(len(starts), walk, np.uint64)
        for step in range(max(lengths)):
            if step in _SAMPLES[walk]:
                key = spread(key ^ words[at]) + np.uint64(step)
            if step + 1 in lengths:
                keys.append(spread(key + np.uint64(step))[at - starts >= LEAST_PASSED])
            if step + 1 < max(lengths):
                at += ((coins[at] >> np.uint64(step)) & np.uint64(1)).astype(at.dtype)
    return np.concatenate(keys)


def edit_distance_within(passage: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn ``passage`` into a run of ``words``, and where that run ends."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for number, word in enumerate(passage, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        best = np.concatenate([[number], best])
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min()), int(row.argmin())


def cut(words: np.ndarray) -> list[np.ndarray]:
    """The passages that stand for a benchmark text; those of a long one overlap, so that any excerpt of 40 words holds one."""
    whole = [words] if len(words) <= MOST_WORDS else []
    last = len(words) - PART_WORDS
    return whole + ([words[start : start + PART_WORDS] for start in [*range(0, last, PART_STEP), last]] if last > 0 else [])


def split_runs(count: int) -> list[tuple[int, int]]:
    """Start and length of runs in a passage of ``count`` words; allowed edits leave at least one of them as it is."""
    parts = np.array_split(np.arange(count), int(EDITS * count) + 1)
    return [(int(part[0]), min(len(part), RUN_WORDS)) for part in parts]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, starts = split_words(pc.ascii_lower(pc.fill_null(batch["text"], "")))
        hashes, rows = hash_words(words), []
        for item, start, end in zip(batch["item_id"].to_pylist(), starts[:-1], starts[1:], strict=True):
            for part in cut(hashes[start:end]) if end > start else []:
                steps = max((steps for steps in STEPS if steps <= len(part)), default=None)
                keys = walk_keys(part, np.arange(len(part) - steps + 1), (steps,)) if steps else np.zeros(0, np.uint64)
                runs = np.concatenate([hash_runs(part[at : at + length], length) for at, length in split_runs(len(part))])
                keys = np.union1d(keys, runs)
                rows.append({"item_id": item, "passage": part.view(np.int64), "runs": runs.view(np.int64), "keys": keys.view(np.int64)})
        yield pa.RecordBatch.from_pylist(rows, PASSAGES)


PASSAGES = pa.schema([("item_id", pa.int64()), ("passage", pa.list_(pa.int64())), ("runs", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])
STRETCHES = pa.schema([("doc_id", pa.int64()), ("print", pa.int64()), ("first_word", pa.int64()), ("words", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])


def _run_bits(passages: DataFrame) -> np.ndarray:
    """Two bits for each run of the benchmark: a bit field of fixed size, however large the benchmark is."""
    halves = F.array("run", F.shiftrightunsigned("run", 32))
    places = passages.select(F.explode("runs").alias("run")).select(F.explode(halves).alias("half")).select(F.pmod("half", F.lit(RUN_BITS)).alias("place"))
    octets = places.select(F.expr("place DIV 8").alias("octet"), F.expr("shiftleft(1, CAST(place % 8 AS INT))").alias("bit")).groupBy("octet").agg(F.bit_or("bit").alias("bits"))
    field = np.zeros(RUN_BITS // 8, np.uint8)
    found = octets.toArrow()  # at most RUN_BITS / 8 rows
    field[found["octet"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(field, bitorder="little").astype(bool)


def _stretches(hashes: np.ndarray, starts: np.ndarray, known: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Document, places and hashes of the benchmark's runs in every stretch that holds any."""
    found = []
    for length in lengths:
        runs = hash_runs(hashes, length)
        places = np.flatnonzero(known[(runs % np.uint64(RUN_BITS)).astype(np.int64)])
        places = places[known[((runs[places] >> np.uint64(32)) % np.uint64(RUN_BITS)).astype(np.int64)]]
        documents = np.searchsorted(starts, places, side="right") - 1
        inside = places + length <= starts[documents + 1]
        found.append((documents[inside], places[inside], runs[places[inside]]))
    if not found:
        return
    documents, places, runs = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(places, kind="stable")
    documents, places, runs = documents[order], places[order], runs[order]
    part = (places - starts[documents]) // CORE_WORDS
    edges = np.flatnonzero((np.diff(documents, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    for start, end in zip(edges, [*edges[1:], len(places)], strict=True) if len(places) else []:
        yield int(documents[start]), places[start:end], runs[start:end]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, print, item_id, edits and similarity.

    A document holds an item when a passage of it occurs with edits to at most ``EDITS``
    of its words; texts under five words are found as exact copies only.  Documents of any
    length are searched whole.  ``print`` is the document text's hash, which tells rows of equal or
    null doc_id apart.  The result has the item's best passage in the document.  Words
    are lower-cased (A-Z) and parted by white space.  Null or blank texts hold nothing;
    an empty benchmark gives an empty result.
    """
    spark = documents.sparkSession
    passages = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        _passages, "item_id long, passage array<long>, runs array<long>, keys array<long>"
    )
    passages = _stored(passages.withColumn("passage_id", F.xxhash64("item_id", "passage")), "passages")
    known = spark.sparkContext.broadcast(np.packbits(_run_bits(passages)))
    sizes = [row[0] for row in passages.select(F.size("passage")).distinct().collect()]  # at most MOST_WORDS
    lengths = sorted({length for size in sizes for _, length in split_runs(size)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value).astype(bool)
        for batch in (part for whole in batches for part in slices(whole)):
            words, starts = split_words(pc.ascii_lower(pc.fill_null(batch["text"], "")))
            hashes, rows = hash_words(words), []
            for document, places, runs in _stretches(hashes, starts, bits, lengths):
                first = max(int(starts[document]), int(places[0]) - MARGIN_WORDS)
                stretch = hashes[first : min(int(starts[document + 1]), int(places[-1]) + MARGIN_WORDS)]
                keys = walk_keys(np.concatenate([stretch, np.zeros(STEPS[-1], np.uint64)]), places - first)
                rows.append({
                    "doc_id": batch["doc_id"][document].as_py(), "print": batch["print"][document].as_py(), "first_word": first - int(starts[document]),
                    "words": stretch.view(np.int64), "keys": np.union1d(keys, runs).view(np.int64),
                })
            yield pa.RecordBatch.from_pylist(rows, STRETCHES)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    found = texts.mapInArrow(search, "doc_id long, print long, first_word long, words array<long>, keys array<long>")
    found = _stored(found.withColumn("stretch", F.xxhash64("words")), "stretches")

    # Each distinct stretch is compared once, however many documents hold it.
    distinct = found.groupBy("stretch").agg(F.any_value("words").alias("words"), F.any_value("keys").alias("keys"))
    candidates = (
        distinct.select("stretch", F.explode("keys").alias("key"))
        .join(passages.select("passage_id", F.explode("keys").alias("key")), "key")
        .select("stretch", "passage_id").distinct()
    )
    edits = F.arrow_udf(_edits, "long")("passage", "words")
    compared = (
        candidates.join(passages.select("passage_id", "item_id", "passage"), "passage_id").join(distinct.select("stretch", "words"), "stretch")
        .select("stretch", "item_id", F.size("passage").alias("length"), edits.alias("edits"))
        .where(F.col("edits") <= F.floor(F.lit(EDITS) * F.col("length")))
    )
    best = F.min_by(F.struct("edits", (1 - F.col("edits") / F.col("length")).alias("similarity")), F.col("edits") / F.col("length"))
    return (
        found.select("doc_id", "print", "stretch").join(compared, "stretch")
        .groupBy("doc_id", "print", "item_id").agg(best.alias("best")).select("doc_id", "print", "item_id", "best.*")
    )


def _edits(passages: pa.Array, stretches: pa.Array) -> pa.Array:
    """The edits between each passage and its stretch; null where more words are missing than may be edited."""
    found = []
    for passage, stretch in zip(passages, stretches, strict=True):
        passage, words = passage.values.to_numpy(), stretch.values.to_numpy()
        missing = len(passage) - np.isin(passage, words).sum()
        found.append(edit_distance_within(passage, words)[0] if missing <= int(EDITS * len(passage)) else None)
    return pa.array(found, pa.int64())


def _stored(rows: DataFrame, name: str) -> DataFrame:
    folder = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item, all columns as they are."""
    leaks = find_leaks(documents, benchmark).select(F.col("doc_id").alias("__doc"), F.col("print").alias("__print")).distinct()
    same = documents["doc_id"].cast("long").eqNullSafe(leaks["__doc"]) & (F.xxhash64(documents["text"]) == leaks["__print"])
    return documents.join(leaks, same, "leftanti")
