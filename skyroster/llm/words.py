"""Words of whole Arrow arrays of texts, split and hashed without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 23


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``limit`` bytes of text each, which bounds a task's memory."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if start < end:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in one array, and where each text's words start (one entry more than texts).

    Words are parted by space, tab, line feed, vertical tab, form feed and carriage
    return.  Null and blank texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.concatenate([np.zeros(1, np.int64), ends])
    words = lists.flatten()
    filled = pc.not_equal(words, "")  # white space at either end leaves an empty string there
    before = np.concatenate([np.zeros(1, np.int64), np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[starts]


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hashes of the words; equal words have equal hashes."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary())
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()]


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` neighbouring entries; fewer entries give none."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for place in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + count]
    return spread(total)
