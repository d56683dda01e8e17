"""Documents as sets of word shingles, hashed to 64 bits.

Words are lower-cased (A-Z only) and parted by ASCII white space.  A text's set
holds every run of ``SHINGLE_WORDS`` words; a text with fewer words gives its
whole sequence as one; a text without words gives the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyroster.llm.words import hash_runs, hash_words, split_words

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, starts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = hash_words(words)
    runs = hash_runs(hashes, length)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if 0 < end - start < length:
            yield hash_runs(hashes[start:end], end - start)
        else:
            yield np.unique(runs[start : max(start, end - length + 1)])


def shingle_arrays(texts: pa.Array) -> pa.Array:
    """The sets as Arrow lists of signed 64-bit integers."""
    sets = list(shingle_sets(texts))
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
