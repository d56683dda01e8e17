"""Minimal perfect hashing of distinct 32-byte digests.

Keys are hashed into a bit field as long as their number.  Those that land alone
claim their bit; the others go on to a smaller field, and so on until all have a
bit of their own.  A key's slot is the number of claimed bits before its bit.
"""

from __future__ import annotations

import numpy as np

from skyroster.llm.words import spread

DIGEST_BYTES = 32


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key (a row of four 64-bit words) lands in the field of this level."""
    mixed = np.full(len(keys), level + 1, np.uint64)
    with np.errstate(over="ignore"):
        for word in range(keys.shape[1]):
            mixed = spread(mixed * np.uint64(0x9E3779B97F4A7C15) + keys[:, word])
    return (mixed % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit fields, as boolean arrays, for distinct keys."""
    fields = []
    while len(keys):
        size = len(keys)
        places = _places(keys, len(fields), size)
        claimed = np.bincount(places, minlength=size) == 1
        fields.append(claimed)
        keys = keys[~claimed[places]]
    return fields


def slots(fields: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot: for keys built in, all different from 0 on; for others, any slot or -1."""
    found = np.full(len(keys), -1, np.int64)
    open_ = np.arange(len(keys))
    before = 0
    for level, field in enumerate(fields):
        places = _places(keys[open_], level, len(field))
        ranks = before + np.cumsum(field) - 1
        hit = field[places]
        found[open_[hit]] = ranks[places[hit]]
        open_ = open_[~hit]
        before += int(field.sum())
    return found
