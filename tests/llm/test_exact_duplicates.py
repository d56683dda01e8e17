"""Copies against a plain grouping of the lower-cased texts."""

import hashlib

import numpy as np
import pytest

from skyroster.llm import perfect_hash
from skyroster.llm.exact_duplicates import drop_copies, resolve_copies

ROWS = [(1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, " "), (None, "lone"), (8, "x" * 200_000), (9, "SAME TEXT")]


def _lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_every_digest_gets_a_slot_of_its_own(count):
    keys = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(count)), np.uint64).reshape(-1, 4)
    fields = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(fields, keys)) == list(range(count))


def test_groups_within_one_table(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string")
    groups = {}
    for key, text in ROWS:
        groups.setdefault(_lowered(text), []).append(key)
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in resolve_copies(frame).collect()), key=str)
    best = {text: max((k for k in keys if k is not None), default=None) for text, keys in groups.items()}
    want = [(k, best[_lowered(t)], len(groups[_lowered(t)]), k == best[_lowered(t)]) for k, t in ROWS]
    assert got == sorted(want, key=str)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    frame = spark.createDataFrame([(*row, "d", 1) for row in ROWS], "doc_id long, text string, digest string, kept int")
    kept = drop_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(9, "SAME TEXT"), (3, "É"), (4, "é"), (6, ""), (7, " "), (None, "lone"), (8, "x" * 200_000)], key=str)
    assert drop_copies(frame.limit(0)).collect() == []


def test_texts_known_from_history_go(spark):
    history = spark.createDataFrame([(100, "OLD"), (101, "old"), (102, "other")], "doc_id long, text string")
    fresh = spark.createDataFrame([(1, "Old"), (2, "new"), (3, "NEW")], "doc_id long, text string")
    got = sorted((r.doc_id, r.keep_id, r.in_history, r.kept) for r in resolve_copies(fresh, history).collect())
    assert got == [(1, 101, True, False), (2, 3, False, False), (3, 3, False, True)]
    assert [r.doc_id for r in drop_copies(fresh, history).collect()] == [3]
