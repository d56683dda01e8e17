"""Planted benchmark passages are found, clean documents are not."""

import random

import numpy as np

from skyroster.llm.decontamination import STEPS, drop_leaks, edit_distance_within, find_leaks, walk_keys

DRAW = random.Random(11)


def _words(count):
    return [f"v{DRAW.randrange(3000)}" for _ in range(count)]


def _edited(words, edits):
    """``words`` with so many random replacements, insertions and removals."""
    words = list(words)
    for _ in range(edits):
        at = DRAW.randrange(len(words))
        words[at : at + 1] = DRAW.choice([[], [f"v{DRAW.randrange(3000)}"], [words[at], "extra"]])
    return words


def test_edit_distance_within_matches_a_plain_table():
    for _ in range(30):
        passage, words = (np.array([DRAW.randrange(4) for _ in range(n)], np.uint64) for n in (DRAW.randrange(1, 8), DRAW.randrange(0, 15)))
        row = [0] * (len(words) + 1)
        for i, a in enumerate(passage, 1):
            new = [i]
            for j, b in enumerate(words, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        assert edit_distance_within(passage, words)[0] == min(row)


def test_planted_passages_are_found(spark):
    items = {i: _words(length) for i, length in enumerate((8, 14, 25, 40, 60, 200))}
    benchmark = [(i, " ".join(words)) for i, words in items.items()] + [(90, None), (91, ""), (92, "very short")]
    rows, planted = [], set()
    for number in range(120):
        item = number % len(items)
        edits = 0 if item == 0 else number // 12 % (1 + len(items[item]) // 14)  # at most half of what is allowed
        before = DRAW.choice([0, 3, 200])
        rows.append((number, " ".join(_words(before) + _edited(items[item], edits) + _words(DRAW.choice([0, 150]))).upper()))
        planted.add((number, item))
    rows += [(1000 + i, " ".join(_words(300))) for i in range(50)] + [(2000, None), (2001, ""), (2002, "very short"), (2003, "short"), (0, rows[0][1]), (None, rows[1][1])]
    planted.add((2002, 92))
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, print string")
    tests = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, tests).collect()}
    assert found - planted == {(None, 1)}
    assert planted <= found
    clean = drop_leaks(documents, tests)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} - {d for d, _ in planted} == {*range(1000, 1050), 2000, 2001, 2003}


def test_excerpts_of_long_items_are_found(spark):
    items = {length: _words(length) for length in (40, 47, 50, 60, 64, 65, 100, 128, 300)}
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    rows, planted = [], set()
    for item, words in items.items():
        for start in range(0, item - 40 + 1, 5):
            planted.add((len(rows), item))
            rows.append((len(rows), " ".join(_words(50) + words[start : start + 40] + _words(50))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == planted


def test_every_passage_within_its_allowed_edits_is_found(spark):
    items, rows, planted = {}, [], set()
    for length in [*range(5, 31), 37, 45, 64] * 4:
        item, edits = len(items), length // 5
        items[item] = _words(length)
        spaced = list(items[item])
        for number in range(1, edits + 1):  # evenly spread replacements leave the shortest runs
            spaced[number * (length - edits) // (edits + 1) + number - 1] = "other"
        for copy in (spaced, _edited(items[item], edits)):
            planted.add((len(rows), item))
            rows.append((len(rows), " ".join(_words(30) + copy + _words(30))))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == planted


def test_short_items_are_found_as_they_are(spark):
    items = {i: [f"i{i}", *_words(i % 9)] for i in range(90)}
    documents = spark.createDataFrame([(i, " ".join(_words(20) + words + _words(20))) for i, words in items.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_leaks(documents, benchmark).collect()} == {(i, i, 0) for i in items}


def test_walks_fitted_to_a_passage_do_not_depend_on_what_follows():
    draw = np.random.default_rng(4)
    for steps in STEPS:
        for _ in range(50):
            passage, after = (draw.integers(1, 2**63, count, np.uint64) for count in (steps, STEPS[-1]))
            keys = walk_keys(passage, np.array([0]), (steps,))
            assert len(keys) and set(keys) <= set(walk_keys(np.concatenate([passage, after]), np.array([0])))


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents, nothing).collect() == []
    assert drop_leaks(documents, nothing).count() == 1
    assert drop_leaks(documents.limit(0), nothing).count() == 0
