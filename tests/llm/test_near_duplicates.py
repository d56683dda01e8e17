"""Near-duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import pytest

from skyroster.llm.components import connected_components
from skyroster.llm.near_duplicates import drop_near_copies, near_duplicates


def _set(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _texts():
    """Made-up texts: chains of edited copies, a passage that many share, and odd rows."""
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    texts = []
    for length in (6, 12, 40, 150, 400):
        base = words(length)
        for _ in range(12):
            texts.append(" ".join(base))
            base = list(base)
            base[draw.randrange(length)] = f"w{draw.randrange(5000)}"
    passage = words(60)
    texts += [" ".join(passage + words(40)) for _ in range(40)]
    return texts + [texts[3].upper(), texts[3], None, "", " \n", "one", "ONE", "one two three four", "long " * 30_000]


def test_groups_match_all_pairs(spark):
    texts = _texts()
    sets = [_set(t) for t in texts]
    component = list(range(len(texts)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            component[b] = a
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert got == {i: (len(sets[i]), root(i), root(i) == i) for i in range(len(texts))}


def test_rows_without_id_stay_and_columns_are_kept(spark):
    rows = [(None, "a b c d e f", 1), (3, "p q r s t u", 2), (2, "P q r s t u", 3), (4, None, 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert sorted(r.kept for r in drop_near_copies(frame).collect()) == [1, 3, 4]
    assert drop_near_copies(frame.limit(0)).collect() == []


@pytest.mark.parametrize("edges, expected", [
    ([], {}),
    ([(i, i + 1) for i in range(40)] + [(50, 60), (60, 55)], {**{i: 0 for i in range(41)}, 50: 50, 55: 50, 60: 50}),
])
def test_components_of_chains(spark, edges, expected):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == expected
