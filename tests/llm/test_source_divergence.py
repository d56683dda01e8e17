"""Distances of sources and marking terms equal a plain count over all texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyroster.llm import source_divergence
from skyroster.llm.source_divergence import compare_sources, gallop, weights

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
SCHEMA = "doc_id long, text string, lang string, source string, term string, count int, `kept` int"


def expected(rows, least, top):
    groups, present = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        present[lang or ""].update(set(terms))
    out = []
    for lang in present:
        kept = {term for term, documents in present[lang].items() if documents >= least}
        sources = {source: counts for (of, source), counts in groups.items() if of == lang}

        def share(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 1_000_000_000 * (counts[term] + 5) // (total + 5 * len(kept)) for term in kept}

        shares = {source: share(counts) for source, counts in sources.items()}
        whole = share(sum(sources.values(), Counter()))
        for source, own in shares.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), name.encode(), name) for name, other in shares.items() if name != source]
            marks = [(whole[t] - own[t], t.encode(), t) for t in kept if sources[source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [source_divergence.BLOCK_TERMS, 5])
def test_equals_a_plain_count(spark, monkeypatch, block_terms):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    draw = random.Random(4)
    words = ["Été", "été", "the", "THE", "of", "naïve", "ß", "don't", "x1y", "你好", "a_b", "é", "\x7fdel", " wide", "İ", "tail"]
    rows = [(i, " ".join(draw.choices(words, range(1, 17), k=draw.randrange(30))), draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "ä", "z", None]), "t", 1, 2) for i in range(300)]
    rows += [(1, None, "en", "only null", "t", 1, 2), (2, "rare words alone", "it", "a", "t", 1, 2), (3, "", "it", "b", "t", 1, 2), rows[0], rows[0], (None, "the of " * 50_000, "en", "long", None, None, None)]
    got = compare_sources(spark.createDataFrame(rows, SCHEMA), least_documents=5, top_terms=4)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 4)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_gallop_finds_what_a_set_finds():
    draw = np.random.default_rng(1)
    for short, long in [(0, 0), (0, 5), (5, 0), (3, 5000), (5000, 3), (700, 900)]:
        a, b = (np.unique(draw.integers(0, 6000, n)) for n in (short, long))
        places = gallop(a, b, stride=7)
        assert (places >= 0).tolist() == np.isin(a, b).tolist()
        assert (b[places[places >= 0]] == a[places >= 0]).all()


def test_weights_of_very_large_counts_are_exact():
    counts, total, kept = np.array([0, 7, 123_456_789_012_345]), 4_000_000_000_000_001, 1_000_003
    assert weights(counts, total, kept).tolist() == [1 + 1_000_000_000 * (int(c) + 5) // (total + 5 * kept) for c in counts]
