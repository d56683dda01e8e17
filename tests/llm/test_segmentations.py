"""Sampled segmentations follow the model and decode to the text."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyroster.llm.segmentations import Pieces, add_segmentations, build_lattice, decoded, sample_segmentations

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The cat sat.", "", None, " ", "  two  spaces ", "a\nb\tc\r\n", "你好 𐍈𐍈 ▁ é", "x" * 5_000, "words and words " * 3_000, "\u0000\u0001"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


def _all_segmentations(word, pieces):
    lattice, _ = build_lattice([word], pieces)
    found = {}

    def extend(position, ids, log_p):
        for edge in range(lattice.first[position], lattice.first[position] + lattice.edges[position]):
            longer, total = (*ids, int(lattice.piece[edge])), log_p + lattice.log_p[edge]
            if lattice.closes[edge]:
                found[longer] = np.exp(total)
            else:
                extend(lattice.target[edge], longer, total)

    extend(0, (), 0.0)
    return found


def test_samples_without_replacement_have_the_right_frequencies(pieces):
    chances = _all_segmentations("▁lower", pieces)
    assert sum(chances.values()) == pytest.approx(1)
    count = 20_000
    seen = list(sample_segmentations(pa.array(["lower"] * count), np.arange(count, dtype=np.uint64), pieces, 2))
    ordered = Counter(tuple(tuple(ids.tolist()) for ids, _, _ in sample) for sample in seen)
    for (first, second), times in ordered.items():
        wanted = chances[first] * chances[second] / (1 - chances[first])
        assert times / count == pytest.approx(wanted, abs=4 * (wanted / count) ** 0.5 + 2 / count)


def test_short_words_give_all_their_segmentations(pieces):
    chances = _all_segmentations("▁cat", pieces)
    sample = next(sample_segmentations(pa.array(["cat"]), np.array([1], np.uint64), pieces, 50))
    assert {tuple(ids.tolist()): pytest.approx(np.exp(score)) for ids, score, _ in sample} == chances
    assert all(inclusion == pytest.approx(0) for _, _, inclusion in sample)


def test_texts_come_back_and_samples_are_reproducible(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(None, "The cat sat.", ""), (0, TEXTS[0], "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, segmentations string")
    first, again = ({(r.doc_id, r.text): r.segmentations for r in add_segmentations(f, MODEL, 3).collect()} for f in (frame, frame.repartition(5)))
    assert first == again
    for (_, text), sample in first.items():
        # The model writes a space for "▁", so only such a text changes.
        assert all(s.lossless == ("▁" not in (text or "")) for s in sample)
        assert len({tuple(s.ids) for s in sample}) == len(sample) >= 1
        assert len(sample) == 3 or len(text or "") < 8  # short texts may have fewer
    ids = spark.createDataFrame([([],), (None,), (first[0, TEXTS[0]][0].ids,)], "ids array<int>")
    assert [r[0] for r in ids.select(decoded("ids", MODEL)).collect()] == ["", None, TEXTS[0]]
    assert add_segmentations(frame.limit(0), MODEL).collect() == []
