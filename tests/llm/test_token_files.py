"""Token files give back what the tokenizer encodes."""

import os
import zlib

import numpy as np
import pytest

from skyroster.llm import token_blocks
from skyroster.llm.token_files import read_token_checksums, read_token_ids, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "Plain words, and more words!", "", None, " \n\t ", "Été: naïve façade… ǅ İstanbul ΣΑΣ", "J̌ é à,", "it's we'll THE'S don't", "a.b,c ... 3.14 x1 1x",
    "<|startoftext|> <|ENDOFTEXT|> |", "你好 мир 🙂🙂", "non breaking space", "word " * 40_000, "q" * 3_000, "Tail.,;:!?", "ß ẞ ÿ Ÿ × ÷ª",
]


@pytest.mark.parametrize("values", [
    [7], [0, 2**32 - 1], [5] * 100, list(range(1000)), [3] * 990 + [2**31] * 10, [2**32 - 1] * 3,
])
def test_blocks_round_trip(values):
    values = np.array(values, np.uint32)
    assert (token_blocks.unpack(token_blocks.pack(values)) == values).all()


def test_files_hold_the_tokenizers_ids_in_key_order(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = [(100 - i, text, i) for i, text in enumerate(TEXTS)] + [(None, "no key", 0), (100, TEXTS[0], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int")
    manifest = write_token_files(frame, str(tmp_path / "files"), VOCABULARY, end_id=1)
    got = sorted(read_token_ids(manifest).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    text_of, start = {r[0]: r[1] for r in rows}, 0
    for row in got:
        assert row.ids == tokenizer.encode(text_of[row.key] or "", add_special_tokens=False).ids + [1], text_of[row.key]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += len(row.ids)
    sums = {(r.start, r.ids_crc32) for r in read_token_checksums(manifest).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_ids(write_token_files(frame, str(tmp_path / "none"), VOCABULARY, end_id=1)).collect() == []
