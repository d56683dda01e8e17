"""Aligned tokens equal a plain comparison of both tokenizers' whole texts."""

import os
from collections import Counter

import pytest

from skyroster.llm import token_alignment
from skyroster.llm.token_alignment import align_documents

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "Plain words, and more words!", "", None, " ", "  two  spaces  ", "tail ", "\n\t mixed \r\n white space 　 here", "naïve café à la carte", "你好 мир 🙂🙂",
    "<|endoftext|> <s> </s> <0x41>", "▁ a marker", "it's we'll don't", "\x00 \x01\x7f x", "Plain words, and more words!", "word " * 30_000, "q" * 3_000, "a\x1c b\u0085 c",
]


def expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    alignments = []
    for text in texts:
        raw = (" " + text).encode() if text else b""
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        if b"".join(map(piece, ids_b)) != raw:
            ids_a, ids_b = [], []
        owner_a = [n for n, i in enumerate(ids_a) for _ in a.id_to_token(i)]
        owner_b = [n for n, i in enumerate(ids_b) for _ in piece(i)]
        links = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups, from_a, from_b = [], 0, 0
        for at in range(len(owner_a)):
            last = at + 1 == len(owner_a)
            if last or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]):
                groups.append(",".join(map(str, ids_a[from_a:owner_a[at] + 1])) + "|" + ",".join(map(str, ids_b[from_b:owner_b[at] + 1])))
                from_a, from_b = owner_a[at] + 1, owner_b[at] + 1
        alignments.append((ids_a, ids_b, groups, [(ids_a[i], ids_b[j]) for i, j in links]))
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    most = Counter()
    for (first, _), count in counts.items():
        most[first] = max(most[first], count)
    return [
        (len(ids_a), len(ids_b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for ids_a, ids_b, groups, links in alignments
    ]


@pytest.mark.parametrize("bucket_pairs", [token_alignment.BUCKET_PAIRS, 20])
def test_equals_a_comparison_of_whole_texts(spark, monkeypatch, bucket_pairs):
    monkeypatch.setattr(token_alignment, "BUCKET_PAIRS", bucket_pairs)
    rows = [(i, text, i, "x") for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_a int, groups string").repartition(3)
    got = [tuple(r)[1:] for r in sorted(align_documents(frame, BYTES, PIECES).collect())]
    for text, found, right in zip(TEXTS, got, expected(TEXTS), strict=True):
        assert found == right, text


def test_empty_tables(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).collect() == []
    nothing = align_documents(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"), BYTES, PIECES)
    assert sorted(tuple(r)[1:] for r in nothing.collect()) == [(0, 0, 0, 0, 0, 0, "")] * 2
