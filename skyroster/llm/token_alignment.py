"""Which tokens of two tokenizers cover the same text, and how common each such pair is.

Both tokenizers cut a text into runs of bytes.  Two tokens are linked where their bytes
overlap; where both tokenizers cut at the same byte, a group of tokens ends.

A pair's count is the number of documents that link it.  A first pass over the documents
finds the distinct pairs, which a minimal perfect hash gives a slot each.  Counts are
dense vectors indexed by slot: every task fills one, and they are summed as a tree.  A
second pass aligns the documents again and looks their pairs up; every slot holds its
pair too, so that a pair outside the index is never taken for another.

The index is cut into buckets of bounded size in files that all executors share.  Tasks
open the buckets that they need and keep the last few open.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.llm import files, perfect_hash
from skyroster.llm.token_files import take_runs
from skyroster.llm.words import slices
from skyroster.session import new_output_dir

TEXT_BYTES = 1 << 23  # of texts aligned together
BUCKET_PAIRS = 1 << 16  # on average; pairs of one first token share a bucket
BRANCHES = 32  # vectors of one bucket that are summed together
OPEN_BUCKETS = 32
A_BITS = 32  # a pair is its second id above its first

# Last bytes of white space outside ASCII; letters that end alike only cost a cut.
_WIDE_SPACE_ENDS = np.isin(np.arange(256), [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])
RUN_UNITS = 1 << 13  # stretches encoded in a row


def _may_end(last: np.ndarray) -> np.ndarray:
    """Whether a stretch may end in a byte, with a space after it."""
    return (last > 32) & (last != 127) & ~_WIDE_SPACE_ENDS[last]


def split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Stretches that both tokenizers cut on their own, and where each text's stretches start.

    A space goes before each text.  A stretch starts at the first space after a
    character that is no white space; neither tokenizer joins the two.
    """
    _, offsets, data = pc.binary_join_element_wise(" ", texts, "").buffers()
    starts = np.frombuffer(offsets, np.int32)[: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[: starts[-1]]
    ends = starts[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & _may_end(data[:-1])
    cut[ends - 1] &= data[ends - 1] != 32  # a space that ends its text stays with what is before it
    cut[starts] = True
    edges = np.flatnonzero(cut)
    units = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
    return units, np.searchsorted(edges, starts)


@dataclass
class Alignment:
    """Aligned texts: for each distinct stretch its tokens and pairs, and which stretches each text has."""

    units: np.ndarray  # of all texts, one after the other, as places in the following lists
    starts: np.ndarray  # where each text's stretches start
    whole: np.ndarray  # per stretch: both tokenizers give its bytes back
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    pairs: np.ndarray  # of all distinct stretches, one after the other
    pair_starts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a stretch's value over each text; texts that are not whole have 0."""
        sums = np.concatenate([[0], np.cumsum(values[self.units])])
        return np.where(self.whole_texts(), sums[self.starts[1:]] - sums[self.starts[:-1]], 0)

    def whole_texts(self) -> np.ndarray:
        broken = np.concatenate([[0], np.cumsum(~self.whole[self.units])])
        return (broken[self.starts[1:]] == broken[self.starts[:-1]]) & (self.starts[1:] > self.starts[:-1])

    def groups_of_texts(self) -> pa.Array:
        """The groups of each text; texts that are not whole have none."""
        joined = pc.binary_join(_lists(self.starts, self.groups.take(pa.array(self.units))), ";")
        return pc.if_else(pa.array(self.whole_texts()), joined, "")


def _lists(starts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), values)


class _Tokens:
    """Tokens of one text, with the bytes that they stand for."""

    def __init__(self, ids: list[int], bytes_of: np.ndarray, byte_starts: np.ndarray):
        self.ids = np.array(ids, np.int64)
        self.bytes, starts = take_runs(bytes_of, byte_starts, self.ids)
        self.ends = starts[1:]


def _packed(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (a) and a SentencePiece BPE model (b)."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        letters = _byte_letters()
        tokens = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece model joins words, so texts cannot be cut at spaces")
        self.a_bytes = _packed([bytes(letters[c] for c in token) for token in tokens])
        self.b_bytes = _packed([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.names = pa.array([str(i) for i in range(max(len(tokens), len(pieces)))])

    def align(self, texts: pa.Array) -> Alignment:
        """Align whole texts; null and empty ones have no stretches."""
        filled = pc.fill_null(texts, "")
        units, starts = split_units(filled)
        empty = pc.equal(pc.binary_length(filled), 0).to_numpy(zero_copy_only=False)
        coded = units.dictionary_encode()
        chosen = coded.indices.to_numpy()[np.repeat(~empty, np.diff(starts))]
        starts = np.concatenate([[0], np.cumsum(np.where(empty, 0, np.diff(starts)))])

        # Stretches are encoded many at a time, in a row, where they can follow each other ...
        distinct = coded.dictionary
        last = np.frombuffer(b"".join([unit[-1:] for unit in distinct.to_pylist()]), np.uint8)
        follows = _may_end(last)
        runs = [np.flatnonzero(follows)[at : at + RUN_UNITS] for at in range(0, int(follows.sum()), RUN_UNITS)]
        done = [self._align_run(distinct.take(pa.array(run))) for run in runs]
        # ... and one at a time where not, or where one of a row does not come back as it was.
        alone = [np.array([unit]) for unit in np.flatnonzero(~follows)]
        alone += [np.array([unit]) for run, found in zip(runs, done, strict=True) if found is None for unit in run]
        runs = [run for run, found in zip(runs, done, strict=True) if found is not None] + alone
        done = [found for found in done if found is not None] + [self._align_run(distinct.take(pa.array(unit))) or NOT_WHOLE for unit in alone]

        place = np.argsort(np.concatenate([np.zeros(0, np.int64), *runs]))  # of each distinct stretch in the results
        joined = lambda name: np.concatenate([np.zeros(0, np.int64), *[found[name] for found in done]])
        return Alignment(
            units=place[chosen], starts=starts, whole=joined("n_links") > 0, n_a=joined("n_a"), n_b=joined("n_b"), n_groups=joined("n_groups"),
            groups=pa.concat_arrays([pa.array([], pa.string()), *[found["groups"] for found in done]]),
            pairs=joined("pairs"), pair_starts=np.concatenate([[0], np.cumsum(joined("n_links"))]),
        )

    def _align_run(self, units: pa.Array) -> dict[str, np.ndarray | pa.Array] | None:
        """Numbers, groups and pairs of stretches that follow each other, or None if a tokenizer changes them."""
        raw = b"".join(units.to_pylist())
        text = raw.decode()
        a = _Tokens(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, *self.a_bytes)
        b = _Tokens(self.b.encode(text[1:]), *self.b_bytes)  # the model adds the space
        if a.bytes.tobytes() != raw or b.bytes.tobytes() != raw:
            return None
        unit_ends = np.cumsum(pc.binary_length(units).to_numpy())
        counted = lambda ends: np.diff(np.searchsorted(ends, unit_ends, side="right"), prepend=0)
        # Between two neighbouring cuts, of either tokenizer, lies what one pair of tokens shares.
        links = _distinct(np.concatenate([a.ends, b.ends]))
        pairs = b.ids[np.searchsorted(b.ends, links)] << A_BITS | a.ids[np.searchsorted(a.ends, links)]
        groups = np.intersect1d(a.ends, b.ends, assume_unique=True)
        listed = lambda tokens: pc.binary_join(_lists(np.concatenate([[0], np.searchsorted(tokens.ends, groups, side="right")]), self.names.take(pa.array(tokens.ids))), ",")
        per_unit = counted(groups)
        texts = pc.binary_join_element_wise(listed(a), listed(b), "|")
        return {
            "n_a": counted(a.ends), "n_b": counted(b.ends), "n_groups": per_unit, "n_links": counted(links), "pairs": pairs,
            "groups": pc.binary_join(_lists(np.concatenate([[0], np.cumsum(per_unit)]), texts), ";"),
        }


_NOTHING = np.zeros(1, np.int64)
NOT_WHOLE = {"n_a": _NOTHING, "n_b": _NOTHING, "n_groups": _NOTHING, "n_links": _NOTHING, "pairs": np.zeros(0, np.int64), "groups": pa.array([""])}


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level tokenizers write for each byte: itself if it can be printed, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + place): b for place, b in enumerate(others)}


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values from 0 on, sorted."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _count_pairs(alignment: Alignment) -> pa.RecordBatch:
    """Each linked pair and the number of these texts that link it."""
    texts = np.repeat(np.arange(len(alignment.starts) - 1), np.diff(alignment.starts))
    whole = alignment.whole_texts()[texts]
    stretches = len(alignment.groups)
    once = _distinct(texts[whole] * stretches + alignment.units[whole])  # each stretch once in a text
    distinct = _distinct(alignment.pairs)
    places = np.searchsorted(distinct, alignment.pairs)
    found, ends = take_runs(places, alignment.pair_starts, once % max(stretches, 1))
    linked = _distinct(np.repeat(once // max(stretches, 1), np.diff(ends)) * len(distinct) + found)
    counts = np.bincount(linked % max(len(distinct), 1), minlength=len(distinct))
    return pa.RecordBatch.from_arrays([pa.array(distinct[counts > 0]), pa.array(counts[counts > 0])], ["pair", "documents"])


@lru_cache(OPEN_BUCKETS)
def _open_bucket(path: str) -> dict[str, np.ndarray]:
    with files.open_to_read(path) as source:
        return dict(np.load(io.BytesIO(source.read())))


def _save_bucket(folder: str, bucket: dict[str, np.ndarray]) -> str:
    path, out = files.create(folder, "pairs", ".npz")
    with out:
        packed = io.BytesIO()
        np.savez(packed, **bucket)
        out.write(packed.getvalue())
    return path


def _slots(bucket: dict[str, np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Each pair's slot, or -1 if the bucket does not hold it."""
    fields = [bucket[f"field{level}"] for level in range(len(bucket)) if f"field{level}" in bucket]
    slots = perfect_hash.slots(fields, pairs.astype(np.uint64).reshape(-1, 1))
    return np.where((slots >= 0) & (bucket["pairs"][slots] == pairs), slots, -1)


@dataclass(frozen=True)
class PairIndex:
    """The corpus-wide counts of linked pairs, in one file for each bucket."""

    paths: dict[int, str]
    buckets: int

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents link each pair, and whether that is the most of all pairs with the same first token."""
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        bucket_of = (pairs & ((1 << A_BITS) - 1)) % self.buckets
        for number in np.unique(bucket_of):
            rows = np.flatnonzero(bucket_of == number)
            bucket = _open_bucket(self.paths[int(number)])
            slots = _slots(bucket, pairs[rows])
            rows, slots = rows[slots >= 0], slots[slots >= 0]
            counts[rows], best[rows] = bucket["counts"][slots], bucket["best"][slots]
        return counts, best


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = None
    for batch in batches:
        for vector in batch["counts"]:
            counts = np.frombuffer(vector.as_buffer(), np.int64)
            total = counts.copy() if total is None else np.add(total, counts, out=total)
    return total


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pydict({"bucket": [key[0].as_py()], "counts": pa.array([_sum_vectors(batches).tobytes()], pa.binary())})


def index_pairs(documents: DataFrame, byte_tokenizer: str, piece_model: str, text: str = "text") -> PairIndex:
    """Count, for every pair of tokens, the documents that link it."""
    spark = documents.sparkSession
    folder = new_output_dir(spark, "token-pairs")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for part in slices(batch, limit=TEXT_BYTES):
                yield _count_pairs(aligner.align(part["text"]))

    documents.select(F.col(text).alias("text")).mapInArrow(count, "pair long, documents long").write.parquet(f"{folder}/counts")
    found = spark.read.parquet(f"{folder}/counts")
    distinct = found.select("pair").distinct()
    buckets = distinct.count() // BUCKET_PAIRS + 1
    bucket = (F.col("pair").bitwiseAND(F.lit((1 << A_BITS) - 1)) % buckets).alias("bucket")

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        pairs = rows["pair"].to_numpy()
        keys = pairs.astype(np.uint64).reshape(-1, 1)
        fields = perfect_hash.build(keys)
        by_slot = pairs[np.argsort(perfect_hash.slots(fields, keys))]
        path = _save_bucket(f"{folder}/keys", {"pairs": by_slot} | {f"field{level}": field for level, field in enumerate(fields)})
        return pa.table({"bucket": [key[0].as_py()], "path": [path]})

    keys = _paths(distinct.select(bucket, "pair").groupBy("bucket").applyInArrow(build, "bucket long, path string"), f"{folder}/keys-list")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch = TaskContext.get().partitionId() % BRANCHES
        number, vector = None, None
        for batch in batches:
            buckets_here, pairs, counts = (batch[name].to_numpy() for name in ("bucket", "pair", "documents"))
            for now in np.unique(buckets_here):
                if now != number:
                    if vector is not None:
                        yield vector_row(number, branch, vector)
                    number, vector = now, np.zeros(len(_open_bucket(keys[int(now)])["pairs"]), np.int64)
                here = buckets_here == now
                np.add.at(vector, _slots(_open_bucket(keys[int(now)]), pairs[here]), counts[here])
        if vector is not None:
            yield vector_row(number, branch, vector)

    def vector_row(number: int, branch: int, vector: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"bucket": [int(number)], "branch": [branch], "counts": pa.array([vector.tobytes()], pa.binary())})

    def finish(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _sum_vectors(batches)
        held = _open_bucket(keys[key[0].as_py()])
        _, first = np.unique(held["pairs"] & ((1 << A_BITS) - 1), return_inverse=True)
        most = np.zeros(first.max() + 1, np.int64)
        np.maximum.at(most, first, counts)
        path = _save_bucket(f"{folder}/index", held | {"counts": counts, "best": counts == most[first]})
        yield pa.RecordBatch.from_pydict({"bucket": [key[0].as_py()], "path": [path]})

    vectors = found.select(bucket, "pair", "documents").sortWithinPartitions("bucket").mapInArrow(fill, "bucket long, branch long, counts binary")
    branches = vectors.groupBy("bucket", "branch").applyInArrow(_add_up, "bucket long, counts binary")
    return PairIndex(_paths(branches.groupBy("bucket").applyInArrow(finish, "bucket long, path string"), f"{folder}/index-list"), buckets)


def _paths(written: DataFrame, folder: str) -> dict[int, str]:
    """Write the files and list them: one row for each bucket, so 25,000 at most for vocabularies of 50,000 and 32,000 tokens."""
    written.write.parquet(folder)
    return {row["bucket"]: row["path"] for row in written.sparkSession.read.schema("bucket long, path string").parquet(folder).collect()}


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The aligned tokens of every document: ``groups``, and how many tokens, groups and links there are.

    ``documents`` has doc_id and text; other columns are ignored.  ``groups`` lists the
    ids of both tokenizers, as in ``12,7|3;9|4,5``.  n_best counts the links whose pair
    is the most common one of its first token in all documents, ties included;
    count_sum adds up the counts of all links.  Texts that are null or empty, or that a
    tokenizer does not give back byte for byte, have no tokens.  Repeated rows count
    each.  An empty table gives an empty result.
    """
    index = index_pairs(documents, byte_tokenizer, piece_model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for part in slices(batch, limit=TEXT_BYTES):
                found = aligner.align(part["text"])
                counts, best = index.look_up(found.pairs)
                sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[found.pair_starts])
                numbers = (found.n_a, found.n_b, found.n_groups, np.diff(found.pair_starts), sums(best), sums(counts))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *[pa.array(found.per_text(n)) for n in numbers], found.groups_of_texts()],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return documents.select("doc_id", "text").mapInArrow(align, ALIGNED)
