"""Token-id files of a corpus: written in ascending key order by Spark tasks, and read back.

A file is a run of packed blocks, then an index in Arrow's stream format (key and
token count of each document; start of each block), then the lengths of the two
index parts.  Files hold whole documents, in the order of the corpus.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyroster.llm import files, token_blocks
from skyroster.llm.words import slices, split_words

FILE_TOKENS = 1 << 27  # a file is closed once it holds this many tokens
TEXT_BYTES = 1 << 24  # of texts encoded together
MANIFEST = "path string, partition int, file_no int, documents long, tokens long"
# Words of these letters alone pass the tokenizer's own normalisation and splitting as they are.
PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*$"
FOOTER = struct.Struct("<QQ")


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, but each distinct word once.

    It fits byte-pair tokenizers that lower-case, mark the last token of each word,
    never join characters across white space, and split letters from punctuation.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(tokenizer_file)
        self.bare = Tokenizer(self.full.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        vocabulary = self.full.get_vocab()
        self.last_of_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last_of_word[[i for token, i in vocabulary.items() if token.endswith(self.full.model.end_of_word_suffix)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start (one entry more than texts)."""
        words, starts = split_words(texts)
        coded = words.dictionary_encode()
        distinct, places = self._encode_distinct(coded.dictionary)
        ids, ends = take_runs(distinct, places, coded.indices.to_numpy())
        return ids, ends[starts]

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word and punctuation after it are encoded on their own, as the same word often stands before several marks."""
        latin = pc.match_substring_regex(words, LATIN_WORD)
        lowered = pc.if_else(latin, pc.utf8_lower(words), words)
        stems = pc.if_else(latin, pc.utf8_rtrim(lowered, characters=".,;:!?"), lowered)
        marks = pc.if_else(latin, pc.replace_substring_regex(lowered, "^[^.,;:!?]+", ""), "")
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        plain = pc.match_substring_regex(parts.dictionary, PLAIN_WORD)
        runs = (self._plain_words(parts.dictionary.filter(plain)), self._other_words(parts.dictionary.filter(pc.invert(plain))))

        # Both kinds go into one list, in which part i is entry place[i].
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
        ids = np.concatenate([run[0] for run in runs])
        starts = np.concatenate([[0], np.cumsum(np.concatenate([run[1] for run in runs]))])
        stem_and_marks = place[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        ids, ends = take_runs(ids, starts, stem_and_marks)
        return ids, ends[::2]

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each word's number of ids; words are encoded many at a time."""
        texts = [" ".join(words[at : at + 4096].to_pylist()) for at in range(0, len(words), 4096)]
        found = self.bare.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(x.ids, np.uint32) for x in found]])
        return ids, np.diff(np.flatnonzero(self.last_of_word[ids]), prepend=-1)

    def _other_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.full.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths


def take_runs(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i + 1]]`` of all chosen i, one after the other, and where each starts."""
    lengths = (starts[1:] - starts[:-1])[chosen]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat((starts[chosen] - ends[:-1]).astype(np.int32), lengths)
    source += np.arange(ends[-1], dtype=np.int32)
    return values[source], ends


class _Writer:
    """One open token file; ids wait until they fill a block."""

    def __init__(self, folder: str):
        self.path, self.out = files.create(folder, "tokens", ".pfor")
        self.keys: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        self.blocks = [0]
        self.waiting = np.zeros(0, np.uint32)
        self.documents = self.tokens = 0

    def add(self, keys: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.documents += len(counts)
        self.tokens += len(ids)
        ids = np.concatenate([self.waiting, ids])
        whole = len(ids) - len(ids) % token_blocks.BLOCK
        self._put(ids[:whole])
        self.waiting = ids[whole:]

    def _put(self, ids: np.ndarray) -> None:
        for at in range(0, len(ids), token_blocks.BLOCK):
            block = token_blocks.pack(ids[at : at + token_blocks.BLOCK])
            self.out.write(block)
            self.blocks.append(self.blocks[-1] + len(block))

    def close(self) -> None:
        self._put(self.waiting)
        documents = pa.table({"key": pa.chunked_array(self.keys), "tokens": np.concatenate(self.counts)})
        sizes = []
        for part in (documents, pa.table({"start": np.array(self.blocks, np.int64)})):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema) as stream:
                stream.write_table(part)
            sizes.append(self.out.write(sink.getvalue()))
        self.out.write(FOOTER.pack(*sizes))
        self.out.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and write all ids to files in ``folder`` in ascending key order.

    Returns the manifest, one row per file, once all files are written.  Null texts
    count as empty; null keys come first; rows of equal key are ordered by text.
    Other columns are ignored.  An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, written = WordEncoder(tokenizer_file), None, []
        for batch in (part for whole in batches for part in slices(whole, limit=TEXT_BYTES)):
            writer = writer or _Writer(folder)
            ids, starts = encoder.encode(batch["text"])
            writer.add(batch["key"], np.insert(ids, starts[1:], end_id), np.diff(starts) + 1)
            if writer.tokens >= FILE_TOKENS:
                writer.close()
                written, writer = [*written, writer], None
        if writer:
            writer.close()
            written.append(writer)
        task = TaskContext.get().partitionId()
        rows = [{"path": w.path, "partition": task, "file_no": i, "documents": w.documents, "tokens": w.tokens} for i, w in enumerate(written)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("path", pa.string()), ("partition", pa.int32()), ("file_no", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_file(path: str) -> Iterator[tuple[object, int, np.ndarray]]:
    """Key, place of the first token in the file, and ids of each document of one file, block by block."""
    with files.open_to_read(path) as source:
        size = source.size()
        source.seek(size - FOOTER.size)
        sizes = FOOTER.unpack(source.read(FOOTER.size))
        source.seek(size - FOOTER.size - sum(sizes))
        documents, blocks = (pa.ipc.open_stream(source.read(n)).read_all() for n in sizes)
        starts = blocks["start"].to_numpy()
        held, first, block, at = np.zeros(0, np.uint32), 0, 0, 0
        for key, count in zip(documents["key"].to_pylist(), documents["tokens"].to_pylist(), strict=True):
            if first + len(held) < at + count:
                fresh = [held[at - first :]]
                first = at
                have = len(fresh[0])
                while have < count:
                    source.seek(starts[block])
                    fresh.append(token_blocks.unpack(source.read(starts[block + 1] - starts[block])))
                    have += len(fresh[-1])
                    block += 1
                held = np.concatenate(fresh)
            yield key, at, held[at - first : at - first + count]
            at += count


def _file_starts(manifest: DataFrame) -> DataFrame:
    """The manifest with the number of tokens before each file; one small row per file."""
    order = W.orderBy("partition", "file_no").rowsBetween(W.unboundedPreceding, -1)
    return manifest.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))


def read_token_ids(manifest: DataFrame) -> DataFrame:
    """Every document of the files: key, start (tokens of all documents before it) and its ids."""
    return _read(manifest, "ids array<long>", lambda ids: ids.astype(np.int64))


def read_token_checksums(manifest: DataFrame) -> DataFrame:
    """Every document of the files: key, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    return _read(manifest, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(manifest: DataFrame, column: str, value) -> DataFrame:
    name = column.split()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = []
                for key, at, ids in read_file(file["path"]):
                    rows.append({"key": key, "start": file["before"] + at, "n_tokens": len(ids), name: value(ids)})
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), (name, pa.list_(pa.int64()) if "array" in column else pa.int64())])
    listed = _file_starts(manifest).repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return listed.mapInArrow(read, f"key long, start long, n_tokens long, {column}")
