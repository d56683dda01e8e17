"""SentencePiece segmentations of texts: sampled without replacement, and decoded.

All ways to cut a text into pieces form a lattice.  Each segmentation has a
probability by its pieces; the k segmentations whose log probabilities are highest
after Gumbel noise are a sample without replacement.  They are found best first: every
set of segmentations that share a beginning has a known total probability, so the
noise of its best member can be drawn without listing it, and the search opens only
the sets that lead to the next sample.  All draws follow from the row's key.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from skyroster.llm.token_files import take_runs
from skyroster.llm.words import slices, spread

SAMPLES = 2  # distinct segmentations of each text
TEXT_BYTES = 1 << 20  # of texts whose lattices are in memory together
SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")  # no piece reaches from one unit into the next
LENGTH_BITS, PIECE_BITS = 6, 22  # of an edge: characters of its piece; piece id or code point
CODE_POINTS = 0x110000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
PRIME = np.uint64(0x100000001B3)
SEGMENTATIONS = "array<struct<ids: array<int>, score: double, inclusion: double, lossless: boolean>>"


class HashTable:
    """Numbers by 64-bit key, looked up for whole arrays.  Keys lie in 65,536 buckets by the top bits of a product."""

    def __init__(self, entries: dict[int, int]):
        keys = np.fromiter(entries, np.uint64, len(entries)) * GOLDEN
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(0))
        self.values = np.append(np.fromiter(entries.values(), np.int32, len(entries))[order], np.int32(-1))
        self.starts = np.searchsorted(keys[order] >> np.uint64(48), np.arange(2**16 + 1))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and their numbers (-1 for others)."""
        keys = keys * GOLDEN
        bucket = (keys >> np.uint64(48)).astype(np.int64)
        place = self.starts[bucket]
        known = (self.keys[place] == keys) & (place < len(self.keys) - 1)
        rest = np.flatnonzero(~known & (place + 1 < self.starts[bucket + 1]))
        while len(rest):
            place[rest] += 1
            hit = self.keys[place[rest]] == keys[rest]
            known[rest[hit]] = True
            rest = rest[~hit]
            rest = rest[place[rest] + 1 < self.starts[bucket[rest] + 1]]
        return known, np.where(known, self.values[place], -1)


class Pieces:
    """The pieces of a SentencePiece model, by hash of their characters."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in range(size)]
        self.byte_ids = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.scores = self._log_probabilities(np.array([self.model.get_score(i) for i in range(size)]))
        self.rare = float(self.scores.min())  # of a character that no piece covers

        # For each length, the hashes of all beginnings of pieces, and the piece that ends there (or -1).
        beginnings: dict[int, dict[int, int]] = {}
        for i, name in enumerate(names):
            if special[i] or self.model.is_byte(i):
                continue
            value = 0
            for length, char in enumerate(name, 1):
                value = (value * int(PRIME) + ord(char) + 1) % 2**64
                known = beginnings.setdefault(length, {})
                known[value] = i if length == len(name) else known.get(value, -1)
        self.by_length = [HashTable(known) for _, known in sorted(beginnings.items())]

        # What each piece stands for in text.
        plain = ["" if special[i] else name.replace(SPACE, " ") for i, name in enumerate(names)]
        octets = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else plain[i].encode() for i, name in enumerate(names)]
        self.octets = np.frombuffer(b"".join(octets), np.uint8)
        self.octet_starts = np.cumsum([0, *map(len, octets)])

    @staticmethod
    def _log_probabilities(scores: np.ndarray) -> np.ndarray:
        """Unigram models hold log probabilities.  Byte-pair models hold merge ranks, the more frequent pair
        first; their pieces are taken to follow Zipf's law."""
        if scores.min() > -1000:
            return scores
        shares = 1 / (np.minimum(-scores, len(scores)) + 2)
        return np.log(shares / shares.sum())

    def decode(self, ids: np.ndarray) -> str:
        text = take_runs(self.octets, self.octet_starts, ids)[0].tobytes().decode("utf-8", "replace")
        return text.removeprefix(" ")  # encoding puts a space before the text


@dataclass
class Lattice:
    """The lattices of distinct units.  Edges of one position lie together, with probabilities that sum to 1."""

    first: np.ndarray  # first edge of each position
    edges: np.ndarray  # number of edges of each position
    piece: np.ndarray  # of each edge; below 0 for a character that takes several byte pieces: -1 - its code point
    length: np.ndarray
    log_p: np.ndarray
    rest: np.ndarray  # probability of the position's other edges
    up_to: np.ndarray  # summed probability of a position's edges up to this one
    closes: np.ndarray  # whether the edge ends its unit
    target: np.ndarray  # position that the edge leads to


def build_lattice(units: list[str], pieces: Pieces) -> tuple[Lattice, np.ndarray]:
    """The lattice of all units, one after the other, and where each unit starts in it."""
    chars = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.int64)
    lengths = np.fromiter(map(len, units), np.int64, len(units))
    starts = np.cumsum(lengths) - lengths
    left = (np.repeat(starts + lengths, lengths) - np.arange(len(chars))).astype(np.int32)  # characters to the unit's end

    # Positions are ranked by distance to their unit's end: what follows an edge is then summed up before it.
    by_rank = np.argsort(left, kind="stable").astype(np.int32)
    rank = np.empty(len(chars), np.int64)
    rank[by_rank] = np.arange(len(chars))

    def packed(position: np.ndarray, length: int, piece: np.ndarray) -> np.ndarray:
        """Edges as integers that sort by rank, then length."""
        return (rank[position] << LENGTH_BITS | length) << PIECE_BITS | (piece + CODE_POINTS)

    found = []
    open_, value = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
    for length, table in enumerate(pieces.by_length, 1):
        inside = left[open_] >= length
        open_, value = open_[inside], value[inside]
        value = value * PRIME + (chars[open_ + length - 1] + 1).astype(np.uint64)
        known, piece = table.find(value)
        if length == 1:
            bare = open_[piece < 0]
            code = chars[bare]
            found.append(packed(bare, 1, np.where(code < 128, pieces.byte_ids[np.minimum(code, 127)], -1 - code)))
        found.append(packed(open_[piece >= 0], length, piece[piece >= 0]))
        open_, value = open_[known], value[known]
    edges = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    position = by_rank[edges >> (LENGTH_BITS + PIECE_BITS)]
    length = (edges >> PIECE_BITS & (1 << LENGTH_BITS) - 1).astype(np.int32)
    piece = ((edges & (1 << PIECE_BITS) - 1) - CODE_POINTS).astype(np.int32)
    del edges, found, rank

    log_p = np.where(piece >= 0, pieces.scores[np.maximum(piece, 0)], pieces.rare)
    new = np.append(np.flatnonzero(np.diff(position, prepend=-1)), len(position))  # first edge of each position, by rank
    counts = np.diff(new)
    levels = np.append(np.flatnonzero(np.diff(left[by_rank], prepend=0)), len(by_rank))
    closes = length == left[position]
    total = np.zeros(len(chars) + 1)
    target = position + length
    for a, b in pairwise(levels):
        level = slice(new[a], new[b])
        log_p[level] += np.where(closes[level], 0.0, total[target[level]])
        groups = new[a:b] - new[a]
        most = np.maximum.reduceat(log_p[level], groups)
        total[by_rank[a:b]] = most + np.log(np.add.reduceat(np.exp(log_p[level] - np.repeat(most, counts[a:b])), groups))
    log_p = np.minimum(log_p - total[position], 0)

    first, number = np.zeros(len(chars), np.int32), np.zeros(len(chars), np.int32)
    first[by_rank], number[by_rank] = new[:-1], counts
    running = np.cumsum(np.exp(log_p))
    before = np.concatenate([[0], running])[np.repeat(new[:-1], counts)]
    return Lattice(first, number, piece, length, log_p, np.abs(np.expm1(log_p)), running - before, closes, target), starts


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1."""
    return ((spread(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _pick(lattice: Lattice, position: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """The edge of each position that its draw falls on."""
    edge, last = lattice.first[position], lattice.first[position] + lattice.edges[position] - 1
    moving = np.flatnonzero((edge < last) & (draw >= lattice.up_to[edge]))
    while len(moving):
        edge[moving] += 1
        moving = moving[(edge[moving] < last[moving]) & (draw[moving] >= lattice.up_to[edge[moving]])]
    return edge


def walk_units(lattice: Lattice, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random segmentation of each unit: all edges in turn, and where each unit's edges start (one entry more)."""
    position, active, steps = starts.copy(), np.arange(len(starts)), []
    while len(active):
        at = position[active]
        edge = _pick(lattice, at, _uniform(seeds[active] + (at - starts[active]).astype(np.uint64)))
        steps.append((active, edge))
        position[active] = lattice.target[edge]
        active = active[~lattice.closes[edge]]
    counts = np.zeros(len(starts), np.int64)
    for active, _ in steps:
        counts[active] += 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    edges = np.zeros(ends[-1], np.int64)
    for number, (active, edge) in enumerate(steps):
        edges[ends[active] + number] = edge
    return edges, ends


class _Search:
    """The best-first search over one text's segmentations."""

    def __init__(self, lattice: Lattice, seed: int, keep: int):
        self.lattice, self.seed, self.keep = lattice, seed, keep
        self.open: list[tuple] = []  # sets of segmentations: minus their best value, then what they share
        self.paths: list[np.ndarray] = []

    def add(self, edges: np.ndarray, value: float, start: int = 0, used: tuple[int, ...] = ()) -> None:
        """Take the segmentation ``edges`` and open the sets that leave it at ``start`` or later.

        ``used`` are the other edges at ``start`` whose segmentations are not in the set."""
        lattice, number = self.lattice, len(self.paths)
        self.paths.append(edges)
        left = edges[start:]
        log_p = lattice.log_p[left]
        share = lattice.rest[left]
        if used:
            position = lattice.target[edges[start]] - lattice.length[edges[start]]
            more = lattice.edges[position] > len(used) + 1
            share[0] = max(share[0] - np.exp(lattice.log_p[list(used)]).sum(), 1e-300) if more else 0
        # Noise around log(share) is highest where an exponential draw, divided by the share, is lowest.
        share *= np.exp(np.cumsum(log_p) - log_p)
        draws = np.random.Generator(np.random.SFC64([self.seed, number])).standard_exponential(len(left))
        with np.errstate(divide="ignore", over="ignore"):
            times = draws / share
        before = float(lattice.log_p[edges[:start]].sum())
        places = np.argpartition(times, self.keep)[: self.keep] if len(times) > self.keep else range(len(times))
        for place in places:  # no more than these can be needed
            if np.isfinite(times[place]):
                best = -float(np.logaddexp(-value, np.log(times[place]) - before))  # known to be below the set's best
                shut = (*used, int(edges[start])) if place == 0 else (int(edges[start + place]),)
                heapq.heappush(self.open, (-best, number, start + int(place), shut))

    def next(self, fresh: np.ndarray, fresh_ends: np.ndarray) -> float | None:
        """Take the best segmentation not yet taken; ``fresh`` is a new random one that gives its later units."""
        if not self.open:
            return None
        value, parent, start, shut = heapq.heappop(self.open)
        lattice, path = self.lattice, self.paths[parent]
        unit = int(lattice.closes[path[:start]].sum())
        position = lattice.target[path[start]] - lattice.length[path[start]]
        others = [e for e in range(lattice.first[position], lattice.first[position] + lattice.edges[position]) if e not in shut]
        weights = np.cumsum(np.exp(lattice.log_p[others] - lattice.log_p[others].max()))
        draws = np.uint64(self.seed) + np.uint64(len(self.paths) << 40) + np.uint64(1 << 39)
        edge = others[min(int(np.searchsorted(weights, _uniform(np.array([draws]))[0] * weights[-1], side="right")), len(others) - 1)]
        turn = [edge]
        while not lattice.closes[turn[-1]]:
            draw = _uniform(np.array([draws + np.uint64(len(turn))]))
            turn.append(int(_pick(lattice, lattice.target[turn[-1:]], draw)[0]))
        self.add(np.concatenate([path[:start], turn, fresh[fresh_ends[unit + 1] :]]).astype(np.int64), -value, start, shut)
        return -value


def sample_segmentations(texts: pa.Array, seeds: np.ndarray, pieces: Pieces, samples: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text, its sampled segmentations: piece ids, log probability, and log probability to be in the sample."""
    found = [UNIT.findall(pieces.model.normalize(text)) if text else [] for text in texts.to_pylist()]
    unit_ends = np.cumsum([0, *map(len, found)])
    coded = pa.array([unit for units in found for unit in units], pa.string()).dictionary_encode()
    lattice, starts = build_lattice(coded.dictionary.to_pylist(), pieces)
    starts = starts[coded.indices.to_numpy()]
    # A unit's draws follow from its text's seed and its place in that text.
    place = np.arange(len(starts)) - np.repeat(unit_ends[:-1], np.diff(unit_ends))
    seeds = spread(seeds)
    unit_seeds = spread(np.repeat(seeds, np.diff(unit_ends)) + place.astype(np.uint64))
    walks = [walk_units(lattice, starts, unit_seeds + np.uint64(number << 40)) for number in range(samples)]

    for row, (a, b) in enumerate(zip(unit_ends[:-1], unit_ends[1:], strict=True)):
        search = _Search(lattice, int(seeds[row]) >> 2, samples)
        edges, ends = walks[0]
        value = float(-np.log(-np.log(_uniform(seeds[row : row + 1])))[0])
        search.add(edges[ends[a] : ends[b]], value)
        for edges, ends in walks[1:]:
            if search.next(edges[ends[a] : ends[b]], ends[a : b + 1] - ends[a]) is None:
                break
        threshold = -search.open[0][0] if search.open else -np.inf
        yield [(_ids(lattice, path, pieces), score := float(lattice.log_p[path].sum()), _inclusion(score - threshold)) for path in search.paths]


def _inclusion(above: float) -> float:
    """Log probability that a segmentation's noisy value exceeds the first value left out."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700.0)))))


def _ids(lattice: Lattice, path: np.ndarray, pieces: Pieces) -> np.ndarray:
    ids = lattice.piece[path]
    if (ids < 0).any():
        ids = np.concatenate([pieces.byte_ids[list(chr(-1 - i).encode())] if i < 0 else [i] for i in ids])
    return ids.astype(np.int32)


def add_segmentations(documents: DataFrame, model_file: str, samples: int = SAMPLES, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the array column ``segmentations``: ids, score, inclusion and lossless of each sampled one.

    Segmentations of a text are distinct; a text with fewer than ``samples`` has them all,
    and null or empty text has a single empty one.  ``score`` is a segmentation's log
    probability, ``inclusion`` the log probability that a sample holds it, and
    ``lossless`` tells whether it decodes to the text.  The same key, text and seed give
    the same sample.  A column of that name is replaced.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in (part for whole in batches for part in slices(whole, text, TEXT_BYTES)):
            texts = batch[text]
            found = list(sample_segmentations(texts, batch["__seed"].to_numpy().view(np.uint64), pieces, samples))
            yield batch.drop_columns(["__seed"]).append_column("segmentations", _as_column(found, texts, pieces))

    rows = documents.drop("segmentations")
    columns = StructType([*rows.schema, StructField("segmentations", DataType.fromDDL(SEGMENTATIONS))])
    return rows.withColumn("__seed", F.xxhash64(F.lit(seed), F.col(key))).mapInArrow(sample, columns)


@lru_cache(maxsize=1)
def _pieces(model_file: str) -> Pieces:
    """The model, kept by a Python worker from task to task."""
    return Pieces(model_file)


def _as_column(found: list[list[tuple[np.ndarray, float, float]]], texts: pa.Array, pieces: Pieces) -> pa.Array:
    flat = [one for row in found for one in row]
    ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(x[0]) for x in flat)]), pa.int32()), pa.array(np.concatenate([x[0] for x in flat])))
    scores = [pa.array([x[i] for x in flat], pa.float64()) for i in (1, 2)]
    lossless = [pieces.decode(ids) == (text or "") for row, text in zip(found, texts.to_pylist(), strict=True) for ids, _, _ in row]
    each = pa.StructArray.from_arrays([ids, *scores, pa.array(lossless, pa.bool_())], ["ids", "score", "inclusion", "lossless"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), each)


def decoded(ids: str | Column, model_file: str) -> Column:
    """The text that piece ids stand for; null for null."""
    def decode(rows: pa.Array) -> pa.Array:
        pieces = _pieces(model_file)
        return pa.array([pieces.decode(row.values.to_numpy()) if row.is_valid else None for row in rows], pa.string())

    return F.arrow_udf(decode, "string")(ids)
