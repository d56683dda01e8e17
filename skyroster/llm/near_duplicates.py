"""Near-duplicate documents by HyperMinHash.

A text's shingle hashes are dealt into registers.  A register keeps its smallest
hash in 16 bits: the number of leading zeros and the bits after them.  Registers that
got none take over another's.  Runs of registers are bands; texts that share a band are candidates, the share of equal
registers, corrected for chance collisions, drops the unlikely ones, and the full
shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.llm.components import connected_components
from skyroster.llm.shingles import shingle_arrays, shingle_sets
from skyroster.llm.words import slices, spread
from skyroster.session import new_output_dir

SIMILARITY = 75  # percent of the union that the intersection must reach
BANDS = 48
BAND_REGISTERS = 5  # at 75 % similarity, 48 bands of 5 miss 2 pairs in a million
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# In which order an empty register asks the others for their value.
TURNS = np.random.default_rng(0).permuted(np.tile(np.arange(REGISTERS, dtype=np.uint8), (REGISTERS, 1)), axis=1)
SAMPLE_SHINGLES = 256
BROADCAST_DOCUMENTS = 1_000_000  # ids, about 20 MB
BLOCK_SHINGLES = 1 << 15  # of all documents of a block, on average
MARGIN = 5.0  # standard errors that an estimate may fall short of the similarity
SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("registers", pa.binary())])


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers of one set of sorted distinct hashes."""
    scaled = (hashes >> np.uint64(32)) * np.uint64(REGISTERS)
    places, values = scaled >> np.uint64(32), scaled & np.uint64(0xFFFFFFFF)  # both rise with the hash
    first = np.flatnonzero(np.diff(places, prepend=np.uint64(REGISTERS)))
    least = values[first]
    zeros = (32 - np.frexp(least.astype(np.float64))[1]).astype(np.uint64)
    after_leading_one = (least << (zeros + np.uint64(1))) & np.uint64(0xFFFFFFFF)
    found = np.zeros(REGISTERS, "<u2")
    filled = places[first].astype(np.intp)
    found[filled] = (zeros << np.uint64(MANTISSA_BITS)) | (after_leading_one >> np.uint64(32 - MANTISSA_BITS))
    empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
    if len(filled):
        found[empty] = found[filled[TURNS[np.ix_(empty, filled)].argmin(axis=1)]]
    return found


def _set_id(hashes: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return spread(hashes).sum(dtype=np.uint64).tobytes() + spread(~hashes).sum(dtype=np.uint64).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sizes, ids, signs = [], [], []
        for hashes in shingle_sets(batch["text"]):
            sizes.append(len(hashes))
            ids.append(_set_id(hashes))
            signs.append(registers(hashes).tobytes())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signs, pa.binary())], schema=SIGNATURE)


def _as_registers(signs: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signs.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _likely_pair(left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array) -> pa.Array:
    """Whether texts may reach the similarity, judged by their share of equal registers and their set sizes."""
    chance = 2.0**-MANTISSA_BITS / 3  # that different minima agree in both zeros and mantissa
    jaccard = ((_as_registers(left) == _as_registers(right)).mean(axis=1) - chance) / (1 - chance)
    sizes = np.stack([left_size.to_numpy(), right_size.to_numpy()])
    wanted = SIMILARITY / 100
    independent = np.minimum(sizes.max(axis=0), REGISTERS) / 2  # registers that took over a value repeat others
    return pa.array((sizes.min(axis=0) >= wanted * sizes.max(axis=0)) & (jaccard >= wanted - MARGIN * np.sqrt(wanted * (1 - wanted) / independent)))


def _alike_in_blocks(left: pa.Array, right: pa.Array) -> pa.Array:
    """For every two blocks of documents, the pairs across them that look alike but are in different components.

    Documents of one level are sampled alike; those of the next level keep half of that.
    """
    found = []
    for row in range(len(left)):
        (one, owners, shingles), (other, their_owners, theirs) = _block(left[row]), _block(right[row])
        shared = np.intersect1d(shingles, theirs)
        both = _incidence(owners, shingles, shared, len(one["doc"])) @ _incidence(their_owners, theirs, shared, len(other["doc"])).T
        level = np.maximum(one["level"][:, None], other["level"][None, :])
        ours = np.where(one["level"][:, None] == level, one["kept"][:, None], one["kept_next"][:, None])
        their = np.where(other["level"][None, :] == level, other["kept"][None, :], other["kept_next"][None, :])
        union = np.maximum(ours + their - both, 1)
        wanted = SIMILARITY / 100
        slack = np.where(level > 0, MARGIN * np.sqrt(wanted * (1 - wanted) / union), 1e-9)
        sizes = np.minimum.outer(one["size"], other["size"]) >= wanted * np.maximum.outer(one["size"], other["size"])
        rows, columns = np.nonzero((both >= (wanted - slack) * union) & sizes & (one["component"][:, None] != other["component"][None, :]))
        found.append([{"a": max(a, b), "b": min(a, b)} for a, b in zip(one["doc"][rows].tolist(), other["doc"][columns].tolist(), strict=True)])
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _block(block: pa.ListScalar) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """A block's numbers by document, and all its sampled shingles with the document that each belongs to."""
    documents = block.values
    sets = documents.field("shingles")
    numbers = {name: documents.field(name).to_numpy() for name in ("doc", "component", "size", "level", "kept_next")}
    numbers["kept"] = pc.list_value_length(sets).to_numpy()
    return numbers, np.repeat(np.arange(len(sets)), numbers["kept"]), sets.flatten().to_numpy()


def _incidence(owners: np.ndarray, shingles: np.ndarray, shared: np.ndarray, documents: int) -> np.ndarray:
    """Which document holds which of the shared shingles."""
    held = np.zeros((documents, len(shared)), np.float32)
    if len(shared):
        place = np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)
        known = shared[place] == shingles
        held[owners[known], place[known]] = 1
    return held


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Texts are linked when their shingle sets' intersection is ``SIMILARITY`` percent of
    their union or more; component_id is the smallest doc_id that links lead to.  Texts
    without words are linked with nothing.  Rows that share a doc_id are judged as one
    document where their texts differ; rows without a doc_id have no component and are
    kept unless their text is an exact copy.  Other columns are ignored.
    """
    spark = documents.sparkSession
    columns = ", ".join(f"{f.name} {t}" for f, t in zip(SIGNATURE, ("long", "long", "binary", "binary"), strict=True))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = _stored(texts.mapInArrow(_sign, columns), "signatures")

    # Documents with equal sets are one class, and its smallest doc_id stands for it.
    classes = _stored(
        signatures.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.any_value("registers").alias("registers"), F.any_value("n_shingles").alias("size")), "classes"
    )
    shared = _stored(_shared_bands(classes.dropna()), "bands")

    # First every member of a band is compared with the band's smallest document ...
    links = _stored(_linked(_like_their_hub(shared, classes), texts), "links")
    # ... then members that are still apart are compared with each other.
    links = links.union(_linked(_still_apart(shared, connected_components(links), texts), texts))
    components = connected_components(links)

    named = classes.select("set_id", "doc").join(components, F.col("doc") == F.col("node"), "left")
    named = named.select("set_id", F.coalesce("component", "doc").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return signatures.drop("registers").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _shared_bands(classes: DataFrame) -> DataFrame:
    """Every band key that several documents have: key, doc, and hub, the smallest of them."""
    width = 2 * BAND_REGISTERS
    content = F.expr(f"substring(registers, band * {width} + 1, {width})")
    bands = classes.select("doc", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    bands = bands.select("doc", F.xxhash64("band", content).alias("key"))
    hubs = bands.groupBy("key").agg(F.min("doc").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    return bands.join(hubs, "key").select("key", "doc", "hub")


def _like_their_hub(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Likely pairs of a document and the hub of one of its bands."""
    pairs = shared.where("doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("doc").alias(side), F.col("registers").alias(f"registers_{side}"), F.col("size").alias(f"size_{side}")), side)
    return pairs.where(F.arrow_udf(_likely_pair, "boolean")("registers_a", "registers_b", "size_a", "size_b")).select("a", "b")


def _still_apart(shared: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs in one band but in different components that look alike.

    Members of such a band are packed into blocks of bounded size, and tasks compare two
    blocks at a time, so pairs that are not alike never become rows.  Sets of up to
    ``SAMPLE_SHINGLES`` are compared whole, larger ones by a sample.  Bands with the same
    members are compared once.
    """
    placed = shared.join(components, F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc")).alias("members")
    ).where("low < high").groupBy("n", "members").agg(F.min("key").alias("key")).select("key")
    placed = _stored(placed.join(mixed, "key"), "mixed")

    # A level keeps the hashes that start with so many zero bits, and their last 32 bits.
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.size("shingles") / SAMPLE_SHINGLES))).cast("int")
    starts_with_zeros = "filter(shingles, s -> {0} = 0 OR shiftrightunsigned(s, 64 - {0}) = 0)"
    sets = _shingle_sets(texts, placed.select("doc")).withColumn("level", level).select(
        "doc", F.size("shingles").alias("size"), "level", F.expr(f"size({starts_with_zeros.format('(level + 1)')})").alias("kept_next"),
        F.expr(f"transform({starts_with_zeros.format('level')}, s -> CAST(shiftright(shiftleft(s, 32), 32) AS INT))").alias("shingles"),
    )
    kept = sets.select("doc", F.size("shingles").alias("kept"))
    blocks = placed.join(kept, "doc").groupBy("key").agg(F.ceil(F.sum("kept") / BLOCK_SHINGLES).alias("blocks"))
    packed = placed.join(sets, "doc").join(blocks, "key").groupBy("key", F.pmod(F.xxhash64("doc"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("doc", "component", "size", "level", "kept_next", "shingles")).alias("documents")
    )
    left, right = (packed.select("key", F.col("block").alias(f"block_{side}"), F.col("documents").alias(side)) for side in "ab")
    alike = F.arrow_udf(_alike_in_blocks, "array<struct<a: long, b: long>>")("a", "b")
    # The outer form keeps Spark from comparing twice, first to drop blocks without pairs.
    pairs = left.join(right, "key").where("block_a <= block_b").select(F.explode_outer(alike).alias("pair"))
    return pairs.where("pair IS NOT NULL").select("pair.*").distinct()


def _linked(likely: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    likely = _stored(likely, "pairs")
    sets = _shingle_sets(texts, likely.select(F.explode(F.array("a", "b")).alias("doc")))
    sides = {side: sets.select(F.col("doc").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab"}
    both = F.size(F.array_intersect("set_a", "set_b"))
    enough = 100 * both >= SIMILARITY * (F.size("set_a") + F.size("set_b") - both)
    return likely.join(sides["a"], "a").join(sides["b"], "b").where(enough).select("a", "b").distinct()


def _shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted documents (column doc), each computed once."""
    shingles = F.arrow_udf(shingle_arrays, "array<long>")("text").alias("shingles")
    wanted = _stored(wanted.distinct(), "wanted")
    if wanted.count() <= BROADCAST_DOCUMENTS:  # else the texts are shuffled to meet them
        wanted = F.broadcast(wanted)
    return _stored(texts.withColumnRenamed("doc_id", "doc").join(wanted, "doc", "leftsemi").select("doc", shingles), "sets")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to shared storage once and read back."""
    folder = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each component, all columns as they are."""
    kept = near_duplicates(documents).where("kept").select(F.col("doc_id").alias("__kept")).distinct()
    return documents.join(kept, documents["doc_id"].cast("long").eqNullSafe(kept["__kept"]), "leftsemi")
