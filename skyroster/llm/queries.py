"""Corpus jobs over the stored tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroster.llm import decontamination, exact_duplicates, language_id, near_duplicates, secret_scan, segmentations, sharding, source_divergence, token_alignment, token_files, url_filters, web_archives
from skyroster.session import new_output_dir

# Host, start of the path, verdict.
PAGE_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block') AS rules(host, path, verdict)
"""
SHARDS = 16
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names
END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"  # in the same folder
BYTE_TOKENIZER = "byte_bpe_50k.json"  # in the same folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    judged = url_filters.judge_urls(pages, spark.sql(f"SELECT * FROM {PAGE_RULES}"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one row at most."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    copies = exact_duplicates.resolve_copies(_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    manifest = web_archives.write_archives(_table(spark, tables_dir, "pages"), new_output_dir(spark, "archives"))
    records = web_archives.read_archives(manifest, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and list each document's place and checksum read back from the files."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_FILE_VOCABULARY)
    manifest = token_files.write_token_files(_table(spark, tables_dir, "documents"), new_output_dir(spark, "tokens"), vocabulary, END_ID)
    return token_files.read_token_checksums(manifest).withColumnRenamed("key", "doc_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies and whether it is the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = language_id.train(documents.where("NOT held_out").select("doc_id", "text", "lang"))
    return language_id.identify(documents.select("doc_id", "text", "held_out"), model).drop("text")


def held_out() -> Column:
    """Whether a document is left out of training, so that predictions can be measured on it."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of secrets in every document, with a digest of those that plain patterns find."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.PLAIN_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.PLAIN_KINDS], F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds, copied or slightly edited."""
    leaks = decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "edits", "similarity")


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled segmentations of every document, and whether each gives the text back when decoded."""
    return segmented(_table(spark, tables_dir, "documents"))


def segmented(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document and sampled segmentation: doc_id, columns to ``keep``, sample, ids, score, inclusion and lossless."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    sampled = segmentations.add_segmentations(documents.select("doc_id", *keep, "text"), model)
    return sampled.select("doc_id", *keep, F.posexplode("segmentations").alias("sample", "segmentation")).select("doc_id", *keep, "sample", "segmentation.*")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return source_divergence.compare_sources(_table(spark, tables_dir, "documents"))


def document_token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the matched groups."""
    byte_tokenizer, piece_model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_MODEL))
    aligned = token_alignment.align_documents(_table(spark, tables_dir, "documents"), byte_tokenizer, piece_model)
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
