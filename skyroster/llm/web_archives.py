"""Dictionary-compressed web archives: WARC records in Zstandard frames.

An archive starts with a skippable frame that holds a Zstandard dictionary built
from its own first records; every record after it is a frame of its own.  Of
records with equal payloads, one holds the payload and the others revisit it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.llm import files

SKIPPABLE_FRAME = 0x184D2A5D  # magic number of the frame that holds the dictionary
REVISIT_BYTES = 100  # payloads shorter than this are always stored
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22  # first records of an archive, in bytes, that its dictionary is built from
ARCHIVE_BYTES = 1 << 28
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string()),
])


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record: the HTTP response, or its head alone for a revisit."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else (page["html"] or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode() + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"]) if revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Archive:
    """One open archive.  Records wait until there are enough for the dictionary."""

    def __init__(self, folder: str):
        self.path, self.out = files.create(folder, "pages", ".warc.zst")
        self.waiting: list[bytes] = []
        self.compressor = None
        self.records = self.size = 0

    def add(self, record: bytes) -> None:
        self.records += 1
        self.size += len(record)
        if self.compressor:
            self.out.write(self.compressor.compress(record))
        else:
            self.waiting.append(record)
            if self.size >= SAMPLE_BYTES:
                self._start()

    def _start(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=512, d=8)
        except zstandard.ZstdError:  # too few records to learn from: the archive goes without
            dictionary = None
        if dictionary:
            held = dictionary.as_bytes()
            self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(held)) + held)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        for record in self.waiting:
            self.out.write(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> dict:
        if not self.compressor:
            self._start()
        self.out.close()
        return {"path": self.path, "records": self.records, "bytes": self.size}


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest and refers_to; html is null for revisits.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the smallest page_id holds
    the payload and the others refer to it.  Null html is an empty payload.  Pages without
    an id are always stored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha2("html", 256), F.octet_length("html").cast("long")
    payloads = pages.select("page_id", digest.alias("payload_digest"), size.alias("payload_bytes")).where(F.col("payload_bytes") >= REVISIT_BYTES)
    holders = payloads.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = payloads.join(holders, "payload_digest").where("page_id > refers_to").select("page_id", F.col("payload_digest").alias("__digest"), "refers_to").distinct()
    measured = pages.withColumns({"payload_digest": digest, "payload_bytes": size})
    same = (F.col("page_id") == F.col("__page")) & (F.col("payload_digest") == F.col("__digest"))
    return measured.join(revisits.withColumnRenamed("page_id", "__page"), same, "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "payload_digest", "payload_bytes", "refers_to"
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to archives in ``folder`` and return their manifest once all are written.

    ``pages`` has page_id, url and html; other columns are ignored.  An empty table
    gives no archives.  Repeated rows are repeated records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date, archive, written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), None, []
        for batch in batches:
            for page in batch.to_pylist():
                archive = archive or _Archive(folder)
                archive.add(_record(page, date))
                if archive.size >= ARCHIVE_BYTES:
                    written.append(archive.close())
                    archive = None
        if archive:
            written.append(archive.close())
        yield pa.RecordBatch.from_pylist(written, MANIFEST)

    spark = pages.sparkSession
    mark_revisits(pages).mapInArrow(write, "path string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archive(path: str) -> Iterator[dict]:
    """The records of one archive, one after the other."""
    with files.open_to_read(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        dictionary = zstandard.ZstdCompressionDict(source.read(size)) if magic == SKIPPABLE_FRAME else None
        if not dictionary:
            source.seek(0)
        stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
        while stream.readline():  # the version line
            fields = _fields(stream)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            stream.read(4)  # two line ends after each record
            block.readline()
            length = int(_fields(block)["content-length"])
            payload = block.read() if fields["warc-type"] == "response" else None
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
            if payload is not None and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
                raise ValueError(f"damaged record {fields['warc-record-id']} in {path}")
            number = lambda name: int(fields[name]) if name in fields else None
            yield {
                "page_id": number("page-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
                "refers_to": number("refers-to-page-id"), "payload_bytes": length, "payload_digest": digest,
                "payload": None if payload is None else payload.decode(),
            }


def _fields(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives, in any order.

    Payloads are checked against their digest either way; without ``payloads`` that column is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows: list[dict] = []
                for record in read_archive(path):
                    rows.append(record if payloads else record | {"payload": None})
                    if len(rows) == 1024:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"
    return manifest.select("path").repartition(parts, "path").mapInArrow(read, columns)
