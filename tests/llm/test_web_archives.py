"""Pages come back from archives as they went in; the pages are made up."""

import hashlib
import struct

from skyroster.llm.web_archives import SKIPPABLE_FRAME, read_archives, write_archives


def test_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é same payload</p>" * 20
    pages = [(i, f"http://example.org/{i}", f"<html><p>page number {i} of many pages</p></html>" * 5) for i in range(10, 400)]
    pages += [(1, "http://a.org/", long), (2, "http://b.org/", long), (3, None, long), (4, "x", "short"), (5, "y", "short"), (6, "z", None), (7, "w", "")]
    pages += [(8, "http://line\r\nbreak é.org", "a\r\n\r\nWARC/1.1\r\n" * 9), (None, "no id", long)]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, refers_to int")
    manifest = write_archives(frame, str(tmp_path / "archives")).cache()
    got = {r.page_id: r for r in read_archives(manifest).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data, revisit = (html or "").encode(), page_id in (2, 3)
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert row.payload == (None if revisit else html or "")
    assert got[2].url == "http://b.org/" and got[3].url is None
    # Each archive with enough records starts with its dictionary.
    starts = [struct.unpack("<I", open(r.path.removeprefix("file:"), "rb").read(4))[0] for r in manifest.collect() if r.records > 100]
    assert all(s == SKIPPABLE_FRAME for s in starts)


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(frame, str(tmp_path / "none"))).collect() == []
