"""Archives: exact round trip, revisits and pushed filters.  Pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from listing_lake.llm import warc

PAGES = [
    (1, "http://a.example/x y\r\nz", "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"),
    (2, None, None), (3, "http://b.example/", ""), (4, "http://c.example/", "same"), (9, "u", "same"),
    (7, "u", "same"), (5, "u", "x" * 300_000), (-6, "u", "\n"), (7, "u", "same"),
]


def _digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark, scratch):
    frame = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    found = warc.archived_pages(frame, f"file://{scratch}/archive").collect()
    texts = [(i, h or "") for i, _, h in PAGES]
    expected = []
    for i, text in texts:
        last = max(j for j, t in texts if t == text)
        expected.append((i, len(text.encode()), _digest(text), *(("response", None) if i == last else ("revisit", last))))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    payloads = warc.read_archives(spark, f"file://{scratch}/archive").where("record_type = 'response'")
    assert {r["payload"].decode() for r in payloads.collect()} == {t for _, t in texts}
    assert warc.read_archives(spark, f"{scratch}/archive", payload=False).where("payload IS NOT NULL").count() == 0


def test_filters_reach_the_reader(spark, scratch):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(frame, f"{scratch}/archive")
    records = warc.read_archives(spark, f"{scratch}/archive")
    assert records.where("record_type = 'revisit'").count() == 4
    assert records.where("record_id IN ('<urn:page:5>', '<urn:page:4>') AND payload_bytes > 9").count() == 1
    assert records.count() == len(PAGES)  # an earlier query's filters do not stay
    # A damaged payload is only noticed where it is read.
    for file in Path(scratch, "archive", "records").glob("part-*"):
        file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"x" * 300_000, b"y" * 300_000)))
    for crc in Path(scratch, "archive", "records").glob(".*.crc"):
        crc.unlink()
    assert records.where("record_type = 'revisit'").select("payload").collect()
    with pytest.raises(Exception, match="does not match its digest"):
        records.select("payload").collect()


def test_empty_table(spark, scratch):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(frame, f"{scratch}/archive").count() == 0
