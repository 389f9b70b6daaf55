"""Web archives (WARC 1.1): writing pages, and a data source that reads them.

Writing: a page becomes a ``response`` record with its HTTP message.  Of pages
with equal payloads only the one with the largest id does; the others become
``revisit`` records that refer to it and carry no payload.  Records are text,
so Spark's text writer writes the archives to any file system it knows, with
the end of a record as line separator.

Reading: ``spark.read.format("warc")`` plans partitions of whole files of
similar total size, reads a record's headers first, and skips the block of a
record that the pushed filters reject, or of every record when ``payload`` is
``false``.  Filters on ``record_id``, ``record_type``, ``target_uri``,
``payload_digest`` and ``refers_to`` are pushed down as header comparisons.
Files are opened with Arrow's file systems (local, HDFS, S3, GCS), plain or
gzip-compressed.

A null page text is an empty payload, a null address becomes the record's own
id.  Pages without an id are written as responses without one.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

RECORD_ID = "<urn:page:"
END = "\r\n"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# Columns that are headers, by the header's name in lower case.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def base32_sha1(text: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four letters."""
    digest = F.sha1(text)
    letters = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*letters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0) -> None:
    """Writes ``page_id``, ``url`` and ``html`` as WARC files under ``path``.
    Payloads under ``smallest_revisit`` bytes are always stored."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digests = pages.select("page_id", base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    copies = digests.where(F.col("size") >= smallest_revisit).groupBy("digest", "size").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("_pages")
    ).where("_pages > 1").drop("_pages")
    copies.write.parquet(f"{path}/_copies")  # hidden from readers by its name
    copies = pages.sparkSession.read.parquet(f"{path}/_copies")

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"),
                        base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    rows = rows.join(copies, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    identity = F.concat(F.lit(RECORD_ID), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"), F.substring_index(F.substring(identity, 2, 99), ">", 1))
    message = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("size").cast("string"), F.lit(END + END),
    )
    block = F.concat(message, F.when(revisit, "").otherwise(F.col("html")))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", identity),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", address),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}"),
            header("WARC-Refers-To", F.concat(F.lit(RECORD_ID), F.col("original").cast("string"), F.lit(">"))),
        )).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip").text(f"{path}/records")


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcDataSource(DataSource):
    """``format("warc")`` with ``path``, and ``payload`` to leave blocks unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) and len(item.attribute) == 1 else None
            if column not in HEADERS:
                yield item
                continue
            values = {item.value} if isinstance(item, EqualTo) else set(item.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True)) \
            if system.get_file_info(root).type == fs.FileType.Directory else [system.get_file_info(root)]
        files = sorted((f.size, f.path) for f in found if f.type == fs.FileType.File and f.size
                       and not any(part[:1] in ("_", ".") for part in f.path[len(root):].split("/")))
        parts, size = [[]], 0
        for length, path in files:
            if parts[-1] and size + length > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(path)
            size += length
        return [_Files(p) for p in parts]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_stream(path) as raw:  # decompresses by the file's ending
                for row in self._records(io.BufferedReader(raw, 1 << 20)):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, file: io.BufferedReader) -> Iterator[dict]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            headers = _headers(file)
            length = int(headers["content-length"])
            row = {column: _value(column, headers.get(name)) for column, name in HEADERS.items()}
            if any(row[column] not in values or row[column] is None for column, values in self.wanted.items()):
                _skip(file, length)
                continue
            row |= {"payload": None, "payload_bytes": None}
            if "http" in headers.get("content-type", ""):
                left = length
                message, left = _message(file, left)
                row["payload_bytes"] = int(message.get("content-length", left))
                if self.payload and row["record_type"] != "revisit":
                    row["payload"] = file.read(left)
                    _verify(row)
                else:
                    _skip(file, left)
            else:
                _skip(file, length)
            yield row


def _headers(file: io.BufferedReader) -> dict[str, str]:
    headers = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _message(file: io.BufferedReader, length: int) -> tuple[dict[str, str], int]:
    """Headers of an HTTP message and the bytes that follow them."""
    read, lines = 0, []
    while read < length:
        line = file.readline(length - read)
        read += len(line)
        if not line.strip():
            break
        lines.append(line)
    return _headers(io.BytesIO(b"".join(lines[1:]))), length - read


def _skip(file: io.BufferedReader, length: int) -> None:
    while length > 0 and (part := file.read(min(length, 1 << 20))):
        length -= len(part)


def _value(column: str, value: str | None) -> str | None:
    return value.removeprefix("sha1:") if value and column == "payload_digest" else value


def _verify(row: dict) -> None:
    digest = row["payload_digest"]
    if digest and len(digest) == 32 and base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode() != digest:
        raise ValueError(f"payload of {row['record_id']} does not match its digest")


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``; filters on headers reach
    the reader.

    Spark hands a source its filters only when a query has some, and a query
    without any would run with those of an earlier one.  Every record has a
    type, so asking for one changes no result and renews the filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path).where(
        F.col("record_type").isNotNull()
    )


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Writes the pages and returns what the archives say of each."""
    write_archives(pages, path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(pages.sparkSession, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )
