"""WARC archives as a Spark data source.

Writing makes one gzip member per record and keeps the member's length in the gzip
header (the ``sl`` field that the WARC standard suggests).  Reading plans one
partition per archive file, parses a record's headers first, and decodes its payload only if the record is
wanted; otherwise it jumps to the next member.  Equality filters on header columns are answered from the
headers.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from lendlens.llm.shared import table
from lendlens.sources.store import checkpoint_root

SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
REVISIT_BYTES = 1000

_HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length", "refers_to": "WARC-Refers-To",
}
_BATCH_BYTES = 8 << 20
_READ_BYTES = 4 << 20
_GZIP_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path inside it."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def _member(record: bytes) -> bytes:
    """A gzip member whose header tells its compressed and plain lengths."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    length = len(_GZIP_START) + 8 + len(body) + 8
    return _GZIP_START + struct.pack("<II", length, len(record)) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """One WARC record: the payload behind an HTTP head, or the head alone for a revisit."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    named = [(header, row.get(column)) for column, header in _HEADERS.items()]
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    lines += [f"{header}: {' '.join(str(value).split())}" for header, value in named if value is not None]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task.  An archive gets its final name when the whole write commits."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _opened(self.path)
        system.create_dir(folder, recursive=True)
        name = f"{folder}/part-{uuid.uuid4().hex}.warc.gz.partial"
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for at in range(batch.num_rows):
                    out.write(_member(_record({c: batch.column(c)[at].as_py() for c in batch.schema.names}, self.date)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = _opened(self.path)
        for message in filter(None, messages):
            system.move(message.path, message.path.removesuffix(".partial"))

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = _opened(self.path)
        for message in filter(None, messages):
            system.delete_file(message.path)


class _Archive:
    """Walks the gzip members of a file through one read buffer."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.held, self.at = file, b"", 0

    def left(self) -> int:
        """The number of unread bytes in the buffer, after a fresh read when few are left."""
        if len(self.held) - self.at < 1 << 16:
            self.held, self.at = self.held[self.at :] + self.file.read(_READ_BYTES), 0
        return len(self.held) - self.at

    def skip(self, count: int) -> None:
        beyond = self.at + count - len(self.held)
        if beyond > 0:
            self.file.seek(self.file.tell() + beyond)
            self.held, self.at = b"", 0
        else:
            self.at += count

    def records(self, wanted) -> Iterator[tuple[dict, bytes | None]]:
        """Headers and block of each record; the block is decoded only if ``wanted`` accepts the headers."""
        while self.left():
            start = self.held[self.at : self.at + 24]
            length = struct.unpack("<I", start[16:20])[0] if start[3] & 4 and start[12:14] == b"sl" else None
            inflater, plain, used = zlib.decompressobj(31), b"", 0
            while b"\r\n\r\n" not in plain and not inflater.eof:
                if used == len(self.held) - self.at:
                    self.held += self.file.read(_READ_BYTES)
                chunk = self.held[self.at + used : self.at + used + 4096]
                if not chunk:
                    raise ValueError("the archive ends inside a record")
                plain += inflater.decompress(chunk)
                used += len(chunk)
            head, _, block = plain.partition(b"\r\n\r\n")
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
            keep = wanted(headers)
            if keep or length is None:
                parts = [block]
                while not inflater.eof:
                    if used == len(self.held) - self.at:
                        self.held += self.file.read(_READ_BYTES)
                    chunk = self.held[self.at + used : self.at + used + (1 << 16)]
                    if not chunk:
                        raise ValueError("the archive ends inside a record")
                    parts.append(inflater.decompress(chunk))
                    used += len(chunk)
                length, block = used - len(inflater.unused_data), b"".join(parts)
            self.skip(length)
            yield headers, block[: int(headers.get("content-length", 0))] if keep else None


class WarcReader(DataSourceReader):
    """Reads ``*.warc.gz`` files of a folder, one partition each."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.accepted = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            header = _HEADERS.get(f.attribute[0]) if isinstance(f, EqualTo | In) else None
            if header and header != "X-Payload-Length":
                self.accepted.append((header.lower(), {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, folder = _opened(self.path)
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [InputPartition(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc.gz")] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        rows, size = [], 0
        passes = lambda headers: all(headers.get(name) in values for name, values in self.accepted)
        with _opened(self.path)[0].open_input_file(partition.value) as file:
            for headers, block in _Archive(file).records(lambda headers: self.payload and headers.get("warc-type") != "revisit" and passes(headers)):
                if passes(headers):
                    values = {column: headers.get(header.lower()) for column, header in _HEADERS.items()}
                    values["payload_bytes"] = int(values["payload_bytes"]) if values["payload_bytes"] else None
                    rows.append(values | {"payload": None if block is None else block.partition(b"\r\n\r\n")[2]})
                    size += 500 + len(block or b"")
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = dict.fromkeys(_HEADERS, pa.string()) | {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))


class WarcDataSource(DataSource):
    """``format("warc")``: options ``path`` (a folder) and ``payload`` ("false" reads headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session, with filters pushed down to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """WARC records of pages (``page_id``, ``url``, ``html``), with the columns of ``SCHEMA``.

    Of pages with equal content of at least ``revisit_bytes`` bytes, the one with the largest id carries it and the others refer to it.
    A null html counts as empty.  Other columns are ignored.  Rows that repeat the largest id all carry the content.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    repeated = captured.where(F.col("size") >= revisit_bytes).groupBy("digest", "size").agg(
        F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return captured.join(repeated, ["digest", "size"], "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(revisits, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.col("size").alias("payload_bytes"),
        F.when(revisits, name(F.col("first"))).alias("refers_to"), F.when(~revisits, F.col("payload")).alias("payload"))


def build_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report what the archives hold, with lengths and digests taken from the payloads read back."""
    register(spark)
    path = f"{checkpoint_root(spark)}/llm/pages-{uuid.uuid4().hex}"
    page_records(table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).cast("long")
    return read.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
