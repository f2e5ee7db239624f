"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans one partition for each
group of files. Predicates on the record type and other headers are pushed
down: a record's headers are parsed first, and the rest of an unwanted record
isn't decompressed. For this the writer notes each record's compressed
length in its gzip header (field ``sl``); archives without it, and
uncompressed ones, are read as well.

``df.write.format("warc").mode("append").save(folder)`` writes one file for
each task. Only files of tasks that Spark has accepted get their final name.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, WriterCommitMessage,
)

from starhouse.llm.corpus import column, saved
from starhouse.session import run_dir

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 64 << 20
# Repeated payloads whose digests are broadcast (about 60 bytes each).
BROADCAST_ROWS = 200_000


def _line(name: str, value: str | None) -> str:
    """A header line; characters that would end it are percent-encoded."""
    return "" if value is None else f"{name}: " + re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value) + "\r\n"


def build_record(row: dict) -> bytes:
    """A WARC record with an HTTP response as its block. A revisit keeps the
    response's header, which tells the payload's length, and drops the
    payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    head = "WARC/1.1\r\n" + "".join(_line(header, row[name]) for name, header in HEADERS.items())
    head += f"WARC-Profile: {PROFILE}\r\n" * revisit
    head += f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 2) -> bytes:
    """One gzip member that tells its own length."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, 24 + len(body) + 8, len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class _Source:
    """Bytes of one record, decompressed only as far as they are asked for."""

    def __init__(self, file, at: int, size: int):
        self.file, self.at, self.size, self.data = file, at, size, b""
        start = file.read_at(min(24, size - at), at)
        self.packed = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        self.length = None
        if self.packed and len(start) == 24 and start[3] == 4 and start[12:14] == b"sl":
            self.length = struct.unpack("<I", start[16:20])[0]
        self.next = at

    def more(self, wanted: int) -> bool:
        """Fetch more bytes; false at the record's end."""
        if self.packed and self.packed.eof:
            return False
        stop = self.size if self.length is None else self.at + self.length
        chunk = self.file.read_at(min(wanted, stop - self.next), self.next)
        self.next += len(chunk)
        self.data += self.packed.decompress(chunk) if self.packed else chunk
        return bool(chunk)

    def upto(self, end: int) -> bytes:
        while len(self.data) < end and self.more(max(1 << 14, end - len(self.data))):
            pass
        return self.data[:end]

    def end(self, plain_end: int) -> int:
        """Where the next record starts."""
        if self.length is not None:
            return self.at + self.length
        if not self.packed:
            return self.at + plain_end
        while not self.packed.eof and self.more(1 << 20):
            self.data = b""
        return self.next - len(self.packed.unused_data)


def read_records(file, wanted, with_payload: bool):
    """The records of an open archive whose headers ``wanted`` accepts, as
    dictionaries. A response whose payload doesn't have the digest in its
    header is an error."""
    at, size = 0, file.size()
    while at < size:
        source = _Source(file, at, size)
        while (close := source.data.find(b"\r\n\r\n")) < 0 and source.more(1 << 10):
            pass
        if close < 0:
            raise ValueError(f"no WARC record at byte {at}")
        lines = source.data[:close].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length, begin = int(headers["content-length"]), close + 4
        row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
        if wanted(row):
            block = source.upto(begin + length)[begin:]
            payload = block
            if headers.get("content-type", "").startswith("application/http"):
                http, _, payload = block.partition(b"\r\n\r\n")
                if row["record_type"] == "revisit":
                    told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                    row["payload_bytes"], payload = int(told[1]) if told else None, None
            if payload is not None:
                row["payload_bytes"] = len(payload)
                digest = row["payload_digest"] or ""
                if digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"record {row['record_id']} is damaged")
            row["payload"] = payload if with_payload else None
            yield row
        at = source.end(begin + length + 4)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options, self.filters = options, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = None if isinstance(f, IsNotNull) else {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.filters.append((f.attribute[0], values))
            else:
                yield f

    def partitions(self):
        where, root = fs.FileSystem.from_uri(self.options["path"])
        files = [f for f in where.get_file_info(fs.FileSelector(root)) if f.base_name.endswith((".warc", ".warc.gz"))]
        groups, room = [], 0
        for f in sorted(files, key=lambda f: f.base_name):
            if f.size > room or not groups:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [Files(g) for g in groups] or [Files([])]

    def _wanted(self, row: dict) -> bool:
        return all(row[name] is not None and (values is None or row[name] in values) for name, values in self.filters)

    def read(self, partition: Files):
        where, _ = fs.FileSystem.from_uri(self.options["path"])
        with_payload = self.options.get("payload", "true").lower() == "true"
        schema = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        for path in partition.paths:
            with where.open_input_file(path) as file:
                for row in read_records(file, self._wanted, with_payload):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) == 2000 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]
        where, root = fs.FileSystem.from_uri(self.path)
        where.create_dir(root, recursive=True)

    def write(self, iterator):
        where, root = fs.FileSystem.from_uri(self.path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(len(batch)):
                out = out or where.open_output_stream(f"{root}/{name}.part", compression=None)
                out.write(gzip_member(build_record({c: batch.column(c)[i].as_py() for c in (*HEADERS, "payload")})))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages):
        where, root = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m and m.name:
                where.move(f"{root}/{m.name}.part", f"{root}/{m.name}")

    def abort(self, messages):
        """Nothing to undo: files without their final name are never read."""


class WarcDataSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("a WARC folder can only be appended to")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let it push filters
    down into Python data sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def with_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Turn ``(id, uri, payload)`` into records to write. Of records with
    equal payloads of ``min_bytes`` or more, the one with the largest id is
    the response and the others revisit it; smaller ones are all responses.

    Only digests are compared, and only those that recur are joined back, so
    payloads aren't shuffled unless very many of them recur. A NULL payload
    is an empty one. Records without an id are responses and nothing refers
    to them; rows that share the largest id are all responses.
    """
    rows = records.select("id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    large = rows.where(F.length("payload") >= min_bytes) if min_bytes else rows
    repeated = large.groupBy("sha1").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("sha1").alias("same"), "last")
    repeated = saved(repeated, "repeated-payloads")
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    joined = rows.join(repeated, (F.col("sha1") == F.col("same")) & (F.length("payload") >= min_bytes), "left")
    revisit = F.col("id") < F.col("last")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.coalesce(urn("id"), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))).alias("record_id"),
        F.col("uri").cast("string").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha1:"), base32("sha1")).alias("payload_digest"),
        F.when(revisit, urn("last")).alias("refers_to"),
        F.lit(None).cast("long").alias("payload_bytes"),
        "payload",
    )


def base32(hex_column: str):
    """Upper-case base32 of 40 hexadecimal digits: each 5 of them are 20
    bits, and 20 bits are 4 characters."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    groups = [F.conv(F.substring(hex_column, 1 + 5 * g, 5), 16, 10).cast("int") for g in range(8)]
    return F.concat(*(F.substring(letters, F.shiftright(n, s).bitwiseAND(31) + 1, F.lit(1)) for n in groups for s in (15, 10, 5, 0)))


def archived_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to a new WARC archive in the shared checkpoint folder
    and read its responses and revisits back, payloads checked but not
    returned. Columns as in ``SCHEMA``."""
    spark = pages.sparkSession
    register(spark)
    folder = run_dir(spark, "warc")
    records = pages.select(column(id_column).alias("id"), column(url_column).alias("uri"), column(payload_column).alias("payload"))
    with_revisits(records, min_bytes).write.format("warc").mode("append").save(folder)
    archive = spark.read.format("warc").option("payload", "false").load(folder)
    return archive.where(F.col("record_type").isin("response", "revisit"))
