"""Write pages as WARC archives and read archives, damaged ones too.

Pages with equal payloads are stored once: the one with the smallest id as a
response, the others as revisits of it. Every record is a gzip member of its own.
The reader checks each record and, where one fails, looks for the next place at
which a valid member or version line begins, goes on from there, and logs the
bytes it left out.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, scratch_path
from .tables import written

ARCHIVE_BYTES = 64_000_000
DATE = "2026-01-01T00:00:00Z"
_STEP = 1 << 20
_HEADER_STEP = 1 << 16
_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_ID = "urn:page:"

ARCHIVES_SCHEMA = "path string, bytes long, records long"
RECORDS_SCHEMA = ("path string, offset long, length long, record_type string, record_id string, refers_to_id string, uri string, "
                  "payload binary, payload_bytes long, payload_digest string, gap string")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to_id: str | None = None, date: str = DATE) -> bytes:
    """One WARC record, as a revisit without its payload if ``refers_to_id`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to_id else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to_id else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", uri) if uri else None, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "WARC-Refers-To": f"<{refers_to_id}>" if refers_to_id else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to_id else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match("file:|/", path):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` (``record_id``, ``refers_to_id``, ``uri``, ``payload``)
    as gzipped archives under ``folder``, a path that all executors reach, and
    return the archives: ``path``, ``bytes``, ``records``.

    An attempt that is repeated writes new files; only those of the attempt that
    counted are in the result.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, size, count, done = None, "", 0, 0, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "uri", "payload", "refers_to_id"))):
                if out is None:
                    name, size, count = posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz"), 0, 0
                    out = store.open_output_stream(name, compression=None)
                record_id, uri, payload, refers_to = (v.as_py() for v in row)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = pack.compress(record_bytes(record_id, uri, payload or b"", refers_to)) + pack.flush()
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= archive_bytes:
                    out.close()
                    done.append((name, size, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, size, count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([posixpath.join(folder, posixpath.basename(n)) for n, _, _ in done], pa.string()),
             pa.array([s for _, s, _ in done], pa.int64()), pa.array([c for _, _, c in done], pa.int64())], names=["path", "bytes", "records"])

    return written(records.select("record_id", "uri", "payload", "refers_to_id").mapInArrow(write, ARCHIVES_SCHEMA), "archives")


@dataclass
class Record:
    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    gap: str | None = None  # why the bytes from offset on were left out; None for a record


class ArchiveReader:
    """The records of one archive, gzipped by record or plain, and its gaps.

    ``source`` has ``size()`` and ``read_at(length, offset)``. One record is held
    at a time.
    """

    def __init__(self, source):
        self._source, self._size = source, source.size()

    def _read(self, offset: int, length: int) -> bytes:
        return self._source.read_at(min(length, self._size - offset), offset) if offset < self._size else b""

    def __iter__(self) -> Iterator[Record]:
        at = 0
        while at < self._size:
            try:
                record = self._record(at)
            except (ValueError, zlib.error) as why:
                end = self._next_start(at + 1)
                yield Record(at, end - at, gap=str(why) or type(why).__name__)
                at = end
                continue
            if record is not None:
                yield record
                at += record.length
            else:
                break

    def _record(self, at: int) -> Record | None:
        head = self._read(at, len(_VERSION))
        if head.startswith(_MEMBER):
            data, length = self._member(at)
            headers, start = self._headers(data)
            end = start + int(headers["content-length"])
            if len(data) < end or data[end:].strip(b"\r\n"):
                raise ValueError("content length doesn't match")
            return self._checked(Record(at, length, headers, data[start:end]))
        if head == _VERSION:
            headers, start = self._headers(self._head(at))
            size = int(headers["content-length"])
            if size < 0 or at + start + size > self._size:
                raise ValueError("record is cut off")
            length = start + size
            if self._read(at + length, 4) != b"\r\n\r\n":
                raise ValueError("record doesn't end where it should")
            return self._checked(Record(at, length + 4, headers, self._read(at + start, size)))
        raise ValueError("neither a gzip member nor a version line")

    def _head(self, at: int) -> bytes:
        """The bytes from ``at`` on, as many as hold the header's end."""
        length = _HEADER_STEP
        while b"\r\n\r\n" not in (data := self._read(at, length)) and len(data) == length:
            length *= 2
        return data

    def _member(self, at: int) -> tuple[bytes, int]:
        """The content and length of the gzip member at ``at``; zlib checks its CRC."""
        unpack, parts, end = zlib.decompressobj(31), [], at
        while not unpack.eof:
            chunk = self._read(end, _STEP)
            if not chunk:
                raise ValueError("gzip member is cut off")
            parts.append(unpack.decompress(chunk))
            end += len(chunk)
        return b"".join(parts), end - len(unpack.unused_data) - at

    @staticmethod
    def _headers(data: bytes) -> tuple[dict[str, str], int]:
        end = data.find(b"\r\n\r\n")
        if not data.startswith(_VERSION) or end < 0:
            raise ValueError("no WARC header")
        pairs = (line.split(":", 1) for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
        headers = {k.strip().lower(): v.strip() for k, v in pairs}
        if not headers.get("content-length", "").isdigit():
            raise ValueError("no content length")
        return headers, end + 4

    @staticmethod
    def _checked(record: Record) -> Record:
        stated = record.headers.get("warc-block-digest", "")
        if stated.startswith("sha1:") and stated[5:] != digest(record.block):
            raise ValueError("block digest doesn't match")
        return record

    def _next_start(self, at: int) -> int:
        """The next offset at which a member that holds a WARC record, or a version line, begins."""
        while at < self._size:
            window = self._read(at, _STEP + len(_VERSION))
            for found in re.finditer(re.escape(_MEMBER) + b"|" + re.escape(_VERSION), window):
                start = at + found.start()
                if found[0] == _VERSION:
                    return start
                try:
                    if zlib.decompressobj(31).decompress(self._read(start, 4096), len(_VERSION)) == _VERSION:
                        return start
                except zlib.error:
                    pass
            at += _STEP
        return self._size


def _payload(record: Record) -> bytes:
    """What follows the HTTP header of a block."""
    return record.block.partition(b"\r\n\r\n")[2]


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for every record and every gap of the archives at ``path``.

    A revisit has no payload; its length and digest are those its headers state.
    ``gap`` is null for records and otherwise says why the bytes were left out.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
                            ("record_id", pa.string()), ("refers_to_id", pa.string()), ("uri", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("gap", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _store(path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for r in ArchiveReader(source):
                        h, kind = r.headers, r.headers.get("warc-type")
                        payload = _payload(r) if kind == "response" else None
                        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", r.block) if kind == "revisit" else None
                        size = len(payload) if payload is not None else int(length[1]) if length else None
                        own = digest(payload) if payload is not None else h.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        rows.append((path, r.offset, r.length, kind, h.get("warc-record-id", "").strip("<>") or None,
                                     h.get("warc-refers-to", "").strip("<>") or None, h.get("warc-target-uri"), payload, size, own, r.gap))
                        held += len(r.block)
                        if held > 8 * _STEP:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in rows], schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in rows], schema)

    return archives.select("path").mapInArrow(read, RECORDS_SCHEMA)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) under ``folder`` and return the archives.

    A null html is an empty payload. Of pages with equal payloads the smallest id
    is stored; without any id all are. Rows that repeat an id are all stored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("uri"),
                        F.coalesce(F.encode(F.col("html").cast("string"), "utf-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("same", F.sha1("payload"))
    first = rows.groupBy("same").agg(F.min("page_id").alias("first_id"))
    name = lambda c: F.concat(F.lit(_ID), F.col(c).cast("string"))
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull()), name("first_id"))
    return write_archives(rows.join(first, "same").select(
        F.coalesce(name("page_id"), F.lit(_ID)).alias("record_id"), "uri", "payload", refers.alias("refers_to_id")), folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in freshly written archives tells it."""
    records = read_archives(archive_pages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))).where("gap is null")
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(_ID) + 1}) as long)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to_id").alias("refers_to"))
