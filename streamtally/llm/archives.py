"""Web archives: pages written as WARC files, and the files read back.

An archive is a row of gzip members, one for each record, so a reader can start at any
record and a damaged one spoils no other. A page is a ``response`` record that holds its
full body. Of pages with equal bodies only one is stored; the others are ``revisit``
records, which name it and repeat its digest.

The reader goes through a file in one pass. It unpacks a member bit by bit, takes as many
bytes as the record's ``Content-Length`` says, and compares the body with its digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamtally.llm.storage import keep
from streamtally.session import new_run_folder
from streamtally.sources.filesystems import filesystem_of

#: A new file is begun once one has so many bytes, the size usual for web archives.
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 18
RECORD = """page_id string, url string, record_type string, refers_to string, payload_bytes bigint,
            payload_digest string, payload binary, intact boolean"""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<{uuid.UUID(bytes=hashlib.md5(f'{page_id} {digest}'.encode()).digest(), version=3).urn}>"


def _header(value: str) -> str:
    """``value`` without the characters that would end or break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A page as a WARC record. With ``refers_to`` it revisits that page, which has the same payload."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _header(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Page-ID": None if page_id is None else _header(page_id),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to, digest),
            "Refers-To-Page-ID": _header(refers_to),
        }
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class ArchiveReader:
    """The records of a WARC file, packed as one gzip member each, as ``(fields, block)``.

    Only one record is held at a time. A file that ends within a record raises ``EOFError``.
    """

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.packed = b""

    def _member(self) -> Iterator[bytes]:
        """The unpacked bytes of the next member, piece by piece."""
        unpack = zlib.decompressobj(wbits=31)
        while not unpack.eof:
            self.packed = self.packed or self.stream.read(READ_BYTES)
            if not self.packed:
                raise EOFError("the archive ends within a record")
            piece = unpack.decompress(self.packed)
            self.packed = unpack.unused_data
            yield piece

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        while self.packed or (more := self.stream.read(READ_BYTES)):
            self.packed = self.packed or more
            pieces, head = self._member(), b""
            while b"\r\n\r\n" not in head:
                head += next(pieces, b"") or _cut_short(pieces)
            head, _, start = head.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            rest = b"".join([start, *pieces])
            size = int(fields["content-length"])
            if len(rest) != size + 4:
                raise ValueError(f"record {fields.get('warc-record-id')} has {len(rest) - 4} bytes, not {size}")
            yield fields, rest[:size]


def _cut_short(pieces: Iterator[bytes]) -> bytes:
    for piece in pieces:
        if piece:
            return piece
    raise ValueError("a record has no end of its header")


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(id, digest, refers_to)`` of the pages that repeat the payload of a page with a larger id.

    Only ids and digests are compared, so a payload that a third of all pages share moves no page.
    """
    seen = pages.where(F.length("payload") >= least_bytes).select("id", F.sha1("payload").alias("digest")).distinct()
    seen = keep(seen, "page-digests")
    largest = seen.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    return seen.join(largest, "digest").where("not id <=> refers_to").select("id", "digest", "refers_to")


def write_archives(pages: DataFrame, path: str | None = None, least_bytes: int = 0, date: dt.datetime | None = None,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files below ``path`` and return the table of these
    files (``file, records, bytes``), which is all that readers should open.

    Null html is an empty body. Of equal bodies of ``least_bytes`` or more, the page with the largest
    id is stored and the others revisit it; rows that repeat this very page are stored again. Rows
    without an id are written, and revisit a page with an id if there is one. ``date`` is the time of
    the visit, now by default. An empty table gives an empty one. Tasks name their files anew each
    time they run, and only those of finished tasks are returned, so a lost executor leaves no half a
    file in the table.
    """
    root = path or new_run_folder(pages.sparkSession, "archives")
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    again = _revisits(rows, least_bytes).withColumnsRenamed({"id": "again_id", "digest": "again_digest"})
    again = keep(again, "page-revisits")
    same = F.col("id").eqNullSafe(F.col("again_id")) & (F.sha1("payload") == F.col("again_digest"))
    told = rows.join(again, same, "left").select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    schema = pages.sparkSession.createDataFrame([], "file string, records bigint, bytes bigint").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = filesystem_of(root)
        store.create_dir(folder, recursive=True)
        out, name, records = None, "", 0

        def done() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"file": f"{root}/{name}", "records": records, "bytes": size}], to_arrow_schema(schema))

        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                if out is None:
                    name, records = f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                pack = zlib.compressobj(wbits=31)
                out.write(pack.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), when)) + pack.flush())
                records += 1
                if out.tell() >= file_bytes:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return keep(told.mapInArrow(run, schema), "archive-files")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in the column ``file`` of ``files``, a row each.

    ``payload_bytes`` and ``payload_digest`` are those of the full body, also for revisits, whose
    ``payload`` is null. ``intact`` says whether the bytes read give the digest in the record; a
    file cut short raises an error. Without ``payloads`` bodies are checked but not returned.
    """
    schema = files.sparkSession.createDataFrame([], RECORD).schema

    def row(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        checked, stated = (block, "warc-block-digest") if revisit else (payload, "warc-payload-digest")
        size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1]) if revisit else len(payload)
        return {
            "page_id": fields.get("page-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": fields.get("refers-to-page-id"), "payload_bytes": size,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload if payloads and not revisit else None,
            "intact": f"sha1:{payload_digest(checked)}" == fields[stated],
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, path = filesystem_of(file)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for fields, block in ArchiveReader(stream):
                        rows.append(row(fields, block))
                        size += len(block) if payloads else 100
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, types)

    names = files.select("file")
    return names.repartitionByRange(max(1, names.count()), "file").mapInArrow(run, schema)  # a task for each file
