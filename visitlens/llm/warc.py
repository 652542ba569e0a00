"""Web pages written to WARC archives and read back.

An archive is a row of gzip members, one for each record, so that a reader can
take records one by one and a broken record doesn't spoil the rest. Each task
writes archives of its own below a shared folder and reports their paths; files
of tasks that were lost or repeated are in no report and so are never read.

Pages with equal payloads are stored once: the others are revisit records that
name the record with the payload.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Shorter payloads are always stored; a revisit record would save nothing.
LEAST_SHARED_BYTES = 1000
#: An archive is closed once it has grown this large.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def record_types(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``digest`` and ``refers_to``, the page whose record holds the payload.

    ``refers_to`` is null for pages that keep their payload: those with the
    largest id among equal payloads, and all with fewer than ``least_bytes``.
    A null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.length("payload") >= least_bytes
    shared = pages.where(large).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages"))
    shared = shared.where("pages > 1").select(F.col("digest").alias("_digest"), "holder")
    joined = pages.join(shared, F.col("digest") == F.col("_digest"), "left")
    refers = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    return joined.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def _headers(first: str, fields: dict[str, str]) -> bytes:
    lines = [first, *(f"{name}: {' '.join(value.split())}" for name, value in fields.items())]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    return int(name.removeprefix("<urn:page:").removesuffix(">") or "0") if name != _name(None) else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit has the HTTP headers of its payload, not the payload."""
    labelled = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": labelled,
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _name(refers_to)}
    head = _headers("WARC/1.1", fields | {"Content-Length": str(len(block))})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``record_types`` rows to archives below ``folder``; returns their ``path``, one row each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, out, size = "", None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                member = record(*row, date)
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    columns = records.select("page_id", "url", "payload", "digest", "refers_to")
    return materialise(columns.mapInArrow(write, "path string"))


def _members(source: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as it is read."""
    unpacker, parts, data = zlib.decompressobj(31), [], source.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        if unpacker.eof:
            yield b"".join(parts)
            data, parts = unpacker.unused_data, []
            unpacker = zlib.decompressobj(31)
            data = data or source.read(READ_BYTES)
        else:
            data = source.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends within a record")


def _split(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows the empty line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, rest


def _verify(data: bytes, labelled: str, what: str) -> str:
    digest = hashlib.sha1(data).digest()
    if labelled != "sha1:" + base64.b32encode(digest).decode():
        raise ValueError(f"the {what} doesn't match its digest")
    return digest.hex()


def read_records(source: BinaryIO) -> Iterator[tuple]:
    """Records of one archive in order, as rows of ``RECORD_SCHEMA``; raises ValueError for damaged ones.

    A revisit's payload is null; its size and digest are those of the payload
    that it refers to.
    """
    for member in _members(source):
        fields, rest = _split(member)
        size = int(fields["content-length"])
        block = rest[:size]
        if len(block) != size or rest[size:] != b"\r\n\r\n":
            raise ValueError("the record's length isn't its Content-Length")
        _verify(block, fields["warc-block-digest"], "block")
        http, payload = _split(block)
        labelled, refers = fields["warc-payload-digest"], fields.get("warc-refers-to")
        if fields["warc-type"] == "revisit":
            payload, digest = None, base64.b32decode(labelled.removeprefix("sha1:")).hex()
        else:
            digest = _verify(payload, labelled, "payload")
        yield (
            _page(fields["warc-record-id"]),
            fields.get("warc-target-uri"),
            payload,
            int(http["content-length"]),
            digest,
            fields["warc-type"],
            None if refers is None else _page(refers),
        )


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives listed in ``path``; without ``payloads`` they are verified but not returned."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
        + [("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for path in given.column("path").to_pylist():
                files, at = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(at, compression=None) as source:
                    for row in read_records(source):
                        rows.append(row if payloads else (*row[:2], None, *row[3:]))
                        size += 500 + len(rows[-1][2] or b"")
                        if size > 8_000_000:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    return paths.select("path").mapInArrow(read, RECORD_SCHEMA)
