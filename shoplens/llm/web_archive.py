"""WARC archives: one gzip member for each record, written and read record by record."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from shoplens.session import enable_checkpoints

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 18
_GZIP = 31
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, also of one like file:/folder."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member.  A revisit holds the HTTP header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, one at a time."""
    unpack, parts = zlib.decompressobj(_GZIP), []
    while data := stream.read(CHUNK):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(_GZIP), []
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block, checked against length and digests."""
    head, found, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = int(fields.get("content-length", -1))
    if not found or not first.startswith("WARC/") or size < 0 or rest[size:] != b"\r\n\r\n":
        raise ValueError("not a WARC record of the stated length")
    block = rest[:size]
    checks = [("warc-block-digest", block)]
    if fields["warc-type"] == "response":
        checks.append(("warc-payload-digest", block.partition(b"\r\n\r\n")[2]))
    for name, content in checks:
        if name in fields and fields[name] != f"sha256:{hashlib.sha256(content).hexdigest()}":
            raise ValueError(f"{name} of {fields.get('warc-record-id')} does not fit")
    return fields, block


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = record_bytes(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [count], "n_bytes": [size]})
        if out is not None:
            out.close()
            yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [count], "n_bytes": [size]})

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, unique; url; html, null: empty) as WARC archives.

    Of pages with equal content of at least MIN_REVISIT_BYTES, the one with the smallest
    page_id becomes a response and the others revisits of it.  `folder` is a URI that all
    executors can write to.  Returns archive, n_records and n_bytes for each archive: a task
    that runs again writes new files, and only files in this list are part of the result.
    """
    enable_checkpoints(pages.sparkSession)
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    content = F.coalesce("html", F.lit(""))
    thin = pages.select("page_id", F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size")).where(
        F.col("size") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = thin.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = thin.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
            .mapInArrow(_write(folder, date), "archive string, n_records long, n_bytes long").checkpoint())


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["archive"]:
            store, path = open_store(archive.as_py())
            rows = []
            with store.open_input_stream(path, compression=None) as stream:
                for fields, block in map(parse_record, members(stream)):
                    http = block.partition(b"\r\n\r\n")[0].decode().lower()
                    rows.append({"page_id": _page(fields["warc-record-id"]), "url": fields["warc-target-uri"],
                                 "payload_bytes": int(re.search(r"content-length: *([0-9]+)", http)[1]),
                                 "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
                                 "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to"))})
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _ROW)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, _ROW)


_ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives listed in column `archive`, read in sequence and verified:
    page_id, url, payload_bytes, payload_digest, record_type and refers_to.  Size and digest
    of a revisit are those of the full payload.  A damaged record raises an error."""
    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long")
