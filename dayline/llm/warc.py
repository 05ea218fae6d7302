"""WARC archives: writing pages, making records seekable, reading them back.

Some tools compress a whole archive as one gzip stream. To reach a record one
must then inflate all before it. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, as the format recommends, and
notes where each member lies. Archives travel as rows with the file's bytes, as
Spark's ``binaryFile`` source gives them.

Pages with equal payloads are stored once. The page with the largest id is the
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.llm.scratch import stored

_GZIP = 16 + zlib.MAX_WBITS
_END = b"\r\n\r\n"
_CHUNK = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes, payload_bytes: int, digest: str, refers_to: int | None) -> bytes:
    """One record; ``digest`` is the payload's SHA-1 in hex. A revisit keeps the HTTP head with the payload's length, not the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode() + (b"" if revisit else payload)
    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", _DATE),
              ("WARC-Target-URI", "".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{base32}"),
              *([("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _PROFILE)] if revisit else []),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode() + b"\r\n" + block + _END


def headers(head: bytes) -> dict[str, str]:
    """The fields of a record's or HTTP message's head, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def records(data: bytes) -> Iterator[bytes]:
    """The records of an archive in one or many gzip members, inflated piece by piece."""
    held, inflate, left = bytearray(), zlib.decompressobj(_GZIP), memoryview(data)
    size = None
    while True:
        if size is None and (end := held.find(_END)) >= 0:
            size = end + len(_END) + int(headers(bytes(held[:end]))["content-length"]) + len(_END)
        if size is not None and len(held) >= size:
            yield bytes(held[:size])
            del held[:size]
            size = None
            continue
        if inflate.unconsumed_tail:
            held += inflate.decompress(inflate.unconsumed_tail, _CHUNK)
        elif inflate.eof and inflate.unused_data:
            rest, inflate = inflate.unused_data, zlib.decompressobj(_GZIP)
            held += inflate.decompress(rest, _CHUNK)
        elif left:
            piece, left = left[:_CHUNK], left[_CHUNK:]
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
            held += inflate.decompress(piece, _CHUNK)
        elif held:
            raise ValueError(f"archive ends within a record, {len(held)} bytes after the last whole one")
        else:
            return


def split_members(data: bytes, level: int = 6) -> tuple[bytes, list[tuple[int, int]]]:
    """The archive with one gzip member per record, and (offset, length) of each."""
    out, index = bytearray(), []
    for record in records(data):
        pack = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
        member = pack.compress(record) + pack.flush()
        index.append((len(out), len(member)))
        out += member
    return bytes(out), index


def write_archives(pages: DataFrame, archive_bytes: int = 8 << 20) -> DataFrame:
    """``(content)``: archives of ``pages``, each one gzip stream of about ``archive_bytes`` before compression.

    ``pages`` has page_id, url, payload (binary), payload_bytes, digest and refers_to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, out, size = zlib.compressobj(1, zlib.DEFLATED, _GZIP), bytearray(), 0
        for batch in batches:
            for start in range(0, len(batch), 64):
                for row in batch.slice(start, 64).to_pylist():
                    record = warc_record(**row)
                    out += pack.compress(record)
                    size += len(record)
                    if size >= archive_bytes:
                        yield pa.RecordBatch.from_pydict({"content": [bytes(out + pack.flush())]})
                        pack, out, size = zlib.compressobj(1, zlib.DEFLATED, _GZIP), bytearray(), 0
        if size:
            yield pa.RecordBatch.from_pydict({"content": [bytes(out + pack.flush())]})

    columns = ["page_id", "url", "payload", "payload_bytes", "digest", "refers_to"]
    return pages.select(*columns).mapInArrow(run, "content binary")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """``archives`` with ``content`` rewritten to one gzip member per record, and ``members``,
    the offset and length of each: the sidecar index."""
    at = archives.columns.index("content")
    kept = archives.drop("members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("offset", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                content, index = split_members(part.column(at)[0].as_py())
                members = pa.array([[{"offset": a, "length": b} for a, b in index]], kind)
                yield pa.RecordBatch.from_arrays([*part.set_column(at, "content", pa.array([content])).columns, members],
                                                 names=[*part.schema.names, "members"])

    schema = kept.withColumn("members", F.lit(None).cast("array<struct<offset:bigint,length:bigint>>")).schema
    return kept.mapInArrow(run, schema)


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each member read by its place in the index.

    ``(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload)``; a
    revisit has no payload of its own, and its digest and length are those it
    states. Those of other records are taken from the payload; it is an error if
    the headers differ.
    """
    def number(text: str | None) -> int | None:
        return int(text.strip("<>").rpartition(":")[2]) if text else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, members in zip(batch.column(0), batch.column(1), strict=True):
                data, rows = memoryview(content.as_buffer()), []
                for member in members.as_py():
                    record = zlib.decompress(data[member["offset"]:member["offset"] + member["length"]], _GZIP)
                    head, _, rest = record.partition(_END)
                    http, _, body = rest[:-len(_END)].partition(_END)
                    warc, revisit = headers(head), b"WARC-Type: revisit" in head
                    digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(headers(http)["content-length"])
                    if not revisit:
                        stated, digest, size = (digest, size), base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
                        if stated != (digest, size):
                            raise ValueError(f"payload of {warc['warc-record-id']} is damaged: SHA-1 {digest} and {size} bytes, but its headers say {stated}")
                    rows.append((number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], number(warc.get("warc-refers-to")),
                                 digest, size, None if revisit else body))
                    if len(rows) == 256:
                        yield _records(rows)
                        rows = []
                if rows:
                    yield _records(rows)

    return archives.select("content", "members").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = ("page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def archive_pages(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Normalised archives of ``pages`` (page_id, url, html), as :func:`read_records` reads them.

    The payload is the html in UTF-8, empty where it is null. Payloads of fewer
    than ``least_revisit_bytes`` bytes are always stored. Rows without a page_id
    are left out; a repeated row gives a repeated record; an empty table gives
    no archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    stamped = (pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
               .withColumns({"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}))
    last = stored(stamped.groupBy("digest").agg(F.max("page_id").alias("last")), "last")
    original = (F.col("page_id") == F.col("last")) | (F.col("payload_bytes") < least_revisit_bytes)
    linked = stamped.join(last, "digest").withColumn("refers_to", F.when(~original, F.col("last")))
    return stored(normalise_archives(stored(write_archives(linked), "archives")), "normalised")


def archived_records(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """The records of ``pages`` as read back from their archives."""
    return read_records(archive_pages(pages, least_revisit_bytes)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
