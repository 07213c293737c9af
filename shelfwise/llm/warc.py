"""Web pages to and from WARC archives: one gzip member per record.

Writing goes through Spark's text writer, so archives are committed like any
other Spark output: a lost executor leaves no half-written file, and any file
system that Spark can write works. The writer ends every row with a fixed
separator. A gzip member ends with its content's length in four bytes, lowest
first; records are kept below 16 MiB, so the last byte is always zero, and that
zero is the separator. The files are therefore plain sequences of gzip members.
Longer payloads are split into continuation records, as the format provides.
Records are handed to the writer in packs of a few MB and a file takes a fixed
number of packs, so archives are bounded by bytes, however large the pages are.

Reading is sequential: each member is inflated piece by piece, the record's
head is parsed, its block is framed by Content-Length, and the digests are
checked against the bytes that were read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, new_work_dir

SEGMENT_BYTES = 15 << 20
PIECE = 1 << 16
PACK_BYTES = 4 << 20
PACKS_PER_FILE = 16
SEPARATOR = "\x00"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return ("\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n").encode()


def _member(fields: dict[str, object], block: bytes) -> bytes:
    head = _head(fields | {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Length": len(block)})
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def record_members(page_id: int | None, url: str | None, payload: bytes, revisit: bool = False,
                   refers_to: int | None = None, segment_bytes: int = SEGMENT_BYTES) -> bytes:
    """The gzip members of one page's record: a response, or a revisit without the payload itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"page:{page_id}:{url}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to if revisit else None,
    }
    block = http if revisit else http + payload
    if len(block) <= segment_bytes:
        return _member(fields, block)
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    members = [_member(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        members.append(_member({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}:{n}').urn}>",
            "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": n, "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part))
    return b"".join(members)


def _inflate(archive: memoryview) -> Iterator[bytes]:
    """The content of each gzip member in turn, inflated piece by piece."""
    at = 0
    while at < len(archive):
        unpacker, content = zlib.decompressobj(31), bytearray()
        while not unpacker.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            piece = archive[at:at + PIECE]
            content += unpacker.decompress(piece)
            at += len(piece) - len(unpacker.unused_data)
        yield bytes(content)


def _frame(member: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields and its block, framed by Content-Length and checked against its digest."""
    head, found, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('warc-record-id')}: the block does not have its stated length")
    block = rest[:size]
    digest = fields.get("warc-block-digest")
    if digest and digest != f"sha1:{sha1_base32(block)}":
        raise ValueError(f"{fields.get('warc-record-id')}: the block does not match its digest")
    return fields, block


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record of an archive in order: fields by lower-case name, and the whole block.

    Continuation records are joined to the record they belong to. A damaged
    record raises ``ValueError``.
    """
    record = None
    for member in _inflate(memoryview(archive)):
        fields, block = _frame(member)
        if fields["warc-type"] == "continuation":
            record[1].append(block)
            continue
        if record:
            yield record[0], b"".join(record[1])
        record = fields, [block]
    if record:
        yield record[0], b"".join(record[1])


def _page(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = int(re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)[1])
    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != stated or sha1_base32(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("page-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": number("refers-to-page-id"), "payload_bytes": stated, "payload_digest": digest,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, pack_bytes: int = PACK_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) into new archives under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest page_id keeps the payload and the others become
    revisits of it; of repeated rows with that id, one keeps it. A null html
    is an empty payload, a null page_id counts as the smallest, and a null url
    is left out. An empty table gives a folder without records. A file holds
    at most ``PACKS_PER_FILE`` packs, each of less than ``pack_bytes`` bytes
    and one more page.
    """
    payload = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    rows = pages.select(pages["page_id"].cast("bigint").alias("page_id"), pages["url"].alias("url"),
                        payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    equal = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest", "page_id", "url").agg(
        F.count(F.lit(1)).alias("n"))
    shared = equal.groupBy("digest").agg(F.max(F.struct("page_id", "url", "n")).alias("keeper"), F.sum("n").alias("all"))
    shared = cut_lineage(shared.where(F.col("all") > 1).select("digest", "keeper"))
    joined = rows.join(shared, "digest", "left")
    keeps = F.col("page_id").eqNullSafe(F.col("keeper.page_id")) & F.col("url").eqNullSafe(F.col("keeper.url"))
    revisit = F.col("keeper").isNotNull() & ~keeps
    records = joined.where(revisit | F.col("keeper").isNull() | (F.col("keeper.n") == 1)).select(
        "page_id", "url", "payload", revisit.alias("revisit"), F.col("keeper.page_id").alias("refers_to"))
    repeated = shared.where("keeper.n > 1")
    if not repeated.isEmpty():
        # The keeper itself is a repeated row: one of its rows is the response, the rest revisit it.
        one = rows.join(repeated, "digest").where(keeps).groupBy("digest").agg(
            F.any_value("payload").alias("payload"), F.any_value("keeper").alias("keeper"))
        copies = one.select("payload", "keeper", F.explode(F.sequence(F.lit(1), F.col("keeper.n"))).alias("copy"))
        records = records.union(copies.select(
            "keeper.page_id", "keeper.url", "payload", F.col("copy") > 1, F.col("keeper.page_id")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = bytearray()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([bytes(pack[:-1])], pa.binary())], ["value"])

        for batch in batches:
            for at in range(batch.num_rows):
                pack += record_members(**batch.slice(at, 1).to_pylist()[0])
                if len(pack) >= pack_bytes:
                    yield row()
                    pack.clear()
        if pack:
            yield row()

    records = records.mapInArrow(members, "value binary")
    records.select(F.col("value").cast("string")).write.options(
        lineSep=SEPARATOR, encoding="ISO-8859-1", maxRecordsPerFile=PACKS_PER_FILE).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of all archives in ``folder``, one row per record, with the payload of responses."""
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in read_records(archive.as_buffer()):
                    rows.append(_page(*record))
                    size += len(record[1])
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(pages, RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared work folder and read every record back."""
    folder = new_work_dir(pages.sparkSession, "warc")
    write_archives(pages, f"{folder}/archives")
    return read_archives(pages.sparkSession, f"{folder}/archives")
