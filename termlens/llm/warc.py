"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own. The reader gives each task a byte
range of a file. It looks for the gzip magic from the start of its range on,
takes a candidate as real once its first bytes decode to a WARC header, and
reads every record that starts inside the range, to its end if that lies
beyond. So no index is needed and no record is read twice or left out.

Archives lie in any store that Arrow's file systems reach. A member stored
uncompressed inside another record's payload (an archive of archives) can be
taken for a record if a range happens to start between the two.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.storage import arrow_store, written

MAGIC = b"\x1f\x8b\x08"
FILE_BYTES = 1 << 30
SPLIT_BYTES = 1 << 25
_READ = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAK = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response, or, with ``refers_to``, a revisit that keeps only the HTTP head."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return b"".join((packer.compress("\r\n".join(head).encode() + _BREAK), packer.compress(block), packer.compress(_BREAK), packer.flush()))


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (record_id, url, payload, refers_to) as archives in ``folder``; (path, length) of each.

    A null payload counts as empty. A task that runs again writes new files;
    only those of the tasks that count are in the returned table.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = arrow_store(folder)
        store.create_dir(base, recursive=True)
        out, name, length = None, "", 0

        def close():
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([length])], names=["path", "length"])

        for batch in batches:
            for record_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, length = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = warc_record(record_id, url, (payload or "").encode(), refers_to, date)
                out.write(member)
                length += len(member)
                if length >= FILE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return written(records.select("record_id", "url", "payload", "refers_to").mapInArrow(run, "path string, length bigint"), "warc-files")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record ``page:<page_id>``; the written files.

    Of rows with equal html the one with the largest page_id is a response and
    the others are revisits that refer to it. Null html counts as empty text. A
    row with null page_id is ``page:``; rows that repeat the largest page_id
    are responses too.
    """
    hashed = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", F.sha1(F.col("payload").cast("binary")))
    repeated = written(hashed.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
                       .select("digest", "last"), "repeated-payloads")
    name = lambda c: F.concat(F.lit("page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return write_warc(hashed.join(repeated, "digest", "left").select(
        name("page_id").alias("record_id"), "url", "payload",
        F.when(F.expr("last IS NOT NULL AND NOT last <=> page_id"), name("last")).alias("refers_to")), folder)


def warc_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of all archives below ``path``; their contents aren't read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.warc.gz")
            .load(path).select("path", "length"))


def _unpacked(source: pa.NativeFile, at: int) -> Iterator[tuple[bytes, int]]:
    """The gzip member at ``at`` piece by piece; with the last piece the position behind the member, before it -1."""
    unpack = zlib.decompressobj(31)
    source.seek(at)
    while True:
        data = source.read(_READ)
        at += len(data)
        while data:
            piece = unpack.decompress(data, 1 << 20)
            data = unpack.unconsumed_tail
            if unpack.eof:
                yield piece, at - len(unpack.unused_data)
                return
            yield piece, -1
        if source.tell() >= source.size():
            raise zlib.error("the member ends early")


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _record(source: pa.NativeFile, at: int, keep_payload: bool) -> tuple[dict, int] | None:
    """The record whose member starts at ``at`` and the position behind it, or None if there is none."""
    pieces, head, behind = _unpacked(source, at), b"", -1
    try:
        while _BREAK not in head and behind < 0:
            piece, behind = next(pieces)
            head += piece
            if not head.startswith(b"WARC/"[:len(head)]):
                return None
    except zlib.error:
        return None
    head, _, body = head.partition(_BREAK)
    fields = _headers(head)
    http = fields.get("content-type", "").startswith("application/http")
    left = int(fields.get("content-length", 0))
    digest, kept, size, inner, complete = hashlib.sha1(), [], 0, b"", True
    try:
        while True:
            body, left = body[:left], left - min(left, len(body))
            if http:
                inner += body
                body = b""
                if _BREAK in inner:
                    inner, _, body = inner.partition(_BREAK)
                    http = False
            digest.update(body)
            size += len(body)
            if keep_payload:
                kept.append(body)
            if behind >= 0:
                break
            body, behind = next(pieces)
    except zlib.error:
        complete = False
    revisit = fields.get("warc-type") == "revisit"
    stated = _headers(inner).get("content-length") if revisit else None
    clean = lambda key: fields[key].strip("<>") if key in fields else None
    return {"record_id": clean("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": clean("warc-refers-to"), "payload_bytes": int(stated) if stated and stated.isdigit() else size,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base64.b32encode(digest.digest()).decode(),
            "complete": complete and not left, "payload": b"".join(kept) if keep_payload else None}, behind


def records_in_range(source: pa.NativeFile, start: int, end: int, keep_payload: bool = False) -> Iterator[tuple[int, dict]]:
    """(position, record) of every record whose first byte lies in [start, end)."""
    at, buffer, base = start, b"", start
    while at < end:
        if not base <= at <= base + len(buffer) - len(MAGIC):
            source.seek(at)
            base, buffer = at, source.read(_READ)
            if len(buffer) < len(MAGIC):
                return
        found = buffer.find(MAGIC, at - base)
        if found < 0:
            at = base + len(buffer) - len(MAGIC) + 1
            if base + len(buffer) >= source.size():
                return
            continue
        at = base + found
        if at >= end:
            return
        record = _record(source, at, keep_payload)
        if record is None:
            at += 1
        else:
            yield at, record[0]
            at = record[1] if record[1] > 0 else at + 1


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = False) -> DataFrame:
    """All records of ``files`` (path, length), with path and position; ``payload`` is null unless asked for.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are those of the
    whole payload, which a revisit only states. A record that ends early is
    returned with ``complete`` false; bytes that belong to no record are passed
    over.
    """
    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
    tasks = max(1, min(100_000, ranges.count()))
    schema = ("path string, position bigint, record_id string, record_type string, target_uri string, refers_to string, "
              "payload_bytes bigint, payload_digest string, complete boolean, payload binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                store, path = arrow_store(part["path"])
                with store.open_input_file(path) as source:
                    for at, record in records_in_range(source, part["start"], min(part["length"], part["start"] + split_bytes), with_payload):
                        rows.append({"path": part["path"], "position": at} | record)
                        held += len(record["payload"] or b"") + 500
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[k])
                       for n, k in (x.split(" ") for x in schema.split(", "))])
    return ranges.repartition(tasks).mapInArrow(run, schema)
