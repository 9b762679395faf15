"""Raw mail: exported ``.eml`` folders and MIME decoding.

Spark has no MIME decoder, so decoding is the one step that runs Python on
rows. It runs as ``mapInArrow`` over Arrow batches: each message becomes one
row with all of its top-level parts in an array, which keeps the parts of a
message together and lets body selection run as array expressions with no
shuffle. Python's standard ``email`` package does the parsing.
"""

from __future__ import annotations

import base64
import binascii
import email
import email.errors
import email.header
import email.parser
import email.policy
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_TYPE = T.StructType([
    T.StructField("part_no", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("charset", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])

_ARROW_PART = pa.struct([
    ("part_no", pa.int32()),
    ("content_type", pa.string()),
    ("charset", pa.string()),
    ("text", pa.string()),
    ("error", pa.string()),
])

_ENCODED_WORD = r"=\?[^?\s]+\?[bBqQ]\?[^?]*\?="
_ENCODED_WORDS = re.compile(rf"{_ENCODED_WORD}(?:\s*{_ENCODED_WORD})*")

# The decoder runs in Python workers, which need not have this package
# installed: its functions travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error codes of a part that could not be decoded.
UNKNOWN_CHARSET = "unknown_charset"
BAD_ENCODING = "bad_encoding"


def scan_eml_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.eml`` file below ``root``, at any depth: ``(fetch_id, n_bytes, raw)``.

    ``fetch_id`` is the decimal number before ``.eml`` in the file name, NULL if that isn't a number. Files
    with other extensions are skipped by the reader's glob filter.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.eml")
             .option("recursiveFileLookup", "true")
             .load(root))
    # Spark puts only some 32 small files into a task; starting so many tasks takes longer than reading.
    grouped = files.coalesce(8 * spark.sparkContext.defaultParallelism)

    def place(path):  # file:/x and file:///x are one
        return F.regexp_replace(path, "^([a-zA-Z][a-zA-Z0-9+.-]*):/+", "$1:/")

    fetch_id = F.regexp_extract("path", r"/([0-9]+)\.eml$", 1).try_cast("bigint").alias("fetch_id")
    # The reader lists empty files but returns no row for them.
    listed = spark.createDataFrame([(path,) for path in files.inputFiles()], "path STRING")
    empty = listed.join(grouped.select(place("_metadata.file_path").alias("_read")), place("path") == F.col("_read"), "left_anti")
    return grouped.select(fetch_id, F.col("length").cast("bigint").alias("n_bytes"), F.col("content").alias("raw")).unionByName(
        empty.select(fetch_id, F.lit(0).cast("bigint").alias("n_bytes"), F.lit("").cast("binary").alias("raw")))


def _decode_base64(data: bytes) -> bytes | None:
    """Strict base64: None when a character is outside the alphabet or the data is truncated."""
    joined = b"".join(data.splitlines())
    if len(joined) % 4:
        return None
    try:
        return base64.b64decode(joined, validate=True)
    except (binascii.Error, ValueError):
        return None


def _charset_known(charset: str) -> bool:
    """Whether ``charset`` names a text encoding that Python has."""
    try:
        b"a".decode(charset, "replace")
        return True
    except (LookupError, ValueError):
        return False


def decode_part(part, replacement_charset: str | None = None) -> tuple[str | None, str | None]:
    """Decoded text and error of one ``text/*`` part; unknown charsets are read as ``replacement_charset`` if given."""
    charset = part.get_content_charset() or "us-ascii"
    if not _charset_known(charset):
        if replacement_charset is None:
            return None, UNKNOWN_CHARSET
        charset = replacement_charset
    cte = str(part.get("content-transfer-encoding", "")).strip().lower()
    if cte == "base64":
        raw = part.get_payload(decode=False)
        if isinstance(raw, str):
            if not raw.isascii():  # 8-bit bytes are outside the alphabet
                return None, BAD_ENCODING
            raw = raw.encode("ascii")
        payload = _decode_base64(raw or b"")
        if payload is None:
            return None, BAD_ENCODING
    else:
        payload = part.get_payload(decode=True) or b""
    return payload.decode(charset, errors="replace"), None


def parse_message(raw: bytes, replacement_charset: str | None = None) -> tuple[bool, list[dict]]:
    """Top-level parts of one message; nested multiparts and attached messages stay one unopened part."""
    msg = email.message_from_bytes(raw, policy=email.policy.compat32)
    if any(isinstance(d, email.errors.CloseBoundaryNotFoundDefect) for d in msg.defects):
        # Closed here, so that a last line end stays with the last part.
        closing = f"\n--{msg.get_boundary()}--\n".encode("utf-8", "surrogateescape")
        msg = email.message_from_bytes(raw + closing, policy=email.policy.compat32)
    multipart = msg.is_multipart() and msg.get_content_maintype() == "multipart"
    parts = msg.get_payload() if multipart else [msg]
    out = []
    for i, part in enumerate(parts):
        if isinstance(part, str):
            continue
        ctype = part.get_content_type().lower()
        charset = part.get_content_charset()
        text, error = (None, None)
        if ctype.startswith("text/"):
            try:
                text, error = decode_part(part, replacement_charset)
            except (LookupError, UnicodeError, ValueError):
                text, error = None, UNKNOWN_CHARSET
        out.append({"part_no": len(out), "content_type": ctype,
                    "charset": charset.lower() if charset else None, "text": text, "error": error})
    return multipart, out


def _slices(batches: Iterator[pa.RecordBatch], raw_col: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``most_bytes`` of messages, as decoding takes many times their size in memory."""
    for batch in batches:
        start = size = 0
        for end, length in enumerate(pc.binary_length(batch.column(raw_col)).to_pylist()):
            if end > start and size + (length or 0) > most_bytes:
                yield batch.slice(start, end - start)
                start, size = end, 0
            size += length or 0
        yield batch.slice(start)


def _parse_batches(raw_col: str, replacement_charset: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, raw_col):
            raws = batch.column(batch.schema.get_field_index(raw_col)).to_pylist()
            flags, parts = [], []
            for raw in raws:
                if not raw:
                    flags.append(None)
                    parts.append(None)
                    continue
                multipart, ps = parse_message(raw, replacement_charset)
                flags.append(multipart)
                parts.append(ps)
            cols = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != raw_col]
            names = [n for n in batch.schema.names if n != raw_col]
            cols += [pa.array(flags, pa.bool_()), pa.array(parts, pa.list_(_ARROW_PART))]
            names += ["is_multipart", "parts"]
            yield pa.RecordBatch.from_arrays(cols, names=names)
    return run


def parse_mime(messages: DataFrame, raw_col: str = "raw", replacement_charset: str | None = None) -> DataFrame:
    """Replace ``raw_col`` by ``is_multipart`` and ``parts`` (array of decoded top-level parts).

    NULL or empty raw gives NULL for both. Text in an unknown charset is an
    error, or is read as ``replacement_charset`` if that is given. Select only the columns needed
    downstream first: every input column passes through Python.
    """
    fields = [f for f in messages.schema.fields if f.name != raw_col]
    schema = T.StructType(fields + [
        T.StructField("is_multipart", T.BooleanType()),
        T.StructField("parts", T.ArrayType(PART_TYPE)),
    ])
    return messages.mapInArrow(_parse_batches(raw_col, replacement_charset), schema)


def mime_parts(messages: DataFrame, key: str = "fetch_id", raw_col: str = "raw") -> DataFrame:
    """One row per top-level part: ``(key, part_no, is_multipart, content_type, charset, text, error)``."""
    parsed = parse_mime(messages.select(key, raw_col), raw_col)
    return parsed.select(key, "is_multipart", F.explode("parts").alias("p")).select(
        key, F.col("p.part_no").alias("part_no"), "is_multipart",
        F.col("p.content_type").alias("content_type"), F.col("p.charset").alias("charset"),
        F.col("p.text").alias("text"), F.col("p.error").alias("error"),
    )


def _decode_words(found: re.Match) -> str:
    """Text of consecutive encoded words; those that can't be decoded stay as they are."""
    try:
        return "".join(data.decode(charset.split("*")[0], "replace") for data, charset in email.header.decode_header(found[0]))
    except (LookupError, ValueError, email.errors.HeaderParseError):
        return found[0]


def subject_of(raw: bytes | None) -> str | None:
    """The first ``Subject`` of a message without folds and outer white space, None if it has none.

    Encoded words are decoded; other bytes are read as UTF-8.
    """
    headers = email.parser.BytesHeaderParser(policy=email.policy.compat32).parsebytes(raw or b"").raw_items()
    value = next((v for name, v in headers if name.lower() == "subject"), None)
    if value is None:
        return None
    joined = re.sub(r"[\r\n]", "", value).encode("utf-8", "surrogateescape").decode("utf-8", "replace")
    return _ENCODED_WORDS.sub(_decode_words, joined).strip()


def with_subject(messages: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Replace ``raw_col`` by the message's ``subject``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, raw_col):
            found = pa.array([subject_of(raw) for raw in batch.column(raw_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), found], names=[*rest, "subject"])

    rest = [c for c in messages.columns if c != raw_col]
    return messages.mapInArrow(run, messages.select(*rest).schema.add("subject", "string"))
