"""From decoded messages to cleaned corpus lines.

Input is the output of :func:`termlens.sources.mail.parse_mime`: one row per
message with ``is_multipart`` and the array ``parts``. Body selection, the
decoding checks and cleaning are array and string expressions on that row, so
the whole path from raw message to corpus line is narrow (no shuffle).

Body rule: in a multipart message the last top-level ``text/plain`` part
(attachments included, nested parts not searched); in a single-part message
the part itself when it is plain text, HTML or XML. A message is undecodable
when any part the rule reads (every top-level plain part of a multipart)
failed to decode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions.text import (
    DROP_PREFIXES,
    NON_ALNUM,
    flatten_lines,
    is_attribution_line,
    is_markup_line,
    is_quoted_line,
    kept_lines,
    replace_non_alnum,
    split_lines,
)
from termlens.sources.mail import BAD_ENCODING, UNKNOWN_CHARSET

SINGLE_BODY_TYPES = ["text/plain", "text/html", "text/xml"]

# Why a fetched message yields no corpus document, in the order checked.
REASONS = ["no_raw", "undecodable", "bad_encoding", "no_body", "empty_body"]


def with_body(parsed: DataFrame) -> DataFrame:
    """Add ``has_body``, ``part_no``, ``body``, ``read_error`` and ``read_error_kind``."""
    stage = parsed.withColumn(
        "_read_parts",
        F.when(F.col("is_multipart"), F.filter("parts", lambda p: p["content_type"] == "text/plain"))
        .otherwise(F.filter("parts", lambda p: p["content_type"].isin(SINGLE_BODY_TYPES))),
    )
    read = F.col("_read_parts")
    chosen = F.element_at(read, -1)
    has = F.coalesce(F.size(read) > 0, F.lit(False))
    unknown = F.exists(read, lambda p: p["error"] == UNKNOWN_CHARSET)
    broken = F.exists(read, lambda p: p["error"] == BAD_ENCODING)
    return stage.select(
        *[c for c in parsed.columns if c != "parts"],
        has.alias("has_body"),
        F.when(has, chosen["part_no"]).alias("part_no"),
        F.when(has, chosen["text"]).alias("body"),
        F.when(has, F.exists(read, lambda p: p["error"].isNotNull())).alias("read_error"),
        F.when(has & unknown, F.lit("undecodable")).when(has & broken, F.lit("bad_encoding")).alias("read_error_kind"),
    )


def select_body(bodies: DataFrame, key: str = "fetch_id") -> DataFrame:
    """``(key, part_no, body, read_error)`` for messages that have a body part."""
    return bodies.where("has_body").select(key, "part_no", "body", "read_error")


def drop_undecodable(bodies: DataFrame, keys: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """``(*keys, body)`` of messages whose body selection read no undecodable part."""
    return bodies.where(F.col("has_body") & ~F.col("read_error")).select(*keys, "body")


def drop_empty_bodies(bodies: DataFrame, keys: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """``(*keys, body)`` of decodable messages whose body is not empty; white space stays."""
    return drop_undecodable(bodies, keys).where(F.col("body").isNotNull() & (F.col("body") != ""))


def with_outcome(bodies: DataFrame) -> DataFrame:
    """Add ``reason``: why a message yields no document, NULL when it yields one."""
    return bodies.withColumn(
        "reason",
        F.when(F.col("is_multipart").isNull(), F.lit("no_raw"))
        .when(F.col("read_error_kind").isNotNull(), F.col("read_error_kind"))
        .when(F.col("read_error"), F.lit("undecodable"))
        .when(~F.col("has_body"), F.lit("no_body"))
        .when(F.col("body").isNull() | (F.col("body") == ""), F.lit("empty_body")),
    )


def with_clean_text(bodies: DataFrame, body: str = "body", empty_placeholder: str = "",
                    text: str = "text", n_lines: str = "n_lines", drop_prefixes: Sequence[str] = DROP_PREFIXES,
                    strip: str = NON_ALNUM) -> DataFrame:
    """Add the surviving-line count and the one-line cleaned text of each body.

    Lines that start with one of ``drop_prefixes`` go, and each character that
    the regular expression ``strip`` matches becomes a space.
    """
    staged = bodies.withColumn("_kept", kept_lines(split_lines(body), drop_prefixes))
    kept = F.col("_kept")
    return staged.withColumn(n_lines, F.size(kept).cast("int")).withColumn(
        text, F.when(F.size(kept) == 0, F.lit(empty_placeholder)).otherwise(replace_non_alnum(flatten_lines(kept), strip))
    ).drop("_kept")


def body_lines(bodies: DataFrame, key: str = "fetch_id", body: str = "body") -> DataFrame:
    """``(key, pos, line)``: a body split at LF with trailing empty lines dropped."""
    return bodies.select(key, F.posexplode(split_lines(body)).alias("pos", "line")).select(
        key, F.col("pos").cast("int").alias("pos"), "line")


def drop_quoted(lines: DataFrame) -> DataFrame:
    return lines.where(~is_quoted_line("line"))


def drop_markup(lines: DataFrame) -> DataFrame:
    return lines.where(~is_markup_line("line"))


def drop_attribution(lines: DataFrame) -> DataFrame:
    return lines.where(~is_attribution_line("line"))


def flattened(bodies: DataFrame, key: str = "fetch_id", body: str = "body") -> DataFrame:
    """``(key, n_lines, text)``: surviving lines joined by single spaces, ``""`` when none."""
    staged = bodies.select(key, kept_lines(split_lines(body)).alias("_kept"))
    return staged.select(key, F.size("_kept").cast("int").alias("n_lines"),
                         flatten_lines("_kept").alias("text"))


def message_layout(parsed: DataFrame) -> DataFrame:
    """Add ``layout``: how a fetched message is structured."""
    first_type = F.element_at("parts", 1)["content_type"]
    has_plain = F.exists("parts", lambda p: p["content_type"] == "text/plain")
    return parsed.withColumn(
        "layout",
        F.when(F.col("is_multipart").isNull(), F.lit("no_raw"))
        .when(F.col("is_multipart") & has_plain, F.lit("multipart_plain"))
        .when(F.col("is_multipart"), F.lit("multipart_no_plain"))
        .when(first_type == "text/plain", F.lit("single_plain"))
        .when(first_type == "text/html", F.lit("single_html"))
        .when(first_type == "text/xml", F.lit("single_xml"))
        .otherwise(F.lit("single_other")),
    )
