"""The corpus as the original job wrote it, defects included.

The original ingest cleaned each message like :func:`termlens.operators.mail.with_clean_text`
but wrote the word ``null`` for a message with no surviving line, and
appended each fetch run's lines as one Hadoop ``Text`` record: a variable
length integer (the record's UTF-8 byte count, 1 to 5 bytes) followed by
the bytes. A line-oriented reader sees those length bytes glued to the first
line of every batch. Rebuilding that corpus shows which stored documents
and tokens are artefacts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.ordering import with_positions
from termlens.plans.ingest import decode_fetches
from termlens.sources.corpus import read_corpus, write_batches

LEGACY_PLACEHOLDER = "null"


def vint_hex(n) -> F.Column:
    """Hex of Hadoop's ``WritableUtils.writeVInt`` encoding of a non-negative count."""
    body = F.hex(n)
    padded = F.when(F.length(body) % 2 == 1, F.concat(F.lit("0"), body)).otherwise(body)
    n_bytes = F.length(padded) / 2
    head = F.lpad(F.hex((F.lit(256 - 112) - n_bytes).cast("int")), 2, "0")
    return F.when(n <= 127, F.lpad(F.hex(n), 2, "0")).otherwise(F.concat(head, padded))


def prefix_as_read(prefix_hex) -> F.Column:
    """The prefix bytes as a UTF-8 line reader shows them: ASCII bytes as they are, others as U+FFFD."""
    def char(h):
        code = F.conv(h, 16, 10).cast("int")
        return F.when(code < 128, F.chr(code)).otherwise(F.lit("\ufffd"))
    return F.array_join(F.transform(F.regexp_extract_all(prefix_hex, F.lit("(..)"), 1), char), "")


def legacy_lines(mail: DataFrame) -> DataFrame:
    """``(run_id, position, line_no, prefix_hex, text)``: lines of the historical corpus.

    Lines of a run are in uid then fetch-id order, runs in id order.
    ``prefix_hex`` is the length prefix glued to the first line of a run's
    record (NULL elsewhere); ``text`` is that line as a UTF-8 line reader
    returns it, with the prefix bytes decoded in front of it.
    """
    docs = decode_fetches(mail, LEGACY_PLACEHOLDER).where(F.col("reason").isNull()).select(
        "run_id", "uid", "fetch_id", "text")
    ranked = with_positions(docs, ["run_id", "uid", "fetch_id"], "position")
    per_run = ranked.groupBy("run_id").agg(
        F.min("position").alias("_first"),
        F.sum(F.octet_length("text") + 1).alias("_bytes"))
    out = ranked.join(per_run, "run_id")
    is_first = F.col("position") == F.col("_first")
    prefix = F.when(is_first, vint_hex(F.col("_bytes")))
    glued = F.concat(prefix_as_read(prefix), F.col("text"))
    return out.select(
        "run_id", "position", (F.col("position") - F.col("_first")).alias("line_no"),
        prefix.alias("prefix_hex"), F.when(is_first, glued).otherwise(F.col("text")).alias("text"))


def sound_corpus(corpus: DataFrame) -> DataFrame:
    """``(position, doc_id, batch_id, text)``: a historical corpus ``(doc_id, batch_id, text)`` without its defects.

    Length prefixes (U+FFFD and one more character) go from the first document
    of each batch, and the word ``null`` that stands for an empty document
    becomes empty, as does NULL. A batch whose documents then equal those of an
    earlier batch, one by one, is left out. Positions are dense, in doc_id order.
    """
    places = with_positions(corpus.select("batch_id", "doc_id"), ["batch_id", "doc_id"], "_place")
    firsts = places.groupBy("batch_id").agg(F.min("_place").alias("_first"))
    places = places.join(firsts, "batch_id").select("doc_id", (F.col("_place") - F.col("_first")).alias("_line"))
    text = F.coalesce("text", F.lit(""))
    text = F.when(F.col("_line") == 0, F.regexp_replace(text, "(?s)^(?:\ufffd.?)+", "")).otherwise(text)
    repaired = corpus.select("doc_id", "batch_id", "text").join(places, "doc_id").withColumn("text", text).withColumn(
        "text", F.when(F.col("text") == LEGACY_PLACEHOLDER, F.lit("")).otherwise(F.col("text")))

    # Sums over digests of (line, text) tell batches apart without gathering their texts.
    digest = F.sha2(F.concat_ws(":", F.col("_line").cast("string"), F.sha2("text", 256)), 256)
    sums = [f"_sum{k}" for k in range(4)]
    batches = repaired.select("batch_id", digest.alias("_digest")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *(F.sum(F.conv(F.substring("_digest", 15 * k + 1, 15), 16, 10).cast("decimal(20,0)")).alias(s) for k, s in enumerate(sums)))
    kept = batches.groupBy("_n", *sums).agg(F.min("batch_id").alias("batch_id")).select("batch_id")
    remaining = repaired.join(kept, "batch_id", "left_semi").select("doc_id", "batch_id", "text")
    positions = with_positions(remaining.select("doc_id"), ["doc_id"])
    return remaining.join(positions, "doc_id").select("position", "doc_id", "batch_id", "text")


def migrate_corpus(spark: SparkSession, corpus: DataFrame, root: str) -> DataFrame:
    """Write :func:`sound_corpus` as a new corpus table at ``root``, which later appends extend, and read it back.

    A batch that was left out is committed without documents.
    """
    batches = corpus.select(F.col("batch_id").alias("batch_no"), F.col("batch_id").cast("string").alias("batch_key")).distinct()
    write_batches(spark, root, sound_corpus(corpus).withColumn("batch_no", F.col("batch_id")), batches)
    return read_corpus(spark, root).select("position", "doc_id", "batch_id", "text")
