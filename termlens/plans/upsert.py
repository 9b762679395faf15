"""Ingested-message table keyed by ``(mailbox_id, uid)``: every message ingested once.

Fetch runs re-read whole mailboxes, so the same message arrives many times.
The table keeps, per message, its earliest fetch (smallest ``fetched_at``,
then ``fetch_id``), the set of fetch ids seen and, when that earliest fetch
yields a document, its cleaned text. A merge combines the stored rows with
a batch of fetches by key; because it keeps a minimum and a set union,
merging the same rows again, or any subset later, changes nothing, and
merging batch by batch equals one merge of everything.

Only the earliest fetch of each key in a batch is decoded. The table is
written as a new version per merge and readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.plans.ingest import decode_fetches
from termlens.sources import corpus as corpus_io

KEY = ["mailbox_id", "uid"]


def dedupe_fetches(mail: DataFrame) -> DataFrame:
    """Per ``(mailbox_id, uid)``: the kept (earliest) fetch with its raw bytes and fetch counts.

    ``n_raw_variants`` counts distinct non-NULL raw values through their
    SHA-256 digests, so raw bytes travel once (inside the kept fetch).
    """
    order = F.struct("fetched_at", "fetch_id")
    agg = mail.groupBy(*KEY).agg(
        F.min_by(F.struct("fetch_id", "internal_date", "raw"), order).alias("_k"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.size(F.collect_set(F.sha2("raw", 256))).cast("bigint").alias("n_raw_variants"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.select(*KEY, F.col("_k.fetch_id").alias("fetch_id"), F.col("_k.internal_date").alias("internal_date"),
                      F.col("_k.raw").alias("raw"), "n_fetches", "n_raw_variants", "first_fetched_at",
                      "last_fetched_at")


def _batch_state(fetches: DataFrame, empty_placeholder: str = "") -> DataFrame:
    """A batch of fetches in the table's shape; only each key's earliest fetch is decoded."""
    order = F.struct("fetched_at", "fetch_id")
    kept = fetches.groupBy(*KEY).agg(
        F.min_by(F.struct("fetch_id", "fetched_at", "internal_date", "raw"), order).alias("_k"),
        F.collect_set("fetch_id").alias("fetch_ids"))
    flat = kept.select(*KEY, "fetch_ids", F.col("_k.fetch_id").alias("fetch_id"),
                       F.col("_k.fetched_at").alias("fetched_at"), F.col("_k.internal_date").alias("internal_date"),
                       F.col("_k.raw").alias("raw"))
    decoded = decode_fetches(flat, empty_placeholder).select("fetch_id", "reason", "text")
    return flat.drop("raw").join(decoded, "fetch_id").select(
        *KEY, "fetch_ids", F.col("fetch_id").alias("first_fetch_id"), F.col("fetched_at").alias("first_fetched_at"),
        "internal_date", F.col("reason").isNull().alias("is_document"), "text")


def merge_states(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine stored rows and batch rows by key: earliest fetch wins, fetch-id sets are united."""
    both = batch if stored is None else stored.unionByName(batch)
    order = F.struct("first_fetched_at", "first_fetch_id")
    merged = both.groupBy(*KEY).agg(
        F.min_by(F.struct("first_fetch_id", "first_fetched_at", "internal_date", "is_document", "text"),
                 order).alias("_k"),
        F.array_distinct(F.flatten(F.collect_list("fetch_ids"))).alias("fetch_ids"))
    return merged.select(*KEY, "fetch_ids", "_k.*")


def merge_fetches(spark: SparkSession, root: str, fetches: DataFrame, empty_placeholder: str = "") -> str:
    """Merge a batch of fetched mail into the table at ``root``; returns the new version's path."""
    stored = corpus_io.read_latest(spark, root)
    merged = merge_states(stored, _batch_state(fetches, empty_placeholder))
    return corpus_io.write_version(spark, root, merged)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ingested messages: ``(mailbox_id, uid, first_fetch_id, n_fetches, text, ...)`` of document keys."""
    state = corpus_io.read_latest(spark, root)
    return state.where("is_document").withColumn("n_fetches", F.size("fetch_ids").cast("bigint"))


def dedupe_documents(mail: DataFrame, empty_placeholder: str = "") -> DataFrame:
    """The ingested-message rows for ``mail`` without writing a table, with received times.

    Columns: ``mailbox_id, uid, first_fetch_id, n_fetches, text, internal_date, fetched_at``.
    """
    state = _batch_state(mail, empty_placeholder).where("is_document")
    return state.select(*KEY, "first_fetch_id", F.size("fetch_ids").cast("bigint").alias("n_fetches"), "text",
                        "internal_date", F.col("first_fetched_at").alias("fetched_at"))
