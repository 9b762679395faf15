"""Ingest: fetched raw mail to cleaned corpus lines appended to the corpus table.

Every fetch is decoded once into an *outcome* row: its body, its cleaned
text, or the reason it yields no document. All ingest reports (documents,
quarantine, per-run and per-mailbox statistics, layouts) are aggregates of
that one table.

Corpus positions: all fetched rows are ranked by their run's start time,
then run id, uid and fetch id; a document's position is the size of the
existing corpus plus its fetch's rank, so dropped fetches leave gaps and
a rerun gives the same positions. Each fetch run is one corpus batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.config import materialize
from termlens.operators.mail import message_layout, with_body, with_clean_text, with_outcome
from termlens.operators.ordering import with_positions
from termlens.sources import corpus as corpus_io
from termlens.sources.mail import parse_mime

MAIL_KEYS = ["fetch_id", "run_id", "mailbox_id", "uid", "internal_date", "fetched_at"]


def decode_fetches(mail: DataFrame, empty_placeholder: str = "", keep_raw: bool = False,
                   with_layout: bool = False, replacement_charset: str | None = None) -> DataFrame:
    """One outcome row per fetch: keys, ``reason`` (NULL for documents), ``body``, ``n_lines``, ``text``."""
    cols = [c for c in MAIL_KEYS if c in mail.columns] + ["raw"]
    src = mail.select(*cols)
    if keep_raw:
        src = src.withColumn("_raw_copy", F.col("raw"))
    parsed = parse_mime(src, "raw", replacement_charset)
    if with_layout:
        parsed = message_layout(parsed)
    bodies = with_outcome(with_body(parsed))
    cleaned = with_clean_text(bodies, "body", empty_placeholder)
    out = cleaned.withColumn("text", F.when(F.col("reason").isNull(), F.col("text"))).withColumn(
        "n_lines", F.when(F.col("reason").isNull(), F.col("n_lines")))
    if keep_raw:
        out = out.withColumnRenamed("_raw_copy", "raw")
    return out


def run_order(mail: DataFrame, runs: DataFrame) -> DataFrame:
    """Fetch keys with the start time of their run (runs missing from ``runs`` sort first)."""
    started = runs.select("run_id", "started_at")
    return mail.select("fetch_id", "run_id", "uid").join(started, "run_id", "left")


def fetch_positions(mail: DataFrame, runs: DataFrame, base: int | DataFrame = 0) -> DataFrame:
    """``(fetch_id, position)`` for every fetched row: ``base`` plus its rank in run order."""
    keyed = run_order(mail, runs)
    ranked = with_positions(keyed, ["started_at", "run_id", "uid", "fetch_id"], "_rank")
    base_col = F.lit(base) if isinstance(base, int) else base
    return ranked.select("fetch_id", "run_id", (F.col("_rank") + base_col).cast("bigint").alias("position"))


def run_batches(mail: DataFrame, runs: DataFrame, first_batch: int = 0) -> DataFrame:
    """``(run_id, batch_no)``: one corpus batch per fetch run, numbered in run order.

    One row per run: the window runs over a metadata table, not over mail.
    """
    present = mail.select("run_id").distinct().join(runs.select("run_id", "started_at"), "run_id", "left")
    order = Window.orderBy(F.col("started_at").asc_nulls_first(), F.col("run_id"))
    return present.select("run_id", (F.row_number().over(order) - 1 + first_batch).cast("bigint").alias("batch_no"))


def ingest_rows(outcomes: DataFrame, positions: DataFrame) -> DataFrame:
    """``(fetch_id, run_id, position, text, n_lines)`` of the fetches that become documents."""
    docs = outcomes.where(F.col("reason").isNull()).select("fetch_id", "text", "n_lines")
    return docs.join(positions, "fetch_id").select("fetch_id", "run_id", "position", "text", "n_lines")


def ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Per run: documents written, documents with no surviving line, characters appended (LF included)."""
    is_doc = F.col("reason").isNull()
    return outcomes.groupBy("run_id").agg(
        F.count_if(is_doc).cast("bigint").alias("n_messages"),
        F.count_if(is_doc & (F.col("n_lines") == 0)).cast("bigint").alias("n_all_dropped"),
        F.coalesce(F.sum(F.when(is_doc, F.length("text") + 1)), F.lit(0)).cast("bigint").alias("n_chars"),
    )


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Fetches that yield no document: ``(fetch_id, mailbox_id, uid, reason)`` (plus ``raw`` when kept)."""
    cols = ["fetch_id", "mailbox_id", "uid", "reason"] + (["raw"] if "raw" in outcomes.columns else [])
    return outcomes.where(F.col("reason").isNotNull()).select(*cols)


def replay_quarantined(spark: SparkSession, root: str, quarantined: DataFrame, replacement_charset: str = "utf-8",
                       empty_placeholder: str = "") -> DataFrame:
    """Retry quarantined fetches (with ``raw``), reading unknown charsets as ``replacement_charset``.

    Below ``root``, recovered documents are appended to the corpus table as
    one batch, in fetch order, unless an earlier replay appended them; a new
    version of the table ``quarantine`` holds the fetches that still fail.
    Returns ``(fetch_id, old_reason, new_reason, text)`` for every fetch.
    """
    old = quarantined.select("fetch_id", F.col("reason").alias("old_reason"))
    retried = materialize(decode_fetches(quarantined.drop("reason"), empty_placeholder, keep_raw=True,
                                         replacement_charset=replacement_charset))
    recovered = retried.where(F.col("reason").isNull()).select("fetch_id", "text")
    recovered = recovered.join(corpus_io.read_corpus(spark, root).select("fetch_id"), "fetch_id", "left_anti")
    if not recovered.isEmpty():
        corpus_io.append_batch(spark, root, recovered, ["fetch_id"])
    corpus_io.write_version(spark, f"{root}/quarantine", quarantine(retried))
    return old.join(retried.select("fetch_id", F.col("reason").alias("new_reason"), "text"), "fetch_id")


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Append quarantined fetches with their raw bytes for inspection and replay."""
    quarantined.write.mode("append").parquet(path)


def folder_stats(outcomes: DataFrame) -> DataFrame:
    """Per mailbox: fetches, distinct messages, documents, quarantined and received range."""
    is_doc = F.col("reason").isNull()
    return outcomes.groupBy("mailbox_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.countDistinct("uid").alias("n_messages"),
        F.count_if(is_doc).cast("bigint").alias("n_documents"),
        F.count_if(~is_doc).cast("bigint").alias("n_quarantined"),
        F.min("internal_date").alias("first_received"),
        F.max("internal_date").alias("last_received"),
    )


def layout_profile(outcomes: DataFrame) -> DataFrame:
    """Per mailbox and MIME layout: fetches and how many became documents."""
    return outcomes.groupBy("mailbox_id", "layout").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("n_documents"),
    )


def charset_profile(parts: DataFrame) -> DataFrame:
    """Per (content type, charset): parts, distinct messages and parts that failed to decode."""
    return parts.groupBy("content_type", "charset").agg(
        F.count(F.lit(1)).alias("n_parts"),
        F.countDistinct("fetch_id").alias("n_messages"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("n_errors"),
    )


def refetch_flags(mail: DataFrame) -> DataFrame:
    """``(fetch_id, refetched)``: whether an earlier fetch (by fetched_at, fetch_id) read the same message."""
    first = mail.groupBy("mailbox_id", "uid").agg(
        F.min(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("_first_fetch"))
    return mail.select("fetch_id", "mailbox_id", "uid").join(first, ["mailbox_id", "uid"]).select(
        "fetch_id", (F.col("fetch_id") != F.col("_first_fetch")).alias("refetched"))


def run_health(runs: DataFrame, mail: DataFrame, documents: DataFrame) -> DataFrame:
    """Per fetch run: status, duration, rows fetched, documents produced and re-fetched rows."""
    flags = refetch_flags(mail).join(mail.select("fetch_id", "run_id"), "fetch_id")
    per_run = flags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_fetched"), F.count_if("refetched").cast("bigint").alias("n_refetched"))
    docs = documents.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_documents"))
    status = (F.when(F.col("finished_at").isNull(), F.lit("stopped"))
              .when(F.col("exit_code").isin(1, 2), F.lit("failed"))
              .when(F.col("exit_code") == 0, F.lit("ok")).otherwise(F.lit("unknown")))
    duration = F.when(F.col("finished_at").isNotNull(),
                      F.unix_micros(F.col("finished_at").cast("timestamp")) / 1e6
                      - F.unix_micros(F.col("started_at").cast("timestamp")) / 1e6)
    return (runs.join(per_run, "run_id", "left").join(docs, "run_id", "left")
            .select("run_id", status.alias("status"), duration.cast("double").alias("duration_s"),
                    F.coalesce("n_fetched", F.lit(0)).cast("bigint").alias("n_fetched"),
                    F.coalesce("n_documents", F.lit(0)).cast("bigint").alias("n_documents"),
                    F.coalesce("n_refetched", F.lit(0)).cast("bigint").alias("n_refetched")))


def ingest_to_corpus(spark: SparkSession, root: str, mail: DataFrame, runs: DataFrame,
                     outcomes: DataFrame | None = None, empty_placeholder: str = "") -> DataFrame:
    """Append every fetched document after the existing corpus, one batch per fetch run.

    Returns the appended rows ``(fetch_id, run_id, position, text)`` as read
    back from the corpus table.
    """
    next_batch, base = corpus_io.corpus_state(spark, root)
    outcomes = outcomes if outcomes is not None else decode_fetches(mail, empty_placeholder)
    positions = fetch_positions(mail, runs, base)
    rows = ingest_rows(outcomes, positions)
    batches = materialize(run_batches(mail, runs, next_batch))  # one row per fetch run
    corpus_io.write_batches(spark, root, rows.join(batches, "run_id"), _named(batches))
    appended = corpus_io.read_corpus(spark, root).where(F.col("batch_no") >= next_batch)
    return appended.select("fetch_id", "run_id", "position", "text")


def _named(batches: DataFrame) -> DataFrame:
    return batches.select("batch_no", F.concat(F.lit("run:"), F.col("run_id").cast("string")).alias("batch_key"))


TAKEN = "fetch_id BIGINT, round BIGINT"
NUMBERED = "run_id BIGINT, batch_no BIGINT, round BIGINT"
STAGED = "fetch_id BIGINT, run_id BIGINT, position BIGINT, text STRING, n_lines INT, batch_no BIGINT"
STEPS = "round BIGINT, step STRING"


def _add_round(df: DataFrame, path: str, round_no: int) -> None:
    """Write a round's rows into its own folder, replacing what an interrupted attempt left there."""
    df.write.mode("overwrite").parquet(f"{path}/round={round_no}")


def ingest_in_batches(spark: SparkSession, root: str, mail: DataFrame, runs: DataFrame,
                      stop_after: int | None = None, batches_per_job: int = 16,
                      empty_placeholder: str = "", jobs_per_round: int = 8) -> DataFrame:
    """Restartable ingest: one committed corpus batch per fetch run, each fetch ingested once.

    Works in rounds. A round takes the fetches that no earlier round took, those
    without a document included, decodes them once into a staged table
    sorted by run, and fixes their positions after the last committed
    document. Its batches are then written and committed, ``batches_per_job``
    in a job, or more if the round would otherwise need over ``jobs_per_round``
    jobs: each has a fixed cost, which would add up over many runs. A run without
    documents is committed as an empty batch. A restart finishes the round that was interrupted, from its
    staged tables, before it looks for new mail. All rounds share their tables,
    so a call costs the same however many there were. ``stop_after`` ends the
    ingest after that many newly committed batches, as an interruption would.
    Returns all documents that the rounds appended.
    """
    folder = f"{root}/ingest"
    steps = f"{folder}/steps"

    def done(round_no: int, step: str) -> None:
        spark.createDataFrame([(round_no, step)], STEPS).write.mode("append").parquet(steps)

    left = stop_after
    while left is None or left > 0:
        reached = corpus_io.stored_table(spark, steps, STEPS).groupBy().agg(
            *(F.coalesce(F.max(F.when(F.col("step") == s, F.col("round"))), F.lit(-1)) for s in ("taken", "staged", "committed"))).first()
        taken, staged, committed = reached
        if taken == committed:  # no round is under way
            earlier = corpus_io.stored_table(spark, f"{folder}/taken", TAKEN).where(F.col("round") <= taken)
            new = mail.select("fetch_id").join(earlier, "fetch_id", "left_anti")
            if new.isEmpty():
                break
            taken += 1
            _add_round(new, f"{folder}/taken", taken)
            done(taken, "taken")
        rows_path = f"{folder}/rows/{taken}"
        numbered = lambda: corpus_io.stored_table(spark, f"{folder}/batches", NUMBERED).where(F.col("round") == taken)
        if staged < taken:
            own = corpus_io.stored_table(spark, f"{folder}/taken", TAKEN).where(F.col("round") == taken)
            fetches = mail.join(own, "fetch_id", "left_semi")
            next_batch, base = corpus_io.corpus_state(spark, root)
            _add_round(run_batches(fetches, runs, next_batch), f"{folder}/batches", taken)
            rows = ingest_rows(decode_fetches(fetches, empty_placeholder), fetch_positions(fetches, runs, base))
            # Sorted and not in folders: a job skips the pages of other batches, and many small runs share a file.
            (rows.join(numbered().select("run_id", "batch_no"), "run_id").hint("rebalance", "batch_no")
             .sortWithinPartitions("batch_no").write.mode("overwrite").parquet(rows_path))
            done(taken, "staged")
        rows = corpus_io.stored_table(spark, rows_path, STAGED)
        per_job = max(batches_per_job, -(-numbered().count() // jobs_per_round))
        while left is None or left > 0:
            pending = numbered().join(corpus_io.committed_batches(spark, root).select("batch_no"), "batch_no", "left_anti")
            first = pending.agg(F.min("batch_no")).first()[0]  # batches are numbered without gaps and committed in order
            if first is None:
                done(taken, "committed")
                break
            size = min(per_job, left or per_job)
            group = F.col("batch_no").between(first, first + size - 1)
            here = pending.where(group)
            left = None if left is None else left - here.count()
            corpus_io.write_batches(spark, root, rows.where(group), _named(here), staged=True)
    ours = corpus_io.stored_table(spark, f"{folder}/batches", NUMBERED).select("batch_no")
    return corpus_io.read_corpus(spark, root).join(ours, "batch_no", "left_semi").select("fetch_id", "run_id", "position", "text")
