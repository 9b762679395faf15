"""Structured Streaming jobs over fetched mail.

Fetched mail arrives as Parquet files with the ``mail_raw`` schema. Every
job checkpoints its progress in a checkpoint folder, so a restart neither
repeats nor loses a micro-batch, and every sink write is keyed by the
micro-batch id, so a micro-batch replayed after a failure replaces its own
earlier output instead of adding to it.

* :func:`start_corpus_stream` appends each micro-batch's documents to the
  corpus table, after the stored documents, in arrival order.
* :func:`start_refresh_stream` does the same and then publishes a refreshed
  relevance model: each batch stores its document-frequency delta and
  document count, and the model is rebuilt from the compacted state plus
  newer deltas and the corpus window. Every new batch changes ``N`` and so
  every weight.
* :func:`start_ingest_stats_stream` keeps per-run ingest statistics as a
  stateful streaming aggregate and republishes the table each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, DEFAULT_WINDOW_SIZE, REFRESH_INTERVAL, materialize
from termlens.operators import model as mdl
from termlens.operators.features import idf_column
from termlens.operators.ordering import with_positions
from termlens.plans.ingest import decode_fetches
from termlens.plans.relevance import df_deltas, write_df_deltas
from termlens.sources import corpus as corpus_io


def _reader(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    """Fetched mail as a stream, dealt out over the cluster, as one task reads a whole row group and decoding takes far longer than reading."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source).repartition("fetch_id")


def _trigger(writer, trigger):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or REFRESH_INTERVAL)


def append_micro_batch(spark: SparkSession, root: str, batch: DataFrame, batch_key: str, empty_placeholder: str = "") -> int:
    """Append one micro-batch of fetches to the corpus table; returns its batch number.

    The arrival times of all its fetches, those without a document included, are
    stored beside the documents. A replayed micro-batch whose commit exists is
    not written again.
    """
    done = corpus_io.committed_batches(spark, root).where(F.col("batch_key") == batch_key).agg(F.max("batch_no")).first()[0]
    if done is not None:
        return done
    batch_no, _ = corpus_io.corpus_state(spark, root)
    batch.select("fetch_id", F.col("fetched_at").cast("timestamp").alias("arrived_at")).write.mode("overwrite").parquet(
        f"{root}/arrivals/batch_no={batch_no}")
    docs = decode_fetches(batch, empty_placeholder).where(F.col("reason").isNull()).select(
        "fetch_id", "run_id", F.col("fetched_at").cast("timestamp").alias("arrived_at"), "text", "n_lines")
    # Sorting reads its input twice, so mail is decoded before.
    return corpus_io.append_batch(spark, root, materialize(docs), ["arrived_at", "fetch_id"], batch_key)


def arrived_documents(spark: SparkSession, root: str) -> DataFrame:
    """``(fetch_id, position, arrived_at, text)`` of all documents that streams appended.

    A position is the fetch's rank by arrival time and id among all fetches,
    after the documents that the corpus had otherwise. So it doesn't depend on how
    the stream was split, or on the order in which files arrived.
    """
    commits = corpus_io.committed_batches(spark, root)
    arrivals = corpus_io.stored_table(spark, f"{root}/arrivals", "fetch_id BIGINT, arrived_at TIMESTAMP, batch_no BIGINT").join(
        commits.select("batch_no"), "batch_no", "left_semi")
    streamed = arrivals.select("batch_no").distinct()
    base = commits.join(streamed, "batch_no", "left_anti").agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    ranked = with_positions(arrivals.select("arrived_at", "fetch_id"), ["arrived_at", "fetch_id"], "_rank")
    docs = corpus_io.read_corpus(spark, root, F.col("source").isNull()).join(streamed, "batch_no", "left_semi")
    return docs.select("fetch_id", "arrived_at", "text").join(
        ranked.select("fetch_id", (F.col("_rank") + base).alias("position")), "fetch_id").select("fetch_id", "position", "arrived_at", "text")


def start_corpus_stream(spark: SparkSession, source: str, schema, corpus_root: str, checkpoint: str,
                        trigger: str | None = None, max_files: int | None = None):
    """Start the stream that appends newly fetched mail to the corpus table exactly once."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        append_micro_batch(batch.sparkSession, corpus_root, batch, f"{checkpoint}:{epoch_id}")

    writer = _reader(spark, source, schema, max_files).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def current_frequencies(spark: SparkSession, corpus_root: str) -> DataFrame:
    """``(idx, df)``: the compacted state plus every delta stored after it."""
    state = corpus_io.read_latest(spark, f"{corpus_root}/df_state")
    if state is None:
        return df_deltas(spark, corpus_root).groupBy("idx").agg(F.sum("df").alias("df"))
    through = state.agg(F.max("through_batch")).first()[0]
    recent = df_deltas(spark, corpus_root, through).select("idx", "df")
    return state.select("idx", "df").unionByName(recent).groupBy("idx").agg(F.sum("df").alias("df"))


def compact_frequencies(spark: SparkSession, corpus_root: str) -> None:
    """Write the summed deltas as a new state version, so later reads skip older deltas.

    A replayed batch rewrites its delta with the same values, so a state
    that already holds it stays right.
    """
    through = df_deltas(spark, corpus_root).agg(F.max("batch_no")).first()[0]
    if through is None:
        return
    state = current_frequencies(spark, corpus_root).where(F.col("df") > 0).withColumn(
        "through_batch", F.lit(through).cast("bigint"))
    corpus_io.write_version(spark, f"{corpus_root}/df_state", state)


def publish_model(spark: SparkSession, corpus_root: str, model_root: str, n: int = DEFAULT_WINDOW_SIZE,
                  num_features: int = DEFAULT_NUM_FEATURES, latest: bool = False) -> str:
    """Rebuild the model from document frequencies and the corpus window, publish it as the newest version.

    The window is the first ``n`` documents or, with ``latest``, the last ones.
    Documents from before the stream come first, the others follow by
    ``(fetched_at, fetch_id)``, in whatever order their rows arrived. Only
    batches that can hold the window are read.
    """
    n_docs = corpus_io.committed_batches(spark, corpus_root).agg(F.sum("n_docs")).scalar()
    near = corpus_io.by_arrival(spark, corpus_root, n, latest)
    window = mdl.window_docs(near, n, latest, ("arrived_at", "fetch_id", "position"), id_col="position")
    wc = mdl.window_bucket_counts(window, "text", num_features)
    freq = current_frequencies(spark, corpus_root).join(wc.select("idx"), "idx", "left_semi")
    model = wc.join(freq, "idx").select(
        F.col("idx").cast("int"), (idf_column(F.col("df"), n_docs) * F.col("wtf").cast("double")).alias("weight"))
    return corpus_io.write_model(spark, model_root, model, num_features)


def start_refresh_stream(spark: SparkSession, source: str, schema, corpus_root: str, model_root: str,
                         checkpoint: str, trigger: str | None = None,
                         max_files: int | None = None, n: int = DEFAULT_WINDOW_SIZE, compact_every: int = 20,
                         latest: bool = False):
    """Start the stream that appends new mail to the corpus and publishes a model per micro-batch.

    Every ``compact_every`` micro-batches the stored deltas are compacted.
    With ``latest`` the model's window moves on with every batch.
    """
    def each(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        batch_no = append_micro_batch(s, corpus_root, batch, f"{checkpoint}:{epoch_id}")
        # Rewritten on a replay too: the new delta replaces the old one and is never added to it.
        docs = corpus_io.read_corpus(s, corpus_root, F.col("batch_no") == batch_no)
        write_df_deltas(s, corpus_root, docs, "batch_no")
        if (epoch_id + 1) % compact_every == 0:
            compact_frequencies(s, corpus_root)
        publish_model(s, corpus_root, model_root, n, latest=latest)

    writer = _reader(spark, source, schema, max_files).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_ingest_stats_stream(spark: SparkSession, source: str, schema, stats_root: str, checkpoint: str,
                              trigger: str | None = None, max_files: int | None = None):
    """Start the stream that keeps per-run ingest statistics; state lives in the checkpoint."""
    outcomes = decode_fetches(_reader(spark, source, schema, max_files))
    is_doc = F.col("reason").isNull()
    totals = outcomes.groupBy("run_id").agg(
        F.count_if(is_doc).cast("bigint").alias("n_messages"),
        F.count_if(is_doc & (F.col("n_lines") == 0)).cast("bigint").alias("n_all_dropped"),
        F.coalesce(F.sum(F.when(is_doc, F.length("text") + 1)), F.lit(0)).cast("bigint").alias("n_chars"),
    )

    def each(batch: DataFrame, epoch_id: int) -> None:
        # Complete mode: the batch is the whole table (one row per run).
        corpus_io.write_version(batch.sparkSession, stats_root, batch)

    writer = totals.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
