"""Relevance models beyond the single corpus-wide one.

* per-batch history: the model after each corpus batch, from cumulative
  document frequencies instead of one rebuild per batch;
* per-mailbox models with each mailbox's own window size and mode;
* incremental document frequencies from per-batch deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, DEFAULT_WINDOW_SIZE, MAX_BROADCAST_KEYS
from termlens.functions.features import distinct_buckets, token_buckets
from termlens.functions.hashing import term_bucket
from termlens.functions.text import tokens
from termlens.operators.features import idf_column
from termlens.operators.model import window_docs
from termlens.operators.ordering import with_positions
from termlens.sources.corpus import stored_table


def model_history(corpus: DataFrame, n: int = DEFAULT_WINDOW_SIZE, key: str = "doc_id",
                  batch: str = "batch_id", text: str = "text",
                  num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(batch, idx, weight)``: the model over every prefix of batches.

    Batches ascend with the order key, so the window of a prefix is the
    corpus-wide window cut at that batch. Per bucket of the window, document
    frequencies and window counts are per-batch deltas turned into running
    sums over the batches (a window partitioned by bucket, at most one row
    per batch), and the document count is a running sum over the batch table.
    """
    batches = corpus.groupBy(batch).agg(F.count(F.lit(1)).alias("_n"))
    # One row per batch: a metadata-sized window.
    by_batch = Window.orderBy(batch)
    batches = batches.select(
        batch, (F.row_number().over(by_batch) - 1).cast("bigint").alias("_r"),
        F.sum("_n").over(by_batch.rowsBetween(Window.unboundedPreceding, 0)).alias("_docs"))
    win = window_docs(corpus, n, False, (key,))
    wtf = (win.select(batch, F.explode(token_buckets(tokens(text), num_features)).alias("idx"))
           .groupBy(batch, "idx").agg(F.count(F.lit(1)).alias("_wtf")))
    entry = wtf.join(batches.select(batch, "_r"), batch).groupBy("idx").agg(F.min("_r").alias("_r0"))
    delta = (corpus.select(batch, F.explode(distinct_buckets(text, num_features)).alias("idx"))
             .join(F.broadcast(entry.select("idx")) if num_features <= MAX_BROADCAST_KEYS else entry.select("idx"),
                   "idx", "left_semi")
             .groupBy(batch, "idx").agg(F.count(F.lit(1)).alias("_df")))
    n_batches = batches.agg(F.count(F.lit(1))).scalar()
    grid = entry.select("idx", "_r0", F.explode(F.sequence(F.lit(0).cast("bigint"), n_batches - 1)).alias("_r"))
    grid = grid.join(batches, "_r")
    running = Window.partitionBy("idx").orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(delta, [batch, "idx"], "left").join(wtf, [batch, "idx"], "left")
           .withColumn("_cdf", F.sum(F.coalesce("_df", F.lit(0))).over(running))
           .withColumn("_cwtf", F.sum(F.coalesce("_wtf", F.lit(0))).over(running)))
    return cum.where(F.col("_r") >= F.col("_r0")).select(
        batch, F.col("idx").cast("int"),
        (idf_column(F.col("_cdf"), F.col("_docs")) * F.col("_cwtf").cast("double")).alias("weight"))


def folder_models(docs: DataFrame, folders: DataFrame, default_window: int = DEFAULT_WINDOW_SIZE,
                  text: str = "text", num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(mailbox_id, idx, weight)``: one model per listed mailbox over its own documents.

    ``docs`` holds ``(mailbox_id, fetched_at, fetch_id, text)``. Each
    mailbox's document order is ``(fetched_at, fetch_id)``; ranks inside a
    mailbox come from one range-partitioned global ranking (a busy mailbox is
    spread over many tasks) minus the mailbox's first rank.
    """
    mine, window, per_box = folder_windows(docs, folders, default_window)
    wtf = (window.select("mailbox_id", F.explode(token_buckets(tokens(text), num_features)).alias("idx"))
           .groupBy("mailbox_id", "idx").agg(F.count(F.lit(1)).alias("_wtf")))
    # Counted before the join, so a busy mailbox's common buckets are summed where they are read.
    freq = (mine.select("mailbox_id", F.explode(distinct_buckets(text, num_features)).alias("idx"))
            .groupBy("mailbox_id", "idx").agg(F.count(F.lit(1)).alias("_df")))
    return wtf.join(freq, ["mailbox_id", "idx"]).join(per_box, "mailbox_id").select(
        "mailbox_id", F.col("idx").cast("int"),
        (idf_column(F.col("_df"), F.col("_nb")) * F.col("_wtf").cast("double")).alias("weight"))


def folder_windows(docs: DataFrame, folders: DataFrame, default_window: int = DEFAULT_WINDOW_SIZE):
    """Each listed mailbox's documents, its window documents and its document count."""
    listed = folders.select("mailbox_id", F.coalesce("window_size", F.lit(default_window)).alias("_ws"),
                            F.col("window_mode").alias("_mode"))
    # mail_folders is a fixed registry of listed mailboxes.
    mine = docs.join(F.broadcast(listed), "mailbox_id")
    ranked = with_positions(mine.select("mailbox_id", "fetched_at", "fetch_id"),
                            ["mailbox_id", "fetched_at", "fetch_id"], "_g")
    per_box = ranked.groupBy("mailbox_id").agg(F.min("_g").alias("_g0"), F.count(F.lit(1)).alias("_nb"))
    ranked = ranked.join(per_box, "mailbox_id").join(F.broadcast(listed), "mailbox_id")
    local = F.col("_g") - F.col("_g0")
    chosen = ranked.where(
        F.when(F.col("_mode") == "latest", local >= F.col("_nb") - F.col("_ws")).otherwise(local < F.col("_ws"))
    ).select("fetch_id")
    window = mine.join(chosen, "fetch_id", "left_semi")
    return mine, window, per_box


def folder_top_terms(docs: DataFrame, folders: DataFrame, k: int = 20, text: str = "text",
                     num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(mailbox_id, rank, term, idx, score, window_count)``: each mailbox's ``k`` best window terms.

    Scores come from the mailbox's own model. The per-mailbox ranking is a
    row-number limit, which Spark applies per task before the shuffle, so a
    mailbox sends at most ``k`` rows from each task.
    """
    _, window, _ = folder_windows(docs, folders)
    model = folder_models(docs, folders, text=text, num_features=num_features)
    counts = (window.select("mailbox_id", F.explode(tokens(text)).alias("term"))
              .groupBy("mailbox_id", "term").agg(F.count(F.lit(1)).alias("window_count")))
    scored = counts.withColumn("idx", term_bucket("term", num_features)).join(model, ["mailbox_id", "idx"])
    order = Window.partitionBy("mailbox_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "mailbox_id", "rank", "term", F.col("idx").cast("int"), F.col("weight").alias("score"),
        F.col("window_count").cast("bigint"))


def write_df_deltas(spark: SparkSession, root: str, corpus: DataFrame, batch: str = "batch_id",
                    text: str = "text", num_features: int = DEFAULT_NUM_FEATURES) -> None:
    """Store each batch's document-frequency delta and document count.

    All batches of a call share a numbered folder, so the number of files doesn't
    grow with that of the batches. Of a batch that is written again (a replay)
    only the last delta counts. The document counts are written last: without
    them an interrupted write has no effect.
    """
    deltas = (corpus.select(batch, F.explode(distinct_buckets(text, num_features)).alias("idx"))
              .groupBy(batch, "idx").agg(F.count(F.lit(1)).alias("df")))
    counts = corpus.groupBy(batch).agg(F.count(F.lit(1)).alias("n_docs"))
    write_no = stored_table(spark, f"{root}/doc_counts", "n_docs BIGINT, write_no BIGINT").agg(
        F.coalesce(F.max("write_no") + 1, F.lit(0))).first()[0]
    deltas.write.mode("overwrite").parquet(f"{root}/df_deltas/write_no={write_no}")
    counts.write.mode("overwrite").parquet(f"{root}/doc_counts/write_no={write_no}")


def _last_written(rows: DataFrame, counts: DataFrame, batch: str) -> DataFrame:
    """The rows that belong to the last write of their batch."""
    last = counts.groupBy(F.col(batch).alias("_batch")).agg(F.max("write_no").alias("_last"))  # one row per batch
    return rows.join(last, F.col(batch).eqNullSafe(F.col("_batch")) & (F.col("write_no") == F.col("_last")), "left_semi")


def df_deltas(spark: SparkSession, root: str, after: int | None = None) -> DataFrame:
    """The stored deltas ``(idx, df, batch_no)`` of a corpus table, also if no batch had a token.

    With ``after`` only those of later batches; folders written before the first of them aren't read.
    """
    deltas = stored_table(spark, f"{root}/df_deltas", "idx BIGINT, df BIGINT, batch_no BIGINT, write_no BIGINT")
    counts = stored_table(spark, f"{root}/doc_counts", "batch_no BIGINT, write_no BIGINT")
    if after is not None:
        counts = counts.where(F.col("batch_no") > after)
        first = counts.agg(F.min("write_no")).first()[0]
        deltas = deltas.where((F.col("batch_no") > after) & (F.col("write_no") >= F.lit(first)))
    return _last_written(deltas, counts, "batch_no").select("idx", "df", "batch_no")


def compact_df_deltas(spark: SparkSession, root: str, state_path: str, batch: str = "batch_id") -> DataFrame:
    """Sum the stored deltas into a state table ``(idx, df, n_docs)`` and return it."""
    counts = spark.read.parquet(f"{root}/doc_counts")
    deltas = _last_written(spark.read.parquet(f"{root}/df_deltas"), counts, batch)
    n_docs = _last_written(counts, counts, batch).agg(F.sum("n_docs")).scalar()
    state = deltas.groupBy("idx").agg(F.sum("df").alias("df")).where(F.col("df") > 0).select(
        F.col("idx").cast("int"), F.col("df").cast("bigint"), n_docs.cast("bigint").alias("n_docs"))
    state.write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path)
