"""Repeated runs of the model builder over one lasting folder.

Each run appends the mail that no earlier run handled to the corpus table in the
folder, replaces the saved model and adds a row to the report. Below the folder:

* the corpus table, see :mod:`termlens.sources.corpus`;
* ``handled/``: the fetches that each run took, those without a document included;
* ``df_deltas/``, ``doc_counts/`` and ``df_state/``: document frequencies by batch, so a run counts new documents only;
* ``model/``: the saved models, of which readers take the newest;
* ``report/``: one row per run.

A run takes effect when its corpus batch is committed. One that stops earlier
leaves nothing that counts, and its mail is taken by the next run. One that stops
later is finished by the next run before that begins.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.config import DEFAULT_WINDOW_SIZE, REPORT_PROBES, materialize
from termlens.operators import model as mdl
from termlens.operators.features import idf_column
from termlens.plans.ingest import decode_fetches
from termlens.plans.relevance import write_df_deltas
from termlens.sources import corpus as corpus_io
from termlens.streaming.mail_stream import compact_frequencies, current_frequencies

HANDLED = "fetch_id BIGINT, batch_key STRING"
REPORT = "run_no INT, n_appended BIGINT, n_docs BIGINT, n_entries BIGINT, scores MAP<STRING, DOUBLE>"
_KEY = "update:"


def _own_batches(spark: SparkSession, root: str) -> DataFrame:
    return corpus_io.committed_batches(spark, root).where(F.col("batch_key").startswith(_KEY))


def _append_new_mail(spark: SparkSession, root: str, mail: DataFrame) -> None:
    """Append the documents of unhandled fetches as one batch, by arrival and fetch id."""
    key = f"{_KEY}{uuid.uuid4().hex}"
    handled = corpus_io.stored_table(spark, f"{root}/handled", HANDLED).join(_own_batches(spark, root), "batch_key", "left_semi")
    new = mail.select("fetch_id").join(handled, "fetch_id", "left_anti").withColumn("batch_key", F.lit(key))
    new.write.mode("append").parquet(f"{root}/handled")
    taken = corpus_io.stored_table(spark, f"{root}/handled", HANDLED).where(F.col("batch_key") == key)
    outcomes = decode_fetches(mail.join(taken, "fetch_id", "left_semi"))
    docs = materialize(outcomes.where("reason IS NULL").select("fetch_id", "run_id", F.col("fetched_at").alias("arrived_at"), "text", "n_lines"))
    corpus_io.append_batch(spark, root, docs, ["arrived_at", "fetch_id"], key)


def _current_model(spark: SparkSession, root: str, n: int) -> DataFrame:
    """The relevance vector of the first ``n`` documents, from stored document frequencies and the batches that hold the window."""
    commits = corpus_io.committed_batches(spark, root).where("n_docs > 0")
    counted = corpus_io.stored_table(spark, f"{root}/doc_counts", "n_docs BIGINT, batch_no BIGINT")
    missing = [r.batch_no for r in commits.join(counted, "batch_no", "left_anti").select("batch_no").collect()]  # usually the last batch
    if missing:
        write_df_deltas(spark, root, corpus_io.read_corpus(spark, root, F.col("batch_no").isin(missing)), "batch_no")
    so_far = F.sum("n_docs").over(Window.orderBy("batch_no"))  # one row per batch
    total, last = commits.select("batch_no", "n_docs", so_far.alias("_so_far")).agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)), F.min(F.when(F.col("_so_far") >= n, F.col("batch_no")))).first()
    near = corpus_io.read_corpus(spark, root, None if last is None else F.col("batch_no") <= last)
    counts = mdl.window_bucket_counts(mdl.window_docs(near, n, keys=("position",)))
    return counts.join(current_frequencies(spark, root), "idx").select(
        F.col("idx").cast("int"), (idf_column(F.col("df"), F.lit(total)) * F.col("wtf").cast("double")).alias("weight"))


def _publish(spark: SparkSession, root: str, n: int, probes: Sequence[str], compact_every: int) -> None:
    """Replace the saved model and report the last committed run."""
    own = _own_batches(spark, root).agg(F.count("*").alias("runs"), F.max_by("n_docs", "batch_no").alias("appended")).first()
    corpus_io.write_model(spark, f"{root}/model", _current_model(spark, root, n))
    if own.runs % compact_every == 0:
        compact_frequencies(spark, root)
    model = corpus_io.read_model(spark, f"{root}/model")
    terms = spark.createDataFrame([(t,) for t in probes], "term STRING")
    scores = mdl.term_scores(terms, model).agg(F.map_from_entries(F.collect_list(F.struct("term", "score"))).alias("scores"))
    n_docs = corpus_io.committed_batches(spark, root).agg(F.sum("n_docs").alias("n_docs"))
    row = mdl.model_stats(model).join(n_docs).join(scores).select(  # one row each
        F.lit(own.runs - 1).cast("int").alias("run_no"), F.lit(own.appended).cast("bigint").alias("n_appended"), "n_docs", "n_entries", "scores")
    row.write.mode("append").parquet(f"{root}/report")


def update_model(spark: SparkSession, root: str, mail: DataFrame, n: int = DEFAULT_WINDOW_SIZE,
                 probes: Sequence[str] = tuple(REPORT_PROBES), compact_every: int = 20) -> DataFrame:
    """One run over all ``mail`` delivered so far; returns the report of all runs.

    Documents are appended after the stored ones, by arrival time and fetch id;
    stored ones never change. The model is that of the first ``n`` documents,
    with document frequencies over the whole corpus. A report row has the
    run's number from 0, the documents it appended, those in the corpus
    afterwards, the model's entries and the scores of the different terms
    ``probes``. Runs must not overlap.
    """
    if run_report(spark, root).count() < _own_batches(spark, root).count():
        _publish(spark, root, n, probes, compact_every)
    _append_new_mail(spark, root, mail)
    _publish(spark, root, n, probes, compact_every)
    return run_report(spark, root)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of all runs in ``root``, empty before the first."""
    return corpus_io.stored_table(spark, f"{root}/report", REPORT)
