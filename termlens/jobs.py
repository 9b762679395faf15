"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``mail_raw``, ``fetch_runs``, ``mail_folders``, ``corpus_docs``,
``saved_vectors``, ``probe_terms``; one ``<name>.parquet`` each) and returns
the job's result as a DataFrame. Jobs that write tables (corpus, model,
quarantine, deltas) write into a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, DEFAULT_WINDOW_SIZE, REPORT_PROBES, fresh_dir, materialize
from termlens.functions.features import distinct_buckets
from termlens.functions.hashing import term_bucket
from termlens.functions.text import code_points, replace_non_alnum, tokens
from termlens.operators import features as feat
from termlens.operators import mail as mailops
from termlens.operators import model as mdl
from termlens.operators import search
from termlens.operators import sketches
from termlens.operators import vectors as vec
from termlens.plans import ingest as ing
from termlens.plans import legacy
from termlens.plans import mailboxes
from termlens.plans import relevance as rel
from termlens.plans import upsert as ups
from termlens.sources import corpus as corpus_io
from termlens.sources import mail as mail_io

log = logging.getLogger("termlens")


# Tables whose rows carry the heavy per-row work (tokenising, hashing, MIME decoding).
WIDE_TABLES = {"corpus_docs", "mail_raw", "saved_vectors"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarse input over the cluster before per-row work.

    A file stored as one row group is read by one task. When a scan yields
    fewer partitions than the cluster runs tasks at once, the rows are
    redistributed round-robin; a large input already has enough splits and
    is left as it is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return spread(df) if name in WIDE_TABLES else df


def _corpus(spark, d):
    return table(spark, d, "corpus_docs")


# ------------------------------------------------------------------ mail bodies and cleaning

def _decoded(spark, d, **kw):
    return ing.decode_fetches(table(spark, d, "mail_raw"), **kw)


def _bodies(spark, d):
    """Messages that become documents: ``(fetch_id, body)``."""
    mail = table(spark, d, "mail_raw").select("fetch_id", "raw")
    parsed = mail_io.parse_mime(mail)
    return mailops.drop_empty_bodies(mailops.with_body(parsed))


def mime_parts(spark, d):
    return mail_io.mime_parts(table(spark, d, "mail_raw"))


def select_body(spark, d):
    parsed = mail_io.parse_mime(table(spark, d, "mail_raw").select("fetch_id", "raw"))
    return mailops.select_body(mailops.with_body(parsed))


def drop_undecodable(spark, d):
    parsed = mail_io.parse_mime(table(spark, d, "mail_raw").select("fetch_id", "raw"))
    return mailops.drop_undecodable(mailops.with_body(parsed))


def drop_empty_bodies(spark, d):
    return _bodies(spark, d)


def body_lines(spark, d):
    return mailops.body_lines(_bodies(spark, d))


def lines_without_quotes(spark, d):
    return mailops.drop_quoted(body_lines(spark, d))


def lines_without_markup(spark, d):
    return mailops.drop_markup(body_lines(spark, d))


def lines_without_attributions(spark, d):
    return mailops.drop_attribution(body_lines(spark, d))


def flattened_bodies(spark, d):
    return mailops.flattened(_bodies(spark, d))


def alnum_bodies(spark, d):
    return flattened_bodies(spark, d).select("fetch_id", replace_non_alnum("text").alias("text"))


def cleaned_messages(spark, d):
    return mailops.with_clean_text(_bodies(spark, d)).select("fetch_id", "n_lines", "text")


def charset_counts(spark, d):
    return ing.charset_profile(mime_parts(spark, d))


def mime_layouts(spark, d):
    return ing.layout_profile(_decoded(spark, d, with_layout=True))


def quarantined_messages(spark, d):
    outcomes = _decoded(spark, d, keep_raw=True)
    bad = ing.quarantine(outcomes)
    path = fresh_dir(spark, "quarantine")
    ing.write_quarantine(bad, path)
    return spark.read.parquet(path).select("fetch_id", "mailbox_id", "uid", "reason")


def replay_quarantined_mail(spark, d):
    """Retry quarantined mail with unknown charsets read as UTF-8, and append what now yields a document."""
    bad = ing.quarantine(_decoded(spark, d, keep_raw=True))
    return ing.replay_quarantined(spark, fresh_dir(spark, "replayed-mail"), bad)


def run_ingest_stats(spark, d):
    return ing.ingest_stats(_decoded(spark, d))


def folder_ingest_stats(spark, d):
    return ing.folder_stats(_decoded(spark, d))


def refetch_summary(spark, d):
    return ups.dedupe_fetches(table(spark, d, "mail_raw"))


def legacy_corpus_lines(spark, d):
    return legacy.legacy_lines(table(spark, d, "mail_raw"))


def migrate_legacy_corpus(spark, d):
    return legacy.migrate_corpus(spark, table(spark, d, "corpus_docs"), fresh_dir(spark, "migrated-corpus"))


# ------------------------------------------------------------------ ingest into the corpus

def _seeded_corpus(spark, d, name):
    """A new corpus table that begins with the stored documents, which stay where they are."""
    root = fresh_dir(spark, name)
    corpus_io.register_table(spark, root, f"{d}/corpus_docs.parquet")
    return root


def ingest_mail(spark, d):
    root = _seeded_corpus(spark, d, "ingest-corpus")
    return ing.ingest_to_corpus(spark, root, table(spark, d, "mail_raw"), table(spark, d, "fetch_runs"))


def resume_ingest(spark, d):
    """Ingest interrupted after two batches, then restarted to completion."""
    root = _seeded_corpus(spark, d, "resume-corpus")
    mail, runs = table(spark, d, "mail_raw"), table(spark, d, "fetch_runs")
    ing.ingest_in_batches(spark, root, mail, runs, stop_after=2)
    return ing.ingest_in_batches(spark, root, mail, runs)


def run_health_report(spark, d):
    mail, runs = table(spark, d, "mail_raw"), table(spark, d, "fetch_runs")
    docs = ing.ingest_rows(ing.decode_fetches(mail), ing.fetch_positions(mail, runs))
    return ing.run_health(runs, mail, docs)


def upsert_messages(spark, d):
    root = fresh_dir(spark, "ingested-messages")
    ups.merge_fetches(spark, root, table(spark, d, "mail_raw"))
    return ups.read_messages(spark, root).select("mailbox_id", "uid", "first_fetch_id", "n_fetches", "text")


def recent_mail_model(spark, d):
    docs = materialize(ups.dedupe_documents(table(spark, d, "mail_raw")))
    received = docs.withColumn("received", F.coalesce("internal_date", "fetched_at"))
    window = mdl.window_docs(received, DEFAULT_WINDOW_SIZE, True, ("received", "mailbox_id", "uid"),
                             id_col="first_fetch_id")
    return mdl.relevance_from_window(received, window)


def international_mail_model(spark, d):
    """The model of fetched mail that keeps words of all languages, and lines that start with Only or Once."""
    bodies = mailops.drop_empty_bodies(mailops.with_body(
        mail_io.parse_mime(table(spark, d, "mail_raw").select("fetch_id", "fetched_at", "raw"))), ("fetch_id", "fetched_at"))
    docs = materialize(mailops.with_clean_text(bodies, drop_prefixes=(">", "<", "On "), strip=r"[^\p{L}\p{M}\p{N}]").select(
        "fetch_id", "fetched_at", "text"))
    window = mdl.window_docs(docs, keys=("fetched_at", "fetch_id"), id_col="fetch_id")
    return mdl.relevance_from_window(docs, window, min_chars=1)


def folder_models(spark, d):
    outcomes = _decoded(spark, d).where(F.col("reason").isNull())
    docs = materialize(outcomes.select("mailbox_id", "fetched_at", "fetch_id", "text"))
    return rel.folder_models(docs, table(spark, d, "mail_folders"))


def folder_top_terms(spark, d):
    """The 20 best window terms of each listed mailbox's own relevance model."""
    outcomes = _decoded(spark, d).where(F.col("reason").isNull())
    docs = materialize(outcomes.select("mailbox_id", "fetched_at", "fetch_id", "text"))
    return rel.folder_top_terms(docs, table(spark, d, "mail_folders"))


def daily_mail_digest(spark, d):
    """The five messages of each mailbox and day that score best in the corpus's relevance model, with their subjects."""
    return mailboxes.daily_digest(table(spark, d, "mail_raw"), mdl.relevance_vector(_corpus(spark, d)))


def inbox_filing(spark, d):
    """For each message in an inbox, the folder of the same account whose own relevance model it matches best."""
    fetches = materialize(_decoded(spark, d).select("mailbox_id", "uid", "fetched_at", "fetch_id", "reason", "text"))
    folders = table(spark, d, "mail_folders")
    models = rel.folder_models(fetches.where("reason IS NULL").select("mailbox_id", "fetched_at", "fetch_id", "text"), folders)
    return mailboxes.filing_suggestions(fetches, materialize(models), folders)


def score_new_messages(spark, d):
    model = mdl.relevance_vector(_corpus(spark, d))
    return mdl.score_documents(cleaned_messages(spark, d), model)


# ------------------------------------------------------------------ corpus text and tokens

def lowercase_corpus(spark, d):
    return feat.lowercased(_corpus(spark, d))


def corpus_pieces(spark, d):
    return feat.split_pieces(_corpus(spark, d))


def corpus_tokens(spark, d):
    return feat.document_tokens(_corpus(spark, d))


def append_corpus_batches(spark, d):
    """Append every corpus batch in order, then the first batch once more; read back."""
    docs = _corpus(spark, d)
    root = fresh_dir(spark, "append-corpus")
    first = docs.agg(F.min("batch_id")).first()[0]
    corpus_io.append_batches(spark, root, docs.select("doc_id", "batch_id", "text"), "batch_id", ["doc_id"])
    corpus_io.append_batch(spark, root, docs.where(F.col("batch_id") == first).select("doc_id", "text"),
                           ["doc_id"], batch_key="replay")
    return corpus_io.read_corpus(spark, root).select("position", F.col("batch_no"), "text")


def export_corpus_lines(spark, d):
    path = fresh_dir(spark, "corpus-export")
    corpus_io.export_lines(_corpus(spark, d), path)
    return corpus_io.read_text_corpus(spark, path).select(F.col("position").alias("line_no"), "text")


def corpus_document_stats(spark, d):
    docs = _corpus(spark, d)
    win = mdl.window_ids(docs).select("doc_id", F.lit(True).alias("in_window"))
    stats = docs.select(
        "doc_id", code_points("text").alias("n_chars"),
        F.size(tokens("text")).cast("bigint").alias("n_tokens"),
        F.size(distinct_buckets("text")).cast("bigint").alias("n_buckets"))
    return stats.join(F.broadcast(win), "doc_id", "left").select(
        "doc_id", "n_chars", "n_tokens", "n_buckets", F.coalesce("in_window", F.lit(False)).alias("in_window"))


def corpus_batch_stats(spark, d):
    docs = _corpus(spark, d)
    return docs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.size(tokens("text")) == 0).cast("bigint").alias("n_tokenless"),
        F.sum(code_points("text") + 1).cast("bigint").alias("n_chars"),
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))


def duplicate_documents(spark, d):
    docs = _corpus(spark, d).where(F.col("text").isNotNull())
    # Group on a 256-bit digest plus the length, not on the text itself, so
    # long documents do not travel through the shuffle.
    groups = docs.groupBy(F.sha2("text", 256).alias("_h"), F.length("text").alias("_len")).agg(
        F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("batch_id").alias("n_batches"))
    return groups.where(F.col("n_copies") >= 2).select(
        "first_doc_id", "n_copies", "n_batches", F.col("_len").cast("bigint").alias("n_chars"))


def bucket_collisions(spark, d):
    toks = _corpus(spark, d).select(F.explode(tokens("text")).alias("term"))
    per_term = toks.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    per_term = per_term.withColumn("idx", term_bucket("term"))
    return per_term.groupBy("idx").agg(
        F.count(F.lit(1)).alias("n_terms"), F.array_sort(F.collect_list("term")).alias("terms"),
        F.sum("n").alias("n_occurrences")).where(F.col("n_terms") >= 2)


def distinct_terms_estimate(spark, d):
    return sketches.distinct_terms_estimate(_corpus(spark, d))


def frequent_terms(spark, d):
    return sketches.frequent_terms(_corpus(spark, d))


def document_length_quantiles(spark, d):
    lengths = _corpus(spark, d).select(F.size(tokens("text")).alias("n_tokens"))
    return sketches.length_quantiles(lengths)


# ------------------------------------------------------------------ features

def term_index(spark, d):
    return feat.term_index(_corpus(spark, d))


def hashed_tf(spark, d):
    return feat.hashed_tf(_corpus(spark, d))


def document_frequency(spark, d):
    return feat.document_frequency(_corpus(spark, d))


def idf(spark, d):
    return feat.idf(_corpus(spark, d))


def tfidf(spark, d):
    return feat.tfidf(_corpus(spark, d))


# ------------------------------------------------------------------ relevance model

def window_first(spark, d):
    return mdl.window_ids(_corpus(spark, d))


def window_latest(spark, d):
    return mdl.window_ids(_corpus(spark, d), latest=True)


def relevance_latest(spark, d):
    return mdl.relevance_vector(_corpus(spark, d), latest=True)


def compare_windows(spark, d):
    docs = _corpus(spark, d)
    return mdl.compare_models(mdl.relevance_vector(docs), mdl.relevance_vector(docs, latest=True))


def report(spark: SparkSession, model: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """The run report: model statistics beside the scores of the fixed probe terms."""
    probes = spark.createDataFrame([(t,) for t in REPORT_PROBES], "term STRING")
    scores = mdl.term_scores(probes, model, "term", num_features)
    stats = mdl.model_stats(model, num_features)
    return scores.join(F.broadcast(stats), how="left").select(
        "term", "idx", "score", "n_entries", "n_nonzero", "density_pct")


def build_and_save_model(spark: SparkSession, docs: DataFrame, model_root: str,
                         n: int = DEFAULT_WINDOW_SIZE) -> DataFrame:
    """Build the first-``n`` relevance model, save it as the newest version and log the report."""
    model = mdl.relevance_vector(docs, n)
    corpus_io.write_model(spark, model_root, model)
    saved = corpus_io.read_model(spark, model_root)
    for row in report(spark, saved).collect():  # three probe rows
        log.info("model report: %s", row.asDict())
    return saved


def relevance_model(spark, d):
    saved = build_and_save_model(spark, _corpus(spark, d), fresh_dir(spark, "model"))
    return saved.select("idx", "weight")


def saved_model_roundtrip(spark, d):
    root = fresh_dir(spark, "model")
    model = mdl.relevance_vector(_corpus(spark, d))
    corpus_io.write_model(spark, root, model)
    corpus_io.write_model(spark, root, model)
    return corpus_io.read_model(spark, root)


def model_statistics(spark, d):
    return mdl.model_stats(mdl.relevance_vector(_corpus(spark, d)))


def probe_report(spark, d):
    return report(spark, mdl.relevance_vector(_corpus(spark, d)))


def top_terms(spark, d):
    docs = _corpus(spark, d)
    return mdl.top_terms(mdl.window_docs(docs), mdl.relevance_vector(docs))


def search_documents(spark, d):
    """The ten documents in which each probe term or phrase weighs most."""
    return search.search_documents(_corpus(spark, d), table(spark, d, "probe_terms"))


def probe_scores(spark, d):
    model = mdl.relevance_vector(_corpus(spark, d))
    return mdl.term_scores(table(spark, d, "probe_terms"), model).select("probe_id", "term", "idx", "score")


def folded_probe_scores(spark, d):
    model = mdl.relevance_vector(_corpus(spark, d))
    return mdl.folded_term_scores(table(spark, d, "probe_terms"), model).select(
        "probe_id", "folded", "idx", "score")


def model_builder_run(spark, d):
    """Append all fetched mail to the corpus, rebuild and save the model, report."""
    root = _seeded_corpus(spark, d, "builder-corpus")
    mail, runs = table(spark, d, "mail_raw"), table(spark, d, "fetch_runs")
    outcomes = materialize(ing.decode_fetches(mail))
    ing.ingest_to_corpus(spark, root, mail, runs, outcomes)
    for row in ing.ingest_stats(outcomes).collect():  # one row per fetch run
        log.info("ingest: %s", row.asDict())
    corpus = corpus_io.read_corpus(spark, root).select(F.col("position").alias("doc_id"), "text")
    saved = build_and_save_model(spark, corpus, f"{root}/model")
    return saved.select("idx", "weight")


def model_history(spark, d):
    return rel.model_history(_corpus(spark, d))


def merged_df_deltas(spark, d):
    docs = _corpus(spark, d)
    root = fresh_dir(spark, "df-deltas")
    rel.write_df_deltas(spark, root, docs)
    first = docs.agg(F.min("batch_id")).first()[0]
    rel.write_df_deltas(spark, root, docs.where(F.col("batch_id") == first))  # a replayed batch
    return rel.compact_df_deltas(spark, root, f"{root}/state")


# ------------------------------------------------------------------ stored vectors

def _vectors(spark, d):
    return table(spark, d, "saved_vectors")


def validate_vectors(spark, d):
    checked = vec.with_problem(_vectors(spark, d))
    path = fresh_dir(spark, "vector-quarantine")
    checked.where(~F.col("valid")).drop("valid", "problem").write.parquet(path)
    return checked.select("vec_id", "valid", "problem")


def pairwise_vector_sums(spark, d):
    return vec.pairwise_sums(_vectors(spark, d))


def packed_counts(spark, d):
    return vec.pack_counts(_corpus(spark, d))


def unpacked_vectors(spark, d):
    return vec.unpack(vec.valid_vectors(_vectors(spark, d)))


def repaired_vectors(spark, d):
    vectors = _vectors(spark, d)
    vec.unrepairable(vectors).write.parquet(fresh_dir(spark, "vector-rejects"))
    return vec.repair(vectors)


def summed_vectors(spark, d):
    return vec.sum_by_kind(_vectors(spark, d))


def folded_window(spark, d):
    return vec.fold_window(_corpus(spark, d))


def idf_from_vectors(spark, d):
    return vec.idf_from_vectors(_vectors(spark, d))


def relevance_from_vectors(spark, d):
    return vec.relevance_from_vectors(_vectors(spark, d))
