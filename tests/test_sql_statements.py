"""Corpus and model jobs agree with their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from termlens import jobs
from termlens import sql_statements as ref
from tests.helpers import assert_same, duck

CASES = [
    ("lowercase", jobs.lowercase_corpus, ref.LOWERCASE_SQL),
    ("split_tokens", jobs.corpus_pieces, ref.SPLIT_TOKENS_SQL),
    ("drop_short_tokens", jobs.corpus_tokens, ref.DROP_SHORT_TOKENS_SQL),
    ("term_index", jobs.term_index, ref.TERM_INDEX_SQL),
    ("hashed_tf", jobs.hashed_tf, ref.HASHED_TF_SQL),
    ("document_frequency", jobs.document_frequency, ref.DOCUMENT_FREQUENCY_SQL),
    ("idf", jobs.idf, ref.IDF_SQL),
    ("tfidf", jobs.tfidf, ref.TFIDF_SQL),
    ("window_first", jobs.window_first, ref.WINDOW_FIRST_SQL),
    ("window_latest", jobs.window_latest, ref.WINDOW_LATEST_SQL),
    ("relevance_model", jobs.relevance_model, ref.RELEVANCE_MODEL_SQL),
    ("relevance_latest", jobs.relevance_latest, ref.RELEVANCE_LATEST_SQL),
    ("model_stats", jobs.model_statistics, ref.MODEL_STATS_SQL),
    ("term_scores", jobs.probe_scores, ref.TERM_SCORES_SQL),
    ("corpus_batch_stats", jobs.corpus_batch_stats, ref.CORPUS_BATCH_STATS_SQL),
    ("duplicate_documents", jobs.duplicate_documents, ref.DUPLICATE_DOCUMENTS_SQL),
    ("dedupe_fetches", jobs.refetch_summary, ref.DEDUPE_FETCHES_SQL),
    ("sum_saved_vectors", jobs.summed_vectors, ref.SUM_SAVED_VECTORS_SQL),
    ("corpus_document_stats", jobs.corpus_document_stats, ref.CORPUS_DOCUMENT_STATS_SQL),
    ("top_relevant_terms", jobs.top_terms, ref.TOP_RELEVANT_TERMS_SQL),
    ("compare_first_latest", jobs.compare_windows, ref.COMPARE_FIRST_LATEST_SQL),
    ("term_bucket_collisions", jobs.bucket_collisions, ref.TERM_BUCKET_COLLISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)
