"""Jobs without a SQL statement, checked against direct computations."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from termlens import jobs
from termlens.functions.text import tokens
from termlens.operators import model as mdl


def _d(rows, digits=6):
    return {k: round(v, digits) for k, v in rows}


def test_history_equals_model_of_each_prefix(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    docs = jobs.table(spark, d, "corpus_docs")
    hist = jobs.model_history(spark, d)
    for b in sorted(r[0] for r in docs.select("batch_id").distinct().collect()):
        prefix = docs.where(F.col("batch_id") <= b)
        want = _d((r["idx"], r["weight"]) for r in mdl.relevance_vector(prefix).collect())
        got = _d((r["idx"], r["weight"]) for r in hist.where(F.col("batch_id") == b).collect())
        assert got == want, b


def test_folder_models_equal_models_of_each_mailbox(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    from termlens.plans import ingest as ing
    docs = ing.decode_fetches(jobs.table(spark, d, "mail_raw")).where(F.col("reason").isNull()).cache()
    folders = jobs.table(spark, d, "mail_folders").collect()
    got = jobs.folder_models(spark, d).collect()
    checked = 0
    for f in folders[:8]:
        mine = docs.where(F.col("mailbox_id") == f["mailbox_id"]).select(
            F.row_number().over(Window.orderBy("fetched_at", "fetch_id")).cast("bigint").alias("doc_id"), "text")
        if mine.count() == 0:
            continue
        want = _d((r["idx"], r["weight"]) for r in mdl.relevance_vector(
            mine, n=f["window_size"] or 500, latest=f["window_mode"] == "latest").collect())
        have = _d((r["idx"], r["weight"]) for r in got if r["mailbox_id"] == f["mailbox_id"])
        assert have == want, f["mailbox_id"]
        checked += 1
    assert checked > 0


def test_approximate_statistics_within_bounds(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    docs = jobs.table(spark, d, "corpus_docs")
    toks = docs.select(F.explode(tokens("text")).alias("term"))
    total = toks.count()
    exact = {r["term"]: r["count"] for r in toks.groupBy("term").count().collect()}
    freq = {r["term"]: r["est_count"] for r in jobs.frequent_terms(spark, d).collect()}
    for term, n in exact.items():
        if n >= 0.001 * total:
            assert term in freq
        if n < 0.0005 * total:
            assert term not in freq
    for term, est in freq.items():
        assert abs(est - exact[term]) <= 0.0005 * total

    est = jobs.distinct_terms_estimate(spark, d).first()
    from termlens.functions.hashing import term_bucket
    n_buckets = toks.distinct().select(term_bucket("term").alias("i")).distinct().count()
    assert abs(est["n_terms"] - len(exact)) <= 0.05 * len(exact)
    assert abs(est["n_buckets"] - n_buckets) <= 0.05 * n_buckets

    lengths = sorted(r[0] for r in docs.select(F.size(tokens("text"))).collect())
    n = len(lengths)
    for row in jobs.document_length_quantiles(spark, d).collect():
        ranks = [i for i, v in enumerate(lengths) if v == row["value"]]
        assert ranks and min(abs(i - row["q"] * n) for i in ranks) <= 0.01 * n + 1


def test_folder_top_terms_equal_top_terms_of_each_mailbox(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    from termlens.plans import ingest as ing
    docs = ing.decode_fetches(jobs.table(spark, d, "mail_raw")).where(F.col("reason").isNull()).cache()
    got = jobs.folder_top_terms(spark, d).collect()
    for f in jobs.table(spark, d, "mail_folders").orderBy("mailbox_id").collect()[:4]:
        mine = docs.where(F.col("mailbox_id") == f["mailbox_id"]).select(
            F.row_number().over(Window.orderBy("fetched_at", "fetch_id")).cast("bigint").alias("doc_id"), "text")
        n, latest = f["window_size"] or 500, f["window_mode"] == "latest"
        want = [(r["rank"], r["term"], round(r["score"], 6)) for r in mdl.top_terms(
            mdl.window_docs(mine, n, latest), mdl.relevance_vector(mine, n=n, latest=latest), k=20).collect()]
        have = sorted((r["rank"], r["term"], round(r["score"], 6)) for r in got if r["mailbox_id"] == f["mailbox_id"])
        assert have == sorted(want), f["mailbox_id"]
