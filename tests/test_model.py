"""Document frequency, IDF, windows and the relevance vector on a small corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termlens.operators import features as feat
from termlens.operators import model as mdl
from termlens.operators import vectors as vec

FOUR_DOCS = ["Spark spark the fast", "the Hadoop is ok", "the spark rocks", "The aan ac0"]


@pytest.fixture(scope="module")
def four(spark):
    return spark.createDataFrame(list(enumerate(FOUR_DOCS)), "doc_id BIGINT, text STRING")


def _as_dict(df):
    return {r["idx"]: round(r["weight"], 6) for r in df.collect()}


def test_all_four(four):
    got = _as_dict(mdl.relevance_vector(four, n=4))
    assert got == {96334: 1.832581, 114801: 0.0, 586461: 1.532477, 683438: 0.916291,
                   920613: 0.916291, 1038428: 0.916291}
    stats = mdl.model_stats(mdl.relevance_vector(four, n=4)).first()
    assert (stats["n_entries"], stats["n_nonzero"]) == (6, 5)


def test_first_and_latest_two(four):
    assert _as_dict(mdl.relevance_vector(four, n=2)) == {
        114801: 0.0, 586461: 1.021651, 920613: 0.916291, 1038428: 0.916291}
    assert _as_dict(mdl.relevance_vector(four, n=2, latest=True)) == {
        96334: 1.832581, 114801: 0.0, 586461: 0.510826, 683438: 0.916291}


def test_empty_document_counts(spark):
    docs = spark.createDataFrame(list(enumerate(FOUR_DOCS + [""])), "doc_id BIGINT, text STRING")
    got = {r["idx"]: r["idf"] for r in feat.idf(docs).collect()}
    assert got[114801] == pytest.approx(math.log(6 / 5))
    assert feat.document_frequency(docs).first()["n_docs"] == 5


def test_fold_equals_sum_and_partitioning_changes_nothing(four):
    model = _as_dict(mdl.relevance_vector(four, n=3))
    folded = _as_dict(vec.fold_window(four, n=3))
    assert folded == model
    assert _as_dict(mdl.relevance_vector(four.repartition(3), n=3)) == model


def test_term_scores(spark, four):
    model = mdl.relevance_vector(four, n=4)
    probes = spark.createDataFrame([(1, "spark"), (2, "Spark"), (3, None), (4, "")], "probe_id INT, term STRING")
    got = {r["probe_id"]: (r["idx"], r["score"]) for r in mdl.term_scores(probes, model).collect()}
    assert got[1] == (586461, pytest.approx(1.532477, abs=1e-6))
    assert got[3] == (None, None)
    assert got[4] == (0, 0.0)
    folded = {r["probe_id"]: r["score"] for r in mdl.folded_term_scores(probes, model).collect()}
    assert folded[2] == pytest.approx(1.532477, abs=1e-6)


def test_window_ids(four):
    first = {r["doc_id"]: r["rank"] for r in mdl.window_ids(four, n=2).collect()}
    latest = {r["doc_id"]: r["rank"] for r in mdl.window_ids(four, n=2, latest=True).collect()}
    assert first == {0: 0, 1: 1} and latest == {3: 0, 2: 1}


def test_hashed_tf_sums_to_token_count(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/corpus_docs.parquet")
    from termlens.functions.text import tokens
    per_doc = feat.hashed_tf(docs).groupBy("doc_id").agg(F.sum("tf").alias("s"))
    expected = docs.select("doc_id", F.size(tokens("text")).alias("n")).where("n > 0")
    assert per_doc.join(expected, "doc_id").where("s != n").count() == 0
    assert per_doc.count() == expected.count()


def test_one_task_counts_the_buckets_of_little_text(spark, monkeypatch):
    monkeypatch.setattr("termlens.functions.features.TEXT_PER_TASK", 1000)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('mail about spark ', 10) AS text").coalesce(1)
    counted = feat.hashed_tf(docs)
    assert counted.count() == 1200 and {r.tf for r in counted.collect()} == {10}
    assert counted.groupBy(F.spark_partition_id()).agg(F.countDistinct("doc_id").alias("n")).agg(F.max("n")).first()[0] < 40


def test_weights_are_made_where_little_text_is_counted(spark, monkeypatch):
    monkeypatch.setattr("termlens.functions.features.TEXT_PER_TASK", 1000)
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('mail about number', id) AS text").coalesce(1).withColumn(
        "text", F.repeat("text", 10))
    weights = feat.tfidf(docs)
    assert weights.select("doc_id").distinct().count() == 400
    assert weights.groupBy(F.spark_partition_id()).agg(F.countDistinct("doc_id").alias("n")).agg(F.max("n")).first()[0] < 40
