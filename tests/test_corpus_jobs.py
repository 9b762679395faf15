"""Corpus table appends, text round trips, model versions, restartable ingest and merges."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from termlens.plans import ingest as ing
from termlens.plans import upsert as ups
from termlens.sources import corpus as corpus_io


def _root(name):
    return os.path.join(tempfile.mkdtemp(prefix="termlens-t-"), name)


def test_append_keeps_order_and_replays(spark):
    root = _root("corpus")
    a = spark.createDataFrame([(5, "e"), (1, "a"), (3, None)], "doc_id BIGINT, text STRING")
    b = spark.createDataFrame([(2, "b")], "doc_id BIGINT, text STRING")
    assert corpus_io.append_batch(spark, root, a, ["doc_id"]) == 0
    assert corpus_io.append_batch(spark, root, b, ["doc_id"]) == 1
    corpus_io.append_batch(spark, root, a, ["doc_id"])
    got = [(r["position"], r["batch_no"], r["text"]) for r in
           corpus_io.read_corpus(spark, root).orderBy("position").collect()]
    assert got == [(0, 0, "a"), (1, 0, None), (2, 0, "e"), (3, 1, "b"), (4, 2, "a"), (5, 2, None), (6, 2, "e")]


def test_uncommitted_batch_is_invisible_and_rewritten(spark):
    root = _root("corpus")
    a = spark.createDataFrame([(1, "a")], "doc_id BIGINT, text STRING")
    corpus_io.append_batch(spark, root, a, ["doc_id"])
    # An interrupted attempt: documents written, no commit.
    half = spark.createDataFrame([(99, "partial", 1)], "position BIGINT, text STRING, batch_no BIGINT")
    half.write.mode("append").partitionBy("batch_no").parquet(f"{root}/docs")
    assert corpus_io.read_corpus(spark, root).count() == 1
    corpus_io.append_batch(spark, root, spark.createDataFrame([(2, "b")], "doc_id BIGINT, text STRING"), ["doc_id"])
    assert sorted(r["text"] for r in corpus_io.read_corpus(spark, root).collect()) == ["a", "b"]


def test_text_round_trip_over_many_splits(spark):
    path = _root("lines")
    rows = [(i, f"line {i} " + "x" * (i % 50)) for i in range(3000)] + [(3000, None), (3001, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    corpus_io.export_lines(docs, path, num_files=3)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = [(r["position"], r["text"]) for r in corpus_io.read_text_corpus(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(back) == [(i, t if t is not None else "") for i, t in rows]


def test_model_versions(spark):
    root = _root("model")
    m1 = spark.createDataFrame([(1, 0.5)], "idx INT, weight DOUBLE")
    m2 = spark.createDataFrame([(2, 1.5), (3, 0.0)], "idx INT, weight DOUBLE")
    corpus_io.write_model(spark, root, m1)
    corpus_io.write_model(spark, root, m2)
    got = sorted(tuple(r) for r in corpus_io.read_model(spark, root).collect())
    assert got == [(2, 1.5, 1048576, "java_string_hash"), (3, 0.0, 1048576, "java_string_hash")]


def test_resume_equals_one_ingest(spark, sf0001):
    mail = spark.read.parquet(f"{sf0001}/mail_raw.parquet")
    runs = spark.read.parquet(f"{sf0001}/fetch_runs.parquet")
    docs = spark.read.parquet(f"{sf0001}/corpus_docs.parquet")
    one = _root("one")
    corpus_io.register_table(spark, one, f"{sf0001}/corpus_docs.parquet")
    expected = sorted(tuple(r) for r in ing.ingest_to_corpus(spark, one, mail, runs).collect())
    two = _root("two")
    corpus_io.register_table(spark, two, f"{sf0001}/corpus_docs.parquet")
    ing.ingest_in_batches(spark, two, mail, runs, stop_after=1)
    ing.ingest_in_batches(spark, two, mail, runs, stop_after=2)
    got = sorted(tuple(r) for r in ing.ingest_in_batches(spark, two, mail, runs).collect())
    assert got == expected
    n_seed = docs.count()
    assert min(r[2] for r in got) >= n_seed
    seeded = corpus_io.read_corpus(spark, two).where(F.col("position") < n_seed).count()
    assert seeded == n_seed


def test_later_mail_is_ingested_once_and_earlier_rows_stay(spark, sf0001):
    mail = spark.read.parquet(f"{sf0001}/mail_raw.parquet")
    runs = spark.read.parquet(f"{sf0001}/fetch_runs.parquet")
    root = _root("days")
    cut = mail.approxQuantile("run_id", [0.5], 0.0)[0]
    first = {r.fetch_id: tuple(r) for r in ing.ingest_in_batches(spark, root, mail.where(F.col("run_id") <= cut), runs).collect()}
    ing.ingest_in_batches(spark, root, mail, runs, stop_after=1)
    for _ in range(2):
        rows = [tuple(r) for r in ing.ingest_in_batches(spark, root, mail, runs).collect()]
        assert {r[0]: r for r in rows}.items() >= first.items()
        assert sorted(r[0] for r in rows) == sorted(
            r.fetch_id for r in ing.decode_fetches(mail).where("reason IS NULL").select("fetch_id").collect())
        assert len({r[2] for r in rows}) == len(rows)
    assert corpus_io.committed_batches(spark, root).count() == mail.select("run_id").distinct().count()


def test_upsert_is_idempotent_and_batch_order_free(spark, sf0001):
    mail = spark.read.parquet(f"{sf0001}/mail_raw.parquet")
    once = _root("once")
    ups.merge_fetches(spark, once, mail)
    want = sorted(tuple(r) for r in ups.read_messages(spark, once).select(
        "mailbox_id", "uid", "first_fetch_id", "n_fetches", "text").collect())
    steps = _root("steps")
    cut = mail.approxQuantile("fetch_id", [0.5], 0.0)[0]
    ups.merge_fetches(spark, steps, mail.where(F.col("fetch_id") <= cut))
    ups.merge_fetches(spark, steps, mail.where(F.col("fetch_id") > cut))
    ups.merge_fetches(spark, steps, mail.where(F.col("fetch_id") <= cut))
    got = sorted(tuple(r) for r in ups.read_messages(spark, steps).select(
        "mailbox_id", "uid", "first_fetch_id", "n_fetches", "text").collect())
    assert got == want
