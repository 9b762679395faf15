"""The corpus table: registered tables, appends without documents, restarts, and streams in any order."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from termlens.plans import ingest as ing
from termlens.plans.relevance import compact_df_deltas, df_deltas, write_df_deltas
from termlens.sources import corpus as corpus_io
from termlens.streaming import mail_stream

START = datetime(2025, 5, 1)
MAIL = "fetch_id BIGINT, run_id BIGINT, mailbox_id BIGINT, uid BIGINT, internal_date TIMESTAMP, fetched_at TIMESTAMP, raw BINARY"
# Messages made up for these tests; the charset doesn't exist.
GOOD = "Subject: made up\r\n\r\nword{0} text"
BAD = "Content-Type: text/plain; charset=x-none-such\r\n\r\nlost"


def _root(name):
    return os.path.join(tempfile.mkdtemp(prefix="termlens-t-"), name)


def _mail(spark, rows):
    """Fetches (fetch_id, run_id, message), each an hour after the one with the next smaller id."""
    return spark.createDataFrame(
        [(i, run, 1, i, None, START + timedelta(hours=i), bytearray(raw.format(i).encode())) for i, run, raw in rows], MAIL)


def _runs(spark, *ids):
    return spark.createDataFrame([(i, START + timedelta(days=i)) for i in ids], "run_id BIGINT, started_at TIMESTAMP")


def _texts(df):
    return [r.text for r in df.orderBy("position").collect()]


def test_a_registered_table_is_listed_and_not_copied(spark):
    table, root = _root("docs"), _root("corpus")
    docs = spark.range(0, 5000, 5).select(F.col("id").alias("doc_id"), F.concat(F.lit("d"), "id").alias("text"))
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(table)
    corpus_io.register_table(spark, root, table)
    assert not os.path.exists(f"{root}/docs")
    new = spark.createDataFrame([(2, "b"), (1, "a")], "doc_id BIGINT, text STRING")
    assert corpus_io.append_batch(spark, root, new, ["doc_id"]) == 1
    rows = corpus_io.read_corpus(spark, root).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1002))
    assert [r.text for r in rows] == [f"d{i}" for i in range(0, 5000, 5)] + ["a", "b"]


def test_a_table_in_another_order_is_copied_in_order(spark):
    table, root = _root("docs"), _root("corpus")
    spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "doc_id BIGINT, text STRING").coalesce(1).write.parquet(table)
    corpus_io.register_table(spark, root, table)
    assert _texts(corpus_io.read_corpus(spark, root)) == ["a", None, "c"]
    empty = _root("corpus")
    spark.createDataFrame([], "doc_id BIGINT, text STRING").write.parquet(f"{table}-empty")
    corpus_io.register_table(spark, empty, f"{table}-empty")
    assert corpus_io.read_corpus(spark, empty).count() == 0 and corpus_io.corpus_state(spark, empty) == (1, 0)


def test_batches_appended_at_once_and_without_rows(spark):
    root = _root("corpus")
    docs = spark.createDataFrame([(i, i // 3, f"t{i}") for i in range(20)], "doc_id BIGINT, batch_id BIGINT, text STRING")
    corpus_io.append_batches(spark, root, docs.limit(0), "batch_id", ["doc_id"])
    corpus_io.append_batch(spark, root, docs.limit(0), ["doc_id"])
    corpus_io.append_batches(spark, root, docs.orderBy(F.desc("doc_id")), "batch_id", ["doc_id"])
    rows = corpus_io.read_corpus(spark, root).orderBy("position").collect()
    assert [(r.position, r.batch_no, r.text) for r in rows] == [(i, 1 + i // 3, f"t{i}") for i in range(20)]


def test_mail_without_a_document_stops_no_later_ingest(spark):
    root, runs = _root("ingest"), _runs(spark, 1, 2, 3)
    rows = [(1, 1, BAD)]
    assert ing.ingest_in_batches(spark, root, _mail(spark, rows), runs).count() == 0
    rows += [(2, 2, GOOD), (3, 2, BAD)]
    assert _texts(ing.ingest_in_batches(spark, root, _mail(spark, rows), runs)) == ["word2 text"]
    rows += [(4, 3, BAD)]
    for _ in range(2):
        assert _texts(ing.ingest_in_batches(spark, root, _mail(spark, rows), runs)) == ["word2 text"]
    assert corpus_io.committed_batches(spark, root).count() == 3
    assert ing.ingest_to_corpus(spark, _root("once"), _mail(spark, rows[:1]), runs).count() == 0


def test_many_daily_ingests_share_their_tables(spark):
    root, rows = _root("daily"), []
    for day in range(1, 7):
        rows.append((day, day, GOOD))
        found = ing.ingest_in_batches(spark, root, _mail(spark, rows), _runs(spark, *range(1, 7)))
        assert _texts(found) == [f"word{i} text" for i in range(1, day + 1)]
    assert sorted(os.listdir(f"{root}/ingest")) == ["batches", "rows", "steps", "taken"]


def test_jobs_do_not_grow_with_the_number_of_runs(spark):
    root, rows = _root("runs"), [(i, i, GOOD) for i in range(1, 12)]
    found = ing.ingest_in_batches(spark, root, _mail(spark, rows), _runs(spark, *range(1, 12)), batches_per_job=1)
    assert _texts(found) == [f"word{i} text" for i in range(1, 12)]
    assert corpus_io.committed_batches(spark, root).count() == 11
    assert len([d for d in os.listdir(f"{root}/commits") if d.startswith("from=")]) <= 8


def test_deltas_of_many_batches_share_files_and_replays_replace_them(spark):
    root = _root("deltas")
    docs = spark.createDataFrame([(i, i % 30, "same words") for i in range(90)], "doc_id BIGINT, batch_no BIGINT, text STRING")
    write_df_deltas(spark, root, docs, "batch_no")
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(f"{root}/df_deltas") for f in files) < 30
    write_df_deltas(spark, root, docs.where("batch_no = 3"), "batch_no")
    write_df_deltas(spark, root, docs.where("batch_no = 4").withColumn("text", F.lit("")), "batch_no")  # no longer has a word
    state = compact_df_deltas(spark, root, f"{root}/state", "batch_no").collect()
    assert len(state) == 2 and {(r.df, r.n_docs) for r in state} == {(87, 90)}
    assert {(r.batch_no, r.df) for r in df_deltas(spark, root, after=2).collect()} == {(i, 3) for i in range(3, 30) if i != 4}
    assert df_deltas(spark, root, after=29).count() == 0


def test_streamed_mail_of_one_file_is_dealt_out(spark):
    source, seen = _root("mail"), []
    random.seed(1)  # noise made up for this test, so that it doesn't compress
    mail = _mail(spark, [(i, 1, "\r\n" + random.randbytes(150_000).hex()) for i in range(1, 50)])
    mail.coalesce(1).write.parquet(source)
    stream = mail_stream._reader(spark, source, mail.schema, 1).writeStream.trigger(availableNow=True)
    stream.foreachBatch(lambda batch, _: seen.append((batch.rdd.getNumPartitions(), batch.count()))).start().awaitTermination()
    assert len(seen) == 1 and seen[0][0] > 1 and seen[0][1] == 49


def _stream(spark, root, batches, n=3, latest=False):
    """The published model after these micro-batches, as the refreshing stream makes it."""
    for i, rows in enumerate(batches):
        batch_no = mail_stream.append_micro_batch(spark, root, _mail(spark, rows), f"stream:{i}")
        assert mail_stream.append_micro_batch(spark, root, _mail(spark, rows), f"stream:{i}") == batch_no  # a replay
        write_df_deltas(spark, root, corpus_io.read_corpus(spark, root, F.col("batch_no") == batch_no), "batch_no")
        mail_stream.publish_model(spark, root, f"{root}/model", n, latest=latest)
    return sorted((r.idx, round(r.weight, 9)) for r in corpus_io.read_model(spark, f"{root}/model").collect())


@pytest.mark.parametrize("latest", [False, True])
def test_streams_give_the_same_in_any_order(spark, latest):
    days = [[(1, 1, BAD)], [(2, 1, GOOD), (3, 1, GOOD)], [(4, 1, BAD), (5, 1, GOOD)], [(6, 1, GOOD), (7, 1, GOOD)]]
    found = []
    for order in (days, days[::-1]):
        root = _root("stream")
        model = _stream(spark, root, order, latest=latest)
        docs = mail_stream.arrived_documents(spark, root)
        found.append((model, sorted((r.fetch_id, r.position, r.text) for r in docs.collect())))
    assert found[0] == found[1]
    assert [x[:2] for x in found[0][1]] == [(2, 1), (3, 2), (5, 4), (6, 5), (7, 6)]
    near = corpus_io.by_arrival(spark, root, 2, latest)
    assert sorted(r.fetch_id for r in near.collect()) == ([6, 7] if latest else [2, 3])


def test_positions_count_all_fetches_in_run_order(spark):
    root = _root("ingest")
    corpus_io.append_batch(spark, root, spark.createDataFrame([(1, "old"), (2, "older")], "doc_id BIGINT, text STRING"), ["doc_id"])
    rows = [(1, 2, GOOD), (2, 1, BAD), (3, 1, GOOD), (4, 7, GOOD)]  # run 7 isn't listed, so it comes first
    found = ing.ingest_to_corpus(spark, root, _mail(spark, rows), _runs(spark, 1, 2))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 5, "word1 text"), (3, 1, 4, "word3 text"), (4, 7, 2, "word4 text")]
