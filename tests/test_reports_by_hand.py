"""Reports, scores and packed vectors against rows worked out by hand."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timedelta

from termlens.operators import model as mdl
from termlens.operators import vectors as vec
from termlens.plans import ingest as ing
from termlens.sources.mail import scan_eml_folder

START = datetime(2025, 5, 1)
HEAD = "Subject: made up\r\n\r\n"  # messages made up for these tests
MAIL = "fetch_id BIGINT, run_id BIGINT, mailbox_id BIGINT, uid BIGINT, internal_date TIMESTAMP, fetched_at TIMESTAMP, raw BINARY"


def _mail(spark):
    rows = [(1, 1, 5, 10, HEAD + "one two\nOn Monday X wrote:\n> old"), (2, 1, 5, 11, HEAD + "> only quoted"), (3, 1, 5, 12, None),
            (4, 2, 5, 10, HEAD + "one two\nOn Monday X wrote:\n> old"), (5, 2, 6, 10, HEAD), (6, 3, 6, 11, HEAD + "déjà")]
    return spark.createDataFrame([(i, run, box, uid, START + timedelta(days=uid), START + timedelta(hours=i),
                                   bytearray(raw.encode("latin-1")) if raw is not None else None) for i, run, box, uid, raw in rows], MAIL)


def test_ingest_and_folder_statistics(spark):
    mail = _mail(spark).where("fetch_id < 6")
    outcomes = ing.decode_fetches(mail)
    # Run 1 writes "one two" and an empty line, each with its line end; in run 2 the second message has no body.
    assert sorted(tuple(r) for r in ing.ingest_stats(outcomes).collect()) == [(1, 2, 1, 9), (2, 1, 0, 8)]
    day = lambda n: START + timedelta(days=n)
    assert sorted(tuple(r) for r in ing.folder_stats(outcomes).collect()) == [(5, 4, 3, 3, 1, day(10), day(12)), (6, 1, 1, 0, 1, day(10), day(10))]


def test_run_health(spark):
    runs = spark.createDataFrame([(1, START, START + timedelta(seconds=90), 0), (2, START, None, None), (3, START, START, 2), (4, START, START, 0)],
                                 "run_id BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP, exit_code INT")
    mail = _mail(spark).where("fetch_id < 6")
    docs = ing.ingest_rows(ing.decode_fetches(mail), ing.fetch_positions(mail, runs))
    assert sorted(tuple(r) for r in ing.run_health(runs, mail, docs).collect()) == [
        (1, "ok", 90.0, 3, 2, 0), (2, "stopped", None, 2, 1, 1), (3, "failed", 0.0, 0, 0, 0), (4, "ok", 0.0, 0, 0, 0)]


def test_packed_counts_with_colliding_terms_and_without_tokens(spark):
    # "xap" and "xc2" have one hash code.
    docs = spark.createDataFrame([(1, "xap abc xc2 abc xap"), (2, "a bc  "), (3, None)], "doc_id BIGINT, text STRING")
    shared, other = 0, 0
    for c in "xap":
        shared = (31 * shared + ord(c)) & 0xFFFFFFFF
    for c in "abc":
        other = 31 * other + ord(c)
    shared = (shared - (1 << 32) if shared >> 31 else shared) % (1 << 20)
    want = sorted([(shared, 3.0), (other % (1 << 20), 2.0)])
    found = {r.doc_id: (r.size, list(zip(r.indices, r["values"]))) for r in vec.pack_counts(docs).collect()}
    assert found == {1: (1 << 20, want), 2: (1 << 20, []), 3: (1 << 20, [])}


def test_message_scores(spark):
    model = spark.createDataFrame([(96354, 2.5)], "idx INT, weight DOUBLE")  # the bucket of "abc"
    messages = spark.createDataFrame([(1, "abc ABC other"), (2, "a b"), (3, "none here")], "fetch_id BIGINT, text STRING")
    found = {r.fetch_id: (r.n_tokens, r.score, r.mean_score) for r in mdl.score_documents(messages, model).collect()}
    assert found == {1: (3, 5.0, 5.0 / 3), 2: (0, 0.0, None), 3: (2, 0.0, 0.0)}


def test_model_of_stored_vectors(spark):
    size = 1 << 20
    rows = [(1, "tf", 9, size, [1, 2], [1.0, 2.0]), (2, "tf", 8, size, [2, 3], [3.0, 0.0]), (3, "tf", None, size, [1], [5.0]),
            (4, "tf", 1, size, [2, 1], [1.0, 1.0]), (5, "tfidf", 1, size, [1], [1.0]), (6, "tf", 1, 4, [1], [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, kind STRING, doc_id BIGINT, size INT, indices ARRAY<INT>, values ARRAY<DOUBLE>")
    idf = {r.idx: (r.df, round(r.idf, 9), r.n_docs) for r in vec.idf_from_vectors(vectors).collect()}
    assert idf == {1: (2, round(math.log(4 / 3), 9), 3), 2: (2, round(math.log(4 / 3), 9), 3)}
    found = {r.idx: round(r.weight, 9) for r in vec.relevance_from_vectors(vectors, n=2).collect()}
    assert found == {1: round(math.log(4 / 3), 9), 2: round(5 * math.log(4 / 3), 9), 3: 0.0}


def test_mail_folders_are_scanned_below_a_uri(spark):
    root = tempfile.mkdtemp(prefix="termlens-t-")
    for name, content in (("1.eml", b"top"), ("x/y/2.eml", b""), ("x/draft.eml", b"\x00\xff"), ("x/3.txt", b"not mail")):
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as file:
            file.write(content)
    rows = scan_eml_folder(spark, f"file://{root}").collect()
    assert sorted((bytes(r.raw), r.n_bytes, r.fetch_id) for r in rows) == [(b"", 0, 2), (b"\x00\xff", 2, None), (b"top", 3, 1)]


def test_many_small_mail_files_share_tasks(spark, tmp_path):
    n = 20 * spark.sparkContext.defaultParallelism
    for i in range(n):
        (tmp_path / f"{i}.eml").write_bytes(b"made up for this test" if i else b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # each file on its own
    try:
        found = scan_eml_folder(spark, f"file://{tmp_path}")
        assert found.rdd.getNumPartitions() < n
        assert sorted((r.fetch_id, r.n_bytes) for r in found.collect()) == [(i, 21 if i else 0) for i in range(n)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
