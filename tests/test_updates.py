"""Repeated model updates: each fetch once, a model that equals a full rebuild, and runs that stop halfway."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from termlens.operators import model as mdl
from termlens.plans import updates
from termlens.sources import corpus as corpus_io

MAIL = "fetch_id BIGINT, run_id BIGINT, mailbox_id BIGINT, uid BIGINT, internal_date TIMESTAMP, fetched_at TIMESTAMP, raw BINARY"


def _mail(spark, rows):
    """Messages made up for these tests: (fetch_id, hour of arrival, text), no text being an unknown charset."""
    raw = lambda text: f"Subject: made up\r\n\r\n{text}" if text else "Content-Type: text/plain; charset=x-none-such\r\n\r\nlost"
    start = datetime(2025, 5, 1)
    return spark.createDataFrame([(i, 1, 1, i, None, start + timedelta(hours=h), bytearray(raw(t).encode())) for i, h, t in rows], MAIL)


def _check_model(spark, root, n):
    corpus = corpus_io.read_corpus(spark, root).selectExpr("position AS doc_id", "text")
    want = {r.idx: r.weight for r in mdl.relevance_vector(corpus, n).collect()}
    found = {r.idx: r.weight for r in corpus_io.read_model(spark, f"{root}/model").collect()}
    assert found == pytest.approx(want)
    return len(want)


def _texts(spark, root):
    return [r.text for r in corpus_io.read_corpus(spark, root).orderBy("position").collect()]


def test_updates_append_each_fetch_once_and_finish_what_was_stopped(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="termlens-t-")
    table, root = os.path.join(folder, "docs"), os.path.join(folder, "models")
    spark.createDataFrame([(1, "stored apple"), (2, "stored pear")], "doc_id BIGINT, text STRING").coalesce(1).write.parquet(table)
    corpus_io.register_table(spark, root, table)
    rows = [(5, 2, "apple spark"), (4, 3, "spark plum"), (6, 4, None)]
    options = dict(n=4, probes=("spark", "none"), compact_every=2)
    first = updates.update_model(spark, root, _mail(spark, rows), **options).first()
    assert (first.run_no, first.n_appended, first.n_docs) == (0, 2, 4)
    assert first.n_entries == _check_model(spark, root, 4) and first.scores["none"] == 0 < first.scores["spark"]

    rows += [(3, 1, "late apple"), (7, 9, "spark spark")]  # 3 arrived before mail that is stored already
    publish = updates._publish

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(updates.corpus_io, "append_batch", stop)
    with pytest.raises(RuntimeError):  # before its documents are committed
        updates.update_model(spark, root, _mail(spark, rows), **options)
    monkeypatch.undo()
    monkeypatch.setattr(updates, "_publish", stop)
    with pytest.raises(RuntimeError):  # after that, but before its model and report
        updates.update_model(spark, root, _mail(spark, rows), **options)
    monkeypatch.setattr(updates, "_publish", publish)
    report = updates.update_model(spark, root, _mail(spark, rows), **options).orderBy("run_no").collect()
    assert [(r.run_no, r.n_appended, r.n_docs) for r in report] == [(0, 2, 4), (1, 2, 6), (2, 0, 6)]
    assert report[1].n_entries == report[2].n_entries == _check_model(spark, root, 4) and report[1].scores == report[2].scores
    assert _texts(spark, root) == ["stored apple", "stored pear", "apple spark", "spark plum", "late apple", "spark spark"]


def test_updates_of_a_new_folder_without_usable_mail(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="termlens-t-"), "models")
    bad = _mail(spark, [(1, 1, None)])
    assert [(r.n_appended, r.n_docs, r.n_entries) for r in updates.update_model(spark, root, bad).collect()] == [(0, 0, 0)]
    more = bad.unionByName(_mail(spark, [(2, 2, "some words")]))
    assert updates.update_model(spark, root, more).where("run_no = 1").first().n_docs == 1
    _check_model(spark, root, 500)
