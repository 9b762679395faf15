"""Document search, cleaning rules of one's own, retried mail and the migration of historical corpora."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import regex
from pyspark.sql import functions as F

from termlens import jobs
from termlens.operators.search import search_documents
from termlens.plans import ingest as ing
from termlens.plans import legacy
from termlens.sources import corpus as corpus_io


def _root(name):
    return os.path.join(tempfile.mkdtemp(prefix="termlens-t-"), name)


def _bucket(term: str) -> int:
    units = term.encode("utf-16-le")
    h = 0
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "little")) & 0xFFFFFFFF
    return (h - (1 << 32) if h >> 31 else h) % (1 << 20)


def _buckets(text: str | None, min_chars: int = 2) -> list[int]:
    return [_bucket(t) for t in (text or "").lower().split(" ") if len(t) > min_chars]


def test_search_equals_a_scan_of_all_documents(spark):
    texts = ["apple pear apple", "pear plum", "apple pear apple", None, "", "plum", "fig", "pear pear Pear", "an apple"]
    docs = [(10 - i, t) for i, t in enumerate(texts)]
    terms = [(1, "apple"), (2, " PEAR  apple pear "), (3, None), (4, "an"), (5, "kiwi"), (6, "apple"), (7, "plum fig")]
    found = search_documents(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"),
                             spark.createDataFrame(terms, "probe_id BIGINT, term STRING"), k=3)
    held = {i: Counter(_buckets(t)) for i, t in docs}
    df = Counter(b for own in held.values() for b in own)
    want = []
    for probe, term in terms:
        asked = set(_buckets(term))
        scores = [(-round(sum(own[b] * math.log((len(docs) + 1) / (df[b] + 1)) for b in asked & own.keys()), 6), i)
                  for i, own in held.items() if asked & own.keys()]
        want += [(probe, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:3], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_model_with_own_cleaning_rules(spark, sf0001):
    keys = spark.read.parquet(f"{sf0001}/mail_raw.parquet").select("fetch_id", "fetched_at")
    bodies = jobs.drop_empty_bodies(spark, sf0001).join(keys, "fetch_id").orderBy("fetched_at", "fetch_id").collect()
    docs = []
    for row in bodies:
        lines = [x for x in row.body.rstrip("\n").split("\n")
                 if not x.lstrip("".join(map(chr, range(33)))).startswith((">", "<", "On "))]
        text = " ".join(x.removesuffix("\f") for x in lines)
        docs.append(_buckets(regex.sub(r"[^\p{L}\p{M}\p{N}]", " ", text), 1))
    df = Counter(b for own in docs for b in set(own))
    window = Counter(b for own in docs[:500] for b in own)
    want = {b: n * math.log((len(docs) + 1) / (df[b] + 1)) for b, n in window.items()}
    got = dict(jobs.international_mail_model(spark, sf0001).collect())
    assert got.keys() == want.keys()
    assert all(math.isclose(got[b], want[b], abs_tol=1e-9) for b in want)


def test_replay_reads_unknown_charsets_and_appends_once(spark):
    # Messages made up for this test; the charset doesn't exist.
    head = b"Content-Type: text/plain; charset=x-none-such\r\n"
    mail = [(1, head + b"\r\ncaf\xc3\xa9 at noon"), (2, head + b"Content-Transfer-Encoding: base64\r\n\r\n!!!!"),
            (3, b"Content-Type: image/png\r\n\r\nabc"), (4, None), (5, b"Subject: fine\r\n\r\nhello"), (6, head + b"\r\n> quoted"),
            (7, head + b"\r\n")]
    mail = spark.createDataFrame([(i, 1, i, bytearray(raw) if raw is not None else None) for i, raw in mail],
                                 "fetch_id BIGINT, mailbox_id BIGINT, uid BIGINT, raw BINARY")
    bad = ing.quarantine(ing.decode_fetches(mail, keep_raw=True))
    root = _root("replay")
    want = [(1, "undecodable", None, "caf  at noon"), (2, "undecodable", "bad_encoding", None), (3, "no_body", "no_body", None),
            (4, "no_raw", "no_raw", None), (6, "undecodable", None, ""), (7, "undecodable", "empty_body", None)]
    for _ in range(2):
        assert sorted(tuple(r) for r in ing.replay_quarantined(spark, root, bad).collect()) == want
        assert sorted(r.fetch_id for r in corpus_io.read_corpus(spark, root).collect()) == [1, 6]
        assert sorted(r.fetch_id for r in corpus_io.read_latest(spark, f"{root}/quarantine").collect()) == [2, 3, 4, 7]


def test_migration_mends_texts_and_drops_repeated_batches(spark):
    mark = "�"
    rows = [(1, 1, f"{mark}x{mark}\U0001f600first"), (2, 1, f"{mark}kept"), (3, 1, "null"),
            (4, 2, "first"), (5, 2, f"{mark}kept"), (6, 2, None),  # batch 1 again
            (7, 3, "first"), (8, 3, "null "), (9, 4, f"{mark}"), (10, 5, "a"), (11, 5, "b"), (12, 6, "b"), (13, 6, "a"),
            (14, 7, f"{mark}{mark}null")]  # batch 4 again
    old = spark.createDataFrame(rows, "doc_id BIGINT, batch_id BIGINT, text STRING")
    root = _root("migrated")
    got = legacy.migrate_corpus(spark, old, root)
    want = [(0, 1, 1, "first"), (1, 2, 1, f"{mark}kept"), (2, 3, 1, ""), (3, 7, 3, "first"), (4, 8, 3, "null "), (5, 9, 4, ""),
            (6, 10, 5, "a"), (7, 11, 5, "b"), (8, 12, 6, "b"), (9, 13, 6, "a")]
    assert sorted(tuple(r) for r in got.collect()) == want
    assert sorted(tuple(r) for r in legacy.sound_corpus(got).collect()) == want
    corpus_io.append_batch(spark, root, spark.createDataFrame([(99, "new")], "doc_id BIGINT, text STRING"), ["doc_id"])
    assert corpus_io.read_corpus(spark, root).where(F.col("text") == "new").first().position == 10
