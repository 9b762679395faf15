"""Rising terms against a plain count in Python, whatever the order and the split of the mail."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from termlens.sources import corpus as corpus_io
from termlens.streaming import rising_terms

MAIL = "fetch_id BIGINT, run_id BIGINT, mailbox_id BIGINT, uid BIGINT, internal_date TIMESTAMP, fetched_at TIMESTAMP, raw BINARY"


def _made_up_mail():
    """Messages invented for this test, some fetched again with another text or time, one undecodable."""
    rng = random.Random(3)
    words = ["budget", "deploy", "lunch", "outage", "release", "printer"]
    rows = []
    for i in range(90):
        arrived = datetime(2025, 3, 3) + timedelta(days=rng.choice([*range(0, 45), 100]), hours=rng.randrange(24))
        text = " ".join(rng.choices(words, weights=[1 + (arrived.day + j) % 5 * 3 for j in range(6)], k=3))
        rows.append((i, 1, i % 2, rng.randrange(60), rng.choice([None, arrived - timedelta(days=rng.randrange(9))]), arrived, text))
    return [*rows, (90, 1, 5, 5, None, datetime(2025, 3, 20), None)]


def _expected(rows):
    kept = {}
    for r in sorted(rows, key=lambda r: (r[5], r[0])):
        kept.setdefault((r[2], r[3]), r)
    weeks, holding = Counter(), defaultdict(Counter)
    for *_, received, fetched, text in kept.values():
        if text:
            day = (received or fetched).date()
            week = day - timedelta(days=day.weekday())
            weeks[week] += 1
            holding[week].update(set(text.split()))
    want = []
    for week, size in weeks.items():
        before = [week - timedelta(weeks=i) for i in range(1, 5)]
        total = sum(weeks[w] for w in before)
        scores = []
        for term, n in holding[week].items() if total else ():
            expected = size * sum(holding[w][term] for w in before if w in holding) / total
            scores.append((-round((n - expected) / math.sqrt(expected + 1), 6), term, n))
        want += [(week, rank, term, n, -s) for rank, (s, term, n) in enumerate(sorted(x for x in scores if x[0] < 0)[:3], 1)]
    return sorted(want)


def test_any_split_and_order_of_the_mail_gives_the_same_terms(spark):
    rows = _made_up_mail()
    want = _expected(rows)
    assert len({w[0] for w in want}) > 4
    raw = lambda text: bytearray((f"Subject: made up\r\n\r\n{text}" if text else "Content-Type: text/plain; charset=x-none-such\r\n\r\nlost").encode())
    for seed, parts in ((1, 1), (2, 3)):
        shuffled = random.Random(seed).sample(rows, len(rows))
        folder = tempfile.mkdtemp(prefix="termlens-t-")
        root, source = os.path.join(folder, "result"), os.path.join(folder, "mail")
        for i in range(parts):
            part = [(*r[:6], raw(r[6])) for r in shuffled[i::parts]]
            spark.createDataFrame(part, MAIL).coalesce(1).write.mode("append").parquet(source)
            # A new query over the same checkpoint goes on where the last one ended.
            rising_terms.start_rising_terms_stream(spark, source, MAIL, root, os.path.join(folder, "checkpoint"), trigger="available_now", k=3).awaitTermination()
        rising_terms.store_changes(spark, root, spark.createDataFrame(part, MAIL), parts - 1)  # replayed after a failure
        rising_terms.publish(spark, root, parts - 1, k=3)
        found = corpus_io.read_latest(spark, f"{root}/rising").collect()
        assert sorted((r.week, r["rank"], r.term, r.n_messages, r.score) for r in found) == want
