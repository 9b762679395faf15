"""The daily digest and filing suggestions on small mailboxes, and subjects of odd headers."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime

import pytest

from termlens.operators.features import hashed_tf
from termlens.plans import mailboxes
from termlens.plans.relevance import folder_models
from termlens.sources.mail import subject_of


@pytest.mark.parametrize("header, subject", [
    # Headers made up for the test.
    (b"Subject: plain words \r\n", "plain words"),
    (b"SUBJECT:folded\r\n line\n\tand more\r\nSubject: second\r\n", "folded line\tand more"),
    (b"Subject: =?utf-8?B?w7w=?=\r\n =?utf-8?Q?ber_alles?= and more\r\n", "über alles and more"),
    (b"Subject: =?iso-8859-1?q?caf=E9?= \xe2\x82\xac\r\n", "café €"),
    (b"Subject: =?x-none-such?q?caf=E9?=\r\n", "=?x-none-such?q?caf=E9?="),
    (b"Subject:\r\n", ""),
    (b"From: someone\r\n", None),
])
def test_subjects(header, subject):
    assert subject_of(b"To: all\r\n" + header + b"\r\nSubject: in the body\r\n") == subject


def test_digest_ranks_the_best_messages_of_a_day_once(spark):
    from termlens.functions.hashing import term_bucket

    at = lambda day, hour: datetime(2025, 5, day, hour)
    # Messages made up for the test: (fetch_id, mailbox_id, uid, internal_date, fetched_at, text).
    rows = [(1, 7, 1, at(1, 8), at(2, 0), "apple apple"), (2, 7, 1, at(1, 8), at(3, 0), "apple apple"), (3, 7, 2, None, at(1, 9), "apple pear"),
            (4, 7, 3, at(1, 23), at(2, 0), "pear apple"), (5, 7, 4, at(1, 9), at(2, 0), "a b"), (6, 7, 5, at(2, 0), at(2, 0), "pear"),
            (7, 8, 1, at(1, 9), at(2, 0), "plum"), (8, 7, 6, at(1, 9), at(2, 0), "pear")]
    mail = spark.createDataFrame([(i, 1, m, u, d, f, bytearray(f"Subject: no {i}\r\n\r\n{t}".encode())) for i, m, u, d, f, t in rows],
                                 "fetch_id BIGINT, run_id BIGINT, mailbox_id BIGINT, uid BIGINT, internal_date TIMESTAMP, fetched_at TIMESTAMP, raw BINARY")
    terms = spark.createDataFrame([("apple", 3.0), ("pear", 1.0)], "term STRING, weight DOUBLE")
    found = mailboxes.daily_digest(mail, terms.select(term_bucket("term").alias("idx"), "weight"), k=3)
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, date(2025, 5, 1), 1, 1, "no 1", 3.0), (7, date(2025, 5, 1), 2, 2, "no 3", 2.0), (7, date(2025, 5, 1), 3, 3, "no 4", 2.0),
        (7, date(2025, 5, 2), 1, 5, "no 6", 1.0), (8, date(2025, 5, 1), 1, 1, "no 7", 0.0)]


def test_filing_suggestions_equal_cosines_by_hand(spark):
    folders = spark.createDataFrame([(1, "Inbox", "ann"), (2, "dev", "ann"), (3, "cooking", "ann"), (4, "dev", "bob"), (5, "INBOX", "bob")],
                                    "mailbox_id BIGINT, folder STRING, account STRING").selectExpr(
        "*", "CAST(NULL AS INT) AS window_size", "'first' AS window_mode")
    texts = {1: ["spark error spark", "bake bread and cake", "nothing known", "", "lost"], 2: ["spark cluster error", "cluster log", "spark"],
             3: ["bread and butter", "cake recipe"], 4: ["bread spark bake", "other"], 5: ["spark error", "spark error"]}
    rows = [(m, u, datetime(2025, 5, 1, u), 10 * m + u, "lost" if t == "lost" else None, t) for m, own in texts.items() for u, t in enumerate(own)]
    rows += [(1, 0, datetime(2025, 6, 1), 99, None, "bread bread bread")]  # fetched again, with another text
    fetches = spark.createDataFrame(rows, "mailbox_id BIGINT, uid BIGINT, fetched_at TIMESTAMP, fetch_id BIGINT, reason STRING, text STRING")
    models = folder_models(fetches.where("reason IS NULL").select("mailbox_id", "fetched_at", "fetch_id", "text"), folders)
    found = {(r.mailbox_id, r.uid): (r.suggested_mailbox_id, r.similarity) for r in mailboxes.filing_suggestions(fetches, models, folders).collect()}

    weights, counts = defaultdict(dict), defaultdict(dict)
    for r in models.collect():
        weights[r.mailbox_id][r.idx] = r.weight
    for r in hashed_tf(fetches, "fetch_id").collect():
        counts[r.fetch_id][r.idx] = r.tf
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    want = {}
    for box, uid, _, fetch, reason, _ in rows[:-1]:
        if box in (1, 5) and not reason:
            own = counts[fetch]
            cosines = [(round(sum(n * weights[o].get(i, 0) for i, n in own.items()) / (length(own) * length(weights[o]) or 1), 6), -o)
                       for o in ((2, 3) if box == 1 else (4,))]
            best, other = max(cosines)
            want[box, uid] = (-other, best) if best > 0 else (None, None)
    assert found == want
    assert {k: v[0] for k, v in want.items()} == {(1, 0): 2, (1, 1): 3, (1, 2): None, (1, 3): None, (5, 0): 4, (5, 1): 4}
