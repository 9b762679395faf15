"""Cleaning, tokenising and the Java string hash."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from termlens.functions.hashing import java_string_hash, term_bucket
from termlens.functions.text import clean_body, lowercase, surviving_line_count, tokens
from termlens.operators.mail import with_clean_text

# Body, surviving lines, cleaned line, tokens.
CLEANING_CASES = [
    ("Hello, Spark!\n> quoted\nBye", 2, "Hello  Spark  Bye", ["hello", "spark", "bye"]),
    ("\t> q\n  <p>x</p>\nOn Monday A wrote:\nkeep", 1, "keep", ["keep"]),
    ("Only this\nonly that", 1, "only that", ["only", "that"]),
    ("a <b>bold</b> word", 1, "a  b bold  b  word", ["bold", "word"]),
    ("Grüße für dich", 1, "Gr  e f r dich", ["dich"]),
    ("don't e-mail a_b 2015", 1, "don t e mail a b 2015", ["don", "mail", "2015"]),
    ("one\r\ntwo\r\n", 2, "one  two ", ["one", "two"]),
    ("> a\r\n\r\n", 1, " ", []),
    ("> a\n> b\n", 0, "", []),
    ("\n", 0, "", []),
    ("ends with a form feed\x0c\nnext", 2, "ends with a form feed next", ["ends", "with", "form", "feed", "next"]),
    ("emoji 😀 here", 1, "emoji   here", ["emoji", "here"]),
]


def test_cleaning_cases(spark):
    rows = [(i, body) for i, (body, *_rest) in enumerate(CLEANING_CASES)]
    df = spark.createDataFrame(rows, "id INT, body STRING")
    out = with_clean_text(df).select("id", "n_lines", "text", tokens("text").alias("tokens")).orderBy("id").collect()
    for row, (body, n_lines, cleaned, toks) in zip(out, CLEANING_CASES):
        assert row["n_lines"] == n_lines, body
        assert row["text"] == cleaned, body
        assert row["tokens"] == toks, body


def test_placeholder_reproduces_old_corpus(spark):
    df = spark.createDataFrame([("> only quoted\n",)], "body STRING")
    row = df.select(clean_body("body", "null").alias("t"), surviving_line_count("body").alias("n")).first()
    assert (row["t"], row["n"]) == ("null", 0)


# Terms with their Java hashes and buckets modulo 2^20.
HASH_CASES = [
    ("spark", 109638365, 586461),
    ("the", 114801, 114801),
    ("thisShouldntHaveAScore", 689130768, 216336),
    ("null", 3392903, 247175),
    ("hadoop", -1224864731, 920613),
    ("polygenelubricants", -2147483648, 0),
    ("aan", 96334, 96334),
    ("ac0", 96334, 96334),
    ("für", 105948, 105948),
    ("a😀b", 57849694, 178014),
    ("", 0, 0),
]


def java_hash(s: str) -> int:
    """Java String.hashCode computed directly from UTF-16 code units."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + (data[i] << 8 | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_known_buckets(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in HASH_CASES] + [(None,)], "term STRING")
    got = {r["term"]: (r["h"], r["idx"]) for r in
           df.select("term", java_string_hash("term").alias("h"), term_bucket("term").alias("idx")).collect()}
    for term, h, idx in HASH_CASES:
        assert got[term] == (h, idx), term
    assert got[None] == (None, None)


@pytest.mark.parametrize("num_features", [1 << 20, 1 << 18, 1000, 7])
def test_bucket_matches_brute_force(spark, num_features):
    rng = random.Random(7)
    alphabet = "abcxyzÄöü😀🎉\t ~0123456789ΣçİK"
    terms = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in terms], "term STRING")
    got = df.select("term", term_bucket("term", num_features).alias("idx")).collect()
    for r in got:
        assert r["idx"] == java_hash(r["term"]) % num_features, r["term"]


def test_tokens_split_on_space_only(spark):
    df = spark.createDataFrame([("The\tcat  sat on THE mat",), (None,)], "text STRING")
    rows = df.select(tokens("text").alias("t")).collect()
    assert rows[0]["t"] == ["the\tcat", "sat", "the", "mat"]
    assert rows[1]["t"] == []


def test_fold_term_trims_and_lowercases(spark):
    from termlens.functions.text import fold_term
    df = spark.createDataFrame([("  SPARK\t",), ("x",), (None,)], "t STRING")
    assert [r[0] for r in df.select(fold_term("t")).collect()] == ["spark", "x", None]


def test_line_split_keeps_inner_empty_lines(spark):
    from termlens.functions.text import split_lines
    df = spark.createDataFrame([("\n\nabc\n\n",), ("\n\n",), ("a\r\nb",)], "b STRING")
    got = [r[0] for r in df.select(split_lines("b")).collect()]
    assert got == [["", "", "abc"], [], ["a\r", "b"]]
    assert F is not None


def hadoop_vint(n: int) -> bytes:
    """Hadoop WritableUtils.writeVLong for a non-negative value, written out directly."""
    if -112 <= n <= 127:
        return bytes([n & 0xFF])
    size, tmp = -112, n
    while tmp:
        tmp >>= 8
        size -= 1
    out = [size & 0xFF]
    length = -(size + 112)
    for i in range(length, 0, -1):
        out.append((n >> ((i - 1) * 8)) & 0xFF)
    return bytes(out)


def test_length_prefix_matches_hadoop_encoding(spark):
    from termlens.plans.legacy import vint_hex
    values = [0, 1, 100, 127, 128, 255, 256, 4095, 65535, 65536, 1 << 20, (1 << 31) - 1]
    df = spark.createDataFrame([(v,) for v in values], "n BIGINT")
    got = {r["n"]: r["h"] for r in df.select("n", vint_hex(F.col("n")).alias("h")).collect()}
    for v in values:
        assert got[v] == hadoop_vint(v).hex().upper(), v


def test_lowercase_does_not_depend_on_neighbours(spark):
    row = spark.createDataFrame([("\u039f\u0394\u039f\u03a3 ABC",)], "t STRING").select(lowercase("t")).first()
    assert row[0] == "\u03bf\u03b4\u03bf\u03c3 abc"
