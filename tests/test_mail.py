"""MIME decoding and body selection on messages built for the test (all made up)."""

from __future__ import annotations

import base64

import pyarrow as pa
import pytest

from termlens.operators.mail import with_body, with_outcome
from termlens.sources.mail import _parse_batches, parse_message, parse_mime


def single(ctype: str, body: bytes, charset: str | None = "utf-8", cte: str = "8bit") -> bytes:
    cs = f"; charset={charset}" if charset else ""
    return (f"From: a@example.invalid\r\nSubject: test\r\nMIME-Version: 1.0\r\n"
            f"Content-Type: {ctype}{cs}\r\nContent-Transfer-Encoding: {cte}\r\n\r\n").encode() + body


def multi(parts: list[tuple[str, bytes, str | None, str]], close: bool = True) -> bytes:
    out = (b"From: a@example.invalid\r\nMIME-Version: 1.0\r\n"
           b"Content-Type: multipart/mixed; boundary=\"XYZ\"\r\n\r\npreamble\r\n")
    for ctype, body, charset, cte in parts:
        cs = f"; charset={charset}" if charset else ""
        out += (f"--XYZ\r\nContent-Type: {ctype}{cs}\r\nContent-Transfer-Encoding: {cte}\r\n\r\n").encode()
        out += body + b"\r\n"
    if close:
        out += b"--XYZ--\r\n"
    return out


NESTED = (b"From: a@example.invalid\r\nMIME-Version: 1.0\r\nContent-Type: multipart/mixed; boundary=\"OUT\"\r\n\r\n"
          b"--OUT\r\nContent-Type: multipart/alternative; boundary=\"IN\"\r\n\r\n"
          b"--IN\r\nContent-Type: text/plain\r\n\r\ninner\r\n--IN--\r\n--OUT--\r\n")

# Message, expected reason (None: becomes a document), expected body.
CASES = [
    (single("text/plain", b"hello"), None, "hello"),
    (single("text/plain", b"R3L832U=", "iso-8859-1", "base64"), None, "Grüße"),
    (single("text/html", b"<p>x</p>\r\n"), None, "<p>x</p>\r\n"),
    (multi([("text/plain", b"first", "utf-8", "7bit"), ("text/html", b"<b>h</b>", "utf-8", "7bit"),
            ("text/plain", b"last", "utf-8", "7bit")]), None, "last"),
    (multi([("text/plain", b"first", "utf-8", "7bit"), ("text/plain", b"", "utf-8", "7bit")]), "empty_body", ""),
    (multi([("text/html", b"<b>only html</b>", "utf-8", "7bit")]), "no_body", None),
    (NESTED, "no_body", None),
    (single("text/plain", b"abc", "x-vmslatin-7"), "undecodable", None),
    (multi([("text/plain", b"abc", "x-vmslatin-7", "7bit"), ("text/plain", b"fine", "utf-8", "7bit")]),
     "undecodable", "fine"),
    (multi([("text/html", b"abc", "x-vmslatin-7", "7bit"), ("text/plain", b"ok", "utf-8", "7bit")]), None, "ok"),
    (single("text/plain", b"R3L832U", "iso-8859-1", "base64"), "bad_encoding", None),
    (single("text/plain", b"R3L8*2U=", "iso-8859-1", "base64"), "bad_encoding", None),
    (single("application/pdf", b"%PDF"), "no_body", None),
    (multi([("text/plain", b"tail part", "utf-8", "7bit")], close=False), None, "tail part\r\n"),
    (single("text/plain", "café =C3=A9".encode("latin-1"), "utf-8", "quoted-printable"), None, "caf� é"),
    (b"", "no_raw", None),
    (None, "no_raw", None),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _, _) in enumerate(CASES)], "fetch_id BIGINT, raw BINARY")
    return {r["fetch_id"]: r for r in with_outcome(with_body(parse_mime(df))).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(outcomes, i):
    _, reason, body = CASES[i]
    row = outcomes[i]
    assert row["reason"] == reason
    if reason in (None, "empty_body"):
        assert row["body"] == body


def test_parts_are_numbered_and_typed(spark):
    from termlens.sources.mail import mime_parts
    raw = multi([("text/plain", b"a", "UTF-8", "7bit"), ("image/png", base64.b64encode(b"x"), None, "base64")])
    df = spark.createDataFrame([(1, raw)], "fetch_id BIGINT, raw BINARY")
    got = [(r["part_no"], r["is_multipart"], r["content_type"], r["charset"], r["text"], r["error"])
           for r in mime_parts(df).orderBy("part_no").collect()]
    assert got == [(0, True, "text/plain", "utf-8", "a", None), (1, True, "image/png", None, None, None)]


# Made-up messages, some deliberately malformed.
@pytest.mark.parametrize("raw, multipart, texts, errors", [
    (b"Content-Transfer-Encoding: base64\n\nYWJj\xff\xfe\n", False, [None], ["bad_encoding"]),
    (b"Content-Type: message/rfc822\n\nSubject: x\n\ninner\n", False, [None], [None]),
    (b'Content-Type: multipart/mixed; boundary="b"\n\n--b\n\none\n--b\n\ntwo\n', True, ["one", "two\n"], [None, None]),
    (b'Content-Type: multipart/mixed; boundary="b"\n\n--b\n\none\n--b\n\ntwo', True, ["one", "two"], [None, None]),
])
def test_malformed_messages(raw, multipart, texts, errors):
    got_multipart, parts = parse_message(raw)
    assert (got_multipart, [p["text"] for p in parts], [p["error"] for p in parts]) == (multipart, texts, errors)


def test_large_messages_are_decoded_in_slices():
    # Messages made up for this test.
    raws = [None, *(b"Subject: made up\r\n\r\n" + bytes([97 + i]) * 700_000 for i in range(4)), b"", b"\r\nshort"]
    batch = pa.RecordBatch.from_pydict({"fetch_id": range(7), "raw": pa.array(raws, pa.binary())})
    parts = list(_parse_batches("raw", None)(iter([batch, batch.slice(0, 0)])))
    assert max(p.num_rows for p in parts) < 4
    rows = [r for p in parts for r in p.to_pylist()]
    assert [r["fetch_id"] for r in rows] == list(range(7))
    assert [r["parts"] and r["parts"][0]["text"][:1] for r in rows] == [None, "a", "b", "c", "d", None, "s"]
