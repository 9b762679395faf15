"""Archives, URL rules and preference pairs on small tables."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from termlens.llm.preferences import preference_samples
from termlens.llm.url_filter import UrlRule, judge_urls
from termlens.llm.warc import archive_pages, read_warc, warc_files

PAGES = "page_id bigint, url string, html string"


@pytest.mark.parametrize("split_bytes", [100, 1 << 25])
def test_archive_round_trip_at_any_split(spark, tmp_path, split_bytes):
    html = {1: "<p>a</p>", 2: "<p>a</p>", 3: None, 4: "", 5: "ü\r\n\r\nWARC/1.1 " * 3000, 6: "<p>a</p>", 7: "WARC-Type: revisit\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x.example/{i}\n?q=ü", t) for i, t in html.items()] + [(None, None, "no id"), (6, None, html[6])], PAGES)
    folder = f"file://{tmp_path}/archive"
    written = archive_pages(pages.withColumn("digest", F.lit("clash")), folder)
    rows = read_warc(warc_files(spark, folder), split_bytes, with_payload=True).collect()
    assert len(rows) == pages.count() == read_warc(written, split_bytes).count() and all(r.complete for r in rows)
    last = {1: 6, 2: 6, 3: 4}
    for row in rows:
        if row.record_id == "page:":
            continue
        i = int(row.record_id.removeprefix("page:"))
        payload = (html[i] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("revisit", f"page:{last[i]}") if i in last else ("response", None))
        assert bytes(row.payload) == (b"" if i in last else payload)


def test_damaged_archives_lose_only_the_damaged_record(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    # Random-looking text made for the test, so that members are longer than their heads.
    pages = spark.createDataFrame([(i, None, "".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest() for k in range(3000))) for i in range(3)], PAGES).coalesce(1)
    path = archive_pages(pages, folder).first().path.removeprefix("file://")
    whole = open(path, "rb").read()
    with open(path, "wb") as file:  # deliberately corrupted: junk in front, the last record cut
        file.write(b"junk \x1f\x8b\x08 junk" + whole[:-5000])
    rows = read_warc(warc_files(spark, folder), 50_000).orderBy("record_id").collect()
    assert [(r.record_id, r.complete) for r in rows] == [("page:0", True), ("page:1", True), ("page:2", False)]


def test_longest_url_rule_decides(spark):
    rules = (UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "shop*.org/*/cart?/"), UrlRule("block", "a" * 70 + ".com"))
    urls = {"http://x.NET/": "net/", "http://net/a": "net/", "http://net": None, "http://planet/": None, "http://example.net/en/1": "example.net/en/",
            "http://www.example.net/de/": "net/", "http://www.shop12.org/x/y/cart9/": rules[2].pattern, "http://shop.org/x/cart/": None,
            "http://evil.com/.net/": None, "http://evil.com/?u=http://x.net/": None, "http://" + "a" * 70 + ".com?q": rules[3].pattern,
            "ftp://h.net/#f": "net/", "no scheme.net/": None, "": None, None: None}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    verdicts = {r.pattern: r.verdict for r in rules}
    for i, (url, rule) in enumerate(urls.items()):
        assert (found[i].rule, found[i].verdict) == (rule, verdicts.get(rule, "allow")), url
    assert (found[0].host, found[0].path) == ("x.net", "/") and (found[12].host, found[12].path) == ("", "")
    assert judge_urls(pages.limit(0)).count() == 0


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    shared = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?")]
    chosen = shared + [(1, 2, "assistant", "Hi!"), (1, 3, "user", "Thanks"), (2, 0, "user", "same"), (3, 0, "user", "alone"), (None, 0, "user", "x"), (4, None, None, None)]
    rejected = shared + [(1, 2, "assistant", "What?"), (2, 0, "user", "same"), (4, 0, "assistant", "late")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    tables = [spark.createDataFrame(rows, schema).withColumn("prompt", F.lit("clash")) for rows in (chosen, rejected)]
    found = {r.conv_id: r for r in preference_samples(*tables).collect()}
    assert set(found) == {1, 2, 4}
    one = found[1]
    assert one.prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHello?<|end|>\n" and one.prompt_turns == 2
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("Hi!<|end|>\n", True), ("<|user|>\n", False), ("Thanks<|end|>\n", False)]
    assert [tuple(s) for s in one.rejected] == [("<|assistant|>\n", False), ("What?<|end|>\n", True)]
    assert found[2].chosen == found[2].rejected == [] and found[4].prompt == ""
    assert preference_samples(tables[0].limit(0), tables[1]).count() == 0
