"""URL allow and block rules, matched all at once by a bit-parallel wildcard automaton.

Rules are globs over a canonical URL: ``*`` stands for any characters, ``?``
for one, and a host part never reaches into the path. Every character of every
glob is one bit of a state vector of as many 64-bit words as it takes. A
Shift-And step advances all globs by one character, for all URLs of an Arrow
batch together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.llm.text_arrays import text_bytes

#: Stands between host and path in canonical URLs; no byte has this code.
BOUNDARY = 256
_CODES = 257


class UrlRule(NamedTuple):
    """``pattern`` is a host glob and, from its first ``/`` on, a path glob that a path must start with."""

    verdict: str
    pattern: str


DEFAULT_RULES = (UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"),
                 UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z as small letters; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to the next ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class GlobAutomaton:
    """All rules as one Shift-And automaton over canonical URLs: ``.host``, boundary, path."""

    def __init__(self, rules: tuple[UrlRule, ...]):
        bits: list[np.ndarray] = []  # for each bit, the codes on which it is entered
        stay: list[np.ndarray] = []  # and those on which it is kept: a star behind it
        starts, ends = [], []
        for rule in rules:
            host, slash, path = rule.pattern.partition("/")
            in_host, anything = np.arange(_CODES) != BOUNDARY, np.ones(_CODES, dtype=bool)
            entry = len(bits)
            # The state before the first character; its star lets the host have further labels in front.
            bits.append(np.zeros(_CODES, dtype=bool))
            stay.append(in_host)
            for text, star in ((f".{host.lower()}", in_host), (None, None), (slash + path, anything)):
                if text is None:
                    bits.append(np.arange(_CODES) == BOUNDARY)
                    stay.append(np.zeros(_CODES, dtype=bool))
                    continue
                for piece in re.findall(rb"(?s).", text.encode()):
                    if piece == b"*":
                        stay[-1] = stay[-1] | star
                    else:
                        bits.append(star.copy() if piece == b"?" else np.arange(_CODES) == piece[0])
                        stay.append(np.zeros(_CODES, dtype=bool))
            stay[-1] = anything  # the path may go on
            starts.append(entry)
            ends.append(len(bits) - 1)
        self.words = -(-len(bits) // 64) if bits else 1
        self.enter, self.keep = (self._masks(x) for x in (bits, stay))
        self.start = self._mask(starts)
        self.ends = ends

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, dtype=np.uint64)
        for b in bits:
            out[b // 64] |= np.uint64(1 << (b % 64))
        return out

    def _masks(self, codes: list[np.ndarray]) -> np.ndarray:
        return np.array([self._mask([b for b, own in enumerate(codes) if own[c]]) for c in range(_CODES)])

    def matches(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A row for each URL, a column for each rule: whether the rule's glob matches the whole URL."""
        state = np.tile(self.start, (len(starts), 1))
        order = np.argsort(-lengths, kind="stable")  # the URLs still being read come first
        starts, sorted_lengths = starts[order], lengths[order]
        for k in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-sorted_lengths, -k, side="left"))
            code, now = codes[starts[:n] + k], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[code]) | (now & self.keep[code])
        hits = np.empty((len(starts), len(self.ends)), dtype=bool)
        for r, b in enumerate(self.ends):
            hits[order, r] = (state[:, b // 64] >> np.uint64(b % 64)) & np.uint64(1)
        return hits


def canonical_codes(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all canonical URLs in one array, and the start and length of each."""
    host, host_at = text_bytes(hosts)
    path, path_at = text_bytes(paths)
    host_n, path_n = np.diff(host_at), np.diff(path_at)
    lengths = host_n + path_n + 2
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    codes = np.full(int(lengths.sum()), ord("."), dtype=np.int16)
    codes[starts + host_n + 1] = BOUNDARY
    for data, at, n, first in ((host, host_at, host_n, starts + 1), (path, path_at, path_n, starts + host_n + 2)):
        codes[np.arange(len(data)) + np.repeat(first - at[:-1], n)] = data
    return codes, starts, lengths


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    A rule fits its host and all hosts below it, if the path starts with the
    rule's. Of several fitting rules the longest decides, of equally long ones
    the first; where none fits, ``rule`` is null and ``verdict`` is ``default``.
    A null URL, or one without ``://``, has an empty host and path. Repeated
    rows are judged each; further columns are ignored.
    """
    rules = tuple(UrlRule(*r) for r in rules)
    ranked = tuple(sorted(rules, key=lambda r: -len(r.pattern)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(ranked)
        patterns = np.array([r.pattern for r in ranked] + [None], dtype=object)
        verdicts = np.array([r.verdict for r in ranked] + [default], dtype=object)
        for batch in batches:
            codes, starts, lengths = canonical_codes(batch.column("host"), batch.column("path"))
            hits = automaton.matches(codes, starts, lengths)
            best = np.argmax(np.column_stack([hits, np.ones(len(hits), dtype=bool)]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(patterns[best], pa.string()),
                 pa.array(verdicts[best], pa.string())], names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("bigint"), url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path")).mapInArrow(
        run, "page_id bigint, host string, path string, rule string, verdict string")
