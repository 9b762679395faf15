"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: small letters, look-alike letters of other alphabets
to Latin ones, digits and signs that stand for letters to those letters. A
lexicon entry is the beginning of a word, so it covers all its endings. Hits
inside an exception phrase don't count. The sum of weights is set against the
text's length and calibrated to a score between 0 and 1.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.storage import hashed_sample, written
from termlens.llm.text_arrays import text_slices

#: Letters of other alphabets that look like Latin ones, then signs used in place of letters.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһԛԝвкмнтαενικορτυχ", "aeopcyxijsdhqwbkmhtaevikoptux")) | {"ı": "i"}
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTES)
#: Harmless phrases that hold a word of a typical lexicon.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash collection")

#: Words so many times likelier in toxic texts than in clean ones are looked at.
SUSPICIOUS = 2.0

_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, exception phrases, and the calibration of the length-normalised sum."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in map(fold, self.exceptions):
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def weigh(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights in ``text``, over the logarithm of its length in characters."""
    if not len(automaton):
        return 0.0
    text = fold(text)
    hits, safe = {}, []
    for end, (length, weight) in automaton.iter(text):
        start = end - length + 1
        if start and text[start - 1].isalpha():
            continue
        if weight is None:
            if not text[end + 1:end + 2].isalpha():
                safe.append((start, end))
        else:  # of entries that begin alike, the heaviest counts
            hits[start] = max(weight, hits.get(start, weight))
    if safe:
        spans = iter(safe)
        low, high = next(spans)
        for start in sorted(hits):
            while high < start and (following := next(spans, None)):
                low, high = following
            if low <= start <= high:
                del hits[start]
    return sum(hits.values()) / np.log(len(text) + 100)


def _words(text: str | None, phrases: frozenset[str]) -> set[str]:
    """The different folded words of a text, without those inside one of the two-word ``phrases``."""
    folded = fold(text or "")
    if not phrases:
        return set(_WORD.findall(folded))
    spans = list(_WORD.finditer(folded))
    free = np.ones(len(spans), dtype=bool)
    for i, pair in enumerate(pairwise(spans)):
        if folded[pair[0].start():pair[1].end()] in phrases:
            free[i:i + 2] = False
    return {spans[i].group() for i in np.flatnonzero(free)}


class _Beginnings:
    """Finds those of many beginnings that a word has, however long they are."""

    def __init__(self, terms: Iterable[str]):
        self.terms, self.shorter, open_terms = sorted(terms), [], []
        for i, term in enumerate(self.terms):
            while open_terms and not term.startswith(self.terms[open_terms[-1]]):
                open_terms.pop()
            self.shorter.append(open_terms[-1] if open_terms else -1)
            open_terms.append(i)

    def of(self, word: str) -> Iterator[int]:
        """Places of the word's beginnings in ``terms``, the longest first."""
        i = bisect_right(self.terms, word) - 1
        while i >= 0 and not word.startswith(self.terms[i]):
            i = self.shorter[i]
        while i >= 0:
            yield i
            i = self.shorter[i]

    def among(self, words: Iterable[str]) -> set[int]:
        return {i for word in words for i in self.of(word)}


def _branches(least_docs: int):
    """Beginnings at which words of (word, n) part or end, if ``n`` is at least ``least_docs`` over all words below.

    Any other beginning stands for the same words as a longer one of these.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = sorted(zip(rows.column("word").to_pylist(), rows.column("n").to_pylist()))
        words, total = [w for w, _ in rows], np.cumsum([0, *(n for _, n in rows)])
        terms = {*words, *map(commonprefix, pairwise(words))}
        held = [t for t in terms if total[bisect_right(words, t + chr(0x10FFFF))] - total[bisect_left(words, t)] >= least_docs]
        return pa.table({"term": pa.array(held, pa.string())})

    return run


def _counted(sample: DataFrame, keys: Callable[[str | None], Iterable[str]]) -> DataFrame:
    """(key, toxic, clean): how many toxic and clean texts of ``sample`` have each of the different ``keys`` of a text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in text_slices(b)):
            counts = Counter((key, toxic) for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()) for key in keys(text))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()),
                                              pa.array(counts.values(), pa.int64())], names=["key", "toxic", "n"])

    number = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    return sample.mapInArrow(run, "key string, toxic int, n bigint").groupBy("key").agg(number(1).alias("toxic"), number(0).alias("clean"))


def _choose(hits: pa.ListArray, terms: list[str], clean: np.ndarray, least_docs: int) -> list[int]:
    """Terms that together cover the toxic texts, greedily.

    ``hits`` has the terms of each toxic text, ``clean`` the clean texts of each
    term. Each next term is the one that adds most texts with fewer than three
    chosen terms, less five for each clean text, or its longest continuation that adds nearly
    as many. No chosen term begins with another.
    """
    own = hits.flatten().to_numpy()
    text = np.repeat(np.arange(len(hits)), np.diff(hits.offsets.to_numpy()))
    lengths = np.array([len(t) for t in terms])
    free = np.ones(len(terms), dtype=bool)
    times, chosen = np.zeros(len(hits), dtype=int), []
    while len(terms):
        gain = np.bincount(own[times[text] < 3], minlength=len(terms)) - 5 * clean
        gain[~free] = -1
        best = int(np.lexsort((lengths, gain))[-1])
        if gain[best] < least_docs:
            break
        near = [i for i in np.flatnonzero(gain >= 0.95 * gain[best]) if terms[i].startswith(terms[best])]
        best = max(near, key=lambda i: lengths[i])
        chosen.append(best)
        times[text[own == best]] += 1
        free &= [not t.startswith(terms[best]) and not terms[best].startswith(t) for t in terms]
    return chosen


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, least_docs: int = 5,
        exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); others are left out.

    About ``max_rows`` labels are used at most, picked by the hash of doc_id;
    equal texts count once. Candidates are all word beginnings of 3 letters or
    more that are in ``least_docs`` toxic texts or more and in few clean ones. A
    small set that covers the toxic texts is chosen, and each entry weighed by
    the logarithm of how much likelier it is in toxic texts. Two-word phrases
    with a suspicious word that ``least_docs`` clean texts or more hold, and no
    toxic one, become exceptions beside the given ones. Without toxic or
    without clean texts the lexicon is empty.
    """
    known = hashed_sample(labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id", max_rows)
    sample = written(docs.select("doc_id", "text").join(known, "doc_id").groupBy(F.coalesce("text", F.lit("")).alias("text"))
                     .agg(F.max("toxic").alias("toxic")), "toxicity-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        return Lexicon({}, exceptions)
    toxic_texts = sample.where("toxic = 1")
    ratio = (F.col("toxic") + 0.1) / (n_toxic + 0.2) / ((F.col("clean") + 0.5) / (n_clean + 1))

    words = _counted(toxic_texts, lambda text: _words(text, frozenset())).where(F.length("key") >= 3)
    branches = words.select(F.col("key").alias("word"), F.col("toxic").alias("n")).groupBy(F.substring("word", 1, 3)).applyInArrow(
        _branches(least_docs), "term string")
    common = _Beginnings(branches.toArrow().column("term").to_pylist())

    def counts(terms: _Beginnings, phrases: frozenset[str]) -> DataFrame:
        return _counted(sample, lambda text: [terms.terms[i] for i in terms.among(_words(text, phrases))]).where(F.col("toxic") >= least_docs)

    clear = F.col("toxic") - 5 * F.col("clean") >= least_docs
    suspects = _Beginnings(counts(common, frozenset()).where(clear | (ratio >= SUSPICIOUS)).toArrow().column("key").to_pylist())

    def suspicious_phrases(text: str | None) -> set[str]:
        folded = fold(text or "")
        pairs = {folded[a.start():b.end()] for a, b in pairwise(_WORD.finditer(folded)) if folded[a.end():b.start()] == " "}
        return {p for p in pairs if suspects.among(p.split(" "))}

    harmless = _counted(sample, suspicious_phrases).where((F.col("toxic") == 0) & (F.col("clean") >= least_docs))
    phrases = frozenset(harmless.toArrow().column("key").to_pylist()) | frozenset(map(fold, exceptions))
    terms = counts(suspects, phrases).withColumn("weight", F.log(ratio)).where(clear).toPandas().sort_values("key", ignore_index=True)
    candidates = _Beginnings(terms.key)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in text_slices(b)):
            hits = [sorted(candidates.among(_words(t, phrases))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.int32()))], names=["hits"])

    hits = toxic_texts.select("text").mapInArrow(find, "hits array<int>").toArrow().column("hits").combine_chunks()
    chosen = _choose(hits, candidates.terms, terms.clean.to_numpy(), least_docs)
    stems = {candidates.terms[i]: float(terms.weight[i]) for i in chosen}
    entries = _Beginnings(stems)
    learned = sorted(p for p in phrases.difference(map(fold, exceptions)) if entries.among(p.split(" ")))
    lexicon = Lexicon(stems, (*exceptions, *learned))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in (part for b in batches for part in text_slices(b)):
            sums = [weigh(t or "", automaton) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.float64()), batch.column("toxic")], names=["x", "toxic"])

    pairs = sample.mapInArrow(measure, "x double, toxic int").toPandas()
    return Lexicon(stems, lexicon.exceptions, *_calibrate(pairs.x.to_numpy(), pairs.toxic.to_numpy()))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (x, y), by Newton steps with a weak pull to zero."""
    design, theta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2),
                               design.T @ (y - p) - 1e-3 * theta)
        theta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, judged by the whole ``text`` alone; a null text counts as empty.

    A column of that name is replaced; all others are kept.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in (part for b in batches for part in text_slices(b)):
            x = np.array([weigh(t or "", automaton) for t in batch.column("text").to_pylist()], dtype=float)
            score = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score)], names=out.names)

    kept = [c for c in docs.columns if c != "toxicity"]
    out = docs.select(*kept).schema.add("toxicity", "double")
    return docs.select(*kept).mapInArrow(run, out)
