"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit a binary classifier over
hashed byte trigrams tells the languages with 1 from those with 0. A text gets
the language whose codeword has the smallest logistic loss over all bits,
weighted by how sure each classifier is, so single wrong bits are outvoted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.storage import hashed_sample
from termlens.llm.text_arrays import LOWER, text_bytes, text_slices

UNKNOWN = "und"
BUCKETS = 4096
#: A text's evidence counts as that of so many independent trigrams at most.
EVIDENCE = 100
#: Below this lead of the best over the second-best language a text is ambiguous.
CLEAR_LEAD = 0.2
#: Below this share of its language's usual evidence a trigram speaks, on average, for no known language.
LEAST_LIKENESS = 0.2


def codewords(n_languages: int, max_bits: int = 31) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Up to five languages, every way to split them in two is one bit. For more,
    ``max_bits`` seeded random splits with the greatest distance of the
    closest two rows among 200 draws.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if 2 ** (n_languages - 1) - 1 <= max_bits:
        splits = [s for s in itertools.product((1, -1), repeat=n_languages) if s[0] == 1 and -1 in s]
        return np.array(splits, dtype=float).T
    random = np.random.default_rng(11)
    draws = (random.choice([-1.0, 1.0], (n_languages, max_bits)) for _ in range(200))
    usable = [d for d in draws if (np.abs(d.sum(axis=0)) < n_languages).all()]
    return min(usable, key=lambda d: (d @ d.T - 2 * max_bits * np.eye(n_languages)).max())


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: how often each hash bucket's byte trigrams occur in the whole text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data].astype(np.uint32)
    counts = np.zeros(len(texts) * BUCKETS, dtype=np.int64)
    step = 1 << 18
    for low in range(0, max(0, len(data) - 2), step):
        part = data[low:low + step + 2]
        bucket = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        at = np.arange(low, low + len(bucket))
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + 3 <= offsets[text + 1]  # not across two texts
        first, last = text[0], text[-1]
        cells = (text[whole] - first) * BUCKETS + bucket[whole]
        counts[first * BUCKETS:(last + 1) * BUCKETS] += np.bincount(cells, minlength=(last - first + 1) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of at most 500 texts, each of which takes a row of counts, and of bounded bytes."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from text_slices(batch.slice(at, 500))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column for each code bit: the log odds that a trigram speaks for 1.

    ``usual`` has the mean log odds of each language's own trigrams as rows.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    usual: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its score, its lead over the second-best, and whether the text is in no known language.

        The last is told only of texts with EVIDENCE trigrams: they have no
        clear lead, or resemble even the best language too little.
        """
        counts = trigram_counts(texts)
        total = counts.sum(axis=1)
        means = counts @ self.weights / np.maximum(1, total)[:, None]
        margins = means * np.minimum(total, EVIDENCE)[:, None]
        losses = np.logaddexp(0, -self.codes[None] * margins[:, None]).sum(axis=2)
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        ranked = np.sort(chances, axis=1)
        second = ranked[:, -2] if len(self.languages) > 1 else 0.0
        best, lead = chances.argmax(axis=1), ranked[:, -1] - second
        usual = self.usual[best]
        unlike = (means * usual).sum(axis=1) < LEAST_LIKENESS * (usual * usual).sum(axis=1)
        return best, ranked[:, -1], lead, (total >= EVIDENCE) & (unlike | (lead < CLEAR_LEAD))


def fit(labelled: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), rows with null text or lang left out.

    About ``max_rows`` rows are used at most, picked by the hash of doc_id.
    Trigram rates are summed by language on the executors.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in _parts(batches):
            counts = trigram_counts(part.column("text")).astype(float)
            counts /= np.maximum(1, counts.sum(axis=1, keepdims=True))  # long texts count no more than others
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(axis=0)
        for lang, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(own)],
                                             names=["lang", "bucket", "n"])

    sums = (hashed_sample(labelled.where("lang IS NOT NULL"), "doc_id", max_rows).where("text IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, bucket bigint, n double")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sums.lang.unique()))
    rates = np.zeros((len(languages), BUCKETS))
    rates[[languages.index(x) for x in sums.lang], sums.bucket] = sums.n
    rates = rates / np.maximum(1e-9, rates.sum(axis=1, keepdims=True)) + 0.1 / BUCKETS
    codes = codewords(len(languages))
    weights = np.array([np.log(rates[bit > 0].mean(axis=0) / rates[bit < 0].mean(axis=0)) for bit in codes.T])
    weights = weights.reshape(-1, BUCKETS).T
    return LanguageModel(languages, codes, weights, rates @ weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1), ambiguous and recognized, judged by ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if the model knows no language. ``recognized`` is false for texts
    without a letter and for those long enough to tell that they are in no
    known language, or in several. Columns of these names are replaced.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in _parts(batches):
            letters = np.array(part.column("_letters").to_pylist(), dtype=bool)
            known = letters & bool(model.languages)
            best, score, lead, foreign = (model.predict(part.column("text")) if model.languages
                                          else np.zeros((4, part.num_rows), dtype=int))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(known & (lead < CLEAR_LEAD)),
                 pa.array(letters & (foreign == 0))], names=out.names)

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous", "recognized", "_letters")]
    out = docs.select(*kept).schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("ambiguous", "boolean"), ("recognized", "boolean")):
        out = out.add(name, kind)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*kept, letters.alias("_letters")).mapInArrow(run, out)
