"""Split texts at spaces, and count the different words of a whole table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.text_arrays import text_slices


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of ``texts``, the index of each word in order, and the words before each text.

    Words lie between two spaces (not other white space), so they can be empty.
    A text has one word more than spaces; a null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    parts = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
    coded = parts.flatten().dictionary_encode()
    before = parts.offsets.to_numpy()
    return coded.dictionary, coded.indices.to_numpy(), before - before[0]


def count_words(docs: DataFrame, words_of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]) -> DataFrame:
    """(word, n): how often each word occurs in the ``text`` column, ``words_of`` giving words and counts of an array of texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in text_slices(batch):
                words, counts = words_of(part.column("text"))
                parts.append(pa.table([words.cast(pa.string()), pa.array(counts, pa.int64())], names=["word", "n"]))
            if parts:
                found = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")])
                yield from found.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The words of ``counts`` (word, n) from the lowest frequency on that leaves ``limit`` words at most.

    Words of equal frequency class (an eighth of a power of two) stay together,
    so nothing needs sorting.
    """
    rank = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(counts.groupBy(rank.alias("rank")).count().collect(), reverse=True)
    least, total = math.inf, 0
    for r in sizes:
        total += r["count"]
        if total > limit:
            break
        least = r["rank"]
    return counts.where(rank >= (least if sizes and least < math.inf else 1 << 30))
