"""Token counts of whole documents without encoding them.

A pre-token is a stretch of text that byte-level BPE never merges across: here
a word with the space before it. Each different pre-token of the corpus is
tokenized once. Documents only know how often each pre-token occurs in them;
joined to the pieces of each, that gives their token counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.storage import written
from termlens.llm.text_arrays import text_slices
from termlens.llm.word_counts import count_words, most_frequent, split_at_spaces

#: Pre-tokens whose pieces are sent to all tasks; the others are joined by a shuffle.
BROADCAST_WORDS = 1 << 18
_CUT = re.compile(r"(?= \S)")


def pre_tokens(texts: pa.Array, specials: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The pre-tokens of a batch, nearly all of them once; then text and pre-token index of each occurrence.

    Cuts lie before each single space that a word follows. Texts with other
    white space at a cut are rare and take a slower way, where special strings
    are cut out first, as the tokenizer does.
    """
    words, codes, before = split_at_spaces(texts)
    start = pc.utf8_slice_codeunits(words, 0, 1)
    odd = pc.or_(pc.equal(start, ""), pc.utf8_is_space(start)).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(before))
    first = np.zeros(len(codes), dtype=bool)
    first[before[:-1]] = True
    slow = np.unique(text[odd[codes] & ~first])
    keep = ~np.isin(text, slow)
    # Words at the start of a text have no space before them.
    form, text = codes[keep] * np.int32(2) + first[keep], text[keep]
    used = np.flatnonzero(np.bincount(form, minlength=2 * len(words)))
    place = np.zeros(2 * len(words), dtype=np.int32)
    place[used] = np.arange(len(used))
    index = place[form]
    space = pa.array(["", " "], pa.large_string()).take(pa.array(1 - used % 2))
    found = pc.binary_join_element_wise(space, words.take(pa.array(used // 2)), pa.scalar("", pa.large_string())).cast(pa.string())
    if len(slow):
        known: dict[str, int] = {}  # may repeat words of the other texts
        at, new = [], []
        specials_cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        for t, whole in zip(slow.tolist(), texts.take(pa.array(slow)).to_pylist()):
            for part in specials_cut.split(whole) if specials_cut else [whole]:
                for word in _CUT.split(part):
                    at.append(t)
                    new.append(len(found) + known.setdefault(word, len(known)))
        found = pa.concat_arrays([found, pa.array(list(known), pa.string())])
        text, index = np.concatenate([text, at]).astype(np.int32), np.concatenate([index, new]).astype(np.int32)
    return found, text, index


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def pieces_of_words(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(word, n, pieces) for each different pre-token of ``docs`` (text): its frequency and its number of tokens."""
    specials = _tokenizer(tokenizer_file)[1]

    def totals(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, _, index = pre_tokens(texts, specials)
        return words, np.bincount(index, minlength=len(words))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = _tokenizer(tokenizer_file)
        for batch in batches:
            pieces = []
            for at in range(0, batch.num_rows, 1000):
                words = batch.column("word").slice(at, 1000).to_pylist()
                pieces += [len(e) for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], names=["word", "n", "pieces"])

    return count_words(docs, totals).mapInArrow(count, "word string, n bigint, pieces bigint")


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text), as the byte-level BPE tokenizer counts.

    No special tokens are added; their strings inside a text count as the
    tokenizer's defaults have it. A null text counts as empty, with 0 tokens.
    Repeated rows, also of a null doc_id, are counted each. Further columns are
    ignored. ``tokenizer_file`` must be at the same path on all machines.
    """
    pieces = written(pieces_of_words(docs, tokenizer_file), "word-pieces")
    frequent = docs.sparkSession.sparkContext.broadcast(most_frequent(pieces, BROADCAST_WORDS).select("word", "pieces").toArrow())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = _tokenizer(tokenizer_file)[1]
        known = frequent.value.column("word").combine_chunks()
        size = np.append(frequent.value.column("pieces").to_numpy(), 0)
        for batch in (part for b in batches for part in text_slices(b, 1 << 23)):
            n_docs = batch.num_rows
            words, text, index = pre_tokens(batch.column("text"), specials)
            at = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
            sums = np.bincount(text, weights=size[at][index], minlength=n_docs).astype(np.int64)
            # What is left: words that aren't sent to all tasks, with their frequency in each document.
            left = at[index] < 0
            pairs, n = np.unique(text[left].astype(np.int64) * len(words) + index[left], return_counts=True)
            of, word = pairs // max(1, len(words)), pairs % max(1, len(words))
            rare = pa.StructArray.from_arrays([words.take(pa.array(word)), pa.array(n, pa.int64())], names=["word", "n"])
            lists = np.searchsorted(of, np.arange(n_docs + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums),
                                              pa.ListArray.from_arrays(pa.array(lists), rare)], names=["doc_id", "n_bytes", "known", "rare"])

    counted = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    rows = written(counted.mapInArrow(count, "doc_id bigint, n_bytes bigint, known bigint, rare array<struct<word: string, n: bigint>>")
                   .withColumn("row", F.monotonically_increasing_id()), "document-words")
    rare = (rows.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.n")
            .join(pieces.select("word", "pieces"), "word").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("rest")))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
