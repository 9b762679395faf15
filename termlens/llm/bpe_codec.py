"""Encode and decode whole texts with a word-end BPE vocabulary.

The corpus's frequent words are compiled, with their ids, into a transducer
that every task memory-maps. All other words are merged exactly, pair by pair.

Handles tokenizer files whose BPE model marks word ends by a suffix, drops
white space, and lower-cases NFC text, without a decoder: token strings are
joined by spaces on decoding.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from termlens.config import fresh_dir
from termlens.llm.lexicon_transducer import Transducer, build_transducer
from termlens.llm.storage import arrow_store, written
from termlens.llm.text_arrays import SPACES, text_bytes, text_slices
from termlens.llm.word_counts import count_words, most_frequent, split_at_spaces

#: Most words in the transducer.
LEXICON_WORDS = 200_000
#: Merged pieces of words that a task remembers.
_REMEMBERED = 100_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class WordBpe:
    """The vocabulary of a tokenizer file and exact merging of single words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.merged: dict[str, list[int]] = {}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, "", dtype=object)
        for text, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = text

    def encode_word(self, word: str) -> list[int]:
        """Ids of a stretch of text that is bounded by white space."""
        ids = []
        for part in self.specials.split(word) if self.specials else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                # One letter at a time: a final capital sigma gets no other small letter.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for piece in self.pieces.findall(plain):
                    if piece not in self.merged:
                        if len(self.merged) >= _REMEMBERED:
                            self.merged.clear()
                        self.merged[piece] = self._merge([self.letters[b] for b in piece.encode()])
                    ids += self.merged[piece]
        return ids

    def _merge(self, parts: list[str]) -> list[int]:
        """Join the neighbours of the lowest rank, the leftmost first, until no pair has a rank."""
        parts[-1] += self.end
        if len(parts) > 100:
            return self._merge_long(parts)
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
        return [self.ids[p] for p in parts]

    def _merge_long(self, parts: list[str]) -> list[int]:
        """The same with a heap of pairs, for words of any length."""
        ranks, n = self.ranks, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (rank := ranks.get(pair := (parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (rank, left, pair))
        return [self.ids[p] for p in parts if p]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like split_at_spaces, all ASCII white space counting as spaces."""
    data, offsets = text_bytes(texts)
    data = np.where(SPACES[data], np.uint8(32), data)
    return split_at_spaces(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several stretches of an array, one stretch after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _word_totals(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, codes, _ = _words(texts)
    return words, np.bincount(codes, minlength=len(words))


class BpeCodec:
    """Encoder and decoder for ``docs``' words.

    ``tokenizer_file`` is opened on the executors too, so it must be at the same
    path on all machines.
    """

    def __init__(self, docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS):
        """Count the words of ``docs`` (text) and compile the most frequent ones."""
        self.tokenizer_file = tokenizer_file
        bpe = WordBpe(tokenizer_file)
        counts = written(count_words(docs, _word_totals), "word-counts")
        frequent = most_frequent(counts.where("word != '' AND n > 1"), lexicon_words).select("word").toArrow().column("word").to_pylist()
        folder = fresh_dir(docs.sparkSession, "bpe-lexicon")
        store, path = arrow_store(folder)
        store.create_dir(path, recursive=True)
        self.file_name = f"{os.path.basename(folder)}.bin"
        with store.open_output_stream(f"{path}/{self.file_name}", compression=None) as out:
            out.write(build_transducer({w.encode(): bpe.encode_word(w) for w in frequent}))
        docs.sparkSession.sparkContext.addFile(f"{folder}/{self.file_name}")  # each machine gets a copy to map

    def encode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``ids``: the whole text's token ids as little-endian unsigned 32-bit integers in binary.

        No special tokens are added, but their strings inside a text count as
        such. A null text counts as empty and has no ids. A column ``ids`` is
        replaced, all others are kept.
        """
        file_name, tokenizer_file = self.file_name, self.tokenizer_file
        kept = [c for c in docs.columns if c != "ids"]
        out = docs.select(*kept).schema.add("ids", "binary")

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, bpe = Transducer(SparkFiles.get(file_name)), WordBpe(tokenizer_file)
            for batch in (part for b in batches for part in text_slices(b)):
                words, codes, before = _words(batch.column("text"))
                index = lexicon.find(words)
                known, rare = np.flatnonzero(index >= 0), np.flatnonzero(index < 0)
                merged = [bpe.encode_word(word) for word in words.take(pa.array(rare)).to_pylist()]
                # The ids of all different words in one array: first those of known words, then those of the rest.
                starts, sizes = lexicon.starts[index[known]], np.zeros(len(words), dtype=np.int64)
                sizes[known], sizes[rare] = lexicon.starts[index[known] + 1] - starts, [len(m) for m in merged]
                flat = np.concatenate([lexicon.ids[_spread(starts, sizes[known])], np.fromiter(chain(*merged), np.int32)])
                first = np.zeros(len(words), dtype=np.int64)
                first[np.concatenate([known, rare])] = np.cumsum(np.concatenate([[0], sizes[known], sizes[rare]]))[:-1]
                ids = flat[_spread(first[codes], sizes[codes])].astype("<u4")
                ends = 4 * np.concatenate([[0], np.cumsum(sizes[codes])])[before]
                texts = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts.cast(pa.binary())], names=out.names)

        return docs.select(*kept).mapInArrow(run, out)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """``encoded`` with ``decoded``: the token strings of ``ids`` joined by spaces; null ids give an empty text."""
        tokenizer_file = self.tokenizer_file
        kept = [c for c in encoded.columns if c != "decoded"]
        out = encoded.select(*kept).schema.add("decoded", "string")

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens = WordBpe(tokenizer_file).tokens
            for batch in batches:
                for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                    texts = [" ".join(tokens[np.frombuffer(ids or b"", dtype="<u4")]) for ids in part.column("ids").to_pylist()]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=out.names)

        return encoded.select(*kept).mapInArrow(run, out)
