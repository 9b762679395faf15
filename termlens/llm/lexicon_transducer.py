"""A minimal acyclic transducer from words to token ids, in flat arrays that can be memory-mapped.

Words that end alike share their last states. Each arc carries a number; their
sum along a word is the word's index among all words, which leads to its ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termlens.llm.text_arrays import text_bytes


def build_transducer(entries: dict[bytes, list[int]]) -> bytes:
    """Compile ``entries``; words are added in order and finished states merged with equal ones at once."""
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # the states of the last word, each with its arcs so far

    def finish(depth: int, word: bytes):
        while len(path) > depth:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((word[len(path) - 1], known[state]))

    last, ordered = b"", sorted(entries)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        finish(shared + 1, last)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    finish(1, last)
    states.append((path[0][0], tuple(path[0][1])))

    below = np.zeros(len(states), dtype=np.int64)  # words that end in a state or behind it
    keys, targets, numbers = [], [], []
    for s, (final, arcs) in enumerate(states):  # a state comes after those it leads to
        n = int(final)
        for byte, target in arcs:
            keys.append(s << 8 | byte)
            targets.append(target)
            numbers.append(n)
            n += int(below[target])
        below[s] = n
    ids = [entries[w] for w in ordered]
    parts = [np.array(keys), np.array(targets), np.array(numbers), np.array([s[0] for s in states]),
             np.concatenate([[0], np.cumsum([len(x) for x in ids])]), np.array([i for x in ids for i in x])]
    parts = [p.astype(np.int64 if k == 0 else np.int32) for k, p in enumerate(parts)]
    return np.array([len(p) for p in parts], dtype=np.int64).tobytes() + b"".join(p.tobytes() for p in parts)


class Transducer:
    """A compiled transducer, read from a memory-mapped file."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        sizes, at, parts = data[:48].view(np.int64), 48, []
        for k, n in enumerate(sizes.tolist()):
            kind = np.dtype(np.int64 if k == 0 else np.int32)
            parts.append(data[at:at + n * kind.itemsize].view(kind))
            at += n * kind.itemsize
        self.keys, self.targets, self.numbers, self.final, self.starts, self.ids = parts

    def find(self, words: pa.Array) -> np.ndarray:
        """The index of each word, or -1; all words advance together, a byte at a time."""
        data, offsets = text_bytes(words)
        length = np.diff(offsets)
        index = np.zeros(len(length), dtype=np.int64)
        state = np.full(len(length), len(self.final) - 1, dtype=np.int64)
        alive, k = np.arange(len(length)), 0
        while len(self.keys):
            alive = alive[length[alive] > k]
            if not len(alive):
                break
            key = state[alive] << 8 | data[offsets[alive] + k]
            arc = np.searchsorted(self.keys, key)
            arc[arc == len(self.keys)] = 0
            found = self.keys[arc] == key
            state[alive[~found]] = -1
            alive, arc = alive[found], arc[found]
            index[alive] += self.numbers[arc]
            state[alive] = self.targets[arc]
            k += 1
        if not len(self.keys):
            state[length > 0] = -1
        return np.where((state >= 0) & (self.final[state] > 0), index, -1)

    def ids_at(self, index: int) -> np.ndarray:
        return self.ids[self.starts[index]:self.starts[index + 1]]
