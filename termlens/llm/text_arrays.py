"""Words and shingles of whole Arrow batches as NumPy arrays of 64-bit hashes.

Texts are handled as one UTF-8 byte array per batch. A word is a run of bytes
other than space and the control characters tab to carriage return; ASCII
capitals count as small letters. All functions treat a null text as empty.

Hashes are 64 bits wide, so two given different words or shingles share one
with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CHUNK_BYTES = 1 << 18
_powers: dict[int, np.ndarray] = {}

#: Space and the control characters tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: ASCII capitals to small letters, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random-looking 64-bit value for each byte value.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offset at which each text starts, plus the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def text_slices(batch: pa.RecordBatch, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``text`` holds ``most_bytes`` together, or that have a single longer one.

    After each slice the memory that Arrow keeps for reuse goes back to the
    system, as workers live on between tasks, beside the JVM.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most_bytes, side="right")))
        yield batch.slice(low, high - low)
        pa.default_memory_pool().release_unused()
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(multiplier: int, n: int) -> np.ndarray:
    have = _powers.get(multiplier)
    if have is None or len(have) < n:
        steps = np.full(max(n, _CHUNK_BYTES + 4096), multiplier, dtype=np.uint64)
        steps[0] = 1
        have = _powers[multiplier] = np.multiply.accumulate(steps)
    return have[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = ~SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of ``in_word`` bytes, and the number of runs before each text."""
    inside = in_word[data]
    begins = np.zeros(len(data) + 1, dtype=bool)  # where a text begins, or ends
    begins[offsets] = True
    first, last = begins[:-1].copy(), begins[1:].copy()
    first[1:] |= ~inside[:-1]
    last[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _CHUNK_BYTES)))
        low, high = starts[i], ends[j - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * _powers_of(_MULTIPLIER, high - low), out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * _powers_of(_INVERSE, high - low)[s]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the number of words before each text."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    return span_hashes(data, starts, ends), before


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_MULTIPLIER) + words[i:i + n]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the ``width``-word shingles of each text.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, before = word_hashes(texts)
    shingles = combine(words, width)
    sets = []
    for low, high in zip(before[:-1].tolist(), before[1:].tolist()):
        if high - low >= width:
            own = np.sort(shingles[low:high - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(combine(words[low:high], high - low) if high > low else words[:0])
    return sets
