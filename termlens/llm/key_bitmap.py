"""A bitmap of fixed size that tells which keys a table may hold.

It is small enough for all tasks whatever the table's size. A key that isn't in
the bitmap isn't in the table; one that is there may still be missing from it,
more often the more keys there are. So rows can be ruled out where they are
read, and only the others need an exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bitmap has 2^27 bits: 16 MB.
BITMAP_BITS = 27


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for each value of the first bits of the longs in column ``key`` that occurs; ``key`` should be a hash."""
    slot = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    words = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {64 - BITMAP_BITS}) & 63 AS INT))")).alias("bits")).toArrow()
    found = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    found[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return found


def packed_bitmap(bitmap: np.ndarray) -> bytes:
    """A bitmap compressed for a broadcast, of which every machine stores a copy."""
    return pa.compress(bitmap.tobytes(), "zstd", asbytes=True)


def unpacked_bitmap(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 1 << (BITMAP_BITS - 3), "zstd", asbytes=True), dtype=np.uint64)


def in_bitmap(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _possible(rows: DataFrame, key: str, listed: DataFrame):
    """Whether the value of ``key`` may be among those of ``listed``; only hashes pass through Python."""
    shared = rows.sparkSession.sparkContext.broadcast(key_bitmap(listed.select(F.xxhash64(key).alias("key"))))

    @F.pandas_udf("boolean")
    def possible(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in hashes:
            yield pd.Series(in_bitmap(part.to_numpy().view(np.uint64), shared.value))

    return possible(F.xxhash64(key))


def matching_rows(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``listed`` on ``key``; of the other rows hardly any are shuffled."""
    return rows.where(_possible(rows, key, listed)).join(listed, key)


def other_rows(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is null or not in ``listed``; hardly any of them are shuffled."""
    marked = rows.withColumn("_possible", _possible(rows, key, listed))
    unsure = marked.where("_possible").join(listed.select(key).distinct(), key, "left_anti")
    return marked.where("NOT _possible").unionByName(unsure).select(rows.columns)
