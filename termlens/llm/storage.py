"""Intermediate tables and Arrow batches shared by the operators of this package."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.config import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared folder and read back.

    Later steps that use it several times, or after an executor is lost, read
    the files instead of repeating the work before them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_store(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def hashed_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows, or, if there are more than ``max_rows``, about so many, picked by the hash of ``key``.

    The same keys are picked whenever the table is the same.
    """
    total = df.count()
    if total <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * max_rows / total))


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys`` as one table each, from sorted batches.

    Holds one run at a time, so callers must bound how many rows share a key.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(rows):
            if key != current:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, current = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
