"""Buckets of a document's tokens and its sparse count vector.

The bucket of a token is Java's string hash of the token modulo the feature
count. Distinct buckets are built inside the row (for document
frequencies); full count vectors ``array<struct<idx INT, tf BIGINT>>`` in
ascending ``idx`` order are an aggregate over the exploded tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, MIN_TOKEN_CHARS
from termlens.functions.hashing import term_bucket
from termlens.functions.text import tokens

# Bytes of text whose tokens one task counts: a counted token takes many times its size in memory.
TEXT_PER_TASK = 16 << 20


def token_buckets(token_array: Column, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """The bucket of every token, in token order."""
    return F.transform(token_array, lambda t: term_bucket(t, num_features))


def distinct_buckets(text: Column | str, num_features: int = DEFAULT_NUM_FEATURES,
                     min_chars: int = MIN_TOKEN_CHARS) -> Column:
    """Distinct buckets of a corpus line; each distinct term is hashed once."""
    return F.array_distinct(token_buckets(F.array_distinct(tokens(text, min_chars)), num_features))


def by_document(df: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``(key, text)`` with the rows of a key in one partition, and about ``TEXT_PER_TASK`` bytes in each.

    Counts per document then need no further shuffle, and a task's memory
    stays the same however large the corpus is.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return df.select(key, text).repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // TEXT_PER_TASK)), key)


def with_bucket_counts(df: DataFrame, key: str, text: str = "text", out: str = "counts",
                       num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(key, out)``: each row's sparse count vector ``array<struct<idx, tf>>`` sorted by idx.

    Rows are first hash-partitioned on ``key``; counting per ``(key, idx)``
    and collecting per ``key`` then both run inside that partitioning, so the
    corpus crosses the network once. Rows without tokens get an empty array.
    """
    exploded = by_document(df, key, text).select(key, F.explode_outer(token_buckets(tokens(text), num_features)).alias("idx"))
    counted = exploded.groupBy(key, "idx").agg(F.count("idx").alias("tf"))
    return counted.groupBy(key).agg(
        F.array_sort(F.filter(F.collect_list(F.struct("idx", "tf")), lambda e: e["idx"].isNotNull())).alias(out))
