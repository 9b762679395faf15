"""Approximate statistics of a corpus, computed in one pass with Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES
from termlens.functions.hashing import term_bucket
from termlens.functions.text import tokens


def distinct_terms_estimate(docs: DataFrame, text: str = "text", rsd: float = 0.01,
                            num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """HyperLogLog++ estimates of distinct terms and of the buckets they fill.

    Terms are deduplicated within each document before hashing, so each
    distinct term of a document is hashed once.
    """
    terms = docs.select(F.explode(F.array_distinct(tokens(text))).alias("term"))
    return terms.select("term", term_bucket("term", num_features).alias("idx")).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("n_terms"),
        F.approx_count_distinct("idx", rsd).cast("double").alias("n_buckets"),
    )


def frequent_terms(docs: DataFrame, text: str = "text", support: float = 0.001) -> DataFrame:
    """Terms whose share of all tokens is at least ``support``, with their counts.

    The counts are exact: a hash aggregate with map-side partial counts,
    which spills instead of failing when a task holds many distinct terms.
    The total token count is a scalar subquery over the same scan.
    """
    toks = docs.select(F.explode(tokens(text)).alias("term"))
    total = docs.agg(F.sum(F.size(tokens(text))).alias("t")).scalar()
    counts = toks.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(support)).select(
        "term", F.col("n").cast("double").alias("est_count"))


def length_quantiles(lengths: DataFrame, col: str = "n_tokens", qs=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most ``1/accuracy`` of the rows) of a length column."""
    arr = lengths.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))
