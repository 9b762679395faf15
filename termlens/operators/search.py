"""Search a corpus for the documents in which a query's terms weigh most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES
from termlens.functions.features import distinct_buckets, token_buckets
from termlens.functions.text import tokens
from termlens.operators.features import bucket_document_frequency, document_count, idf_column


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_key: str = "probe_id", term: str = "term",
                     num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(query_key, rank, doc_id, score)``: the ``k`` best documents of ``docs`` (doc_id, text) for each query.

    A query is tokenised like a document. Its candidates hold at least one of
    its buckets, and score the sum of their TF-IDF weights there, rounded to 6
    decimals; ties go to the smaller doc_id. A query without tokens finds nothing.

    Only tokens in some query's bucket are counted. Documents are partitioned
    once, so that counts and scores of a document meet in the same task, and
    each task passes on at most ``k`` candidates of a query.
    """
    wanted = queries.select(query_key, F.explode(distinct_buckets(term, num_features)).alias("idx"))
    buckets = wanted.select("idx").distinct()
    n_docs = document_count(docs).scalar()
    weights = bucket_document_frequency(docs, "text", num_features, only_buckets=buckets).select(
        "idx", idf_column(F.col("df"), n_docs).alias("idf"))
    found = (docs.select("doc_id", F.explode(token_buckets(tokens("text"), num_features)).alias("idx"))
             .join(buckets, "idx", "left_semi").repartition("doc_id")
             .groupBy("doc_id", "idx").agg(F.count(F.lit(1)).alias("tf")))
    scores = (found.join(weights, "idx").join(wanted, "idx").groupBy("doc_id", query_key)
              .agg(F.round(F.sum(F.col("tf") * F.col("idf")), 6).alias("score")))
    best = Window.partitionBy(query_key).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        query_key, "rank", "doc_id", "score")
