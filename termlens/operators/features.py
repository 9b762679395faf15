"""Hashed TF-IDF over a corpus table ``(doc_id, text)``.

Documents are rows; NULL text is an empty document and repeated texts are
separate documents. Document frequencies need only each document's distinct
buckets, built inside the row; their aggregate by bucket has a map-side
partial aggregate holding at most ``num_features`` keys per task, so a hot
bucket such as that of ``the`` never concentrates rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, MAX_BROADCAST_KEYS, MIN_TOKEN_CHARS
from termlens.functions.features import by_document, distinct_buckets, token_buckets
from termlens.functions.hashing import term_bucket
from termlens.functions.text import lowercase, split_spaces, tokens


def lowercased(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, text)`` with every document lowercased; NULL becomes ``""``."""
    return docs.select(key, lowercase(text).alias("text"))


def split_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per space-separated piece of each lowercased document, empty pieces included."""
    return docs.select(key, F.posexplode(split_spaces(lowercase(text))).alias("pos", "token")).select(
        key, F.col("pos").cast("int").alias("pos"), "token"
    )


def document_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per kept token (longer than two characters) with its piece position."""
    return split_pieces(docs, key, text).where(F.length("token") > 2)


def term_index(docs: DataFrame, text: str = "text", num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Every distinct corpus token with its bucket; distinct terms are hashed once."""
    terms = docs.select(F.explode(F.array_distinct(tokens(text))).alias("term")).distinct()
    return terms.select("term", term_bucket("term", num_features).alias("idx"))


def hashed_tf(docs: DataFrame, key: str = "doc_id", text: str = "text",
              num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(key, idx, tf)``: raw token count per document and bucket, colliding terms summed."""
    exploded = by_document(docs, key, text).select(key, F.explode(token_buckets(tokens(text), num_features)).alias("idx"))
    return exploded.groupBy(key, "idx").agg(F.count(F.lit(1)).alias("tf")).select(
        key, F.col("idx").cast("int"), F.col("tf").cast("bigint"))


def document_count(docs: DataFrame) -> DataFrame:
    """One row ``n_docs``: every document, token-less ones included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def bucket_document_frequency(docs: DataFrame, text: str = "text",
                              num_features: int = DEFAULT_NUM_FEATURES,
                              only_buckets: DataFrame | None = None,
                              min_chars: int = MIN_TOKEN_CHARS) -> DataFrame:
    """``(idx, df)``: documents holding at least one token of each bucket.

    With ``only_buckets`` (a table with column ``idx``) the count is limited to
    those buckets before the shuffle. That table holds at most
    ``num_features`` rows and is broadcast when that bound is small.
    """
    pairs = docs.select(F.explode(distinct_buckets(text, num_features, min_chars)).alias("idx"))
    if only_buckets is not None:
        keep = only_buckets.select("idx")
        if num_features <= MAX_BROADCAST_KEYS:
            keep = F.broadcast(keep)
        pairs = pairs.join(keep, "idx", "left_semi")
    return pairs.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))


def document_frequency(docs: DataFrame, text: str = "text",
                       num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(idx, df, n_docs)`` for every bucket present in the corpus."""
    n_docs = document_count(docs).scalar()
    return bucket_document_frequency(docs, text, num_features).select(
        F.col("idx").cast("int").alias("idx"), F.col("df").cast("bigint").alias("df"),
        n_docs.cast("bigint").alias("n_docs"),
    )


def idf_column(df_col, n_docs_col):
    """``ln((N + 1) / (df + 1))``, natural logarithm, no minimum document frequency."""
    return F.log((n_docs_col + F.lit(1)).cast("double") / (df_col + F.lit(1)).cast("double"))


def idf(docs: DataFrame, text: str = "text", num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(idx, df, idf)`` over the whole corpus."""
    freq = document_frequency(docs, text, num_features)
    return freq.select("idx", "df", idf_column(F.col("df"), F.col("n_docs")).alias("idf"))


def tfidf(docs: DataFrame, key: str = "doc_id", text: str = "text",
          num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(key, idx, weight)``: every document's counts times the corpus IDF; zero products stay.

    The IDF table has at most ``num_features`` rows, so it is broadcast when
    that bound is small; otherwise both sides are shuffled on ``idx``.
    """
    weights = idf(docs, text, num_features).select("idx", "idf")
    if num_features <= MAX_BROADCAST_KEYS:
        weights = F.broadcast(weights)
    tf = hashed_tf(docs, key, text, num_features)
    return tf.join(weights, "idx").select(
        key, "idx", (F.col("tf").cast("double") * F.col("idf")).alias("weight")
    )
