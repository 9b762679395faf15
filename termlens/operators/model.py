"""The relevance model: a window of documents summed into one bucket-weight vector.

``relevance(idx) = idf(idx) * sum of tf(d, idx) over the window documents``,
with the IDF taken over the whole corpus. Summing integer counts first and
multiplying once per bucket gives the same vector as adding the documents'
TF-IDF vectors, independent of partitioning.

The window is the ``n`` first (or latest) documents in corpus order. Picking
it is a top-n on the order key (``TakeOrderedAndProject``: each task keeps n
keys), so it never sorts the corpus. For a single order key the boundary key
becomes a literal range filter that Parquet can use to skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, DEFAULT_WINDOW_SIZE, MAX_BROADCAST_KEYS, MIN_TOKEN_CHARS
from termlens.functions.features import token_buckets
from termlens.functions.hashing import term_bucket
from termlens.functions.text import fold_term, tokens
from termlens.operators.features import bucket_document_frequency, document_count, idf_column


def _order(keys: list[str], latest: bool) -> list[Column]:
    return [F.col(k).desc() if latest else F.col(k).asc() for k in keys]


def window_ids(docs: DataFrame, n: int = DEFAULT_WINDOW_SIZE, latest: bool = False,
               keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The window's keys with ``rank``: 0-based place, counted from the newest when ``latest``."""
    keys = list(keys)
    top = docs.select(*keys).orderBy(*_order(keys, latest)).limit(n)
    # At most n rows reach this window, so one partition is bounded by n.
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*_order(keys, latest))) - 1).cast("int"))


def window_docs(docs: DataFrame, n: int = DEFAULT_WINDOW_SIZE, latest: bool = False,
                keys: tuple[str, ...] = ("doc_id",), id_col: str | None = None) -> DataFrame:
    """The rows of the window: the n smallest (or largest) order keys, all rows if fewer.

    Order keys must be unique. With one key the n-th key is fetched (a single
    value) and applied as a range filter; with several, the n keys are
    semi-joined on ``id_col`` (default: the keys), broadcast because their
    number is bounded by ``n``.
    """
    keys = list(keys)
    top = docs.select(*keys).orderBy(*_order(keys, latest)).limit(n)
    if len(keys) == 1:
        k = keys[0]
        bound = top.agg((F.min(k) if latest else F.max(k)).alias("b")).first()["b"]
        if bound is None:
            return docs.limit(0)
        return docs.where(F.col(k) >= F.lit(bound)) if latest else docs.where(F.col(k) <= F.lit(bound))
    on = [id_col] if id_col else keys
    top = docs.select(*set(keys + on)).orderBy(*_order(keys, latest)).limit(n).select(*on)
    side = F.broadcast(top) if n <= MAX_BROADCAST_KEYS else top
    return docs.join(side, on, "left_semi")


def window_bucket_counts(window: DataFrame, text: str = "text",
                         num_features: int = DEFAULT_NUM_FEATURES, min_chars: int = MIN_TOKEN_CHARS) -> DataFrame:
    """``(idx, wtf)``: tokens of the window documents per bucket."""
    return (window.select(F.explode(token_buckets(tokens(text, min_chars), num_features)).alias("idx"))
            .groupBy("idx").agg(F.count(F.lit(1)).alias("wtf")))


def relevance_from_window(docs: DataFrame, window: DataFrame, text: str = "text",
                          num_features: int = DEFAULT_NUM_FEATURES, min_chars: int = MIN_TOKEN_CHARS) -> DataFrame:
    """``(idx, weight)`` for a given window of ``docs``; IDF over all of ``docs``.

    Tokens are longer than ``min_chars`` characters.

    Document frequencies are counted only for buckets the window holds (a
    table bounded by ``num_features``), which keeps the corpus-wide shuffle to
    those keys.
    """
    wc = window_bucket_counts(window, text, num_features, min_chars)
    freq = bucket_document_frequency(docs, text, num_features, only_buckets=wc, min_chars=min_chars)
    n_docs = document_count(docs).scalar()
    return wc.join(freq, "idx").select(
        F.col("idx").cast("int").alias("idx"),
        (idf_column(F.col("df"), n_docs) * F.col("wtf").cast("double")).alias("weight"),
    )


def relevance_vector(docs: DataFrame, n: int = DEFAULT_WINDOW_SIZE, latest: bool = False,
                     key: str = "doc_id", text: str = "text",
                     num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """The relevance vector of the first (or latest) ``n`` documents of a corpus."""
    window = window_docs(docs, n, latest, (key,))
    return relevance_from_window(docs, window, text, num_features)


def model_stats(model: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Stored entries (zero weights included), non-zero entries and density in percent."""
    return model.agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("weight") != 0).alias("n_nonzero"),
    ).select(
        F.col("n_entries").cast("bigint"), F.col("n_nonzero").cast("bigint"),
        (F.col("n_entries") * 100.0 / F.lit(float(num_features))).alias("density_pct"),
    )


def _model_side(model: DataFrame, num_features: int) -> DataFrame:
    side = model.select("idx", "weight")
    return F.broadcast(side) if num_features <= MAX_BROADCAST_KEYS else side


def term_scores(terms: DataFrame, model: DataFrame, term: str = "term",
                num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Adds ``idx`` and ``score`` to a table of terms, hashed exactly as given.

    The score is the model weight of the term's bucket, 0.0 when the model has
    no entry there and NULL for a NULL term.
    """
    with_idx = terms.withColumn("idx", term_bucket(term, num_features))
    joined = with_idx.join(_model_side(model, num_features), "idx", "left")
    return joined.withColumn(
        "score", F.when(F.col(term).isNull(), F.lit(None).cast("double")).otherwise(F.coalesce("weight", F.lit(0.0)))
    ).drop("weight")


def folded_term_scores(terms: DataFrame, model: DataFrame, term: str = "term",
                       num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """As :func:`term_scores` after lowercasing and trimming each term into ``folded``."""
    folded = terms.withColumn("folded", fold_term(term))
    return term_scores(folded, model, "folded", num_features)


def top_terms(window: DataFrame, model: DataFrame, k: int = 100, text: str = "text",
              num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """The ``k`` window terms with the highest model score (ties by term), ranked from 1."""
    counts = (window.select(F.explode(tokens(text)).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("window_count")))
    scored = counts.withColumn("idx", term_bucket("term", num_features)).join(
        _model_side(model, num_features), "idx", "left")
    scored = scored.select("term", "idx", F.coalesce("weight", F.lit(0.0)).alias("score"), "window_count")
    order = [F.col("score").desc(), F.col("term").asc()]
    best = scored.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "term", "idx", "score", F.col("window_count").cast("bigint"),
    )


def compare_models(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Bucket-by-bucket comparison of two models, NULL where a model has no entry."""
    a = first.select("idx", F.col("weight").alias("weight_first"))
    b = latest.select("idx", F.col("weight").alias("weight_latest"))
    return a.join(b, "idx", "full").select(
        "idx", "weight_first", "weight_latest",
        (F.coalesce("weight_latest", F.lit(0.0)) - F.coalesce("weight_first", F.lit(0.0))).alias("diff"),
    )


def score_documents(messages: DataFrame, model: DataFrame, key: str = "fetch_id", text: str = "text",
                    num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Per document: token count, summed model weight of its tokens and the mean weight."""
    exploded = messages.select(key, F.explode_outer(token_buckets(tokens(text), num_features)).alias("idx"))
    joined = exploded.join(_model_side(model, num_features), "idx", "left")
    agg = joined.groupBy(key).agg(
        F.count("idx").cast("bigint").alias("n_tokens"),
        F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).alias("score"),
    )
    return agg.select(
        key, "n_tokens", "score",
        F.when(F.col("n_tokens") == 0, F.lit(None).cast("double")).otherwise(F.col("score") / F.col("n_tokens")).alias("mean_score"),
    )
