"""Operators over tables of stored sparse vectors ``(vec_id, kind, doc_id, size, indices, values)``.

Vectors are rows; validation, repair, packing and pairwise addition are array
expressions on a row. Sums over many vectors explode entries and aggregate
by index with map-side partial aggregation, so a common bucket never gathers
all its entries in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, DEFAULT_WINDOW_SIZE, MAX_BROADCAST_KEYS
from termlens.functions.features import with_bucket_counts
from termlens.functions.vectors import entries, vector_problem, with_merged_runs, with_sparse_sum
from termlens.operators.features import idf_column
from termlens.operators.model import window_docs
from termlens.operators.ordering import with_positions


def with_problem(vectors: DataFrame) -> DataFrame:
    """Add ``problem`` (first broken rule or NULL) and ``valid``."""
    return vectors.withColumn("problem", vector_problem("size", "indices", "values")).withColumn(
        "valid", F.col("problem").isNull())


def valid_vectors(vectors: DataFrame) -> DataFrame:
    return with_problem(vectors).where("valid").drop("problem", "valid")


def pairwise_sums(vectors: DataFrame, key: str = "vec_id") -> DataFrame:
    """Valid vectors ranked by ``key`` from 0; ranks 2k and 2k+1 are added as pair k.

    An odd last vector is left out. ``key`` must be unique: only keys are sorted
    and numbered, and the vectors then follow them into groups of two.
    """
    valid = valid_vectors(vectors).select(key, "size", "indices", "values")
    sides = valid.join(with_positions(valid.select(key), [key], "_rank"), key).withColumn("pair_no", F.floor(F.col("_rank") / 2).cast("bigint")).withColumn(
        "_side", (F.col("_rank") % 2).cast("int"))
    vec = F.struct("size", "indices", "values")
    pairs = sides.groupBy("pair_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(vec, "_side").alias("a"),
        F.max_by(vec, "_side").alias("b"),
    ).where(F.col("_n") == 2)
    flat = pairs.select("pair_no", F.col("a.size").alias("a_size"), F.col("a.indices").alias("a_idx"),
                        F.col("a.values").alias("a_val"), F.col("b.size").alias("b_size"),
                        F.col("b.indices").alias("b_idx"), F.col("b.values").alias("b_val"))
    summed = with_sparse_sum(flat, ("a_size", "a_idx", "a_val"), ("b_size", "b_idx", "b_val"), "s")
    return summed.select("pair_no", F.col("s.size").alias("size"), F.col("s.indices").alias("indices"),
                         F.col("s.values").alias("values"), F.col("s.error").alias("error"))


def pack_counts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """One sparse count vector per document: ``(key, size, indices, values)``, token-less ones empty."""
    counted = with_bucket_counts(docs, key, text, "c", num_features)
    return counted.select(
        key, F.lit(num_features).cast("int").alias("size"),
        F.transform("c", lambda e: e["idx"]).alias("indices"),
        F.transform("c", lambda e: e["tf"].cast("double")).alias("values"),
    )


def unpack(vectors: DataFrame, key: str = "vec_id") -> DataFrame:
    """One row per stored entry: ``(key, idx, value, size)``; stored zeros stay."""
    return vectors.select(key, "size", F.inline(entries("indices", "values"))).select(
        key, F.col("idx").cast("int"), F.col("value").cast("double"), F.col("size").cast("int"))


REPAIRABLE = ["unsorted", "repeated_index"]


def _fixable() -> Column:
    return F.col("problem").isin(REPAIRABLE) & ~F.exists("values", lambda v: v.isNull() | F.isnan(v))


def repair(vectors: DataFrame) -> DataFrame:
    """Valid vectors unchanged and fixable ones repaired: ``(vec_id, size, indices, values, repaired)``.

    Fixable: indices unsorted or repeated, with no NULL or NaN value. Entries
    are sorted by index and entries sharing an index are summed.
    """
    checked = with_problem(vectors)
    ok = checked.where(F.col("problem").isNull() | _fixable())
    staged = ok.withColumn("_stage_sorted", F.array_sort(entries("indices", "values")))
    merged = with_merged_runs(staged, "_stage_sorted", "_m")
    new_idx = F.transform("_m", lambda e: e["idx"])
    new_val = F.transform("_m", lambda e: e["value"])
    return merged.select(
        "vec_id", "size", new_idx.alias("new_indices"), new_val.alias("new_values"), "indices", "values",
    ).select(
        "vec_id", "size", F.col("new_indices").alias("indices"), F.col("new_values").alias("values"),
        ((F.col("new_indices") != F.col("indices")) | (F.col("new_values") != F.col("values"))).alias("repaired"),
    )


def unrepairable(vectors: DataFrame) -> DataFrame:
    """Stored vectors that :func:`repair` rejects, unchanged, with their problem."""
    checked = with_problem(vectors)
    return checked.where(F.col("problem").isNotNull() & ~F.coalesce(_fixable(), F.lit(False)))


def sum_by_kind(vectors: DataFrame) -> DataFrame:
    """Per ``(kind, size, idx)``: summed value and number of valid vectors storing ``idx``."""
    flat = valid_vectors(vectors).select("kind", "size", F.inline(entries("indices", "values")))
    return flat.groupBy("kind", "size", "idx").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_vectors"))


def count_vectors(vectors: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Valid ``tf`` vectors of the feature size: the documents of a stored-vector corpus."""
    return valid_vectors(vectors).where((F.col("kind") == "tf") & (F.col("size") == num_features))


def idf_from_vectors(vectors: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(idx, df, idf, n_docs)`` over stored term-count vectors; stored zeros do not count."""
    docs = count_vectors(vectors, num_features)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    positive = docs.select(F.inline(entries("indices", "values"))).where(F.col("value") > 0)
    freq = positive.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))
    return freq.select(F.col("idx").cast("int"), F.col("df").cast("bigint"),
                       idf_column(F.col("df"), n_docs).alias("idf"), n_docs.cast("bigint").alias("n_docs"))


def relevance_from_vectors(vectors: DataFrame, n: int = DEFAULT_WINDOW_SIZE,
                           num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Relevance vector of stored count vectors: IDF over all, values summed over the first ``n``.

    Documents are ordered by ``doc_id`` (NULL last), then ``vec_id``.
    """
    docs = count_vectors(vectors, num_features).withColumn("_no_doc", F.col("doc_id").isNull())
    window = window_docs(docs, n, False, ("_no_doc", "doc_id", "vec_id"), id_col="vec_id")
    sums = window.select(F.inline(entries("indices", "values"))).groupBy("idx").agg(
        F.sum("value").alias("wsum"))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    positive = docs.select(F.inline(entries("indices", "values"))).where(F.col("value") > 0)
    keep = sums.select("idx")
    keep = F.broadcast(keep) if num_features <= MAX_BROADCAST_KEYS else keep
    freq = positive.join(keep, "idx", "left_semi").groupBy("idx").agg(
        F.count(F.lit(1)).alias("df"))
    return sums.join(freq, "idx", "left").select(
        F.col("idx").cast("int"),
        (idf_column(F.coalesce("df", F.lit(0)), n_docs) * F.col("wsum")).alias("weight"))


def fold_window(docs: DataFrame, n: int = DEFAULT_WINDOW_SIZE, key: str = "doc_id", text: str = "text",
                num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Relevance vector as a left fold of the window's TF-IDF vectors in corpus order.

    Per index the window's weights are added in ``key`` order, exactly the
    additions a running vector sum performs. A group holds at most ``n``
    entries (one per window document), so it is bounded by the window size.
    """
    from termlens.operators.features import bucket_document_frequency, document_count
    from termlens.operators.features import hashed_tf as feat_tf

    window = window_docs(docs, n, False, (key,))
    counted = feat_tf(window, key, text, num_features)
    freq = bucket_document_frequency(docs, text, num_features, only_buckets=counted.select("idx").distinct())
    n_docs = document_count(docs).scalar()
    weights = counted.join(freq, "idx").select(
        key, "idx", (F.col("tf").cast("double") * idf_column(F.col("df"), n_docs)).alias("w"))
    grouped = weights.groupBy("idx").agg(F.array_sort(F.collect_list(F.struct(key, "w"))).alias("ws"))
    return grouped.select(
        F.col("idx").cast("int"),
        F.aggregate(F.slice("ws", 2, F.greatest(F.size("ws") - 1, F.lit(0))), F.element_at("ws", 1)["w"],
                    lambda acc, e: acc + e["w"]).alias("weight"))


def from_ml_vectors(df: DataFrame, col: str, key: str = "vec_id") -> DataFrame:
    """``(key, size, indices, values)`` from a column of MLlib vectors, dense or sparse.

    The vector type's stored struct is read back through its JSON form,
    inside the JVM; a dense vector becomes a sparse one that stores every
    position.
    """
    stored = "struct<v: struct<type: tinyint, size: int, indices: array<int>, values: array<double>>>"
    raw = df.select(key, F.from_json(F.to_json(F.struct(F.col(col).alias("v"))), stored)["v"].alias("_v"))
    dense = F.col("_v.type") == 1
    n = F.size("_v.values")
    return raw.select(
        key,
        F.when(dense, n).otherwise(F.col("_v.size")).cast("int").alias("size"),
        F.when(dense, F.sequence(F.lit(0), n - 1)).otherwise(F.col("_v.indices")).alias("indices"),
        F.col("_v.values").alias("values"),
    )


def to_ml_vectors(vectors: DataFrame, key: str = "vec_id", out: str = "vector") -> DataFrame:
    """``(key, out)`` with each valid stored vector as an MLlib ``SparseVector``.

    For handing vectors to MLlib estimators; building the vector objects is
    a Python step, so keep it off hot paths.
    """
    from pyspark.ml.linalg import SparseVector, VectorUDT

    @F.udf(VectorUDT())
    def build(size, indices, values):
        return SparseVector(size, list(indices), list(values))

    return valid_vectors(vectors).select(key, build("size", "indices", "values").alias(out))
