"""Column functions over sparse vectors stored as ``(size, indices, values)``.

A sparse vector is valid when both lists are present and equally long, every
index lies in ``[0, size)``, indices are strictly ascending (so distinct) and
every value is a non-NULL, non-NaN double. Empty lists and stored zeros are
valid. All functions here are Spark built-ins and higher-order functions.

A lambda of a Spark higher-order function evaluates the expressions it
refers to once per element, so arrays that a lambda reads are first
projected into a column of their own (``_stage_*``); hence the
DataFrame-level helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in the order they are checked; the first broken rule names the problem.
VECTOR_RULES = [
    "null_vector",
    "length_mismatch",
    "index_out_of_range",
    "repeated_index",
    "unsorted",
    "null_value",
    "nan_value",
]


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def vector_problem(size, indices, values) -> Column:
    """Name of the first rule a stored vector breaks, NULL when it is valid.

    ``indices`` and ``values`` should be column references.
    """
    size, indices, values = _c(size), _c(indices), _c(values)
    n = F.size(indices)
    out_of_range = F.exists(indices, lambda i: F.coalesce((i < 0) | (i >= size), F.lit(True)))
    repeated = F.size(F.array_distinct(indices)) != n
    unsorted = F.exists(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda k: (n > 1) & (F.element_at(indices, F.least(k + 1, F.greatest(n, F.lit(1)))) < F.element_at(indices, k)),
    )
    null_value = F.exists(values, lambda v: v.isNull())
    nan_value = F.exists(values, lambda v: F.isnan(v))
    return (
        F.when(indices.isNull() | values.isNull(), F.lit("null_vector"))
        .when(n != F.size(values), F.lit("length_mismatch"))
        .when(out_of_range, F.lit("index_out_of_range"))
        .when(repeated, F.lit("repeated_index"))
        .when(unsorted, F.lit("unsorted"))
        .when(null_value, F.lit("null_value"))
        .when(nan_value, F.lit("nan_value"))
    )


def entries(indices, values) -> Column:
    """The vector's entries as ``array<struct<idx, value>>`` in stored order."""
    return F.arrays_zip(_c(indices).alias("idx"), _c(values).alias("value"))


def with_merged_runs(df: DataFrame, sorted_entries: str, out: str) -> DataFrame:
    """Add ``out``: entries of an index-sorted entry array with equal indices summed.

    Within a run the values are added in array order, starting from the
    first value.
    """
    ents = F.col(sorted_entries)
    n = F.size(ents)
    df = df.withColumn("_stage_run_starts", F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (n > 0) & ((i == 1) | (F.element_at(ents, i)["idx"]
                                         != F.element_at(ents, F.greatest(i - 1, F.lit(1)))["idx"])),
    ))
    st = F.col("_stage_run_starts")

    def run(s, j):
        length = F.coalesce(F.try_element_at(st, j + 2), n + 1) - s
        tail = F.slice(ents, s + 1, F.greatest(length - 1, F.lit(0)))
        total = F.aggregate(tail, F.element_at(ents, s)["value"], lambda acc, e: acc + e["value"])
        return F.struct(F.element_at(ents, s)["idx"].alias("idx"), total.alias("value"))

    return df.withColumn(out, F.transform(st, run)).drop("_stage_run_starts")


def with_sparse_sum(df: DataFrame, a: tuple[str, str, str], b: tuple[str, str, str], out: str) -> DataFrame:
    """Add ``out`` = ``struct<size, indices, values, error>``: the sum of two valid vectors.

    ``a`` and ``b`` name the ``(size, indices, values)`` columns. The result
    covers the sorted union of indices; zero sums stay. Vectors of different
    sizes give NULL vector fields and ``error = 'size_mismatch'``.
    """
    df = df.withColumn("_stage_both", F.array_sort(F.concat(entries(a[1], a[2]), entries(b[1], b[2]))))
    df = with_merged_runs(df, "_stage_both", "_stage_sum")
    ok = F.col(a[0]) == F.col(b[0])
    merged = F.col("_stage_sum")
    return df.withColumn(out, F.struct(
        F.when(ok, F.col(a[0])).alias("size"),
        F.when(ok, F.transform(merged, lambda e: e["idx"])).alias("indices"),
        F.when(ok, F.transform(merged, lambda e: e["value"])).alias("values"),
        F.when(~ok, F.lit("size_mismatch")).alias("error"),
    )).drop("_stage_both", "_stage_sum")
