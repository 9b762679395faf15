"""Sparse vector rules, addition, repair, packing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termlens.operators import vectors as vec
from termlens.functions.vectors import with_sparse_sum

SCHEMA = "vec_id BIGINT, kind STRING, doc_id BIGINT, size INT, indices ARRAY<INT>, values ARRAY<DOUBLE>"


def _add(spark, a, b):
    df = spark.createDataFrame([(a[0], a[1], a[2], b[0], b[1], b[2])],
                               "sa INT, ia ARRAY<INT>, va ARRAY<DOUBLE>, sb INT, ib ARRAY<INT>, vb ARRAY<DOUBLE>")
    r = with_sparse_sum(df, ("sa", "ia", "va"), ("sb", "ib", "vb"), "s").select("s.*").first()
    return r["size"], r["indices"], r["values"], r["error"]


def test_disjoint_and_shared_indices(spark):
    assert _add(spark, (2, [0], [0.1]), (2, [1], [0.1])) == (2, [0, 1], [0.1, 0.1], None)
    assert _add(spark, (2, [1], [0.1]), (2, [1], [0.1])) == (2, [1], [0.2], None)


def test_zero_sum_empty_and_mismatch(spark):
    assert _add(spark, (2, [1], [0.5]), (2, [1], [-0.5])) == (2, [1], [0.0], None)
    assert _add(spark, (3, [0, 2], [1.0, 2.0]), (3, [], [])) == (3, [0, 2], [1.0, 2.0], None)
    assert _add(spark, (2, [0], [1.0]), (3, [0], [1.0])) == (None, None, None, "size_mismatch")


def test_commutative(spark):
    a, b = (5, [0, 3, 4], [0.25, 1.5, -2.0]), (5, [1, 3], [7.0, 0.125])
    assert _add(spark, a, b) == _add(spark, b, a)


ROWS = [
    (1, "tf", 1, 4, [0, 2], [1.0, 2.0], None),
    (2, "tf", 2, 4, None, [1.0], "null_vector"),
    (3, "tf", 3, 4, [0, 1], [1.0], "length_mismatch"),
    (4, "tf", 4, 4, [0, 4], [1.0, 1.0], "index_out_of_range"),
    (5, "tf", 5, 4, [1, 1], [1.0, 2.0], "repeated_index"),
    (6, "tf", 6, 4, [2, 0], [1.0, 2.0], "unsorted"),
    (7, "tf", 7, 4, [0, 1], [1.0, None], "null_value"),
    (8, "tf", 8, 4, [0, 1], [1.0, float("nan")], "nan_value"),
    (9, "tf", 9, 4, [], [], None),
    (10, "tf", 10, 4, [3], [0.0], None),
]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([r[:6] for r in ROWS], SCHEMA)


def test_validation_rules(stored):
    got = {r["vec_id"]: r["problem"] for r in vec.with_problem(stored).collect()}
    assert got == {r[0]: r[6] for r in ROWS}


def test_repair(stored):
    got = {r["vec_id"]: (r["indices"], r["values"], r["repaired"]) for r in vec.repair(stored).collect()}
    assert got[5] == ([1], [3.0], True)
    assert got[6] == ([0, 2], [2.0, 1.0], True)
    assert got[1] == ([0, 2], [1.0, 2.0], False)
    assert set(got) == {1, 5, 6, 9, 10}
    assert {r["vec_id"] for r in vec.unrepairable(stored).collect()} == {2, 3, 4, 7, 8}


def test_unpack_pack_roundtrip(spark, stored):
    flat = vec.unpack(vec.valid_vectors(stored))
    assert sorted((r["vec_id"], r["idx"], r["value"]) for r in flat.collect()) == [
        (1, 0, 1.0), (1, 2, 2.0), (10, 3, 0.0)]


def test_pairwise_sums_skip_invalid_and_odd(stored):
    pairs = vec.pairwise_sums(stored).orderBy("pair_no").collect()
    # Valid vectors 1, 9, 10 give one pair (1 + 9); 10 is left over.
    assert [(p["pair_no"], p["indices"], p["values"]) for p in pairs] == [(0, [0, 2], [1.0, 2.0])]


def test_sum_by_kind(stored):
    got = {(r["idx"]): (r["value"], r["n_vectors"]) for r in vec.sum_by_kind(stored).collect()}
    assert got == {0: (1.0, 1), 2: (2.0, 1), 3: (0.0, 1)}


def test_mllib_round_trip(spark, stored):
    from pyspark.ml.linalg import DenseVector

    ml = vec.to_ml_vectors(stored)
    back = {r["vec_id"]: (r["size"], r["indices"], r["values"]) for r in vec.from_ml_vectors(ml, "vector").collect()}
    assert back[1] == (4, [0, 2], [1.0, 2.0])
    assert back[9] == (4, [], [])
    dense = spark.createDataFrame([(1, DenseVector([0.0, 3.0]))], ["vec_id", "v"])
    assert vec.from_ml_vectors(dense, "v").first()[1:] == (2, [0, 1], [0.0, 3.0])


def test_one_task_counts_little_text(spark, monkeypatch):
    monkeypatch.setattr("termlens.functions.features.TEXT_PER_TASK", 1000)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('mail about spark ', 10) AS text").coalesce(1)
    packed = vec.pack_counts(docs)
    assert packed.count() == 400
    assert packed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 40
