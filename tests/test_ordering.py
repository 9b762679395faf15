"""Dense positions stay exact when one key value holds a third of the rows."""

from __future__ import annotations

from termlens.operators.ordering import with_positions


def test_positions_with_a_hot_key(spark):
    rows = [(0 if i % 3 == 0 else i, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k BIGINT, id BIGINT")
    got = [(r["position"], r["k"], r["id"]) for r in with_positions(df, ["k", "id"], num_partitions=7).collect()]
    want = [(p, k, i) for p, (k, i) in enumerate(sorted(rows))]
    assert sorted(got) == want
