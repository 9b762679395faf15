"""Dense 0-based positions in a total order, without a single-task window.

A ``row_number()`` over a window with no partition key moves every row into
one task. Instead the rows are range-partitioned on the order key (so a hot
key value is spread over several partitions), sorted within partitions, and
each row's position is the number of rows in earlier partitions plus its
index inside its partition. The per-partition counts are a table with one
row per partition, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.config import materialize


def with_positions(df: DataFrame, order: list[Column | str], out: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based rank of each row in ``order``, which must be a total order.

    The partition tag and in-partition index are written once with a reliable
    checkpoint in the shared checkpoint folder, so the per-partition counts
    and the rows they number come from the same materialised partitions
    (recomputing the range exchange for two branches of a plan need not
    reproduce it exactly). Pass only the columns needed: the checkpoint
    writes them.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_pos_part", F.spark_partition_id()).withColumn(
        "_pos_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, not by the data.
    offsets = counts.select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off"))
    return (tagged.join(F.broadcast(offsets), "_pos_part")
            .withColumn(out, (F.col("_pos_off") + F.col("_pos_local")).cast("bigint"))
            .drop("_pos_part", "_pos_local", "_pos_off"))
