"""Exact Jaccard similarity join of documents on word n-grams, with signature trees.

1. Documents with equal shingle sets form one class; only its smallest id
   goes on, so copies cost nothing more.
2. Each class gets MinHash keys. Classes that share a key, directly or through
   others, form a neighbourhood. The number of keys follows from the threshold:
   a pair at the threshold shares none with a chance below 1e-9.
3. Each neighbourhood's texts meet in one task, or, if they are many or long,
   in one task for each pair of blocks of bounded size. There two signature
   trees are traversed together and surviving pairs are checked exactly.
4. Links within and between blocks are merged to connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.components import connected_components
from termlens.llm.key_bitmap import matching_rows
from termlens.llm.signature_tree import linked_groups
from termlens.llm.storage import key_runs, written
from termlens.llm.text_arrays import mix, shingle_sets, text_slices

#: MinHash values joined in one key.
ROWS_PER_KEY = 5
#: Bounds of a block: texts, and shingles of all its texts.
BLOCK_TEXTS = 4096
BLOCK_SHINGLES = 1 << 22


def keys_needed(percent: int, missed: float = 1e-9) -> int:
    """MinHash keys with which a pair at the threshold shares none with a chance below ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-min(0.999999, (percent / 100) ** ROWS_PER_KEY)))


def _signatures(width: int, percent: int):
    n = keys_needed(percent) * ROWS_PER_KEY
    seeds = np.random.default_rng(7).integers(0, 1 << 32, (2, n), dtype=np.uint32)
    seeds[1] |= 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"), width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                sums = np.zeros((2, len(sets)), dtype=np.uint64)
                keys = np.zeros((len(full), n // ROWS_PER_KEY), dtype=np.uint64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    for k in range(2):  # two sums over the set identify it
                        sums[k, full] = np.add.reduceat(mix(flat + np.uint64(k + 1)), starts)
                    short = (flat >> np.uint64(32)).astype(np.uint32)
                    for k in range(n):
                        least = np.minimum.reduceat((short ^ seeds[0, k]) * seeds[1, k], starts)
                        keys[:, k // ROWS_PER_KEY] = mix(keys[:, k // ROWS_PER_KEY] + least + np.uint64(k))
                lists = np.zeros(len(sets) + 1, dtype=np.int32)
                lists[1:] = np.cumsum(np.where(sizes > 0, keys.shape[1], 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "sum1", "sum2", "keys"])

    return run


def _join_blocks(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["hood", "block_a", "block_b"]):
            ids = rows.column("doc_id").to_numpy()
            if len(ids) < 2:
                continue
            sets = shingle_sets(rows.column("text"), width)
            across = rows.column("block_a")[0].as_py() != rows.column("block_b")[0].as_py()
            group = linked_groups(sets, rows.column("side").to_numpy() if across else None, percent)
            linked = np.flatnonzero(group != np.arange(len(group)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[group[linked]])], names=["a", "b"])

    return run


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link if the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``percent`` / 100. ``component_id`` is
    the smallest doc_id reachable by links, the document itself included.

    A document of fewer than ``width`` words has its whole word sequence as its
    one shingle. One without words, or with null text, has none and links with
    nothing, and neither does a row with a null doc_id. Repeated rows are kept
    and get the same component. Further columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = written(docs.mapInArrow(_signatures(width, percent),
                                     "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, keys array<bigint>"),
                     "shingle-signatures")
    same = ["n_shingles", "sum1", "sum2"]
    classes = written(signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(same)
                      .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")), "shingle-classes")

    keyed = classes.select("first_id", F.explode("keys").alias("key"))
    shared = written(keyed.groupBy("key").agg(F.min("first_id").alias("b"), F.max("first_id").alias("last"))
                     .where("b < last").select("key", "b"), "shared-keys")
    near = keyed.withColumnRenamed("first_id", "a").join(shared, "key").select("a", "b")
    hoods = written(connected_components(near).withColumnRenamed("component", "hood"), "neighbourhoods")

    sizes = classes.select(F.col("first_id").alias("node"), "n_shingles")
    blocks = written(hoods.join(sizes, "node").groupBy("hood").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks")),
        "neighbourhood-blocks")
    placed = (hoods.join(blocks, "hood").withColumn("block", F.expr("pmod(xxhash64(node), n_blocks)").cast("int"))
              .withColumnRenamed("node", "doc_id"))
    tasks = (matching_rows(docs, written(placed, "placed-documents"), "doc_id")  # texts without a possible partner stay where they are
             .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
             .select("hood", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
                     F.expr("CAST(block > other AS INT)").alias("side"), "doc_id", "text"))
    where = ["hood", "block_a", "block_b"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = tasks.repartition(n, *where).sortWithinPartitions(*where).mapInArrow(
        _join_blocks(width, percent), "a bigint, b bigint")
    found = written(connected_components(links), "similar-components")

    members = classes.select(*same, "first_id").join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    members = written(members, "class-components")
    linked = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    return (signed.drop("keys").join(members, same, "left")
            .select("doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
