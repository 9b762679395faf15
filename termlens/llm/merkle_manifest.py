"""A Merkle manifest of a table: one tree for each group of rows, a tree over their roots, and a proof for each row.

A node's digest is the SHA-256 of its children's digests, written as hex. Every
two consecutive nodes have one parent, a last single one too. Trees are built
in blocks of bounded size, level by level, so a group that holds most rows is
spread over many tasks.

Proofs come from one octopus multiproof for each block of leaves: the block
works out which nodes it lacks for all its proofs together, fetches each of
them once, derives the nodes in between itself, and expands a proof for each leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.llm.storage import key_runs, written
from termlens.operators.ordering import with_positions

#: Levels built at once: a block has 4096 leaves.
BLOCK_LEVELS = 12
NODES = "tree bigint, size bigint, level int, position bigint, digest string"
STEPS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values in order: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all sibling digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _parents(digests: list[str]) -> list[str]:
    return [hashlib.sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _height(size: int) -> int:
    """Levels above the leaves of a tree."""
    return (size - 1).bit_length()


def _climb(most_levels: int):
    """All nodes above each block of nodes, up to ``most_levels`` levels."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["tree", "block"]):
            tree, size, level, position = (rows.column(c)[0].as_py() for c in ("tree", "size", "level", "position"))
            digests = rows.column("digest").to_pylist()
            for _ in range(min(most_levels, _height(size) - level)):
                digests, level, position = _parents(digests), level + 1, position >> 1
                n = len(digests)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * n, pa.int64()), pa.array([size] * n, pa.int64()), pa.array([level] * n, pa.int32()),
                     pa.array(np.arange(position, position + n)), pa.array(digests)],
                    names=["tree", "size", "level", "position", "digest"])

    return run


def _by_block(nodes: DataFrame, *order: str) -> DataFrame:
    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(n, "tree", "block").sortWithinPartitions("tree", "block", *order)


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of all trees, from ``leaves`` (tree, size, level 0, position, digest) to the roots.

    ``position`` counts from 0 in each tree and level, ``size`` is the tree's number of leaves.
    """
    found, level = [leaves.select("tree", "size", "level", "position", "digest")], 0
    top = found[0].where("size > 1")
    while not top.isEmpty():
        blocks = _by_block(top.withColumn("block", F.shiftright("position", BLOCK_LEVELS)), "position")
        found.append(written(blocks.mapInArrow(_climb(BLOCK_LEVELS), NODES), "merkle-nodes"))
        level += BLOCK_LEVELS
        top = found[-1].where((F.col("level") == level) & (F.col("size") > 1 << level))
    return reduce(DataFrame.unionByName, found)


def _lacking(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fewest nodes from which, with a block's leaves, the proofs of these leaves follow."""
    for rows in key_runs(batches, ["tree", "block"]):
        tree, block, size = (rows.column(c)[0].as_py() for c in ("tree", "block", "size"))
        known, levels, positions = rows.column("position").to_numpy(), [], []
        for level in range(_height(size)):
            siblings = np.setdiff1d(known ^ 1, known)
            siblings = siblings[siblings <= (size - 1) >> level]
            levels += [level] * len(siblings)
            positions += siblings.tolist()
            known = np.unique(known >> 1)
        n = len(levels)
        yield pa.RecordBatch.from_arrays([pa.array([tree] * n, pa.int64()), pa.array([block] * n, pa.int64()),
                                          pa.array(levels, pa.int32()), pa.array(positions, pa.int64())],
                                         names=["tree", "block", "level", "position"])


def _expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaves of each block with their proofs and root, from rows of leaves (``wanted``) and fetched nodes."""
    for rows in key_runs(batches, ["tree", "block"]):
        rows = rows.combine_chunks()
        wanted = rows.column("wanted").to_numpy()
        leaves, fetched = rows.filter(pa.array(wanted)), rows.filter(pa.array(~wanted))
        given: dict[int, dict[int, str]] = {}
        for level, position, digest in zip(*(fetched.column(c).to_pylist() for c in ("level", "position", "digest"))):
            given.setdefault(level, {})[position] = digest
        at = leaves.column("position").to_pylist()
        known = dict(zip(at, leaves.column("digest").to_pylist()))
        height = _height(leaves.column("size")[0].as_py())
        before, after = [], []
        for level in range(height):
            nodes = known | given.get(level, {})
            before.append([nodes[p - 1] if p & 1 else "" for p in at])
            after.append(["" if p & 1 else nodes.get(p + 1, "") for p in at])
            known = {p: hashlib.sha256((nodes[2 * p] + nodes.get(2 * p + 1, "")).encode()).hexdigest() for p in {p >> 1 for p in known}}
            at = [p >> 1 for p in at]
        flat = [pa.array([x for own in zip(*side) for x in own], pa.string()) for side in (before, after)]
        steps = pa.StructArray.from_arrays(flat, names=["before", "after"])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * height), steps)
        row = leaves.column("row").combine_chunks() if isinstance(leaves.column("row"), pa.ChunkedArray) else leaves.column("row")
        yield pa.RecordBatch.from_arrays([row, leaves.column("tree").combine_chunks(), pa.array([known[p] for p in at]), lists],
                                         names=["row", "tree", "root", "proof"])


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """(row, tree, root, proof) for each of ``leaves`` (row, tree, size, level 0, position, digest), all leaves of ``nodes`` or some.

    A proof has a step for each level, from the leaf up: the digests of the
    siblings before and after the own node, empty where there is none.
    """
    placed = leaves.withColumn("block", F.shiftright("position", BLOCK_LEVELS))
    lacking = _by_block(placed.select("tree", "block", "size", "position"), "position").mapInArrow(
        _lacking, "tree bigint, block bigint, level int, position bigint")
    fetched = lacking.join(nodes.drop("size"), ["tree", "level", "position"]).withColumn("wanted", F.lit(False))
    both = placed.withColumn("wanted", F.lit(True)).unionByName(fetched, allowMissingColumns=True)
    row = leaves.schema["row"].dataType.simpleString()
    return _by_block(both).mapInArrow(_expand, f"row {row}, tree bigint, root string, proof {STEPS}")


def merkle_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, from the digest of each row in column ``leaf``.

    Rows with equal ``group`` (null is one too) form a tree, in ascending
    ``order``; rows with equal ones are ordered by digest, which leaves the
    result the same whatever row comes first. The trees' roots, in ascending
    ``group``, form the tree that ends in ``root``; ``proof`` leads through
    both. Columns of these names are replaced, all others are kept. An
    empty table has no root.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = written(leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("digest"),
                                 F.struct(*kept).alias("row")), "merkle-leaves")
    ranked = with_positions(rows, ["group", "order", "digest"], "rank")
    trees = written(ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count("*").alias("size")), "merkle-trees")
    placed = written(ranked.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "tree", "size", F.lit(0).alias("level"), (F.col("rank") - F.col("tree")).alias("position"), "digest"), "placed-leaves")
    nodes = tree_nodes(placed)
    proven = prove(placed, nodes)

    roots = nodes.where((F.col("position") == 0) & (F.expr("level = CASE WHEN size > 1 THEN length(bin(size - 1)) ELSE 0 END")))
    ordered = with_positions(roots.select(F.col("tree").alias("row"), "digest"), ["row"])
    count = ordered.count()
    tops = written(ordered.select("row", F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"),
                                  F.lit(0).alias("level"), "position", "digest"), "merkle-roots")
    above = written(prove(tops, tree_nodes(tops)).select(F.col("row").alias("tree"), F.col("root").alias("whole"),
                                                         F.col("proof").alias("rest")), "proofs-of-trees")
    return proven.join(above, "tree").select("row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                                             F.concat("proof", "rest").alias("proof"))
