"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one representative per group.

Equal vectors are merged first. Each remaining one lives in the cell of its
nearest centroid and also visits every cell whose centroid is nearly as near,
so that all pairs on either side of a border meet. Within a cell, blocks of bounded
size are multiplied; a task returns link counts and the links that connect a
group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.components import connected_components
from termlens.llm.storage import hashed_sample, key_runs, written

#: Vectors in a block, and aimed at in a cell.
BLOCK = 4096
MAX_CELLS = 4096


def fit_centroids(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centroids that the unit vectors of ``sample`` are nearest to by cosine."""
    random = np.random.default_rng(3)
    centroids = sample[random.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        own = np.argmax(sample @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors as rows, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(centroids: np.ndarray, threshold: float):
    """Each vector's own cell and the cells that it visits.

    For linked unit vectors a and b in the cells of centroids p and q, the leads
    of the own centroids, a(p - q) and b(q - p), add up to (a - b)(p - q), at most
    |a - b| |p - q|. So one of them is at most half of that, and that vector
    visits the other's cell. |a - b| follows from the threshold.
    """
    half = np.sqrt(max(0.0, 2 - 2 * threshold)) / 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                near = _matrix(part.column("v")) @ centroids.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * (centroids[home] @ centroids.T)))
                visits = near.max(axis=1, keepdims=True) - near <= half * apart + 1e-9
                visits[np.arange(len(home)), home] = True
                cells = np.nonzero(visits)[1]
                lists = np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(lists), pa.array(cells.astype(np.int32)))],
                    names=[*part.schema.names, "home", "visits"])

    return run


def _over(linked: np.ndarray, values: np.ndarray, gather: np.ufunc, none: int) -> np.ndarray:
    """For each column, ``gather`` over the ``values`` of the rows that it is linked with."""
    parts = [gather.reduce(np.where(linked[:, low:low + 256], values[:, None], none), axis=0, initial=none)
             for low in range(0, linked.shape[1], 256)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def _compare(threshold: float):
    """Counts and connecting links of the residents of one block against the visitors of another."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["cell", "resident_block", "visitor_block"]):
            cell = rows.column("cell")[0].as_py()
            resident = rows.column("resident").to_numpy()
            a, b = rows.filter(pa.array(resident)), rows.filter(pa.array(~resident))
            if not len(a) or not len(b):
                continue
            ids_a, ids_b = a.column("first_id").to_numpy(), b.column("first_id").to_numpy()
            copies_a, copies_b = a.column("copies").to_numpy(), b.column("copies").to_numpy()
            home_b = b.column("home").to_numpy()
            x, y = _matrix(a.column("v")), _matrix(b.column("v"))
            visits = a.column("visits").to_pylist()
            linked = np.empty((len(x), len(y)), dtype=bool)
            for low in range(0, len(x), 512):
                linked[low:low + 512] = x[low:low + 512] @ y.T >= threshold
            linked &= ids_a[:, None] != ids_b[None]
            with_b, with_a = np.flatnonzero(linked.any(axis=0)), np.flatnonzero(linked.any(axis=1))
            if not len(with_b):
                continue
            linked = linked[np.ix_(with_a, with_b)]
            ids_a, ids_b, home_b = ids_a[with_a], ids_b[with_b], home_b[with_b]
            copies_a, copies_b = copies_a[with_a], copies_b[with_b]
            count_a, count_b = np.zeros(len(ids_a), dtype=np.int64), _over(linked, copies_a, np.add, 0)
            # A resident that doesn't visit the other's cell would miss the link there: it counts here.
            for home in set(home_b.tolist()) - {cell}:
                unseen = np.flatnonzero([home not in visits[i] for i in with_a])
                there = np.flatnonzero(home_b == home)
                count_a[unseen] += _over(linked[np.ix_(unseen, there)].T, copies_b[there], np.add, 0)
            # The smallest id that each vector reaches within this block.
            least_a, least_b, settled = ids_a, ids_b, False
            while not settled:
                new_b = np.minimum(least_b, _over(linked, least_a, np.minimum, np.iinfo(np.int64).max))
                new_a = np.minimum(least_a, _over(linked.T, new_b, np.minimum, np.iinfo(np.int64).max))
                settled = (new_a == least_a).all() and (new_b == least_b).all()
                least_a, least_b = new_a, new_b
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in ((ids_a, ids_b), (count_a, count_b), (least_a, least_b))],
                names=["first_id", "n", "other"])

    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    Two vectors link if their cosine in double precision is at least
    ``threshold``; ``component_id`` is the smallest vec_id reachable by links,
    itself included, and only that one is kept. Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing; neither do
    vectors of different lengths, nor rows with a null vec_id. Repeated rows
    link with each other like other copies. Further columns are ignored.

    The centroids are fitted on about ``sample_rows`` vectors at most, picked by
    hash; all vectors are placed and compared.
    """
    spark = embeddings.sparkSession
    rows = written(embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v")).withColumn(
        "usable", F.coalesce(F.expr("vec_id IS NOT NULL AND size(v) > 0 AND exists(v, x -> x != 0) AND "
                                    "forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"), F.lit(False)))
        .withColumn("v", F.when(F.col("usable"), F.transform("v", lambda x: x + F.lit(0.0)))), "vectors")  # -0.0 becomes 0.0
    classes = written(rows.where("usable").groupBy("v").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
                      "vector-classes")
    links, counts = None, None
    for (length,) in classes.select(F.size("v")).distinct().collect():
        found = _links_of_length(classes.where(F.size("v") == length), threshold, sample_rows)
        links = found if links is None else links.unionByName(found)
    members = classes.select("first_id", "copies", "v")
    if links is not None:
        links = written(links, "vector-links")
        counts = links.groupBy("first_id").agg(F.sum("n").alias("n"))
        groups = written(connected_components(links.select(F.col("first_id").alias("a"), F.col("other").alias("b"))), "vector-groups")
        members = (members.join(counts, "first_id", "left")
                   .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left"))
    else:
        members = members.withColumns({"n": F.lit(0), "component": F.lit(None).cast("bigint")})
    members = written(members.select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).cast("bigint").alias("n_links"),
                                     F.coalesce("component", "first_id").alias("component_id")), "vector-members")
    return (rows.join(members, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links_of_length(classes: DataFrame, threshold: float, sample_rows: int) -> DataFrame:
    total = classes.count()
    picked = hashed_sample(classes.select("first_id", "v"), "first_id", sample_rows).toArrow()
    centroids = fit_centroids(_matrix(picked.column("v")), min(MAX_CELLS, max(1, total // BLOCK)))
    placed = written(classes.select("v", "first_id", "copies").mapInArrow(
        _place(centroids, threshold), "v array<double>, first_id bigint, copies bigint, home int, visits array<int>"), "vector-cells")
    visitors = placed.withColumn("cell", F.explode("visits"))
    sizes = (visitors.groupBy("cell").agg(F.count("*").alias("n"), F.sum((F.col("home") == F.col("cell")).cast("int")).alias("own"))
             .select("cell", F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK)).cast("int").alias("visitor_blocks"),
                     F.greatest(F.lit(1), F.ceil(F.col("own") / BLOCK)).cast("int").alias("resident_blocks")))
    sizes = F.broadcast(sizes)  # at most MAX_CELLS rows
    columns = ["cell", "resident_block", "visitor_block", "resident", "first_id", "copies", "home", "visits", "v"]
    hashed = F.xxhash64("first_id")
    residents = (placed.withColumn("cell", F.col("home")).join(sizes, "cell")
                 .withColumn("resident_block", F.pmod(hashed, F.col("resident_blocks")).cast("int"))
                 .withColumn("visitor_block", F.explode(F.expr("sequence(0, visitor_blocks - 1)"))).withColumn("resident", F.lit(True)))
    guests = (visitors.join(sizes, "cell")
              .withColumn("visitor_block", F.pmod(hashed, F.col("visitor_blocks")).cast("int"))
              .withColumn("resident_block", F.explode(F.expr("sequence(0, resident_blocks - 1)"))).withColumn("resident", F.lit(False)))
    where = columns[:3]
    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (residents.select(columns).unionByName(guests.select(columns)).repartition(n, *where).sortWithinPartitions(*where)
            .mapInArrow(_compare(threshold), "first_id bigint, n bigint, other bigint"))
