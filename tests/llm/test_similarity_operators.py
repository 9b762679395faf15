"""Similarity joins, components and vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from termlens.llm.components import connected_components
from termlens.llm.embedding_dedup import near_duplicate_vectors
from termlens.llm.signature_tree import linked_groups
from termlens.llm.similarity_join import jaccard_components


def groups_of(nodes, links):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (300, 301), (301, 300), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert found == groups_of({n for x in real for n in x}, real)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_signature_trees_find_every_group():
    random_ = np.random.default_rng(4)
    sets = []
    for _ in range(60):
        base = random_.integers(0, 1 << 63, random_.integers(1, 120), dtype=np.uint64)
        for _ in range(random_.integers(1, 12)):
            other = base.copy()
            change = random_.random(len(base)) < random_.choice([0.02, 0.1])
            other[change] = random_.integers(0, 1 << 63, change.sum(), dtype=np.uint64)
            sets.append(np.unique(other))
    side = random_.integers(0, 2, len(sets))
    for sides in (None, side):
        links = [(i, j) for i in range(len(sets)) for j in range(i) if (sides is None or sides[i] != sides[j])
                 and 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - n)]
        want = groups_of(range(len(sets)), links)
        found = groups_of(range(len(sets)), list(enumerate(linked_groups(sets, sides, 80).tolist())))
        assert links and found == want


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("termlens.llm.similarity_join.BLOCK_TEXTS", 7)  # several blocks in a group
    chance, words, texts = random.Random(5), [f"w{i}" for i in range(400)], []
    for _ in range(25):
        base = [chance.choice(words) for _ in range(chance.choice([1, 2, 3, 30, 150]))]
        for _ in range(chance.randint(1, 12)):
            texts.append(" ".join(w if chance.random() > 0.01 else "changed" for w in base))
    texts += [None, "", " \t\n", "One two", "one\ttwo", texts[0], "word " * 30000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (None, texts[0])], "doc_id bigint, text string")

    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[i:i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])]
    want = groups_of(range(len(sets)), links)
    rows = jaccard_components(docs.withColumn("hood", F.lit("clash")), width=3, percent=90).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
    assert jaccard_components(docs.limit(0)).count() == 0


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("termlens.llm.embedding_dedup.BLOCK", 40)  # several cells and blocks
    chance, vectors = np.random.default_rng(6), []
    for _ in range(60):
        base = chance.normal(size=24)
        vectors += [(base + chance.normal(size=24) * chance.choice([0, 0.15, 0.3])).astype(np.float32).tolist() for _ in range(chance.integers(1, 9))]
    vectors += [[2 * x for x in vectors[0]], vectors[0]]
    x = np.array(vectors, dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    want = groups_of(range(len(x)), list(zip(*np.nonzero(linked))))
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<float>").withColumn("v", F.lit("clash"))
    rows = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(rows) == len(vectors) + len(odd) and linked.sum() > 100
    for i, row in rows.items():
        count, group = (linked[i].sum(), want[i]) if i < len(vectors) else (0, i)
        assert (row.n_links, row.component_id, row.kept) == (count, group, i == group)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_meet_across_the_border_of_opposite_cells(spark, monkeypatch):
    at = lambda *degrees: np.stack([np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], axis=1)
    monkeypatch.setattr("termlens.llm.embedding_dedup.BLOCK", 2)
    monkeypatch.setattr("termlens.llm.embedding_dedup.fit_centroids", lambda sample, cells: at(0, 170))
    for threshold, apart in ((0.95, 18), (0.7, 45)):
        vectors = at(85 - apart / 2, 85 + apart / 2, 250, 251).tolist()
        table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
        found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, threshold).collect()}
        assert found == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2)}
