"""Whitening, Merkle proofs and language-model scores against direct computations."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from termlens.llm.key_bitmap import BITMAP_BITS, in_bitmap
from termlens.llm.merkle_manifest import folded_root, merkle_proofs, prove, row_digest, tree_nodes
from termlens.llm.suffix_tree_lm import DISCOUNT, _frequent, _looked_up, _sent, fit_suffix_tree, runs_of_words, score_texts
from termlens.llm.whitening import fit_whitening, whitened


def test_whitening_equals_a_decomposition_of_the_whole_matrix(spark):
    chance = np.random.default_rng(8)
    x = (chance.normal(size=(300, 12)) * np.logspace(0, 5, 12)).round().astype(int) + 10**6
    x = np.vstack([x, x[:40]])  # repeated vectors count once in the fit
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "vec_id bigint, v array<bigint>, whitened string")
    model = fit_whitening(table, components=12)
    distinct = np.unique(x, axis=0).astype(float)
    centred = distinct - distinct.mean(axis=0)
    _, lengths, axes = np.linalg.svd(centred, full_matrices=False)
    variances = lengths ** 2 / 300
    assert model.n == 300 and model.sums.tolist() == np.unique(x, axis=0).sum(axis=0).tolist()
    assert np.allclose(model.variances, variances, rtol=1e-9, atol=0) and math.isclose(model.total, variances.sum(), rel_tol=1e-12)
    assert model.identity_error < 1e-9
    found = np.array([r.whitened for r in whitened(table, model).orderBy("vec_id").collect()])
    want = (x - distinct.mean(axis=0)) @ (axes.T / np.sqrt(variances))
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-6)


def test_whitening_of_few_directions_and_none(spark):
    chance = np.random.default_rng(9)
    flat = chance.normal(size=(50, 2)) @ chance.normal(size=(2, 6))
    flat[:, 5] = 3.0
    model = fit_whitening(spark.createDataFrame([(v.tolist(),) for v in flat], "v array<double>"))
    assert len(model.variances) == 2 and model.identity_error < 1e-9
    equal = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    assert fit_whitening(equal).variances.tolist() == []
    assert [r.whitened for r in whitened(equal, fit_whitening(equal)).collect()] == [[]] * 3
    assert fit_whitening(equal.limit(0)) is None
    assert fit_whitening(spark.createDataFrame([([],)], "v array<double>")) is None


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def test_proofs_lead_to_the_root_of_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr("termlens.llm.merkle_manifest.BLOCK_LEVELS", 2)  # many blocks
    rows = [(i, None if i % 9 == 0 else "abc"[i % 3] if i % 2 else "é", f"text {i}" if i % 5 else None, "clash") for i in range(100)]
    rows += [(200, "single", "", "clash"), (5, "c", "text 5", "clash"), (None, "a", "no id", "clash")]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root string")
    leaves = table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = merkle_proofs(leaves, "lang", "doc_id").withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()

    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0], _digest("".join(map(framed, row[:3])))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _levels([leaf for *_, leaf in sorted(groups[g], key=lambda x: (x[0], x[1] or 0, x[2]))])[-1][0] for g in order}
    root = _levels([subroots[g] for g in order])[-1][0]
    assert len(found) == len(rows)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.lang], root, root) for r in found)
    assert merkle_proofs(leaves.limit(0), "lang", "doc_id").count() == 0


def test_a_few_leaves_are_proven_from_the_fewest_nodes(spark, monkeypatch):
    monkeypatch.setattr("termlens.llm.merkle_manifest.BLOCK_LEVELS", 3)
    digests = [_digest(str(i)) for i in range(45)]
    leaves = spark.createDataFrame([(i, 0, 45, 0, i, d) for i, d in enumerate(digests)],
                                   "row bigint, tree bigint, size bigint, level int, position bigint, digest string")
    some = leaves.where("row IN (0, 1, 6, 44)")
    found = prove(some, tree_nodes(leaves)).withColumn("digest", F.sha2(F.col("row").cast("string"), 256))
    root = _levels(digests)[-1][0]
    assert [(r.root, r.folded) for r in found.withColumn("folded", folded_root(F.col("digest"), F.col("proof"))).collect()] == [(root, root)] * 4


def _plain_tree(texts, depth, least_context, least_follower, least_gain):
    """Probability of a word after a context, computed context by context."""
    counts = [Counter() for _ in range(depth + 1)]
    for own in texts:
        for length in range(depth + 1):
            counts[length].update(tuple(own[i - length:i + 1]) for i in range(length, len(own)))
    total, vocabulary, states = sum(counts[0].values()), len(counts[0]), {}

    def chance(context, word):
        while context and context not in states:
            context = context[1:]
        if not context:
            return (counts[0][(word,)] + 1) / (total + vocabulary + 1)
        n, rest = states[context]
        own = counts[len(context)][context + (word,)]
        return (own - DISCOUNT if own >= least_follower else 0) / n + rest * chance(context[1:], word)

    for length in range(1, depth + 1):
        followers = defaultdict(list)
        for run, n in counts[length].items():
            if n >= least_follower and counts[length - 1][run[:-1]] >= least_context:
                followers[run[:-1]].append((run[-1], n - DISCOUNT))
        found = {}
        for context, own in followers.items():
            n, q = counts[length - 1][context], [chance(context[1:], w) for w, _ in own]
            rest = 1 - sum(x for _, x in own) / n
            gain = sum(x * math.log(x / n / p) for (_, x), p in zip(own, q)) + n * rest * math.log(rest / max(1e-12, 1 - sum(q)))
            if gain >= least_gain + len(own):
                found[context] = (n, rest)
        states.update(found)
    return chance, states


def test_scores_equal_a_plain_suffix_tree(spark, monkeypatch):
    monkeypatch.setattr("termlens.llm.suffix_tree_lm.FREQUENT_RUNS", 20)  # other weights are joined
    random_, texts = random.Random(3), []
    for _ in range(150):  # made-up texts in which some words depend on those before
        words = ["the"]
        while random_.random() < 0.97:
            words.append({"the": random_.choice(["cat", "dog", "bird"]), "cat": "sat", "dog": random_.choice(["ran", "sat"]),
                          "sat": "on" if words[-2:-1] == ["cat"] else "down"}.get(words[-1], random_.choice("the a an one two three".split())))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    options = dict(depth=2, least_context=10, least_follower=3, least_gain=4.0)
    tree = fit_suffix_tree(docs, **options)
    end = object()
    chance, states = _plain_tree([t.split() + [end] for t in texts], **options)
    assert {len(s) for s in states} == {1, 2}
    everything = ["the", "cat", "sat", "on", "down", "dog", "ran", "bird", "a", "an", "one", "two", "three", end, "never seen"]
    assert all(math.isclose(sum(chance(s, w) for w in everything), 1, rel_tol=1e-9) for s in [(), *states])

    new = texts[:20] + ["The CAT sat on a new  mat", "", None, " \t ", "cat " * 50_000]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(new)] + [(None, "the", "clash")] * 2, "doc_id bigint, text string, score string")
    rows = score_texts(table, tree).collect()
    assert len(rows) == len(new) + 2
    for row in rows:
        own = ((new[row.doc_id] if row.doc_id is not None else "the") or "").lower().split() + [end]
        want = sum(math.log10(chance(tuple(own[max(0, i - 2):i]), w)) for i, w in enumerate(own))
        base = sum(math.log10(chance((), w)) for w in own)
        assert row.n_tokens == len(own) and math.isclose(row.score, want, rel_tol=1e-9) and math.isclose(row.base_score, base, rel_tol=1e-9)
    empty = fit_suffix_tree(docs.limit(0))
    assert [r.score for r in score_texts(docs.limit(1), empty).collect()] == [0.0]
    assert score_texts(docs.limit(0), tree).count() == 0


def test_frequent_runs_are_found_in_many_ranges(spark):
    chance = random.Random(5)
    texts = [" ".join(chance.choice("abcdefghijklmnopqrst") for _ in range(40)) for _ in range(60)] + ["a a a a a a a", "", None]
    everything = np.full(1 << (BITMAP_BITS - 6), 2**64 - 1, dtype=np.uint64)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found = _frequent(docs, 1, everything, everything, 8, 1 << 26)  # as if the corpus were large: 32 ranges
    keys, place, _ = runs_of_words(pa.array(texts), 1)
    runs, n = np.unique(keys[1][place >= 1], return_counts=True)
    assert 0 < (n >= 8).sum() < len(n)
    assert in_bitmap(runs, found).tolist() == (n >= 8).tolist()


def test_scoring_writes_no_table(spark):
    docs = spark.createDataFrame([(i, "a few words of text " * i) for i in range(20)], "doc_id bigint, text string")
    tree = fit_suffix_tree(docs)
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(folder.iterdir())
    assert score_texts(docs, tree).count() == 20
    assert set(folder.iterdir()) == before


def test_sent_runs_get_the_weights_of_their_range(monkeypatch):
    monkeypatch.setattr("termlens.llm.suffix_tree_lm.HELD_RUNS", 50)  # sums are passed on several times
    draw = np.random.default_rng(4)
    keys = np.sort(draw.integers(0, 2**64, 300, dtype=np.uint64).view(np.int64))
    weights = dict(zip(keys.tolist(), draw.integers(1, 9, 300).astype(float).tolist()))
    runs, texts = draw.choice(np.append(keys, [1, 2, 3]), 2000).view(np.uint64), draw.integers(2**40, 2**40 + 90, 2000)
    kind = pa.struct([("doc_id", pa.int64())])
    sent = pa.concat_tables([pa.Table.from_batches([_sent(kind, runs[i::4], texts[i::4], 3)]) for i in range(4)])
    own = pa.table({"part": (keys.view(np.uint64) >> np.uint64(61)).astype(np.int64), "key": keys,
                    **{c: [weights[k] for k in keys.tolist()] for c in ("known", "base", "weight")}})
    rows = pa.concat_tables([own, sent], promote_options="default").sort_by([("part", "ascending"), ("key", "ascending")])
    found = Counter()
    for batch in _looked_up(rows.combine_chunks().to_batches(max_chunksize=7)):
        for row in batch.to_pylist():
            assert row["row"] is None and row["known"] == row["base"] == row["weight"]
            found[row["at"]] += row["weight"]
    want = Counter()
    for run, text in zip(runs.view(np.int64).tolist(), texts.tolist()):
        want[text] += weights.get(run, 0)
    assert found == want
