"""Language-model scores of texts from a probabilistic suffix tree over words.

A state of the tree is a context: the last words before a position. All single
words have a probability from their counts. Then contexts of one word, of two,
and so on are counted over the whole corpus. A context becomes a state only if
what follows it diverges enough from what follows the next shorter state. Each
state's distribution is discounted and smoothed with that of the shorter one,
and the longest state that a position's past ends in gives its probability.

The logarithm of such a probability is a sum of one weight for each run of
words that ends there, so a text's score is a sum over its runs. Weights lie in
tables and are looked up by hash. Two aids of fixed size keep most runs
from being sent: a bitmap of the runs that have weights, which can only let
too many pass, and the weights of the most frequent runs. The others are sent
packed to where the weights of their range of keys are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.key_bitmap import in_bitmap, key_bitmap, packed_bitmap, unpacked_bitmap
from termlens.llm.storage import written
from termlens.llm.text_arrays import mix, text_slices, word_hashes
from termlens.llm.word_counts import most_frequent

#: The token after the last word of each text.
END = np.uint64(0x5E11DE2B0F7A11ED)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Weights sent to all tasks.
FREQUENT_RUNS = 1 << 19
#: Runs counted or collected in a task before they are sent on.
HELD_RUNS = 1 << 21
#: Weights in a range of keys, about, that a task holds at once.
HELD_WEIGHTS = 1 << 16
#: Taken from each count and given to the words that weren't seen after a context.
DISCOUNT = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """Weights (key, n, known, base, weight) of runs of words, and the numbers of tokens and of different ones."""

    weights: DataFrame
    depth: int
    tokens: int
    vocabulary: int


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of runs from those of the runs without their last token and without their first."""
    return mix(context * _STEP + shorter)


def runs_of_words(texts: pa.Array, depth: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the runs of 1 to ``depth`` + 1 tokens that end at each token, each token's place in its text, and the tokens before each text."""
    words, before = word_hashes(texts)
    tokens = np.insert(words, before[1:], END)
    starts = before + np.arange(len(before))
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    keys = [tokens]
    for _ in range(depth):
        longer = np.zeros_like(tokens)
        longer[1:] = _joined(keys[-1][:-1], keys[-1][1:])
        keys.append(longer)
    return keys, place, starts


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where in it each different key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _packed(values: np.ndarray) -> bytes:
    """Unsigned values as compressed differences, which take far less room than the values if these are sorted or small."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type = np.uint32) -> np.ndarray:
    width = np.dtype(kind).itemsize
    steps = np.frombuffer(pa.decompress(packed, width * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(width, n).T).view(kind).ravel(), dtype=kind)


def _frequent(docs: DataFrame, length: int, contexts: np.ndarray, endings: np.ndarray, least: int, tokens: int) -> np.ndarray:
    """A bitmap of the runs of ``length`` + 1 tokens that occur ``least`` times or more, and of a few others.

    Only runs whose context may be among ``contexts``, and whose last ``length``
    tokens may be among ``endings``, are looked at. Most runs occur once or
    twice, so tasks first send just the leading bits of each key. These are
    split into ranges of about 4 million of the corpus's ``tokens`` at most, and
    one range is counted at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast((packed_bitmap(contexts), packed_bitmap(endings)))
    bits = max(0, tokens.bit_length() - 22)

    def ranges(keys: list[np.ndarray]) -> pa.RecordBatch:
        first = np.sort(np.concatenate(keys) >> np.uint64(32 - bits))
        repeated = np.zeros(len(first), dtype=bool)
        repeated[least:] = first[least:] == first[:-least]
        first = first[~repeated]  # more than ``least`` of a key tell nothing new
        part = (first >> np.uint64(32)).astype(np.int64)
        at = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        values = first.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(part[at[:-1]]), pa.array(np.diff(at)), pa.array([_packed(values[i:j]) for i, j in zip(at, at[1:])], pa.binary())],
            names=["part", "n", "packed"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = map(unpacked_bitmap, shared.value)
        held, n = [], 0
        for part in (p for b in batches for p in text_slices(b)):
            keys, place, _ = runs_of_words(part.column("text"), length)
            at = np.flatnonzero(place >= length)
            at = at[in_bitmap(keys[length - 1][at - 1], first)]
            at = at[in_bitmap(keys[length - 1][at], last)]
            held.append(keys[length][at])
            n += len(at)
            if n > 2 * HELD_RUNS:
                yield ranges(held)
                held, n = [], 0
        if n:
            yield ranges(held)

    def often(rows: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([_unpacked(p, n) for p, n in zip(rows.column("packed").to_pylist(), rows.column("n").to_pylist())]))
        found = np.unique(values[least - 1:][values[least - 1:] == values[:len(values) - least + 1]]).astype(np.uint64)
        keys = (np.uint64(rows.column("part")[0].as_py()) << np.uint64(32) | found) << np.uint64(32 - bits)
        return pa.table({"key": keys.view(np.int64)})

    packed = docs.select("text").mapInArrow(run, "part bigint, n bigint, packed binary")
    return key_bitmap(packed.groupBy("part").applyInArrow(often, "key bigint"))


def _counted(docs: DataFrame, length: int, among: np.ndarray | None = None) -> DataFrame:
    """(context, shorter, n): how often each run of ``length`` + 1 tokens occurs, or each that may be ``among`` some.

    ``context`` is the run without its last token and ``shorter`` the one without
    its first; for single tokens, ``context`` is 0 and ``shorter`` the token. The
    run's own key follows from both and isn't sent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(None if among is None else packed_bitmap(among))

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        order, first = _groups(rows[0])
        total = np.add.reduceat(rows[3][order], first)
        rows = rows[:, order[first]]
        rows[3] = total
        return rows

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(r.view(np.int64)) for r in rows[1:]], names=["context", "shorter", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked_bitmap(shared.value) if length else None
        parts, held = [], 0
        for part in (p for b in batches for p in text_slices(b)):
            keys, place, _ = runs_of_words(part.column("text"), length)
            at = np.flatnonzero(place >= length)
            if length:
                at = at[in_bitmap(keys[length][at], known)]
            if not len(at):
                continue
            order, first = _groups(keys[length][at])
            n, at = np.diff(first, append=len(at)).astype(np.uint64), at[order[first]]
            parts.append(np.stack([keys[length][at], keys[length - 1][at - 1] if length else np.zeros_like(n),
                                   keys[max(0, length - 1)][at], n]))
            held += len(at)
            if held > HELD_RUNS:
                parts = [summed(parts)]
                held = parts[0].shape[1]
                if held > HELD_RUNS // 2:
                    yield batch_of(parts[0])
                    parts, held = [], 0
        if parts:
            yield batch_of(summed(parts))

    runs = docs.select("text").mapInArrow(run, "context bigint, shorter bigint, n bigint")
    return runs.groupBy("context", "shorter").agg(F.sum("n").alias("n"))


def _with_key(runs: DataFrame) -> DataFrame:
    """``runs`` of two tokens or more with their ``key``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, shorter = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "shorter"))
            yield batch.append_column("key", pa.array(_joined(context, shorter).view(np.int64)))

    return runs.mapInArrow(run, "context bigint, shorter bigint, n bigint, key bigint")


def fit_suffix_tree(docs: DataFrame, depth: int = 3, least_context: int = 32, least_follower: int = 4,
                    least_gain: float = 8.0) -> SuffixTree:
    """Learn a tree from every ``text`` of ``docs``; null counts as empty.

    Contexts have up to ``depth`` words and occur ``least_context`` times or
    more. Words that follow one at least ``least_follower`` times have a
    probability of their own there; the others share the rest as in the next
    shorter state. A context is kept as a state if this raises the logarithm of
    the likelihood of what follows by ``least_gain``, and by one more for each
    such word. The number of states has no limit and grows with the corpus.
    """
    words = _counted(docs, 0).select(F.col("shorter").alias("key"), "n")
    words = written(words, "word-counts")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = words.withColumn("p", (F.col("n") + 1) / F.lit(float(tokens + vocabulary + 1)))
    none = F.lit(0.0)
    weights = [words.select("key", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.log10(F.col("n") + 1).alias("weight"))]
    for length in range(1, depth + 1):
        contexts = runs.where((F.col("n") >= least_context) & (F.col("key") != int(END.view(np.int64)))).select(
            F.col("key").alias("context"), F.col("n").alias("total"))
        # No run is more frequent than the shorter one that it ends with.
        endings = key_bitmap(runs.where(F.col("n") >= least_follower))
        frequent = _frequent(docs, length, key_bitmap(contexts.withColumnRenamed("context", "key")), endings, least_follower, int(tokens))
        counted = written(_with_key(_counted(docs, length, frequent).where(F.col("n") >= least_follower)), "run-counts")
        own = F.col("n") - DISCOUNT
        follow = written(counted.join(runs.select(F.col("key").alias("shorter"), F.col("p").alias("q")), "shorter")
                         .drop("shorter"), "followed-contexts")
        # Divergence of what follows from the shorter state's prediction, all rarer followers taken together.
        left, left_before = F.col("total") - F.col("own"), F.greatest(1 - F.col("q"), F.lit(1e-12))
        gain = F.col("information") - F.col("own") * F.log("total") + left * F.log(left / F.col("total") / left_before)
        states = written(
            follow.groupBy("context").agg(F.count("*").alias("followers"), F.sum(own).alias("own"), F.sum("q").alias("q"),
                                          F.sum(own * F.log(own / F.col("q"))).alias("information"))
            .join(contexts, "context").where(gain >= least_gain + F.col("followers"))
            .select("context", "total", (left / F.col("total")).alias("rest")), "suffix-states")
        shared = F.col("rest") * F.col("q")
        smoothed = F.when(F.col("rest").isNull(), F.col("q")).otherwise(own / F.col("total") + shared)
        runs = written(follow.join(states, "context", "left").select(
            "key", "n", smoothed.alias("p"), F.coalesce(F.log10(smoothed / shared), none).alias("weight")), "state-followers")
        weights.append(runs.where("weight != 0").select("key", "n", F.lit(0).alias("known"), none.alias("base"), "weight"))
        weights.append(states.select(F.col("context").alias("key"), F.col("total").alias("n"), F.lit(0).alias("known"),
                                     none.alias("base"), F.log10("rest").alias("weight")))
    merged = weights[0]
    for part in weights[1:]:
        merged = merged.unionByName(part)
    merged = merged.groupBy("key").agg(F.max("n").alias("n"), F.max("known").alias("known"), F.sum("base").alias("base"),
                                       F.sum("weight").alias("weight"))
    return SuffixTree(written(merged, "run-weights"), depth, int(tokens), int(vocabulary))


def _rows(struct: pa.DataType, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch with all columns in which texts and runs are sent; those not given are null."""
    kinds = {"part": pa.int64(), "at": pa.int64(), "n": pa.int64(), "row": struct, "known": pa.float64(), "base": pa.float64(),
             "weight": pa.float64(), "keys": pa.binary(), "texts": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(columns[c]) if c in columns else pa.nulls(len(columns["at"]), kind)
                                       for c, kind in kinds.items()], names=list(kinds))


def _sent(struct: pa.DataType, keys: np.ndarray, texts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Runs and the numbers of their texts, packed into one row for each range of keys with the same leading ``bits``."""
    order = np.argsort(keys)
    keys, first = keys[order], texts.min()
    texts = (texts[order] - first).astype(np.uint32)
    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
    at = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
    packed = [pa.array([_packed(values[i:j]) for i, j in zip(at, at[1:])], pa.binary()) for values in (keys, texts)]
    return _rows(struct, part=part[at[:-1]], at=np.full(len(at) - 1, first), n=np.diff(at), keys=packed[0], texts=packed[1])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each different text number, and the sums of its values."""
    texts, values = np.concatenate([t for t, _ in parts]), np.concatenate([v for _, v in parts], axis=1)
    order, first = _groups(texts)
    return texts[order[first]], np.add.reduceat(values[:, order], first, axis=1)


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they come, and for each text the summed weights of the runs that were sent.

    Rows are sorted by range of keys. In each the weights come first, by key, so
    only those of one range are held, however many runs were sent there.
    """
    names = ["at", "n", "row", "known", "base", "weight"]
    part, own, sums, held = None, [], [], 0

    def found(texts: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return _rows(kind, at=texts, **dict(zip(names[3:], values))).select(names)

    for batch in batches:
        kind = batch.schema.field("row").type
        yield batch.filter(batch.column("row").is_valid()).select(names)
        parts = batch.column("part").to_numpy()
        ends = np.concatenate([[0], np.flatnonzero(np.diff(parts)) + 1, [len(parts)]])
        for start, end in zip(ends, ends[1:]):
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            if parts[start] != part:
                part, own = parts[start], []
            weights = rows.filter(rows.column("key").is_valid())
            if weights.num_rows:
                own.append(np.stack([weights.column(c).to_numpy().view(np.int64) for c in ("key", "known", "base", "weight")]))
            sent = rows.filter(rows.column("keys").is_valid()).select(["at", "n", "keys", "texts"]).to_pylist()
            if not sent or not own:
                continue
            own = [np.concatenate(own, axis=1)]
            keys = np.concatenate([_unpacked(r["keys"], r["n"], np.uint64) for r in sent]).view(np.int64)
            texts = np.concatenate([_unpacked(r["texts"], r["n"]) + np.int64(r["at"]) for r in sent])
            place = np.minimum(np.searchsorted(own[0][0], keys), own[0].shape[1] - 1)
            there = own[0][0][place] == keys
            if there.any():
                sums.append((texts[there], own[0][1:, place[there]].view(np.float64)))
                held += len(sums[-1][0])
            if held > HELD_RUNS:
                sums = [_summed(sums)]
                held = len(sums[0][0])
                if held > HELD_RUNS // 2:
                    yield found(*sums[0])
                    sums, held = [], 0
    if sums:
        yield found(*_summed(sums))


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words of the whole text and one end; known ones occur in the
    corpus. ``base_score`` is the logarithm to base 10 of the text's probability
    by single words, ``score`` that by the tree. A null text counts as empty.
    Columns of these names are replaced, all others are kept.

    Texts are numbered as they are read. Should a machine be lost, ``docs`` must
    come in the same order again, as stored tables do; write shuffled rows first.
    """
    depth = tree.depth
    new = ("text", "n_tokens", "n_known", "base_score", "score")
    rest = [c for c in docs.columns if c not in new]
    frequent = most_frequent(tree.weights, FREQUENT_RUNS).toArrow().sort_by("key")
    columns = [frequent.column(c).to_numpy() for c in ("known", "base", "weight")]
    shared = docs.sparkSession.sparkContext.broadcast((frequent.column("key").to_numpy(), [np.append(c, 0).astype(np.float64) for c in columns],
                                           [packed_bitmap(key_bitmap(tree.weights.where(F.col("known") == k))) for k in (1, 0)]))
    # At least 2,048 ranges, so that tasks get about equally many.
    bits = max(11, (tree.weights.count() // HELD_WEIGHTS).bit_length())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, values, packed = shared.value
        single, longer = map(unpacked_bitmap, packed)
        others, texts, n = [], [], 0
        for part in (p for b in batches for p in text_slices(b)):
            keys, place, starts = runs_of_words(part.column("text"), depth)
            of = np.repeat(np.arange(part.num_rows), np.diff(starts))
            sums, numbers = np.zeros((3, part.num_rows)), part.column("at").to_numpy()
            for length, run_keys in enumerate(keys):
                at = np.flatnonzero((place >= length) & in_bitmap(run_keys, longer if length else single))
                own = run_keys[at].view(np.int64)
                order = np.argsort(own)  # sorted keys are found much faster
                own, at = own[order], at[order]
                found = np.searchsorted(known_keys, own)
                found[found == len(known_keys)] = 0
                there = known_keys[found] == own if len(known_keys) else np.zeros(len(own), dtype=bool)
                for total, value in zip(sums, values):
                    total += np.bincount(of[at[there]], weights=value[found[there]], minlength=part.num_rows)
                others.append(own[~there].view(np.uint64))
                texts.append(numbers[of[at[~there]]])
                n += len(others[-1])
            kind = part.schema.field("row").type
            yield _rows(kind, part=numbers % (1 << bits), at=numbers, n=np.diff(starts), row=part.column("row"),
                        **dict(zip(("known", "base", "weight"), sums)))
            if n > HELD_RUNS:
                yield _sent(kind, np.concatenate(others), np.concatenate(texts), bits)
                others, texts, n = [], [], 0
        if n:
            yield _sent(kind, np.concatenate(others), np.concatenate(texts), bits)

    packed = F.struct(*rest) if rest else F.struct(F.lit(0))
    rows = docs.select(packed.alias("row"), "text", F.monotonically_increasing_id().alias("at"))
    found = f"at bigint, n bigint, row {rows.schema['row'].dataType.simpleString()}, known double, base double, weight double"
    # Texts and runs come from one pass and are brought together by the text's number, so nothing is written in between.
    sent = rows.mapInArrow(run, f"part bigint, {found}, keys binary, texts binary")
    weights = tree.weights.select(F.shiftrightunsigned("key", 64 - bits).alias("part"), "key", F.col("known").cast("double").alias("known"), "base", "weight")
    dealt = sent.unionByName(weights, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("key").asc_nulls_last())
    scored = dealt.mapInArrow(_looked_up, found).groupBy("at").agg(
        F.first("row", ignorenulls=True).alias("row"), F.max("n").alias("n_tokens"), *(F.sum(c).alias(c) for c in ("known", "base", "weight")))
    unseen = F.col("n_tokens") * float(np.log10(tree.tokens + tree.vocabulary + 1))  # as if no word were known
    return scored.select(
        *([F.col("row")[c].alias(c) for c in rest]), "n_tokens", F.col("known").cast("bigint").alias("n_known"),
        (F.col("base") - unseen).alias("base_score"), (F.col("weight") - unseen).alias("score"))
