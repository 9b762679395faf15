"""Find benchmark items in documents, also with other numbers, names and units.

Texts become templates: each number, name and unit of measure is replaced by a
typed placeholder. Windows of template words are joined by hash. Windows with
the item's own values always count. Those with other values must agree with the
rest of their alignment: each value of the item stands for one value of the
document, as it does when a question was asked again with other values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.storage import written
from termlens.llm.text_arrays import combine, span_hashes, text_bytes, text_slices, word_hashes, word_spans

#: Template words in a window.
WINDOW = 8
#: Windows that must match: 13 words in a row.
LEAST_WINDOWS = 6
#: Items of fewer words have shorter windows, so that one changed word leaves enough of them.
SHORT_ITEM = 21
SHORT_WINDOW = 5
#: Items of fewer words have a single window, the whole item.
WHOLE_ITEM = 13
#: Items of fewer words can't be told from ordinary language and aren't looked for.
LEAST_WORDS = 5
#: Up to so many benchmark windows are sent to all tasks; more are joined by a shuffle.
BROADCAST_WINDOWS = 1 << 20
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces "
         "pound pounds ton tons l ml litre litres liter liters gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years dollar dollars cent cents euro euros percent degrees mph kmh").split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0xA11CE00000000001, 0xA11CE00000000002, 0xA11CE00000000003))
_IN_WORD = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _IN_WORD[_low:_high] = True
_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[10, 33, 46, 58, 63]] = True  # line end ! . : ?


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words and slot values (0 outside slots) of all texts as hashes, and the words before each text.

    A word is a run of letters and digits. A number begins with a digit. A name
    begins with an ASCII capital before a small letter, but doesn't begin a
    sentence. Other words count in small letters, so a copy all in capitals
    matches wherever the original has no names.
    """
    data, offsets = text_bytes(texts)
    starts, ends, before = word_spans(data, offsets, _IN_WORD)
    small, small_offsets = text_bytes(pc.utf8_lower(texts))  # can differ in length, not in words
    values = span_hashes(small, *word_spans(small, small_offsets, _IN_WORD)[:2])
    initial = data[starts]
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[before[:-1][before[:-1] < len(starts)]] = True
    number = (initial >= 48) & (initial < 58)
    second = data[np.minimum(starts + 1, ends - 1)]
    name = (initial >= 65) & (initial < 91) & (second >= 97) & (second < 123) & ~opens
    unit = np.isin(values, word_hashes(pa.array(UNITS))[0])
    template = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, values)))
    return template, np.where(number | name | unit, values, np.uint64(0)), before


def _width(words: np.ndarray) -> np.ndarray:
    """Words in the windows of benchmark items of so many words."""
    return np.where(words >= SHORT_ITEM, WINDOW, np.where(words >= WHOLE_ITEM, SHORT_WINDOW, words))


def _window_hashes(template: np.ndarray, slots: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window's template, or of its own words where fewer than half are ordinary ones.

    So tables of numbers or lists of names match only with the same values.
    """
    windows = combine(template, width)
    if not len(windows):
        return windows
    filled = np.concatenate([[0], np.cumsum(slots != 0)])
    many = 2 * (filled[width:] - filled[:-width]) > width
    return np.where(many, combine(np.where(slots != 0, slots, template), width), windows) if many.any() else windows


def _windows(known: np.ndarray | None = None, widths: tuple[int, ...] = ()):
    """Rows of (id, position, window, slots, words) for each template window, or for those whose hash is ``known``.

    Windows have all ``widths``, or, without any, the one that suits a benchmark
    item of the text's length. ``words`` is that length.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                template, slots, before = templates(part.column("text"))
                words = np.diff(before)
                own = _width(words)
                for width in widths or np.unique(own[words >= LEAST_WORDS]).tolist():
                    windows = _window_hashes(template, slots, width)
                    at = np.arange(len(windows))
                    text = np.searchsorted(before, at, side="right") - 1
                    keep = at + width <= before[text + 1]
                    if not widths:
                        keep &= (own == width)[text]
                    if known is not None and len(known):
                        found = np.searchsorted(known, windows)
                        found[found == len(known)] = 0
                        keep &= known[found] == windows
                    at, text = at[keep], text[keep]
                    for low in range(0, len(at), 100_000):
                        a, t = at[low:low + 100_000], text[low:low + 100_000]
                        values = slots[a[:, None] + np.arange(width)]
                        filled = values != 0
                        lists = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("id").take(pa.array(t)), pa.array(a - before[t]), pa.array(windows[a].view(np.int64)),
                             pa.ListArray.from_arrays(pa.array(lists), pa.array(values[filled].view(np.int64))), pa.array(words[t])],
                            names=["id", "position", "window", "slots", "words"])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_windows, item_windows, reworded) for each item found in a document.

    An item counts as found if enough different windows of it match, with its own
    values or consistent other ones: 13 words in a row always suffice, and in items
    of fewer than SHORT_ITEM words so does all but one word. Items of fewer than 13 words are found
    whole, those of fewer than 5 not at all. ``reworded`` tells that some slot has another value.
    Windows in which most words are numbers, names or units match only with the same values. Null and empty texts, and items without id, match nothing.
    Repeated rows of either table count once. Further columns are ignored.
    """
    schema = "id bigint, position bigint, window bigint, slots array<bigint>, words bigint"
    items = written(benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text").distinct()
                    .mapInArrow(_windows(), schema), "benchmark-windows")
    hashes = items.select("window").distinct()
    small = hashes.count() <= BROADCAST_WINDOWS and items.count() <= BROADCAST_WINDOWS
    known = np.sort(np.array([r.window for r in hashes.collect()], dtype=np.int64).view(np.uint64)) if small else None
    if known is not None and not len(known):
        docs = docs.limit(0)
    widths = tuple(sorted({int(_width(np.array(r.words))) for r in items.select(F.least("words", F.lit(SHORT_ITEM)).alias("words")).distinct().collect()}))
    found = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").mapInArrow(_windows(known, widths), schema)
    own = items.select(F.col("id").alias("item_id"), F.col("position").alias("item_position"), "window",
                       F.col("slots").alias("item_slots"))
    pairs = (found.join(F.broadcast(own) if small else own, "window")
             .groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
             .agg(F.collect_set(F.struct("item_position", F.arrays_zip("item_slots", "slots").alias("slots"))).alias("windows"))
             .withColumn("slots", F.expr("array_distinct(flatten(windows.slots))")))
    # Changed slots whose item value has another value elsewhere in the alignment.
    torn = F.expr("""filter(slots, s -> s.item_slots != s.slots AND size(slots) > size(array_distinct(slots.item_slots))
                            AND exists(slots, o -> o.item_slots = s.item_slots AND o.slots != s.slots))""")
    agreeing = F.transform(F.array(torn), lambda t: F.filter("windows", lambda w: ~F.arrays_overlap(w.slots, t)))[0]  # torn is computed once
    pairs = pairs.withColumn("windows", agreeing.item_position)
    changed = F.expr("size(windows) > 0 AND exists(slots, s -> s.item_slots != s.slots)")
    # A changed word spoils SHORT_WINDOW of a short item's windows.
    needed = F.when(F.col("words") < WHOLE_ITEM, 1).when(F.col("words") < SHORT_ITEM, F.least(F.col("words") + 1 - 2 * SHORT_WINDOW, F.lit(WHOLE_ITEM + 1 - SHORT_WINDOW))).otherwise(LEAST_WINDOWS)
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("position").alias("item_windows"), F.min(needed).alias("needed"))
    return (pairs.groupBy("doc_id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).cast("bigint").alias("matched_windows"),
                 F.max(changed).alias("reworded"))
            .join(sizes, "item_id").where("matched_windows >= needed")
            .select("doc_id", "item_id", "matched_windows", "item_windows", "reworded"))
