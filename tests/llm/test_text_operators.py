"""Language, toxicity, tokenizer and decontamination operators on small tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termlens.llm import language_id, toxicity
from termlens.llm.bpe_codec import BpeCodec
from termlens.llm.decontamination import benchmark_matches
from termlens.llm.lexicon_transducer import Transducer, build_transducer
from termlens.llm.token_counts import token_counts

#: Made up for the tests: white space of every kind, special strings, signs, long words.
ODD_TEXTS = [None, "", " ", "  two  spaces ", "\n\nlines\n and\t tabs \r\n", "It's we'll THE Σίσυφος ΟΔΟΣ", "a <|endoftext|> b<|endoftext|>",
             "x y z \u0085 w", "étude ÉTUDE", "½ Ⅷ ² 2024 3.5kg", "日本語 emoji 😀😀 end", "a" * 5000, "ab" * 700 + " " * 40 + "!",
             "\x1c odd \x1f separators", "plain words of a plain text"]
DOCS = "doc_id bigint, text string"


def tokenizer(name):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_padding()
    found.no_truncation()
    return found


def texts_table(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[-1:])] + [(None, "no id")]
    return spark.createDataFrame(rows, DOCS).withColumn("ids", F.lit("clash")).withColumn("n_tokens", F.lit(-1))


def test_codec_equals_the_tokenizer_library(spark):
    docs = texts_table(spark)
    codec = BpeCodec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), lexicon_words=5)
    library = tokenizer("word_bpe_49k.json")
    rows = codec.decode(codec.encode(docs)).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_tokenizer_library(spark, monkeypatch):
    monkeypatch.setattr("termlens.llm.token_counts.BROADCAST_WORDS", 3)
    library = tokenizer("byte_bpe_50k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = {r.doc_id: r for r in token_counts(texts_table(spark), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert counted[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)[:60]
        assert counted[i].n_bytes == len((text or "").encode())
    assert counted[None].n_tokens == 2
    assert token_counts(spark.createDataFrame([], DOCS), path).count() == 0


def test_transducer_finds_exactly_its_words(tmp_path):
    random = np.random.default_rng(1)
    words = {bytes(random.choice(list(b"abc"), random.integers(1, 7))): [int(x) for x in random.integers(0, 99, random.integers(1, 4))] for _ in range(300)}
    path = tmp_path / "lexicon"
    path.write_bytes(build_transducer(words))
    lexicon = Transducer(str(path))
    tried = [*words, b"", b"abcabcabcabc", b"zz"]
    found = lexicon.find(pa.array([w.decode() for w in tried]))
    assert [lexicon.ids_at(i).tolist() if i >= 0 else None for i in found] == [words.get(w) for w in tried]
    assert len(lexicon.final) < sum(map(len, words)) / 3  # endings are shared
    (tmp_path / "empty").write_bytes(build_transducer({}))
    assert Transducer(str(tmp_path / "empty")).find(pa.array(["a", ""])).tolist() == [-1, -1]


def test_language_is_learned_and_predicted_from_text_alone(spark):
    samples = {"en": "the cat and the dog were in the garden", "de": "der hund und die katze waren im garten",
               "fr": "le chien et le chat étaient dans le jardin"}
    train = spark.createDataFrame([(i, " ".join(t.split()[i % 3:]), lang) for lang, t in samples.items() for i in range(8)]
                                  + [(99, None, "en"), (98, "no label", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(train)
    assert model.languages == ("de", "en", "fr") and model.codes.shape == (3, 3)
    tried = spark.createDataFrame([("the dog and the cat", "en"), ("die katze und der hund", "de"), ("le chat et le chien", "fr"),
                                   (None, "und"), ("", "und"), ("12 34 !", "und"), ("the garden " * 20000, "en")], "text string, score string")
    for row in language_id.identify_languages(tried.withColumn("want", F.col("score")), model).collect():
        assert row.lang_pred == row.want and 0 <= row.score <= 1
    assert {r.lang_pred for r in language_id.identify_languages(tried, language_id.fit(train.limit(0))).collect()} == {"und"}


def test_codewords_are_distinct_for_many_languages():
    codes = language_id.codewords(12)
    assert len({tuple(c) for c in codes}) == 12
    assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 8


def test_toxicity_catches_disguised_words_and_spares_exceptions(spark):
    # Made-up training texts.
    docs = spark.createDataFrame([(i, f"what an {'idiot' if i % 2 else 'artist'} said number {'abcdefghij'[i // 2 % 10]} here {i}") for i in range(60)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1000, None)], "doc_id bigint, toxic int")
    lexicon = toxicity.fit(docs, labels, exceptions=("idiot board",))
    assert list(lexicon.weights) == ["idiot"]
    tried = spark.createDataFrame([("an IDIOT said", 1), ("an 1d10t said", 1), ("an іdіоt said", 1), ("two idiots", 1), ("an idiot board said", 0),
                                   ("an artist said", 0), ("nonidiot", 0), ("", 0), (None, 0)], "text string, want int").withColumn("toxicity", F.lit("x"))
    for row in toxicity.score_toxicity(tried, lexicon).collect():
        assert (row.toxicity >= 0.7) == bool(row.want), row
    assert toxicity.fit(docs, labels.where("toxic = 0")).weights == {}


def test_toxicity_learns_long_words_and_harmless_phrases(spark):
    # Made-up training texts: long words that differ late, and a word that is harmless in one phrase.
    toxic, clean = ("the blatherskiteish one spoke", "an idiot wrote this"), ("the blatherskitedom one spoke", "an idiot board wrote this")
    texts = [toxic[i // 2 % 2] if i % 2 else clean[i % 10 == 0] for i in range(60)]
    docs = spark.createDataFrame([(i, f"{text} {i}") for i, text in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    lexicon = toxicity.fit(docs, labels, exceptions=())
    assert {"idiot", "blatherskiteish"} <= set(lexicon.weights) and "idiot board" in lexicon.exceptions
    tried = spark.createDataFrame([("that idiot again", 1), ("blatherskiteish", 1), ("new idiot board", 0), ("blatherskitedom", 0)], "text string, want int")
    for row in toxicity.score_toxicity(tried, lexicon).collect():
        assert (row.toxicity >= 0.7) == bool(row.want), row


def test_all_beginnings_of_a_word_are_found():
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("ab"), n)) for n in rng.integers(1, 9, 200)}
    beginnings = toxicity._Beginnings(w for i, w in enumerate(sorted(words)) if i % 3)
    for word in words:
        assert {beginnings.terms[i] for i in beginnings.of(word)} == {t for t in beginnings.terms if word.startswith(t)}


@pytest.mark.parametrize("broadcast", [1 << 20, 0])
def test_benchmark_items_are_found_with_other_values(spark, monkeypatch, broadcast):
    monkeypatch.setattr("termlens.llm.decontamination.BROADCAST_WINDOWS", broadcast)
    item = "On Monday the young farmer Anna bought 12 apples and 7 pears for 30 cents, then Anna gave 12 apples to her neighbour."
    plain = "Two trains leave the same station at the same time and drive apart with 50 and 70 miles an hour, how far apart are they?"
    texts = {1: f"Before it. {item} After it.", 2: item.replace("12", "15").replace("Anna", "Clara"), 3: plain.upper(),
             4: item.replace("12", "15", 1), 5: "A text about something else that is long enough to hold several windows of words.",
             6: " ".join(item.split()[:9]), 7: None, 8: "", 9: item.replace("12", "15", 1).replace("12", "16").replace("Anna", "Clara", 1)}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], DOCS).withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(10, item), (10, item), (13, plain), (11, None), (12, "Too short."), (None, "x")], "item_id bigint, text string")
    found = {r.doc_id: r for r in benchmark_matches(docs, items).collect()}
    # 4 holds 15 unchanged words in a row; in 9 all windows but a few have a value that stands for two.
    assert {i: r.item_id for i, r in found.items()} == {1: 10, 2: 10, 3: 13, 4: 10}
    assert found[2].reworded and not found[1].reworded
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_copies_are_found_though_equal_values_differ_or_different_ones_become_equal(spark):
    # Made-up questions.
    same = "A slow train on the old line by the sea covers 60 km in 60 minutes, so how long does it need for the whole way to the town at the other end?"
    other = "If a box holds 3 red and 5 green balls, and you draw one without a look into it, how likely is it that the ball is a red one?"
    docs = spark.createDataFrame([(1, same.replace("60 minutes", "45 minutes")), (2, other.replace("3", "4").replace("5", "4"))], DOCS)
    items = spark.createDataFrame([(1, same), (2, other)], "item_id bigint, text string")
    found = {r.doc_id: (r.item_id, r.reworded) for r in benchmark_matches(docs, items).collect()}
    assert found == {1: (1, True), 2: (2, True)}


@pytest.mark.parametrize("n_words", [13, 15, 17, 20, 21, 24])
def test_copies_with_one_changed_word_are_found(spark, n_words):
    words = "what would happen to the tides if our moon were twice as heavy but stayed just as far away from us all".split()
    words = (words + ["every", "single", "day"])[:n_words]
    copies = [(i, " ".join(["so", *words[:i], "changed", *words[i + 1:], "then"])) for i in range(n_words)]
    half = [(99, " ".join(words[:n_words // 2] + ["and", "something", "else"]))]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    assert {r.doc_id for r in benchmark_matches(spark.createDataFrame(copies + half, DOCS), items).collect()} == set(range(n_words))


@pytest.mark.parametrize("broadcast", [1 << 20, 0])
def test_number_tables_match_only_with_the_same_numbers_and_short_items_only_whole(spark, monkeypatch, broadcast):
    monkeypatch.setattr("termlens.llm.decontamination.BROADCAST_WINDOWS", broadcast)
    # Made-up texts.
    table = " ".join(str(3 * i + 1) for i in range(14))
    items = spark.createDataFrame([(1, f"continue {table}"), (2, "which owl sings at 7 o'clock"), (3, "yes")], "item_id bigint, text string")
    rain = "rain in mm per day " + " ".join(str(5 * i + 2) for i in range(40))
    docs = spark.createDataFrame([(1, rain), (2, f"so {table} follows"), (3, "Say which owl sings at 9 o'clock today"), (4, "which owl sings at night"),
                                  (5, "yes"), (6, None)], DOCS)
    assert {r.doc_id: r.item_id for r in benchmark_matches(docs, items).collect()} == {2: 1, 3: 2}
