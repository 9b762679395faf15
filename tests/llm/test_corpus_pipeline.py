"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string"


def kept(docs, stage):
    return sorted(r.doc_id for r in stage(docs.sparkSession, docs, "").collect())


def test_language_stage_drops_texts_in_no_known_language(spark):
    # Made-up texts.
    english, german = "the cat and the dog were in the garden with us ", "der hund und die katze waren mit uns im garten "
    rows = [(i, (english if i % 2 else german) * (1 + i % 5), "en" if i % 2 else "de") for i in range(20)]
    rows += [(20, "кошка и собака играли в саду вместе с нами " * 4, None), (21, "in", None), (22, "12 34 !", None), (23, None, "en")]
    docs = spark.createDataFrame(rows, DOCS)
    assert kept(docs, corpus_pipeline.keep_known_languages) == [*range(20), 21]
    one_language = docs.where("lang = 'en'")
    assert kept(one_language, corpus_pipeline.keep_known_languages) == list(range(1, 20, 2))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert kept(unlabelled, corpus_pipeline.keep_known_languages) == list(range(22))


def test_one_row_of_each_group_of_copies_stays(spark):
    # Made-up texts.
    first, second = " ".join(f"word{i}" for i in range(40)), " ".join(f"other{i}" for i in range(40))
    rows = [(3, first), (3, first), (2, first), (None, first), (5, second), (2, second), (7, "alone"), (None, None), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == [(0, ""), (0, "no id"), (2, second), (2, first), (7, "alone")]


def test_contaminated_texts_go_whatever_their_id(spark, tmp_path):
    # A made-up benchmark.
    item = "how many days does the long train need from the harbour to the old city in winter"
    spark.createDataFrame([(1, item), (2, "red owls never sing loudly")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = " ".join(f"word{i}" for i in range(30))
    rows = [(1, f"{clean} {item}"), (None, f"{item} {clean}"), (1, clean), (None, clean), (2, "so red owls never sing loudly here"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS)
    found = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == [(0, clean), (1, clean), (3, ""), (4, "")]
