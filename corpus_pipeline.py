"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm import language_id, toxicity
from termlens.llm.bpe_codec import BpeCodec
from termlens.llm.decontamination import benchmark_matches
from termlens.llm.jobs import TOXIC_SCORE, WORD_BPE, table, tokenizer_file
from termlens.llm.key_bitmap import other_rows
from termlens.llm.similarity_join import jaccard_components
from termlens.llm.storage import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and long ones in none of the languages that the labelled documents have."""
    return language_id.identify_languages(docs, language_id.fit(docs)).where("recognized").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a high toxicity score, by a lexicon learned from the labelled ones."""
    lexicon = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, lexicon).where(F.col("toxicity") < TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of each group of similar documents the one with the smallest doc_id, and one row of those that share it."""
    keyed = written(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = jaccard_components(keyed.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    ids = keyed.select("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("rank"))
    ranked = written(groups.join(ids, "_row").select("_row", "component_id", "rank"), "ranked-documents")
    kept = ranked.groupBy("component_id").agg(F.min("rank")._row.alias("_row")).select("_row")
    return other_rows(keyed, written(ranked.select("_row").join(kept, "_row", "left_anti"), "repeated-documents"), "_row").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text holds a benchmark item, whatever their doc_id."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = benchmark_matches(keyed.select(F.col("_text").alias("doc_id"), "text"), table(spark, tables_dir, "benchmark"))
    return other_rows(keyed, written(found.select(F.col("doc_id").alias("_text")).distinct(), "contaminated"), "_text").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document as little-endian unsigned 32-bit integers."""
    return BpeCodec(docs, tokenizer_file(WORD_BPE)).encode(docs).select(
        "doc_id", "lang", "source", F.expr("CAST(length(ids) / 4 AS BIGINT)").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written before the next begins."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
