"""Ready-to-run jobs over a folder of tables: ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark``.

Each takes the session and the folder. Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.config import fresh_dir
from termlens.llm import language_id, toxicity
from termlens.llm.bpe_codec import BpeCodec
from termlens.llm.decontamination import benchmark_matches
from termlens.llm.embedding_dedup import near_duplicate_vectors
from termlens.llm.merkle_manifest import folded_root, merkle_proofs, proof_digest, row_digest
from termlens.llm.similarity_join import jaccard_components
from termlens.llm.suffix_tree_lm import fit_suffix_tree, score_texts
from termlens.llm.token_counts import token_counts
from termlens.llm.url_filter import judge_urls
from termlens.llm.warc import archive_pages, read_warc
from termlens.llm.whitening import fit_whitening, whitened

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
#: Documents of more tokens don't fit a training context.
CONTEXT_TOKENS = 512
#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold for hold-out tests, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC, equal payloads once, and list the records read back."""
    files = archive_pages(table(spark, tables_dir, "pages"), fresh_dir(spark, "warc"))
    page = lambda c: F.substring_index(c, ":", -1).cast("bigint")
    return read_warc(files).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                   page("refers_to").alias("refers_to"), "path", "position")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return jaccard_components(table(spark, tables_dir, "documents"), width=3, percent=90)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, tables_dir, "pages"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings, with one to keep of each."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest is held out."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(False)))
    model = language_id.fit(docs.where("NOT held_out"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text", "recognized")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again, with checksums of both."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    codec = BpeCodec(docs, tokenizer_file(WORD_BPE))
    encoded = codec.encode(docs).drop("text")
    return codec.decode(encoded).select(
        "doc_id", F.expr("CAST(length(ids) / 4 AS BIGINT)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a training context."""
    counts = token_counts(table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds; the rest is held out."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False)))
    lexicon = toxicity.fit(docs.where("NOT held_out"), table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "held_out", "text"), lexicon)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every embedding along the first 16 whitened components, one row for each.

    Entries are rounded down to multiples of 1/64 and stored as whole numbers,
    so that the deviation from the mean, over all dimensions, is exact (null
    beyond a long). Vectors that are null or hold null or non-finite entries are
    left out. Vectors of another length have components of their own.
    """
    entry = lambda c: F.floor(F.greatest(F.least(64 * c.cast("double"), F.lit(2.0 ** 53)), F.lit(-2.0 ** 53))) + 1_000_000
    rows = table(spark, tables_dir, "embeddings").where(
        "forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))").select(
        "vec_id", F.transform("embedding", entry).alias("v"))
    out = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    found = spark.createDataFrame([], out)
    for (length,) in rows.select(F.size("v")).distinct().collect():
        own = rows.where(F.size("v") == length)
        model = fit_whitening(own)
        if model is None:
            continue
        n = F.lit(model.n).cast("bigint")
        apart = F.zip_with("v", F.lit(model.sums.tolist()).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
        squares = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, y: F.try_add(total, F.try_multiply(y, y)))
        shares = F.lit((model.variances / model.total).tolist()).cast("array<double>") if model.total else F.array().cast("array<double>")
        found = found.unionByName(
            whitened(own, model).select("vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
    return found


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a copy in which ``n_chars`` of every seventh document was changed."""
    docs = table(spark, tables_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = (fold_of(F.col("doc_id"), 7) == 0) & F.col("n_chars").isNotNull()
    claimed = row_digest(*values[:3], F.col("n_chars").cast("bigint") + 1, values[4])
    leaves = docs.withColumn("leaf", row_digest(*values)).select(
        "doc_id", "lang", "leaf", F.when(changed, claimed).otherwise(F.col("leaf")).alias("claimed"))
    proven = merkle_proofs(leaves, "lang", "doc_id")
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded_root(F.col("claimed"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a language model learned from six sevenths of them; the rest is held out."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id"), 7) == 2, F.lit(False)).alias("held_out"), "text")
    tree = fit_suffix_tree(docs.where("NOT held_out"))
    return score_texts(docs, tree).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.tokens).cast("bigint").alias("train_tokens"),
                                          "base_score", "score")
