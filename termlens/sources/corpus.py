"""The corpus and the model as tables.

Corpus table layout below a root folder:

* ``docs/``: Parquet, partitioned by ``batch_no``; one row per document.
* ``files/``: for files whose rows are stored in corpus order, the position of
  their first row. The others hold a ``position`` in each row.
* ``commits/``: one row per committed batch, with its number of documents, the
  position after its last one, and the range of their arrival times.

A batch is first written into its own ``docs`` partition (replacing whatever
an interrupted attempt left there) and only then recorded in ``commits``.
Readers see committed batches only, so an append is atomic per batch and a
replay of a batch is harmless. An append writes the new documents once and
touches no others. A Parquet table that exists already becomes the first batch
by listing its files, without a copy.

Plain-text corpora (one document per line) are read and written in file
order; models are written as versioned folders listed in a manifest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlens.config import DEFAULT_NUM_FEATURES, HASH_NAME, materialize
from termlens.operators.ordering import with_positions

#: Columns of a stored document; a batch may lack any but ``text``.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("n_lines", T.IntegerType()),
])
BATCH_NO = T.StructField("batch_no", T.LongType())
STORED_SCHEMA = T.StructType([*DOCUMENT_SCHEMA, BATCH_NO])
FILE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("first_position", T.LongType()),
    BATCH_NO,
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("n_docs", T.LongType()),
    T.StructField("next_position", T.LongType()),
    T.StructField("first_arrival", T.TimestampType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    BATCH_NO,
])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # the reader raises when the folder is absent or empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise


# ---------------------------------------------------------------- text corpora

def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path``: ``(position, text)`` in file-name then line order.

    One pass counts the lines of each block of a file. A line's position is the
    number of lines in earlier blocks plus its place in its own, so no line is
    sorted, shuffled or stored. Both passes split the files alike; a block that
    the first one didn't see raises an error.
    """
    lines = spark.read.schema("value STRING").text(path).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
    blocks = lines.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    position = F.coalesce(F.col("_shift"), F.raise_error(F.lit("text files were split differently while they were read")).cast("bigint"))
    return lines.join(blocks, ["_file", "_block"], "left").select((position + F.col("_row")).alias("position"), "text")


def export_lines(corpus: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 num_files: int | None = None) -> None:
    """Write one UTF-8 line per document in ``key`` order; files in name order hold that order.

    NULL text is an empty line and every CR or LF inside a text becomes a
    space, so no document spans two lines.
    """
    n = num_files or int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\r\n]", " ")
    (corpus.select(key, line.alias("value"))
     .repartitionByRange(n, key).sortWithinPartitions(key)
     .select("value").write.mode("errorifexists").text(path))


# ---------------------------------------------------------------- corpus table

def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A table with declared columns, so that it can be read without rows too; None before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table with declared columns, empty before the first write."""
    found = _stored(spark, path, schema)
    empty = spark.createDataFrame([], schema)
    return empty if found is None else found.select(empty.columns)


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: one row per batch."""
    return stored_table(spark, f"{root}/commits", COMMIT_SCHEMA)


def corpus_state(spark: SparkSession, root: str) -> tuple[int, int]:
    """``(next_batch_no, next_position)`` of the corpus table; ``(0, 0)`` when it is absent."""
    row = committed_batches(spark, root).agg(
        F.coalesce(F.max("batch_no") + 1, F.lit(0)), F.coalesce(F.max("next_position"), F.lit(0))).first()
    return int(row[0]), int(row[1])


def _placed(docs: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` with the position of rows that are stored in order, from that of their file's first row."""
    columns = [F.coalesce("position", F.col("_first") + F.col("_row")).alias(c) if c == "position" else c for c in docs.columns]
    listed = files.select(F.col("file").alias("_file"), F.col("first_position").alias("_first"))
    return docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")).join(
        listed, "_file", how).select(*columns)


def _written_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents written below ``root``, committed or not."""
    docs = _stored(spark, f"{root}/docs", STORED_SCHEMA)
    return spark.createDataFrame([], STORED_SCHEMA) if docs is None else _placed(docs, stored_table(spark, f"{root}/files", FILE_SCHEMA))


def read_corpus(spark: SparkSession, root: str, which: Column | None = None) -> DataFrame:
    """Documents of committed batches, with the columns of DOCUMENT_SCHEMA and ``batch_no``; empty before the first commit.

    ``which`` is a condition on the commit log; other batches aren't read.
    """
    commits = committed_batches(spark, root)
    docs = _written_docs(spark, root)
    if which is not None:
        commits = commits.where(which)
        first, last = commits.agg(F.coalesce(F.min("batch_no"), F.lit(-1)), F.coalesce(F.max("batch_no"), F.lit(-1))).first()
        docs = docs.where(F.col("batch_no").between(first, last))  # folders outside aren't listed
    # One row per batch: adaptive execution broadcasts it when it is small.
    found = docs.join(commits.select("batch_no"), "batch_no", "left_semi").select(*STORED_SCHEMA.names)
    files = stored_table(spark, f"{root}/files", FILE_SCHEMA)
    for row in commits.where("source IS NOT NULL").select("source", "batch_no").collect():  # one for each registered table
        docs = _placed(spark.read.schema(DOCUMENT_SCHEMA).parquet(row["source"]), files.where(F.col("batch_no") == row["batch_no"]), "inner")
        found = docs.withColumn("batch_no", F.lit(row["batch_no"]).cast("bigint")).unionByName(found)
    return found


def by_arrival(spark: SparkSession, root: str, n: int, latest: bool = False) -> DataFrame:
    """The batches that can hold the first or last ``n`` documents by arrival, read from the table.

    Documents without an arrival time stand before all others. The commit log
    has the range of arrival times of each batch, so whole batches are ruled
    out without reading them, in whatever order they were appended.
    """
    near, far = ("first_arrival", "last_arrival") if latest else ("last_arrival", "first_arrival")
    order = Window.orderBy(F.col(near).desc_nulls_last() if latest else F.col(near).asc_nulls_first(), "batch_no")
    before = F.coalesce(F.sum("n_docs").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row per batch
    enough = committed_batches(spark, root).where("n_docs > 0").withColumn("_before", before).where(F.col("_before") < n)
    bound, old = enough.agg(F.min(near) if latest else F.max(near), F.coalesce(F.bool_or(F.col(near).isNull()), F.lit(False))).first()
    time = F.lit(bound).cast("timestamp")
    if latest:
        return read_corpus(spark, root, F.lit(True) if old else F.col(far) >= time)
    return read_corpus(spark, root, F.col(far).isNull() | F.coalesce(F.col(far) <= time, F.lit(False)))


def _overwrite(df: DataFrame, path: str) -> None:
    """Replace the partitions by ``batch_no`` that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_no").parquet(path)


def _record(df: DataFrame, path: str, first: int) -> None:
    """Write log rows of the batches from ``first`` on as one file, replacing those of an interrupted attempt."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}/from={first}")


def _list_files(spark: SparkSession, root: str, first: int, last: int, start: int) -> None:
    """Record the first position of each file of the batches ``first`` to ``last``, whose rows are in corpus order from ``start``."""
    docs = spark.read.schema(STORED_SCHEMA).parquet(f"{root}/docs").where(F.col("batch_no").between(first, last))
    sizes = docs.select("batch_no", F.col("_metadata.file_path").alias("file")).groupBy("batch_no", "file").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("batch_no", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    _record(sizes.select("file", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + start).alias("first_position"), "batch_no"),
            f"{root}/files", first)


def _commit(spark: SparkSession, root: str, batches: DataFrame, next_position: int = 0, docs: DataFrame | None = None) -> None:
    """Record ``batches`` (batch_no, batch_key), also those without documents, as committed.

    Their documents are counted in ``docs`` if given, else in the table.
    """
    first, last = batches.agg(F.min("batch_no"), F.max("batch_no")).first()
    if first is None:
        return
    if docs is None:
        docs = _written_docs(spark, root).where(F.col("batch_no").between(first, last))
    arrival = F.col("arrived_at") if "arrived_at" in docs.columns else F.lit(None).cast("timestamp")
    sizes = docs.groupBy("batch_no").agg(
        F.count("*").alias("n_docs"), F.max("position").alias("last"), F.min(arrival).alias("first_arrival"),
        F.max(arrival).alias("last_arrival"))
    _record(batches.join(sizes, "batch_no", "left").select(
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        F.greatest(F.coalesce(F.col("last") + 1, F.lit(0)), F.lit(next_position)).cast("bigint").alias("next_position"),
        "first_arrival", "last_arrival", "batch_key", F.lit(None).cast("string").alias("source"),
        F.current_timestamp().alias("committed_at"), "batch_no"), f"{root}/commits", first)


def write_batches(spark: SparkSession, root: str, docs: DataFrame, batches: DataFrame, next_position: int = 0,
                  staged: bool = False) -> None:
    """Write documents that have a ``position`` and a ``batch_no`` in one job, then commit their batches.

    ``batches`` (batch_no, batch_key) lists them all, also those without
    documents. Later batches start at ``next_position`` at least. ``staged`` says
    that ``docs`` is read from a stored table: then they are counted there, and the
    folders of all earlier batches needn't be listed.
    """
    columns = [c for c in DOCUMENT_SCHEMA.names if c in docs.columns]
    # Rebalance on the batch so each batch is written by few tasks (few files)
    # while adaptive execution splits a batch that holds many rows.
    _overwrite(docs.select(*columns, F.col("batch_no").cast("bigint")).hint("rebalance", "batch_no"), f"{root}/docs")
    _commit(spark, root, batches, next_position, docs if staged else None)


def _in_order(docs: DataFrame, *order: str) -> DataFrame:
    """Documents without positions, sorted so that their place in the files is their place in the corpus."""
    columns = [c for c in STORED_SCHEMA.names if c in docs.columns and c != "position"]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns)


def append_batch(spark: SparkSession, root: str, batch: DataFrame, order: list[str],
                 batch_key: str | None = None) -> int:
    """Create the corpus table if absent and append ``batch`` after every stored document.

    Rows take the positions after the last stored one, in ``order``; nothing is
    deduplicated. A batch without rows is committed too. Returns the new batch number.
    """
    batch_no, start = corpus_state(spark, root)
    _in_order(batch.drop("batch_no"), *order).write.mode("overwrite").parquet(f"{root}/docs/batch_no={batch_no}")
    _list_files(spark, root, batch_no, batch_no, start)
    _commit(spark, root, spark.createDataFrame([(batch_no, batch_key)], "batch_no BIGINT, batch_key STRING"), start)
    return batch_no


def append_batches(spark: SparkSession, root: str, docs: DataFrame, batch_col: str, order: list[str]) -> None:
    """Append several batches at once, in ascending ``batch_col``, each as its own corpus batch in ``order``."""
    batch_no, start = corpus_state(spark, root)
    numbered = materialize(docs.select(F.col(batch_col).alias("_key")).distinct().select(  # one row per batch
        "_key", (F.dense_rank().over(Window.orderBy("_key")) - 1 + batch_no).cast("bigint").alias("batch_no")))
    first, last = numbered.agg(F.min("batch_no"), F.max("batch_no")).first()
    if first is None:
        return
    _overwrite(_in_order(docs.join(numbered, F.col(batch_col).eqNullSafe(F.col("_key"))), "batch_no", *order), f"{root}/docs")
    _list_files(spark, root, first, last, start)
    _commit(spark, root, numbered.select("batch_no", F.col("_key").cast("string").alias("batch_key")), start)


def register_table(spark: SparkSession, root: str, path: str, key: str = "doc_id") -> None:
    """Make the Parquet table at ``path`` (``key``, ``text``) the corpus table's first batch, in ascending ``key``.

    Files whose rows are in that order, one file after the other, are only
    listed with the position of their first row. If the rows are in another
    order they have to be copied. The table at ``path`` must not change afterwards.
    """
    table = spark.read.parquet(path)
    rows = table.select(key, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("_row"))
    first = F.col("position") - F.col("_row")
    files = materialize(with_positions(rows, [key, "file", "_row"]).groupBy("file").agg(
        F.min(first).alias("first_position"), F.max(first).alias("_last"), F.count("*").alias("_n")))  # one row per file
    if not files.where("first_position != _last").isEmpty():
        append_batch(spark, root, table, [key], path)
        return
    n = files.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    _record(files.select("file", "first_position", F.lit(0).cast("bigint").alias("batch_no")), f"{root}/files", 0)
    none = F.lit(None)
    _record(spark.range(1).select(
        F.lit(n).alias("n_docs"), F.lit(n).alias("next_position"), none.cast("timestamp").alias("first_arrival"),
        none.cast("timestamp").alias("last_arrival"), F.lit(path).alias("batch_key"), F.lit(path).alias("source"),
        F.current_timestamp().alias("committed_at"), F.lit(0).cast("bigint").alias("batch_no")), f"{root}/commits", 0)


# ---------------------------------------------------------------- versioned tables

def write_version(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Write ``df`` as a new version folder below ``root`` and then list it in the manifest.

    Readers take the newest listed version, so they never see a half-written
    table; the previous version is replaced for readers the moment the
    manifest row lands.
    """
    manifest = f"{root}/manifest"
    version = 0
    if table_exists(spark, manifest):
        latest = spark.read.parquet(manifest).agg(F.max("version").alias("v")).first()["v"]
        version = 0 if latest is None else int(latest) + 1
    path = f"{root}/version={version:012d}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(version, path)], "version BIGINT, path STRING").write.mode("append").parquet(manifest)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version below ``root``, or None before the first write."""
    manifest = f"{root}/manifest"
    if not table_exists(spark, manifest):
        return None
    row = spark.read.parquet(manifest).orderBy(F.col("version").desc()).first()
    return spark.read.parquet(row["path"])


# ---------------------------------------------------------------- models

def write_model(spark: SparkSession, root: str, model: DataFrame,
                num_features: int = DEFAULT_NUM_FEATURES, hash_name: str = HASH_NAME) -> str:
    """Save a model with its feature count and hash name as the newest version below ``root``."""
    return write_version(spark, root, model.select(
        F.col("idx").cast("int"), F.col("weight").cast("double"),
        F.lit(num_features).cast("int").alias("num_features"), F.lit(hash_name).alias("hash")))


def read_model(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete model: ``(idx, weight, num_features, hash)``."""
    return read_latest(spark, root)
