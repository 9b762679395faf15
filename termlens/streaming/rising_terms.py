"""A stream that shows the terms which suddenly occur in far more mail than in the weeks before.

Every micro-batch stores what it changes: the earliest fetch so far of each
message, and by how much the number of messages with a term rises or falls in
each week. A message fetched again changes nothing, unless the new fetch is the
earlier one; then it takes the other's place. So the sums of all changes don't
depend on how the stream was split or in which order mail arrived. Only weeks
that a change can affect are ranked anew and published.

All of this is keyed by the micro-batch's number. A micro-batch replayed after a
failure replaces its own earlier output, so a folder belongs to one checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.config import materialize
from termlens.functions.text import tokens
from termlens.functions.times import utc_day
from termlens.plans.ingest import decode_fetches
from termlens.plans.upsert import KEY
from termlens.sources import corpus as corpus_io
from termlens.streaming.mail_stream import _reader, _trigger

#: Weeks that a week is compared with.
WEEKS_BEFORE = 4
#: Stands for all messages of a week; real terms are longer.
ALL = ""

_FETCH = "STRUCT<fetched_at: TIMESTAMP, fetch_id: BIGINT, week: DATE, terms: ARRAY<STRING>>"
MESSAGES = f"mailbox_id BIGINT, uid BIGINT, kept {_FETCH}, batch_no BIGINT"
COUNTS = "week DATE, term STRING, n BIGINT, batch_no BIGINT"


def rising_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(week, rank, term, n_messages, score)``: the ``k`` terms that rise most in each week.

    ``counts`` has the messages of each term and week, in one row or in several
    to be summed, and those of all messages as term ``ALL``. Expected is the
    term's share of the messages of the four weeks before; the score is the
    excess over it, divided by the root of the expected number plus one. Only
    scores above 0 count, ties go by term, and weeks that follow four weeks
    without mail have no rows.
    """
    later = counts.select(F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))).alias("ago"), "week", "term", "n")
    summed = later.groupBy(F.date_add("week", F.col("ago") * 7).alias("week"), "term").agg(
        F.sum(F.when(F.col("ago") == 0, F.col("n")).otherwise(0)).alias("n_messages"),
        F.sum(F.when(F.col("ago") > 0, F.col("n")).otherwise(0)).alias("n_before")).where("n_messages > 0")
    weeks = summed.where(F.col("term") == ALL).where("n_before > 0").select("week", F.col("n_messages").alias("size"), F.col("n_before").alias("size_before"))
    expected = F.col("size") * F.col("n_before") / F.col("size_before")
    scored = (summed.where(F.col("term") != ALL).join(F.broadcast(weeks), "week")  # one row a week
              .withColumn("score", F.round((F.col("n_messages") - expected) / F.sqrt(expected + 1), 6)).where("score > 0"))
    order = Window.partitionBy("week").orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("week", "rank", "term", "n_messages", "score")


def store_changes(spark: SparkSession, root: str, batch: DataFrame, batch_no: int) -> None:
    """Store the messages that a micro-batch of fetches adds or changes, and what this changes in the counts."""
    week = F.to_date(F.date_trunc("week", utc_day(F.coalesce("internal_date", "fetched_at"))))
    terms = F.when(F.col("reason").isNull(), F.array_distinct(tokens("text")))
    fetch = F.struct(F.col("fetched_at").cast("timestamp").alias("fetched_at"), "fetch_id", week.alias("week"), terms.alias("terms")).cast(_FETCH)
    earliest = lambda c: F.min_by(c, F.struct(F.col(f"{c}.fetched_at"), F.col(f"{c}.fetch_id")))
    new = decode_fetches(batch).select(*KEY, fetch.alias("kept")).groupBy(*KEY).agg(earliest("kept").alias("kept"))
    stored = corpus_io.stored_table(spark, f"{root}/messages", MESSAGES).where(F.col("batch_no") < batch_no)
    old = stored.select(*KEY, F.col("kept").alias("old")).groupBy(*KEY).agg(earliest("old").alias("old"))
    when = lambda c: F.struct(F.col(f"{c}.fetched_at"), F.col(f"{c}.fetch_id"))
    changed = materialize(new.join(old, KEY, "left").where(F.col("old").isNull() | (when("kept") < when("old"))))
    changed.select(*KEY, "kept").write.mode("overwrite").parquet(f"{root}/messages/batch_no={batch_no}")

    sides = changed.select(F.explode(F.array(*(F.struct(F.lit(n).alias("n"), F.col(c).alias("fetch")) for c, n in (("kept", 1), ("old", -1))))).alias("side"))
    counts = (sides.select("side.n", "side.fetch.week", F.explode(F.array_append("side.fetch.terms", F.lit(ALL))).alias("term"))
              .groupBy("week", "term").agg(F.sum("n").alias("n")).where("n != 0"))
    counts.write.mode("overwrite").partitionBy("week").parquet(f"{root}/term_counts/batch_no={batch_no}")


def publish(spark: SparkSession, root: str, batch_no: int, k: int = 10) -> None:
    """Rank the weeks that a micro-batch affects anew, and publish them with the others as the newest version."""
    counts = corpus_io.stored_table(spark, f"{root}/term_counts", COUNTS)
    changed = [r.week for r in counts.where(F.col("batch_no") == batch_no).select("week").distinct().collect()]
    affected = sorted({w + timedelta(weeks=i) for w in changed for i in range(WEEKS_BEFORE + 1)})
    needed = sorted({w - timedelta(weeks=i) for w in affected for i in range(WEEKS_BEFORE + 1)})
    found = rising_terms(counts.where(F.col("week").isin(needed)), k).where(F.col("week").isin(affected))
    before = corpus_io.read_latest(spark, f"{root}/rising")
    if before is not None:
        found = found.unionByName(before.where(~F.col("week").isin(affected)))
    corpus_io.write_version(spark, f"{root}/rising", found)


def start_rising_terms_stream(spark: SparkSession, source: str, schema, root: str, checkpoint: str, trigger: str | None = None,
                              max_files: int | None = None, k: int = 10):
    """Start the stream over fetched mail; the newest version below ``root``/rising is its result so far."""
    def each(batch: DataFrame, epoch_id: int) -> None:
        store_changes(batch.sparkSession, root, batch, epoch_id)
        publish(batch.sparkSession, root, epoch_id, k)

    writer = _reader(spark, source, schema, max_files).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
