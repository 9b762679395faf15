"""What mail users see of the relevance models: a digest of each day, and folders to file mail in.

Messages are keyed by ``(mailbox_id, uid)`` and count once however often they
were fetched; their earliest fetch is the one that is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES, materialize
from termlens.functions.features import token_buckets
from termlens.functions.text import tokens
from termlens.functions.times import utc_day
from termlens.operators.model import score_documents
from termlens.plans.upsert import KEY, dedupe_documents
from termlens.sources.mail import with_subject


def daily_digest(mail: DataFrame, model: DataFrame, k: int = 5, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(mailbox_id, day, rank, uid, subject, mean_score)``: the ``k`` best messages of each mailbox and day.

    A message's score is the mean weight of its tokens in ``model``, to six
    decimals; of equal ones the smaller uid comes first. Messages without
    tokens are left out. The day is that of receipt, or of the first fetch
    where the server gave no time.

    Subjects are read where the mail is scanned, so raw messages aren't shuffled for them.
    """
    docs = materialize(dedupe_documents(mail))
    scores = score_documents(docs, model, "first_fetch_id", num_features=num_features).where("n_tokens > 0").select(
        "first_fetch_id", F.round("mean_score", 6).alias("mean_score"))
    scored = docs.select(*KEY, "first_fetch_id", utc_day(F.coalesce("internal_date", "fetched_at")).alias("day")).join(scores, "first_fetch_id")
    order = Window.partitionBy("mailbox_id", "day").orderBy(F.desc("mean_score"), "uid")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    subjects = with_subject(mail.select(F.col("fetch_id").alias("first_fetch_id"), "raw"))
    return best.join(subjects, "first_fetch_id").select("mailbox_id", "day", "rank", "uid", "subject", "mean_score")


def filing_suggestions(fetches: DataFrame, models: DataFrame, folders: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(mailbox_id, uid, suggested_mailbox_id, similarity)`` for every message in a listed inbox.

    ``fetches`` are decoded ones (mailbox_id, uid, fetched_at, fetch_id, reason,
    text) and ``models`` the mailboxes' own relevance vectors (mailbox_id, idx,
    weight). Suggested is the other mailbox of the same account whose vector has
    the largest cosine with the message's token counts, to six decimals; of
    equal ones the smallest id. Both columns are NULL where no cosine is above 0.
    """
    listed = folders.select("mailbox_id", "account", (F.upper("folder") == "INBOX").alias("inbox"))
    # The registry of listed mailboxes has a fixed size.
    received = fetches.join(F.broadcast(listed.where("inbox")), "mailbox_id")
    first = F.min_by(F.struct("fetch_id", "account", "reason", "text"), F.struct("fetched_at", "fetch_id"))
    messages = materialize(received.groupBy(*KEY).agg(first.alias("first")).select(*KEY, "first.*").where("reason IS NULL").drop("reason"))

    counts = (messages.select("fetch_id", "mailbox_id", "account", F.explode(token_buckets(tokens("text"), num_features)).alias("idx"))
              .groupBy("fetch_id", "mailbox_id", "account", "idx").agg(F.count(F.lit(1)).alias("tf")))
    norm = lambda c: F.sqrt(F.sum(F.col(c).cast("double") * F.col(c)))
    sizes = models.groupBy("mailbox_id").agg(norm("weight").alias("size")).where("size > 0").join(listed, "mailbox_id")
    weights = models.join(F.broadcast(sizes), "mailbox_id").where("weight != 0").select(
        F.col("mailbox_id").alias("other"), "account", "idx", (F.col("weight") / F.col("size")).alias("share"))
    products = (counts.join(weights, ["account", "idx"]).where(F.col("other") != F.col("mailbox_id"))
                .groupBy("fetch_id", "other").agg(F.sum(F.col("tf") * F.col("share")).alias("product")))
    best = (products.join(counts.groupBy("fetch_id").agg(norm("tf").alias("length")), "fetch_id")
            .select("fetch_id", F.struct(F.round(F.col("product") / F.col("length"), 6).alias("similarity"), (-F.col("other")).alias("other")).alias("found"))
            .where("found.similarity > 0").groupBy("fetch_id").agg(F.max("found").alias("found")))
    return messages.select(*KEY, "fetch_id").join(best, "fetch_id", "left").select(
        *KEY, (-F.col("found.other")).alias("suggested_mailbox_id"), F.col("found.similarity").alias("similarity"))
