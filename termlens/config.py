"""Defaults shared by every job, and helpers to find scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Size of the hashed feature space: terms fall into 2^20 buckets.
DEFAULT_NUM_FEATURES = 1 << 20
# Number of documents summed into the relevance vector.
DEFAULT_WINDOW_SIZE = 500
# Tokens must be longer than this many characters.
MIN_TOKEN_CHARS = 2
# Name stored with every saved model: the bucket of a term is its Java
# String.hashCode taken modulo the number of features.
HASH_NAME = "java_string_hash"
# Probe terms of the original run report, taken exactly as written.
REPORT_PROBES = ["spark", "the", "thisShouldntHaveAScore"]
# Micro-batch interval of the refreshing stream.
REFRESH_INTERVAL = "10 seconds"

# Small tables that may be broadcast without looking at them: their size is
# bounded by a parameter, not by the data.
MAX_BROADCAST_KEYS = 1 << 22


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (corpus tables, checkpoints,
    staged models) put them under this folder, which every executor can
    reach. It must be set by whoever creates the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once with a reliable checkpoint in the shared folder and read it from there.

    Used where one expensive input (such as decoded mail) feeds several
    branches of a plan, which would otherwise each recompute it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
