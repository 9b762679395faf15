"""termlens: find the terms that characterise a stream of mail, on Spark.

Raw messages are decoded, their bodies cleaned into one corpus line each and
appended to a corpus table. Hashed term counts over that corpus give inverse
document frequencies, and the weighted counts of a window of documents are
summed into a relevance vector against which any table of terms can be scored.

Every step is a DataFrame transformation: column functions live in
``termlens.functions``, table-level operators in ``termlens.operators``,
readers and writers in ``termlens.sources``, multi-step jobs in
``termlens.plans`` and the Structured Streaming jobs in ``termlens.streaming``.
"""

from termlens.config import DEFAULT_NUM_FEATURES, DEFAULT_WINDOW_SIZE, HASH_NAME

__all__ = ["DEFAULT_NUM_FEATURES", "DEFAULT_WINDOW_SIZE", "HASH_NAME"]
