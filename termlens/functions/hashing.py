"""The bucket of a term: Java's ``String.hashCode`` modulo the feature count.

``h = sum(c_i * 31^(n-1-i))`` over the UTF-16 code units ``c_i`` of the term,
taken modulo 2^32 and read as a signed 32-bit integer; the bucket is the
non-negative remainder of ``h`` modulo ``num_features``. Spark's own hashes
(``hash``, ``xxhash64``, ``ml.feature.HashingTF``) are different functions, so
the fold is written as a Spark higher-order function over the term's
characters. Supplementary characters (above U+FFFF) count as their two
surrogate units, as in Java.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termlens.config import DEFAULT_NUM_FEATURES

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _is_power_of_two(n: int) -> bool:
    return n > 0 and (n & (n - 1)) == 0


def _high_surrogate(cp: Column) -> Column:
    return F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)


def _low_surrogate(cp: Column) -> Column:
    return F.lit(0xDC00) + (cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF))


def term_bucket(term: Column | str, num_features: int = DEFAULT_NUM_FEATURES) -> Column:
    """Bucket index (INT) of a term; NULL for a NULL term, 0 for the empty term."""
    term = F.col(term) if isinstance(term, str) else term
    chars = F.split(term, "", -1)
    if _is_power_of_two(num_features) and num_features <= (1 << 20):
        # For a power of two dividing 2^32 the bucket is the low bits of the
        # unsigned hash, so the fold can stay reduced and inside INT.
        mask = F.lit(num_features - 1)

        def step(h, c):
            cp = F.ascii(c)
            return F.when(
                cp > 0xFFFF,
                (h * 961 + _high_surrogate(cp) * 31 + _low_surrogate(cp)).bitwiseAND(mask),
            ).otherwise((h * 31 + cp).bitwiseAND(mask))

        bucket = F.aggregate(chars, F.lit(0), step)
    else:
        # General feature counts: fold the full 32-bit hash in BIGINT, make it
        # signed, then take the non-negative remainder.
        def step(h, c):
            cp = F.ascii(c).cast("bigint")
            return F.when(
                cp > 0xFFFF,
                (h * 961 + _high_surrogate(cp) * 31 + _low_surrogate(cp)) % F.lit(_TWO_32),
            ).otherwise((h * 31 + cp) % F.lit(_TWO_32))

        unsigned = F.aggregate(chars, F.lit(0).cast("bigint"), step)
        signed = F.when(unsigned >= _TWO_31, unsigned - F.lit(_TWO_32)).otherwise(unsigned)
        bucket = F.pmod(signed, F.lit(num_features))
    return F.when(term.isNull(), F.lit(None)).otherwise(bucket.cast("int"))


def java_string_hash(term: Column | str) -> Column:
    """Java ``String.hashCode`` of a term as a signed INT."""
    term = F.col(term) if isinstance(term, str) else term
    chars = F.split(term, "", -1)

    def step(h, c):
        cp = F.ascii(c).cast("bigint")
        return F.when(
            cp > 0xFFFF,
            (h * 961 + _high_surrogate(cp) * 31 + _low_surrogate(cp)) % F.lit(_TWO_32),
        ).otherwise((h * 31 + cp) % F.lit(_TWO_32))

    unsigned = F.aggregate(chars, F.lit(0).cast("bigint"), step)
    signed = F.when(unsigned >= _TWO_31, unsigned - F.lit(_TWO_32)).otherwise(unsigned)
    return F.when(term.isNull(), F.lit(None)).otherwise(signed.cast("int"))
