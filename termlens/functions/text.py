"""Column functions that clean message bodies and tokenise corpus lines.

All of them are built-in Spark expressions, so they run inside the JVM with
no Python in the hot path. Lambdas passed to ``filter``/``transform`` are
Spark higher-order functions, not Python callbacks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termlens.config import MIN_TOKEN_CHARS

# Java's String.trim skips every character up to U+0020; lines are tested
# after skipping exactly those.
LEADING_CONTROL = r"^[\x00-\x20]*"
# Prefixes that mark a line to drop: quoted replies, markup, attributions.
QUOTE_PREFIX = ">"
MARKUP_PREFIX = "<"
ATTRIBUTION_PREFIX = "On"
DROP_PREFIXES = (QUOTE_PREFIX, MARKUP_PREFIX, ATTRIBUTION_PREFIX)
# Characters kept by the cleaner; everything else becomes one space.
NON_ALNUM = "[^a-zA-Z0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(body: Column | str) -> Column:
    """Split on LF, dropping trailing empty lines (Java ``String.split``).

    A body made only of LFs has no lines; empty lines elsewhere stay and a CR
    before an LF remains part of its line.
    """
    body = _col(body)
    trimmed = F.regexp_replace(body, r"\n+\z", "")
    return F.when(body.isNull(), F.lit(None)).when(
        trimmed == "", F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, "\n", -1))


def starts_after_control(line: Column | str, prefix: str) -> Column:
    """True when ``line`` starts with ``prefix`` once leading U+0000-U+0020 are skipped."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in prefix)
    return _col(line).rlike(LEADING_CONTROL + escaped)


def is_quoted_line(line: Column | str) -> Column:
    return starts_after_control(line, QUOTE_PREFIX)


def is_markup_line(line: Column | str) -> Column:
    return starts_after_control(line, MARKUP_PREFIX)


def is_attribution_line(line: Column | str) -> Column:
    return starts_after_control(line, ATTRIBUTION_PREFIX)


def is_dropped_line(line: Column | str, drop_prefixes=DROP_PREFIXES) -> Column:
    """A line that the cleaner removes: one of ``drop_prefixes`` after leading control characters."""
    cond = None
    for p in drop_prefixes:
        c = starts_after_control(line, p)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def kept_lines(lines: Column | str, drop_prefixes=DROP_PREFIXES) -> Column:
    """The lines of an array that survive quote, markup and attribution filtering."""
    return F.filter(_col(lines), lambda ln: ~is_dropped_line(ln, drop_prefixes))


def strip_final_form_feed(line: Column | str) -> Column:
    """Remove one form feed at the end of a line (Scala ``stripLineEnd`` after an LF split)."""
    return F.regexp_replace(_col(line), r"\x0C\z", "")


def flatten_lines(lines: Column | str) -> Column:
    """Join lines with one space after stripping each line's final form feed."""
    return F.array_join(F.transform(_col(lines), strip_final_form_feed), " ")


def replace_non_alnum(text: Column | str, pattern: str = NON_ALNUM) -> Column:
    """Replace each character (code point) outside ASCII letters and digits by one space."""
    return F.regexp_replace(_col(text), pattern, " ")


def clean_body(body: Column | str, empty_placeholder: str = "") -> Column:
    """One corpus line for a message body: split, filter lines, flatten, keep letters and digits.

    When no line survives the result is ``empty_placeholder``; the value
    ``"null"`` reproduces the historical corpus, which stored that word.
    """
    lines = kept_lines(split_lines(body))
    return F.when(F.size(lines) == 0, F.lit(empty_placeholder)).otherwise(
        replace_non_alnum(flatten_lines(lines))
    )


def surviving_line_count(body: Column | str) -> Column:
    return F.size(kept_lines(split_lines(body))).cast("int")


def lowercase(text: Column | str) -> Column:
    """Lowercase a document character by character; NULL text is the empty document.

    The capital sigma is replaced first: its small letter would otherwise
    depend on its place in the word.
    """
    return F.lower(F.replace(F.coalesce(_col(text), F.lit("")), F.lit("\u03a3"), F.lit("\u03c3")))


def split_spaces(text: Column | str) -> Column:
    """Split at U+0020 only, keeping empty pieces; tabs and other white space stay in pieces."""
    return F.split(_col(text), " ", -1)


def tokens(text: Column | str, min_chars: int = MIN_TOKEN_CHARS) -> Column:
    """The tokens of a corpus line: lowercase, split on spaces, keep pieces longer than ``min_chars``."""
    return F.filter(split_spaces(lowercase(text)), lambda t: F.length(t) > min_chars)


def strip_control(text: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (Java ``String.trim``)."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def fold_term(term: Column | str) -> Column:
    """Fold a search term the way documents are tokenised: lowercase, trimmed."""
    term = _col(term)
    return F.when(term.isNull(), F.lit(None)).otherwise(strip_control(lowercase(term)))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points, 0 for NULL."""
    return F.coalesce(F.length(_col(text)), F.lit(0)).cast("bigint")
