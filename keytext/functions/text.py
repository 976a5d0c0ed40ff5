"""Text and numeric column expressions.

Every helper returns a Spark ``Column`` built from built-in functions, so it stays
inside whole-stage code generation and can be used inside higher-order lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020, the set Java's String.trim removes.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Maximal runs of Unicode letters and digits, the tokens of the prepared views.
WORD_TOKEN = r"[\p{L}\p{N}]+"

# Sentence cuts of the prepared sentence view: a run of . ! ? before white space or
# the end of the text, or a run of newlines.
SENTENCE_CUT = r"(?U)[.!?]+(?=\s|$)|\n+"


def java_trim(col: Column) -> Column:
    """Remove characters up to U+0020 at both ends; inner spacing is kept."""
    return F.regexp_replace(col, _JAVA_TRIM, "")


def nonempty_content(col: str | Column = "content") -> Column:
    """True when content is present and not the empty string (white space passes)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def sig_round(col: Column, digits: int = 10) -> Column:
    """Round a double to ``digits`` significant digits, half to even.

    Used as the comparison key wherever scores are ranked, so that values that
    differ only by summation order compare equal. Zero, NaN, infinities and values
    too small to scale safely are returned unchanged.
    """
    x = col.cast("double")
    expo = F.floor(F.log10(F.abs(x))) - F.lit(digits - 1)
    up = F.pow(F.lit(10.0), -expo)
    down = F.pow(F.lit(10.0), expo)
    scaled = F.when(expo < 0, F.rint(x * up) / up).otherwise(F.rint(x / down) * down)
    safe = (x != 0) & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))) & (F.abs(x) > F.lit(1e-290))
    return F.when(safe, scaled).otherwise(x)


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def unicode_word_tokens(text: Column) -> Column:
    """All maximal runs of Unicode letters and digits, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(WORD_TOKEN), 0)


def split_spaces(line: Column) -> Column:
    """Split at U+0020 only and drop the empty tokens of leading or doubled spaces."""
    return F.filter(F.split(line, " "), lambda t: t != F.lit(""))
