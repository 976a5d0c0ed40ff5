"""Stop lists loaded from a table or a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.functions.text import java_trim

# A stop list is a fixed-size resource; anything larger is not a stop list.
MAX_STOP_WORDS = 100_000


def stop_word_list(entries: DataFrame, col: str = "entry") -> DataFrame:
    """Distinct stop words of a list: entries trimmed, blank and ``#`` lines dropped.

    Case and inner characters (apostrophes, dots, ``+``) are kept exactly.
    """
    word = java_trim(F.col(col))
    return (
        entries.select(word.alias("word"))
        .where((F.col("word") != "") & ~F.col("word").startswith("#"))
        .distinct()
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Load a stop-list text file, one entry per line, as ``word`` rows."""
    return stop_word_list(spark.read.option("lineSep", "\n").text(path), col="value")


def collect_stop_words(words: DataFrame, col: str = "word") -> list[str]:
    """Bring a stop list to the driver to build one pattern, with its size checked."""
    rows = words.select(col).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list has more than {MAX_STOP_WORDS} entries")
    return sorted(r[0] for r in rows if r[0] is not None)
