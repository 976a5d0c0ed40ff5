"""Article views: selection, typing, de-duplication, profiling and the input adapter."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keytext.functions.stopwords import english_stop_words
from keytext.functions.text import SENTENCE_CUT, nonempty_content, unicode_word_tokens

ROW_KEY = "_row"

# Words that one task takes apart into rows at most, longer single texts aside; a word of a
# text counts as eight letters.
WORDS_PER_PARTITION = 1_000_000
LETTERS_PER_WORD = 8


def select_articles(df: DataFrame) -> DataFrame:
    """Articles a keyword job can use: content present and not ''; white space stays."""
    return df.where(nonempty_content("content")).select("id", "words", "title", "content")


def with_row_key(df: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Tag every row with a unique 64-bit key so repeated rows and ids stay apart.

    The key comes from the partition index and position, so a deterministic input
    (a file scan) gets the same keys whenever a task is recomputed.
    """
    return df.withColumn(key, F.monotonically_increasing_id())


def keyword_corpus(articles: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Usable articles with a row key and ``words`` null replaced by an empty list."""
    cols = ["id", "title", "content", *extra]
    return with_row_key(
        articles.where(nonempty_content("content")).select(
            *cols, F.coalesce(F.col("words"), F.array().cast("array<string>")).alias("words")
        )
    )


def by_row(df: DataFrame, key: str = ROW_KEY, text_col: str = "words") -> DataFrame:
    """Hash-partition rows on their row key, once per job.

    Every per-row operator (term counts, RAKE, rankings, the title join) is keyed by
    the row key first, so after this one exchange none of them shuffles again, and
    every branch of a job that starts from the same partitioned corpus reuses the
    same shuffle output instead of scanning the table again.

    ``text_col``, a text or a word list, is what those operators take apart. The number of
    partitions follows its length over all rows, so a task's memory doesn't grow with the table.
    """
    is_list = isinstance(df.schema[text_col].dataType, ArrayType)
    words = F.array_size(text_col) if is_list else F.length(text_col) / LETTERS_PER_WORD
    total = df.agg(F.sum(words)).first()[0] or 0
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, math.ceil(total / WORDS_PER_PARTITION)), key)


# Microsecond timestamps in row fingerprints, so rows apart by a microsecond differ.
_FINGERPRINT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_fingerprint(cols: list[str]) -> Column:
    """SHA-256 of the null-aware JSON of the given columns."""
    return F.sha2(F.to_json(F.struct(*cols), _FINGERPRINT_JSON), 256)


def dedup_articles(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column (null equals null, lists by order).

    One scan and one shuffle; copies within a partition are merged before it.
    """
    return df.distinct()


def dedup_corpus_lines(lines: DataFrame) -> DataFrame:
    """Keep the first arrival (smallest line_id) of each (shard, line) pair.

    One scan and one shuffle; copies within a partition are merged before it.
    """
    others = [c for c in lines.columns if c not in ("shard", "line", "line_id")]
    first = [F.min_by(c, "line_id").alias(c) for c in others]
    return lines.groupBy("shard", "line").agg(F.min("line_id").alias("line_id"), *first).select(*lines.columns)


def conflicting_article_ids(df: DataFrame) -> DataFrame:
    """Ids that occur with two or more distinct (title, content) versions.

    Versions are compared by a SHA-256 fingerprint of the null-aware JSON of the pair,
    so the shuffle carries 32 bytes per row instead of the text.
    """
    version = row_fingerprint(["title", "content"])
    per_version = df.where(F.col("id").isNotNull()).groupBy("id", version.alias("_v")).agg(F.count("*").alias("_n"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_versions"))
        .where(F.col("n_versions") >= 2)
        .select("id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))
    )


def shard_profile(df: DataFrame) -> DataFrame:
    """Per shard: rows, usable rows, tokens, distinct terms and null ids."""
    counts = df.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        F.sum(nonempty_content("content").cast("long")).alias("n_usable"),
        F.sum(F.coalesce(F.array_size("words"), F.lit(0))).cast("bigint").alias("n_tokens"),
        F.sum(F.col("id").isNull().cast("long")).alias("n_null_ids"),
    )
    terms = (
        df.select("shard", F.explode("words").alias("term"))
        .groupBy("shard", "term")
        .agg(F.lit(1).alias("_one"))
        .groupBy("shard")
        .agg(F.count("*").alias("n_terms"))
    )
    return counts.join(terms, "shard", "left").select(
        "shard",
        F.col("n_rows").cast("bigint"),
        F.coalesce(F.col("n_usable"), F.lit(0)).cast("bigint").alias("n_usable"),
        F.col("n_tokens"),
        F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"),
        F.col("n_null_ids").cast("bigint"),
    )


def article_sentences(df: DataFrame, content_col: str = "content", keep: Iterable[str] = ("shard", "id")) -> DataFrame:
    """One row per sentence, numbered from 0 in list order; empty sentences kept."""
    return df.where(F.col(content_col).isNotNull()).select(
        *keep, F.posexplode(content_col).alias("pos", "sentence")
    )


def remove_stopwords(
    df: DataFrame, stop_words: list[str] | None = None, col: str = "words", case_sensitive: bool = False
) -> DataFrame:
    """Drop stop-word tokens from an array column, keeping order, repeats and case.

    With no list, Spark's built-in English list is used. Matching ignores case
    unless ``case_sensitive``. Null lists stay null.
    """
    words = english_stop_words() if stop_words is None else list(stop_words)
    if case_sensitive:
        keep = lambda w: ~w.isin(words)
    else:
        lowered = sorted({w.lower() for w in words})
        keep = lambda w: ~F.lower(w).isin(lowered)
    return df.withColumn(col, F.filter(F.col(col), keep))


def attach_titles(df: DataFrame, titles: DataFrame, on: list[str] | str = "id") -> DataFrame:
    """Inner equi-join to titles: null keys drop and repeated keys multiply."""
    return df.join(titles, on, "inner")


def prepare_articles(parsed: DataFrame) -> DataFrame:
    """Derive the keyword and sentence views from parsed raw lines.

    ``words``: maximal runs of Unicode letters and digits of the lower-cased content.
    ``sentence_list``: the lower-cased content cut at runs of ``. ! ?`` before white
    space or the end and at runs of newlines, each piece tokenised like ``words``,
    pieces without tokens dropped. Rows without usable content are left out.
    """
    lowered = F.lower(F.col("content"))
    pieces = F.split(lowered, SENTENCE_CUT, -1)
    sentences = F.filter(F.transform(pieces, lambda p: unicode_word_tokens(p)), lambda s: F.size(s) > 0)
    return parsed.where(nonempty_content("content")).select(
        *parsed.columns,
        unicode_word_tokens(lowered).alias("words"),
        sentences.alias("sentence_list"),
    )
