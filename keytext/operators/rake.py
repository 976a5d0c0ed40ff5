"""RAKE key phrases (Rose et al., 2010) as corpus operators.

Each input row is scored on its own. Candidate counting, word scores (windows over
``(key, word)``), phrase sums and the final ranking are all keyed by the row key
first, so on rows hash-partitioned by that key (``articles.by_row``) none of them
shuffles; ``rake_keyphrases`` partitions its input itself unless told it already is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytext.functions.stopwords import stop_word_pattern
from keytext.functions.text import java_trim, utc_day
from keytext.operators.articles import ROW_KEY, by_row
from keytext.operators.terms import rank_within

# Clause delimiters: . ! ? , ; : tab backslash " ( ) ' U+2019 U+2013, or a hyphen
# with white space on both sides. Newlines do not cut.
CLAUSE_DELIMITERS = "[.!?,;:\\t\\\\\"()'’–]|\\s-\\s"

# A phrase's words: maximal runs of ASCII letters, digits, _ + - and /.
PHRASE_WORD = "[A-Za-z0-9_+/-]+"
ALL_DIGITS = "^[0-9]+$"


def phrase_occurrences(text: Column, stop_pattern: str | None) -> Column:
    """Array of the phrase occurrences of a text, in order, repeats kept."""
    clauses = F.split(text, CLAUSE_DELIMITERS, -1)
    if stop_pattern is None:
        pieces = F.transform(clauses, lambda c: F.lower(c))
    else:
        pieces = F.flatten(F.transform(clauses, lambda c: F.split(F.lower(c), stop_pattern, -1)))
    return F.filter(F.transform(pieces, java_trim), lambda p: p != F.lit(""))


def phrase_words(phrase: Column) -> Column:
    """The words of a phrase: runs of ``[A-Za-z0-9_+/-]``, all-digit runs left out."""
    runs = F.regexp_extract_all(phrase, F.lit(PHRASE_WORD), 0)
    return F.filter(runs, lambda w: ~w.rlike(ALL_DIGITS))


def rake_candidates(
    df: DataFrame, stop_words: Iterable[str], text_col: str = "content", key: str = ROW_KEY, keep: Iterable[str] = ("id",)
) -> DataFrame:
    """``(key, *keep, phrase, occurrences, words)``: one row per row and distinct phrase."""
    keep = list(keep)
    pattern = stop_word_pattern(stop_words)
    occ = df.select(key, *keep, F.explode(phrase_occurrences(F.col(text_col), pattern)).alias("phrase"))
    return (
        occ.groupBy(key, *keep, "phrase")
        .agg(F.count("*").cast("bigint").alias("occurrences"))
        .withColumn("words", phrase_words(F.col("phrase")))
    )


def _word_rows(candidates: DataFrame, key: str, keep: list[str]) -> DataFrame:
    n = F.size("words")
    return candidates.select(
        key, *keep, "phrase", "occurrences", n.alias("_n"), F.explode_outer("words").alias("word")
    )


def rake_word_scores(candidates: DataFrame, key: str = ROW_KEY, keep: Iterable[str] = ("id",)) -> DataFrame:
    """``(key, *keep, word, freq, degree, score)`` with score = degree / freq per row.

    freq counts a word's occurrences over every phrase occurrence; degree sums the
    word count of the containing phrase over those occurrences.
    """
    keep = list(keep)
    rows = _word_rows(candidates, key, keep).where(F.col("word").isNotNull())
    return (
        rows.groupBy(key, *keep, "word")
        .agg(
            F.sum("occurrences").cast("bigint").alias("freq"),
            F.sum(F.col("occurrences") * F.col("_n")).cast("bigint").alias("degree"),
        )
        .withColumn("score", F.col("degree") / F.col("freq"))
    )


def rake_phrase_scores(candidates: DataFrame, key: str = ROW_KEY, keep: Iterable[str] = ("id",)) -> DataFrame:
    """``(key, *keep, phrase, score)``: the sum of the phrase's word scores, 0 without words."""
    keep = list(keep)
    rows = _word_rows(candidates, key, keep)
    per_word = Window.partitionBy(key, "word")
    freq = F.sum("occurrences").over(per_word)
    degree = F.sum(F.col("occurrences") * F.col("_n")).over(per_word)
    scored = rows.withColumn("_ws", F.when(F.col("word").isNull(), F.lit(0.0)).otherwise(degree / freq))
    return scored.groupBy(key, *keep, "phrase").agg(F.sum("_ws").alias("score"))


def rake_keyphrases(
    df: DataFrame,
    stop_words: Iterable[str],
    k: int | None = None,
    text_col: str = "content",
    key: str = ROW_KEY,
    keep: Iterable[str] = ("id",),
    partitioned: bool = False,
) -> DataFrame:
    """Whole RAKE ranking: ``(key, *keep, rank, phrase, score)``, rank from 1.

    Ranked by score descending at 10 significant digits, ties by phrase ascending;
    ``k`` keeps only the best k phrases of each row. ``partitioned`` says the rows
    are already hash-partitioned by ``key``.
    """
    keep = list(keep)
    rows = df.select(key, *keep, text_col)
    if not partitioned:
        rows = by_row(rows, key, text_col)
    cands = rake_candidates(rows, stop_words, text_col=text_col, key=key, keep=keep)
    scores = rake_phrase_scores(cands, key=key, keep=keep)
    ranked = rank_within(scores, [key], "score", "phrase", k)
    return ranked.select(key, *keep, F.col("rank").cast("int"), "phrase", "score")


def corpus_key_phrases(top: DataFrame, n: int = 100) -> DataFrame:
    """Phrases in the most rows' top lists, counted by distinct non-null id."""
    per_phrase = (
        top.where(F.col("id").isNotNull())
        .select("phrase", "id")
        .distinct()
        .groupBy("phrase")
        .agg(F.count("*").cast("bigint").alias("n_articles"))
    )
    order = [F.col("n_articles").desc(), F.col("phrase").asc()]
    best = per_phrase.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "phrase", "n_articles")


def daily_top_phrases(top: DataFrame, k: int = 20) -> DataFrame:
    """Per UTC publication day, the ``k`` phrases in the most rows' top lists.

    ``top`` holds ranked phrases with each row's ``published_at``; a row counts once
    per phrase, repeated rows each count.
    """
    per_day = (
        top.where(F.col("published_at").isNotNull())
        .groupBy(utc_day(F.col("published_at")).alias("day"), "phrase")
        .agg(F.count("*").cast("bigint").alias("n_articles"))
    )
    w = Window.partitionBy("day").orderBy(F.col("n_articles").desc(), F.col("phrase").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "phrase", "n_articles")
    )
