"""Term statistics: raw word counts, vocabulary, TF-IDF and keyword rankings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytext.functions.text import sig_round, split_spaces, utc_day
from keytext.operators.articles import ROW_KEY

# Spark's CountVectorizer default vocabulary cap.
DEFAULT_VOCAB_SIZE = 1 << 18


# ---------------------------------------------------------------- raw word counts


def raw_tokens(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Tokens of raw lines split at U+0020 only, empty tokens dropped."""
    return lines.select(*keep, F.explode(split_spaces(F.col("line"))).alias("word"))


def word_count(lines: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """``(*by, word, count)``: occurrences of each raw token (map-side combined)."""
    by = list(by)
    return raw_tokens(lines, by).groupBy(*by, "word").agg(F.count("*").cast("bigint").alias("count"))


def merge_word_counts(*counts: DataFrame) -> DataFrame:
    """Union partial ``(word, count)`` tables and sum them per word."""
    merged = counts[0].select("word", "count")
    for c in counts[1:]:
        merged = merged.unionByName(c.select("word", "count"))
    return merged.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens ranked from 1, ties by token ascending."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


# ---------------------------------------------------------------- vocabulary and TF-IDF


def term_frequencies(corpus: DataFrame, keep: Iterable[str] = ("id",), key: str = ROW_KEY) -> DataFrame:
    """``(key, *keep, term, tf)``: occurrences of every token of every corpus row.

    Each corpus row also gives one row with a null term and ``tf`` 1. Joins on terms drop
    these marks; they count the corpus rows without reading the articles again. Null
    tokens are no terms.

    On a corpus partitioned by its row key (``by_row``) the per-row aggregation and
    every later per-row window run without another shuffle.
    """
    keep = list(keep)
    marked = F.array_append(F.array_compact("words"), F.lit(None).cast("string"))
    return (
        corpus.select(key, *keep, F.explode(marked).alias("term"))
        .groupBy(key, *keep, "term")
        .agg(F.count("*").cast("bigint").alias("tf"))
    )


def corpus_rows(tf: DataFrame) -> DataFrame:
    """The row mark of every corpus row in ``tf``, with the row's key and kept columns."""
    return tf.where(F.col("term").isNull()).drop("term", "tf")


def _term_totals(tf: DataFrame) -> DataFrame:
    return tf.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("term_count"), F.count("*").cast("bigint").alias("doc_freq")
    )


def build_vocabulary(tf: DataFrame, min_df: int = 4, max_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(term_id, term, term_count, doc_freq)``: terms in at least ``min_df`` rows.

    At most ``max_size`` terms, by total occurrences descending then term ascending;
    ``term_id`` numbers them from 0 in that order. The cap bounds the table, which is
    what lets later joins broadcast it.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    # Row marks are left out after the sums, so that the count of rows shares their shuffle.
    doc_freq = F.when(F.col("term").isNotNull(), F.col("doc_freq"))
    qualified = _term_totals(tf).where(doc_freq >= min_df)
    # Exact pre-filter: the largest count c with at least max_size terms counted c or
    # more, read off a histogram of counts (one row per distinct count). Only terms
    # at or above it can be in the vocabulary, so the final ordered limit sees about
    # max_size rows plus ties instead of every partition's top list.
    histogram = qualified.groupBy("term_count").agg(F.count("*").alias("_n"))
    running = F.sum("_n").over(Window.orderBy(F.col("term_count").desc()).rowsBetween(Window.unboundedPreceding, 0))
    floor = histogram.withColumn("_cum", running).where(F.col("_cum") >= max_size).select(F.max("term_count")).scalar()
    top = qualified.where(floor.isNull() | (F.col("term_count") >= floor)).orderBy(*order).limit(max_size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_id"),
        "term",
        "term_count",
        "doc_freq",
    )


def term_counts(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """Keep only vocabulary terms of ``tf`` rows (the vocabulary is capped, so broadcast)."""
    return tf.join(F.broadcast(vocab.select("term")), "term", "inner")


def n_documents(tf: DataFrame) -> Column:
    """The corpus size as a scalar subquery, usable in any expression.

    Row marks are found once per row, so both of their totals are the number of rows. Asking
    for both lets Spark reuse the shuffle of the vocabulary instead of a second scan.
    """
    rows = F.when(F.col("term").isNull(), F.least("term_count", "doc_freq"))
    return _term_totals(tf).select(F.coalesce(F.max(rows), F.lit(0))).scalar()


def inverse_doc_freq(vocab: DataFrame, tf: DataFrame) -> DataFrame:
    """``(term, doc_freq, idf)`` with Spark's smoothed ``idf = ln((m + 1) / (df + 1))``.

    ``tf`` holds the term frequencies of the corpus that the ``m`` rows are counted in.
    """
    m = n_documents(tf)
    return vocab.select("term", "doc_freq", F.log((m + 1) / (F.col("doc_freq") + 1)).alias("idf"))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``tf * idf`` for every row and vocabulary term present; no length normalisation."""
    return tf.join(F.broadcast(idf.select("term", "idf")), "term", "inner").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )


def corpus_stats(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row: corpus rows, vocabulary terms and row-term pairs in the vocabulary."""
    n_docs = n_documents(tf)
    vocab_size = vocab.select(F.count("*")).scalar()
    n_nonzero = term_counts(tf, vocab).select(F.count("*")).scalar()
    return tf.sparkSession.range(1).select(
        n_docs.cast("bigint").alias("n_docs"),
        vocab_size.cast("bigint").alias("vocab_size"),
        n_nonzero.cast("bigint").alias("n_nonzero"),
    )


def rank_within(df: DataFrame, by: list[str], score: str, tie: str, k: int | None, name: str = "rank") -> DataFrame:
    """Number rows per group from 1 by ``score`` descending at 10 significant digits.

    Ties are broken by ``tie`` ascending. With ``k`` only ranks 1 to k are kept,
    which Spark turns into a per-partition top-k before the window sort.
    """
    w = Window.partitionBy(*by).orderBy(sig_round(F.col(score)).desc(), F.col(tie).asc())
    ranked = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(name) <= k)
    return ranked


def tfidf_keywords(weights: DataFrame, k: int | None = 10, key: str = ROW_KEY) -> DataFrame:
    """Each corpus row's ``k`` heaviest terms: ``(key, ..., rank, term, weight)``."""
    return rank_within(weights, [key], "weight", "term", k)


def keyword_article_index(keywords: DataFrame) -> DataFrame:
    """``(term, n_articles, ids)``: the distinct non-null ids listing each keyword.

    Pairs are made distinct first (map-side), so a term's list is built from one
    row per id, sorted ascending.
    """
    pairs = keywords.where(F.col("id").isNotNull()).select("term", "id").distinct()
    return pairs.groupBy("term").agg(
        F.count("*").cast("bigint").alias("n_articles"), F.sort_array(F.collect_list("id")).alias("ids")
    )


def group_keywords(weights: DataFrame, by: str, k: int = 20) -> DataFrame:
    """Per value of ``by``: the ``k`` terms with the largest positive summed weight."""
    totals = (
        weights.groupBy(by, "term")
        .agg(F.sum("weight").alias("total_weight"))
        .where(F.col("total_weight") > 0)
    )
    return rank_within(totals, [by], "total_weight", "term", k).select(
        by, F.col("rank").cast("int"), "term", "total_weight"
    )


def daily_term_counts(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(day, term, n_docs)``: per UTC publication day, the rows that contain each vocabulary term."""
    return (
        term_counts(tf.where(F.col("published_at").isNotNull()), vocab)
        .groupBy(utc_day(F.col("published_at")).alias("day"), "term")
        .agg(F.count("*").cast("bigint").alias("n_docs"))
    )


def daily_term_trends(tf: DataFrame, vocab: DataFrame, k: int = 20) -> DataFrame:
    """Per UTC publication day, the ``k`` vocabulary terms found in the most rows."""
    w = Window.partitionBy("day").orderBy(F.col("n_docs").desc(), F.col("term").asc())
    return (
        daily_term_counts(tf, vocab)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "term", "n_docs")
    )


def rising_terms(tf: DataFrame, vocab: DataFrame, k: int = 20, days: int = 7) -> DataFrame:
    """Per publication day, the ``k`` terms found in unusually many rows, given the ``days`` days before.

    ``expected`` is the day's number of rows times the term's share of the rows of the days
    before; days without rows count as 0. ``lift`` compares the rows found with it, one
    added to both. Days with no rows at all before them are left out.
    """
    number = F.unix_date("day")
    before = Window.orderBy(number).rangeBetween(-days, -1)
    published = corpus_rows(tf).where(F.col("published_at").isNotNull()).groupBy(utc_day(F.col("published_at")).alias("day"))
    # One row per calendar day, so a single task holds them with ease.
    sizes = published.agg(F.count("*").alias("size")).withColumn("size_before", F.sum("size").over(before))
    term_before = F.sum("n_docs").over(Window.partitionBy("term").orderBy(number).rangeBetween(-days, -1))
    counts = daily_term_counts(tf, vocab).withColumn("docs_before", F.coalesce(term_before, F.lit(0)))
    expected = F.col("size") * F.col("docs_before") / F.col("size_before")
    rising = (
        counts.join(sizes.where(F.col("size_before") > 0), "day")
        .withColumn("expected", expected)
        .withColumn("lift", (F.col("n_docs") + 1) / (F.col("expected") + 1))
        .where(sig_round(F.col("lift")) > 1)
    )
    return rank_within(rising, ["day"], "lift", "term", k).select(
        "day", F.col("rank").cast("int"), "term", "n_docs", "expected", "lift"
    )


def stop_word_frequencies(articles: DataFrame, stop_words: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Per stop word: exact-case token occurrences and rows containing it (zeros kept)."""
    per_row = (
        articles.select(key, F.explode("words").alias("word"))
        .join(F.broadcast(stop_words.select("word")), "word", "left_semi")
        .groupBy(key, "word")
        .agg(F.count("*").alias("_n"))
    )
    totals = per_row.groupBy("word").agg(
        F.sum("_n").cast("bigint").alias("n_tokens"), F.count("*").cast("bigint").alias("n_articles")
    )
    return stop_words.select("word").join(totals, "word", "left").select(
        "word",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_articles", F.lit(0)).cast("bigint").alias("n_articles"),
    )
