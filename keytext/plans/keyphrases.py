"""RAKE jobs over the article table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.operators import rake
from keytext.operators.articles import ROW_KEY, by_row, keyword_corpus
from keytext.operators.terms import tfidf_keywords
from keytext.plans.common import articles, stop_word_values
from keytext.plans.keywords import fitted_weights


def _corpus(spark: SparkSession, tables_dir: str, cols: tuple[str, ...] = ("id", "content")) -> DataFrame:
    """Usable rows, keyed and partitioned by row once for the whole job."""
    return by_row(keyword_corpus(articles(spark, tables_dir)).select(ROW_KEY, *cols), text_col="content")


def rake_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's distinct candidate phrases, occurrences and words."""
    cands = rake.rake_candidates(_corpus(spark, tables_dir), stop_word_values(spark, tables_dir))
    return cands.select("id", "phrase", "occurrences", "words")


def rake_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row and word: frequency, degree and degree / frequency."""
    cands = rake.rake_candidates(_corpus(spark, tables_dir), stop_word_values(spark, tables_dir))
    return rake.rake_word_scores(cands).select("id", "word", "freq", "degree", "score")


def rake_phrase_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAKE score of each distinct phrase of each usable row."""
    cands = rake.rake_candidates(_corpus(spark, tables_dir), stop_word_values(spark, tables_dir))
    return rake.rake_phrase_scores(cands).select("id", "phrase", "score")


def rake_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable row's key phrases, scored and ranked from 1."""
    ranked = rake.rake_keyphrases(_corpus(spark, tables_dir), stop_word_values(spark, tables_dir), partitioned=True)
    return ranked.select("id", "rank", "phrase", "score")


def rake_top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's ten best key phrases."""
    ranked = rake.rake_keyphrases(_corpus(spark, tables_dir), stop_word_values(spark, tables_dir), k=10, partitioned=True)
    return ranked.select("id", "rank", "phrase", "score")


def corpus_key_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 phrases found in the most articles' top-ten lists."""
    top = rake.rake_keyphrases(_corpus(spark, tables_dir), stop_word_values(spark, tables_dir), k=10, partitioned=True)
    return rake.corpus_key_phrases(top, n=100)


def article_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable row: its title, five best RAKE phrases and five best TF-IDF keywords."""
    corpus = keyword_corpus(articles(spark, tables_dir))
    ranked = rake.rake_keyphrases(corpus, stop_word_values(spark, tables_dir), k=5)
    tf, _, idf, _ = fitted_weights(corpus, keep=("id", "title"))
    # The mark of each row has no weight and ranks last, so rows without keywords stay.
    weights = (
        tf.join(F.broadcast(idf.select("term", "idf")), "term", "left")
        .where("idf IS NOT NULL OR term IS NULL")
        .withColumn("weight", F.col("tf") * F.col("idf"))
    )

    def in_order(col: str) -> Column:
        items = F.sort_array(F.collect_list(F.when(F.col(col).isNotNull(), F.struct("rank", col))))
        return F.transform(items, lambda z: z[col])

    phrases = ranked.groupBy(ROW_KEY).agg(in_order("phrase").alias("phrases"))
    keywords = tfidf_keywords(weights, k=5).groupBy(ROW_KEY, "id", "title").agg(in_order("term").alias("keywords"))
    return keywords.join(phrases, ROW_KEY, "left").select(
        "id", "title", F.coalesce("phrases", F.array().cast("array<string>")).alias("phrases"), "keywords"
    )


def daily_phrase_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC publication day, the twenty phrases most often among rows' top-ten lists."""
    corpus = keyword_corpus(articles(spark, tables_dir), extra=["published_at"])
    dated = corpus.where(F.col("published_at").isNotNull()).select(ROW_KEY, "id", "content", "published_at")
    top = rake.rake_keyphrases(dated, stop_word_values(spark, tables_dir), k=10, keep=["id", "published_at"])
    return rake.daily_top_phrases(top, k=20)
