"""How much of their articles' headlines the three extractors recover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.functions.text import unicode_word_tokens
from keytext.operators import rake, sentences, terms
from keytext.operators.articles import by_row, prepare_articles
from keytext.operators.partitioning import spread
from keytext.plans.common import corpus_lines, stop_word_values
from keytext.sources.json_lines import check_lines
from keytext.workspace import stored


def telling_words(text: Column, stop_words: list[str]) -> Column:
    """The distinct lower-case words of a text without stop words; none for a null text."""
    words = F.array_distinct(unicode_word_tokens(F.lower(F.coalesce(text, F.lit("")))))
    return F.array_except(words, F.array(*map(F.lit, stop_words)).cast("array<string>"))


def headline_recall(corpus: DataFrame, stop_words: list[str], k: int = 10) -> DataFrame:
    """``(method, n_articles, recall, precision)`` over prepared rows whose title has a word.

    Key phrases, TF-IDF keywords and key sentences each propose words for every row. Recall
    is the mean share of the title's words among them, precision the mean share of them in
    the title, 0 for a row with none. All methods are measured on the same rows.
    """
    rows = corpus.select(F.col("line_id").alias("_row"), "title", "content", "words", "sentence_list")
    phrases = rake.rake_keyphrases(rows, stop_words, k=k, key="_row", keep=["title"])
    tf = terms.term_frequencies(by_row(rows), keep=())
    weights = terms.tfidf_weights(tf, terms.inverse_doc_freq(terms.build_vocabulary(tf), tf))
    ranked = sentences.score_articles(rows.select("_row", "sentence_list"), content_col="sentence_list")
    chosen = sentences.kept_sentence_list(ranked, k, content_col="sentence_list")
    joined = F.array_join(F.flatten(chosen), " ").alias("text")
    proposed = {
        "rake": phrases.groupBy("_row").agg(F.array_join(F.collect_list("phrase"), " ").alias("text")),
        "tfidf": terms.tfidf_keywords(weights, k).groupBy("_row").agg(F.array_join(F.collect_list("term"), " ").alias("text")),
        "sentences": ranked.select("_row", joined),
    }
    lowered = sorted({word.lower() for word in stop_words})
    titles = rows.select("_row", telling_words(F.col("title"), lowered).alias("title")).where(F.size("title") > 0)
    measured = None
    for method, texts in proposed.items():
        words = texts.select("_row", telling_words(F.col("text"), lowered).alias("found"))
        scored = titles.join(words, "_row", "left").withColumn("found", F.coalesce("found", F.array().cast("array<string>")))
        both = F.size(F.array_intersect("title", "found"))
        result = scored.groupBy(F.lit(method).alias("method")).agg(
            F.count("*").alias("n_articles"),
            F.avg(both / F.size("title")).alias("recall"),
            F.avg(F.when(F.size("found") > 0, both / F.size("found")).otherwise(0.0)).alias("precision"),
        )
        measured = result if measured is None else measured.unionByName(result)
    return measured


def headline_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the three extractors on the articles of the raw lines."""
    lines = spread(corpus_lines(spark, tables_dir).select("line_id", "line"))
    articles = check_lines(lines).where("reason is null").select("line_id", "article.*")
    return headline_recall(stored(prepare_articles(articles), "prepared-lines"), stop_word_values(spark, tables_dir))
