"""Properties: results do not depend on how the input is partitioned; patterns escape."""

from __future__ import annotations

import pytest
import regex
from pyspark.sql import functions as F
from keytext.operators import rake, sentences, terms
from keytext.operators.articles import keyword_corpus
from keytext.plans.common import stop_word_values
from tests.conftest import spark_bag, tables_dir


@pytest.fixture(scope="module")
def articles(spark):
    return spark.read.parquet(f"{tables_dir('odd')}/articles.parquet")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_rake_independent_of_partitioning(spark, articles, parts):
    stops = stop_word_values(spark, tables_dir("odd"))
    base = rake.rake_keyphrases(keyword_corpus(articles), stops, k=10).drop("_row")
    shuffled = articles.repartition(parts, F.rand(seed=parts))
    other = rake.rake_keyphrases(keyword_corpus(shuffled), stops, k=10).drop("_row")
    assert spark_bag(other, places=9) == spark_bag(base, places=9)


@pytest.mark.parametrize("parts", [1, 5])
def test_tfidf_keywords_independent_of_partitioning(spark, articles, parts):
    def keywords(df):
        corpus = keyword_corpus(df)
        tf = terms.term_frequencies(corpus)
        idf = terms.inverse_doc_freq(terms.build_vocabulary(tf), tf)
        return terms.tfidf_keywords(terms.tfidf_weights(tf, idf), k=10).select("id", "rank", "term", "weight")

    shuffled = articles.repartition(parts, F.rand(seed=parts))
    assert spark_bag(keywords(shuffled), places=9) == spark_bag(keywords(articles), places=9)


def test_sentence_scores_independent_of_partitioning(spark):
    view = spark.read.parquet(f"{tables_dir('odd')}/sentence_articles.parquet")
    base = sentences.textrank_scores(view)
    other = sentences.textrank_scores(view.repartition(7, F.rand(seed=3)))
    assert spark_bag(other, places=12) == spark_bag(base, places=12)
