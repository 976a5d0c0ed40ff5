"""Rows that jobs take apart into words or phrases come in partitions of bounded volume."""

from __future__ import annotations

import pytest

from keytext.operators import articles
from keytext.plans import keyphrases, keywords, raw_lines
from tests.conftest import tables_dir


@pytest.mark.parametrize("text_col", ["content", "words"])
def test_more_text_gives_more_partitions(spark, monkeypatch, text_col):
    monkeypatch.setattr(articles, "WORDS_PER_PARTITION", 10)
    rows = spark.createDataFrame([(i, "letters " * 5, ["letters"] * 5) for i in range(200)], "_row long, content string, words array<string>")
    partitioned = articles.by_row(rows, text_col=text_col)
    assert partitioned.rdd.getNumPartitions() == 100
    assert partitioned.count() == 200


def test_nothing_to_take_apart(spark):
    rows = spark.createDataFrame([(1, None)], "_row long, words array<string>")
    assert articles.by_row(rows).count() == 1


@pytest.mark.parametrize(
    "job",
    [
        keyphrases.rake_candidates,
        keyphrases.rake_word_scores,
        keyphrases.rake_phrase_scores,
        keyphrases.rake_top_phrases,
        raw_lines.raw_rake_keywords,
        keywords.tfidf_keyword_job,
    ],
)
def test_jobs_take_rows_apart_in_small_partitions(spark, monkeypatch, job):
    monkeypatch.setattr(articles, "WORDS_PER_PARTITION", 100)
    assert job(spark, tables_dir("sf0.001")).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
