"""Each query with DuckDB SQL beside it gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from keytext.plans import articles, keywords, raw_lines, sentences
from keytext.streaming import current
from tests.conftest import assert_same_bag, duck, duck_bag, spark_bag, tables_dir

CASES = {
    "select_articles": (articles.select_articles, articles.SELECT_ARTICLES_SQL),
    "dedup_articles": (articles.dedup_articles, articles.DEDUP_ARTICLES_SQL),
    "conflicting_article_ids": (articles.conflicting_article_ids, articles.CONFLICTING_ARTICLE_IDS_SQL),
    "shard_profile": (articles.shard_profile, articles.SHARD_PROFILE_SQL),
    "stop_word_list": (articles.stop_word_list, articles.STOP_WORD_LIST_SQL),
    "stop_word_frequencies": (articles.stop_word_frequencies, articles.STOP_WORD_FREQUENCIES_SQL),
    "article_sentence_rows": (sentences.article_sentence_rows, sentences.ARTICLE_SENTENCE_ROWS_SQL),
    "raw_word_counts": (raw_lines.raw_word_counts, raw_lines.RAW_WORD_COUNTS_SQL),
    "shard_word_counts": (raw_lines.shard_word_counts, raw_lines.SHARD_WORD_COUNTS_SQL),
    "top_raw_words": (raw_lines.top_raw_words, raw_lines.TOP_RAW_WORDS_SQL),
    "dedup_corpus_lines": (raw_lines.dedup_corpus_lines, raw_lines.DEDUP_CORPUS_LINES_SQL),
    "build_vocabulary": (keywords.build_vocabulary, keywords.BUILD_VOCABULARY_SQL),
    "article_term_counts": (keywords.article_term_counts, keywords.ARTICLE_TERM_COUNTS_SQL),
    "inverse_doc_freq": (keywords.inverse_doc_freq, keywords.INVERSE_DOC_FREQ_SQL),
    "tfidf_weights": (keywords.tfidf_weights, keywords.TFIDF_WEIGHTS_SQL),
    "corpus_stats": (keywords.corpus_stats, keywords.CORPUS_STATS_SQL),
    "tfidf_keyword_job": (keywords.tfidf_keyword_job, keywords.TFIDF_KEYWORD_JOB_SQL),
    "tfidf_keywords_ten_articles": (keywords.tfidf_keywords_ten_articles, keywords.TFIDF_KEYWORDS_TEN_ARTICLES_SQL),
    "keyword_article_index": (keywords.keyword_article_index, keywords.KEYWORD_ARTICLE_INDEX_SQL),
    "streaming_current_articles": (current.streaming_current_articles, current.CURRENT_ARTICLES_SQL),
    "rising_terms": (keywords.rising_terms, keywords.RISING_TERMS_SQL),
    "saved_tfidf_model_job": (keywords.saved_tfidf_model_job, keywords.SAVED_TFIDF_MODEL_JOB_SQL),
    "related_articles": (keywords.related_articles, keywords.RELATED_ARTICLES_SQL),
    "source_keywords": (keywords.source_keywords, keywords.SOURCE_KEYWORDS_SQL),
    "daily_term_trends": (keywords.daily_term_trends, keywords.DAILY_TERM_TRENDS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb_sql(spark, name, folder):
    query, sql = CASES[name]
    d = tables_dir(folder)
    assert_same_bag(spark_bag(query(spark, d)), duck_bag(duck(d), sql))
