"""Vocabulary, TF-IDF, keyword rankings, word counts and stop-word handling."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from keytext.operators import terms
from keytext.operators.articles import keyword_corpus, remove_stopwords
from keytext.plans import keywords
from keytext.plans.keywords import fitted_weights
from tests import brute
from tests.conftest import tables_dir

F3 = [
    (1, "spark spark data text rare"),
    (2, "spark data text"),
    (3, "spark data data text"),
    (4, "spark data the"),
    (5, "spark text the the"),
    (6, "spark the"),
]


@pytest.fixture(scope="module")
def f3(spark):
    rows = [(i, f"t{i}", "x", w.split()) for i, w in F3]
    return keyword_corpus(spark.createDataFrame(rows, "id long, title string, content string, words array<string>"))


def test_vocabulary_and_idf(f3):
    tf = terms.term_frequencies(f3)
    vocab = {r.term: (r.term_id, r.term_count, r.doc_freq) for r in terms.build_vocabulary(tf).collect()}
    assert vocab == {"spark": (0, 7, 6), "data": (1, 5, 4), "text": (2, 4, 4)}
    idf = {r.term: r.idf for r in terms.inverse_doc_freq(terms.build_vocabulary(tf), tf).collect()}
    assert idf == pytest.approx({"spark": 0.0, "data": math.log(7 / 5), "text": math.log(7 / 5)})
    stats = terms.corpus_stats(tf, terms.build_vocabulary(tf)).first()
    assert (stats.n_docs, stats.vocab_size, stats.n_nonzero) == (6, 3, 14)


def test_rows_are_counted_without_another_scan(spark):
    df = keywords.tfidf_keyword_job(spark, tables_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = re.sub(r"== Initial Plan ==.*?(?=== Final Plan ==|Subquery:|\Z)", "", plan, flags=re.S)
    assert final.count("FileScan parquet") == 1


def test_rows_without_terms_count(spark):
    rows = [(1, "t", "x", ["a", None]), (2, "t", "x", []), (3, "t", "x", None), (4, "t", "x", ["a"])]
    corpus = keyword_corpus(spark.createDataFrame(rows, "id long, title string, content string, words array<string>"))
    tf = terms.term_frequencies(corpus)
    vocab = terms.build_vocabulary(tf, min_df=1)
    assert [tuple(r) for r in terms.inverse_doc_freq(vocab, tf).collect()] == [("a", 2, pytest.approx(math.log(5 / 3)))]
    assert tuple(terms.corpus_stats(tf, vocab).first()) == (4, 1, 2)
    none = terms.term_frequencies(corpus.limit(0))
    assert tuple(terms.corpus_stats(none, terms.build_vocabulary(none)).first()) == (0, 0, 0)


def test_keyword_ranking_breaks_ties_by_term(f3):
    _, _, _, weights = fitted_weights(f3)
    kw = terms.tfidf_keywords(weights, k=10).collect()
    by_id = {}
    for r in sorted(kw, key=lambda r: (r.id, r.rank)):
        by_id.setdefault(r.id, []).append((r.term, round(r.weight, 6)))
    assert by_id[3] == [("data", 0.672944), ("text", 0.336472), ("spark", 0.0)]
    assert by_id[1] == [("data", 0.336472), ("text", 0.336472), ("spark", 0.0)]
    assert by_id[6] == [("spark", 0.0)]


def test_vocabulary_cap_keeps_most_frequent(f3):
    tf = terms.term_frequencies(f3)
    capped = terms.build_vocabulary(tf, min_df=1, max_size=2).collect()
    assert [(r.term_id, r.term) for r in capped] == [(0, "spark"), (1, "data")]


def test_word_count_merge(spark):
    s1 = spark.createDataFrame([("a  b A",)], "line string")
    s2 = spark.createDataFrame([("a b.",)], "line string")
    merged = terms.merge_word_counts(terms.word_count(s1), terms.word_count(s2))
    assert {r["word"]: r["count"] for r in merged.collect()} == {"a": 2, "A": 1, "b": 1, "b.": 1}


def test_remove_stopwords_ignores_case_keeps_order(spark):
    df = spark.createDataFrame([(1, ["The", "zero", "data", "", "data"]), (2, None), (3, [])], "id long, words array<string>")
    got = {r.id: r.words for r in remove_stopwords(df).collect()}
    assert got == {1: ["zero", "data", "", "data"], 2: None, 3: []}


def test_ten_articles_use_whole_corpus_fit(spark):
    d = tables_dir("sf0.01")
    shown = keywords.tfidf_keywords_ten_articles(spark, d)
    full = keywords.tfidf_keyword_job(spark, d)
    corpus = spark.read.parquet(f"{d}/articles.parquet").where("content is not null and content != '' and id is not null")
    ids = sorted({r.id for r in corpus.select("id").collect()})[:10]
    want = Counter(tuple(r) for r in full.where(F.col("id").isin(ids)).collect())
    assert Counter(tuple(r) for r in shown.collect()) == want


def test_keyword_index_inverts_lists(spark):
    d = tables_dir("sf0.01")
    full = keywords.tfidf_keyword_job(spark, d).where("id is not null").collect()
    want = {}
    for r in full:
        want.setdefault(r.term, set()).add(r.id)
    got = {r.term: (r.n_articles, r.ids) for r in keywords.keyword_article_index(spark, d).collect()}
    assert got == {t: (len(v), sorted(v)) for t, v in want.items()}


def test_ranking_key_rounds_to_ten_digits(spark):
    xs = [0.1 + 0.2, 1 / 3, 2.0 / 3.0 * 3, 12345678901.5, 7.593750000000005e-05, 0.0, 1e-300]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    from keytext.functions.text import sig_round

    got = [r.k for r in df.select(sig_round(F.col("x")).alias("k")).collect()]
    assert got == [brute.sig(x) for x in xs]
    assert got[0] == 0.3
