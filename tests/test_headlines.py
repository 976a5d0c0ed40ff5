"""Headline recall against the words that the single jobs propose."""

from __future__ import annotations

import pytest

from keytext.operators import terms
from keytext.plans import common, raw_lines
from keytext.plans.headlines import headline_recall, headline_recall_job
from tests.conftest import tables_dir


def words(text: str | None, stop: set[str]) -> set[str]:
    runs, run = [], ""
    for char in (text or "").lower() + " ":
        if char.isalpha() or char.isnumeric():
            run += char
        else:
            runs, run = [*runs, run], ""
    return set(runs) - stop - {""}


def test_every_method_is_measured_on_the_same_rows(spark):
    folder = tables_dir("odd")
    stop = {word.lower() for word in common.stop_word_values(spark, folder)}
    refused = {row.line_id for row in raw_lines.quarantine_bad_lines(spark, folder).collect()}
    rows = [row for row in raw_lines.prepare_articles(spark, folder).collect() if row.line_id not in refused]
    titles = {row.line_id: words(row.title, stop) for row in rows}
    corpus = spark.createDataFrame([(row.line_id, row.words) for row in rows], "_row long, words array<string>")
    tf = terms.term_frequencies(corpus, keep=())
    weights = terms.tfidf_weights(tf, terms.inverse_doc_freq(terms.build_vocabulary(tf), tf))
    found = {method: {} for method in ("rake", "tfidf", "sentences")}
    for row in raw_lines.raw_rake_keywords(spark, folder).collect():
        found["rake"].setdefault(row.line_id, set()).update(words(row.phrase, stop))
    for row in terms.tfidf_keywords(weights).collect():
        found["tfidf"].setdefault(row["_row"], set()).update(words(row.term, stop))
    for row in raw_lines.raw_key_sentences(spark, folder).collect():
        found["sentences"][row.line_id] = words(" ".join(sum(row.sentence_list, [])), stop)
    got = {row.method: row for row in headline_recall_job(spark, folder).collect()}
    scored = {line: title for line, title in titles.items() if title}
    for method, proposed in found.items():
        pairs = [(title, proposed.get(line, set())) for line, title in scored.items()]
        assert got[method].n_articles == len(scored)
        assert got[method].recall == pytest.approx(sum(len(t & p) / len(t) for t, p in pairs) / len(pairs))
        assert got[method].precision == pytest.approx(sum(len(t & p) / max(len(p), 1) for t, p in pairs) / len(pairs))


def test_no_titles_no_rows(spark):
    schema = "line_id long, title string, content string, words array<string>, sentence_list array<array<string>>"
    corpus = spark.createDataFrame([(1, None, "a b", ["a", "b"], [["a", "b"]]), (2, "the", "x", ["x"], [["x"]])], schema)
    assert not headline_recall(corpus, ["the"]).collect()
