"""RAKE: the fixture cases and a whole-table comparison with a plain-Python version."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keytext.operators import rake
from keytext.operators.articles import with_row_key
from keytext.plans import keyphrases, raw_lines
from keytext.plans.common import stop_word_values
from tests import brute
from tests.conftest import tables_dir

STOPS = "a and c isn't known me of t the up well".split()

FIXTURES = [
    ("Linear constraints and linear systems of equations.", {"linear constraints": 4, "linear systems": 4, "equations": 1}),
    ("deep learning, deep learning, learning", {"deep learning": 11 / 3, "learning": 5 / 3}),
    ("data data mining", {"data data mining": 9}),
    ("A well-known follow-up isn't state-of-the-art", {"well-": 1, "follow-": 1, "isn": 1, "state-of-the-art": 1}),
    ("Sales - 2018, c++ tcp/ip 3.5", {"++ tcp/ip 3": 4, "sales": 1, "2018": 0, "5": 0}),
    ("red fox\nblue fox", {"red fox\nblue fox": 16}),
    ("café crème", {"café crème": 9}),
    ("the of and", {}),
]


def test_fixture_phrases_and_scores(spark):
    df = with_row_key(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(FIXTURES)], "id long, content string"))
    got = {}
    for r in rake.rake_keyphrases(df, STOPS).collect():
        got.setdefault(r.id, {})[r.phrase] = r.score
    for i, (_, want) in enumerate(FIXTURES):
        assert got.get(i, {}) == pytest.approx(want), FIXTURES[i][0]


def test_ranks_break_ties_by_phrase(spark):
    df = with_row_key(spark.createDataFrame([(1, FIXTURES[0][0])], "id long, content string"))
    rows = rake.rake_keyphrases(df, STOPS).orderBy("rank").collect()
    assert [(r.rank, r.phrase) for r in rows] == [(1, "linear constraints"), (2, "linear systems"), (3, "equations")]


def test_empty_stop_list_keeps_clauses_whole(spark):
    df = with_row_key(spark.createDataFrame([(1, "the cat, a dog")], "id long, content string"))
    got = {r.phrase: r.score for r in rake.rake_keyphrases(df, []).collect()}
    assert got == {"the cat": 4.0, "a dog": 4.0}


def test_repeated_rows_are_scored_separately(spark):
    df = with_row_key(spark.createDataFrame([(7, "big data"), (7, "big data")], "id long, content string"))
    assert rake.rake_keyphrases(df, STOPS).count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_matches_plain_python(spark, folder):
    d = tables_dir(folder)
    stops = stop_word_values(spark, d)
    got = Counter((r.id, r.rank, r.phrase, round(r.score, 9)) for r in keyphrases.rake_keyword_job(spark, d).collect())
    rows = spark.read.parquet(f"{d}/articles.parquet").where("content is not null and content != ''").select("id", "content").collect()
    want = Counter()
    for r in rows:
        for rank, (p, s) in enumerate(brute.rake_ranked(r.content, stops), start=1):
            want[(r.id, rank, p, round(s, 9))] += 1
    assert got == want


def test_word_scores_are_degree_over_frequency(spark):
    df = with_row_key(spark.createDataFrame([(1, "data data mining, mining")], "id long, content string"))
    cands = rake.rake_candidates(df, STOPS)
    got = {r.word: (r.freq, r.degree, r.score) for r in rake.rake_word_scores(cands).collect()}
    assert got == {"data": (2, 6, 3.0), "mining": (2, 4, 2.0)}


def test_raw_lines_top_phrases_match_parsed_content(spark):
    d = tables_dir("sf0.01")
    stops = stop_word_values(spark, d)
    parsed = raw_lines.parse_article_lines(spark, d).where("content is not null and content != ''").collect()
    want = sorted(
        (r.line_id, rank, p) for r in parsed for rank, (p, _) in enumerate(brute.rake_ranked(r.content, stops, 10), 1)
    )
    got = sorted((r.line_id, r.rank, r.phrase) for r in raw_lines.raw_rake_keywords(spark, d).collect())
    assert got == want


def test_top_phrases_keep_at_most_ten(spark):
    d = tables_dir("sf0.01")
    top = keyphrases.rake_top_phrases(spark, d)
    assert top.agg(F.max("rank")).first()[0] <= 10


def test_corpus_key_phrases_count_distinct_ids(spark):
    d = tables_dir("sf0.01")
    stops = stop_word_values(spark, d)
    rows = spark.read.parquet(f"{d}/articles.parquet").where("content is not null and content != ''").collect()
    ids = {}
    for r in rows:
        if r.id is None:
            continue
        for p, _ in brute.rake_ranked(r.content, stops, 10):
            ids.setdefault(p, set()).add(r.id)
    ranked = sorted(((len(v), p) for p, v in ids.items()), key=lambda x: (-x[0], x[1].encode("utf-32-be")))[:100]
    want = [(i + 1, p, n) for i, (n, p) in enumerate(ranked)]
    got = sorted(tuple(r) for r in keyphrases.corpus_key_phrases(spark, d).collect())
    assert got == want


def test_article_digest_combines_both_rankings(spark):
    d = tables_dir("odd")
    stops = stop_word_values(spark, d)
    digest = keyphrases.article_digest(spark, d).collect()
    rows = spark.read.parquet(f"{d}/articles.parquet").where("content is not null and content != ''").collect()
    assert len(digest) == len(rows)
    want = Counter((r.id, r.title, tuple(p for p, _ in brute.rake_ranked(r.content, stops, 5))) for r in rows)
    assert Counter((r.id, r.title, tuple(r.phrases)) for r in digest) == want
    assert all(len(r.keywords) <= 5 for r in digest)


def test_daily_phrase_trends_match_plain_python(spark):
    import datetime as dt

    d = tables_dir("odd")
    stops = stop_word_values(spark, d)
    rows = spark.read.parquet(f"{d}/articles.parquet").where(
        "content is not null and content != '' and published_at is not null"
    ).collect()
    counts = Counter()
    for r in rows:
        day = r.published_at.astimezone(dt.timezone.utc).date() if r.published_at.tzinfo else r.published_at.date()
        for p, _ in brute.rake_ranked(r.content, stops, 10):
            counts[(day, p)] += 1
    by_day = {}
    for (day, p), n in counts.items():
        by_day.setdefault(day, []).append((-n, p.encode("utf-32-be"), p, n))
    want = sorted((day, i + 1, p, n) for day, items in by_day.items() for i, (_, _, p, n) in enumerate(sorted(items)[:20]))
    got = sorted(tuple(r) for r in keyphrases.daily_phrase_trends(spark, d).collect())
    assert got == want


def test_random_texts_match_plain_python(spark):
    import random

    rng = random.Random(11)
    # Made-up fragments chosen to hit every cutting rule.
    pieces = [
        "data", "Data", "the", "them", "an", "and", "a", "c++", "tcp/ip", "3.5", "2018", "well-known", "isn't",
        "state-of-the-art", "crème", "ΟΔΟΣ", "όδος", "_x_", "k++", "zx/ql", " - ", " – ", "’", "'", ",", ";", ":",
        "!", "?", ".", "\t", "\n", "(", ")", '"', "\\", "  ", " ", "-", "e.g.", "Vel", "vel", "x-", "-y",
    ]
    stops = ["the", "an", "a", "and", "c++", "e.g.", "vel", "Vel", "isn't", "them"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "", " "]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    df = with_row_key(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, content string"))
    got = Counter((r.id, r.rank, r.phrase, round(r.score, 9)) for r in rake.rake_keyphrases(df, stops).collect())
    want = Counter(
        (i, rank, p, round(s, 9)) for i, t in enumerate(texts) for rank, (p, s) in enumerate(brute.rake_ranked(t, stops), 1)
    )
    assert got == want
