"""Streaming jobs: final results equal the batch jobs, and a restart resumes exactly."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

from keytext.plans import keyphrases, raw_lines, sentences
from keytext.streaming import jobs
from tests.conftest import assert_same_bag, bag, spark_bag, tables_dir

LINE_SCHEMA = "line_id long, shard int, line string, received_at timestamp"


def _arrival(spark, folder: str, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _lines(start: int, texts):
    t = dt.datetime(2026, 1, 1)
    return [(start + i, i % 3, text, t) for i, text in enumerate(texts)]


def test_word_count_resumes_without_loss_or_repeat(spark):
    src = tempfile.mkdtemp(prefix="keytext-src-")
    out = tempfile.mkdtemp(prefix="keytext-out-")
    first = ["a b  a", '{"id": 1}', "", "b"]
    second = ["a c", "a b  a", " c "]
    _arrival(spark, src, _lines(0, first))
    jobs.start_word_count(jobs.read_table_stream(spark, src), out)
    _arrival(spark, src, _lines(100, second))
    jobs.start_word_count(jobs.read_table_stream(spark, src), out)
    jobs.start_word_count(jobs.read_table_stream(spark, src), out)
    want = Counter(t for line in first + second for t in line.split(" ") if t)
    got = {r["word"]: r["count"] for r in jobs.word_count_totals(spark, out).collect()}
    assert got == dict(want)


def test_ingest_resumes_and_splits_good_from_bad(spark):
    src = tempfile.mkdtemp(prefix="keytext-src-")
    out = tempfile.mkdtemp(prefix="keytext-out-")
    _arrival(spark, src, _lines(0, ['{"id": 1, "content": "x"}', "{bad", ""]))
    jobs.start_article_ingest(jobs.read_table_stream(spark, src), out)
    _arrival(spark, src, _lines(10, ['{"id": "2", "title": "t"}', "null"]))
    jobs.start_article_ingest(jobs.read_table_stream(spark, src), out)
    good = sorted((r.line_id, r.id) for r in jobs.read_output(spark, out, "articles", jobs.INGEST_SCHEMA).collect())
    bad = sorted((r.line_id, r.reason) for r in jobs.read_output(spark, out, "quarantine", jobs.QUARANTINE_SCHEMA).collect())
    assert good == [(0, "1"), (10, "2")]
    assert bad == [(1, "malformed"), (2, "blank"), (10, "no_content"), (11, "malformed")]


def test_table_streams_equal_batch_jobs(spark):
    d = tables_dir("sf0.01")
    assert_same_bag(spark_bag(jobs.streaming_word_count(spark, d)), spark_bag(raw_lines.raw_word_counts(spark, d)))
    assert_same_bag(spark_bag(jobs.streaming_article_ingest(spark, d)), spark_bag(raw_lines.parse_article_lines(spark, d)))
    stream_rake = jobs.streaming_rake_keywords(spark, d).drop("fetched_at")
    assert_same_bag(spark_bag(stream_rake), spark_bag(keyphrases.rake_top_phrases(spark, d)))


def test_daily_term_counts_count_late_rows(spark):
    d = tables_dir("odd")
    got = spark_bag(jobs.streaming_daily_term_counts(spark, d))
    rows = spark.read.parquet(f"{d}/articles.parquet").where(
        "content is not null and content != '' and published_at is not null"
    ).collect()
    want = Counter()
    for r in rows:
        day = r.published_at.astimezone(dt.timezone.utc).date() if r.published_at.tzinfo else r.published_at.date()
        for term in set(r.words or []):
            want[(day, term)] += 1
    assert got == bag([(day, term, n) for (day, term), n in want.items()])


def test_streaming_key_sentences_match_batch_selection(spark):
    d = tables_dir("sf0.01")
    got = spark_bag(jobs.streaming_key_sentences(spark, d).select("shard", "id", "sentence_list"))
    view = spark.read.parquet(f"{d}/sentence_articles.parquet")
    want = spark_bag(sentences.key_sentences(view))
    assert got == want


def test_daily_term_counts_take_rows_of_any_age(spark):
    src, out = tempfile.mkdtemp(prefix="keytext-src-"), tempfile.mkdtemp(prefix="keytext-out-")
    schema = "content string, words array<string>, published_at timestamp"
    for day in (dt.datetime(2026, 5, 1), dt.datetime(2027, 5, 1), dt.datetime(2025, 1, 1), dt.datetime(2026, 5, 1)):
        spark.createDataFrame([("x", ["a", "a"], day)], schema).coalesce(1).write.mode("append").parquet(src)
        jobs.start_daily_term_counts(jobs.read_table_stream(spark, src), out)
    got = {str(r.day): r.n_docs for r in jobs.daily_term_totals(spark, out).collect()}
    assert got == {"2026-05-01": 2, "2027-05-01": 1, "2025-01-01": 1}


def test_tables_stored_as_folders_stream(spark):
    folder = tempfile.mkdtemp(prefix="keytext-tables-")
    lines = spark.createDataFrame(_lines(0, ["a b", "b", "c"]), LINE_SCHEMA)
    lines.repartition(3).write.parquet(f"{folder}/corpus_lines.parquet")
    assert_same_bag(spark_bag(jobs.streaming_word_count(spark, folder)), bag([("a", 1), ("b", 2), ("c", 1)]))


def test_small_files_share_a_batch(spark):
    src, out = tempfile.mkdtemp(prefix="keytext-src-"), tempfile.mkdtemp(prefix="keytext-out-")
    for start in range(3):
        _arrival(spark, src, _lines(start, ["a b"]))
    jobs.start_word_count(jobs.read_table_stream(spark, src), out)
    assert [path.name for path in Path(out, "updates").iterdir()] == ["batch_id=0"]
    assert spark_bag(jobs.word_count_totals(spark, out)) == bag([("a", 3), ("b", 3)])
