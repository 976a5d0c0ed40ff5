"""Readers and writers: JSON round trips, raw-line parsing, quarantine, shard files."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import regex
from pyspark.sql import functions as F

from keytext.operators.articles import prepare_articles
from keytext.plans import articles as article_jobs
from keytext.plans import raw_lines
from keytext.plans.raw_lines import read_word_counts
from keytext.sources.json_lines import ARTICLE_SCHEMA, parse_article_lines, quarantine_bad_lines
from keytext.sources.text_files import read_shards, write_word_counts
from tests.conftest import bag, spark_bag, tables_dir

# Lines as a raw shard file could hold them; all made up for the test.
LINES = [
    '{"id":1,"title":"T","content":"x y","words":["x","y"]}',
    '{"id":2,"title":"U","content":"","words":[]}',
    '{"id":3,"title":"V"}',
    "{bad",
    '{"id":4,"content":" ","words":[]}',
    '{"content": "a", "id": "0042"}',
    "{}",
    "null",
    "[]",
    "",
    "   ",
    "id,title,content",
    '{"id": 5, "content": null}',
    '{"id": 6, "title": "\\u00e9t\\u00e9", "content": "caf\\u00e9"}',
]


def _lines(spark):
    return spark.createDataFrame([(i, 1, l) for i, l in enumerate(LINES)], "line_id long, shard int, line string")


def _python_parse(line: str):
    try:
        obj = json.loads(line.strip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    text = lambda v: None if v is None else v if isinstance(v, str) else json.dumps(v)
    return text(obj.get("id")), text(obj.get("title")), text(obj.get("content"))


def test_parse_keeps_objects_only(spark):
    got = {r.line_id: (r.id, r.title, r.content) for r in parse_article_lines(_lines(spark)).collect()}
    want = {i: p for i, l in enumerate(LINES) if (p := _python_parse(l)) is not None}
    assert got == want


def test_quarantine_reasons(spark):
    got = {r.line_id: r.reason for r in quarantine_bad_lines(_lines(spark)).collect()}
    assert got == {
        1: "no_content",
        2: "no_content",
        3: "malformed",
        6: "no_content",
        7: "malformed",
        8: "malformed",
        9: "blank",
        10: "blank",
        11: "malformed",
        12: "no_content",
    }


def test_keyword_filter_keeps_white_space_content(spark):
    parsed = parse_article_lines(_lines(spark)).where("content is not null and content != ''")
    assert sorted(r.id for r in parsed.collect()) == ["0042", "1", "4", "6"]


def test_parse_and_quarantine_cover_every_table_line(spark):
    d = tables_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/corpus_lines.parquet")
    parsed = raw_lines.parse_article_lines(spark, d)
    bad = raw_lines.quarantine_bad_lines(spark, d)
    rows = lines.collect()
    want = {r.line_id: p for r in rows if (p := _python_parse(r.line)) is not None}
    assert {r.line_id: (r.id, r.title, r.content) for r in parsed.collect()} == want
    malformed = {r.line_id for r in bad.where(F.col("reason").isin("blank", "malformed")).collect()}
    assert malformed == {r.line_id for r in rows} - set(want)


WORD = regex.compile(r"[\p{L}\p{N}]+")
CUT = regex.compile(r"[.!?]+(?=\s|$)|\n+")


def test_prepare_matches_plain_python(spark):
    d = tables_dir("sf0.01")
    got = {r.line_id: (r.words, r.sentence_list) for r in raw_lines.prepare_articles(spark, d).collect()}
    want = {}
    for r in raw_lines.parse_article_lines(spark, d).collect():
        if r.content:
            low = r.content.lower()
            sents = [WORD.findall(p) for p in CUT.split(low)]
            want[r.line_id] = (WORD.findall(low), [s for s in sents if s])
    assert got == want


def test_prepare_keeps_accents_and_splits_apostrophes(spark):
    df = spark.createDataFrame([(1, "Crème brûlée isn't bad. Next one!\nLast")], "id long, content string")
    row = prepare_articles(df).first()
    assert row.words == ["crème", "brûlée", "isn", "t", "bad", "next", "one", "last"]
    assert row.sentence_list == [["crème", "brûlée", "isn", "t", "bad"], ["next", "one"], ["last"]]


def test_articles_json_round_trip_is_exact(spark):
    d = tables_dir("odd")
    back = article_jobs.articles_json_round_trip(spark, d)
    original = spark.read.parquet(f"{d}/articles.parquet").select(*ARTICLE_SCHEMA.fieldNames())
    assert back.schema == original.schema or [f.dataType for f in back.schema] == [f.dataType for f in original.schema]
    assert spark_bag(back, places=15) == spark_bag(original, places=15)


def test_read_shards_prunes_range_and_tolerates_gaps(spark):
    root = tempfile.mkdtemp(prefix="keytext-shards-")
    for n, lines in [(0, ["zero"]), (2, ["two a", "", "two\rb"]), (9, ["nine"])]:
        os.makedirs(f"{root}/shard={n}")
        with open(f"{root}/shard={n}/part-0.txt", "w", newline="") as fh:
            fh.write("".join(l + "\n" for l in lines))
    got = Counter((r.shard, r.line) for r in read_shards(spark, root, 1, 8).collect())
    assert got == Counter({(2, "two a"): 1, (2, ""): 1, (2, "two\rb"): 1})
    plan = read_shards(spark, root, 1, 8)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "shard" in plan


def test_word_count_sink_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="keytext-counts-"), "counts")
    counts = spark.createDataFrame([("a", 2), ("b,(c)", 1)], "word string, count long")
    write_word_counts(counts, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["(a,2)", "(b,(c),1)"]
    back = raw_lines.read_word_counts(spark, out)
    assert bag(back.collect()) == bag(counts.collect())


def test_dedup_keeps_rows_that_differ_by_a_microsecond_or_a_null(spark):
    import datetime as dt

    from keytext.operators.articles import dedup_articles

    t = dt.datetime(2026, 1, 1, 0, 0, 0, 1)
    rows = [
        (1, "a", ["x", ""], t),
        (1, "a", ["x", ""], t),
        (1, "a", ["x", ""], t + dt.timedelta(microseconds=1)),
        (1, None, ["x", ""], t),
        (None, None, None, None),
        (None, None, None, None),
        (1, "a", ["", "x"], t),
    ]
    df = spark.createDataFrame(rows, "id long, title string, words array<string>, ts timestamp")
    distinct = []
    for r in rows:
        if r not in distinct:
            distinct.append(r)
    assert bag(dedup_articles(df).collect()) == bag(distinct)


def test_key_sentence_rerun_replaces_shard_output(spark):
    from keytext.plans import sentences as sentence_jobs

    d = tables_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="keytext-ks-"), "out")
    first = sentence_jobs.key_sentence_job(spark, d, out=out).count()
    again = sentence_jobs.key_sentence_job(spark, d, out=out)
    assert again.count() == first
    folders = sorted(f for f in os.listdir(out) if f.startswith("shard="))
    assert folders == sorted(f"shard={r.shard}" for r in again.select("shard").distinct().collect())
    text = spark.read.text(out).collect()
    assert all('"title":null' not in r.value and '"shard"' not in r.value for r in text)


def test_word_count_job_reads_shards_one_to_eight(spark):
    root = tempfile.mkdtemp(prefix="keytext-wc-")
    for n, lines in [(0, ["skip me"]), (1, ["a  b A"]), (2, ["a b."]), (9, ["never"])]:
        os.makedirs(f"{root}/shard={n}")
        with open(f"{root}/shard={n}/part-0.txt", "w") as fh:
            fh.write("".join(l + "\n" for l in lines))
    out = os.path.join(tempfile.mkdtemp(prefix="keytext-wc-out-"), "counts")
    got = {r["word"]: r["count"] for r in raw_lines.word_count_job(spark, root, out).collect()}
    assert got == {"a": 2, "A": 1, "b": 1, "b.": 1}
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(A,1)", "(a,2)", "(b,1)", "(b.,1)"]


def test_stop_list_file_reader(spark):
    from keytext.sources.stoplist import read_stopwords

    path = os.path.join(tempfile.mkdtemp(prefix="keytext-stop-"), "stop.txt")
    with open(path, "w") as fh:
        fh.write("#stop list made up for the test\nthe\n\n the \nVel\nvel\nc++\n")
    assert sorted(r.word for r in read_stopwords(spark, path).collect()) == ["Vel", "c++", "the", "vel"]


def test_only_one_valid_object_a_line_passes(spark):
    # Deliberately broken lines, made up for the test.
    bad = ['{"id":1,"content":"x"} trailing', '{"id":1}{"id":2}', "{'id':1}", '{"id":NaN}', '{"id":1}, "y":{"a":2}', '{"id":1}}', '[{"id":1}]', "5"]
    good = ['{"id":1,"content":"x"}', ' {"id":"2"} ', "{}"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate([*good, *bad, "\u00a0\u3000"])], "n int, line string")
    assert sorted(r.n for r in parse_article_lines(rows).collect()) == [0, 1, 2]
    reasons = {r.n: r.reason for r in quarantine_bad_lines(rows).collect()}
    assert reasons == {1: "no_content", 2: "no_content", **{3 + k: "malformed" for k in range(len(bad))}, 11: "blank"}


def test_word_counts_keep_line_separators_inside_words(spark):
    words = ["a\rb", "c\x85", "\u2028d", "e\r"]
    out = tempfile.mkdtemp(prefix="keytext-counts-") + "/counts"
    write_word_counts(spark.createDataFrame([(w, 2) for w in words], "word string, count long"), out)
    assert sorted(r.word for r in read_word_counts(spark, out).collect()) == sorted(words)
