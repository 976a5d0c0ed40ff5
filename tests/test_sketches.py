"""Approximate statistics against their exact values."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from keytext.operators import sketches
from keytext.plans import articles as article_jobs
from keytext.plans import raw_lines
from tests.conftest import tables_dir


def test_distinct_terms_within_bounds(spark):
    for folder in ["sf0.01", "odd", "sf0.1"]:
        d = tables_dir(folder)
        rows = spark.read.parquet(f"{d}/articles.parquet").select("shard", "words").collect()
        exact = {}
        for r in rows:
            exact.setdefault(r.shard, set()).update(r.words or [])
        got = {r.shard: r.approx_terms for r in article_jobs.approx_distinct_terms(spark, d).collect()}
        assert set(got) == set(exact)
        for shard, terms in exact.items():
            n = len(terms)
            if n <= 1000:
                assert got[shard] == n
            else:
                assert abs(got[shard] - n) <= 0.05 * n


def test_empty_token_counts_and_empty_shards_are_zero(spark):
    df = spark.createDataFrame([(1, None), (1, []), (2, ["a", "a", "b"]), (3, [""]), (3, ["", "x"])], "shard int, words array<string>")
    tokens = df.select("shard", F.explode_outer("words").alias("term"))
    got = sorted(tuple(r) for r in sketches.approx_distinct(tokens, "term", ["shard"]).collect())
    assert got == [(1, 0.0), (2, 2.0), (3, 2.0)]


def test_small_sets_are_exact(spark):
    df = spark.range(1000).select(F.lit(1).alias("g"), F.concat(F.lit("w"), F.col("id").cast("string")).alias("v"))
    assert sketches.approx_distinct(df, "v", ["g"]).first().approx == 1000.0


def test_groups_up_to_a_thousand_values_are_exact(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 300 > 0, F.col("id") % 300).alias("g"), F.concat(F.lit("w"), F.col("id").cast("string")).alias("v")
    )
    got = sketches.approx_distinct(df, "v", ["g"])
    assert got.count() == 300 and got.where("approx <> 1000").count() == 0


def test_heavy_hitters_bounds(spark):
    d = tables_dir("sf0.1")
    lines = spark.read.parquet(f"{d}/corpus_lines.parquet").select("line").collect()
    counts = Counter(t for r in lines for t in r.line.split(" ") if t)
    n = sum(counts.values())
    got = {r.word: r.approx_count for r in raw_lines.approx_top_words(spark, d).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0001 * n


def test_heavy_hitters_among_more_tokens_than_the_sketch_follows(spark):
    # "hot" makes up a tenth of the tokens; the others are all distinct.
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 10 == 0, "hot").otherwise(F.concat(F.lit("cold"), F.col("id").cast("string"))).alias("word")
    )
    got = {r.word: r.approx_count for r in sketches.heavy_hitters_of(rows, support=0.05, tracked=512).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 20_000) <= 200_000 * 3.5 / 512


def test_heavy_hitters_skip_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([("a",), (None,), (None,), ("",)], "word string")
    assert {tuple(r) for r in sketches.heavy_hitters_of(rows).collect()} == {("a", 1), ("", 1)}
    assert sketches.heavy_hitters_of(rows.limit(0)).collect() == []


def test_length_percentiles_rank_property(spark):
    d = tables_dir("sf0.01")
    rows = spark.read.parquet(f"{d}/articles.parquet").where("content is not null and content != ''").collect()
    lengths = sorted(len(r.words or []) for r in rows)
    n = len(lengths)
    got = {r.p: r.length for r in article_jobs.approx_article_length_percentiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
