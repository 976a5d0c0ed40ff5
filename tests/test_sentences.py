"""Sentence graph, walk and selection: fixture cases and a whole-table brute-force check."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytext.operators import sentences as ops
from keytext.operators.articles import with_row_key
from keytext.plans import raw_lines, sentences
from tests import brute
from tests.conftest import spark_bag, tables_dir

Z = 0.15**5

# Sentences separated by "/", expected similarities (0,1),(0,2),(1,2), steps, scores.
FIXTURES = [
    ("a b / a c", [0.721348], 1, [1, 1]),
    ("a b / b c / c d", [0.721348, 0, 0.721348], 20, [0.750199, 1.499601, 0.750199]),
    ("a b / a c / x y", [0.721348, 0, 0], 5, [1, 1, Z]),
    ("a a b / a a c / a d e", [0.910239, 0.455120, 0.455120], 5, [1, 1, Z]),
    ("a b c / a d e", [0.455120], 5, [Z, Z]),
    ("a / a / a b", [math.inf, 1.442695, 1.442695], 5, [Z, Z, Z]),
    ("a / b", [math.nan], 5, [Z, Z]),
    (" / a b / a c", [0, 0, 0.721348], 5, [Z, 1, 1]),
    ("a b", [], 5, [Z]),
]


def _article(text: str) -> list[list[str]]:
    return [s.split() for s in text.split("/")]


@pytest.fixture(scope="module")
def fixture_df(spark):
    rows = [(0, i, f"t{i}", _article(t)) for i, (t, *_) in enumerate(FIXTURES)]
    rows.append((0, 99, "empty", []))
    rows.append((0, 98, "none", None))
    return spark.createDataFrame(rows, "shard int, id long, title string, content array<array<string>>")


def test_fixture_scores_and_steps(fixture_df):
    got = {r.id: r for r in ops.score_articles(fixture_df).collect()}
    for i, (text, _, steps, scores) in enumerate(FIXTURES):
        assert got[i].steps == steps, text
        assert got[i].scores == pytest.approx(scores, rel=1e-5, abs=1e-9), text
    assert got[99].scores == [] and got[98].scores is None


def test_fixture_edges(fixture_df):
    edges = {(r.id, r.src, r.dst): r.weight for r in ops.sentence_edges(fixture_df, threshold=0.2).collect()}
    for i, (text, sims, *_) in enumerate(FIXTURES):
        pairs = [(0, 1), (0, 2), (1, 2)][: len(sims)]
        for (a, b), sim in zip(pairs, sims):
            if math.isnan(sim) or sim <= 0.2:
                assert (i, a, b) not in edges, text
            else:
                assert edges[(i, a, b)] == pytest.approx(sim, rel=1e-5), text


def test_selection_keeps_ties_and_order(spark):
    scored = spark.createDataFrame(
        [(1, [["a"], ["b"], ["c"], ["d"], ["e"]], [0.5, 2.0, 1.0, 1.0, 0.1])],
        "id long, content array<array<string>>, scores array<double>",
    )
    for k, want in [(1, [1]), (2, [1, 2, 3]), (3, [1, 2, 3]), (5, [0, 1, 2, 3, 4])]:
        kept = scored.select(F.transform(ops.select_top(scored, k), lambda z: z.pos).alias("p")).first().p
        assert kept == want, k
    for k, cutoff, above in [(1, 2.0, []), (2, 1.0, [1]), (3, 0.5, [1, 2, 3]), (5, None, None)]:
        cut = ops._with_cutoff(scored, k).select("cutoff").collect()
        assert (cut[0].cutoff if cut else None) == cutoff, k


@pytest.fixture(scope="module")
def table(spark):
    """The sentence view of sf0.01 with each non-empty row's brute-force walk."""
    d = tables_dir("sf0.01")
    rows = spark.read.parquet(f"{d}/sentence_articles.parquet").collect()
    walks = [(r, *brute.textrank([list(x) for x in r.content])) for r in rows if r.content]
    return d, rows, walks


def test_scores_match_brute_force(spark, table):
    d, _, walks = table
    got = Counter((r.shard, r.id, r.pos, round(r.score, 9)) for r in sentences.textrank_scores(spark, d).collect())
    steps = Counter((r.shard, r.id, r.steps) for r in sentences.textrank_convergence(spark, d).collect())
    want = Counter((r.shard, r.id, pos, round(float(x), 9)) for r, s, _ in walks for pos, x in enumerate(s))
    assert steps == Counter((r.shard, r.id, t) for r, _, t in walks)
    assert got == want


def test_top_sentences_match_brute_force(spark, table):
    d, _, walks = table
    got = Counter((r.shard, r.id, r.pos) for r in sentences.top_sentences(spark, d).collect())
    want = Counter((r.shard, r.id, pos) for r, s, _ in walks for pos in brute.keep_top(list(s)))
    assert got == want


def test_edges_are_pairs_above_threshold(spark, table):
    d, rows, _ = table
    got = Counter((r.shard, r.id, r.src, r.dst) for r in sentences.sentence_similarity_edges(spark, d).collect())
    want = Counter()
    for r in rows:
        c = [list(x) for x in (r.content or [])]
        if len(c) < 2:
            continue
        with np.errstate(invalid="ignore"):
            above = np.triu(brute.similarity_matrix(c) > 0.5, 1)
        for i, j in zip(*np.nonzero(above)):
            want[(r.shard, r.id, int(i), int(j))] += 1
    assert got == want


def test_transitions_sum_to_one_per_sentence(spark):
    d = tables_dir("sf0.01")
    keyed = with_row_key(spark.read.parquet(f"{d}/sentence_articles.parquet").select("shard", "id", "content"))
    edges = ops.sentence_edges(keyed, keep=("_row", "shard", "id"))
    sums = ops.sentence_transitions(edges, ["_row"]).groupBy("_row", "src").agg(F.sum("prob").alias("s"))
    assert sums.count() > 0
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_key_sentence_job_joins_titles_within_shard(spark):
    d = tables_dir("odd")
    out = sentences.key_sentence_job(spark, d)
    view = spark.read.parquet(f"{d}/sentence_articles.parquet")
    pairs = view.where("id is not null").groupBy("shard", "id").count()
    expected = pairs.select(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert out.count() == expected
    assert out.where(F.col("sentence_list").isNull()).count() == 0


def test_raw_key_sentences_have_one_row_per_kept_line(spark):
    d = tables_dir("sf0.01")
    assert raw_lines.raw_key_sentences(spark, d).count() == raw_lines.prepare_articles(spark, d).count()


def test_cutoff_and_above_match_brute_force(spark, table):
    d, _, walks = table
    got_cut = Counter((r.shard, r.id, r.cutoff) for r in sentences.kth_distinct_score(spark, d).collect())
    got_above = Counter((r.shard, r.id, r.pos) for r in sentences.sentences_above_kth(spark, d).collect())
    want_cut, want_above = Counter(), Counter()
    for r, s, _ in walks:
        keys = [brute.sig(float(x)) for x in s]
        distinct = sorted(set(keys), reverse=True)
        if len(distinct) >= 10:
            cut = distinct[9]
            want_cut[(r.shard, r.id, cut)] += 1
            for pos, key in enumerate(keys):
                if key > cut:
                    want_above[(r.shard, r.id, pos)] += 1
    assert got_cut == want_cut
    assert got_above == want_above


def test_relations_and_convergence_match_brute_force(spark, table):
    d, rows, walks = table
    got_rel = Counter((r.shard, r.id, r.first, r.second) for r in sentences.sentence_relations(spark, d).collect())
    got_conv = Counter(tuple(r) for r in sentences.textrank_convergence(spark, d).collect())
    want_rel, want_conv = Counter(), Counter()
    steps = {}
    for r, _, t in walks:
        steps.setdefault((r.shard, r.id, tuple(tuple(x) for x in r.content)), []).append(t)
    for r in rows:
        c = [list(x) for x in (r.content or [])]
        if len(c) == 0:
            continue
        with np.errstate(invalid="ignore"):
            sim = brute.similarity_matrix(c) if len(c) > 1 else np.zeros((1, 1))
            off = ~np.eye(len(c), dtype=bool)
            rel = (sim > 0.2) & off
            edge = (sim > 0.5) & off
        for i, j in zip(*np.nonzero(rel)):
            want_rel[(r.shard, r.id, int(i), int(j))] += 1
        w = np.where(edge, sim, 0.0)
        rs = w.sum(axis=1)
        isolated = int(np.sum(~(np.isfinite(rs) & (rs > 0))))
        t = steps[(r.shard, r.id, tuple(tuple(x) for x in r.content))][0]
        want_conv[(r.shard, r.id, len(c), int(np.triu(edge, 1).sum()), isolated, t)] += 1
    assert got_rel == want_rel
    assert got_conv == want_conv


def test_raw_key_sentences_match_brute_force(spark):
    d = tables_dir("sf0.01")
    got = {r.line_id: r.sentence_list for r in raw_lines.raw_key_sentences(spark, d).collect()}
    want = {}
    for r in raw_lines.prepare_articles(spark, d).collect():
        sents = [list(x) for x in r.sentence_list]
        if sents:
            s, _ = brute.textrank(sents)
            want[r.line_id] = [sents[i] for i in brute.keep_top(list(s))]
        else:
            want[r.line_id] = []
    assert got == want


def test_kernel_transitions_equal_window_transitions(spark):
    d = tables_dir("sf0.01")
    keyed = with_row_key(spark.read.parquet(f"{d}/sentence_articles.parquet").select("shard", "id", "content"))
    edges = ops.sentence_edges(keyed, keep=("_row", "shard", "id"))
    by_window = ops.sentence_transitions(edges, ["_row", "shard", "id"]).select("shard", "id", "src", "dst", "prob")
    assert spark_bag(sentences.sentence_transitions(spark, d), places=9) == spark_bag(by_window, places=9)
