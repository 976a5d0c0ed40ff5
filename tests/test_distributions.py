"""Exact percentiles from counted values, and walk steps per shard, against plain Python."""

from __future__ import annotations

from keytext.operators.sentences import measure_distribution
from keytext.plans.sentences import textrank_convergence, textrank_scores_by_shard
from tests.conftest import tables_dir


def summary(values: list[int]) -> tuple:
    values = sorted(values)
    cuts = [next(v for i, v in enumerate(values, 1) if 100 * i >= p * len(values)) for p in (50, 90, 99)]
    return (len(values), sum(values), values[0], *cuts, values[-1])


def test_percentiles_are_values_that_occur(spark):
    rows = [(g, v) for g, values in enumerate([[5], [1, 2], list(range(100)), [3] * 40 + [9]]) for v in values]
    got = measure_distribution(spark.createDataFrame(rows, "g int, v int"), "g", {"size": "v"}).collect()
    assert {row.g: tuple(row)[2:] for row in got} == {g: summary([v for h, v in rows if h == g]) for g, _ in rows}


def test_steps_by_shard(spark):
    folder, want = tables_dir("odd"), {}
    for row in textrank_convergence(spark, folder).collect():
        want.setdefault((row.shard, "sentences"), []).append(row.n_sentences)
        want.setdefault((row.shard, "steps"), []).append(row.steps)
    got = {tuple(row)[:2]: tuple(row)[2:] for row in textrank_scores_by_shard(spark, folder).collect()}
    assert got == {key: summary(values) for key, values in want.items()}
