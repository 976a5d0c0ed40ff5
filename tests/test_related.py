"""Related articles against a comparison of all pairs, with keywords that most articles share."""

from __future__ import annotations

import random

import pytest

from keytext.operators import related
from keytext.operators.related import related_articles


@pytest.mark.parametrize("group_size", [6, 200])
def test_common_keywords_lose_no_pair(spark, group_size):
    draw = random.Random(5)
    idf = {f"t{i}": 0.5 * (i % 4) + 0.25 for i in range(12)} | {"everywhere": 0.0}
    terms = {i: {t for t in idf if draw.random() < (0.7 if t < "t2" else 0.2)} for i in draw.sample(range(500), 60)}
    terms |= {700 + i: {"t1", "t10", "t3"} for i in range(12)}
    rows = [(i, t, idf[t]) for i, own in terms.items() for t in own] + [(None, "t1", idf["t1"]), (700, "t1", idf["t1"])]
    got = related_articles(spark.createDataFrame(rows, "id long, term string, idf double"), k=4, group_size=group_size)
    want = []
    for a, own in terms.items():
        scores = [(-sum(idf[t] for t in own & other), b) for b, other in terms.items() if a != b]
        ranked = sorted(s for s in scores if s[0] < 0)[:4]
        want += [(a, rank, b, -score) for rank, (score, b) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_large_groups_never_receive_keyword_lists(spark, monkeypatch):
    """Articles that share one common keyword are related through its smallest ids, without a comparison."""
    tables = {}

    def kept(df, name):
        tables.setdefault(name, []).append(df.localCheckpoint())
        return tables[name][-1]

    monkeypatch.setattr(related, "stored", kept)
    rows = [(i, t, w) for i in range(40) for t, w in [("common", 1.0), (f"own{i}", 3.0)]]
    got = related_articles(spark.createDataFrame(rows, "id long, term string, idf double"), k=2, group_size=5).collect()
    first = {i: [j for j in range(3) if j != i][:2] for i in range(40)}
    assert sorted(map(tuple, got)) == [(i, rank, j, 1.0) for i in range(40) for rank, j in enumerate(first[i], 1)]
    assert tables["first-of-groups"][0].count() == 80
