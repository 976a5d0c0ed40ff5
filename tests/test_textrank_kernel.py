"""The NumPy kernel on its own: chunked pair counting equals the plain definition."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from keytext.operators import textrank
from tests import brute


def _arrays(sentences):
    vocab = {}
    sent, tok = [], []
    for i, s in enumerate(sentences):
        for t in s:
            sent.append(i)
            tok.append(vocab.setdefault(t, len(vocab)))
    lens = np.array([len(s) for s in sentences], dtype=np.int64)
    return np.array(sent, dtype=np.int64), np.array(tok, dtype=np.int64), lens


@pytest.mark.parametrize("chunk", [1, 3, 50, textrank.PAIR_CHUNK])
def test_chunked_pairs_match_definition(monkeypatch, chunk):
    monkeypatch.setattr(textrank, "PAIR_CHUNK", chunk)
    rng = random.Random(5)
    words = ["a", "b", "c", "d", "", "e"]
    for _ in range(20):
        sentences = [[rng.choice(words) for _ in range(rng.randint(0, 6))] for _ in range(rng.randint(1, 12))]
        i, j, sim = textrank.similarity_pairs(*_arrays(sentences))
        got = {(int(a), int(b)): float(x) for a, b, x in zip(i, j, sim)}
        full = brute.similarity_matrix(sentences)
        ov = brute.overlap_matrix(sentences)
        want = {(a, b): float(full[a, b]) for a in range(len(sentences)) for b in range(a + 1, len(sentences)) if ov[a, b] > 0}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], nan_ok=True)


def test_walk_settles_on_a_chain():
    scores, steps, isolated = textrank.lazy_walk(3, np.array([0, 1]), np.array([1, 2]), np.array([1.0, 1.0]), 0.85, 0.001)
    assert steps == 20 and isolated == 0
    assert scores == pytest.approx([0.750199, 1.499601, 0.750199], rel=1e-5)


@pytest.mark.parametrize("limit", [1, 7, 1 << 17])
def test_edges_come_in_bounded_batches(monkeypatch, limit):
    monkeypatch.setattr(textrank, "EDGE_ROWS", limit)
    rng = random.Random(3)
    articles = [[[rng.choice("abcdefg") for _ in range(5)] for _ in range(n)] for n in (9, 0, 1, 6, 14)] + [None]
    table = pa.RecordBatch.from_pydict({"id": list(range(6)), "content": pa.array(articles, pa.list_(pa.list_(pa.string())))})
    out = list(textrank.edge_batches(iter([table]), "content", ["id"], 0.3, both_directions=True))
    assert out and all(batch.num_rows <= limit for batch in out)
    got = {(r["id"], r["src"], r["dst"]): r["weight"] for batch in out for r in batch.to_pylist()}
    want = {}
    for k, sentences in enumerate(articles):
        for i, j, w in zip(*textrank.similarity_pairs(*_arrays(sentences or []), 0.3)):
            want[k, i, j] = want[k, j, i] = w
    assert got == want and len(got) == sum(batch.num_rows for batch in out)


def test_a_large_batch_is_taken_apart_a_few_articles_at_a_time(monkeypatch):
    seen = []
    sizes = textrank._Batch.__init__
    monkeypatch.setattr(textrank, "ARTICLES_AT_ONCE", 2)
    monkeypatch.setattr(textrank._Batch, "__init__", lambda b, content: (seen.append(len(content)), sizes(b, content))[1])
    articles = [[["a", "b", "c"], ["a", "b", str(i)]] for i in range(5)]
    batch = pa.record_batch({"id": pa.array(range(5)), "content": pa.array(articles)})
    edges = pa.Table.from_batches(textrank.edge_batches([batch], "content", ["id"], 0.5, False))
    assert seen == [2, 2, 1]
    assert edges["id"].to_pylist() == list(range(5))
