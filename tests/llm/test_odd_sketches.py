"""Near-identical documents against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keytext.llm.odd_sketches import differing_bits, near_duplicate_components, odd_sketches, samples

DOCS = "doc_id long, text string, kept string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghé", k=draw.randint(2, 7))) for _ in range(count)]


def documents() -> list[tuple]:
    draw, rows = random.Random(1), []
    for group in range(4):
        text = words(group, 60 + 90 * group)
        for _ in range(14):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randint(1, 3)):
                text[draw.randrange(len(text))] = f"edit{draw.random()}"
    rows += [rows[0], rows[0].upper(), None, None, "", " \n\t", "one two", "ONE  two", "one two three", "É", "é"]
    rows += [" ".join(words(50, 30000)), " ".join([*words(50, 29000), "end"]), "echo " * 500, "echo " * 900]
    ids = draw.sample(range(1000), len(rows))
    return [*((i, text, "extra") for i, text in zip(ids, rows)), (None, rows[0], "extra"), (ids[0], "one two", "repeats an id")]


def shingles(text: str | None) -> set:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = [w for w in lowered.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(found[k : k + 3]) for k in range(max(1, len(found) - 2))} if found else set()


@pytest.mark.parametrize("block_sets", [512, 5])
def test_groups(spark, block_sets):
    rows = [(i, shingles(text)) for i, text, _ in documents()]
    root = {i: i for i, _ in rows if i is not None}
    pairs = [
        (a, b)
        for a, one in rows
        for b, other in rows
        if None not in (a, b) and one and 100 * len(one & other) >= 85 * len(one | other)
    ]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    docs = spark.createDataFrame(documents(), DOCS).repartition(3)
    got = near_duplicate_components(docs, block_sets=block_sets).collect()
    want = [(i, len(found), root.get(i), i == root[i] if i is not None else None) for i, found in rows]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))


def test_no_documents(spark):
    assert not near_duplicate_components(spark.createDataFrame([], DOCS)).collect()


@pytest.mark.parametrize("size", [7, 40, 700])
def test_sketches_tell_similar_sets(size):
    draw = np.random.default_rng(size)
    for _ in range(50):
        shared, rest = int(np.ceil(0.85 * size)), size - int(np.ceil(0.85 * size))
        values = draw.integers(0, 2**64, size + 400, np.uint64)
        sets = [values[: shared + rest // 2], np.append(values[:shared], values[shared + rest // 2 : size]), values[size:]]
        one, alike, other = odd_sketches(np.stack([samples(np.sort(s)) for s in sets]))
        assert np.bitwise_count(one ^ alike).sum() <= differing_bits(85) < np.bitwise_count(one ^ other).sum()
