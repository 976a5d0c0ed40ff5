"""Manifest proofs against trees built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytext.llm.merkle import addresses, row_digest, verify_rows

ROWS = "doc_id long, lang string, n_chars int, text string, leaf string"


def rows(count: int) -> list[tuple]:
    langs = ["en", "en", "en", None, "", "é", "en", "zz"]
    return [(17 * i % 1009, langs[i % 8], None if i % 5 == 0 else i, "a text\n" * (i % 4) or None, "extra") for i in range(count)]


def digest(*values) -> str:
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings, with the side they stand on."""
    paths, row, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(row) > 1:
        for leaf, place in enumerate(at):
            sibling = place ^ 1
            if sibling < len(row):
                paths[leaf].append(("left" if sibling < place else "right", row[sibling]))
            else:
                paths[leaf].append(("alone", ""))
        row = [sha256("".join(row[i : i + 2]).encode()).hexdigest() for i in range(0, len(row), 2)]
        at = [place // 2 for place in at]
    return row[0], paths


@pytest.mark.parametrize("count,height", [(60, 2), (60, 12), (1, 12), (0, 12)])
def test_proofs(spark, count, height):
    table = spark.createDataFrame(rows(count), ROWS).repartition(3)
    claimed = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    given = table.select(
        F.col("doc_id").alias("key"),
        F.col("lang").alias("tree_group"),
        row_digest("doc_id", "lang", "n_chars", "text").alias("leaf"),
        row_digest("doc_id", "lang", claimed, "text").alias("claimed"),
    )
    got = {r.key: r for r in verify_rows(given, height).collect()}
    assert len(got) == count
    if not count:
        return
    groups = {}
    for row in sorted(rows(count), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = {lang: plain_tree([digest(*r[:4]) for r in members]) for lang, members in groups.items()}
    root, top_paths = plain_tree([tree[0] for tree in trees.values()])
    for (lang, members), top_path in zip(groups.items(), top_paths):
        for row, path in zip(members, trees[lang][1]):
            path = path + top_path
            folded = digest(row[0], row[1], row[2] + (row[0] % 7 == 0) if row[2] is not None else None, row[3])
            for side, sibling in path:
                folded = sha256((sibling + folded if side == "left" else folded + sibling).encode()).hexdigest()
            siblings = sha256("".join(sibling for _, sibling in path).encode()).hexdigest()
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (digest(*row[:4]), trees[lang][0], root)
            assert (found.proof_sha256, found.folded_root, found.verified) == (siblings, folded, folded == root)
            assert found.verified == (row[0] % 7 != 0 or row[2] is None)


@pytest.mark.parametrize("height", range(1, 9))
def test_storage_order_keeps_subtrees_together(height):
    place = addresses(height)
    assert sorted(place[1:]) == list(range(2**height - 1))
    upper = height // 2
    if upper:
        assert place[1 : 2**upper].max() == 2**upper - 2
        node, lowest = np.array([2**upper]), []
        while node[0] < 2**height:
            lowest += list(place[node])
            node = np.concatenate([2 * node, 2 * node + 1])
            node.sort()
        assert max(lowest) - min(lowest) == len(lowest) - 1
