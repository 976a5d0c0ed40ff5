"""A Merkle manifest of a table: proves for any row that it is part of the stored whole.

Every row is a leaf, the SHA-256 of its column values. Leaves form one tree per group,
in key order: two consecutive nodes become their hash, a single last one is hashed
alone, until one node is left. The groups' roots, in group order, form the top tree.

Trees are stored in blocks, aligned subtrees of up to ``2 ** BLOCK_HEIGHT`` leaves. A
block's digests lie in van Emde Boas order: the upper half of its levels first, then
the lower subtrees one after another, each laid out in the same way. Nodes on a path
from leaf to root thus share few memory pages, whatever their size. The roots of a
tree's blocks are the leaves of the blocks above them, so a task never sees more than one
block, and a group that holds most rows is spread like any other.

Null values hash as ``-``, so null and empty texts differ. A null group comes first.
Rows with equal group and key are ordered by their leaf. An empty table has no root and
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keytext.workspace import stored

BLOCK_HEIGHT = 12
_DIGEST = 32
# How a node's parent came about: from it alone, with a right or with a left neighbour.
_ALONE, _RIGHT, _LEFT = b"\0", b"\1", b"\2"

_BLOCKS = "tree string, block long, nodes binary, leaves int, height int, size long, root string"
_PATHS = "tree string, position long, above binary, subroot string, top string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 byte count, a colon and itself."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@cache
def addresses(height: int) -> np.ndarray:
    """Where each node of a full tree of ``height`` levels is stored.

    Nodes are numbered from the root, 1, by level; node ``i`` has the children ``2 i``
    and ``2 i + 1``.
    """
    if height == 1:
        return np.array([-1, 0])
    upper, lower = addresses(height // 2), addresses(height - height // 2)
    places = np.full(1 << height, -1)
    places[: len(upper)] = upper
    inner = np.arange(1, len(lower))
    level = np.frexp(inner)[1] - 1
    for subtree in range(len(upper)):
        node = ((len(upper) + subtree) << level) + inner - (1 << level)
        places[node] = len(upper) - 1 + subtree * (len(lower) - 1) + lower[inner]
    return places


def _parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def build_block(leaves: list[str], levels: int) -> tuple[bytes, str]:
    """The block's digests in storage order and its root, ``levels`` above the leaves."""
    place = addresses(levels + 1)
    nodes = np.zeros((len(place) - 1, _DIGEST), np.uint8)
    row = leaves
    for level in range(levels, -1, -1):
        packed = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, _DIGEST)
        nodes[place[(1 << level) : (1 << level) + len(row)]] = packed
        if level:
            row = [_parent(row[at : at + 2]) for at in range(0, len(row), 2)]
    return nodes.tobytes(), row[0]


def block_path(nodes: bytes, leaf: int, leaves: int, levels: int) -> bytes:
    """The siblings between a leaf and its block's root, each behind how it is joined."""
    place, steps = addresses(levels + 1), []
    for level in range(levels, 0, -1):
        sibling = leaf ^ 1
        if sibling < leaves:
            at = int(place[(1 << level) + sibling]) * _DIGEST
            steps += [_RIGHT if sibling > leaf else _LEFT, nodes[at : at + _DIGEST]]
        else:
            steps.append(_ALONE)
        leaf, leaves = leaf >> 1, (leaves + 1) >> 1
    return b"".join(steps)


def _steps(path: bytes) -> Iterator[tuple[bytes, str]]:
    at = 0
    while at < len(path):
        kind = path[at : at + 1]
        end = at + 1 + (0 if kind == _ALONE else _DIGEST)
        yield kind, path[at + 1 : end].hex()
        at = end


def fold(leaf: str, path: bytes) -> str:
    """The root that a leaf leads to with the given siblings."""
    for kind, sibling in _steps(path):
        leaf = _parent([sibling, leaf] if kind == _LEFT else [leaf, sibling])
    return leaf


def proof_digest(path: bytes) -> str:
    """One digest of all siblings on a path."""
    return _parent([sibling for _, sibling in _steps(path)])


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``position`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted in ranges; only the number of rows per tree and range meet elsewhere.
    """
    placed = stored(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
        "sorted-leaves",
    )
    counts = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "tree",
        "range",
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    return (
        placed.join(starts, ["tree", "range"])
        .withColumn("position", F.col("at") + F.col("shift"))
        .drop("range", "at", "shift")
    )


def _levels(size: int, height: int) -> int:
    """Levels above the leaves in a block of a tree with ``size`` nodes on the block's lowest level."""
    return min(height, (size - 1).bit_length())


def _build(height: int):
    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = _levels(block["size"][0].as_py(), height)
        nodes, root = build_block(block["digest"].to_pylist(), levels)
        return pa.table(
            {
                "tree": block["tree"][:1],
                "block": block["block"][:1],
                "nodes": pa.array([nodes]),
                "leaves": pa.array([block.num_rows], pa.int32()),
                "height": pa.array([levels], pa.int32()),
                "size": block["size"][:1],
                "root": pa.array([root]),
            }
        )

    return build


@dataclass
class Forest:
    """Trees in blocks, the lowest blocks first."""

    leaves: DataFrame
    blocks: list[DataFrame]
    height: int

    @property
    def roots(self) -> DataFrame:
        """``tree, root``: one row per tree."""
        return reduce(DataFrame.unionByName, [b.where("alone").select("tree", "root") for b in self.blocks])


def build_forest(nodes: DataFrame, order: list[str], height: int = BLOCK_HEIGHT) -> Forest:
    """Build one tree per ``tree`` over rows with a ``digest``, in the given order."""
    leaves = _numbered(nodes, order).withColumn("block", F.shiftright("position", height))
    leaves = stored(leaves, "numbered-leaves")
    blocks, row = [], leaves.select("tree", "block", "position", "digest", "size")
    while True:
        built = row.groupBy("tree", "block").applyInArrow(_build(height), _BLOCKS)
        blocks.append(stored(built.withColumn("alone", F.col("size") <= 1 << height), "tree-blocks"))
        row = blocks[-1].where("not alone").select(
            "tree",
            F.shiftright("block", height).alias("block"),
            F.col("block").alias("position"),
            F.col("root").alias("digest"),
            F.shiftright(F.col("size") + (1 << height) - 1, height).alias("size"),
        )
        if row.isEmpty():
            return Forest(leaves, blocks, height)


def _child_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            paths = [
                block_path(block["nodes"], leaf, block["leaves"], block["height"]) + block["above"]
                for leaf in range(block["leaves"])
            ]
            first = block["first"]
            yield pa.RecordBatch.from_pydict(
                {
                    "tree": pa.array([block["tree"]] * len(paths), pa.string()),
                    "position": pa.array(range(first, first + len(paths)), pa.int64()),
                    "above": pa.array(paths, pa.binary()),
                    "subroot": pa.array([block["subroot"]] * len(paths), pa.string()),
                    "top": pa.array([block["top"]] * len(paths), pa.string()),
                }
            )


def _leaf_paths(blocks: DataFrame) -> DataFrame:
    """The path from every leaf of the given blocks up, by its position in the tree."""
    return blocks.select("tree", "nodes", "leaves", "height", "above", "subroot", "top", "first").mapInArrow(
        _child_paths, _PATHS
    )


def _with_paths(forest: Forest, above: DataFrame) -> DataFrame:
    """The lowest blocks with the path from their root up, given ``tree, above, top`` of every tree."""
    known = None
    for blocks in reversed(forest.blocks):
        tops = blocks.where("alone").join(above, "tree").withColumn("subroot", F.col("root"))
        if known is not None:
            paths = _leaf_paths(known).withColumnRenamed("position", "block")
            tops = tops.unionByName(blocks.where("not alone").join(paths, ["tree", "block"]))
        known = tops.withColumn("first", F.shiftleft("block", forest.height))
    return known


def _proofs(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    columns = {name: [] for name in ("key", "leaf", "subroot", "root", "proof_sha256", "folded_root")}
    if blocks.num_rows:
        block = blocks.to_pylist()[0]
        for row in leaves.select(["key", "digest", "claimed", "position"]).to_pylist():
            place = row["position"] - block["first"]
            path = block_path(block["nodes"], place, block["leaves"], block["height"]) + block["above"]
            found = (row["key"], row["digest"], block["subroot"], block["top"])
            found += (proof_digest(path), fold(row["claimed"], path))
            for values, value in zip(columns.values(), found):
                values.append(value)
    types = [leaves.schema.field("key").type, *[pa.string()] * 5]
    return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types)})


def verify_rows(rows: DataFrame, height: int = BLOCK_HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and hold each row's claimed digest against it.

    ``rows`` has the columns ``key``, ``tree_group``, ``leaf`` (the digest stored in the
    manifest) and ``claimed`` (the digest of the row as it is now). Returns per row
    ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.
    """
    # A mark before the group keeps null apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree_group").cast("string")), F.lit(""))
    leaves = stored(rows.select("key", tree.alias("tree"), F.col("leaf").alias("digest"), "claimed"), "leaves")
    groups = build_forest(leaves, ["key", "digest", "claimed"], height)
    top_rows = groups.roots.select(F.lit("all").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    top = build_forest(top_rows, ["name"], height)
    root = top.roots.select("tree", F.lit(b"").alias("above"), F.col("root").alias("top"))
    above = top.leaves.join(_leaf_paths(_with_paths(top, root)), ["tree", "position"])
    above = stored(above.select(F.col("name").alias("tree"), "above", "top"), "group-paths")
    blocks = _with_paths(groups, above)
    key_type = dict(rows.dtypes)["key"]
    schema = f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = (
        groups.leaves.select("tree", "block", "position", "key", "digest", "claimed")
        .groupBy("tree", "block")
        .cogroup(blocks.groupBy("tree", "block"))
        .applyInArrow(_proofs, schema)
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
