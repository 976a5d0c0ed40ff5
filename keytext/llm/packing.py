"""Pack documents into training sequences of a fixed number of tokens.

Packing works on the histogram of piece lengths, which never has more entries than a
sequence has tokens. Patterns of one to three lengths that fill a sequence are listed,
and non-negative least squares finds how often to repeat each so that together they use
up the histogram. Repeats are rounded down; what is left over goes by best fit, longest
first. Pieces then look up their place by their rank among pieces of equal length.

Only documents longer than a sequence are cut. A null text is empty; every document
ends in a separator, so it has at least one token. Repeated rows are packed like others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keytext.llm.textarrays import text_bytes
from keytext.llm.tokens import text_encoder
from keytext.sources.tables import read_table
from keytext.workspace import stored

SEPARATOR_ID = 0
# Patterns are fitted on lengths in this many steps; packing itself is exact.
_STEPS = 128
# Ranks among equal lengths are worked out in so many lanes at once.
LANES = 128


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids`` (unsigned 32-bit, little-endian)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            rows, numbers, parts = [], [], []
            for row, text in enumerate(text_bytes(batch.column("text"))):
                ids = encoder.ids(text.tobytes()) + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(row)
                    numbers.append(number)
                    parts.append(ids[at : at + 4 * capacity])
            number = np.array(numbers, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(number),
                    pa.array(number.astype(np.int64) * capacity),
                    pa.array([len(part) // 4 for part in parts], pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                [id_col, "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pieces, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def _fill_patterns(steps: int) -> np.ndarray:
    """All falling triples that add up to ``steps``; zeros stand for no piece."""
    a, b = np.meshgrid(np.arange(steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], 1)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by active set: repeats whose pieces add up to ``histogram``."""
    usage = np.zeros((len(histogram), len(patterns)))
    for slot in range(patterns.shape[1]):
        np.add.at(usage, (patterns[:, slot], np.arange(len(patterns))), 1)
    usage[0] = 0
    repeats, active = np.zeros(len(patterns)), np.zeros(len(patterns), bool)
    tolerance = 1e-9 * max(1.0, histogram.sum())
    for _ in range(3 * len(histogram)):
        gain = usage.T @ (histogram - usage @ repeats)
        gain[active] = 0
        if gain.max() <= tolerance:
            break
        active[gain.argmax()] = True
        while active.any():
            fit = np.zeros(len(patterns))
            fit[active] = np.linalg.lstsq(usage[:, active], histogram, rcond=None)[0]
            low = active & (fit <= 0)
            if not low.any():
                repeats = fit
                break
            share = (repeats[low] / (repeats[low] - fit[low] + 1e-300)).min()
            repeats = repeats + share * (fit - repeats)
            active &= repeats > tolerance
            repeats[~active] = 0
    return repeats


def packed_patterns(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of exact lengths and their repeats that use up ``counts`` (pieces by length)."""
    left = counts.astype(np.int64).copy()
    packs: list[tuple[tuple[int, ...], int]] = []

    def longest(low: int, high: int) -> int:
        found = np.flatnonzero(left[low : high + 1])
        return low + int(found[-1]) if found.size else 0

    def take(lengths: list[int], most: int) -> int:
        repeats = min([most, *(int(left[n]) // lengths.count(n) for n in lengths)])
        for n in lengths:
            left[n] -= repeats
        return repeats

    steps = min(_STEPS, capacity)
    width = -(-capacity // steps)
    histogram = np.bincount(-(-np.arange(capacity + 1) // width), weights=left, minlength=steps + 1)[: steps + 1]
    patterns = _fill_patterns(steps)
    for pattern, repeats in zip(patterns.tolist(), np.floor(fitted_repeats(patterns, histogram)).astype(int).tolist()):
        sizes = [size for size in pattern if size]
        while repeats > 0:
            lengths: list[int] = []
            for size in sizes[:-1]:
                lengths.append(longest((size - 1) * width + 1, min(size * width, capacity - sum(lengths))))
            lengths.append(longest(1, capacity - sum(lengths)) if len(sizes) > 1 else longest((sizes[0] - 1) * width + 1, capacity))
            done = take(lengths, repeats) if all(lengths) else 0
            if not done:
                break
            packs.append((tuple(lengths), done))
            repeats -= done

    # Best fit, longest first, into what is still open; equal sequences are handled at once.
    free: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for lengths, repeats in packs:
        free.setdefault(capacity - sum(lengths), []).append((lengths, repeats))
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = min((space for space, groups in free.items() if space >= length and groups), default=None)
            if room is None:
                each = min(count, capacity // length)
                free.setdefault(capacity - each * length, []).append(((length,) * each, count // each))
                count %= each
                continue
            lengths, repeats = free[room].pop()
            used = min(count, repeats)
            if repeats > used:
                free[room].append((lengths, repeats - used))
            free.setdefault(room - length, []).append(((*lengths, length), used))
            count -= used
    return [group for groups in free.values() for group in groups]


def _places(packs: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Sorted keys (length, first rank) with the sequence and offset that start there."""
    rows, used, sequence = [], [0] * (capacity + 1), 0
    for lengths, repeats in packs:
        offset = 0
        for length in lengths:
            rows.append(((length << 48) + used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack_pieces(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces; ``keys`` name a piece."""
    laned = pieces.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(LANES)).cast("int"))
    counted = laned.groupBy("length", "_lane").count().toPandas().sort_values(["length", "_lane"])
    counts = np.bincount(counted["length"], weights=counted["count"], minlength=capacity + 1).astype(np.int64)
    starts = np.zeros((capacity + 1, LANES), np.int64)
    starts[counted["length"], counted["_lane"]] = counted.groupby("length")["count"].cumsum() - counted["count"]
    first_keys, sequences, offsets = _places(packed_patterns(counts, capacity), capacity)

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, lane, rank = (batch.column(name).to_numpy() for name in ("length", "_lane", "_rank"))
            key = (length << 48) + starts[length, lane] + rank
            at = np.searchsorted(first_keys, key, "right") - 1
            columns = [batch.column(name) for name in names]
            columns += [pa.array(sequences[at] + key - first_keys[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    ranked = laned.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_lane").orderBy(*keys)).cast("long") - 1
    )
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Every piece of ``docs`` with its place, its ids told by their CRC-32."""
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), capacity, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
