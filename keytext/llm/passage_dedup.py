"""Remove passages that an earlier document already holds.

A passage is a run of ``window`` consecutive words. Matching goes by doubling: runs of
half that length are compared first, and only where one is found in two documents is it
extended to the full length and compared again. Of the half-length runs, each full
window only puts forward the one with the smallest hash, so equal windows put forward
equal runs while the first comparison handles a small share of all positions.

Every word covered by a window that also starts in a document with a smaller id goes.
Windows are judged on the input, not on what other removals leave. What stays is joined
by single spaces. A null text has no words; texts shorter than a window keep all of
theirs. Rows without an id are never matched; rows with equal ids never match each
other. Other columns pass through; ``n_words`` and ``n_removed`` of the input are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.llm.textarrays import sorted_distinct, text_bytes, window_hashes, word_hashes
from keytext.sources.tables import read_table


def _smallest_half(words: np.ndarray, window: int) -> np.ndarray:
    """For every full window, the smallest hash among the half-length runs inside it."""
    low = window_hashes(words, window // 2)
    width, want = 1, window - window // 2 + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def _half_runs(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in text_bytes(batch.column("text")):
                words = word_hashes(text)
                found.append(sorted_distinct(_smallest_half(words, window)) if len(words) >= window else words[:0])
            at = np.repeat(np.arange(len(found)), [len(x) for x in found])
            take = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(take) for name in ("id", "row_a", "row_b")]
                + [pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))],
                ["id", "row_a", "row_b", "run"],
            )

    return runs


def _full_windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = batch.column("runs")
            for row, text in enumerate(text_bytes(batch.column("text"))):
                words = word_hashes(text)
                runs = np.sort(alive[row].values.to_numpy(zero_copy_only=False).view(np.uint64))
                low = _smallest_half(words, window)
                at = np.searchsorted(runs, low)
                at[at == len(runs)] = 0
                starts = np.flatnonzero(runs[at] == low).astype(np.int32)
                take = pa.array(np.full(len(starts), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).take(take) for name in ("id", "row_a", "row_b")]
                    + [pa.array(starts), pa.array(window_hashes(words, window)[starts].view(np.int64))],
                    ["id", "row_a", "row_b", "start", "passage"],
                )

    return windows


def _in_two_documents(found: DataFrame, key: str) -> DataFrame:
    return (
        found.groupBy(key)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
        .drop("last_id")
    )


_KEPT = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")


def _without(window: int):
    @F.arrow_udf(_KEPT)
    def kept(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out, totals, removed = [], [], []
        for row, text in enumerate(text_bytes(texts)):
            words = text.tobytes().split()
            totals.append(len(words))
            if starts[row].is_valid:
                at = starts[row].values.to_numpy(zero_copy_only=False)
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            out.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    return kept


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """``docs`` with passages of earlier documents cut out, plus ``n_words`` (before) and ``n_removed``."""
    if window < 2:
        raise ValueError("a passage needs at least two words")
    # Packed into one column, the input's columns clash with none that are added here. Two
    # hashes name a row: they stay valid join keys for null ids and repeated ids.
    rows, doc = docs.drop("n_words", "n_removed"), F.col("doc")
    keyed = rows.select(
        F.struct("*").alias("doc"), F.xxhash64(id_col, text_col).alias("row_a"), F.hash(text_col, id_col).alias("row_b")
    )
    texts = [doc[id_col].alias("id"), "row_a", "row_b", doc[text_col].alias("text")]
    key = f"id {rows.schema[id_col].dataType.simpleString()}, row_a long, row_b int"
    runs = keyed.select(*texts).mapInArrow(_half_runs(window), f"{key}, run long")
    alive = (
        runs.join(_in_two_documents(runs, "run").select("run"), "run")
        .groupBy("row_a", "row_b")
        .agg(F.collect_set("run").alias("runs"))
    )
    windows = (
        keyed.join(alive, ["row_a", "row_b"])
        .select(*texts, "runs")
        .mapInArrow(_full_windows(window), f"{key}, start int, passage long")
    )
    gone = (
        windows.join(_in_two_documents(windows, "passage"), "passage")
        .where(F.col("id") > F.col("first_id"))
        .groupBy("row_a", "row_b")
        .agg(F.collect_set("start").alias("starts"))
    )
    kept = keyed.join(gone, ["row_a", "row_b"], "left").select(
        "doc", _without(window)(doc[text_col], F.col("starts")).alias("kept")
    )
    columns = [F.col("kept.text").alias(c) if c == text_col else doc[c].alias(c) for c in rows.columns]
    return kept.select(*columns, "kept.n_words", "kept.n_removed")


def passage_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses, with the SHA-256 of what stays."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
