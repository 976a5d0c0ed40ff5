"""A quality classifier: one learned vector per word and character n-gram, averaged.

Every word, pair of neighbouring words and run of three or four bytes inside a word is
hashed to a row of one embedding table, whatever its language. So is every word that
comes again within the next few words, by its distance only, since repetition tells
more than which word repeats. A document is the mean of its rows; a softmax layer on
top gives the probability of label 1. Table and layer are trained together by
stochastic gradient descent in NumPy.

Training takes at most ``sample`` labelled documents of each label, those with the
lowest hash of their id, which bounds the driver's work. Scores are corrected for the
labels' true shares. Scoring is linear in the rows, so tasks get one number per row.

Null and empty texts have no rows and score as the labels' share. Rows with null labels
are not learned from. With no labelled document at all, every text scores one half; with
documents of one label only, training raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.llm.textarrays import is_gap, text_bytes, window_hashes, word_hashes
from keytext.sources.tables import read_table

_BITS = 18
_DISTANCES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rows_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _MULTIPLIER >> np.uint64(64 - _BITS)).astype(np.int32)


def _text_rows(text: np.ndarray) -> list[np.ndarray]:
    words = word_hashes(text)
    found = [_rows_of(words), _rows_of(window_hashes(words, 2))]
    for distance in range(1, _DISTANCES + 1):
        again = int((words[distance:] == words[:-distance]).sum())
        found.append(np.full(again, distance, np.int32))
    gap, wide = is_gap(text), text.astype(np.uint32)
    three = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
    found.append(_rows_of(three[~gap[1:-1]].astype(np.uint64)))
    four = three[:-1] | wide[3:] << 24
    found.append(_rows_of(four[~(gap[1:-2] | gap[2:-1])].astype(np.uint64) + np.uint64(1 << 32)))
    return found


def table_rows(text: np.ndarray, block: int = 1 << 18) -> Iterator[np.ndarray]:
    """Rows of the embedding table that a text averages, in blocks for long texts."""
    for at in range(0, len(text), block):
        yield from _text_rows(text[at : at + block])


def trained_rows(
    texts: list[np.ndarray], labels: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 1.0, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Each table row's pull towards label 1, and the layer's bias."""
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / size, 1 / size, (1 << _BITS, size)).astype(np.float32)
    layer, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        rows = np.concatenate([np.empty(0, np.int32), *table_rows(text)])
        rows, counts = np.unique(rows, return_counts=True)
        documents.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    steps = epochs * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = random.permutation(len(documents))
        at = order[step % len(documents)]
        rows, shares = documents[at]
        vectors = table[rows]
        mean = shares @ vectors
        logits = layer @ mean + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[at]] -= 1
        now = rate * (1 - step / steps)
        # Shares are small, so the table learns faster than the layer.
        table[rows] = vectors - 20 * now * shares[:, None] * (error @ layer)
        layer -= now * np.outer(error, mean)
        bias -= 0.1 * now * error
    return table @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, sample: int
) -> tuple[pa.Table, float] | None:
    """Up to ``sample`` texts of either label, and the log odds of label 1 among all rows learned from.

    Nothing if no document has a label to learn from.
    """
    known = labels.where(F.col(label).isin(0, 1) & learn).select("doc_id", F.col(label).alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if not counts or docs.isEmpty():
        return None
    if len(counts) < 2:
        raise ValueError(f"training needs documents of both labels of {label}")
    picked = known.where("label = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    picked = picked.unionByName(known.where("label = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toArrow()
    return rows.sort_by([("doc_id", "ascending")]).combine_chunks(), float(np.log(counts[1] / counts[0]))


def quality_model(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = 3000) -> tuple[np.ndarray, float]:
    """Pulls and bias of a model trained on the labelled documents that ``learn`` lets in."""
    found = labelled_sample(docs, labels, "quality", learn, sample)
    if found is None:
        return np.zeros(1 << _BITS, np.float32), 0.0
    rows, odds = found
    target = rows["label"].to_numpy().astype(int)
    pulls, bias = trained_rows(list(text_bytes(rows["text"].combine_chunks())), target)
    seen = np.log(max(1, target.sum()) / max(1, len(target) - target.sum()))
    return pulls, bias + odds - seen


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The probability of label 1, from 0 to 1."""
    pulls, bias = model

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for value in text_bytes(texts):
            total, count = 0.0, 0
            for rows in table_rows(value):
                total += float(pulls[rows].sum(dtype=np.float64))
                count += len(rows)
            out.append(1 / (1 + np.exp(-(total / max(1, count) + bias))))
        return pa.array(out, pa.float64())

    return score(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether the id's CRC-32 puts a document into the fold that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, by a model that learned from four of five folds."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality_model(docs, labels, ~held_out(5, 0))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
