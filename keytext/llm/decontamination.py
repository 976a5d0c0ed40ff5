"""Find benchmark passages that leaked into documents, whole or lightly edited.

Texts are compared as UTF-8 bytes with A-Z and accented
Latin capitals in lower case and runs of white space as one
space. A document holds a passage if some stretch of it becomes the passage by at most
``edit_rate`` of the passage's length in single-byte edits.

By the q-gram lemma, such a stretch shares all but ``q`` q-grams per edit with the
passage, and those lie near one diagonal. So shared q-grams are counted in overlapping
bands of diagonals, only bands that reach the bound are kept, and banded alignment then
decides. Documents are read where they lie; passages travel to them in blocks of
bounded size, so neither table has to fit anywhere.

Passages below ``edit_bytes`` resemble too much by chance once edited, so they have to
occur unedited, and not as part of longer words. Scripts written without spaces have no
such word limits. Passages below eight bytes say nothing about a document and are left
out.

Null texts hold nothing. Equal passages are reported under each of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.llm.textarrays import is_gap, text_bytes
from keytext.sources.tables import read_table

Q = 8
_TABLE_BITS = 22
# Keeps diagonals positive; no passage is longer.
_LONGEST = 1 << 30
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def plain_text(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text as it is compared, and where each of its bytes stood before."""
    gap = is_gap(text)
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    keep[:1] = True
    out = _LOWER[text]
    out[gap] = 32
    accented = (out[:-1] == 0xC3) & (out[1:] >= 0x80) & (out[1:] <= 0x9E) & (out[1:] != 0x97)
    out[1:][accented] += 32
    kept = np.flatnonzero(keep)
    return out[kept], kept


def _grams(text: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one integer."""
    count = max(0, len(text) - Q + 1)
    out = np.empty(count, np.uint64)
    for start in range(min(Q, count)):
        whole = (len(text) - start) // Q
        out[start::Q] = text[start : start + whole * Q].view("<u8")
    return out


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


class PassageIndex:
    """The q-grams of a block of passages, by value."""

    def __init__(self, passages: list[bytes], edit_rate: float, edit_bytes: int):
        self.texts = [plain_text(np.frombuffer(text, np.uint8))[0] for text in passages]
        self.short = [len(text) < edit_bytes for text in self.texts]
        grams = [_grams(text) for text in self.texts]
        sizes = np.array([len(g) for g in grams])
        # An edit budget that leaves at least one shared q-gram to ask for.
        allowed = [0 if short else int(edit_rate * len(t)) for t, short in zip(self.texts, self.short)]
        self.edits = np.minimum(np.array(allowed), (sizes - 1) // Q)
        self.least = sizes - Q * self.edits
        values = np.concatenate(grams)
        order = np.argsort(values, kind="stable")
        self.values, first = np.unique(values[order], return_index=True)
        self.first = np.append(first, len(values))
        self.passage = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.offset = np.concatenate([np.arange(n) for n in sizes])[order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[_cell(values)] = True

    def bands(self, text: np.ndarray) -> list[tuple[int, int]]:
        """Passages and bands of diagonals in which enough q-grams are shared."""
        grams = _grams(text)
        at = np.flatnonzero(self.seen[_cell(grams)])
        if not at.size:
            return []
        value = np.minimum(np.searchsorted(self.values, grams[at]), len(self.values) - 1)
        found = self.values[value] == grams[at]
        at, value = at[found], value[found]
        counts = self.first[value + 1] - self.first[value]
        if not counts.size:
            return []
        ends = np.cumsum(counts)
        entry = np.arange(ends[-1]) + np.repeat(self.first[value] - ends + counts, counts)
        passage = self.passage[entry]
        band = (np.repeat(at, counts) - self.offset[entry] + _LONGEST) // (self.edits[passage] + 1)
        keys, shared = np.unique((passage << 40) + band, return_counts=True)
        both = shared.copy()
        both[:-1] += np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)
        good = both >= self.least[keys >> 40]
        return [(int(key >> 40), int(key & ((1 << 40) - 1))) for key in keys[good]]


def aligned(passage: np.ndarray, text: np.ndarray, first: int, width: int, edits: int) -> tuple[int, int, int] | None:
    """The cheapest stretch of ``text`` that starts within ``width`` bytes from ``first``.

    Returns its edits, start and end, or nothing if it takes more than ``edits``. Only
    cells within ``edits`` of the band are filled. Each cell holds its cost and, in the
    low bits, where its stretch started.
    """
    first, width = first - edits, width + 2 * edits
    padded = np.zeros(len(passage) + width + 1, np.uint8)
    low, high = max(first, 0), min(first + len(padded), len(text))
    if low < high:
        padded[low - first : high - first] = text[low:high]
    one = 1 << 32
    steps = np.arange(width, dtype=np.int64) * one
    cost = np.arange(width, dtype=np.int64)
    for row, letter in enumerate(passage):
        after = cost + np.where(padded[row : row + width] == letter, 0, one)
        after[:-1] = np.minimum(after[:-1], cost[1:] + one)
        cost = np.minimum.accumulate(after - steps) + steps
    end = int(cost.argmin())
    spent, start = int(cost[end]) >> 32, int(cost[end]) & (one - 1)
    if spent > edits:
        return None
    return spent, max(first + start, 0), min(first + end + len(passage), len(text))


def _spaced(letter: str) -> bool:
    """Whether this is a letter or digit of a script that puts spaces between words."""
    unspaced = "\u0e00" <= letter < "\u10a0" or "\u1780" <= letter < "\u1800" or letter >= "\u2e80"
    return letter.isalnum() and not unspaced


def _inside_word(text: np.ndarray, at: int) -> bool:
    before = text[max(0, at - 4) : at].tobytes().decode(errors="ignore")[-1:]
    after = text[at : at + 4].tobytes().decode(errors="ignore")[:1]
    return _spaced(before) and _spaced(after)


def unedited(passage: np.ndarray, text: np.ndarray, first: int) -> tuple[int, int, int] | None:
    """The passage as whole words of ``text`` at ``first`` or one byte on, like ``aligned``."""
    for start in (first, first + 1):
        end = start + len(passage)
        if start >= 0 and np.array_equal(text[start:end], passage):
            if not _inside_word(text, start) and not _inside_word(text, end):
                return 0, start, end
    return None


def _search(ids: list, passages: list[bytes], edit_rate: float, edit_bytes: int, id_name: str):
    index = PassageIndex(passages, edit_rate, edit_bytes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, original in enumerate(text_bytes(batch.column("text"))):
                text, kept = plain_text(original)
                best: dict[int, tuple[int, int, int]] = {}
                for passage, band in index.bands(text):
                    wide = int(index.edits[passage]) + 1
                    first = band * wide - _LONGEST
                    if index.short[passage]:
                        hit = unedited(index.texts[passage], text, first)
                    else:
                        hit = aligned(index.texts[passage], text, first, 2 * wide, wide - 1)
                    if hit and hit < best.get(passage, (len(text) + 1,)):
                        best[passage] = hit
                for passage, (edits, start, end) in best.items():
                    begins = np.cumsum(original & 0xC0 != 0x80)
                    last = kept[end - 1] if end > start else kept[start]
                    rows.append(row)
                    found.append((ids[passage], edits, int(begins[kept[start]]) - 1, int(begins[last])))
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                ["id", id_name, "edits", "start", "end"],
            )

    return search


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    edit_rate: float = 0.1,
    edit_bytes: int = 40,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """One row per document and passage it holds: the best stretch's edits and character span."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"`id` {rows.schema['id'].dataType.simpleString()}, `{item_col}` long, edits long, start long, end long"
    text = F.regexp_replace("text", r"^\s+|\s+$", "")
    passages = benchmark.select(F.col(item_col).cast("long").alias("item"), text.alias("text")).where(
        F.octet_length(F.regexp_replace("text", r"\s+", " ")) >= Q
    )
    found, ids, texts, size = [], [], [], 0

    def close_block() -> None:
        found.append(rows.mapInArrow(_search(list(ids), list(texts), edit_rate, edit_bytes, item_col), schema))

    for passage in passages.toLocalIterator():
        ids.append(passage.item)
        texts.append(passage.text.encode())
        size += len(texts[-1])
        if size >= block_bytes:
            close_block()
            ids, texts, size = [], [], 0
    if texts:
        close_block()
    if not found:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.withColumnRenamed("id", id_col)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with the document's id."""
    return leaked_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
