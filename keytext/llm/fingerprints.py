"""Document fingerprints from prefix hashes.

A running polynomial hash over a text's characters gives the hash of any stretch as a
difference, so two stretches compare in constant time wherever they lie. A fingerprint
keeps the hashes of beginnings and endings of the text at lengths that grow by an
eighth. Binary search over two fingerprints then finds how much the texts have in
common at their start and at their end, without the texts.

For what texts share between their edits, the whole text is also cut into spans of mostly
9 to 31 characters. Cuts depend only on the characters around them, so an edit changes
the spans near it and no others. A fingerprint keeps the 128 lowest span hashes; a span's
repeats count as spans of their own.

Equal texts have equal fingerprints, and only they have likeness 1. Otherwise it is the
larger of two shares: of the longer text that the common start and end cover, read off
the kept lengths and so up to a ninth short; and of spans that the texts have in common,
which is an estimate (standard error at most 0.06) once a text has more than 128 spans.
A null text is empty.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.llm.textarrays import mix

# Two primes below 2^31 and a base for each.
_FIELDS = ((2147483647, 911382323), (2147483629, 972663749))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_HEAD = 24
# Spans whose hashes are kept, and characters on each side that a cut has to stand out from.
_KEPT_SPANS, _REACH = 128, 8
# Spans of at least twice this length are divided.
_PIECE = 16
_GRAM = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_STEP = 1 << 16


def _power_table(field: int, size: int) -> np.ndarray:
    prime, base = _FIELDS[field]
    table = _powers[field]
    while len(table) < size:
        step = pow(base, len(table), prime)
        table = np.concatenate([table, table * np.uint64(step) % np.uint64(prime)])
    _powers[field] = table
    return table


class PrefixHashes:
    """Hashes of all beginnings of a text of 32-bit characters."""

    def __init__(self, text: np.ndarray):
        self.length = len(text)
        self._sums = []
        for field, (prime, _) in enumerate(_FIELDS):
            terms = (text + np.uint64(1)) * _power_table(field, self.length + 1)[: self.length] % np.uint64(prime)
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._sums.append(sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per stretch, equal for equal stretches at any place in any text."""
        out = np.zeros(len(starts), np.uint64)
        for field, (prime, _) in enumerate(_FIELDS):
            sums, p = self._sums[field], np.uint64(prime)
            value = (sums[ends] - sums[starts]) % p
            out = (out << np.uint64(32)) ^ (value * _inverse_powers(field, starts) % p)
        return mix(out)


@cache
def _inverse_tables(field: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to each negated exponent below ``_STEP``, and to each multiple of ``_STEP``."""
    prime, base = _FIELDS[field]
    tables = []
    for step in (1, _STEP):
        table = np.ones(1, np.uint64)
        while len(table) < _STEP:
            table = np.concatenate([table, table * np.uint64(pow(base, -step * len(table), prime)) % np.uint64(prime)])
        tables.append(table)
    return tables[0], tables[1]


def _inverse_powers(field: int, exponents: np.ndarray) -> np.ndarray:
    """The base to each negated exponent."""
    ones, steps = _inverse_tables(field)
    return ones[exponents % _STEP] * steps[exponents // _STEP] % np.uint64(_FIELDS[field][0])


def _cuts(text: np.ndarray) -> np.ndarray:
    """Places where the hash of the next four characters is the lowest around."""
    count = len(text) - len(_GRAM) + 1
    if count < 2:
        return np.empty(0, np.int64)
    grams = np.full(count + 2 * _REACH, 0xFFFFFFFF, np.uint32)
    here = grams[_REACH:-_REACH]
    here[:] = 0
    for at, factor in enumerate(_GRAM):
        here += text[at : at + count] * factor
    here ^= here >> np.uint32(15)
    here *= _GRAM[0]
    lowest = grams
    for width in (1, 2, 4):
        lowest = np.minimum(lowest[:-width], lowest[width:])
    return np.flatnonzero((here < lowest[:count]) & (here <= lowest[_REACH + 1 :][:count]))


def _divided(edges: np.ndarray) -> np.ndarray:
    """The edges and more inside long spans, so that a monotonous stretch counts by its length."""
    pieces = np.maximum(np.diff(edges) // _PIECE, 1)
    ends = np.cumsum(pieces)
    within = np.arange(ends[-1]) - np.repeat(ends - pieces, pieces)
    return np.append(np.repeat(edges[:-1], pieces) + within * _PIECE, edges[-1])


def _span_marks(spans: np.ndarray) -> np.ndarray:
    """The lowest hashes of a text's spans, with every repeat told from the first."""
    spans = np.sort(spans)
    place = np.arange(len(spans), dtype=np.uint64)
    first = place.copy()
    first[1:][spans[1:] == spans[:-1]] = 0
    repeat = place - np.maximum.accumulate(first)
    marks = mix(spans + repeat * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return np.sort(marks)[:_KEPT_SPANS]


def _lengths() -> Iterator[int]:
    at = 1
    while at < 1 << 40:
        yield at
        at += max(1, at // 8)


_LENGTHS = np.fromiter(_lengths(), np.int64)


def _kept_lengths(length: int) -> np.ndarray:
    """1 to 8, then each an eighth longer, up to ``length``."""
    return _LENGTHS[: np.searchsorted(_LENGTHS, length, "right")]


def _fingerprint(text: np.ndarray) -> bytes:
    size, kept, cuts = len(text), _kept_lengths(len(text)), _cuts(text)
    edges = _divided(np.concatenate([[0], cuts[cuts > 0], [size]])) if size else np.zeros(1, np.int64)
    starts = np.concatenate([[0], np.zeros(len(kept), np.int64), size - kept, edges[:-1]])
    ends = np.concatenate([[size], kept, np.full(len(kept), size), edges[1:]])
    whole, marks, spans = np.split(PrefixHashes(text).spans(starts, ends), [1, 1 + 2 * len(kept)])
    parts = [
        np.array([size, whole[0], len(spans)], "<u8"),
        _span_marks(spans).astype("<u4"),
        marks.astype("<u4"),
    ]
    return base64.b64encode(b"".join(part.tobytes() for part in parts))


def _common(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> int:
    """The longest kept length at which both agree; agreeing there means agreeing before."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[middle - 1] == b[middle - 1]:
            low = middle
        else:
            high = middle - 1
    return int(lengths[low - 1]) if low else 0


def _shared_spans(a: np.ndarray, b: np.ndarray, counts: list[int]) -> float:
    """The share of the spans of the text with more of them that the other one has too."""
    _, holders = np.unique(np.concatenate([a, b]), return_counts=True)
    # Of the lowest hashes of both texts together, the part that both have.
    both = float((holders[:_KEPT_SPANS] > 1).mean())
    return both / (1 + both) * sum(counts) / max(1, *counts)


def _likeness(one: str, other: str) -> float:
    if one == other:
        return 1.0
    prints = [base64.b64decode(x) for x in (one, other)]
    (a, _, a_spans), (b, _, b_spans) = (np.frombuffer(x[:_HEAD], "<u8").tolist() for x in prints)
    longer = max(a, b)
    kept = [min(count, _KEPT_SPANS) for count in (a_spans, b_spans)]
    values = [np.frombuffer(x[_HEAD:], "<u4") for x in prints]
    ends = [x[count:].reshape(2, -1) for x, count in zip(values, kept)]
    lengths = _kept_lengths(longer)
    covered = sum(_common(ends[0][end], ends[1][end], lengths) for end in (0, 1)) / longer
    spans = _shared_spans(*(x[:count] for x, count in zip(values, kept)), [a_spans, b_spans])
    return min(1 - 1 / longer, max(covered, spans))


def text_fingerprint(text: str | None) -> str:
    """One text's fingerprint."""
    return _fingerprint(np.frombuffer((text or "").encode("utf-32-le"), "<u4")).decode()


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([text_fingerprint(text.as_py()) for text in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def _likenesses(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones.to_pylist(), others.to_pylist())
    return pa.array([_likeness(a, b) if a and b else None for a, b in pairs], pa.float64())


def compared_texts(
    batches: Iterator[pa.RecordBatch], text_col: str, others: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: texts give way to fingerprints, with the likeness of some to the first.

    ``others`` maps the column of each further text to the name of its likeness to
    ``text_col``. Texts leave the worker only as fingerprints, and a text that the row
    before had too is not fingerprinted again.
    """
    texts, known = [text_col, *others], {}
    for batch in batches:
        prints: dict[str, list[str]] = {name: [] for name in texts}
        for row in zip(*(batch.column(name) for name in texts)):
            values = [value.as_py() or "" for value in row]
            known = {text: known.get(text) or text_fingerprint(text) for text in values}
            for name, text in zip(texts, values):
                prints[name].append(known[text])
        for name in texts:
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, name, pa.array(prints[name], pa.string()))
        for name, near in others.items():
            alike = [_likeness(a, b) for a, b in zip(prints[text_col], prints[name])]
            batch = batch.append_column(near, pa.array(alike, pa.float64()))
        yield batch


def fingerprint(text: Column) -> Column:
    """The text's fingerprint as a string."""
    return _fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprinted texts are, 0 to 1; null if either fingerprint is."""
    return _likenesses(one, other)
