"""NumPy views of Arrow text columns, with word and window hashes for whole texts.

Words are runs of anything but space, tab, newline, vertical tab, form feed and
carriage return. These six are single bytes in UTF-8, so texts are cut as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_GAPS = b" \t\n\v\f\r"

# Long texts are hashed in blocks of about this many bytes, cut between words.
_BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240501)
_BYTE_CODE = _random.integers(0, 2**64, 256, np.uint64)
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[65:91] = _BYTE_CODE[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's UTF-8 bytes as a view into the column; a null row is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for start, end, keep in zip(ends[:-1].tolist(), ends[1:].tolist(), valid.tolist()):
        yield data[start:end] if keep else data[:0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def is_gap(text: np.ndarray) -> np.ndarray:
    return (text == 32) | (text - np.uint8(9) < 5)


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = is_gap(text)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[0::2], edges[1::2]


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """A 64-bit hash of every span of bytes; equal spans have equal hashes wherever they stand."""
    up, down = _power_tables(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(codes[text] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _block_hashes(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return span_hashes(text, *word_spans(text), codes)


def word_hashes(text: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` reads A-Z as a-z."""
    codes = _BYTE_CODE_FOLDED if fold_case else _BYTE_CODE
    if len(text) <= _BLOCK:
        return _block_hashes(text, codes)
    parts, at = [], 0
    while at < len(text):
        end = min(at + _BLOCK, len(text))
        if end < len(text):
            gaps = np.flatnonzero(is_gap(text[at:end]))
            if gaps.size:
                end = at + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(is_gap(text[end:]))
                end = end + int(later[0]) if later.size else len(text)
        parts.append(_block_hashes(text[at:end], codes))
        at = end
    return np.concatenate(parts)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(_BASE) + right)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, built by doubling shorter runs."""
    if size == 1 or len(words) < size:
        return words[: max(0, len(words) - size + 1)]
    half = size // 2
    runs = window_hashes(words, half)
    runs = _joined(runs[: len(words) - 2 * half + 1], runs[half:])
    return _joined(runs[:-1], words[2 * half :]) if size % 2 else runs


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]
