"""Toxicity by compression distance: which of two dictionaries shortens a text more.

Two Zstandard dictionaries are made from labelled documents, one of toxic text and one
of ordinary text. Every word of a document is a window of up to 12 bytes. It is
compressed with both, and counts as a hit if the toxic dictionary saves more bytes than
a threshold. Where text runs on without white space, windows overlap: one starts after
every mark, and in long words and in scripts written without spaces one starts at every
character, so no part of a run goes unread. Threshold
and hit counts are calibrated on labelled documents that made no dictionary.

Documents are labelled, not words, so most of a toxic document is ordinary. The toxic
dictionary therefore holds only the word beginnings that set toxic documents apart.
They are counted by the different words that follow them, so that copies of one
passage do not pass for evidence. A word is compressed as one four-byte symbol for each
of its beginnings: it matches a dictionary as far as it starts like one of its words,
and chance matches inside words do not count.

At most ``sample`` labelled documents of each label are learned from, those with the
lowest hash of their id. A null or empty text has no hits and gets the lowest score of
its length. Null labels are left out. With no labelled document at all, every text scores
one half; with documents of one label only, training raises an error.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.llm.quality import held_out, labelled_sample
from keytext.llm.textarrays import text_bytes
from keytext.sources.tables import read_table

_MARKS = b".,!?;:|\"'()$&%#*"
# Marks inside a run: ASCII ones, general punctuation, CJK and full-width marks.
_INNER = re.compile(
    rb"(?:[!-/:-@\[-`{-~]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\x84\x88-\x9f]|\xef\xbc[\x81-\x8f\x9a-\xa0])+"
)
_CHARACTER = re.compile(rb"[^\x80-\xbf]")
_WIDE = re.compile(rb"[\xe0-\xff]")
# Letters of a word that are looked at, and the shortest beginning that can tell.
_LONGEST, _SHORTEST = 12, 3
_DICTIONARY_BYTES = 1 << 16
_STORE_WORDS = 400_000
# Longer runs are not stored whole, only their windows.
_STORE_BYTES = 64
_THRESHOLDS = range(4, 21, 2)
_SYMBOLS = np.random.default_rng(11).integers(0, 2**64, (_LONGEST + 1, 256), np.uint64)


def _windows(run: bytes) -> list[bytes]:
    """The windows of a run between white space, which together hold all of its letters."""
    run = run.strip(_MARKS)
    if len(run) <= _LONGEST and run.isalnum():
        return [run]
    windows, start = [], 0
    for mark in [*_INNER.finditer(run), None]:
        part = run[start : mark.start()] if mark else run[start:]
        if mark:
            # A word can also be spelled with marks inside.
            windows.append(run[start : start + _LONGEST])
            start = mark.end()
        if len(part) > _LONGEST or _WIDE.search(part):
            windows.extend(part[at.start() : at.start() + _LONGEST] for at in _CHARACTER.finditer(part))
        elif part:
            windows.append(part)
    return windows


def _words(text: bytes) -> list[bytes]:
    return [window for run in text.lower().split() for window in _windows(run)]


def _symbols(word: bytes) -> bytes:
    letters = np.frombuffer(word, np.uint8)
    sums = np.cumsum(_SYMBOLS[np.arange(len(letters)), letters]) * np.uint64(0xD6E8FEB86659FD93)
    return (sums >> np.uint64(32)).astype("<u4").tobytes()


def _contexts(texts: Iterable[bytes]) -> tuple[Counter, Counter]:
    """How many different words follow each beginning of a word, and each word."""
    pairs = set()
    for text in texts:
        words = _words(text)
        pairs.update(zip(words, [*words[1:], b""]))
    words, beginnings = Counter(word for word, _ in pairs), Counter()
    for word, count in words.items():
        for end in range(_SHORTEST, len(word) + 2):
            beginnings[(word + b" ")[:end]] += count
    return beginnings, words


def telling_beginnings(toxic: list[bytes], ordinary: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """Word beginnings that set toxic texts apart, and ordinary words, both rarest first."""
    (ours, _), (theirs, words) = _contexts(toxic), _contexts(ordinary)
    scale = sum(map(len, toxic)) / max(1, sum(map(len, ordinary)))
    least = max(3, 0.005 * len(toxic))
    telling = {b: n for b, n in ours.items() if n >= least and (theirs[b] + 0.5) * scale <= 0.04 * n}
    longer = Counter()
    for beginning, count in telling.items():
        longer[beginning[:-1]] = max(longer[beginning[:-1]], count)
    kept: set[bytes] = set()
    for beginning in sorted(telling, key=len):
        # A beginning whose words nearly all go on alike is represented by the longer one.
        if longer[beginning] < 0.8 * telling[beginning] and not any(
            beginning[:end] in kept for end in range(_SHORTEST, len(beginning))
        ):
            kept.add(beginning)
    frequent = [word + b" " for word, _ in words.most_common(_DICTIONARY_BYTES // 32)]
    return sorted(kept, key=lambda b: (telling[b], b)), frequent[::-1]


class WindowSavings(dict):
    """Bytes that the toxic dictionary saves over the ordinary one, by run and window of the run."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                compression_params=settings,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for content in (toxic, ordinary)
        )
        self._by_window: dict[bytes, int] = {}

    def _saved(self, window: bytes) -> int:
        saved = self._by_window.get(window)
        if saved is None:
            symbols = _symbols(window + b" ")
            saved = len(self._ordinary.compress(symbols)) - len(self._toxic.compress(symbols))
            if len(self._by_window) >= _STORE_WORDS:
                self._by_window.clear()
            self._by_window[window] = saved
        return saved

    def __missing__(self, run: bytes) -> tuple[int, ...]:
        saved = tuple(map(self._saved, _windows(run)))
        if len(run) <= _STORE_BYTES:
            if len(self) >= _STORE_WORDS:
                self.clear()
            self[run] = saved
        return saved

    def of_text(self, text: bytes) -> np.ndarray:
        """The savings of all windows of a text."""
        return np.fromiter(chain.from_iterable(map(self.__getitem__, text.lower().split())), np.int64)


def _measures(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.log1p(words)], 1)


def _logistic(measures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held towards zero."""
    weights = np.zeros(measures.shape[1])
    hold = np.diag([1e-6, 0.1, 0.1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-measures @ weights))
        slope = measures.T @ (labels - chance) - hold @ weights
        bend = (measures * (chance * (1 - chance))[:, None]).T @ measures + hold
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = 1500) -> dict:
    """Both dictionaries, the threshold and the weights that turn hits into a probability."""
    labelled = labelled_sample(docs, labels, "toxic", learn, sample)
    if labelled is None:
        return {"toxic": bytes(16), "ordinary": bytes(16), "threshold": _THRESHOLDS[0], "weights": np.zeros(3)}
    rows, odds = labelled
    texts = [text.tobytes() for text in text_bytes(rows["text"].combine_chunks())]
    toxic = rows["label"].to_numpy().astype(bool)
    turn = np.zeros(len(texts), int)
    for label in (False, True):
        turn[toxic == label] = np.arange((toxic == label).sum()) % 3
    parts = [[t for t, is_toxic, n in zip(texts, toxic, turn) if n and is_toxic == label] for label in (True, False)]
    contents = [b"".join(map(_symbols, words)) for words in telling_beginnings(*parts)]
    # A dictionary needs a few bytes even when nothing tells.
    model = {"toxic": contents[0].rjust(16, b"\0"), "ordinary": contents[1].rjust(16, b"\0")}
    savings = WindowSavings(**model)
    aside = np.flatnonzero(turn == 0)
    found = [savings.of_text(texts[at]) for at in aside]
    size, label = np.array([len(x) for x in found]), toxic[aside]
    best = None
    for threshold in _THRESHOLDS:
        measures = _measures(np.array([(x >= threshold).sum() for x in found]), size)
        weights = _logistic(measures, label)
        score = measures @ weights
        loss = np.logaddexp(0, np.where(label, -score, score)).mean()
        if best is None or loss < best[0]:
            best = (loss, threshold, weights)
    _, model["threshold"], weights = best
    seen = np.log(max(1, label.sum()) / max(1, (~label).sum()))
    return model | {"weights": weights + np.array([odds - seen, 0, 0])}


_stores: dict[tuple[bytes, bytes], WindowSavings] = {}


def toxicity_score(text: Column, model: dict) -> Column:
    """The probability that a text is toxic, from 0 to 1."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        key = (model["toxic"], model["ordinary"])
        if key not in _stores:
            _stores.clear()
            _stores[key] = WindowSavings(*key)
        savings, threshold = _stores[key], model["threshold"]
        hits, sizes = [], []
        for value in text_bytes(texts):
            saved = savings.of_text(value.tobytes())
            sizes.append(len(saved))
            hits.append(np.count_nonzero(saved >= threshold))
        measures = _measures(np.array(hits, float), np.array(sizes, float))
        return pa.array(1 / (1 + np.exp(-measures @ model["weights"])), pa.float64())

    return score(text)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model that learned from three of four folds."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity_model(docs, labels, ~held_out(4, 2))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
