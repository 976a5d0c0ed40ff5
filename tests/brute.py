"""Plain-Python restatements of the scoring rules, used to check the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import regex

CLAUSE = regex.compile("[.!?,;:\t\\\\\"()'’–]|\\s-\\s")
PHRASE_WORD = re.compile(r"[A-Za-z0-9_+/-]+")


def sig(x: float, digits: int = 10) -> float:
    """Same arithmetic as the Spark rounding key."""
    if x == 0 or math.isnan(x) or math.isinf(x) or abs(x) <= 1e-290:
        return x
    e = math.floor(math.log10(abs(x))) - (digits - 1)
    if e < 0:
        return round(x * 10.0 ** (-e)) / 10.0 ** (-e)
    return round(x / 10.0**e) * 10.0**e


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def stop_regex(stop_words):
    words = sorted({w for w in stop_words if w}, key=lambda w: (-len(w), w))
    if not words:
        return None
    alt = "|".join(regex.escape(w) for w in words)
    return regex.compile(r"(?<![\p{L}\p{Nd}_])(?:" + alt + r")(?![A-Za-z0-9_-])")


def rake_scores(text: str, stop_words) -> dict[str, float]:
    """Phrase -> score for one text."""
    pat = stop_regex(stop_words)
    phrases = []
    for clause in CLAUSE.split(text):
        low = clause.lower()
        for piece in (pat.split(low) if pat else [low]):
            p = java_trim(piece)
            if p:
                phrases.append(p)
    words_of = {p: [w for w in PHRASE_WORD.findall(p) if not w.isdigit()] for p in set(phrases)}
    freq, degree = Counter(), Counter()
    for p in phrases:
        ws = words_of[p]
        for w in ws:
            freq[w] += 1
            degree[w] += len(ws)
    score = {w: degree[w] / freq[w] for w in freq}
    return {p: float(sum(score[w] for w in words_of[p])) for p in words_of}


def rake_ranked(text: str, stop_words, k=None):
    s = rake_scores(text, stop_words)
    ranked = sorted(s.items(), key=lambda kv: (-sig(kv[1]), kv[0].encode("utf-32-be")))
    return ranked if k is None else ranked[:k]


def similarity(a: list[str], b: list[str]) -> float:
    overlap = sum((Counter(a) & Counter(b)).values())
    with np.errstate(divide="ignore", invalid="ignore"):
        den = np.log(np.float64(len(a))) + np.log(np.float64(len(b)))
        return float(np.float64(overlap) / den)


def overlap_matrix(sentences: list[list[str]]) -> np.ndarray:
    """Multiset overlaps of all sentence pairs, as sum over (token, k) of [count >= k] products."""
    keys: dict[tuple[str, int], int] = {}
    cells = []
    for i, sent in enumerate(sentences):
        seen = Counter()
        for t in sent:
            seen[t] += 1
            cells.append((i, keys.setdefault((t, seen[t]), len(keys))))
    b = np.zeros((len(sentences), max(len(keys), 1)))
    for i, k in cells:
        b[i, k] = 1.0
    return b @ b.T


def similarity_matrix(sentences: list[list[str]]) -> np.ndarray:
    ov = overlap_matrix(sentences)
    with np.errstate(divide="ignore", invalid="ignore"):
        logs = np.log(np.array([len(s) for s in sentences], dtype=np.float64))
        return ov / (logs[:, None] + logs[None, :])


def textrank(sentences: list[list[str]], threshold=0.5, damping=0.85, tol=0.001):
    """Dense walk exactly as stated: scores and steps."""
    n = len(sentences)
    with np.errstate(invalid="ignore"):
        sim = similarity_matrix(sentences)
        w = np.where((sim > threshold) & ~np.eye(n, dtype=bool), sim, 0.0)
    rs = w.sum(axis=1)
    live = np.isfinite(rs)
    with np.errstate(invalid="ignore", divide="ignore"):
        m = np.where((w > 0) & live[:, None] & live[None, :], w.T / rs[None, :], 0.0)
    s = np.ones(n)
    steps = 0
    while True:
        new = (1 - damping) * s + damping * (m @ s)
        steps += 1
        diff = np.max(np.abs(new - s))
        s = new
        if diff <= tol:
            return s, steps


def keep_top(scores, k=10):
    n = len(scores)
    if n <= k:
        return list(range(n))
    keys = [sig(x) for x in scores]
    cut = sorted(keys, reverse=True)[k - 1]
    return [i for i in range(n) if keys[i] >= cut]
