"""The per-article kernel of the sentence ranking: similarity graph and lazy walk.

Articles are independent, so Spark ships whole Arrow batches of article rows to
these functions (``mapInArrow``) and no shuffle is needed per step. Inside, one
article is handled with NumPy on sparse edges:

* sentence similarity is ``|multiset overlap| / (ln len_i + ln len_j)``; the overlap
  is found by keying each token with its occurrence number in its sentence, so two
  sentences share one key per common occurrence;
* the walk is ``s' = 0.15 s + 0.85 * sum_j s_j P(j, i)`` from ``s = 1``, stopped
  after the first step whose largest change is at most the tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A walk that has not settled after this many steps is reported as an error,
# never cut short.
MAX_STEPS = 10_000_000


def _occurrence_keys(sent: np.ndarray, tok: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token, its sentence and a key ``(token, occurrence number)`` as one integer."""
    order = np.lexsort((sent, tok))
    t = tok[order]
    s = sent[order]
    new_run = np.ones(len(t), dtype=bool)
    new_run[1:] = (t[1:] != t[:-1]) | (s[1:] != s[:-1])
    run_start = np.flatnonzero(new_run)
    run_id = np.cumsum(new_run) - 1
    occ = np.arange(len(t)) - run_start[run_id]
    width = int(occ.max()) + 1 if len(occ) else 1
    return s, t.astype(np.int64) * width + occ


# Sentence pairs generated at a time; bounds the transient memory of long articles.
PAIR_CHUNK = 4_000_000


def _count_pairs(s: np.ndarray, partners: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Overlap count of every sentence pair sharing a key, as pair code ``i * n + j``.

    Position p (sorted by key, then sentence) pairs with the next ``partners[p]``
    positions of its key group. Positions are taken sentence by sentence, in blocks of
    whole sentences with about PAIR_CHUNK pairs, so each pair is counted in one block.
    """
    order = np.argsort(s, kind="stable")
    last_of_sentence = np.append(np.flatnonzero(np.diff(s[order])), len(s) - 1)
    pairs_so_far = np.cumsum(partners[order])[last_of_sentence]
    block = (pairs_so_far - 1) // PAIR_CHUNK
    stops = last_of_sentence[np.append(np.flatnonzero(np.diff(block)), len(block) - 1)] + 1
    for a, b in zip(np.append(0, stops[:-1]), stops):
        at = order[a:b]
        part = partners[at]
        total = int(part.sum())
        if total:
            left = np.repeat(at, part)
            right = left + 1 + np.arange(total) - np.repeat(np.cumsum(part) - part, part)
            yield np.unique(s[left] * n + s[right], return_counts=True)


def similarity_pairs(
    sent: np.ndarray, tok: np.ndarray, lens: np.ndarray, threshold: float = 0.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs ``i < j`` more similar than ``threshold`` and their similarity (IEEE maths).

    Pairs that share no token are never listed, whatever the threshold.

    ``sent`` and ``tok`` give, per token of the article, its sentence number and an
    integer token id; ``lens`` the length of every sentence.
    """
    empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float64))
    if len(tok) == 0:
        return empty
    s, key = _occurrence_keys(sent, tok)
    order = np.lexsort((s, key))
    key = key[order]
    s = s[order].astype(np.int64)
    new_key = np.ones(len(key), dtype=bool)
    new_key[1:] = key[1:] != key[:-1]
    starts = np.flatnonzero(new_key)
    ends = np.append(starts[1:], len(key))
    grp = np.cumsum(new_key) - 1
    partners = ends[grp] - np.arange(len(key)) - 1
    if int(partners.sum()) == 0:
        return empty
    n = len(lens)
    with np.errstate(divide="ignore"):
        logs = np.log(lens.astype(np.float64))
        found = []
        for pair, overlap in _count_pairs(s, partners, n):
            i, j = pair // n, pair % n
            sim = overlap / (logs[i] + logs[j])
            edge = sim > threshold
            found.append((i[edge], j[edge], sim[edge]))
    return tuple(np.concatenate(part) for part in zip(*found))


def lazy_walk(n: int, i: np.ndarray, j: np.ndarray, w: np.ndarray, damping: float, tol: float):
    """Scores, steps and isolated count of the walk over undirected edges ``(i, j, w)``."""
    row_sum = np.bincount(i, weights=w, minlength=n) + np.bincount(j, weights=w, minlength=n)
    live = np.isfinite(row_sum) & (row_sum > 0)
    src = np.concatenate([i, j])
    dst = np.concatenate([j, i])
    ww = np.concatenate([w, w])
    keep = live[src] & live[dst]
    src, dst, ww = src[keep], dst[keep], ww[keep]
    coef = ww / row_sum[src]
    s = np.ones(n)
    steps = 0
    stay = 1.0 - damping
    while True:
        flow = np.bincount(dst, weights=s[src] * coef, minlength=n)
        new = stay * s + damping * flow
        steps += 1
        diff = float(np.max(np.abs(new - s))) if n else 0.0
        s = new
        if diff <= tol:
            break
        if steps >= MAX_STEPS:
            raise RuntimeError(f"sentence ranking did not settle within {MAX_STEPS} steps")
    return s, steps, int(n - np.count_nonzero(live))


# Articles taken apart at a time: a large table arrives in batches of thousands.
ARTICLES_AT_ONCE = 256


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rb in batches:
        for start in range(0, rb.num_rows, ARTICLES_AT_ONCE):
            yield rb.slice(start, ARTICLES_AT_ONCE)


class _Batch:
    """Flat NumPy views of a batch's ``array<array<string>>`` column."""

    def __init__(self, content: pa.Array):
        if isinstance(content, pa.ChunkedArray):
            content = content.combine_chunks()
        self.n_rows = len(content)
        self.valid = content.is_valid().to_numpy(zero_copy_only=False)
        sentences = content.flatten()
        tokens = sentences.flatten()
        self.n_sent = pc.list_value_length(content).fill_null(0).to_numpy().astype(np.int64)
        self.sent_start = np.concatenate([[0], np.cumsum(self.n_sent)])
        self.sent_len = pc.list_value_length(sentences).fill_null(0).to_numpy().astype(np.int64)
        self.tok_start = np.concatenate([[0], np.cumsum(self.sent_len)])
        self.tok_sent = np.repeat(np.arange(len(self.sent_len)), self.sent_len)
        self.tok_id = (
            pc.dictionary_encode(tokens).indices.to_numpy().astype(np.int64) if len(tokens) else np.empty(0, np.int64)
        )

    def article(self, r: int):
        a, b = self.sent_start[r], self.sent_start[r + 1]
        t0, t1 = self.tok_start[a], self.tok_start[b]
        return b - a, self.tok_sent[t0:t1] - a, self.tok_id[t0:t1], self.sent_len[a:b]


def score_batches(
    batches: Iterator[pa.RecordBatch], content_col: str, threshold: float, damping: float, tol: float
) -> Iterator[pa.RecordBatch]:
    """Append ``scores``, ``steps``, ``n_edges`` and ``n_isolated`` to each article row.

    Scores are parallel to the sentences. Null content gives nulls; an empty list
    gives no scores and 0 steps.
    """
    for rb in _few_at_once(batches):
        b = _Batch(rb.column(content_col))
        flat, offsets, steps, n_edges, n_iso = [], [0], [], [], []
        for r in range(b.n_rows):
            if not b.valid[r]:
                offsets.append(offsets[-1])
                steps.append(None)
                n_edges.append(None)
                n_iso.append(None)
                continue
            n, sent, tok, lens = b.article(r)
            if n == 0:
                offsets.append(offsets[-1])
                steps.append(0)
                n_edges.append(0)
                n_iso.append(0)
                continue
            i, j, sim = similarity_pairs(sent, tok, lens, threshold)
            s, t, iso = lazy_walk(n, i, j, sim, damping, tol)
            flat.append(s)
            offsets.append(offsets[-1] + n)
            steps.append(t)
            n_edges.append(len(i))
            n_iso.append(iso)
        values = pa.array(np.concatenate(flat) if flat else np.empty(0), type=pa.float64())
        mask = pa.array(~b.valid)
        scores = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values, mask=mask)
        yield pa.RecordBatch.from_arrays(
            [*rb.columns, scores, pa.array(steps, pa.int32()), pa.array(n_edges, pa.int64()), pa.array(n_iso, pa.int32())],
            names=[*rb.schema.names, "scores", "steps", "n_edges", "n_isolated"],
        )


def _transitions(n: int, i: np.ndarray, j: np.ndarray, w: np.ndarray):
    """Both directions of each edge, as shares of the source's finite weight sum."""
    row_sum = np.bincount(i, weights=w, minlength=n) + np.bincount(j, weights=w, minlength=n)
    src, dst, ww = np.concatenate([i, j]), np.concatenate([j, i]), np.concatenate([w, w])
    live = np.isfinite(row_sum[src]) & (row_sum[src] > 0)
    return src[live], dst[live], ww[live] / row_sum[src[live]]


# Edges sent on at a time, so that a batch of many or long articles takes no more memory than one.
EDGE_ROWS = 1 << 17


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(column) for column in zip(*parts))


def _in_groups(edges: Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Edges of single articles ``(row, i, j, w)`` as columns of at most EDGE_ROWS rows."""
    parts, held = [], 0
    for row, *columns in edges:
        at, size = 0, len(columns[0])
        while at < size:
            part = [column[at : at + EDGE_ROWS - held] for column in columns]
            parts.append((np.full(len(part[0]), row), *part))
            at += len(part[0])
            held += len(part[0])
            if held == EDGE_ROWS:
                yield _joined(parts)
                parts, held = [], 0
    if parts:
        yield _joined(parts)


def edge_batches(
    batches: Iterator[pa.RecordBatch],
    content_col: str,
    keep: list[str],
    threshold: float,
    both_directions: bool,
    shares: bool = False,
) -> Iterator[pa.RecordBatch]:
    """One row per sentence pair above ``threshold``: ``(*keep, src, dst, weight)``.

    ``src < dst`` unless ``both_directions``, which emits each pair both ways.
    Infinite weights are kept; NaN never passes the threshold. With ``shares`` the
    weight column holds each edge's share of its source sentence's weight sum, both
    directions, leaving out sentences whose sum is infinite.
    """

    def article_edges(b: _Batch):
        for r in np.flatnonzero(b.valid & (b.n_sent > 1)):
            n, sent, tok, lens = b.article(r)
            i, j, sim = similarity_pairs(sent, tok, lens, threshold)
            if shares:
                i, j, sim = _transitions(n, i, j, sim)
            elif both_directions:
                i, j, sim = np.concatenate([i, j]), np.concatenate([j, i]), np.concatenate([sim, sim])
            yield r, i, j, sim

    for rb in _few_at_once(batches):
        for rows, src, dst, weight in _in_groups(article_edges(_Batch(rb.column(content_col)))):
            base = rb.select(keep).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*base.columns, pa.array(src.astype(np.int32)), pa.array(dst.astype(np.int32)), pa.array(weight)],
                names=[*keep, "src", "dst", "weight"],
            )
