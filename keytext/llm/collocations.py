"""Mine the phrases of each language whose words occur together far more often than apart.

Texts are lower-cased (A-Z only), cut into pieces at punctuation and line ends, and
pieces into words. A phrase is a run of two to five words of one piece.

1. Words and word pairs are counted, then the triples whose pairs are frequent. Those
   frequent enough are kept as a bitmap of fixed size, which every task gets: a longer
   phrase can only be frequent if all its triples are. Two runs may share a bit, which
   costs work but never a phrase.
2. Each task counts the phrases that pass in a HAT-trie: inner nodes keyed by word ids
   above hash containers, which burst into a node of their own once they grow large.
   When the trie is full, whole subtrees leave it as sorted runs.
3. Runs are partitioned by ranges of phrases, so that phrases with a common beginning
   meet, and a beginning that many phrases share is split by what follows. Each phrase has at most one
   row per run there, however common it is.

Every count is exact. Null texts are empty, a null language counts as ``und``. Repeated
rows count each time. A language without frequent phrases gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keytext.llm.textarrays import mix, span_hashes, text_bytes
from keytext.sources.tables import read_table
from keytext.workspace import stored

LONGEST = 5
LEAST = 100
TOP = 2000
# Bits for frequent words, pairs and triples, whatever the size of the corpus: 16 MB.
FILTER_BITS = 1 << 27
_BITMAP_BITS = 1 << 15
# Texts are joined to blocks of about this many bytes before they are cut into words.
_BLOCK = 1 << 20
# A task counts so many word runs at once and passes the counts on in batches of so many rows.
_RUNS_HELD = 1 << 22
_BATCH_ROWS = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CUT = np.zeros(256, bool)
_CUT[list(b".,;:!?\n\v\f\r")] = True
_GAP = _CUT.copy()
_GAP[list(b" \t")] = True


class Words:
    """The words of a block of text: ``text`` has one byte between them, ``piece`` numbers their pieces."""

    def __init__(self, raw: np.ndarray):
        gap = np.ones(len(raw) + 2, bool)
        gap[1:-1] = _GAP[raw]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[0::2], edges[1::2]
        self.piece = np.cumsum(_CUT[raw])[starts]
        keep = ~gap[1:]
        keep[ends] = True
        text = np.append(raw, np.uint8(32))
        text[ends] = 32
        self.text = _LOWER[text[keep]]
        self.ends = np.cumsum(ends - starts + 1) - 1
        self.starts = self.ends - (ends - starts)
        self.ids = span_hashes(self.text, self.starts, self.ends)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Each language's texts in blocks. Texts end a piece; long ones are cut between pieces."""
    held, sizes = {}, {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text"))):
            while len(text):
                part = text
                if len(text) > _BLOCK:
                    cuts = np.flatnonzero(_CUT[text[_BLOCK : 2 * _BLOCK]])
                    end = _BLOCK + int(cuts[0]) + 1 if cuts.size else 0
                    if not end:
                        cuts = np.flatnonzero(_CUT[text[2 * _BLOCK :]])
                        end = 2 * _BLOCK + int(cuts[0]) + 1 if cuts.size else len(text)
                    part = text[:end]
                text = text[len(part) :]
                held.setdefault(lang, []).extend([part.copy(), np.array([10], np.uint8)])
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= _BLOCK:
                    yield lang, np.concatenate(held.pop(lang))
                    del sizes[lang]
        if sum(sizes.values()) >= 16 * _BLOCK:
            for lang in list(held):
                yield lang, np.concatenate(held.pop(lang))
            sizes.clear()
    for lang, parts in held.items():
        yield lang, np.concatenate(parts)


def _lang_code(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(lang.encode()[:64], "little") * 0x9E3779B97F4A7C15 % 2**64 | 1)


def _longer(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Ids of runs one word longer: ``words`` starts with the word behind the first run."""
    return mix(runs[: len(words)] * np.uint64(0x9E3779B97F4A7C15) + words)


def _passing(
    words: Words, code: np.uint64, bits: np.ndarray, longest: int, looked_up: int = 3
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the ids and first words of the runs whose parts of up to ``looked_up`` words are all frequent."""
    runs = mix(words.ids ^ code)
    passing = np.ones(len(runs), bool)
    for length in range(1, longest + 1):
        if length > 1:
            runs = _longer(runs, words.ids[length - 1 :])
            passing = passing[:-1] & passing[1:]
        if length == 2:
            passing &= words.piece[1:] == words.piece[:-1]
        if length <= looked_up:
            bit = runs[passing] % np.uint64(FILTER_BITS)
            passing[passing] = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
        yield runs[passing], np.flatnonzero(passing)


def _words_and_pairs(words: Words, code: np.uint64) -> list[np.ndarray]:
    ids = mix(words.ids ^ code)
    return [ids, _longer(ids, words.ids[1:])[words.piece[1:] == words.piece[:-1]]]


def _triples(bits: np.ndarray):
    """Finds the runs of three words whose pairs are frequent."""

    def triples(words: Words, code: np.uint64) -> list[np.ndarray]:
        *_, (ids, _) = _passing(words, code, bits, longest=3, looked_up=2)
        return [ids]

    return triples


def _count_runs(find: Callable[[Words, np.uint64], list[np.ndarray]]):
    """Counts the word runs that ``find`` lists for a block of text; ids differ between languages."""

    def counted(ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids.sort()
        first = np.ones(len(ids), bool)
        first[1:] = ids[1:] != ids[:-1]
        starts = np.flatnonzero(first)
        for at in range(0, len(starts), _BATCH_ROWS):
            part = starts[at : at + _BATCH_ROWS + 1]
            counts = np.diff(part, append=len(ids)) if at + _BATCH_ROWS >= len(starts) else np.diff(part)
            runs = ids[part[: len(counts)]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(counts)], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(_RUNS_HELD, np.uint64)
        size = 0
        for lang, raw in _blocks(batches):
            for ids in find(Words(raw), _lang_code(lang)):
                while len(ids):
                    part = ids[: len(held) - size]
                    held[size : size + len(part)] = part
                    size, ids = size + len(part), ids[len(part) :]
                    if size == len(held):
                        yield from counted(held)
                        size = 0
        yield from counted(held[:size])

    return count


def frequent_bits(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the bits of all words, pairs and triples found at least ``least`` times."""
    bits = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    bit = F.pmod("gram", F.lit(FILTER_BITS))

    def add(find: Callable[[Words, np.uint64], list[np.ndarray]]) -> None:
        counts = docs.mapInArrow(_count_runs(find), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        bitmaps = (
            counts.where(F.col("n") >= least)
            .groupBy(F.floor(bit / _BITMAP_BITS).alias("place"))
            .agg(F.bitmap_construct_agg(bit % _BITMAP_BITS).alias("bits"))
        )
        for row in bitmaps.collect():
            bits[row.place] |= np.frombuffer(row.bits, np.uint8)

    add(_words_and_pairs)
    add(_triples(bits.reshape(-1)))
    return bits.reshape(-1)


class Branch(dict):
    """An inner node: word id to the node or container of the phrases that go on with it."""


class PhraseTrie:
    """Phrase counts in dictionaries under a shallow trie of word ids.

    A dictionary with more than ``burst`` phrases becomes a branch over their next
    word, down to ``depth`` words. Phrases that end at a branch have the id 0 there.
    """

    def __init__(self, burst: int = 4096, depth: int = 3):
        self.root, self.size, self.burst, self.depth = Branch(), 0, burst, depth

    def add(self, ids: list[int], spans: Iterator[tuple[int, int, bytes, int]]) -> None:
        """Count phrases given as their first word's place in ``ids``, length, text and number."""
        for at, length, phrase, count in spans:
            node, depth, word = self.root, 0, ids[at]
            held = node.get(word)
            while held.__class__ is Branch:
                depth += 1
                word = ids[at + depth] if depth < length else 0
                node, held = held, held.get(word)
            if held is None:
                held = node[word] = {}
            if phrase in held:
                held[phrase] += count
            else:
                held[phrase] = count
                self.size += 1
                if len(held) > self.burst and depth + 1 < self.depth:
                    node[word] = self._burst(held, depth + 1)

    def _burst(self, held: dict[bytes, int], depth: int) -> Branch:
        words = Words(np.frombuffer(b"\n".join(held), np.uint8))
        firsts = np.searchsorted(words.piece, np.arange(len(held) + 1))
        at = firsts[:-1] + depth
        ids = np.where(at < firsts[1:], words.ids[np.minimum(at, len(words.ids) - 1)], np.uint64(0))
        branch = Branch()
        for word, (phrase, count) in zip(ids.tolist(), held.items()):
            branch.setdefault(word, {})[phrase] = count
        return branch

    def spill(self, down_to: int = 0) -> Iterator[list[tuple[bytes, int]]]:
        """Take out whole subtrees, the largest first, each as a run in phrase order."""
        runs = sorted(((len(run := list(_phrases(node))), word, run) for word, node in self.root.items()), key=lambda r: r[:2])
        while runs and self.size > down_to:
            size, word, run = runs.pop()
            del self.root[word]
            self.size -= size
            yield sorted(run)


def _phrases(node: Branch | dict[bytes, int]) -> Iterator[tuple[bytes, int]]:
    if node.__class__ is Branch:
        for below in node.values():
            yield from _phrases(below)
    else:
        yield from node.items()


def _count_phrases(bits: np.ndarray, longest: int, held_phrases: int):
    def rows(lang: str, runs: Iterator[list[tuple[bytes, int]]]) -> Iterator[pa.RecordBatch]:
        for run in runs:
            phrases, counts = zip(*run)
            columns = [pa.array([lang] * len(run)), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, totals = {}, {}
        for lang, raw in _blocks(batches):
            words = Words(raw)
            totals[lang] = totals.get(lang, 0) + len(words.ids)
            if not len(words.ids):
                continue
            found = list(_passing(words, _lang_code(lang), bits, longest))
            lengths = np.repeat(np.arange(1, len(found) + 1), [len(at) for _, at in found])
            at = np.concatenate([at for _, at in found])
            _, kept, counts = np.unique(np.concatenate([ids for ids, _ in found]), return_index=True, return_counts=True)
            at, lengths = at[kept], lengths[kept]
            text = words.text.tobytes()
            ends = words.ends[at + lengths - 1].tolist()
            phrases = (text[start:end] for start, end in zip(words.starts[at].tolist(), ends))
            trie = tries.setdefault(lang, PhraseTrie())
            trie.add(words.ids.tolist(), zip(at.tolist(), lengths.tolist(), phrases, counts.tolist()))
            while sum(trie.size for trie in tries.values()) > held_phrases:
                fullest = max(tries, key=lambda lang: tries[lang].size)
                yield from rows(fullest, tries[fullest].spill(tries[fullest].size // 2))
        for lang, trie in tries.items():
            yield from rows(lang, trie.spill())
        for lang, total in totals.items():
            yield from rows(lang, iter([[(b"", total)]]))

    return count


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, held_phrases: int = 500_000) -> DataFrame:
    """``lang, phrase, n``: every phrase and word found ``least`` times or more.

    The empty phrase stands for all words of a language. ``held_phrases`` bounds the
    phrases that a task keeps in memory.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    bits = frequent_bits(texts, least)
    runs = texts.mapInArrow(_count_phrases(bits, longest, held_phrases), "lang string, phrase string, n long")
    merged = stored(runs, "phrase-runs").repartitionByRange("lang", "phrase").groupBy("lang", "phrase")
    return merged.agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _joined_words(first: int | str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def phrase_scores(counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: counts ``a, l, r`` of the phrase and its parts, ``n`` and ``score``."""
    totals = stored(counts.where("phrase = ''").select("lang", F.col("n").alias("total")), "language-sizes")
    parts = counts.where("phrase <> ''")
    cuts = (
        parts.withColumnRenamed("n", "a")
        .withColumn("words", F.split("phrase", " "))
        .where("size(words) > 1")
        .withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
        .withColumns({"left": F.expr(_joined_words(1, "k")), "right": F.expr(_joined_words("k + 1", "size(words)"))})
    )
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = {name: f"cast({name} as decimal(19, 0))" for name in ("a", "total", "l", "r")}
    score = F.expr("(1000BD * {a} * {total}) div ({l} * {r})".format(**exact))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    weakest = scored.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")
    )
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def covered_phrases(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """``lang, phrase`` of those that a longer phrase holds in at least ``percent`` of their places."""
    words = phrases.select("lang", F.split("phrase", " ").alias("words"), F.col("a").alias("longer"))
    inner = words.withColumn("length", F.explode(F.expr("sequence(2, greatest(size(words) - 1, 2))"))).where(
        "length < size(words)"
    )
    inner = inner.withColumn("first", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
    most = inner.groupBy("lang", F.expr(_joined_words("first", "length")).alias("phrase")).agg(F.max("longer").alias("longer"))
    return most.join(phrases, ["lang", "phrase"]).where(100 * F.col("longer") >= percent * F.col("a")).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` strongest phrases of each language, ranked by score."""
    phrases = stored(phrase_scores(stored(phrase_counts(docs, least), "phrase-counts")), "phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = phrases.join(covered_phrases(phrases), ["lang", "phrase"], "left_anti")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language of the document table."""
    return collocations(read_table(spark, tables_dir, "documents"))
