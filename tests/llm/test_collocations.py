"""Phrase mining against plain Python counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from keytext.llm.collocations import PhraseTrie, Words, _count_phrases, collocations, frequent_bits, phrase_counts


def documents() -> list[tuple]:
    draw = random.Random(3)
    vocabulary = ["a", "b", "É", "deux", "New", "york", "city", "x-y", "x"]
    rows = []
    for i in range(60):
        words = draw.choices(vocabulary, weights=range(9, 0, -1), k=draw.randint(0, 60))
        marks = draw.choices([" ", "  ", "\t", ", ", ".\n", "\r"], weights=[30, 2, 1, 2, 1, 1], k=60)
        rows.append((i, draw.choice(["en", "en", None, "fr"]), "".join(w + m for w, m in zip(words, marks)), "extra"))
    return [*rows, rows[3], (61, "en", None, "extra"), (62, "", ".,;", "extra"), (63, "en", "new york city " * 40, None)]


def counted(rows: list[tuple]) -> dict[str, Counter]:
    counts = {}
    for _, lang, text, _ in rows:
        held = counts.setdefault(lang if lang is not None else "und", Counter())
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            held[()] += len(words)
            held.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def strongest(rows: list[tuple], least: int, top: int) -> list[tuple]:
    out = []
    for lang, counts in counted(rows).items():
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        ranked = []
        for phrase, a in frequent.items():
            cuts = [(1000 * a * counts[()] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            covered = any(
                len(other) > len(phrase) and c >= a and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
                for other, c in frequent.items()
            )
            if not covered:
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, counts[()], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_strongest_phrases(spark, top):
    docs = spark.createDataFrame(documents(), "doc_id long, lang string, text string, phrase string").repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least=8, top=top).collect())
    assert got and got == strongest(documents(), 8, top)


def test_a_full_trie_loses_no_phrase(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, lang string, text string, n string").repartition(2)
    got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, least=3, held_phrases=20).collect()}
    want = {(lang, " ".join(p)): c for lang, counts in counted(documents()).items() for p, c in counts.items()}
    assert got == {key: c for key, c in want.items() if c >= 3 or not key[1]}


def test_rare_triples_of_frequent_pairs_are_not_held(spark):
    text = ". ".join(map(" ".join, product("abcdef", repeat=3)))
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    runs = docs.mapInArrow(_count_phrases(frequent_bits(docs, 12), 5, 1000), "lang string, phrase string, n long").collect()
    assert {r.phrase: r.n for r in runs if " " in r.phrase} == {" ".join(pair): 12 for pair in product("abcdef", repeat=2)}


def test_no_documents(spark):
    assert not collocations(spark.createDataFrame([], "lang string, text string")).collect()


def test_bursting_keeps_counts():
    text = "b a b c b a c a a b b c c a b a c b a b c a a c".split()
    phrases = Counter(tuple(text[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(text) - k + 1))
    trie = PhraseTrie(burst=3)
    for words, count in [*phrases.items(), *phrases.items()]:
        joined = " ".join(words).encode()
        trie.add(Words(np.frombuffer(joined, np.uint8)).ids.tolist(), [(0, len(words), joined, count)])
    runs = list(trie.spill())
    assert all(run == sorted(run) and len({p.split()[0] for p, _ in run}) == 1 for run in runs)
    assert dict(pair for run in runs for pair in run) == {" ".join(p).encode(): 2 * c for p, c in phrases.items()}
