"""The training-data operators against plain Python on small rows, odd ones included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytext.llm import chat_format, fingerprints, line_dedup, near_duplicates, packing, passage_dedup, sharding
from keytext.llm.decontamination import leaked_passages
from keytext.llm.quality import quality_model, quality_score
from keytext.llm.tokens import TextEncoder
from keytext.llm.toxicity import toxicity_model, toxicity_score

DOCS = "doc_id long, text string, n_words string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(count)]


def documents() -> list[tuple]:
    base, passage = words(1, 90), words(2, 60)
    near = [[*base[:k], f"edit{k}", *base[k + 1 :]] for k in range(3, 80, 7)]
    rows = [" ".join(base), " ".join(base).upper(), *(" ".join(n) for n in near)]
    rows += [" ".join([*words(10 + k, 30), *passage, *words(40 + k, 25)]) for k in range(4)]
    rows += [None, "", "   \n\t", "one two", "ONE  two", "é" * 30, "\n".join(["A shared line of some length "] * 3)]
    rows += ["x\n  a Shared line of some length", "a shared line of some length\ny", " ".join(words(5, 9000))]
    return [(7 * k % 101, text, "kept") for k, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines(docs):
    holders, rows = defaultdict(set), {i: t or "" for i, t, _ in documents()}

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    for i, text in rows.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].n_words == "kept"


def test_repeated_passages(docs):
    first = {}
    got = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs).collect()}
    for i, text, _ in sorted(documents(), key=lambda r: r[0]):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(found) - 49):
            if first.setdefault(tuple(found[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = [w for at, w in enumerate(found) if at not in gone]
        assert (got[i].text, got[i].n_words, got[i].n_removed) == (" ".join(kept), len(found), len(gone))


@pytest.mark.parametrize("block_sets", [512, 3])
def test_near_duplicates(docs, block_sets):
    sets = {}
    for i, text, _ in documents():
        found = (text or "").lower().split()
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_components(docs, block_sets=block_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_only_texts_to_compare_are_sent(spark):
    texts = spark.range(1000).selectExpr("id as node", "concat('text ', id) as text")
    sent = {r.node for r in near_duplicates._marked(texts, spark.range(0, 1000, 50).toDF("node")).collect()}
    assert sent >= set(range(0, 1000, 50)) and len(sent) < 25


def test_packing_places_every_piece_once(docs):
    got = packing.pack_documents(docs, TOKENIZER, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.offset + got.length
    assert (ends.groupby(got.sequence_id).shift(fill_value=0) == got.offset).all() and ends.max() <= 256
    assert got.sequence_id.nunique() <= got.length.sum() / 256 * 1.1 + 1
    assert set(got.doc_id) == {i for i, _, _ in documents()}


@pytest.mark.parametrize("text", ["It's «ÉCOLE», 3.5. don't!", "<|endoftext|> a <|ENDOFTEXT|>", "½. ΣΑΣ Σ. 你好，x", "", " \n"])
def test_word_store_gives_the_tokenizers_ids(text):
    encoder = TextEncoder(TOKENIZER)
    whole = encoder._tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == whole


def test_leaks_survive_edits_and_case(spark):
    passage = " ".join(words(70, 30))
    edited = passage.replace(" ", "  ", 3).upper().replace("A", "x", 4)
    rows = [(1, "Before. " + passage + " after"), (2, edited), (3, " ".join(words(71, 400))), (4, None), (5, "")]
    items = spark.createDataFrame([(0, passage), (1, None), (2, "short"), (3, passage)], "item_id long, text string")
    found = leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"), items, block_bytes=10).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (1, 3), (2, 0), (2, 3)}
    exact = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][exact.start : exact.end] == passage and exact.edits == 0
    assert leaked_passages(spark.createDataFrame(rows, "doc_id long, text string"), items.where("item_id = 2")).count() == 0


def test_short_passages_leak_as_whole_words(spark):
    rows = [(1, "So: who wrote  Hamlet? Nobody knows."), (2, "Who wrote Hamlets?"), (3, "who wrote Hamlet"), (4, "他问谁写了红楼梦呢")]
    rows += [(5, "A subplot twist, then a plot twist"), (6, "who wrote hamlat?"), (7, None)]
    items = [(0, " Who wrote Hamlet?\n"), (1, "who wrote hamlet"), (2, "谁写了红楼梦"), (3, "plot twist"), (4, "who"), (5, " \n" * 9)]
    found = leaked_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    spans = {(r.doc_id, r.item_id): rows[r.doc_id - 1][1][r.start : r.end] for r in found}
    assert spans == {
        (1, 0): "who wrote  Hamlet?",
        (1, 1): "who wrote  Hamlet",
        (3, 1): "who wrote Hamlet",
        (4, 2): "谁写了红楼梦",
        (5, 3): "plot twist",
    }


def test_chat_windows_read_back(spark):
    spelled = "</s>[INST] <|end|> \\ ok |> <|turn user|>\n"
    rows = [(1, k, "assistant" if k % 2 else "user", f"{k} {spelled}" + "word " * (40 * k)) for k in range(1, 40)]
    rows += [(1, 0, "system", "rules"), (2, 0, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    made_up = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.formatted_windows(made_up, budget=1200, history=300, token_bytes=4)
    first = windows.where("conv_id = 1").collect()
    assert len(first) > 5 and all("<|turn system|>rules<|end|>" in w.text for w in first)
    assert any(w.repeated > 1 for w in first)
    for r in chat_format.format_digest(windows).collect():
        own = sorted((t, ro or "", te or "") for c, t, ro, te in rows if c == r.conv_id)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_fingerprints(spark):
    text = " ".join(words(80, 300))
    rows = [(text, text), (text, text[: len(text) // 2] + "?" * 500), (text, " ".join(words(81, 300))), ("", None), ("", "a")]
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(near).collect()]
    assert got[0] == got[3] == 1 and 0.4 < got[1] <= 0.6 and got[2] < 0.05 and got[4] == 0
    apart = words(80, 300)
    apart[3], apart[-3] = "changed", "differs"
    edits = spark.createDataFrame([(text, " ".join(apart)), ("ab" * 400 + text, "ba" * 30 + text)], "a string, b string")
    both_ends, repeats = (r[0] for r in edits.coalesce(1).select(near).collect())
    assert 0.85 < both_ends < 1 and 0.4 < repeats < 0.9
    one = fingerprints.PrefixHashes(np.array([5, 6, 7, 5, 6, 7], np.uint32))
    spans = one.spans(np.array([0, 3, 1]), np.array([3, 6, 4]))
    assert spans[0] == spans[1] != spans[2]


def test_texts_compared_in_one_pass(spark):
    text = " ".join(words(80, 300))
    rows = [(1, text, text[:900], None), (2, None, "a", text), (3, text, text, ""), (4, "", None, "a")]
    table = spark.createDataFrame(rows, "id long, a string, b string, c string").coalesce(1)
    schema = "id long, a string, b string, c string, near_b double, near_c double"
    near = {"b": "near_b", "c": "near_c"}
    got = table.mapInArrow(lambda batches: fingerprints.compared_texts(batches, "a", near), schema)
    a, b, c = (fingerprints.fingerprint(F.col(name)) for name in "abc")
    want = table.select("id", a.alias("a"), b.alias("b"), c.alias("c"))
    want = want.select("*", *(fingerprints.likeness(F.col("a"), F.col(name)) for name in "bc"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sharding_balances_and_moves_little(docs):
    slotted = sharding.with_slots(docs, "doc_id", "text", slots=64).cache()
    totals = sharding.slot_totals(slotted)
    owner = sharding.dealt_slots({s: size for s, (size, _) in totals.items()}, 3)
    placed = sharding.placed(slotted, owner, totals, "doc_id").toPandas()
    assert all(sorted(group.place) == list(range(len(group))) for _, group in placed.groupby("shard"))
    sizes = {slot: 100 + slot % 7 for slot in range(64)}
    before = sharding.dealt_slots(sizes, 4)
    after = sharding.rebalanced_slots(before, sizes, 5)
    loads = [sum(sizes[s] for s in after if after[s] == shard) for shard in range(5)]
    assert max(loads) - min(loads) <= 110 and sum(before[s] != after[s] for s in sizes) <= 14


def test_classifiers_tell_labels_apart(spark):
    rows = []
    for k in range(240):
        found = words(100 + k, 60)
        if k % 4 == 0:
            found[20:20] = ["zorgle", found[0], "zorgle"]
        # Poor texts say every word twice, which no single word gives away.
        rows.append((k, " ".join(found if k % 2 else [w for w in found for _ in "ab"]), k % 2, int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels, learn = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic"), F.col("doc_id") < 160
    quality = quality_score(F.col("text"), quality_model(docs, labels, learn))
    toxicity = toxicity_score(F.col("text"), toxicity_model(docs, labels, learn))
    scored = table.where("doc_id >= 160").select("quality", "toxic", quality.alias("q"), toxicity.alias("t")).toPandas()
    assert ((scored.q > 0.5) == (scored.quality == 1)).mean() > 0.9
    assert ((scored.t > 0.3) == (scored.toxic == 1)).mean() > 0.9
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    empty = quality_score(F.col("text"), quality_model(docs, labels, learn))
    assert all(0 <= r[0] <= 1 for r in odd.select(empty).collect())
    with pytest.raises(ValueError):
        quality_model(docs, labels.where("quality = 1"), learn)


def test_toxic_words_inside_runs_without_spaces(spark):
    # Made-up words: 坏蛋 and zorgle stand for toxic ones, far from the start of a run.
    draw, rows = random.Random(7), []
    for k in range(240):
        signs = draw.choices([chr(c) for c in range(0x4E00, 0x4E50)], k=90)
        found = [w + "/" + v for w, v in zip(words(500 + k, 40), words(900 + k, 40))]
        if k % 4 == 0:
            signs[30:30] = signs[61:61] = "坏蛋"
            found[10] += "-zorgle"
            found[20] += "/zorgle"
        rows.append((k, "".join(signs) if k % 8 < 4 else " ".join(found), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for script in ("doc_id % 8 < 4", "doc_id % 8 >= 4"):
        part = table.where(script)
        model = toxicity_model(part.select("doc_id", "text"), part.select("doc_id", "toxic"), F.col("doc_id") < 160)
        scored = part.where("doc_id >= 160").select("toxic", toxicity_score(F.col("text"), model).alias("t")).toPandas()
        assert ((scored.t > 0.3) == (scored.toxic == 1)).mean() > 0.9


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert passage_dedup.drop_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert packing.pack_documents(none, TOKENIZER).count() == 0
    for model, score in ((quality_model, quality_score), (toxicity_model, toxicity_score)):
        labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
        known = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
        assert none.select(score(F.col("text"), model(none, known, F.lit(True)))).count() == 0
        some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
        assert [r[0] for r in some.select(score(F.col("text"), model(some, labels, F.lit(True)))).collect()] == [0.5, 0.5]


def test_clashing_columns_pass_through(docs):
    names = ["_kept", "kept", "runs", "starts", "_row_a", "row_a", "id", "version", "places", "doc", "key_a", "passage"]
    crowded = docs.withColumns({name: F.lit(name) for name in names})
    for drop in (line_dedup.drop_repeated_lines, passage_dedup.drop_repeated_passages):
        plain, got = drop(docs), drop(crowded)
        assert got.columns == [*plain.columns[:-2], *names, *plain.columns[-2:]]
        assert all(r[name] == name for r in got.collect() for name in names)
        assert sorted(map(repr, got.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))


def test_chat_windows_keep_to_the_budget(spark):
    draw = random.Random(4)
    # Made-up turns: words of one token each, none larger than a quarter of the budget.
    rows = [(c, 0, "system", "rules " * 20) for c in range(20)]
    rows += [(c, k, "user", "word " * draw.randint(0, 120)) for c in range(20) for k in range(1, 40)]
    made_up = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.formatted_windows(made_up, budget=1024, history=300, token_bytes=5).collect()
    assert max(len(w.text.split("<|turn ")) * 4 + w.text.count("word") + w.text.count("rules") for w in windows) <= 1030
    assert any(w.repeated > 1 for w in windows)
