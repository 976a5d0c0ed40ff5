"""A rerun of the key-sentence job leaves no rows of a shard that is gone. All sentences are made up."""

from __future__ import annotations

from keytext.plans.sentences import key_sentence_job

VIEW = "shard int, id long, title string, content array<array<string>>"


def test_a_shard_without_rows_is_emptied(spark, tmp_path):
    rows = [(shard, 10 + shard, f"title {shard}", [["one", "two"], ["two", "three"]]) for shard in range(4)]
    out = str(tmp_path / "out")
    for turn, kept in enumerate([rows, rows[:3]]):
        tables = str(tmp_path / f"tables{turn}")
        spark.createDataFrame(kept, VIEW).write.parquet(f"{tables}/sentence_articles.parquet")
        got = key_sentence_job(spark, tables, out).collect()
        assert sorted((row.shard, row.id, row.title) for row in got) == [row[:3] for row in kept]
