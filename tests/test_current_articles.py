"""The stored table of current articles: same rows for any order of arrival and after a restart."""

from __future__ import annotations

import datetime as dt
import random

from keytext.sources.json_lines import ARTICLE_SCHEMA
from keytext.streaming.current import current_articles, start_current_articles
from keytext.streaming.jobs import read_table_stream


def versions() -> list[tuple]:
    draw, day = random.Random(2), dt.datetime(2026, 1, 1)
    lists = [None, [], ["a"], ["a", "b"], ["b"]]
    return [
        (
            draw.choice([None, *range(9)]),
            draw.choice([None, "", "Z", "é"]),
            draw.choice([None, "", "text"]),
            draw.choice(lists),
            draw.randrange(3),
            draw.choice("xy"),
            draw.choice([None, day]),
            day + dt.timedelta(days=draw.randrange(4)),
        )
        for _ in range(120)
    ]


def newest(rows: list[tuple]) -> list[tuple]:
    def order(row):
        values = (row[7], row[2], row[1], row[3], row[6], row[5], row[4])
        return [(value is not None, value) if value is not None else (False,) for value in values]

    best = {}
    for row in rows:
        if row[0] is not None and (row[0] not in best or order(row) > order(best[row[0]])):
            best[row[0]] = row
    return [best[i] for i in sorted(best)]


def test_any_order_and_a_restart_give_the_same_table(spark, tmp_path):
    rows = versions()
    for turn in range(2):
        random.Random(turn).shuffle(rows)
        folder, out = str(tmp_path / f"in{turn}"), str(tmp_path / f"out{turn}")
        for part in (rows[:70], rows[70:] + rows[:5]):
            spark.createDataFrame(part, ARTICLE_SCHEMA).repartition(3).write.mode("append").parquet(folder)
            start_current_articles(read_table_stream(spark, folder), out, batches_per_snapshot=2)
        got = [tuple(row) for row in current_articles(spark, out).orderBy("id").collect()]
        assert got == newest(rows)


def test_nothing_has_arrived(spark, tmp_path):
    assert not current_articles(spark, str(tmp_path)).collect()


def test_snapshots_are_written_only_when_the_changes_match_them(spark, tmp_path):
    folder, out = str(tmp_path / "in"), tmp_path / "out"
    day = dt.datetime(2026, 1, 1)
    for i in range(16):
        row = (i, "t", "x", ["x"], 0, "s", day, day)
        spark.createDataFrame([row], ARTICLE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    start_current_articles(read_table_stream(spark, folder, files_per_batch=1), str(out), batches_per_snapshot=1)
    written = [int(path.name.split("=")[1]) for path in (out / "snapshots").iterdir()]
    assert sorted(written) == [0, 1, 3, 7, 15]
    assert [row.id for row in current_articles(spark, str(out)).orderBy("id").collect()] == list(range(16))
