"""Numbered raw files become article files; a rerun leaves nothing of the run before. All lines are made up."""

from __future__ import annotations

from keytext.plans.raw_lines import PREPARED_SCHEMA, prepare_shards
from keytext.sources import read_articles_json, read_numbered_files

GOOD = '{"id": 1.50, "title": "T", "content": "One two. Three!\\nFour"}'
OTHER = '{"content": "  spaces  "}'


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_only_files_in_range_are_read(spark, tmp_path):
    for name in ("a.1.txt", "b.12.txt", "a.3.txt", "notes.txt", "a.x.txt"):
        (tmp_path / name).write_text(name)
    (tmp_path / "a.2.txt").write_text("")
    lines, shards = read_numbered_files(spark, str(tmp_path), 1, 4)
    assert (rows(lines), shards) == ([(1, "a.1.txt"), (3, "a.3.txt")], [1, 2, 3])
    lines, shards = read_numbered_files(spark, str(tmp_path), 5, 9)
    assert (rows(lines), shards) == ([], [])


def test_every_line_is_accounted_for_and_replaced_by_a_rerun(spark, tmp_path):
    raw, out = tmp_path / "raw", str(tmp_path / "out")
    raw.mkdir()
    (raw / "lines.0.txt").write_text("\n".join([GOOD, OTHER, GOOD, "", "null", "null", '{"content": 5}']) + "\n")
    (raw / "lines.2.txt").write_text("{\n")
    (raw / "lines.3.txt").write_text("")
    (raw / "lines.9.txt").write_text(GOOD)
    want = [(0, 7, 2, 3, 2, 5, 4), (2, 1, 0, 1, 0, 0, 0), (3, 0, 0, 0, 0, 0, 0)]
    for _ in range(2):
        assert rows(prepare_shards(spark, str(raw), out)) == want
        articles = read_articles_json(spark, f"{out}/articles", PREPARED_SCHEMA).orderBy("content").collect()
        assert [(a.id, a.shard, a.words) for a in articles] == [
            (None, 0, ["spaces"]),
            ("1.50", 0, ["one", "two", "three", "four"]),
        ]
        reasons = read_articles_json(spark, f"{out}/rejected", "reason string, line string, shard int")
        assert rows(reasons.select("shard", "reason")) == [
            (0, "blank"), (0, "malformed"), (0, "no_content"), (2, "malformed")
        ]
    (raw / "lines.0.txt").write_text("null\n")
    assert rows(prepare_shards(spark, str(raw), out))[0] == (0, 1, 0, 1, 0, 0, 0)
    assert not read_articles_json(spark, f"{out}/articles", PREPARED_SCHEMA).count()
