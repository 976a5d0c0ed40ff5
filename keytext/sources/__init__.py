"""Readers and writers: Parquet tables, JSON lines, numbered text shards, stop lists."""

from keytext.sources.tables import read_table
from keytext.sources.text_files import read_lines, read_numbered_files, read_shards, write_word_counts
from keytext.sources.json_lines import (
    ARTICLE_SCHEMA,
    parse_article_lines,
    quarantine_bad_lines,
    read_articles_json,
    replace_shards,
    write_articles_json,
)
from keytext.sources.stoplist import stop_word_list, read_stopwords, collect_stop_words

__all__ = [
    "read_table",
    "read_lines",
    "read_numbered_files",
    "read_shards",
    "write_word_counts",
    "ARTICLE_SCHEMA",
    "parse_article_lines",
    "quarantine_bad_lines",
    "read_articles_json",
    "replace_shards",
    "write_articles_json",
    "stop_word_list",
    "read_stopwords",
    "collect_stop_words",
]
