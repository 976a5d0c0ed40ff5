"""Jobs over raw shard lines: parsing, validation, word counts, raw-to-result scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.operators import articles as art
from keytext.operators import rake, sentences, sketches, terms
from keytext.operators.partitioning import spread
from keytext.plans.common import corpus_lines, stop_word_values
from keytext.sources.json_lines import check_lines, read_articles_json, replace_shards
from keytext.sources.json_lines import parse_article_lines as parse_lines
from keytext.sources.json_lines import quarantine_bad_lines as quarantine_lines
from keytext.sources.text_files import read_lines, read_numbered_files, read_shards, write_word_counts
from keytext.workspace import scratch_table

RAW_WORD_COUNTS_SQL = """
SELECT w AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS w FROM corpus_lines) WHERE w <> '' GROUP BY w
"""

SHARD_WORD_COUNTS_SQL = """
SELECT shard, w AS word, count(*)::BIGINT AS count
FROM (SELECT shard, unnest(string_split(line, ' ')) AS w FROM corpus_lines) WHERE w <> '' GROUP BY shard, w
"""

TOP_RAW_WORDS_SQL = """
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM (""" + RAW_WORD_COUNTS_SQL + """) ORDER BY count DESC, word LIMIT 100
"""

DEDUP_CORPUS_LINES_SQL = """
SELECT line_id, shard, line, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY shard, line ORDER BY line_id) AS k FROM corpus_lines) WHERE k = 1
"""


def parse_article_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed JSON-object lines as ``(line_id, shard, id, title, content)`` text."""
    lines = corpus_lines(spark, tables_dir).select("line_id", "shard", "line")
    return parse_lines(lines).select("line_id", "shard", "id", "title", "content")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line an article job cannot use, with the reason."""
    lines = corpus_lines(spark, tables_dir).select("line_id", "shard", "line")
    return quarantine_lines(lines).select("line_id", "shard", "reason", "line")


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = spread(corpus_lines(spark, tables_dir).select("line_id", "shard", "line"))
    return art.prepare_articles(parse_lines(lines))


def prepare_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword and sentence views derived from the raw lines."""
    return _prepared(spark, tables_dir).select(
        "line_id", "shard", "id", "title", "content", "words", "sentence_list"
    )


def dedup_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of each raw line within its shard."""
    return art.dedup_corpus_lines(corpus_lines(spark, tables_dir))


def raw_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw space-separated token counts over all shards."""
    return terms.word_count(corpus_lines(spark, tables_dir).select("line"))


def shard_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw space-separated token counts per shard."""
    return terms.word_count(corpus_lines(spark, tables_dir).select("shard", "line"), by=["shard"])


def top_raw_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent raw tokens."""
    counts = terms.word_count(corpus_lines(spark, tables_dir).select("line"))
    return terms.top_words(counts, 100).select(F.col("rank").cast("int"), "word", "count")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter raw tokens (at least 0.1% of all tokens) with approximate counts."""
    tokens = terms.raw_tokens(spread(corpus_lines(spark, tables_dir).select("line")))
    return sketches.heavy_hitters_of(tokens, "word", support=0.001)


def raw_rake_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines to each parsed article's ten best RAKE phrases."""
    lines = corpus_lines(spark, tables_dir).select("line_id", "shard", "line")
    parsed = check_lines(lines).where("reason is null").select("line_id", "article.*")
    ranked = rake.rake_keyphrases(parsed, stop_word_values(spark, tables_dir), k=10, key="line_id", keep=["id"])
    return ranked.select("line_id", "id", "rank", "phrase", "score")


def raw_key_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw lines to each parsed article's best sentences, ties kept, in order."""
    prepared = _prepared(spark, tables_dir).select("line_id", "id", "title", "sentence_list")
    scored = sentences.score_articles(prepared, content_col="sentence_list")
    return scored.select(
        "line_id", "id", "title", sentences.kept_sentence_list(scored, 10, content_col="sentence_list").alias("sentence_list")
    )


# ---------------------------------------------------------------- raw shard files


def shard_lines(spark: SparkSession, shard_root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Lines of the numbered shard files under ``shard_root``, tagged with the shard."""
    return read_shards(spark, shard_root, lo, hi)


# A saved count line: the word, a comma, the count; the word may hold commas itself.
_COUNT_LINE = r"(?s)^\((.*),(-?[0-9]+)\)\z"


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(word,count)`` text lines back into ``(word, count)`` rows."""
    lines = read_lines(spark, path)
    return lines.select(
        F.regexp_extract("line", _COUNT_LINE, 1).alias("word"),
        F.regexp_extract("line", _COUNT_LINE, 2).cast("bigint").alias("count"),
    )


def word_count_job(spark: SparkSession, shard_root: str, out: str, lo: int = 1, hi: int = 8) -> DataFrame:
    """Whole raw word count: count shards ``lo`` to ``hi`` per shard, merge, save as text.

    Returns the saved counts read back from ``out``.
    """
    per_shard = terms.word_count(shard_lines(spark, shard_root, lo, hi), by=["shard"])
    write_word_counts(terms.merge_word_counts(per_shard), out)
    return read_word_counts(spark, out)


PREPARED_SCHEMA = (
    "id string, title string, content string, words array<string>, sentence_list array<array<string>>, shard int"
)


def prepare_shards(spark: SparkSession, folder: str, out: str, lo: int = 0, hi: int = 8) -> DataFrame:
    """Turn the numbered raw files of a folder into article files, and count what became of each line.

    Of equal lines in a file one is kept. Articles go to ``<out>/articles/shard=<n>`` as JSON
    lines, refused lines with their reason to ``<out>/rejected/shard=<n>``; a rerun replaces
    both for every number from ``lo`` to ``hi``. Returns one row per file; the numbers of
    articles, words and sentences are taken from the written files.
    """
    lines, shards = read_numbered_files(spark, folder, lo, hi)
    distinct = lines.groupBy("shard", "line").agg(F.count("*").alias("copies"))
    with scratch_table(check_lines(distinct), "checked-lines") as checked:
        articles = art.prepare_articles(checked.where("reason is null").select("shard", "article.*"))
        replace_shards(articles, f"{out}/articles", range(lo, hi + 1))
        rejected = checked.where("reason is not null").select("shard", "reason", "line")
        replace_shards(rejected, f"{out}/rejected", range(lo, hi + 1))
        n_rejected = F.count("reason")
        lines_seen = checked.groupBy("shard").agg(
            F.sum("copies").alias("n_lines"), F.sum(F.col("copies") - 1).alias("n_repeats"), n_rejected.alias("n_rejected")
        )
        seen = {row.shard: row for row in lines_seen.collect()}
    files = [(n, *(seen[n][1:] if n in seen else (0, 0, 0))) for n in shards]
    written = read_articles_json(spark, f"{out}/articles", PREPARED_SCHEMA).groupBy("shard").agg(
        F.count("*").alias("n_articles"),
        F.sum(F.size("words")).alias("n_words"),
        F.sum(F.size("sentence_list")).alias("n_sentences"),
    )
    counts = spark.createDataFrame(files, "shard int, n_lines long, n_repeats long, n_rejected long")
    return counts.join(written, "shard", "left").fillna(0, ["n_articles", "n_words", "n_sentences"])
