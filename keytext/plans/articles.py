"""Jobs over the article table: selection, de-duplication, profiles, JSON round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.functions.text import nonempty_content
from keytext.operators import articles as ops
from keytext.operators import sketches, terms
from keytext.plans.common import articles, stop_words
from keytext.sources.json_lines import ARTICLE_SCHEMA, read_articles_json, write_articles_json
from keytext.sources.stoplist import collect_stop_words
from keytext.workspace import fresh_dir

SELECT_ARTICLES_SQL = """
SELECT id, words, title, content FROM articles WHERE content IS NOT NULL AND content <> ''
"""

DEDUP_ARTICLES_SQL = """
SELECT DISTINCT id, title, content, words, shard, source, published_at, fetched_at FROM articles
"""

CONFLICTING_ARTICLE_IDS_SQL = """
SELECT id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT id, title, content, count(*) AS n FROM articles WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING count(*) >= 2
"""

SHARD_PROFILE_SQL = """
WITH t AS (SELECT shard, count(DISTINCT w) AS n_terms
           FROM (SELECT shard, unnest(words) AS w FROM articles) GROUP BY shard)
SELECT a.shard, count(*)::BIGINT AS n_rows,
       sum(CASE WHEN content IS NOT NULL AND content <> '' THEN 1 ELSE 0 END)::BIGINT AS n_usable,
       sum(coalesce(len(words), 0))::BIGINT AS n_tokens,
       coalesce(max(t.n_terms), 0)::BIGINT AS n_terms,
       sum(CASE WHEN id IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_null_ids
FROM articles a LEFT JOIN t ON a.shard = t.shard GROUP BY a.shard
"""

STOP_WORD_LIST_SQL = """
SELECT DISTINCT regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS word FROM stop_words
WHERE regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
  AND NOT starts_with(regexp_replace(entry, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '#')
"""

STOP_WORD_FREQUENCIES_SQL = """
WITH s AS (""" + STOP_WORD_LIST_SQL + """),
r AS (SELECT row_number() OVER () AS rid, words FROM articles),
t AS (SELECT rid, unnest(words) AS w FROM r),
c AS (SELECT w, count(*) AS n_tokens, count(DISTINCT rid) AS n_articles FROM t GROUP BY w)
SELECT s.word, coalesce(c.n_tokens, 0)::BIGINT AS n_tokens, coalesce(c.n_articles, 0)::BIGINT AS n_articles
FROM s LEFT JOIN c ON s.word = c.w
"""

def select_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles a keyword job can use, projected to id, words, title, content."""
    return ops.select_articles(articles(spark, tables_dir))


def dedup_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows with exact repeats removed."""
    return ops.dedup_articles(articles(spark, tables_dir))


def conflicting_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that occur with different titles or texts."""
    return ops.conflicting_article_ids(articles(spark, tables_dir))


def shard_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, usable rows, tokens, distinct terms and null ids per input shard."""
    return ops.shard_profile(articles(spark, tables_dir))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's tokens without Spark's English stop words (case ignored)."""
    return ops.remove_stopwords(articles(spark, tables_dir).select("id", "words"))


def stop_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct entries of the stop-list file."""
    return stop_words(spark, tables_dir)


def stop_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stop word occurs among article tokens, and in how many rows."""
    stops = stop_words(spark, tables_dir)
    collect_stop_words(stops)  # proves the list is small enough to broadcast
    keyed = ops.with_row_key(articles(spark, tables_dir).select("words"))
    return terms.stop_word_frequencies(keyed, stops)


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct tokens per shard."""
    # explode_outer keeps shards whose rows have no tokens; the sketch skips the nulls.
    tokens = articles(spark, tables_dir).select("shard", F.explode_outer("words").alias("term"))
    return sketches.approx_distinct(tokens, "term", ["shard"], name="approx_terms")


def approx_article_length_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usable articles' token counts."""
    lengths = articles(spark, tables_dir).where(nonempty_content("content")).select(
        F.coalesce(F.array_size("words"), F.lit(0)).cast("bigint").alias("length")
    )
    return sketches.approx_percentiles(lengths, "length", [0.5, 0.9, 0.99])


def articles_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the article table as JSON lines, one folder per shard, and read it back."""
    out = fresh_dir(spark, "articles-json")
    write_articles_json(articles(spark, tables_dir).select(*ARTICLE_SCHEMA.fieldNames()), out)
    return read_articles_json(spark, out, ARTICLE_SCHEMA)
