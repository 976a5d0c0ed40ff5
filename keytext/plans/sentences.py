"""Key-sentence jobs over the sentence view of the articles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.operators import sentences as ops
from keytext.operators.articles import article_sentences, attach_titles
from keytext.operators.partitioning import spread
from keytext.plans.common import sentence_articles as _sentence_table
from keytext.sources.json_lines import read_articles_json, replace_shards
from keytext.workspace import fresh_dir

ARTICLE_SENTENCE_ROWS_SQL = """
SELECT shard, id, (g.pos - 1)::INTEGER AS pos, g.sentence
FROM sentence_articles,
     LATERAL (SELECT unnest(generate_series(1, len(content))) AS pos, unnest(content) AS sentence) g
WHERE content IS NOT NULL
"""

def sentence_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentence view, spread over the cores when it arrives in too few splits."""
    return spread(_sentence_table(spark, tables_dir))


KEY_SENTENCE_SCHEMA = "id bigint, sentence_list array<array<string>>, title string, shard int"


def article_sentence_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence, numbered from 0."""
    return article_sentences(_sentence_table(spark, tables_dir))


def sentence_similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence pairs of one article with similarity above 0.5, each pair once."""
    return ops.sentence_edges(sentence_articles(spark, tables_dir), threshold=ops.SIM_THRESHOLD)


def sentence_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed sentence relations above 0.2, both directions."""
    edges = ops.sentence_edges(
        sentence_articles(spark, tables_dir), threshold=ops.RELATION_THRESHOLD, both_directions=True
    )
    return edges.select("shard", "id", F.col("src").alias("first"), F.col("dst").alias("second"), "weight")


def sentence_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sentence's outgoing similarity weights as shares summing to 1."""
    return ops.article_transitions(sentence_articles(spark, tables_dir)).select("shard", "id", "src", "dst", "prob")


def textrank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walk score of every sentence of every non-empty article."""
    return ops.textrank_scores(sentence_articles(spark, tables_dir))


def textrank_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph size and walk steps of every non-empty article."""
    return ops.textrank_convergence(sentence_articles(spark, tables_dir))


def textrank_scores_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard, how sentences and walk steps are distributed over its non-empty articles."""
    ranked = ops.textrank_convergence(sentence_articles(spark, tables_dir))
    return ops.measure_distribution(ranked, "shard", {"sentences": "n_sentences", "steps": "steps"})


def top_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's ten best sentences, ties kept, in document order."""
    return ops.top_sentences(sentence_articles(spark, tables_dir), k=10)


def kth_distinct_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth-highest distinct sentence score of each article."""
    return ops.kth_distinct_score(sentence_articles(spark, tables_dir), k=10)


def sentences_above_kth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences scoring strictly above their article's tenth-highest distinct score."""
    return ops.sentences_above_kth(sentence_articles(spark, tables_dir), k=10)


def key_sentences(articles: DataFrame, k: int = 10) -> DataFrame:
    """Per article row: ``(shard, id, sentence_list)`` of its best sentences in order."""
    scored = ops.score_articles(articles.select("shard", "id", "content"))
    return scored.select("shard", "id", ops.kept_sentence_list(scored, k).alias("sentence_list"))


def write_key_sentences(summaries: DataFrame, path: str, shards: Iterable[int]) -> None:
    """Write ``id, sentence_list, title`` as JSON lines, one folder per shard.

    Null fields are omitted; a rerun replaces all rows of the given shards and no others.
    """
    replace_shards(summaries.select("id", "sentence_list", "title", "shard"), path, shards)


def key_sentence_job(spark: SparkSession, tables_dir: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Whole extractive-summary job over shards 0 to 8, read back from its JSON output.

    Titles are joined on (shard, id), so null ids drop and an id repeated m times in
    a shard yields m x m rows.
    """
    view = _sentence_table(spark, tables_dir).where(F.col("shard").between(0, 8))
    titles = view.select("shard", "id", "title")
    joined = attach_titles(key_sentences(spread(view), k), titles, on=["shard", "id"])
    out = out or fresh_dir(spark, "key-sentences")
    write_key_sentences(joined, out, range(9))
    return read_articles_json(spark, out, KEY_SENTENCE_SCHEMA).select("shard", "id", "sentence_list", "title")
