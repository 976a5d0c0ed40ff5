"""Streaming versions of the ingest and scoring jobs.

Each job reads a folder of Parquet files as a file stream and writes every
micro-batch's result into ``<out>/<table>/batch_id=<n>`` with an overwrite, so a
batch replayed after a failure replaces its own output instead of adding to it;
with the checkpoint this gives exactly-once results. Running totals live in
Spark's state store and are written in update mode; the latest value of a key is
its largest, as the totals only grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytext.functions.text import nonempty_content, utc_day
from keytext.operators import rake, sentences, terms
from keytext.operators.articles import keyword_corpus
from keytext.operators.partitioning import spread
from keytext.plans.common import stop_word_values
from keytext.sources.json_lines import parse_article_lines, quarantine_bad_lines
from keytext.workspace import fresh_dir


# Bytes of files that one micro-batch takes. Each batch costs a fixed time and a rewrite of what it
# changes, so their number follows the volume that arrives and not the number of its files.
BATCH_BYTES = 256 << 20


def read_table_stream(
    spark: SparkSession, folder: str, name: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's Parquet files, or those of the table ``<name>.parquet`` in it, oldest first.

    The table may be one file or a folder of part files. A micro-batch takes ``files_per_batch``
    files or, without that, as many as ``BATCH_BYTES`` hold, at least one.
    """
    # Streams take a single file only where a pattern finds it, hence the bracket.
    path = folder if name is None else f"{folder.rstrip('/')}/{name}.parque[t]"
    if files_per_batch is None:
        reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(spark.read.parquet(path).schema).parquet(path)


def _batch_writer(out: str, tables: dict[str, Callable[[DataFrame], DataFrame]]):
    def write(batch: DataFrame, batch_id: int) -> None:
        for table, build in tables.items():
            build(batch).write.mode("overwrite").parquet(f"{out}/{table}/batch_id={batch_id}")

    return write


def run_batches(stream: DataFrame, out: str, writer, mode: str = "append", until_done: bool = True) -> StreamingQuery:
    """Hand what has arrived to ``writer`` in micro-batches, from where the last run stopped."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(writer)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    if until_done:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """All batches written so far for ``table`` (empty before the first batch)."""
    path = f"{out}/{table}"
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")
    except Exception as err:  # the folder appears with the first batch
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- word counts

WORD_COUNT_SCHEMA = "word string, count bigint"


def start_word_count(lines: DataFrame, out: str, until_done: bool = True) -> StreamingQuery:
    """Keep running raw token counts of a stream of ``line`` rows."""
    counts = terms.word_count(lines.select("line"))
    return run_batches(counts, out, _batch_writer(out, {"updates": lambda b: b}), mode="update", until_done=until_done)


def word_count_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current total of every token."""
    updates = read_output(spark, out, "updates", WORD_COUNT_SCHEMA)
    return updates.groupBy("word").agg(F.max("count").cast("bigint").alias("count"))


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw word counts over the shard lines, read as a stream."""
    out = fresh_dir(spark, "stream-word-count")
    start_word_count(read_table_stream(spark, tables_dir, "corpus_lines"), out)
    return word_count_totals(spark, out)


# ---------------------------------------------------------------- article ingest

INGEST_SCHEMA = "line_id bigint, shard int, id string, title string, content string"
QUARANTINE_SCHEMA = "line_id bigint, shard int, reason string, line string"


def start_article_ingest(lines: DataFrame, out: str, until_done: bool = True) -> StreamingQuery:
    """Append parsed article rows and quarantined lines of a stream of raw lines."""
    lines = lines.select("line_id", "shard", "line")
    tables = {
        "articles": lambda b: parse_article_lines(b).select("line_id", "shard", "id", "title", "content"),
        "quarantine": lambda b: quarantine_bad_lines(b).select("line_id", "shard", "reason", "line"),
    }
    return run_batches(lines, out, _batch_writer(out, tables), until_done=until_done)


def streaming_article_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed article rows of the raw lines, ingested as a stream (quarantine kept beside)."""
    out = fresh_dir(spark, "stream-ingest")
    start_article_ingest(read_table_stream(spark, tables_dir, "corpus_lines"), out)
    return read_output(spark, out, "articles", INGEST_SCHEMA)


# ---------------------------------------------------------------- key phrases

RAKE_SCHEMA = "id bigint, fetched_at timestamp, rank int, phrase string, score double"


def start_rake_keywords(articles: DataFrame, stop_words: list[str], out: str, k: int = 10, until_done: bool = True) -> StreamingQuery:
    """Score the best ``k`` RAKE phrases of every arriving article row."""

    def build(batch: DataFrame) -> DataFrame:
        corpus = keyword_corpus(batch, extra=["fetched_at"])
        ranked = rake.rake_keyphrases(corpus, stop_words, k=k, keep=["id", "fetched_at"])
        return ranked.select("id", "fetched_at", "rank", "phrase", "score")

    return run_batches(articles, out, _batch_writer(out, {"phrases": build}), until_done=until_done)


def streaming_rake_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten RAKE phrases of each article as it is fetched."""
    out = fresh_dir(spark, "stream-rake")
    start_rake_keywords(read_table_stream(spark, tables_dir, "articles"), stop_word_values(spark, tables_dir), out)
    return read_output(spark, out, "phrases", RAKE_SCHEMA)


# ---------------------------------------------------------------- daily terms

DAILY_SCHEMA = "day date, term string, n_docs bigint"


def start_daily_term_counts(articles: DataFrame, out: str, until_done: bool = True) -> StreamingQuery:
    """Per UTC publication day and token, the arriving rows that contain it.

    Every batch stores its own counts and readers add them up, so the stream keeps no
    state and counts rows of any age, also after one dated ahead.
    """

    def count(batch: DataFrame) -> DataFrame:
        rows = batch.where(nonempty_content("content") & F.col("published_at").isNotNull()).select(
            utc_day(F.col("published_at")).alias("day"),
            F.explode(F.array_distinct(F.coalesce("words", F.array().cast("array<string>")))).alias("term"),
        )
        return rows.groupBy("day", "term").agg(F.count("*").cast("bigint").alias("n_docs"))

    return run_batches(articles, out, _batch_writer(out, {"counts": count}), until_done=until_done)


def daily_term_totals(spark: SparkSession, out: str) -> DataFrame:
    counts = read_output(spark, out, "counts", DAILY_SCHEMA)
    return counts.groupBy("day", "term").agg(F.sum("n_docs").cast("bigint").alias("n_docs"))


def streaming_daily_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day, how many fetched rows contain each token, late rows included."""
    out = fresh_dir(spark, "stream-daily-terms")
    start_daily_term_counts(read_table_stream(spark, tables_dir, "articles"), out)
    return daily_term_totals(spark, out)


# ---------------------------------------------------------------- key sentences

SENTENCES_SCHEMA = "shard int, id bigint, title string, sentence_list array<array<string>>"


def start_key_sentences(view: DataFrame, out: str, k: int = 10, until_done: bool = True) -> StreamingQuery:
    """Pick the key sentences of every arriving sentence-view row (no title join)."""

    def build(batch: DataFrame) -> DataFrame:
        scored = sentences.score_articles(spread(batch.select("shard", "id", "title", "content")))
        return scored.select("shard", "id", "title", sentences.kept_sentence_list(scored, k).alias("sentence_list"))

    return run_batches(view, out, _batch_writer(out, {"summaries": build}), until_done=until_done)


def streaming_key_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key sentences of each sentence-view row as it arrives."""
    out = fresh_dir(spark, "stream-key-sentences")
    start_key_sentences(read_table_stream(spark, tables_dir, "sentence_articles"), out)
    return read_output(spark, out, "summaries", SENTENCES_SCHEMA)
