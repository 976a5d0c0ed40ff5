"""A stored table with the current version of every article, updated as fetches arrive.

Each micro-batch stores one row per id that it brings, the newest. Once these changes
hold as many rows as the last snapshot of the whole table, they are merged with it into
the next one. So a reader merges one snapshot with no more than about its own size of
changes, and what all snapshots write stays in proportion to what arrives. Both are
written under the batch's number and replaced as a whole when a batch runs again, so a
restart neither loses nor repeats a row.
Which row is the newest depends on the rows alone: any order of arrival gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytext.sources.json_lines import ARTICLE_SCHEMA
from keytext.streaming.jobs import read_table_stream, run_batches
from keytext.workspace import fresh_dir, matching_paths

# What decides between rows of one id, first to last; null is lowest everywhere.
_NEWEST_BY = ["fetched_at", "content", "title", "words", "published_at", "source", "shard"]

CURRENT_ARTICLES_SQL = """
SELECT id, title, content, words, shard, source, published_at, fetched_at FROM articles WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, content DESC NULLS LAST, title DESC NULLS LAST,
    words DESC NULLS LAST, published_at DESC NULLS LAST, source DESC, shard DESC) = 1
"""


def newest_versions(articles: DataFrame) -> DataFrame:
    """One row per non-null id: the one fetched last, ties going to the greatest values."""
    newest = articles.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct(*_NEWEST_BY)).alias("row"))
    return newest.select("id", "row.*").select(*ARTICLE_SCHEMA.fieldNames())


def _finished(spark: SparkSession, folder: str) -> dict[int, str]:
    """The folders of all batches that were written to their end, by number."""
    folders = [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{folder}/batch_id=*/_SUCCESS")]
    return {int(path.rsplit("=", 1)[1]): path for path in folders}


def _parts(spark: SparkSession, out: str, before: int | None = None) -> tuple[list[str], list[str]]:
    """The folder of the last snapshot, if there is one, and those of the changes after it."""
    snapshots, changes = _finished(spark, f"{out}/snapshots"), _finished(spark, f"{out}/changes")
    limit = max(changes, default=-1) + 1 if before is None else before
    last = max((number for number in snapshots if number < limit), default=-1)
    return [snapshots[last]] if last >= 0 else [], [path for number, path in changes.items() if last < number < limit]


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    return newest_versions(spark.read.schema(ARTICLE_SCHEMA).parquet(*paths))


def current_articles(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The table as it stands, or as it stood before batch ``before``."""
    snapshot, changes = _parts(spark, out, before)
    if not snapshot + changes:
        return spark.createDataFrame([], ARTICLE_SCHEMA)
    return _merged(spark, snapshot + changes)


def start_current_articles(
    articles: DataFrame, out: str, batches_per_snapshot: int = 10, until_done: bool = True
) -> StreamingQuery:
    """Merge a stream of article rows into the table at ``out``.

    Whether a snapshot is due is looked at every ``batches_per_snapshot`` batches.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark, change = batch.sparkSession, f"{out}/changes/batch_id={number}"
        newest_versions(batch).write.mode("overwrite").parquet(change)
        if (number + 1) % batches_per_snapshot == 0:
            snapshot, changes = _parts(spark, out, before=number)
            changes.append(change)
            if not snapshot or spark.read.parquet(*changes).count() >= spark.read.parquet(*snapshot).count():
                _merged(spark, snapshot + changes).write.mode("overwrite").parquet(f"{out}/snapshots/batch_id={number}")

    return run_batches(articles, out, write, until_done=until_done)


def streaming_current_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every article once all fetches have arrived."""
    out = fresh_dir(spark, "stream-current-articles")
    start_current_articles(read_table_stream(spark, tables_dir, "articles"), out)
    return current_articles(spark, out)
