"""Table readers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytext.sources.stoplist import collect_stop_words, stop_word_list
from keytext.sources.tables import read_table


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def sentence_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentence_articles")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list as distinct ``word`` rows."""
    return stop_word_list(read_table(spark, tables_dir, "stop_words"))


def stop_word_values(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop list on the driver (size-checked), to build one matching pattern."""
    return collect_stop_words(stop_words(spark, tables_dir))
