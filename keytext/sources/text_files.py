"""Plain-text sources and sinks: raw shard lines and saved word counts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line, ``line``; only ``\\n`` ends a line, so a ``\\r`` stays inside."""
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")


def read_shards(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Read numbered shard files laid out as ``<root>/shard=<n>/`` in one pass.

    Rows are ``(shard int, line string)``. ``lo`` and ``hi`` bound the shard numbers
    inclusively; the bound becomes a partition filter, so folders outside the range
    are never listed or read, and a missing shard simply gives no rows.
    """
    df = (
        spark.read.option("lineSep", "\n")
        .option("basePath", root)
        .schema("value string, shard int")
        .text(root)
    )
    if lo is not None:
        df = df.where(F.col("shard") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("shard") <= F.lit(hi))
    return df.select("shard", F.col("value").alias("line"))


# The number before a file name's last part, as in name.3.txt.
_FILE_NUMBER = r"\.([0-9]+)\.[^./]+$"


def read_numbered_files(spark: SparkSession, folder: str, lo: int, hi: int) -> tuple[DataFrame, list[int]]:
    """Read the files ``<name>.<n>.<ending>`` of a folder with ``lo <= n <= hi`` in one pass.

    Returns ``(shard int, line string)`` rows and the numbers of the files found, empty
    files included. Other files are not read; a missing number is no error.
    """
    numbers = ",".join(map(str, range(lo, hi + 1)))
    files = spark.read.option("lineSep", "\n").option("pathGlobFilter", f"*.{{{numbers}}}.*").text(folder)
    shard = F.regexp_extract(F.col("_metadata.file_path"), _FILE_NUMBER, 1).cast("int")
    found = {int(match[1]) for name in files.inputFiles() if (match := re.search(_FILE_NUMBER, name))}
    rows = files.select(shard.alias("shard"), F.col("value").alias("line")).where(F.col("shard").between(lo, hi))
    return rows, sorted(number for number in found if lo <= number <= hi)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Save ``(word, count)`` rows as text lines ``(word,count)``, one file per task."""
    (
        counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )
