"""Partition helpers: spreading few splits, and joins on keys that many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin rows over at least the cluster's parallelism when they arrive in fewer
    partitions (a small file with one row group is read as a single split).

    An input that already has enough splits, as any large table does, is returned
    unchanged, so no shuffle is added where the scan is already parallel. Meant for
    a freshly read table: on a plan that already shuffles, asking for its partition
    count would run that shuffle early.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def join_by_key(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Join ``rows`` to ``keys``, which tells how many of the rows have each key (``held``).

    Keys that a thousandth of all rows or more have are sent to every task, at most a
    thousand of them, so no task gets all rows of such a key.
    """
    common = F.col("held") * 1000 >= rows.count()
    widespread = F.broadcast(keys.where(common))
    others = rows.join(F.broadcast(keys.where(common).select(*on)), on, "left_anti").join(keys.where(~common), on)
    return rows.join(widespread, on).unionByName(others)
