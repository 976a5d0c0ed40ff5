"""Where jobs put the files they write: a fresh folder under the shared checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach, and
jobs write their outputs, stream state and lineage cuts there. The setting is read
from the session; only a local session without it gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when it is missing."""
    context = spark.sparkContext
    base = spark.conf.get(_CONF, None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set: jobs that write files need a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="keytext-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/keytext-{name}-{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a pattern with ``*``; none if nothing does."""
    files, located = _located(spark, pattern)
    return [status.getPath().toString() for status in files.globStatus(located) or []]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove files that the running job wrote itself."""
    files, located = _located(spark, path)
    files.delete(located, True)


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored as Parquet in the shared folder for the length of a ``with`` block."""
    path = fresh_dir(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_path(df.sparkSession, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Cuts the lineage at a columnar table that survives lost executors, so branches
    that start here read only the columns they need. The files are intermediate:
    the file system removes them when the session's process ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    files, located = _located(spark, path)
    files.deleteOnExit(located)
    return spark.read.schema(df.schema).parquet(path)
