"""Shared fixtures: a local Spark session, the test-table folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["articles", "sentence_articles", "corpus_lines", "stop_words"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def bag(rows, places: int = 6) -> Counter:
    """Rows as an order-free multiset, doubles rounded, arrays as tuples."""
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def spark_bag(df, places: int = 6) -> Counter:
    return bag([tuple(r) for r in df.collect()], places)


def duck_bag(con, sql: str, places: int = 6) -> Counter:
    return bag(con.execute(sql).fetchall(), places)


def assert_same_bag(got: Counter, want: Counter):
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; missing {missing}; extra {extra}")
