"""Approximate statistics in bounded memory: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog register count exponent: about 0.8% relative standard error.
HLL_LG_K = 14
# Groups with up to this many distinct values are counted exactly.
EXACT_UP_TO = 1000


def approx_distinct(df: DataFrame, value: str, by: list[str], lg_k: int = HLL_LG_K, name: str = "approx") -> DataFrame:
    """Per group, the number of distinct string ``value``s: exact up to 1,000, else an HLL estimate.

    The sketch skips empty strings, so each value is sketched as its UTF-8 bytes after
    a one-byte prefix: '' counts like any other value, and nulls are still skipped.
    A second pass counts the groups whose estimate is not clearly above 1,000.
    """
    tagged = F.concat(F.lit(b"\x01"), F.encode(F.col(value), "UTF-8"))
    estimates = df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)).alias("_estimate"))
    group = F.struct(*by)
    small = estimates.where(F.col("_estimate") <= 1.1 * EXACT_UP_TO).select(group.alias("_small"))
    counted = (
        df.join(small, group.eqNullSafe(F.col("_small")), "left_semi")
        .groupBy(group.alias("_group"))
        .agg(F.count_distinct(value).alias("_exact"))
    )
    return estimates.join(counted, group.eqNullSafe(F.col("_group")), "left").select(
        *by, F.coalesce("_exact", "_estimate").cast("double").alias(name)
    )


def heavy_hitters_of(tokens: DataFrame, col: str = "word", support: float = 0.001, tracked: int = 1 << 16) -> DataFrame:
    """Tokens with count at least ``support * N``, with estimated counts.

    The sketch follows ``tracked`` tokens at a time, whatever their number, and its
    counts are at most ``3.5 / tracked * N`` off. Every token at or above the support is
    returned, and none below half of it, as long as that error is at most a quarter of
    the support.
    """
    most = math.ceil(2 / support)
    top = tokens.select(
        F.expr(f"approx_top_k(`{col}`, {most}, {max(tracked, most)})").alias("_top"), F.count(col).alias("_n")
    )
    return (
        top.select(F.explode("_top").alias("_token"), "_n")
        .where(F.col("_token.item").isNotNull() & (F.col("_token.count") >= 0.75 * support * F.col("_n")))
        .select(F.col("_token.item").alias("word"), F.col("_token.count").alias("approx_count"))
    )


def approx_percentiles(df: DataFrame, value: str, ps: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(p, value)`` rows: values whose rank is within n / accuracy of p * n."""
    q = df.select(F.percentile_approx(F.col(value), ps, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", value)).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"), F.col(value)
    )
