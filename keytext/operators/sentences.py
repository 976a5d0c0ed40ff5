"""Sentence graph, sentence ranking and key-sentence selection.

Graph and walk run per article inside ``mapInArrow`` (see ``textrank``), which
maps batches with no shuffle; callers reading a small single-split table spread it
first (``partitioning.spread``) so every core gets articles. Selection then works on each article's score array
with higher-order functions, so picking the best sentences never shuffles either;
only the title join of the whole job does.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytext.functions.text import sig_round
from keytext.operators import textrank

# Python workers need not have this package installed: the kernel travels with the task.
cloudpickle.register_pickle_by_value(textrank)

SIM_THRESHOLD = 0.5
RELATION_THRESHOLD = 0.2
DAMPING = 0.85
TOLERANCE = 0.001


def score_articles(
    df: DataFrame,
    content_col: str = "content",
    threshold: float = SIM_THRESHOLD,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Add ``scores array<double>`` (parallel to the sentences), ``steps``, ``n_edges``
    and ``n_isolated`` to every article row; other columns pass through unchanged."""
    schema = T.StructType(
        [
            *df.schema.fields,
            T.StructField("scores", T.ArrayType(T.DoubleType())),
            T.StructField("steps", T.IntegerType()),
            T.StructField("n_edges", T.LongType()),
            T.StructField("n_isolated", T.IntegerType()),
        ]
    )
    fn = partial(textrank.score_batches, content_col=content_col, threshold=threshold, damping=damping, tol=tol)
    return df.mapInArrow(fn, schema)


def _nonempty(content_col: str) -> Column:
    return F.col(content_col).isNotNull() & (F.size(content_col) > 0)


def textrank_scores(df: DataFrame, keep: Iterable[str] = ("shard", "id"), content_col: str = "content", **kw) -> DataFrame:
    """``(*keep, pos, sentence, score)`` for every sentence of every non-empty article."""
    keep = list(keep)
    scored = score_articles(df.select(*keep, content_col).where(_nonempty(content_col)), content_col, **kw)
    z = F.arrays_zip(F.col(content_col).alias("sentence"), F.col("scores").alias("score"))
    return scored.select(*keep, F.posexplode(z).alias("pos", "_z")).select(
        *keep, "pos", "_z.sentence", "_z.score"
    )


def textrank_convergence(df: DataFrame, keep: Iterable[str] = ("shard", "id"), content_col: str = "content", **kw) -> DataFrame:
    """Per non-empty article: sentences, edges, isolated sentences and walk steps."""
    keep = list(keep)
    scored = score_articles(df.select(*keep, content_col).where(_nonempty(content_col)), content_col, **kw)
    return scored.select(
        *keep, F.size(content_col).cast("int").alias("n_sentences"), "n_edges", "n_isolated", "steps"
    )


def measure_distribution(df: DataFrame, by: str, measures: dict[str, str]) -> DataFrame:
    """Per value of ``by`` and measure: rows, total, range and exact percentiles that occur.

    ``measures`` maps a measure's name to its column. Rows are counted per value first, so
    percentiles are read off a table with one row per distinct value.
    """
    named = [F.struct(F.lit(name).alias("measure"), F.col(col).cast("long").alias("value")) for name, col in measures.items()]
    counts = df.select(by, F.inline(F.array(*named))).groupBy(by, "measure", "value").agg(F.count("*").alias("n"))
    group = Window.partitionBy(by, "measure")
    up_to = F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    counts = counts.withColumns({"up_to": up_to, "all": F.sum("n").over(group)})

    def percentile(p: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= p * F.col("all"), F.col("value"))).alias(f"p{p}")

    return counts.groupBy(by, "measure").agg(
        F.sum("n").alias("n_articles"),
        F.sum(F.col("n") * F.col("value")).alias("total"),
        F.min("value").alias("min_value"),
        *map(percentile, (50, 90, 99)),
        F.max("value").alias("max_value"),
    )


def _ranked(content_col: str) -> Column:
    """The article's sentences as (neg_key, pos, sentence, score) structs, best first.

    ``neg_key`` is the negated score at 10 significant digits, so an ascending sort
    orders by score descending and then by position. Sorting once per article and
    slicing prefixes keeps every selection below O(n log n).
    """
    scores = F.col("scores")
    items = F.transform(
        F.col(content_col),
        lambda s, i: F.struct(
            (-sig_round(scores[i])).alias("neg_key"), i.alias("pos"), s.alias("sentence"), scores[i].alias("score")
        ),
    )
    return F.sort_array(items)


def _in_order(prefix: Column) -> Column:
    """Back to document order, as (pos, sentence, score, key) structs."""
    items = F.transform(
        prefix, lambda z: F.struct(z.pos.alias("pos"), z.sentence.alias("sentence"), z.score.alias("score"), (-z.neg_key).alias("key"))
    )
    return F.sort_array(items)


def select_top(scored: DataFrame, k: int = 10, content_col: str = "content") -> Column:
    """The kept (pos, sentence, score, key) structs of each scored article, in order.

    With more than ``k`` sentences, every sentence at least as good as the k-th
    largest score (repeats counted) is kept, so ties can keep more than k.
    Null content gives null.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = _ranked(content_col)
    keys = F.transform(ranked, lambda z: -z.neg_key)
    n = F.size(keys)
    kth = F.element_at(keys, k)
    last_tie = n - F.array_position(F.reverse(keys), kth) + 1
    keep = F.when(n <= k, n).otherwise(last_tie)
    return F.when(F.col("scores").isNotNull(), _in_order(F.slice(ranked, 1, keep)))


def top_sentences(df: DataFrame, k: int = 10, keep: Iterable[str] = ("shard", "id"), content_col: str = "content", **kw) -> DataFrame:
    """``(*keep, pos, sentence, score)`` of the best sentences of each article, in order."""
    keep = list(keep)
    scored = score_articles(df.select(*keep, content_col).where(_nonempty(content_col)), content_col, **kw)
    return scored.select(*keep, F.explode(select_top(scored, k, content_col)).alias("_z")).select(
        *keep, "_z.pos", "_z.sentence", "_z.score"
    )


def kept_sentence_list(scored: DataFrame, k: int = 10, content_col: str = "content") -> Column:
    """The kept sentences as ``array<array<string>>`` in document order; [] for null content."""
    kept = F.transform(select_top(scored, k, content_col), lambda z: z.sentence)
    return F.coalesce(kept, F.array().cast("array<array<string>>"))


def kth_distinct_score(df: DataFrame, k: int = 10, keep: Iterable[str] = ("shard", "id"), content_col: str = "content", **kw) -> DataFrame:
    """``(*keep, cutoff)``: the k-th largest distinct score at 10 digits, if there is one."""
    keep = list(keep)
    scored = score_articles(df.select(*keep, content_col).where(_nonempty(content_col)), content_col, **kw)
    return _with_cutoff(scored, k).select(*keep, "cutoff")


def _with_cutoff(scored: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct = F.sort_array(F.array_distinct(F.transform(F.col("scores"), lambda x: sig_round(x))), asc=False)
    return scored.withColumn("_d", distinct).where(F.size("_d") >= k).withColumn("cutoff", F.element_at("_d", k))


def sentences_above_kth(df: DataFrame, k: int = 10, keep: Iterable[str] = ("shard", "id"), content_col: str = "content", **kw) -> DataFrame:
    """Sentences whose score at 10 digits is strictly above the article's cutoff."""
    keep = list(keep)
    scored = score_articles(df.select(*keep, content_col).where(_nonempty(content_col)), content_col, **kw)
    cut = _with_cutoff(scored, k)
    ranked = _ranked(content_col)
    keys = F.transform(ranked, lambda z: -z.neg_key)
    above = _in_order(F.slice(ranked, 1, F.array_position(keys, F.col("cutoff")) - 1))
    return cut.select(*keep, F.explode(above).alias("_z")).select(*keep, "_z.pos", "_z.sentence", "_z.score")


def sentence_edges(
    df: DataFrame,
    threshold: float = SIM_THRESHOLD,
    both_directions: bool = False,
    keep: Iterable[str] = ("shard", "id"),
    content_col: str = "content",
    shares: bool = False,
) -> DataFrame:
    """``(*keep, src, dst, weight)``: sentence pairs of one article above ``threshold``.

    With ``shares`` the rows are the transition shares (see ``article_transitions``).
    """
    keep = list(keep)
    base = df.select(*keep, content_col).where(F.col(content_col).isNotNull())
    schema = T.StructType(
        [
            *[base.schema[c] for c in keep],
            T.StructField("src", T.IntegerType()),
            T.StructField("dst", T.IntegerType()),
            T.StructField("weight", T.DoubleType()),
        ]
    )
    fn = partial(
        textrank.edge_batches,
        content_col=content_col,
        keep=keep,
        threshold=threshold,
        both_directions=both_directions,
        shares=shares,
    )
    return base.mapInArrow(fn, schema)


def article_transitions(
    df: DataFrame, threshold: float = SIM_THRESHOLD, keep: Iterable[str] = ("shard", "id"), content_col: str = "content"
) -> DataFrame:
    """``(*keep, src, dst, prob)``: each sentence's outgoing weights as shares summing to 1.

    Computed per article inside the graph kernel, so no edge is shuffled; sentences
    whose weight sum is infinite, or who have no edge, give no rows.
    """
    edges = sentence_edges(df, threshold=threshold, keep=keep, content_col=content_col, shares=True)
    return edges.withColumnRenamed("weight", "prob")


def sentence_transitions(edges: DataFrame, key: Iterable[str]) -> DataFrame:
    """Normalise each sentence's outgoing weights into shares that sum to 1.

    ``edges`` holds each pair once (``src < dst``); both directions are used.
    Sentences whose weight sum is infinite give no rows.
    """
    key = list(key)
    both = edges.select(*key, "src", "dst", "weight").unionByName(
        edges.select(*key, F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    total = F.sum("weight").over(Window.partitionBy(*key, "src"))
    return (
        both.withColumn("_s", total)
        .where((F.col("_s") > 0) & (F.col("_s") < F.lit(float("inf"))) & (F.col("weight") > 0))
        .withColumn("prob", F.col("weight") / F.col("_s"))
        .drop("_s", "weight")
    )
