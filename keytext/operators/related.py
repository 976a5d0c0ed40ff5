"""Articles related by the keywords they share, each pair scored by the keywords' summed weight."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytext.functions.text import sig_round
from keytext.operators.partitioning import join_by_key, spread
from keytext.workspace import stored

# Articles compared with one another in one group.
GROUP_SIZE = 200
# Pairs that one task ranks at most, all pairs of a single article aside.
PAIRS_PER_PARTITION = 2_000_000
# Weights are multiples of this, so their sums are exact and don't depend on their order.
_WEIGHT_STEP = 2.0**-44


def _article_rows(articles: pa.StructArray) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """The ids, and for each keyword its article's place and the keyword itself."""
    terms = articles.field("terms")
    return articles.field("id").to_numpy(), np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy()), terms.flatten()


def _best_partners(k: int):
    """For each article of a group, the ``k`` other members with the highest scores, ties by id."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for members in batch.column("members"):
                ids, place, terms = _article_rows(members.values)
                names = terms.field("term").dictionary_encode()
                weights = np.zeros((len(ids), len(names.dictionary)))
                weights[place, names.indices.to_numpy()] = terms.field("idf").to_numpy()
                held = np.zeros_like(weights)
                held[place, names.indices.to_numpy()] = 1
                scores = weights @ held.T
                np.fill_diagonal(scores, 0)
                order = np.lexsort((np.broadcast_to(ids, scores.shape), -_significant(scores)))[:, :k]
                top = np.take_along_axis(scores, order, axis=1)
                article, rank = np.nonzero(top)
                found.append((ids[article], ids[order[article, rank]], top[article, rank]))
            columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "related_id", "score"])

    return best


def _significant(scores: np.ndarray) -> np.ndarray:
    """Scores at ten significant digits, as rankings compare them."""
    scale = 10.0 ** (9 - np.floor(np.log10(np.where(scores > 0, scores, 1))))
    return np.rint(scores * scale) / scale


def _extended(keys: Column, length: int) -> Column:
    """Keyword sets one longer, each made of two of the sets that differ in their last word only."""

    def longer(one: Column) -> Column:
        partners = F.filter(
            keys,
            lambda other: (F.slice(other, 1, length - 1) == F.slice(one, 1, length - 1))
            & (F.get(other, F.lit(length - 1)) > F.get(one, F.lit(length - 1))),
        )
        return F.transform(partners, lambda other: F.concat(one, F.slice(other, length, 1)))

    return F.flatten(F.transform(keys, longer))


def _by_id(rows: DataFrame, pairs: int) -> DataFrame:
    """Rows dealt out by id, in as many partitions as their number of pairs asks for."""
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, math.ceil(pairs / PAIRS_PER_PARTITION)), "id")


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each id with their rank; of several scores of a pair the highest counts."""
    ranked = Window.partitionBy("id").orderBy(sig_round(F.col("score")).desc(), "related_id")
    scores = pairs.groupBy("id", "related_id").agg(F.max("score").alias("score"))
    return scores.withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k)


def _first_of_groups(crowded: DataFrame) -> DataFrame:
    """Each article with the first ids of its large groups, scored by the keywords of the group alone."""

    def scored(group: Column) -> Column:
        shared = F.filter("terms", lambda term: F.array_contains(group["key"], term["term"]))
        score = F.aggregate(shared, F.lit(0.0), lambda total, term: total + term["idf"])
        return F.struct(score.alias("score"), group["others"].alias("others"))

    groups = crowded.select("id", F.explode(F.transform("groups", scored)).alias("group"))
    pairs = groups.select("id", F.explode("group.others").alias("related_id"), "group.score")
    return pairs.where((F.col("id") != F.col("related_id")) & (F.col("score") > 0))


def related_articles(keywords: DataFrame, k: int = 10, group_size: int = GROUP_SIZE) -> DataFrame:
    """``(id, rank, related_id, score)``: for each id the ``k`` others with the highest shared weight.

    ``keywords`` holds ``(id, term, idf)``; rows of the same id act as one article, null
    ids are left out. No pair is lost to a common keyword, and none has all its articles
    compared with each other:

    - Articles that share a keyword form a group. Within a group of up to ``group_size``,
      everyone is compared with everyone.
    - In a larger group, an article can be related through this keyword alone only to the
      ``k + 1`` smallest ids: all others have at least ``k`` ahead of them with no lower
      score. Whoever shares more is found in the groups of those who share two such
      keywords, then three, and so on. So a large group needs no more than these ids and
      the weight of its own keywords; only small groups receive whole keyword lists.
    """
    # Numbers stand for the keywords, as every group an article is in gets its whole list.
    numbers = stored(keywords.select("term").distinct().withColumn("number", F.monotonically_increasing_id()), "keyword-numbers")
    weight = (F.rint(F.col("idf") / _WEIGHT_STEP) * _WEIGHT_STEP).alias("idf")
    articles = keywords.where(F.col("id").isNotNull()).join(numbers, "term").groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct(F.col("number").alias("term"), weight))).alias("terms")
    )
    single = F.transform("terms", lambda term: F.array(term["term"]))
    open_sets = stored(articles.withColumn("keys", single), "article-keywords")
    compared, scored, length = [], [], 1
    while True:
        postings = open_sets.select("id", "terms", F.explode("keys").alias("key"))
        by_id = Window.partitionBy("key").orderBy("id")
        first = postings.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= group_size + 1)
        groups = first.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("id", "terms"))).alias("members"))
        groups = stored(groups.where(F.size("members") > 1), "keyword-groups")
        compared.append(groups.where(F.size("members") <= group_size).select("members"))
        others = F.slice("members.id", 1, k + 1).alias("others")
        large = groups.where(F.size("members") > group_size).select("key", others)
        if large.isEmpty():
            break
        keys = postings.select("id", "key")
        sizes = keys.join(large.select("key"), "key", "left_semi").groupBy("key").agg(F.count("*").alias("held"))
        held = join_by_key(keys, stored(large.join(sizes, "key"), "large-groups"), ["key"])
        crowded = held.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("key", "others"))).alias("groups"))
        most = (k + 1) * keys.count()
        crowded = stored(_by_id(crowded.join(open_sets.select("id", "terms"), "id"), most), "crowded-articles")
        scored.append(stored(_best(_first_of_groups(_by_id(crowded, most)), k).drop("rank"), "first-of-groups"))
        open_sets = stored(crowded.select("id", "terms", _extended(F.col("groups.key"), length).alias("keys")), "article-keywords")
        length += 1
    groups = reduce(DataFrame.unionByName, compared)
    most = k * (groups.agg(F.sum(F.size("members"))).first()[0] or 0)
    pairs = spread(groups).mapInArrow(_best_partners(k), "id long, related_id long, score double")
    found = _by_id(reduce(DataFrame.unionByName, scored, pairs), most)
    return _best(found, k).select("id", "rank", "related_id", "score")
