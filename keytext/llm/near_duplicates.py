"""Group documents whose word shingles overlap: an exact Jaccard join on prefixes.

A document's set holds its distinct runs of five words, A-Z read as a-z; a shorter
text is one run, a text without words has an empty set and links with nothing. Two
documents link when their sets' Jaccard similarity reaches the threshold.

1. Shingles are put in one global order, widespread ones last. Two sets that link must
   share several shingles among their first ones in that order, the prefix. How many
   grows with the set, so that a shared passage alone rarely brings documents together.
2. Documents with the same prefix and set size form one group, so copies count once.
3. Groups that share a prefix shingle meet in a bucket, named after one group of those
   that hold the shingle. Similar groups thus meet once or twice, not once per shingle.
4. Buckets are expanded to the groups' distinct sets and compared exactly. Only texts
   marked in a bitmap of their ids are sent there. Large
   buckets are split into blocks; after blocks are compared within themselves, only
   sets outside their bucket's main component visit the other blocks.

Links that join two sets already known to be connected are not worked out, so a group
of many near copies costs far fewer comparisons than it has pairs.

Null texts are empty. Rows without an id keep a null component. Repeated ids are one
node of the link graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keytext.llm.components import connected_components
from keytext.llm.textarrays import mix, sorted_distinct, text_bytes, window_hashes, word_hashes
from keytext.sources.tables import read_table
from keytext.workspace import stored

SHINGLE_WORDS = 5
# Shingle frequencies are estimated in this many counters, whatever the corpus size.
COUNTERS = 1 << 18
# Share of a set, beyond one shingle, that prefixes must have in common.
SHARED_PERCENT = 12
# Holders of a shingle that may be widespread are counted in this many parts first.
HOLDER_PARTS = 256
# Sets compared at once in one task.
BLOCK_SETS = 512
# Bits that mark the documents to compare, whatever their number: 16 MB.
MARK_BITS = 1 << 27
_BITMAP_BITS = 1 << 15


def shingle_set(text: np.ndarray) -> np.ndarray:
    words = word_hashes(text, fold_case=True)
    if 0 < len(words) < SHINGLE_WORDS:
        return window_hashes(words, len(words))
    return sorted_distinct(window_hashes(words, SHINGLE_WORDS))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in text_bytes(batch.column("text")):
            np.add.at(counts, _counter(shingle_set(text)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """How far each counter stands above the usual one, 0 to 255, on a log scale."""
    rows = docs.mapInArrow(_count_shingles, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(COUNTERS)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    usual = counts.mean() + 4 * np.sqrt(counts.mean()) + 1
    return np.clip(np.ceil(8 * np.log2(np.maximum(counts / usual, 1))), 0, 255).astype(np.uint8)


def _ordered(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The set in the global order: each shingle's level, then 56 bits of its hash."""
    keys = (levels[_counter(shingles)].astype(np.uint64) << np.uint64(56)) | (mix(shingles) >> np.uint64(8))
    return np.sort(keys)


def _prefix(ordered: np.ndarray, percent: int) -> np.ndarray:
    """Enough of the set to share ``1 + SHARED_PERCENT`` of the smaller set with any set it links with."""
    size = len(ordered)
    return ordered[: size + (-percent * size) // 100 + SHARED_PERCENT * size // 100 + 1] if size else ordered


def _digest(values: np.ndarray, salt: int) -> int:
    return int(mix(values ^ np.uint64(salt)).sum(dtype=np.uint64) + np.uint64(len(values) * 0x9E3779B1)) - (1 << 63)


def _summaries(levels: np.ndarray, percent: int):
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in text_bytes(batch.column("text"))]
            firsts = [_prefix(_ordered(s, levels), percent) for s in sets]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s, 1) for s in sets], pa.int64()),
                pa.array([_digest(s, 2) for s in sets], pa.int64()),
                pa.array([_digest(p, 3 + len(s)) for s, p in zip(sets, firsts)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns], ["id", "n_shingles", "set_a", "set_b", "prefix_group"]
            )

    return summaries


def _postings(levels: np.ndarray, percent: int):
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, firsts, parts, seen = [], [np.empty(0, np.uint64)], [np.empty(0, np.int32)], set()
            for text in text_bytes(batch.column("text")):
                shingles = shingle_set(text)
                first = _prefix(_ordered(shingles, levels), percent)
                group = _digest(first, 3 + len(shingles))
                if len(first) and group not in seen:
                    seen.add(group)
                    groups.append(group)
                    firsts.append(first)
                    widespread = first >> np.uint64(56) > 0
                    parts.append(np.where(widespread, 1 + group % HOLDER_PARTS, 0).astype(np.int32))
            sizes = [len(first) for first in firsts[1:]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(firsts).view(np.int64)),
                    pa.array(np.concatenate(parts)),
                    pa.array(np.repeat(np.array(groups, np.int64), sizes)),
                ],
                ["shingle", "part", "prefix_group"],
            )

    return postings


def _meetings(postings: DataFrame) -> DataFrame:
    """How many prefix shingles bring a group into a bucket, for shingles of two groups or more.

    The postings cross the network once: the bounds of each shingle's part and the join
    with them use the same exchange. Only the bounds of widespread shingles, at most
    one row for each part, meet in a second, small one. The part is read back from an aggregate, as a filter on the
    key itself would move below the exchange and make it a different one.
    """
    placed = postings.repartition("shingle", "part")
    bounds = placed.groupBy("shingle", "part").agg(
        F.min("prefix_group").alias("bucket"), F.max("prefix_group").alias("last"), F.max("part").alias("held_in")
    )
    every_part = Window.partitionBy("shingle")
    widespread = bounds.where("held_in > 0").withColumns(
        {"bucket": F.min("bucket").over(every_part), "last": F.max("last").over(every_part)}
    )
    shared = bounds.where("held_in = 0").unionByName(widespread).where("bucket < last").drop("last", "held_in")
    met = placed.join(shared.hint("merge"), ["shingle", "part"])
    return met.groupBy("prefix_group", "bucket").agg(F.count("*").alias("shared"))


def linked_sets(
    nodes: np.ndarray, sets: list[np.ndarray], known: np.ndarray, pivots: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``sets``, given ``known`` components.

    Every pivot is compared with all sets at once, by counting shared shingles, unless
    all that is left to compare is connected already.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    place = np.concatenate([[0], np.cumsum(sizes)])
    component, links = known.copy(), []
    open_pivots = pivots.copy()
    for pivot in np.flatnonzero(pivots):
        if (component == component[pivot]).all():
            break
        rest = component[open_pivots]
        if (rest == rest[0]).all() and pivots.all():
            break
        open_pivots[pivot] = False
        own = shingle[place[pivot] : place[pivot + 1]]
        lengths = first[own + 1] - first[own]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(first[own] - ends + lengths, lengths)
        shared = np.bincount(holders[at], minlength=len(sets))
        alike = 100 * shared >= percent * (sizes + sizes[pivot] - shared)
        for other in np.flatnonzero(alike & (component != component[pivot])):
            if component[other] != component[pivot]:
                links.append((int(nodes[pivot]), int(nodes[other])))
                component[component == component[other]] = component[pivot]
    return links


def _compare(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("node", "ascending")]).combine_chunks()
        texts = block.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        nodes = block.column("node").to_numpy()
        _, known = np.unique(block.column("component").to_numpy(), return_inverse=True)
        pivots = block.column("pivot").to_numpy()
        links = []
        if len(nodes) > 1:
            links = linked_sets(nodes, [shingle_set(text) for text in text_bytes(texts)], known, pivots, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _links(members: DataFrame, texts: DataFrame, keys: list[str], percent: int) -> DataFrame:
    rows = members.join(texts, "node")
    return rows.groupBy(*keys).applyInArrow(_compare(percent), "a long, b long")


def _marked(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of ``nodes``, found before any text is sent; a few others may share their bits."""
    bit = F.pmod(F.xxhash64("node"), F.lit(MARK_BITS))
    place, at = F.floor(bit / _BITMAP_BITS).alias("place"), bit % _BITMAP_BITS
    marks = nodes.groupBy(place).agg(F.bitmap_construct_agg(at).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    placed = texts.withColumn("place", place).join(F.broadcast(marks), "place")
    return placed.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*texts.columns)


def _telling(met: DataFrame, percent: int) -> DataFrame:
    """Leaves out groups that share too little to link, and the buckets that others stand in for.

    Groups that link share at least ``least`` prefix shingles. If each stays away from
    its smallest buckets, as long as these hold fewer than half as many, one bucket is
    left where both are. The other set may be smaller, down to the threshold, and so may
    the number it asks for.
    """
    least = F.floor(F.floor(F.col("size") * percent / 100) * SHARED_PERCENT / 100) + 1
    group = Window.partitionBy("prefix_group")
    up_to_here = group.orderBy("shared", "bucket").rowsBetween(Window.unboundedPreceding, 0)
    counted = met.withColumns({"all": F.sum("shared").over(group), "smallest": F.sum("shared").over(up_to_here)})
    return counted.where((F.col("all") >= least) & (2 * F.col("smallest") >= least)).select("prefix_group", "bucket")


def _with_partner(members: DataFrame, percent: int) -> DataFrame:
    """Leaves out sets with no other set of a linkable size in their bucket."""
    by_size = Window.partitionBy("bucket").orderBy("size")
    smaller, larger = F.lag("size").over(by_size), F.lead("size").over(by_size)
    partner = (100 * smaller >= percent * F.col("size")) | (100 * F.col("size") >= percent * larger)
    return members.withColumn("partner", partner).where("partner").select("bucket", "node")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id it reaches."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = shingle_levels(rows.select("text"))
    summary = stored(
        rows.mapInArrow(
            _summaries(levels, percent), "id long, n_shingles long, set_a long, set_b long, prefix_group long"
        ),
        "shingle-sets",
    )
    filled = summary.where("n_shingles > 0 and id is not null")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("node"), F.min("prefix_group").alias("prefix_group"), F.max("n_shingles").alias("size"))

    postings = rows.select("text").mapInArrow(
        _postings(levels, percent), "shingle long not null, part int not null, prefix_group long not null"
    )
    met = stored(_meetings(postings), "meetings")
    met = _telling(met.join(sets.select("prefix_group", "size").distinct(), "prefix_group"), percent)
    alone = sets.groupBy("prefix_group").count().where("count > 1").select("prefix_group", F.col("prefix_group").alias("bucket"))
    members = stored(met.unionByName(alone).distinct().join(sets, "prefix_group").select("bucket", "node", "size"), "buckets")
    members = _with_partner(members, percent)

    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocked = members.join(sizes, "bucket").withColumns(
        {
            "blocks": F.ceil(F.col("size") / block_sets).cast("int"),
            "block": F.expr(f"cast(pmod(xxhash64(node), ceil(size / {block_sets})) as int)"),
        }
    )
    blocked = stored(blocked, "blocks")
    texts = _marked(rows.select(F.col("id").alias("node"), "text"), blocked)
    own = blocked.select("bucket", "block", "node", F.col("node").alias("component"), F.lit(True).alias("pivot"))
    links = stored(_links(own, texts, ["bucket", "block"], percent), "set-links")

    split = stored(blocked.where("blocks > 1"), "split-buckets")
    if not split.isEmpty():
        roots = connected_components(links)
        split = split.join(roots, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")
        main = (
            split.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        )
        split = stored(split.join(main, "bucket").withColumn("pivot", F.col("component") != F.col("main")), "split-buckets")
        away = split.where("pivot")
        parts = away.groupBy("bucket").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("parts"))
        visits = away.join(parts, "bucket").select(
            "bucket",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("visited"),
            F.col("block").alias("home"),
            F.expr("cast(pmod(hash(node), parts) as int)").alias("part"),
            "node",
            "component",
            F.lit(True).alias("pivot"),
        )
        hosts = split.join(parts, "bucket").select(
            "bucket",
            F.col("block").alias("visited"),
            F.col("block").alias("home"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            "node",
            "component",
            F.lit(False).alias("pivot"),
        )
        meetings = visits.where("visited <> home").unionByName(hosts).drop("home")
        links = links.unionByName(_links(meetings, texts, ["bucket", "visited", "part"], percent))

    roots = connected_components(links)
    classes = sets.join(roots, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    return summary.join(classes, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest document id its links reach."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
