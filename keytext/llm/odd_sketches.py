"""Find near-identical documents with odd sketches, confirmed on their full shingle sets.

A document's set holds its distinct runs of three words, A-Z read as a-z; a shorter text
is one run, a text without words has an empty set and links with nothing. Two documents
link when their sets' Jaccard similarity reaches the threshold.

1. Every set gives 240 MinHash samples. They are grouped into 40 bands of six, and all
   of them are folded into an odd sketch: 1024 bits, each telling whether an odd number
   of samples fell on it. Documents with equal sets go on as one.
2. Sets that share a band meet in a bucket named after the first set with that band, so
   similar sets meet about once, not once per band. A pair at the threshold shares no
   band with a probability below 1e-8.
3. The bits set in the XOR of two sketches tell how many samples differ. Within a bucket,
   pairs that may reach the threshold, by six standard deviations, form candidate
   clusters. Most accidental meetings end here, before any text is sent.
4. Each cluster's texts meet once, the most alike pairs are compared first, on full
   sets, and pairs already connected are skipped. Large clusters are split into blocks that share a
   few members; only sets outside the cluster's main component visit other blocks.

Null texts are empty. Rows without an id keep a null component. Repeated ids are one
node of the link graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytext.llm.components import connected_components
from keytext.llm.textarrays import mix, sorted_distinct, text_bytes, window_hashes, word_hashes
from keytext.operators.partitioning import join_by_key
from keytext.sources.tables import read_table
from keytext.workspace import stored

SHINGLE_WORDS = 3
BANDS, BAND_ROWS = 40, 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
# Sets compared at once in one task, and those of a cluster that all its blocks hold.
BLOCK_SETS = 512
SHARED_SETS = 8
# Shingles hashed at once.
_SLICE = 1 << 16
_NONE = np.uint64(2**64 - 1)

_random = np.random.default_rng(20240612)
_FACTORS = _random.integers(0, 2**64, 2 * SAMPLES, np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(0, 2**64, 2 * SAMPLES, np.uint64)
_SAMPLE = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_set(text: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    words = word_hashes(text, fold_case=True)
    return sorted_distinct(window_hashes(words, min(size, max(len(words), 1))))


def samples(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values: each the smallest hash among shingles dealt to it.

    Shingles are dealt anew in rounds until every value has one. Values of earlier
    rounds are smaller. From round ``SAMPLES`` on, each round fills one value for certain.
    """
    least = np.full(SAMPLES, _NONE)
    dealt = 0
    while len(shingles) and dealt < 2 * SAMPLES and least.max() == _NONE:
        rounds = np.arange(dealt, min(dealt + max(1, 8 * SAMPLES // len(shingles)), 2 * SAMPLES))
        for at in range(0, len(shingles), _SLICE):
            hashed = np.multiply.outer(_FACTORS[rounds], shingles[at : at + _SLICE])
            hashed = mix(hashed + _OFFSETS[rounds, None])
            to = ((hashed >> np.uint64(32)) * np.uint64(SAMPLES) >> np.uint64(32)).astype(np.int64)
            to[rounds >= SAMPLES] = (rounds[rounds >= SAMPLES] - SAMPLES)[:, None]
            value = (hashed & np.uint64(2**54 - 1)) | (rounds.astype(np.uint64) << np.uint64(54))[:, None]
            np.minimum.at(least, to.ravel(), value.ravel())
        dealt = int(rounds[-1]) + 1
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band for each row of samples."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for values in np.moveaxis(least.reshape(-1, BANDS, BAND_ROWS), 2, 0):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values)
    return keys


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """For each row, the parity of the number of samples that fall on each bit."""
    bits = (mix(least ^ _SAMPLE) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits += SKETCH_BITS * np.arange(len(least))[:, None]
    counts = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(least)).reshape(-1, SKETCH_BITS)
    return np.packbits(counts & 1, axis=1)


def differing_bits(percent: int) -> int:
    """Most bits in which sketches of sets at the threshold differ, up to six standard deviations."""
    miss = 1 - percent / 100
    differing = SAMPLES * miss + 6 * np.sqrt(SAMPLES * miss * (1 - miss))
    odd = SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS))
    return int(np.ceil(odd + 6 * np.sqrt(odd * (1 - odd / SKETCH_BITS)) / 2))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = [], []
        least = np.empty((batch.num_rows, SAMPLES), np.uint64)
        for row, text in enumerate(text_bytes(batch.column("text"))):
            shingles = shingle_set(text)
            least[row] = samples(shingles)
            sizes.append(len(shingles))
            digests.append([mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64) for salt in (1, 2)])
        digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        keys = np.broadcast_to(band_keys(least), (len(sizes), BANDS)).view(np.int64)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                *(pa.array(digest) for digest in digests.T),
                bands,
                pa.array([row.tobytes() for row in odd_sketches(least)], pa.binary()),
            ],
            ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
        )


class Links:
    """Connects what is connected among some sets, without looking at pairs already joined."""

    def __init__(self, known: np.ndarray):
        self.component, self.found = known.copy(), []

    def join(self, a: int, b: int) -> None:
        self.found.append((a, b))
        self.component[self.component == self.component[b]] = self.component[a]


def alike_pairs(sketches: np.ndarray, pivots: np.ndarray, most: int) -> np.ndarray:
    """Pairs with a pivot whose sketches differ in at most ``most`` bits, the most alike first."""
    pairs, differing = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)]
    for a in np.flatnonzero(pivots):
        bits = np.bitwise_count(sketches ^ sketches[a]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero((bits <= most) & (~pivots | (np.arange(len(sketches)) > a)))
        pairs.append(np.stack([np.full(len(near), a), near], axis=1))
        differing.append(bits[near])
    return np.concatenate(pairs)[np.argsort(np.concatenate(differing), kind="stable")]


def _sketches(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _link_table(nodes: np.ndarray, links: Links) -> pa.Table:
    ends = nodes[np.array(links.found, np.int64).reshape(-1, 2)]
    return pa.table({"a": pa.array(ends[:, 0], pa.int64()), "b": pa.array(ends[:, 1], pa.int64())})


def _candidates(percent: int):
    most = differing_bits(percent)

    def candidates(bucket: pa.Table) -> pa.Table:
        nodes = bucket["node"].to_numpy()
        links = Links(np.arange(len(nodes)))
        for a, b in alike_pairs(_sketches(bucket), np.ones(len(nodes), bool), most):
            if links.component[a] != links.component[b]:
                links.join(a, b)
        return _link_table(nodes, links)

    return candidates


def _confirm(percent: int):
    most = differing_bits(percent)

    def confirm(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes, pivots = block["node"].to_numpy(), block["pivot"].to_numpy()
        links = Links(np.unique(block["component"].to_numpy(), return_inverse=True)[1])
        texts = list(text_bytes(block["text"].cast(pa.large_string()).combine_chunks()))
        sets = {}

        def full_set(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = shingle_set(texts[i])
            return sets[i]

        for a, b in alike_pairs(_sketches(block), pivots, most):
            if links.component[a] != links.component[b]:
                size = len(full_set(a)) + len(full_set(b))
                shared = size - len(np.union1d(full_set(a), full_set(b)))
                if 100 * shared >= percent * (size - shared):
                    links.join(a, b)
        return _link_table(nodes, links)

    return confirm


def _candidate_clusters(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """``node, root`` of all sets that may link with another one, as far as sketches tell."""
    postings = sets.select("node", F.explode("bands").alias("band"))
    shared = postings.groupBy("band").agg(F.min("node").alias("bucket"), F.count("*").alias("held"))
    met = join_by_key(postings, stored(shared.where("held > 1"), "shared-bands"), ["band"])
    members = stored(met.select("bucket", "node").distinct(), "buckets")
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1"), "bucket-sizes")
    members = join_by_key(members, sizes, ["bucket"])
    compared = members.where(F.col("held") <= block_sets).join(sets.select("node", "sketch"), "node")
    alike = compared.groupBy("bucket").applyInArrow(_candidates(percent), "a long, b long")
    # Sets that crowd one bucket are near copies as a rule; they go on together.
    crowded = members.where(F.col("held") > block_sets).select(F.col("bucket").alias("a"), F.col("node").alias("b"))
    return connected_components(alike.unionByName(crowded))


def _in_blocks(clusters: DataFrame, block_sets: int) -> DataFrame:
    """Deal the members of each cluster to ``blocks`` of bounded size."""
    sizes = clusters.groupBy("root").agg(F.count("*").alias("held"))
    placed = join_by_key(clusters, stored(sizes, "cluster-sizes"), ["root"])
    blocks = F.ceil(F.col("held") / block_sets).cast("int")
    return placed.select("root", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))


def _visits(blocked: DataFrame, links: DataFrame, block_sets: int) -> DataFrame:
    """Bring the sets outside their cluster's main component together with its other blocks."""
    components = connected_components(links).withColumnRenamed("root", "component")
    split = blocked.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = stored(split, "split-clusters")
    counts = split.groupBy("root", "component").agg(F.count("*").alias("sets"))
    main = counts.groupBy("root").agg(
        F.max_by("component", F.struct("sets", "component")).alias("main"),
        F.sum("sets").alias("held"),
        F.ceil((F.sum("sets") - F.max("sets")) / block_sets).cast("int").alias("parts"),
    )
    split = join_by_key(split, stored(main.where("parts > 0"), "main-components"), ["root"])
    visitors = split.where("component <> main").select(
        "root",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("visited"),
        F.pmod(F.hash("node"), F.col("parts")).alias("part"),
        "node",
        "component",
        F.lit(True).alias("pivot"),
        "block",
    )
    hosts = split.select(
        "root",
        F.col("block").alias("visited"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "node",
        "component",
        F.lit(False).alias("pivot"),
    )
    return visitors.where("visited <> block").drop("block").unionByName(hosts)


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest id it reaches) and ``kept``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    summary = stored(
        rows.mapInArrow(
            _signatures, "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    filled = summary.where("n_shingles > 0 and id is not null")
    sets = stored(
        filled.groupBy("set_a", "set_b").agg(
            F.min("id").alias("node"), F.count("*").alias("held"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "sets",
    )
    blocked = stored(_in_blocks(_candidate_clusters(sets, percent, block_sets), block_sets), "clusters")
    texts = rows.withColumnRenamed("id", "node").join(blocked.select("node"), "node", "left_semi")
    texts = stored(texts.join(sets.select("node", "sketch"), "node"), "cluster-texts")

    def links(meetings: DataFrame, keys: list[str]) -> DataFrame:
        return meetings.join(texts, "node").groupBy(*keys).applyInArrow(_confirm(percent), "a long, b long")

    large = blocked.where("blocks > 1")
    shared = large.groupBy("root", F.pmod(F.hash("node"), F.lit(SHARED_SETS))).agg(
        F.min("node").alias("node"), F.max("blocks").alias("blocks")
    )
    shared = shared.select("root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node")
    own = blocked.select("root", "block", "node").unionByName(shared).distinct()
    own = own.withColumns({"component": F.col("node"), "pivot": F.lit(True)})
    found = stored(links(own, ["root", "block"]), "set-links")
    if not large.isEmpty():
        visits = _visits(large, found, block_sets)
        found = found.unionByName(stored(links(visits, ["root", "visited", "part"]), "set-links"))

    repeated = filled.groupBy("id").count().where("count > 1").select("id")
    same_id = filled.join(repeated, "id").join(sets, ["set_a", "set_b"]).select(F.col("id").alias("a"), F.col("node").alias("b"))
    roots = connected_components(found.unionByName(same_id))
    classes = sets.join(roots, "node", "left").select("set_a", "set_b", "held", F.coalesce("root", "node").alias("component_id"))
    placed = join_by_key(filled.select("id", "n_shingles", "set_a", "set_b"), stored(classes, "set-classes"), ["set_a", "set_b"])
    alone = summary.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (
        placed.select("id", "n_shingles", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("id") == F.col("component_id"))
        .withColumnRenamed("id", id_col)
    )


def near_identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-identical texts, and whether it is the one to keep."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
