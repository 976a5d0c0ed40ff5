"""Spread records over shards through fixed virtual slots.

Every record hashes into one of a few thousand slots by its key. Shards own slots, not
records: a small map, stored as one Parquet version after another, says which shard
owns which slot. The first version deals slots out so that shards hold nearly equal
bytes; a later version moves only as many slots as it takes to even the shards out
again, so growing the cluster leaves most records where they are.

A null text has no bytes. Each record weighs its text's UTF-8 bytes plus one. Records
without a key are spread by their text. Repeated rows take neighbouring places.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keytext.sources.tables import read_table
from keytext.workspace import fresh_dir, stored

SLOTS = 4096


def dealt_slots(slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """A first slot-to-shard map: largest slots first, each to the lightest shard."""
    loads = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot, size in sorted(slot_bytes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        owner[slot] = shard
        heapq.heappush(loads, (load + size, shard))
    return owner


def rebalanced_slots(owner: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards (as many as before or more) and new slot sizes.

    Moves one slot at a time from the heaviest to the lightest shard, the largest slot
    that narrows their gap, until none does.
    """
    owner = {slot: owner.get(slot, slot % shards) for slot in slot_bytes}
    held = {shard: {} for shard in range(shards)}
    for slot, shard in owner.items():
        held[shard][slot] = slot_bytes[slot]
    loads = {shard: sum(slots.values()) for shard, slots in held.items()}
    while True:
        heavy, light = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[heavy] - loads[light]
        movable = [(size, slot) for slot, size in held[heavy].items() if 0 < size < gap]
        if not movable:
            return owner
        size, slot = min(movable, key=lambda item: (abs(gap - 2 * item[0]), item[1]))
        held[light][slot] = held[heavy].pop(slot)
        loads[heavy] -= size
        loads[light] += size
        owner[slot] = light


def save_slot_map(spark: SparkSession, path: str, version: int, owner: dict[int, int]) -> None:
    """Store a version of the map beside the earlier ones."""
    rows = spark.createDataFrame(sorted(owner.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_slot_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {row.virtual_slot: row.shard for row in spark.read.parquet(f"{path}/version={version}").collect()}


def with_slots(records: DataFrame, key_col: str, text_col: str, slots: int = SLOTS) -> DataFrame:
    """Each record's key, ``size``, ``text_crc32`` and ``virtual_slot``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    return records.select(
        key_col,
        (F.octet_length(text).cast("long") + 1).alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(F.col(key_col).cast("string"), crc.cast("string"))), F.lit(slots))
        .cast("int")
        .alias("virtual_slot"),
    )


def slot_totals(slotted: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and records of every slot in use; at most as many rows as there are slots."""
    rows = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records")).collect()
    return {row.virtual_slot: (row.bytes, row.records) for row in rows}


def placed(slotted: DataFrame, owner: dict[int, int], totals: dict[int, tuple[int, int]], key_col: str) -> DataFrame:
    """Adds ``shard`` and ``place``, the record's number within its shard, from 0.

    Records are numbered within their slot, and each slot starts where the shard's
    slot before it ends, so no task has to hold a whole shard.
    """
    starts, filled = [], {}
    for slot, shard in sorted(owner.items()):
        starts.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + totals.get(slot, (0, 0))[1]
    slot_map = slotted.sparkSession.createDataFrame(starts, "virtual_slot int, shard int, first long")
    in_slot = Window.partitionBy("virtual_slot").orderBy(key_col, "text_crc32", "size")
    return (
        slotted.withColumn("place", F.row_number().over(in_slot).cast("long") - 1)
        .join(F.broadcast(slot_map), "virtual_slot")
        .withColumn("place", F.col("place") + F.col("first"))
        .drop("first")
    )


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard of near-equal bytes and its place there."""
    slotted = stored(with_slots(read_table(spark, tables_dir, "documents"), "doc_id", "text"), "slotted")
    totals = slot_totals(slotted)
    maps = fresh_dir(spark, "slot-map")
    save_slot_map(spark, maps, 1, dealt_slots({slot: size for slot, (size, _) in totals.items()}, shards))
    return placed(slotted, load_slot_map(spark, maps, 1), totals, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
