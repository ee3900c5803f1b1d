"""Shards of near equal size, through a fixed number of virtual slots.

A document's id hashes to one of thousands of slots, for good. Only the map from slots to
shards knows sizes; it is small, stored in versions, and edited when shards drift apart or
their number changes, so that a rebalance moves few slots and nothing is hashed again.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sources import snapshots
from ledgerlens.sources.tables import materialize

SLOTS = 8192
ROW_BYTES = 16
_MAP = "slot_map"


def virtual_slot(doc_id: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def rebalance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, tolerance: float = 0.002) -> dict[int, int]:
    """A slot-to-shard map with near equal shard sizes, as few moves from ``current`` as it takes.

    New slots and those of dropped shards go to the lightest shard, largest first. Then
    slots move from the heaviest to the lightest shard while that narrows the gap between
    them and the gap exceeds ``tolerance`` of the mean size.
    """
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in (current or {}).items():
        if shard < shards and slot in sizes:
            held[shard][slot] = sizes[slot]
    totals = [sum(slots.values()) for slots in held]
    placed = set().union(*held)
    lightest = [(total, shard) for shard, total in enumerate(totals)]
    heapq.heapify(lightest)
    for slot in sorted(sizes.keys() - placed, key=lambda s: (-sizes[s], s)):
        total, shard = heapq.heappop(lightest)
        held[shard][slot] = sizes[slot]
        heapq.heappush(lightest, (total + sizes[slot], shard))
    totals = [sum(slots.values()) for slots in held]
    allowed = tolerance * sum(totals) / shards
    for _ in range(4 * len(sizes)):
        heavy = max(range(shards), key=lambda s: (totals[s], s))
        light = min(range(shards), key=lambda s: (totals[s], s))
        gap = totals[heavy] - totals[light]
        movable = [(abs(gap - 2 * size), slot) for slot, size in held[heavy].items() if 0 < size < gap]
        if gap <= allowed or not movable:
            break
        slot = min(movable)[1]
        size = held[heavy].pop(slot)
        held[light][slot] = size
        totals[heavy] -= size
        totals[light] += size
    return {slot: shard for shard, slots in enumerate(held) for slot in slots}


def assign_shards(documents: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, its ``size`` (UTF-8 bytes plus 16,
    NULL text counts none), ``text_crc32``, ``shard``, ``slot``, the row's place within its
    shard from 0 without gaps, and ``virtual_slot``. Rows with the same or no id share a
    virtual slot.

    The slot map in ``map_folder`` is taken over and edited where it no longer balances;
    every edit is stored as a new version.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), slots).alias("virtual_slot"),
        ),
        "sized-rows",
    )
    filled = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    current = None
    if snapshots.current_version(spark, map_folder):
        stored = snapshots.read_published(spark, map_folder, _MAP).collect()
        current = {row["virtual_slot"]: row["shard"] for row in stored}
    edited = rebalance({row["virtual_slot"]: row["bytes"] for row in filled}, shards, current)
    counts = {row["virtual_slot"]: row["rows"] for row in filled}
    entries, ends = [], [0] * shards
    for slot in sorted(edited):
        entries.append((slot, edited[slot], ends[edited[slot]]))
        ends[edited[slot]] += counts[slot]
    placed = spark.createDataFrame(entries, "virtual_slot int, shard int, first_place long")
    if edited != current:
        snapshots.publish(spark, map_folder, {_MAP: placed.select("virtual_slot", "shard").coalesce(1)})

    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(placed), "virtual_slot")  # one row per slot
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first_place") + F.col("place")).alias("slot"), "virtual_slot"
        )
    )
