"""Shards over a stored slot map. All texts are made up for the tests."""

from __future__ import annotations

import random

from ledgerlens.llm import sharding
from ledgerlens.sources import snapshots


def test_a_stored_map_is_taken_over_and_edited(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 300)) for i in range(3000)] + [(None, None), (5, "again"), (5, "again")]
    folder = str(tmp_path / "map")
    place = lambda rows: sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7, folder).collect()
    first = place(rows)
    version = snapshots.current_version(spark, folder)
    assert sorted(map(str, place(rows))) == sorted(map(str, first))
    assert snapshots.current_version(spark, folder) == version

    grown = place(rows + [(i, "y" * 500) for i in range(3000, 3300)])
    assert snapshots.current_version(spark, folder) != version
    before = {row.virtual_slot: row.shard for row in first}
    after = {row.virtual_slot: row.shard for row in grown}
    assert sum(after[slot] != shard for slot, shard in before.items()) < len(before) / 10
    totals = [sum(row["size"] for row in grown if row.shard == shard) for shard in range(7)]
    assert max(totals) - min(totals) < 0.01 * sum(totals)


def test_no_documents(spark, tmp_path):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 7, str(tmp_path / "map")).isEmpty()
