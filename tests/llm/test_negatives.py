"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, anchor_id string, rank int"


def all_pairs(rows, is_anchor, positives=5, wanted=10, low=30, high=90):
    usable = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    found = []
    for anchor in filter(is_anchor, usable):
        label, own = usable[anchor]
        scored = sorted((-sum(map(lambda x, y: x * y, own, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [(n, i) for n, i, other in scored if other != label and low * -p <= 100 * -n <= high * -p][:wanted]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, at_once", [(8_192, 256), (40, 3)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "_ANCHORS_AT_ONCE", at_once)
    rng = random.Random(1)
    vector = lambda: [rng.gauss(0, 0.3) for _ in range(6)]
    common = vector()
    rows = [(i, 0 if i % 3 else rng.randrange(6), common if i % 4 == 1 else vector()) for i in range(-100, 300)]
    rows += rows[:50] + [(i, 5, vector()) for i in range(60, 70)]
    rows += [(400, None, vector()), (410, 1, None), (420, 1, [None, 1.0]), (430, 1, [math.nan]), (440, 1, [math.inf, 1.0])]
    rows += [(450, 2, []), (460, 2, [0.5]), (None, 1, vector()), (470, 9, vector()), (480, 8, [0.0] * 6), (490, 8, [0.0] * 6)]
    frame = spark.createDataFrame([(*row, "a", 1) for row in rows], SCHEMA).repartition(5)
    got = sorted(tuple(row) for row in negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())
    assert got == all_pairs(rows, lambda i: i % 10 == 0) and len(got) > 500


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [1e5 + i / 256, 1.5e6 - i]) for i in range(12)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = sorted(tuple(row) for row in negatives.hard_negatives(frame, F.col("vec_id") == 3, high=100).collect())
    assert got == all_pairs(rows, lambda i: i == 3, high=100) and got


def test_negatives_of_an_empty_table(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
