"""The additive quality model: accuracy on held-out rows, interactions and odd input.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import additive

SCHEMA = "doc_id long, text string, score string, good int, quality int"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "s", 1, 0) for i, text in enumerate(texts)], SCHEMA)


def test_held_out_texts_are_judged_right(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    texts = []
    for i in range(800):
        words = [word() for _ in range(rng.randint(15, 80))]
        if i % 4 == 0:
            words = [w + "&&&" for w in words] if i % 8 else words[:1] * len(words)
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "x" * 300_000, "漢字 é"]
    labels = [(i, int(i % 4 > 0)) for i in range(800)] + [(i, 1) for i in range(0, 800, 4)] + [(1, None), (None, 1), (9_999, 1)]
    got = {
        row.doc_id: row
        for row in additive.score_quality(
            documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int"), F.col("doc_id") % 5 == 0
        ).collect()
    }
    assert len(got) == len(texts) and all(0 <= row.score <= 1 for row in got.values())
    assert [got[i].held_out for i in range(6)] == [True, False, False, False, False, True]
    assert sum(got[i].predicted == (i % 4 > 0) for i in range(0, 800, 5)) >= 156


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(2)
    rows = rng.random((4_000, 3))
    good = ((rows[:, 0] > 0.5) == (rows[:, 2] > 0.5)).astype(float)
    right = lambda pairs: np.mean(
        (lambda model: (model.logit(model.bins(rows[3_000:])) > 0) == good[3_000:])(additive.fit_additive(rows[:3_000], good[:3_000], pairs=pairs))
    )
    assert right(0) < 0.65 and right(1) > 0.95


def test_tree_cuts_where_the_errors_change():
    slope = np.array([1.0, 1.0, -3.0, -3.0, 2.0])
    steps = additive.fit_tree(slope, np.ones(5), 2)
    assert steps[0] == steps[1] > 0 > steps[2] == steps[3] and steps[4] > 0


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {row.score for row in additive.score_quality(documents(spark, ["a", None]), labels, F.lit(False)).collect()} == {0.5}
    assert additive.score_quality(documents(spark, []), labels, F.lit(False)).isEmpty()
