"""Text quality by an additive model over measures of a text.

A text's score is a sum of table entries: one for each measure and one for each of a few pairs
of measures. The tables are learnt by boosting in turn: each round fits one shallow tree to what
is still wrong, for one measure after the other, and adds its steps to the measure's table.
Pairs follow once the single measures are fitted. Scoring is then a lookup for each table.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import utf8

MEASURES = [
    "words", "word_length", "distinct_words", "commonest_word", "distinct_lines", "words_in_line",
    "upper_case", "digits", "sentence_marks", "other_marks",
]
_BINS = 32
_RATE = 0.2
_SHRINK = 1.0
_CLASSES = np.array(
    [[b in chosen.encode() for b in range(0x100)] for chosen in (string.ascii_uppercase, string.digits, ".,;:?", '!"#$%&\'()*+-/<=>@[\\]^_`{|}~')], float
)


def measure(data: bytes) -> list[float]:
    """The measures of a text, given as UTF-8; all 0 without words."""
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line]
    length = sum(map(len, words))
    shares = _CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=0x100) / length
    return [
        len(words), length / len(words), len(counts) / len(words), max(counts.values()) / len(words),
        len(set(lines)) / len(lines), len(words) / len(lines), *shares.tolist(),
    ]


def fit_tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """The steps of a tree of at most ``depth`` cuts on each way down, for every cell of a table.

    ``slope`` and ``curve`` hold each cell's summed first and second derivatives. Every cut
    parts the table along one axis where that gains most.
    """
    total = slope.sum() ** 2 / (curve.sum() + _SHRINK)
    most, where = 1e-6, None
    for axis in range(slope.ndim if depth else 0):
        others = tuple(other for other in range(slope.ndim) if other != axis)
        left, left_curve = np.cumsum(slope.sum(others))[:-1], np.cumsum(curve.sum(others))[:-1]
        right, right_curve = slope.sum() - left, curve.sum() - left_curve
        gains = left**2 / (left_curve + _SHRINK) + right**2 / (right_curve + _SHRINK) - total
        if len(gains) and gains.max() > most:
            most, where = gains.max(), (axis, int(gains.argmax()) + 1)
    if where is None:
        return np.full(slope.shape, slope.sum() / (curve.sum() + _SHRINK))
    axis, cut = where
    parts = zip(np.split(slope, [cut], axis), np.split(curve, [cut], axis))
    return np.concatenate([fit_tree(*part, depth - 1) for part in parts], axis)


@dataclass
class AdditiveModel:
    """Borders between the bins of each measure, and a table for some sets of measures."""

    borders: list[np.ndarray]
    start: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(borders, column, "right") for borders, column in zip(self.borders, measures.T)])

    def logit(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.start)
        for axes, table in self.tables.items():
            total += table[tuple(bins[list(axes)])]
        return total

    def score(self, text: Column) -> Column:
        """The probability that a text is good."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            measures = np.array([measure(data) for data in texts]).reshape(-1, len(MEASURES))
            return pd.Series(1 / (1 + np.exp(-self.logit(self.bins(measures)))))

        return scores(utf8(text))


def fit_additive(measures: np.ndarray, good: np.ndarray, rounds: int = 100, pairs: int = 5) -> AdditiveModel:
    """Fit tables to rows of measures and their 0/1 labels.

    The ``pairs`` are those whose tree explains most of what the single measures leave.
    """
    quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
    borders = [np.unique(np.quantile(column, quantiles)) if len(column) else np.empty(0) for column in measures.T]
    model = AdditiveModel(borders, float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1))), {})
    bins = model.bins(measures)
    shape = [len(own) + 1 for own in borders]
    logit = model.logit(bins)

    def tree(axes: tuple[int, ...]) -> tuple[np.ndarray, float]:
        """A tree for the current errors, and how much it explains."""
        size = [shape[axis] for axis in axes]
        cell = np.ravel_multi_index(tuple(bins[list(axes)]), size)
        p = 1 / (1 + np.exp(-logit))
        slope, curve = (np.bincount(cell, value, np.prod(size)).reshape(size) for value in (good - p, p * (1 - p)))
        steps = fit_tree(slope, curve, 2)
        return steps, float((steps * slope).sum())

    def boost(sets: list[tuple[int, ...]]) -> None:
        for axes in sets * rounds:
            steps = _RATE * tree(axes)[0]
            model.tables[axes] = model.tables.get(axes, 0) + steps
            logit[:] += steps[tuple(bins[list(axes)])]

    boost([(axis,) for axis in range(len(shape))])
    boost(sorted(combinations(range(len(shape)), 2), key=lambda axes: -tree(axes)[1])[:pairs])
    return model


def score_quality(
    documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7, most_labelled: int = 20_000
) -> DataFrame:
    """The quality of every document, learnt from labelled ones that are not held out.

    Takes ``doc_id`` and ``text`` of ``documents``, ``doc_id`` and a 0/1 ``quality`` of ``labels``;
    ``held_out`` is a condition on ``doc_id``. At most ``most_labelled`` labels are used, picked
    by hash. Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``, which is 1
    where the score reaches ``threshold``.

    NULL and blank texts have measures of 0 and are scored as such. Repeated documents have a row
    each. Labels that are NULL are not used, nor all but the lowest of a document's labels.
    Without labels every score is one half.
    """
    held = F.coalesce(held_out, F.lit(False))
    known = labels.where(~held).groupBy("doc_id").agg(F.min("quality").cast("int").alias("good")).dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    measures = F.pandas_udf(lambda texts: pd.Series([measure(data) for data in texts], dtype=object), "array<double>")
    found = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(measures(utf8(F.col("text"))).alias("measures"), "good")
    rows = found.orderBy("measures", "good").collect()
    model = fit_additive(np.array([row["measures"] for row in rows]).reshape(-1, len(MEASURES)), np.array([row["good"] for row in rows], float))
    scored = documents.select("doc_id", held.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
