"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Every model but the first also sees the
probabilities of the categories before it. So that it learns from probabilities as good as
those it will see later, the ones it is trained with are out-of-fold: predicted by models
that have not seen the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
_FOLDS = 4


def tokens(text: str | None) -> set[str]:
    """The distinct lower-case words and runs of punctuation of a text."""
    return set(_TOKEN.findall(text.lower())) if text else set()


class Features:
    """Which words occur in each text, kept as their places, and dense columns after them."""

    def __init__(self, rows: np.ndarray, places: np.ndarray, dense: np.ndarray, words: int):
        self.rows, self.places, self.dense, self.words = rows, places, dense, words
        self.by_place = rows[np.argsort(places, kind="stable")]
        self.row_ends = np.cumsum([0, *np.bincount(rows, minlength=len(dense))])
        self.place_ends = np.cumsum([0, *np.bincount(places, minlength=words)])

    @classmethod
    def of(cls, found: list[list[int]], words: int) -> Features:
        """The features of texts, given the places of each one's words in ascending order."""
        rows = np.repeat(np.arange(len(found)), np.array([len(places) for places in found], int))
        return cls(rows, np.fromiter(chain.from_iterable(found), np.int64, len(rows)), np.empty((len(found), 0)), words)

    def add(self, column: np.ndarray) -> None:
        self.dense = np.hstack([self.dense, column[:, None]])

    def part(self, chosen: np.ndarray) -> Features:
        """The chosen texts only."""
        held = chosen[self.rows]
        return Features((np.cumsum(chosen) - 1)[self.rows[held]], self.places[held], self.dense[chosen], self.words)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of every text's features; the intercept comes first."""
        words, dense = weights[1 : self.words + 1], weights[self.words + 1 :]
        return weights[0] + _sums(words[self.places], self.row_ends) + self.dense @ dense

    def total(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """The sum over the texts of ``values`` times every feature raised to ``power``."""
        return np.concatenate([[values.sum()], _sums(values[self.by_place], self.place_ends), values @ self.dense**power])


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values``, empty ones included."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[ends])


def _probability(features: Features, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features.times(weights), -30, 30)))


def _solve(curve: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """A step whose product with ``curve`` is close to ``slope``, by conjugate gradients."""
    step, rest = np.zeros(len(slope)), slope
    scaled = rest / diagonal
    way, size = scaled, rest @ scaled
    enough = 1e-2 * size
    while size > enough:
        bent = curve(way)
        length = size / (way @ bent)
        step, rest = step + length * way, rest - length * bent
        scaled = rest / diagonal
        before, size = size, rest @ scaled
        way = scaled + size / before * way
    return step


def fit_linear(features: Features, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the intercept comes first and is not penalised."""
    weights = np.zeros(1 + features.words + features.dense.shape[1])
    shrink = np.full(len(weights), penalty)
    shrink[0] = 1e-3
    enough = 1e-6 * (features.total(labels - 0.5) ** 2 / (features.total(np.full(len(labels), 0.25), 2) + shrink)).sum()
    for _ in range(50):
        p = _probability(features, weights)
        slope = features.total(labels - p) - shrink * weights
        spread = p * (1 - p) + 1e-9
        diagonal = features.total(spread, 2) + shrink
        if (slope**2 / diagonal).sum() <= enough:
            break
        curve = lambda way, spread=spread: features.total(spread * features.times(way)) + shrink * way
        weights = weights + _solve(curve, diagonal, slope)
    return weights


@dataclass
class Chain:
    """A fitted chain: the words it looks at and one model for each category."""

    categories: list[str]
    vocabulary: dict[str, int]
    models: list[np.ndarray]

    def places(self, text: str | None) -> list[int]:
        """The places in the vocabulary of the words that occur in a text."""
        return sorted(self.vocabulary[token] for token in tokens(text) if token in self.vocabulary)

    def predict(self, texts) -> np.ndarray:
        """The probability of each category, one column each."""
        features = Features.of([self.places(text) for text in texts], len(self.vocabulary))
        for model in self.models:
            features.add(_probability(features, model))
        return features.dense

    def score(self, text: Column) -> Column:
        """The probabilities of a text as an array in the order of the categories."""

        @F.pandas_udf("array<double>")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series(list(self.predict(texts.tolist()).astype(float)), dtype=object)

        return scores(text)


def _telling_words(sample: DataFrame, categories: list[str], evidence: float) -> list[str]:
    """All words that depend on any category, by the log likelihood ratio of a 2x2 table."""
    split = F.udf(lambda text: sorted(tokens(text)), "array<string>")
    seen = (
        sample.select(F.explode(split("text")).alias("token"), *categories)
        .groupBy("token")
        .agg(F.count("*").alias("seen"), *[F.sum(c).alias(c) for c in categories])
        .where("seen > 2")
    )
    totals = sample.agg(F.count("*").alias("all"), *[F.sum(c).alias(c) for c in categories]).first()

    def ratio(category):
        with_token, positive, all_ = F.col("seen"), totals[category] or 0, totals["all"]
        cells = [
            (F.col(category), with_token * positive),
            (with_token - F.col(category), with_token * (all_ - positive)),
            (positive - F.col(category), (all_ - with_token) * positive),
            (all_ - with_token - positive + F.col(category), (all_ - with_token) * (all_ - positive)),
        ]
        return 2 * sum(
            (F.when(observed > 0, observed * F.log(observed * all_ / expected)).otherwise(0.0) for observed, expected in cells),
            F.lit(0.0),
        )

    if not totals["all"]:
        return []
    telling = seen.where(F.greatest(*[ratio(c) for c in categories], F.lit(0.0)) >= evidence)
    return sorted(row["token"] for row in telling.select("token").collect())


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: list[str],
    most_labelled: int = 20_000,
    evidence: float = 20.0,
) -> Chain:
    """Fit the chain on at most ``most_labelled`` labelled documents, picked by hash.

    ``labels`` holds ``doc_id`` and a 0/1 column for each category; rows with a NULL are not
    used. The models see which words occur of all those whose dependence on a category has
    at least the given ``evidence``. Without labelled documents every
    probability is one half.
    """
    known = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna().dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    sample = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").cache()
    words = _telling_words(sample, categories, evidence)
    fitted = Chain(categories, {word: i for i, word in enumerate(words)}, [])

    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([fitted.places(text) for text in texts], dtype=object)

    rows = sample.select("doc_id", F.pandas_udf(present, "array<int>")("text").alias("words"), *categories).orderBy("doc_id", "words").collect()
    sample.unpersist()
    features = Features.of([row["words"] for row in rows], len(words))
    folds = np.arange(len(rows)) % _FOLDS
    for category in categories:
        target = np.array([row[category] for row in rows], float)
        fitted.models.append(fit_linear(features, target))
        if category == categories[-1]:
            break
        held_out = np.full(len(rows), target.mean() if len(rows) else 0.5)
        for fold in range(_FOLDS):
            rest, own = folds != fold, folds == fold
            if rest.any() and own.any():
                held_out[own] = _probability(features.part(own), fit_linear(features.part(rest), target[rest]))
        features.add(held_out)
    return fitted


def toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.3) -> DataFrame:
    """The probability of every category for every document, and whether it is toxic.

    Takes ``doc_id`` and ``text`` of ``documents``. Returns ``doc_id``, ``p_<category>`` for
    each category in the order of the chain, and ``rejected``: the last category's
    probability reaches ``threshold``. NULL and blank texts have no words and score as such.
    """
    chain = fit_chain(documents, labels, categories)
    return (
        documents.select("doc_id", chain.score(F.col("text")).alias("scores"))
        .select("doc_id", *[F.col("scores")[i].alias(f"p_{c}") for i, c in enumerate(categories)])
        .withColumn("rejected", F.col(f"p_{categories[-1]}") >= threshold)
    )


def without_toxic(documents: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.3) -> DataFrame:
    """``documents`` without those whose last category reaches ``threshold``."""
    chain = fit_chain(documents, labels, categories)
    return documents.where(chain.score(F.col("text"))[len(categories) - 1] < threshold)
