"""Language of a text by high-dimensional random vectors.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector: their vectors, shifted by their place, are multiplied. A text is the sum of its
bound vectors, a language the sum of its texts, and a text belongs to the language whose
sum has the smallest angle to its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
_NO_LETTERS = re.compile(r"[\W\d_]+")
_HELD = 30_000


@dataclass
class Encoder:
    """Turns texts into vectors. Bound vectors are kept for reuse, up to a fixed number."""

    dimensions: int = DIMENSIONS
    letters: dict[int, np.ndarray] = field(default_factory=dict)
    places: dict[int, int] = field(default_factory=dict)
    bound: np.ndarray | None = None

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            bits = np.random.default_rng(code).integers(0, 2, self.dimensions, dtype=np.int8)
            self.letters[code] = 2 * bits - 1
        return self.letters[code]

    def bind(self, code: int) -> np.ndarray:
        first, second, third = code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF
        return self.letter(first) * np.roll(self.letter(second), 1) * np.roll(self.letter(third), 2)

    def encode(self, text: str | None) -> np.ndarray | None:
        """The text's vector; None if it has no letter."""
        letters = _NO_LETTERS.sub(" ", text.lower()) if text else ""
        if not any(map(str.isalpha, letters)):
            return None
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        grams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        if self.bound is None:
            self.bound = np.empty((_HELD, self.dimensions), np.float32)
        rows, rest = np.empty(len(grams), np.int64), []
        for i, gram in enumerate(grams.tolist()):
            place = self.places.get(gram, -1)
            if place < 0 and len(self.places) < _HELD:
                place = self.places[gram] = len(self.places)
                self.bound[place] = self.bind(gram)
            elif place < 0:
                rest.append(i)
            rows[i] = place
        held = rows >= 0
        total = counts[held].astype(np.float32) @ self.bound[rows[held]]
        for i in rest:
            total += counts[i] * self.bind(int(grams[i]))
        return total


def training_sample(documents: DataFrame, per_language: int) -> DataFrame:
    """``text`` and ``lang`` of about ``per_language`` documents of each language, by hash.

    Each language's documents are counted and the same share of its hash range is taken, so
    no language is sorted as a whole. The counts, one row for each language, are broadcast,
    so no text is shuffled.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").agg(F.count("*").alias("in_language"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return known.join(F.broadcast(counts), "lang").where(draw * F.col("in_language") < per_language).select("lang", "text")


def fit_prototypes(sample: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The unit vector of each language: the sum of its texts' unit vectors."""

    def bundle(batches):
        encoder, sums = Encoder(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                vector = encoder.encode(text)
                if vector is not None and (size := np.linalg.norm(vector)):
                    sums[lang] = sums.get(lang, 0) + vector / size
        if sums:
            yield pd.DataFrame({"lang": list(sums), "part": [v.astype(float) for v in sums.values()]})

    parts = sample.select("lang", "text").mapInPandas(bundle, "lang string, part array<double>")
    total = parts.select("lang", F.posexplode("part")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("vector")).collect()
    vectors = {row["lang"]: np.array(row["vector"]) for row in sorted(rows, key=lambda row: row["lang"])}
    return {lang: vector / (np.linalg.norm(vector) or 1) for lang, vector in vectors.items()}


def predict(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` of a text as a struct: the nearest language and the cosine.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if
    no language is known.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[name] for name in names], np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(matrix.shape[1] if names else DIMENSIONS)
        for texts in batches:
            found = []
            for text in texts:
                vector = encoder.encode(text) if names else None
                size = 0 if vector is None else np.linalg.norm(vector)
                if not size:
                    found.append((names[0] if vector is not None else "und", 0.0))
                    continue
                cosines = matrix @ vector / size
                best = int(np.argmax(cosines))
                found.append((names[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(text)


def identify_languages(documents: DataFrame, held_out: Column, per_language: int = 2_000) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out.

    Takes ``doc_id``, ``text`` and ``lang``; ``lang`` is read for training only, in about
    ``per_language`` documents of each language. Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score`` (the cosine, from 0 to 1), one row for each document, repeated
    rows included. A text that is NULL or has no letter, such as one of digits or fractions, is
    ``und`` with score 0.
    """
    prototypes = fit_prototypes(training_sample(documents.where(~held_out), per_language))
    return (
        documents.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), prototypes).alias("found"))
        .select("doc_id", "held_out", "found.lang_pred", "found.score")
    )
