"""Likelihood scores against a plain count of n-grams. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality
from ledgerlens.llm.text import words


@pytest.mark.parametrize("frequent", [1 / 500_000, 0.01, 1.0])
def test_scores_match_a_plain_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(quality, "_FREQUENT", frequent)
    rng = random.Random(1)
    write = lambda letters, n: " ".join("".join(rng.choices(letters, k=2)) for _ in range(n))
    texts = [write("abcd" if i % 3 else "cdxy", rng.randint(8, 60)) for i in range(60)] + [None, "", " \n", "one", "ab " * 3000]
    rows = [(i, text, "t", 1) for i, text in enumerate(texts)]
    rows += [rows[5], rows[5], (7, "ab cd ef", "t", 1), (None, texts[8], "t", 1), (None, None, "t", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ngram string, weight int")
    good = [i for i in range(0, 40) if i % 3] + [7, None, 999]
    trusted = spark.createDataFrame([(i,) for i in good], "doc_id long")

    heard = Counter(word for _, text, *_ in rows for word in (text or "").split())

    def ngrams(text):
        words = (text or "").split()
        return words + list(zip(words, words[1:]))

    corpus, target = Counter(), Counter()
    for doc_id, text, *_ in rows:
        corpus.update(ngrams(text))
        if doc_id is not None and doc_id in good:
            target.update(ngrams(text))
    part = sum(target[word] for word in heard) / heard.total()
    weight = lambda gram: math.log((target[gram] + 1) / (corpus[gram] * part + 1)) if corpus[gram] > 1 else 0
    expected = Counter()
    for doc_id, text, *_ in rows:
        n_words = len((text or "").split())
        expected[doc_id, n_words, round(sum(map(weight, ngrams(text))) / max(n_words, 1), 4)] += 1
    got = quality.quality_rules(documents, trusted).collect()
    assert Counter((row.doc_id, row.n_words, round(row.score, 4) + 0.0) for row in got) == expected


def test_no_trusted_text_scores_zero(spark):
    documents = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None)], "doc_id long, text string")
    got = {row.doc_id: row for row in quality.quality_rules(documents, documents.select("doc_id").where("false")).collect()}
    assert (got[1].score, got[1].kept, got[2].score, got[2].kept) == (0, True, 0, False)


def test_shuffled_ngrams_do_not_stay_on_disk(spark):
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {file: file.stat().st_size for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}
    rng = random.Random(2)
    texts = [" ".join(str(rng.randrange(10_000)) for _ in range(500)) for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = shuffled()
    quality.quality_rules(documents, documents.select("doc_id"))
    assert sum(size for file, size in shuffled().items() if file not in before) < 100_000


def test_ngrams_are_hashed_in_compiled_code(spark):
    documents = spark.createDataFrame([("a b c",)], "text string")
    assert "lambda" not in quality._ngrams(documents)._jdf.queryExecution().optimizedPlan().toString()


def test_words_are_split_at_all_white_space(spark):
    texts = ["", " ", "\n", "a", "a b\nc", " a  b\n\n c ", *(f"a{space}b {space}c\nd{space}" for space in "\t\v\f\r"), "a\u00a0b\u2028c d"]
    got = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", words(F.col("text"))).collect()
    assert dict(map(tuple, got)) == {i: re.findall(r"[^ \t-\r]+", text) for i, text in enumerate(texts)}
