"""Ranked search against a plain scan of all documents. The texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import search

ODD = [None, "", " ,;\n", "Straße é 漢字 x1", "ÉCOLE école ab-ab", "ab " * 30_000]


def plain_search(documents, items, count):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(split(text))) for doc_id, text in documents]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    n_texts, n_terms = len(counts), sum(own.total() for _, own in counts)
    df = Counter(term for _, own in counts for term in own)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(split(text))
    rows = []
    for item_id, own_terms in wanted.items():
        scored = []
        for doc_id, own in counts:
            m = 50 + 50 * own.total() * n_texts // n_terms
            parts = (
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in own_terms
                if t in own
            )
            scored.append((-sum(parts), doc_id))
        best = sorted(scored, key=lambda row: (row[0], row[1] is None, row[1] or 0))[:count]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1) if score]
    return sorted(rows, key=str)


def frequent_first(rng, words):
    return " ".join(f"w{min(int(rng.paretovariate(0.6)), 400)}" for _ in range(words))


@pytest.mark.parametrize("at_once, bits", [(1_000, 13), (3, 5)])
def test_search_matches_a_plain_scan(spark, monkeypatch, at_once, bits):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(search, "BLOCK_BITS", bits)
    rng = random.Random(1)
    texts = [*ODD, *(frequent_first(rng, rng.randint(1, 80)) for _ in range(500))]
    documents = [*enumerate(texts), *[(7, texts[7])] * 3, (None, texts[8]), (None, texts[8])]
    documents += [(1000 + i, "w1 w2 copy") for i in range(40)]
    items = [(i, frequent_first(rng, 12)) for i in range(9)]
    items += [(9, None), (10, "unheard"), (11, "copy W1"), (11, "w2"), (12, "école straße AB"), (13, "w3 " * 50)]
    got = search.ranked_search(
        spark.createDataFrame([(*row, "t", 1) for row in documents], "doc_id long, text string, term string, number int").repartition(3),
        spark.createDataFrame([*items, (None, "w1")], "item_id long, text string"),
        count=20,
    )
    assert sorted((tuple(row) for row in got.collect()), key=str) == plain_search(documents, items, 20)


def test_skipping_loses_no_document(monkeypatch):
    monkeypatch.setattr(search, "_RANGE", 16)
    rng = np.random.default_rng(2)
    for _ in range(300):
        size = int(rng.integers(1, 200))
        lists = []
        for _ in range(rng.integers(0, 8)):
            found = np.flatnonzero(rng.random(size) < rng.choice([0.02, 0.3, 0.9]))
            lists.append((found, rng.integers(0, rng.choice([3, 100]), len(found))))
        total = np.zeros(size, np.int64)
        for found, scores in lists:
            total[found] += scores
        order = [d for d in np.argsort(-total, kind="stable")[:7] if total[d]]
        best, sums = search.best_documents(lists, size, 7)
        assert (best.tolist(), sums.tolist()) == (order, total[order].tolist())


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(documents.limit(0), items).isEmpty()
    assert search.ranked_search(documents, items.limit(0)).isEmpty()
