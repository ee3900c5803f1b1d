"""Ranked lexical search of a table of documents for a table of items.

Only the occurrences of terms that some item holds are kept. They are dealt into blocks of
neighbouring documents, and each block is searched on its own for every item:

* The occurrences of an item's rare terms are summed into accumulators, one for each document.
* The accumulators then act as one more list beside the lists of its frequent terms, each with
  the most that it can add to a score. The documents are visited in order, and lists that
  together cannot lift a document among the best are only looked up for documents found in
  other lists.

A block yields its best documents of each item, and the best of those are the result, so no
document is left out and no task holds the occurrences of a frequent term in all documents.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import utf8
from ledgerlens.sources.tables import materialize

BLOCK_BITS = 13
ITEMS_AT_ONCE = 1_000
_RANGE = 1_024
_TEXTS_AT_ONCE = 500

_IN_TERMS = {*string.ascii_letters.encode(), *string.digits.encode(), *range(0x80, 0x100)}
_SPLIT = bytes(b if b in _IN_TERMS else 0x20 for b in range(0x100)).lower()


def terms(data: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters of UTF-8 ``data``, with A-Z
    in lower case."""
    return data.translate(_SPLIT).split()


def occurrences(texts: DataFrame) -> DataFrame:
    """How often (``tf``) each ``term`` occurs in each text, beside the text's number of terms.

    Takes ``place``, ``id`` and ``data``. One more row for each text that has terms holds the
    empty term, which stands for the text itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                found = [terms(data) for data in part["data"].to_pylist()]
                counts = [Counter(own) for own in found]
                for own in counts:
                    if own:
                        own[b""] = 1
                rows = pa.array(np.repeat(np.arange(len(counts)), [len(own) for own in counts]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["place"].take(rows),
                        part["id"].take(rows),
                        pa.array(chain.from_iterable(counts), pa.binary()),
                        pa.array(chain.from_iterable(own.values() for own in counts), pa.int32()),
                        pa.array([len(own) for own in found], pa.int32()).take(rows),
                    ],
                    ["place", "id", "term", "tf", "length"],
                )

    return texts.mapInArrow(count, "place long, id long, term binary, tf int, length int")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` documents with the highest sums above 0, and their sums; ties in order.

    Each list holds ascending documents, numbered from 0, and what it adds to each.
    """
    rare = [found for found in lists if 16 * len(found[0]) <= documents]
    sources = [found for found in lists if 16 * len(found[0]) > documents]
    threshold = 0
    if rare:
        sums = np.bincount(np.concatenate([d for d, _ in rare]), np.concatenate([s for _, s in rare]), documents).astype(np.int64)
        held = np.flatnonzero(sums)
        sources.append((held, sums[held]))
        if len(held) >= count:
            threshold = np.partition(sums[held], -count)[-count]
    sources = sorted((found for found in sources if len(found[0])), key=lambda found: found[1].max())
    reach = np.cumsum([0, *(scores.max() for _, scores in sources)])
    best, best_sums = np.empty(0, np.int64), np.empty(0, np.int64)
    for low in range(0, documents, _RANGE):
        # Sources before ``opened`` cannot reach the threshold together.
        opened = np.searchsorted(reach[1:], threshold)
        total = np.zeros(_RANGE, np.int64)
        for found, scores in sources[opened:]:
            start, end = np.searchsorted(found, (low, low + _RANGE))
            total[found[start:end] - low] += scores[start:end]
        seen = np.flatnonzero(total)
        for k in range(opened - 1, -1, -1):
            seen = seen[total[seen] + reach[k + 1] >= threshold]
            found, scores = sources[k]
            at = np.minimum(np.searchsorted(found, seen + low), len(found) - 1)
            total[seen] += np.where(found[at] == seen + low, scores[at], 0)
        best, best_sums = np.concatenate([best, seen + low]), np.concatenate([best_sums, total[seen]])
        order = np.argsort(-best_sums, kind="stable")[:count]
        best, best_sums = best[order], best_sums[order]
        if len(best) == count:
            threshold = max(threshold, best_sums[-1])
    return best, best_sums


def _search_block(n_texts: int, n_terms: int, count: int):
    """The search of one block of documents for one group of items."""

    def search(wanted: pa.Table, postings: pa.Table) -> pa.Table:
        _, first, place = np.unique(postings["place"].to_numpy(), return_index=True, return_inverse=True)
        ids = postings["id"].combine_chunks().take(pa.array(first))
        by_id = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
        document = np.argsort(by_id)[place]
        number, tf, length = (postings[name].to_numpy().astype(np.int64) for name in ("number", "tf", "length"))
        item, own, df = (wanted[name].to_numpy() for name in ("item_id", "number", "df"))
        weight = np.zeros(max(number.max(), own.max()) + 1, np.int64)
        weight[own] = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * df + 1)))
        scores = weight[number] * (1_000_000_000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_texts // n_terms)))
        order = np.lexsort((document, number))
        document, scores = document[order], scores[order]
        ends = np.searchsorted(number[order], np.arange(len(weight) + 1))
        found = []
        for one in np.unique(item):
            lists = [(document[ends[t] : ends[t + 1]], scores[ends[t] : ends[t + 1]]) for t in own[item == one]]
            found.append((one, *best_documents(lists, len(ids), count)))
        return pa.table(
            {
                "item_id": np.repeat([one for one, _, _ in found], [len(best) for _, best, _ in found]),
                "doc_id": ids.take(pa.array(by_id[np.concatenate([best for _, best, _ in found])])),
                "score": np.concatenate([sums for _, _, sums in found]),
            }
        )

    return search


def ranked_search(documents: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents of each item, by summed weights of the terms they share.

    Takes ``doc_id`` and ``text`` of ``documents``, ``item_id`` and ``text`` of ``items``. A term
    weighs more the fewer documents hold it, and adds more the more often it occurs in a
    document, less so in long ones; all in whole numbers. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score`` (above 0); equal scores are ranked by ``doc_id``.

    A NULL or empty text has no terms. Repeated documents are ranked each, those without
    ``doc_id`` last among equals. Rows of ``items`` with one ``item_id`` count as one item. Items
    that match nothing, or have no ``item_id``, have no rows.
    """
    queries = items.where("item_id IS NOT NULL").select(
        F.lit(0).cast("long").alias("place"), F.col("item_id").cast("long").alias("id"), utf8(F.col("text")).alias("data")
    )
    groups = F.lit(items.count() // ITEMS_AT_ONCE + 1)
    held = materialize(
        occurrences(queries)
        .where(F.length("term") > 0)
        .select(F.pmod(F.xxhash64("id"), groups).alias("item_group"), F.col("id").alias("item_id"), "term")
        .distinct(),
        "item-terms",
    )
    in_group = Window.partitionBy("item_group").orderBy("term")
    numbers = held.select("item_group", "term").distinct().withColumn("number", F.row_number().over(in_group))
    # The empty term, which every text with terms has, serves to count texts and terms.
    whole = held.sparkSession.range(1).select(F.lit(-1).cast("long").alias("item_group"), F.lit(b"").alias("term"), F.lit(0).alias("number"))
    texts = documents.select(
        F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("data")
    )
    kept = materialize(occurrences(texts).join(numbers.unionByName(whole), "term").drop("term"), "occurrences")
    totals = kept.where("item_group = -1").agg(F.count("*").alias("texts"), F.sum("length").alias("terms")).first()

    postings = kept.where("item_group >= 0").withColumn("block", F.shiftright("place", BLOCK_BITS))
    rarity = postings.groupBy("item_group", "number").agg(F.count("*").alias("df"))
    wanted = (
        held.join(numbers, ["item_group", "term"])
        .join(rarity, ["item_group", "number"])
        .join(postings.select("item_group", F.col("block").alias("searched")).distinct(), "item_group")
        .select("item_group", "searched", "item_id", "number", "df")
    )
    found = (
        wanted.groupBy("item_group", "searched")
        .cogroup(postings.groupBy("item_group", "block"))
        .applyInArrow(_search_block(totals["texts"], totals["terms"], count), "item_id long, doc_id long, score long")
    )
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")
