"""Mix sources to target sizes, to the word where the lengths allow it.

Every source has a number of words to give. Whole passes over the source come first. The
rest is a subset-sum problem over document lengths: documents are counted by their exact
length, a proportional share of each length is taken, and a bounded knapsack over the
remaining counts closes the gap. Which documents of a length are taken is decided by a
seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.text import word_count
from ledgerlens.sources.tables import materialize

WEIGHTS = (3, 1, 2)


def targets(sizes: list[int], total: float, weights=WEIGHTS, most_passes: int = 2) -> list[float]:
    """Share ``total`` by repeating ``weights``; what exceeds ``most_passes`` times a
    source's size is shared again among the others."""
    result = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    left = float(total)
    while open_:
        share = left / sum(weights[i % len(weights)] for i in open_)
        full = [i for i in open_ if share * weights[i % len(weights)] >= most_passes * sizes[i]]
        if not full:
            for i in open_:
                result[i] = share * weights[i % len(weights)]
            break
        for i in full:
            result[i] = float(most_passes * sizes[i])
            left -= result[i]
        open_ = [i for i in open_ if i not in full]
    return result


def fit_budget(counts: dict[int, int], budget: int, stretch: int = 1 << 20) -> dict[int, int]:
    """How many documents of each length to take for a sum of ``budget`` words or just under.

    ``counts`` holds the number of documents by length. While over ``stretch`` words (at
    least twice the longest length) are open, a proportional share of each length is taken,
    then documents from the longest down. The knapsack over the last stretch finds the best
    sum that the documents left can reach; budgets up to ``stretch`` are all its own.
    """
    total = sum(length * count for length, count in counts.items())
    if not total or budget <= 0:
        return {}
    stretch = max(stretch, 2 * max(counts))
    taken = {length: count * max(0, budget - stretch) // total for length, count in counts.items()}
    left = budget - sum(length * count for length, count in taken.items())
    spare = {length: counts[length] - taken[length] for length in sorted(counts, reverse=True)}
    for length, free in spare.items():
        more = min(free, max(0, left - stretch) // length)
        taken[length] += more
        spare[length] -= more
        left -= more * length

    # For each sum, the first bundle of equal documents that reached it; -1 where none has.
    left = min(left, sum(length * free for length, free in spare.items()))
    reached = np.full(left + 1, -1, np.int32)
    reached[0] = 0
    bundles = []
    for length, free in spare.items():
        free, size = min(free, left // length), 1
        while free and reached[left] < 0:
            size = min(size, free)
            bundles.append((length, size))
            after = reached[length * size :]
            after[(after < 0) & (reached[: len(after)] >= 0)] = len(bundles)
            free, size = free - size, size * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        length, size = bundles[reached[at] - 1]
        taken[length] += size
        at -= length * size
    return {length: count for length, count in taken.items() if count}


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source: the passes over it, and the extra documents of each length."""
    counts = dict(zip(lengths["size"].tolist(), lengths["documents"].tolist()))
    total = sum(size * count for size, count in counts.items())
    passes, budget = divmod(round(lengths["target"].iloc[0]), total)
    extra = fit_budget(counts, int(budget))
    return lengths[["source_key", "size"]].assign(passes=int(passes), extra=[extra.get(size, 0) for size in lengths["size"]])


def mix_sources(
    documents: DataFrame, share: float = 1.5, weights=WEIGHTS, most_passes: int = 2, seed: int = 42
) -> DataFrame:
    """How often each document is taken so that the sources meet their target sizes.

    Takes ``doc_id``, ``text`` and ``source``. Sources in code point order, NULL last, get
    the ``weights`` in turn and share ``share`` times all words. Returns ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (copies times size). Documents without words are taken once and add nothing. Rows with
    the same id and size are interchangeable. The same input and seed give the same mix.
    """
    spark = documents.sparkSession
    rank = F.xxhash64(F.lit(seed), F.col("doc_id"))
    key = F.when(F.col("source").isNull(), "n").otherwise(F.concat(F.lit("s"), F.col("source")))
    rows = materialize(
        documents.select(
            "doc_id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size"),
            rank.alias("rank"), F.shiftright(rank, 52).alias("bucket"),
        ),
        "sized-rows",
    )
    lengths = materialize(rows.groupBy("source_key", "size").agg(F.count("*").alias("documents")), "length-counts")
    sources = lengths.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")).collect()
    sources.sort(key=lambda row: (row["source_key"] == "n", row["source_key"].encode()))
    sizes = [row["source_size"] for row in sources]
    aims = targets(sizes, share * sum(sizes), weights, most_passes)
    aims = spark.createDataFrame(
        [(row["source_key"], row["source_size"], aim) for row, aim in zip(sources, aims)],
        "source_key string, source_size long, target double",
    )
    plan = materialize(
        lengths.where("size > 0").join(aims, "source_key").groupBy("source_key")
        .applyInPandas(_plan, "source_key string, size long, passes long, extra long"),
        "mixing-plan",
    )

    # A length that very many documents share is ranked in parts, by ranges of the hash.
    part = ["source_key", "size", "bucket"]
    before = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part).count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    order = Window.partitionBy(part).orderBy("rank", "doc_id")
    copies = F.when(F.col("size") == 0, F.lit(1).cast("long")).otherwise(
        F.col("passes") + (F.col("before") + F.col("place") <= F.col("extra")).cast("long")
    )
    return (
        rows.withColumn("place", F.row_number().over(order))
        .join(parts, part)
        .join(plan, ["source_key", "size"], "left")
        .join(aims, "source_key")
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with every row as often as :func:`mix_sources` takes it.

    Rows with the same doc_id are taken equally often, as often as any of them.
    """
    copies = mix_sources(documents, **options).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").alias("_copies"))
    return (
        documents.join(copies.where("_copies > 0"), documents["doc_id"].eqNullSafe(F.col("_mixed_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .select(*[documents[name] for name in documents.columns])
    )
