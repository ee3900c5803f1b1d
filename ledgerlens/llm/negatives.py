"""Hard negatives for training an embedding: rows of another label that score nearly as high as
an anchor's own label.

Scores are exact whole-number inner products. Anchors and rows are dealt into blocks, every
anchor block meets every row block once, and a pair of blocks passes on only the rows that can
still be among an anchor's best. Those rows are shuffled by anchor and sorted by anchor,
falling score and id, so that the last step reads them as a stream: each positive opens a window
of scores below its own, and the rows that follow fill the open windows. It holds a few windows
at a time, never an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import materialize

BLOCK = 8_192
_ANCHORS_AT_ONCE = 256
_PAIRS = "anchor_id long, descent long, negative boolean, vec_id long"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _whole_numbers(vectors: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """One row for each vector, its components scaled and rounded down; short ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = np.floor(pc.list_flatten(vectors).to_numpy().astype(float) * scale)
    return rows


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in doubles where these hold every sum."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 1 << 49:
        return (left @ right.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(left) @ exact(right).T, -(2**63) + 1, 2**63 - 1)


def _window(score: int, low: int, high: int) -> tuple[int, int]:
    """The lowest and highest score of the negatives of a positive."""
    return -(-low * score // 100), high * score // 100


def _best_pairs(scale: int, positives: int, negatives: int, low: int, high: int):
    """What a block of rows can add to the result of a block of anchors.

    Without ``bars``, the scores of an anchor's positives, these are its best positives.
    """

    def pairs(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        width = max(pc.max(pc.list_value_length(side["embedding"])).as_py() for side in (anchors, rows))
        right = _whole_numbers(rows["embedding"], scale, width)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        size, searching = len(ids), "bars" in anchors.column_names
        found = []
        for start in range(0, anchors.num_rows, _ANCHORS_AT_ONCE):
            part = anchors.slice(start, _ANCHORS_AT_ONCE)
            # One key orders rows by falling score, then by id.
            keys = np.arange(size) - _products(_whole_numbers(part["embedding"], scale, width), right) * size
            bars = part["bars"].to_pylist() if searching else [None] * part.num_rows
            for anchor, label, own, scores in zip(part["vec_id"].to_pylist(), part["label"].to_pylist(), keys, bars):
                if searching:
                    ordered, best = np.sort(own[labels != label]), set()
                    for score in scores:
                        bottom, top = _window(score, low, high)
                        first, end = np.searchsorted(ordered, [-top * size, (1 - bottom) * size])
                        best.update(ordered[first : min(end, first + negatives)].tolist())
                else:
                    best = np.sort(own[(labels == label) & (ids != anchor)])[:positives].tolist()
                found += [(anchor, key // size, searching, ids[key % size]) for key in best]
        columns = zip(*found) if found else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
        return pa.table([pa.array(values, kind) for values, kind in zip(columns, kinds)], ["anchor_id", "descent", "negative", "vec_id"])

    return pairs


def _fill_windows(positives: int, negatives: int, low: int, high: int):
    """Read pairs in the order of their keys and yield the negatives of every positive."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            found = []
            for anchor, descent, negative, vec_id in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    if len(windows) < positives:
                        windows.append([vec_id, -descent, *_window(-descent, low, high), 0])
                    continue
                for window in windows:
                    positive, score, bottom, top, filled = window
                    if bottom <= -descent <= top and filled < negatives:
                        window[-1] = filled + 1
                        found.append((anchor, positive, filled + 1, vec_id, score, -descent))
            if found:
                names = [field.split()[0] for field in _FOUND.split(", ")]
                columns = [pa.array(values, pa.int32() if name == "rank" else pa.int64()) for name, values in zip(names, zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return fill


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The hardest ``negatives`` for each anchor and each of its best ``positives``.

    Takes ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` marks the anchors among them.
    Components are multiplied by ``scale`` and rounded down. An anchor's positives are the
    other rows of its label with the highest inner products, its negatives the rows of other
    labels that reach ``low`` to ``high`` percent of the positive's. Equal scores are ordered by
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows with a NULL in any of the three columns or inside the vector, or with a component that
    is not finite, take no part. Of rows with the same ``vec_id``, only the one with the smallest
    label and vector counts. Shorter vectors count as filled up with zeros. Scores beyond the
    range of a long are cut to its ends.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite)
    rows = materialize(
        usable.groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "vectors"
    )
    anchors = materialize(rows.where(is_anchor), "anchors")
    row_blocks, anchor_blocks = (1 + table.count() // BLOCK for table in (rows, anchors))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
    dealt = rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))

    def best_pairs(some: DataFrame) -> DataFrame:
        left = some.select("*", block(anchor_blocks).alias("own_block"), every(row_blocks).alias("met_block"))
        pairs = left.groupBy("own_block", "met_block").cogroup(dealt.groupBy("anchor_block", "row_block"))
        return pairs.applyInArrow(_best_pairs(scale, positives, negatives, low, high), _PAIRS)

    by_score = Window.partitionBy("anchor_id").orderBy("descent", "vec_id")
    best = best_pairs(anchors).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives).drop("place")
    best = materialize(best, "positives")
    bars = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(-F.col("descent")).alias("bars"))
    candidates = best_pairs(anchors.join(bars, "vec_id"))
    ordered = best.unionByName(candidates).repartition("anchor_id").sortWithinPartitions("anchor_id", "descent", "negative", "vec_id")
    return ordered.mapInArrow(_fill_windows(positives, negatives, low, high), _FOUND)
