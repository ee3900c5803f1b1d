"""Signatures that let similar items meet: rows of a signature and the item that has it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def signature_rows(signature: np.ndarray, set_id: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signature), pa.array(set_id)], ["signature", "set_id"])


def _only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by signature and set, those whose signature has several sets.

    Only the last row is carried from batch to batch, so a signature of any frequency
    passes in constant memory.
    """
    signature, owner = np.empty(0, np.int64), np.empty(0, np.int64)
    matched = False
    for batch in batches:
        signature = np.concatenate([signature, batch.column(0).to_numpy()])
        owner = np.concatenate([owner, batch.column(1).to_numpy()])
        if not len(signature):
            continue
        same = signature[1:] == signature[:-1]
        first = np.concatenate([[True], ~(same & (owner[1:] == owner[:-1]))])
        signature, owner = signature[first], owner[first]
        same = signature[1:] == signature[:-1]
        keep = np.concatenate([[matched], same])
        keep[:-1] |= same
        yield signature_rows(signature[:-1][keep[:-1]], owner[:-1][keep[:-1]])
        signature, owner, matched = signature[-1:], owner[-1:], bool(keep[-1])
    if matched:
        yield signature_rows(signature, owner)


def only_shared(rows: DataFrame) -> DataFrame:
    """The distinct rows ``(signature, set_id)`` whose signature belongs to several items."""
    return (
        rows.repartition("signature")
        .sortWithinPartitions("signature", "set_id")
        .mapInArrow(_only_shared, "signature long, set_id long")
    )
