"""Global row numbers and running sums without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves the whole table into
one task. Here the table is range-partitioned by the sort keys (a balanced shuffle),
each row is tagged with its partition and its position inside it, and per-partition
totals (one row per partition, a proven small table) are turned into offsets that are
broadcast back. The tagged table is written once before it is used twice, so a retried
task can never renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import materialize

_POS_BITS = 33


def _tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    mid = F.monotonically_increasing_id()
    ordered = df.orderBy(*order).withColumn("_mid", mid)
    tagged = materialize(ordered, "ordinal")
    return tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1..n in the total order ``order`` (which should break all ties)."""
    tagged = _tagged(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_mid", "_part", "_pos", "_offset")
    )


def with_running_sum(df: DataFrame, order: list[Column], value: str, name: str = "running_sum") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one in
    the total order ``order``."""
    tagged = _tagged(df, order)
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.sum(value).over(within))
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_pos", "_offset", "_local")
    )
