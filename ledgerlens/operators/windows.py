"""Reporting windows: the month a table covers, its days, and membership tests.

A window is a one-row DataFrame ``(window_start date, window_end date)``, half-open.
Fact tables are compared with it through scalar subqueries: the window is computed
once and its bounds act as constants, whatever the size of the facts. All arithmetic
is on dates and zone-less timestamps, so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def infer_month_window(df: DataFrame, ts: str) -> DataFrame:
    """The calendar month holding the earliest non-NULL ``ts``, as one row.

    Both bounds are NULL when ``ts`` has no value. A global aggregate always returns
    exactly one row, so the window exists even for an empty table.
    """
    start = F.trunc(F.to_date(F.min(F.col(ts))), "month")
    return df.agg(start.alias("window_start")).select(
        "window_start", F.add_months("window_start", 1).alias("window_end")
    )


def month_window(spark: SparkSession, month: str) -> DataFrame:
    """The window of an explicit month ``'YYYY-MM'``; leap years are handled by dates."""
    start = parse_month(month)
    return spark.range(1).select(
        F.lit(start).alias("window_start"),
        F.add_months(F.lit(start), 1).alias("window_end"),
    )


def parse_month(month: str) -> dt.date:
    """``'YYYY-MM'`` to the first day of that month; anything else is an error."""
    try:
        year, mon = month.split("-")
        return dt.date(int(year), int(mon), 1)
    except (ValueError, AttributeError) as exc:
        raise ValueError(f"month must be 'YYYY-MM', got {month!r}") from exc


def date_spine(window: DataFrame) -> DataFrame:
    """One row per day from ``window_start`` to the day before ``window_end``.

    A NULL window yields exactly one row with a NULL date (``explode_outer``), so a
    report over an empty month still has a row to fill with zeros.
    """
    days = F.sequence(F.col("window_start"), F.date_sub(F.col("window_end"), 1))
    return window.select(F.explode_outer(days).alias("date"))


def bounds(window: DataFrame) -> tuple[Column, Column]:
    """The window bounds as zone-less timestamps, as scalar subqueries.

    Spark computes the one-row window once (merging both bounds into one subquery) and
    uses the values as constants in every task: there is no join with the window, and
    the filters run inside the scan of the table being filtered.
    """
    return (
        window.select(F.col("window_start").cast("timestamp_ntz")).scalar(),
        window.select(F.col("window_end").cast("timestamp_ntz")).scalar(),
    )


def in_window(ts: Column, window: DataFrame) -> Column:
    """``window_start <= ts < window_end``; NULL (hence false) for a NULL ts or window."""
    start, end = bounds(window)
    return (ts >= start) & (ts < end)


def keep_in_window(df: DataFrame, ts: str, window: DataFrame) -> DataFrame:
    """Rows with ``window_start <= ts < window_end``, columns unchanged.

    A NULL ts or a NULL window keeps nothing.
    """
    return df.where(in_window(F.col(ts), window))


def out_of_window_rows(df: DataFrame, ts: str, window: DataFrame) -> DataFrame:
    """Rows with a non-NULL ``ts`` before the start or at or after the end, plus ``side``.

    A NULL window finds nothing.
    """
    start, end = bounds(window)
    tsc = F.col(ts)
    side = F.when(tsc < start, F.lit("before")).when(tsc >= end, F.lit("after"))
    return df.withColumn("side", side).where(F.col("side").isNotNull())


INFER_MONTH_WINDOW_SQL = """
SELECT CAST(date_trunc('month', min(created_at)) AS DATE) AS window_start,
       CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS DATE) AS window_end
FROM transactions
"""

DATE_SPINE_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS DATE) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS DATE) AS e
  FROM transactions
)
SELECT CAST(d AS DATE) AS date
FROM w, LATERAL (SELECT unnest(generate_series(w.s, w.e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
WHERE w.s IS NOT NULL
UNION ALL
SELECT CAST(NULL AS DATE) AS date FROM w WHERE w.s IS NULL
"""
