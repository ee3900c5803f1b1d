"""Pauses inside app sessions.

Times of one half hour are never more than half an hour apart, so a long pause can only lie
between two half hours. Events are therefore reduced to the first and last time of each half
hour before anything is compared: a session of any size has at most 48 rows a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators import windows
from ledgerlens.operators.cleaning import clean_users, complete_in_month

PAUSE_MINUTES = 30


def session_gaps(events: DataFrame, users: DataFrame, raw_txns: DataFrame, minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(session_id, gap_start, gap_end, gap_seconds)`` for every two trusted events of a
    session that have none between them and are more than ``minutes`` apart.

    A session is every event with its exact id, whichever user it names; events without one are
    left out. As in the other session jobs, events are reduced before they meet the users.
    """
    month_start, _ = windows.bounds(windows.infer_month_window(raw_txns, "created_at"))
    span = F.floor(F.timestamp_diff("MINUTE", month_start, F.col("event_ts")) / minutes).alias("span")
    ends = lambda first, last: (F.min(first).alias("first_ts"), F.max(last).alias("last_ts"))
    of_users = (
        complete_in_month(events, raw_txns)
        .where(F.col("session_id").isNotNull())
        .select("session_id", "user_id", "event_ts", span)
        .groupBy("session_id", "user_id", "span")
        .agg(*ends("event_ts", "event_ts"))
        .join(clean_users(users).select("user_id"), "user_id", "left_semi")
    )
    before = F.lag("last_ts").over(Window.partitionBy("session_id").orderBy("span"))
    return (
        of_users.groupBy("session_id", "span")
        .agg(*ends("first_ts", "last_ts"))
        .select("session_id", before.alias("gap_start"), F.col("first_ts").alias("gap_end"))
        .where(F.timestamp_add("MINUTE", F.lit(minutes), F.col("gap_start")) < F.col("gap_end"))
        .withColumn("gap_seconds", F.timestamp_diff("SECOND", "gap_start", "gap_end").cast("bigint"))
    )


SESSION_GAPS_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS TIMESTAMP) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS TIMESTAMP) AS e
  FROM transactions
), kept AS (
  SELECT a.session_id, a.event_ts FROM (SELECT * FROM app_events UNION ALL SELECT * FROM resumed_events) a, w
  WHERE a.session_id IS NOT NULL AND a.event_type IS NOT NULL AND a.event_ts >= w.s AND a.event_ts < w.e
    AND a.user_id IN (SELECT user_id FROM users WHERE signup_at IS NOT NULL)
), pairs AS (
  SELECT session_id, lag(event_ts) OVER (PARTITION BY session_id ORDER BY event_ts) AS gap_start, event_ts AS gap_end
  FROM kept
)
SELECT *, CAST(date_diff('second', gap_start, gap_end) AS BIGINT) AS gap_seconds
FROM pairs WHERE gap_end > gap_start + INTERVAL {PAUSE_MINUTES} MINUTE
"""
