"""User journeys: the transfer funnel and last-touch attribution of transfers to app
activity.

Attribution needs an as-of join: for each transfer, the sender's latest event at or
before it. Spark has no such join, and the usual rewrite (union both sides, window per
user ordered by time) puts every row of a user into one task, which a monitoring
account holding a tenth of all events would overload. Here the search runs at three
granularities, each of which bounds the rows that meet in one place:

1. the last event in the same minute as the transfer, not later than it (per user-minute,
   carried forward from events to transfers in order of time);
2. the last event of an earlier minute of the same day (per user-day, at most 1440
   minute summaries plus the transfer minutes);
3. the last event of an earlier day (per user, at most one row per active day).

The first level that finds an event holds the answer, since later levels only look
further back. The result is exact, with no limit on how far back the event lies, and no
transfer is ever paired with more than one event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.status import COMPLETED
from ledgerlens.operators.cleaning import CLEAN_APP_EVENTS_SQL, CLEAN_TRANSACTIONS_SQL
from ledgerlens.sources.tables import materialize


def _seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less time."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def asof_latest(
    left: DataFrame,
    left_key: str,
    left_by: str,
    left_ts: str,
    right: DataFrame,
    right_by: str,
    right_ts: str,
    payload: list[str],
    tie: str,
) -> DataFrame:
    """For each ``left`` row (unique ``left_key``), the latest ``right`` row with the same
    ``by`` value and ``right_ts <= left_ts``; ties on time go to the largest ``tie``.

    Returns ``left_key`` plus ``payload`` columns of the match (NULL when none).
    """
    r = right.where(F.col(right_ts).isNotNull() & F.col(right_by).isNotNull()).select(
        F.col(right_by).alias("_by"),
        F.col(right_ts).alias("_rts"),
        F.col(tie).alias("_tie"),
        *[F.col(c).alias(f"_p_{c}") for c in payload],
    )
    r = r.withColumn("_rsec", _seconds(F.col("_rts")))
    r = r.withColumn("_rmin", F.floor(F.col("_rsec") / 60)).withColumn("_rday", F.floor(F.col("_rsec") / 86400))
    l = left.where(F.col(left_ts).isNotNull() & F.col(left_by).isNotNull()).select(
        F.col(left_key).alias("_lk"), F.col(left_by).alias("_by"), F.col(left_ts).alias("_lts")
    )
    l = l.withColumn("_lsec", _seconds(F.col("_lts")))
    l = l.withColumn("_lmin", F.floor(F.col("_lsec") / 60)).withColumn("_lday", F.floor(F.col("_lsec") / 86400))
    rank = F.struct(F.col("_rts"), F.col("_tie"))
    fields = ["_rts", "_tie"] + [f"_p_{c}" for c in payload]
    packed = F.struct(rank.alias("_rank"), *[F.col(f) for f in fields])

    # 1. Latest event of the same minute, not later than the transfer: running last over the
    # minute's events and transfers. Events of minutes without a transfer are left out.
    asked_min = l.select("_by", F.col("_lday").alias("_rday"), F.col("_lmin").alias("_rmin")).distinct()
    events = r.join(asked_min, ["_by", "_rmin"], "left_semi").select(
        "_by", F.col("_rmin").alias("_lmin"), F.col("_rts").alias("_lts"), packed.alias("_event")
    )
    up_to_now = Window.partitionBy("_by", "_lmin").orderBy("_lts")
    same_min = (
        events.unionByName(l.withColumn("_transfer", F.lit(True)), allowMissingColumns=True)
        .withColumn("_m1", F.max("_event").over(up_to_now))
        .where(F.col("_transfer"))
        .select("_lk", "_by", "_lmin", "_lday", "_m1")
    )

    # 2. Last event of an earlier minute the same day: running last over the day's
    # minutes, read at each transfer minute.
    per_minute = r.groupBy("_by", "_rday", "_rmin").agg(F.max(packed).alias("_last"))
    day_line = per_minute.unionByName(asked_min.withColumn("_last", F.lit(None).cast(per_minute.schema["_last"].dataType)))
    before_min = Window.partitionBy("_by", "_rday").orderBy("_rmin").rangeBetween(Window.unboundedPreceding, -1)
    earlier_min = (
        day_line.withColumn("_prev", F.max("_last").over(before_min))
        .groupBy("_by", "_rday", "_rmin")
        .agg(F.max("_prev").alias("_m2"))
    )

    # 3. Last event of an earlier day: running last over the user's active days.
    per_day = r.groupBy("_by", "_rday").agg(F.max(packed).alias("_last"))
    asked_day = l.select("_by", F.col("_lday").alias("_rday")).distinct()
    user_line = per_day.unionByName(asked_day.withColumn("_last", F.lit(None).cast(per_day.schema["_last"].dataType)))
    before_day = Window.partitionBy("_by").orderBy("_rday").rangeBetween(Window.unboundedPreceding, -1)
    earlier_day = (
        user_line.withColumn("_prev", F.max("_last").over(before_day))
        .groupBy("_by", "_rday")
        .agg(F.max("_prev").alias("_m3"))
    )

    found = (
        same_min.join(earlier_min.withColumnsRenamed({"_rday": "_lday", "_rmin": "_lmin"}), ["_by", "_lday", "_lmin"], "left")
        .join(earlier_day.withColumnRenamed("_rday", "_lday"), ["_by", "_lday"], "left")
        .select("_lk", F.coalesce("_m1", "_m2", "_m3").alias("_m"))
    )
    keys = left.select(F.col(left_key).alias("_lk"))
    return keys.join(found, "_lk", "left").select(
        F.col("_lk").alias(left_key),
        *[F.col(f"_m._p_{c}").alias(c) for c in payload],
    )


# Pages and buttons of the transfer flow, in the order a user passes them.
TRANSFER_START_PAGE = "/transfer/new"
TRANSFER_CONFIRM_PAGE = "/transfer/confirm"
TRANSFER_SUBMIT_BUTTON = "transfer_submit"


def page_path(c: str = "page") -> Column:
    """The app path without its query string."""
    return F.substring_index(F.col(c), "?", 1)


def event_transaction_attribution(clean_txns: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Each trusted transfer with the sender's latest trusted event at or before it:
    ``(transaction_id, sender_user_id, created_at, event_id, session_id, event_type,
    page, event_ts, seconds_before, in_transfer_flow)``; event columns are NULL when the
    sender had no earlier event."""
    ev = clean_events.withColumn("path", page_path())
    hit = asof_latest(
        clean_txns, "transaction_id", "sender_user_id", "created_at",
        ev, "user_id", "event_ts", ["event_id", "session_id", "event_type", "path", "event_ts", "button_id"], "event_id",
    )
    joined = clean_txns.select("transaction_id", "sender_user_id", "created_at").join(hit, "transaction_id", "left")
    flow = (F.col("path").startswith("/transfer")) | (F.col("button_id") == TRANSFER_SUBMIT_BUTTON)
    return joined.select(
        "transaction_id",
        "sender_user_id",
        "created_at",
        "event_id",
        "session_id",
        "event_type",
        F.col("path").alias("page"),
        "event_ts",
        F.timestamp_diff("SECOND", F.col("event_ts"), F.col("created_at")).cast("bigint").alias("seconds_before"),
        F.when(F.col("event_id").isNotNull(), F.coalesce(flow, F.lit(False))).alias("in_transfer_flow"),
    )


FUNNEL_STEPS = ("login", "transfer_started", "transfer_confirmed", "transfer_submitted", "transfer_completed")


def transfer_funnel(clean_events: DataFrame, clean_txns: DataFrame) -> DataFrame:
    """Users reaching each step of the transfer flow, each step after the previous one:
    login, the new-transfer page, the confirm page, the submit button, then a completed
    trusted transfer sent. ``(step, step_name, users, conversion_from_previous,
    conversion_from_start)``.

    The events of the flow are stored once, with the steps that each can stand for. Each step
    then joins them to the previous step's first time per user (one row per user) and takes a
    grouped minimum, so no user's events are ever gathered.
    """
    path = page_path()
    stands_for = {
        "login": F.col("event_type") == "login",
        "started": path == TRANSFER_START_PAGE,
        "confirmed": path == TRANSFER_CONFIRM_PAGE,
        "submitted": F.col("button_id") == TRANSFER_SUBMIT_BUTTON,
    }
    flags = [F.coalesce(rule, F.lit(False)).alias(step) for step, rule in stands_for.items()]
    in_flow = clean_events.where(reduce(Column.__or__, stands_for.values()))
    flow = materialize(in_flow.select("user_id", F.col("event_ts").alias("_ts"), *flags), "transfer-flow")
    sources = [flow.where(step).select("user_id", "_ts") for step in stands_for]
    sent = clean_txns.where(F.col("status") == COMPLETED)
    sources.append(sent.select(F.col("sender_user_id").alias("user_id"), F.col("created_at").alias("_ts")))
    reached = []
    prev = None
    for src in sources:
        if prev is None:
            cur = src.groupBy("user_id").agg(F.min("_ts").alias("_at"))
        else:
            cur = (
                src.join(prev.withColumnRenamed("_at", "_after"), "user_id")
                .where(F.col("_ts") >= F.col("_after"))
                .groupBy("user_id")
                .agg(F.min("_ts").alias("_at"))
            )
        reached.append(cur)
        prev = cur
    counts = None
    for i, (name, df) in enumerate(zip(FUNNEL_STEPS, reached)):
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("users")).select(
            F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), "users"
        )
        counts = row if counts is None else counts.unionByName(row)
    order = Window.orderBy("step")
    return counts.select(
        "step",
        "step_name",
        "users",
        F.try_divide("users", F.lag("users").over(order)).alias("conversion_from_previous"),
        F.try_divide("users", F.first("users").over(order)).alias("conversion_from_start"),
    ).orderBy("step")


def _clean_sql():
    return f"WITH ct AS ({CLEAN_TRANSACTIONS_SQL}), ce AS ({CLEAN_APP_EVENTS_SQL})"


EVENT_TRANSACTION_ATTRIBUTION_SQL = f"""
{_clean_sql()},
ev AS (SELECT *, split_part(page, '?', 1) AS path FROM ce),
best AS (
  SELECT t.transaction_id, t.sender_user_id, t.created_at, e.event_id, e.session_id, e.event_type, e.path,
         e.event_ts, e.button_id,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY e.event_ts DESC NULLS LAST, e.event_id DESC NULLS LAST) AS rn
  FROM ct t LEFT JOIN ev e ON e.user_id = t.sender_user_id AND e.event_ts <= t.created_at
)
SELECT transaction_id, sender_user_id, created_at, event_id, session_id, event_type, path AS page, event_ts,
       CAST(date_diff('second', event_ts, created_at) AS BIGINT) AS seconds_before,
       CASE WHEN event_id IS NOT NULL
            THEN coalesce(starts_with(path, '/transfer') OR button_id = '{TRANSFER_SUBMIT_BUTTON}', false) END AS in_transfer_flow
FROM best WHERE rn = 1
"""

TRANSFER_FUNNEL_SQL = f"""
{_clean_sql()},
ev AS (SELECT user_id, event_ts AS ts, event_type, split_part(page, '?', 1) AS path, button_id FROM ce),
s1 AS (SELECT user_id, min(ts) AS at FROM ev WHERE event_type = 'login' GROUP BY 1),
s2 AS (SELECT e.user_id, min(e.ts) AS at FROM ev e JOIN s1 ON s1.user_id = e.user_id
       WHERE e.path = '{TRANSFER_START_PAGE}' AND e.ts >= s1.at GROUP BY 1),
s3 AS (SELECT e.user_id, min(e.ts) AS at FROM ev e JOIN s2 ON s2.user_id = e.user_id
       WHERE e.path = '{TRANSFER_CONFIRM_PAGE}' AND e.ts >= s2.at GROUP BY 1),
s4 AS (SELECT e.user_id, min(e.ts) AS at FROM ev e JOIN s3 ON s3.user_id = e.user_id
       WHERE e.button_id = '{TRANSFER_SUBMIT_BUTTON}' AND e.ts >= s3.at GROUP BY 1),
s5 AS (SELECT t.sender_user_id AS user_id, min(t.created_at) AS at FROM ct t JOIN s4 ON s4.user_id = t.sender_user_id
       WHERE t.status = 'completed' AND t.created_at >= s4.at GROUP BY 1),
c AS (
  SELECT 1 AS step, 'login' AS step_name, (SELECT count(*) FROM s1) AS users
  UNION ALL SELECT 2, 'transfer_started', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'transfer_confirmed', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'transfer_submitted', (SELECT count(*) FROM s4)
  UNION ALL SELECT 5, 'transfer_completed', (SELECT count(*) FROM s5)
)
SELECT step, step_name, CAST(users AS BIGINT) AS users,
       users / lag(users) OVER (ORDER BY step) AS conversion_from_previous,
       users / first_value(users) OVER (ORDER BY step) AS conversion_from_start
FROM c ORDER BY step
"""
