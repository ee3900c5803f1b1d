"""Cleaning: the trusted users, transactions and app events, and what each one rejects.

Every rule is a DataFrame transformation of built-in expressions, so Catalyst pushes the
NULL tests to the Parquet scan and plans the joins. Rules run in a fixed order: filters
first, then party checks, then deduplication, so an invalid completed row loses to a
valid failed one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.status import status_priority, status_priority_sql
from ledgerlens.operators import windows

TRANSACTION_REQUIRED = ("transaction_id", "created_at", "amount", "sender_user_id", "receiver_user_id")
EVENT_REQUIRED = ("user_id", "event_ts", "event_type")
PARTIES = ("sender_user_id", "receiver_user_id")

# Columns that break a tie on status and time, ascending with NULLs last, so that the
# winner of a transaction id is the same under any partitioning.
TIE_BREAK = ("sender_user_id", "receiver_user_id", "amount", "currency", "status")


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def clean_users(users: DataFrame) -> DataFrame:
    """Users whose signup time is known; lifecycle checks need it. Email may be NULL."""
    return users.where(F.col("signup_at").isNotNull())


def require_fields(df: DataFrame, cols) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.where(all_present(cols))


def valid_parties(
    facts: DataFrame,
    ts: str,
    parties,
    dim: DataFrame,
    key: str = "user_id",
    since: str = "signup_at",
) -> DataFrame:
    """Rows whose every party is a ``dim`` member that joined at or before ``ts``.

    One left-semi join per party: only the fact columns survive and a repeated fact row
    stays repeated. The dimension is not forced to broadcast; adaptive execution picks
    a broadcast when its measured size allows and splits hot keys of a sort-merge join.
    """
    members = dim.select(F.col(key).alias("_member"), F.col(since).alias("_since"))
    out = facts
    for party in parties:
        cond = (out[party] == members["_member"]) & (members["_since"] <= out[ts])
        out = out.join(members, cond, "left_semi")
    return out


def dedupe_order(priority: Column, ts: str = "created_at", tie_break=TIE_BREAK) -> list[Column]:
    return [priority.desc(), F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]


def dedupe_by_priority(
    df: DataFrame,
    key: str = "transaction_id",
    status: str = "status",
    ranks: dict[str, int] | None = None,
    ts: str = "created_at",
    tie_break=TIE_BREAK,
) -> DataFrame:
    """One row per non-NULL ``key``: highest status rank, then latest ``ts``, then the
    ``tie_break`` columns ascending.

    ``row_number() == 1`` is planned as a group limit on both sides of the shuffle, so
    a key repeated on many rows sends at most one row per map task across the network.
    """
    w = Window.partitionBy(key).orderBy(*dedupe_order(status_priority(status, ranks), ts, tie_break))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def clean_transactions(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Trusted transactions: required fields, valid parties, then one row per id."""
    cols = txns.columns
    return (
        txns.transform(require_fields, TRANSACTION_REQUIRED)
        .transform(valid_parties, "created_at", PARTIES, clean_users(users))
        .transform(dedupe_by_priority)
        .select(*cols)
    )


def clean_app_events(events: DataFrame, users: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Trusted app events: complete rows of clean users inside the month inferred from
    the raw (not the clean) transactions. Events before the user's signup are kept;
    there is no deduplication.
    """
    known = clean_users(users).select(F.col("user_id").alias("_member"))
    complete = require_fields(events, EVENT_REQUIRED)
    of_known = complete.join(known, complete["user_id"] == known["_member"], "left_semi")
    window = windows.infer_month_window(raw_txns, "created_at")
    return windows.keep_in_window(of_known, "event_ts", window)


def active_days(events: DataFrame, users: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """``(user_id, event_ts)``: the distinct days, as dates, on which each user has a
    trusted event.

    Events are reduced to days before they meet the users, so an account with a large
    share of all events brings one row per day to the join.
    """
    days = complete_in_month(events, raw_txns).select("user_id", F.to_date("event_ts").alias("event_ts")).distinct()
    return days.join(clean_users(users).select("user_id"), "user_id", "left_semi")


def session_visits(events: DataFrame, users: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """One row per session and user with trusted events: ``events``, ``first_ts``,
    ``last_ts`` and ``logins``. Events without a session are left out.

    As in :func:`active_days`, events are reduced before they meet the users.
    """
    visits = (
        complete_in_month(events, raw_txns)
        .where(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count_if(F.col("event_type") == "login").alias("logins"),
        )
    )
    return visits.join(clean_users(users).select("user_id"), "user_id", "left_semi")


def complete_in_month(events: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Events with every required field inside the month of the raw transactions."""
    window = windows.infer_month_window(raw_txns, "created_at")
    return windows.keep_in_window(require_fields(events, EVENT_REQUIRED), "event_ts", window)


def transaction_rejections(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Every transactions row that :func:`clean_transactions` drops, with the first rule
    it fails: ``missing_field``, ``invalid_party`` or ``lower_priority_duplicate``.

    Two left joins fetch each party's signup (users are unique, so no row is
    multiplied). Duplicate losers are the survivors minus the winners as a multiset
    (``exceptAll``), an aggregate over whole rows: no transaction id, however often it
    repeats, is sorted in a single task. Together with the clean rows the output is the
    input table as a multiset.
    """
    cols = txns.columns
    members = clean_users(users).select("user_id", "signup_at")
    s = members.select(F.col("user_id").alias("_s_id"), F.col("signup_at").alias("_s_since"))
    r = members.select(F.col("user_id").alias("_r_id"), F.col("signup_at").alias("_r_since"))
    joined = (
        txns.join(s, txns["sender_user_id"] == s["_s_id"], "left")
        .join(r, F.col("receiver_user_id") == r["_r_id"], "left")
    )
    valid_party = (F.col("_s_since") <= F.col("created_at")) & (F.col("_r_since") <= F.col("created_at"))
    stage = (
        F.when(~all_present(TRANSACTION_REQUIRED), F.lit("missing_field"))
        .when(~F.coalesce(valid_party, F.lit(False)), F.lit("invalid_party"))
    )
    staged = joined.withColumn("reason", stage)
    failed = staged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    survivors = staged.where(F.col("reason").isNull()).select(*cols)
    losers = survivors.exceptAll(dedupe_by_priority(survivors)).withColumn(
        "reason", F.lit("lower_priority_duplicate")
    )
    return failed.unionByName(losers)


def app_event_rejections(events: DataFrame, users: DataFrame, raw_txns: DataFrame) -> DataFrame:
    """Every app event that :func:`clean_app_events` drops, with the first rule it fails:
    ``missing_field``, ``unknown_user`` or ``out_of_window``."""
    known = clean_users(users).select(F.col("user_id").alias("_member"), F.lit(True).alias("_known"))
    window = windows.infer_month_window(raw_txns, "created_at")
    joined = events.join(known, events["user_id"] == known["_member"], "left")
    inside = F.coalesce(windows.in_window(F.col("event_ts"), window), F.lit(False))
    reason = (
        F.when(~all_present(EVENT_REQUIRED), F.lit("missing_field"))
        .when(F.col("_known").isNull(), F.lit("unknown_user"))
        .when(~inside, F.lit("out_of_window"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("event_id", "user_id", "event_ts", "reason")
    )


_TX_COLS = ", ".join(schemas.columns(schemas.TRANSACTIONS))
_TX_ORDER = (
    f"{status_priority_sql('status')} DESC, created_at DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK)
)

CLEAN_USERS_SQL = "SELECT * FROM users WHERE signup_at IS NOT NULL"

TRANSACTIONS_WITH_REQUIRED_FIELDS_SQL = f"""
SELECT {_TX_COLS} FROM transactions
WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL
  AND sender_user_id IS NOT NULL AND receiver_user_id IS NOT NULL
"""

TRANSACTIONS_WITH_VALID_PARTIES_SQL = f"""
SELECT {_TX_COLS} FROM transactions t
WHERE EXISTS (SELECT 1 FROM users u WHERE u.signup_at IS NOT NULL
              AND u.user_id = t.sender_user_id AND u.signup_at <= t.created_at)
  AND EXISTS (SELECT 1 FROM users u WHERE u.signup_at IS NOT NULL
              AND u.user_id = t.receiver_user_id AND u.signup_at <= t.created_at)
"""

DEDUPE_TRANSACTIONS_BY_STATUS_SQL = f"""
SELECT {_TX_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_TX_ORDER}) AS rn
  FROM transactions WHERE transaction_id IS NOT NULL
) WHERE rn = 1
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH base AS (
  {TRANSACTIONS_WITH_REQUIRED_FIELDS_SQL}
), valid AS (
  SELECT * FROM base t
  WHERE EXISTS (SELECT 1 FROM users u WHERE u.signup_at IS NOT NULL
                AND u.user_id = t.sender_user_id AND u.signup_at <= t.created_at)
    AND EXISTS (SELECT 1 FROM users u WHERE u.signup_at IS NOT NULL
                AND u.user_id = t.receiver_user_id AND u.signup_at <= t.created_at)
)
SELECT {_TX_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_TX_ORDER}) AS rn FROM valid
) WHERE rn = 1
"""

APP_EVENTS_IN_WINDOW_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS TIMESTAMP) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS TIMESTAMP) AS e
  FROM transactions
)
SELECT e.* FROM app_events e, w WHERE e.event_ts >= w.s AND e.event_ts < w.e
"""

CLEAN_APP_EVENTS_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS TIMESTAMP) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS TIMESTAMP) AS e
  FROM transactions
)
SELECT e.* FROM app_events e, w
WHERE e.user_id IS NOT NULL AND e.event_ts IS NOT NULL AND e.event_type IS NOT NULL
  AND e.user_id IN (SELECT user_id FROM users WHERE signup_at IS NOT NULL)
  AND e.event_ts >= w.s AND e.event_ts < w.e
"""

TRANSACTION_REJECTIONS_SQL = f"""
WITH j AS (
  SELECT t.*,
    CASE
      WHEN t.transaction_id IS NULL OR t.created_at IS NULL OR t.amount IS NULL
        OR t.sender_user_id IS NULL OR t.receiver_user_id IS NULL THEN 'missing_field'
      WHEN NOT coalesce(s.signup_at <= t.created_at AND r.signup_at <= t.created_at, false)
        THEN 'invalid_party'
    END AS stage
  FROM transactions t
  LEFT JOIN (SELECT * FROM users WHERE signup_at IS NOT NULL) s ON s.user_id = t.sender_user_id
  LEFT JOIN (SELECT * FROM users WHERE signup_at IS NOT NULL) r ON r.user_id = t.receiver_user_id
), ranked AS (
  SELECT *, CASE WHEN stage IS NULL THEN row_number() OVER (
      PARTITION BY transaction_id, stage ORDER BY {_TX_ORDER}) END AS rn
  FROM j
)
SELECT {_TX_COLS}, coalesce(stage, 'lower_priority_duplicate') AS reason
FROM ranked WHERE stage IS NOT NULL OR rn > 1
"""

APP_EVENT_REJECTIONS_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS TIMESTAMP) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS TIMESTAMP) AS e
  FROM transactions
), j AS (
  SELECT e.event_id, e.user_id, e.event_ts,
    CASE
      WHEN e.user_id IS NULL OR e.event_ts IS NULL OR e.event_type IS NULL THEN 'missing_field'
      WHEN u.user_id IS NULL THEN 'unknown_user'
      WHEN NOT coalesce(e.event_ts >= w.s AND e.event_ts < w.e, false) THEN 'out_of_window'
    END AS reason
  FROM app_events e
  LEFT JOIN (SELECT user_id FROM users WHERE signup_at IS NOT NULL) u ON u.user_id = e.user_id
  CROSS JOIN w
)
SELECT * FROM j WHERE reason IS NOT NULL
"""
