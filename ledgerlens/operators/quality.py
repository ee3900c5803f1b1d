"""Data-quality checks on the typed tables: missing values, repeated keys, orphans,
lifecycle violations and the fixed-order anomaly report.

Counting is done with conditional aggregates (``count_if``) so that one scan of a table
feeds all of its counters; Catalyst would otherwise keep one scan per report branch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_space
from ledgerlens.operators import windows
from ledgerlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL, PARTIES


def null_counts(df: DataFrame, cols, table: str | None = None) -> DataFrame:
    """``(table_name, column_name, null_count, row_count)`` for each of ``cols``.

    One aggregate over the table, then an unpivot of its single row.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols] + [F.count(F.lit(1)).alias("_rows")]
    wide = df.agg(*aggs)
    long = wide.unpivot("_rows", list(cols), "column_name", "null_count")
    return long.select(
        F.lit(table).cast("string").alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("_rows").cast("bigint").alias("row_count"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`null_counts` over every column of every table."""
    parts = [null_counts(df, df.columns, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, every row counted."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Each non-NULL ``key`` found on two or more rows, with ``rows``, its row count.

    A grouped count is combined map-side, so a key repeated on many rows costs one
    partial count per task, not a shuffle of its rows.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """One row over :func:`duplicate_keys`: ``distinct_ids``, ``rows_total`` and
    ``extra_rows`` (rows beyond the first per key); zeros when no key repeats."""
    return duplicate_keys(df, key).agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_total"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def with_party_signups(
    facts: DataFrame, parties=PARTIES, dim: DataFrame | None = None, key: str = "user_id", since: str = "signup_at"
) -> tuple[DataFrame, list[str]]:
    """``facts`` plus ``<role>_<since>`` for each party (``sender_signup_at`` for
    ``sender_user_id``), by one left join per party; NULL when the party is NULL or
    unknown. ``dim`` keys must be unique, or rows would multiply."""
    out = facts
    added = []
    for party in parties:
        role = party.removesuffix("_user_id")
        alias = f"{role}_{since}"
        side = dim.select(F.col(key).alias(f"_{role}_key"), F.col(since).alias(alias))
        out = out.join(side, out[party] == side[f"_{role}_key"], "left").drop(f"_{role}_key")
        added.append(alias)
    return out, added


def lifecycle_flag(ts: str, added: list[str]):
    """True when ``ts`` is known and some party's signup is unknown or later."""
    bad = reduce(lambda a, b: a | b, [F.col(a).isNull() | (F.col(a) > F.col(ts)) for a in added])
    return F.col(ts).isNotNull() & bad


def lifecycle_violations(
    facts: DataFrame,
    ts: str = "created_at",
    parties=PARTIES,
    dim: DataFrame | None = None,
    key: str = "user_id",
    since: str = "signup_at",
) -> DataFrame:
    """Rows with a non-NULL ``ts`` where some party is NULL, unknown, has a NULL
    ``since`` or joined after ``ts``; joining exactly at ``ts`` is valid. Adds each
    party's signup (see :func:`with_party_signups`)."""
    out, added = with_party_signups(facts, parties, dim, key, since)
    return out.where(lifecycle_flag(ts, added)).select(*facts.columns, *added)


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, key: str = "user_id") -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``key``.

    The distinct references are checked first (a map-side distinct, then an anti join
    of one row per reference), and the child rows are then picked by that usually small
    set of dangling ids, which adaptive execution broadcasts when its measured size
    allows: the child table is not shuffled to find a few orphans.
    """
    keys = parent.select(F.col(key).alias("_parent_key"))
    refs = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_ref")).distinct()
    dangling = refs.join(keys, refs["_ref"] == keys["_parent_key"], "left_anti")
    return child.join(dangling, child[fk] == dangling["_ref"], "left_semi")


def orphan_references(facts: DataFrame, roles: dict[str, str], parent: DataFrame, key: str = "user_id") -> DataFrame:
    """``(role, user_id, rows)``: each non-NULL reference in a role that matches no
    parent row, with the number of fact rows in which it plays that role.

    The role columns are unpivoted and counted per id first, so the anti join sees one
    row per distinct reference instead of one per fact row.
    """
    long = facts.unpivot([], list(roles.values()), "_col", "user_id").where(F.col("user_id").isNotNull())
    role_of = F.create_map(*[x for role, c in roles.items() for x in (F.lit(c), F.lit(role))])
    per_id = long.groupBy("_col", "user_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    orphans = orphan_rows(per_id, "user_id", parent, key)
    return orphans.select(role_of[F.col("_col")].alias("role"), "user_id", "rows")


def check_unique_key(df: DataFrame, key: str, strict: bool = False) -> DataFrame:
    """Repeated keys of ``df``; in strict mode, raise if any key repeats."""
    dups = duplicate_keys(df, key)
    if strict and not dups.isEmpty():
        raise KeyViolationError(f"key {key} is repeated: {dups.limit(5).collect()}")
    return dups


class KeyViolationError(ValueError):
    """A strict key check found repeated keys or dangling references."""


def check_foreign_key(
    child: DataFrame, roles: dict[str, str], parent: DataFrame, key: str = "user_id", strict: bool = False
) -> DataFrame:
    """References of ``child`` (role name to column) that match no ``parent`` key;
    NULL passes. In strict mode, raise if any reference dangles."""
    orphans = orphan_references(child, roles, parent, key)
    if strict and not orphans.isEmpty():
        raise KeyViolationError(f"dangling references: {orphans.limit(5).collect()}")
    return orphans


# Anomaly names of the report, in report order.
ANOMALIES = (
    "users_missing_email",
    "users_missing_signup_at",
    "transactions_before_signup_or_unknown_signup",
    "transactions_duplicate_transaction_id",
    "transactions_missing_amount",
    "app_events_orphan_user_id",
    "app_events_missing_event_type",
    "app_events_out_of_intended_month_window",
)


def _anomaly_counts(users: DataFrame, txns: DataFrame, events: DataFrame, window: DataFrame) -> dict:
    """The one-row aggregates behind the report and the audit."""
    user_counts = users.agg(
        F.count_if(F.col("email").isNull()).alias("missing_email"),
        F.count_if(F.col("signup_at").isNull()).alias("missing_signup"),
    )
    # One pass over transactions joined to both parties' signups feeds two counters.
    with_signups, added = with_party_signups(txns, dim=users)
    tx_counts = with_signups.agg(
        F.count_if(F.col("amount").isNull()).alias("missing_amount"),
        F.count_if(lifecycle_flag("created_at", added)).alias("n"),
    )
    dups = duplicate_summary(txns, "transaction_id")
    # Events are counted per user first (combined map-side), so the join to users
    # carries one row per distinct user, not one per event.
    start, end = windows.bounds(window)
    ts = F.col("event_ts")
    per_user = (
        events.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("event_type").isNull()).alias("_missing_type"),
            F.count_if(ts.isNotNull() & ((ts < start) | (ts >= end))).alias("_outside"),
        )
    )
    known = users.select(F.col("user_id").alias("_k"), F.lit(True).alias("_known"))
    ev = per_user.join(known, per_user["user_id"] == known["_k"], "left")
    ev_counts = ev.agg(
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).alias("orphans"),
        F.coalesce(F.sum("_missing_type"), F.lit(0)).alias("missing_type"),
        F.coalesce(F.sum("_outside"), F.lit(0)).alias("out_of_window"),
    )
    return dict(users=user_counts, txns=tx_counts, dups=dups, events=ev_counts)


def one_row(spark: SparkSession, *aggregates: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates side by side in one row.

    Each column is a scalar subquery; Spark merges those of the same aggregate, so each
    table is aggregated once and nothing is joined.
    """
    return spark.range(1).select(*[df.select(c).scalar().alias(c) for df in aggregates for c in df.columns])


def _one_row(c: dict) -> DataFrame:
    """All counters of :func:`_anomaly_counts` in one row."""
    return one_row(c["users"].sparkSession, c["users"], c["txns"], c["dups"], c["events"])


def anomaly_report(users: DataFrame, txns: DataFrame, events: DataFrame) -> DataFrame:
    """Eight rows ``(anomaly, bad_rows, distinct_ids)`` in the fixed order of
    :data:`ANOMALIES`, zeros included. The window is the month of the earliest
    transaction. Rows overlap: one row can break several rules.
    """
    window = windows.infer_month_window(txns, "created_at")
    wide = _one_row(_anomaly_counts(users, txns, events, window))
    values = ["missing_email", "missing_signup", "n", "rows_total", "missing_amount", "orphans", "missing_type", "out_of_window"]
    named = wide.select(
        *[F.col(v).cast("bigint").alias(a) for v, a in zip(values, ANOMALIES)],
        F.col("distinct_ids").cast("bigint").alias("_ids"),
    )
    order = F.create_map(*[x for i, a in enumerate(ANOMALIES) for x in (F.lit(a), F.lit(i))])
    long = named.unpivot("_ids", list(ANOMALIES), "anomaly", "bad_rows")
    return (
        long.withColumn("_ord", order[F.col("anomaly")])
        .orderBy("_ord")
        .select(
            "anomaly",
            "bad_rows",
            F.when(F.col("anomaly") == ANOMALIES[3], F.col("_ids")).alias("distinct_ids"),
        )
    )


# Counter names of the audit, in output order.
AUDIT_COUNTERS = (
    "users_missing_email",
    "users_missing_signup_at",
    "transactions_missing_amount",
    "transactions_before_signup_or_unknown_signup",
    "transactions_duplicate_distinct_ids",
    "transactions_duplicate_rows_total",
    "transactions_duplicate_extra_rows",
    "events_missing_event_type",
    "events_orphan_user_id",
    "events_out_of_window",
)


def audit_counts(users: DataFrame, txns: DataFrame, events: DataFrame, window: DataFrame) -> DataFrame:
    """The ten audit counters as ``(counter, value)`` for an explicit window."""
    wide = _one_row(_anomaly_counts(users, txns, events, window))
    source = {
        "users_missing_email": "missing_email",
        "users_missing_signup_at": "missing_signup",
        "transactions_missing_amount": "missing_amount",
        "transactions_before_signup_or_unknown_signup": "n",
        "transactions_duplicate_distinct_ids": "distinct_ids",
        "transactions_duplicate_rows_total": "rows_total",
        "transactions_duplicate_extra_rows": "extra_rows",
        "events_missing_event_type": "missing_type",
        "events_orphan_user_id": "orphans",
        "events_out_of_window": "out_of_window",
    }
    named = wide.select(*[F.col(source[c]).cast("bigint").alias(c) for c in AUDIT_COUNTERS])
    return named.unpivot([], list(AUDIT_COUNTERS), "counter", "value")


# Coded columns and the letter case of their canonical spelling.
CODE_COLUMNS = {
    ("users", "country"): "upper",
    ("transactions", "currency"): "upper",
    ("transactions", "status"): "lower",
    ("app_events", "event_type"): "lower",
    ("app_events", "device"): "lower",
}


def nonstandard_code_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Coded values not in their canonical spelling (surrounding white space or the
    wrong letter case, such as ``'btc'`` or ``'Completed '``), with the canonical form
    and the rows holding each. Trusted rules match codes exactly, so these rows fall
    into groups of their own or rank as unknown statuses."""
    parts = []
    for (table, column), case in CODE_COLUMNS.items():
        fold = F.upper if case == "upper" else F.lower
        canonical = fold(strip_space(F.col(column)))
        parts.append(
            tables[table]
            .where(F.col(column).isNotNull() & (F.col(column) != canonical))
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                fold(strip_space(F.col("raw_value"))).alias("canonical_value"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def email_key(c: str = "email"):
    """An email folded for comparison: trimmed, lower case, and without a ``+tag`` in
    the local part (``Ana+promo@x.test`` and ``ana@x.test`` are one mailbox)."""
    return F.regexp_replace(F.lower(strip_space(F.col(c))), r"\+[^@]*@", "@")


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Mailboxes shared by several users: ``(email_key, users, rows)`` for each folded
    email held by two or more distinct user ids. Counted, not listed: a mailbox used
    by very many accounts costs one partial count per task."""
    return (
        users.where(F.col("email").isNotNull())
        .groupBy(email_key().alias("email_key"))
        .agg(
            F.count_distinct("user_id").cast("bigint").alias("users"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
        .where(F.col("users") > 1)
    )


def suspicious_transfers(clean_txns: DataFrame) -> DataFrame:
    """Trusted transfers kept on purpose that deserve a look: transfers to oneself and
    zero or negative amounts, with a flag for each."""
    self_transfer = F.col("sender_user_id") == F.col("receiver_user_id")
    non_positive = F.col("amount") <= 0
    return (
        clean_txns.withColumn("self_transfer", self_transfer)
        .withColumn("non_positive_amount", non_positive)
        .where(F.col("self_transfer") | F.col("non_positive_amount"))
    )


_WINDOW_CTE = """w AS (
  SELECT CAST(date_trunc('month', min(created_at)) AS TIMESTAMP) AS s,
         CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS TIMESTAMP) AS e
  FROM transactions
)"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows FROM transactions
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

DUPLICATE_TRANSACTION_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows_total,
       CAST(coalesce(sum(rows - 1), 0) AS BIGINT) AS extra_rows
FROM ({DUPLICATE_TRANSACTION_IDS_SQL})
"""

LIFECYCLE_VIOLATIONS_SQL = """
SELECT t.*, s.signup_at AS sender_signup_at, r.signup_at AS receiver_signup_at
FROM transactions t
LEFT JOIN users s ON s.user_id = t.sender_user_id
LEFT JOIN users r ON r.user_id = t.receiver_user_id
WHERE t.created_at IS NOT NULL
  AND (s.signup_at IS NULL OR s.signup_at > t.created_at
       OR r.signup_at IS NULL OR r.signup_at > t.created_at)
"""

ORPHAN_APP_EVENTS_SQL = """
SELECT event_id, user_id, event_ts FROM app_events e
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.user_id)
"""

OUT_OF_WINDOW_APP_EVENTS_SQL = f"""
WITH {_WINDOW_CTE}
SELECT event_id, user_id, event_ts, CASE WHEN event_ts < w.s THEN 'before' ELSE 'after' END AS side
FROM app_events, w
WHERE event_ts < w.s OR event_ts >= w.e
"""

ORPHAN_TRANSACTION_PARTIES_SQL = """
WITH refs AS (
  SELECT 'sender' AS role, sender_user_id AS user_id FROM transactions WHERE sender_user_id IS NOT NULL
  UNION ALL
  SELECT 'receiver', receiver_user_id FROM transactions WHERE receiver_user_id IS NOT NULL
)
SELECT role, user_id, CAST(count(*) AS BIGINT) AS rows FROM refs
WHERE user_id NOT IN (SELECT user_id FROM users)
GROUP BY role, user_id
"""

NULL_PROFILE_SQL = """
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count, CAST(row_count AS BIGINT) AS row_count
FROM (
  SELECT 'users' AS table_name, unnest(['user_id','first_name','last_name','email','country','signup_at']) AS column_name,
         unnest([count(*) - count(user_id), count(*) - count(first_name), count(*) - count(last_name),
                 count(*) - count(email), count(*) - count(country), count(*) - count(signup_at)]) AS null_count,
         count(*) AS row_count
  FROM users
  UNION ALL
  SELECT 'transactions', unnest(['transaction_id','sender_user_id','receiver_user_id','amount','currency','status','created_at']),
         unnest([count(*) - count(transaction_id), count(*) - count(sender_user_id), count(*) - count(receiver_user_id),
                 count(*) - count(amount), count(*) - count(currency), count(*) - count(status), count(*) - count(created_at)]),
         count(*)
  FROM transactions
  UNION ALL
  SELECT 'app_events', unnest(['event_id','user_id','event_type','event_ts','session_id','page','button_id','device','os','ip']),
         unnest([count(*) - count(event_id), count(*) - count(user_id), count(*) - count(event_type), count(*) - count(event_ts),
                 count(*) - count(session_id), count(*) - count(page), count(*) - count(button_id), count(*) - count(device),
                 count(*) - count(os), count(*) - count(ip)]),
         count(*)
  FROM app_events
)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM transactions
UNION ALL SELECT 'app_events', CAST(count(*) AS BIGINT) FROM app_events
UNION ALL SELECT 'raw_users', CAST(count(*) AS BIGINT) FROM raw_users
UNION ALL SELECT 'raw_transactions', CAST(count(*) AS BIGINT) FROM raw_transactions
UNION ALL SELECT 'raw_app_events', CAST(count(*) AS BIGINT) FROM raw_app_events
"""


def anomaly_counts_sql(window_cte: str) -> str:
    """The report's eight counts as SQL text, given a CTE named ``w`` with bounds s, e."""
    return f"""
WITH {window_cte},
dup AS ({DUPLICATE_TRANSACTION_IDS_SQL}),
c AS (
  SELECT
    (SELECT count(*) FROM users WHERE email IS NULL) AS missing_email,
    (SELECT count(*) FROM users WHERE signup_at IS NULL) AS missing_signup,
    (SELECT count(*) FROM ({LIFECYCLE_VIOLATIONS_SQL})) AS lifecycle,
    (SELECT coalesce(sum(rows), 0) FROM dup) AS dup_rows,
    (SELECT count(*) FROM dup) AS dup_ids,
    (SELECT coalesce(sum(rows - 1), 0) FROM dup) AS dup_extra,
    (SELECT count(*) FROM transactions WHERE amount IS NULL) AS missing_amount,
    (SELECT count(*) FROM ({ORPHAN_APP_EVENTS_SQL})) AS orphans,
    (SELECT count(*) FROM app_events WHERE event_type IS NULL) AS missing_type,
    (SELECT count(*) FROM app_events, w WHERE event_ts < w.s OR event_ts >= w.e) AS out_of_window
)"""


ANOMALY_REPORT_SQL = (
    anomaly_counts_sql(_WINDOW_CTE)
    + """
SELECT anomaly, CAST(bad_rows AS BIGINT) AS bad_rows, CAST(distinct_ids AS BIGINT) AS distinct_ids FROM (
  SELECT 0 AS ord, 'users_missing_email' AS anomaly, missing_email AS bad_rows, NULL AS distinct_ids FROM c
  UNION ALL SELECT 1, 'users_missing_signup_at', missing_signup, NULL FROM c
  UNION ALL SELECT 2, 'transactions_before_signup_or_unknown_signup', lifecycle, NULL FROM c
  UNION ALL SELECT 3, 'transactions_duplicate_transaction_id', dup_rows, dup_ids FROM c
  UNION ALL SELECT 4, 'transactions_missing_amount', missing_amount, NULL FROM c
  UNION ALL SELECT 5, 'app_events_orphan_user_id', orphans, NULL FROM c
  UNION ALL SELECT 6, 'app_events_missing_event_type', missing_type, NULL FROM c
  UNION ALL SELECT 7, 'app_events_out_of_intended_month_window', out_of_window, NULL FROM c
) ORDER BY ord
"""
)


def anomaly_audit_sql(month: str = "2026-01") -> str:
    """The audit's ten counters as SQL text for an explicit month."""
    start = windows.parse_month(month)
    cte = f"""w AS (SELECT TIMESTAMP '{start} 00:00:00' AS s,
                    TIMESTAMP '{start} 00:00:00' + INTERVAL 1 MONTH AS e)"""
    return (
        anomaly_counts_sql(cte)
        + """
SELECT counter, CAST(value AS BIGINT) AS value FROM (
  SELECT 'users_missing_email' AS counter, missing_email AS value FROM c
  UNION ALL SELECT 'users_missing_signup_at', missing_signup FROM c
  UNION ALL SELECT 'transactions_missing_amount', missing_amount FROM c
  UNION ALL SELECT 'transactions_before_signup_or_unknown_signup', lifecycle FROM c
  UNION ALL SELECT 'transactions_duplicate_distinct_ids', dup_ids FROM c
  UNION ALL SELECT 'transactions_duplicate_rows_total', dup_rows FROM c
  UNION ALL SELECT 'transactions_duplicate_extra_rows', dup_extra FROM c
  UNION ALL SELECT 'events_missing_event_type', missing_type FROM c
  UNION ALL SELECT 'events_orphan_user_id', orphans FROM c
  UNION ALL SELECT 'events_out_of_window', out_of_window FROM c
)
"""
    )


ANOMALY_AUDIT_SQL = anomaly_audit_sql("2026-01")


def _code_sql() -> str:
    ws = "'^[\\s\\v\\p{Z}\\x{0085}]+|[\\s\\v\\p{Z}\\x{0085}]+$'"
    parts = []
    for (table, column), case in CODE_COLUMNS.items():
        canon = f"{case}(regexp_replace({column}, {ws}, '', 'g'))"
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, "
            f"{canon} AS canonical_value, CAST(count(*) AS BIGINT) AS rows FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} <> {canon} GROUP BY {column}"
        )
    return "\nUNION ALL ".join(parts)


NONSTANDARD_CODE_VALUES_SQL = _code_sql()


def _suspicious_sql() -> str:
    return f"""
SELECT *, sender_user_id = receiver_user_id AS self_transfer, amount <= 0 AS non_positive_amount
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE sender_user_id = receiver_user_id OR amount <= 0
"""


SUSPICIOUS_TRANSFERS_SQL = _suspicious_sql()

DUPLICATE_USER_EMAILS_SQL = """
SELECT regexp_replace(lower(regexp_replace(email, '^[\\s\\v\\p{Z}\\x{0085}]+|[\\s\\v\\p{Z}\\x{0085}]+$', '', 'g')),
                      '\\+[^@]*@', '@') AS email_key,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS rows
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) > 1
"""
