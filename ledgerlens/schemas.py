"""Table schemas of the payments data model.

Three typed tables hold the data as loaded; three raw tables hold a delivery exactly as
its CSV files give it, every field text. All fields are nullable on purpose: the engine's
job is to find and report missing values, not to reject them at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = "users"
TRANSACTIONS = "transactions"
APP_EVENTS = "app_events"
RESUMED_EVENTS = "resumed_events"
RAW_USERS = "raw_users"
RAW_TRANSACTIONS = "raw_transactions"
RAW_APP_EVENTS = "raw_app_events"

TYPED_TABLES = (USERS, TRANSACTIONS, APP_EVENTS)
RAW_TABLES = (RAW_USERS, RAW_TRANSACTIONS, RAW_APP_EVENTS)

AMOUNT_TYPE = T.DecimalType(18, 2)
# Sums of amounts widen by ten digits, as Spark's own sum of decimal(18,2) does.
SUM_TYPE = T.DecimalType(28, 2)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_at", T.TimestampNTZType()),
    ]
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("sender_user_id", T.LongType()),
        T.StructField("receiver_user_id", T.LongType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

APP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("button_id", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("ip", T.StringType()),
    ]
)

SCHEMAS = {
    USERS: USERS_SCHEMA,
    TRANSACTIONS: TRANSACTIONS_SCHEMA,
    APP_EVENTS: APP_EVENTS_SCHEMA,
    RESUMED_EVENTS: APP_EVENTS_SCHEMA,
}

# The typed table each raw delivery loads into.
RAW_TO_TYPED = {RAW_USERS: USERS, RAW_TRANSACTIONS: TRANSACTIONS, RAW_APP_EVENTS: APP_EVENTS}


def columns(table: str) -> list[str]:
    """Column names of a typed table, in schema order."""
    return SCHEMAS[table].fieldNames()


def text_schema(table: str, extra: tuple[str, ...] = ()) -> T.StructType:
    """The all-text schema of a raw delivery for ``table`` (plus any extra columns)."""
    names = columns(table) + list(extra)
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
