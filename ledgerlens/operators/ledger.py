"""Account statements: what went out of and into every account, and its balance after it.

A running sum over a whole account would bring all rows of a busy account into one task. Here
the sum runs within one hour of an account at a time, and starts from what the earlier hours of
that account add up to, of which there is one row for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from ledgerlens.operators.metrics import completed
from ledgerlens.sources.tables import materialize

ACCOUNT = ["user_id", "currency"]


def account_ledger(clean_txns: DataFrame) -> DataFrame:
    """Two rows for each completed transfer, ``out`` of the sender's account with a negative
    amount and ``in`` to the receiver's, each with the ``balance`` of that user and currency.

    Rows of an account are ordered by ``created_at``, ``transaction_id`` and ``out`` before
    ``in``. Currencies are kept apart as stored, NULL too. A transfer to oneself gives both rows
    to one user. The completed transfers are stored once, as they are read twice.
    """
    transfers = materialize(completed(clean_txns).drop("status"), "completed-transfers")
    side = lambda direction, user, amount: F.struct(
        F.col(user).alias("user_id"), F.lit(direction).alias("direction"), amount.cast(schemas.AMOUNT_TYPE).alias("amount")
    )
    sides = F.array(side("out", "sender_user_id", -F.col("amount")), side("in", "receiver_user_id", F.col("amount")))
    entries = transfers.select("currency", "created_at", "transaction_id", F.inline(sides)).withColumn(
        "hour", F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("created_at"))
    )
    earlier = Window.partitionBy(*ACCOUNT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        entries.groupBy(*ACCOUNT, "hour")
        .agg(F.sum("amount").alias("total"))
        .select(*ACCOUNT, "hour", F.sum("total").over(earlier).alias("opening"))
        .where(F.col("opening").isNotNull())
    )
    # An hour's opening balance has no time, so it comes before the rows of its hour.
    in_order = Window.partitionBy(*ACCOUNT, "hour").orderBy("created_at", "transaction_id", F.desc("direction"))
    so_far = F.sum(F.coalesce("opening", "amount")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        entries.unionByName(opening, allowMissingColumns=True)
        .select(*ACCOUNT, "created_at", "transaction_id", "direction", "amount", so_far.cast(schemas.SUM_TYPE).alias("balance"))
        .where(F.col("direction").isNotNull())
    )


ACCOUNT_LEDGER_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE status = 'completed'),
e AS (
  SELECT sender_user_id AS user_id, currency, created_at, transaction_id, 'out' AS direction, -amount AS amount FROM t
  UNION ALL
  SELECT receiver_user_id, currency, created_at, transaction_id, 'in', amount FROM t
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY user_id, currency ORDER BY created_at, transaction_id, direction DESC
                                 ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS balance
FROM e
"""
