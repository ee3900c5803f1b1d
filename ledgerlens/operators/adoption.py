"""How a new feature spreads: who could have used it by a day, and who had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.status import COMPLETED
from ledgerlens.operators import windows
from ledgerlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL, clean_users
from ledgerlens.sources.tables import materialize


def feature_adoption_curve(clean_txns: DataFrame, users: DataFrame) -> DataFrame:
    """``(date, country, users, adopters, adoption_rate)`` for every day of the month of the
    earliest trusted transaction and every country of a clean user, NULL too.

    ``users`` had signed up by that day, ``adopters`` had sent a completed transfer by then;
    earlier months count on the first day. The rate is NULL without users.

    Transactions are reduced to one row for each sender, and users to one for each country, day
    of signup and day of first transfer. The curve is summed over those few rows.
    """
    first = materialize(
        clean_txns.groupBy(F.col("sender_user_id").alias("user_id")).agg(
            F.min("created_at").alias("seen_at"), F.min(F.when(F.col("status") == COMPLETED, F.col("created_at"))).alias("sent_at")
        ),
        "first-transfers",
    )
    month = windows.infer_month_window(first, "seen_at")
    start, end = month.select("window_start").scalar(), month.select("window_end").scalar()
    day = lambda ts: F.when(F.to_date(ts) < start, start).otherwise(F.to_date(ts))
    people = (
        clean_users(users)
        .join(first, "user_id", "left")
        .select("country", day("signup_at").alias("signed_on"), day("sent_at").alias("sent_on"))
        .groupBy("country", "signed_on", "sent_on")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    # Each row counts at its day of signup and its day of first transfer; the month's days
    # follow, so that every country has a row for each.
    days = F.concat(F.array("signed_on", "sent_on"), F.sequence(start, F.date_sub(end, 1)))
    at = lambda place: F.sum(F.when(F.col("pos") == place, F.col("people")).otherwise(0))
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        people.select("country", "people", F.posexplode(days).alias("pos", "date"))
        .where(F.col("date") < end)
        .groupBy("date", "country")
        .agg(at(0).alias("users"), at(1).alias("adopters"))
        .select("date", "country", F.sum("users").over(so_far).alias("users"), F.sum("adopters").over(so_far).alias("adopters"))
        .withColumn("adoption_rate", F.try_divide("adopters", "users"))
    )


FEATURE_ADOPTION_CURVE_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
u AS (SELECT * FROM users WHERE signup_at IS NOT NULL),
w AS (SELECT CAST(date_trunc('month', min(created_at)) AS DATE) AS s FROM t),
days AS (SELECT CAST(unnest(generate_series(s, s + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date
         FROM w WHERE s IS NOT NULL),
f AS (SELECT sender_user_id, min(created_at) AS sent_at FROM t WHERE status = 'completed' GROUP BY 1),
p AS (SELECT u.country, CAST(u.signup_at AS DATE) AS signed_on, CAST(f.sent_at AS DATE) AS sent_on
      FROM u LEFT JOIN f ON f.sender_user_id = u.user_id),
c AS (SELECT d.date, p.country, count(*) FILTER (WHERE p.signed_on <= d.date) AS users,
             count(*) FILTER (WHERE p.sent_on <= d.date) AS adopters
      FROM days d CROSS JOIN p GROUP BY 1, 2)
SELECT date, country, CAST(users AS BIGINT) AS users, CAST(adopters AS BIGINT) AS adopters,
       CASE WHEN users > 0 THEN adopters / users END AS adoption_rate
FROM c
"""
