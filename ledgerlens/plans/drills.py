"""Fault drills and seeded samples over the tables of a folder.

Injectors work on copies of the clean tables, which are written once to a private run
folder first: each injector reads its input several times, and the copy makes those
reads cheap and identical. The stored tables are never changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.random import uniform_sql
from ledgerlens.operators import cleaning, faults, quality, sampling, windows
from ledgerlens.sources import snapshots
from ledgerlens.sources.tables import default_output, materialize, materialize_all, read_table, read_tables

DEFAULT_SEED = 42
DEFAULT_MONTH = "2026-01"

# Default fault rates of the drill, as shares of the table each fault is injected into.
FAULT_RATES = {
    "users_missing_email": 0.01,
    "users_missing_signup_at": 0.01,
    "transactions_before_signup_or_unknown_signup": 0.02,
    "transactions_duplicate_rows": 0.01,
    "transactions_missing_amount": 0.01,
    "events_orphan_user_id": 0.01,
    "events_missing_event_type": 0.005,
    "events_out_of_window": 0.01,
}

# The table each fault class is a share of.
FAULT_TABLES = {
    "users_missing_email": schemas.USERS,
    "users_missing_signup_at": schemas.USERS,
    "transactions_before_signup_or_unknown_signup": schemas.TRANSACTIONS,
    "transactions_duplicate_rows": schemas.TRANSACTIONS,
    "transactions_missing_amount": schemas.TRANSACTIONS,
    "events_orphan_user_id": schemas.APP_EVENTS,
    "events_missing_event_type": schemas.APP_EVENTS,
    "events_out_of_window": schemas.APP_EVENTS,
}


def _clean_copies(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Written copies of the named clean tables; no other table is copied."""
    t = read_tables(spark, data_dir)
    users, txns, events = t[schemas.USERS], t[schemas.TRANSACTIONS], t[schemas.APP_EVENTS]
    clean = {
        schemas.TRANSACTIONS: cleaning.clean_transactions(txns, users),
        schemas.APP_EVENTS: cleaning.clean_app_events(events, users, txns),
    }
    return list(materialize_all({f"clean-{name}": clean[name] for name in names}).values())


# Samples


def sample_exact(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    users = read_table(spark, data_dir, schemas.USERS).select("user_id")
    return faults.sample_exact(users, "user_id", rate, seed).select("user_id", "selected")


def sample_senders_weighted(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    users = cleaning.clean_users(read_table(spark, data_dir, schemas.USERS))
    weight = sampling.lookup(sampling.SENDER_WEIGHTS, "country", sampling.DEFAULT_SENDER_WEIGHT)
    return sampling.sample_weighted(users, "user_id", weight, n, seed)


def flag_adopters_by_country(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    users = cleaning.clean_users(read_table(spark, data_dir, schemas.USERS))
    return sampling.flag_by_stratum(
        users, "user_id", "country", sampling.ADOPTION_RATES, sampling.DEFAULT_ADOPTION, seed, name="adopter"
    ).select("user_id", "country", "adopter")


def assign_weighted_labels(
    spark: SparkSession, data_dir: str, weights: dict | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    users = read_table(spark, data_dir, schemas.USERS)
    txns = read_table(spark, data_dir, schemas.TRANSACTIONS)
    clean = cleaning.clean_transactions(txns, users)
    return sampling.assign_category(clean, "transaction_id", weights or sampling.CURRENCY_WEIGHTS, seed).select(
        "transaction_id", "label"
    )


def pair_with_peer(spark: SparkSession, data_dir: str, p_same: float = 0.65, seed: int = DEFAULT_SEED) -> DataFrame:
    users = cleaning.clean_users(read_table(spark, data_dir, schemas.USERS))
    return sampling.pair_with_peer(users, "user_id", "country", p_same, seed)


# Injectors


def inject_null_emails(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    users = read_table(spark, data_dir, schemas.USERS)
    return faults.inject_nulls_at_rate(users, "user_id", "email", rate, seed)


def inject_missing_amounts(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    [txns] = _clean_copies(spark, data_dir, schemas.TRANSACTIONS)
    return faults.inject_nulls_exact(txns, "transaction_id", "amount", rate, seed)


def inject_missing_event_types(spark: SparkSession, data_dir: str, rate: float = 0.005, seed: int = DEFAULT_SEED) -> DataFrame:
    [events] = _clean_copies(spark, data_dir, schemas.APP_EVENTS)
    return faults.inject_nulls_exact(events, "event_id", "event_type", rate, seed)


def inject_duplicate_ids(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    [txns] = _clean_copies(spark, data_dir, schemas.TRANSACTIONS)
    return faults.inject_duplicate_ids(txns, "transaction_id", ["created_at", "transaction_id"], rate, seed)


def inject_backdated(
    spark: SparkSession, data_dir: str, rate: float = 0.02, seed: int = DEFAULT_SEED, month: str = DEFAULT_MONTH
) -> DataFrame:
    users = read_table(spark, data_dir, schemas.USERS)
    [txns] = _clean_copies(spark, data_dir, schemas.TRANSACTIONS)
    return faults.inject_backdated(
        txns, "transaction_id", "created_at", cleaning.PARTIES, users, windows.month_window(spark, month), rate, seed
    )


def inject_orphans(spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    users = read_table(spark, data_dir, schemas.USERS)
    [events] = _clean_copies(spark, data_dir, schemas.APP_EVENTS)
    return faults.inject_orphans(events, "event_id", "user_id", users, "user_id", rate, seed)


def inject_out_of_window(
    spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = DEFAULT_SEED, month: str = DEFAULT_MONTH
) -> DataFrame:
    [events] = _clean_copies(spark, data_dir, schemas.APP_EVENTS)
    return faults.inject_out_of_window(events, "event_id", "event_ts", windows.month_window(spark, month), rate, seed)


# Drills


def fault_injection_drill(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    month: str = DEFAULT_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Inject the default faults into copies of the clean tables, audit the copies for
    ``month``, and return ``(fault, injected, detected)`` per fault.

    The corrupted copies are published under ``out_dir`` for inspection. ``injected`` is
    the number of rows each injector changed by rule (0 for backdating when no user
    signed up late enough to be eligible).
    """
    out_dir = out_dir or default_output(spark, data_dir, "fault_drill")
    users = read_table(spark, data_dir, schemas.USERS)
    txns, events = _clean_copies(spark, data_dir, schemas.TRANSACTIONS, schemas.APP_EVENTS)
    window = windows.month_window(spark, month)
    r = FAULT_RATES
    bad_txns = faults.inject_backdated(
        txns, "transaction_id", "created_at", cleaning.PARTIES, users, window,
        r["transactions_before_signup_or_unknown_signup"], seed,
    )
    bad_txns = faults.inject_nulls_exact(bad_txns, "transaction_id", "amount", r["transactions_missing_amount"], seed)
    # The duplicate-id injector numbers its input with a sort that is written once, so
    # the chain above is computed once more, not once per read.
    bad_txns = faults.inject_duplicate_ids(
        bad_txns, "transaction_id", ["created_at", "transaction_id"], r["transactions_duplicate_rows"], seed
    )
    bad_events = faults.inject_orphans(events, "event_id", "user_id", users, "user_id", r["events_orphan_user_id"], seed)
    bad_events = faults.inject_nulls_exact(bad_events, "event_id", "event_type", r["events_missing_event_type"], seed)
    bad_events = faults.inject_out_of_window(
        materialize(bad_events, "drill-app-events"), "event_id", "event_ts", window, r["events_out_of_window"], seed
    )
    version = snapshots.publish(spark, out_dir, {"transactions": bad_txns, "app_events": bad_events})
    bad_txns = snapshots.read_published(spark, out_dir, "transactions", version)
    bad_events = snapshots.read_published(spark, out_dir, "app_events", version)
    audit = quality.audit_counts(users, bad_txns, bad_events, window)

    n_tx = txns.select(F.count(F.lit(1))).scalar()
    n_ev = events.select(F.count(F.lit(1))).scalar()
    start, _ = windows.bounds(window)
    eligible = users.where(F.col("signup_at") > F.timestamp_add("DAY", F.lit(3), start)).select(F.count(F.lit(1))).scalar()
    dup_rate = r["transactions_duplicate_rows"]
    dup_k = F.when(
        n_tx > 2, F.least(n_tx - 1, F.greatest(F.lit(1), F.floor(n_tx * F.lit(dup_rate)).cast("bigint")))
    ).otherwise(F.lit(0))
    injected = [
        ("transactions_before_signup_or_unknown_signup",
         F.when(eligible > 0, faults.exact_count(r["transactions_before_signup_or_unknown_signup"])(n_tx)).otherwise(F.lit(0))),
        ("transactions_missing_amount", faults.exact_count(r["transactions_missing_amount"])(n_tx)),
        ("transactions_duplicate_extra_rows", dup_k),
        ("events_orphan_user_id", faults.exact_count(r["events_orphan_user_id"])(n_ev)),
        ("events_missing_event_type", faults.exact_count(r["events_missing_event_type"])(n_ev)),
        ("events_out_of_window", faults.exact_count(r["events_out_of_window"])(n_ev)),
    ]
    inj = reduce(
        DataFrame.unionByName,
        [spark.range(1).select(F.lit(name).alias("fault"), k.cast("bigint").alias("injected")) for name, k in injected],
    )
    detected = audit.select(F.col("counter").alias("fault"), F.col("value").alias("detected"))
    return inj.join(detected, "fault").select("fault", "injected", "detected")


def fault_targets_vs_observed(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The intended count of each fault class, ``max(1, floor(rows * rate))``, beside
    the count the audit observes for ``month``. No verdict is given."""
    t = read_tables(spark, data_dir)
    audit = quality.audit_counts(t[schemas.USERS], t[schemas.TRANSACTIONS], t[schemas.APP_EVENTS], windows.month_window(spark, month))
    counts = {name: df.select(F.count(F.lit(1))).scalar() for name, df in t.items()}
    wide = audit.groupBy().pivot("counter", list(quality.AUDIT_COUNTERS)).agg(F.first("value"))

    def counter(name: str):
        return wide.select(name).scalar()

    parts = []
    for fault, rate in FAULT_RATES.items():
        is_dup = fault == "transactions_duplicate_rows"
        observed = counter("transactions_duplicate_extra_rows" if is_dup else fault)
        target = F.greatest(F.lit(1), F.floor(counts[FAULT_TABLES[fault]] * F.lit(rate)).cast("bigint"))
        extra = (
            [counter("transactions_duplicate_rows_total"), counter("transactions_duplicate_distinct_ids")]
            if is_dup
            else [F.lit(None), F.lit(None)]
        )
        parts.append(
            spark.range(1).select(
                F.lit(fault).alias("fault"),
                target.cast("bigint").alias("target"),
                observed.cast("bigint").alias("observed"),
                extra[0].cast("bigint").alias("duplicate_rows_total"),
                extra[1].cast("bigint").alias("duplicate_distinct_ids"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# The seeded jobs above with their default parameters, as DuckDB SQL over the same
# tables. Draws use the same hash, so the rows match exactly.
def _u(salt: str, key: str, seed: int = DEFAULT_SEED) -> str:
    return uniform_sql(seed, salt, key)


def _exact_sql(src: str, key: str, rate: float, salt: str) -> str:
    """``src`` plus ``_hit``: the k = min(n, max(1, floor(n * rate))) smallest draws."""
    return f"""(SELECT s.*, row_number() OVER (ORDER BY {_u(salt, 's.' + key)}, s.{key})
        <= (SELECT least(count(*), greatest(1, CAST(floor(count(*) * {float(rate)}) AS BIGINT))) FROM {src}) AS _hit
      FROM {src} s)"""


_U_COLS = "user_id, first_name, last_name, email, country, signup_at"
_T_COLS = "transaction_id, sender_user_id, receiver_user_id, amount, currency, status, created_at"
_E_COLS = "event_id, user_id, event_type, event_ts, session_id, page, button_id, device, os, ip"

SAMPLE_EXACT_SQL = f"SELECT user_id, _hit AS selected FROM {_exact_sql('users', 'user_id', 0.01, 'sample')}"

INJECT_NULL_EMAILS_SQL = f"""
SELECT user_id, first_name, last_name,
       CASE WHEN {_u('null-rate:email', 'user_id')} >= 0.01 THEN email END AS email, country, signup_at
FROM users
"""

INJECT_MISSING_AMOUNTS_SQL = f"""
WITH clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL})
SELECT transaction_id, sender_user_id, receiver_user_id, CASE WHEN NOT _hit THEN amount END AS amount,
       currency, status, created_at
FROM {_exact_sql('clean', 'transaction_id', 0.01, 'null-exact:amount')}
"""

INJECT_MISSING_EVENT_TYPES_SQL = f"""
WITH clean AS ({cleaning.CLEAN_APP_EVENTS_SQL})
SELECT event_id, user_id, CASE WHEN NOT _hit THEN event_type END AS event_type, event_ts, session_id,
       page, button_id, device, os, ip
FROM {_exact_sql('clean', 'event_id', 0.005, 'null-exact:event_type')}
"""

INJECT_ORPHANS_SQL = f"""
WITH clean AS ({cleaning.CLEAN_APP_EVENTS_SQL})
SELECT event_id,
       CASE WHEN _hit THEN (SELECT max(user_id) FROM users) + 1
            + CAST(floor({_u('orphan-offset', 'event_id')} * 50) AS BIGINT) ELSE user_id END AS user_id,
       event_type, event_ts, session_id, page, button_id, device, os, ip
FROM {_exact_sql('clean', 'event_id', 0.01, 'orphan')}
"""

INJECT_OUT_OF_WINDOW_SQL = f"""
WITH clean AS ({cleaning.CLEAN_APP_EVENTS_SQL})
SELECT event_id, user_id, event_type,
       CASE WHEN NOT _hit THEN event_ts
            WHEN {_u('drift-side', 'event_id')} < 0.5
              THEN TIMESTAMP '2026-01-01 00:00:00'
                   + to_seconds(CAST(floor({_u('drift-offset', 'event_id')} * 432000) AS BIGINT) - 432000)
            ELSE TIMESTAMP '2026-02-01 00:00:00'
                   + to_seconds(CAST(floor({_u('drift-offset', 'event_id')} * 432000) AS BIGINT))
       END AS event_ts,
       session_id, page, button_id, device, os, ip
FROM {_exact_sql('clean', 'event_id', 0.01, 'drift')}
"""

_ADOPTION_CASE = " ".join(f"WHEN '{c}' THEN {p}" for c, p in sampling.ADOPTION_RATES.items())

FLAG_ADOPTERS_BY_COUNTRY_SQL = f"""
SELECT user_id, country,
       {_u('flag', 'user_id')} < (CASE country {_ADOPTION_CASE} ELSE {sampling.DEFAULT_ADOPTION} END) AS adopter
FROM users WHERE signup_at IS NOT NULL
"""


def _label_case(weights: dict, u: str) -> str:
    total = float(sum(weights.values()))
    items = [(k, float(v)) for k, v in weights.items() if v > 0]
    cum, parts = 0.0, []
    for i, (label, w) in enumerate(items):
        cum += w
        parts.append(f"WHEN {u} * {total!r} < {cum!r} THEN '{label}'" if i < len(items) - 1 else f"ELSE '{label}'")
    return "CASE " + " ".join(parts) + " END"


ASSIGN_WEIGHTED_LABELS_SQL = f"""
WITH clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL})
SELECT transaction_id, {_label_case(sampling.CURRENCY_WEIGHTS, _u('label', 'transaction_id'))} AS label FROM clean
"""

INJECT_DUPLICATE_IDS_SQL = f"""
WITH clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL}),
numbered AS (SELECT *, row_number() OVER (ORDER BY created_at, transaction_id) AS _ord FROM clean),
later AS (SELECT * FROM numbered WHERE _ord > 1),
k AS (SELECT CASE WHEN count(*) + 1 > 2
                  THEN least(count(*), greatest(1, CAST(floor((count(*) + 1) * 0.01) AS BIGINT))) ELSE 0 END AS k
      FROM later),
marked AS (
  SELECT l.*, row_number() OVER (ORDER BY {_u('duplicate', 'l.transaction_id')}, l.transaction_id) <= (SELECT k FROM k) AS _hit
  FROM later l
)
SELECT {_T_COLS} FROM numbered WHERE _ord = 1
UNION ALL
SELECT CASE WHEN m._hit THEN s.transaction_id ELSE m.transaction_id END AS transaction_id,
       m.sender_user_id, m.receiver_user_id, m.amount, m.currency, m.status, m.created_at
FROM marked m
LEFT JOIN numbered s
  ON m._hit AND s._ord = CAST(floor({_u('duplicate-source', 'm.transaction_id')} * (m._ord - 1)) AS BIGINT) + 1
"""

INJECT_BACKDATED_SQL = f"""
WITH clean AS ({cleaning.CLEAN_TRANSACTIONS_SQL}),
eligible AS (
  SELECT user_id AS _cand, signup_at AS _since, row_number() OVER (ORDER BY user_id) AS _idx
  FROM users WHERE signup_at > TIMESTAMP '2026-01-01 00:00:00' + INTERVAL 3 DAY
),
m AS (SELECT count(*) AS m FROM eligible),
marked AS (SELECT * FROM {_exact_sql('clean', 'transaction_id', 0.02, 'backdate')}),
chosen AS (
  SELECT c.*, e._cand, e._since
  FROM marked c, m
  LEFT JOIN eligible e
    ON e._idx = CAST(floor({_u('backdate-user', 'c.transaction_id')} * m.m) AS BIGINT) + 1
  WHERE c._hit AND m.m > 0
)
SELECT {_T_COLS} FROM marked, m WHERE NOT (_hit AND m.m > 0)
UNION ALL
SELECT transaction_id,
       CASE WHEN {_u('backdate-side', 'transaction_id')} < 0.5 THEN _cand ELSE sender_user_id END,
       CASE WHEN {_u('backdate-side', 'transaction_id')} < 0.5 THEN receiver_user_id ELSE _cand END,
       amount, currency, status,
       TIMESTAMP '2026-01-01 00:00:00' + to_seconds(CAST(floor({_u('backdate-time', 'transaction_id')} * date_diff(
           'second', TIMESTAMP '2026-01-01 00:00:00',
           greatest(TIMESTAMP '2026-01-01 01:00:00', _since - INTERVAL 1 MINUTE))) AS BIGINT))
FROM chosen
"""

_SENDER_WEIGHT_CASE = " ".join(f"WHEN '{c}' THEN {w}" for c, w in sampling.SENDER_WEIGHTS.items())

SAMPLE_SENDERS_WEIGHTED_SQL = f"""
WITH w AS (
  SELECT user_id, CAST(CASE country {_SENDER_WEIGHT_CASE} ELSE {sampling.DEFAULT_SENDER_WEIGHT} END AS DECIMAL(38,12)) AS w
  FROM users WHERE signup_at IS NOT NULL
),
line AS (SELECT user_id, sum(w) OVER (ORDER BY user_id) AS hi, w FROM w WHERE w > 0),
iv AS (SELECT user_id, CAST(hi - w AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi FROM line),
total AS (SELECT CAST(sum(w) AS DOUBLE) AS t FROM w WHERE w > 0),
draws AS (SELECT d.draw_id, {uniform_sql(DEFAULT_SEED, 'draw', 'd.draw_id')} * total.t AS x
          FROM range(5000) d(draw_id), total)
SELECT CAST(d.draw_id AS BIGINT) AS draw_id, iv.user_id FROM draws d JOIN iv ON iv.lo <= d.x AND d.x < iv.hi
"""

PAIR_WITH_PEER_SQL = f"""
WITH u AS (SELECT user_id AS _key, country AS _grp FROM users WHERE signup_at IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (ORDER BY _grp ASC NULLS LAST, _key) AS _ord FROM u),
sizes AS (SELECT _grp, min(_ord) AS _first, count(*) AS _g FROM numbered WHERE _grp IS NOT NULL GROUP BY _grp),
n AS (SELECT count(*) AS _n FROM numbered),
ctx AS (
  SELECT x.*, s._first, s._g, n._n,
         {uniform_sql(DEFAULT_SEED, 'peer-same', 'x._key')} AS us,
         {uniform_sql(DEFAULT_SEED, 'peer-group', 'x._key')} AS ug,
         {uniform_sql(DEFAULT_SEED, 'peer-any', 'x._key')} AS ua
  FROM numbered x LEFT JOIN sizes s ON s._grp = x._grp CROSS JOIN n
),
picks AS (
  SELECT _key, _grp,
    CASE WHEN _n >= 2 THEN
      CASE WHEN us < 0.65 AND _g >= 2
        THEN _first + (((_ord - _first) + 1 + CAST(floor(ug * (_g - 1)) AS BIGINT)) % _g + _g) % _g
        ELSE (((_ord - 1) + 1 + CAST(floor(ua * (_n - 1)) AS BIGINT)) % _n + _n) % _n + 1
      END
    END AS _target
  FROM ctx
)
SELECT p._key AS user_id, q._key AS peer_user_id, coalesce(p._grp = q._grp, false) AS same_country
FROM picks p LEFT JOIN numbered q ON q._ord = p._target
"""


def _target_sql() -> str:
    rows = []
    for fault, rate in FAULT_RATES.items():
        table = FAULT_TABLES[fault]
        counter = "transactions_duplicate_extra_rows" if fault == "transactions_duplicate_rows" else fault
        if fault == "transactions_duplicate_rows":
            extra = (
                "(SELECT value FROM audit WHERE counter = 'transactions_duplicate_rows_total')",
                "(SELECT value FROM audit WHERE counter = 'transactions_duplicate_distinct_ids')",
            )
        else:
            extra = ("CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)")
        rows.append(
            f"SELECT '{fault}' AS fault, "
            f"CAST(greatest(1, floor((SELECT count(*) FROM {table}) * {rate})) AS BIGINT) AS target, "
            f"(SELECT value FROM audit WHERE counter = '{counter}') AS observed, "
            f"{extra[0]} AS duplicate_rows_total, {extra[1]} AS duplicate_distinct_ids"
        )
    body = "\nUNION ALL ".join(rows)
    return f"WITH audit AS ({quality.ANOMALY_AUDIT_SQL})\n{body}\n"


FAULT_TARGETS_VS_OBSERVED_SQL = _target_sql()
