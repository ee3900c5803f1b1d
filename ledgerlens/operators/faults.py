"""Seeded fault injection into a copy of a table, to test quality rules end to end.

Every injector takes a DataFrame with a unique row key and a seed, and returns a new
DataFrame; the input is never changed. Row choice and every random value are hashes of
(seed, salt, key) (see :mod:`ledgerlens.functions.random`), so the same seed corrupts the
same rows under any partitioning and after any retry.

Exact-count injectors change exactly ``k = min(n, max(1, floor(n * rate)))`` rows: at
least one even at rate 0, so a drill always has something to detect.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.random import uniform
from ledgerlens.operators import ordinal, windows

# Number of hash buckets used to find the k smallest draws; the boundary bucket, the
# only one ranked row by row, holds about n / BUCKETS rows.
BUCKETS = 1 << 20

SECONDS_PER_DAY = 86400


def exact_count(rate: float) -> Callable[[Column], Column]:
    """The rule ``k = min(n, max(1, floor(n * rate)))`` as a function of the row count."""
    return lambda n: F.least(n, F.greatest(F.lit(1), F.floor(n * F.lit(float(rate))).cast("bigint")))


def exact_choice(
    df: DataFrame, key: str, rate: float, seed: int, salt: str = "sample", count: Callable[[Column], Column] | None = None
) -> Column:
    """A condition that holds for exactly ``k`` rows of ``df``, those with the ``k`` smallest draws.

    ``k`` follows :func:`exact_count` unless ``count`` maps the row count to another number.
    ``key`` must be unique; rows that repeat a key are chosen or left together.

    The largest chosen draw is looked up when this function is called, by two jobs that read
    the key column alone: one counts rows per hash bucket, one orders the single bucket in
    which the ``k``-th draw lies. Applying the condition is then part of one pass over the rows.
    """
    rule = count or exact_count(rate)
    u = uniform(seed, salt, key)
    drawn = df.select(key, u.alias("_u")).withColumn("_b", F.floor(F.col("_u") * BUCKETS).cast("bigint"))
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    border = (
        drawn.groupBy("_b")
        .agg(F.count(F.lit(1)).alias("_cnt"))
        .select("_b", (F.sum("_cnt").over(upto) - F.col("_cnt")).alias("_before"), "_cnt", rule(F.sum("_cnt").over(Window.partitionBy())).alias("_k"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_cnt")))
        .first()
    )
    if border is None:
        return F.lit(False)
    in_bucket = drawn.where(F.col("_b") == border["_b"]).orderBy("_u", key).limit(border["_k"] - border["_before"])
    last = in_bucket.select(F.max(F.struct("_u", F.col(key).alias("_key"))).alias("last")).first()["last"]
    return F.coalesce((u < last["_u"]) | ((u == last["_u"]) & (F.col(key) <= last["_key"])), F.lit(False))


def sample_exact(
    df: DataFrame, key: str, rate: float, seed: int, salt: str = "sample", name: str = "selected"
) -> DataFrame:
    """Add boolean ``name``: true on exactly ``k`` rows, see :func:`exact_choice`."""
    return df.withColumn(name, exact_choice(df, key, rate, seed, salt))


def inject_nulls_at_rate(df: DataFrame, key: str, col: str, rate: float, seed: int, salt: str = "null-rate") -> DataFrame:
    """Set ``col`` to NULL on each row independently with probability ``rate``."""
    return df.withColumn(col, F.when(uniform(seed, f"{salt}:{col}", key) >= F.lit(float(rate)), F.col(col)))


def inject_nulls_exact(df: DataFrame, key: str, col: str, rate: float, seed: int, salt: str = "null-exact") -> DataFrame:
    """Set ``col`` to NULL on exactly ``k`` rows."""
    marked = sample_exact(df, key, rate, seed, f"{salt}:{col}", name="_hit")
    return marked.withColumn(col, F.when(~F.col("_hit"), F.col(col))).drop("_hit").select(*df.columns)


def inject_orphans(
    df: DataFrame, key: str, fk: str, parent: DataFrame, parent_key: str, rate: float, seed: int, spread: int = 50
) -> DataFrame:
    """Point ``fk`` of exactly ``k`` rows past the largest parent key (by 1 to ``spread``),
    so that they reference nothing."""
    top = parent.select(F.max(parent_key)).scalar()
    marked = sample_exact(df, key, rate, seed, "orphan", name="_hit")
    jump = F.lit(1) + F.floor(uniform(seed, "orphan-offset", key) * spread).cast("bigint")
    return marked.withColumn(fk, F.when(F.col("_hit"), top + jump).otherwise(F.col(fk))).select(*df.columns)


def inject_out_of_window(
    df: DataFrame, key: str, ts: str, window: DataFrame, rate: float, seed: int, days: int = 5
) -> DataFrame:
    """Move ``ts`` of exactly ``k`` rows to a uniform whole second within ``days`` days
    before the window start or after its end, with even odds."""
    span = days * SECONDS_PER_DAY
    marked = sample_exact(df, key, rate, seed, "drift", name="_hit")
    start, end = windows.bounds(window)
    offset = F.floor(uniform(seed, "drift-offset", key) * span).cast("bigint")
    before = F.timestamp_add("SECOND", offset - F.lit(span), start)
    after = F.timestamp_add("SECOND", offset, end)
    moved = F.when(uniform(seed, "drift-side", key) < 0.5, before).otherwise(after)
    return marked.withColumn(ts, F.when(F.col("_hit"), moved).otherwise(F.col(ts))).select(*df.columns)


def inject_backdated(
    facts: DataFrame,
    key: str,
    ts: str,
    parties: tuple[str, str],
    dim: DataFrame,
    window: DataFrame,
    rate: float,
    seed: int,
    dim_key: str = "user_id",
    since: str = "signup_at",
    grace_days: int = 3,
) -> DataFrame:
    """Make exactly ``k`` rows happen before a party signed up.

    Each chosen row gets, with even odds, its first or second party replaced by a
    random user who signed up more than ``grace_days`` into the window, and a time
    uniform in whole seconds from the window start to one minute before that signup
    (at least one hour). With no such user nothing changes.
    """
    start, _ = windows.bounds(window)
    eligible = dim.where(F.col(since) > F.timestamp_add("DAY", F.lit(grace_days), start)).select(
        F.col(dim_key).alias("_cand"), F.col(since).alias("_cand_since")
    )
    numbered = ordinal.with_row_number(eligible, [F.col("_cand")], "_idx")
    m = numbered.count()
    if not m:
        return facts
    pick = F.floor(uniform(seed, "backdate-user", key) * m).cast("bigint") + 1
    chosen = exact_choice(facts, key, rate, seed, "backdate")
    marked = facts.withColumn("_idx", _only_where(chosen, pick, key)).join(numbered, "_idx", "left")
    upper = F.greatest(
        F.timestamp_add("HOUR", F.lit(1), start),
        F.timestamp_add("MINUTE", F.lit(-1), F.col("_cand_since")),
    )
    width = F.timestamp_diff("SECOND", start, upper)
    new_ts = F.timestamp_add("SECOND", F.floor(uniform(seed, "backdate-time", key) * width).cast("bigint"), start)
    first = uniform(seed, "backdate-side", key) < 0.5
    a, b = parties
    hit = F.col("_cand").isNotNull()
    replaced = {
        a: F.when(hit & first, F.col("_cand")).otherwise(F.col(a)),
        b: F.when(hit & ~first, F.col("_cand")).otherwise(F.col(b)),
        ts: F.when(hit, new_ts).otherwise(F.col(ts)),
    }
    return marked.select(*[replaced.get(c, F.col(c)).alias(c) for c in facts.columns])


def _only_where(chosen: Column, number: Column, key: str) -> Column:
    """``number`` where ``chosen``. Other rows get a negative number, which matches nothing in a
    join and differs from row to row, so that they spread over all tasks."""
    return F.when(chosen, number).otherwise(-1 - F.abs(F.hash(key).cast("bigint")))


def inject_duplicate_ids(
    df: DataFrame, key: str, order: list[str], rate: float, seed: int
) -> DataFrame:
    """Simulate retries: exactly ``k`` rows (never the first) take the key of a random
    earlier row, keeping their other fields and the row count.

    Rows are numbered 1..n by ``order``; ``k = min(n - 1, max(1, floor(n * rate)))``
    rows numbered above 1 are chosen, and each copies the original key of a uniform row
    with a smaller number, so copies do not chain. Tables of two rows or fewer are
    returned unchanged.
    """
    numbered = ordinal.with_row_number(df, [F.col(c) for c in order], "_ord")

    def k_of(n_later: Column) -> Column:
        n = n_later + 1
        k = F.least(n - 1, F.greatest(F.lit(1), F.floor(n * F.lit(float(rate))).cast("bigint")))
        return F.when(n > 2, k).otherwise(F.lit(0))

    later = F.col("_ord") > 1
    chosen = later & exact_choice(numbered.where(later), key, rate, seed, "duplicate", k_of)
    source = numbered.select(F.col("_ord").alias("_src"), F.col(key).alias("_src_key"))
    pick = F.floor(uniform(seed, "duplicate-source", key) * (F.col("_ord") - 1)).cast("bigint") + 1
    copied = numbered.withColumn("_src", _only_where(chosen, pick, key)).join(source, "_src", "left")
    return copied.withColumn(key, F.coalesce("_src_key", key)).select(*df.columns)
