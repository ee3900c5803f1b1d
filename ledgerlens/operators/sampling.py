"""Seeded random assignment over existing tables: weighted draws, flags by group,
weighted labels and peer pairing.

Every draw is a hash of (seed, salt, key), so results do not depend on partitioning or
retries. Lookups by a random index are equi-joins on a dense numbering built by
:mod:`ledgerlens.operators.ordinal`, never a scan of candidates per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.random import uniform
from ledgerlens.operators import ordinal

# Sender weight by exact country text: the heavy-adoption country counts triple, the
# premium country 0.4; every other value, NULL included, weighs 1.0.
SENDER_WEIGHTS = {"FR": 3.0, "CH": 0.4}
DEFAULT_SENDER_WEIGHT = 1.0

# Adoption probability by exact country text; other values, lower-case codes and NULL
# included, take DEFAULT_ADOPTION.
ADOPTION_RATES = {
    "FR": 0.75,
    "CH": 0.08,
    "PT": 0.25,
    "ES": 0.25,
    "DE": 0.25,
    "IT": 0.25,
    "NL": 0.25,
    "BE": 0.25,
    "GB": 0.25,
    "IE": 0.25,
}
DEFAULT_ADOPTION = 0.25

# Default label weights: currency shares of stand-in transfers.
CURRENCY_WEIGHTS = {"BTC": 0.85, "EUR": 0.10, "USD": 0.05}

# Buckets over the cumulative weight line for weighted draws.
DRAW_BUCKETS = 1 << 20


def lookup(mapping: dict, c: Column | str, default) -> Column:
    """``mapping[c]`` as a column, ``default`` where the value is absent or NULL."""
    col = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col), F.lit(default))


def sample_weighted(df: DataFrame, key: str, weight: Column, n: int, seed: int, salt: str = "draw") -> DataFrame:
    """``(draw_id, <key>)``: ``n`` draws with replacement, each row chosen with
    probability weight / total weight.

    Rows are laid end to end on a line by a running sum of their weights; the line is
    cut into equal buckets and each row is listed under the buckets its interval
    touches (at most rows + buckets entries). A draw is a point on the line; it is
    matched by an equi-join on its bucket and a range test, never against all rows.
    """
    weighted = df.select(F.col(key).alias("_key"), weight.cast("decimal(38,12)").alias("_w")).where(F.col("_w") > 0)
    line = ordinal.with_running_sum(weighted, [F.col("_key")], "_w", "_hi")
    line = line.withColumn("_lo", F.col("_hi") - F.col("_w"))
    total = line.select(F.sum("_w").cast("double")).scalar()

    def b_of(x: Column) -> Column:
        return F.least(F.floor(x.cast("double") / total * DRAW_BUCKETS).cast("bigint"), F.lit(DRAW_BUCKETS - 1))

    intervals = line.select(
        "_key",
        F.col("_lo").cast("double").alias("_lo"),
        F.col("_hi").cast("double").alias("_hi"),
        F.explode(F.sequence(b_of(F.col("_lo")), b_of(F.col("_hi")))).alias("_bucket"),
    )
    spark = df.sparkSession
    draws = (
        spark.range(n)
        .withColumnRenamed("id", "draw_id")
        .withColumn("_x", uniform(seed, salt, "draw_id") * total)
        .withColumn("_bucket", b_of(F.col("_x")))
    )
    hit = draws.join(intervals, "_bucket").where((F.col("_lo") <= F.col("_x")) & (F.col("_x") < F.col("_hi")))
    return hit.select(F.col("draw_id").cast("bigint"), F.col("_key").alias(key))


def flag_by_stratum(
    df: DataFrame, key: str, stratum: str, rates: dict, default: float, seed: int, name: str = "flag", salt: str = "flag"
) -> DataFrame:
    """Add boolean ``name``: true with the probability set for the row's stratum."""
    return df.withColumn(name, uniform(seed, salt, key) < lookup(rates, stratum, default))


def assign_category(df: DataFrame, key: str, weights: dict, seed: int, name: str = "label", salt: str = "label") -> DataFrame:
    """Add ``name``: one label per row, drawn with probability weight / sum of weights."""
    total = float(sum(weights.values()))
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    u = uniform(seed, salt, key) * F.lit(total)
    expr = None
    cum = 0.0
    items = [(k, float(v)) for k, v in weights.items() if v > 0]
    for i, (label, w) in enumerate(items):
        cum += w
        cond = u < F.lit(cum) if i < len(items) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr)


def pair_with_peer(
    df: DataFrame, key: str, group: str, p_same: float, seed: int, salt: str = "peer"
) -> DataFrame:
    """``(<key>, peer_<key>, same_<group>)``: each row gets a different row as peer.

    With probability ``p_same``, and if its group has another member, the peer is a
    uniform other member of the group; otherwise a uniform row among all others. NULL
    groups form no group. Rows are numbered once in (group, key) order, so a group is a
    contiguous run of numbers and both kinds of pick are one equi-join on a number.
    """
    members = df.select(F.col(key).alias("_key"), F.col(group).alias("_grp"))
    numbered = ordinal.with_row_number(members, [F.col("_grp").asc_nulls_last(), F.col("_key")], "_ord")
    sizes = numbered.where(F.col("_grp").isNotNull()).groupBy("_grp").agg(
        F.min("_ord").alias("_first"), F.count(F.lit(1)).alias("_g")
    )
    n_all = numbered.select(F.count(F.lit(1))).scalar()
    ctx = numbered.join(sizes, "_grp", "left").withColumn("_n", n_all)
    u_same = uniform(seed, f"{salt}-same", "_key")
    u_grp = uniform(seed, f"{salt}-group", "_key")
    u_any = uniform(seed, f"{salt}-any", "_key")
    own_in_group = F.col("_ord") - F.col("_first")
    in_group = F.col("_first") + F.pmod(
        own_in_group + 1 + F.floor(u_grp * (F.col("_g") - 1)).cast("bigint"), F.col("_g")
    )
    any_other = F.pmod(
        (F.col("_ord") - 1) + 1 + F.floor(u_any * (F.col("_n") - 1)).cast("bigint"), F.col("_n")
    ) + 1
    use_group = (u_same < F.lit(float(p_same))) & (F.col("_g") >= 2)
    target = F.when(F.col("_n") >= 2, F.when(use_group, in_group).otherwise(any_other))
    picks = ctx.withColumn("_target", target)
    peers = numbered.select(F.col("_ord").alias("_target"), F.col("_key").alias("_peer"), F.col("_grp").alias("_peer_grp"))
    return picks.join(peers, "_target", "left").select(
        F.col("_key").alias(key),
        F.col("_peer").alias(f"peer_{key}"),
        F.coalesce((F.col("_grp") == F.col("_peer_grp")), F.lit(False)).alias(f"same_{group}"),
    )
