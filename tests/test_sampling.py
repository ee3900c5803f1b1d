"""Seeded samplers: every share within four standard errors of its probability."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators import sampling
from ledgerlens.plans import drills


def _within(count, m, p):
    return abs(count / m - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_weighted_senders_follow_country_weights(spark, sf01):
    users = spark.read.parquet(f"{sf01}/users.parquet").where("signup_at IS NOT NULL")
    n = 20000
    draws = drills.sample_senders_weighted(spark, sf01, n=n, seed=3)
    assert draws.count() == n
    assert draws.select("draw_id").distinct().count() == n
    weight = {"FR": 3.0, "CH": 0.4}
    per_country = Counter()
    for r in users.groupBy("country").count().collect():
        per_country[r["country"]] += r["count"] * weight.get(r["country"], 1.0)
    total = sum(per_country.values())
    got = Counter(
        r["country"]
        for r in draws.join(users.select("user_id", "country"), "user_id").select("country").collect()
    )
    assert sum(got.values()) == n
    for c, w in per_country.items():
        assert _within(got[c], n, w / total), c


def test_weighted_draw_handles_a_dominant_row(spark):
    df = spark.createDataFrame([(1, 1000.0), (2, 1.0), (3, 1.0), (4, 0.0)], "k long, w double")
    draws = sampling.sample_weighted(df, "k", F.col("w"), 5000, 1)
    got = Counter(r["k"] for r in draws.collect())
    assert sum(got.values()) == 5000 and got[4] == 0
    assert _within(got[1], 5000, 1000 / 1002)


def test_adopters_by_country(spark, sf01):
    out = drills.flag_adopters_by_country(spark, sf01, seed=5)
    for r in out.groupBy("country").agg(F.count("*").alias("m"), F.sum(F.col("adopter").cast("int")).alias("a")).collect():
        p = sampling.ADOPTION_RATES.get(r["country"], sampling.DEFAULT_ADOPTION)
        assert _within(r["a"], r["m"], p), r["country"]


def test_weighted_labels(spark, sf01):
    out = drills.assign_weighted_labels(spark, sf01, seed=5)
    m = out.count()
    assert out.select("transaction_id").distinct().count() == m
    got = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    for label, p in sampling.CURRENCY_WEIGHTS.items():
        assert _within(got.get(label, 0), m, p), label
    again = drills.assign_weighted_labels(spark, sf01, seed=5)
    assert out.exceptAll(again).count() == 0


def test_labels_weights_need_not_sum_to_one(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    got = Counter(r["label"] for r in sampling.assign_category(df, "k", {"a": 3, "b": 1}, 2).collect())
    assert _within(got["a"], 4000, 0.75)


def test_peers_differ_and_prefer_own_country(spark, sf01):
    out = drills.pair_with_peer(spark, sf01, seed=6)
    users = spark.read.parquet(f"{sf01}/users.parquet").where("signup_at IS NOT NULL")
    n_all = users.count()
    assert out.count() == n_all
    assert out.where(F.col("peer_user_id") == F.col("user_id")).count() == 0
    assert out.where(F.col("peer_user_id").isNull()).count() == 0
    joined = out.join(users.select("user_id", "country"), "user_id")
    sizes = {r["country"]: r["count"] for r in users.groupBy("country").count().collect()}
    for r in joined.groupBy("country").agg(F.count("*").alias("m"), F.sum(F.col("same_country").cast("int")).alias("s")).collect():
        g = sizes[r["country"]]
        if r["country"] is None:
            assert r["s"] == 0
            continue
        if g < 2:
            continue
        p = 0.65 + 0.35 * (g - 1) / (n_all - 1)
        assert _within(r["s"], r["m"], p), r["country"]
    # Peers that share the country really do.
    peers = out.join(users.select(F.col("user_id").alias("peer_user_id"), F.col("country").alias("pc")), "peer_user_id")
    check = peers.join(users.select("user_id", "country"), "user_id")
    assert check.where(F.col("same_country") != F.coalesce(F.col("country") == F.col("pc"), F.lit(False))).count() == 0


def test_single_user_has_no_peer(spark):
    df = spark.createDataFrame([(1, "FR")], "user_id long, country string")
    r = sampling.pair_with_peer(df, "user_id", "country", 0.65, 1).first()
    assert r["peer_user_id"] is None and r["same_country"] is False
