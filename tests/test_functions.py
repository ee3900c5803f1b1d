"""Column expressions: white-space stripping, parsing and seeded draws."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from ledgerlens.functions import random


def test_uniform_matches_its_sql_form(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    got = [r[0] for r in df.orderBy("k").select(random.uniform(7, "salt", "k")).collect()]
    con = duckdb.connect()
    want = [r[0] for r in con.execute(f"SELECT {random.uniform_sql(7, 'salt', 'k')} FROM range(200) t(k) ORDER BY k").fetchall()]
    assert got == want
    assert all(0.0 <= u < 1.0 for u in got)
    assert abs(sum(got) / len(got) - 0.5) < 0.1
