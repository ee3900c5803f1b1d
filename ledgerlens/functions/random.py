"""Seeded randomness that depends only on the row, never on partitioning.

``rand(seed)`` and ``DataFrame.sample`` draw from a per-partition stream, so a retried
task or a different partition count changes which rows are picked. Here every draw is a
hash of (seed, salt, key): the same row gets the same number wherever and however often
it is computed, which keeps injected faults and samples stable under executor loss.

The first 13 hex digits of an MD5 are 52 bits, an exact double; the same formula is
available in other SQL engines, so the draws can be checked independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by the seed, a per-use salt and the keys."""
    parts = [F.lit(str(seed)), F.lit(salt)]
    for k in keys:
        col = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def uniform_sql(seed: int, salt: str, *keys: str) -> str:
    """The same draw as :func:`uniform`, as DuckDB SQL text over the named key columns."""
    parts = [f"'{seed}'", f"'{salt}'"] + [f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys]
    return f"(('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 13))::BIGINT / {_SCALE})"
