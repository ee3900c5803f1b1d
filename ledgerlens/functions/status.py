"""Ranking of transaction statuses for deduplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Priority of each status when several rows share a transaction id: the most final
# outcome wins. Matching is exact (case and white space matter); any other value,
# and NULL, ranks 0.
STATUS_PRIORITY = {"completed": 3, "pending": 2, "failed": 1}

COMPLETED = "completed"


def status_priority(c: Column | str = "status", ranks: dict[str, int] | None = None) -> Column:
    """The priority of a status column under ``ranks`` (default :data:`STATUS_PRIORITY`)."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for value, rank in (ranks or STATUS_PRIORITY).items():
        expr = F.when(col == value, rank) if expr is None else expr.when(col == value, rank)
    return expr.otherwise(0) if expr is not None else F.lit(0)


def status_priority_sql(c: str = "status") -> str:
    """The same ranking as SQL text."""
    whens = " ".join(f"WHEN '{v}' THEN {r}" for v, r in STATUS_PRIORITY.items())
    return f"(CASE {c} {whens} ELSE 0 END)"
