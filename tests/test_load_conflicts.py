"""Conflicting and damaged inputs, on small hand-written rows."""

from __future__ import annotations

import pytest

from ledgerlens import schemas
from ledgerlens.sources import tables


def events(spark, rows):
    columns = schemas.columns(schemas.APP_EVENTS)
    full = [tuple({"event_id": key, "user_id": user, "event_type": "login"}.get(c) for c in columns) for key, user in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda name, default="file:/warehouse": None if name == "spark.checkpoint.dir" else default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.storage_root(Cluster)
