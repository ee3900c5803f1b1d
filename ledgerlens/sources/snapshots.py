"""Publishing several tables as one unit.

A load replaces users, transactions and app events together: a reader must never see
new users beside old transactions. Each publish writes every table under a fresh
version folder, and only then appends one row naming that version to a small commit
log. Readers resolve the latest committed version. A run that stops half way leaves an
uncommitted folder that no reader ever sees; a rerun publishes a new version with the
same content. Nothing is ever deleted or overwritten: every write goes to a folder
made fresh for it, and the log only grows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_LOG = "_commits"

# How many tables of one version are written at the same time. The writes are
# independent Spark jobs; running a few together keeps executors busy while a small
# table's job is starting or finishing.
PARALLEL_WRITES = 4


def new_version() -> str:
    """A fresh, time-ordered version name."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str, name: str) -> str:
    return f"{root}/versions/{version}/{name}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: tuple[str, ...] = ()) -> str:
    """Write ``tables`` as a new version under ``root`` and commit it; return the version."""
    version = new_version()
    write_tables(root, version, tables, partition_by)
    commit(spark, root, version, tables)
    return version


def write_tables(root: str, version: str, tables: dict[str, DataFrame], partition_by: tuple[str, ...] = ()) -> None:
    """Write ``tables`` into the (uncommitted) ``version``, a few at a time, each in one
    folder for every value of the ``partition_by`` columns.

    Raises the first failed write, so a caller never commits a partial version.
    """

    def write(item):
        name, df = item
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(version_path(root, version, name))

    with ThreadPoolExecutor(max_workers=max(1, min(PARALLEL_WRITES, len(tables)))) as pool:
        list(pool.map(write, tables.items()))


def commit(spark: SparkSession, root: str, version: str, tables) -> None:
    """Make a fully written version current: append its row to the commit log."""
    row = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ",".join(sorted(tables)))],
        "version string, committed_at timestamp_ntz, tables string",
    )
    row.coalesce(1).write.mode("append").parquet(f"{root}/{_LOG}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version under ``root``, or None if nothing is published."""
    try:
        log = spark.read.parquet(f"{root}/{_LOG}")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).select("version").first()
    return row["version"] if row else None


def read_published(
    spark: SparkSession, root: str, name: str, version: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """A table of the given (default: latest) committed version, read with its own schema
    unless told otherwise."""
    v = version or current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, v, name))
