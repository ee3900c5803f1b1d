"""Parquet tables: reading a folder of tables, replacing tables, and cutting lineage.

Tables live one per ``<folder>/<name>.parquet``. Written outputs go under a storage root
that the cluster names: the session's ``spark.checkpoint.dir`` (a shared folder every
executor can reach), else the SQL warehouse directory. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder.

    Typed tables are read with their declared schema, so no file footer is opened to
    infer it and a column stored under another type fails loudly. Raw deliveries are
    read as stored, since they may carry extra columns.
    """
    if name in schemas.SCHEMAS:
        return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=schemas.TYPED_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written outputs: the checkpoint dir, else the warehouse.

    On a cluster, a warehouse in a machine's own file system is refused, since each
    executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        local = root.startswith("file:") or "://" not in root
        if local and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def output_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the storage root for this library's outputs."""
    return "/".join([storage_root(spark), "ledgerlens", *parts])


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate data; never shared between runs."""
    return output_folder(spark, "runs", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting of the session for the jobs that run inside; it is put back afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh run folder and return a DataFrame reading it.

    Cuts lineage so that later stages reading the result several times, or retrying
    after a lost executor, neither recompute it nor see a different answer.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_all(dfs: dict[str, DataFrame], max_parallel: int = 4) -> dict[str, DataFrame]:
    """:func:`materialize` several independent DataFrames, writing a few at a time;
    keys name the purpose of each."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(dfs)))) as pool:
        written = list(pool.map(lambda item: materialize(item[1], item[0]), dfs.items()))
    return dict(zip(dfs, written))


def folder_slug(path: str) -> str:
    """A short, stable name for an input folder, used to keep outputs of different
    inputs apart under one storage root."""
    clean = path.rstrip("/")
    base = clean.rsplit("/", 1)[-1] or "root"
    return f"{base}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def default_output(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Where a job publishes its tables for ``data_dir`` unless told otherwise."""
    return output_folder(spark, purpose, folder_slug(data_dir))
