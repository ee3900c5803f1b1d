"""Transactions and app events stored by calendar day.

Every day has a folder of its own, so a filter on ``date`` reads only the files of the days
asked for. Rows without a time are kept, under the NULL date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.sources import snapshots
from ledgerlens.sources.tables import default_output, read_table

FACT_TIMES = {schemas.TRANSACTIONS: "created_at", schemas.APP_EVENTS: "event_ts"}


def publish_facts_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store both fact tables of a folder by day, as one version; return
    ``(table_name, date, row_count)`` of the rows stored.

    Rows are gathered by day before they are written, so a day has few files. Adaptive
    execution cuts a busy day into several tasks and files and joins quiet days in one task.
    """
    out_dir = out_dir or default_output(spark, data_dir, "facts_by_day")
    dated = {name: read_table(spark, data_dir, name).withColumn("date", F.to_date(ts)) for name, ts in FACT_TIMES.items()}
    tables = {name: df.hint("rebalance", F.col("date")) for name, df in dated.items()}
    version = snapshots.publish(spark, out_dir, tables, partition_by=("date",))
    counts = [
        read_facts(spark, out_dir, name, version)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "date", "row_count")
        for name in FACT_TIMES
    ]
    return reduce(DataFrame.unionByName, counts)


def read_facts(spark: SparkSession, out_dir: str, name: str, version: str | None = None) -> DataFrame:
    """A stored fact table: its own columns, then ``date``. Filter on ``date`` to read some days."""
    schema = StructType([*schemas.SCHEMAS[name].fields, StructField("date", DateType())])
    return snapshots.read_published(spark, out_dir, name, version, schema)


PUBLISH_FACTS_BY_DAY_SQL = """
SELECT 'transactions' AS table_name, CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS row_count
FROM transactions GROUP BY 2
UNION ALL
SELECT 'app_events', CAST(event_ts AS DATE), CAST(count(*) AS BIGINT) FROM app_events GROUP BY 2
"""
