"""Headed UTF-8 CSV: reading deliveries as text and writing exports.

Reading never applies a schema: with a schema Spark binds CSV columns by position, so a
delivery with reordered or extra columns would load into the wrong fields. Every field
is read as text and the loader picks columns by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options shared by reader and writer: quotes inside quoted fields are doubled, as in
# RFC 4180, instead of Spark's default backslash escape.
_QUOTING = {"quote": '"', "escape": '"'}

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def csv_scan(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read headed CSV files with every field as text; an empty field is NULL.

    ``multiline`` allows quoted line breaks; it also stops a single file being split
    between tasks, so turn it off for very large files known to hold none.
    """
    return (
        spark.read.options(
            header=True,
            inferSchema=False,
            multiLine=multiline,
            mode="PERMISSIVE",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            encoding="UTF-8",
            **_QUOTING,
        )
        .csv(path)
    )


def csv_text_scan(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Read headed CSV as text and select ``columns`` by name; absent ones are NULL."""
    df = csv_scan(spark, path, multiline)
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in columns])


def csv_sink(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write headed CSV in a fixed column order to the new folder ``path`` (an existing
    folder is an error: nothing is overwritten).

    NULL is an empty field; timestamps are written in whole seconds without a zone;
    decimals keep their scale. Fields holding the delimiter, quotes or line breaks are
    quoted with quotes doubled; all other text, white space included, is written as is.
    Every part file carries the header.
    """
    cols = columns or df.columns
    out = df.select(*cols)
    (
        out.write.mode("errorifexists")
        .options(
            header=True,
            nullValue="",
            emptyValue='""',
            timestampNTZFormat=TIME_FORMAT,
            timestampFormat=TIME_FORMAT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            encoding="UTF-8",
            **_QUOTING,
        )
        .csv(path)
    )
