"""Staging of the source track data.

The source arrives as CSV with a header; every value is text. Staging turns
it into newline-delimited JSON (one object per row, every column kept as
text, non-ASCII written as is), which splits across tasks, unlike the single
indented JSON array the producer and profiler also accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header, every column as a string.

    Quotes are escaped by doubling them and quoted fields may hold commas and
    line breaks (``multiline``; turn it off for files known to have none, so
    that large files split). An empty field reads as ``''``, not null; a
    short line's missing trailing fields read as ``''`` and surplus fields
    are dropped.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.fillna("")


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write NDJSON into a new folder (an existing folder is an error, never replaced)."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def stage_csv(
    spark: SparkSession,
    src: str,
    dst: str,
    limit: int | None = None,
    order_by: str = "row_no",
    multiline: bool = True,
) -> int:
    """Convert CSV files to NDJSON; returns the number of rows converted.

    With a ``limit`` only the first rows by ``order_by`` are kept (a
    distributed limit alone promises no order). ``order_by`` is compared as a
    number when it holds one. Turn ``multiline`` off for files without line breaks
    inside fields, so that large files are read by many tasks.
    """
    rows = read_csv(spark, src, multiline)
    if limit is not None:
        key = F.col(order_by)
        rows = rows.orderBy(key.try_cast("decimal(38,0)").asc_nulls_last(), key).limit(limit)
    counted = Observation("converted")
    write_ndjson(rows.observe(counted, F.count(F.lit(1)).alias("rows")), dst)
    return int(counted.get["rows"])


def read_ndjson(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Staged rows read back with every column as text."""
    return spark.read.schema(", ".join(f"`{c}` string" for c in columns)).json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that each hold one JSON array of objects, one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
