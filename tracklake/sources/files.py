"""Batch and streaming readers for folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _exact_name_glob(path: str) -> str:
    """The path as a glob that matches exactly that name.

    A streaming file source needs a folder or a glob; a glob whose last
    character is a one-character class matches just the named file or
    folder, so one spelling serves a single Parquet file and a folder of
    part files alike.
    """
    trimmed = path.rstrip("/")
    if any(ch in trimmed for ch in "*?[]{}\\"):
        return trimmed
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table (one file or a folder of files) as a stream.

    A micro-batch can be capped by file count or (instead) by bytes, for
    example ``64 << 20``, so catching up on a backlog runs as bounded batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return reader.parquet(_exact_name_glob(path))


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None):
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
