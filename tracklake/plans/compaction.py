"""Rewriting the small files of a registered table of text lines.

A partition's files are grouped up to a target size and each group becomes one
file. The new files lie beside the old ones until their lines have been compared;
then the table changes over, partition by partition, so no line is ever missing or
readable twice. The old files are left to whoever cleans the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import lake
from tracklake.plans import catalog
from tracklake.plans import marts as mart_io
from tracklake.sources.store import Store

KEYS = ["year", "month"]


class LinesChanged(Exception):
    """The rewritten files do not hold the lines of the old ones; the table still reads the old ones."""


def register_lines(spark: SparkSession, path: str, database: str, name: str) -> str:
    """Register a folder of text lines under ``year=/month=`` folders; returns the table's name."""
    return catalog.register_table(spark, name, path, "text", [("value", "string")], KEYS, database)


def _with_files(rows: DataFrame) -> DataFrame:
    """Lines with the file of each, as its partition folders and name, and that file's size."""
    file = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+/[^/]+)$", 1)
    read = rows.select("value", *KEYS, F.concat(F.lit("lake/lines/"), file).alias("file_path"), F.col("_metadata.file_size").alias("size_bytes"))
    return mart_io.with_empty_labels(read, KEYS)


def _contents(lines: DataFrame) -> DataFrame:
    """Per partition: files, lines, bytes and a sum over the lines' hashes, whatever their order."""
    return lines.groupBy(*KEYS).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
        F.sum(F.xxhash64("value").cast("decimal(20,0)")).alias("hashes"),
    )


def compact(spark: SparkSession, table: str, path: str, target: int = lake.DEFAULT_COMPACTION_TARGET) -> DataFrame:
    """Rewrite each compaction group of a table of lines as one file under the new folder ``path``.

    Partitions whose files are groups of their own are left alone. Returns ``year``,
    ``month``, ``n_files_before``, ``n_files_after``, ``n_lines`` and ``n_bytes``, the last three
    read back afterwards. Lines keep their order within a file.
    """
    lines = _with_files(spark.table(table))
    before = _contents(lines).checkpoint()
    files = lines.select(*KEYS, "file_path", "size_bytes").distinct()
    listing = files.select(F.lit("lines").alias("table_name"), "file_path", "size_bytes")
    groups = lake.compaction_groups(listing, target).select("file_path", "group_no").checkpoint()
    placed = files.join(groups, "file_path")
    rewritten = placed.groupBy(*KEYS).agg(F.count("*").alias("files"), F.count_distinct("group_no").alias("groups")).where("groups < files")
    moved = placed.join(rewritten.select(*KEYS), KEYS, "left_semi").select("file_path", "group_no")

    staged = f"{path}/_groups"
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        lines.withColumn("place", F.monotonically_increasing_id())
        .join(moved, "file_path")
        .repartition(parts, *KEYS, "group_no")
        .sortWithinPartitions(*KEYS, "group_no", "place")
        .select("value", *KEYS, "group_no")
        .write.partitionBy(*KEYS, "group_no")
        .text(staged)
    )
    store = Store(spark, path)
    for name in store.data_files(staged):
        partition, group, file = name.rsplit("/", 2)
        store.make_folder(f"{path}/{partition}")
        store.move(f"{staged}/{name}", f"{path}/{partition}/{group.partition('=')[2]}-{file}")

    if not rewritten.isEmpty():
        new = _with_files(spark.read.schema("value string, year string, month string").text(path))
        same = [*KEYS, "n_lines", "n_bytes", "hashes"]
        expected, found = before.join(rewritten.select(*KEYS), KEYS, "left_semi").select(same), _contents(new).select(same)
        if not expected.exceptAll(found).isEmpty() or not found.exceptAll(expected).isEmpty():
            raise LinesChanged(f"{path} does not hold the lines of {table}")
        catalog.swap_partitions(spark, table, path)
    after = _contents(_with_files(spark.table(table)))
    return before.select(*KEYS, F.col("n_files").alias("n_files_before")).join(
        after.select(*KEYS, F.col("n_files").alias("n_files_after"), "n_lines", "n_bytes"), KEYS
    )
