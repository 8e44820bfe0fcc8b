"""Profiling jobs over the source tracks (``track_source``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import dates
from tracklake.operators import profile, sketches
from tracklake.session import new_work_dir, read_table


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_source")


def distinct_artists(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_artists(_source(spark, folder))


def tracks_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    return profile.tracks_by_artist(_source(spark, folder))


def tracks_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profile.tracks_by_year(_source(spark, folder))


def tracks_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return profile.tracks_by_year_month(_source(spark, folder))


def profile_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key profile, written as CSV sorted by section and key, then read back."""
    report = profile.profile_keys(_source(spark, folder))
    path = f"{new_work_dir(spark, 'profile')}/partition_key_profile"
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "multiLine": True,
    }
    report.orderBy("section", "key").write.options(**csv_options).csv(path)
    return spark.read.options(**csv_options).schema("section string, key string, n long").csv(path)


def key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The profile as numbered report lines, written as ordered text part files.

    Each line is a JSON object ``{"line_no", "section", "key", "n"}`` (so keys
    holding tabs or line breaks stay one line); part files are written in
    line order, so reading them in name order gives the report in order.
    """
    lines = profile.key_report(profile.profile_keys(_source(spark, folder))).checkpoint()
    path = f"{new_work_dir(spark, 'key-report')}/key_report"
    text = F.to_json(F.struct("line_no", "section", "key", "n"), {"ignoreNullFields": "false"})
    lines.orderBy("line_no").select(text.alias("value")).write.text(path)
    return lines


def key_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return profile.compare_keys(profile.profile_keys(_source(spark, folder)))


def release_date_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.release_date_shapes(_source(spark, folder))


def routing_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.routing_key_counts(_source(spark, folder))


def artist_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profile.artist_case_variants(_source(spark, folder))


def approx_distinct_artists(spark: SparkSession, folder: str) -> DataFrame:
    return _source(spark, folder).agg(
        sketches.approx_distinct(profile.artist_key()).alias("n_estimate")
    )


def sampled_year_month_counts(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    ym = dates.profile_year_month("album_release_date")
    return sketches.sampled_counts(_source(spark, folder), ym, fraction, seed).withColumnRenamed(
        "key", "year_month"
    )
