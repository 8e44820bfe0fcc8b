"""Publishing jobs: source rows to payloads and keyed messages.

Messages go to a *topic folder* as JSON lines ``{row_no, key, value}``: the
batch form of a stream producer (a Kafka sink takes the same key and value
columns). Rows whose duration does not parse are quarantined with their
source columns instead of aborting the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import payload, recordings
from tracklake.session import new_work_dir, read_table


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_source")


@dataclass(frozen=True)
class PublishReport:
    rows_read: int
    rows_published: int
    rows_quarantined: int


def publish(source: DataFrame, topic: str, quarantine: str) -> PublishReport:
    """Append the messages and the quarantined rows; report the counts of the run.

    Publishing adds to the topic and quarantine folders; it never removes
    what earlier runs published.
    """
    sent = Observation("published")
    rejected = Observation("quarantined")
    messages = payload.to_messages(payload.to_payload(source))
    messages.observe(sent, F.count(F.lit(1)).alias("n")).write.mode("append").json(topic)
    payload.quarantined(source).observe(rejected, F.count(F.lit(1)).alias("n")).write.mode(
        "append"
    ).json(quarantine)
    n_sent, n_rejected = int(sent.get["n"]), int(rejected.get["n"])
    return PublishReport(n_sent + n_rejected, n_sent, n_rejected)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.schema("row_no bigint, key string, value string").json(topic)


def track_payload(spark: SparkSession, folder: str) -> DataFrame:
    return payload.to_payload(_source(spark, folder))


def release_keys(spark: SparkSession, folder: str) -> DataFrame:
    return payload.release_keys(_source(spark, folder))


def publish_track_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every parsable row to a topic folder and return the messages read back."""
    root = new_work_dir(spark, "publish")
    publish(_source(spark, folder), f"{root}/topic", f"{root}/quarantine")
    return read_topic(spark, f"{root}/topic")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, published and quarantined by one publishing run."""
    root = new_work_dir(spark, "ingest")
    report = publish(_source(spark, folder), f"{root}/topic", f"{root}/quarantine")
    return spark.createDataFrame(
        [(report.rows_read, report.rows_published, report.rows_quarantined)],
        "rows_read long, rows_published long, rows_quarantined long",
    )


def validate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that cannot become a payload; all their columns go to a quarantine folder."""
    rejected = payload.rejection_reasons(_source(spark, folder))
    path = f"{new_work_dir(spark, 'validate')}/quarantine"
    rejected.write.parquet(path)
    return spark.read.parquet(path).select("row_no", "track_id", "reasons")


def duplicate_source_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return payload.duplicate_tracks(_source(spark, folder))


def same_recordings(spark: SparkSession, folder: str, tolerance_seconds: float = 2.0) -> DataFrame:
    """The recording behind every track id, so that rankings can count each recording once."""
    return recordings.same_recordings(_source(spark, folder), tolerance_seconds)


def first_n_rows(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    return payload.first_rows(_source(spark, folder), n)
