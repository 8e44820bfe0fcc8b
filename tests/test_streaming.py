"""Stream jobs: same answers as batch, and restarts add only new input."""

import datetime
import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.operators import delivery, marts
from tracklake.plans import streams
from tracklake.sources import store
from tracklake.streaming import deliver


def test_restart_adds_only_new_files(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    root = tempfile.mkdtemp(prefix="resume-")
    topic = f"{root}/topic"
    folders = deliver.LakeFolders(f"{root}/lake")
    first = messages.where(F.col("seq_no") % 2 == 0)
    second = messages.where(F.col("seq_no") % 2 == 1)
    first.write.parquet(topic)
    report = deliver.deliver(spark, topic, folders)
    assert report.rows == first.count() == report.delivered + report.diverted
    again = deliver.deliver(spark, topic, folders)  # nothing new: nothing added
    assert again.rows == 0
    assert deliver.delivery_outcomes(spark, folders).count() == first.count()
    second.write.mode("append").parquet(topic)
    deliver.deliver(spark, topic, folders)
    outcomes = deliver.delivery_outcomes(spark, folders)
    assert outcomes.count() == messages.count()
    batch = delivery.classify(messages).select("shard_id", "seq_no", "year", "month", "line", "error_type")
    assert outcomes.exceptAll(batch).count() == 0 and batch.exceptAll(outcomes).count() == 0
    raw = deliver.read_raw_lines(spark, folders.raw)
    errors = deliver.read_errors(spark, folders.errors)
    delivered = batch.where("error_type IS NULL").count()
    assert raw.count() == delivered
    assert raw.count() + errors.count() == messages.count()
    assert raw.where("month = '01'").count() == batch.where("month = '01'").count()


def test_stream_aggregates_equal_batch(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    classified = delivery.classify(messages)
    counts = {(r.outcome, r.n) for r in streams.message_error_counts(spark, tiny).collect()}
    assert counts == {(r.outcome, r.n) for r in delivery.outcome_counts(classified).collect()}
    routing = streams.stream_routing_key_counts(spark, tiny)
    assert routing.agg(F.sum("n")).first()[0] == messages.count()


def test_stream_daily_and_monthly_equal_batch_over_delivered(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    body = F.col(delivery.BODY)
    delivered = delivery.classify(messages).where("error_type IS NULL").select(
        *[body[c].alias(c) for c in ["track_id", "track_name", "artist", "album", "album_id"]],
        body["duration_min"].alias("duration_min"),
        body["album_release_date"].alias("album_release_date"),
        "year", "month",
    )
    expected = marts.longest_per_day(delivered)
    got = streams.stream_daily_longest(spark, tiny)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    monthly = marts.duration_per_month(delivered)
    got_monthly = streams.stream_monthly_duration(spark, tiny)
    assert got_monthly.exceptAll(monthly).count() == 0 and monthly.exceptAll(got_monthly).count() == 0


def test_daily_stream_batch_replay_is_idempotent(spark, tiny):
    from tracklake.streaming import daily

    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    body = F.col(delivery.BODY)
    rows = delivery.classify(messages).where("error_type IS NULL").select(
        *[body[c].alias(c) for c in ["track_id", "track_name", "artist", "album", "album_id"]],
        body["duration_min"].alias("duration_min"),
        body["album_release_date"].alias("album_release_date"), "year", "month",
    )
    state = tempfile.mkdtemp(prefix="daily-state-") + "/state"
    sink = daily.merge_batch(state)
    def snapshot():
        rows_now = daily.read_daily(spark, state).collect()
        return sorted((tuple("nan" if v != v else v for v in r) for r in rows_now), key=repr)

    sink(rows, 0)
    once = snapshot()
    sink(rows, 0)
    assert snapshot() == once


def test_parse_delivered_lines_keeps_text_partitions(spark, tiny):
    lines = streams.parse_delivered_lines(spark, tiny)
    assert lines.where("month = '01'").count() > 0
    assert dict(lines.dtypes)["year"] == "string"


def test_bounded_batches_deliver_the_same_rows(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    root = tempfile.mkdtemp(prefix="bounded-")
    messages.repartition(4).write.parquet(f"{root}/topic")
    folders = deliver.LakeFolders(f"{root}/lake")
    report = deliver.deliver(spark, f"{root}/topic", folders, max_files_per_trigger=1)
    assert report.rows == messages.count()
    outcomes = deliver.delivery_outcomes(spark, folders)
    batch = delivery.classify(messages).select("shard_id", "seq_no", "year", "month", "line", "error_type")
    assert outcomes.exceptAll(batch).count() == 0 and batch.exceptAll(outcomes).count() == 0


def test_a_batch_cut_off_while_its_files_move_is_delivered_once(spark, tiny, tmp_path, monkeypatch):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    messages.repartition(1).write.parquet(f"{tmp_path}/topic")
    folders = deliver.LakeFolders(f"{tmp_path}/lake")
    move, moved = store.Store.move, []

    def breaking(self, source, target):
        if "/batch-0/" in source:
            moved.append(source)
            if len(moved) == 30:
                raise OSError("cut off")
        move(self, source, target)

    monkeypatch.setattr(store.Store, "move", breaking)
    with pytest.raises(StreamingQueryException):
        deliver.deliver(spark, f"{tmp_path}/topic", folders)
    assert 0 < len(store.Store(spark, folders.root).data_files(f"{folders.staging}/batch-0"))
    report = deliver.deliver(spark, f"{tmp_path}/topic", folders)
    assert report.rows == messages.count()
    held = deliver.delivered_and_diverted(spark, folders)
    batch = delivery.classify(messages)
    assert held.count() == report.rows
    lines = held.where("error_type is null").select("year", "month", "line")
    assert lines.exceptAll(batch.where("error_type is null").select("year", "month", "line")).count() == 0


def test_small_later_runs_add_one_file_per_month(spark, tmp_path):
    at = datetime.datetime(2025, 10, 1)

    def arrive(start, n):
        rows = [(i, "a", "k", bytearray(json.dumps({"album_release_date": f"2025-{1 + i % 3:02}-01"}).encode()), at, at) for i in range(start, start + n)]
        spark.createDataFrame(rows, schemas.MESSAGE).write.mode("append").parquet(f"{tmp_path}/topic")

    folders = deliver.LakeFolders(f"{tmp_path}/lake")
    files = lambda: len(store.Store(spark, folders.root).data_files(folders.raw))
    arrive(0, 4000)
    deliver.deliver(spark, f"{tmp_path}/topic", folders, rows_per_file=500)
    before = files()
    assert before > 3
    arrive(4000, 40)
    deliver.deliver(spark, f"{tmp_path}/topic", folders, rows_per_file=500)
    assert files() == before + 3
