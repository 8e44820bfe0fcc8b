"""The physical plans keep their intended shape: pre-shuffle top-k, one scan
for the whole profile, partition pruning, column pruning, no Python in the marts."""

import os
import tempfile

from tracklake.operators import marts, profile


def plan_of(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_daily_limits_each_day_before_the_shuffle(spark, tiny, capsys):
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    plan = plan_of(marts.longest_per_day(raw), capsys)
    assert plan.count("WindowGroupLimit") >= 2
    assert "Python" not in plan
    assert "genres" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_monthly_aggregates_map_side_without_python(spark, tiny, capsys):
    raw = spark.read.parquet(os.path.join(tiny, "raw_tracks.parquet"))
    plan = plan_of(marts.duration_per_month(raw), capsys)
    assert "partial_sum" in plan and "Python" not in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "track_name" not in read_schema


def test_profile_scans_the_source_once(spark, tiny, capsys):
    source = spark.read.parquet(os.path.join(tiny, "track_source.parquet"))
    plan = plan_of(profile.profile_keys(source), capsys)
    assert "ReusedExchange" in plan
    final = plan.split("Final Plan")[1].split("Initial Plan")[0] if "Final Plan" in plan else plan
    assert final.count("FileScan parquet") == 1


def test_key_report_files_are_in_line_order(spark, odd):
    import glob
    import json

    from tracklake.plans import profiling
    from tracklake.session import checkpoint_root

    root = checkpoint_root(spark).replace("file:", "")
    before = set(glob.glob(f"{root}/tracklake/key-report-*"))
    returned = profiling.key_report(spark, odd).count()
    (folder,) = set(glob.glob(f"{root}/tracklake/key-report-*")) - before
    lines = [
        json.loads(line)
        for part in sorted(glob.glob(f"{folder}/key_report/part-*"))
        for line in open(part, encoding="utf-8")
    ]
    assert [entry["line_no"] for entry in lines] == list(range(1, returned + 1))
    assert lines[0]["section"] == "distinct_artists" and lines[0]["key"] is None


def test_message_bodies_are_decoded_once(spark, tiny, capsys):
    from tracklake.streaming import aggregates

    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    plan = plan_of(aggregates.delivered_payloads(messages), capsys)
    final = plan.split("Final Plan")[1].split("Initial Plan")[0] if "Final Plan" in plan else plan
    python_nodes = [line for line in final.splitlines() if "ArrowEvalPython" in line]
    assert len(python_nodes) == 1
    assert python_nodes[0].count("_inspect_batch(") == 1
