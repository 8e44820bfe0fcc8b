"""CSV staging keeps every value exactly; the row limit follows the order column."""

import json
import tempfile

from tracklake.sources import staging


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_csv_quoting_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows: doubled quotes, a quoted comma, a quoted line break,
    # an explicit empty field, padding, non-ASCII text and a short line.
    write_text(
        f"{folder}/part-0.csv",
        'row_no,track_name,artist_name,track_duration_min\n'
        '1,"Say ""hi""","A, B",3.5\n'
        '2,"two\nlines",,4\n'
        '3, padded ,Ñu/Ø,""\n'
        '4,short\n',
    )
    out = tempfile.mkdtemp(prefix="ndjson-") + "/out"
    n = staging.stage_csv(spark, folder, out)
    assert n == 4
    rows = {r.row_no: r for r in staging.read_ndjson(spark, out, ["row_no", "track_name", "artist_name", "track_duration_min"]).collect()}
    assert rows["1"].track_name == 'Say "hi"' and rows["1"].artist_name == "A, B"
    assert rows["2"].track_name == "two\nlines" and rows["2"].artist_name == ""
    assert rows["3"].track_name == " padded " and rows["3"].artist_name == "Ñu/Ø"
    assert rows["3"].track_duration_min == ""
    assert rows["4"].artist_name == "" and rows["4"].track_duration_min == ""


def test_limit_keeps_first_rows_by_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-limit-")
    lines = ["row_no,track_id"] + [f"{i},t{i}" for i in range(10001, 0, -1)]
    write_text(f"{folder}/part-0.csv", "\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="ndjson-limit-") + "/out"
    n = staging.stage_csv(spark, folder, out, limit=10000, order_by="row_no")
    assert n == 10000
    kept = {int(r.row_no) for r in staging.read_ndjson(spark, out, ["row_no", "track_id"]).collect()}
    assert kept == set(range(1, 10001))


def test_json_array_files(spark):
    folder = tempfile.mkdtemp(prefix="arrays-")
    objects = [{"row_no": 1, "track_name": "a\nb \"q\""}, {"row_no": 2, "track_name": None},
               {"row_no": 2, "track_name": None}]
    write_text(f"{folder}/part-0.json", json.dumps(objects, indent=2, ensure_ascii=False))
    write_text(f"{folder}/part-1.json", json.dumps([{"row_no": 3, "track_name": "Ø"}], indent=2, ensure_ascii=False))
    rows = staging.read_json_arrays(spark, folder, "row_no bigint, track_name string").collect()
    assert sorted((r.row_no, r.track_name) for r in rows if r.track_name) == [(1, 'a\nb "q"'), (3, "Ø")]
    assert sum(1 for r in rows if r.row_no == 2 and r.track_name is None) == 2
