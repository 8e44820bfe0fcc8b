"""Published messages against a plain-Python producer over the same rows."""

import json
import math
import os
import re

import pytest

from tracklake.operators import payload
from tracklake.plans import publishing

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_messages_match_python_producer(spark, which, request):
    folder = request.getfixturevalue(which)
    source = spark.read.parquet(os.path.join(folder, "track_source.parquet")).collect()
    expected = {}
    for r in source:
        d = r.track_duration_min
        if d is None or not DECIMAL.match(d):
            continue
        genres = r.artist_genres.split(",") if r.artist_genres else []
        expected[r.row_no] = (
            r.album_release_date[:7] if r.album_release_date is not None else None,
            {
                "track_id": r.track_id, "track_name": r.track_name, "artist": r.artist_name,
                "album": r.album_name, "album_id": r.album_id, "duration_min": float(d.strip()),
                "genres": genres, "album_release_date": r.album_release_date,
            },
        )
    got = publishing.publish_track_messages(spark, folder).collect()
    assert len(got) == len(expected)
    for m in got:
        key, body = expected[m.row_no]
        assert m.key == key
        value = json.loads(m.value)
        assert list(value) == list(body)
        assert all(
            math.isclose(value[k], body[k]) if k == "duration_min" else value[k] == body[k] for k in body
        )
    counts = publishing.ingest_counts(spark, folder).first()
    assert counts.rows_read == len(source)
    assert counts.rows_published == len(expected)
    assert counts.rows_read == counts.rows_published + counts.rows_quarantined


def test_infinite_durations_are_published_as_numbers(spark):
    # The title holds what looks like the field itself.
    title = '"duration_min":"Infinity"'
    rows = [(1, "1e999", title), (2, "-1e999", "b"), (3, "1.5", "c")]
    payload_rows = spark.createDataFrame(rows, "row_no long, track_duration_min string, track_name string").selectExpr(
        "*", "'t' AS track_id", "'a' AS artist_name", "'b' AS album_name", "'c' AS album_id", "'' AS artist_genres", "'2025' AS album_release_date"
    )
    messages = {m.row_no: json.loads(m.value) for m in payload.to_messages(payload.to_payload(payload_rows)).collect()}
    assert [messages[i]["duration_min"] for i in (1, 2, 3)] == [math.inf, -math.inf, 1.5]
    assert messages[1]["track_name"] == title
