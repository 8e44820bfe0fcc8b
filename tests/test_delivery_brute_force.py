"""Stream-side jobs checked row by row against plain-Python versions."""

import base64
import binascii
import json
import os
import re

import pytest

from tracklake.plans import streams

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def route(obj):
    if "album_release_date" in obj and not isinstance(obj["album_release_date"], str):
        return "bad_date", None, None
    d = obj.get("album_release_date")
    if d is not None and len(d) >= 7:
        return None, d[:4], d[5:7]
    return None, "unknown", "unknown"


def body_outcome(raw: bytes):
    try:
        obj = json.loads(raw.decode("utf-8"))
    except UnicodeDecodeError:
        return ("bad_utf8", None, None), None
    except ValueError:
        return ("bad_json", None, None), None
    if not isinstance(obj, dict):
        return ("not_object", None, None), None
    return route(obj), obj


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_transform_envelopes(spark, which, request):
    folder = request.getfixturevalue(which)
    batches = spark.read.parquet(os.path.join(folder, "envelope_batches.parquet")).collect()
    got = {(r.invocation_id, r.position): r for r in streams.transform_envelopes(spark, folder).collect()}
    expected_count = 0
    for b in batches:
        for pos, rec in enumerate(b.records or []):
            expected_count += 1
            out = got[(b.invocation_id, pos)]
            assert out.recordId == rec.recordId
            try:
                raw = base64.b64decode(rec.data)
            except (binascii.Error, ValueError):
                assert (out.result, out.error_type, out.data) == ("ProcessingFailed", "bad_base64", rec.data)
                continue
            (error, year, month), obj = body_outcome(raw)
            if error:
                assert (out.result, out.error_type, out.year, out.data) == ("ProcessingFailed", error, None, rec.data)
            else:
                assert (out.result, out.error_type, out.year, out.month) == ("Ok", None, year, month)
                text = base64.b64decode(out.data).decode("utf-8")
                assert text.endswith("\n") and "\n" not in text[:-1]
                assert json.dumps(json.loads(text), sort_keys=True) == json.dumps(obj, sort_keys=True)
    assert len(got) == expected_count


def test_custom_transform_routes_by_arrival_month(spark, tiny):
    messages = {(r.shard_id, r.seq_no): r for r in spark.read.parquet(os.path.join(tiny, "track_messages.parquet")).collect()}
    out = streams.custom_transform_delivery(spark, tiny).collect()
    assert len(out) == spark.read.parquet(os.path.join(tiny, "track_messages.parquet")).count()
    for r in out:
        m = messages[(r.shard_id, r.seq_no)]
        (error, _, _), _ = body_outcome(bytes(m.data))
        error = None if error == "bad_date" else error
        assert r.error_type == error
        if error is None:
            assert (r.year, r.month) == (f"{m.arrival_ts.year:04d}", f"{m.arrival_ts.month:02d}")


def test_parse_delivered_lines_types(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet")).collect()
    expected = []
    for m in messages:
        (error, year, month), obj = body_outcome(bytes(m.data))
        if error:
            continue
        def text(k):
            return obj.get(k) if isinstance(obj.get(k), str) else None
        d = obj.get("duration_min")
        if isinstance(d, bool):
            d = None
        elif isinstance(d, (int, float)):
            d = float(d)
        elif isinstance(d, str) and DECIMAL.match(d):
            d = float(d.strip())
        else:
            d = None
        g = obj.get("genres")
        g = g if isinstance(g, list) and all(isinstance(x, str) for x in g) else None
        expected.append((text("track_id"), text("album_release_date"), year, month,
                         "nan" if d != d else d, tuple(g) if g is not None else None))
    got = [(r.track_id, r.album_release_date, r.year, r.month,
            "nan" if r.duration_min != r.duration_min else r.duration_min,
            tuple(r.genres) if r.genres is not None else None)
           for r in streams.parse_delivered_lines(spark, tiny).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_stream_distinct_tracks_within_five_percent(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet")).collect()
    exact = {}
    for m in messages:
        (error, _, _), obj = body_outcome(bytes(m.data))
        if error is None and isinstance(obj.get("track_id"), str):
            exact.setdefault(m.partition_key, set()).add(obj["track_id"])
    got = {r.partition_key: r.n_estimate for r in streams.stream_approx_distinct_tracks(spark, tiny).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)
