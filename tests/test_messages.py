"""Message bodies: hand cases, a brute-force check over real messages, envelopes."""

import base64
import json
import os

import pytest

from tracklake import schemas
from tracklake.operators import delivery, envelopes

# Made-up bodies, one per outcome.
CASES = [
    (b'{"album_release_date":"2025-01-05","extra":1}', None, "2025", "01"),
    (b'{\n  "album_release_date": "2025-01-05"\n}', None, "2025", "01"),
    (b"{}", None, "unknown", "unknown"),
    (b'{"album_release_date":"2025"}', None, "unknown", "unknown"),
    (b'{"album_release_date":null}', "bad_date", None, None),
    (b'{"album_release_date":20250105}', "bad_date", None, None),
    (b"[1]", "not_object", None, None),
    (b"{bad", "bad_json", None, None),
    (b'{"a":1} trailing', "bad_json", None, None),
    (b'{"duration_min": NaN}', None, "unknown", "unknown"),
    (b"\xff{}", "bad_utf8", None, None),
]


def messages_of(spark, bodies):
    rows = [(i, "s0", "k", bytearray(b), None, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_classification_cases(spark):
    df = delivery.classify(messages_of(spark, [c[0] for c in CASES]))
    got = {r.seq_no: (r.error_type, r.year, r.month, r.line) for r in df.collect()}
    for i, (body, error, year, month) in enumerate(CASES):
        assert got[i][:3] == (error, year, month), (body, got[i])
        if error is None:
            assert "\n" not in got[i][3]
            assert json.loads(got[i][3]) == json.loads(body.decode()) or "NaN" in got[i][3]


def expected_outcome(body: bytes):
    try:
        obj = json.loads(body.decode("utf-8"))
    except UnicodeDecodeError:
        return "bad_utf8", None, None
    except ValueError:
        return "bad_json", None, None
    if not isinstance(obj, dict):
        return "not_object", None, None
    if "album_release_date" in obj and not isinstance(obj["album_release_date"], str):
        return "bad_date", None, None
    d = obj.get("album_release_date")
    if d is not None and len(d) >= 7:
        return None, d[:4], d[5:7]
    return None, "unknown", "unknown"


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_classification_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    messages = spark.read.parquet(os.path.join(folder, "track_messages.parquet"))
    got = delivery.classify(messages).select("shard_id", "seq_no", "data", "error_type", "year", "month", "line")
    for r in got.collect():
        assert (r.error_type, r.year, r.month) == expected_outcome(bytes(r.data))
        if r.error_type is None:
            text = bytes(r.data).decode("utf-8")
            assert r.line == text.replace("\r", " ").replace("\n", " ")


def test_reconciliation_laws(spark, tiny):
    messages = spark.read.parquet(os.path.join(tiny, "track_messages.parquet"))
    rec = delivery.reconcile(delivery.classify(messages)).collect()
    assert all(r.n_messages == r.n_delivered + r.n_diverted for r in rec)
    assert sum(r.n_messages for r in rec) == messages.count()


def test_envelopes(spark):
    # Made-up records: valid, line-wrapped, not base64, not an object, not UTF-8.
    good = base64.b64encode(b'{"album_release_date": "2019-09-19",\n "x": "\xc3\xa9"}').decode()
    wrapped = good[:10] + "\n" + good[10:]
    records = [
        ("r0", 1, good), ("r1", 2, wrapped), ("r2", 3, "A"),
        ("r3", 4, base64.b64encode(b"[1]").decode()), ("r4", 5, base64.b64encode(b"\xff").decode()),
    ]
    batches = spark.createDataFrame(
        [("inv1", "s", None, records), ("inv2", "s", None, [])],
        "invocation_id string, delivery_stream string, received_at timestamp, "
        "records array<struct<recordId:string,approximateArrivalTimestamp:bigint,data:string>>",
    )
    out = {r.recordId: r for r in envelopes.transform_records(batches).collect()}
    assert len(out) == 5
    for rid in ("r0", "r1"):
        r = out[rid]
        assert (r.result, r.error_type, r.year, r.month) == ("Ok", None, "2019", "09")
        text = base64.b64decode(r.data).decode("utf-8")
        assert text.endswith("\n") and text.count("\n") == 1
        assert json.loads(text) == {"album_release_date": "2019-09-19", "x": "é"}
    assert (out["r2"].result, out["r2"].error_type, out["r2"].data) == ("ProcessingFailed", "bad_base64", "A")
    assert out["r3"].error_type == "not_object" and out["r4"].error_type == "bad_utf8"
    assert out["r2"].position == 2
