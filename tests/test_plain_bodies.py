"""Bodies that Spark's own functions decode are described as the general decoder describes them."""

import random

from tracklake.functions import bodies

VALUES = [
    '"x"', '"é\\n\\u00e9"', '"\\ud83d\\ude00"', '"\\ud83d"', "1", "1.50", "-0", "-0.0", "-2.5", "1e5", "123456789012345678901234", "NaN", "Infinity",
    "true", "null", "[]", '["a"]', '["a", 1]', "[null]", '{"a": 1}', "01", "1.", ".5", '"a\tb"', "'x'", '"\\x"', "nan", '"\x7f"', '[ "a" , "b\\"" ]',
]
KEYS = [*bodies.TEXT_FIELDS, "album_release_date", "duration_min", "genres", "extra", "Duration_min"]


def test_every_body_is_described_alike(spark):
    # Made-up bodies, sound and broken ones.
    picks = random.Random(1)
    rows = [None, b"", b"[1]", b"{", b"\xff{}", b"\xef\xbb\xbf{}", b'{"track_id": "' + b"a" * 200_000 + b'"}', b'{"a":' * 3000]
    for _ in range(3000):
        pairs = (f'"{picks.choice(KEYS)}"{picks.choice(["", " "])}: {picks.choice(VALUES)}' for _ in range(picks.randint(0, 4)))
        rows.append(("{" + picks.choice(["", "\n"]) + ", ".join(pairs) + "}" + picks.choice(["", "", " ", "\n", "x", "{}"])).encode())
    df = spark.createDataFrame([(i, None if row is None else bytearray(row)) for i, row in enumerate(rows)], "i int, data binary").repartition(3)
    found = {r["i"]: r["body"].asDict() for r in bodies.with_inspected_body(df, "data", "body").collect()}
    for i, row in enumerate(rows):
        expected = dict(zip(bodies._COLUMNS, bodies._inspect_one(row)))
        if expected.pop("duration_nan"):
            expected["duration_min"] = float("nan")
        assert repr(found[i]) == repr({name: expected[name] for name in found[i]}), row[:200]
