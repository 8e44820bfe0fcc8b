"""Hand-derived cases for the release-date, genre, duration, daily and monthly rules."""

import math

import pytest
from pyspark.sql import functions as F

from tracklake.operators import marts, payload, profile
from tracklake.functions import dates

# Made-up source rows covering the odd cases of each rule.
EDGE_ROWS = [
    ("t1", "Ana", "folk, indie folk", "2025-01-05", "3.5"),
    ("t2", "Ana", "", "2025-01-05", "4.25"),
    ("t3", "Ñu/Ø", "N/A", "2025-01-05", "4.25"),
    ("t4", "", "pop,", "2025-01", "3"),
    ("t5", "ana", "rock", "1999", "2"),
    ("t6", "Bo", "rock", "1987", "4"),
    ("t7", "Bo", "jazz", "2024-12-31", "1.5"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [
        (i, tid, "name", "1", "1", "False", artist, "1", "1", genres, "alb", "Album",
         date, "10", "album", duration)
        for i, (tid, artist, genres, date, duration) in enumerate(EDGE_ROWS)
    ]
    cols = ("row_no long, track_id string, track_name string, track_number string, "
            "track_popularity string, explicit string, artist_name string, artist_popularity string, "
            "artist_followers string, artist_genres string, album_id string, album_name string, "
            "album_release_date string, album_total_tracks string, album_type string, "
            "track_duration_min string")
    return spark.createDataFrame(rows, cols)


def raw_from(source):
    pay = payload.to_payload(source)
    d = F.col("album_release_date")
    return pay.withColumns({"year": dates.year_label(d), "month": dates.month_label(d)}).drop("row_no")


def test_genres_keep_spaces_and_empty_pieces(edge):
    got = {r.track_id: r.genres for r in payload.to_payload(edge).collect()}
    assert got["t1"] == ["folk", " indie folk"]
    assert got["t2"] == []
    assert got["t3"] == ["N/A"]
    assert got["t4"] == ["pop", ""]


def test_release_keys(edge):
    got = {r.row_no: (r.routing_key, r.year, r.month, r.day) for r in payload.release_keys(edge).collect()}
    assert got[0] == ("2025-01", "2025", "01", "05")
    assert got[3] == ("2025-01", "2025", "01", "")
    assert got[4] == ("1999", "unknown", "unknown", "")
    assert got[6] == ("2024-12", "2024", "12", "31")


def test_odd_dates(spark):
    # Made-up release-date texts, including junk.
    df = spark.createDataFrame(
        [(" 2020-05-01",), ("not a date",), (None,), ("",)], "album_release_date string"
    )
    d = F.col("album_release_date")
    rows = df.select(
        dates.routing_key(d), dates.year_label(d), dates.month_label(d), dates.day_label(d),
        dates.date_shape(d),
    ).collect()
    assert tuple(rows[0]) == (" 2020-0", " 202", "-0", "-0", "other")
    assert tuple(rows[1]) == ("not a d", "not ", " d", "te", "other")
    assert tuple(rows[2]) == (None, "unknown", "unknown", None, "null")
    assert tuple(rows[3]) == ("", "unknown", "unknown", "", "empty")


def test_daily_ranks_with_tie_break(edge):
    got = {r.track_id: (r.day, r.rank) for r in marts.longest_per_day(raw_from(edge)).collect()}
    assert got == {
        "t1": ("05", 3), "t2": ("05", 1), "t3": ("05", 2), "t4": ("", 1),
        "t5": ("", 2), "t6": ("", 1), "t7": ("31", 1),
    }


def test_monthly_totals(edge):
    got = {(r.year, r.month): tuple(r)[2:] for r in marts.duration_per_month(raw_from(edge)).collect()}
    assert got[("2024", "12")] == pytest.approx((1.5, 90.0, 0.025))
    assert got[("2025", "01")] == pytest.approx((15.0, 900.0, 0.25))
    assert got[("unknown", "unknown")] == pytest.approx((6.0, 360.0, 0.1))


def test_profile(edge):
    rows = {(r.section, r.key): r.n for r in profile.profile_keys(edge).collect()}
    assert rows[("distinct_artists", None)] == 4
    assert rows[("artist", "Ana")] == 2 and rows[("artist", "ana")] == 1
    assert rows[("artist", "Ñu/Ø")] == 1 and ("artist", "") not in rows
    assert rows[("year", "2025")] == 4 and rows[("year", "2024")] == 1
    assert rows[("year_month", "2025-01")] == 4 and ("year", "1999") not in rows


def test_twelve_tracks_one_day_keeps_smaller_id(spark):
    # Made-up tracks of one day; the 10th and 11th longest tie.
    rows = [(f"id{i:02d}", "n", "a", "al", "x", 5.0 - i * 0.1 if i < 9 else 4.0, [], "2020-01-01", "2020", "01")
            for i in range(12)]
    raw = spark.createDataFrame(rows, "track_id string, track_name string, artist string, album string, "
                                "album_id string, duration_min double, genres array<string>, "
                                "album_release_date string, year string, month string")
    got = marts.longest_per_day(raw).orderBy("rank").collect()
    assert len(got) == 10
    assert [r.track_id for r in got][-1] == "id09"


def test_nan_first_null_last_and_exact_sum(spark):
    # Made-up durations: NaN, null and a number on one day.
    raw = spark.createDataFrame(
        [("a", float("nan")), ("b", None), ("c", 3.0)],
        "track_id string, duration_min double",
    ).select(
        "track_id", F.lit("n").alias("track_name"), F.lit("x").alias("artist"), F.lit("al").alias("album"),
        F.lit("i").alias("album_id"), "duration_min", F.lit("2020-01-01").alias("album_release_date"),
        F.lit("2020").alias("year"), F.lit("01").alias("month"),
    )
    order = [r.track_id for r in marts.longest_per_day(raw).orderBy("rank").collect()]
    assert order == ["a", "c", "b"]
    total = marts.duration_per_month(raw).first().total_duration_min
    assert math.isnan(total)
    only_null = raw.where("track_id = 'b'")
    assert marts.duration_per_month(only_null).first().total_duration_min is None


def test_duration_parsing(spark):
    from tracklake.functions import numbers

    # Made-up duration texts.
    values = ["3", "3.42", " 4.5", "1e1", "", "3,42", "N/A", "+2.", ".5", "1_0", None, "3.07d"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(numbers.parse_decimal("s")).collect()]
    assert got == [3.0, 3.42, 4.5, 10.0, None, None, None, 2.0, 0.5, None, None, None]
