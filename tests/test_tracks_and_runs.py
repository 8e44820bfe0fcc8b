"""Relistings, recordings, related artists and the run audit against plain versions of the same rules."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tracklake import schemas
from tracklake.operators import audit, recordings, related

SOURCE = "row_no long, " + ", ".join(f"{name} string" for name in schemas.SOURCE_COLUMNS[1:])


def listing(row_no, **values):
    return tuple(row_no if name == "row_no" else values.get(name) for name in schemas.SOURCE_COLUMNS)


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def plain_recordings(rows, tolerance):
    """All pairs of rows, linked one by one."""
    place = {name: i for i, name in enumerate(schemas.SOURCE_COLUMNS)}
    get = lambda row, name: row[place[name]]
    group = list(range(len(rows)))

    def minutes(row):
        try:
            return float(get(row, "track_duration_min"))
        except (TypeError, ValueError):
            return math.nan

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            names = [(get(a, n) or "").strip().lower() for n in ("artist_name", "track_name")]
            others = [(get(b, n) or "").strip().lower() for n in ("artist_name", "track_name")]
            near = all(names) and names == others and abs(minutes(a) - minutes(b)) * 60 <= tolerance + 1e-7
            same = get(a, "track_id") is not None and get(a, "track_id") == get(b, "track_id")
            if near or same:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = set()
    for g in set(group):
        own = [row for row, h in zip(rows, group) if h == g]
        tracks = {get(r, "track_id") for r in own} - {None}
        albums = {get(r, "album_id") for r in own} - {None}
        found |= {(track, min(tracks), len(tracks), len(albums)) for track in tracks}
    return found


@pytest.mark.parametrize("tolerance", [0, 2, 3])
def test_recordings_equal_links_between_all_pairs(spark, tolerance):
    picks = random.Random(tolerance)
    times = ["3", "3.0", " 3.03", "3.05", "3.10", "3.0333", "3.9", "1e20", "1e999", "", "3,1", None, "0", "-0.01"]
    rows = [
        listing(i, track_id=picks.choice([None, *(f"t{n}" for n in range(60))]), album_id=picks.choice([None, "a", "b", "c"]),
                artist_name=picks.choice(["Ana", " ana", "ÉVA", "éva ", "", None]), track_name=picks.choice(["One", "one ", "Two", "T wo"]),
                track_duration_min=picks.choice(times))
        for i in range(90)
    ]
    source = spark.createDataFrame(rows, SOURCE)
    result = [tuple(r) for r in recordings.same_recordings(source, tolerance).collect()]
    assert len(result) == len(set(result)) and set(result) == plain_recordings(rows, tolerance)


def test_no_recordings_without_rows(spark):
    assert recordings.same_recordings(spark.createDataFrame([], SOURCE)).collect() == []


def test_related_artists_equal_a_comparison_of_all_pairs(spark):
    picks = random.Random(5)
    genres = ["pop", " pop", "rock ", "jazz", "folk", "Folk", "", None, "dub", "ska", "soul", "punk", "house"]
    rows = []
    for i in range(400):
        artist = picks.choice([None, "", *(f"artist {n}" for n in range(70))])
        own = picks.sample(genres, picks.choice([0, 1, 1, 2, 3]))
        rows.append((f"t{i % 150}", "n", artist, "al", "a", 1.0, own if i % 40 else None, "2025-01-01", "2025", "01"))
    held, tracks = defaultdict(set), defaultdict(set)
    for track, _, artist, _, _, _, own, *_ in rows:
        if artist:
            tracks[artist].add(track)
            held[artist] |= {g.strip() for g in own or [] if g and g.strip()}
    expected = set()
    for a in held:
        scored = [(-len(held[a] & held[b]) / len(held[a] | held[b]), -len(tracks[b]), b) for b in held if b != a and held[a] & held[b]]
        expected |= {(a, i, b, len(held[a] & held[b]), -s) for i, (s, _, b) in enumerate(sorted(scored)[:10], 1)}
    result = related.related_artists(spark.createDataFrame(rows, schemas.RAW))
    assert {tuple(r) for r in result.collect()} == expected and result.count() == len(expected)
    assert related.related_artists(spark.createDataFrame([], schemas.RAW)).collect() == []


def test_records_of_runs_are_counted_once(spark):
    runs = spark.createDataFrame([(1, 5), (2, 0), (3, -4), (4, 3), (5, None)], "run_id long, n_records long")
    # Made-up messages: (sequence number, run, record); record 9 lies outside the run, run 7 is unknown.
    origins = [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, 3), (5, 1, 4), (6, 1, 4), (7, 1, 9), (8, 7, 1), (99, 4, 1)]
    outcomes = [(1, None), (2, None), (3, None), (4, "bad_json"), (5, "bad_json"), (6, None), (7, None), (8, None), (50, None)]
    origins = spark.createDataFrame([("s", *o) for o in origins], "shard_id string, seq_no long, run_id long, record_no long")
    frame = lambda rows: spark.createDataFrame([("s", *o) for o in rows], "shard_id string, seq_no long, error_type string")
    records = audit.record_lines(runs, origins, frame(outcomes))
    result = {r.run_id: tuple(r)[1:] for r in audit.audit_runs(runs, records).collect()}
    assert result == {1: (5, 2, 1, 1, 1), 2: (0, 0, 0, 0, 0), 3: (-4, 0, 0, 0, 0), 4: (3, 0, 0, 0, 3), 5: (None, 0, 0, 0, 0)}
    again = {tuple(r) for r in audit.to_send_again(records).collect()}
    assert again == {(1, 3, "diverted"), (1, 5, "missing"), (4, 1, "missing"), (4, 2, "missing"), (4, 3, "missing")}
    twice = audit.audit_runs(runs, audit.record_lines(runs, origins, frame(outcomes * 2)))
    assert {r.run_id: tuple(r)[1:] for r in twice.collect()}[1] == (5, 0, 3, 1, 1)


def test_records_are_listed_in_blocks(spark):
    runs = spark.createDataFrame([(1, 10), (2, 7), (3, 1)], "run_id long, n_records long")
    listed = Counter(map(tuple, audit.run_records(runs, block=5).collect()))
    assert listed == Counter((run, n) for run, last in ((1, 10), (2, 7), (3, 1)) for n in range(1, last + 1))
