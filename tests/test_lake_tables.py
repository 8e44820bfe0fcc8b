"""Jobs that change registered tables: compaction, recovery, removal of an artist, the track master."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.plans import compaction, lake_tables, master
from tracklake.plans import marts as mart_io
from tracklake.sources.store import Store
from tracklake.streaming import deliver, recovery

AT = datetime.datetime(2025, 10, 1)


def rows_of(df):
    return Counter(map(repr, map(tuple, df.collect())))


def test_compaction_keeps_every_line_once(spark, tmp_path):
    picks = random.Random(4)
    for _ in range(5):
        rows = [(picks.choice(["é x", "", "{}", "long " * 20]), picks.choice(["2025", "a/b"]), picks.choice(["01", "1", ""])) for _ in range(60)]
        lines = spark.createDataFrame(rows, "value string, year string, month string")
        lines.repartition(2).write.mode("append").partitionBy("year", "month").text(f"{tmp_path}/lines")
    table = compaction.register_lines(spark, f"{tmp_path}/lines", "compaction_tests", "lines")
    before = rows_of(spark.table(table))
    report = compaction.compact(spark, table, f"{tmp_path}/first", target=1200).collect()
    assert rows_of(spark.table(table)) == before
    assert len(report) == 6 and sum(r.n_lines for r in report) == 300
    assert all(r.n_files_after < r.n_files_before for r in report) and max(r.n_files_after for r in report) > 1
    assert sum(r.n_files_after for r in report) == len(Store(spark, str(tmp_path)).data_files(f"{tmp_path}/first"))
    compaction.compact(spark, table, f"{tmp_path}/second")  # now with room for all lines of a month
    assert rows_of(spark.table(table)) == before
    again = compaction.compact(spark, table, f"{tmp_path}/third").collect()
    assert {(r.n_files_before, r.n_files_after) for r in again} == {(1, 1)}
    assert Store(spark, str(tmp_path)).data_files(f"{tmp_path}/third") == []
    assert rows_of(spark.table(table)) == before


def test_corrected_records_are_delivered_once(spark, tmp_path):
    folders = deliver.LakeFolders(f"{tmp_path}/lake")
    good = lambda month: bytearray(f'{{"album_release_date": "2025-{month}-01"}}'.encode())
    # Made-up diverted records: 1 repeated, 2 sound by itself, 3 with two corrections, 4 without any, 5 with a bad one.
    errors = [(n, "s", "k", bytearray(b"broken") if n != 2 else good("02"), None, AT, "bad_json") for n in (1, 1, 2, 3, 4, 5)]
    deliver.write_errors(spark.createDataFrame(errors, f"{schemas.MESSAGE}, error_type string"), folders.errors)
    later = AT + datetime.timedelta(hours=1)
    fixes = [("s", 1, AT, good("01")), ("s", 1, AT, good("01")), ("s", 3, AT, bytearray(b"[]")), ("s", 3, later, good("03")),
             ("s", 5, AT, good("05")), ("s", 5, later, bytearray(b"[1]")), ("s", 9, AT, good("09")), ("t", 4, AT, good("04"))]
    fixes = spark.createDataFrame(fixes, "shard_id string, seq_no long, fixed_at timestamp, data binary")
    expected = {(1, "01", None), (2, "02", None), (3, "03", None), (4, None, "bad_json"), (5, None, "not_object")}
    for _ in range(2):
        outcomes = recovery.recover_diverted(spark, folders, fixes)
        assert {(r.seq_no, r.month, r.error_type) for r in outcomes.collect()} == expected
        assert outcomes.count() == 5
        assert sorted(r.month for r in deliver.read_raw_lines(spark, folders.raw).collect()) == ["01", "02", "03"]
        assert sorted(r.seq_no for r in recovery.read_failing(spark, folders).collect()) == [4, 5]
    assert [tuple(r) for r in recovery.recovery_report(outcomes).collect()] == [("bad_json", 5, 3)]


def test_a_recovery_cut_off_while_its_files_move_is_completed(spark, tmp_path, monkeypatch):
    folders = deliver.LakeFolders(f"{tmp_path}/lake")
    body = bytearray(b'{"album_release_date": "2025-01-01"}')
    errors = spark.createDataFrame([(n, "s", "k", body, None, AT, "bad_json") for n in range(3)], f"{schemas.MESSAGE}, error_type string")
    deliver.write_errors(errors, folders.errors)
    none = spark.createDataFrame([], "shard_id string, seq_no long, fixed_at timestamp, data binary")
    with monkeypatch.context() as patch:
        patch.setattr(Store, "move_data_files", lambda *_: (_ for _ in ()).throw(OSError("cut off")))
        with pytest.raises(OSError):
            recovery.recover_diverted(spark, folders, none)
    assert recovery.recover_diverted(spark, folders, none).where("error_type is null").count() == 3
    assert deliver.read_raw_lines(spark, folders.raw).count() == 3


def tracks(spark, rows):
    full = [(f"t{i}", "name", artist, "album", "a", minutes, ["x"], date, date[:4], date[5:7]) for i, (artist, minutes, date) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW)


def test_clean_rows_stay_the_same(spark, tmp_path):
    nan = float("nan")
    row = ("t", "é", None, "", "a", nan, ["x", " y"], None, "2025", "01")
    other = ("t", "é", "", "", "a", nan, [" y", "x"], None, "", "")
    rows = spark.createDataFrame([row, row, other, row, other], schemas.RAW)
    clean = lake_tables.store_without_copies(rows, f"{tmp_path}/once", "clean_tests")
    assert (clean.rows, clean.copies) == (2, 3)
    first = mart_io.read_raw_table(spark, clean.table).select(rows.columns)
    assert rows_of(first) == {repr(row): 1, repr(other): 1}
    again = lake_tables.store_without_copies(first, f"{tmp_path}/twice", "clean_tests", "again")
    assert (again.rows, again.copies) == (2, 0)


def test_the_master_table_does_not_depend_on_how_it_is_loaded(spark, tmp_path):
    picks = random.Random(6)
    names = [name for name in schemas.SOURCE_COLUMNS if name not in ("row_no", "track_id")]
    rows = [(i, picks.choice("tTuvw"), *(picks.choice(["", None, "x"]) if name == "track_name" else "same" for name in names)) for i in range(80)]
    source = spark.createDataFrame(rows, "row_no long, " + ", ".join(f"{name} string" for name in ["track_id", *names]))
    results = []
    for load, cuts in enumerate([(80,), (1, 80), (13, 14, 40, 80)]):
        table, low = f"master_tests.load_{load}", 0
        for part, high in enumerate(cuts):
            batch = source.where(F.col("row_no").between(low, high - 1))
            master.update_master(spark, table, batch, f"{tmp_path}/{load}-{part}")
            low = high
        results.append(rows_of(master.current_tracks(spark, table)))
    assert results[0] == results[1] == results[2]
    held = master.current_tracks(spark, table).collect()
    assert sum(r.n_listings for r in held) == 80
    for r in held:
        own = [row for row in rows if row[1] == r.track_id]
        assert r.n_changes == sum(a[2:] != b[2:] for a, b in zip(own, own[1:])) and r.track_name == own[-1][2]
