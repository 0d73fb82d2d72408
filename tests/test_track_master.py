"""The merged record of each track, and the CSV files behind the historic feed."""

import datetime

from trackmart import jobs
from trackmart.plans import marts
from trackmart.schemas import TRACK_COLUMNS, TRACK_SCHEMA


def _rows(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in TRACK_COLUMNS) for r in rows], TRACK_SCHEMA)


def test_each_column_comes_from_the_best_row_that_has_it(spark):
    old, new = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)
    historic = _rows(spark, dict(track_uri="a", track_name="Newest", label="Red", isrc="X", added_at=new),
                     dict(track_uri="a", label="Blue", isrc="Y", popularity=9), dict(track_uri="", label="Red"), dict(label="Red"),
                     dict(track_uri="b", label="Blue", explicit=False), dict(track_uri="b", label="Red", explicit=True))
    live = _rows(spark, *[dict(track_uri="a", track_name="Live", label="", added_at=old)] * 2)
    a, b = sorted(marts.track_master(historic, live).collect(), key=lambda r: r.track_uri)
    assert (a.track_name, a.label, a.isrc, a.popularity, a.album_name) == ("Live", "Red", "X", 9, None)
    assert (a.first_added, a.last_added, a.in_live) == (old, new, True)
    assert (b.label, b.explicit, b.first_added, b.in_live) == ("Red", True, None, False)


def test_csv_files_keep_their_own_headers(spark, scratch):
    # Track rows made up for the test; the second file orders its columns differently and has one more.
    with open(f"{scratch}/one.csv", "w", newline="") as f:
        f.write('Track URI,Track Name,Popularity\r\nt1,One,10\rTrack URI,Track Name,Popularity\nt2,"Two, too",20\nt1,One,10\ncut\n')
    with open(f"{scratch}/two.csv", "w") as f:
        f.write("Popularity,Tempo,Track URI\n30,99,t3\n")
    rows = jobs.ingest_csv_files(spark, scratch, "csv_tracks").collect()
    assert sorted((r.track_uri, r.track_name, r.popularity) for r in rows) == [("t1", "One", 10), ("t2", "Two, too", 20), ("t3", None, 30)]
    (bad,) = spark.table("csv_tracks_quarantine").collect()
    assert (bad.source_file.rsplit("/", 1)[1], bad.line_no, bad.value) == ("one.csv", 6, "cut")


def test_lines_are_numbered_across_splits(spark, scratch):
    from trackmart.sources.files import read_numbered_lines

    with open(f"{scratch}/long.csv", "w") as f:
        f.writelines(f"{i}\n" for i in range(1, 20_001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_numbered_lines(spark, scratch)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.count() == 20_000 and lines.where("line_no != int(value)").isEmpty()
