"""Historic ingest over export lines built here, dirt included."""

import datetime

import pytest
from pyspark.sql import functions as F

from trackmart.plans import historic as hist
from trackmart.schemas import EXPORT_LINE_SCHEMA

HEADER = ('"Track URI","Track Name","Artist URI(s)","Artist Name(s)","Album URI","Album Name",'
          '"Album Release Date","Disc Number","Track Number","Track Duration (ms)","Explicit",'
          '"Popularity","ISRC","Added By","Added At","Artist Genres","Tempo","Label","Copyrights"')
# Same names in another order, for a second file.
HEADER_B = ('Label,Track URI,Track Name,Artist URI(s),Artist Name(s),Album URI,Album Name,'
            'Album Release Date,Disc Number,Track Number,Track Duration (ms),Explicit,Popularity,'
            'ISRC,Added By,Added At,Artist Genres,Copyrights')

# Export lines made up for the test, deliberately dirty: stray quotes, repeated lines
# and headers, cut-short and blank lines, noisy numbers and dates.
GOOD = ('t:1,Alpha,"a:1,a:2","Ann,Bob",al:1,Album One,2020-05,#1,3,210000 ms,true,7.0,ZZ1,u1,'
        '2020-03-04T05:06:07Z,"pop,rock",120.5,Red,"C x, P y"')
LINES = [
    ("f1", 1, HEADER),
    ("f1", 2, GOOD),
    ("f1", 3, GOOD),                     # exported twice: one record
    ("f1", 4, HEADER),                   # repeated header
    ("f1", 5, 't:2,Beta 12" edit,a:1,Ann,al:2,B,1999,1,1,1000,TRUE,-5,,u2,2020-03-04 05:06:07,,1,,'),
    ("f1", 6, 't:3,"a "b", c",a:1,Ann,al:2,B,1999,1,1,1000,true,5,,u2,x,,1,,'),   # quote next to comma
    ("f1", 7, "t:4,short"),              # too few fields
    ("f1", 8, ""),                       # blank line
    ("f1", 9, ' t:5 , Gamma ,a:3,Cy,al:3,C,0000,x,99999999999,1.2.3,yes,n/a,I5,u3,nope,"",1,"",'),
    ("f2", 1, HEADER_B),
    ("f2", 2, "Blue,t:6,Delta,a:4,Di,al:4,D,2001-02-03,2,4,60000,false,50,I6,u4,2021-01-01T00:00:00Z,jazz,"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, f, n, v) for i, (f, n, v) in enumerate(LINES)]
    return spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)


def test_classification(lines):
    got = {r.line_id: r.status for r in hist.classify_lines(lines).collect()}
    assert [got[i] for i in range(len(LINES))] == [
        "header", "parsed", "parsed", "header", "parsed", "quarantined", "quarantined",
        "quarantined", "parsed", "header", "parsed"]


def test_records(lines):
    rows = {r.track_uri: r for r in hist.ingest_historic(lines).collect()}
    assert set(rows) == {"t:1", "t:2", "t:5", "t:6"}
    a = rows["t:1"]
    assert (a.artist_uri, a.artist_names, a.release_date) == ("a:1,a:2", "Ann,Bob", datetime.date(2020, 5, 1))
    assert (a.disk_number, a.track_number, a.duration_min, a.explicit, a.popularity) == (1, 3, 3.5, True, 70)
    assert a.added_at == datetime.datetime(2020, 3, 4, 5, 6, 7)
    assert (a.artist_genres, a.label, a.copyrights) == ("pop,rock", "Red", "C x, P y")
    b = rows["t:2"]
    assert b.track_name == "Beta 12 edit"
    assert (b.explicit, b.popularity, b.isrc, b.release_date) == (None, 5, None, datetime.date(1999, 1, 1))
    c = rows["t:5"]
    assert c.track_name == "Gamma"
    assert (c.release_date, c.disk_number, c.track_number, c.duration_min, c.explicit, c.popularity,
            c.added_at, c.artist_genres) == (None, None, None, None, None, None, None, None)
    d = rows["t:6"]
    assert (d.label, d.track_name, d.duration_min, d.popularity) == ("Blue", "Delta", 1.0, 50)


def test_quarantine_lists_raw_lines(lines):
    got = sorted((r.source_file, r.line_no, r.value) for r in hist.quarantined_lines(hist.classify_lines(lines)).collect())
    assert got == [("f1", 6, LINES[5][2]), ("f1", 7, "t:4,short"), ("f1", 8, "")]


def test_file_summary(lines):
    got = {r.source_file: tuple(r)[1:] for r in hist.export_file_summary(hist.classify_lines(lines)).collect()}
    assert got == {"f1": (9, 2, 3, 4, 3), "f2": (2, 1, 0, 1, 1)}


def test_value_rejections(lines):
    got = {r.column_name: (r.non_empty, r.rejected)
           for r in hist.export_value_rejections(hist.classify_lines(lines)).collect()}
    assert len(got) == 7
    assert got["explicit"] == (5, 2)
    assert got["popularity"] == (5, 1)
    assert got["added_at"] == (5, 1)
    assert got["release_date"] == (5, 1)


def test_partitioning_does_not_matter(lines):
    once = sorted(map(repr, hist.ingest_historic(lines).collect()))
    spread = sorted(map(repr, hist.ingest_historic(lines.repartition(5)).collect()))
    assert once == spread


def test_repaired_lines(lines):
    got = {r.line_id: r.value for r in hist.repaired_lines(lines).collect()}
    assert got[4] == LINES[4][2].replace('12" edit', "12 edit")
    assert got[0] == HEADER
