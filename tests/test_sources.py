"""Sources and sinks: round trips, calendars, table replacement and rerun stability."""

import datetime
import glob

from trackmart import jobs
from trackmart.operators import conform, rename_and_trim
from trackmart.schemas import TRACK_SCHEMA, TRACK_COLUMNS
from trackmart.sources import files
from tests.helpers import rows_of


def test_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([("a,b",), ('x "y"',), ("",)], "value string")
    files.write_lines(df, f"{scratch}/lines")
    assert rows_of(files.read_lines(spark, f"{scratch}/lines")) == rows_of(df)


def test_read_csv_strings(spark, scratch):
    text = "\n".join([
        '"id","name","n"',
        '1,"say ""hi"", ok",3',
        '2,12" mix,4',
        '"id","name","n"',
        '3,short',
        '4,,5',
    ])
    path = f"{scratch}/export.csv"
    with open(path, "w") as fh:
        fh.write(text + "\n")
    df = files.read_csv_strings(spark, path)
    got = sorted(((r.id, r.name, r.n, r._corrupt_record) for r in df.collect()), key=repr)
    assert got == sorted([(None, None, None, "3,short"), ("1", 'say "hi", ok', "3", None),
                          ("2", "12 mix", "4", None), ("4", None, "5", None)], key=repr)
    plain = files.read_csv_strings(spark, path, repair=False)
    assert plain.columns[:3] == ["id", "name", "n"]


def test_rename_trim_and_conform(spark):
    df = spark.createDataFrame([(" 1 ", " x ")], "`Disc Number` string, `Track Name` string")
    renamed = rename_and_trim(df, {"Disc Number": "disk_number", "Track Name": "track_name"})
    assert tuple(renamed.first()) == ("1", "x")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("disk_number", T.IntegerType()), T.StructField("track_name", T.StringType())])
    assert tuple(conform(renamed, schema).first()) == (1, "x")


def _tracks(spark):
    rows = [tuple({"track_uri": "t1", "release_date": datetime.date(1500, 1, 1), "popularity": 7,
                   "added_at": datetime.datetime(2020, 1, 2, 3, 4, 5), "duration_min": 1 / 3}.get(c)
                  for c in TRACK_COLUMNS)]
    return spark.createDataFrame(rows, TRACK_SCHEMA)


def test_ndjson_round_trip_keeps_nulls(spark, scratch):
    df = _tracks(spark)
    files.write_ndjson(df, f"{scratch}/json")
    text = "".join(open(p).read() for p in glob.glob(f"{scratch}/json/part-*"))
    assert '"track_name":null' in text
    back = files.load_ndjson(spark, f"{scratch}/json", "json_round_trip", TRACK_SCHEMA)
    assert rows_of(back) == rows_of(df)


def test_parquet_calendars(spark, scratch):
    df = _tracks(spark)
    files.write_parquet(df, f"{scratch}/corrected")
    files.write_parquet(df, f"{scratch}/legacy", rebase="LEGACY")
    import duckdb
    got = duckdb.execute(f"SELECT release_date FROM read_parquet('{scratch}/corrected/*.parquet')").fetchall()
    assert got == [(datetime.date(1500, 1, 1),)]
    legacy = duckdb.execute(f"SELECT release_date FROM read_parquet('{scratch}/legacy/*.parquet')").fetchall()
    assert legacy != got
    assert files.load_parquet(spark, f"{scratch}/corrected", "cal").first().release_date == datetime.date(1500, 1, 1)


def test_materialize_replaces_the_table(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    files.materialize(a, "replace_me")
    files.materialize(b, "replace_me")
    assert sorted(r.x for r in files.read_table(spark, "replace_me").collect()) == [2, 3]


def test_build_marts_rerun_is_identical(spark, data_root):
    d = f"{data_root}/sf0.001"
    jobs.build_marts(spark, d, database=None)
    first = {t: rows_of(spark.table(t)) for t in ("tracks", "genre_summary", "artist_collaborations")}
    jobs.build_marts(spark, d, database=None)
    for t, rows in first.items():
        assert rows_of(spark.table(t)) == rows


def test_playlist_pages_from_json_lines(spark, scratch):
    from tests import livedata
    from trackmart.schemas import PAGE_SCHEMA
    pages = spark.createDataFrame(livedata.PAGES, PAGE_SCHEMA)
    pages.write.mode("errorifexists").json(f"{scratch}/pages")
    back = files.read_playlist_pages(spark, f"{scratch}/pages")
    assert back.schema == PAGE_SCHEMA
    items = files.page_items(back)
    # an empty page adds nothing; a null track stays an item until the feed drops it
    assert items.count() == sum(len(p[5]) for p in livedata.PAGES)
    assert rows_of(items.select("page_id", "item_pos", "item.track.uri")) == \
        rows_of(files.page_items(pages).select("page_id", "item_pos", "item.track.uri"))


def test_a_table_is_there_whole_while_it_is_replaced(spark):
    import threading

    seen, stop = [], threading.Event()
    versions = [spark.range(i * 1000, i * 1000 + 1000).repartition(4) for i in range(8)]
    files.materialize(versions[0], "replaced_test")

    def read():
        while not stop.is_set():
            seen.append(tuple(spark.newSession().sql("SELECT min(id), max(id), count(*) FROM replaced_test").first()))

    reader = threading.Thread(target=lambda: _caught(read, seen))
    reader.start()
    for v in versions[1:]:
        files.materialize(v, "replaced_test")
    stop.set()
    reader.join()
    assert len(seen) > 1 and all(hi - lo == 999 and n == 1000 for lo, hi, n in seen)
    assert spark.table("replaced_test").agg({"id": "max"}).first()[0] == 7999
    # another schema replaces it too
    assert files.materialize(spark.range(3).selectExpr("id", "'x' name"), "replaced_test").columns == ["id", "name"]


def _caught(read, seen):
    try:
        read()
    except Exception as e:
        seen.append((0, 0, repr(e)))
