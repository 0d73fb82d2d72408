"""Jobs over tables that are folders of part files, long fields and the order of stored marts."""

import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from trackmart import jobs
from trackmart.functions.text import csv_fields, is_valid_csv_line
from trackmart.plans import live as lv, marts
from trackmart.schemas import MANIFEST_SCHEMA
from trackmart.streaming import refresh_live_snapshots

TABLES = ("export_lines", "playlist_pages", "snapshot_manifests", "artist_profiles", "album_details")


def _in_parts(spark, data_root, scratch):
    """The smallest tables, each as three part files; export lines of one file lie in all of them."""
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_over_part_files_equal_the_batch_jobs(spark, data_root, scratch):
    d = _in_parts(spark, data_root, scratch)
    assert rows_of(jobs.stream_export_ingest(spark, d)) == rows_of(jobs.ingest_historic_export(spark, d))
    assert rows_of(jobs.stream_live_snapshots(spark, d)) == rows_of(jobs.load_live_tracks(spark, d))
    assert jobs.stream_hourly_additions(spark, d).agg(F.sum("additions")).first()[0] > 0


def test_snapshots_that_land_between_triggers_are_published(spark, data_root, scratch):
    def read(name):
        return spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))

    pages, manifests = read("playlist_pages"), read("snapshot_manifests")
    middle = manifests.agg(F.percentile_approx("snapshot_id", 0.5)).first()[0]

    def run(up_to):
        """Land pages and manifests, then resume from the same checkpoint."""
        stream = spark.readStream.schema(MANIFEST_SCHEMA).parquet(f"{scratch}/manifests")
        refresh_live_snapshots(stream, lambda: pages.where(F.col("snapshot_id") <= up_to), lambda: read("artist_profiles"),
                               lambda: read("album_details"), f"{scratch}/checkpoint", "live_resumed", "live_resumed_map").awaitTermination()
        spark.catalog.refreshTable("live_resumed")
        known = manifests.where(F.col("snapshot_id") <= up_to)
        expected = lv.ingest_live(pages, known, read("artist_profiles"), read("album_details"))
        assert rows_of(spark.table("live_resumed")) == rows_of(expected)

    manifests.where(F.col("snapshot_id") <= middle).write.parquet(f"{scratch}/manifests")
    run(middle)
    manifests.where(F.col("snapshot_id") > middle).write.mode("append").parquet(f"{scratch}/manifests")
    run(1 << 60)


def test_long_quoted_fields_and_a_final_carriage_return(spark):
    long = "x" * 100_000
    lines = spark.createDataFrame([(f'a,"{long}""",c',), ('a,"b"\r',)], "line string")
    (valid, fields), (returned, _) = lines.select(is_valid_csv_line("line"), csv_fields("line")).collect()
    assert valid and fields == ["a", long + '"', "c"]
    assert not returned


def test_stored_marts_come_back_in_order(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    for name in ("genre_summary", "tracks_by_year", "artist_popularity"):
        stored = getattr(jobs, name)(spark, data)
        rows = stored.collect()
        assert rows == stored.orderBy(*marts.ORDERS[name]()).collect() and len(rows) > 1
        plan = stored._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith("Sort"), name
