"""The hourly refresh: its log, restarts, late and repeated manifests, and the table it keeps."""

import datetime

import pytest

from trackmart import jobs
from trackmart.plans import live as lv
from trackmart.schemas import MANIFEST_SCHEMA
from trackmart.streaming import HourlyRefresh
from tests import livedata
from tests.helpers import rows_of

H = datetime.timedelta(hours=1)


def manifest(snapshot, at, playlist="any"):
    return (snapshot, playlist, 1, 1, livedata.T0 + at)


def item(uri):
    return livedata.item(livedata.track(uri, uri, ["a1"], "alb1"))


#: Snapshots 1 to 5 are of P1, 6 and 7 of P2; 4 holds no track.
PAGES = [(i, i, "P1" if i < 6 else "P2", 0, livedata.T0, [item(f"track:{i}"), item(f"track:{i}"), item("track:0")] if i != 4 else [])
         for i in range(1, 8)]
BATCHES = [
    [manifest(1, 0.2 * H), manifest(2, 0.9 * H)],  # 1 is overtaken within the hour
    [manifest(6, 1 * H), manifest(6, 1.1 * H, "P1"), manifest(1, 1.2 * H)],  # written on the hour; repeated; late
    [manifest(3, 1.3 * H), manifest(4, 1.4 * H), manifest(5, 5.5 * H)],
    [manifest(3, 5.6 * H), manifest(7, 5.7 * H)],
]
LOG = [(1, "P1", 2, None, 2), (2, "P1", 3, 2, 2), (2, "P2", 6, None, 2), (6, "P1", 5, 3, 2), (6, "P2", 7, 6, 2)]


def log_of(refresh):
    return sorted(((r.refreshed_at - livedata.T0) // H, *tuple(r)[1:]) for r in refresh.log().collect())


@pytest.fixture()
def inputs(spark):
    _, _, artists, albums = livedata.frames(spark)
    return spark.createDataFrame(PAGES, livedata.PAGE_SCHEMA), artists, albums


def refresh_of(spark, inputs, folder, table):
    return HourlyRefresh(spark, folder, *(lambda x=x: x for x in inputs), table=table)


def test_log_and_table_over_restarts(spark, scratch, inputs):
    for i, rows in enumerate(BATCHES + [BATCHES[0]]):  # the first batch lands again at the end
        spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{scratch}/manifests/{i}")
        stream = spark.readStream.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", True).parquet(f"{scratch}/manifests")
        refresh = refresh_of(spark, inputs, f"{scratch}/refresh", "live_hourly_test")  # a new one each time
        refresh.start(stream).awaitTermination()
        assert log_of(refresh) == [r for r in LOG if r[0] <= (0, 1, 5, 5, 5)[i]]
    refresh.finish()
    refresh.finish()
    assert log_of(refresh) == LOG
    manifests = spark.createDataFrame([m for b in BATCHES for m in b], MANIFEST_SCHEMA)
    assert rows_of(spark.table("live_hourly_test")) == rows_of(lv.ingest_live(inputs[0], manifests, *inputs[1:]))


def test_one_batch_of_many_hours_gives_the_same_log(spark, scratch, inputs):
    refresh = refresh_of(spark, inputs, scratch, "live_hourly_once")
    refresh.step("all", spark.createDataFrame([m for b in BATCHES for m in b], MANIFEST_SCHEMA))
    refresh.finish()
    assert log_of(refresh) == LOG


def test_a_step_that_failed_is_done_again_and_a_finished_one_is_not(spark, scratch, inputs, monkeypatch):
    refresh = refresh_of(spark, inputs, scratch, "live_hourly_replay")
    batches = [spark.createDataFrame(b, MANIFEST_SCHEMA) for b in BATCHES]
    refresh.step("batch 0", batches[0])
    albums, refresh.albums = refresh.albums, lambda: 1 / 0  # fails after the log of the batch is written
    with pytest.raises(ZeroDivisionError):
        refresh.step("batch 1", batches[2])
    refresh.albums = albums
    assert log_of(refresh) == []
    for i in (0, 1, 1, 2, 2, 3):
        refresh.step(f"batch {i}", batches[i])
    refresh.finish()
    assert log_of(refresh) == LOG


def test_query_ends_with_the_live_table(spark, data_root):
    log = jobs.hourly_live_refresh(spark, f"{data_root}/odd", "live_hourly_odd")
    assert log.groupBy("refreshed_at", "playlist_id").count().where("count > 1").isEmpty()
    assert rows_of(spark.table("live_hourly_odd")) == rows_of(jobs.live_rows(spark, f"{data_root}/odd"))
