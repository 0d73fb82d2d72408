"""A stream catches up on many small files in one batch, as every batch has a fixed cost."""

import os

import pytest

from trackmart import jobs
from trackmart.schemas import EXPORT_LINE_SCHEMA
from tests import livedata
from tests.test_historic import LINES


@pytest.mark.parametrize("job", [
    jobs.stream_export_ingest,
    jobs.stream_hourly_additions,
    jobs.stream_live_snapshots,
    jobs.stream_live_genre_summary,
    jobs.hourly_live_refresh,
    jobs.daily_mart_refresh,
], ids=lambda job: job.__name__)
def test_small_files_share_a_batch(spark, scratch, job):
    lines = spark.createDataFrame([(i, *line) for i, line in enumerate(LINES)], EXPORT_LINE_SCHEMA)
    names = ("playlist_pages", "snapshot_manifests", "artist_profiles", "album_details", "export_lines")
    for name, df in zip(names, (*livedata.frames(spark), lines)):
        df.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    job(spark, scratch, folder=f"{scratch}/stream")
    assert [f for f in os.listdir(f"{scratch}/stream/checkpoint/commits") if f.isdigit()] == ["0"]
