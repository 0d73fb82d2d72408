"""The stream jobs go on where an earlier call ended, and then equal the batch jobs."""

import os

import pytest

from trackmart import jobs
from trackmart.plans import historic as hist
from trackmart.sources.inputs import INPUT_TABLES
from trackmart.streaming.additions import hourly_additions
from tests.helpers import rows_of

JOBS = {
    "snapshot_manifests": ("written_at", [jobs.stream_live_snapshots, jobs.hourly_live_refresh]),
    "export_lines": ("source_file", [jobs.stream_export_ingest]),
    "playlist_pages": ("page_id", [jobs.stream_hourly_additions]),
}


def batch_result(spark, data, job):
    if job is jobs.stream_live_snapshots:
        return jobs.live_rows(spark, data)
    if job is jobs.hourly_live_refresh:
        return jobs.hourly_live_refresh(spark, data, "live_in_one_go")
    table = spark.read.parquet(f"{data}/{'export_lines' if job is jobs.stream_export_ingest else 'playlist_pages'}.parquet")
    return hist.ingest_historic(table) if job is jobs.stream_export_ingest else hourly_additions(table)


@pytest.mark.parametrize("landing", JOBS)
def test_resumes_after_more_rows_have_landed(spark, data_root, scratch, landing):
    for name in INPUT_TABLES:
        if name != landing:
            os.symlink(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    order, streams = JOBS[landing]
    table = spark.read.parquet(f"{data_root}/sf0.001/{landing}.parquet")
    keys = sorted({r[0] for r in table.select(order).collect()})
    middle = keys[len(keys) // 2]
    if landing == "snapshot_manifests":  # a call ends the last hour that it sees
        middle = middle.replace(minute=0, second=0, microsecond=0)
    for part in (table[order] < middle, table[order] >= middle):
        table.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/{landing}.parquet")
        results = [rows_of(job(spark, scratch, f"resumed_{i}", folder=f"{scratch}/stream{i}")) for i, job in enumerate(streams)]
    assert results == [rows_of(batch_result(spark, scratch, job)) for job in streams]
