"""Structured Streaming jobs: live snapshot refresh by trigger and by the hour, incremental export ingest, hourly additions."""

from trackmart.streaming.snapshots import refresh_live_snapshots
from trackmart.streaming.exports import ingest_export_stream
from trackmart.streaming.additions import hourly_additions_stream
from trackmart.streaming.hourly import HourlyRefresh
from trackmart.streaming.daily import DailyMartRefresh

__all__ = ["refresh_live_snapshots", "ingest_export_stream", "hourly_additions_stream", "HourlyRefresh",
           "DailyMartRefresh"]
