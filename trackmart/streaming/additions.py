"""Count playlist additions per UTC hour from pages as they land.

An addition is a distinct (playlist_id, track uri, added_at); a page landed
twice, an item listed in many snapshots or a page arriving late still counts
it once.  Streaming de-duplication keeps the keys seen so far in the state
store (no watermark, because late pages must count), and a streaming
aggregation keeps the count per hour.  Every batch writes each part of the
state to the checkpoint, however little it holds, so there are few parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmart.functions.values import parse_timestamp
from trackmart.sources.files import materialize


#: Parts of the state of a new checkpoint; an earlier checkpoint keeps its own number.
STATE_PARTS = 32


def utc_hour(ts):
    """Start of the UTC hour of a timestamp, whatever the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def distinct_additions(pages: DataFrame) -> DataFrame:
    """(playlist_id, uri, added_at) of items with a track and a parsable added_at, de-duplicated."""
    items = pages.select("playlist_id", F.explode("items").alias("item")).where(
        F.col("item.track").isNotNull())
    keyed = items.select(
        "playlist_id", F.col("item.track.uri").alias("uri"),
        parse_timestamp(F.col("item.added_at")).alias("added_at"),
    ).where(F.col("added_at").isNotNull())
    return keyed.dropDuplicates(["playlist_id", "uri", "added_at"])


def hourly_additions(pages: DataFrame) -> DataFrame:
    """Distinct additions per UTC hour window start (batch or streaming plan)."""
    return distinct_additions(pages).groupBy(utc_hour(F.col("added_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("additions"))


def hourly_additions_stream(pages: DataFrame, checkpoint: str, table: str = "hourly_additions",
                            trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming count over a streaming DataFrame of pages; each trigger replaces ``table``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        materialize(batch, table)

    conf, key = pages.sparkSession.conf, "spark.sql.shuffle.partitions"
    writer = (hourly_additions(pages).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint)).trigger(**(trigger or {"availableNow": True}))
    before = conf.get(key)
    conf.set(key, min(int(before), STATE_PARTS))  # the query takes the settings over as it starts
    try:
        return writer.start()
    finally:
        conf.set(key, before)
