"""Keep the live table current from a stream of snapshot manifests.

A manifest is written once its snapshot has fully landed, so the stream is
of manifests rather than pages: a micro-batch can never see half a snapshot.
Every trigger reads the landed pages afresh, keeps the manifests of snapshots
that hold a track and raises the stored highest snapshot id per playlist.  Late manifests of older snapshots, repeated manifests and empty
snapshots therefore never change the published map.  After every trigger
only playlists whose published snapshot changed are flattened and enriched
again; the other playlists keep their stored rows.  Rows per playlist, the
live table and the published snapshot id per playlist are stored in that
order, the map last, so a batch replayed after a failure finds the same
changes and rebuilds the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmart.plans import live as lv
from trackmart.schemas import TRACK_COLUMNS
from trackmart.sources.files import materialize, no_rows, write_once


def published_map(manifests: DataFrame, pages: DataFrame, published: DataFrame) -> DataFrame:
    """Per playlist, the highest snapshot id that holds a track, among those announced now and before."""
    # The pages say whose snapshot it is; a manifest may name another playlist.
    tracked = lv.tracked_pages(pages).select("playlist_id", "snapshot_id")
    announced = manifests.select("snapshot_id").distinct().join(tracked, "snapshot_id").select("playlist_id", "snapshot_id")
    return announced.unionByName(published).groupBy("playlist_id").agg(F.max("snapshot_id").alias("snapshot_id"))


def _stored_or_empty(spark, table: str, like: DataFrame) -> DataFrame:
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)  # another session may have replaced it
        return spark.table(table)
    return no_rows(spark, like.schema)


def refresh_live_snapshots(
    manifests: DataFrame,
    pages: Callable[[], DataFrame],
    artists: Callable[[], DataFrame],
    albums: Callable[[], DataFrame],
    checkpoint: str,
    table: str = "live",
    published_table: str = "live_published",
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    trigger: dict | None = None,
    page_tracks: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the refresh; returns the running query.

    The stored tables belong to the checkpoint: a new checkpoint must start
    with new (or dropped) tables, and a restart reuses both.  A session that
    has read ``table`` sees later versions after ``REFRESH TABLE``.

    ``manifests`` is a streaming DataFrame of manifests.  ``pages``,
    ``artists`` and ``albums`` are functions returning the current landed
    pages and lookups, read afresh for every trigger.  ``derived`` maps
    table names to functions of the live table that are rebuilt after each
    publish.  ``trigger`` is passed to ``DataStreamWriter.trigger``, for
    example ``{"processingTime": "1 hour"}`` or ``{"availableNow": True}``.
    ``page_tracks`` returns the same pages as ``pages``, but may leave out all of
    an item except its track's uri, which is quicker to read.
    """
    rows_table = f"{table}_by_playlist"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old_map = _stored_or_empty(spark, published_table, batch.select("playlist_id", "snapshot_id"))
        new_map = materialize(published_map(batch, (page_tracks or pages)(), old_map), f"{published_table}_next")
        changed = new_map.join(old_map, ["playlist_id", "snapshot_id"], "left_anti")
        if changed.isEmpty() and spark.catalog.tableExists(table):
            return
        fresh = lv.snapshot_rows(changed, pages(), artists(), albums(), ["playlist_id"], lambda items: write_once(items, "live_items"))
        old_rows = _stored_or_empty(spark, rows_table, fresh)
        kept = old_rows.join(changed.select("playlist_id"), "playlist_id", "left_anti")
        rows = materialize(kept.unionByName(fresh), rows_table)
        live = materialize(rows.select(*TRACK_COLUMNS).dropDuplicates(), table)
        for name, fn in (derived or {}).items():
            materialize(fn(live), name)
        materialize(new_map, published_table)

    writer = (manifests.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
