"""Daily refresh of all marts from the playlists that changed, with a log of how each genre moved.

It takes the steps of the hourly refresh at every midnight (UTC) instead, with
the same safety against crashes and repeated batches.  The first step builds
the marts in full; every later one updates them from the rows that changed.
One batch may again bring many days: the log lists all of their runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackmart.operators.ordering import top_k
from trackmart.plans import live as lv
from trackmart.plans import mart_updates as mu
from trackmart.plans import marts
from trackmart.schemas import TRACK_COLUMNS, TRACK_SCHEMA
from trackmart.sources.files import load_parquet, no_rows
from trackmart.streaming.hourly import HourlyRefresh

_ROWS = "playlist_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACK_SCHEMA.fields)


class DailyMartRefresh(HourlyRefresh):
    """The refresh whose state lies in ``folder``; a restart takes the same folder.

    ``historic`` returns the historic feed, which is stored by the first step
    and stays.  ``database`` holds the marts under their usual names, the track
    table as ``tracks`` and the feeds as ``mart_historic`` and ``mart_live``.
    """

    period = 24 * 3600
    log_schema = ("refreshed_at timestamp, genre string, total_tracks long, avg_popularity double, "
                  "previous_total_tracks long")

    def __init__(self, spark: SparkSession, folder: str, historic: Callable[[], DataFrame], pages: Callable[[], DataFrame],
                 artists: Callable[[], DataFrame], albums: Callable[[], DataFrame], database: str | None = None,
                 page_tracks: Callable[[], DataFrame] | None = None):
        self.prefix = f"{database}." if database else ""
        super().__init__(spark, folder, pages, artists, albums, table=f"{self.prefix}mart_live", page_tracks=page_tracks)
        self.historic = historic

    def _part(self, path: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{path}/{name}")

    def _entries(self, news, pages, steps, stored):
        if steps:
            before = self.spark.read.schema(_ROWS).parquet(f"{steps[-1].rows_path}/rows")
            genres = self._part(steps[-1].rows_path, "genre_totals")
        else:
            before = no_rows(self.spark, _ROWS)
            genres = mu.totals(stored(self.historic().select(*TRACK_COLUMNS), "historic").withColumn("change", F.lit(1)), "genre_totals")
        rows = stored(lv.snapshot_rows(news, pages, self.artists(), self.albums(), ["playlist_id", "snapshot_id"],
                                       lambda items: stored(items, "items")), "snapshot_rows")
        changes = stored(mu.live_changes(news, rows, before), "changes")
        return mu.genre_log(changes, genres).select(
            self._time("run"), "genre", "total_tracks", "avg_popularity", "previous_total_tracks")

    def _rows(self, changed, pages, path, stored):
        # They are among those that the log was made from.
        return self._part(path, "snapshot_rows").join(changed, ["playlist_id", "snapshot_id"], "left_semi").drop("snapshot_id")

    def _derive(self, live, path, steps, stored):
        historic = self._part(steps[0].path if steps else path, "historic")
        tracks = stored(marts.combine_tracks(historic, live), "tracks")
        stored(marts.popular_live(live), "popular_live")
        if not steps:
            feeds = {"historic": historic, "tracks": tracks}
            for name, (feed, _) in marts.MART_MODELS.items():
                if feed in feeds and name not in ("genre_summary", "genre_by_year", "tracks_by_year", "top_labels"):
                    stored(marts.rows_to_store(name, feeds[feed]), name)
            new = {name: stored(mu.totals(tracks.withColumn("change", F.lit(1)), name), name) for name in mu.TOTALS}
        else:
            old, changes = steps[-1].rows_path, self._part(path, "changes")
            for name in mu.BY_TRACK_NAME:
                stored(mu.update_by_name(name, self._part(old, name), tracks, changes), name)
            artists = stored(mu.update_artist_popularity(self._part(old, "artist_popularity"), tracks, changes), "artist_popularity")
            stored(top_k(artists.select("artist_name", "track_count"), "track_count", "artist_name"), "top_artists_by_tracks")
            stored(mu.update_collaborations(self._part(old, "artist_collaborations"), tracks, changes), "artist_collaborations")
            new = {name: stored(mu.add_totals(self._part(old, name), mu.totals(changes, name), keys), name)
                   for name, keys in mu.TOTALS.items()}
        for name, mart in mu.counting_marts(new.get).items():
            stored(mart, name)

    def show(self) -> None:
        """Point all tables at the last finished step; each is replaced in one step of the catalog."""
        super().show()
        steps = self._steps()
        if steps:
            tables = {"mart_historic": f"{steps[0].path}/historic", "popular_historic": f"{steps[0].path}/popular_historic",
                      "tracks": f"{steps[-1].rows_path}/tracks"}
            for name in marts.MART_MODELS:
                tables.setdefault(name, f"{steps[-1].rows_path}/{name}")
            for name, path in tables.items():
                load_parquet(self.spark, path, f"{self.prefix}{name}", schema=self.spark.read.parquet(path).schema)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.prefix}combine_tracks AS SELECT * FROM {self.prefix}tracks")
