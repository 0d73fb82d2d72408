"""Hourly refresh of the live table, with a log of what every run publishes.

Snapshot manifests come as a stream in the order in which they were written.  A
run takes place at every full hour and sees the manifests written before it.
One micro-batch may bring those of many hours, as after a pause: the log then
lists what each of the runs would have published, while only the last one's
table is built.  An hour's manifests may also come in several batches; they
wait until one of a later hour shows that the hour is over, or until
``finish`` is called.

Every batch writes all it makes to a fresh folder and then adds one record to
the list of finished steps, in a single file.  A step that is not listed never
happened, and one that is listed is not done again, so neither a crash at any
point nor a repeated batch loses or repeats a run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from trackmart.plans import live as lv
from trackmart.schemas import TRACK_COLUMNS, TRACK_SCHEMA
from trackmart.sources.files import load_parquet, no_rows

_STEPS = "number long, step string, path string, rows_path string"
_LOG = "refreshed_at timestamp, playlist_id string, snapshot_id long, replaced_snapshot_id long, tracks long"
#: Runs are numbered by their hour, counted from 1970 in UTC.
_PUBLISHED = "playlist_id string, snapshot_id long, run long"
_WAITING = "snapshot_id long, hour long"


def publications(announced: DataFrame, pages: DataFrame, published: DataFrame) -> DataFrame:
    """What the runs of some hours publish: one row for each run and playlist that gets a newer snapshot.

    ``announced`` has snapshot_id and run, the first run that sees it;
    ``published`` the snapshot_id that each playlist had before these runs.
    A snapshot belongs to the playlist of its pages and counts only if they
    hold a track.
    """
    held = (lv.page_items(lv.pages_of(pages, announced.select("snapshot_id").distinct()))
            .where(F.col("item.track").isNotNull())
            .groupBy("snapshot_id", "playlist_id").agg(F.count_distinct("item.track.uri").alias("tracks")))
    newest = announced.join(held, "snapshot_id").groupBy("playlist_id", "run").agg(
        F.max(F.struct("snapshot_id", "tracks")).alias("newest")).select("playlist_id", "run", "newest.*")
    before = published.selectExpr("playlist_id", "cast(null as long) run", "snapshot_id", "0L tracks")
    # A playlist has one row an hour at most, so these windows stay small.
    earlier = Window.partitionBy("playlist_id").orderBy(F.asc_nulls_first("run")).rowsBetween(Window.unboundedPreceding, -1)
    return (newest.unionByName(before).withColumn("replaced_snapshot_id", F.max("snapshot_id").over(earlier))
            .where("run is not null and (replaced_snapshot_id is null or snapshot_id > replaced_snapshot_id)"))


class HourlyRefresh:
    """The refresh whose steps, stream checkpoint and tables lie in ``folder``; a restart takes the same folder.

    ``pages``, ``artists`` and ``albums`` return what has landed so far and are
    read anew by every batch.  ``table`` is replaced after each batch that
    publishes something.  ``page_tracks`` returns the same pages as ``pages``,
    but may leave out all of an item except its track's uri, which is quicker
    to read.
    """

    #: Seconds from one run to the next.
    period = 3600
    log_schema = _LOG

    def __init__(self, spark: SparkSession, folder: str, pages: Callable[[], DataFrame], artists: Callable[[], DataFrame],
                 albums: Callable[[], DataFrame], table: str = "live", page_tracks: Callable[[], DataFrame] | None = None):
        self.spark, self.folder, self.table = spark, folder.rstrip("/"), table
        self.pages, self.artists, self.albums = pages, artists, albums
        self.page_tracks = page_tracks

    def start(self, manifests: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of manifests, by default until all that have landed are read."""
        self.show()  # a crash may have come between the last step and the table
        writer = manifests.writeStream.foreachBatch(lambda batch, number: self.step(f"batch {number}", batch))
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()

    def finish(self) -> None:
        """Let the run at the end of the last hour take place: no more manifests of that hour will come."""
        if self._steps():
            self.step(f"end {uuid.uuid4().hex}", no_rows(self.spark, "snapshot_id long, written_at timestamp"), over=True)

    def log(self) -> DataFrame:
        """One row for each publication: refreshed_at, playlist_id, snapshot_id, replaced_snapshot_id and tracks."""
        paths = [f"{s.path}/log" for s in self._steps()]
        schema = self.log_schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else no_rows(self.spark, schema)

    def _entries(self, news: DataFrame, pages: DataFrame, steps: list, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """The log's rows for the publications of a step that follows ``steps``."""
        return news.select(self._time("run"), "playlist_id", "snapshot_id", "replaced_snapshot_id", "tracks")

    def _rows(self, changed: DataFrame, pages: DataFrame, path: str, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """The rows of the changed playlists' new snapshots, by playlist_id."""
        return lv.snapshot_rows(changed, pages, self.artists(), self.albums(), ["playlist_id"], lambda items: stored(items, "items"))

    def _derive(self, live: DataFrame, path: str, steps: list, stored: Callable[[DataFrame, str], DataFrame]) -> None:
        """Store what else is made from the live rows in the step's folder ``path``; nothing here."""

    def _time(self, run: str) -> Column:
        return F.timestamp_seconds(F.col(run) * self.period).alias("refreshed_at")

    def _steps(self) -> list:
        """The finished steps in order, one small record each."""
        try:
            return sorted(self.spark.read.schema(_STEPS).parquet(f"{self.folder}/steps").collect())
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def step(self, name: str, manifests: DataFrame, over: bool = False) -> None:
        """Do the runs that a batch of manifests completes, unless the step is done already."""
        steps, spark = self._steps(), self.spark
        if any(s.step == name for s in steps):
            return
        last, path = steps[-1] if steps else None, f"{self.folder}/data/{uuid.uuid4().hex}"

        def stored(df: DataFrame, part: str) -> DataFrame:
            df.write.parquet(f"{path}/{part}")
            return spark.read.schema(df.schema).parquet(f"{path}/{part}")

        def earlier(part: str, schema) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{last.path}/{part}") if last else no_rows(spark, schema)

        published = earlier("published", _PUBLISHED)
        hour = F.floor(F.unix_seconds("written_at") / self.period).alias("hour")
        seen = stored(manifests.select("snapshot_id", hour).unionByName(earlier("waiting", _WAITING)), "seen")
        # The run after an hour is due once there is a manifest of a later hour.
        latest, *ids = seen.agg(F.max("hour"), F.min("snapshot_id"), F.max("snapshot_id")).first()
        done = published.agg(F.max("run")).first()[0]
        # Pages land in the order of their snapshots, so files tell which of their parts lie outside these bounds.
        landed = F.col("snapshot_id").between(*ids)
        due = F.lit(over) | (F.col("hour") < F.lit(latest))
        # A manifest that comes after its run joins the next one.
        run = F.greatest(F.col("hour") + 1, F.lit(None if done is None else done + 1).cast("long")).alias("run")
        news = stored(publications(seen.where(due).select("snapshot_id", run), (self.page_tracks or self.pages)().where(landed), published), "news")
        stored(self._entries(news, self.pages().where(landed), steps, stored), "log")
        stored(seen.where(~due), "waiting")
        current = stored(published.unionByName(news.select("playlist_id", "snapshot_id", "run")).groupBy("playlist_id").agg(
            F.max("snapshot_id").alias("snapshot_id"), F.max("run").alias("run")), "published")
        rows_path = last.rows_path if last and news.isEmpty() else path
        if rows_path == path:
            changed = current.join(published, ["playlist_id", "snapshot_id"], "left_anti")
            fresh = self._rows(changed, self.pages().where(landed), path, stored)
            if last:
                fresh = stored(fresh, "fresh")
                before = spark.read.schema(fresh.schema).parquet(f"{last.rows_path}/rows")
                lost = before.join(changed, "playlist_id", "left_semi")
                touched = stored(fresh.unionByName(lost).select(lv.row_hash()).distinct(), "touched")
                rows = stored(before.join(changed, "playlist_id", "left_anti").unionByName(fresh), "rows")
                live = lv.update_live(spark.read.schema(TRACK_SCHEMA).parquet(f"{last.rows_path}/live"), rows, touched)
            else:
                live = stored(fresh, "rows").select(*TRACK_COLUMNS).dropDuplicates()
            live = stored(live, "live")
            self._derive(live, path, steps, stored)
        number = last.number + 1 if last else 0
        spark.createDataFrame([(number, name, path, rows_path)], _STEPS).coalesce(1).write.mode("append").parquet(f"{self.folder}/steps")
        self.show()

    def show(self) -> None:
        """Point the table at the live rows of the last finished step."""
        steps = self._steps()
        if steps:
            load_parquet(self.spark, f"{steps[-1].rows_path}/live", self.table, schema=TRACK_SCHEMA)
