"""Playlist snapshot views: landing checks, late manifests, lookups and changes over time.

These read the landed pages and manifests directly, or the per-snapshot
history of canonical rows (``snapshot_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trackmart.plans.live import complete_items, complete_snapshot_ids, pages_of


def _landed_pages(pages: DataFrame) -> DataFrame:
    """One row per (snapshot, page_no): items on the page (either copy), fetch times."""
    return pages.groupBy("snapshot_id", "page_no").agg(
        F.max("playlist_id").alias("playlist_id"),
        F.max(F.size("items")).alias("items"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def landed_snapshots(pages: DataFrame) -> DataFrame:
    """Per landed snapshot: its playlist, distinct pages, items over them, fetch range."""
    return _landed_pages(pages).groupBy("snapshot_id").agg(
        F.max("playlist_id").alias("playlist_id"),
        F.count(F.lit(1)).alias("pages_landed"),
        F.sum("items").cast("long").alias("items_landed"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def incomplete_snapshots(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Snapshots that landed pages but have no manifest, with what did land."""
    unnamed = pages.join(complete_snapshot_ids(manifests), "snapshot_id", "left_anti")
    return landed_snapshots(unnamed).select(
        "snapshot_id", "playlist_id", "pages_landed", "items_landed", "first_fetch", "last_fetch")


def manifest_consistency(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each distinct manifest's page and item counts against what landed."""
    m = manifests.select("snapshot_id", "page_count", "item_count").distinct()
    landed = landed_snapshots(pages.join(m.select("snapshot_id").distinct(), "snapshot_id", "left_semi"))
    j = m.join(landed.select("snapshot_id", "pages_landed", "items_landed"), "snapshot_id", "left")
    lp = F.coalesce("pages_landed", F.lit(0)).cast("long")
    li = F.coalesce("items_landed", F.lit(0)).cast("long")
    return j.select(
        "snapshot_id", "page_count", "item_count", lp.alias("landed_pages"), li.alias("landed_items"),
        ((lp == F.col("page_count")) & (li == F.col("item_count"))).alias("matches"),
    )


def late_manifests(manifests: DataFrame) -> DataFrame:
    """Snapshots whose manifest came after a newer snapshot of the playlist was announced.

    A snapshot is judged by its first manifest.  It is late when a snapshot of
    the same playlist with a higher id was first announced at or before that
    time; newer_snapshot_id is the highest such id.
    """
    first = manifests.groupBy("playlist_id", "snapshot_id").agg(F.min("written_at").alias("written_at"))
    w = (Window.partitionBy("playlist_id").orderBy("written_at")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    late = first.withColumn("newer", F.max(F.struct("snapshot_id", "written_at")).over(w)).where(
        F.col("newer.snapshot_id") > F.col("snapshot_id"))
    return late.select(
        "snapshot_id", "playlist_id", F.col("newer.snapshot_id").alias("newer_snapshot_id"),
        F.floor((F.unix_micros("written_at") - F.unix_micros("newer.written_at")) / F.lit(1_000_000))
        .cast("long").alias("delay_seconds"),
    )


def unresolved_artist_lookups(pages: DataFrame, manifests: DataFrame, artists: DataFrame) -> DataFrame:
    """Credited artist ids of complete snapshots that the artist profiles lack."""
    credits = complete_items(pages, manifests).select(
        "snapshot_id", F.explode("item.track.artists.id").alias("artist_id"))
    known = artists.select("artist_id").distinct()
    missing = credits.join(known, "artist_id", "left_anti")
    return missing.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("snapshot_id").alias("snapshots"))


def unresolved_album_lookups(pages: DataFrame, manifests: DataFrame, albums: DataFrame) -> DataFrame:
    """Album ids of complete snapshots that the album details lack (NULL ids not listed)."""
    refs = complete_items(pages, manifests).select(
        "snapshot_id", F.col("item.track.album.id").alias("album_id")).where(F.col("album_id").isNotNull())
    known = albums.select("album_id").distinct()
    missing = refs.join(known, "album_id", "left_anti")
    return missing.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("snapshot_id").alias("snapshots"))


def _snapshot_tracks(history: DataFrame) -> DataFrame:
    return history.where(F.col("track_uri").isNotNull()).select(
        "playlist_id", "snapshot_id", "track_uri").distinct()


def consecutive_snapshots(history: DataFrame) -> DataFrame:
    """Per playlist, each snapshot with rows and the previous one (NULL for the first)."""
    snaps = history.select("playlist_id", "snapshot_id").distinct()
    w = Window.partitionBy("playlist_id").orderBy("snapshot_id")
    return snaps.withColumn("previous_snapshot_id", F.lag("snapshot_id").over(w))


def playlist_snapshot_diff(history: DataFrame) -> DataFrame:
    """Track URIs added or removed between consecutive complete snapshots of a playlist."""
    steps = consecutive_snapshots(history).where(F.col("previous_snapshot_id").isNotNull())
    tracks = _snapshot_tracks(history)
    later = tracks.join(steps, ["playlist_id", "snapshot_id"])
    earlier = tracks.withColumnRenamed("snapshot_id", "previous_snapshot_id").join(
        steps, ["playlist_id", "previous_snapshot_id"])
    keys = ["playlist_id", "snapshot_id", "previous_snapshot_id", "track_uri"]
    added = later.select(*keys).join(earlier.select(*keys), keys, "left_anti").withColumn(
        "change", F.lit("added"))
    removed = earlier.select(*keys).join(later.select(*keys), keys, "left_anti").withColumn(
        "change", F.lit("removed"))
    return added.unionByName(removed).select(
        "playlist_id", "snapshot_id", "previous_snapshot_id", "track_uri", "change")


def playlist_churn(history: DataFrame, diff: DataFrame) -> DataFrame:
    """Per playlist: snapshots with rows, current size, tracks added and removed in total."""
    snaps = history.groupBy("playlist_id").agg(
        F.count_distinct("snapshot_id").alias("snapshots"), F.max("snapshot_id").alias("latest"))
    current = history.join(snaps.select("playlist_id", F.col("latest").alias("snapshot_id")),
                           ["playlist_id", "snapshot_id"], "left_semi").groupBy("playlist_id").agg(
        F.count_distinct("track_uri").alias("current_tracks"))
    changes = diff.groupBy("playlist_id").agg(
        F.count(F.when(F.col("change") == "added", 1)).alias("added"),
        F.count(F.when(F.col("change") == "removed", 1)).alias("removed"))
    return snaps.join(current, "playlist_id", "left").join(changes, "playlist_id", "left").select(
        "playlist_id", "snapshots",
        F.coalesce("current_tracks", F.lit(0)).cast("long").alias("current_tracks"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
    )


def track_playlist_reach(history: DataFrame, current: DataFrame) -> DataFrame:
    """Per track: playlists it currently appears in, and how many rows list it."""
    keys = current.select("playlist_id", "snapshot_id")
    now = history.join(keys, ["playlist_id", "snapshot_id"], "left_semi")
    return now.groupBy("track_uri").agg(
        F.count_distinct("playlist_id").alias("playlists"), F.count(F.lit(1)).alias("listings"))


def snapshot_popularity_trend(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Per track: popularity at its first and last observed snapshot, and the range seen.

    A snapshot is observed at the earliest fetch of its pages.
    """
    observed = pages.groupBy("snapshot_id").agg(F.min("fetched_at").alias("observed_at"))
    per_snapshot = history.where(F.col("popularity").isNotNull()).groupBy("track_uri", "snapshot_id").agg(
        F.max("popularity").alias("best"), F.min("popularity").alias("low"))
    j = per_snapshot.join(observed, "snapshot_id")
    order = F.struct("observed_at", "snapshot_id")
    return j.groupBy("track_uri").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by("best", order).alias("first_popularity"),
        F.max_by("best", order).alias("last_popularity"),
        F.min("low").alias("min_popularity"),
        F.max("best").alias("max_popularity"),
    )


def membership_history(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """The periods during which each track was on each playlist.

    A stay is a longest unbroken run of a playlist's complete snapshots, in the
    order of their ids, that list the track.  It lasts from the first fetch of
    its first snapshot to that of the next snapshot after the run; valid_to is
    NULL while the track is still listed.  Snapshots without any track count
    as failed fetches and neither end nor begin a stay.
    """
    pages = pages_of(pages, complete_snapshot_ids(manifests))
    keys = ["playlist_id", "snapshot_id"]
    snapshots = pages.groupBy(*keys).agg(
        F.min("fetched_at").alias("at"),
        F.max(F.exists("items", lambda i: i["track"].isNotNull())).alias("tracked")).where("tracked")
    by_id = Window.partitionBy("playlist_id").orderBy("snapshot_id")
    snapshots = snapshots.select(*keys, "at", F.row_number().over(by_id).alias("place"),
                                 F.lead("at").over(by_id).alias("next_at"))
    listed = pages.select(*keys, F.explode("items.track.uri").alias("track_uri")).where(
        F.col("track_uri").isNotNull()).distinct()
    place_in_stay = F.row_number().over(Window.partitionBy("playlist_id", "track_uri").orderBy("place"))
    stays = listed.join(snapshots, keys).withColumn("stay", F.col("place") - place_in_stay)
    return stays.groupBy("playlist_id", "track_uri", "stay").agg(
        F.min("snapshot_id").alias("first_snapshot_id"), F.max("snapshot_id").alias("last_snapshot_id"),
        F.min_by("at", "place").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to")).drop("stay")
