"""Live feed: landed playlist pages to canonical track records.

A snapshot is complete once any manifest names it, and it counts only if its
pages hold at least one item with a track.  The live table is, per playlist,
the counted snapshot with the highest id, flattened and enriched with artist
genres and album details through joins on the lookup tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from trackmart.functions.records import format_copyrights, join_field
from trackmart.functions.text import strip_spaces
from trackmart.functions.values import complete_date, ms_to_minutes, parse_date, parse_timestamp
from trackmart.schemas import TRACK_COLUMNS
from trackmart.sources.files import page_items


def complete_snapshot_ids(manifests: DataFrame) -> DataFrame:
    """Snapshot ids named by at least one manifest (repeats collapse)."""
    return manifests.select("snapshot_id").distinct()


def pages_of(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The pages of the given snapshots, matched by all columns of ``snapshots``.

    Every task gets the snapshots' short keys, so that the pages, which hold
    all the items, need not be shuffled to be picked.
    """
    return pages.join(F.broadcast(snapshots), snapshots.columns, "left_semi")


def complete_items(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Items with a non-NULL track on every page row of a complete snapshot."""
    return page_items(pages_of(pages, complete_snapshot_ids(manifests))).where(F.col("item.track").isNotNull())


def tracked_pages(pages: DataFrame) -> DataFrame:
    """Pages with at least one item that has a track."""
    return pages.where(F.exists("items", lambda i: i["track"].isNotNull()))


def current_snapshots(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per playlist, the highest complete snapshot id that holds a track."""
    return (tracked_pages(pages).select("snapshot_id", "playlist_id")
            .join(complete_snapshot_ids(manifests), "snapshot_id", "left_semi")
            .groupBy("playlist_id").agg(F.max("snapshot_id").alias("snapshot_id")))


def flatten_items(items: DataFrame, keep=()) -> DataFrame:
    """Lift nested item fields to canonical columns, plus the lookup keys.

    Album URI, name and release date come from the item itself; credits keep
    their order.  Adds ``artist_ids`` and ``album_id`` for the lookups.
    """
    t = F.col("item.track")
    artists = t.getField("artists")
    album = t.getField("album")
    cols = {
        "track_uri": t.getField("uri"),
        "track_name": t.getField("name"),
        "artist_uri": join_field(artists, "uri"),
        "artist_names": join_field(artists, "name"),
        "album_uri": album.getField("uri"),
        "album_name": album.getField("name"),
        "release_date": parse_date(complete_date(strip_spaces(album.getField("release_date")))),
        "disk_number": t.getField("disc_number"),
        "track_number": t.getField("track_number"),
        "duration_min": ms_to_minutes(t.getField("duration_ms")),
        "explicit": t.getField("explicit"),
        "popularity": t.getField("popularity"),
        "isrc": t.getField("external_ids").getField("isrc"),
        "added_by": F.col("item.added_by").getField("id"),
        "added_at": parse_timestamp(F.col("item.added_at")),
    }
    return items.select(
        *keep,
        *[e.alias(n) for n, e in cols.items()],
        artists.getField("id").alias("artist_ids"),
        album.getField("id").alias("album_id"),
    )


def artist_genre_sets(flat: DataFrame, artists: DataFrame) -> DataFrame:
    """Per distinct (artist_ids, album_id): the sorted union of the artists' genres, ', '-joined.

    Work is per distinct credit list and album, not per item, so a track
    listed in many snapshots is looked up once.  Artists missing from the
    profiles add nothing; without any genres the union is ''.
    """
    profiles = artists.select("artist_id", "genres").dropDuplicates(["artist_id"])
    credits = flat.select("artist_ids", "album_id").distinct().select(
        "*", F.explode_outer(F.array_distinct("artist_ids")).alias("artist_id"))
    return credits.join(profiles, "artist_id", "left").groupBy("artist_ids", "album_id").agg(
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres")))), ", ")
        .alias("artist_genres")
    )


def album_lookup(albums: DataFrame) -> DataFrame:
    """album_id -> label and formatted copyrights, one row per id."""
    return albums.dropDuplicates(["album_id"]).select(
        "album_id", "label", format_copyrights("copyrights").alias("copyrights"))


def enrich(flat: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Add artist_genres ('' when no credited artist has genres), label and copyrights.

    Both lookups are joined to each other first, so that the items are
    shuffled once for the two.
    """
    found = artist_genre_sets(flat, artists).join(album_lookup(albums), "album_id", "left")
    found = found.withColumnsRenamed({"artist_ids": "found_artists", "album_id": "found_album"})
    same = F.col("artist_ids").eqNullSafe(F.col("found_artists")) & F.col("album_id").eqNullSafe(F.col("found_album"))
    return flat.join(found, same, "left").drop("found_artists", "found_album")


def snapshot_rows(chosen: DataFrame, pages: DataFrame, artists: DataFrame, albums: DataFrame, keep: list[str],
                  stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Canonical rows of the chosen (playlist_id, snapshot_id) snapshots, after the page columns ``keep``.

    An item listed twice gives two rows.  The items go through ``stored``, as
    they are read twice: for the lookups and for the rows.
    """
    items = page_items(pages_of(pages, chosen.select("playlist_id", "snapshot_id"))).where(F.col("item.track").isNotNull())
    return enrich(stored(flatten_items(items, keep)), artists, albums).select(*keep, *TRACK_COLUMNS)


def row_hash() -> Column:
    """A number that equal canonical rows share; different ones may share it by chance."""
    return F.xxhash64(*TRACK_COLUMNS).alias("row_hash")


def update_live(live: DataFrame, rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The live table after some playlists got other rows, from its previous version.

    ``rows`` has the present rows of all playlists and ``touched`` the
    ``row_hash`` of every row that a playlist got or lost.  Only these are
    de-duplicated again.
    """
    def pick(df: DataFrame, how: str) -> DataFrame:
        return df.select(*TRACK_COLUMNS, row_hash()).join(touched, "row_hash", how).select(*TRACK_COLUMNS)

    return pick(live, "left_anti").unionByName(pick(rows, "left_semi").dropDuplicates())


def ingest_live(pages: DataFrame, manifests: DataFrame, artists: DataFrame,
                albums: DataFrame) -> DataFrame:
    """The live track table: each playlist's newest counted snapshot, distinct records."""
    items = page_items(pages_of(pages, current_snapshots(pages, manifests))).where(F.col("item.track").isNotNull())
    return enrich(flatten_items(items), artists, albums).select(*TRACK_COLUMNS).dropDuplicates()


def snapshot_history(pages: DataFrame, manifests: DataFrame, artists: DataFrame,
                     albums: DataFrame) -> DataFrame:
    """Every complete snapshot's canonical rows, distinct within each snapshot."""
    items = complete_items(pages, manifests)
    flat = flatten_items(items, keep=["snapshot_id", "playlist_id"])
    return enrich(flat, artists, albums).select(
        "snapshot_id", "playlist_id", *TRACK_COLUMNS).dropDuplicates()
