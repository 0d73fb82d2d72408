"""Bring the marts up to date from the track rows that changed.

Changed rows have the columns of the track table, the ``run`` in which they
changed and ``change``: 1 for a row that the run adds and -1 for one it removes.

* Marts that only count rows and average a value are kept as totals, to which
  changes are added.
* Marts by track name are built anew for the names among the changes.
* Marts by artist are built anew for the artists that the changes touch.

Rows of all other groups are taken over from the previous version, without
expanding, joining or grouping them again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from trackmart.functions.values import year_of
from trackmart.operators.lists import explode_list
from trackmart.operators.ordering import top_k
from trackmart.plans import live as lv
from trackmart.plans import marts
from trackmart.schemas import TRACK_COLUMNS

BY_TRACK_NAME = ("track_genres", "genre_artist_tracks", "genre_artist_popularity", "artist_label_tracks")
#: The groups whose totals are kept, by the name of their table.
TOTALS = {"genre_totals": ["release_year", "genre"], "year_totals": ["release_year"], "label_totals": ["label"]}
#: The end of a time that has not ended; runs are numbered from 1970 and never get there.
_FOREVER = 2**62
_SUMS = ("total_tracks", "popularity_sum", "rated_tracks")


def live_changes(news: DataFrame, rows: DataFrame, before: DataFrame) -> DataFrame:
    """The rows that each run adds to the live table or removes from it.

    ``news`` has the playlist_id, snapshot_id and run of every publication,
    ``rows`` the rows of these snapshots and ``before`` those that each
    playlist had until now.  A row equal on several playlists is in the live
    table once, so it only goes when the last playlist drops it.
    """
    following = Window.partitionBy("playlist_id").orderBy("run")
    spans = news.select("playlist_id", "snapshot_id", "run", F.lead("run", 1, _FOREVER).over(following).alias("until"))
    replaced = news.groupBy("playlist_id").agg(F.min("run").alias("until"))
    start = F.lit(0).cast("long").alias("run")
    moving = (rows.join(spans, ["playlist_id", "snapshot_id"]).select(*TRACK_COLUMNS, "run", "until")
              .unionByName(before.join(replaced, "playlist_id").select(*TRACK_COLUMNS, start, "until")))
    # Of the playlists that stay as they are, only rows matter that others get or lose.
    staying = before.join(replaced, "playlist_id", "left_anti").select(*TRACK_COLUMNS, lv.row_hash()).join(
        moving.select(lv.row_hash()).distinct(), "row_hash", "left_semi")
    held = moving.unionByName(staying.select(*TRACK_COLUMNS, start, F.lit(_FOREVER).alias("until")))
    # Equal rows are brought together once, with the times during which a playlist holds them.
    times = held.groupBy(*TRACK_COLUMNS).agg(_merged(F.collect_set(F.struct("run", "until"))).alias("times"))
    changes = F.flatten(F.transform("times", lambda t: F.array(
        F.struct(t["run"].alias("run"), F.lit(1).alias("change")), F.struct(t["until"].alias("run"), F.lit(-1).alias("change")))))
    return times.select(*TRACK_COLUMNS, F.inline(changes)).where((F.col("run") > 0) & (F.col("run") < _FOREVER))


def _merged(times: Column) -> Column:
    """Times (run, until) in order, those that overlap or touch joined into one."""
    def add(merged, t):
        last = F.try_element_at(merged, F.lit(-1))
        longer = F.struct(last["run"].alias("run"), F.greatest(last["until"], t["until"]).alias("until"))
        return F.when(last["until"] >= t["run"], F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(longer))).otherwise(
            F.concat(merged, F.array(t)))

    return F.aggregate(F.array_sort(times), F.array().cast("array<struct<run: long, until: long>>"), add)


def _sum_changes(rows: DataFrame, keys: list[str]) -> DataFrame:
    change, rated = F.col("change"), F.col("popularity").isNotNull()
    return rows.groupBy(*keys).agg(
        F.sum(change).alias("total_tracks"), F.sum(F.when(rated, change * F.col("popularity")).otherwise(0)).alias("popularity_sum"),
        F.sum(F.when(rated, change).otherwise(0)).alias("rated_tracks"))


def totals(changes: DataFrame, table: str, keys: list[str] | None = None) -> DataFrame:
    """What changes add to one of the ``TOTALS``, by its own keys unless others are given."""
    keys = keys or TOTALS[table]
    rows = changes.withColumn("release_year", year_of("release_date"))
    if "genre" in keys:
        rows = explode_list(rows, "artist_genres", "genre", keep=[*(k for k in keys if k != "genre"), "popularity", "change"])
    return _sum_changes(rows, keys)


def add_totals(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of two tables of totals, without groups that have no rows left."""
    return old.unionByName(new).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS)).where("total_tracks > 0")


def _average():
    return F.when(F.col("rated_tracks") > 0, F.col("popularity_sum") / F.col("rated_tracks")).alias("avg_popularity")


def counting_marts(stored: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The marts that follow from the stored totals alone."""
    def mart(rows, *keys):
        return rows.select(*keys, "total_tracks", _average())

    genres = stored("genre_totals")
    return {
        "genre_summary": mart(genres.groupBy("genre").agg(*(F.sum(c).alias(c) for c in _SUMS)), "genre").orderBy(
            *marts.ORDERS["genre_summary"]()),
        "genre_by_year": mart(genres.where("release_year is not null"), "release_year", "genre").orderBy(
            *marts.ORDERS["genre_by_year"]()),
        "tracks_by_year": mart(stored("year_totals"), "release_year").orderBy(*marts.ORDERS["tracks_by_year"]()),
        "top_labels": top_k(mart(stored("label_totals").where("label is not null"), "label"), "total_tracks", "label"),
    }


def genre_log(changes: DataFrame, before: DataFrame) -> DataFrame:
    """Per run and genre whose count or mean popularity changed: both after the run, and the count before it.

    ``before`` has the ``genre_totals`` from before the first of the runs.
    """
    moved = totals(changes, "genre_totals", ["run", "genre"])
    start = before.groupBy("genre").agg(*(F.sum(c).alias(c) for c in _SUMS)).join(moved.select("genre").distinct(), "genre", "left_semi")
    # A genre has one row a run at most, so these windows stay small.
    in_order = Window.partitionBy("genre").orderBy("run")
    after = moved.unionByName(start.withColumn("run", F.lit(0).cast("long"))).select(
        "run", "genre", *(F.sum(c).over(in_order).alias(c) for c in _SUMS)).select("run", "genre", "total_tracks", _average())
    return after.withColumns({
        "previous_total_tracks": F.lag("total_tracks", 1, 0).over(in_order), "previous_avg": F.lag("avg_popularity").over(in_order),
    }).where("run > 0 and (total_tracks <> previous_total_tracks or not avg_popularity <=> previous_avg)").drop("previous_avg")


def _join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """A semi or anti join on the columns of ``keys``, in which NULL equals NULL."""
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in keys.columns))
    return rows.join(keys.select(*(F.col(c).alias(f"key_{c}") for c in keys.columns)), same, how)


def update_by_name(mart: str, old: DataFrame, tracks: DataFrame, changes: DataFrame) -> DataFrame:
    """One of the marts ``BY_TRACK_NAME``, built anew for the names of changed tracks."""
    names = changes.select("track_name").distinct()
    return _join(old, names, "left_anti").unionByName(marts.rows_to_store(mart, _join(tracks, names, "left_semi")))


def _credits(rows: DataFrame) -> DataFrame:
    """One row per credited artist, in the columns that the marts by artist read."""
    return explode_list(rows, "artist_names", "artist_name", keep=["track_uri", "track_name", "popularity"])


def _of_artists(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    return _join(_credits(tracks), artists, "left_semi").withColumnRenamed("artist_name", "artist_names")


def update_artist_popularity(old: DataFrame, tracks: DataFrame, changes: DataFrame) -> DataFrame:
    """Artist popularity, built anew for artists credited on changed rows."""
    artists = _credits(changes).select("artist_name").distinct()
    return _join(old, artists, "left_anti").unionByName(
        marts.rows_to_store("artist_popularity", _of_artists(tracks, artists)))


def update_collaborations(old: DataFrame, tracks: DataFrame, changes: DataFrame) -> DataFrame:
    """Collaboration edges, built anew between the artists credited on changed tracks.

    An edge can only change through a track that credits both of its artists.
    """
    uris = changes.where("track_uri is not null").select("track_uri").distinct()
    artists = _credits(changes.where("track_uri is not null")).unionByName(
        _credits(tracks.join(uris, "track_uri", "left_semi"))).select("artist_name").distinct()
    ends = [artists.select(F.col("artist_name").alias(f"artist_{e}"), F.lit(True).alias(f"touched_{e}")) for e in "ab"]
    kept = old.join(ends[0], "artist_a", "left").join(ends[1], "artist_b", "left").where("touched_a is null or touched_b is null")
    return kept.select(*old.columns).unionByName(marts.artist_collaborations(_of_artists(tracks, artists)))
