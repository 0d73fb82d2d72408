"""The derived track tables ("marts") and the combined table they all read.

Every model takes the combined ``tracks`` DataFrame (or a feed) and returns a
DataFrame; storing is left to the caller.  List columns are split on ',' and
each token stripped of U+0020 spaces: NULL gives no token, '' one '' token,
repeats stay.  Rows are appearances of a track, so counts of rows and counts
of distinct tracks differ on purpose from one model to the next.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, functions as F

from trackmart.functions.text import split_tokens
from trackmart.functions.values import year_of
from trackmart.operators.aggregates import count_and_avg, join_distinct
from trackmart.operators.filters import filter_above, filter_not_blank, filter_not_null
from trackmart.operators.lists import cross_explode, explode_list, unordered_pairs
from trackmart.operators.ordering import sort_by, top_k
from trackmart.operators.sets import union_all
from trackmart.schemas import TRACK_COLUMNS


#: How the sorted marts are ordered.
ORDERS = {
    "genre_artist_popularity": lambda: [F.col("genre").asc(), F.col("genre_popularity").desc()],
    "genre_summary": lambda: [F.col("total_tracks").desc(), F.col("genre").asc()],
    "genre_by_year": lambda: [F.col("release_year").asc(), F.col("total_tracks").desc(), F.col("genre").asc()],
    "tracks_by_year": lambda: [F.col("release_year").asc_nulls_first()],
    "artist_popularity": lambda: [F.col("avg_popularity").desc(), F.col("artist_name").asc()],
    "artist_label_tracks": lambda: [F.col("artist_name").asc(), F.col("release_date").desc()],
}


def _sorted(model):
    """A model whose rows come in the order of its mart."""
    @wraps(model)
    def in_order(tracks: DataFrame) -> DataFrame:
        return sort_by(model(tracks), *ORDERS[model.__name__]())

    in_order.rows = model
    return in_order


def rows_to_store(name: str, feed: DataFrame) -> DataFrame:
    """The rows of a mart without its order, which files do not keep and which costs a shuffle of them all."""
    model = MART_MODELS[name][1]
    return getattr(model, "rows", model)(feed)


def combine_tracks(historic: DataFrame, live: DataFrame) -> DataFrame:
    """Both feeds in one table, matched by name; nothing is de-duplicated across feeds."""
    return union_all(historic.select(*TRACK_COLUMNS), live.select(*TRACK_COLUMNS))


def popular(feed: DataFrame, threshold: int = 50) -> DataFrame:
    """Rows of a feed with popularity strictly above the threshold."""
    return filter_above(feed, "popularity", threshold).select("track_name", "track_uri", "popularity")


def popular_live(live: DataFrame, threshold: int = 50) -> DataFrame:
    """Live rows with popularity above the threshold."""
    return popular(live, threshold)


def popular_historic(historic: DataFrame, threshold: int = 50) -> DataFrame:
    """Historic rows with popularity above the threshold."""
    return popular(historic, threshold)


def track_genres(tracks: DataFrame) -> DataFrame:
    """Distinct (track_name, genre) pairs, blank genres left out; paired by name, not URI."""
    g = explode_list(tracks, "artist_genres", "final_genre", keep=["track_name"])
    return filter_not_blank(g, "final_genre").distinct()


def genre_artist_tracks(tracks: DataFrame) -> DataFrame:
    """Every artist token of a row with every genre token of that row; no de-duplication."""
    x = cross_explode(
        tracks, {"artist_names": "artist_name", "artist_genres": "genre"},
        keep=["track_name", "popularity"],
    )
    return x.select("genre", "artist_name", "track_name", "popularity")


@_sorted
def genre_artist_popularity(tracks: DataFrame) -> DataFrame:
    """Mean and maximum popularity per (genre, artist, track name) of the expansion."""
    x = genre_artist_tracks(tracks)
    agg = x.groupBy("genre", "artist_name", "track_name").agg(
        F.avg("popularity").alias("genre_popularity"),
        F.max("popularity").alias("track_popularity"),
    )
    return agg


@_sorted
def genre_summary(tracks: DataFrame) -> DataFrame:
    """Row count and mean popularity per genre token, blank genre included."""
    g = explode_list(tracks, "artist_genres", "genre", keep=["popularity"])
    return count_and_avg(g, ["genre"], "popularity")


@_sorted
def genre_by_year(tracks: DataFrame) -> DataFrame:
    """Genre summary per release year, for rows with a release date."""
    dated = filter_not_null(tracks, "release_date").select(
        year_of("release_date").alias("release_year"), "artist_genres", "popularity")
    g = explode_list(dated, "artist_genres", "genre", keep=["release_year", "popularity"])
    return count_and_avg(g, ["release_year", "genre"], "popularity")


@_sorted
def tracks_by_year(tracks: DataFrame) -> DataFrame:
    """Row count and mean popularity per release year; unknown years form one group."""
    y = tracks.select(year_of("release_date").alias("release_year"), "popularity")
    return count_and_avg(y, ["release_year"], "popularity")


def top_labels(tracks: DataFrame, k: int = 20) -> DataFrame:
    """The k non-NULL labels with the most rows, ties by label."""
    lab = filter_not_null(tracks, "label").select("label", "popularity")
    return top_k(count_and_avg(lab, ["label"], "popularity"), "total_tracks", "label", k)


def _artist_tokens(tracks: DataFrame, keep) -> DataFrame:
    return explode_list(tracks, "artist_names", "artist_name", keep=keep)


@_sorted
def artist_popularity(tracks: DataFrame) -> DataFrame:
    """Per artist token: mean popularity over row occurrences, distinct track URIs."""
    a = _artist_tokens(tracks, ["track_uri", "popularity"])
    agg = a.groupBy("artist_name").agg(
        F.avg("popularity").alias("avg_popularity"),
        F.count_distinct("track_uri").alias("track_count"),
    )
    return agg


def top_artists_by_tracks(tracks: DataFrame, k: int = 20) -> DataFrame:
    """The k artist tokens with the most distinct track URIs, ties by name."""
    a = _artist_tokens(tracks, ["track_uri"]).distinct()
    agg = a.groupBy("artist_name").agg(F.count("track_uri").alias("track_count"))
    return top_k(agg, "track_count", "artist_name", k)


def artist_collaborations(tracks: DataFrame) -> DataFrame:
    """Weighted collaboration edges between artist tokens credited on one track URI.

    The pairs come from a self-join on track_uri over distinct (uri, name,
    artist) tuples, so two rows crediting one URI differently pair up too.
    The fan-out per URI is bounded by the artists credited on it.
    """
    tuples = _artist_tokens(tracks.where(F.col("track_uri").isNotNull()),
                            ["track_uri", "track_name"])
    pairs = unordered_pairs(tuples, "track_uri", "artist_name", carry=["track_name"])
    return pairs.groupBy(
        F.col("artist_name_a").alias("artist_a"), F.col("artist_name_b").alias("artist_b")
    ).agg(
        F.count_distinct("track_uri").alias("collaboration_count"),
        join_distinct("track_name").alias("track_names"),
    )


@_sorted
def artist_label_tracks(tracks: DataFrame) -> DataFrame:
    """Occurrences of (artist, label, track, uri, date, co-artists), with their copies."""
    rows = filter_not_null(tracks, "artist_names").select(
        split_tokens("artist_names").alias("artists"),
        "label", "track_name", "track_uri", "release_date",
    )
    occ = rows.select(
        F.explode("artists").alias("artist_name"), "label", "track_name", "track_uri",
        "release_date", (F.size("artists") - 1).cast("long").alias("collaboration_count"),
    )
    agg = occ.groupBy("artist_name", "label", "track_name", "track_uri", "release_date",
                      "collaboration_count").agg(F.count(F.lit(1)).alias("track_count"))
    return agg


# Names of the derived tables, in build order, and the feed each one reads.
MART_MODELS = {
    "popular_live": ("live", popular_live),
    "popular_historic": ("historic", popular_historic),
    "track_genres": ("tracks", track_genres),
    "genre_artist_tracks": ("tracks", genre_artist_tracks),
    "genre_artist_popularity": ("tracks", genre_artist_popularity),
    "genre_summary": ("tracks", genre_summary),
    "genre_by_year": ("tracks", genre_by_year),
    "tracks_by_year": ("tracks", tracks_by_year),
    "top_labels": ("tracks", top_labels),
    "artist_popularity": ("tracks", artist_popularity),
    "top_artists_by_tracks": ("tracks", top_artists_by_tracks),
    "artist_collaborations": ("tracks", artist_collaborations),
    "artist_label_tracks": ("tracks", artist_label_tracks),
}


def track_master(historic: DataFrame, live: DataFrame) -> DataFrame:
    """One current record per track URI, merged from every row of both feeds.

    Each column is filled on its own from the rows that have a value for it:
    live rows go before historic ones, then the latest added_at, then the
    greatest value.  Rows without a URI are left out.
    """
    rows = live.withColumn("in_live", F.lit(True)).unionByName(historic.withColumn("in_live", F.lit(False)))
    merged = [c for c in TRACK_COLUMNS if c not in ("track_uri", "added_by", "added_at")]
    text = {name for name, kind in rows.dtypes if kind == "string"}

    def best(c: str):
        present = F.col(c) != "" if c in text else F.col(c).isNotNull()
        return F.max(F.when(present, F.struct("in_live", "added_at", F.col(c).alias("value"))))["value"].alias(c)

    return rows.where("track_uri != ''").groupBy("track_uri").agg(
        *map(best, merged), F.min("added_at").alias("first_added"), F.max("added_at").alias("last_added"),
        F.max("in_live").alias("in_live"))
