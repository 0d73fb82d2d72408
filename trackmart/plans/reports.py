"""Reports over the combined track table: data quality, catalogue and curation views.

Like the marts, each takes ``tracks`` (or the two feeds) and returns a
DataFrame.  List columns are split as in the marts.  Distinct counts are
exact; Spark plans them as a two-level aggregation, so a very common key is
pre-aggregated on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackmart.functions.text import split_list, split_tokens
from trackmart.functions.values import year_of
from trackmart.operators.aggregates import count_copies, join_distinct
from trackmart.operators.lists import explode_list
from trackmart.operators.ordering import top_k_per_group
from trackmart.schemas import TRACK_COLUMNS


def credit_string_popularity(tracks: DataFrame) -> DataFrame:
    """Mean popularity per unsplit artist credit string (NULL is one group)."""
    return tracks.groupBy("artist_names").agg(F.avg("popularity").alias("avg_popularity"))


def credit_string_track_counts(tracks: DataFrame) -> DataFrame:
    """Distinct track URIs per unsplit artist credit string."""
    return tracks.groupBy("artist_names").agg(F.count_distinct("track_uri").alias("track_count"))


def credit_count_mismatch(tracks: DataFrame) -> DataFrame:
    """Rows whose URI list and name list split into different numbers of tokens."""
    both = tracks.where(F.col("artist_uri").isNotNull() & F.col("artist_names").isNotNull())
    counted = both.select(
        "track_uri", "artist_uri", "artist_names",
        F.size(split_list("artist_uri")).alias("uri_count"),
        F.size(split_list("artist_names")).alias("name_count"),
    ).where(F.col("uri_count") != F.col("name_count"))
    return counted.groupBy("track_uri", "artist_uri", "artist_names", "uri_count", "name_count").agg(
        F.count(F.lit(1)).alias("rows"))


def cross_feed_credit_conflicts(tracks: DataFrame) -> DataFrame:
    """Track URIs whose rows carry two or more different sets of credited artist URIs."""
    rows = tracks.where(F.col("track_uri").isNotNull() & F.col("artist_uri").isNotNull()).select(
        "track_uri", F.array_sort(F.array_distinct(split_tokens("artist_uri"))).alias("credit_set"))
    per_set = rows.groupBy("track_uri", "credit_set").agg(F.count(F.lit(1)).alias("n"))
    return (per_set.groupBy("track_uri")
            .agg(F.count(F.lit(1)).alias("credit_sets"), F.sum("n").cast("long").alias("rows"))
            .where(F.col("credit_sets") >= 2))


def isrc_conflicts(tracks: DataFrame) -> DataFrame:
    """Recording codes attached to more than one track URI."""
    pairs = tracks.where(
        F.col("isrc").isNotNull() & (F.col("isrc") != "") & F.col("track_uri").isNotNull()
    ).select("isrc", "track_uri").distinct()
    return (pairs.groupBy("isrc")
            .agg(F.count(F.lit(1)).alias("track_uris"), join_distinct("track_uri").alias("track_uri_list"))
            .where(F.col("track_uris") >= 2))


def duplicate_track_rows(tracks: DataFrame) -> DataFrame:
    """Records occurring more than once in the combined table, with their copies."""
    return count_copies(tracks, TRACK_COLUMNS, "copies").where(F.col("copies") >= 2)


def artist_name_variants(tracks: DataFrame) -> DataFrame:
    """Artist URIs credited under more than one name (i-th URI paired with i-th name)."""
    rows = tracks.where(F.col("artist_uri").isNotNull() & F.col("artist_names").isNotNull()).select(
        split_tokens("artist_uri").alias("u"), split_tokens("artist_names").alias("n"))
    paired = rows.where(F.size("u") == F.size("n")).select(
        F.explode(F.arrays_zip(F.col("u").alias("uri"), F.col("n").alias("name"))).alias("p"))
    distinct = paired.select(F.col("p.uri").alias("artist_uri"), F.col("p.name").alias("name")).distinct()
    return (distinct.groupBy("artist_uri")
            .agg(F.count(F.lit(1)).alias("names"), join_distinct("name", " | ").alias("name_list"))
            .where(F.col("names") >= 2))


def feed_popularity_drift(historic: DataFrame, live: DataFrame) -> DataFrame:
    """Per track in both feeds: mean historic against mean live popularity."""
    def per_track(df, prefix):
        return df.where(F.col("track_uri").isNotNull()).groupBy("track_uri").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.avg("popularity").alias(f"{prefix}_avg"))
    j = per_track(historic, "historic").join(per_track(live, "live"), "track_uri")
    return j.select("track_uri", "historic_rows", "live_rows", "historic_avg", "live_avg",
                    (F.col("live_avg") - F.col("historic_avg")).alias("drift"))


def genre_cooccurrence(tracks: DataFrame) -> DataFrame:
    """Genre pairs carried by one row, counted in distinct track URIs.

    Pairs are formed inside each row, from its own distinct genres, so the
    fan-out is bounded by the genres of one row.
    """
    g = tracks.where(F.col("track_uri").isNotNull()).select(
        "track_uri",
        F.array_sort(F.array_distinct(F.filter(split_tokens("artist_genres"), lambda t: t != ""))).alias("g"),
    ).where(F.size("g") >= 2)
    pairs = g.select("track_uri", F.explode(F.expr(
        "flatten(transform(sequence(1, size(g) - 1), i -> "
        "transform(slice(g, i + 1, size(g) - i), b -> named_struct('a', g[i - 1], 'b', b))))"
    )).alias("p"))
    distinct = pairs.select(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"), "track_uri").distinct()
    return distinct.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("tracks"))


def label_by_year(tracks: DataFrame) -> DataFrame:
    """Rows, distinct tracks and mean popularity per label and release year."""
    lab = tracks.where(F.col("label").isNotNull()).select(
        "label", year_of("release_date").alias("release_year"), "track_uri", "popularity")
    return lab.groupBy("label", "release_year").agg(
        F.count(F.lit(1)).alias("total_tracks"),
        F.count_distinct("track_uri").alias("distinct_tracks"),
        F.avg("popularity").alias("avg_popularity"),
    )


def artist_release_span(tracks: DataFrame) -> DataFrame:
    """Per artist token: first and last release date, distinct tracks and albums."""
    a = explode_list(tracks, "artist_names", "artist_name", keep=["release_date", "track_uri", "album_uri"])
    return a.groupBy("artist_name").agg(
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.count_distinct("track_uri").alias("tracks"),
        F.count_distinct("album_uri").alias("albums"),
    )


def genre_track_profile(tracks: DataFrame) -> DataFrame:
    """Per genre token: occurrences, distinct tracks, mean duration and explicit share."""
    g = explode_list(tracks, "artist_genres", "genre", keep=["track_uri", "duration_min", "explicit"])
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("track_uri").alias("distinct_tracks"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.try_divide(F.count(F.when(F.col("explicit"), 1)).cast("double"), F.count("explicit"))
        .alias("explicit_share"),
    )


def curator_activity(tracks: DataFrame) -> DataFrame:
    """Per user who added tracks: rows, distinct tracks, first and last addition."""
    return tracks.where(F.col("added_by").isNotNull()).groupBy("added_by").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("track_uri").alias("distinct_tracks"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    )


def utc_month(ts) -> "F.Column":
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def monthly_additions(historic: DataFrame, live: DataFrame) -> DataFrame:
    """Additions, curators and tracks per feed and UTC calendar month of added_at."""
    rows = historic.select(F.lit("historic").alias("feed"), "added_at", "added_by", "track_uri").unionByName(
        live.select(F.lit("live").alias("feed"), "added_at", "added_by", "track_uri"))
    return rows.where(F.col("added_at").isNotNull()).groupBy(
        "feed", utc_month(F.col("added_at")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("additions"),
        F.count_distinct("added_by").alias("curators"),
        F.count_distinct("track_uri").alias("tracks"),
    )


def album_summary(tracks: DataFrame) -> DataFrame:
    """Per album URI: rows, distinct tracks, mean popularity and its labels."""
    return tracks.where(F.col("album_uri").isNotNull()).groupBy("album_uri").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("track_uri").alias("tracks"),
        F.avg("popularity").alias("avg_popularity"),
        join_distinct("label", " | ").alias("labels"),
    )


def top_tracks_by_genre(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the k distinct tracks with the highest popularity, ties by URI."""
    g = explode_list(tracks.where(F.col("track_uri").isNotNull()), "artist_genres", "genre",
                     keep=["track_uri", "popularity"]).where(F.col("genre") != "")
    best = g.groupBy("genre", "track_uri").agg(F.max("popularity").alias("popularity")).where(
        F.col("popularity").isNotNull())
    ranked = top_k_per_group(best, ["genre"], [F.col("popularity").desc(), F.col("track_uri").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "track_uri", "popularity")


def label_artist_roster(tracks: DataFrame) -> DataFrame:
    """Per label: distinct credited artist tokens and distinct tracks."""
    labelled = tracks.where(F.col("label").isNotNull())
    artists = (explode_list(labelled, "artist_names", "artist_name", keep=["label"]).distinct()
               .groupBy("label").agg(F.count(F.lit(1)).alias("artists")))
    tracks_per = labelled.groupBy("label").agg(F.count_distinct("track_uri").alias("tracks"))
    return tracks_per.join(artists, "label", "left").select(
        "label", F.coalesce("artists", F.lit(0)).cast("long").alias("artists"), "tracks")


def near_duplicate_tracks(tracks: DataFrame) -> DataFrame:
    """Track URIs that look like one recording: same normalised name, artists and length.

    The blocking key is the lower-cased name with spaces collapsed, the sorted
    distinct lower-cased artist tokens and the duration rounded to seconds.
    Grouping on the key finds the duplicates without comparing tracks pairwise.
    One row per URI in a group of two or more URIs, with the group's key,
    size and smallest URI as its id.
    """
    keyed = tracks.where(
        F.col("track_uri").isNotNull() & F.col("track_name").isNotNull()
        & F.col("artist_names").isNotNull() & F.col("duration_min").isNotNull()
    ).select(
        "track_uri",
        F.regexp_replace(F.lower(F.trim(F.col("track_name"))), r"\s+", " ").alias("name_key"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(split_tokens("artist_names"), F.lower))), ",")
        .alias("artists_key"),
        F.round(F.col("duration_min") * 60).cast("long").alias("seconds"),
    ).distinct()
    groups = keyed.groupBy("name_key", "artists_key", "seconds").agg(
        F.count_distinct("track_uri").alias("uris"), F.min("track_uri").alias("group_id"))
    return keyed.join(groups.where(F.col("uris") >= 2), ["name_key", "artists_key", "seconds"]).select(
        "group_id", "track_uri", "name_key", "artists_key", "seconds", "uris").distinct()


def artist_collab_degree(edges: DataFrame) -> DataFrame:
    """Per artist in the collaboration graph: collaborators and total shared tracks."""
    both = edges.select(F.col("artist_a").alias("artist_name"), "collaboration_count").unionByName(
        edges.select(F.col("artist_b").alias("artist_name"), "collaboration_count"))
    return both.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("collaborators"),
        F.sum("collaboration_count").cast("long").alias("shared_tracks"),
    )


def label_genre_mix(tracks: DataFrame) -> DataFrame:
    """Per label and genre token: rows carrying both, distinct tracks, and the share of the label's rows.

    Shows which genres each label releases; NULL labels are left out, '' is a
    label and the '' genre token counts like any other.
    """
    labelled = tracks.where(F.col("label").isNotNull())
    rows = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("label_rows"))
    g = explode_list(labelled, "artist_genres", "genre", keep=["label", "track_uri"])
    mix = g.groupBy("label", "genre").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("track_uri").alias("tracks"))
    return mix.join(rows, "label").select(
        "label", "genre", "rows", "tracks", (F.col("rows") / F.col("label_rows")).alias("share"))
