"""Genre inference for artists whose profile lists no genres.

Three kinds of evidence each vote for genres, all as joins and grouped sums
over the catalogue, never as comparisons between pairs of artists:

* collaborators: genres of credited co-artists, weighted by shared tracks;
* labels: the genre mix of the artists released on the same labels;
* playlists: the genre mix of the artists listed in the same playlists.

Each kind's votes are normalised per artist and combined with fixed
weights; the best ``k`` genres per artist are returned with their scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackmart.operators.lists import explode_list
from trackmart.operators.ordering import top_k_per_group
from trackmart.sources.storage import new_run_dir

WEIGHTS = {"collaborators": 0.5, "labels": 0.25, "playlists": 0.25}


def profile_genres(artists: DataFrame) -> DataFrame:
    """(artist_name, genre) listed on profiles."""
    return artists.select(F.col("name").alias("artist_name"), F.explode("genres").alias("genre")).distinct()


def genreless_artists(artists: DataFrame) -> DataFrame:
    """Profiles listing no genres: artist_id, artist_name."""
    return (artists.where(F.size("genres") == 0)
            .select("artist_id", F.col("name").alias("artist_name")).distinct())


def _normalised(votes: DataFrame, source: str) -> DataFrame:
    """Scale one source's votes so each artist's weights sum to that source's weight."""
    total = votes.groupBy("artist_name").agg(F.sum("w").alias("total"))
    return votes.join(total, "artist_name").select(
        "artist_name", "genre", (F.col("w") / F.col("total") * F.lit(WEIGHTS[source])).alias("score"))


def _group_mix(memberships: DataFrame, group: str, known: DataFrame) -> DataFrame:
    """Per group (label or playlist), the share of each genre among its known artists' occurrences."""
    votes = memberships.join(known, "artist_name").groupBy(group, "genre").agg(F.sum("n").alias("g"))
    total = votes.groupBy(group).agg(F.sum("g").alias("t"))
    return votes.join(total, group).select(group, "genre", (F.col("g") / F.col("t")).alias("share"))


def _via_groups(memberships: DataFrame, group: str, known: DataFrame, targets: DataFrame) -> DataFrame:
    mix = _group_mix(memberships, group, known)
    mine = memberships.join(targets.select("artist_name"), "artist_name", "left_semi")
    return mine.join(mix, group).groupBy("artist_name", "genre").agg(
        F.sum(F.col("n") * F.col("share")).alias("w"))


def infer_genres(artists: DataFrame, tracks: DataFrame, edges: DataFrame, history: DataFrame,
                 k: int = 3) -> DataFrame:
    """Top-k inferred genres for every genreless profile with any evidence.

    ``edges`` are collaboration edges (artist_a, artist_b, collaboration_count);
    ``history`` holds per-snapshot live rows with playlist_id.
    Columns: artist_id, artist_name, genre, score, rank.
    """
    known = profile_genres(artists)
    targets = genreless_artists(artists)
    spark, path = artists.sparkSession, new_run_dir(artists.sparkSession, "genre_inference")

    def stored(df: DataFrame, part: str) -> DataFrame:
        df.write.parquet(f"{path}/{part}")
        return spark.read.schema(df.schema).parquet(f"{path}/{part}")

    names = targets.select("artist_name")

    both = edges.select(F.col("artist_a").alias("artist_name"), F.col("artist_b").alias("other"),
                        "collaboration_count").unionByName(
        edges.select(F.col("artist_b").alias("artist_name"), F.col("artist_a").alias("other"),
                     "collaboration_count"))
    collab = (both.join(names, "artist_name", "left_semi")
              .join(known.withColumnRenamed("artist_name", "other"), "other")
              .groupBy("artist_name", "genre").agg(F.sum("collaboration_count").cast("double").alias("w")))

    # Each count is read several times, and the rows behind it only once.
    on_labels = stored(explode_list(tracks.where(F.col("label").isNotNull()), "artist_names", "artist_name",
                                    keep=["label"])
                       .groupBy("artist_name", "label").agg(F.count(F.lit(1)).alias("n")), "on_labels")
    in_playlists = stored(explode_list(history, "artist_names", "artist_name", keep=["playlist_id"])
                          .groupBy("artist_name", "playlist_id").agg(F.count(F.lit(1)).alias("n")), "in_playlists")

    scored = (_normalised(collab, "collaborators")
              .unionByName(_normalised(_via_groups(on_labels, "label", known, targets), "labels"))
              .unionByName(_normalised(_via_groups(in_playlists, "playlist_id", known, targets), "playlists"))
              .groupBy("artist_name", "genre").agg(F.sum("score").alias("score")))
    ranked = top_k_per_group(scored, ["artist_name"], [F.col("score").desc(), F.col("genre").asc()], k)
    return targets.join(ranked, "artist_name").select(
        "artist_id", "artist_name", "genre", "score", F.col("rank").cast("int"))
