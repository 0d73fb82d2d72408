"""Approximate answers for very large catalogues, and seeded sampling.

Distinct counts use Spark's HyperLogLog aggregates and quantiles its
Greenwald-Khanna based ``percentile_approx``; both merge partial states on
the map side, so no group is ever gathered in one place.  Heavy artists come
from mergeable Misra-Gries summaries built per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trackmart.operators.lists import explode_list
from trackmart.sources.storage import ensure_checkpoint_dir

# HyperLogLog++ relative standard deviation: 1% keeps 95% of estimates
# within 2% and practically all within 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: the returned value's rank is within n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tracks_by_genre(tracks: DataFrame) -> DataFrame:
    """Estimated distinct track URIs per genre token ('' included); the genre set is exact."""
    g = explode_list(tracks, "artist_genres", "genre", keep=["track_uri"])
    return g.groupBy("genre").agg(F.approx_count_distinct("track_uri", DISTINCT_RSD).alias("tracks"))


def approx_popularity_quantiles_by_genre(tracks: DataFrame) -> DataFrame:
    """Exact occurrence count and approximate median and 90th percentile of popularity per genre."""
    g = explode_list(tracks, "artist_genres", "genre", keep=["popularity"]).where(
        F.col("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9], QUANTILE_ACCURACY)
    return g.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "genre", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str,
                              exact_below: int = 100) -> DataFrame:
    """HyperLogLog distinct count per group, made exact where the estimate is small.

    A sketch lists its first values one by one, so that many small groups
    take little memory.

    Groups whose estimate is under 1.5 * ``exact_below`` are recounted exactly
    over their own rows only, so small answers are exact and large groups
    are never materialised.
    """
    est = df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, CURATOR_SKETCH_BITS)).alias("estimate"))
    small = est.where(F.col("estimate") < int(exact_below * 1.5)).select(group)
    exact = df.join(small, group, "left_semi").groupBy(group).agg(F.count_distinct(value).alias("exact"))
    return est.join(exact, group, "left").select(
        group, F.coalesce("exact", "estimate").cast("long").alias(out))


def approx_distinct_curators(history: DataFrame) -> DataFrame:
    """Distinct users adding tracks per playlist over all complete snapshots (approximate)."""
    # Repeats change no count.  Without them only these two columns are made and shuffled.
    pairs = history.select("playlist_id", "added_by").distinct()
    return approx_distinct_per_group(pairs, "playlist_id", "added_by", "curators")


# Sketches of users have 2^14 registers: estimates are within 1% as a rule,
# and exact for the first dozens of users, which a sketch lists one by one.
CURATOR_SKETCH_BITS = 14


def daily_curators(tracks: DataFrame) -> DataFrame:
    """Per genre and UTC day of added_at, a sketch of the users who added tracks of the genre.

    Blank genres and users are left out, as are rows without added_at.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("added_at") / 86400).cast("int")).alias("day")
    rows = tracks.where("added_by != '' and added_at is not null").select("artist_genres", "added_by", day)
    return explode_list(rows, "artist_genres", "genre", keep=["added_by", "day"]).where("genre != ''").groupBy("genre", "day").agg(
        F.hll_sketch_agg("added_by", CURATOR_SKETCH_BITS).alias("curators"))


def active_curators(days: DataFrame, window: int = 28) -> DataFrame:
    """Per genre and day, about how many users added tracks of it on that day or the ``window - 1`` days before.

    ``days`` are stored sketches by :func:`daily_curators`; the tracks are not
    read again.  The last day is the latest of all genres, and days without an
    active user have no row.
    """
    latest = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    seen_on = F.explode(F.sequence("day", F.least(F.date_add("day", window - 1), latest))).alias("day")
    return days.select("genre", seen_on, "curators").groupBy("genre", "day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("curators")).alias("active_curators"))


# Counters per Misra-Gries summary.  The count of an item is underestimated
# by at most N / (CAPACITY + 1) over N occurrences.
HEAVY_CAPACITY = 2000


def _summaries(capacity: int):
    """The per-partition summariser; self-contained so it ships to Python workers by value."""
    def summarize(batches):
        import pandas

        def prune(counts):
            if len(counts) <= capacity:
                return counts
            cut = sorted(counts.values(), reverse=True)[capacity]
            return {k: v - cut for k, v in counts.items() if v > cut}

        counts = {}
        total = 0
        for pdf in batches:
            col = pdf["item"]
            total += len(col)
            for k, v in col.value_counts(dropna=True).items():
                counts[k] = counts.get(k, 0) + int(v)
            if len(counts) > 4 * capacity:
                counts = prune(counts)
        counts = prune(counts)
        yield pandas.DataFrame({
            "item": list(counts.keys()) + [None],
            "count": list(counts.values()) + [total],
            "is_total": [False] * len(counts) + [True],
        })
    return summarize


def heavy_hitters(items: DataFrame, item: str, min_share: float,
                  capacity: int = HEAVY_CAPACITY) -> DataFrame:
    """Items making up at least ``min_share`` of all occurrences, from one pass over the data.

    Each partition reduces its items to a Misra-Gries summary of ``capacity``
    counters, which undercounts any item by at most the partition's size over
    ``capacity + 1``.  Summing the summaries per item keeps that bound over
    all N occurrences, so only the scalar N ever reaches the driver.  Every
    item with a share of at least ``min_share`` is returned; an item below
    ``min_share - 1 / (capacity + 1)`` never is.  ``share`` is the summed
    count over N plus half the error bound, within ``1 / (2 (capacity + 1))``
    of the true share.
    """
    parts = items.select(F.col(item).cast("string").alias("item")).mapInPandas(
        _summaries(capacity), "item string, count long, is_total boolean")
    ensure_checkpoint_dir(items.sparkSession)
    # Both N and the counters come from the stored sums, so that the items are read once.
    merged = parts.groupBy("item", "is_total").agg(F.sum("count").alias("count")).checkpoint()
    n = merged.where(F.col("is_total")).agg(F.sum("count")).first()[0] or 0
    eps = 1.0 / (capacity + 1)
    counters = merged.where(~F.col("is_total"))
    if n == 0:
        return counters.select(F.col("item").alias(item), F.lit(0.0).alias("share")).limit(0)
    return counters.where(F.col("count") >= F.lit((min_share - eps) * n)).select(
        F.col("item").alias(item), (F.col("count") / F.lit(float(n)) + F.lit(eps / 2)).alias("share"))


def approx_heavy_artists(tracks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Artist tokens credited on at least ``min_share`` of (row, token) occurrences."""
    tokens = explode_list(tracks, "artist_names", "artist_name", keep=[])
    return heavy_hitters(tokens, "artist_name", min_share).withColumnRenamed("item", "artist_name")


def seeded_fraction(cols, seed: int, fraction: float):
    """A boolean column true for a seeded pseudo-random ``fraction`` of key values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30)))


def sample_tracks_by_genre(tracks: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each distinct (genre, track_uri) kept independently with probability ``fraction``.

    The draw is a hash of the seed and the pair, so the same seed gives the
    same sample on any cluster and any partitioning.
    """
    pop = explode_list(tracks.where(F.col("track_uri").isNotNull()), "artist_genres", "genre",
                       keep=["track_uri"]).select("genre", "track_uri").distinct()
    return pop.where(seeded_fraction([F.col("genre"), F.col("track_uri")], seed, fraction))
