"""Algorithms on the artist collaboration graph, as iterative DataFrame jobs.

Vertices are the artists of the collaboration edges; edges are undirected,
weighted by ``collaboration_count``.  Every iteration is a join of the edge
list with the current vertex values and a grouped aggregate, so the work is
spread over the cluster and a very well-connected artist is aggregated
partially on the map side.  The vertex table is checkpointed every few
iterations to keep the lineage short and to survive lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window, functions as F

from trackmart.sources.storage import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4


def directed_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: src, dst, weight."""
    e = edges.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"),
                     F.col("collaboration_count").cast("double").alias("weight"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct artists touching an edge, column v."""
    return (edges.select(F.col("artist_a").alias("v"))
            .unionByName(edges.select(F.col("artist_b").alias("v"))).distinct())


def _cut(df: DataFrame, step: int) -> DataFrame:
    """Checkpoint every few steps (reliable storage under spark.checkpoint.dir)."""
    if step % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Per artist: the smallest artist name of its component, and the component size.

    Minimum-label propagation with shortcutting: each round a vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Labels are always names in the same component and the smallest
    name can never be replaced, so the fixpoint labels each component by its
    smallest name.
    """
    d = _checkpoint(directed_edges(edges).select("src", "dst").distinct())
    labels = _checkpoint(vertices(edges).select("v", F.col("v").alias("label")))
    for step in count(1):
        offered = d.join(labels.withColumnRenamed("v", "src"), "src").groupBy(
            F.col("dst").alias("v")).agg(F.min("label").alias("offer"))
        nxt = labels.join(offered, "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label"))
        jump = nxt.select(F.col("v").alias("label"), F.col("label").alias("label_of_label"))
        nxt = nxt.join(jump, "label", "left").select(
            "v", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        nxt = _checkpoint(nxt)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("artist_name"), F.col("label").alias("component"), "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Weighted PageRank; ranks sum to 1.

    r(v) = (1 - d) / N + d * sum over neighbours u of r(u) * w(u, v) / W(u).
    Every vertex has an edge, so no rank leaks and every vertex receives
    flow.  Ranks are checkpointed every few rounds; iteration stops when no
    rank moved by more than ``tolerance`` (relative) per round since the
    last checkpoint.  Rounds know the artists by number, as every round
    shuffles all links.
    """
    names = _checkpoint(vertices(edges).select("v", F.monotonically_increasing_id().alias("id")))
    numbered = edges.join(names.toDF("artist_a", "a"), "artist_a").join(names.toDF("artist_b", "b"), "artist_b")
    d = directed_edges(numbered.select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), "collaboration_count"))
    out_weight = d.groupBy("src").agg(F.sum("weight").alias("total"))
    links = _checkpoint(d.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    vs = names.select(F.col("id").alias("v"))
    n = vs.count()
    if n == 0:
        return names.select(F.col("v").alias("artist_name"), F.lit(0.0).alias("rank"))
    ranks = _checkpoint(vs.select("v", F.lit(1.0 / n).alias("rank")))
    saved, since = ranks, 0
    base = (1.0 - damping) / n
    while True:
        ranks = links.join(ranks.withColumnRenamed("v", "src"), "src").groupBy(
            F.col("dst").alias("v")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("share"))).alias("rank"))
        since += 1
        if since == CHECKPOINT_EVERY:
            ranks = _checkpoint(ranks)
            moved = ranks.join(saved.withColumnRenamed("rank", "old"), "v").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
            saved, since = ranks, 0
            if moved is None or moved / CHECKPOINT_EVERY < tolerance:
                break
    return ranks.join(names.toDF("artist_name", "v"), "v").select("artist_name", "rank")


def hops_from(edges: DataFrame, source: str) -> DataFrame:
    """Breadth-first distance in edges from ``source`` to every reachable artist."""
    spark = edges.sparkSession
    d = _checkpoint(directed_edges(edges).select("src", "dst").distinct())
    visited = spark.createDataFrame([(source, 0)], "v string, hops int")
    frontier = visited.select("v")
    for step in count(1):
        reached = d.join(frontier.withColumnRenamed("v", "src"), "src").select(F.col("dst").alias("v")).distinct()
        new = _checkpoint(reached.join(visited, "v", "left_anti"))
        if new.limit(1).count() == 0:
            break
        visited = _checkpoint(visited.unionByName(new.select("v", F.lit(step).alias("hops"))))
        frontier = new
    return visited.select(F.col("v").alias("artist_name"), "hops")


def core_numbers(edges: DataFrame) -> DataFrame:
    """k-core number of every artist (edge weights ignored).

    Starts from each vertex's degree and repeatedly lowers it to the h-index
    of its neighbours' values, which converges to the core numbers.  The
    h-index is computed from counts per (vertex, neighbour value), so a vertex
    with many neighbours never gathers them in one list.
    """
    d = _checkpoint(directed_edges(edges).select("src", "dst").distinct())
    core = _checkpoint(d.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).cast("int").alias("core")))
    for step in count(1):
        seen = d.join(core.withColumnRenamed("v", "dst"), "dst").groupBy(
            "src", "core").agg(F.count(F.lit(1)).alias("k"))
        w = Window.partitionBy("src").orderBy(F.col("core").desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        h = seen.withColumn("at_least", F.sum("k").over(w)).groupBy(F.col("src").alias("v")).agg(
            F.max(F.least(F.col("core"), F.col("at_least"))).cast("int").alias("h"))
        nxt = _checkpoint(core.join(h, "v", "left").select(
            "v", F.least("core", F.coalesce("h", "core")).alias("core")))
        changed = nxt.join(core.withColumnRenamed("core", "old"), "v").where(
            F.col("core") != F.col("old")).limit(1).count()
        core = nxt
        if changed == 0:
            break
    return core.select(F.col("v").alias("artist_name"), "core")


def propagate_genres(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Give artists without genres one genre from their collaborators, round by round.

    ``known`` has (artist_name, genre) for artists whose genres are known.
    Each round, every artist without a genre that touches a labelled artist
    takes the genre with the largest summed edge weight among its labelled
    neighbours (ties by genre name); newly labelled artists pass their genre
    on in the next round.  Stops when a round labels nobody.  Returns
    (artist_name, genre, round, score) for the artists labelled this way.
    """
    spark = edges.sparkSession
    d = _checkpoint(directed_edges(edges))
    labelled = _checkpoint(known.select(F.col("artist_name").alias("v"), "genre").distinct())
    all_known = labelled.select("v").distinct()
    assigned = spark.createDataFrame([], "v string, genre string, round int, score double")
    frontier = labelled
    for step in count(1):
        votes = d.join(frontier.withColumnRenamed("v", "src"), "src").groupBy(
            F.col("dst").alias("v"), "genre").agg(F.sum("weight").alias("score"))
        votes = votes.join(all_known, "v", "left_anti").join(assigned.select("v"), "v", "left_anti")
        w = Window.partitionBy("v").orderBy(F.col("score").desc(), F.col("genre").asc())
        best = _checkpoint(votes.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
                           .select("v", "genre", F.lit(step).alias("round"), "score"))
        if best.limit(1).count() == 0:
            break
        assigned = _checkpoint(assigned.unionByName(best))
        frontier = best.select("v", "genre")
    return assigned.select(F.col("v").alias("artist_name"), "genre", "round", "score")


def known_artist_genres(artists: DataFrame) -> DataFrame:
    """(artist_name, genre) for every genre listed on a profile, by the profile's name."""
    return artists.select(F.col("name").alias("artist_name"), F.explode("genres").alias("genre")).distinct()
