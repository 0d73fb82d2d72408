"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target over its size.  Along the source's documents, sorted by size,
the running sum of expected copies plus one random offset crosses integers; a
document is taken once for each integer that it crosses.  The running sum is
built from counts of small groups, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Documents of a group that one task ranks, on average.
GROUP_ROWS = 100_000
#: Random offsets of which each source keeps the best.
OFFSETS = 16
#: No source may take more than this many times its own size.
MOST_COPIES = 3


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source: source_size and target, from (source, source_size).

    The sources, by code point with null last, weigh ``weights`` in turn and
    share the sum of all sizes.  No target exceeds ``MOST_COPIES`` times its
    source's size; what lies above is shared among the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = MOST_COPIES * F.col("source_size")
    # Sources reach their cap in the order of cap / weight; the highest level
    # that the next source in this order can still hold is everyone's.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    d = sizes.select("source", "source_size", weight.alias("weight"), cap.alias("cap")).withColumn("level", level)
    d = d.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    return d.select("source", "source_size", F.least(F.col("level") * F.col("weight"), F.col("cap").cast("double")).alias("target"))


def mix(docs: DataFrame, size: str, seed: int = 7, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Columns ``row`` (the whole input row), size, source_size, target and copies.

    ``size`` is an SQL expression of a document's size; null counts as 0.  The
    copies, 0 to ``MOST_COPIES``, depend only on the rows and the seed.  Equal
    rows may differ in copies by one.  A source of size 0 takes nothing.
    """
    d = docs.select(F.struct("*").alias("row"), F.col("source"), F.coalesce(F.expr(size), F.lit(0)).cast("long").alias("size"),
                    F.col("doc_id"), F.xxhash64("text").alias("tie"))
    rows = docs.count()
    # Groups of like size, in the order of size; within one, a hash deals the documents of a large source.
    d = d.withColumn("step", F.floor(8 * F.log2(F.col("size") + 1)).cast("long")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(1 + rows // GROUP_ROWS)))
    groups = d.groupBy("source", "step", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("group_size"))
    goals = targets(groups.groupBy("source").agg(F.sum("group_size").alias("source_size")), weights)
    before = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    groups = groups.select(F.struct("source", "step", "part").alias("group"), "before")
    rank = F.row_number().over(Window.partitionBy("group").orderBy("size", "doc_id", "tie"))
    d = d.withColumn("group", F.struct("source", "step", "part")).join(groups, "group").withColumn("rank", F.col("before") + rank)

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = goals.withColumn("expected", expected).withColumnRenamed("source", "from")
    same = F.col("source").eqNullSafe(F.col("from"))

    def copies(offset: Column) -> Column:
        upto = F.floor(F.col("rank") * F.col("expected") + offset)
        return F.least(upto - F.floor((F.col("rank") - 1) * F.col("expected") + offset), F.lit(MOST_COPIES))

    # Of a few random offsets, each source keeps the one whose documents come nearest to its target.
    offsets = [(F.pmod(F.xxhash64("from", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20) + i / OFFSETS) % 1.0 for i in range(OFFSETS)]
    tried = d.select("source", "size", "rank").join(goals, same).groupBy("from", "source_size", "target", "expected").agg(
        *(F.sum(F.col("size") * copies(o)).alias(f"taken{i}") for i, o in enumerate(offsets)))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), o.alias("offset")) for i, o in enumerate(offsets)))
    chosen = tried.select("from", "source_size", "target", "expected", F.array_min(misses)["offset"].alias("offset"))
    return d.join(chosen, same).select("row", "size", "source_size", "target", copies(F.col("offset")).alias("copies"))


def repeat(docs: DataFrame, size: str, seed: int = 7) -> DataFrame:
    """The mixed documents themselves, each as often as it is taken, with their own columns."""
    return (mix(docs, size, seed).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
