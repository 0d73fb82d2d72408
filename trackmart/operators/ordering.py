"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def sort_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Global sort; NULL first ascending and last descending."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: str, tie_break: str, k: int = 20) -> DataFrame:
    """The k rows with the highest ``by``, ties broken by ``tie_break`` ascending.

    Sort and limit stay adjacent so Spark plans a TakeOrderedAndProject: each
    partition keeps its own k best and only those are merged.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie_break).asc()).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_as: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k.

    The filter on row_number lets Spark insert a partial per-group limit before
    the shuffle, so even a group holding a third of all rows sends only k rows
    per input partition to the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_as, F.row_number().over(w)).where(F.col(rank_as) <= k)
