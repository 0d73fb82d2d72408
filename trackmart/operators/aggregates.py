"""Grouped aggregates.  All use Spark's partial (map-side) aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def count_and_avg(df: DataFrame, keys: Sequence[str], value: str,
                  count_as: str = "total_tracks", avg_as: str = "avg_popularity") -> DataFrame:
    """Row count and mean per group; the mean skips NULL, NULL keys form a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as), F.avg(value).alias(avg_as))


def avg_and_max(df: DataFrame, keys: Sequence[str], value: str,
                avg_as: str = "avg", max_as: str = "max") -> DataFrame:
    """Mean and maximum per group, both ignoring NULL."""
    return df.groupBy(*keys).agg(F.avg(value).alias(avg_as), F.max(value).alias(max_as))


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "count") -> DataFrame:
    """Exact number of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def join_distinct(values, sep: str = ", "):
    """Aggregate expression: a group's distinct strings, sorted and joined.

    NULL when the group has no non-NULL value.
    """
    col = F.col(values) if isinstance(values, str) else values
    s = F.array_sort(F.collect_set(col))
    return F.when(F.size(s) > 0, F.array_join(s, sep))


def select_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projection."""
    return df.select(*cols).distinct()


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def union_lists(df: DataFrame, keys: Sequence[str], col: str, out: str, sep: str = ", ") -> DataFrame:
    """Set union of a group's arrays as one sorted string; '' when empty."""
    return df.groupBy(*keys).agg(
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list(col)))), sep).alias(out)
    )


def count_copies(df: DataFrame, cols: Sequence[str], out: str = "copies") -> DataFrame:
    """Collapse equal rows and report how many there were."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
