"""Set operations."""

from functools import reduce

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a row in two inputs appears twice."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
