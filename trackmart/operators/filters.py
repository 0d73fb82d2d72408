"""Projections and predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from trackmart.functions.text import strip_spaces


def rename_and_trim(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns, rename them and strip spaces from the strings."""
    return df.select([strip_spaces(F.col(f"`{src}`")).alias(dst) for src, dst in mapping.items()])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order and cast columns to a schema; a value that cannot be cast becomes NULL."""
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def filter_above(df: DataFrame, col: str, threshold=50) -> DataFrame:
    """Rows whose value is strictly above the threshold; NULL is dropped."""
    return df.where(F.col(col) > F.lit(threshold))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Drop NULL, keep ''."""
    return df.where(F.col(col).isNotNull())


def filter_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop NULL and ''."""
    return df.where(F.col(col) != "")
