"""Lateral joins over comma lists and the collaboration self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from trackmart.functions.text import split_tokens


def explode_list(df: DataFrame, col: str, out: str, sep: str = ",", keep=None) -> DataFrame:
    """One row per stripped token of a list string (an inner lateral join).

    NULL gives no row, '' gives one '' token and repeated tokens stay.  ``keep``
    selects the other columns to carry (all by default); project early so the
    generated rows stay narrow.
    """
    carried = [c for c in (df.columns if keep is None else keep)]
    return df.select(*carried, F.explode(split_tokens(col, sep)).alias(out))


def cross_explode(df: DataFrame, lists: dict[str, str], sep: str = ",", keep=None) -> DataFrame:
    """Every combination of the tokens of several list columns within each row."""
    carried = [c for c in (df.columns if keep is None else keep)]
    out = df.select(*carried, *[split_tokens(c, sep).alias(f"__{o}") for c, o in lists.items()])
    for _, o in lists.items():
        out = out.withColumn(o, F.explode(F.col(f"__{o}"))).drop(f"__{o}")
    return out


def unordered_pairs(
    df: DataFrame, key: str, member: str, carry: Sequence[str] = (), a: str = "a", b: str = "b"
) -> DataFrame:
    """Pairs of members sharing a key, once each with ``a < b``; no self-pairs.

    Both sides are de-duplicated first, so repeated rows cost nothing.  Columns
    in ``carry`` come from side ``a``.  NULL keys and members never pair.
    """
    left = (
        df.where(F.col(key).isNotNull() & F.col(member).isNotNull())
        .select(key, member, *carry)
        .distinct()
    )
    right = left.select(key, F.col(member).alias(f"{member}_{b}")).distinct()
    return (
        left.withColumnRenamed(member, f"{member}_{a}")
        .join(right, key)
        .where(F.col(f"{member}_{a}") < F.col(f"{member}_{b}"))
    )
