"""Sorts, limits and top-k.

A sort followed by a limit runs as Spark's take-ordered operator: every task keeps
its own k best rows and only those meet in the last step, so no full sort happens.
Per-group top-k is a window whose rank filter Spark also applies inside each task
before the shuffle, so a hot group arrives already cut to k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_key(col: str, descending: bool = False, nulls_last: bool | None = None) -> Column:
    """Sort key; by default NULLs come first ascending and last descending."""
    c = F.col(col)
    if descending:
        return c.desc_nulls_first() if nulls_last is False else c.desc_nulls_last()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def tie_breakers(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Every other column, ascending, so that an order is total and repeatable."""
    return [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in exclude]


def sort_rows(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    return df.orderBy(order_key(col, descending))


def sort_multi(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def first_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The ``k`` first whole rows under ``order``; add tie-breakers for a fixed answer."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Up to ``k`` rows per group under ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def value_counts(df: DataFrame, col: str, k: int, descending: bool = True,
                 name: str = "count") -> DataFrame:
    """The ``k`` most (or least) frequent values of ``col`` with their counts."""
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    first = F.col(name).desc() if descending else F.col(name).asc()
    return counted.orderBy(first, F.col(col).asc_nulls_first()).limit(k)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Numbers an already small result 1..n under ``order`` (one task; use after a limit)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
