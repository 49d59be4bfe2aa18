"""Filters over several columns. Every predicate is a Spark column, so it reaches the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_names(df: DataFrame) -> DataFrame:
    """Turns spaces in column names into underscores."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows where every predicate is true (NULL counts as false)."""
    condition = F.lit(True)
    for p in predicates:
        condition = condition & p
    return df.where(condition)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drops rows holding NULL in any column, or NaN, which no sum or fit can use.

    The NULL checks are plain predicates, which the Parquet scan applies to whole row groups.
    """
    known = [df[f"`{c}`"].isNotNull() for c in df.columns]
    numbers = [~F.isnan(df[f"`{c}`"]) for c, kind in df.dtypes if kind in ("double", "float")]
    return filter_all(df, known + numbers)
