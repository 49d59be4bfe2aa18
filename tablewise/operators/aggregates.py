"""Aggregations.

Each one is a single ``groupBy().agg()``: Spark aggregates partially inside every
task before the shuffle, so a key holding a large share of the rows sends only one
partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions import percent_of, ratio_of


def _group(df: DataFrame, keys: Sequence[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def total(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row: the sum of ``col``, NULL when no value is present."""
    return df.agg(F.sum(col).alias(name or f"sum_{col}"))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Sum per group, skipping NULLs."""
    return _group(df, keys).agg(F.sum(col).alias(name or f"sum_{col}"))


def sums_by(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Several sums per group; ``cols`` maps an output name to an input column."""
    return _group(df, keys).agg(*[F.sum(src).alias(out) for out, src in cols.items()])


def max_by_group(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    return _group(df, keys).agg(F.max(col).alias(name))


def min_by_group(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    return _group(df, keys).agg(F.min(col).alias(name))


def ratio_of_sums(df: DataFrame, keys: Sequence[str], num: str, den: str,
                  names: tuple[str, str, str] | None = None) -> DataFrame:
    """Both sums and their quotient per group (or over all rows when ``keys`` is empty).

    This is a ratio of sums, not a mean of per-row ratios. The quotient is NULL when
    the summed divisor is NULL or 0.
    """
    num_name, den_name, ratio_name = names or (f"sum_{num}", f"sum_{den}", "percentage")
    return (_group(df, keys)
            .agg(F.sum(num).alias(num_name), F.sum(den).alias(den_name))
            .withColumn(ratio_name, ratio_of(num_name, den_name)))


def percent_of_sums(df: DataFrame, keys: Sequence[str], num: str, den: str,
                    names: tuple[str, str, str], digits: int = 1) -> DataFrame:
    """Both sums and ``sum(num) * 100 / sum(den)`` rounded half away from zero."""
    num_name, den_name, pct_name = names
    return (_group(df, keys)
            .agg(F.sum(num).alias(num_name), F.sum(den).alias(den_name))
            .withColumn(pct_name, percent_of(num_name, den_name, digits)))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default); NULL equals NULL."""
    return (df.select(*cols) if cols else df).distinct()


def distinct_with_copies(df: DataFrame, cols: Sequence[str] | None = None,
                         name: str = "copies") -> DataFrame:
    """One row per distinct row with the number of input rows equal to it."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL cells per column, listing only the columns that hold any.

    One pass over the table computes every count; the single result row is then
    turned into one row per column. A table without NULLs gives an empty result
    with the two columns.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    stacked = counts.unpivot([], [F.col(f"`{c}`") for c in df.columns],
                             "Column_With_Null_Value", "Null_Values_Count")
    return stacked.where(F.col("Null_Values_Count") > 0)
