"""Model jobs shared by the tables: a least-squares line on one feature, and a
two-cluster split of one column.

Both work on complete rows (no NULL in any column), repeated rows counting each
time. Splits are by a hash of each row's values, so they repeat on the same input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.learning import (
    TwoMeans,
    hash_split,
    hash_split_sql,
    linear_fit,
    scalar_to_vector,
    silhouette,
    value_histogram,
)


@dataclass
class FittedLine:
    """A fitted line with every complete row scored and marked as held out or not."""

    scored: DataFrame
    model: LinearRegressionModel

    @property
    def slope(self) -> float:
        return float(self.model.coefficients[0])

    @property
    def intercept(self) -> float:
        return float(self.model.intercept)

    def summary(self) -> DataFrame:
        """One row: slope, intercept, the two side counts and the held-out RMSE."""
        test = F.col("is_test")
        err = (F.col("label") - F.col("prediction")) ** 2
        return self.scored.agg(
            F.lit(self.slope).alias("slope"), F.lit(self.intercept).alias("intercept"),
            F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"),
            F.sqrt(F.avg(F.when(test, err))).alias("test_rmse"))


def fit_line(rows: DataFrame, feature: str, label: str, split_cols: Sequence[str],
             test_fraction: float = 0.25, seed: int = 11) -> FittedLine:
    """Fits ``label`` on ``feature`` over the training side and scores every row.

    Output columns: the feature, ``label``, ``is_test`` and ``prediction``, doubles
    except the flag.
    """
    marked = hash_split(rows, split_cols, test_fraction, seed)
    data = marked.select(F.col(feature).cast("double").alias(feature),
                         F.col(label).cast("double").alias("label"), "is_test")
    vectors = data.withColumn("features", scalar_to_vector(feature))
    model = linear_fit(vectors.where(~F.col("is_test")))
    scored = model.transform(vectors).select(feature, "label", "is_test", "prediction")
    return FittedLine(scored, model)


def fit_line_sql(table: str, columns: Sequence[str], feature: str, label: str,
                 test_fraction: float = 0.25, seed: int = 11) -> str:
    """DuckDB SQL of :func:`fit_line`'s scored rows, by ``regr_slope`` and ``regr_intercept``."""
    complete = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    flag = hash_split_sql(columns, test_fraction, seed)
    return f"""
WITH s AS (
  SELECT CAST({feature} AS DOUBLE) AS {feature}, CAST({label} AS DOUBLE) AS label, {flag} AS is_test
  FROM {table} WHERE {complete}),
fit AS (SELECT regr_slope(label, {feature}) AS slope, regr_intercept(label, {feature}) AS intercept
        FROM s WHERE NOT is_test)
SELECT {feature}, label, is_test,
       (SELECT intercept FROM fit) + (SELECT slope FROM fit) * {feature} AS prediction
FROM s
"""


def fit_line_summary_sql(table: str, columns: Sequence[str], feature: str, label: str,
                         test_fraction: float = 0.25, seed: int = 11) -> str:
    scored = fit_line_sql(table, columns, feature, label, test_fraction, seed)
    return f"""
WITH scored AS ({scored}),
fit AS (SELECT regr_slope(label, {feature}) AS slope, regr_intercept(label, {feature}) AS intercept
        FROM scored WHERE NOT is_test)
SELECT (SELECT slope FROM fit) AS slope, (SELECT intercept FROM fit) AS intercept,
       CAST(count(*) FILTER (WHERE NOT is_test) AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE is_test) AS BIGINT) AS test_rows,
       sqrt(avg(CASE WHEN is_test THEN (label - prediction) ^ 2 END)) AS test_rmse
FROM scored
"""


@dataclass
class Clustering:
    """A two-cluster split of one column of the complete rows."""

    rows: DataFrame
    value: str
    clusters: TwoMeans

    def assignment(self) -> DataFrame:
        """Every row's value as a double and its cluster, 0 for the smaller centre."""
        x = F.col(self.value).cast("double")
        return self.rows.select(x.alias(self.value), self.clusters.assign(x).alias("cluster"))

    def centers(self) -> DataFrame:
        """One row per cluster: its members' mean and their count, computed from the rows."""
        return (self.assignment().groupBy("cluster")
                .agg(F.avg(self.value).alias("center"), F.count(F.lit(1)).alias("size")))

    def silhouette(self) -> DataFrame:
        """Mean silhouette over every row, computed on the histogram of distinct values."""
        hist = value_histogram(self.rows, self.value)
        marked = hist.withColumn("cluster", self.clusters.assign(F.col("x")))
        return silhouette(marked, "x", "cluster", self.clusters, weight="w")

