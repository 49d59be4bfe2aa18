"""Model steps on MLlib: splits, feature preparation, least squares, forests, clustering.

Everything runs in the JVM: vectors are built with ``array_to_vector`` or
``VectorAssembler``, never with a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.sources.sinks import cached


def hash_split(df: DataFrame, cols: Sequence[str], test_fraction: float, seed: int = 11,
               name: str = "is_test") -> DataFrame:
    """Marks a ``test_fraction`` share of rows as held out, by a hash of their values.

    The hash is md5 of the seed and the row's values as text, so the split repeats on
    the same input however it is partitioned, needs no shuffle, and is the same in
    any engine with md5. Equal rows fall on the same side.
    """
    text = F.concat_ws("|", F.lit(str(seed)),
                       *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\\N")) for c in cols])
    threshold = f"{min(int(round(test_fraction * 16 ** 8)), 16 ** 8 - 1):08x}"
    return df.withColumn(name, F.substring(F.md5(text), 1, 8) < F.lit(threshold))


def hash_split_sql(cols: Sequence[str], test_fraction: float, seed: int = 11) -> str:
    """The DuckDB SQL expression of :func:`hash_split`'s held-out flag."""
    threshold = f"{min(int(round(test_fraction * 16 ** 8)), 16 ** 8 - 1):08x}"
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in cols)
    return f"substr(md5(concat_ws('|', '{seed}', {parts})), 1, 8) < '{threshold}'"


def scalar_to_vector(col: Column | str) -> Column:
    """Wraps a number in a one-element dense vector."""
    c = F.col(col) if isinstance(col, str) else col
    return array_to_vector(F.array(c.cast("double")))


def reject_label(features: Sequence[str], label: str, *aliases: str) -> None:
    """Refuses a feature list that holds the label or one of its copies."""
    leaked = [f for f in features if f in (label, *aliases)]
    if leaked:
        raise ValueError(f"the label is listed as a feature: {leaked}")


def index_category(col: str, out: str | None = None) -> StringIndexer:
    """Category to index, most frequent first, ties in ascending text order.

    NULL or unseen categories drop the row.
    """
    return StringIndexer(inputCol=col, outputCol=out or f"{col}_index",
                         stringOrderType="frequencyDesc", handleInvalid="skip")


def impute_mean(cols: Sequence[str], outs: Sequence[str] | None = None) -> Imputer:
    """Replaces NULL and NaN by the column mean; an integer column gets the mean truncated."""
    return Imputer(inputCols=list(cols), outputCols=list(outs or [f"{c}_imputed" for c in cols]),
                   strategy="mean")


def assemble_features(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Packs columns into one vector; a NULL cell is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def feature_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fits the stages in order on ``df``."""
    return Pipeline(stages=list(stages)).fit(df)


def linear_fit(train: DataFrame, features: str = "features", label: str = "label") -> LinearRegressionModel:
    """Least squares with intercept and no penalty (normal equations, one pass)."""
    regression = LinearRegression(featuresCol=features, labelCol=label, regParam=0.0,
                                  elasticNetParam=0.0, solver="normal")
    return regression.fit(train)


def linear_evaluate(model: LinearRegressionModel, test: DataFrame) -> DataFrame:
    """Held-out predictions of a fitted line."""
    return model.evaluate(test).predictions


def forest_fit(train: DataFrame, max_bins: int = 523, num_trees: int = 20, max_depth: int = 5,
               seed: int = 11, features: str = "features", label: str = "label"):
    """Regression forest with variance impurity. Bins are raised to the category count."""
    forest = RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=num_trees,
                                   maxDepth=max_depth, maxBins=max_bins, impurity="variance",
                                   seed=seed)
    with cached(train) as rows:
        return forest.fit(rows)


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Root mean squared error of a scored table."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="rmse").evaluate(scored)


def model_summary(model) -> tuple[int, int]:
    """Number of trees and of features of a fitted forest."""
    return int(model.getNumTrees), int(model.numFeatures)


@dataclass(frozen=True)
class TwoMeans:
    """Two clusters of one numeric column, split at ``threshold``.

    ``centers[i]``, ``sizes[i]`` and ``spreads[i]`` (population variance) describe
    cluster ``i``; cluster 0 has the smaller centre. A value above the threshold is
    in cluster 1.
    """

    centers: tuple[float, ...]
    sizes: tuple[int, ...]
    spreads: tuple[float, ...]
    threshold: float | None

    def assign(self, value: Column) -> Column:
        if self.threshold is None:
            return F.lit(0)
        return F.when(value > F.lit(self.threshold), F.lit(1)).otherwise(F.lit(0))


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with their row counts: the compact form 1-D clustering works on."""
    return df.groupBy(F.col(col).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("w"))


def _split_stats(hist: DataFrame, threshold: float | None) -> dict[int, tuple[int, float]]:
    """Size and mean of each side of ``threshold`` (values above it are cluster 1)."""
    side = F.lit(0) if threshold is None else F.when(F.col("x") > threshold, 1).otherwise(0)
    rows = (hist.groupBy(side.alias("c"))
            .agg(F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"))
            .collect())
    return {int(r["c"]): (int(r["n"]), float(r["mean"])) for r in rows}


def _spreads(hist: DataFrame, threshold: float | None, means: Sequence[float]) -> list[float]:
    """Population variance of each side, around the given means (a second pass, for accuracy)."""
    side = F.lit(0) if threshold is None else F.when(F.col("x") > threshold, 1).otherwise(0)
    centre = F.lit(means[0]) if len(means) == 1 else F.when(side == 1, means[1]).otherwise(means[0])
    rows = (hist.groupBy(side.alias("c"))
            .agg((F.sum(F.col("w") * (F.col("x") - centre) ** 2) / F.sum("w")).alias("v"))
            .collect())
    by_side = {int(r["c"]): float(r["v"]) for r in rows}
    return [by_side[i] for i in range(len(means))]


def two_means(df: DataFrame, col: str) -> TwoMeans:
    """Bisecting 2-means of one column, refined to an exact 2-means fixed point.

    The rows are first reduced to a histogram of distinct values with counts, which
    every later pass reads. Lloyd steps start from a split at the mean and run until
    the split stops moving, so each centre is its members' mean, no value is nearer
    the other centre, and one threshold separates the clusters. Only a few numbers
    per step reach the driver.
    """
    hist = value_histogram(df.where(F.col(col).isNotNull()), col)
    with cached(hist) as h:
        distinct = h.count()
        if distinct == 0:
            return TwoMeans((), (), (), None)
        if distinct == 1:
            n, mean = _split_stats(h, None)[0]
            return TwoMeans((mean,), (n,), (0.0,), None)
        threshold, sizes = _split_stats(h, None)[0][1], None
        stats = _split_stats(h, threshold)
        while (stats[0][0], stats[1][0]) != sizes:
            sizes = (stats[0][0], stats[1][0])
            threshold = (stats[0][1] + stats[1][1]) / 2.0
            stats = _split_stats(h, threshold)
        means = (stats[0][1], stats[1][1])
        return TwoMeans(means, (stats[0][0], stats[1][0]), tuple(_spreads(h, threshold, means)),
                        threshold)


def silhouette(points: DataFrame, value: str, cluster: str, clusters: TwoMeans,
               weight: str | None = None) -> DataFrame:
    """Mean silhouette of a two-cluster split of one column, on squared distance.

    For a point x of cluster k, ``a`` is its mean squared distance to the other
    members of k (dividing by n_k - 1) and ``b`` its mean squared distance to the
    other cluster; the point scores (b - a) / max(a, b), or 0 if alone in k. Both
    means come from each cluster's size, mean and variance, so it is one aggregate
    over the points (or a weighted histogram of them). One row; NULL with fewer
    than two clusters.
    """
    if len(clusters.centers) < 2:
        return points.agg(F.lit(None).cast("double").alias("silhouette"))
    x, k = F.col(value).cast("double"), F.col(cluster)
    n = [F.lit(float(s)) for s in clusters.sizes]
    mu = [F.lit(c) for c in clusters.centers]
    var = [F.lit(v) for v in clusters.spreads]

    def pick(pair, own: bool):
        return F.when(k == 0, pair[0] if own else pair[1]).otherwise(pair[1] if own else pair[0])

    n_own = pick(n, True)
    a = n_own * ((x - pick(mu, True)) ** 2 + pick(var, True)) / (n_own - 1)
    b = (x - pick(mu, False)) ** 2 + pick(var, False)
    score = (F.when(n_own <= 1, F.lit(0.0))
             .when(F.greatest(a, b) == 0, F.lit(0.0))
             .otherwise((b - a) / F.greatest(a, b)))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return points.agg((F.sum(w * score) / F.sum(w)).alias("silhouette"))
