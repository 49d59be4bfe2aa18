"""Model steps: exact answers on rows built here, and brute-force checks."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck
from tablewise.operators.learning import (
    hash_split,
    impute_mean,
    index_category,
    reject_label,
    rmse,
    scalar_to_vector,
    silhouette,
    two_means,
)
from tablewise.plans import models, mortality_models, vehicles
from tablewise.sources import MORTALITY_COLUMNS


def test_hash_split_repeats_and_holds_out_the_share(spark):
    df = spark.range(20000).withColumn("v", F.col("id") % 7)
    a = hash_split(df.repartition(3), ["id", "v"], 0.25).where("is_test").select("id")
    b = hash_split(df.repartition(11), ["id", "v"], 0.25).where("is_test").select("id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert abs(a.count() / 20000 - 0.25) < 0.01


def test_line_on_exact_points(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1) for x in range(50)], "x double, y double")
    line = models.fit_line(df, "x", "y", ["x", "y"], test_fraction=0.25)
    assert line.slope == pytest.approx(2.0) and line.intercept == pytest.approx(1.0)
    assert rmse(line.scored.where("is_test")) == pytest.approx(0.0, abs=1e-9)


def test_two_means_recovers_planted_centres(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 100, 101, 102]], "x double")
    clusters = two_means(df, "x")
    assert clusters.centers == (1.0, 101.0) and clusters.sizes == (3, 3)


def test_two_means_with_a_single_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert two_means(df, "x").centers == (5.0,)


def _brute_silhouette(points: list[float], labels: list[int]) -> float:
    scores = []
    for i, (x, k) in enumerate(zip(points, labels)):
        own = [(x - y) ** 2 for j, (y, c) in enumerate(zip(points, labels)) if c == k and j != i]
        other = [(x - y) ** 2 for y, c in zip(points, labels) if c != k]
        if not own:
            scores.append(0.0)
            continue
        a, b = sum(own) / len(own), sum(other) / len(other)
        scores.append((b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_silhouette_equals_brute_force_and_mllib(spark):
    points = [0.0, 1.0, 1.0, 2.0, 9.0, 10.0, 10.0, 30.0]
    df = spark.createDataFrame([(x,) for x in points], "x double")
    clusters = two_means(df, "x")
    marked = df.withColumn("cluster", clusters.assign(F.col("x")))
    labels = [r["cluster"] for r in marked.orderBy("x").collect()]
    got = silhouette(marked, "x", "cluster", clusters).first()[0]
    assert got == pytest.approx(_brute_silhouette(sorted(points), labels), rel=1e-12)
    mllib = ClusteringEvaluator(predictionCol="cluster").evaluate(
        marked.withColumn("features", scalar_to_vector("x")))
    assert got == pytest.approx(mllib, rel=1e-9)


def test_silhouette_scores_a_lone_point_zero(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (50.0,)], "x double")
    clusters = two_means(df, "x")
    marked = df.withColumn("cluster", clusters.assign(F.col("x")))
    got = silhouette(marked, "x", "cluster", clusters).first()[0]
    assert got == pytest.approx(_brute_silhouette([0.0, 1.0, 50.0], [0, 0, 1]))


@pytest.mark.parametrize("job,column", [
    (mortality_models.population_clusters, "population"),
    (vehicles.engine_clusters, "engine_size")])
def test_clusters_are_a_two_means_fixed_point(spark, sf001, job, column):
    clustering = job(spark, sf001)
    centers = {r["cluster"]: (r["center"], r["size"]) for r in clustering.centers().collect()}
    assigned = clustering.assignment()
    c0, c1 = centers[0][0], centers[1][0]
    assert c0 < c1
    wrong = assigned.where(
        ((F.col("cluster") == 0) & (F.abs(F.col(column) - c0) > F.abs(F.col(column) - c1)))
        | ((F.col("cluster") == 1) & (F.abs(F.col(column) - c1) > F.abs(F.col(column) - c0))))
    assert wrong.count() == 0
    assert centers[0][1] + centers[1][1] == assigned.count()
    sil = clustering.silhouette().first()[0]
    mllib = ClusteringEvaluator(predictionCol="cluster").evaluate(
        assigned.withColumn("features", scalar_to_vector(column)))
    assert sil == pytest.approx(mllib, rel=1e-6) and -1 <= sil <= 1


def test_string_index_most_frequent_first_ties_by_text(spark):
    df = spark.createDataFrame([("c",), ("c",), ("b",), ("a",)], "g string")
    model = index_category("g").fit(df)
    assert model.labels == ["c", "a", "b"]


def test_impute_mean_truncates_integer_columns(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 4.0), (2, None), (None, float("nan"))], "i int, d double")
    out = impute_mean(["i", "d"], ["i2", "d2"]).fit(df).transform(df)
    assert [r["i2"] for r in out.collect()] == [1, 2, 2, 1]
    assert [r["d2"] for r in out.collect()] == [1.0, 4.0, 2.5, 2.5]


def test_label_among_features_is_refused():
    with pytest.raises(ValueError):
        reject_label(["genre_index", "label"], "label")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regressions_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    assert_same_as_sql(mortality_models.mortality_regression(spark, tables), con,
                       mortality_models.REGRESSION_SQL)
    assert_same_as_sql(mortality_models.mortality_regression_model(spark, tables), con,
                       mortality_models.REGRESSION_MODEL_SQL)
    assert_same_as_sql(vehicles.vehicles_regression(spark, tables), con, vehicles.REGRESSION_SQL)


def test_refit_on_training_rows_gives_the_same_predictions(spark, sf001):
    from tablewise.operators.learning import linear_fit
    scored = mortality_models.mortality_regression(spark, sf001).withColumn(
        "features", scalar_to_vector("population"))
    refit = linear_fit(scored.where(~F.col("is_test")).select("features", "label"))
    again = refit.transform(scored.withColumnRenamed("prediction", "first"))
    worst = again.agg(F.max(F.abs(F.col("prediction") - F.col("first")) /
                            F.greatest(F.abs("first"), F.lit(1.0)))).first()[0]
    assert worst < 1e-9


def test_hash_split_sql_agrees_with_spark(spark, sf001):
    from tablewise.operators.learning import hash_split_sql
    df = hash_split(spark.read.parquet(f"{sf001}/mortality_stats.parquet"), MORTALITY_COLUMNS, 0.25)
    held = df.where("is_test").count()
    sql = f"SELECT count(*) FROM mortality_stats WHERE {hash_split_sql(MORTALITY_COLUMNS, 0.25)}"
    assert held == duck(sf001).sql(sql).fetchall()[0][0]


def test_linear_evaluate_scores_held_out_rows(spark):
    from tablewise.operators.learning import linear_evaluate, linear_fit
    df = spark.createDataFrame([(float(x), 3.0 * x - 2) for x in range(40)], "x double, label double")
    rows = df.withColumn("features", scalar_to_vector("x"))
    model = linear_fit(rows)
    scored = linear_evaluate(model, rows.where("x >= 30"))
    assert scored.count() == 10
    assert rmse(scored) == pytest.approx(0.0, abs=1e-9)
