"""The CO2 model: roles, equal rows and held-out error."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.plans.vehicle_models import COLUMNS, KNOWN, vehicles_co2_model


def test_held_out_error_and_roles(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = vehicles_co2_model(spark, tables).cache()
    known = spark.read.parquet(f"{tables}/vehicle_ratings.parquet").dropna(subset=KNOWN).select(*COLUMNS)
    assert rows.select(*COLUMNS).exceptAll(known).count() == 0 == known.exceptAll(rows.select(*COLUMNS)).count()
    assert rows.where("(role = 'unrated') <> (co2_emission IS NULL) OR prediction IS NULL").count() == 0
    assert rows.groupBy(*COLUMNS).agg(F.count_distinct("role").alias("n")).where("n > 1").count() == 0
    roles = {r["role"]: r["count"] for r in rows.groupBy("role").count().collect()}
    assert abs(roles["test"] / (roles["test"] + roles["train"]) - 0.25) < 0.02
    mean = rows.where("role = 'train'").agg(F.avg("co2_emission")).first()[0]
    error, baseline = rows.where("role = 'test'").agg(
        F.sqrt(F.avg((F.col("co2_emission") - F.col("prediction")) ** 2)),
        F.sqrt(F.avg((F.col("co2_emission") - F.lit(mean)) ** 2))).first()
    assert error < 0.25 * baseline
    same = rows.groupBy("engine_size", "cylinders", "fuel_type", "fuel_con_comb").agg(F.count_distinct("prediction").alias("n"))
    assert same.where("n > 1").count() == 0
