"""The CO2 emission of a vehicle, estimated from its engine, fuel and consumption."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.learning import hash_split, index_category
from tablewise.plans import settings as S
from tablewise.plans.vehicles import ratings

KNOWN = ["engine_size", "cylinders", "fuel_con_comb"]
COLUMNS = ["make", "model", "engine_size", "cylinders", "fuel_type", "fuel_con_comb", "co2_emission"]


def vehicles_co2_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 emission of every rating with known engine and consumption, also where it is missing.

    Burning a litre of a fuel gives a fixed amount of CO2, so the line has a slope on
    consumption for each fuel. It is fitted on the rows of role ``train``; a quarter of the
    rated rows, chosen by a hash of their values, are ``test``.
    """
    rows = hash_split(ratings(spark, tables_dir).select(*COLUMNS).dropna(subset=KNOWN), COLUMNS, S.LINE_TEST_SHARE)
    rows = rows.withColumn("role", F.when(F.col("co2_emission").isNull(), "unrated")
                           .when(F.col("is_test"), "test").otherwise("train"))
    fuels = index_category("fuel_type", "fuel_index").fit(rows)
    encoded = fuels.transform(rows)
    steps = Pipeline(stages=[
        OneHotEncoder(inputCol="fuel_index", outputCol="fuel", dropLast=False),
        Interaction(inputCols=["fuel", "fuel_con_comb"], outputCol="consumption_by_fuel"),
        VectorAssembler(inputCols=["engine_size", "cylinders", "fuel", "consumption_by_fuel"], outputCol="features"),
        # the slight penalty settles what fuels that always occur, or never do, leave open
        LinearRegression(labelCol="co2_emission", solver="normal", regParam=1e-6)])
    model = steps.fit(encoded.where("role = 'train'"))
    return model.transform(encoded).select(*COLUMNS, "role", "prediction")
