"""Mortality batch jobs against their DuckDB SQL, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck
from tablewise.plans import mortality as m
from tablewise.sources import write_csv

CASES = [
    ("mortality_count", m.COUNT_SQL),
    ("mortality_female", m.FEMALE_SQL),
    ("mortality_male_75", m.MALE_75_SQL),
    ("mortality_young_female_2010", m.YOUNG_FEMALE_2010_SQL),
    ("mortality_country_total", m.COUNTRY_TOTAL_SQL),
    ("mortality_rate_2009", m.RATE_2009_SQL),
    ("mortality_rate_by_country", m.RATE_BY_COUNTRY_SQL),
    ("mortality_rate_by_country_year", m.RATE_BY_COUNTRY_YEAR_SQL),
    ("mortality_rate_by_age_sex", m.RATE_BY_AGE_SEX_SQL),
    ("mortality_rate_by_year", m.RATE_BY_YEAR_SQL),
    ("mortality_top_countries_by_rate", m.TOP_COUNTRIES_BY_RATE_SQL),
    ("mortality_null_profile", m.NULL_PROFILE_SQL),
    ("mortality_schema_report", m.SCHEMA_REPORT_SQL),
    ("mortality_dedup", m.DEDUP_SQL),
    ("mortality_country_year", m.COUNTRY_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(getattr(m, name)(spark, tables), duck(tables), sql)


def test_young_female_rows_come_fewest_first(spark, sf001):
    values = [r["suicides_no"] for r in m.mortality_young_female_2010(spark, sf001).collect()]
    assert values == sorted(values)


def test_country_year_is_ordered(spark, sf001):
    keys = [(r["country"], r["year"]) for r in m.mortality_country_year(spark, sf001).collect()]
    assert keys == sorted(keys)


def test_peak_row_has_the_largest_count(spark, data_root):
    tables = os.path.join(data_root, "odd")
    row = m.mortality_peak_row(spark, tables).collect()
    top = duck(tables).sql("SELECT max(suicides_no) FROM mortality_stats").fetchall()[0][0]
    assert len(row) == 1 and row[0]["suicides_no"] == float(top)


def test_exact_text_keeps_variants_apart(spark, scratch):
    # Made-up rows with a trailing space and case variants.
    rows = [("Russian Federation", 2009, "female", "75+ years", 5, 10),
            ("Russian Federation ", 2009, "Female", "75+ years", 7, 10),
            ("Russian Federation", 2009, "male ", "75+ years", None, 10)]
    df = spark.createDataFrame(rows, "country string, year int, sex string, age string, "
                                     "suicides_no bigint, population bigint")
    folder = os.path.join(scratch, "t")
    df.write.parquet(f"{folder}/mortality_stats.parquet")
    assert m.mortality_female(spark, folder).count() == 1
    total = m.mortality_country_total(spark, folder).collect()
    assert [(r[0], r[1]) for r in total] == [("Russian Federation", 5.0)]
    assert {r["sex"] for r in m.mortality_rate_by_age_sex(spark, folder).collect()} == {
        "female", "Female"}
    assert {r["sex"] for r in m.mortality_dedup(spark, folder).collect()} == {"female", "Female", "male "}


def test_load_reads_csv_text_and_types_measures(spark, sf0001, scratch):
    source = spark.read.parquet(f"{sf0001}/mortality_stats.parquet")
    write_csv(source, f"{scratch}/csv")
    loaded = m.load_statistics(spark, f"{scratch}/csv", f"{scratch}/typed")
    assert loaded.dtypes == [("country", "string"), ("year", "int"), ("sex", "string"),
                             ("age", "string"), ("suicides_no", "double"), ("population", "double")]
    expected = source.select("country", "year", "sex", "age",
                             F.col("suicides_no").cast("double"), F.col("population").cast("double"))
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def test_published_messages_parse_back_to_the_rows(spark, sf0001):
    from tablewise.functions import json_fields, plain_number
    source = spark.read.parquet(f"{sf0001}/mortality_stats.parquet")
    messages = m.mortality_feed_publish(spark, sf0001)
    fields = messages.select(*json_fields("value", m.MORTALITY_COLUMNS))
    parsed = fields.select(
        "country", F.col("year").cast("int").alias("year"), "sex", "age",
        plain_number("suicides_no").cast("bigint").alias("suicides_no"),
        plain_number("population").cast("bigint").alias("population"))
    assert messages.count() == source.count()
    assert parsed.exceptAll(source).count() == 0 and source.exceptAll(parsed).count() == 0


def test_publish_to_a_given_topic_lands_every_row(spark, sf0001, scratch):
    from tablewise.sources import LogTopic
    topic = LogTopic(f"{scratch}/topic")
    returned = m.mortality_feed_publish(spark, sf0001, topic=topic)
    landed = topic.read_batch(spark).select(F.col("payload").cast("string").alias("value"))
    assert returned.exceptAll(landed).count() == 0 and landed.exceptAll(returned).count() == 0
    assert landed.count() == spark.read.parquet(f"{sf0001}/mortality_stats.parquet").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adjusted_ratio_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = m.mortality_adjusted_ratio(spark, tables)
    assert_same_as_sql(got, duck(tables), m.ADJUSTED_RATIO_SQL)
    total = got.selectExpr("sum(observed) AS o", "sum(expected) AS e").first()
    assert abs(total.o - total.e) < 1e-6 * total.o


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subtotals_match_sql_at_every_level(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    result = m.mortality_subtotals(spark, tables)
    assert result.select("level").distinct().count() == 16
    assert_same_as_sql(result, duck(tables), m.SUBTOTALS_SQL)


def test_a_total_differs_from_a_null_key(spark, scratch):
    schema = "country string, year int, sex string, age string, suicides_no bigint, population bigint"
    rows = [(None, 2000, "male", "a", 1, 10), ("A", 2000, "male", "a", 2, 0), ("A", 2000, "male", "a", None, 5)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/mortality_stats.parquet")
    found = {(r.level, r.country): r.sum_suicides_no for r in m.mortality_subtotals(spark, scratch).collect()
             if r.level in ("", "country")}
    assert found == {("", None): 3.0, ("country", None): 1.0, ("country", "A"): 2.0}
