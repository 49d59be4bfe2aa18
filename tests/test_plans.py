"""Physical plans: filters and column choices reach the scan, work is cut before
shuffles, and nothing runs in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tablewise.plans import feed, mortality, mortality_models, movies, vehicles
from tablewise.sources import table_topic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.mark.parametrize("job", [
    mortality.mortality_rate_by_country, mortality.mortality_dedup, mortality.mortality_top_countries_by_rate,
    mortality_models.mortality_regression, movies.movies_features, movies.movies_genre_counts,
    movies.movies_duplicate_ids, vehicles.vehicles_lowest_co2_per_class, vehicles.vehicles_co2_quantiles_approx,
    feed.feed_late_messages, feed.feed_redeliveries])
def test_no_python_in_the_plan(spark, sf0001, job):
    with contextlib.redirect_stdout(io.StringIO()):
        plan = plan_of(job(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        scan = scan_lines(plan_of(mortality.mortality_young_female_2010(spark, sf0001)))[0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = scan[scan.index("PushedFilters"):]
    for expected in ["EqualTo(sex,female)", "EqualTo(age,15-24 years)", "EqualTo(year,2010)",
                     "IsNotNull(suicides_no)"]:
        assert expected in pushed


def test_incomplete_rows_are_dropped_at_the_scan(spark, sf0001):
    scan = scan_lines(plan_of(mortality.mortality_country_year(spark, sf0001)))[0]
    assert "IsNotNull(country)" in scan


def test_only_needed_columns_are_read(spark, sf0001):
    scan = scan_lines(plan_of(mortality.mortality_rate_by_country(spark, sf0001)))[0]
    schema = scan[scan.index("ReadSchema"):]
    assert "country" in schema and "suicides_no" in schema and "population" in schema
    assert "sex" not in schema and "age" not in schema and "year" not in schema


def test_aggregates_run_partially_before_their_shuffle(spark, sf0001):
    plan = plan_of(mortality.mortality_rate_by_country(spark, sf0001))
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(country")


def test_per_class_top_k_is_cut_before_the_shuffle(spark, sf0001):
    plan = plan_of(vehicles.vehicles_lowest_co2_per_class(spark, sf0001))
    below_shuffle = plan[plan.index("Exchange hashpartitioning(vehicle_class"):]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle


def test_global_top_k_takes_ordered_rows_without_a_full_sort(spark, sf0001):
    plan = plan_of(mortality.mortality_top_countries_by_rate(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_messages_are_parsed_once_and_cut_before_any_shuffle(spark, sf0001):
    messages = feed.decoded(table_topic(sf0001).read_batch(spark))
    female = plan_of(feed.female_rows(messages))
    assert "Exchange" not in female
    assert female.count("from_json(") <= 2  # the payload itself, and the check of odd ones
    by_country = plan_of(feed.rows_by_country(messages))
    assert by_country.count("Exchange") == 1
    assert by_country.index("partial_count") > by_country.index("Exchange")
