"""The same transform answers on a table and on a stream of the same rows."""

from __future__ import annotations

import os

import pytest

from conftest import rows_of
from tablewise.plans import feed, movies, vehicles
from tablewise.sources import table_topic, write_csv


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """The odd listings and ratings, each landed as three CSV files in its own folder."""
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = os.path.join(data_root, "odd")
    for name in ("movie_titles", "vehicle_ratings"):
        write_csv(spark.read.parquet(f"{tables}/{name}.parquet").repartition(3), f"{root}/{name}")
    return tables, root


@pytest.mark.parametrize("transform,job", [
    (movies.from_year, movies.movies_2020),
    (movies.named_from, movies.movies_prefix_a),
    (movies.drama_count, movies.movies_drama_count),
    (movies.rating_year_ratio, movies.movies_rating_year_ratio),
    (movies.genre_rating_sum, movies.movies_genre_rating_sum),
])
def test_listing_transforms(spark, landed, transform, job):
    tables, root = landed
    table = spark.read.parquet(f"{tables}/movie_titles.parquet")
    streamed = job(spark, f"{root}/movie_titles", files_per_batch=1)
    assert rows_of(transform(table).collect()) == rows_of(streamed.collect())


@pytest.mark.parametrize("transform,job", [
    (vehicles.row_count, vehicles.vehicles_count),
    (vehicles.four_cylinder_count, vehicles.vehicles_four_cylinder),
    (vehicles.engine_range_counts, vehicles.vehicles_engine_range),
])
def test_rating_transforms(spark, landed, transform, job):
    tables, root = landed
    table = spark.read.parquet(f"{tables}/vehicle_ratings.parquet")
    streamed = job(spark, f"{root}/vehicle_ratings", files_per_batch=1)
    assert rows_of(transform(table).collect()) == rows_of(streamed.collect())


def test_best_and_lowest_agree_on_their_ratings(spark, landed):
    tables, root = landed
    table = spark.read.parquet(f"{tables}/movie_titles.parquet")
    best = movies.movies_best_rated(spark, f"{root}/movie_titles", files_per_batch=1).first()
    assert best["rating"] == movies.best_rated(table).first()["rating"]
    lowest = movies.movies_lowest_rated(spark, f"{root}/movie_titles", files_per_batch=1).first()
    assert tuple(lowest) == tuple(table.orderBy(*movies.lowest_rated_order(table)).first())


@pytest.mark.parametrize("transform,job", [
    (feed.rows_by_country, feed.feed_rows_by_country),
    (feed.message_count, feed.feed_count),
    (feed.female_rows, feed.feed_female),
    (feed.oldest_male_rows, feed.feed_male_75),
    (feed.max_cases_by_country, feed.feed_max_by_country),
    (feed.min_cases_young_female, feed.feed_min_young_female),
    (feed.country_cases, feed.feed_country_total),
    (lambda m: feed.percent_by(m, ["country"]), feed.feed_percent_by_country),
    (feed.hourly_counts, feed.feed_hourly_counts),
])
def test_topic_transforms(spark, data_root, transform, job):
    tables = os.path.join(data_root, "odd")
    table = feed.decoded(table_topic(tables).read_batch(spark))
    assert rows_of(transform(table).collect()) == rows_of(job(spark, tables).collect())
