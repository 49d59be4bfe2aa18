"""The film catalogue, genre rules, and the rating forest saved, applied and tuned."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck, rows_of
from tablewise.plans import movie_catalogue, movie_models, movies
from tablewise.sources import MOVIE_SCHEMA
from tablewise.streaming.runner import RunDirs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("movies_catalogue", movie_catalogue.CATALOGUE_SQL),
                                      ("movies_genre_rules", movie_catalogue.GENRE_RULES_SQL)])
def test_catalogue_and_rules_match_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    result = getattr(movie_catalogue, name)(spark, tables)
    assert result.count() > 0
    assert_same_as_sql(result, duck(tables), sql)


def test_box_office_texts(spark):
    texts = {" 1,234,567 ": 1234567.0, "12.34M": 12340000.0, "8.29M": 8290000.0, "1,2M": 12000000.0, "M": None,
             "n/a": None, "1 M": None, "5MM": None, "": None, ".5": 0.5}
    rows = spark.createDataFrame([(text,) for text in texts], "gross string")
    assert {r[0]: r[1] for r in rows.select("gross", movie_catalogue.gross_value(F.col("gross"))).collect()} == texts


def listing_table(spark, folder, listings):
    listings.coalesce(1).write.parquet(f"{folder}/movie_titles.parquet")
    return folder


def test_unrated_listings_are_scored_once_by_the_saved_forest(spark, sf001, scratch):
    dirs = RunDirs.under(f"{scratch}/job")
    scored = movie_models.movies_unrated_scores(spark, sf001, dirs)
    listings = spark.read.parquet(f"{sf001}/movie_titles.parquet")
    rated = listings.where("rating IS NOT NULL").select("genre").distinct()
    unrated = listings.where("rating IS NULL").join(rated, "genre", "left_semi")
    columns = ["id", "name", "genre", "vote_count", "gross", "year"]
    assert scored.count() > 0
    assert rows_of(scored.select(*columns).collect()) == rows_of(unrated.select(*columns).collect())
    assert movie_models.movies_unrated_scores(spark, sf001, dirs).count() == unrated.count()

    # rated listings sent in without their ratings get what the forest predicts for them
    hidden = listing_table(spark, f"{scratch}/hidden", listings.where("rating IS NOT NULL").select(*MOVIE_SCHEMA.fieldNames())
                           .withColumn("rating", F.lit(None).cast("double")))
    found = movie_models.movies_unrated_scores(spark, hidden, RunDirs.under(f"{scratch}/again"), model=f"{dirs.output}-forest")
    known = movies.movies_rating_predictions(spark, sf001).select("prediction")
    assert rows_of(found.select("prediction").collect()) == rows_of(known.collect())


def test_tuning_covers_every_row_once_per_depth(spark, sf001, scratch):
    rows = movie_models.movies_forest_tuning(spark, sf001, depths=(2, 4), model_path=f"{scratch}/model").collect()
    rated = movie_models.rated_rows(spark, sf001)
    assert sorted((r.max_depth, r.fold) for r in rows) == [(d, f) for d in (2, 4) for f in (1, 2, 3)]
    for depth in (2, 4):
        assert sum(r.test_rows for r in rows if r.max_depth == depth) == rated.count()
    assert len({(r.fold, r.test_rows, r.baseline_rmse) for r in rows}) == 3
    means = {d: sum(r.rmse for r in rows if r.max_depth == d) for d in (2, 4)}
    assert {r.max_depth for r in rows if r.chosen} == {min(means, key=means.get)}
    assert PipelineModel.load(f"{scratch}/model").transform(rated).count() == rated.count()
