"""Movie listing jobs: batch results against SQL, the forest's laws, and file streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck, rows_of
from tablewise.plans import movies
from tablewise.sources import MOVIE_SCHEMA, write_csv
from tablewise.streaming.runner import RunDirs

BATCH_CASES = [
    ("movies_null_profile", movies.NULL_PROFILE_SQL),
    ("movies_genre_index", movies.GENRE_INDEX_SQL),
    ("movies_features", movies.FEATURES_SQL),
    ("movies_distinct_name_rating", movies.DISTINCT_NAME_RATING_SQL),
    ("movies_genre_counts", movies.GENRE_COUNTS_SQL),
    ("movies_rating_by_genre", movies.RATING_BY_GENRE_SQL),
    ("movies_rating_by_year", movies.RATING_BY_YEAR_SQL),
    ("movies_gross_clean", movies.GROSS_CLEAN_SQL),
    ("movies_duplicate_ids", movies.DUPLICATE_IDS_SQL),
    ("movies_relisting_changes", movies.RELISTING_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", BATCH_CASES)
def test_batch_matches_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(getattr(movies, name)(spark, tables), duck(tables), sql)


def test_label_counts_are_the_most_frequent(spark, sf001):
    got = movies.movies_label_counts(spark, sf001).collect()
    counts = [r["count"] for r in got]
    assert len(got) == 20 and counts == sorted(counts, reverse=True)
    every = duck(sf001).sql("SELECT count(*) AS c FROM movie_titles WHERE rating IS NOT NULL "
                            "GROUP BY rating ORDER BY c DESC").fetchall()
    assert counts == [c for (c,) in every[:20]]


def test_forest_laws(spark, sf001):
    forest = movies.RatingForest(spark, sf001)
    summary = forest.summary().first()
    assert summary["num_trees"] == 20 and summary["num_features"] == 4
    assert summary["rmse"] < 0.85 * summary["baseline_rmse"]
    scored = forest.predictions()
    test = scored.where("is_test")
    assert test.count() == summary["test_rows"]
    got = test.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    assert got == pytest.approx(summary["rmse"], rel=1e-12)
    lo, hi = scored.where(~F.col("is_test")).agg(F.min("label"), F.max("label")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_forest_split_holds_out_a_fifth(spark, data_root):
    summary = movies.movies_rating_forest(spark, os.path.join(data_root, "sf0.1")).first()
    share = summary["test_rows"] / (summary["train_rows"] + summary["test_rows"])
    assert abs(share - 0.2) < 0.01


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The sf0.001 listings landed as four CSV files with headers."""
    import tempfile
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landing")
    write_csv(spark.read.parquet(f"{sf0001}/movie_titles.parquet").repartition(4), folder)
    return folder


STREAM_CASES = [
    ("movies_all", movies.MOVIES_ALL_SQL),
    ("movies_2020", movies.MOVIES_2020_SQL),
    ("movies_prefix_a", movies.PREFIX_A_SQL),
    ("movies_drama_count", movies.DRAMA_COUNT_SQL),
    ("movies_rating_year_ratio", movies.RATING_YEAR_RATIO_SQL),
    ("movies_genre_rating_sum", movies.GENRE_RATING_SUM_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES)
def test_streams_equal_batch_sql(spark, sf0001, landing, name, sql):
    assert_same_as_sql(getattr(movies, name)(spark, landing, files_per_batch=1), duck(sf0001), sql)


def test_stream_reads_bad_cells_as_null_and_keeps_spaces(spark, scratch):
    # Hand-written listing files, invented for the test: a bad rating, padded genre.
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("Id,Name,Rating,MetaScore,Vote_Count,Genre,Gross,Year\n")
        fh.write("mv1,A Tale,oops,,12,Drama            ,n/a,2020\n")
        fh.write('mv2,"The One, Two",8.5,70,x,Action,"1,234",2020\n')
    got = movies.movies_all(spark, folder).collect()
    assert [tuple(r) for r in sorted(got)] == [
        ("mv1", "A Tale", None, None, 12, "Drama            ", "n/a", 2020),
        ("mv2", "The One, Two", 8.5, 70.0, None, "Action", "1,234", 2020)]
    assert movies.movies_drama_count(spark, folder).first()[0] == 1
    assert movies.movies_first_action(spark, folder).first()["id"] == "mv2"


def test_lowest_rated_and_best_rated(spark, sf0001, landing):
    low = movies.movies_lowest_rated(spark, landing, files_per_batch=1).collect()
    lowest = duck(sf0001).sql("SELECT min(rating) FROM movie_titles").fetchall()[0][0]
    assert len(low) == 1 and low[0]["rating"] == lowest
    best = movies.movies_best_rated(spark, landing, files_per_batch=1).collect()
    highest = duck(sf0001).sql("SELECT max(rating) FROM movie_titles").fetchall()[0][0]
    assert len(best) == 1 and best[0]["rating"] == highest


def test_first_action_is_one_qualifying_row_across_restarts(spark, sf0001, landing, scratch):
    dirs = RunDirs.under(f"{scratch}/first")
    first = movies.movies_first_action(spark, landing, dirs=dirs).collect()
    again = movies.movies_first_action(spark, landing, dirs=dirs).collect()
    assert len(first) == 1 and rows_of(first) == rows_of(again)
    row = first[0]
    assert row["name"].startswith("The") and row["genre"].rstrip(" ") == "Action"


def test_lowest_rated_survives_a_replayed_batch(spark, scratch):
    from tablewise.streaming.tables import BatchLog
    table = BatchLog(spark, f"{scratch}/low", MOVIE_SCHEMA)
    order = [F.col("rating").asc_nulls_last(), F.col("id")]
    rows = [("a", "x", 5.0, None, 1, "Drama", None, 2020), ("b", "y", None, None, 1, "Drama", None, 2020)]
    best = [("c", "z", 1.0, None, 1, "Drama", None, 2021)]
    for batch_id, batch in enumerate([rows, best]):
        table.write(spark.createDataFrame(batch, MOVIE_SCHEMA), batch_id)
    table.write(spark.createDataFrame(best, MOVIE_SCHEMA), 1)
    assert [r["id"] for r in table.first_rows(order, 1).collect()] == ["c"]


def test_odd_listings_land_unchanged_through_csv_files(spark, data_root, scratch):
    source = spark.read.parquet(f"{data_root}/odd/movie_titles.parquet")
    write_csv(source.repartition(3), f"{scratch}/in")
    landed = movies.movies_all(spark, f"{scratch}/in", files_per_batch=1)
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0
