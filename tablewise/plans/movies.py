"""Jobs over the movie listings: profiling and cleaning in batch, a rating forest, and
queries over listing files arriving in a folder.

A genre list matches ``G`` when its text without trailing spaces equals ``G``
exactly, so ``Drama; Romance`` is not ``Drama``. Box-office text becomes a number
only when it is a plain decimal number; ``1,234,567``, ``12.34M`` and ``n/a`` do not.

Batch jobs take the folder of Parquet tables. Stream jobs take the folder where
listing files (CSV with a header, the declared listing schema) arrive, and the
checkpoint and output folders (new ones by default).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions import genre_is, plain_number
from tablewise.operators.aggregates import null_profile
from tablewise.operators.learning import (
    assemble_features,
    feature_pipeline,
    forest_fit,
    hash_split,
    impute_mean,
    index_category,
    model_summary,
    reject_label,
)
from tablewise.operators.ordering import tie_breakers, value_counts
from tablewise.plans import settings as S
from tablewise.plans.fits import fitted
from tablewise.plans.mortality import null_profile_sql
from tablewise.sources import MOVIE_SCHEMA, cached, csv_stream, read_table, rows_to_table, table_path
from tablewise.streaming.runner import RunDirs, run_append, run_complete, run_top_rows, run_total

TABLE = "movie_titles"
COLUMNS = MOVIE_SCHEMA.fieldNames()
FEATURES = ["genre_index", "vote_count", "gross", "year"]
IMPUTED = ["vote_count", "gross", "year"]


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


# ---------------------------------------------------------------- batch


def movies_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells per column, only for columns holding any (``n/a`` is not NULL).

    The listings are kept in memory while profiled; all counts come from one pass.
    """
    with cached(listings(spark, tables_dir)) as kept:
        profile = null_profile(kept).collect()
    return rows_to_table(spark, [(r[0], r[1]) for r in profile],
                         "Column_With_Null_Value string, Null_Values_Count bigint")


NULL_PROFILE_SQL = null_profile_sql(TABLE, COLUMNS)


def genre_ranking(df: DataFrame) -> DataFrame:
    """Distinct non-NULL genre texts with their row counts and frequency index.

    The index is the position, from 0, in the order of count descending, then text
    ascending; the numbering runs over the distinct genres only (a small table).
    """
    counts = df.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("listings"))
    order = Window.orderBy(F.col("listings").desc(), F.col("genre").asc())
    return counts.withColumn("genre_index", (F.row_number().over(order) - 1).cast("double"))


def movies_genre_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct genre text, its listings and its index by frequency."""
    return genre_ranking(listings(spark, tables_dir))


GENRE_INDEX_SQL = """
SELECT genre, count(*) AS listings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS DOUBLE) AS genre_index
FROM movie_titles WHERE genre IS NOT NULL GROUP BY genre
"""


def feature_rows(df: DataFrame) -> DataFrame:
    """Listings with a genre, gross read as a number, rating as the label."""
    return df.where(F.col("genre").isNotNull()).withColumns({
        "gross": plain_number("gross"), "label": F.col("rating").cast("double")})


def _stages():
    filled = [f"{c}_filled" for c in IMPUTED]
    return (index_category("genre", "genre_index"), impute_mean(IMPUTED, filled),
            assemble_features(["genre_index", *filled]), filled)


def _typed(out: DataFrame, filled: list[str]) -> DataFrame:
    return out.withColumns({c: F.col(f).cast("double") for c, f in zip(IMPUTED, filled)}).drop(*filled)


def preparation(fit_rows: DataFrame, genre_rows: DataFrame) -> PipelineModel:
    """Steps from listings to features: genres indexed over ``genre_rows``, means of ``fit_rows``."""
    reject_label(FEATURES, "label", "rating")
    indexer, imputer, assembler, _ = _stages()
    return PipelineModel([indexer.fit(genre_rows), imputer.fit(fit_rows), assembler])


def prepared(rows: DataFrame, steps: PipelineModel) -> DataFrame:
    """Rows with their features.

    Without the list of genres in its metadata the index is a number, whose bins in a
    forest don't depend on that list.
    """
    return steps.transform(rows).withColumn("features", F.col("features").alias("features", metadata={}))


def movies_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features and the rating label for every listing with a genre.

    Missing votes, gross and year are replaced by their mean over these rows (the
    integer columns' means truncated). The label is never a feature.
    """
    reject_label(FEATURES, "label", "rating")
    rows = feature_rows(listings(spark, tables_dir))
    indexer, imputer, assembler, filled = _stages()
    out = _typed(feature_pipeline(rows, [indexer, imputer, assembler]).transform(rows), filled)
    return out.select("genre", "genre_index", *IMPUTED, "label",
                      vector_to_array("features").alias("features"))


FEATURES_SQL = """
WITH r AS (
  SELECT genre, vote_count, rating AS label,
         CASE WHEN regexp_full_match(trim(gross), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(gross) AS DOUBLE) END AS gross, year
  FROM movie_titles WHERE genre IS NOT NULL),
g AS (SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS DOUBLE) AS genre_index
      FROM r GROUP BY genre),
m AS (SELECT trunc(avg(vote_count)) AS v, avg(gross) AS gr, trunc(avg(year)) AS y FROM r),
f AS (SELECT r.genre, g.genre_index, CAST(coalesce(vote_count, (SELECT v FROM m)) AS DOUBLE) AS vote_count,
       coalesce(gross, (SELECT gr FROM m)) AS gross,
       CAST(coalesce(year, (SELECT y FROM m)) AS DOUBLE) AS year, label
       FROM r JOIN g USING (genre))
SELECT genre, genre_index, vote_count, gross, year, label,
       [genre_index, vote_count, gross, year] AS features
FROM f
"""


class RatingForest:
    """The rating forest: labelled listings with a genre, an 80/20 hash split, 20 trees."""

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = S.SPLIT_SEED):
        raw = listings(spark, tables_dir)
        marked = hash_split(raw, COLUMNS, S.FOREST_TEST_SHARE, seed)
        rows = feature_rows(marked).where(F.col("label").isNotNull())
        train = rows.where(~F.col("is_test"))
        self.steps = preparation(train, feature_rows(raw))
        data = _typed(prepared(rows, self.steps), _stages()[-1])
        self.model = forest_fit(data.where(~F.col("is_test")), max_bins=S.FOREST_BINS,
                                num_trees=S.FOREST_TREES, max_depth=S.FOREST_DEPTH, seed=seed)
        self.scored = self.model.transform(data)

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, seed: int = S.SPLIT_SEED) -> RatingForest:
        """The forest for these listings, trained once per session for an unchanged table."""
        return fitted(spark, "rating-forest", [table_path(tables_dir, TABLE)], seed,
                      lambda: cls(spark, tables_dir, seed))

    def predictions(self) -> DataFrame:
        return self.scored.select(*FEATURES, "label", "is_test", "prediction")

    def summary(self) -> DataFrame:
        """Side counts, tree and feature counts, test RMSE and that of the training mean."""
        trees, features = model_summary(self.model)
        test = F.col("is_test")
        train_mean = self.scored.where(~test).agg(F.avg("label")).first()[0]
        return self.scored.agg(
            F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"),
            F.lit(trees).cast("int").alias("num_trees"),
            F.lit(features).cast("int").alias("num_features"),
            F.sqrt(F.avg(F.when(test, (F.col("label") - F.col("prediction")) ** 2))).alias("rmse"),
            F.sqrt(F.avg(F.when(test, (F.col("label") - F.lit(train_mean)) ** 2))).alias("baseline_rmse"))


def movies_rating_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the rating forest, prints its summary, and reports its held-out error
    against that of predicting the training mean."""
    forest = RatingForest.of(spark, tables_dir)
    print(forest.model)
    return forest.summary()


def movies_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled listing scored by the rating forest, marked held out or not."""
    return RatingForest.of(spark, tables_dir).predictions()


def movies_label_counts(spark: SparkSession, tables_dir: str, k: int = S.TOP_RATING_VALUES) -> DataFrame:
    """The ``k`` most frequent rating values with their counts."""
    rated = listings(spark, tables_dir).where(F.col("rating").isNotNull())
    return value_counts(rated, "rating", k, descending=True)


def movies_distinct_name_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, rating) pairs; NULL equals NULL."""
    return listings(spark, tables_dir).select("name", "rating").distinct()


DISTINCT_NAME_RATING_SQL = "SELECT DISTINCT name, rating FROM movie_titles"


def genre_pieces() -> Column:
    """The single genres of a listing's genre text: split at semicolons, trimmed, empty pieces dropped."""
    return F.filter(F.transform(F.split(F.col("genre"), ";"), lambda p: F.trim(p)), lambda p: p != "")


def single_genres(df: DataFrame) -> DataFrame:
    """One row per listing and single genre of its list: split at semicolons, trimmed.

    Empty pieces are dropped, and a genre named twice in one list appears once.
    """
    return (df.where(F.col("genre").isNotNull())
            .select(F.explode(F.array_distinct(genre_pieces())).alias("genre"), "rating"))


def movies_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per single genre, each listing counted once per genre in its list."""
    return single_genres(listings(spark, tables_dir)).groupBy("genre").agg(
        F.count(F.lit(1)).alias("listings"))


def movies_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, rated listings and mean rating per single genre."""
    return single_genres(listings(spark, tables_dir)).groupBy("genre").agg(
        F.count(F.lit(1)).alias("listings"), F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"))


GENRE_COUNTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, genre FROM movie_titles WHERE genre IS NOT NULL),
p AS (SELECT DISTINCT rid, trim(piece) AS genre
      FROM (SELECT rid, unnest(string_split(genre, ';')) AS piece FROM r) WHERE trim(piece) <> '')
SELECT genre, count(*) AS listings FROM p GROUP BY genre
"""

RATING_BY_GENRE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, genre, rating FROM movie_titles WHERE genre IS NOT NULL),
p AS (SELECT DISTINCT rid, trim(piece) AS genre, rating
      FROM (SELECT rid, rating, unnest(string_split(genre, ';')) AS piece FROM r) WHERE trim(piece) <> '')
SELECT genre, count(*) AS listings, count(rating) AS rated, avg(rating) AS avg_rating FROM p GROUP BY genre
"""


def movies_rating_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, rated listings and mean rating per release year (NULL year is one row)."""
    return listings(spark, tables_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("listings"), F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"))


RATING_BY_YEAR_SQL = """
SELECT year, count(*) AS listings, count(rating) AS rated, avg(rating) AS avg_rating
FROM movie_titles GROUP BY year
"""


def movies_gross_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct box-office text, its value as a number (NULL if unreadable), its listings.

    The grouping runs first, so each distinct text is parsed once.
    """
    counts = listings(spark, tables_dir).groupBy("gross").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("gross", plain_number("gross").alias("gross_value"), "listings")


GROSS_CLEAN_SQL = """
SELECT gross, CASE WHEN regexp_full_match(trim(gross), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN CAST(trim(gross) AS DOUBLE) END AS gross_value, count(*) AS listings
FROM movie_titles GROUP BY gross
"""


def movies_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found in more than one row: listings per id, and copies that repeat another row.

    Two groupings, whole row then id, each aggregating inside every task before its
    shuffle: exact copies collapse early, and an id listed very many times moves as
    one partial row per task rather than gathering all its rows in one task.
    """
    distinct = listings(spark, tables_dir).groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct.groupBy("id").agg(F.sum("n").alias("listings"),
                                        F.count(F.lit(1)).alias("distinct_rows"))
    return (per_id.where(F.col("listings") >= 2)
            .select("id", "listings", (F.col("listings") - F.col("distinct_rows")).alias("copies")))


DUPLICATE_IDS_SQL = """
WITH d AS (SELECT id, name, rating, metascore, vote_count, genre, gross, year, count(*) AS n
           FROM movie_titles GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS listings, CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM d GROUP BY id HAVING sum(n) >= 2
"""


def movies_relisting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For ids listed more than once, the columns whose values differ between its rows.

    A column changes when its rows hold two different values, or a value and a NULL.
    One aggregate with a minimum, maximum and count per column, so an id listed very
    many times still moves as one partial row per task.
    """
    values = [c for c in COLUMNS if c != "id"]
    aggs = [F.count(F.lit(1)).alias("listings")]
    for c in values:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"), F.count(c).alias(f"{c}__n")]
    per_id = listings(spark, tables_dir).groupBy("id").agg(*aggs).where(F.col("listings") >= 2)
    changed = [F.when((F.col(f"{c}__lo") != F.col(f"{c}__hi"))
                      | ((F.col(f"{c}__n") > 0) & (F.col(f"{c}__n") < F.col("listings"))), F.lit(c))
               for c in values]
    return per_id.select("id", "listings",
                         F.filter(F.array(*changed), lambda x: x.isNotNull()).alias("changed_columns"))


RELISTING_CHANGES_SQL = "SELECT id, count(*) AS listings, list_filter([" + ", ".join(
    f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
    for c in ["name", "rating", "metascore", "vote_count", "genre", "gross", "year"]) + \
    "], lambda x: x IS NOT NULL) AS changed_columns FROM movie_titles GROUP BY id HAVING count(*) >= 2"


# ---------------------------------------------------------------- transforms
#
# Each takes listings as a table or as a stream and returns the answer in the same form.


def from_year(listings_df: DataFrame, year: int = S.RECENT_YEAR) -> DataFrame:
    """Listings of one release year (NULL year never matches)."""
    return listings_df.where(F.col("year") == year)


def named_from(listings_df: DataFrame, prefix: str = S.NAME_PREFIX_A) -> DataFrame:
    """Listings whose name starts with ``prefix``, case-sensitive."""
    return listings_df.where(F.col("name").startswith(prefix))


def first_action(listings_df: DataFrame) -> DataFrame:
    """One Action listing whose name starts with ``The``."""
    return listings_df.where(genre_is("genre", S.ACTION)
                             & F.col("name").startswith(S.NAME_PREFIX_THE)).limit(1)


def drama_count(listings_df: DataFrame) -> DataFrame:
    """One row: listings whose genre list is exactly Drama."""
    return listings_df.agg(F.count_if(genre_is("genre", S.DRAMA)).alias("NbrDramaMovies"))


def rating_year_ratio(listings_df: DataFrame) -> DataFrame:
    """One row: summed rating over summed year for recent Action listings rated highly."""
    rows = listings_df.where((F.col("year") == S.RECENT_YEAR) & genre_is("genre", S.ACTION)
                             & (F.col("rating") >= S.HIGH_RATING))
    return rows.agg(F.try_divide(F.sum("rating"), F.sum("year")).alias("SumRatingYear"))


def genre_rating_sum(listings_df: DataFrame, year: int = S.GENRE_SUM_YEAR,
                     genre: str = S.ACTION_DRAMA_SCIFI) -> DataFrame:
    """One row: summed rating of one year's listings whose genre list is exactly ``genre``."""
    rows = listings_df.where((F.col("year") == year) & genre_is("genre", genre))
    return rows.agg(F.sum("rating").alias("SumRating"))


def best_rated(listings_df: DataFrame) -> DataFrame:
    """One row: a highest rated (name, rating) pair; a rated pair beats an unrated one.

    A running ``max_by`` keeps a single pair as state, where grouping every distinct
    pair would keep them all.
    """
    best = listings_df.agg(F.max_by(
        F.struct("name", "rating"),
        F.struct(F.col("rating").isNotNull(), F.col("rating"))).alias("best"))
    return best.select("best.name", "best.rating")


def lowest_rated_order(listings_df: DataFrame) -> list:
    """Rating ascending with NULL last, then every other column: a total order."""
    return [F.col("rating").asc_nulls_last(), *tie_breakers(listings_df, ["rating"])]


# ---------------------------------------------------------------- streams


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing files arriving in ``folder``: CSV with a header under the declared schema.

    ``max_files_per_trigger`` bounds the files one micro-batch takes; by default a
    batch takes every file that arrived since the last one.
    """
    return csv_stream(spark, folder, MOVIE_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def _dirs(spark: SparkSession, dirs: RunDirs | None, label: str) -> RunDirs:
    return dirs or RunDirs.fresh(spark, label)


def movies_all(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Lands every arriving listing into a table, cells as declared (bad cells NULL)."""
    return run_append(listing_stream(spark, folder, files_per_batch), _dirs(spark, dirs, "movies_all"))


def movies_2020(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Every listing from 2020, each emitted once."""
    rows = from_year(listing_stream(spark, folder, files_per_batch))
    return run_append(rows, _dirs(spark, dirs, "movies_2020"))


def movies_prefix_a(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Every listing whose name starts with a capital A."""
    rows = named_from(listing_stream(spark, folder, files_per_batch))
    return run_append(rows, _dirs(spark, dirs, "movies_prefix_a"))


def movies_first_action(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """One Action listing whose name starts with ``The``; at most one row over the query's life."""
    rows = first_action(listing_stream(spark, folder, files_per_batch))
    return run_append(rows, _dirs(spark, dirs, "movies_first_action"))


def movies_drama_count(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Running number of listings whose genre is exactly Drama."""
    return run_total(listing_stream(spark, folder, files_per_batch), drama_count,
                     _dirs(spark, dirs, "movies_drama_count"))


DRAMA_COUNT_SQL = "SELECT count(*) FILTER (WHERE rtrim(genre, ' ') = 'Drama') AS NbrDramaMovies FROM movie_titles"


def movies_rating_year_ratio(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Summed rating over summed year for 2020 Action listings rated 8 or more."""
    return run_total(listing_stream(spark, folder, files_per_batch), rating_year_ratio,
                     _dirs(spark, dirs, "movies_rating_year_ratio"))


RATING_YEAR_RATIO_SQL = """
SELECT sum(rating) / NULLIF(sum(year), 0) AS SumRatingYear FROM movie_titles
WHERE year = 2020 AND rtrim(genre, ' ') = 'Action' AND rating >= 8.0
"""


def movies_genre_rating_sum(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                            files_per_batch: int | None = None, year: int = S.GENRE_SUM_YEAR,
                            genre: str = S.ACTION_DRAMA_SCIFI) -> DataFrame:
    """Summed rating of the listings of one year whose genre list is exactly ``genre``."""
    return run_total(listing_stream(spark, folder, files_per_batch),
                     lambda listed: genre_rating_sum(listed, year, genre), _dirs(spark, dirs, "movies_genre_rating_sum"))


GENRE_RATING_SUM_SQL = """
SELECT sum(rating) AS SumRating FROM movie_titles
WHERE year = 2019 AND rtrim(genre, ' ') = 'Action; Drama; Sci-Fi'
"""


def movies_best_rated(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """The highest rated (name, rating) pair seen so far, kept as a single pair of state."""
    best = best_rated(listing_stream(spark, folder, files_per_batch))
    return run_complete(best, _dirs(spark, dirs, "movies_best_rated"))


def movies_lowest_rated(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The listing with the lowest rating so far; NULL ratings sort last.

    Only the current lowest row is kept between batches.
    """
    stream = listing_stream(spark, folder, files_per_batch)
    return run_top_rows(stream, _dirs(spark, dirs, "movies_lowest_rated"), lowest_rated_order(stream), 1)


MOVIES_ALL_SQL = "SELECT * FROM movie_titles"
MOVIES_2020_SQL = "SELECT * FROM movie_titles WHERE year = 2020"
PREFIX_A_SQL = "SELECT * FROM movie_titles WHERE name LIKE 'A%'"
