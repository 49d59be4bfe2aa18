"""The rating forest in use: saved and applied to a stream of listings, and tuned by cross-validation."""

from __future__ import annotations

from statistics import mean
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.learning import forest_fit, index_category
from tablewise.plans import settings as S
from tablewise.plans.movies import TABLE, RatingForest, feature_rows, listings, preparation, prepared
from tablewise.session import new_run_dir
from tablewise.sources import MOVIE_SCHEMA, cached, rows_to_table
from tablewise.sources.files import table_stream
from tablewise.streaming.runner import RunDirs, run_append
from tablewise.streaming.tables import hadoop_path

FOLDS = 3
DEPTHS = (3, 5, 8)


def rated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a genre and a rating, which is their label."""
    return feature_rows(listings(spark, tables_dir)).where(F.col("label").isNotNull())


def save_forest(rated: DataFrame, steps: PipelineModel, forest, path: str) -> None:
    """Saves a forest with its genre index and means. Loaded, it scores listings whose genre is on a rated one.

    ``path`` appears once everything is written.
    """
    known_genre = index_category("genre", "rated_genre").fit(rated)  # leaves out rows with any other genre
    part = f"{path}-{uuid4().hex[:12]}"
    PipelineModel([known_genre, *steps.stages, forest]).save(part)
    source, fs = hadoop_path(rated.sparkSession, part)
    if not fs.rename(source, hadoop_path(rated.sparkSession, path)[0]):
        raise OSError(f"cannot rename {part} to {path}")


def movies_unrated_scores(spark: SparkSession, tables_dir: str, dirs: RunDirs | None = None,
                          files_per_batch: int | None = None, model: str | None = None) -> DataFrame:
    """An estimated rating for every listing without one, as listings stream in.

    The scoring stream loads the rating forest saved at ``model``, by default beside the
    output. If there is none yet, it is trained and saved first; later runs only load it.
    Listings without a genre, or with one that no rated listing has, are left out.
    """
    dirs = dirs or RunDirs.fresh(spark, "movies_unrated_scores")
    model = model or f"{dirs.output}-forest"
    saved, fs = hadoop_path(spark, model)
    if not fs.exists(saved):
        forest = RatingForest.of(spark, tables_dir)
        save_forest(rated_rows(spark, tables_dir), forest.steps, forest.model, model)
    arriving = table_stream(spark, tables_dir, TABLE, MOVIE_SCHEMA, files_per_batch)
    unrated = feature_rows(arriving.where("rating IS NULL").withColumn("gross_text", F.col("gross")))
    return run_append(PipelineModel.load(model).transform(unrated).select(
        "id", "name", "genre", "vote_count", F.col("gross_text").alias("gross"), "year", "prediction"), dirs)


def movies_forest_tuning(spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = DEPTHS,
                         model_path: str | None = None) -> DataFrame:
    """Error of rating forests of several depths by cross-validation; the best one is trained on all rows and saved.

    All listings of an id share a fold. Missing numbers are filled with the means of the
    training folds. ``model_path`` (by default a new shared folder) gets the chosen forest.
    """
    genres = feature_rows(listings(spark, tables_dir))
    rows = rated_rows(spark, tables_dir).withColumn("fold", (F.crc32("id") % FOLDS + 1).cast("int"))

    def forest(train: DataFrame, depth: int):
        return forest_fit(train, max_bins=S.FOREST_BINS, num_trees=S.FOREST_TREES, max_depth=depth, seed=S.SPLIT_SEED)

    tested = []
    for fold in range(1, FOLDS + 1):
        held_out = F.col("fold") == fold
        steps = preparation(rows.where(~held_out), genres)
        with cached(prepared(rows, steps).select("fold", "features", "label")) as data:
            expected = data.where(~held_out).agg(F.avg("label")).first()[0]
            for depth in depths:
                scored = forest(data.where(~held_out), depth).transform(data.where(held_out))
                tested.append((depth, fold, *scored.agg(
                    F.count("label"), F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)),
                    F.sqrt(F.avg((F.col("label") - F.lit(expected)) ** 2))).first()))
    best = min(depths, key=lambda depth: (mean(error for d, _, _, error, _ in tested if d == depth), depth))
    steps = preparation(rows, genres)
    save_forest(rows, steps, forest(prepared(rows, steps), best), model_path or new_run_dir(spark, "tuned-forest"))
    return rows_to_table(spark, [(*row, row[0] == best) for row in tested],
                         "max_depth int, fold int, test_rows bigint, rmse double, baseline_rmse double, chosen boolean")
