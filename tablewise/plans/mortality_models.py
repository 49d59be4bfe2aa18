"""Model jobs over the mortality statistics: cases on population, and population clusters.

All of them use the complete rows (no NULL in any column); repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.operators.relational import drop_incomplete
from tablewise.plans import settings as S
from tablewise.operators.learning import two_means
from tablewise.plans.fits import fitted
from tablewise.plans.models import (
    Clustering,
    fit_line,
    fit_line_sql,
    fit_line_summary_sql,
)
from tablewise.plans.mortality import TABLE, statistics
from tablewise.sources import MORTALITY_COLUMNS, table_path


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(statistics(spark, tables_dir))


def case_line(spark: SparkSession, tables_dir: str):
    """Cases on population, fitted on a 75% hash split of the complete rows."""
    return fit_line(complete_rows(spark, tables_dir), "population", "suicides_no",
                    MORTALITY_COLUMNS, test_fraction=S.LINE_TEST_SHARE, seed=S.SPLIT_SEED)


def mortality_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row with its held-out flag and the fitted line's prediction."""
    return case_line(spark, tables_dir).scored


def mortality_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope, intercept, side counts and held-out RMSE of the cases-on-population line."""
    return case_line(spark, tables_dir).summary()


REGRESSION_SQL = fit_line_sql("mortality_stats", MORTALITY_COLUMNS, "population", "suicides_no")
REGRESSION_MODEL_SQL = fit_line_summary_sql("mortality_stats", MORTALITY_COLUMNS, "population",
                                            "suicides_no")


def population_clusters(spark: SparkSession, tables_dir: str) -> Clustering:
    """Bisecting 2-means on population, fitted once per session for an unchanged table."""
    rows = complete_rows(spark, tables_dir)
    clusters = fitted(spark, "population-two-means", [table_path(tables_dir, TABLE)], S.CLUSTER_SEED,
                      lambda: two_means(rows, "population"))
    return Clustering(rows, "population", clusters)


def mortality_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two population clusters: cluster, centre (members' mean) and size."""
    return population_clusters(spark, tables_dir).centers()


def mortality_cluster_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row's population and its cluster."""
    return population_clusters(spark, tables_dir).assignment()


def mortality_cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the population clusters on squared Euclidean distance."""
    return population_clusters(spark, tables_dir).silhouette()
