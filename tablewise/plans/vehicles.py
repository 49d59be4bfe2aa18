"""Jobs over the vehicle fuel and CO2 ratings: summaries, a line and clusters on
engine size in batch, and queries over rating files arriving in a folder.

Batch jobs take the folder of Parquet tables. Stream jobs take the folder where
rating files (CSV with a header, the declared twelve-column schema) arrive; it must
be a folder of its own, apart from the listing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.aggregates import distinct_with_copies, null_profile, sums_by
from tablewise.operators.ordering import tie_breakers, top_k_per_group
from tablewise.operators.relational import drop_incomplete
from tablewise.operators.sql import sql_over_view
from tablewise.plans import settings as S
from tablewise.operators.learning import two_means
from tablewise.plans.fits import fitted
from tablewise.plans.models import Clustering, fit_line, fit_line_sql
from tablewise.plans.mortality import null_profile_sql
from tablewise.session import new_run_dir
from tablewise.sources import ENTRY_SCHEMA, VEHICLE_SCHEMA, csv_stream, read_table, table_path, table_stream
from tablewise.streaming.runner import (
    RunDirs,
    run_append,
    run_complete,
    run_fanout,
    run_top_rows,
    run_total,
    start,
    to_batch_log,
    to_files,
)
from tablewise.streaming.tables import BatchLog

TABLE = "vehicle_ratings"
COLUMNS = VEHICLE_SCHEMA.fieldNames()


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


# ---------------------------------------------------------------- batch


def vehicles_make_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed cylinders and engine size per make and class over complete rows, in key order."""
    complete = drop_incomplete(ratings(spark, tables_dir))
    sums = sums_by(complete, ["make", "vehicle_class"],
                   {"Cylinders": "cylinders", "Engine_Size_L": "engine_size"})
    return sums.orderBy("make", "vehicle_class")


_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS) + \
    " AND NOT isnan(engine_size) AND NOT isnan(fuel_con_city) AND NOT isnan(fuel_con_hwy) " \
    "AND NOT isnan(fuel_con_comb)"

MAKE_CLASS_SQL = f"""
SELECT make, vehicle_class, CAST(sum(cylinders) AS BIGINT) AS Cylinders, sum(engine_size) AS Engine_Size_L
FROM vehicle_ratings WHERE {_COMPLETE_SQL}
GROUP BY make, vehicle_class ORDER BY make, vehicle_class
"""


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_incomplete(ratings(spark, tables_dir))


def vehicles_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cylinders on engine size, fitted on a 75% hash split of complete rows; every row scored."""
    return fit_line(complete_rows(spark, tables_dir), "engine_size", "cylinders", COLUMNS,
                    test_fraction=S.LINE_TEST_SHARE, seed=S.SPLIT_SEED).scored


REGRESSION_SQL = fit_line_sql("vehicle_ratings", COLUMNS, "engine_size", "cylinders")


def engine_clusters(spark: SparkSession, tables_dir: str) -> Clustering:
    """Bisecting 2-means on engine size, fitted once per session for an unchanged table."""
    rows = complete_rows(spark, tables_dir)
    clusters = fitted(spark, "engine-two-means", [table_path(tables_dir, TABLE)], S.CLUSTER_SEED,
                      lambda: two_means(rows, "engine_size"))
    return Clustering(rows, "engine_size", clusters)


def vehicles_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two engine-size clusters: cluster, centre (members' mean) and size."""
    return engine_clusters(spark, tables_dir).centers()


def vehicles_cluster_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row's engine size and its cluster."""
    return engine_clusters(spark, tables_dir).assignment()


def vehicles_cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the engine-size clusters on squared Euclidean distance."""
    return engine_clusters(spark, tables_dir).silhouette()


def vehicles_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells per column, only for columns holding any."""
    return null_profile(ratings(spark, tables_dir))


NULL_PROFILE_SQL = null_profile_sql(TABLE, COLUMNS)


def vehicles_co2_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and smallest, largest and mean CO2 per vehicle class text."""
    return ratings(spark, tables_dir).groupBy("vehicle_class").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("co2_emission").alias("min_co2"),
        F.max("co2_emission").alias("max_co2"), F.avg("co2_emission").alias("avg_co2"))


CO2_BY_CLASS_SQL = """
SELECT vehicle_class, count(*) AS row_count, min(co2_emission) AS min_co2,
       max(co2_emission) AS max_co2, avg(co2_emission) AS avg_co2
FROM vehicle_ratings GROUP BY vehicle_class
"""


def vehicles_co2_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean CO2 and mean combined consumption per make, over rows with both known."""
    rows = ratings(spark, tables_dir).where(
        F.col("co2_emission").isNotNull() & F.col("fuel_con_comb").isNotNull())
    return rows.groupBy("make").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("co2_emission").alias("avg_co2"),
        F.avg("fuel_con_comb").alias("avg_fuel_con_comb"))


CO2_BY_MAKE_SQL = """
SELECT make, count(*) AS row_count, avg(co2_emission) AS avg_co2, avg(fuel_con_comb) AS avg_fuel_con_comb
FROM vehicle_ratings WHERE co2_emission IS NOT NULL AND fuel_con_comb IS NOT NULL GROUP BY make
"""


def vehicles_lowest_co2_per_class(spark: SparkSession, tables_dir: str,
                                  k: int = S.LOWEST_PER_CLASS) -> DataFrame:
    """The ``k`` lowest-emitting rows of each class, ranked 1..k.

    Each task keeps only its own ``k`` best rows per class before the shuffle, so a
    class holding most rows moves at most ``k`` rows per task.
    """
    rows = ratings(spark, tables_dir).where(F.col("co2_emission").isNotNull())
    order = [F.col("co2_emission").asc(), *tie_breakers(rows, ["co2_emission", "vehicle_class"])]
    best = top_k_per_group(rows, ["vehicle_class"], order, k)
    return best.select("vehicle_class", "rank", "make", "model", "co2_emission")


def vehicles_class_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle classes written in more than one way (``COMPACT`` and ``compact``).

    One row per class folded to upper case that appears as two or more texts: the
    texts, and the rows under each (same order). The first grouping is by the exact
    text, so each class moves as one partial row per task.
    """
    per_text = ratings(spark, tables_dir).groupBy("vehicle_class").agg(F.count(F.lit(1)).alias("n"))
    variants = per_text.groupBy(F.upper("vehicle_class").alias("class")).agg(
        F.array_sort(F.collect_list(F.struct("vehicle_class", "n"))).alias("v"))
    return variants.where(F.size("v") > 1).select(
        "class", F.col("v.vehicle_class").alias("texts"), F.col("v.n").alias("rows"))


CLASS_VARIANTS_SQL = """
WITH t AS (SELECT vehicle_class, count(*) AS n FROM vehicle_ratings GROUP BY vehicle_class)
SELECT upper(vehicle_class) AS class, list(vehicle_class ORDER BY vehicle_class) AS texts,
       list(n ORDER BY vehicle_class) AS rows
FROM t GROUP BY upper(vehicle_class) HAVING count(*) > 1
"""


def vehicles_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows over all twelve columns with how often each occurs."""
    return distinct_with_copies(ratings(spark, tables_dir), COLUMNS)


DISTINCT_ROWS_SQL = f"SELECT {', '.join(COLUMNS)}, count(*) AS copies FROM vehicle_ratings GROUP BY ALL"


def vehicles_co2_quantiles_approx(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of CO2 per fuel type, with exact counts.

    ``percentile_approx`` merges fixed-size sketches, so a fuel type holding most
    rows costs no more than the others; ranks are within ``n / accuracy``.
    """
    rows = ratings(spark, tables_dir).where(F.col("co2_emission").isNotNull())
    q = rows.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("co2_emission", [0.5, 0.9], accuracy).alias("q"))
    return q.select("fuel_type", "row_count", F.col("q")[0].alias("median_co2"),
                    F.col("q")[1].alias("p90_co2"))


# ---------------------------------------------------------------- transforms
#
# Each takes ratings as a table or as a stream and returns the answer in the same form.


def row_count(ratings_df: DataFrame) -> DataFrame:
    """One row: the number of rating rows."""
    return ratings_df.agg(F.count(F.lit(1)).alias("count"))


def small_engines(ratings_df: DataFrame, n: int = S.SAMPLE_ROWS) -> DataFrame:
    """Make, model and engine size of any ``n`` rows with an engine under 1.5 litres."""
    return (ratings_df.where(F.col("engine_size") < S.SMALL_ENGINE_LITRES)
            .select("make", "model", "engine_size").limit(n))


def premium_fuel(ratings_df: DataFrame, n: int = S.SAMPLE_ROWS) -> DataFrame:
    """Make, model and fuel type of any ``n`` rows burning premium gasoline."""
    return (ratings_df.where(F.col("fuel_type") == S.PREMIUM_FUEL)
            .select("make", "model", "fuel_type").limit(n))


def rarest_values(ratings_df: DataFrame, col: str, below: float = S.LOW_CONSUMPTION,
                  k: int = S.SAMPLE_ROWS) -> DataFrame:
    """The ``k`` least frequent values of ``col`` below ``below``, with their counts."""
    counts = ratings_df.where(F.col(col) < below).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").asc(), F.col(col).asc()).limit(k)


def four_cylinder_count(ratings_df: DataFrame) -> DataFrame:
    """Cylinders 4 and the number of such rows (no row while there are none)."""
    return ratings_df.where(F.col("cylinders") == S.FOUR_CYLINDERS).groupBy("cylinders").agg(
        F.count(F.lit(1)).alias("count"))


def engine_range_counts(ratings_df: DataFrame, lo: float = S.ENGINE_RANGE[0],
                        hi: float = S.ENGINE_RANGE[1]) -> DataFrame:
    """Rows per vehicle class with engine size in ``[lo, hi]``."""
    return ratings_df.where(F.col("engine_size").between(lo, hi)).groupBy("vehicle_class").agg(
        F.count(F.lit(1)).alias("count"))


def lowest_co2_order(ratings_df: DataFrame) -> list:
    """CO2 ascending with NULL last, then every other column: a total order."""
    return [F.col("co2_emission").asc_nulls_last(), *tie_breakers(ratings_df, ["co2_emission"])]


# ---------------------------------------------------------------- streams


def rating_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating files arriving in ``folder``: CSV with a header under the declared schema.

    ``max_files_per_trigger`` bounds the files one micro-batch takes; by default a
    batch takes every file that arrived since the last one.
    """
    return csv_stream(spark, folder, VEHICLE_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def _dirs(spark: SparkSession, dirs: RunDirs | None, label: str) -> RunDirs:
    return dirs or RunDirs.fresh(spark, label)


def vehicles_stream_ingest(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Lands every arriving rating into a table under the declared schema."""
    return run_append(rating_stream(spark, folder, files_per_batch), _dirs(spark, dirs, "vehicles_stream_ingest"))


def vehicles_count(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Running number of rating rows."""
    return run_total(rating_stream(spark, folder, files_per_batch), row_count, _dirs(spark, dirs, "vehicles_count"))


def vehicles_small_engine(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Make, model and engine size of ten rows under 1.5 litres, in no order."""
    return run_append(small_engines(rating_stream(spark, folder, files_per_batch)),
                      _dirs(spark, dirs, "vehicles_small_engine"))


def vehicles_premium_fuel(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Make, model and fuel type of ten rows burning fuel ``Z``, in no order."""
    return run_append(premium_fuel(rating_stream(spark, folder, files_per_batch)),
                      _dirs(spark, dirs, "vehicles_premium_fuel"))


def vehicles_bmw_lowest_co2(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                            files_per_batch: int | None = None,
                            make: str = S.BMW, k: int = S.SAMPLE_ROWS) -> DataFrame:
    """The ``k`` rows of one make with the lowest CO2 so far, ascending (NULL last).

    Only those ``k`` rows are kept between batches.
    """
    rows = rating_stream(spark, folder, files_per_batch).where(F.col("make") == make).select(
        "make", "model", "fuel_type", "co2_emission")
    order = lowest_co2_order(rows)
    best = run_top_rows(rows, _dirs(spark, dirs, "vehicles_bmw_lowest_co2"), order, k)
    return best.orderBy(*order)


def vehicles_city_counts(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The ten rarest city consumption values under 7 L/100 km, with counts."""
    return run_complete(rarest_values(rating_stream(spark, folder, files_per_batch), "fuel_con_city"),
                        _dirs(spark, dirs, "vehicles_city_counts"))


def vehicles_highway_counts(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The ten rarest highway consumption values under 7 L/100 km, with counts."""
    return run_complete(rarest_values(rating_stream(spark, folder, files_per_batch), "fuel_con_hwy"),
                        _dirs(spark, dirs, "vehicles_highway_counts"))


def vehicles_four_cylinder(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Running count of four-cylinder rows (no row while there are none)."""
    return run_complete(four_cylinder_count(rating_stream(spark, folder, files_per_batch)),
                        _dirs(spark, dirs, "vehicles_four_cylinder"))


def vehicles_engine_range(spark: SparkSession, folder: str, dirs: RunDirs | None = None,
                          files_per_batch: int | None = None,
                          lo: float = S.ENGINE_RANGE[0], hi: float = S.ENGINE_RANGE[1]) -> DataFrame:
    """Running count per class of rows with engine size in ``[lo, hi]``."""
    return run_complete(engine_range_counts(rating_stream(spark, folder, files_per_batch), lo, hi),
                        _dirs(spark, dirs, "vehicles_engine_range"))


def vehicles_stream_fanout(spark: SparkSession, folder: str, root: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Runs the count, four-cylinder, engine-range and premium-fuel queries side by side.

    Each reads the same rating folder with its own checkpoint and output. Returns
    one row per query: its name and the number of rows in its final result.
    """
    root = root or new_run_dir(spark, "vehicles_stream_fanout")
    complete = {"count": row_count, "four_cylinder": four_cylinder_count,
                "engine_range": engine_range_counts}
    logs: dict[str, BatchLog] = {}

    def complete_job(name, build):
        def run(dirs: RunDirs):
            stream = build(rating_stream(spark, folder, files_per_batch))
            logs[name] = BatchLog(spark, dirs.output, stream.schema, keep_history=False)
            return start(stream, to_batch_log(logs[name]), dirs.checkpoint, "complete", wait=False)
        return run

    jobs = {name: complete_job(name, build) for name, build in complete.items()}
    premium = premium_fuel(rating_stream(spark, folder, files_per_batch))

    def premium_job(dirs: RunDirs):
        return start(premium, to_files(dirs.output), dirs.checkpoint, "append", wait=False)

    jobs["premium_fuel"] = premium_job
    dirs = run_fanout(jobs, root)
    results = {name: log.last_result() for name, log in logs.items()}
    results["premium_fuel"] = spark.read.schema(premium.schema).parquet(dirs["premium_fuel"].output)
    summary = None
    for name, result in results.items():
        row = result.agg(F.lit(name).alias("query"), F.count(F.lit(1)).alias("rows"))
        summary = row if summary is None else summary.unionByName(row)
    return summary


STREAM_INGEST_SQL = "SELECT * FROM vehicle_ratings"
COUNT_SQL = "SELECT count(*) AS count FROM vehicle_ratings"
FOUR_CYLINDER_SQL = "SELECT cylinders, count(*) AS count FROM vehicle_ratings WHERE cylinders = 4 GROUP BY cylinders"
ENGINE_RANGE_SQL = """
SELECT vehicle_class, count(*) AS count FROM vehicle_ratings
WHERE engine_size BETWEEN 2.0 AND 4.0 GROUP BY vehicle_class
"""


MISTYPED = """NOT isnan(fuel_con_comb) AND NOT isnan(fuel_con_city) AND NOT isnan(fuel_con_hwy)
  AND round(abs(fuel_con_comb - (0.55 * fuel_con_city + 0.45 * fuel_con_hwy)), 3) > 0.1"""
FAR_FROM_MIX = f"""
SELECT entry_id, make, model, fuel_con_city, fuel_con_hwy, fuel_con_comb,
       round(0.55 * fuel_con_city + 0.45 * fuel_con_hwy, 3) AS expected_comb,
       round(abs(fuel_con_comb - (0.55 * fuel_con_city + 0.45 * fuel_con_hwy)), 3) AS gap
FROM typed_entries
WHERE {MISTYPED}
"""


def vehicles_consumption_outliers(spark: SparkSession, tables_dir: str, dirs: RunDirs | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Typed rating sheets whose combined consumption is far from the official mix of city and highway.

    The sheets arrive as a stream that SQL reads under the name ``typed_entries``. Figures
    have one decimal, so rounding explains a gap of up to 0.1; a larger one means that a
    figure was mistyped.
    """
    entries = table_stream(spark, tables_dir, "vehicle_entries", ENTRY_SCHEMA, files_per_batch)
    return run_append(sql_over_view(entries, "typed_entries", FAR_FROM_MIX),
                      _dirs(spark, dirs, "vehicles_consumption_outliers"))


CONSUMPTION_OUTLIERS_SQL = FAR_FROM_MIX.replace("typed_entries", "vehicle_entries")
