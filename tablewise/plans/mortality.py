"""Batch jobs over the mortality statistics: yearly cases and population by country,
sex and age band.

Every job takes the session and the folder of Parquet tables, reads
``mortality_stats`` and returns a DataFrame. Text compares exactly: case, spaces and
Unicode matter, so ``Female`` and ``'male '`` are other values. The ``*_SQL``
constants state the same results in DuckDB SQL over a view named
``mortality_stats``, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import encode_json, lenient_double, lenient_int
from tablewise.operators.aggregates import (
    count_rows,
    distinct_with_copies,
    null_profile,
    ratio_of_sums,
    sum_by,
    sums_by,
)
from tablewise.operators.ordering import numbered, tie_breakers, top_k
from tablewise.operators.relational import drop_incomplete, filter_all
from tablewise.plans import settings as S
from tablewise.session import new_run_dir
from tablewise.sources import (
    MORTALITY_COLUMNS,
    LogTopic,
    Topic,
    csv_scan,
    read_table,
    schema_report,
)

TABLE = "mortality_stats"
RATE_NAMES = ("sum_suicides_no", "sum_population", "percentage")


def statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics table as stored: counts are bigint."""
    return read_table(spark, tables_dir, TABLE)


def with_double_measures(df: DataFrame) -> DataFrame:
    """Both measures as doubles, as the batch queries use them."""
    return df.withColumns({"suicides_no": F.col("suicides_no").cast("double"),
                           "population": F.col("population").cast("double")})


def _both_known(df: DataFrame) -> DataFrame:
    return df.where(F.col("suicides_no").isNotNull() & F.col("population").isNotNull())


def mortality_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows, repeated rows and rows with NULLs included."""
    return count_rows(statistics(spark, tables_dir))


COUNT_SQL = "SELECT count(*) AS count FROM mortality_stats"


def mortality_female(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose sex is exactly ``female``."""
    return statistics(spark, tables_dir).where(F.col("sex") == S.FEMALE)


FEMALE_SQL = "SELECT * FROM mortality_stats WHERE sex = 'female'"


def mortality_male_75(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows for males aged ``75+ years``."""
    return filter_all(statistics(spark, tables_dir),
                      [F.col("sex") == S.MALE, F.col("age") == S.OLDEST_AGE_BAND])


MALE_75_SQL = "SELECT * FROM mortality_stats WHERE sex = 'male' AND age = '75+ years'"


def mortality_peak_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row with the most cases; NULL counts sort last, so they win only if all are NULL."""
    df = with_double_measures(statistics(spark, tables_dir))
    return top_k(df, [F.col("suicides_no").desc_nulls_last()], 1)


def mortality_young_female_2010(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Females aged 15-24 in 2010 with known cases, fewest cases first.

    Equal counts are common (many are 0); ordering ties by the other columns lets the
    range partitioning of the sort split a much repeated count across tasks.
    """
    df = with_double_measures(statistics(spark, tables_dir))
    rows = filter_all(df, [F.col("sex") == S.FEMALE, F.col("age") == S.YOUNG_AGE_BAND,
                           F.col("year") == S.YOUNG_FEMALE_YEAR, F.col("suicides_no").isNotNull()])
    return rows.orderBy(F.col("suicides_no").asc(), *tie_breakers(rows, ["suicides_no"]))


YOUNG_FEMALE_2010_SQL = """
SELECT country, year, sex, age, CAST(suicides_no AS DOUBLE) AS suicides_no,
       CAST(population AS DOUBLE) AS population
FROM mortality_stats
WHERE sex = 'female' AND age = '15-24 years' AND year = 2010 AND suicides_no IS NOT NULL
ORDER BY suicides_no
"""


def mortality_country_total(spark: SparkSession, tables_dir: str,
                            country: str = S.HOT_COUNTRY) -> DataFrame:
    """Total cases for one country (exact text), over rows with known cases."""
    df = with_double_measures(statistics(spark, tables_dir))
    rows = filter_all(df, [F.col("country") == country, F.col("suicides_no").isNotNull()])
    return sum_by(rows, ["country"], "suicides_no")


COUNTRY_TOTAL_SQL = """
SELECT country, sum(CAST(suicides_no AS DOUBLE)) AS sum_suicides_no
FROM mortality_stats
WHERE country = 'Russian Federation' AND suicides_no IS NOT NULL
GROUP BY country
"""


def mortality_rate_2009(spark: SparkSession, tables_dir: str, year: int = S.RATE_YEAR) -> DataFrame:
    """Cases, population and cases per person for one year, over rows with known cases.

    A NULL population is skipped in its sum; the fraction is NULL when that sum is
    NULL or 0.
    """
    df = with_double_measures(statistics(spark, tables_dir))
    rows = filter_all(df, [F.col("year") == year, F.col("suicides_no").isNotNull()])
    return ratio_of_sums(rows, ["year"], "suicides_no", "population", RATE_NAMES)


RATE_2009_SQL = """
SELECT year, sum(CAST(suicides_no AS DOUBLE)) AS sum_suicides_no,
       sum(CAST(population AS DOUBLE)) AS sum_population,
       sum(CAST(suicides_no AS DOUBLE)) / NULLIF(sum(CAST(population AS DOUBLE)), 0) AS percentage
FROM mortality_stats
WHERE year = 2009 AND suicides_no IS NOT NULL
GROUP BY year
"""


def _rate_by(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    df = _both_known(with_double_measures(statistics(spark, tables_dir)))
    return ratio_of_sums(df, keys, "suicides_no", "population", RATE_NAMES)


def mortality_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, population and cases per person per country, over rows where both are known."""
    return _rate_by(spark, tables_dir, ["country"])


def mortality_rate_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per country and year."""
    return _rate_by(spark, tables_dir, ["country", "year"])


def mortality_rate_by_age_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per sex and age band; ``Female`` and ``female`` are separate rows."""
    return _rate_by(spark, tables_dir, ["sex", "age"])


def _rate_sql(keys: str) -> str:
    return f"""
SELECT {keys}, sum(CAST(suicides_no AS DOUBLE)) AS sum_suicides_no,
       sum(CAST(population AS DOUBLE)) AS sum_population,
       sum(CAST(suicides_no AS DOUBLE)) / NULLIF(sum(CAST(population AS DOUBLE)), 0) AS percentage
FROM mortality_stats
WHERE suicides_no IS NOT NULL AND population IS NOT NULL
GROUP BY {keys}
"""


def mortality_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per year: the yearly trend of cases per person."""
    return _rate_by(spark, tables_dir, ["year"])


RATE_BY_COUNTRY_SQL = _rate_sql("country")
RATE_BY_YEAR_SQL = _rate_sql("year")
RATE_BY_COUNTRY_YEAR_SQL = _rate_sql("country, year")
RATE_BY_AGE_SEX_SQL = _rate_sql("sex, age")


def mortality_top_countries_by_rate(spark: SparkSession, tables_dir: str,
                                    k: int = S.TOP_COUNTRIES) -> DataFrame:
    """The ``k`` countries with the highest cases per person, ranked 1..k.

    The take-ordered step leaves at most ``k`` rows, so the numbering window that
    follows works on ``k`` rows only.
    """
    rates = mortality_rate_by_country(spark, tables_dir).where(F.col("percentage").isNotNull())
    order = [F.col("percentage").desc(), F.col("country").asc()]
    best = numbered(top_k(rates, order, k), order, "rank")
    return best.select("rank", "country", *RATE_NAMES)


def mortality_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL cells per column, only for columns holding any."""
    return null_profile(statistics(spark, tables_dir))


def null_profile_sql(table: str, columns: list[str]) -> str:
    """DuckDB SQL of the NULL profile of ``table``."""
    parts = [f"SELECT '{c}' AS Column_With_Null_Value, count(*) - count(\"{c}\") AS Null_Values_Count "
             f"FROM {table}" for c in columns]
    return ("SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE Null_Values_Count > 0")


NULL_PROFILE_SQL = null_profile_sql(TABLE, MORTALITY_COLUMNS)


def mortality_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability of the statistics as the jobs read them."""
    return schema_report(statistics(spark, tables_dir))


def mortality_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows over all six columns with how often each occurs (NULL equals NULL)."""
    return distinct_with_copies(statistics(spark, tables_dir), MORTALITY_COLUMNS)


DEDUP_SQL = """
SELECT country, year, sex, age, suicides_no, population, count(*) AS copies
FROM mortality_stats GROUP BY ALL
"""


def mortality_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed cases and population per country and year over complete rows, in key order."""
    complete = drop_incomplete(statistics(spark, tables_dir))
    sums = sums_by(complete, ["country", "year"],
                   {"suicides_no": "suicides_no", "population": "population"})
    return sums.orderBy("country", "year")


COUNTRY_YEAR_SQL = """
SELECT country, year, CAST(sum(suicides_no) AS BIGINT) AS suicides_no,
       CAST(sum(population) AS BIGINT) AS population
FROM mortality_stats
WHERE country IS NOT NULL AND year IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
  AND suicides_no IS NOT NULL AND population IS NOT NULL
GROUP BY country, year ORDER BY country, year
"""


def mortality_adjusted_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per country and year against those expected from the sex and age of its population.

    The expected cases use the rate of each sex and age over all countries and years, so
    an older population doesn't make a country look worse. ``previous_ratio`` is that of
    the year before.
    """
    rows = (statistics(spark, tables_dir).where("suicides_no IS NOT NULL AND population IS NOT NULL")
            .select(F.trim("country").alias("country"), "year", F.lower(F.trim("sex")).alias("sex"), "age",
                    "suicides_no", "population")
            .groupBy("country", "year", "sex", "age")
            .agg(F.sum("suicides_no").alias("cases"), F.sum("population").alias("population")))
    rates = (rows.groupBy(F.col("sex").alias("s"), F.col("age").alias("a"))
             .agg(F.sum("cases").alias("all_cases"), F.sum("population").alias("people")).where("people <> 0")
             .select("s", "a", (F.col("all_cases") / F.col("people")).alias("rate")))
    ratios = (rows.join(rates, F.col("sex").eqNullSafe(F.col("s")) & F.col("age").eqNullSafe(F.col("a")))
              .groupBy("country", "year")
              .agg(F.sum("cases").cast("double").alias("observed"),
                   F.sum(F.col("population") * F.col("rate")).alias("expected"))
              .withColumn("ratio", F.try_divide("observed", "expected")))
    before = ratios.select(F.col("country").alias("c"), (F.col("year") + 1).alias("y"),
                           F.col("ratio").alias("previous_ratio"))
    return (ratios.join(before, F.col("country").eqNullSafe(F.col("c")) & (F.col("year") == F.col("y")), "left")
            .drop("c", "y"))


ADJUSTED_RATIO_SQL = """
WITH r AS (SELECT trim(country, ' ') AS country, year, lower(trim(sex, ' ')) AS sex, age, suicides_no AS n, population AS p
           FROM mortality_stats WHERE suicides_no IS NOT NULL AND population IS NOT NULL),
s AS (SELECT sex, age, sum(n) / sum(p) AS rate FROM r GROUP BY ALL HAVING sum(p) <> 0),
t AS (SELECT country, year, CAST(sum(n) AS DOUBLE) AS observed, sum(p * rate) AS expected
      FROM r JOIN s ON r.sex IS NOT DISTINCT FROM s.sex AND r.age IS NOT DISTINCT FROM s.age GROUP BY ALL),
u AS (SELECT *, observed / NULLIF(expected, 0) AS ratio FROM t)
SELECT u.*, b.ratio AS previous_ratio
FROM u LEFT JOIN u b ON u.country IS NOT DISTINCT FROM b.country AND u.year = b.year + 1
"""


def mortality_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, population and cases per person at every level, from the grand total to country, year, sex and age.

    Rows are summed for the finest level first, and all other levels come from these sums in
    one pass. ``level`` names the columns that a row is about, so that a total is told
    apart from rows whose key is NULL.
    """
    keys = ["country", "year", "sex", "age"]
    sums = [F.sum(c).alias(c) for c in ("suicides_no", "population")]
    finest = _both_known(with_double_measures(statistics(spark, tables_dir))).groupBy(*keys).agg(*sums)
    level = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    return (finest.cube(*keys).agg(level.alias("level"), *sums)
            .select("level", *keys, F.col("suicides_no").alias("sum_suicides_no"), F.col("population").alias("sum_population"),
                    F.try_divide("suicides_no", "population").alias("percentage")))


SUBTOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(year) = 0 THEN 'year' END,
                 CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(age) = 0 THEN 'age' END) AS level,
       country, year, sex, age, CAST(sum(suicides_no) AS DOUBLE) AS sum_suicides_no,
       CAST(sum(population) AS DOUBLE) AS sum_population, sum(suicides_no) / NULLIF(sum(population), 0) AS percentage
FROM mortality_stats WHERE suicides_no IS NOT NULL AND population IS NOT NULL
GROUP BY CUBE (country, year, sex, age) HAVING count(*) > 0
"""


def load_statistics(spark: SparkSession, csv_path: str, table_out: str) -> DataFrame:
    """Reads the statistics file with its header row and writes the typed table.

    Every cell is read as text; ``year`` becomes an int and both measures doubles,
    text that is not a number turning into NULL. Labels are kept as they are, with
    their spaces and case. Returns the written table.
    """
    raw = csv_scan(spark, csv_path)
    typed = raw.select(
        F.col("country"), lenient_int("year").alias("year"), F.col("sex"), F.col("age"),
        lenient_double("suicides_no").alias("suicides_no"),
        lenient_double("population").alias("population"))
    typed.write.mode("errorifexists").parquet(table_out)
    return spark.read.parquet(table_out)


def mortality_load(spark: SparkSession, csv_path: str, table_out: str | None = None) -> DataFrame:
    """Loads the statistics CSV file into a typed table, by default in a new shared folder."""
    return load_statistics(spark, csv_path, table_out or new_run_dir(spark, "mortality-typed"))


LOAD_SQL = """
SELECT country, year, sex, age, CAST(suicides_no AS DOUBLE) AS suicides_no,
       CAST(population AS DOUBLE) AS population
FROM mortality_stats
"""


def statistics_messages(df: DataFrame) -> DataFrame:
    """One JSON message per row, every value a string and a NULL cell ``""``."""
    return df.select(encode_json(MORTALITY_COLUMNS).alias("value"))


def mortality_feed_publish(spark: SparkSession, tables_dir: str,
                           topic: Topic | None = None) -> DataFrame:
    """Publishes every statistics row as one message and returns the published messages.

    ``topic`` is a Kafka topic or a log folder; by default a new log folder under the
    shared folder, which is then read back, so the result shows what landed on the
    topic. The messages are written in one distributed job.
    """
    messages = statistics_messages(statistics(spark, tables_dir))
    if topic is not None:
        topic.publish(messages)
        return messages
    log = LogTopic(new_run_dir(spark, "mortality-topic"))
    log.publish(messages)
    return log.read_batch(spark).select(F.col("payload").cast("string").alias("value"))


TOP_COUNTRIES_BY_RATE_SQL = f"""
WITH r AS ({_rate_sql("country")})
SELECT CAST(row_number() OVER (ORDER BY percentage DESC, country) AS INTEGER) AS rank,
       country, sum_suicides_no, sum_population, percentage
FROM r WHERE percentage IS NOT NULL
ORDER BY percentage DESC, country LIMIT 10
"""

SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM information_schema.columns WHERE table_name = 'mortality_stats'
"""
