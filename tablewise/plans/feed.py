"""Stream jobs over the mortality topic: JSON messages of six string fields.

Each message is decoded once: if its payload is one complete JSON object, the six
fields are the string values of its top-level keys (NULL when absent); any other
payload gives NULL for all six. Re-deliveries are separate messages and count. The
number in a field is its text without surrounding spaces read as a plain decimal
number; empty text or ``1,234`` gives NULL.

Every job reads the topic as a stream from the earliest offset, checkpoints, and
returns the final result as a DataFrame. By default the topic is the
``mortality_feed`` log in the folder of tables; pass a :class:`KafkaTopic` to read
a broker instead. ``dirs`` picks the checkpoint and output folders, by default new
ones under the shared folder; rerunning with the same ``dirs`` resumes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions import decode_payload, json_has_keys, json_object, percent_of, plain_number
from tablewise.plans import settings as S
from tablewise.sources import MORTALITY_COLUMNS, Topic, table_topic
from tablewise.sources.files import flat_schema
from tablewise.streaming.runner import (
    RunDirs,
    run_append,
    run_total,
    run_update,
    start,
)
from tablewise.streaming.tables import BatchLog

FIELDS = MORTALITY_COLUMNS
PERCENT_NAMES = ("sum_cases", "sum_pop", "Percentage")


def decoded(messages: DataFrame) -> DataFrame:
    """Adds the six text fields of each message's payload.

    The fields come out of a generator: filters stay above it, so that each payload is
    parsed once whatever is asked of its fields.
    """
    fields = json_object(decode_payload("payload"), FIELDS)
    return (messages.select(*messages.columns, F.explode(F.array(fields)).alias("_fields"))
            .select(*messages.columns, "_fields.*"))


def accepted() -> F.Column:
    """True for a decoded message whose payload is one JSON object with all six keys.

    Fields that all have text prove it; only other payloads are parsed once more.
    """
    has_text = reduce(and_, [F.col(f).isNotNull() for f in FIELDS])
    return has_text | json_has_keys(decode_payload("payload"), FIELDS)


def _source(spark: SparkSession, tables_dir: str, topic: Topic | None) -> DataFrame:
    return decoded((topic or table_topic(tables_dir)).read_stream(spark))


def _dirs(spark: SparkSession, dirs: RunDirs | None, label: str) -> RunDirs:
    return dirs or RunDirs.fresh(spark, label)


# ---------------------------------------------------------------- transforms
#
# Each takes decoded messages (see :func:`decoded`), read as a table or as a stream,
# and returns the answer in the same form.


def percent_by(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Summed cases and population and their rounded percentage per group."""
    cases, pop, pct = PERCENT_NAMES
    return (messages.groupBy(*keys)
            .agg(F.sum(plain_number("suicides_no")).alias(cases),
                 F.sum(plain_number("population")).alias(pop))
            .withColumn(pct, percent_of(cases, pop, 1)))


def rows_by_country(messages: DataFrame) -> DataFrame:
    """Messages per country text; NULL country is one group."""
    return messages.groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def message_count(messages: DataFrame) -> DataFrame:
    """One row: the number of messages."""
    return messages.agg(F.count(F.lit(1)).alias("total"))


def female_rows(messages: DataFrame) -> DataFrame:
    """Messages about females, their six fields as text."""
    return messages.where(F.col("sex") == S.FEMALE).select(*FIELDS)


def oldest_male_rows(messages: DataFrame) -> DataFrame:
    """Messages about males in the oldest age band, their six fields as text."""
    return messages.where((F.col("sex") == S.MALE) & (F.col("age") == S.OLDEST_AGE_BAND)).select(*FIELDS)


def max_cases_by_country(messages: DataFrame) -> DataFrame:
    """Largest case count in one message per country, compared as numbers."""
    return messages.groupBy("country").agg(F.max(plain_number("suicides_no")).alias("Max_No_Cases"))


def min_cases_young_female(messages: DataFrame, year: str | None = None) -> DataFrame:
    """Smallest case count for females aged 15-24, all years unless ``year`` is given."""
    rows = messages.where((F.col("sex") == S.FEMALE) & (F.col("age") == S.YOUNG_AGE_BAND))
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return rows.groupBy("sex", "age").agg(F.min(plain_number("suicides_no")).alias("Min_No_Cases"))


def country_cases(messages: DataFrame, country: str = S.HOT_COUNTRY) -> DataFrame:
    """Total cases of one country (exact text)."""
    return (messages.where(F.col("country") == country)
            .groupBy("country").agg(F.sum(plain_number("suicides_no")).alias("Sum_Cases")))


def hour_of(ts: str) -> F.Column:
    """Start of the UTC hour holding the timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages per hour of broker time (raw or decoded messages)."""
    return messages.groupBy(hour_of("broker_time").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))


def distinct_countries(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact message count and a fixed-size HyperLogLog++ count of distinct countries."""
    return messages.agg(F.count(F.lit(1)).alias("messages"),
                        F.approx_count_distinct("country", rsd).alias("countries"))


# ---------------------------------------------------------------- stream jobs


def feed_rows_by_country(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                         dirs: RunDirs | None = None) -> DataFrame:
    """Running number of messages per country text; NULL country is one group."""
    counts = rows_by_country(_source(spark, tables_dir, topic))
    return run_update(counts, _dirs(spark, dirs, "feed_rows_by_country"), ["country"])


def feed_count(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
               dirs: RunDirs | None = None) -> DataFrame:
    """Running number of messages, unreadable ones included."""
    return run_total(_source(spark, tables_dir, topic), message_count, _dirs(spark, dirs, "feed_count"))


def feed_female(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                dirs: RunDirs | None = None) -> DataFrame:
    """Every message about females, its six fields unchanged as text."""
    return run_append(female_rows(_source(spark, tables_dir, topic)), _dirs(spark, dirs, "feed_female"))


def feed_male_75(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                 dirs: RunDirs | None = None) -> DataFrame:
    """Every message about males aged ``75+ years``."""
    return run_append(oldest_male_rows(_source(spark, tables_dir, topic)), _dirs(spark, dirs, "feed_male_75"))


def feed_max_by_country(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                        dirs: RunDirs | None = None) -> DataFrame:
    """Running largest case count in one message per country, compared as numbers."""
    best = max_cases_by_country(_source(spark, tables_dir, topic))
    return run_update(best, _dirs(spark, dirs, "feed_max_by_country"), ["country"])


def feed_min_young_female(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                          dirs: RunDirs | None = None, year: str | None = None) -> DataFrame:
    """Running smallest case count for females aged 15-24; all years unless ``year`` is given."""
    least = min_cases_young_female(_source(spark, tables_dir, topic), year)
    return run_update(least, _dirs(spark, dirs, "feed_min_young_female"), ["sex", "age"])


def feed_country_total(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                       dirs: RunDirs | None = None, country: str = S.HOT_COUNTRY) -> DataFrame:
    """Running total of cases for one country."""
    total = country_cases(_source(spark, tables_dir, topic), country)
    return run_update(total, _dirs(spark, dirs, "feed_country_total"), ["country"])


def feed_percent_2009(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                      dirs: RunDirs | None = None, year: str = str(S.RATE_YEAR)) -> DataFrame:
    """Running cases, population and rounded percentage for one year (exact text)."""
    pct = percent_by(_source(spark, tables_dir, topic).where(F.col("year") == year), ["year"])
    return run_update(pct, _dirs(spark, dirs, "feed_percent_2009"), ["year"])


def percent_by_country_stream(spark: SparkSession, tables_dir: str,
                              topic: Topic | None = None) -> DataFrame:
    """The running percentage per country as a streaming DataFrame, not yet started."""
    return percent_by(_source(spark, tables_dir, topic), ["country"])


def feed_percent_by_country(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                            dirs: RunDirs | None = None) -> DataFrame:
    """Running cases, population and rounded percentage per country text."""
    pct = percent_by_country_stream(spark, tables_dir, topic)
    return run_update(pct, _dirs(spark, dirs, "feed_percent_by_country"), ["country"])


def feed_percent_upsert(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                        dirs: RunDirs | None = None) -> DataFrame:
    """A table keyed by country kept current with the running percentage.

    Each batch's changed countries are merged into the table; it holds one row per
    country at every point, and a replayed batch leaves it unchanged.
    """
    pct = percent_by_country_stream(spark, tables_dir, topic)
    return run_update(pct, _dirs(spark, dirs, "feed_percent_upsert"), ["country"])


def feed_hourly_counts(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                       dirs: RunDirs | None = None) -> DataFrame:
    """Messages per hour of broker time.

    There is no watermark: a late message still counts in its own hour, and the
    state holds one small row per hour seen.
    """
    counts = hourly_counts((topic or table_topic(tables_dir)).read_stream(spark))
    return run_update(counts, _dirs(spark, dirs, "feed_hourly_counts"), ["hour"])


def feed_distinct_countries_approx(spark: SparkSession, tables_dir: str,
                                   topic: Topic | None = None, dirs: RunDirs | None = None,
                                   rsd: float = 0.01) -> DataFrame:
    """Exact running message count and approximate number of distinct countries.

    The distinct count is a HyperLogLog++ sketch of fixed size, so the state stays
    bounded however many countries and messages arrive.
    """
    return run_total(_source(spark, tables_dir, topic), lambda messages: distinct_countries(messages, rsd),
                     _dirs(spark, dirs, "feed_distinct_countries_approx"))


def feed_ingest(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                dirs: RunDirs | None = None) -> DataFrame:
    """Lands every message as one row of six text fields, keyed by offset."""
    rows = _source(spark, tables_dir, topic).select("feed_offset", *FIELDS)
    return run_append(rows, _dirs(spark, dirs, "feed_ingest"))


def feed_rejects(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                 dirs: RunDirs | None = None) -> DataFrame:
    """Routes each batch: accepted messages to the ingest table, the rest to quarantine.

    A message is accepted when its payload is one JSON object holding all six keys;
    extra keys, empty values and non-numeric text do not reject it. Both tables are
    written per batch, so a replayed batch rewrites its own rows only. Returns the
    quarantine table: offset and decoded payload.
    """
    dirs = _dirs(spark, dirs, "feed_rejects")
    stream = _source(spark, tables_dir, topic).withColumn("accepted", accepted())
    ingest_cols = ["feed_offset", *FIELDS]
    ingest = BatchLog(spark, f"{dirs.output}/ingest", stream.select(*ingest_cols).schema)
    quarantine_rows = stream.select("feed_offset", decode_payload("payload").alias("payload"))
    quarantine = BatchLog(spark, f"{dirs.output}/quarantine", quarantine_rows.schema)

    def route(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            ingest.write(kept.where("accepted").select(*ingest_cols), batch_id)
            quarantine.write(kept.where(~F.col("accepted")).select(
                "feed_offset", decode_payload("payload").alias("payload")), batch_id)
        finally:
            kept.unpersist()

    start(stream, lambda w: w.foreachBatch(route), dirs.checkpoint, "append", dirs.trigger)
    return quarantine.all_rows()


def accepted_messages(spark: SparkSession, dirs: RunDirs) -> DataFrame:
    """The ingest table written by :func:`feed_rejects` into ``dirs``."""
    schema = flat_schema("feed_offset bigint, " + ", ".join(f"{f} string" for f in FIELDS))
    return BatchLog(spark, f"{dirs.output}/ingest", schema).all_rows()


def feed_redeliveries(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Payloads delivered more than once, with copies and first and last offsets.

    Identical content means identical bytes. The grouping aggregates inside each
    task first, so a payload sent thousands of times moves as one partial row per task.
    """
    messages = (topic or table_topic(tables_dir)).read_batch(spark)
    groups = (messages.groupBy("payload")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("feed_offset").alias("first_offset"),
                   F.max("feed_offset").alias("last_offset"))
              .where(F.col("copies") >= 2))
    return groups.select(decode_payload("payload").alias("payload"),
                         "copies", "first_offset", "last_offset")


def feed_late_messages(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                       chunk_size: int = 1_000_000) -> DataFrame:
    """Messages whose broker time is earlier than that of some earlier offset, and by how much.

    ``latest_before`` is the newest broker time among all smaller offsets and
    ``seconds_late`` how far this message's time falls behind it. The running maximum
    runs in two steps so that no task sees more than ``chunk_size`` messages: offsets
    are cut into chunks, a running maximum over the per-chunk maxima (one small row
    per chunk) gives each chunk its starting value, and a window inside each chunk
    finishes the job. Choose ``chunk_size`` so that the number of chunks stays small.
    """
    messages = (topic or table_topic(tables_dir)).read_batch(spark).select(
        "feed_offset", "broker_time",
        F.expr(f"feed_offset div {int(chunk_size)}").alias("chunk"))
    chunk_max = messages.groupBy("chunk").agg(F.max("broker_time").alias("chunk_latest"))
    before_chunk = chunk_max.select(
        "chunk", F.max("chunk_latest").over(
            Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    inside = Window.partitionBy("chunk").orderBy("feed_offset").rowsBetween(Window.unboundedPreceding, -1)
    running = (messages.join(before_chunk, "chunk", "left")
               .withColumn("latest_before", F.greatest(F.col("carried"), F.max("broker_time").over(inside))))
    late = running.where(F.col("broker_time") < F.col("latest_before"))
    return late.select(
        "feed_offset", "broker_time", "latest_before",
        (F.unix_micros("latest_before") - F.unix_micros("broker_time")).cast("double")
        .__truediv__(1e6).alias("seconds_late"))


def feed_hot_share_by_hour(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                           country: str = S.HOT_COUNTRY) -> DataFrame:
    """Per hour of broker time: messages and the share of them from one country.

    Watches the topic's key skew over time. One aggregate per hour, partial in each task.
    """
    messages = decoded((topic or table_topic(tables_dir)).read_batch(spark))
    return messages.groupBy(hour_of("broker_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_if(F.col("country") == country) / F.count(F.lit(1))).alias("hot_share"))


def feed_partition_balance(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                           country: str = S.HOT_COUNTRY) -> DataFrame:
    """Per topic partition: messages, distinct countries and the share of one country.

    Shows how evenly the producer spreads messages, and whether the hot country's
    messages gather in a few partitions.
    """
    messages = decoded((topic or table_topic(tables_dir)).read_batch(spark))
    return messages.groupBy("feed_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("country").alias("countries"),
        (F.count_if(F.col("country") == country) / F.count(F.lit(1))).alias("hot_share"))


# DuckDB SQL of the same results over a view named ``mortality_feed``.

_NUMBER = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def number_sql(field: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({field}), '{_NUMBER}') "
            f"THEN CAST(trim({field}) AS DOUBLE) END")


DECODED_SQL = "WITH m AS (SELECT feed_offset, broker_time, payload, decode(payload) AS text " \
    "FROM mortality_feed), o AS (SELECT *, coalesce(CASE WHEN trim(text, ' ' || chr(9) || chr(13) || chr(10)) LIKE '{%}' AND " \
    "json_valid(text) THEN json_type(text) = 'OBJECT' END, false) AS is_object FROM m), " \
    "decoded AS (SELECT feed_offset, broker_time, payload, text, is_object, " + ", ".join(
        f"CASE WHEN is_object THEN json_extract_string(text, '$.{f}') END AS {f}" for f in FIELDS) \
    + " FROM o) "

ROWS_BY_COUNTRY_SQL = DECODED_SQL + "SELECT country, count(*) AS count FROM decoded GROUP BY country"
COUNT_SQL = DECODED_SQL + "SELECT count(*) AS total FROM decoded"
FEMALE_SQL = DECODED_SQL + "SELECT " + ", ".join(FIELDS) + " FROM decoded WHERE sex = 'female'"
MALE_75_SQL = DECODED_SQL + "SELECT " + ", ".join(FIELDS) + \
    " FROM decoded WHERE sex = 'male' AND age = '75+ years'"
MAX_BY_COUNTRY_SQL = DECODED_SQL + \
    f"SELECT country, max({number_sql('suicides_no')}) AS Max_No_Cases FROM decoded GROUP BY country"
MIN_YOUNG_FEMALE_SQL = DECODED_SQL + \
    f"SELECT sex, age, min({number_sql('suicides_no')}) AS Min_No_Cases FROM decoded " \
    "WHERE sex = 'female' AND age = '15-24 years' GROUP BY sex, age"
COUNTRY_TOTAL_SQL = DECODED_SQL + \
    f"SELECT country, sum({number_sql('suicides_no')}) AS Sum_Cases FROM decoded " \
    "WHERE country = 'Russian Federation' GROUP BY country"


def _percent_sql(key: str, where: str = "") -> str:
    cases, pop = number_sql("suicides_no"), number_sql("population")
    return (DECODED_SQL + f"SELECT {key}, sum({cases}) AS sum_cases, sum({pop}) AS sum_pop, "
            f"round(sum({cases}) * 100 / NULLIF(sum({pop}), 0), 1) AS Percentage "
            f"FROM decoded {where} GROUP BY {key}")


PERCENT_2009_SQL = _percent_sql("year", "WHERE year = '2009'")
PERCENT_BY_COUNTRY_SQL = _percent_sql("country")
HOURLY_COUNTS_SQL = ("SELECT make_timestamp(CAST(floor(epoch(broker_time) / 3600) * 3600 AS BIGINT) "
                     "* 1000000) AS hour, count(*) AS messages FROM mortality_feed GROUP BY 1")
INGEST_SQL = DECODED_SQL + "SELECT feed_offset, " + ", ".join(FIELDS) + " FROM decoded"
REJECTS_SQL = DECODED_SQL + "SELECT feed_offset, text AS payload FROM decoded WHERE CASE WHEN " \
    "is_object THEN " + " OR ".join(f"json_extract(text, '$.{f}') IS NULL" for f in FIELDS) + \
    " ELSE true END"
REDELIVERIES_SQL = ("SELECT decode(payload) AS payload, count(*) AS copies, min(feed_offset) AS "
                    "first_offset, max(feed_offset) AS last_offset FROM mortality_feed "
                    "GROUP BY mortality_feed.payload HAVING count(*) >= 2")
LATE_MESSAGES_SQL = """
WITH r AS (SELECT feed_offset, broker_time,
                  max(broker_time) OVER (ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS latest_before FROM mortality_feed)
SELECT feed_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
       make_timestamp(epoch_us(latest_before)) AS latest_before,
       (epoch_us(latest_before) - epoch_us(broker_time)) / 1e6 AS seconds_late
FROM r WHERE broker_time < latest_before
"""
PARTITION_BALANCE_SQL = DECODED_SQL.replace("SELECT feed_offset, broker_time, payload, decode",
                                            "SELECT feed_offset, feed_partition, broker_time, payload, decode") \
    .replace("decoded AS (SELECT feed_offset, broker_time,", "decoded AS (SELECT feed_offset, feed_partition, broker_time,") + \
    "SELECT feed_partition, count(*) AS messages, count(DISTINCT country) AS countries, " \
    "count(*) FILTER (WHERE country = 'Russian Federation') / count(*) AS hot_share " \
    "FROM decoded GROUP BY feed_partition"
HOT_SHARE_BY_HOUR_SQL = DECODED_SQL + (
    "SELECT make_timestamp(CAST(floor(epoch(broker_time) / 3600) * 3600 AS BIGINT) * 1000000) AS hour, "
    "count(*) AS messages, count(*) FILTER (WHERE country = 'Russian Federation') / count(*) AS hot_share "
    "FROM decoded GROUP BY 1")
