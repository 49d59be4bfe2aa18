"""Tables and reports kept current from the mortality topic as messages are delivered.

``feed_current_stats`` holds the latest figures, whatever is delivered twice.
``feed_delivery_bursts`` and ``feed_silent_countries`` watch when countries send.
``mortality_relay`` publishes the statistics in two deliveries and follows them.
``mortality_reconcile`` compares the whole topic with the statistics file.

The others read the topic as streams and take the same ``topic`` and ``dirs`` as the jobs in
:mod:`tablewise.plans.feed`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions import percent_of, plain_number
from tablewise.plans import feed, mortality
from tablewise.session import new_run_dir
from tablewise.sources import LogTopic, Topic, table_topic
from tablewise.sources.files import flat_schema
from tablewise.streaming.runner import RunDirs, run_complete, run_update, start
from tablewise.streaming.tables import BatchLog

GROUP = ["country", "year", "sex", "age"]
CURRENT_SCHEMA = flat_schema("country string, year int, sex string, age string, suicides_no double, "
                             "population double, feed_offset bigint")
BURST_GAP = "5 minutes"
SILENT_AFTER = 3  # times the usual pause between two messages
NEW_FROM = 2000  # first year of the second delivery


# ---------------------------------------------------------------- latest figures


def usable_records(messages: DataFrame) -> DataFrame:
    """Typed records of the decoded messages that hold all six fields and a whole year."""
    year = plain_number("year")
    typed = messages.where(feed.accepted()).select(
        "country", F.when(year == F.floor(year), year.try_cast("int")).alias("year"), "sex", "age",
        plain_number("suicides_no").alias("suicides_no"), plain_number("population").alias("population"), "feed_offset")
    return typed.where(F.col("year").isNotNull())


def latest_figures(records: DataFrame) -> DataFrame:
    """The record with the largest offset of each country, year, sex and age."""
    return (records.groupBy(*GROUP)
            .agg(F.max_by(F.struct("suicides_no", "population", "feed_offset"), "feed_offset").alias("last"))
            .select(*GROUP, "last.*"))


def feed_current_stats(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                       dirs: RunDirs | None = None) -> DataFrame:
    """The latest reported figures per country, year, sex and age.

    Spark's state keeps the first offset of every payload, so a payload that comes again
    keeps its place and changes nothing. Batches are to come in the order of the offsets,
    as a topic delivers them; inside a batch any order will do.
    """
    dirs = dirs or RunDirs.fresh(spark, "feed_current_stats")
    messages = (topic or table_topic(tables_dir)).read_stream(spark)
    payloads = messages.groupBy("payload").agg(F.min("feed_offset").alias("feed_offset"))
    log = BatchLog(spark, dirs.output, CURRENT_SCHEMA)

    def merge(changed: DataFrame, batch_id: int) -> None:
        log.write(latest_figures(usable_records(feed.decoded(changed))), batch_id)

    start(payloads, lambda w: w.foreachBatch(merge), dirs.checkpoint, "update", dirs.trigger)
    return latest_figures(log.all_rows())


_ACCEPTED_SQL = "is_object AND " + " AND ".join(f"json_extract(text, '$.{f}') IS NOT NULL" for f in feed.FIELDS)
RECORDS_SQL = feed.DECODED_SQL + f""", r AS (
  SELECT country, {feed.number_sql("year")} AS y, sex, age, {feed.number_sql("suicides_no")} AS suicides_no,
         {feed.number_sql("population")} AS population, feed_offset,
         row_number() OVER (PARTITION BY payload ORDER BY feed_offset) AS delivery
  FROM decoded WHERE CASE WHEN is_object THEN {_ACCEPTED_SQL} ELSE false END),
records AS (SELECT country, CAST(y AS INTEGER) AS year, sex, age, suicides_no, population, feed_offset
            FROM r WHERE delivery = 1 AND y = floor(y)) """
CURRENT_STATS_SQL = RECORDS_SQL + """
SELECT * FROM records
QUALIFY row_number() OVER (PARTITION BY country, year, sex, age ORDER BY feed_offset DESC) = 1
"""


# ---------------------------------------------------------------- topic against file


def mortality_reconcile(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Records per country and year that the statistics file and the topic share, and those only one of them has.

    Records are equal if all six values are, years and measures as numbers. Repeated rows
    and messages delivered again count once.
    """
    reported = usable_records(feed.decoded((topic or table_topic(tables_dir)).read_batch(spark))).drop("feed_offset")
    filed = mortality.with_double_measures(mortality.statistics(spark, tables_dir)).select(*reported.columns)
    sides = (filed.withColumns({"filed": F.lit(True), "reported": F.lit(False)})
             .unionByName(reported.withColumns({"filed": F.lit(False), "reported": F.lit(True)})))
    records = sides.groupBy(*reported.columns).agg(F.max("filed").alias("filed"), F.max("reported").alias("reported"))
    return records.groupBy("country", "year").agg(
        F.count_if(F.col("filed") & F.col("reported")).alias("in_both"),
        F.count_if(~F.col("reported")).alias("missing_on_topic"), F.count_if(~F.col("filed")).alias("only_on_topic"))


RECONCILE_SQL = RECORDS_SQL + """,
t AS (SELECT country, year, sex, age, suicides_no, population FROM records),
f AS (SELECT country, year, sex, age, CAST(suicides_no AS DOUBLE), CAST(population AS DOUBLE) FROM mortality_stats),
s AS (SELECT 1 AS side, * FROM (FROM f INTERSECT FROM t) UNION ALL SELECT 2, * FROM (FROM f EXCEPT FROM t)
      UNION ALL SELECT 3, * FROM (FROM t EXCEPT FROM f))
SELECT country, year, count(*) FILTER (side = 1) AS in_both, count(*) FILTER (side = 2) AS missing_on_topic,
       count(*) FILTER (side = 3) AS only_on_topic
FROM s GROUP BY country, year
"""


# ---------------------------------------------------------------- when countries send


def feed_delivery_bursts(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                         dirs: RunDirs | None = None, gap: str = BURST_GAP) -> DataFrame:
    """Bursts of each country's messages: a pause of more than ``gap`` starts a new one.

    The state is one session for each burst. There is no watermark: a message counts at its
    broker time however late it arrives, and may join two bursts.
    """
    messages = feed.decoded((topic or table_topic(tables_dir)).read_stream(spark))
    bursts = messages.groupBy("country", F.session_window("broker_time", gap)).agg(  # a pause of exactly the gap is inside
        F.min("broker_time").alias("burst_start"), F.max("broker_time").alias("burst_end"),
        F.count(F.lit(1)).alias("messages")).drop("session_window")
    return run_complete(bursts, dirs or RunDirs.fresh(spark, "feed_delivery_bursts"))


DELIVERY_BURSTS_SQL = feed.DECODED_SQL + """, m2 AS (
  SELECT country, broker_time, CASE WHEN broker_time <= lag(broker_time) OVER w + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new
  FROM decoded WINDOW w AS (PARTITION BY country ORDER BY broker_time)),
b AS (SELECT *, sum(new) OVER (PARTITION BY country ORDER BY broker_time ROWS UNBOUNDED PRECEDING) AS burst FROM m2)
SELECT country, make_timestamp(epoch_us(min(broker_time))) AS burst_start,
       make_timestamp(epoch_us(max(broker_time))) AS burst_end, count(*) AS messages
FROM b GROUP BY country, burst
"""


def silent_countries(activity: DataFrame, times: float = SILENT_AFTER) -> DataFrame:
    """Countries silent for more than ``times`` their usual pause, from every country's messages, first and last time."""
    newest = activity.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    seconds = activity.where("country <> '' AND messages >= 2").select(
        "country", "messages", "last_seen",
        ((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 1e6 / (F.col("messages") - 1)).alias("usual_seconds"),
        ((F.lit(newest).cast("long") - F.unix_micros("last_seen")) / 1e6).alias("silent_seconds"))
    return seconds.where(F.col("silent_seconds") > times * F.col("usual_seconds"))


def feed_silent_countries(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                          dirs: RunDirs | None = None) -> DataFrame:
    """Countries that have stopped sending, each judged by its own usual pace.

    The state is one row per country. The report is drawn from all countries' rows, so one
    that sends nothing more is listed as soon as the others move on, and leaves the report
    when it sends again.
    """
    messages = feed.decoded((topic or table_topic(tables_dir)).read_stream(spark))
    activity = messages.groupBy("country").agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))
    return silent_countries(run_update(activity, dirs or RunDirs.fresh(spark, "feed_silent_countries"), ["country"]))


SILENT_COUNTRIES_SQL = feed.DECODED_SQL + """, c AS (
  SELECT country, count(*) AS messages, min(epoch_us(broker_time)) AS first_us, max(epoch_us(broker_time)) AS last_us
  FROM decoded WHERE country <> '' GROUP BY country HAVING count(*) >= 2),
s AS (SELECT country, messages, make_timestamp(last_us) AS last_seen,
             (last_us - first_us) / 1e6 / (messages - 1) AS usual_seconds,
             ((SELECT max(epoch_us(broker_time)) FROM decoded) - last_us) / 1e6 AS silent_seconds FROM c)
SELECT * FROM s WHERE silent_seconds > 3 * usual_seconds
"""


# ---------------------------------------------------------------- publish, stop, resume


def relayed_totals(spark: SparkSession, topic: Topic, dirs: RunDirs) -> DataFrame:
    """Messages, cases, population and percentage per country of all messages on the topic so far.

    A later run with the same ``dirs`` reads only new messages; with ``dirs.every`` it goes
    on until it is stopped.
    """
    totals = (feed.decoded(topic.read_stream(spark)).groupBy("country")
              .agg(F.count(F.lit(1)).alias("total"), F.sum(plain_number("suicides_no")).alias("sum_cases"),
                   F.sum(plain_number("population")).alias("sum_pop"))
              .withColumn("Percentage", percent_of("sum_cases", "sum_pop", 1)))
    return run_update(totals, dirs, ["country"])


def mortality_relay(spark: SparkSession, tables_dir: str, topic: Topic | None = None, dirs: RunDirs | None = None,
                    new_from: int = NEW_FROM) -> DataFrame:
    """Publishes the statistics in two deliveries and reports every country's percentage after each.

    Years before ``new_from`` are delivered first. The stream job runs after each delivery
    and stops; its second run goes on from the first. The topic gives every message an
    offset that no later delivery repeats. With ``dirs.every``, the job keeps following
    the topic after the second delivery until it is stopped.
    """
    topic = topic or LogTopic(new_run_dir(spark, "mortality-topic"))
    dirs = dirs or RunDirs.fresh(spark, "mortality_relay")
    rows, old = mortality.statistics(spark, tables_dir), F.coalesce(F.col("year") < new_from, F.lit(False))
    reports = []
    for delivery, part in enumerate([rows.where(old), rows.where(~old)], 1):
        topic.publish(mortality.statistics_messages(part))
        path = new_run_dir(spark, "relay-report")
        (relayed_totals(spark, topic, replace(dirs, every=None)).withColumn("delivery", F.lit(delivery))
         .write.parquet(path))
        reports.append(path)
    if dirs.every:
        relayed_totals(spark, topic, dirs)
    so_far = F.lag("total", 1, 0).over(Window.partitionBy("country").orderBy("delivery"))
    return (spark.read.parquet(*reports).withColumn("messages", F.col("total") - so_far).where("messages > 0")
            .select("delivery", "country", "messages", "sum_cases", "sum_pop", "Percentage"))


RELAY_SQL = """
WITH s AS (SELECT country, CASE WHEN year < 2000 THEN 1 ELSE 2 END AS delivery, suicides_no, population FROM mortality_stats),
d AS (SELECT delivery, country, count(*) AS messages, sum(suicides_no) AS n, sum(population) AS p FROM s GROUP BY ALL),
t AS (SELECT delivery, country, messages,
             CAST(sum(n) OVER (PARTITION BY country ORDER BY delivery) AS DOUBLE) AS sum_cases,
             CAST(sum(p) OVER (PARTITION BY country ORDER BY delivery) AS DOUBLE) AS sum_pop FROM d)
SELECT *, round(sum_cases * 100 / NULLIF(sum_pop, 0), 1) AS Percentage FROM t
"""
