"""Jobs that follow the topic: several micro-batches, restarts and messages delivered again."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck, rows_of
from tablewise.plans import deliveries, mortality
from tablewise.sources import LogTopic
from tablewise.sources.topic import LOG_SCHEMA
from tablewise.streaming.runner import RunDirs

CASES = [("feed_current_stats", deliveries.CURRENT_STATS_SQL), ("feed_delivery_bursts", deliveries.DELIVERY_BURSTS_SQL),
         ("feed_silent_countries", deliveries.SILENT_COUNTRIES_SQL)]
START = datetime(2024, 5, 6)


def segment(spark, topic: LogTopic, messages) -> None:
    """Appends messages given as (offset, seconds after the start, country, cases)."""
    rows = [(offset, 0, START + timedelta(seconds=at), bytearray(
        f'{{"country":"{country}","year":"2010","sex":"male","age":"75+ years","suicides_no":"{cases}","population":"9"}}'.encode()))
        for offset, at, country, cases in messages]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql_over_several_runs(spark, data_root, scratch, name, sql, folder):
    tables = os.path.join(data_root, folder)
    messages = spark.read.parquet(f"{tables}/mortality_feed.parquet")
    middle = messages.approxQuantile("feed_offset", [0.5], 0.01)[0]
    topic, dirs = LogTopic(f"{scratch}/topic", max_files_per_trigger=1), RunDirs.under(f"{scratch}/job")
    for part in (F.col("feed_offset") < middle, F.col("feed_offset") >= middle):
        messages.where(part).coalesce(1).write.mode("append").parquet(topic.path)
        result = getattr(deliveries, name)(spark, tables, topic=topic, dirs=dirs)
    assert_same_as_sql(result, duck(tables), sql)


def test_a_message_delivered_again_changes_no_figures(spark, scratch):
    topic, dirs = LogTopic(f"{scratch}/topic"), RunDirs.under(f"{scratch}/job")
    segment(spark, topic, [(1, 0, "A", 5), (2, 1, "A", 7), (3, 2, "B", 1), (4, 3, "B", "")])
    first = rows_of(deliveries.feed_current_stats(spark, "", topic, dirs).collect())
    assert [row[4:] for row in first] == [(7.0, 9.0, 2), (None, 9.0, 4)]
    segment(spark, topic, [(5, 9, "A", 5), (6, 9, "B", 1), (7, 9, "A", 7)])
    assert rows_of(deliveries.feed_current_stats(spark, "", topic, dirs).collect()) == first


def test_a_late_message_joins_two_bursts(spark, scratch):
    topic, dirs = LogTopic(f"{scratch}/topic"), RunDirs.under(f"{scratch}/job")
    segment(spark, topic, [(1, 0, "A", 1), (2, 300, "A", 1), (3, 900, "A", 1), (4, 1200.000001, "A", 1)])
    bursts = deliveries.feed_delivery_bursts(spark, "", topic, dirs).collect()
    assert sorted(row.messages for row in bursts) == [1, 1, 2]
    segment(spark, topic, [(5, 600, "A", 1)])
    bursts = deliveries.feed_delivery_bursts(spark, "", topic, dirs).collect()
    assert sorted((row.messages, (row.burst_end - row.burst_start).seconds) for row in bursts) == [(1, 0), (4, 900)]


def test_a_silent_country_is_listed_until_it_sends_again(spark, scratch):
    topic, dirs = LogTopic(f"{scratch}/topic"), RunDirs.under(f"{scratch}/job")
    segment(spark, topic, [(i, at, "A", i) for i, at in enumerate([0, 10, 20])] + [(9, 25, "B", 1)])
    assert deliveries.feed_silent_countries(spark, "", topic, dirs).count() == 0
    segment(spark, topic, [(10, 50.5, "B", 1)])
    listed = deliveries.feed_silent_countries(spark, "", topic, dirs).collect()
    assert [(r.country, r.messages, r.usual_seconds, r.silent_seconds) for r in listed] == [("A", 3, 10.0, 30.5)]
    segment(spark, topic, [(11, 50.5, "A", 1)])
    assert deliveries.feed_silent_countries(spark, "", topic, dirs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relay_matches_sql_and_resumes(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    topic = LogTopic(f"{scratch}/topic")
    assert_same_as_sql(deliveries.mortality_relay(spark, tables, topic, RunDirs.under(f"{scratch}/job")),
                       duck(tables), deliveries.RELAY_SQL)
    messages = topic.read_batch(spark)
    assert messages.count() == messages.select("feed_offset").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(deliveries.mortality_reconcile(spark, tables), duck(tables), deliveries.RECONCILE_SQL)


def test_a_topic_with_the_whole_file_has_no_differences(spark, data_root, scratch):
    tables, topic = os.path.join(data_root, "odd"), LogTopic(f"{scratch}/topic")
    messages = mortality.statistics_messages(mortality.statistics(spark, tables))
    topic.publish(messages)
    topic.publish(messages)
    compared = deliveries.mortality_reconcile(spark, tables, topic)
    assert compared.where("missing_on_topic <> 0 OR only_on_topic <> 0").count() == 0 < compared.count()
