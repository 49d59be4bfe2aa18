"""Topic stream jobs: several micro-batches, restarts from the checkpoint, replays."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, duck, rows_of
from tablewise.plans import feed
from tablewise.sources import LogTopic
from tablewise.streaming.runner import RunDirs, run_fanout, start
from tablewise.streaming.tables import BatchLog


def write_segments(spark, tables_dir: str, topic_dir: str, parts: int, only: list[int] | None = None):
    """Splits the feed table by offset into ``parts`` log segments, writing those in ``only``."""
    messages = spark.read.parquet(f"{tables_dir}/mortality_feed.parquet")
    bounds = messages.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in (only if only is not None else range(parts)):
        lo = bounds[0] + i * step
        part = messages.where((F.col("feed_offset") >= lo) & (F.col("feed_offset") < lo + step))
        part.coalesce(1).write.mode("append").parquet(topic_dir)


@pytest.fixture(scope="module")
def full_topic(spark, sf0001):
    import tempfile
    topic_dir = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "topic")
    write_segments(spark, sf0001, topic_dir, 3)
    return LogTopic(topic_dir, max_files_per_trigger=1)


STREAM_CASES = [
    ("feed_rows_by_country", feed.ROWS_BY_COUNTRY_SQL),
    ("feed_count", feed.COUNT_SQL),
    ("feed_female", feed.FEMALE_SQL),
    ("feed_male_75", feed.MALE_75_SQL),
    ("feed_max_by_country", feed.MAX_BY_COUNTRY_SQL),
    ("feed_min_young_female", feed.MIN_YOUNG_FEMALE_SQL),
    ("feed_country_total", feed.COUNTRY_TOTAL_SQL),
    ("feed_percent_2009", feed.PERCENT_2009_SQL),
    ("feed_percent_by_country", feed.PERCENT_BY_COUNTRY_SQL),
    ("feed_percent_upsert", feed.PERCENT_BY_COUNTRY_SQL),
    ("feed_hourly_counts", feed.HOURLY_COUNTS_SQL),
    ("feed_ingest", feed.INGEST_SQL),
    ("feed_rejects", feed.REJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES)
def test_multi_batch_result_equals_batch_sql(spark, sf0001, full_topic, name, sql):
    result = getattr(feed, name)(spark, sf0001, topic=full_topic)
    assert_same_as_sql(result, duck(sf0001), sql)


def test_redeliveries_match_sql(spark, sf001):
    assert_same_as_sql(feed.feed_redeliveries(spark, sf001), duck(sf001), feed.REDELIVERIES_SQL)


def test_table_topic_reads_the_given_log(spark, sf0001):
    assert_same_as_sql(feed.feed_percent_by_country(spark, sf0001), duck(sf0001),
                       feed.PERCENT_BY_COUNTRY_SQL)


def test_table_stored_as_a_folder(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/mortality_feed.parquet").repartition(3).write.parquet(
        f"{scratch}/mortality_feed.parquet")
    for name, sql in [("feed_percent_by_country", feed.PERCENT_BY_COUNTRY_SQL), ("feed_count", feed.COUNT_SQL),
                      ("feed_redeliveries", feed.REDELIVERIES_SQL)]:
        assert_same_as_sql(getattr(feed, name)(spark, scratch), duck(sf0001), sql)


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        feed.feed_count(spark, scratch)


@pytest.mark.parametrize("name,keys", [("feed_percent_by_country", ["country"]),
                                       ("feed_percent_upsert", ["country"]),
                                       ("feed_count", [])])
def test_restart_neither_loses_nor_recounts(spark, sf0001, scratch, name, keys):
    topic = LogTopic(f"{scratch}/topic", max_files_per_trigger=1)
    dirs = RunDirs.under(f"{scratch}/job")
    write_segments(spark, sf0001, topic.path, 3, only=[0, 1])
    getattr(feed, name)(spark, sf0001, topic=topic, dirs=dirs)
    write_segments(spark, sf0001, topic.path, 3, only=[2])
    final = getattr(feed, name)(spark, sf0001, topic=topic, dirs=dirs)
    sql = feed.COUNT_SQL if name == "feed_count" else feed.PERCENT_BY_COUNTRY_SQL
    assert_same_as_sql(final, duck(sf0001), sql)


def test_update_mode_log_and_final_state(spark, scratch):
    # Batch 0 changes keys a and b, batch 1 only a: three logged rows, two keys at the end.
    schema = "k string, n bigint"
    log = BatchLog(spark, f"{scratch}/log", spark.createDataFrame([], schema).schema)
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert log.all_rows().count() == 3
    assert rows_of(log.latest_per_key(["k"]).collect()) == [("a", 2), ("b", 1)]


def test_keyed_table_replay_leaves_it_unchanged(spark, scratch):
    schema = spark.createDataFrame([], "country string, n bigint").schema
    table = BatchLog(spark, f"{scratch}/t", schema)
    table.write(spark.createDataFrame([("x", 1), (None, 5)], schema), 0)
    change = spark.createDataFrame([("x", 3), ("y", 1)], schema)
    table.write(change, 1)
    first = rows_of(table.latest_per_key(["country"]).collect())
    table.write(change, 1)
    assert rows_of(table.latest_per_key(["country"]).collect()) == first == rows_of([(None, 5), ("x", 3), ("y", 1)])


def test_rejects_and_accepted_split_every_message(spark, sf0001, full_topic, scratch):
    dirs = RunDirs.under(f"{scratch}/rejects")
    rejected = feed.feed_rejects(spark, sf0001, topic=full_topic, dirs=dirs)
    accepted = feed.accepted_messages(spark, dirs)
    total = spark.read.parquet(f"{sf0001}/mortality_feed.parquet").count()
    assert rejected.count() + accepted.count() == total
    assert rejected.join(accepted, "feed_offset").count() == 0


def test_distinct_countries_within_five_percent(spark, sf0001, full_topic):
    row = feed.feed_distinct_countries_approx(spark, sf0001, topic=full_topic).first()
    exact = duck(sf0001).sql("SELECT count(*), count(DISTINCT country) FROM (" + feed.INGEST_SQL + ")").fetchall()[0]
    assert row["messages"] == exact[0]
    assert abs(row["countries"] - exact[1]) <= 0.05 * exact[1]


@pytest.mark.parametrize("chunk_size", [10 ** 9, 997])
def test_late_messages_match_a_running_maximum(spark, sf001, chunk_size):
    late = feed.feed_late_messages(spark, sf001, chunk_size=chunk_size)
    assert_same_as_sql(late, duck(sf001), feed.LATE_MESSAGES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_balance_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(feed.feed_partition_balance(spark, tables), duck(tables), feed.PARTITION_BALANCE_SQL)


def _forget_last_commit(checkpoint: str) -> int:
    """Removes the newest commit entry of a checkpoint this test made, as if the run had
    stopped after writing its output but before committing; returns that batch id."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


@pytest.mark.parametrize("name", ["feed_percent_by_country", "feed_percent_upsert", "feed_female"])
def test_replayed_last_batch_gives_the_same_result(spark, sf0001, full_topic, scratch, name):
    dirs = RunDirs.under(f"{scratch}/job")
    first = rows_of(getattr(feed, name)(spark, sf0001, topic=full_topic, dirs=dirs).collect())
    assert _forget_last_commit(dirs.checkpoint) >= 1
    again = rows_of(getattr(feed, name)(spark, sf0001, topic=full_topic, dirs=dirs).collect())
    assert again == first
    sql = feed.FEMALE_SQL if name == "feed_female" else feed.PERCENT_BY_COUNTRY_SQL
    assert again == rows_of(duck(sf0001).sql(sql).fetchall())


def test_published_statistics_stream_back_through_ingest(spark, sf0001, scratch):
    from tablewise.plans import mortality
    topic = LogTopic(f"{scratch}/topic")
    mortality.mortality_feed_publish(spark, sf0001, topic=topic)
    landed = feed.feed_ingest(spark, sf0001, topic=topic, dirs=RunDirs.under(f"{scratch}/ingest"))
    stats = spark.read.parquet(f"{sf0001}/mortality_stats.parquet")
    as_text = stats.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in feed.FIELDS])
    got = landed.select(*feed.FIELDS)
    assert got.exceptAll(as_text).count() == 0 and as_text.exceptAll(got).count() == 0


def test_superseded_outputs_written_by_the_run_are_removed(spark, scratch):
    schema = spark.createDataFrame([], "k string, n bigint").schema
    log = BatchLog(spark, f"{scratch}/complete", schema, keep_history=False)
    for batch_id in range(4):
        log.write(spark.createDataFrame([("a", batch_id)], schema), batch_id)
    assert log.batches() == [3]
    assert log.last_result().first()["n"] == 3


def test_ten_runs_of_one_batch_give_the_whole_result(spark, sf0001, scratch):
    topic, dirs = LogTopic(f"{scratch}/topic"), RunDirs.under(f"{scratch}/job")
    for part in range(10):
        write_segments(spark, sf0001, topic.path, 10, only=[part])
        result = feed.feed_percent_by_country(spark, sf0001, topic=topic, dirs=dirs)
    assert_same_as_sql(result, duck(sf0001), feed.PERCENT_BY_COUNTRY_SQL)


def test_a_failed_query_stops_the_others(spark, sf0001, full_topic, scratch):
    stream = full_topic.read_stream(spark)
    started = []

    def job(build, trigger):
        def run(dirs):
            started.append(start(stream.select(build), lambda w: w.format("noop"), dirs.checkpoint, "append",
                                 trigger=trigger, wait=False))
            return started[-1]
        return run

    with pytest.raises(StreamingQueryException):
        run_fanout({"endless": job(F.col("feed_offset"), {"processingTime": "1 second"}),
                    "failing": job(F.raise_error(F.lit("made to fail")), {"availableNow": True})}, scratch)
    assert len(started) == 2 and not any(query.isActive for query in started)


@pytest.mark.parametrize("name", ["feed_percent_by_country", "feed_count", "feed_female", "feed_percent_upsert"])
def test_an_empty_topic_gives_an_empty_typed_result(spark, sf0001, scratch, name):
    os.makedirs(f"{scratch}/topic")
    result = getattr(feed, name)(spark, sf0001, topic=LogTopic(f"{scratch}/topic"))
    expected_columns = duck(sf0001).sql(
        {"feed_percent_by_country": feed.PERCENT_BY_COUNTRY_SQL, "feed_count": feed.COUNT_SQL,
         "feed_female": feed.FEMALE_SQL, "feed_percent_upsert": feed.PERCENT_BY_COUNTRY_SQL}[name]).columns
    assert result.columns == expected_columns
    assert [tuple(r) for r in result.collect()] == ([(0,)] if name == "feed_count" else [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_share_by_hour_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(feed.feed_hot_share_by_hour(spark, tables), duck(tables), feed.HOT_SHARE_BY_HOUR_SQL)
