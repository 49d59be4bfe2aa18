"""Sources and sinks: CSV readers, topic round trips, SQL over views and streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from tablewise.operators.sql import register_scalar, sql_over_view
from tablewise.sources import (
    LogTopic,
    VEHICLE_SCHEMA,
    cached,
    console_sink,
    csv_scan,
    csv_scan_inferred,
    csv_scan_typed,
    schema_report,
    write_csv,
)
from tablewise.streaming.runner import RunDirs, run_append


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_readers_text_inferred_and_typed(spark, scratch):
    # A small invented file: a padded label, an empty cell, a bad number.
    _write(f"{scratch}/a/x.csv", "country,year,suicides_no\nA ,2009,5\nB,2010,\nC,x,7\n")
    text = csv_scan(spark, f"{scratch}/a")
    assert text.dtypes == [("country", "string"), ("year", "string"), ("suicides_no", "string")]
    assert [r[0] for r in text.orderBy("country").collect()] == ["A ", "B", "C"]
    inferred = csv_scan_inferred(spark, f"{scratch}/a")
    assert dict(inferred.dtypes)["suicides_no"] == "int"
    typed = csv_scan_typed(spark, f"{scratch}/a", spark.createDataFrame(
        [], "country string, year int, suicides_no bigint").schema)
    assert rows_of(typed.collect()) == rows_of([("A ", 2009, 5), ("B", 2010, None), ("C", None, 7)])


def test_csv_round_trip_keeps_spaces_and_nulls(spark, data_root, scratch):
    source = spark.read.parquet(f"{data_root}/odd/vehicle_ratings.parquet")
    write_csv(source.repartition(3), f"{scratch}/v")
    back = csv_scan_typed(spark, f"{scratch}/v", VEHICLE_SCHEMA)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_log_topic_publish_and_read_back(spark, scratch):
    topic = LogTopic(f"{scratch}/topic")
    messages = spark.createDataFrame([('{"a": "1"}',), ('{"a": "2"}',), ('{"a": "2"}',)], "value string")
    topic.publish(messages)
    got = topic.read_batch(spark)
    assert sorted(r[0] for r in got.select(F.col("payload").cast("string")).collect()) == [
        '{"a": "1"}', '{"a": "2"}', '{"a": "2"}']
    assert got.select("feed_offset").distinct().count() == 3


def test_sql_over_a_table_and_a_stream(spark, scratch):
    table = spark.createDataFrame([("Z", 1), ("X", 2), ("Z", 3)], "fuel_type string, n int")
    got = sql_over_view(table, "ratings_view", "SELECT count(*) AS c FROM ratings_view WHERE fuel_type = 'Z'")
    assert got.first()[0] == 2
    source = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/vehicle_ratings.parquet")
    write_csv(source.repartition(2), f"{scratch}/in")
    stream = spark.readStream.schema(VEHICLE_SCHEMA).option("header", True).csv(f"{scratch}/in")
    premium = sql_over_view(stream, "rating_stream",
                            "SELECT make, model, fuel_type FROM rating_stream WHERE fuel_type = 'Z'")
    out = run_append(premium, RunDirs.under(f"{scratch}/job"))
    assert out.count() == source.where("fuel_type = 'Z'").count()


def test_registered_python_function_is_callable_from_sql(spark):
    register_scalar(spark, "double_it", lambda x: None if x is None else 2 * x, "bigint")
    assert spark.sql("SELECT double_it(21L)").first()[0] == 42


def test_schema_report_and_cached(spark):
    df = spark.createDataFrame([(1, "a")], "n bigint, s string")
    with cached(df) as kept:
        assert kept.is_cached
        report = schema_report(kept).collect()
    assert [tuple(r) for r in report] == [(1, "n", "bigint", True), (2, "s", "string", True)]


def test_console_sink_prints_each_batch(spark, scratch):
    source = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/vehicle_ratings.parquet")
    write_csv(source, f"{scratch}/in")
    stream = spark.readStream.schema(VEHICLE_SCHEMA).option("header", True).csv(f"{scratch}/in")
    query = (console_sink(stream.select("make"), "append", num_rows=3)
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert query.exception() is None


def test_kafka_topic_options_start_at_the_earliest_offset():
    from tablewise.sources import KafkaTopic
    topic = KafkaTopic("broker-1:9092,broker-2:9092", "mortality", max_offsets_per_trigger=50000,
                       min_partitions=64)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092", "subscribe": "mortality",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "50000", "minPartitions": "64"}
    assert topic.write_options() == {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
                                     "topic": "mortality"}


def test_shared_dir_comes_from_the_session(spark):
    from tablewise.session import new_run_dir, shared_dir
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/") + "/job-")


def test_offsets_go_on_after_each_publish(spark, scratch):
    topic = LogTopic(f"{scratch}/log")
    for values in (["a", "b"], ["c"], ["d", "e"]):
        topic.publish(spark.createDataFrame([(v,) for v in values], "value string"))
    rows = topic.read_batch(spark).orderBy("feed_offset").collect()
    assert len({r.feed_offset for r in rows}) == 5
    assert sorted(bytes(r.payload) for r in rows[:2]) == [b"a", b"b"] and bytes(rows[2].payload) == b"c"
