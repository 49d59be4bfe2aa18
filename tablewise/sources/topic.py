"""Message topics: a Kafka topic, or a folder of Parquet log segments with the same fields.

Both read as a table of ``feed_offset``, ``feed_partition``, ``broker_time`` and
``payload`` (bytes), in batch or as a stream from the earliest offset. Publishing
writes one message per row from a ``value`` text column.

The Kafka path needs the ``spark-sql-kafka`` package on the classpath; the log
folder needs nothing beyond Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.files import flat_schema
from tablewise.streaming.tables import hadoop_path

LOG_SCHEMA = flat_schema(
    "feed_offset bigint, feed_partition int, broker_time timestamp, payload binary")


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("offset").alias("feed_offset"),
                     F.col("partition").alias("feed_partition"),
                     F.col("timestamp").alias("broker_time"),
                     F.col("value").alias("payload"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Reading starts at the earliest offset unless told otherwise."""

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None

    def read_options(self) -> dict[str, str]:
        """Source options; ``min_partitions`` splits offset ranges into more tasks, no shuffle."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic,
                   "startingOffsets": self.starting_offsets}
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            options["minPartitions"] = str(self.min_partitions)
        return options

    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return _from_kafka(spark.readStream.format("kafka").options(**self.read_options()).load())

    def read_batch(self, spark: SparkSession) -> DataFrame:
        options = {k: v for k, v in self.read_options().items() if k != "maxOffsetsPerTrigger"}
        return _from_kafka(spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Sends each row's ``value`` as one message, with no key; the writes are batched."""
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**self.write_options()).save())


@dataclass(frozen=True)
class LogTopic:
    """A topic kept as Parquet log segments.

    ``path`` names a folder of segments, a single file, or a pattern for either.
    ``max_files_per_trigger`` bounds how many segments one micro-batch takes. A segment
    is read by one task per row group.
    """

    path: str
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        self.read_batch(spark)  # fails if there is no such log, which a stream would wait for
        reader = spark.readStream.schema(LOG_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Appends one segment holding a message per row of ``value``.

        Offsets follow the log's largest one, are unique and increase within the segment;
        let one writer publish at a time. The partition is the writing task's, and the
        broker time is the time of the write.
        """
        root, fs = hadoop_path(messages.sparkSession, self.path)
        last = self.read_batch(messages.sparkSession).agg(F.max("feed_offset")).first()[0] if fs.exists(root) else None
        (messages.select(
            (F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias("feed_offset"),
            F.spark_partition_id().alias("feed_partition"),
            F.current_timestamp().alias("broker_time"),
            F.col("value").cast("binary").alias("payload"))
         .write.mode("append").parquet(self.path))


Topic = KafkaTopic | LogTopic


def table_topic(tables_dir: str, name: str = "mortality_feed",
                max_files_per_trigger: int | None = None) -> LogTopic:
    """The topic log stored as table ``name``, a file or a folder of files, in a folder of Parquet tables.

    A stream takes a folder or a pattern, so the name is given as a pattern that fits it alone.
    """
    return LogTopic(f"{tables_dir.rstrip('/')}/{name}.parque[t]", max_files_per_trigger=max_files_per_trigger)
