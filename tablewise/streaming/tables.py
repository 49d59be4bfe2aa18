"""Folders that streams write into, one subfolder per micro-batch.

A stream writes batch ``N`` under ``<folder>/batch=N`` with overwrite, so replaying a
batch after a failure rewrites that batch's own output and nothing else. A
subfolder counts once Spark's job commit has left its ``_SUCCESS`` marker in it.
Running state is Spark's own; the current result is read from what the batches emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, through Spark's Hadoop configuration (any store Spark reads)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the completely written batches, ascending."""
    root, fs = hadoop_path(spark, folder)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(_batch_path(folder, batch_id))


def remove_batches(spark: SparkSession, folder: str, batch_ids: Sequence[int]) -> None:
    """Deletes the given subfolders (callers pass only ones they wrote themselves)."""
    for batch_id in batch_ids:
        path, fs = hadoop_path(spark, _batch_path(folder, batch_id))
        if fs.exists(path):
            fs.delete(path, True)


def read_batches(spark: SparkSession, folder: str, schema: StructType,
                 batch_ids: Sequence[int]) -> DataFrame:
    """The rows of the given batches, with the batch id in column ``batch``."""
    if not batch_ids:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0))
    paths = [_batch_path(folder, b) for b in batch_ids]
    return (spark.read.schema(schema).option("basePath", folder.rstrip("/"))
            .parquet(*paths).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint")))


class BatchLog:
    """What each micro-batch of a stream emitted, kept per batch id.

    With ``keep_history`` false only the newest batch matters (a complete-mode result):
    after each write, older batches written by this same object are removed.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType,
                 keep_history: bool = True):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.keep_history = keep_history
        self._written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.folder, batch_id)
        if not self.keep_history:
            superseded = [b for b in self._written if b < batch_id]
            remove_batches(self.spark, self.folder, superseded)
            self._written = [b for b in self._written if b >= batch_id]
        self._written.append(batch_id)

    def batches(self) -> list[int]:
        return committed_batches(self.spark, self.folder)

    def all_rows(self) -> DataFrame:
        """Every emitted row, without the batch id."""
        return read_batches(self.spark, self.folder, self.schema, self.batches()).drop(BATCH_COLUMN)

    def last_result(self) -> DataFrame:
        """The rows of the newest batch: the current result of a complete-mode query."""
        ids = self.batches()
        return read_batches(self.spark, self.folder, self.schema, ids[-1:]).drop(BATCH_COLUMN)

    def latest_per_key(self, keys: Sequence[str]) -> DataFrame:
        """The newest row per key from a change log of update-mode batches.

        NULL keys form their own group. Without keys this is the newest batch. A key
        holds at most one row per batch, so each group is bounded by the batch count,
        and the aggregate runs partially before its shuffle.
        """
        if not keys:
            return self.last_result()
        rows = read_batches(self.spark, self.folder, self.schema, self.batches())
        values = [c for c in self.schema.fieldNames() if c not in keys]
        if not values:
            return rows.select(*keys).distinct()
        latest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*[F.col(f"`{k}`") for k in keys], "_v.*").select(*self.schema.fieldNames())

    def first_rows(self, order: Sequence[Column], k: int) -> DataFrame:
        """The ``k`` first rows under ``order`` of all batches; each needs to hold its own ``k`` first only."""
        return self.all_rows().orderBy(*order).limit(k)
