"""Running streaming queries and reading what they leave behind.

Every query gets a checkpoint, so a restart resumes after the last committed batch:
files already read are not read again, aggregate state is restored, and a batch that
was cut short is replayed into its own output folder.

Output modes follow what a query emits:

* ``append``: each row once (filters, projections, a limit). Written with Spark's
  Parquet file sink, which records committed files in its own log.
* ``complete``: the whole result after each batch (aggregates, ranked groups).
* ``update``: only the groups a batch changed (running aggregates).

Complete and update batches go to a :class:`BatchLog`.

By default a run processes what is available and stops (``availableNow``); pass
``trigger={"processingTime": "1 minute"}`` and ``wait=False`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewise.session import new_run_dir
from tablewise.streaming.tables import BatchLog, hadoop_path

AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class RunDirs:
    """Checkpoint and output folders of one streaming job.

    With ``every`` (such as ``1 minute``) the job looks for new input at that interval
    until it is stopped; without, it ends when it has read what there is.
    """

    checkpoint: str
    output: str
    every: str | None = None

    @classmethod
    def under(cls, root: str, every: str | None = None) -> RunDirs:
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/output", every)

    @property
    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else AVAILABLE_NOW

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> RunDirs:
        return cls.under(new_run_dir(spark, label))


def start(stream: DataFrame, configure: Callable[[DataStreamWriter], DataStreamWriter],
          checkpoint: str, mode: str, trigger: dict | None = None, wait: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Starts ``stream`` with a checkpoint and waits for it when ``wait`` is true.

    A failure inside the query is raised here.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = configure(writer).trigger(**(trigger or AVAILABLE_NOW)).start()
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


def to_files(path: str) -> Callable[[DataStreamWriter], DataStreamWriter]:
    """Appends rows to a Parquet table at ``path``, each row exactly once."""
    return lambda writer: writer.format("parquet").option("path", path)


def to_batch_log(log: BatchLog) -> Callable[[DataStreamWriter], DataStreamWriter]:
    return lambda writer: writer.foreachBatch(lambda df, batch_id: log.write(df, batch_id))


def run_append(stream: DataFrame, dirs: RunDirs, **kw) -> DataFrame:
    """Emits each row once into a table; returns that table."""
    start(stream, to_files(dirs.output), dirs.checkpoint, "append", **{"trigger": dirs.trigger, **kw})
    spark = stream.sparkSession
    root, fs = hadoop_path(spark, dirs.output)
    if not fs.exists(root):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(dirs.output)


def run_complete(stream: DataFrame, dirs: RunDirs, **kw) -> DataFrame:
    """Emits the whole result after each batch; returns the newest result.

    Each batch's result replaces the previous one, whose folder is then removed.
    """
    log = BatchLog(stream.sparkSession, dirs.output, stream.schema, keep_history=False)
    start(stream, to_batch_log(log), dirs.checkpoint, "complete", **{"trigger": dirs.trigger, **kw})
    return log.last_result()


def run_update(stream: DataFrame, dirs: RunDirs, keys: Sequence[str], **kw) -> DataFrame:
    """Emits only the groups each batch changed; returns the newest row per group.

    That is a table with one row per key at every point, which a replayed batch leaves
    as it is.
    """
    log = BatchLog(stream.sparkSession, dirs.output, stream.schema, keep_history=bool(keys))
    start(stream, to_batch_log(log), dirs.checkpoint, "update", **{"trigger": dirs.trigger, **kw})
    return log.latest_per_key(keys)


def run_total(source: DataFrame, total: Callable[[DataFrame], DataFrame], dirs: RunDirs, **kw) -> DataFrame:
    """Runs an aggregate over the whole stream; one row, even if nothing has arrived yet."""
    result = run_update(total(source), dirs, [], **kw)
    return total(source.sparkSession.createDataFrame([], source.schema)) if result.isEmpty() else result


def run_top_rows(stream: DataFrame, dirs: RunDirs, order: Sequence[Column], k: int, **kw) -> DataFrame:
    """Keeps the ``k`` first raw rows under ``order``; returns them.

    Spark does not sort a stream that is not aggregated; the ``k`` first rows of each
    batch are written instead. ``order`` should be total, for a replay to choose the same.
    """
    log = BatchLog(stream.sparkSession, dirs.output, stream.schema)
    start(stream, lambda writer: writer.foreachBatch(
        lambda df, batch_id: log.write(df.orderBy(*order).limit(k), batch_id)),
        dirs.checkpoint, "append", **{"trigger": dirs.trigger, **kw})
    return log.first_rows(order, k)


def run_fanout(jobs: dict[str, Callable[[RunDirs], StreamingQuery]], root: str) -> dict[str, RunDirs]:
    """Starts several queries on one source, each with its own checkpoint and output.

    ``jobs`` maps a name to a function starting its query (not waiting) in the given
    folders. All are started before any is awaited, so they run side by side. If one
    can't be started or fails, the others are stopped before its error is raised.
    """
    dirs = {name: RunDirs.under(f"{root.rstrip('/')}/{name}") for name in jobs}
    queries: dict[str, StreamingQuery] = {}
    try:
        for name, job in jobs.items():
            queries[name] = job(dirs[name])
        waiting = dict(queries)
        while waiting:
            for name, query in list(waiting.items()):
                if query.awaitTermination(1):  # raises the query's own error
                    del waiting[name]
    finally:
        for query in queries.values():
            if query.isActive:
                query.stop()
    return dirs
