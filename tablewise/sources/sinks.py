"""Report tables and printing sinks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewise.sources.files import flat_schema

SCHEMA_REPORT = flat_schema(
    "position int, column_name string, data_type string, nullable boolean")


def rows_to_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small report table from values the driver already holds (a schema, model numbers)."""
    return spark.createDataFrame(list(rows), schema)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column in table order: position from 1, name, short SQL type, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(df.schema.fields)]
    return rows_to_table(df.sparkSession, rows, SCHEMA_REPORT)


def preview(df: DataFrame, n: int = 20, truncate: bool | int = True) -> None:
    """Prints the first ``n`` rows."""
    df.show(n, truncate=truncate)


def console_sink(stream: DataFrame, mode: str = "append", num_rows: int = 1000,
                 truncate: bool = False) -> DataStreamWriter:
    """A writer that prints each micro-batch, up to ``num_rows`` rows."""
    return (stream.writeStream.format("console").outputMode(mode)
            .option("numRows", num_rows).option("truncate", truncate))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keeps a table in memory, spilling to disk, for the passes inside the block."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
