"""SQL over named tables and streams, and Python functions callable from SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Names ``df`` (a table or a stream) for this session and runs ``sql`` over it.

    Catalyst plans the SQL exactly as it plans the DataFrame calls; over a stream the
    result is a stream.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def register_scalar(df_or_session, name: str, fn: Callable, return_type: DataType | str):
    """Makes a Python function callable from SQL as ``name``.

    Such a function runs row by row in a Python worker, outside code generation;
    prefer built-in functions wherever one can say the same.
    """
    spark = getattr(df_or_session, "sparkSession", df_or_session)
    return spark.udf.register(name, fn, return_type)
