"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns it as read from there.

    This cuts the lineage: later steps, and tasks that replace lost ones, read the
    written rows instead of computing them again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def groups_for(df: DataFrame, size: Column, group_bytes: int) -> int:
    """How many groups hold the summed ``size`` at about ``group_bytes`` each."""
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return max(1, -(-int(total) // group_bytes))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def with_others_aside(docs: DataFrame, used: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``, whatever names ``work`` gives to columns of its own.

    Columns that ``work`` doesn't use have other names meanwhile, so their values come back unchanged.
    """
    aside = {name: f"_aside_{i}" for i, name in enumerate(docs.columns) if name not in used}
    done = work(docs.withColumnsRenamed(aside))
    return done.select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])
