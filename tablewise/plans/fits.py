"""Fitted models kept for the session, so jobs that share a fit do not repeat it.

The cluster centres, the assignment and the silhouette all come from one clustering;
the forest's summary and its predictions from one forest. A fit is kept under the
files it was fitted on (each file's path, size and modification time), so changed
input is fitted again and an unchanged table is fitted once per session.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import SparkSession

from tablewise.streaming.tables import hadoop_path

T = TypeVar("T")
_kept: dict[tuple, object] = {}


def files_of(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file under ``path``, sorted."""
    root, fs = hadoop_path(spark, path)
    if not fs.exists(root):
        return ()
    found = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def fitted(spark: SparkSession, kind: str, inputs: list[str], params: Hashable,
           fit: Callable[[], T]) -> T:
    """The result of ``fit()`` for these input files and parameters, computed once per session."""
    key = (spark.sparkContext.applicationId, kind, params,
           tuple(files_of(spark, p) for p in inputs))
    if key not in _kept:
        _kept[key] = fit()
    return _kept[key]
