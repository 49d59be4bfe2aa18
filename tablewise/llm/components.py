"""Connected components of links between numbered texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """Columns ``key`` and ``root`` for every key in the links ``a``, ``b`` (both long).

    Every key goes to its smallest neighbour and takes its links along, until no link
    is left. Keys should be hashes: then a long chain shrinks by a fixed share each time.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(both.where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        smallest = written(links.groupBy("a").agg(F.min("b").alias("b"))
                           .select(F.col("a").alias("key"), F.least("a", "b").alias("root")), "roots")
        moves.append(smallest)
        moved = (links.join(smallest.select(F.col("key").alias("a"), F.col("root").alias("x")), "a")
                 .join(smallest.select(F.col("key").alias("b"), F.col("root").alias("y")), "b"))
        links = written(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("key"), F.col("b").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        further = move.select(F.col("key").alias("root"), F.col("root").alias("further"))
        found = found.join(further, "root", "left").select("key", F.coalesce("further", "root").alias("root"))
    return written(found, "components")
