"""Nearest neighbours by inner product, from balanced posting lists.

A bounded sample is split in two again and again until every part is small; the parts'
centres are the lists' centres, so lists are about equally long. Every vector is in the
list of its nearest centre, and also in others that are nearly as near. A query looks
up the centres nearest to it in a graph that links each centre to its neighbours, and
reads the lists whose distance is within a ratio of the nearest one's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.llm.common import written

SAMPLE = 20_000  # vectors that the centres are fitted on
PART = 100  # sampled vectors of a list, at most
LINKS = 16  # neighbours of a centre in the graph
BEAM = 64  # centres that a search keeps
COPIES, COPY_RATIO = 4, 1.1  # lists of a vector, and their distance against the nearest
READ_RATIO = 1.35  # distance of the lists that a query reads, against the nearest
GROUP_ROWS = 20_000
_NUMBERS = "array<double>"


def _usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & good & F.exists(vector, lambda x: x != 0)


@dataclass
class Centres:
    """Centres of the lists with their graph. Vectors get one more component, which makes them equally long."""

    points: np.ndarray
    links: np.ndarray
    length: float

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.length ** 2 - (vectors ** 2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centres that a search of the graph finds for each vector, nearest first, and their distances."""
        n, count = len(vectors), len(self.points)
        width, rows = min(BEAM, count), np.arange(n)[:, None]
        far = lambda at: np.sqrt(np.maximum(0, (vectors ** 2).sum(axis=1)[:, None] + (self.points ** 2).sum(axis=1)[at]
                                            - 2 * np.einsum("nd,nkd->nk", vectors, self.points[at])))
        beam = np.tile(np.linspace(0, count - 1, width).astype(np.int64), (n, 1))
        distance, done = far(beam), np.zeros((n, count), bool)
        while True:
            fresh = np.where(done[rows, beam], np.inf, distance)
            fresh[:, width // 2:] = np.where(width < count, np.inf, fresh[:, width // 2:])
            best = fresh.argmin(axis=1)[:, None]
            if np.isinf(fresh[rows, best]).all():
                break
            centre = beam[rows, best]
            done[rows, centre] = True
            near = self.links[centre[:, 0]]
            both = np.concatenate([beam, near], axis=1)
            known = np.concatenate([distance, np.where((near[:, :, None] == beam[:, None, :]).any(axis=2), np.inf, far(near))], axis=1)
            order = np.argsort(known, axis=1, kind="stable")[:, :width]
            beam, distance = both[rows, order], known[rows, order]
        order = np.argsort(distance, axis=1, kind="stable")
        return beam[rows, order], distance[rows, order]


def _parts(points: np.ndarray) -> Iterator[np.ndarray]:
    """Splits points at the middle of the line between two centres until parts are small."""
    if len(points) <= PART or (points == points[0]).all():
        yield points.mean(axis=0)
        return
    a, b = points[0], points[((points - points[0]) ** 2).sum(axis=1).argmax()]
    for _ in range(8):
        order = np.argsort(points @ (b - a), kind="stable")
        upper = np.zeros(len(points), bool)
        upper[order[len(points) // 2:]] = True
        a, b = points[~upper].mean(axis=0), points[upper].mean(axis=0)
        if (a == b).all():
            break
    yield from _parts(points[~upper])
    yield from _parts(points[upper])


def fit_centres(vectors: DataFrame) -> Centres:
    """Centres for the column ``vector``, fitted on at most ``SAMPLE`` of its different values."""
    length = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toPandas()["vector"]
    centres = Centres(np.zeros((0, 0)), np.zeros((0, 0), np.int64), float(length) ** 0.5)
    if len(sample):
        points = centres.points = np.stack(list(_parts(centres.raised(np.stack(sample)))))
        squares = (points ** 2).sum(axis=1)
        links = [np.argsort(squares - 2 * points @ p, kind="stable")[:LINKS] for p in points]
        centres.links = np.stack(links)
    return centres


def _lists(centres, ratio: float, most: int | None, query: bool):
    @F.pandas_udf("array<int>")
    def lists(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in series:
            found = []
            for at in range(0, len(vectors), 1000):
                some = np.stack(vectors.iloc[at:at + 1000])
                some = np.column_stack([some, np.zeros(len(some))]) if query else centres.value.raised(some)
                near, distance = centres.value.nearest(some)
                kept = distance <= distance[:, :1] * ratio + 1e-9
                found += [n[k][:most] for n, k in zip(near, kept, strict=True)]
            yield pd.Series(found, dtype=object)
    return lists


def _best(count: int):
    """The nearest ``count`` vectors of a group to each of its queries."""
    def best(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        result = []
        if len(queries) and len(vectors):
            ids, matrix = vectors["id"].to_numpy(), np.stack(vectors["vector"])
            for at in range(0, len(queries), 200):
                some = queries.iloc[at:at + 200]
                scores = np.einsum("qd,vd->qv", np.stack(some["vector"]), matrix)
                for query, row in zip(some["query"], scores, strict=True):
                    least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
                    near = np.flatnonzero(row >= least)
                    near = near[np.lexsort((ids[near], -row[near]))][:count]
                    result.append(pd.DataFrame({"query": query, "id": ids[near], "score": row[near]}))
        return pd.concat(result) if result else pd.DataFrame({"query": [], "id": [], "score": []})
    return best


def nearest_neighbours(rows: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query row, itself left out.

    Returns query_id, rank (from 1), the id and score, ties going to smaller ids. Ids
    are whole numbers and should be unique. Rows take no part if their id or vector is
    null, if the vector is zero or holds a null or non-finite component, or if it isn't
    as long as most are.
    """
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(_NUMBERS).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null").where(_usable(F.col("vector")))
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (usual["size"] if usual else 0))
    # of equal vectors, only those with the smallest ids can be among the nearest
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = written(usable.select("id", "vector").withColumn("n", order).where(F.col("n") <= count + 1), "vectors")
    centres = rows.sparkSession.sparkContext.broadcast(fit_centres(kept.where("n = 1").select("vector")))

    different = usable.where("asks").groupBy("vector").agg(F.min("id").alias("query"))
    asked = different.select("query", "vector", F.explode(
        _lists(centres, READ_RATIO, None, True)("vector")).alias("list"))
    held = written(kept.select("id", "vector", F.explode(_lists(centres, COPY_RATIO, COPIES, False)("vector")).alias("list")),
                   "lists")
    parts = held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("parts"))
    held = held.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    every = parts.select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    asked = asked.join(every, "list").select("query", "vector", "list", "part")
    found = (asked.groupBy("list", "part").cogroup(held.groupBy("list", "part"))
             .applyInPandas(_best(count + 1), "query long, id long, score double").distinct())
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = (found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= count + 1)
               .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, count)
    return (usable.where("asks").select(F.col("id").alias("query_id"), "vector").join(different, "vector")
            .join(answers, "query").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col),
                    F.col("hit.score").alias("score")))
