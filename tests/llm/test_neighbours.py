"""Nearest neighbours against a search through all vectors."""

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm.neighbours import nearest_neighbours


def by_all_vectors(rows, count):
    rows = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v
            and np.isfinite(np.array(v, float)).all() and np.any(v)]
    ids, matrix = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = np.einsum("vd,d->v", matrix, v)
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:count]
            out[i] = [(int(ids[k]), scores[k]) for k in order]
    return out


def check(df, rows, least_recall, count=20):
    truth, found = by_all_vectors(rows, count), {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert set(found) == {q for q, near in truth.items() if near}
    hits = total = 0
    for q, near in truth.items():
        assert len(found.get(q, [])) == len(near)
        hits += len({i for i, _ in near} & {i for i, _ in found.get(q, [])})
        total += len(near)
    assert hits >= least_recall * total
    return hits / max(1, total)


def test_recall(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    check(nearest_neighbours(table, F.col("vec_id") % 20 == 0), rows, 0.95)


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(50)]
    rows += [(100 + i, [1.0, 2.0, 0.5, 0.0]) for i in range(200)]  # equal ones: ties go to smaller ids
    rows += [(400, None), (401, [0.0] * 4), (402, [1.0, None, 0.0, 0.0]), (420, [float("nan")] + [1.0] * 3),
             (None, [1.0] * 4), (440, [float("inf")] + [1.0] * 3), (460, [30.0] * 4)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    check(nearest_neighbours(docs, F.col("vec_id") % 20 == 0), rows, 1.0)
    assert nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(docs.where("vec_id = 0"), F.lit(True)).count() == 0
