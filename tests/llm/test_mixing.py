"""Token shares after raking and drawing."""

import numpy as np
from pyspark.sql import functions as F

from tablewise.llm.mixing import mix, raked


def test_raking_meets_all_targets():
    rng = np.random.default_rng(4)
    sums = rng.random(60) + 0.1
    groups = [np.arange(60) % 3, np.arange(60) // 3 % 4, np.arange(60) // 12]
    targets = [np.array([1, 2, 7.0]), np.ones(4), np.array([5, 1, 1, 1, 2.0])]
    fitted = raked(sums, groups, targets)
    for group, target in zip(groups, targets, strict=True):
        assert np.allclose(np.bincount(group, fitted), target / target.sum(), atol=1e-6)


def test_drawn_tokens_have_the_target_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").alias("source"),
        F.when(F.col("id") % 7 < 5, "en").otherwise("de").alias("lang"), (F.col("id") % 5).alias("n"))
    wanted = {"source": {"a": 0.3, "b": 0.5, None: 0.2}, "lang": {"en": 0.5, "de": 0.5}}
    drawn = mix(docs, ["source", "lang"], F.col("n"), wanted)
    assert drawn.count() == 40_000
    assert drawn.where("tokens = 0 AND NOT drawn").count() == 0
    total = drawn.where("drawn").agg(F.sum("tokens")).first()[0]
    for column, shares in wanted.items():
        for r in drawn.where("drawn").groupBy(column).agg(F.sum("tokens").alias("n")).collect():
            assert abs(r.n / total - shares[r[column]]) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 3), (1, None, None, 3), (2, "a", "en", None), (None, "a", "en", 5)],
                                 "doc_id long, source string, lang string, n int")
    rows = mix(docs, ["source", "lang"], F.coalesce("n", F.lit(0))).collect()
    assert len(rows) == 4 and all(r.drawn for r in rows)
    assert mix(docs.limit(0), ["source"], F.lit(1)).count() == 0
    assert not any(r.drawn for r in mix(docs.where("n > 0"), ["source"], F.col("n"), {"source": {"b": 1.0}}).collect())
