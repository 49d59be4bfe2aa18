"""The quality classifier on labelled texts that it has not seen."""

from pyspark.sql import functions as F

from tablewise.llm.quality import fit_quality, quality_score, score_quality
from tablewise.llm.common import text_or_empty


def test_accuracy_on_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    unseen = F.col("doc_id") % 4 == 0
    scored = score_quality(docs, labels.where(~unseen))
    assert scored.columns == [*docs.columns, "score"]
    rows = scored.join(labels, "doc_id").where(unseen).select("score", "quality").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in rows)
    assert right >= 0.93 * len(rows)


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 300_000), (None, "a b"), (5, "a b"), (5, "a b")],
                                 "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = fit_quality(docs, none)
    scores = docs.select(quality_score(text_or_empty(), model, spark).alias("s")).collect()
    assert [r.s for r in scores] == [0.5] * 6
    some = spark.createDataFrame([(1, 0), (5, 1), (5, 1)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, some).collect())
    assert score_quality(docs.limit(0), some).count() == 0
