"""The stages one after another, on the table and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from tablewise.llm.near_copies import first_of_each_class

#: Columns that the operators have too; documents with such columns keep their values.
OTHERS = ("key", "score", "probability", "drawn", "tokens", "topic", "block", "rank", "n_bytes", "n_removed", "n_spans",
          "kept_sha256", "kept_text", "root", "band")


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame(  # made up for the test
        [(None, None, None, None, None), (9001, "", "en", "src0", 0), (9002, "a", None, None, 1), (9002, "a", None, None, 1)],
        docs.schema)
    docs = docs.unionByName(odd).withColumns({c: F.lit(c) for c in OTHERS})
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001).persist()
        assert after.columns == docs.columns, name
        assert after.select(*OTHERS).distinct().collect() == [OTHERS], name
        assert 0 < after.count() <= kept.count(), name
        kept = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert pieces.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_one_row_of_each_class(spark):
    rows = [(3, "a b c d e f"), (2, "A b c, d e f"), (2, "A b c, d e f"), (None, "other"), (None, "other"), (5, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, first_of_each_class(docs).collect()), key=repr)
    assert got == [(2, "A b c, d e f"), (4, ""), (None, "other")]
