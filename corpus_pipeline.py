"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. ``run`` writes every stage's
result as Parquet to the shared folder and reads it back, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import near_copies, packing, quality, queries, substrings
from tablewise.llm.common import table, text_or_empty, with_others_aside, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(text_or_empty(), model, spark) >= queries.GOOD_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_copies.first_of_each_class(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold."""
    def shortened(rows: DataFrame) -> DataFrame:
        others = tuple(c for c in rows.columns if c not in ("doc_id", "text"))
        return substrings.remove_repeated_strings(rows, keep=others).withColumnRenamed("kept_text", "text")
    left = with_others_aside(docs, ("doc_id", "text"), shortened)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that large sources weigh less, with languages and topics as before."""
    return with_others_aside(docs, ("doc_id", "text", "source", "lang"), lambda rows: queries.mixed(rows).where("drawn"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in a training sequence."""
    return packing.pack_documents(docs, queries.tokenizer_definition())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
