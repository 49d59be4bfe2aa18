"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm import (
    alignment,
    credentials,
    divergence,
    licenses,
    mixing,
    near_copies,
    neighbours,
    packing,
    quality,
    substrings,
    urls,
    warc,
)
from tablewise.llm.common import table, written
from tablewise.session import new_run_dir

#: Least score of a text that counts as good.
GOOD_SCORE = 0.3
#: Makes large sources smaller in the mix, while languages and topics keep their shares.
SOURCE_POWER = {"source": 0.7}
#: Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A file from a folder of vocabularies (``TOKENIZER_DIR`` unless given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer for packing, from a folder of vocabularies (``TOKENIZER_DIR`` unless given)."""
    return vocabulary("word_bpe_49k.json", folder).decode()


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with their topic, words and the probability with which each is drawn."""
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+"))
    return mixing.mix(docs.withColumn("topic", mixing.word_topic(F.coalesce("text", F.lit("")))),
                      ["source", "lang", "topic"], F.when(F.trim("text") != "", words).otherwise(0), power=SOURCE_POWER)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a classifier that never sees the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality.score_quality(table(spark, sf_dir, "documents").select("doc_id", "text"),
                                   table(spark, sf_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return substrings.remove_repeated_strings(table(spark, sf_dir, "documents")).drop("kept_text")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from web archives: its payload, and the page that it repeats."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, sf_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    revisit = F.col("type") == "revisit"
    return records.select(
        warc.record_number(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("size").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"), warc.record_number(F.col("refers_to")).alias("refers_to"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_copies.near_copy_classes(table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return urls.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document is drawn for a mix in which large sources weigh less."""
    return mixed(table(spark, sf_dir, "documents")).drop("text", "n_chars")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of the tokenised documents in a sequence of 4096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_definition())


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document, and how common their links are."""
    aligned = alignment.align_tokens(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json").decode(),
                                     vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.count_links(written(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-groups"))
    return counted.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links",
                          "n_best", "count_sum", "groups_sha256")


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the words of each source differ from its language and from the other sources."""
    return divergence.audit_sources(table(spark, sf_dir, "documents"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: how many of the base kinds, and where all of them are."""
    base = [rule.kind for rule in credentials.BASE_RULES]
    secrets = F.col("secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return credentials.find_secrets(table(spark, sf_dir, "documents")).select(
        "doc_id", *map(number, base),
        F.sha2(listed(F.filter(secrets, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(secrets).alias("spans"))
