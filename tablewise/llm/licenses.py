"""License scan by diagonal voting, in DataFrame functions only.

Every pair of neighbouring words of a text is hashed and joined to the word pairs of
the license templates. A match of text position p with template position t votes for
the diagonal p - t, the place where the template would start. A diagonal that holds
every pair of a template is an exact occurrence. Neighbouring diagonals are merged,
so that wording with a few words added or left out still counts, and a merged span
is verified by the share of the template's pairs that it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.llm.common import text_or_empty

#: Phrases whose exact occurrences are counted, with their labels.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
#: Wording of common license notices (at most 64 word pairs each), with their labels.
NOTICES = [
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license as published by the free software foundation", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license", "mpl"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("all rights reserved", "all-rights-reserved"),
]
NEIGHBOURS = 2
LEAST_SHARE = 0.7
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NO_TEMPLATE = -1


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), SEPARATORS), "")


def _pairs(words: Column) -> Column:
    """Hash of each word with its follower, first a mark that every text has once."""
    pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
    return F.concat(F.array(F.xxhash64(F.lit(_NO_TEMPLATE))),
                    F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of each template: its hash, the template and the position in it."""
    texts = [(i, text, label, i < len(PHRASES)) for i, (text, label) in enumerate(PHRASES + NOTICES)]
    rows = spark.createDataFrame(texts, "template int, words string, label string, phrase boolean")
    pairs = (rows.withColumn("words", F.split("words", " "))
             .select("template", "label", "phrase", (F.size("words") - 1).alias("pairs"),
                     F.posexplode(_pairs(F.col("words"))).alias("place", "pair")).where("place > 0"))
    mark = spark.range(1).select(
        F.lit(_NO_TEMPLATE).alias("template"), F.lit(None).cast("string").alias("label"),
        F.lit(False).alias("phrase"), F.lit(0).alias("pairs"), F.lit(0).alias("place"),
        F.xxhash64(F.lit(_NO_TEMPLATE)).alias("pair"))
    return pairs.unionByName(mark)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts license phrases and names the licenses of each text.

    Returns id, n_words, n_base (places where a phrase of ``PHRASES`` stands word for
    word), first_word and last_word (smallest and largest start, words from 0, null
    without any), base_labels, labels (those of the notices too; both distinct, sorted
    and comma-joined, empty if none) and score (largest share of a template found).
    A null text counts as empty. Rows that repeat both id and text give one row.
    """
    words = (docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
             .select("id", F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("words")))
    pairs = words.select("id", "version", F.size("words").alias("n_words"),
                         F.posexplode(_pairs(F.col("words"))).alias("position", "pair"))
    document = ["id", "version", "n_words"]
    template = ["template", "label", "phrase", "pairs"]
    # the templates are a fixed list of a few hundred pairs
    diagonals = (pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair")
                 .groupBy(*document, *template, (F.col("position") - F.col("place")).alias("start"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("held")))
    near = (Window.partitionBy(*document, *template).orderBy("start")
            .rangeBetween(-NEIGHBOURS, NEIGHBOURS))
    spans = (diagonals.withColumn("merged", F.bit_or("held").over(near))
             .withColumn("share", F.when(F.col("template") == _NO_TEMPLATE, 0.0)
                         .otherwise(F.bit_count("merged") / F.col("pairs")))
             .withColumn("exact", F.col("phrase") & (F.bit_count("held") == F.col("pairs"))))
    exact = F.col("exact")
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    return spans.groupBy(*document).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(exact | (~F.col("phrase") & (F.col("share") >= LEAST_SHARE))).alias("labels"),
        F.max("share").alias("score"),
    ).select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word",
             "last_word", "base_labels", "labels", "score")
