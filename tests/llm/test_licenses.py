"""License phrases against a plain word-by-word search."""

import re

from tablewise.llm.licenses import PHRASES, scan_licenses


def plain_search(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts = [(i, label) for phrase, label in PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in starts]
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in starts})))


def test_same_as_plain_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = [(-1, None), (-2, ""), (-3, "  ..  "), (-4, "MIT License"), (-5, "mit mit license cc by cc by-nc"),
           (-6, "Apache-License, apache\nLICENSE é"), (None, "cc by"), (-7, "word " * 50_000 + "apache license"),
           (-8, "gnu general public gnu general public license")]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "'x' AS lang"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_notice_with_words_left_out(spark):
    notice = ("permission is hereby granted free of charge to anyone obtaining a copy of this software and "
              "associated documentation files")
    docs = spark.createDataFrame([(1, notice), (2, "permission is granted to copy")], "id long, body string")
    found = {r.id: r.labels for r in scan_licenses(docs, "id", "body").collect()}
    assert found == {1: "mit", 2: ""}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
