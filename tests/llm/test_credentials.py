"""Secret scan against Python's own regular expressions. All credentials here are made up for the test."""

import re

import pytest

from tablewise.llm.credentials import BASE_RULES, SERVICE_RULES, Rule, find_secrets, needed_strings

RULES = BASE_RULES + SERVICE_RULES
HEX = "0123456789abcdef" * 2
ODD = [
    None, "", "password=", "token=token = abcdefgh", "Password : 'hunter22' PASSWD=\"x\" api_key=api-key-1 ApiKey:12345",
    f"{HEX}G{HEX[:23]} {HEX[:24]}", "AKIA" + "A1" * 8 + " AKIAAKIA123 xAKIA" + "Z" * 20, "🙂é token=🙂 secret=abc/def== 🙂 " + HEX,
    "paſſword=abcdefgh toKen=abcdefgh", "ghp_" + "a1B2" * 9 + " xoxb-" + "1" * 12 + " AIza" + "x" * 35,
    "-----BEGIN RSA PRIVATE KEY-----\nabc", "eyJab.eyJcd.ef xeyJab.eyJcd.ef", "ftp://joe:pass@example.com/ http://a:b/c@d",
    "token = 'abcdef' " * 5000, HEX * 3000, "word " * 40_000 + "secret: abcdefg",
]


def plain_scan(text):
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern.replace("(?i:", "(?ai:"), text or ""):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_same_as_plain_scan(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    odd = [(-i, text, "x") for i, text in enumerate(ODD, 1)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string")).cache()
    expected = {r.doc_id: plain_scan(r.text) for r in docs.collect()}
    rows = find_secrets(docs).collect()
    assert len(rows) == len(expected)
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in rows} == expected
    kinds = {kind for spans in expected.values() for kind, *_ in spans}
    assert kinds == {rule.kind for rule in RULES}


def test_trigrams_leave_out_no_match():
    for rule in RULES:
        for text in filter(None, ODD):
            for match in re.finditer(rule.pattern.replace("(?i:", "(?ai:"), text):
                assert all(any(s in match[0].lower() for s in strings) for strings in needed_strings(rule.pattern))


@pytest.mark.parametrize("pattern, strings", [
    ("AKIA[A-Z]+", [{"akia"}]), ("[0-9a-f]+", []), ("(?i:api_?key)x*", [{"api_key", "apikey"}]),
    ("(abc|abcd)[a-z]+(xy|xyz1)", [{"abc"}]), ("a[bc]d.(ef)?", [{"abd", "acd"}]), ("(one.*two)+three", [{"three"}]),
    ("(one.*two)three", [{"one"}, {"twothree"}]), ("(?<!x)key", [{"key"}]), ("ab{3}c", []),
])
def test_strings_that_a_pattern_needs(pattern, strings):
    assert needed_strings(pattern) == strings


def test_repeated_rows_null_ids_and_own_rules(spark):
    docs = spark.createDataFrame([(None, "key-12", 1, "a"), (None, "no", 1, "a"), (5, "key-7 key-89", 2, "b"),
                                  (5, "key-7 key-89", 2, "b")], "name int, body string, key int, kinds string")
    found = find_secrets(docs, [Rule("number", "key-([0-9]+)", 1, 2)], "name", "body").collect()
    assert sorted((r.name or 0, [tuple(s) for s in r.secrets]) for r in found) == [
        (0, []), (0, [("number", 0, 6)]), (5, [("number", 6, 12)]), (5, [("number", 6, 12)])]


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
