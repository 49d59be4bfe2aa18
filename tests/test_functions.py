"""Scalar functions on edge rows built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tablewise.functions import (
    encode_json,
    genre_is,
    json_fields,
    json_has_keys,
    json_object,
    lenient_int,
    percent_of,
    plain_number,
    ratio_of,
)


def test_plain_number_reads_only_plain_decimals(spark):
    texts = ["12", " 12 ", "1,234", "", "1e5", "NaN", "2020.0", "-3", ".5", "12.34M", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(plain_number("t")).collect()]
    assert got == [12.0, 12.0, None, None, None, None, 2020.0, -3.0, 0.5, None, None, None]


def test_lenient_int_truncates_and_nulls_bad_text(spark):
    df = spark.createDataFrame([("2020.0",), ("12.7",), ("1,234",), (" 12 ",)], "t string")
    assert [r[0] for r in df.select(lenient_int("t")).collect()] == [2020, 12, None, 12]


def test_json_fields_missing_broken_and_empty(spark):
    # Payloads invented for the test: a good one, a cut-off one, an array, plain text,
    # one missing a field, one with an empty field and an extra key.
    payloads = [
        '{"country": "A", "year": "2009"}',
        '{"country": "A", "yea',
        '[{"country": "A", "year": "2009"}]',
        "heartbeat",
        '{"year": "2009"}',
        '{"country": "", "year": "2009", "source": "relay"}',
        '{"country": "\\u00c9x", "year": "1"}',
        '{"country": "B", "year": "3"} trailing',
        ' {"country": "C", "year": "4"}\n',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = df.select(*json_fields("p", ["country", "year"])).collect()
    assert [tuple(r) for r in got] == [
        ("A", "2009"), (None, None), (None, None), (None, None), (None, "2009"), ("", "2009"),
        ("Éx", "1"), (None, None), ("C", "4")]


def test_json_has_keys_ignores_extra_keys_and_empty_values(spark):
    payloads = ['{"a": "", "b": "x", "c": "1"}', '{"a": "1"}', '[{"a": "1", "b": "2"}]', "x", None,
                '{"a": "1", "b": "2"} x']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    assert [r[0] for r in df.select(json_has_keys("p", ["a", "b"])).collect()] == [
        True, False, False, False, False, False]


def test_encode_json_writes_strings_and_empty_for_null(spark):
    df = spark.createDataFrame([("A ", 2009, None, 12)], "country string, year int, sex string, n bigint")
    text = df.select(encode_json(["country", "year", "sex", "n"])).first()[0]
    assert json.loads(text) == {"country": "A ", "year": "2009", "sex": "", "n": "12"}


def test_genre_is_matches_whole_list_after_trailing_spaces(spark):
    genres = ["Drama" + " " * 12, "Drama; Romance" + " " * 12, "Drama", " Drama", "drama", None]
    df = spark.createDataFrame([(g,) for g in genres], "g string")
    assert [r[0] for r in df.select(genre_is("g", "Drama")).collect()] == [
        True, False, True, False, False, False]


def test_ratios_are_null_for_zero_or_null_divisors(spark):
    df = spark.createDataFrame([(1.0, 0.0), (15.0, 400.0), (1.0, None), (1.0, 8.0)], "a double, b double")
    got = df.select(ratio_of("a", "b"), percent_of("a", "b", 1)).collect()
    assert [tuple(r) for r in got] == [(None, None), (0.0375, 3.8), (None, None), (0.125, 12.5)]


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.0, 8.0), (-1.0, 8.0), (1.005, 100.0)], "a double, b double")
    assert [r[0] for r in df.select(percent_of("a", "b", 1)).collect()] == [12.5, -12.5, 1.0]
    assert df.select(F.round(F.lit(1.005), 2)).first()[0] == 1.01


def is_strict_object(text):
    def refuse(constant):
        raise ValueError(constant)
    try:
        return isinstance(json.loads(text, parse_constant=refuse), dict)
    except ValueError:
        return False


def test_only_one_complete_json_object_is_accepted(spark):
    good = '{"a": "1", "b": "x"}'
    texts = [good, f" \n{good}\t", good + good, f"{good} x {good}", f"{good}],[{good}", f"{good}, {good}", "{'a': '1'}",
             '{"a": NaN, "b": ""}', '{"a": "x\ty", "b": ""}', '{"a": "1", "b": "x"', "[" + good + "]", "{}", "", "heartbeat",
             '{"a": "}],[{", "b": "}]"}', '{"a": [{"c": "d"}], "b": ""}', f'{good}],[{{"item":{good}', '{"a": "1",}',
             f'{good},"item":{good}', '{"a": null, "b": "\\u00e9"}', "{a: 1}", '{"a" "1"}']
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(
        "p", json_object("p", ["a", "b"]).isNotNull().alias("accepted"), json_has_keys("p", ["a", "b"]).alias("has"))
    for r in rows.collect():
        assert r.accepted == is_strict_object(r.p), r.p
        assert r.has == (is_strict_object(r.p) and {"a", "b"} <= set(json.loads(r.p))), r.p
