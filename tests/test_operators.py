"""Relational operators on small tables built here, with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewise.operators.aggregates import (
    count_by,
    distinct_with_copies,
    null_profile,
    percent_of_sums,
    ratio_of_sums,
)
from tablewise.operators.ordering import numbered, top_k, top_k_per_group, value_counts
from tablewise.operators.relational import drop_incomplete, normalize_names


def test_null_profile_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, "x"), (None, None, "y"), (3, 4.0, "n/a")],
                               "a int, b double, c string")
    got = {r[0]: r[1] for r in null_profile(df).collect()}
    assert got == {"a": 1, "b": 2}


def test_null_profile_of_a_table_without_nulls_is_empty_and_typed(spark):
    df = spark.createDataFrame([(1, "x")], "a int, c string")
    profile = null_profile(df)
    assert profile.count() == 0
    assert profile.dtypes == [("Column_With_Null_Value", "string"), ("Null_Values_Count", "bigint")]


def test_three_null_rules_give_three_answers(spark):
    # Cases and population (10, 100), (NULL, 300), (5, NULL) in one group.
    df = spark.createDataFrame([("g", 10.0, 100.0), ("g", None, 300.0), ("g", 5.0, None)],
                               "k string, cases double, pop double")
    known_cases = ratio_of_sums(df.where("cases IS NOT NULL"), ["k"], "cases", "pop").first()
    assert (known_cases[1], known_cases[2], known_cases[3]) == (15.0, 100.0, 0.15)
    both = ratio_of_sums(df.where("cases IS NOT NULL AND pop IS NOT NULL"), ["k"], "cases", "pop").first()
    assert both[3] == 0.1
    every = percent_of_sums(df, ["k"], "cases", "pop", ("c", "p", "pct")).first()
    assert (every["c"], every["p"], every["pct"]) == (15.0, 400.0, 3.8)


def test_ratio_of_sums_with_zero_population_is_null(spark):
    df = spark.createDataFrame([("g", 3.0, 0.0), ("g", 1.0, 0.0)], "k string, a double, b double")
    assert ratio_of_sums(df, ["k"], "a", "b").first()["percentage"] is None


def test_distinct_with_copies_treats_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", 1), ("A", 1)], "s string, n int")
    got = {(r[0], r[1]): r[2] for r in distinct_with_copies(df).collect()}
    assert got == {("a", None): 2, ("a", 1): 1, ("A", 1): 1}


def test_count_by_keeps_null_key_group(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",)], "k string")
    assert {r[0]: r[1] for r in count_by(df, ["k"]).collect()} == {None: 2, "x": 1}


def test_top_k_and_numbering(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id int, v double")
    best = numbered(top_k(df, [F.col("v").desc(), F.col("id")], 3), [F.col("v").desc(), F.col("id")])
    assert [(r["id"], r["rank"]) for r in best.collect()] == [(6, 1), (13, 2), (20, 3)]


def test_top_k_per_group_with_a_hot_group(spark):
    # One group holds most rows; every group still gets at most k rows ranked 1..k.
    rows = [("hot", i % 50) for i in range(5000)] + [("cold", 9), ("cold", 3)]
    df = spark.createDataFrame(rows, "g string, co2 int").repartition(8)
    got = top_k_per_group(df, ["g"], [F.col("co2")], 3).collect()
    hot = sorted((r["rank"], r["co2"]) for r in got if r["g"] == "hot")
    assert hot == [(1, 0), (2, 0), (3, 0)]
    assert sorted((r["rank"], r["co2"]) for r in got if r["g"] == "cold") == [(1, 3), (2, 9)]


def test_value_counts_least_frequent_first(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 1.0, 1.0, 2.0, 2.0, 3.0]], "v double")
    got = value_counts(df, "v", 2, descending=False).collect()
    assert [(r["v"], r["count"]) for r in got] == [(3.0, 1), (2.0, 2)]


def test_drop_incomplete_and_normalize_names(spark):
    df = spark.createDataFrame([(1, 2.0), (None, 1.0), (2, float("nan"))], "`a b` int, c double")
    out = normalize_names(drop_incomplete(df))
    assert out.columns == ["a_b", "c"]
    assert out.count() == 1


def test_sums_and_extremes_by_group(spark):
    from tablewise.operators.aggregates import (
        count_rows, max_by_group, min_by_group, sum_by, sums_by, total)
    df = spark.createDataFrame([("a", 1, 2.0), ("a", None, 3.0), ("b", 5, None)], "k string, n int, x double")
    assert count_rows(df).first()[0] == 3
    assert total(df, "n").first()[0] == 6
    assert total(df.where("k = 'zz'"), "n").first()[0] is None
    assert {r[0]: r[1] for r in sum_by(df, ["k"], "n").collect()} == {"a": 1, "b": 5}
    got = {r["k"]: (r["N"], r["X"]) for r in sums_by(df, ["k"], {"N": "n", "X": "x"}).collect()}
    assert got == {"a": (1, 5.0), "b": (5, None)}
    assert {r[0]: r[1] for r in max_by_group(df, ["k"], "x", "m").collect()} == {"a": 3.0, "b": None}
    assert {r[0]: r[1] for r in min_by_group(df, ["k"], "n", "m").collect()} == {"a": 1, "b": 5}


def test_sorts_and_limits(spark):
    from tablewise.operators.ordering import first_n, sort_multi, sort_rows
    df = spark.createDataFrame([(3, "b"), (None, "a"), (1, "c"), (1, "a")], "n int, s string")
    assert [r[0] for r in sort_rows(df, "n").collect()] == [None, 1, 1, 3]
    assert [r[0] for r in sort_rows(df, "n", descending=True).collect()] == [3, 1, 1, None]
    assert [tuple(r) for r in sort_multi(df, ["n", "s"]).collect()] == [
        (None, "a"), (1, "a"), (1, "c"), (3, "b")]
    assert first_n(df, 2).count() == 2
