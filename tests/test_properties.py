"""Property checks on generated inputs: each example is a whole batch in one DataFrame."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewise.functions import PLAIN_DECIMAL, encode_json, json_object, plain_number
from tablewise.operators.learning import silhouette, two_means

FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

number_texts = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{1,6}([.][0-9]{0,3})? *\Z"),
    st.from_regex(r"\A[0-9]{1,3}(,[0-9]{3})+\Z"),
    st.sampled_from(["", " ", "n/a", "12.34M", "1e5", "NaN", "Infinity", ".", "-", "+.5"]),
    st.text(alphabet="0123456789.,+- eE", max_size=8),
)


def _python_number(text: str):
    bare = text.strip(" ")
    return float(bare) if re.match(PLAIN_DECIMAL, bare) else None


@FAST
@given(st.lists(number_texts, min_size=1, max_size=40))
def test_plain_number_agrees_with_a_python_reading(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(plain_number("t")).collect()]
    assert got == [_python_number(t) for t in texts]


@FAST
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=2, max_size=60))
def test_two_means_is_a_fixed_point(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    clusters = two_means(df, "x")
    if len(set(values)) < 2:
        assert len(clusters.centers) == 1
        return
    c0, c1 = clusters.centers
    assert c0 < c1
    low = [v for v in values if v <= clusters.threshold]
    high = [v for v in values if v > clusters.threshold]
    assert (len(low), len(high)) == clusters.sizes
    assert abs(sum(low) / len(low) - c0) <= 1e-9 * max(1.0, abs(c0))
    assert abs(sum(high) / len(high) - c1) <= 1e-9 * max(1.0, abs(c1))
    assert all(abs(v - c0) <= abs(v - c1) for v in low)
    assert all(abs(v - c1) <= abs(v - c0) for v in high)
    marked = df.withColumn("cluster", clusters.assign(F.col("x")))
    score = silhouette(marked, "x", "cluster", clusters).first()[0]
    assert -1.0 - 1e-12 <= score <= 1.0 + 1e-12


row_values = st.tuples(
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.integers(min_value=1979, max_value=2016)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=10 ** 9)))


@FAST
@given(st.lists(row_values, min_size=1, max_size=30))
def test_json_messages_parse_back_to_their_text_values(spark, rows):
    df = spark.createDataFrame(rows, "country string, year int, n bigint")
    messages = df.select(encode_json(["country", "year", "n"]).alias("value"))
    parsed = messages.select(json_object("value", ["country", "year", "n"]).alias("o"), "value")
    for row in parsed.collect():
        assert json.loads(row["value"]) == {
            "country": row["o"]["country"], "year": row["o"]["year"], "n": row["o"]["n"]}
    expected = sorted(("" if c is None else c, "" if y is None else str(y), "" if n is None else str(n))
                      for c, y, n in rows)
    got = sorted((r["o"]["country"], r["o"]["year"], r["o"]["n"]) for r in parsed.collect())
    assert got == expected
