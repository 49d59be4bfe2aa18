"""Likeness of sketches against sets of lines."""

from pyspark.sql import functions as F

from tablewise.llm.fingerprints import fingerprint, likeness


def test_likeness_is_that_of_the_lines(spark):
    long = [f"line {i}" for i in range(400)]
    pairs = [("", ""), ("a", ""), ("a\nb\nb", "b\na"), ("a\nb\nc", "a\nb\nd"), ("x", None),
             ("\n".join(long), "\n".join(long[5:])), ("\n".join(long), "\n".join(long[390:] + ["new"])),
             ("\n".join(long), "\n".join(reversed(long)))]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprint(F.col("a")).alias("fa"), fingerprint(F.col("b")).alias("fb")).collect()
    for r in rows:
        if r.b is None:
            assert r.near is None
            continue
        a, b = set(r.a.split("\n")), set(r.b.split("\n"))
        assert abs(r.near - len(a & b) / len(a | b)) < 1e-12
        assert (r.fa == r.fb) == (a == b)


def test_half_of_a_single_line_is_half_alike(spark):
    sentences = " ".join(f"This is sentence {i}." for i in range(100))
    unbroken = " ".join(str(i * i) for i in range(4000))
    rows = spark.createDataFrame([(sentences,), (unbroken,), ("".join(f"第{i}句。" for i in range(100)),)], "a string")
    half = F.substring("a", F.lit(1), (F.length("a") / 2).cast("int"))
    near = [r.near for r in rows.select(likeness(F.col("a"), half).alias("near")).collect()]
    assert all(0.4 < n < 0.6 for n in near), near


def test_fingerprint_holds_whole_cells(spark):
    text = "\n".join(f"line {i}" for i in range(3000))
    stored = spark.createDataFrame([(text,), ("one",)], "a string").select(fingerprint(F.col("a")).alias("f")).collect()
    cells = [[r.f[at:at + 40] for at in range(0, len(r.f), 40)] for r in stored]
    assert [sum(int(c[:8], 16) for c in row) for row in cells] == [3 * 3000, 3]
    assert len({c[24:] for c in cells[1] if int(c[:8], 16)} - {"0" * 16}) == 1


def test_long_texts_and_an_empty_table(spark):
    left, right = [f"part {i}" for i in range(9000)], [f"part {i}" for i in range(3000, 15_000)]
    rows = spark.createDataFrame([("\n".join(left), "\n".join(right))], "a string, b string")
    near = rows.select(likeness(F.col("a"), F.col("b")).alias("near"))
    assert near.first().near == 6000 / 15_000
    assert near.where("false").count() == 0 and rows.limit(0).select(fingerprint(F.col("a"))).count() == 0
