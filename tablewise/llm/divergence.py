"""Which words set a source apart from the rest of its language, and how far sources are from each other.

Words are counted once by language and source; everything after that works on these
counts. How much a word stands out depends only on its count in the group and its count
in the language, so words are ranked by such cells: the value of a cell is worked out once,
cells of equal value are merged, and the number of words in the cells before gives the
rank at which a value begins. Only the cells that reach the wanted ranks are opened to
name their words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.llm.common import text_or_empty, written

LEAST_TEXTS = 3  # texts of a language that a word must occur in
TOP = 200  # ranks of words given for each group
SCALE = 1_000_000_000  # shares are whole numbers of this part
HELD_COUNTS = 400_000  # counts that a task holds before it passes them on
BUCKET_COUNTS = 400_000  # counts in a bucket of words
BLOCK_CELLS = 1 << 20
#: Bytes of letters (A-Z as a-z) and of characters beyond ASCII; every other byte parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def word_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Occurrences (``number``) and texts of each word by language and source.

    Words are runs of letters and non-ASCII characters, A-Z in lower case. Nulls count as
    ''. Every language and source also has a row for the word '' with zeros, so that one
    without words is seen too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, texts = defaultdict(lambda: Counter({b"": 0})), defaultdict(Counter)

        def found() -> pa.RecordBatch:
            rows = [(*group, word, n, texts[group][word]) for group, words in numbers.items() for word, n in words.items()]
            lang, source, word, number, holding = zip(*rows, strict=True)
            return pa.record_batch([pa.array(lang, pa.string()), pa.array(source, pa.string()),
                                    pa.array(word, pa.binary()).cast(pa.string()), pa.array(number, pa.int64()),
                                    pa.array(holding, pa.int64())], ["lang", "source", "word", "number", "texts"])
        for batch in batches:
            for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text")), strict=True):
                words = text.translate(_WORD_BYTES).split()
                numbers[lang, source].update(words)
                texts[lang, source].update(set(words))
                if len(numbers[lang, source]) > HELD_COUNTS // 8 and sum(map(len, numbers.values())) > HELD_COUNTS:
                    yield found()
                    numbers.clear()
                    texts.clear()
        if numbers:
            yield found()

    rows = docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"),
                       text_or_empty(text_col).cast("binary").alias("text"))
    return (rows.mapInArrow(count, "lang string, source string, word string, number long, texts long")
            .groupBy("lang", "source", "word").agg(F.sum("number").alias("number"), F.sum("texts").alias("texts")))


def _share(number: Column | str, total: str, words: str) -> Column:
    """1 + floor(SCALE * (number + 1) / (total + words)), exact for any counts."""
    whole = (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")
    return F.call_function("div", (whole + 1) * F.lit(SCALE).cast("decimal(10,0)"),
                           (F.col(total) + F.col(words)).cast("decimal(19,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two sources of a language, how far they are apart over all kept words.

    Words are dealt to buckets that hold all their sources. A task sets up the shares of
    some words in all sources as a matrix and compares its columns, so no row is made for a
    word and two sources.
    """
    buckets = 1 + kept.count() // BUCKET_COUNTS
    shares = kept.select("lang", F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"), "source", "word", "share")
    every = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    sources = groups.select(F.col("lang").alias("_lang"), F.explode(every).alias("_bucket"), "source",
                            _share(F.lit(0), "total", "words").alias("share"))

    def compare(words: pa.Table, sources: pa.Table) -> pa.Table:
        names = {name: i for i, name in enumerate(sources["source"].to_pylist())}
        unseen, sums = sources["share"].to_numpy(), np.zeros((len(names), len(names)), np.int64)
        column = np.array([names[name] for name in words["source"].to_pylist()], np.int64)
        row = words["word"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(row, kind="stable")
        row, column, share = row[order], column[order], words["share"].to_numpy()[order]
        step = max(1, BLOCK_CELLS // len(names))
        for first in range(0, row[-1] + 1 if len(row) else 0, step):
            start, end = np.searchsorted(row, [first, first + step])
            matrix = np.tile(unseen, (row[end - 1] - first + 1, 1))
            matrix[row[start:end] - first, column[start:end]] = share[start:end]
            for i in range(len(names)):
                sums[i] += ((matrix[:, i:i + 1] - matrix) ** 2 // matrix).sum(0)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        name, lang = np.array(list(names), object), sources["_lang"][0]
        return pa.table({"lang": pa.array([lang.as_py()] * len(one), pa.string()), "source": pa.array(name[one], pa.string()),
                         "item": pa.array(name[other], pa.string()), "value": sums[one, other]})

    sums = (shares.groupBy("lang", "bucket").cogroup(sources.groupBy("_lang", "_bucket"))
            .applyInArrow(compare, "lang string, source string, item string, value long"))
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _standing_out(kept: DataFrame) -> DataFrame:
    """The words of each group that are more common there than in the language, to rank ``TOP``."""
    cell, group = ["lang", "source", "share", "lang_share"], ["lang", "source"]
    cells = (kept.where("number > 0 and share > lang_share").groupBy(*cell).agg(F.count("*").alias("words"))
             .withColumn("value", _apart(F.col("share"), F.col("lang_share"))))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    before = F.coalesce(F.sum("words").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = (cells.groupBy(*group, "value").agg(F.sum("words").alias("words"))
              .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= TOP)
              .withColumn("before", before).where(F.col("before") < TOP).select(*group, "value", "before"))
    opened = kept.where("number > 0").join(cells.join(values, [*group, "value"]).drop("words"), cell)
    equal = Window.partitionBy(*group, "value").orderBy("word")
    return (opened.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= TOP)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= TOP)
            .select(*group, F.col("word").alias("item"), "value", "rank"))


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compares the word use of each source with its language and with the other sources.

    Words in at least ``LEAST_TEXTS`` texts of a language are kept. A group (a language and
    source, or a whole language) gives a word with n of its N kept occurrences the share
    p = 1 + floor(SCALE * (n + 1) / (N + number of kept words)). Two shares p and q are
    floor((p - q)^2 / q) apart. Rows of part ``pair`` sum this over all words for every other
    source of the language, as q; rows of part ``term`` give it for the words that are more
    common in the group than in the language, to rank ``TOP``. Ranks fall with the value;
    equal values are in the order of their UTF-8 bytes. Null texts, languages and sources
    count as ''. An empty table gives no rows; other columns don't matter.
    """
    counts = written(word_counts(docs, text_col, lang_col, source_col), "word-counts")
    same_word = Window.partitionBy("lang", "word")  # as many rows as the language has sources
    kept = (counts.where("word <> ''").withColumn("lang_number", F.sum("number").over(same_word))
            .withColumn("lang_texts", F.sum("texts").over(same_word)).where(F.col("lang_texts") >= LEAST_TEXTS))
    totals = kept.groupBy("lang", "source").agg(F.sum("number").alias("total"))
    langs = (kept.groupBy("lang", "word").agg(F.sum("number").alias("number"))
             .groupBy("lang").agg(F.sum("number").alias("lang_total"), F.count("*").alias("words")))
    groups = (counts.where("word = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "words"]))
    # a language without kept words has no shares; any divisor does, as nothing is summed
    groups = written(groups.withColumn("words", F.greatest("words", F.lit(1))), "word-totals")
    shares = written(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "word", "number", _share("number", "total", "words").alias("share"),
        _share("lang_number", "lang_total", "words").alias("lang_share")), "word-shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(shares, groups).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(_standing_out(shares).withColumn("part", F.lit("term")).select(*columns)))
