"""Near-duplicate texts by BagMinHash signatures of their five-word runs.

A text is a multiset of runs, each with its count as weight. Every run has Poisson
processes of random points, one for each doubling of the weight, and a point counts
if its height is within the run's weight. The first point in each of the signature's
positions is the same in two texts with the probability of their weighted Jaccard
similarity. Points are drawn in order of time, and only until all positions are taken.
Texts that agree in a band of positions are candidates, which are verified by the
overlap of their multisets. In every bucket all texts are compared with one of them;
texts that share a bucket with others than their own near copies are compared again
in buckets of several bands, which only closer texts have in common. Texts that still
share a bucket with other classes are then compared with all that have one of their
rarest runs; no similar pair of them is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tablewise.llm.common import text_or_empty, written
from tablewise.llm.components import components
from tablewise.llm.shingles import batches, mixed, shingles
from tablewise.llm.urls import listed

SIMILARITY = 0.8
BANDS = 24
BAND_SIZE = 4
POSITIONS = BANDS * BAND_SIZE
DEPTHS = (2, 3, 4)  # neighbouring bands that make up the closer buckets
SIZE_STEP = 1.01  # ratio of neighbouring size levels
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _waits(state: np.ndarray) -> np.ndarray:
    """Exponential waiting times from hashes."""
    return -np.log(((mixed(state) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)


def signatures(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Time of the first point in each position of each text, and whether the text has any run."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    heads = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)])
    weight = np.diff(np.append(heads, len(hashes)))
    total = np.bincount(owner, minlength=texts)
    limit = POSITIONS * (np.log(POSITIONS) + 3) / np.maximum(total, 1)

    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1  # heights 0-1, 1-2, 2-4, 4-8 and so on
    run = np.repeat(heads, levels)
    level = np.arange(len(run)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    height, room, owner = np.maximum(low, 1), np.repeat(weight, levels) - low, owner[run]
    state = mixed(hashes[run] + level.astype(np.uint64) * _STEP)

    first = np.full(texts * POSITIONS, np.inf)
    time = _waits(state) / height
    open_ = np.arange(len(state))
    while len(open_):
        due = open_[time[open_] <= limit[owner[open_]]]
        while len(due):
            draw = mixed(state[due] ^ _STEP)
            at = (draw >> np.uint64(32)) % np.uint64(POSITIONS)
            above = ((draw & np.uint64(0xFFFFFFFF)) * height[due].astype(np.uint64)) >> np.uint64(32)
            counts = above.astype(np.int64) < room[due]
            np.minimum.at(first, owner[due[counts]] * POSITIONS + at[counts].astype(np.int64), time[due[counts]])
            state[due] += _STEP
            time[due] += _waits(state[due]) / height[due]
            due = due[time[due] <= limit[owner[due]]]
        wanting = np.isinf(first.reshape(texts, POSITIONS)).any(axis=1)
        limit[wanting] *= 2
        open_ = open_[wanting[owner[open_]]]
    return first.reshape(texts, POSITIONS), total > 0


@F.pandas_udf(ArrayType(LongType()))
def _bands(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in series:
        found = []
        for _, batch in batches(list(texts)):
            times, filled = signatures(*shingles(batch), len(batch))
            parts = times.view(np.uint64).reshape(len(batch), BANDS, BAND_SIZE)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
            for i in range(BAND_SIZE):
                keys = mixed(keys * _STEP + parts[:, :, i])
            found += [k if any_ else k[:0] for k, any_ in zip(keys.view(np.int64), filled, strict=True)]
        yield pd.Series(found, dtype=object)


def overlaps(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the runs of texts, pair by pair (0 if neither has any)."""
    hashes, owner = shingles(left + right)
    side, pair = owner >= len(left), owner % len(left)
    order = np.lexsort((hashes, pair))
    hashes, side, pair = hashes[order], side[order].astype(np.int64), pair[order]
    heads = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (pair[1:] != pair[:-1])])[:len(pair)])
    if not len(heads):
        return np.zeros(len(left))
    ours, theirs = np.add.reduceat(1 - side, heads), np.add.reduceat(side, heads)
    shared = np.bincount(pair[heads], np.minimum(ours, theirs), len(left))
    return shared / np.maximum(1, np.bincount(pair[heads], np.maximum(ours, theirs), len(left)))


@F.pandas_udf(DoubleType())
def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two texts' runs of five words."""
    right = list(right)
    return pd.Series(np.concatenate([
        overlaps(batch, [t.encode() for t in right[at:at + len(batch)]]) for at, batch in batches(list(left))]
        or [np.zeros(0)]))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of keys whose texts are similar enough."""
    pairs = written(pairs.select("a", "b"), "pairs")
    keys = written(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "keys")
    needed = written(listed(texts, keys, "key").groupBy("key").agg(F.first("text").alias("text")), "texts")
    return written(
        pairs.join(needed.select(F.col("key").alias("a"), F.col("text").alias("left")), "a")
        .join(needed.select(F.col("key").alias("b"), F.col("text").alias("right")), "b")
        .where(overlap("left", "right") >= similarity).select("a", "b"), "similar")


def _joined_bands(depth: int) -> Column:
    """One key for each run of ``depth`` neighbouring bands."""
    return F.transform("bands", lambda _, i: F.xxhash64(F.slice(F.concat("bands", "bands"), i + 1, depth)))


def _shared(buckets: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several keys, with the smallest one as ``leader``."""
    several = (buckets.groupBy("band").agg(F.min("key").alias("leader"), F.max("key").alias("last"))
               .where("leader <> last").drop("last"))
    return written(buckets.join(several, "band"), "buckets")


def _with_leaders(members: DataFrame) -> DataFrame:
    """Pairs of a key ``a`` with the leader ``b`` of a bucket, and the number of buckets for which it leads."""
    return written(members.where("key <> leader").groupBy(F.col("key").alias("a"), F.col("leader").alias("b"))
                   .agg(F.count(F.lit(1)).alias("n")), "candidates")


@F.pandas_udf(ArrayType(LongType()))
def _numbered_runs(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Hashes of each text's runs, different ones for the first, second and later times of a run."""
    for texts in series:
        found = []
        for _, batch in batches(list(texts)):
            hashes, owner = shingles(batch)
            order = np.lexsort((hashes, owner))
            hashes, owner, at = hashes[order], owner[order], np.arange(len(order))
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(at)]
            time = at - np.maximum.accumulate(np.where(new, at, 0))
            runs = mixed(hashes + time.astype(np.uint64) * _STEP).view(np.int64)
            found += np.split(runs, np.searchsorted(owner, np.arange(1, len(batch))))
        yield pd.Series(found, dtype=object)


def _with_rare_runs(unsure: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different classes, with every pair that is similar enough.

    All runs are put in one order: first those of a single class, then the others by the
    number of texts that have them. Two similar texts share so many runs that the first
    shared one comes early in both, and their sizes say how early. So each text is joined
    by its early runs only, separately for each level of the other text's size.
    """
    share, step = similarity / (1 + similarity), math.log(SIZE_STEP)
    needed = listed(texts, unsure, "key").groupBy("key").agg(F.first("text").alias("text"), F.first("root").alias("root"))
    runs = written(needed.select("key", "root", _numbered_runs("text").alias("runs"))
                   .select("key", "root", F.size("runs").alias("size"), F.explode("runs").alias("run")), "runs")
    common = (runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("x"), F.max("root").alias("y"))
              .where("x <> y").select("run", "n"))
    held = (runs.join(common, "run").groupBy("key", "root", "size")
            .agg(F.sort_array(F.collect_list(F.struct("n", "run")))["run"].alias("held"))
            .where(F.size("held") >= similarity * F.col("size") - 1e-6))

    def level(size: Column, slack: float = 0.0) -> Column:
        return F.floor(F.log(size) / step + slack)
    early = F.size("held") - F.ceil(share * (F.col("size") + F.pow(F.lit(SIZE_STEP), "other")) - 1e-6) + 1
    places = written(
        held.withColumn("level", level(F.col("size")))
        .withColumn("other", F.explode(F.sequence(level(F.col("size") * similarity, -1e-9),
                                                  level(F.col("size") / similarity, 1e-9))))
        .withColumn("early", early.cast("int")).where("early > 0")
        .select("key", "root", "size", "level", "other", F.size("held").alias("shared"),
                F.posexplode(F.slice("held", F.lit(1), F.col("early"))).alias("at", "run"))
        .withColumn("left", F.col("shared") - F.col("at")).drop("shared", "at"), "places")
    a, b = places.where("level <= other").alias("a"), places.where("level >= other").alias("b")
    return (a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.level") == F.col("b.other"))
                   & (F.col("a.other") == F.col("b.level")) & (F.col("a.root") != F.col("b.root"))
                   & ((F.col("a.level") < F.col("b.level")) | (F.col("a.key") < F.col("b.key")))
                   & (F.least("a.left", "b.left") >= share * (F.col("a.size") + F.col("b.size")) - 1e-6))
            .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct())


def _unsure(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Keys, with their class ``root``, that share a bucket with another class."""
    placed = members.join(classes, "key", "left").select("key", "band", F.coalesce("root", "key").alias("root"))
    mixed_up = (placed.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y"))
                .where("x <> y").select("band"))
    return placed.join(mixed_up, "band").select("key", "root").distinct()


def _roots(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """Id, text hash ``key`` and class ``root`` of each row."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).withColumn(
        "key", F.xxhash64("text"))
    signed = written(texts.select("id", "key", _bands("text").alias("bands")), "signatures")
    one_each = signed.groupBy("key").agg(F.first("bands").alias("bands"))
    members = _shared(one_each.select("key", F.explode("bands").alias("band")))
    pairs = _with_leaders(members)
    likely = written(pairs.groupBy("a").agg(F.max_by("b", "n").alias("b")), "likely")
    links = _verified(likely, texts, similarity)
    classes = components(links)

    more = _with_leaders(_shared(one_each.join(_unsure(members, classes), "key").select("key", F.explode(
        F.concat(*[_joined_bands(depth) for depth in DEPTHS])).alias("band"))))
    rest = (pairs.unionByName(more).select("a", "b").distinct()
            .join(classes.select(F.col("key").alias("a"), F.col("root").alias("x")), "a", "left")
            .join(classes.select(F.col("key").alias("b"), F.col("root").alias("y")), "b", "left")
            .where(F.coalesce("x", "a") != F.coalesce("y", "b")).join(likely, ["a", "b"], "left_anti"))
    links = links.unionByName(_verified(rest, texts, similarity))
    unsure = written(_unsure(members, components(links)), "unsure")
    links = links.unionByName(_verified(_with_rare_runs(unsure, texts, similarity), texts, similarity))
    classes = components(links)
    return written(signed.select("id", "key").join(classes, "key", "left")
                   .select("id", "key", F.coalesce("root", "key").alias("root")), "classes")


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Class of each text: texts are in one class if a chain of similar ones joins them.

    Returns the id and class_id, the smallest id in the class, one row for each input
    row. Equal texts are always in one class, so all null and empty texts are. Texts
    without words have no other near copies. A text is known by its 64-bit hash.
    """
    rows = _roots(docs, id_col, text_col, similarity)
    return (rows.join(rows.groupBy("root").agg(F.min("id").alias("class_id")), "root")
            .select(F.col("id").alias(id_col), "class_id"))


def first_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """The row with the smallest id of each class of near copies, one even among repeated rows."""
    rows = _roots(docs, id_col, text_col, similarity)
    first = (rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key")).alias("row"))
             .select(F.col("row.id").alias("_first_id"), F.col("row.key").alias("_first_key")))
    named = docs.withColumn("_text_key", F.xxhash64(text_or_empty(text_col)))
    return (named.join(first, (F.col("_text_key") == F.col("_first_key")) & F.col(id_col).eqNullSafe(F.col("_first_id")))
            .dropDuplicates(["_text_key", id_col]).select(*docs.columns))
