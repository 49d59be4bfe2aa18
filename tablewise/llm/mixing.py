"""Mixing of sources, languages and topics to target shares by iterative proportional fitting.

Tokens are summed for every combination of source, language and topic. The sums are
scaled to the targets of one column after another until all of them hold. The ratio
of a combination's fitted to its real sum, against the largest ratio, is the
probability with which each of its documents is drawn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tablewise.llm.shingles import batches, word_hashes

TOPICS = 8
TOLERANCE = 1e-9
STEPS = 1000


@F.pandas_udf(IntegerType())
def word_topic(texts: pd.Series) -> pd.Series:
    """The largest of ``TOPICS`` groups into which a text's different words fall by their hashes.

    A stand-in for a topic label where a table has none. Texts without words have topic 0.
    """
    found = []
    for _, batch in batches(list(texts)):
        words, owner = word_hashes(batch)
        order = np.lexsort((words, owner))
        words, owner = words[order], owner[order]
        first = np.concatenate([[True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])[:len(words)]
        group = owner[first] * TOPICS + (words[first] >> np.uint64(61)).astype(np.int64)
        found.append(np.bincount(group, minlength=len(batch) * TOPICS).reshape(-1, TOPICS).argmax(axis=1))
    return pd.Series(np.concatenate(found or [np.zeros(0, int)]))


def raked(sums: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Scales ``sums`` until the share of each group (numbers in ``groups``) is as in ``targets``.

    Targets are over the groups that occur, and are scaled to a sum of 1. If they
    contradict each other, the last column's hold.
    """
    fitted = sums / max(sums.sum(), 1e-300)
    targets = [t / t.sum() for t in targets]
    for _ in range(STEPS):
        before = fitted
        for group, target in zip(groups, targets, strict=True):
            now = np.bincount(group, fitted, len(target))
            fitted = fitted * np.divide(target, now, out=np.zeros(len(target)), where=now > 0)[group]
        if np.abs(fitted - before).max(initial=0) < TOLERANCE:
            break
    return fitted


def mix(docs: DataFrame, columns: list[str], tokens: Column, targets: dict[str, dict] | None = None,
        power: dict[str, float] | None = None, id_col: str = "doc_id") -> DataFrame:
    """Adds tokens, probability and drawn to the documents.

    ``targets`` gives the wanted share of tokens for each value of a column; values that
    it leaves out are never drawn. Columns without targets keep their real shares, or
    those to the column's ``power``: below 1, small groups gain on large ones. Null is a value like others.
    The combination with the highest ratio is kept whole. Whether a document is drawn
    depends on its id alone, so repeated rows are drawn together. Texts without tokens
    always stay, as they change no share.
    """
    counted = docs.withColumn("tokens", tokens).drop("probability", "drawn")
    keys = [f"_{name}_of_cell" for name in columns]
    named = counted.select(*[F.coalesce(F.col(name).cast("string"), F.lit("\0")).alias(key)
                             for name, key in zip(columns, keys, strict=True)], "tokens")
    # one row for each combination of the columns' values
    cells = named.groupBy(*keys).agg(F.sum("tokens").cast("double").alias("sum")).where("sum > 0").toPandas()
    groups, wanted = [], []
    for name, key in zip(columns, keys, strict=True):
        group, values = pd.factorize(cells[key])
        shares = pd.Series(np.bincount(group, cells["sum"], len(values)), index=values)
        given = (targets or {}).get(name)
        target = (shares / max(shares.sum(), 1)) ** (power or {}).get(name, 1.0) if given is None else pd.Series(
            [given.get(None if v == "\0" else v, 0.0) for v in values], index=values, dtype=float)
        groups.append(group)
        wanted.append(target.to_numpy(float))
    if len(cells) and all(w.sum() > 0 for w in wanted):
        ratio = raked(cells["sum"].to_numpy(), groups, wanted) / cells["sum"].to_numpy()
        cells["probability"] = ratio / max(ratio.max(), 1e-300)
    else:
        cells["probability"] = 0.0
    spark = docs.sparkSession
    found = spark.createDataFrame(cells[[*keys, "probability"]], ", ".join(f"`{k}` string" for k in keys) + ", probability double")
    match = None
    for name, key in zip(columns, keys, strict=True):
        same = F.coalesce(counted[name].cast("string"), F.lit("\0")) == found[key]
        match = same if match is None else match & same
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 11)) / F.lit(float(1 << 53))
    return (counted.join(found, match, "left").drop(*keys)
            .withColumn("probability", F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(1.0))
            .withColumn("drawn", chance < F.col("probability")))
