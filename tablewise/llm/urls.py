"""URL filters: a blocked Bloom filter of listed URLs in front of an exact hash join.

The filter is a fixed array of 512-bit blocks. A key sets one bit in each of the
eight words of a single block, so a look-up touches one cache line. Rows that the
filter passes go to an equi-join with the listing, which removes false positives.
The filter never exceeds ``MAX_BLOCKS``; a longer listing only passes more rows on
to the join, whose result stays the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 17  # 8 MB
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Parameters that say where a visitor came from, not which page is shown.
TRACKING = r"(?i)^(utm_[^=]*|ref|gclid|fbclid|msclkid)(=|$)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_query(url: Column) -> Column:
    """Text between the ``?`` after host and path and the next ``#``; empty without one."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))


def canonical_url(host: Column, path: Column, query: Column) -> Column:
    """Host and path without a leading ``www.`` or ``m.``, ``.html`` and final slashes, and the query.

    The query's parameters are sorted by name, without those for tracking. Values of a
    repeated name keep their order.
    """
    telling = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    ordered = F.sort_array(F.transform(telling, lambda p, i: F.struct(
        F.substring_index(p, "=", 1).alias("name"), i.alias("i"), p.alias("parameter"))))["parameter"]
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""),
                    F.regexp_replace(path, r"(\.html?)?/*$", ""),
                    F.when(F.size(telling) > 0, F.concat(F.lit("?"), F.array_join(ordered, "&"))).otherwise(""))


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the bit it uses in each word (one row per hash)."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = (h >> np.uint64(40)) % np.uint64(blocks)
    bits = (h[:, None] >> (np.arange(WORDS, dtype=np.uint64) * np.uint64(5))) & np.uint64(63)
    return block.astype(np.int64), np.uint64(1) << bits


def blocked_bloom(listing: DataFrame, key: str) -> np.ndarray:
    """Filter words, one row of eight per block, of the keys in ``listing``."""
    keys = listing.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("h"))
    blocks = int(min(MAX_BLOCKS, max(1, -(-keys.count() * BITS_PER_KEY // (64 * WORDS)))))

    def partial(batches):
        words = np.zeros((blocks, WORDS), np.uint64)
        for batch in batches:
            block, bits = _block_and_bits(batch["h"].to_numpy(), blocks)
            np.bitwise_or.at(words, block, bits)
        used = np.flatnonzero(words.any(axis=1))
        yield pd.DataFrame({"block": used, **{f"w{i}": words[used, i].view(np.int64) for i in range(WORDS)}})

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(WORDS))
    merged = (keys.mapInPandas(partial, schema).groupBy("block")
              .agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]).toPandas())
    words = np.zeros((blocks, WORDS), np.uint64)
    if len(merged):
        words[merged["block"].to_numpy()] = (
            merged[[f"w{i}" for i in range(WORDS)]].to_numpy(np.int64).view(np.uint64))
    return words


def listed(rows: DataFrame, listing: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``listing``, joined with its columns. Null keys never match."""
    words = rows.sparkSession.sparkContext.broadcast(blocked_bloom(listing, key))

    @F.pandas_udf("boolean")
    def maybe(hashes: pd.Series) -> pd.Series:
        block, bits = _block_and_bits(hashes.to_numpy(), len(words.value))
        return pd.Series(((words.value[block] & bits) == bits).all(axis=1))

    return rows.where(F.col(key).isNotNull()).where(maybe(F.xxhash64(key))).join(listing, key)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Verdict for each page by the longest fitting rule, else by the list of repeated URLs.

    ``rules`` holds (host, path, verdict). A rule fits its host and every subdomain if
    the URL's path starts with the rule's path. URLs that no rule fits are blocked if
    an earlier page (smaller id) has the same canonical URL, else allowed.

    Returns id, host, path, rule (host and path of the rule, or null), verdict and
    canonical. Every input row gives one row, repeated ones too. A null URL, or one
    without ``://``, has an empty host and path, fits no rule and is allowed. Rows
    with a null id are never blocked as repeats.
    """
    spark = pages.sparkSession
    parts = (pages.select(F.col(id_col), F.col(url_col).cast("string").alias("url"))
             .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
             .withColumn("canonical", F.when(F.col("host") != "", canonical_url(
                 F.col("host"), F.col("path"), url_query(F.col("url")))))
             .drop("url"))

    listing = spark.createDataFrame(
        [(f"{host}{path}", verdict, len(host) + len(path)) for host, path, verdict in rules],
        "entry string, verdict string, weight int")
    labels = sorted({host.count(".") + 1 for host, _, _ in rules})
    lengths = sorted({len(path) for _, path, _ in rules})
    entries = [F.when((F.size(F.split("host", r"\.")) >= n) & (F.length("path") >= size),
                      F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)))
               for n in labels for size in lengths]
    places = parts.select("host", "path").where("host <> ''").distinct()
    fitting = (listed(places.select("host", "path", F.explode(F.array(*entries)).alias("entry")), listing, "entry")
               .groupBy("host", "path")
               .agg(F.max(F.struct("weight", "entry", "verdict")).alias("best"))
               .select("host", "path", F.col("best.entry").alias("rule"), F.col("best.verdict").alias("ruled")))

    repeated = (parts.where("canonical is not null").groupBy("canonical")
                .agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    again = (listed(parts.select("canonical").distinct(), repeated, "canonical"))
    return (parts.join(fitting, ["host", "path"], "left").join(again, "canonical", "left")
            .select(id_col, "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col(id_col) > F.col("first_id"), "block").otherwise("allow"))
                    .alias("verdict"), "canonical"))
