"""Search for passwords, keys and tokens in texts, in DataFrame functions only.

A rule's regular expression tells which trigrams every match must hold. An inverted index
lists, for each of these trigrams, the texts that have it. A rule's posting lists are
intersected and united as its trigrams demand, and only the texts that are left are
searched with the expression itself. Rules without such trigrams search every text.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import let, text_or_empty


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments to names such as password or api_key, access keys, and long hexadecimal strings.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
]
#: Formats of tokens that well-known services give out, private keys, signed tokens, and logins inside addresses.
SERVICE_RULES = [
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("private-key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s/:@]+:[^\s/:@]+@"),
]
BLOCK_TEXTS = 4096  # texts in a posting list at most, about
_SPELLINGS = 64  # ways to write a stretch of a pattern before it is cut
_WIDTHLESS = (regex.ASSERT, regex.ASSERT_NOT, regex.AT)


def _spellings(items) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case, or None if they are too many to list."""
    found = {""}
    for kind, value in items:
        if kind is regex.LITERAL:
            ways = {chr(value).lower()}
        elif kind is regex.IN and all(k is regex.LITERAL for k, _ in value):
            ways = {chr(v).lower() for _, v in value}
        elif kind is regex.SUBPATTERN:
            ways = _spellings(value[-1])
        elif kind is regex.BRANCH:
            parts = [_spellings(part) for part in value[1]]
            ways = None if None in parts else set().union(*parts)
        elif kind is regex.MAX_REPEAT and value[1] == 1:
            part = _spellings(value[2])
            ways = part and part | ({""} if value[0] == 0 else set())
        else:
            ways = {""} if kind in _WIDTHLESS else None
        if ways is None or len(found) * len(ways) > _SPELLINGS:
            return None
        found = {a + b for a, b in product(found, ways)}
    return found


def needed_strings(pattern: str) -> list[set[str]]:
    """Sets of strings in lower case: every match of ``pattern`` holds one of each set, whatever its case.

    Strings have three characters or more; none is part of another one of its set.
    """
    stretches, items = [{""}], [*regex.parse(pattern)]
    while items:
        kind, value = items.pop(0)
        ways = _spellings([(kind, value)])
        if ways is None and kind is regex.SUBPATTERN:
            items[:0] = value[-1]
        elif ways is None:
            stretches.append({""})
        elif len(stretches[-1]) * len(ways) > _SPELLINGS:
            stretches.append(ways)
        else:
            stretches[-1] = {a + b for a, b in product(stretches[-1], ways)}
    return [{s for s in found if not any(other in s for other in found - {s})}
            for found in stretches if min(map(len, found)) >= 3]


def _trigrams(text: str) -> list[str]:
    """Trigrams that cover a string."""
    return sorted({text[i:i + 3] for i in [*range(0, len(text) - 3, 3), len(text) - 3]})


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists of some trigrams: block, trigram and the keys of the block's texts that hold it in any case.

    ``docs`` has a ``key`` and a ``text``. Texts are dealt to blocks by their keys, so a
    list is short however common its trigram is.
    """
    blocks = 1 + docs.count() // BLOCK_TEXTS
    held = let(F.lower("text"), lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))
    return (docs.select("key", F.explode(held).alias("trigram"))
            .groupBy(F.pmod("key", F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("key").alias("keys")))


def candidates(index: DataFrame, needs: dict[str, list[set[str]]]) -> DataFrame:
    """Keys of the texts that may match a rule, with the kinds of these rules."""
    def having(strings: set[str]) -> Column:
        lists = [reduce(F.array_intersect, [F.coalesce(F.col("lists")[t], F.array().cast("array<long>"))
                                            for t in _trigrams(s)]) for s in sorted(strings)]
        return reduce(F.array_union, lists)
    by_block = index.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), reduce(F.array_intersect, map(having, sets)).alias("keys"))
                      for kind, sets in needs.items()])
    return (by_block.select(F.inline(found)).select("kind", F.explode("keys").alias("key"))
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _running_sums(numbers: Column) -> Column:
    """Sum of the numbers up to each one. Sums of stretches as long as the square root of their count keep this short."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def summed(n: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(n["all"]))).cast("int")
        starts = F.sequence(F.lit(1), F.size(n["all"]), width)
        return let(F.struct(n["all"].alias("all"), width.alias("width"),
                            F.transform(starts, lambda s: total(F.slice(n["all"], s, width))).alias("parts")), spread)

    def spread(n: Column) -> Column:
        before = F.transform(n["parts"], lambda _, p: total(F.slice(n["parts"], F.lit(1), p)))
        return F.flatten(F.transform(before, lambda b, p: F.transform(
            F.slice(n["all"], p * n["width"] + 1, n["width"]),
            lambda _, i: b + total(F.slice(n["all"], p * n["width"] + 1, i + 1)))))
    return let(F.struct(numbers.alias("all")), summed)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches from left to right: structs of start, order, kind and end in characters."""
    pattern = F.lit(rule.pattern)

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
        ends = _running_sums(F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match)))
        judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
        spans = F.arrays_zip(ends.alias("end"), found.alias("match"), judged.alias("judged"))
        return F.transform(F.filter(spans, lambda s: F.length(s["judged"]) >= rule.least), lambda s: F.struct(
            (s["end"] - F.length(s["match"])).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
            s["end"].alias("end")))
    none = F.array().cast("array<struct<start int, order int, kind string, end int>>")
    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda found: F.when(F.exists(found, lambda match: F.length(match) >= rule.least), placed(found)).otherwise(none))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each text by ``rules``, by default all rules of this module.

    Returns id and ``secrets``: structs of kind, start and end, counted in characters from
    0, end exclusive, in the order of start and then of the rules. Matches of one rule don't
    overlap; those of different rules may. A null text counts as empty. Every row has its
    own result, also where ids are null or repeated; other columns are left out.
    """
    rules = BASE_RULES + SERVICE_RULES if rules is None else rules
    needs = {rule.kind: sets for rule in rules if (sets := needed_strings(rule.pattern))}
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))
    if needs:
        trigrams = sorted({t for sets in needs.values() for strings in sets for s in strings for t in _trigrams(s)})
        texts = texts.join(candidates(trigram_index(texts, trigrams), needs), "key", "left")
    spans = [F.when(F.array_contains("kinds", rule.kind), found) if rule.kind in needs else found
             for i, rule in enumerate(rules) for found in [_spans(F.col("text"), rule, i)]]
    found = F.array_sort(F.flatten(F.filter(F.array(*spans), lambda s: s.isNotNull())))
    return texts.select(F.col("id").alias(id_col), F.transform(found, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
