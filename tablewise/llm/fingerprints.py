"""Document fingerprints as invertible Bloom lookup sketches, in DataFrame functions only.

A text's parts (distinct sentences or pieces of long ones) are hashed to 64-bit digests. A sketch has
three tables of cells; each digest goes to one cell of every table, which keeps the
number of digests in it, their XOR and the XOR of their checksums. Two sketches are
subtracted cell by cell, which cancels what the texts share. A cell left with a single
digest names it; taking that digest out of its other cells frees more. If cells are
left over, both texts are sketched again with more cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewise.llm.common import let

TABLES = 3
CELLS = 8  # in each table of the stored fingerprint
GROUP = 4  # digests of two texts in a group, about
LEVELS = 16  # times that digests are halved at most
RETRIES = 4
ROUNDS = 8
PIECE = 200  # characters of a sentence before it may be cut
CUTS = 64  # one in so many places after that is a cut
SENTENCE_END = r"\n|(?<=[.!?])[ \t]+(?=\S)|(?<=[。！？])(?=[^\n])"
SLICE = 20  # bits of the digest that choose the cell in one table


def _pieces(sentence: Column) -> Column:
    """A long sentence cut where four characters have a certain hash, so that an edit moves only the cuts near it."""
    def marked(chars: Column) -> Column:
        return F.transform(chars, lambda c, i: F.when(
            (i >= PIECE) & (F.pmod(F.xxhash64(*[F.get(chars, i - k) for k in range(4)]), F.lit(CUTS)) == 0),
            F.concat(c, F.lit("\n"))).otherwise(c))
    return F.when(F.length(sentence) <= PIECE, F.array(sentence)).otherwise(
        F.split(F.array_join(let(F.split(sentence, ""), marked), ""), "\n"))


def part_digests(text: Column) -> Column:
    """64-bit digests of the distinct parts of a text, in order of first appearance.

    Parts end with a line or a sentence; long sentences have several.
    """
    return F.array_distinct(F.transform(F.flatten(F.transform(F.split(text, SENTENCE_END), _pieces)),
                                        lambda part: F.xxhash64(part)))


def _cell(digest: Column, table: Column | int, cells: Column | int) -> Column:
    shifted = F.shiftrightunsigned(digest, table * SLICE) if isinstance(table, int) else F.call_function(
        "shiftrightunsigned", digest, (table * SLICE).cast("int"))
    return (shifted.bitwiseAND(F.lit((1 << SLICE) - 1)) % cells).cast("int")


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def sketch(digests: Column, cells: Column) -> Column:
    """Cells of the three tables, one after another: structs of n, xor and check."""
    def filled(table: int) -> Column:
        def cell(c: Column) -> Column:
            start = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("xor"),
                             F.lit(0).cast("long").alias("check"))
            return F.aggregate(
                F.filter(digests, lambda d: _cell(d, table, cells) == c), start,
                lambda acc, d: F.struct((acc["n"] + 1).alias("n"), acc["xor"].bitwiseXOR(d).alias("xor"),
                                        acc["check"].bitwiseXOR(_check(d)).alias("check")))
        return F.transform(F.sequence(F.lit(0), cells - 1), cell)
    return F.concat(*[filled(table) for table in range(TABLES)])


def sketch_text(digests: Column) -> Column:
    """A text's sketch as hexadecimal digits: 8 for a cell's count, 16 each for XOR and checksums."""
    return F.array_join(F.transform(sketch(digests, F.lit(CELLS)), lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["xor"]), 16, "0"), F.lpad(F.hex(c["check"]), 16, "0"))), "")


def fingerprint(text: Column) -> Column:
    """The sketch of a text (see :func:`sketch_text`). Equal texts have equal fingerprints."""
    return let(part_digests(text), sketch_text)


def _subtracted(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["xor"].bitwiseXOR(b["xor"]).alias("xor"),
        a["check"].bitwiseXOR(b["check"]).alias("check")))


def _peeled(difference: Column, cells: Column) -> Column:
    """Number of digests on one side only, or null if some can't be told apart."""
    def step(state: Column, _: Column) -> Column:
        def taken(single: Column) -> Column:
            def without(cell: Column, i: Column) -> Column:
                table, c = F.floor(i / cells).cast("int"), (i % cells).cast("int")
                return F.aggregate(
                    F.filter(single, lambda s: _cell(s["xor"], table, cells) == c), cell,
                    lambda acc, s: F.struct((acc["n"] - s["n"]).alias("n"),
                                            acc["xor"].bitwiseXOR(s["xor"]).alias("xor"),
                                            acc["check"].bitwiseXOR(s["check"]).alias("check")))
            return F.struct(F.transform(state["cells"], without).alias("cells"),
                            (state["found"] + F.size(single)).alias("found"),
                            (F.size(single) == 0).alias("over"))
        single = F.array_distinct(F.filter(
            state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["xor"]))))
        return F.when(state["over"], state).otherwise(let(single, taken))

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("over"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, step,
        lambda state: F.when(~F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["xor"] != 0)), state["found"]))


def _differing(left: Column, right: Column) -> Column:
    """Number of digests that only one side has, by sketches of growing size.

    If the largest sketch can't be peeled either, the digests are compared themselves.
    """
    def attempt(found: Column, i: Column) -> Column:
        most = F.size(left) + F.size(right)
        cells = (most * (i + 1) / 2 + 2 + i).cast("int")  # room for all digests of a group, should none be shared
        return F.when(found.isNotNull(), found).otherwise(let(cells, lambda n: _peeled(
            _subtracted(sketch(left, n), sketch(right, n)), n)))
    found = F.aggregate(F.sequence(F.lit(0), F.lit(RETRIES)), F.lit(None).cast("int"), attempt)
    return F.coalesce(found, F.size(F.array_except(left, right)) + F.size(F.array_except(right, left)))


def _dealt(digests: Column, levels: Column) -> Column:
    """Digests in 2 ** ``levels`` groups, halved by one leading bit after the other."""
    def halved(groups: Column, level: Column) -> Column:
        def having(group: Column, bit: int) -> Column:
            return F.filter(group, lambda d: F.call_function("shiftrightunsigned", d, 63 - level).bitwiseAND(F.lit(1)) == bit)
        return F.flatten(F.transform(groups, lambda group: F.array(having(group, 0), having(group, 1))))
    return F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), levels), F.array(digests), halved)


def shared_parts(left: Column, right: Column) -> Column:
    """Share of digests that two texts have in common (Jaccard), from 0 to 1.

    Computed from the sizes of both sides and the differing digests that peeling recovers.
    """
    def differing_in_group(a: Column, b: Column) -> Column:
        # equal sides cancel out, and a side alone has nothing to be subtracted
        return F.when(a == b, 0).when((F.size(a) == 0) | (F.size(b) == 0), F.size(a) + F.size(b)).otherwise(_differing(a, b))

    def shared(sides: Column) -> Column:
        total = F.size(sides["a"]) + F.size(sides["b"])
        levels = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.ceil(F.log2(total / GROUP)))).cast("int")
        differing = let(levels, lambda n: F.aggregate(
            F.zip_with(_dealt(sides["a"], n), _dealt(sides["b"], n), differing_in_group), F.lit(0), lambda a, b: a + b))
        return let(differing, lambda d: (total - d) / (total + d))
    return let(F.struct(left.alias("a"), right.alias("b")), shared)


def likeness(left: Column, right: Column) -> Column:
    """Share of parts that two texts have in common. Null if either text is null; repeated parts count once."""
    return F.when(left.isNotNull() & right.isNotNull(), shared_parts(part_digests(left), part_digests(right)))
