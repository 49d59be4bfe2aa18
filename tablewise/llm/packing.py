"""Packing of tokenised texts into sequences of a fixed length, as few as possible.

Only the number of pieces of each length matters for a packing, so it is worked out
on that histogram, whatever the size of the corpus. First come sets that dominate
every other content of a sequence (Martello and Toth): a longest piece with one that
fills the rest exactly, or with the longest that fits if no two would. They are fixed
for good. What is left is packed best-fit, longest pieces first, many alike at a time.
Pieces are then numbered within their length and take the places in that order.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.llm.common import text_or_empty, written

LENGTH = 4096
END_ID = 1
CACHED_WORDS = 800_000
BATCH_TEXTS = 1000
_MARKS = frozenset(",.;:!?")
RANK_ROWS = 100_000


class WordTokenizer:
    """Token ids of texts as bytes, for tokenizers that lower-case and never join words across spaces.

    Every word between spaces is tokenised once and remembered. A mark after a word that is
    all letters, also in lower case, is kept apart from it, as such tokenizers do. Every
    other word goes to the tokenizer as it is.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        plain = [word for word in new if word.isalpha() and word.lower().isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(ends) == len(plain):  # words of letters only, tokenised together and told apart by their ends
            data, start = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end
        others = list(new.difference(self.known))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        stems, marks = [], []
        for word in new:
            stem, mark = word, ""
            if word[-1:] in _MARKS and word[:-1].isalpha() and word[:-1].lower().isalpha():
                stem, mark = word[:-1], word[-1]
            # only letters may be put in lower case here: that could turn other text into a special token
            stems.append(stem.lower() if stem.isascii() and stem.isalpha() else stem)
            marks.append(mark)
        self._learn({"", *stems, *marks})
        ids_of = self.known.__getitem__
        self.known.update(zip(new, map(add, map(ids_of, stems), map(ids_of, marks)), strict=True))
        # the ids of all words stand one after another in the array's data
        ids = pa.array([ids_of(word) for word in words], pa.binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, "<i4")[split.offsets.to_numpy()].tolist()
        whole = memoryview(data or b"")
        return [whole[start:end].tobytes() for start, end in pairwise(ends)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps what it knows from task to task."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of the tokenised texts: id, piece, start, length and the CRC-32 of the ids.

    ``tokenizer`` is a tokenizer's definition in JSON. Every text is followed by
    ``end_id``; longer ones are cut into pieces of ``length``. A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary file of 2 MB
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def pieces(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _tokenizer(shared.value)
        for texts in series:
            found = []
            for at in range(0, len(texts), BATCH_TEXTS):
                for ids in words.encode(list(texts.iloc[at:at + BATCH_TEXTS])):
                    ids += end
                    found.append([(i, s // 4, min(length, (len(ids) - s) // 4), zlib.crc32(ids[s:s + 4 * length]))
                                  for i, s in enumerate(range(0, len(ids), 4 * length))])
            yield pd.Series(found)

    return (docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
            .select(id_col, F.inline(pieces("text"))))


def _fixed(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Takes dominating sets out of ``counts``: contents as (length, number) pairs, and how many such sequences."""
    for size in range(capacity, 0, -1):
        while counts[size]:
            rest = capacity - size
            counts[size] -= 1
            present = np.flatnonzero(counts[:rest + 1])
            counts[size] += 1
            if not len(present):  # nothing fits beside it
                yield [(size, 1)], int(counts[size])
                counts[size] = 0
                break
            best, least = int(present[-1]), int(present[0])
            pair_fits = (2 * least if counts[least] - (least == size) > 1 else least + int(present[1]) if len(present) > 1
                         else capacity + 1) <= rest
            if best != rest and pair_fits:
                break
            times = int(counts[size] // 2 if best == size else min(counts[size], counts[best]))
            if best != rest:  # two may fit once these are gone only if shorter ones were there, so all go at once
                times = max(1, times)
            yield ([(size, 2)] if best == size else [(size, 1), (best, 1)]), times
            counts[size] -= times
            counts[best] -= times


def packing_plan(counts: np.ndarray, capacity: int = LENGTH) -> list[tuple[list[tuple[int, int]], int]]:
    """Contents of sequences, as (length, number) pairs, and how many sequences have them.

    ``counts[n]`` is the number of pieces of length n, up to ``capacity``.
    """
    counts = counts.copy()
    plan = list(_fixed(counts, capacity))
    room: dict[int, list[tuple[tuple, int]]] = defaultdict(list)  # contents and numbers of sequences by free space
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        for free in range(size, capacity):
            if not left:
                break
            while left and room[free]:
                content, times = room[free].pop()
                each = free // size
                full = min(times, left // each)
                if full:
                    room[free - each * size].append(((*content, (size, each)), full))
                    left -= full * each
                    times -= full
                if times and left:  # fewer than one sequence takes
                    room[free - left * size].append(((*content, (size, left)), 1))
                    left, times = 0, times - 1
                if times:
                    room[free].append((content, times))
        each = capacity // size
        if left >= each:
            room[capacity - each * size].append((((size, each),), left // each))
        if left % each:
            room[capacity - left % each * size].append((((size, left % each),), 1))
    return plan + [(list(content), times) for same in room.values() for content, times in same]


def _places(plan: list[tuple[list[tuple[int, int]], int]]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: the first one's number, the first sequence, pieces in each and offset."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for content, times in plan:
        offset = 0
        for size, each in content:
            rows.append(((size << 44) + taken[size], sequence, each, offset, size))
            taken[size] += each * times
            offset += size * each
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("first", "sequence", "each", "offset", "size"), columns, strict=True))


def pack(pieces: DataFrame, order_by: list[str], capacity: int = LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces fill each sequence from 0 on without gaps. Pieces of one length take their
    places in the order of ``order_by``, whose columns should tell different pieces apart.
    """
    groups = max(1, pieces.count() // RANK_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*order_by), F.lit(groups)))
    sizes = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_plan(counts, capacity)))  # a few for each length

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        p, code = places.value, (lengths.to_numpy(np.int64) << 44) + numbers.to_numpy(np.int64)
        at = np.searchsorted(p["first"], code, side="right") - 1
        within = code - p["first"][at]
        return pd.DataFrame({"sequence_id": p["sequence"][at] + within // p["each"][at],
                             "offset": p["offset"][at] + within % p["each"][at] * p["size"][at]})

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order_by)) - 1
    return (dealt.withColumn("number", number).join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select(*pieces.columns, "place.*"))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Tokenises the texts and packs them: one row for each piece with its sequence and offset."""
    pieces = written(token_pieces(docs, tokenizer, id_col, text_col, length), "pieces")
    return pack(pieces, [id_col, "piece", "ids_crc32"], length)
