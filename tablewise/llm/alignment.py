"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cover the same bytes. Every token points to the token of the other side
that covers its last byte, which is the farthest one to the right that it overlaps; a
token of the second side that ends where that one ends points to itself. Following the
pointers of the pointers, which doubles the distance each time, leads every token to the
last token of its group: the tokens between two places where both sides have a border.

No token of either side reaches over the start of a word after a single space. So each
different word of a block of texts is tokenised and aligned once, and the texts are put
together from their words.

A link is a token of each side that end together. How often each pair of ids is linked in
the whole corpus is counted by block of texts first. The counts then go back to the
blocks, so that no row is made for a single link.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

from tablewise.llm.common import text_or_empty

BLOCK_CHARS = 2 << 20  # a block has one text more at most
_LINKS = ["block", "links", "pairs", "numbers"]
_BORDER = re.compile(r"(?<=\S) (?=\S)")


def _byte_of_letter() -> dict[str, int]:
    """The bytes that the letters of byte-level vocabularies stand for: visible ones for themselves, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE tokenizer (left) and a SentencePiece one (right), with the bytes of their tokens."""

    def __init__(self, left_definition: str, right_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.left = Tokenizer.from_str(left_definition)
        self.left.encode_special_tokens = True  # their names inside a text are plain text
        self.right = SentencePieceProcessor(model_proto=right_model)
        letters = _byte_of_letter()
        self.left_bytes = [bytes(letters[c] for c in self.left.id_to_token(i))
                           for i in range(self.left.get_vocab_size())]
        self.right_bytes = [bytes([int(piece[3:-1], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(map(self.right.id_to_piece, range(self.right.get_piece_size())))]
        self.left_sizes, self.right_sizes = (np.array([len(b) for b in side]) for side in (self.left_bytes, self.right_bytes))
        self.names = [f"{i}{end}" for n, ends in ((len(self.left_bytes), ",|"), (len(self.right_bytes), ",;"))
                      for i in range(n) for end in ends]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids on both sides of each text after a space; none where a side's tokens don't give the text back."""
        left = self.left.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)
        for text, a, b in zip(texts, left, self.right.encode(texts, num_threads=1), strict=True):
            a, whole = a.ids, f" {text}".encode()
            same = text and all(b"".join(map(known.__getitem__, ids)) == whole
                                for known, ids in ((self.left_bytes, a), (self.right_bytes, b)))
            yield (a, b) if same else ([], [])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of :meth:`encode` for many short texts: all on the left, how many each text has, and the same on the right."""
        joined = " ".join(["", *words])
        whole, ends = joined.encode(), np.cumsum([len(word.encode()) + 1 for word in words])
        left = np.array(self.left.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int64)
        found = self.right.encode(words, num_threads=1)
        n_right = np.fromiter(map(len, found), np.int64, len(words))
        right = np.fromiter(chain.from_iterable(found), np.int64, n_right.sum())
        if (all(b"".join(map(known.__getitem__, ids.tolist())) == whole
                for known, ids in ((self.left_bytes, left), (self.right_bytes, right)))):
            left_ends, right_ends = np.cumsum(self.left_sizes[left]), np.cumsum(self.right_sizes[right])
            last = np.searchsorted(left_ends, ends)
            if (left_ends[last] == ends).all() and (right_ends[np.cumsum(n_right) - 1] == ends).all():
                return left, np.diff(last, prepend=-1), right, n_right
        encoded = list(self.encode(words))  # some text isn't given back, or white space at its edge met the next one
        left, right = (np.fromiter(chain.from_iterable(ids[side] for ids in encoded), np.int64) for side in (0, 1))
        return left, np.array([len(a) for a, _ in encoded], np.int64), right, np.array([len(b) for _, b in encoded], np.int64)


@lru_cache(maxsize=1)
def _tokenizers(left_definition: str, right_model: bytes) -> TokenizerPair:
    return TokenizerPair(left_definition, right_model)


def overlap_groups(left_ends: np.ndarray, right_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group, from 0, of every token on both sides, given the offsets where tokens end."""
    n = len(left_ends)
    points = np.concatenate([n + np.searchsorted(right_ends, left_ends), np.searchsorted(left_ends, right_ends)])
    last = np.flatnonzero(left_ends[points[n:]] == right_ends) + n
    points[last] = last
    while (further := points[points]).tobytes() != points.tobytes():
        points = further
    groups = np.searchsorted(last, points)
    return groups[:n], groups[n:]


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in slices, one slice after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _aligned(pair: TokenizerPair, texts: list[str], block: int) -> Iterator[dict]:
    """The alignment of each text of a block. The first row also has the block's pairs of ids and their numbers."""
    split = [_BORDER.split(text) if text else [] for text in texts]
    places = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    left, n_left, right, n_right = pair.encode_words(list(places))
    if len(left):
        left_groups, right_groups = overlap_groups(np.cumsum(pair.left_sizes[left]), np.cumsum(pair.right_sizes[right]))
    else:
        left_groups = right_groups = left
    left_last, right_last = (np.append(groups[1:] != groups[:-1], True)[:len(groups)] for groups in (left_groups, right_groups))
    left_until, right_until = (np.append(0, np.flatnonzero(ends) + 1) for ends in (left_last, right_last))
    # ids of both sides in the order of the written form: a group's left ids, then its right ones
    written = np.empty(len(left) + len(right), np.int64)
    written[np.arange(len(left)) + right_until[left_groups]] = 2 * left + left_last
    written[np.arange(len(right)) + left_until[right_groups + 1]] = 2 * (len(pair.left_bytes) + right) + right_last
    names = list(map(pair.names.__getitem__, written.tolist()))
    groups = ["".join(names[start:end]) for start, end in pairwise([0, *np.cumsum(n_left + n_right).tolist()])]
    pairs, links = np.unique((left[left_last] << 32) | right[right_last], return_inverse=True)
    first = np.searchsorted(left_until[1:], np.append(0, np.cumsum(n_left)), "right")  # link of each word
    n_links = np.diff(first)
    numbers = np.zeros(len(pairs), np.int64)
    rows = []
    for words in split:
        at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        if not n_left[at].all():  # a word that isn't given back leaves the whole text without tokens
            at = at[:0]
        found = links[_slices(first[at], n_links[at])]
        np.add.at(numbers, found, 1)
        rows.append({"n_left": int(n_left[at].sum()), "n_right": int(n_right[at].sum()), "n_groups": len(found),
                     "n_links": len(found), "groups": "".join(map(groups.__getitem__, at.tolist()))[:-1],
                     "block": block, "links": found.astype("<i4").tobytes(), "pairs": None, "numbers": None})
    rows[0] |= {"pairs": pairs, "numbers": numbers}
    yield from rows


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def align_tokens(docs: DataFrame, left_definition: str, right_model: bytes,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes, for every text.

    ``left_definition`` is a byte-level BPE tokenizer in JSON, ``right_model`` a
    SentencePiece model with a leading space. Returns id, n_left, n_right, n_groups,
    n_links and ``groups``: the ids of each group as ``1,2|3``, joined by semicolons.
    :func:`count_links` uses up the other columns. Texts that are null or empty, or that
    a tokenizer doesn't give back byte by byte, have no tokens. Every row has its own
    result, also where ids are null or repeated; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((left_definition, right_model))  # two vocabulary files of some MB
    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("_text"))
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(
        "n_left long, n_right long, n_groups long, n_links long, groups string, "
        "block long, links binary, pairs array<long>, numbers array<long>")])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in _blocks(value.as_py() for value in batch["_text"]):
                found = pa.Table.from_pylist(list(_aligned(_tokenizers(*shared.value), texts, block)), pa.schema([
                    *((name, pa.int64()) for name in ("n_left", "n_right", "n_groups", "n_links")), ("groups", pa.string()),
                    ("block", pa.int64()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("numbers", pa.list_(pa.int64()))]))
                yield from found.add_column(0, id_col, batch[id_col].slice(at, len(texts))).to_batches()
                at += len(texts)
                block += 1

    return rows.mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Adds how common the links of each text are in all texts.

    ``aligned`` comes from :func:`align_tokens`, written once, as it is read twice; more
    columns are kept. A pair's count is the number of links in all texts that link its
    ids. ``n_best`` counts the links whose count is the highest of their right id, ties
    included; ``count_sum`` sums the counts over the links.
    """
    blocks = aligned.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "numbers")).alias("place", "found")).select(
        "block", "place", F.col("found.pairs").alias("pair"), F.col("found.numbers").alias("number"))
    same_right = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))  # as many rows as left ids at most
    totals = (blocks.groupBy("pair").agg(F.sum("number").alias("total"))
              .withColumn("best", F.col("total") == F.max("total").over(same_right)))
    counted = blocks.join(totals, "pair").select(F.col("block").alias("_block"), "place", "total", "best")
    kept = StructType([field for field in aligned.schema if field.name not in _LINKS])

    def add(texts: pa.Table, counts: pa.Table) -> pa.Table:
        place = counts["place"].to_numpy()
        total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        total[place], best[place] = counts["total"].to_numpy(), counts["best"].to_numpy()
        links = [np.frombuffer(value.as_py(), "<i4") for value in texts["links"]]
        return (texts.select(kept.names)
                .append_column("n_best", pa.array([int(best[found].sum()) for found in links], pa.int64()))
                .append_column("count_sum", pa.array([int(total[found].sum()) for found in links], pa.int64())))

    return (aligned.select(*kept.names, "block", "links").groupBy("block").cogroup(counted.groupBy("_block"))
            .applyInArrow(add, StructType([*kept]).add("n_best", "long").add("count_sum", "long")))
