"""Packing: whole token sequences, no gaps, and few sequences."""

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tokenizers import Tokenizer

from tablewise.llm.packing import LENGTH, WordTokenizer, pack_documents, packing_plan


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def fewest(sizes, capacity):
    """Least number of sequences, by trying all ways."""
    best = [len(sizes)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - sizes[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - sizes[i]])
    place(0, [])
    return best[0]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_plan_holds_every_piece_in_few_sequences(sizes):
    counts = np.bincount(sizes, minlength=21)
    plan = packing_plan(counts, 20)
    held = np.zeros(21, int)
    for content, times in plan:
        assert times > 0
        assert sum(size * each for size, each in content) <= 20
        for size, each in content:
            held[size] += each * times
    assert (held == counts).all()
    assert sum(times for _, times in plan) <= fewest(sorted(sizes, reverse=True), 20) * 11 / 9 + 1


def test_documents(spark, sf0001, definition):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    odd = [None, "", " ", "word " * 4095, "word " * 4096, "word " * 9000, "Don't  \t\x1c stop here\r\ńa", "İΣ ΑΣ", "\0"]
    rows += [(9000 + i, t) for i, t in enumerate(odd)] + [(None, "a b"), (9100, "same"), (9100, "same")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), definition).collect()
    expected = []
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc, i, s, len(ids[s:s + LENGTH]), zlib.crc32(ids[s:s + LENGTH].tobytes()))
                     for i, s in enumerate(range(0, len(ids), LENGTH))]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= LENGTH
    assert len(filled) <= sum(filled.values()) / LENGTH * 1.02 + 1


def test_empty_table(spark, definition):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0


@pytest.fixture(scope="module")
def tokenizers(definition):
    return Tokenizer.from_str(definition), WordTokenizer(definition)


WORDS = ["HAKKINDAKİ", "İ", "<|ENDOFTEXT|>", "<|endoftext|>", "Straße", "ΟΔΟΣ", "东京", "é", "e\u0301", "A", "don't", "x1", "'s",
         ",", ".", "!?", "\t", "\u00a0", " ", " ", "\n", "🙂", "ǅ", "ﬁ", "ь", "the", "The"]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map("".join), min_size=1, max_size=5))
def test_ids_are_those_of_the_tokenizer(tokenizers, texts):
    plain, words = tokenizers
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [
        plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_are_tokenised_without_offsets(definition):
    words = WordTokenizer(definition)
    tokenizer, words.tokenizer = words.tokenizer, SimpleNamespace(encode_batch_fast=words.tokenizer.encode_batch_fast)
    texts = ["Some words, some more.", "", "x1 <|endoftext|>"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
