"""Token alignment against a plain walk over the byte offsets."""

import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewise.llm.alignment import TokenizerPair, _aligned, align_tokens, count_links, overlap_groups
from tablewise.llm.common import written


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def vocabularies():
    return vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")


def plain_groups(left_ends, right_ends):
    """Each side's tokens between two borders that both sides have."""
    common = sorted(set(left_ends) & set(right_ends))
    return tuple([bisect_left(common, end) for end in ends] for ends in (left_ends, right_ends))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 70))
def test_groups_end_where_both_sides_end(left, right, end):
    sides = [sorted({*side, end}) for side in (left, right)]
    found = overlap_groups(*map(np.array, sides))
    assert tuple(groups.tolist() for groups in found) == plain_groups(*sides)


def plain_alignment(texts, definition, model):
    """Every column of the result by loops over tokens, from the tokens' own texts."""
    left, right = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    left.encode_special_tokens = True
    aligned = {}
    for key, text in texts.items():
        a = left.encode(f" {text}", add_special_tokens=False)
        b = right.encode(text or "")
        pieces = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                  else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != f" {text}".encode():
            aligned[key] = ([], [], [])
            continue
        sizes = [len(token) for token in a.tokens]  # a letter for each byte
        left_ends, right_ends = np.cumsum(sizes).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
        of_left, of_right = plain_groups(left_ends, right_ends)
        groups = [([], []) for _ in range(of_left[-1] + 1)]
        for side, (ids, numbers) in enumerate(((a.ids, of_left), (b, of_right))):
            for i, n in zip(ids, numbers, strict=True):
                groups[n][side].append(i)
        aligned[key] = (a.ids, b, groups)
    counts = Counter((a[-1], b[-1]) for _, _, groups in aligned.values() for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return {key: (len(a), len(b), len(groups), len(groups),
                  ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
                  sum(counts[x[-1], y[-1]] == best[y[-1]] for x, y in groups),
                  sum(counts[x[-1], y[-1]] for x, y in groups))
            for key, (a, b, groups) in aligned.items()}


def found_alignment(docs, vocabularies, **columns):
    rows = count_links(written(align_tokens(docs, *vocabularies, **columns), "token-groups"))
    return [(r[0], (r.n_left, r.n_right, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)) for r in rows.collect()]


def test_same_as_plain_alignment(spark, sf0001, vocabularies):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").limit(60)
    odd = [(-1, None), (-2, ""), (-3, " "), (-4, "the cat. The  cat!\n\n\tthe"), (-5, "naïve 東京 🙂 straße"),
           (-6, "see <|endoftext|> and <s> and <0x41> here"), (-7, "a ▁ b"), (-8, "x\x00y"), (-9, "the cat " * 30_000),
           (-10, "z" * 3000)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "'x' AS lang"))
    expected = plain_alignment({r.doc_id: r.text for r in docs.collect()}, *vocabularies)
    found = found_alignment(docs.repartition(3), vocabularies)
    assert len(found) == len(expected)
    assert dict(found) == expected
    assert expected[-7][0] == 0 and expected[-6][0] > 0


def test_repeated_rows_null_ids_and_clashing_columns(spark, vocabularies):
    docs = spark.createDataFrame([(None, "one two", 1, "a"), (None, "one two", 2, "b"), (2**60 + 1, "two", 3, "c"),
                                  (2**60 + 1, "two", 3, "c")], "name long, body string, block int, links string")
    found = found_alignment(docs, vocabularies, id_col="name", text_col="body")
    assert sorted(key or 0 for key, _ in found) == [0, 0, 2**60 + 1, 2**60 + 1]
    assert all(result[5] == result[3] for _, result in found)
    assert {result[6] for _, result in found} == {2 + 4, 4}


def test_tables_without_texts(spark, vocabularies):
    assert found_alignment(spark.createDataFrame([], "doc_id long, text string"), vocabularies) == []
    only_empty = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert {result for _, result in found_alignment(only_empty, vocabularies)} == {(0, 0, 0, 0, "", 0, 0)}


@pytest.fixture(scope="module")
def pair(vocabularies):
    return TokenizerPair(*vocabularies)


PARTS = [" ", " ", " ", "\n", "\t", "\u00a0", "\x1c", "\x85", "\u3000", "the", "The", "don't", "'s", "x1", "12", ".", "?!", "é", "e\u0301",
         "\u0301", "東京", "🙂", "▁", "\0", "<s>", "<|endoftext|>", "<0x41>"]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=5))
def test_texts_put_together_from_words(pair, vocabularies, texts):
    expected = plain_alignment(dict(enumerate(texts)), *vocabularies)
    found = list(_aligned(pair, texts, 0))
    assert [(r["n_left"], r["n_right"], r["n_groups"], r["n_links"], r["groups"]) for r in found] == [
        expected[i][:5] for i in range(len(texts))]
    assert sum(found[0]["numbers"]) == sum(r["n_links"] for r in found)


def test_every_word_is_tokenised_once(vocabularies):
    pair, seen = TokenizerPair(*vocabularies), []
    encode = pair.right.encode
    pair.right.encode = lambda texts, **how: seen.extend(texts) or encode(texts, **how)
    rows = list(_aligned(pair, ["one two two", "two one", ""], 0))
    assert sorted(seen) == ["one", "two"]
    assert [r["n_links"] for r in rows] == [3, 2, 0]
