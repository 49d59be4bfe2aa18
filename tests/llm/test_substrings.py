"""Repeated strings against a brute-force search."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tablewise.llm import substrings


def brute_force(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        rank = (1 << 63) if doc is None else doc
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(first.get(data[i:i + 50], rank), rank)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        rank = (1 << 63) if doc is None else doc
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < rank:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def odd_rows(sf0001):
    """Texts of the table and odd ones made up for the test."""
    import pyarrow.parquet as pq
    texts = pq.read_table(f"{sf0001}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    rows = [(r["doc_id"], r["text"]) for r in texts]
    passage = "A passage that stands in many of the texts, word for word, é and ü included, and is long."
    rows += [(1000 + i, f"{i} before. {passage} After {i * 7}.") for i in range(60)]
    rows += [(2000, None), (2001, ""), (2002, "short"), (2003, "x" * 500), (2004, "x" * 70), (2005, "ab" * 300),
             (2006, passage[:50]), (2006, passage[:51]), (2007, "é" * 40), (None, "é" * 41), (2008, rows[0][1]),
             (2008, rows[0][1])]
    return rows


@pytest.mark.parametrize("settings", [{}, {"FREQUENT": 5, "PART_BYTES": 3000},
                                      {"FREQUENT": 2, "SURROUNDINGS": 2, "PART_BYTES": 3000}])
def test_same_as_brute_force(spark, odd_rows, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(substrings, name, value)
    docs = spark.createDataFrame(odd_rows, "doc_id long, text string")
    got = substrings.remove_repeated_strings(docs, block_bytes=100_000).drop("kept_text").collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(odd_rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeated_strings(docs).count() == 0


def test_suffix_array_and_prefixes():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 2, 700).astype(np.uint8)
    data[100:300] = data[400:600]
    order = substrings.suffix_array(data)
    text = data.tobytes()
    keys = [text[i:i + 50].ljust(50, b"\0") for i in order]
    assert keys == sorted(keys)
    shared = substrings.common_prefixes(data, order)
    for i in range(1, len(order)):
        a, b = text[order[i - 1]:][:50], text[order[i]:][:50]
        n = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert shared[i] == n


def test_only_varied_surroundings_make_an_anchor_frequent():
    everywhere, varied = np.uint64(5), np.uint64(9)
    sent = substrings._packed(np.repeat([everywhere, varied], [2, 2 + 10]))
    found = substrings._repeated(pd.DataFrame({"shard": 0, "block": range(1500), "anchors": [sent] * 1500}))
    assert {tuple(substrings._unpacked(a)) for a in found["anchors"]} == {(everywhere, varied)}
    assert {tuple(substrings._unpacked(a)) for a in found["frequent"]} == {(varied,)}


def test_parts_are_merged_only_for_anchors_larger_than_a_part(monkeypatch):
    monkeypatch.setattr(substrings, "PART_BYTES", 1000)
    slots = np.repeat([0, 1, 2, 3, 4, 7], [5, 6, 40, 3, 3, 10])
    parts = list(substrings._parts(np.full(len(slots), 70), slots))
    assert [p for together in parts for p in together] == list(zip(
        [0, *[last for together in parts for _, last in together][:-1]],
        [last for together in parts for _, last in together], strict=True))
    assert parts[-1][-1][1] == len(slots)
    held = [set(slots[together[0][0]:together[-1][1]].tolist()) for together in parts]
    assert held == [{0, 1}, {2}, {3, 4}, {7}] and [len(together) > 1 for together in parts] == [False, True, False, False]
