"""Near-duplicate classes against a comparison of all pairs of texts."""

import re
from collections import Counter

import numpy as np

from tablewise.llm.near_copies import near_copy_classes, overlaps, signatures
from tablewise.llm.shingles import shingles


def runs(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def by_all_pairs(rows):
    """Smallest id of the class of each row."""
    texts = sorted({text or "" for _, text in rows})
    bags, root = [runs(t) for t in texts], list(range(len(texts)))
    sizes = [sum(b.values()) for b in bags]
    holders = {}
    for i, bag in enumerate(bags):
        shared = Counter()
        for run, n in bag.items():
            for j, m in holders.setdefault(run, []):
                shared[j] += min(n, m)
            holders[run].append((i, n))
        for j, n in shared.items():
            if n / (sizes[i] + sizes[j] - n) >= 0.8:
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    number = {t: root[i] for i, t in enumerate(texts)}
    least = {}
    for i, text in rows:
        if i is not None:
            least[number[text or ""]] = min(i, least.get(number[text or ""], i))
    return sorted(((i, least.get(number[text or ""])) for i, text in rows), key=repr)


def test_same_as_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    text = next(r.text for r in docs.collect() if 1500 < len(r.text) < 3000)  # edited copies are made up from it
    edited = [text.replace(text[at:at + 9], "", 1) for at in range(100, 1400, 20)]
    odd = [None, "", "", "...", "one", "One!", "one two three four five", "one two three four five six", "la " * 9000,
           "la " * 8000, "la " * 4000, *edited]
    for i in range(60):  # a family of loosely similar texts, each with one close copy
        words = [f"{k} {i if k % 40 == i % 40 or k % 67 == i % 30 else ''}x" for k in range(300)]
        edited += [" ".join(words), " ".join([*words[:150], "more", *words[150:]])]
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(5000 + i, t) for i, t in enumerate(odd)]
    rows += [(5000, None), (None, "null id"), (6000, "x1 x2 x3"), (6000, "x1 x2 x3")]
    got = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == by_all_pairs(rows)


def test_copies_among_texts_that_share_most_runs(spark):
    texts, size = [], 300  # made-up pages of one site; unlike ones are alike by 0.77 or 0.78, copies by 0.82
    for family, own in enumerate((39, 36)):
        same = [f"f{family}w{k}" for k in range(size - own)]
        for i in range(2000):
            page = [f"f{family}p{i}w{k}" for k in range(own)]
            texts += [[*same, *page], [*same, *page[:own - 30], *(f"{w}new" for w in page[own - 30:])]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    pair = [[text.encode()] for _, text in rows]
    assert overlaps(pair[0], pair[1])[0] >= 0.8 > overlaps(pair[0], pair[2])[0]
    assert overlaps(pair[4000], pair[4001])[0] >= 0.8 > overlaps(pair[4000], pair[4002])[0]
    got = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.class_id != r.doc_id // 2 * 2] == []


def test_empty_table(spark):
    assert near_copy_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(100):
        words = rng.integers(0, 40, 200)
        other = np.where(rng.random(200) < 0.2, rng.integers(0, 40, 200), words)
        texts = [" ".join(map(str, w)).encode() for w in (words, other)]
        times, _ = signatures(*shingles(texts), 2)
        errors.append(np.mean(times[0] == times[1]) - overlaps(texts[:1], texts[1:])[0])
    assert abs(np.mean(errors)) < 0.02
