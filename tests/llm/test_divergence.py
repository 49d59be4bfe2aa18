"""Source comparison against exact arithmetic on plain dictionaries."""

import re
from collections import Counter, defaultdict

from tablewise.llm import divergence
from tablewise.llm.divergence import audit_sources


def plain_audit(rows):
    """All rows of the result from (text, lang, source) triples."""
    counts, texts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word)
                 for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        group = (lang or "", source or "")
        groups.add(group)
        counts[group].update(words)
        texts[group[0]].update(set(words))
    result = []
    for lang in {lang for lang, _ in groups}:
        kept = sorted(word for word, n in texts[lang].items() if n >= 3)
        sources = sorted(source for group_lang, source in groups if group_lang == lang)

        def shares(count, kept=kept):
            total = sum(count[word] for word in kept) + len(kept)
            return {word: 1 + 10**9 * (count[word] + 1) // total for word in kept}
        whole = shares(sum((counts[lang, source] for source in sources), Counter()))
        by_source = {source: shares(counts[lang, source]) for source in sources}
        for source, p in by_source.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), other.encode())
                     for other, q in by_source.items() if other != source]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode())
                     for w in kept if counts[lang, source][w] and p[w] > whole[w]]
            result += [(lang, source, part, item.decode(), -value, rank)
                       for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200]))
                       for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def audited(docs, **columns):
    return sorted(tuple(row) for row in audit_sources(docs, **columns).collect())


def test_same_as_plain_audit(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source")
    odd = [(None, None, None), ("", "xx", None), ("one", "xx", "b"), ("Über ÜBER über", None, "a"), ("a b_c d'e", None, "b"),
           ("a A a", None, "b"), ("a b", None, None), ("a\u0085b é", None, "a"), ("lone", "yy", "only")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).cache()
    expected = plain_audit(docs.collect())
    assert audited(docs) == expected
    assert {part for _, _, part, *_ in expected} == {"pair", "term"}
    # the same when counts are passed on early and words are dealt to several buckets
    monkeypatch.setattr(divergence, "BUCKET_COUNTS", 5000)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 800)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 64)
    assert audited(docs.repartition(3)) == expected


def test_many_equal_words_and_clashing_columns(spark):
    words = " ".join(chr(0x4e00 + i) + "x" for i in range(700))
    rows = [(words, "en", "a", 1, 2)] * 3 + [("common words", "en", "b", 1, 2)] * 3 + [("word " * 100_000, "en", "b", 1, 2)]
    docs = spark.createDataFrame(rows, "body string, tongue string, origin string, value int, rank int")
    expected = plain_audit([row[:3] for row in rows])
    assert audited(docs, text_col="body", lang_col="tongue", source_col="origin") == expected
    assert sum(row[1:3] == ("a", "term") for row in expected) == 200


def test_empty_table(spark):
    assert audited(spark.createDataFrame([], "text string, lang string, source string")) == []
