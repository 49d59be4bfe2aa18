"""Web archives: an exact round trip, and record-like text inside pages."""

import hashlib

from tablewise.llm.queries import archived_pages
from tablewise.llm.warc import read_archives, record_number, record_spans, write_archives


def expected(rows):
    last = {}
    for page, html in rows:
        if len((html or "").encode()) >= 1000 and page is not None:
            last[html] = max(page, last.get(html, page))
    out = []
    for page, html in rows:
        data = (html or "").encode()
        repeats = html in last and page != last[html]
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if repeats else "response",
                    last[html] if repeats else None))
    return sorted(out, key=repr)


def test_round_trip(spark, scratch):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up, inside a page
    pages = ["", None, "short", "short", record, record * 20, record * 20, "é" * 700, "é" * 700, "WARC/1.1\r\n", "a\r\n\r\n",
             "\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\n", "x" * 3_000_000, "é" * 700]
    rows = [(i, f"http://a/{i}\r\nX: 1", html) for i, html in enumerate(pages)] + [(3, None, "short"), (None, "u", "y" * 2000),
                                                                                (None, "u", "é" * 700)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    docs.write.parquet(f"{scratch}/pages.parquet")
    got = archived_pages(spark, scratch).collect()
    assert sorted(map(tuple, got), key=repr) == expected([(p, h) for p, _, h in rows])
    write_archives(docs, f"{scratch}/archives")
    payloads = {r.id: bytes(r.payload) for r in read_archives(spark, f"{scratch}/archives").where("type = 'response'")
                .withColumn("id", record_number("record_id")).collect()}
    assert all(payloads[i] == (html or "").encode() for i, html in enumerate(pages) if i in payloads)


def test_table(spark, sf001):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    assert sorted(map(tuple, archived_pages(spark, sf001).collect()), key=repr) == expected(rows)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_chain_ends_at_damage():
    good = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    bad = b"WARC/1.0\r\nContent-Length: 7\r\n\r\nab\r\n\r\n"
    assert len(record_spans(good * 5)) == 5
    assert len(record_spans(good * 2 + bad + good)) == 3
    assert record_spans(b"") == record_spans(b"x" + good) == []
