"""URL verdicts against a plain search through the rules."""

from tablewise.llm.queries import URL_RULES
from tablewise.llm.urls import blocked_bloom, judge_urls, listed


def by_rules(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_same_as_plain_search(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    odd = [None, "", "no scheme", "http://", "http:///en/", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en/",
           "http://a.example.com/en/b", "http://notexample.com/en/", "http://com/", "http://x.net/es", "http://x.net/es/",
           "http://x.net?/es/", "a://b://c.net/fr/", "http://x.net/fr/\nq", "http://x.org/a", "http://www.x.org/a/"]
    pages = pages.unionByName(spark.createDataFrame(
        [(10_000 + i, url) for i, url in enumerate(odd)], "page_id long, url string"))
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = judge_urls(pages, URL_RULES).collect()
    assert len(rows) == len(urls)
    first = {}
    for r in sorted(rows, key=lambda r: r.page_id):
        host, path, rule, verdict = by_rules(urls[r.page_id])
        again = r.canonical is not None and first.setdefault(r.canonical, r.page_id) < r.page_id
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if again else "allow"))


def test_pages_told_apart_by_their_query(spark):
    urls = ["http://x.org/list?page=1", "http://x.org/list?page=2", "http://x.org/list", "http://x.org/list?page=2&a=b",
            "http://www.x.org/list.html?utm_source=y&a=b&&ref=z&page=2#top", "http://x.org/list/?ref=z", "http://x.org/list?",
            "http://x.org/list?refs=z", "http://x.org/list?a=1&a=2", "http://x.org/list?a=2&a=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {r.page_id for r in judge_urls(pages, URL_RULES).collect() if r.verdict == "block"}
    assert blocked == {4, 5, 6}


def test_filter_keeps_every_listed_key(spark):
    listing = spark.range(0, 3000, 3).selectExpr("cast(id AS string) AS key").unionByName(
        spark.createDataFrame([(None,)], "key string"))
    rows = spark.range(3000).selectExpr("cast(id AS string) AS key", "id")
    assert {r.id for r in listed(rows, listing, "key").collect()} == set(range(0, 3000, 3))
    assert blocked_bloom(listing, "key").any()
    assert listed(rows, listing.limit(0), "key").count() == 0
