"""URL rules, the list of blocked URLs and its filter against plain Python.  All URLs are made up for the tests."""

import random
import re

from labtally.llm import url_filter
from labtally.llm.url_filter import UrlRule

RULES = [UrlRule("allow", "com", "/"), UrlRule("block", "a.com", "/en/"), UrlRule("allow", "www.a.com", "/en/"), UrlRule("block", "net", "/es/"), UrlRule("allow", "net", "/es/x/")]
SCHEMA = "page_id long, url string, block string, lane_0 string, canonical_url int, Listed_Url int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(url, listed):
    """(host, path, rule, verdict) by reading the URL from left to right."""
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.split("[/?#]", rest)[0]
    path, host = re.split("[?#]", rest[len(host) :])[0], lower(host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    key = host.removeprefix("www.") + path.rstrip("/")
    return host, path, None, "block" if host and key in listed else "allow"


def test_equals_plain_search(spark):
    rnd = random.Random(4)
    hosts = ["a.com", "WWW.A.com", "xa.com", "b.a.com", "net", "b.NET", "xnet", "c.org", "www.c.org", "ÉC.org", ""]
    paths = ["", "/", "/en/", "/en", "/es/", "/es/x/y", "/En/", "/p//", "/p?q=/en/", "#/es/", "/p\nq", "/x://y/"]
    urls = [None, "", "a.com/en/", "://", "http:/a.com", *(f"{rnd.choice(['http', 'HTTPS', ''])}://{h}{p}" for h in hosts for p in paths)]
    urls += [f"https://c.org/{i}" for i in range(3000)]
    listed = {"c.org/p", "c.org", "xnet/en", *(f"c.org/{i}" for i in range(0, 3000, 3))}
    pages = spark.createDataFrame([(i, u, "own", "lane", 1, 2) for i, u in enumerate(urls * 2)], SCHEMA)
    unwanted = spark.createDataFrame([(u,) for u in [*listed, "c.org/p", None]], "url string")
    got = url_filter.judge(pages, RULES, unwanted)
    assert got.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    rows = got.collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls) * 2))
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == brute_force(r.url, listed), r.url
        assert (r.block, r.lane_0, r.canonical_url, r.Listed_Url) == ("own", "lane", 1, 2)


def test_false_positives_of_the_filter_are_allowed(spark, monkeypatch):
    """A filter of one block lets nearly everything through; the exact join decides."""
    monkeypatch.setattr(url_filter, "FILTER_BLOCKS", 1)
    pages = spark.createDataFrame([(i, f"http://c.org/{i}") for i in range(400)], "page_id long, url string")
    listed = spark.createDataFrame([(f"c.org/{i}",) for i in range(0, 400, 2)], "url string")
    assert all((r.verdict == "block") == (r.page_id % 2 == 0) for r in url_filter.judge(pages, [], listed).collect())


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://c.org/")], "page_id long, url string")
    nothing = spark.createDataFrame([], "url string")
    assert url_filter.judge(pages.limit(0), RULES, nothing).count() == 0
    assert url_filter.judge(pages, [], nothing).first().verdict == "allow"
