from __future__ import annotations

from possum.llm.url_filter import Rule, judge_pages

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
# Made-up pages: page_id, url, html, and the expected host, path, rule and verdict.
PAGES = [
    (1, "http://a.org/x", '<link rel="canonical" href="https://bad.net/y">', "a.org", "/x", None, "block"),
    (2, "https://a.org/x#part", "", "a.org", "/x", None, "block"),
    (3, "http://c.org/z", "<meta http-equiv=refresh content='0; url=http://a.org/x'>", "c.org", "/z", None, "block"),
    (4, "http://www.example.net/en/1", "<LINK href=//bad.net/y REL=canonical />", "www.example.net", "/en/1", "example.net/en/", "allow"),
    (5, "http://c.org/q/w", "<link rel=canonical href=z>", "c.org", "/q/w", None, "allow"),
    (6, "http://c.org/q/z", None, "c.org", "/q/z", None, "allow"),
    (7, None, "x", "", "", None, "allow"),
    (8, "HTTP://UP.ORG/fr/?a", "<link rel='canonical' href='/fr/'>", "up.org", "/fr/", "org/fr/", "allow"),
    (9, "ftp://d.org", "<link rel=stylesheet href=http://bad.net/y>", "d.org", "", None, "allow"),
    (10, "no address", None, "", "", None, "allow"),
    (11, "http://mynet/a", None, "mynet", "/a", None, "allow"),
    (12, "http://example.net/en", None, "example.net", "/en", "net/", "block"),
    (13, "x://example.com/de/?u=http://b.org/fr/", None, "example.com", "/de/", "example.com/de/", "block"),
    (13, "http://net", None, "net", "", None, "allow"),
    (None, "http://É.com/", None, "É.com", "/", None, "allow"),
    (14, "http://e.org/x", '<link rel="canonical" href="https://home.net/">', "e.org", "/x", None, "block"),
    (15, "http://f.org/x", "<meta http-equiv=refresh content='0; url=http://start.net'>", "f.org", "/x", None, "block"),
]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame([p[:3] for p in PAGES], "page_id long, url string, html string")
    got = judge_pages(pages, RULES).select("page_id", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((p[0], *p[3:])) for p in PAGES)
