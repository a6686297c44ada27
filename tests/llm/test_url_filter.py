"""URL rules against a plain loop over all of them, on odd URLs."""

import random

from tickvault.llm import url_filter
from tickvault.llm.queries import URL_RULES
from tickvault.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    ends = [rest.find(c) for c in "/?#" if c in rest]
    host = rest[: min(ends, default=len(rest))]
    path = rest[len(host) :]
    ends = [path.find(c) for c in "?#" if c in path]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path[: min(ends, default=len(path))]


def judged(url, rules):
    host, path = parts(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (host, path, best and best.host + best.path, best.verdict if best else ALLOW)


def test_matches_a_loop_over_all_rules(spark):
    rng = random.Random(4)
    hosts = ["example.org", "EXAMPLE.org", "a.example.org", "badexample.org", "x.com", "com", "b.é.com", "org", "", "net"]
    tails = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/de/", "/en/2#a", "/fr/a/é", "/de/\n1", "?q=://org/", "#/es/"]
    urls = [None, "", "no scheme", "org/", "://", "a://b://example.org/es/"]
    urls += [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{t}" for h in hosts for t in tails]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, rule string, host int")
    rows = filter_urls(spark, pages, URL_RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == judged(urls[row.page_id], URL_RULES), urls[row.page_id]


def test_equal_keys_are_told_apart_by_their_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "_digest", lambda text: len(text) % 3)
    rules = [UrlRule(BLOCK, f"h{i}.org", "/" + "p" * (i % 4)) for i in range(40)]
    url_filter.write_rule_index(rules, str(tmp_path / "rules"))
    index = url_filter.RuleIndex(str(tmp_path / "rules"))
    texts = [(r.host + r.path).encode() for r in rules] + [b"h1.org/q", b""]
    found = index.find(texts)
    assert (found[:40] >= 0).all() and len(set(found[:40])) == 40 and (found[40:] == -1).all()


def test_without_rules_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [tuple(r) for r in filter_urls(spark, pages, [], default=BLOCK).collect()] == [(1, "a.org", "/", None, BLOCK)]
    assert filter_urls(spark, pages.limit(0), URL_RULES).collect() == []
