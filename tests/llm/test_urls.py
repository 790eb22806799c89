"""URL rules given by hand and mined from the URLs they decide."""

import re

from contrail.llm.urls import RULES, judge_urls, judged_pages


def by_hand(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c.group(0).lower(), m.group(1)), m.group(2)) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_given_rules_over_the_pages(spark, odd_dir):
    pages = judged_pages(spark, odd_dir).collect()
    assert len(pages) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    for r in pages:
        host, path, rule, verdict = by_hand(r["url"])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.Net/en/x", "http://net", "x://net/", "http://a.b?u=http://c.net/", "http://notnet/", "http://É.net/" + "p/" * 50_000, "http://org/fr/", "http://x.example.com/de/#a", "http://x.example.com/de/#a"]
    pages = spark.createDataFrame([(i, u, "r", 0.5) for i, u in enumerate(urls)], "page_id long, url string, Rule string, tokens double")
    out = judge_urls(pages)
    assert out.columns == ["page_id", "url", "tokens", "host", "path", "rule", "verdict", "mined_rule", "confidence"]
    rows = out.collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r["host"], r["path"], r["rule"]) == by_hand(r["url"])[:3]
    assert judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_carry_over(spark):
    """Ad folders blocked on one domain are found on others; a token that blocked URLs merely share is not a rule."""
    urls = [f"http://s{i}.one.test/{'ads' if i % 3 == 0 else 'news'}/{i}" for i in range(600)]
    urls += ["http://other.test/ads/1", "http://other.test/news/1"]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    out = judge_urls(pages, rules=(("block", "one.test", "/ads/"), ("allow", "one.test", "/news/")))
    got = {r["url"]: (r["verdict"], r["mined_rule"]) for r in out.where("rule is null").collect()}
    assert got == {"http://other.test/ads/1": ("block", "folder=ads"), "http://other.test/news/1": ("allow", None)}
