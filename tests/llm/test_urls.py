import random

import pytest

from civicledger.llm import urls


def slow_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        if ("." + host).endswith("." + name) and path.startswith(slash + start):
            fits.append((name.count("."), len(start) + len(slash), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


ADDRESSES = [None, "", "no address", "http://", "http://org", "http://Example.ORG/es/x?y#z", "https://a.example.org/en/12",
             "https://example.org/en/21", "https://badexample.org/es/", "http://x.com/de/", "http://com/de/a://b",
             "http://x.com/De/", "http://org./a", "//example.org/es/", "http://Éa.net/ü?/es/", "http://a.com#/de/",
             "http://a.com/de", "http://a.com:80/de/", "x://b.org/\nes/", "http://a.com/" + "d/" * 40000]


def test_rules_against_brute_force(spark):
    draws = random.Random(5)
    made = [f"http://{'.'.join(draws.choices(['a', 'b', 'net'], k=draws.randint(1, 4)))}/"
            f"{''.join(draws.choices(['x', 'y', '/'], k=draws.randint(0, 6)))}" for _ in range(400)]
    rules = list({rule: (rule, draws.choice(["allow", "block"])) for rule in (
        ".".join(draws.choices(["a", "b", "net"], k=draws.randint(1, 3)))
        + draws.choice(["", "/" + "".join(draws.choices(["x", "y", "/"], k=draws.randint(0, 4)))]) for _ in range(60))}.values())
    pages = spark.createDataFrame([(u, 1) for u in [*ADDRESSES, *made]], "url string, rule int")
    for some in (urls.PAGE_RULES, rules, []):
        got = urls.judge_addresses(pages, some).select("url", "host", "path", "rule", "verdict").collect()
        assert len(got) == len(ADDRESSES) + len(made)
        for r in got:
            assert tuple(r)[1:] == slow_verdict(r.url, some), r.url


def test_allowed_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([("http://a.com/de/1", "x"), ("http://a.com/fr/1", "y"), (None, "z")], "host string, verdict string")
    got = urls.allowed_pages(pages, urls.PAGE_RULES, "host")
    assert got.columns == ["host", "verdict"] and {r.verdict for r in got.collect()} == {"y", "z"}
    assert urls.allowed_pages(pages.limit(0), urls.PAGE_RULES, "host").count() == 0


def test_rules_have_a_size_limit(spark, monkeypatch):
    monkeypatch.setattr(urls, "RULE_BYTES", 10)
    with pytest.raises(ValueError, match="bytes of rules"):
        urls.judge_addresses(spark.createDataFrame([("",)], "url string"), urls.PAGE_RULES)


def test_judged_pages(spark, sf_small):
    got = urls.judged_pages(spark, sf_small)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    rows = got.collect()
    assert len(rows) == len(pages) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        assert tuple(r)[1:] == slow_verdict(pages[r.page_id], urls.PAGE_RULES)
