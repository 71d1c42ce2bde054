from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from staysight.llm.url_rules import judge_urls, mine_rules, url_site, url_tokens, urls_with_rule

# Addresses made up for the test.
EXPECTED = {
    "http://www.Example.ORG/en/2?x": ("www.example.org", "/en/2", "org/", "allow"),
    "https://m.example.org/en/10": ("m.example.org", "/en/10", "example.org/en/1", "block"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "https://example.org/es/3#top": ("example.org", "/es/3", "example.org/es/", "block"),
    "https://example.org": ("example.org", "", None, "allow"),
    "ftp://shop.com/fr/?u=http://x.org/": ("shop.com", "/fr/", "com/fr/", "allow"),
    "http://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://example.net:80/en": ("example.net:80", "/en", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_listed_rules(spark):
    rows = [(i, url) for i, url in enumerate(EXPECTED)] + [(0, next(iter(EXPECTED))), (None, "http://x.org/")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("clash"))
    nothing = spark.createDataFrame([], "url string, blocked boolean")
    found = judge_urls(pages, labelled=nothing).collect()
    assert len(found) == len(rows)
    urls = list(EXPECTED)
    for r in found:
        if r.page_id is not None:
            assert (r.host, r.path, r.rule, r.verdict) == EXPECTED[urls[r.page_id]]
    assert judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_match_brute_force(spark):
    urls = [(f"http://s{i}.example/{'ads' if i % 3 == 0 else 'news'}/{i}{'?ref=1' if i % 2 else ''}", i % 3 == 0 and i % 2 == 1)
            for i in range(120)]
    rules = mine_rules(spark.createDataFrame(urls, "url string, blocked boolean"), 0.1, 0.9).cache()
    wanted = [sorted(r.tokens) for r in rules.collect()]
    assert [["field:ref"], ["path:ads"]] in wanted and [["path:ads"]] not in wanted
    new = ["http://z.example/ads/7?ref=2", "http://z.example/ads/7", "http://z.example/news/?ref=2", "http://other/ads?a=1&ref", None]
    found = urls_with_rule(spark.createDataFrame([(u,) for u in new + new], "url string"), rules)
    assert sorted(r.url for r in found.collect()) == [new[3], new[0]]
    rules.unpersist()


def test_block_of_one_site_stays_there(spark):
    # Addresses made up for the test.
    urls = [f"http://{host}/{lang}/{i}" for host in ("example.org", "example.com", "example.net") for lang in ("es", "fr")
            for i in range(20, 40)]
    pages = spark.createDataFrame(list(enumerate(urls + ["http://m.example.net/es/1"])), "page_id long, url string")
    found = judge_urls(pages).where("verdict = 'block'").select("host", "path", "rule").collect()
    assert len(found) == 20 and {(r.host, r.path[:4], r.rule) for r in found} == {("example.org", "/es/", "example.org/es/")}


def test_mined_rule_holds_for_its_sites_or_for_all(spark):
    # Addresses made up for the test.
    labelled = [(f"http://a.bad.example/x/{i}", True) for i in range(20)] + [
        (f"http://s{i % 4}.example/{'ads' if i % 2 else 'news'}/{i // 4}", i % 2 == 1) for i in range(40)] + [
        (f"http://t{i % 4}.example/ads/{i // 4}", True) for i in range(20)]
    rules = mine_rules(spark.createDataFrame(labelled, "url string, blocked boolean"), 0.1, 0.9)
    new = ["http://b.bad.example/x/1", "http://good.example/x/1", "http://good.example/ads/1", "http://good.example/news/1"]
    found = urls_with_rule(spark.createDataFrame([(u,) for u in new], "url string"), rules)
    assert sorted(r.url for r in found.collect()) == [new[0], new[2]]


def test_sites(spark):
    hosts = {"www.Example.org:80": "example.org", "u@m.shop.co.uk": "shop.co.uk", "10.0.0.12": "10.0.0.12", "localhost": "localhost"}
    urls = spark.createDataFrame([(f"http://{h}/a.b", s) for h, s in hosts.items()], "url string, site string")
    assert urls.where(url_site(F.col("url")) != F.col("site")).count() == 0


def test_agrees_with_trying_every_combination(spark):
    # Addresses made up for the test.
    pick = random.Random(7)
    address = lambda: "http://{}.example/{}/{}?{}".format(
        pick.choice("abcd"), pick.choice(["ads", "news"]), pick.choice(["x", "y"]), "&".join(f"{f}=1" for f in "pqr" if pick.random() < 0.5))
    labelled = {url: "ads" in url and "p=" in url or pick.random() < 0.15 for url in (address() for _ in range(90))}
    table = spark.createDataFrame(list(labelled.items()), "url string, blocked boolean")
    new = sorted({address() for _ in range(60)} | set(labelled))
    of = {r.url: set(r.tokens) for r in spark.createDataFrame([(u,) for u in new], "url string").select("url", url_tokens(F.col("url")).alias("tokens")).collect()}
    site = lambda url: url[7:].split("/")[0]
    expected, least = set(), max(5, 0.05 * len(labelled))
    tokens = sorted(set().union(*(of[u] for u in labelled)))
    for size in range(1, 6):
        for combination in map(set, itertools.combinations(tokens, size)):
            having = [u for u in labelled if combination <= of[u]]
            blocked = [u for u in having if labelled[u]]
            if len(blocked) >= least and len(blocked) >= 0.8 * len(having):
                sites = {"example" if site(u) == "example" else ".".join(site(u).split(".")[-2:]) for u in blocked}
                expected |= {u for u in new if combination <= of[u] and (len(sites) >= 3 or ".".join(site(u).split(".")[-2:]) in sites)}
    rules = mine_rules(table, 0.05, 0.8)
    found = urls_with_rule(spark.createDataFrame([(u,) for u in new], "url string"), rules)
    assert expected and {r.url for r in found.collect()} == expected


def test_long_queries_yield_few_rules(spark):
    # Addresses made up for the test.
    fields = "&".join(f"f{i}=1" for i in range(30))
    labelled = [(f"http://a{i}.example/x?{fields}", True) for i in range(10)] + [(f"http://b{i}.example/y/{i}", False) for i in range(20)]
    labelled += [("http://c.example/z?" + "&".join(f"g{i}=1" for i in range(30)), True)]
    rules = mine_rules(spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert 0 < len(rules) < 10 and not any("field:g1" in one_of for r in rules for one_of in r.tokens)
