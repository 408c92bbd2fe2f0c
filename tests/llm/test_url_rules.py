"""Url rules: parsing, the longest rule, and blocks that reach other addresses."""

import random

import pytest
from pyspark.sql import functions as F

from innsight.llm import url_rules

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("tie.net", "/a", "block"), ("tie.net", "/a", "allow")]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_own_rules(spark, rules):
    cases = {
        "https://www.Example.org/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/123#top": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://example.org/en/23": ("example.org", "/en/23", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"), "http://a.com/De/": ("a.com", "/De/", None, "allow"),
        "http://a.org": ("a.org", "", None, "allow"), "http://a.org?/x": ("a.org", "", None, "allow"),
        "http://x.tie.net/ab": ("x.tie.net", "/ab", "tie.net/a", "allow"), "//a.com/de/": ("", "", None, "allow"),
        "http://É.com/de/\n?": ("É.com", "/de/\n", "com/de/", "block"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://a://b.org/": ("a:", "//b.org/", None, "allow")}
    urls = spark.createDataFrame([(u, 1, "h") for u in cases], "url string, host int, _host string")
    none = spark.createDataFrame([], "url string, alias string")
    judged = url_rules.judge_urls(urls, rules, none)
    assert judged.columns == ["url", "host", "_host", "judged"]
    assert {r["url"]: tuple(r["judged"]) for r in judged.collect()} == cases
    assert url_rules.judge_urls(urls.limit(0), rules, none).count() == 0


def test_blocks_reach_aliases_but_not_allowed_ones(spark, rules):
    pages = spark.createDataFrame([
        ("http://a.net/1?id=7#x", '<link rel="canonical" href="http://b.com/de/1?a=1&amp;b=2">'),
        ("https://b.com/de/1?a=1&b=2", None),
        ("http://c.net/dir/2", "<META content='0; URL=http://a.net/1?id=7' http-equiv=refresh>"),
        ("http://c.net/3", "<link href=dir/2 rel=canonical>"), ("http://c.com/fr/4", "<link rel=canonical href='//c.net/3'>"),
        ("http://a.net/1?id=8", "<link rel=stylesheet href='http://b.com/de/1'>"),
        ("http://a.net/1?id=8", "<link rel=stylesheet href='http://b.com/de/1'>"),
        ("http://d.net/5", "<link rel=canonical href=/6>"), (None, "<link rel=canonical href=http://b.com/de/>")],
        "url string, html string")
    judged = url_rules.judge_urls(pages.drop("html"), rules, url_rules.page_aliases(pages))
    found = sorted((str(r["url"]), r["judged"]["verdict"]) for r in judged.collect())
    assert found == [("None", "allow"), ("http://a.net/1?id=7#x", "block"), ("http://a.net/1?id=8", "allow"),
                     ("http://a.net/1?id=8", "allow"), ("http://c.com/fr/4", "allow"), ("http://c.net/3", "block"),
                     ("http://c.net/dir/2", "block"), ("http://d.net/5", "allow"), ("https://b.com/de/1?a=1&b=2", "block")]


def test_aliases_are_complete_urls(spark):
    pages = spark.createDataFrame([("http://a.net", "<link rel=canonical href=x>"), ("http://a.net/b/c?d/e", "<link rel=canonical href=x>"),
                                   ("http://a.net/b", "<link rel=canonical href=/x>")], "url string, html string")
    assert [r["alias"] for r in url_rules.page_aliases(pages).collect()] == ["http://a.net/x", "http://a.net/b/x", "http://a.net/x"]


def test_one_host_with_most_pages(spark, rules):
    urls = spark.range(5000).select(F.concat(F.lit("http://a.com/"), F.when(F.col("id") % 2 == 0, "de/").otherwise("x/"), "id").alias("url"))
    judged = url_rules.judge_urls(urls, rules, spark.createDataFrame([], "url string, alias string"))
    assert judged.where("judged.verdict = 'block'").count() == 2500


def test_column_named_like_the_result_is_replaced(spark, rules):
    urls = spark.createDataFrame([("http://a.com/de/x", 1, 2, 3)], "url string, h int, judged int, _listed int")
    none = spark.createDataFrame([], "url string, alias string")
    found = url_rules.judge_urls(urls, rules, none)
    assert found.columns == urls.columns and found.first()["judged"]["verdict"] == "block"


def test_rules_equal_a_plain_loop(spark):
    rng = random.Random(5)
    hosts = ["net", "a.net", "b.a.net", "ba.net", "org", "a.org"]
    paths = ["/" + "".join(rng.choices("ab/é", k=rng.randint(0, 5))) for _ in range(60)] + [""]
    listed = [(rng.choice(hosts).upper(), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = {f"http://{h}{p}" for h in hosts for p in paths}

    def plain(url):
        host, slash, path = url.removeprefix("http://").partition("/")
        fits = [(len(h + p), v == "allow", h.lower() + p, v) for h, p, v in listed
                if f".{host}".endswith(f".{h.lower()}") and (slash + path).startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")

    judged = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"),
                                  spark.createDataFrame(listed, "host string, path string, verdict string"),
                                  spark.createDataFrame([], "url string, alias string"))
    found = {r["url"]: (r["judged"]["rule"], r["judged"]["verdict"]) for r in judged.collect()}
    assert found == {u: plain(u) for u in urls}


def test_a_host_with_very_many_rules(spark):
    rules = spark.range(200_000).select(F.lit("a.com").alias("host"), F.concat(F.lit("/"), F.col("id") * 2, F.lit("/")).alias("path"),
                                        F.lit("block").alias("verdict"))
    urls = spark.range(20_000).select(F.concat(F.lit("http://www.a.com/"), "id", F.lit("/x")).alias("url"))
    judged = url_rules.judge_urls(urls, rules, spark.createDataFrame([], "url string, alias string"))
    assert judged.where("judged.verdict = 'block'").count() == 10_000
