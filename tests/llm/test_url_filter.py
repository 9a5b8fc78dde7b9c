"""URLs are taken apart, rules and the learned filter decide."""

import zlib

import pytest
from pyspark.sql import functions as F

from shoplytics.llm import url_filter
from shoplytics.llm.url_filter import ALLOW, BLOCK, Rule


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.learn_filter(url_filter.labelled_urls(spark))


def judged(spark, model, urls, rules=()):
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages, model, rules).orderBy("page_id").collect()
    assert [r["page_id"] for r in rows] == list(range(len(urls)))
    return rows


@pytest.mark.parametrize("url,host,path", [
    ("HTTPS://WWW.Example.ORG/En/1?x=/y#z", "www.example.org", "/En/1"), ("http://a.example", "a.example", ""),
    ("http://a.example?q=://b/c", "a.example", ""), ("x://y://z/w", "y:", "//z/w"), ("://h/p", "h", "/p"),
    ("www.example.org/en", "", ""), (None, "", ""), ("", "", ""), ("http://É.example/é\nü#", "É.example", "/é\nü")])
def test_host_and_path(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_the_longest_fitting_rule_wins(spark, model):
    rules = [Rule(ALLOW, "org/"), Rule(BLOCK, "example.org/es/"), Rule(BLOCK, "com/de/")]
    rows = judged(spark, model, ["http://m.example.org/es/1", "http://example.org/en/1", "http://myexample.org/es/1", "http://example.org/es",
                                 "http://org", "http://a.com/de/", "http://a.com.net/de/", None], rules)
    assert [r["rule"] for r in rows] == ["example.org/es/", "org/", "org/", "org/", None, "com/de/", None, None]
    assert [r["verdict"] for r in rows[:6]] == [BLOCK, ALLOW, ALLOW, ALLOW, rows[4]["verdict"], BLOCK]
    assert {r["verdict"] for r in rows} <= {ALLOW, BLOCK}


def test_held_out_urls(spark):
    """A quarter of the labelled URLs is judged by what the others teach."""
    rows = url_filter.labelled_urls(spark).collect()
    held = [r for r in rows if zlib.crc32(r["url"].encode()) % 4 == 0]
    model = url_filter.learn_filter(spark.createDataFrame([r for r in rows if r not in held], "label string, url string"))
    right = [r["verdict"] == h["label"] for r, h in zip(judged(spark, model, [h["url"] for h in held]), held)]
    assert sum(right) >= 0.8 * len(right)


def test_unseen_spam_and_plain_hosts(spark, model):
    """Invented hosts that the table doesn't have."""
    spam = ["http://casino-winners.example/en/1", "https://freebets-club.example/fr/2", "http://cheap-pills-shop.example/", "https://adult-xx.example/de/4"]
    plain = ["http://www.village-school.example/en/1", "https://thestreet.example/fr/2", "http://blog.nathan.example/", "https://m.tradition.example/de/4"]
    assert [r["verdict"] for r in judged(spark, model, spam + plain)] == [BLOCK] * 4 + [ALLOW] * 4


def test_long_and_empty(spark, model):
    assert len(judged(spark, model, ["http://a.example/" + "long/" * 20_000, "", "http://"])) == 3
    assert url_filter.filter_urls(spark.createDataFrame([], "url string"), model).count() == 0
