import itertools
import random

import pytest
from pyspark.sql import functions as F

from rillet.llm.url_rules import RULES, judge_urls, page_verdicts
from tests.conftest import rows

RULE = "host string, path string, verdict string"
ODD_URLS = [None, "", "no scheme", "http://", "://org/", "HTTP://WWW.Example.ORG/es/", "http://example.org", "http://org/x",
            "http://org?x=/es/", "http://.org/", "http://example.org./es/", "http://xorg/", "http://a.example.org/en/12/?q#f",
            "http://example.org/ES/", "x://a.com/fr/://b.org/", "http://é.com/de/ü", "http://a\nb.com/de/\n", "http://example.org/en/",
            "http://user@example.org:80/es/", "http://" + "a." * 20_000 + "com/fr/" + "x" * 50_000]


def judged(url, rules, otherwise="allow"):
    """Host, path, rule and verdict by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), len(h), verdict, h + p) for h, p, verdict in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, verdict, rule = max(fits, default=(0, 0, otherwise, None))
    return host, path, rule, verdict


def test_the_longest_fitting_rule_decides(spark, scratch):
    hosts = ["org", "example.org", "www.example.org", "com", "b.com", "net"]
    paths = ["", "/", "/es/", "/es/1", "/en/1", "/en/15.html", "/en/2", "/fr/", "/de/x?y", "/de#z"]
    urls = ODD_URLS + [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + ["https://example.org/es/1"] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert rows(page_verdicts(spark, scratch)) == sorted([(i, *judged(u, RULES)) for i, u in enumerate(urls)], key=repr)


@pytest.mark.parametrize("broadcast", [True, False])
def test_many_random_rules(spark, monkeypatch, broadcast):
    if not broadcast:
        from rillet.operators import lookup
        monkeypatch.setattr("rillet.llm.url_rules.join_checked",
                            lambda a, b, on: lookup.join_checked(a, b, on, max_broadcast_rows=0))
    rng = random.Random(5)
    host = lambda: ".".join(rng.choice("ab") for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, 4)))
    rules = [(host(), rng.choice(["", path()]), rng.choice(["allow", "block"])) for _ in range(150)]
    urls = [f"http://{host()}{rng.choice(['', path()])}" for _ in range(400)]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, verdict int")
    found = judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block"), ("a", None, "block")], RULE), otherwise="block")
    assert rows(found.select("url", "host", "path", "rule", "verdict")) == sorted(
        [(u, *judged(u, rules, "block")) for u in urls], key=repr)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.org/",), (None,)], "url string")
    rules = spark.createDataFrame(RULES, RULE)
    assert rows(judge_urls(pages, rules.limit(0)).select("rule", "verdict")) == [(None, "allow")] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages.withColumn("page_id", F.lit(1)), rules).count() == 2
