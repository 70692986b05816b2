"""URL verdicts against a plain look at every rule, with few rules and with many."""

import itertools
import random

import pytest

from ratelab.llm import url_filters
from ratelab.llm.url_filters import ALLOW, BLOCK, RULES

HOSTS = ["org", "example.org", "a.example.org", "myexample.org", "com", "x.com", "EXAMPLE.org", "", "org.com", "é.com:80"]
PATHS = ["", "/", "/es/", "/es/a", "/en/1", "/en/12/b", "/en/", "/fr/x?y=/de/", "/de/#f", "//es/", "/.org/", "/a\\nb"]


def verdict(url, rules):
    rest = (url or "").partition("://")[2]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, ALLOW))
    return host, path, best[1], best[2]


@pytest.mark.parametrize("more", [[], [("", "/de/", BLOCK), ("", "", BLOCK)], None])
def test_verdicts_equal_a_look_at_every_rule(spark, more):
    rules = [] if more is None else RULES + more
    urls = [f"http://{h}{p}" for h, p in itertools.product(HOSTS, PATHS)] + [None, "", "no-scheme.org/es/", "://", "a://b://org/"]
    urls += random.Random(1).choices(urls, k=50)
    pages = spark.createDataFrame([(k, url, "x", 1) for k, url in enumerate(urls)], "page_id long, url string, host string, size int")
    for rules_in_rows in (200, 0 if rules else 200):
        rows = url_filters.judge_urls(pages, rules, rules_in_rows=rules_in_rows).collect()
        assert {r.page_id: tuple(r)[1:] for r in rows} == {k: verdict(url, rules) for k, url in enumerate(urls)}
        assert len(rows) == len(urls)
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
