"""Url verdicts on made-up pages: rules by hand, propagation against a dense matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringside.llm.host_trust import DAMPING, judge_urls, propagate

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PAGES = "page_id bigint, url string, html string"


def link(*hosts: str) -> str:
    return "".join(f'<p><a class=x href="https://{h}/page?q">x</a>' for h in hosts) + '<a href="/own">y</a>'


def test_rules_and_odd_urls(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/2#top": ("m.example.com", "/de/2", "example.com/de/", "block"),
        "https://example.com/en/": ("example.com", "/en/", None, "allow"),
        "http://x.org/fr/a/../b": ("x.org", "/fr/a/../b", "org/fr/", "allow"),
        "http://x.org?u=http://y.net/": ("x.org", "", None, "allow"),
        "http://y.net": ("y.net", "", None, "block"),  # no path, so no rule, but its host is blocked
        "no scheme/net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a\nb://Z.com/\n?": ("z.com", "/\n", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)] + [(0, next(iter(urls)), "<p>")], PAGES)
    found = judge_urls(pages.selectExpr("*", "1 as host", "2 as salt", "3 as rule"), RULES).collect()
    assert len(found) == len(urls) + 1
    expected = list(urls.values())
    assert all(tuple(r)[1:] == expected[r.page_id] for r in found)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_hosts_that_mostly_link_to_blocked_ones_are_blocked(spark):
    pages = [
        (1, "http://farm.com/1", link("spam.net", "worse.net")), (2, "http://farm.com/2", link("spam.net")),
        (3, "http://feeder.com/", link("farm.com")),
        (4, "http://blog.com/1", link("spam.net")), *[(5 + i, f"http://blog.com/{i}", link("news.com")) for i in range(9)],
        (20, "http://news.com/", link("blog.com")), (21, "http://alone.com/", None),
    ]
    found = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(pages, PAGES), RULES).collect()}
    assert found == {"farm.com": "block", "feeder.com": "block", "blog.com": "allow", "news.com": "allow",
                     "alone.com": "allow"}


def test_propagation_solves_both_equations(spark):
    draw = np.random.default_rng(5)
    share = draw.random((12, 12)) * (draw.random((12, 12)) < 0.3) * (1 - np.eye(12))
    share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
    trust, distrust = (draw.random(12) < 0.2).astype(float), (draw.random(12) < 0.2).astype(float)
    links = [(str(i), str(j), float(share[i, j])) for i in range(12) for j in range(12) if share[i, j]]
    seeds = [(str(i), float(trust[i]), float(distrust[i])) for i in range(12)]
    found = propagate(spark.createDataFrame(links, "source string, target string, share double"),
                      spark.createDataFrame(seeds, "host string, trust double, distrust double")).collect()
    t = np.linalg.solve(np.eye(12) - DAMPING * share.T, trust)
    d = np.linalg.solve(np.eye(12) - DAMPING * share, distrust)
    scores = {r.host: (r.trust, r.distrust) for r in found}
    for i in range(12):
        assert scores.get(str(i), (0, 0)) == pytest.approx((t[i], d[i]), abs=0.02)


def test_a_host_with_most_pages_keeps_every_row(spark):
    pages = spark.range(3_000).select(F.col("id").alias("page_id"), F.lit("http://big.net").alias("url"),
                                      F.lit("").alias("html"))
    assert judge_urls(pages, RULES).where("verdict = 'block'").count() == 3_000
