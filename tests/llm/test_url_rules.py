"""URL rules against trying every rule on every URL."""

from __future__ import annotations

import re

from linewise.llm.url_rules import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("Example.ORG", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.b.net", "", "block"), ("net", "/x", "allow"),
    ("b.net", "/x", "block"), ("same.io", "/p", "allow"), ("same.io", "/p", "block"), ("me.io", "/pq", "allow"),
    ("", "/", "block"), (None, "/", "block"), ("q.io", None, "block"),
]
URLS = [
    "http://www.example.org/es/1", "https://example.org/en/12?x=/es/", "http://notexample.org/es/",
    "http://EXAMPLE.org/EN/1", "http://org/", "http://org", "ftp://a.com/de/", "http://a.com/de",
    "http://x.a.b.net", "http://b.net/xyz", "http://a.b.net/x#y", "http://same.io/pq", "http://t.me.io/pqr",
    "no scheme/org/", "", None, "http://", "http:///path", "http://a.com?://b.org/", "http://example.org:80/es/",
    "http://u@example.org/es/", "http://..org/", "http://a.com/fr/\nnew", "http://a.com/" + "d/" * 50_000,
    "http://" + "s." * 500 + "example.org/es/", "http://É.org/é",
]


def slow_verdict(url):
    found = re.search(r"(?s)\A.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = str.maketrans(upper, upper.lower())
    host = host.translate(lower)
    best = None
    for rule_host, rule_path, action in RULES:
        if not rule_host or rule_path is None or not host:
            continue
        rule_host = rule_host.translate(lower)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            rank = (len(rule_host + rule_path), len(rule_host), action)
            if best is None or rank > best[0]:
                best = (rank, rule_host + rule_path, action)
    return host, path, best and best[1], best[2] if best else "allow"


def test_every_url_gets_the_verdict_of_trying_all_rules(spark):
    rows = [(i, url, "clash") for i, url in enumerate(URLS)] + [(0, URLS[0], "clash"), (None, URLS[0], "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    judged = judge_urls(pages, rules).collect()
    assert len(judged) == len(rows)
    for row in judged:
        assert (row.host, row.path, row.rule, row.verdict) == slow_verdict(row.url), row.url


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"


def test_runs_without_python(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    plan = judge_urls(pages, rules)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
