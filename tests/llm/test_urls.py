"""Verdicts against trying every rule on every address; the addresses are made up."""

from __future__ import annotations

import itertools
import re

from quarry.llm.urls import Rule, address_rule, host_word_rule, judge_urls

RULES = [
    address_rule("net/", "block"), address_rule("example.net/en/", "allow"), address_rule("example.com/de/", "block"),
    address_rule("example.com/d", "allow"), host_word_rule("casino"), Rule("digits", "block", r"/\d{5}$", (), 0),
]


def test_verdicts_match_trying_every_rule(spark):
    hosts = ["example.net", "WWW.Example.NET", "myexample.net", "example.com", "a.example.com", "casino-win.example.org", "casinos.org", "net", "é.net", ""]
    tails = ["", "/", "/en/x", "/EN/x", "/de/", "/d?x=/en/", "/12345", "#/en/", "/en"]
    urls = [f"http://{h}{t}" for h, t in itertools.product(hosts, tails)]
    urls += [None, "", "example.net/en/", "x://a.net/en/?u=http://example.net/en/", "a\n://example.net/en/"]
    rows = [(i, u, "kept") for i, u in enumerate(urls + urls[:9])]
    out = judge_urls(spark.createDataFrame(rows, "page_id long, url string, word string"), RULES).collect()
    assert len(out) == len(rows) and all(r.word == "kept" for r in out)
    for r in out:
        rest = (r.url or "").partition("://")[2] if "://" in (r.url or "") else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest)[0][len(host):]
        assert (r.host, r.path) == (host.lower(), path)
        fits = [x for x in RULES if re.search(x.pattern, r.host + r.path)]
        best = max(fits, key=lambda x: (x.rank, len(x.name), x.name), default=None)
        assert (r.rule, r.verdict) == ((best.name, best.verdict) if best else (None, "allow")), r


def test_address_rules_cover_subdomains_only():
    pattern = address_rule("example.net/en/", "allow").pattern
    assert re.search(pattern, "a.b.example.net/en/1") and re.search(pattern, "example.net/en/")
    assert not re.search(pattern, "myexample.net/en/") and not re.search(pattern, "x.org/example.net/en/")


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
