"""URL filtering: rules against plain string code, shrinkage on made-up outcomes."""

from __future__ import annotations

import re

import pytest

from saleslake.llm import url_reputation as urls


def _slow(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, tail = re.match(r"([^/?#]*)(.*)", rest, re.S).groups()
    host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), re.split("[?#]", tail)[0]
    best = (None, None)
    for action, rule in urls.RULES:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p) and len(rule) > len(best[0] or ""):
            best = (rule, action)
    return host, path, *best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages(spark, data_root, scale):
    root = str(data_root / scale)
    pages = sorted((r.page_id, r.url) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect() if r.page_id is not None)
    rows = sorted((r for r in urls.page_verdicts(spark, root).collect() if r.page_id is not None), key=lambda r: r.page_id)
    assert sorted((r.page_id, r.host, r.path, r.rule or "") for r in rows) == sorted((i, *_slow(u)[:2], _slow(u)[2] or "") for i, u in pages)
    assert all(r.verdict == dict((b, a) for a, b in urls.RULES)[r.rule] for r in rows if r.rule)


def test_bad_hosts_are_blocked_and_thin_evidence_is_not(spark):
    # Made-up outcomes: one bad domain, one clean domain with a host that has a single bad page.
    outcomes = [(f"http://h{i % 5}.bad.org/{i}", 1) for i in range(200)] + [(f"http://h{i % 20}.fine.org/{i}", int(i == 7)) for i in range(400)]
    outcomes += [("http://once.fine.org/", 1), ("http://once.fine.org/", None)]
    known = spark.createDataFrame(outcomes, "url string, bad int")
    asked = [(1, "http://h1.bad.org/x"), (2, "HTTP://once.fine.org"), (3, "http://h3.fine.org?a"), (4, None), (5, "no scheme"), (6, "http://new.org#x"), (6, "http://new.org#x"), (7, "http://a.COM/"), (8, "http://com")]
    pages = spark.createDataFrame([(*a, "x") for a in asked], "page_id long, url string, host string")
    got = urls.judge(pages, known).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [(1, "block"), *[(i, "allow") for i in (2, 3, 4, 5, 6, 6, 7, 8)]]
    assert {r.page_id: r.rule for r in got}[7] == "com/" and {r.page_id: r.rule for r in got}[8] is None
    assert {r.verdict for r in urls.judge(pages, known.limit(0)).collect()} == {"allow"}
    assert urls.judge(pages.limit(0), known).collect() == []


def test_hosts_without_labelled_pages_follow_the_nearest_known_level(spark):
    # Made-up outcomes: all of bad.org and of the suffix zip is bad, all else is fine; thin.org has one bad page.
    outcomes = [(f"http://h{i % 5}.bad.org/{i}", 1) for i in range(200)] + [(f"http://h{i % 3}.d{i % 40}.zip/{i}", 1) for i in range(400)]
    outcomes += [(f"http://h{i % 3}.d{i % 40}.{s}/{i}", 0) for s in ("org", "co.kr", "info") for i in range(400)] + [("http://a.thin.org/", 1)]
    outcomes += [(f"http://10.0.7.7/{i}", 1) for i in range(200)]
    known = spark.createDataFrame(outcomes, "url string, bad int")
    asked = {
        "http://new.bad.org/x": "block",
        "http://me@new.bad.org:8080/x": "block",
        "http://new.d1.zip/": "block",
        "http://unseen.zip/": "block",
        "http://new.thin.org/": "allow",
        "http://new.d1.org/": "allow",
        "http://unseen.org/": "allow",
        "http://unseen.co.kr/": "allow",
        "http://10.0.7.7/": "block",
        "http://10.9.7.7/": "allow",
        "http://unseen.dev/": "allow",
        "no scheme": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judge(pages, known, rules=()).collect()}
    assert {u: got[i].verdict for i, u in enumerate(asked)} == asked
    assert [u for i, u in enumerate(asked) if got[i].bad_rate is None] == ["no scheme"]
