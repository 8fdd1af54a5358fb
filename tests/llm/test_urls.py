"""Address rules judged through the filter cascade equal a plain search of the rule list."""

import re

from fleetpulse.llm.url_rules import RULES, judge_urls, page_url_verdicts


def judged(url, rules, unlisted="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule, verdict in rules:
        to, slash, start = rule.partition("/")
        if (host == to or host.endswith("." + to)) and path.startswith(slash + start) and (best is None or len(rule) > len(best[0])):
            best = rule, verdict
    return host, path, best and best[0], best[1] if best else unlisted


# Made up for the test.
URLS = ["http://example.com/en/a?b#c", "https://WWW.Example.COM/en/", "http://a.www.example.com/en/x", "http://com/", "http://com",
        "ftp://x.net/es/1", "http://net/fr/", "http://xnet/fr/", "http://x.net/de/", None, "", "no scheme", "://", "http://É.com/é/://x",
        "http://example.com?x=/en/", "http://.com/", "http://a..com/", "http://example.com/EN/", "http://x.com:80/en/"]


def test_odd_addresses(spark):
    pages = spark.createDataFrame([(i, u, "q") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    for r in judge_urls(pages, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == judged((URLS + URLS)[r.page_id], RULES), URLS[r.page_id % len(URLS)]
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_many_rules_are_exact(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet").select("page_id", "url")
    urls = {r.page_id: r.url for r in pages.collect()}
    hosts = sorted({judged(u, [])[0] for u in urls.values()})
    rules = [(h + "/", "block" if i % 3 else "allow") for i, h in enumerate(hosts) if i % 2] + [(f"h{i}.org/", "block") for i in range(500)]
    for r in judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect():
        assert (r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id], rules)


def test_registered_rules_over_the_page_table(spark, tiny):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tiny}/pages.parquet").select("page_id", "url").collect()}
    for r in page_url_verdicts(spark, tiny).collect():
        assert (r.host, r.path, r.rule, r.verdict) == judged(urls[r.page_id], RULES)
