"""URL verdicts against a direct reading of the rules."""

from skyroster.llm.url_filters import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.b", "", "block"), ("com", "/x", "block"), ("com", "/x", "allow"), (None, "/", "block")]
URLS = [
    "http://Example.ORG/es/1?q=1", "https://www.example.org/en", "http://notexample.org/es/", "http://org", "http://org/",
    "x://a.b", "x://c.a.b/deep#frag", "x://ca.b", "http://shop.com/xy", "http://shop.com/a/x", "no scheme", "", None,
    "http://[::1]:80/path", "http://a..org/é", "http://example.org?x=/es/", "a://b://c.com/x",
]


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest[: min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))]
    tail = rest[len(host) :]
    path = tail[: min((tail.find(c) for c in "?#" if c in tail), default=len(tail))]
    host = host.lower()
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_verdicts_of_every_row(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i % 5, url, "kept", "old") for i, url in enumerate(URLS + URLS[:3])]  # repeated ids and urls
    pages = spark.createDataFrame(rows, "page_id long, url string, note string, rule string")
    judged = judge_urls(pages, rules)
    got = sorted((r.url or "", r.note, r.host, r.path, r.rule or "", r.verdict) for r in judged.collect())
    want = sorted((url or "", "kept", *(x or "" for x in _expected(url)[:3]), _expected(url)[3]) for _, url, _, _ in rows)
    assert got == want


def test_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules, default="block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), rules).collect() == []
