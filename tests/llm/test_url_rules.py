"""URL rules against plain Python, and rules mined from made-up URLs."""

from __future__ import annotations

from itertools import combinations

from tankflow.llm.url_rules import apply_rules, judge_urls, mine_rules

RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("bad.org", "/x/ok", "allow"), ("com", "/ads/", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://ORG/", "http://org", "http://a.Bad.org/x/1?u=://b.com/ads/#f", "http://bad.org/x/ok1",
    "http://notbad.org/x/", "https://a.com/ads/1", "https://a.com/ADS/1", "https://a.com#/ads/", "ftp://com/ads/", "x://a.net/ads/1",
    "http://\u00dc.org/\n/", "http://a.net/free", "http://a..org/x",
]


def plain(url):
    """host, path and the longest rule that fits."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [h + p for h, p, _ in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_given_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i, url, "mine") for i, url in enumerate(URLS * 2)]
    got = judge_urls(spark.createDataFrame(rows, "id long, url string, path string"), rules).collect()
    assert len(got) == len(rows)
    verdicts = {h + p: v for h, p, v in RULES}
    for row in got:
        assert (row.host, row.path, row.rule) == plain(row.url), row
        if row.rule:
            assert row.verdict == verdicts[row.rule] and row.mined_rule is None
    # Pages under /ads/ are blocked on com, so they are on net.
    assert {r.verdict for r in got if r.url == "x://a.net/ads/1"} == {"block"}


def test_without_rules_or_rows(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.org/",), (None,)], "url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none, default="block").collect()] == [(None, "block")] * 2
    assert judge_urls(pages.limit(0), none).count() == 0


def test_mined_rules_equal_a_search_of_all_combinations(spark):
    rows = [("ab", "x"), ("abc", "x"), ("ac", "y"), ("bc", "x"), ("c", "y"), ("abd", "x"), ("bd", "x"), ("d", "y")] * 3
    labelled = spark.createDataFrame([(list(t), v) for t, v in rows], "tokens array<string>, verdict string")
    want = set()
    for tokens in (c for n in range(1, 5) for c in combinations("abcd", n)):
        having = [v for t, v in rows if set(tokens) <= set(t)]
        for verdict in "xy":
            hits = having.count(verdict)
            if having and hits / len(having) >= 0.7 and hits / len(rows) >= 0.125:
                want.add(("".join(tokens), verdict))
    rules = mine_rules(labelled, least_support=0.125, least_confidence=0.7)
    assert {("".join(r.tokens), r.verdict) for r in rules.collect()} == want
    urls = spark.createDataFrame([("u1", ["b", "z"]), ("u2", ["d"]), ("u3", ["z"])], "url string, tokens array<string>")
    assert {(r.url, r.verdict, r.mined_rule) for r in apply_rules(urls, rules).collect()} == {("u1", "x", "b")}


def test_the_end_of_a_long_url_teaches(spark):
    given = [(f"s{i}.org", "/", "block" if i % 2 else "allow") for i in range(8)]
    rules = spark.createDataFrame(given, "host string, path string, verdict string")
    # Made-up URLs that share 30 words; only the last one tells the verdicts apart.
    words = "/".join(f"w{k}" for k in range(30))
    urls = [f"http://s{i}.org/{words}/{'casino' if i % 2 else 'garden'}" for i in range(8)]
    new = [(f"http://new.net/{words}/{end}",) for end in ("casino", "garden")]
    got = judge_urls(spark.createDataFrame([(url,) for url in urls] + new, "url string"), rules).where("rule IS NULL")
    assert {(r.url.rsplit("/", 1)[1], r.verdict, r.mined_rule) for r in got.collect()} == {
        ("casino", "block", "path casino"), ("garden", "allow", "path garden")
    }
