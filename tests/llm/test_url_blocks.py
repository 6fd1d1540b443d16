"""URL verdicts on made-up addresses and links, against a walk over each address's aliases."""

import random
import re

from stagedoor.llm.url_blocks import Rule, filter_urls, secure_forms

RULES = [Rule("block", "bad.com"), Rule("allow", "good.bad.com"), Rule("block", "org", "/x/"), Rule("allow", "org", "/x/y/")]


def said(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name)).verdict if fits else None


def test_verdicts_equal_a_walk_over_all_aliases(spark):
    draw = random.Random(9)
    hosts = ["bad.com", "a.bad.com", "good.bad.com", "x.org", "fine.com", "other.net", "BAD.com", "notbad.com"]
    urls = sorted({f"http://{draw.choice(hosts)}/{draw.choice(['', 'x/', 'x/y/', 'z/'])}{draw.randrange(40)}" for _ in range(250)})
    links = [tuple(draw.sample(urls, 2)) for _ in range(110)]
    aliases = {url: {url} for url in urls}
    for a, b in links:
        joined = aliases[a] | aliases[b]
        for url in joined:
            aliases[url] = joined
    verdicts = {url: {said(alias) for alias in aliases[url]} for url in urls}
    expected = {url: said(url) or ("allow" if "allow" in verdicts[url] or "block" not in verdicts[url] else "block")
                for url in urls}
    assert sum(said(url) is None and expected[url] == "block" for url in urls) > 5
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(urls)] + [(0, urls[0], None)],
                                  "page_id long, url string, verdict string")
    found = filter_urls(pages, spark.createDataFrame(links, "url string, target string"), RULES).collect()
    assert len(found) == len(urls) + 1
    assert {urls[row.page_id]: row.verdict for row in found} == expected


def test_plain_addresses_link_to_their_secure_form(spark):
    pages = spark.createDataFrame([("http://a.b/c",), ("https://a.b/",), ("HTTP://A",), (None,), ("x http://a",)], "url string")
    assert {tuple(row) for row in secure_forms(pages).collect()} == {("http://a.b/c", "https://a.b/c"), ("HTTP://A", "https://A")}
