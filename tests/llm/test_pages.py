import random
import re
import time
from itertools import product

import pytest

from firmlake.llm.main_text import extract, main_text, minimum_cut
from firmlake.llm.url_rules import Rule, RuleIndex, address_rule, host_and_path, host_word_rule, judged_urls

PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site, and here is a long text that says so.</div>
<div class="post-body"><h1>A &amp; B</h1><p>First   paragraph<br>of the <b>art</b>icle.</p><div class="advert">Buy now!</div>
<p>Short.</p></div><section id="comments"><p>I liked this article a lot and will come again soon.</p></section>
<form><label>Mail</label></form><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert extract(PAGE) == "A & B First paragraph of the article. Short."
    assert extract("plain words only") == "plain words only"
    assert extract("<p>never closed <b>x") == "never closed x"
    assert extract("<nav><a>menu</a></nav>") == ""


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "with-header", "has-navigation", "page-with-ads", "home menu-open footer"])
def test_body_classes_say_nothing_about_the_article(name):
    assert extract(PAGE.replace("<body>", f'<body class="{name}">')) == extract(PAGE)
    wrapped = PAGE.replace("<body>", f'<body><div class="{name}">')
    assert extract(wrapped) == ("" if "footer" in name else extract(PAGE))


def test_odd_tags_take_no_text():
    article = "<p>One sentence of the article.</p>{}<p>Another sentence that ends here.</p>"
    both = "One sentence of the article. Another sentence that ends here."
    for tag in ("<svg width=1 />", "<math/>", "<svg><path d='M0'/></svg>", "<a href=it's>", "<img alt=don't src=x>", "<img alt='a > b'>", "<hr title='never closed>"):
        assert extract(article.format(tag)) == both
    assert extract("<p " + 'a="b" ' * 3000) == ""


def test_large_pages_take_seconds():
    rng = random.Random(15)
    items = ["<li><a href='/x'>a link to read</a></li>", "<p>Short words.</p>", "<p>" + "A longer sentence of text. " * 5 + "</p>", "<div>tag</div>"]
    page = "".join(rng.choice(items) for _ in range(70_000))
    began = time.process_time()
    assert len(page) > 3_500_000 and extract(page)
    assert time.process_time() - began < 30


def test_minimum_cut_equals_trying_all_labels():
    rng = random.Random(13)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for b in range(n) for a in range(b) if rng.random() < 0.6]
        cost = lambda kept: sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k) + sum(c for a, b, c in edges if kept[a] != kept[b])
        assert abs(cost(minimum_cut(scores, edges)) - min(map(cost, product([False, True], repeat=n)))) < 1e-6


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", PAGE), (4, "u", "<p>" + "a b " * 50_000), (5, "u", "<" * 50_000)]
    result = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert result[1].text == result[2].text == ""
    assert result[4].n_chars == 199_999
    assert len(result) == 5


def test_indexed_rules_equal_trying_all_rules():
    rng = random.Random(14)
    addresses = ["org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/", "a-b.com/x.y/z", "net/"]
    rules = [address_rule(rng.choice(["allow", "block"]), a) for a in addresses] + [host_word_rule("casino"), Rule("q=1", "block", ())]
    index = RuleIndex(rules)
    parts = ["org", "example", "com", "net", ".", "/", "es", "en", "1", "12", "fr", "de", "a-b", "x.y", "z", "casino", "-", "EN", "q=1"]
    for _ in range(20_000):
        address = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        every = [r for r in rules if re.search(r.pattern, address)]
        assert (index.best(address) is None) == (not every)
        assert len(getattr(index.best(address), "name", None) or "") == max([len(r.name or "") for r in every], default=0)


def test_url_parts_and_verdicts(spark):
    assert host_and_path("HTTP://Www.É.Org:80/A/b?c#d") == ("www.É.org:80", "/A/b")
    assert host_and_path("no-scheme/path") == host_and_path(None) == ("", "")
    rows = [(1, "https://www.example.org/es/1"), (2, "http://example.org"), (3, None), (4, "http://my-casino.net/x"), (4, "x://a.org/")]
    rules = [address_rule("allow", "org/"), address_rule("block", "example.org/es/"), host_word_rule("casino")]
    result = judged_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert [(r.rule, r.verdict) for r in sorted(result)] == [("example.org/es/", "block"), (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "block")]
