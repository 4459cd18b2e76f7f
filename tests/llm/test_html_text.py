"""Extraction of articles from pages. All pages are made up here."""

from __future__ import annotations

import math
import random
import time

import pytest

from gridmart.llm import html

ARTICLE = "".join(f"<p>{'The river ran past the old house in the morning. ' * 6}</p>" for _ in range(9))
PAGE = """<html><body><div class="nav-main"><a href=x>Home</a><a href=y>News</a></div><div class="{}">{}</div>
    <div class="sidebar"><p>Buy one now.</p></div><div class="ad"><p>{}</p></div><div id=comments><p>{}</p></div></body></html>"""


@pytest.mark.parametrize("name", [
    "content no-sidebar", "post ad-free", "has-share-count entry", "layout-with-sidebar", "article-comments-open", "main sidebar-left", "x"])
def test_names_that_speak_of_the_layout_keep_the_article(name):
    text = html.main_text(PAGE.format(name, ARTICLE, "Great cars!", "I agree. " * 900))
    assert text.split("\n") == ["The river ran past the old house in the morning. " * 5 + "The river ran past the old house in the morning."] * 9


def test_an_advert_longer_than_the_article_goes():
    page = PAGE.format("x", "<article><h1>Rain</h1><p>It rained.</p></article>", "Great cars for all! " * 50, "")
    assert html.main_text(page) == "Rain\nIt rained."


@pytest.mark.parametrize("broken", [
    "<p ", '<a b="x ', "<b>", "<section>", "</table><div>", '<a x=">" ', "<!x", "<header>", "<script ", "<p><div><section>", "</i>", "<li><i>"])
def test_time_grows_with_the_number_of_broken_tags_only(broken):
    html.main_text(broken * 100)
    start = time.process_time()
    assert html.main_text("<p>It rained.</p>" + broken * 20_000).startswith("It rained.")
    assert time.process_time() - start < 10


def test_densities_equal_a_plain_computation():
    draw = random.Random(2)

    def page(depth):
        name = draw.choice(["div", "section", "a", "b", "td"])
        inner = "".join(draw.choice([lambda: "word " * draw.randrange(9), lambda: page(depth - 1)])() for _ in range(draw.randrange(4))) if depth else "end "
        return f"<{name}>{inner}</{name}>"

    def all_of(node):
        return [node] + [x for c in node.children if not isinstance(c, str) for x in all_of(c)]

    def chars(node):
        return sum(len(" ".join(c.split())) if isinstance(c, str) else chars(c) for c in node.children)

    for _ in range(50):
        root = html.parse("".join(page(4) for _ in range(3)))
        html.measure(root)
        total, linked = chars(root), root.link_chars
        for node in all_of(root):
            if n := chars(node):
                tags = max(len(all_of(node)) - 1, 1)
                links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
                base = math.log(n * links / max(n - node.link_chars, 1) + linked * n / total + math.e)
                assert math.isclose(node.density, n / tags * math.log(max(n * tags / (links * link_tags), 1) + 1) / math.log(base + 1))
