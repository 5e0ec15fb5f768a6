"""Labelled web pages to train text extraction on: invented pages whose blocks say whether they are main text.

Pages are put together from containers that sites use for articles and for everything around them. Blocks of
the article carry ``data-main``; the parser reads it as the label. The words are filler, since extraction should
go by structure and by the form of a text, not by its subject.
"""

from __future__ import annotations

import random

#: Containers of articles.
ARTICLES = ["article", "main", "main><article", "div class='content'", "div id='content'", "div class='post-content'",
            "div class='entry-content'", "div class='article-body'", "section class='story'", "div class='post'",
            "div class='page-text'", "div itemprop='articleBody'", "div role='main'"]

#: Containers around and within articles that hold no main text.
OTHERS = ["nav", "nav class='menu'", "ul class='menu'", "div class='navigation'", "div class='breadcrumb'", "header",
          "div class='header'", "div id='header'", "footer", "div class='footer'", "div id='footer'", "aside",
          "aside class='sidebar'", "div class='sidebar'", "div id='sidebar'", "div class='ad'", "div class='ads'",
          "div class='advert'", "div class='advertisement'", "div class='sponsored'", "div class='banner'",
          "div class='promo'", "div class='cookie-notice'", "div class='cookie'", "div id='cookie-consent'",
          "div class='notice'", "div class='alert'", "div role='alert'", "div class='popup'", "div class='modal'",
          "div class='newsletter'", "div class='subscribe'", "form", "form class='search'", "div class='login'",
          "div class='comments'", "section class='comments'", "div id='comments'", "div class='comment'",
          "ol class='comment-list'", "div id='respond'", "div class='related'", "div class='share'",
          "div class='social'", "div class='tags'", "div class='widget'", "div role='navigation'",
          "div role='complementary'", "div role='banner'", "div role='contentinfo'", "div class='copyright'"]

WORDS = ("river stone garden letter window morning market bridge paper winter table story music road light "
         "village number question answer picture water field corner season").split()


def _text(rng: random.Random, most: int) -> str:
    words = [rng.choice(WORDS) for _ in range(rng.choice([1, 1, 2, 4, 8, most]))]
    words[0] = words[0].capitalize()
    text = " ".join(words)
    return text.upper() if rng.random() < 0.1 else text + rng.choice([".", ".", ".", "", "!", "?"])


def _wrap(container: str, inner: str) -> str:
    for tag in reversed(container.split("><")):
        inner = f"<{tag}>{inner}</{tag.split()[0]}>"
    return inner


def _other(rng: random.Random) -> str:
    container = rng.choice(OTHERS)
    if container.split()[0] in ("ul", "ol", "nav"):
        inner = "".join(f"<li><a href='/x'>{_text(rng, 4)}</a></li>" for _ in range(rng.randint(1, 7)))
        inner = inner if container.split()[0] in ("ul", "ol") else f"<ul>{inner}</ul>"
    else:
        inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "{}<br>", "<p><a href='/x'>{}</a></p>", "<h3>{}</h3>"])
                        .format(_text(rng, 40)) for _ in range(rng.randint(1, 4)))
    return _wrap(container, inner)


def _article(rng: random.Random) -> str:
    blocks = [f"<h1 data-main>{_text(rng, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        tag = rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre", "li", "td", "div", "figcaption"])
        text = _text(rng, 80)
        if rng.random() < 0.15:
            text = f"<a href='/x'>{text}</a>"
        block = f"<{tag} data-main>{text}</{tag}>"
        blocks.append({"li": f"<ul>{block}</ul>", "td": f"<table><tr>{block}</tr></table>"}.get(tag, block))
        if rng.random() < 0.12:
            blocks.append(_other(rng))
    return _wrap(rng.choice(ARTICLES), "".join(blocks))


def pages(count: int = 600, seed: int = 3) -> list[str]:
    """``count`` labelled pages, the same for the same seed."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        around = [[_other(rng) for _ in range(rng.randint(0, 4))] for _ in range(2)]
        body = "".join([*around[0], _article(rng), *around[1]])
        if rng.random() < 0.3:
            body = _wrap(rng.choice(["div id='page'", "div class='wrapper'", "div class='container'"]), body)
        out.append(f"<html><body>{body}</body></html>")
    return out
