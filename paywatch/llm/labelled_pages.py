"""Labelled web pages to train the extraction model on.

Pages are composed from parts that sites are built of, each part labelled as
main text or not. All words and links are made up. An element with the
attribute ``data-main="1"`` starts main text, one with ``data-main="0"`` ends
it; elements without the attribute take the label of their parent.
"""

from __future__ import annotations

import random

WORDS = "la mire tono sel varu pike ostra lemin dar quo nesti balo frim ente sorga ulti peva crone".split()

#: Containers of the main text.
ARTICLES = [
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
    '<div class="article-body">{}</div>', '<div id="content">{}</div>', '<section class="post-content">{}</section>',
    '<div class="entry">{}</div>', '<div class="story-text">{}</div>', '<div role="main">{}</div>',
    '<article class="post"><div class="text">{}</div></article>', '<div class="main-column"><div class="article">{}</div></div>',
    "<table><tr><td>{}</td></tr></table>", "<div>{}</div>",
]

#: Blocks inside the main text; {s} is a sentence, {l} a few sentences, {w} a word.
BLOCKS = ["<p>{l}</p>", "<p>{l}</p>", "<p>{l}</p>", "<p>{s}</p>", "<p>{w}.</p>", "<p>{l}", "<h2>{w} {w}</h2>", "<blockquote>{s}</blockquote>",
          "<ul><li>{s}</li><li>{s}</li></ul>", "<pre>{s}</pre>", '<p>{s} <a href="/x">{w}</a> {s}</p>', "<div>{l}</div>",
          "<figure><figcaption>{s}</figcaption></figure>", "<table><tr><th>{w}</th><td>{s}</td></tr></table>"]

#: Things that stand inside the main text without belonging to it.
INSERTS = ['<div class="ad">{s}</div>', '<aside>{s}</aside>', '<div class="share"><a href="/s">{w}</a></div>',
           '<div class="related"><h3>{w}</h3><ul><li><a href="/r">{w} {w}</a></li></ul></div>',
           '<form><label>{w}</label><input><button>{w}</button></form>', '<div class="newsletter"><p>{s}</p></div>',
           '<section class="comments"><h3>{w}</h3><p>{l}</p><p>{s}</p></section>', "<nav><a href=\"/n\">{w}</a></nav>"]

#: Names of parts that are no main text wherever they stand, and what such parts are made of.
ASIDE_NAMES = ("sidebar widget popup modal overlay sponsored sponsor promo ad ads advert advertisement banner notice newsletter "
               "related recommended share social comments cookie menu breadcrumb subscribe signup").split()
ASIDE_STYLES = ["{n}", "{n} box", "right {n}", "{n}-inner", "js {n} {n}-large", "site-{n}"]
ASIDES = ['<{t} class="{c}"><p>{l}</p></{t}>', '<{t} class="{c}"><p>{s}</p></{t}>', '<{t} class="{c}">{s}</{t}>', '<{t} id="{c}"><p>{s}</p></{t}>',
          '<{t} class="{c}"><h3>{w} {w}</h3><p>{l}</p></{t}>', '<{t} class="{c}"><ul><li><a href="/x">{w} {w}</a></li></ul></{t}>']

#: Parts of a page before and after the main text.
BEFORE = [
    '<nav><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li><li><a href="/c">{w}</a></li></ul></nav>',
    "<header><h1>{w} {w}</h1><p>{s}</p></header>", '<header><a href="/">{w}</a></header>',
    '<div class="ad">{s}</div>', '<div class="ad">{l}</div>', '<div class="advert banner"><p>{s}</p></div>',
    '<div class="cookie-notice"><p>{l}</p><button>{w}</button></div>', '<div class="notice">{l}</div>',
    '<div id="menu"><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li></ul></div>',
    '<div class="breadcrumb"><a href="/a">{w}</a> &gt; <a href="/b">{w}</a></div>', '<div role="navigation"><a href="/a">{w}</a></div>',
    "<form><p>{s}</p><input><select><option>{w}</option></select></form>", '<div class="promo"><p>{s}</p></div>',
]
AFTER = [
    "<footer>&copy; {w} {s}</footer>", "<footer><p>{l}</p></footer>", "<footer>{l}</footer>", "<aside><h3>{w}</h3><p>{l}</p></aside>",
    '<div class="sidebar"><h3>{w}</h3><p>{s}</p><ul><li><a href="/a">{w} {w}</a></li></ul></div>', '<div id="footer"><p>{s}</p></div>',
    '<section class="comments"><h2>{w}</h2><div class="comment"><p>{l}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<div id="comments"><article class="comment"><p>{l}</p></article></div>', '<ol class="comment-list"><li><p>{l}</p></li></ol>',
    '<div class="related"><a href="/a">{w} {w}</a><a href="/b">{w} {w}</a></div>', '<div class="subscribe"><form><p>{s}</p></form></div>',
    '<div class="social share"><a href="/a">{w}</a></div>', '<div class="ad">{s}</div>', '<div class="disclaimer">{l}</div>',
]
PAGES = 800


def training_pages(count: int = PAGES, seed: int = 5) -> list[str]:
    """Return ``count`` labelled pages; the same for the same seed."""
    dice = random.Random(seed)
    sentence = lambda: " ".join(dice.choices(WORDS, k=dice.randint(3, 25))).capitalize() + dice.choice([".", ".", ".", "", "!!"])

    def fill(part: str) -> str:
        while "{" in part:
            part = part.replace("{w}", dice.choice(WORDS), 1).replace("{s}", sentence(), 1)
            part = part.replace("{l}", " ".join(sentence() for _ in range(dice.randint(2, 8))), 1)
        return part

    def aside() -> str:
        names = dice.choice(ASIDE_STYLES).replace("{n}", dice.choice(ASIDE_NAMES))
        return dice.choice(ASIDES).replace("{t}", dice.choice(("div", "div", "section"))).replace("{c}", names)

    def marked(part: str, label: int) -> str:
        end = min(i for i in (part.find(" "), part.find(">")) if i > 0)
        return f'{part[:end]} data-main="{label}"{part[end:]}'

    pages = []
    for _ in range(count):
        blocks = [dice.choice(BLOCKS) for _ in range(dice.choice((1, 1, 2, 4, 8)))]
        if dice.random() < 0.7:
            blocks.insert(0, dice.choice(["<h1>{w} {w} {w}</h1>", "<h1>{s}</h1>"]))
        blocks = [fill(b) for b in blocks]
        for _ in range(dice.choice((0, 0, 1, 2, 3))):
            blocks.insert(dice.randint(1, len(blocks)), marked(fill(dice.choice((dice.choice(INSERTS), aside(), aside()))), 0))
        main = marked(dice.choice(ARTICLES).format("".join(blocks)), 1)
        around = [aside() for _ in range(dice.choice((0, 0, 1, 2)))]
        parts = [*(fill(x) for x in dice.sample(BEFORE, dice.randint(0, 3)) + around[:1]), main,
                 *(fill(x) for x in dice.sample(AFTER, dice.randint(0, 3)) + around[1:])]
        body = "".join(parts)
        if dice.random() < 0.4:
            body = f'<div class="{dice.choice(["page", "wrapper", "container", "site"])}">{body}</div>'
        pages.append(f"<html><head><title>{sentence()}</title></head><body>{body}</body></html>")
    return pages
