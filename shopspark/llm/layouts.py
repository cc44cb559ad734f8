"""Invented page layouts around given paragraphs, to train the extraction of main text on.

Every part carries data-part="main" or "other"; features never look at it.
"""

from __future__ import annotations

import html
import random

MAIN = ['<article>', '<main>', '<div class="post-content">', '<div id="content">', '<section class="entry">', '<div class="story-body">', '<div class="text">', "<div>"]
MENU = ['<nav>', '<div class="menu">', '<div id="navigation">', '<div class="breadcrumbs">', '<header>', '<div class="topbar">']
TEXTUAL = {
    "notice": ['<div class="cookie-notice">', '<div role="alert">', '<div class="banner">', '<div id="consent">'],
    "advert": ['<div class="ad">', '<div class="advert">', '<div id="sponsored">', '<aside class="promo">'],
    "side": ['<aside>', '<div class="sidebar">', '<div class="related">', '<div class="widget">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="discussion">', '<ol class="comment-list">'],
    "header": ['<header>', '<div class="header">', '<div id="masthead">'],
    "footer": ['<footer>', '<div class="footer">', '<div id="bottom">'],
}


def marked_up(paragraph: str, rng: random.Random) -> str:
    """The paragraph as HTML, often with some of its phrases as links or emphasised."""
    words = [html.escape(word) for word in paragraph.split()]
    for _ in range(rng.choice([0, 0, 1, 2, 4])):
        at = rng.randrange(len(words)) if words else 0
        phrase = " ".join(words[at : at + rng.randint(1, 6)])
        opening, name = rng.choice([('a href="#"', "a"), ('a href="#"', "a"), ("em", "em"), ("b", "b")])
        words[at : at + phrase.count(" ") + 1] = [f"<{opening}>{phrase}</{name}>"] if "<" not in phrase else phrase.split(" ")
    return " ".join(words)


def layout(paragraphs: list[str], rng: random.Random) -> str:
    """One page: the paragraphs as its main text, and other parts made from the same words."""
    words = " ".join(paragraphs).split() or ["word"]

    def some(least: int, most: int) -> str:
        at = rng.randrange(len(words))
        return html.escape(" ".join(words[at : at + rng.randint(least, most)]))

    def part(opening: str, body: str, kind: str = "other") -> str:
        name = opening[1:].split()[0].rstrip(">")
        return f'{opening[:-1]} data-part="{kind}">{body}</{name}>'

    def menu() -> str:
        links = [f'<a href="#">{some(1, 3)}</a>' for _ in range(rng.randint(3, 9))]
        return part(rng.choice(MENU), f"<ul>{''.join(f'<li>{x}</li>' for x in links)}</ul>" if rng.random() < 0.7 else " | ".join(links))

    def other(kind: str) -> str:
        count = rng.randint(2, 6) if kind == "comments" else rng.randint(1, 2)
        texts = [some(3, 40 if kind in ("comments", "side") else 15) for _ in range(count)]
        return part(rng.choice(TEXTUAL[kind]), "".join(f"<p>{t}</p>" if rng.random() < 0.6 else f"<div>{t}</div>" for t in texts) if count > 1 else texts[0])

    form = part("<form>", f'<label>{some(1, 3)}</label><input name="q"><button>{some(1, 2)}</button>')
    blocks = [f"<p>{marked_up(p, rng)}</p>" for p in paragraphs]
    if rng.random() < 0.3:
        blocks.insert(len(blocks) // 2, f"<ul>{''.join(f'<li>{some(3, 12)}</li>' for _ in range(3))}</ul>")
    if rng.random() < 0.3:
        blocks.insert(len(blocks) // 2, f"<blockquote>{some(5, 30)}</blockquote>")
    if rng.random() < 0.4:
        blocks.insert(rng.randrange(len(blocks) + 1), other(rng.choice(["advert", "notice", "side"])))
    if rng.random() < 0.2:
        blocks.append(other("comments"))
    title = f"<h1>{some(2, 10)}</h1>" if rng.random() < 0.8 else ""
    before = [p for p, share in ((menu(), 0.9), (other("header"), 0.5), (other("notice"), 0.3), (other("advert"), 0.4)) if rng.random() < share]
    after = [p for p, share in ((other("comments"), 0.4), (other("side"), 0.5), (form, 0.3), (menu(), 0.2), (other("footer"), 0.9)) if rng.random() < share]
    main = part(rng.choice(MAIN), title + "".join(blocks), "main")
    if rng.random() < 0.3:
        main = f'<div class="wrapper">{main}</div>'
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"
