"""A lenient reader of HTML: elements with their place in the tree, and the page's text in order."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template iframe textarea title svg math object".split())
INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open element of the same group, unless one of the second set stands between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
#: Hidden elements whose closing tag may be missing: browsers show the page behind them all the same.
OPTIONAL_END = frozenset("svg math object noscript".split())
#: Elements that end an open drawing or formula.
_BREAKS = "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|menu|meta|ol|p|pre|ruby|s|small|span|strong|strike|sub|sup|table|tt|u|ul|var"
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


@dataclass
class Page:
    """Elements in document order. ``end`` is the number after an element's last descendant; text None is a break between blocks."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    ends: list[int] = field(default_factory=lambda: [0])
    attributes: list[dict[str, str]] = field(default_factory=lambda: [{}])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def closed_elements(html: str, name: str) -> dict[int, int]:
    """Where the elements of one name end that have a closing tag, by the end of their opening tag."""
    ends, opened = {}, []
    for tag in re.finditer(rf"<(/?){name}(?:\s[^>]*+)?>", html, re.I):
        if not tag[1]:
            opened += [tag.end()] * (html[tag.end() - 2] != "/")
        elif opened:
            ends[opened.pop()] = tag.end()
    return ends


def parse(html: str) -> Page:
    page, stack, at = Page(), [0], 0
    closed: dict[str, dict[int, int]] = {}

    def close(depth: int) -> None:
        while len(stack) > depth:
            number = stack.pop()
            page.ends[number] = len(page.tags)
            if page.tags[number] not in INLINE:
                page.texts.append((number, None))

    while True:
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            page.texts.append((stack[-1], text))
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if page.tags[stack[k]] == name), 0)
            if depth:
                close(depth)
            continue
        if name in HIDDEN and not tag[3].endswith("/"):
            if name not in OPTIONAL_END:
                finish = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = finish.end() if finish else len(html)
                continue
            if name not in closed:
                closed[name] = closed_elements(html, name)
            if at in closed[name]:
                at = closed[name][at]
            elif name in ("svg", "math"):
                above = "|".join(sorted({"p", "br", *(re.escape(page.tags[k]) for k in stack)}))
                finish = re.compile(rf"<(?:{_BREAKS})[\s/>]|</(?:{above})\s*>", re.I).search(html, at)
                at = finish.start() if finish else len(html)
            continue
        if name in IMPLIED:
            closes, within = IMPLIED[name]
        elif name not in INLINE:
            closes, within = {"p"}, {"table", "td", "button"}
        else:
            closes, within = set(), set()
        for k in range(len(stack) - 1, 0, -1) if closes else ():
            if page.tags[stack[k]] in within:
                break
            if page.tags[stack[k]] in closes:
                close(k)
                break
        number = len(page.tags)
        page.tags.append(name)
        page.parents.append(stack[-1])
        page.ends.append(number + 1)
        page.attributes.append({a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(tag[3])} if "=" in tag[3] else {})
        if name == "br":
            page.texts.append((stack[-1], " "))
        elif name not in INLINE:
            page.texts.append((number, None))
        if name not in VOID and not tag[3].endswith("/"):
            stack.append(number)
    close(0)
    return page
