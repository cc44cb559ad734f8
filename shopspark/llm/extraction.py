"""Main text of web pages: boosted trees over the elements of a page, decoded along its tree.

The trees say how likely each element belongs to the main text. Decoding then finds the best consistent
choice: main text begins at some elements, all below them belongs to it, except whole subtrees that are cut
out; nothing below a cut returns. Links, emphasis and the like inside running text have no choice of their own: they go
with the text around them.

The trees are fitted on layouts invented around the paragraphs of a bounded sample of pages
(``TRAINING_PAGES``), however long pages and paragraphs are. Defined results: a null or empty page, or one without main text, gives an empty text;
unclosed and misnested elements are closed as browsers do; repeated rows give equal texts; with no pages to
learn from, every element counts as main text.
"""

from __future__ import annotations

import html as entities
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.batches import bounded, narrow_batches
from shopspark.llm.dom import INLINE, Page, parse
from shopspark.llm.layouts import layout
from shopspark.llm.trees import Trees, fit

TRAINING_PAGES = 250
PARAGRAPHS_PER_PAGE = 12
#: Characters of a paragraph that training looks at.
PARAGRAPH_CHARS = 4000
#: Shorter lines are mostly menus and captions; they serve as paragraphs only if no sampled page has longer ones.
SHORT_LINE = 60
LAYOUTS_PER_PAGE = 4
#: Words in class, id and role that speak for and against main text.
FOR = frozenset("article post content entry story main body text page".split())
AGAINST = frozenset(
    "nav navigation menu header footer foot bottom masthead topbar side sidebar widget ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent "
    "notice alert comment comments reply discussion form search login subscribe newsletter share social related recommended breadcrumb breadcrumbs popup modal copyright legal".split()
)
MAIN_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav header footer aside form button select dialog ins label fieldset".split())
PROSE_TAGS = frozenset("p blockquote pre h1 h2 h3 h4 figcaption".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _words(attributes: dict[str, str]) -> set[str]:
    return {w.lower() for a in ("class", "id", "role") for w in _WORD.findall(attributes.get(a, ""))} if attributes else set()


def element_features(page: Page) -> np.ndarray:
    """A row per element: its kind and attribute words, those above it, text and links below it, depth and siblings."""
    n = len(page.tags)
    parents, ends = np.array(page.parents), np.array(page.ends)
    own, linked, marks = np.zeros(n), np.zeros(n), np.zeros(n)
    kinds = np.zeros((n, 6))
    above = np.zeros((n, 4))
    depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
    in_link = np.zeros(n, dtype=bool)
    for k, (tag, attributes) in enumerate(zip(page.tags, page.attributes)):
        kinds[k, :4] = tag in MAIN_TAGS, tag in OTHER_TAGS, tag in PROSE_TAGS, tag == "li"
        if attributes:
            words = _words(attributes)
            kinds[k, 4:] = bool(words & FOR), bool(words & AGAINST)
        if k:
            parent = page.parents[k]
            above[k] = np.maximum(above[parent], kinds[parent][[0, 1, 4, 5]])
            depth[k], place[k] = depth[parent] + 1, children[parent]
            children[parent] += 1
            in_link[k] = tag == "a" or in_link[parent]
    for number, text in page.texts:
        if text and not text.isspace():
            size = len(text)
            own[number] += size
            linked[number] += size * in_link[number]
            marks[number] += text.count(".") + text.count(",")

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[ends] - total[np.arange(n)]

    size, links, tags = below(own), below(linked), ends - np.arange(n)
    parents[0] = 0
    density = links / np.maximum(size, 1)
    return np.column_stack([
        kinds, above, np.log1p(own), np.log1p(size), density, size / tags, below(marks) / np.maximum(size, 1), size / max(1, size[0]),
        depth, place, place / np.maximum(children[parents], 1), children[parents], np.log1p(size[parents]), density[parents],
    ])


def part_of_text(page: Page) -> list[bool]:
    """Which elements are phrases of the running text around them."""
    own, bound = [0] * len(page.tags), [False] * len(page.tags)
    for number, text in page.texts:
        own[number] += len(text.strip()) if text else 0
    for k in range(1, len(page.tags)):
        parent = page.parents[k]
        if page.tags[k] in INLINE and page.tags[k] not in OTHER_TAGS and not _words(page.attributes[k]) & AGAINST:
            bound[k] = page.tags[parent] in PROSE_TAGS or bound[parent] or own[parent] > own[k]
    return bound


def decode(page: Page, log_odds: np.ndarray) -> list[bool]:
    """Which elements are main text, in the most likely choice that is consistent along the tree."""
    n = len(page.tags)
    bound = part_of_text(page)
    odds = np.where(bound, 0, log_odds).tolist()
    outside, inside, cut = [0.0] * n, odds[:], [0.0] * n  # of the whole subtree, over that of leaving all out
    for k in range(n - 1, 0, -1):
        parent = page.parents[k]
        outside[parent] += outside[k] if bound[k] else max(outside[k], inside[k])
        inside[parent] += inside[k] if bound[k] else max(inside[k], cut[k])
    states = [0] * n  # 0 outside, 1 inside, 2 cut
    states[0] = int(inside[0] >= outside[0])
    for k in range(1, n):
        state = states[page.parents[k]]
        if bound[k]:
            states[k] = state
            continue
        states[k] = int(inside[k] > outside[k]) if state == 0 else (1 if state == 1 and inside[k] >= cut[k] else 2)
    return [state == 1 for state in states]


def blocks(page: Page, chosen: list[bool]) -> str:
    """The text of the chosen elements: one line per block, single spaces inside."""
    lines, held = [], []
    for number, text in [*page.texts, (0, None)]:
        if text is not None:
            if chosen[number]:
                held.append(text)
        elif held:
            line = " ".join(entities.unescape("".join(held)).split())
            if line:
                lines.append(line)
            held = []
    return "\n".join(lines)


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    parsed = [parse(html) for html in pages if html]
    if not parsed:
        return [""] * len(pages)
    scores = trees.log_odds(np.concatenate([element_features(page) for page in parsed]))
    edges = np.cumsum([len(page.tags) for page in parsed])[:-1]
    texts = iter([blocks(page, decode(page, odds)) for page, odds in zip(parsed, np.split(scores, edges))])
    return [next(texts) if html else "" for html in pages]


def sample_paragraphs(pages: DataFrame, limit: int) -> list[list[str]]:
    """The first long lines of each of at most ``limit`` different pages, or their longest lines if none has long ones."""
    coded = pages.where("html <> ''").select(F.xxhash64("html").alias("code"), "html")
    codes = [row.code for row in coded.select("code").distinct().orderBy("code").limit(limit).collect()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            found = []
            for html in batch.column("html").to_pylist():
                page = parse(html)
                lines = [line for line in blocks(page, [True] * len(page.tags)).split("\n") if line]
                longest = sorted(map(len, lines), reverse=True)[:PARAGRAPHS_PER_PAGE] or [0]
                least = SHORT_LINE + 1 if longest[0] > SHORT_LINE else longest[-1]
                found.append([line[:PARAGRAPH_CHARS] for line in lines if len(line) >= least][:PARAGRAPHS_PER_PAGE])
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(found, pa.list_(pa.string()))], ["code", "lines"])

    rows = coded.where(F.col("code").isin(codes)).mapInArrow(find, "code long, lines array<string>").dropDuplicates(["code"]).collect()
    found = [row.lines for row in sorted(rows, key=lambda row: row.code) if row.lines]
    return [lines for lines in found if len(lines[0]) > SHORT_LINE] or found


def fit_extraction(pages: DataFrame, limit: int = TRAINING_PAGES) -> Trees:
    """Trees fitted on layouts around the paragraphs of at most ``limit`` pages, chosen by a hash of the page."""
    narrow_batches(pages.sparkSession)
    rng, rows, labels = random.Random(5), [], []
    for paragraphs in sample_paragraphs(pages, limit):
        for _ in range(LAYOUTS_PER_PAGE):
            made = parse(layout(paragraphs[: rng.randint(1, len(paragraphs))], rng))
            is_main = [False]
            for parent, attributes in zip(made.parents[1:], made.attributes[1:]):
                part = attributes.get("data-part")
                is_main.append(part == "main" if part else is_main[parent])
            rows.append(element_features(made))
            labels += is_main
    if not rows:
        return fit(np.zeros((0, 1)), np.zeros(0))
    return fit(np.concatenate(rows), np.array(labels, dtype=np.float64), n_trees=40)


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """page_id, url and text of every page."""
    narrow_batches(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = main_texts(batch.column("html").to_pylist(), trees)
            yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
