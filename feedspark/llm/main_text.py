"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into blocks at block-level tags. What tells articles from menus,
notices and footers is how many words a block has, how many of them are links, the
same of the blocks before and after it, the part of the page it stands in, and whether
it reads like a notice. A decision tree learns this from ``EXAMPLES`` and ``NOTICES``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedspark.llm.common import map_batches, slices, texts

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""", re.S
)
# Elements whose content is never text of the page.
SILENT = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "math", "canvas", "audio", "video"}
BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that hold other blocks, and so lend them their part of the page.
HOLDERS = BLOCKS - set("p h1 h2 h3 h4 h5 h6 hr li dd dt td th tr tbody thead tfoot pre html body".split())
# Parts of a page. What only a form or a name sets apart may still be an article.
MAIN, PLAIN, FORM, NAMED, ASIDE = 1, 0, -1, -2, -3
PART_OF_TAG = {"article": MAIN, "main": MAIN, "nav": ASIDE, "menu": ASIDE, "aside": ASIDE, "footer": ASIDE, "form": FORM, "dialog": ASIDE, "header": ASIDE}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Words in the class names, ids and roles of what surrounds an article.
ASIDE_NAMES = set(
    "ads adv advert advertisement advertising sponsored cookie cookies consent gdpr popup modal nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer masthead contentinfo complementary comment comments disqus reply replies respond newsletter signup login toolbar pagination".split()
)
# The same, but articles are sometimes named so as well.
LIKELY_NAMES = set("ad sponsor promo banner notice alert related recommended search share sharing social subscribe widget".split())
# Words that may stand beside them in a name; with any other word, it names something else.
FILLING = set("area bar block body bottom box container content form global group holder inner item items left links list main message outer page primary right row secondary section site slot top wrap wrapper".split())
NOTICE = re.compile(r"^(?:©|\(c\)|copyright\b)|\b(?:all rights reserved|(?:uses?|accept)(?: \w+)? cookies|cookie (?:policy|settings|preferences))\b", re.I)

# Labelled blocks: part of the page, words, share of them in links, the same two of the block before and
# of the block after (-1: there is none), and whether the block is main text.
EXAMPLES = [
    (MAIN, 9, 0.0, 4, 0.0, 60, 0.0, 1), (MAIN, 1, 0.0, 9, 0.0, 45, 0.0, 1), (MAIN, 3, 0.0, 80, 0.0, 2, 0.0, 1),
    (MAIN, 120, 0.0, 9, 0.0, 70, 0.05, 1), (MAIN, 70, 0.1, 120, 0.0, -1, 0.0, 1), (MAIN, 2, 0.0, 1, 0.0, 1, 0.0, 1),
    (MAIN, 6, 0.4, 90, 0.0, 40, 0.0, 1), (MAIN, 25, 0.3, 2, 0.0, 12, 1.0, 1), (MAIN, 12, 0.0, 12, 1.0, -1, 0.0, 1),
    (MAIN, 300, 0.02, -1, 0.0, -1, 0.0, 1), (MAIN, 5, 0.0, 6, 1.0, 14, 0.0, 1), (MAIN, 1, 1.0, 50, 0.0, 60, 0.0, 1),
    (MAIN, 3, 1.0, 3, 1.0, 3, 1.0, 0), (MAIN, 6, 1.0, 5, 1.0, 7, 1.0, 0), (MAIN, 2, 1.0, 4, 1.0, 3, 1.0, 0),
    (ASIDE, 1, 1.0, -1, 0.0, 1, 1.0, 0), (ASIDE, 2, 1.0, 1, 1.0, 1, 1.0, 0), (ASIDE, 1, 1.0, 2, 1.0, 12, 0.0, 0),
    (ASIDE, 12, 0.0, 1, 1.0, 9, 0.0, 0), (ASIDE, 8, 0.0, 70, 0.0, -1, 0.0, 0), (ASIDE, 14, 0.1, 60, 0.0, -1, 0.0, 0),
    (ASIDE, 45, 0.0, 3, 0.0, 50, 0.0, 0), (ASIDE, 90, 0.0, 45, 0.0, 2, 1.0, 0), (ASIDE, 30, 0.5, 90, 0.0, 20, 0.5, 0),
    (ASIDE, 4, 0.0, 30, 0.0, 60, 0.0, 0), (ASIDE, 150, 0.0, 4, 0.0, 80, 0.0, 0), (ASIDE, 3, 0.0, -1, 0.0, 5, 0.0, 0),
    (PLAIN, 1, 1.0, -1, 0.0, 1, 1.0, 0), (PLAIN, 2, 1.0, 1, 1.0, 3, 1.0, 0), (PLAIN, 3, 1.0, 2, 1.0, 8, 0.0, 0),
    (PLAIN, 5, 0.8, 3, 1.0, 70, 0.0, 0), (PLAIN, 20, 0.9, 40, 0.0, 15, 0.9, 0), (PLAIN, 35, 0.7, 60, 0.0, -1, 0.0, 0),
    (PLAIN, 4, 0.0, 2, 1.0, 3, 1.0, 0), (PLAIN, 6, 0.0, 3, 1.0, -1, 0.0, 0), (PLAIN, 3, 0.0, -1, 0.0, 2, 1.0, 0),
    (PLAIN, 7, 0.0, 2, 1.0, 65, 0.0, 1), (PLAIN, 65, 0.0, 7, 0.0, 48, 0.0, 1), (PLAIN, 48, 0.05, 65, 0.0, 30, 0.0, 1),
    (PLAIN, 30, 0.0, 48, 0.05, 3, 1.0, 1), (PLAIN, 5, 0.0, 50, 0.0, 40, 0.0, 1), (PLAIN, 22, 0.2, 35, 0.0, 28, 0.0, 1),
    (PLAIN, 3, 0.0, 2, 1.0, 30, 0.0, 1), (PLAIN, 2, 0.0, 16, 0.0, 3, 0.0, 1), (PLAIN, 2, 0.0, 2, 0.0, 18, 0.0, 1),
    (PLAIN, 4, 0.0, 25, 0.0, -1, 0.0, 1), (PLAIN, 18, 0.0, 2, 1.0, 25, 0.0, 1), (PLAIN, 200, 0.0, -1, 0.0, -1, 0.0, 1), (PLAIN, 40, 0.1, -1, 0.0, 2, 1.0, 1),
    (FORM, 60, 0.0, 5, 0.0, 40, 0.0, 1), (FORM, 40, 0.05, 60, 0.0, 2, 0.0, 1), (FORM, 25, 0.0, -1, 0.0, -1, 0.0, 1), (FORM, 90, 0.1, 2, 1.0, -1, 0.0, 1),
    (FORM, 1, 0.0, -1, 0.0, 2, 0.0, 0), (FORM, 3, 0.0, 2, 0.0, 1, 0.0, 0), (FORM, 6, 0.0, 60, 0.0, 1, 0.0, 0), (FORM, 12, 0.2, 3, 0.0, 2, 0.0, 0), (FORM, 30, 0.8, 3, 0.0, 2, 1.0, 0),
    (FORM, 2, 0.0, 2, 0.0, -1, 0.0, 0), (FORM, 1, 0.0, -1, 0.0, 50, 0.0, 0), (FORM, 1, 0.0, 50, 0.0, -1, 0.0, 0), (FORM, 4, 0.0, 70, 0.0, 2, 0.0, 0), (FORM, 8, 0.0, -1, 0.0, 60, 0.0, 0), (FORM, 2, 0.0, 45, 0.0, 3, 0.0, 0),
    (NAMED, 160, 0.0, 8, 0.0, 90, 0.0, 1), (NAMED, 110, 0.05, 160, 0.0, -1, 0.0, 1), (NAMED, 300, 0.1, -1, 0.0, -1, 0.0, 1),
    (NAMED, 8, 0.0, 3, 1.0, 60, 0.0, 0), (NAMED, 30, 0.0, 60, 0.0, 40, 0.0, 0), (NAMED, 70, 0.0, 5, 0.0, 120, 0.0, 0), (NAMED, 120, 0.7, 5, 0.0, 12, 0.0, 0), (NAMED, 3, 1.0, -1, 0.0, 9, 0.0, 0),
]
# The same for blocks that read like a notice.
NOTICES = [
    (PLAIN, 4, 0.0, 60, 0.0, -1, 0.0, 0), (PLAIN, 9, 0.2, -1, 0.0, 5, 0.0, 0), (PLAIN, 25, 0.1, 80, 0.0, 2, 1.0, 0), (PLAIN, 35, 0.0, -1, 0.0, 50, 0.0, 0), (FORM, 28, 0.0, 40, 0.0, 2, 0.0, 0),
    (PLAIN, 70, 0.0, 9, 0.0, 50, 0.0, 1), (PLAIN, 120, 0.05, 70, 0.0, 30, 0.0, 1), (MAIN, 12, 0.0, 60, 0.0, 40, 0.0, 1), (MAIN, 60, 0.0, 9, 0.0, 80, 0.0, 1), (MAIN, 30, 0.1, 70, 0.0, -1, 0.0, 1),
    (ASIDE, 5, 0.0, 40, 0.0, -1, 0.0, 0), (ASIDE, 60, 0.0, 2, 1.0, -1, 0.0, 0), (NAMED, 40, 0.0, -1, 0.0, 9, 0.0, 0),
]


class Tree:
    """A decision tree grown by Gini impurity until its examples are sorted out."""

    def __init__(self, rows: np.ndarray, wanted: np.ndarray):
        self.answer, best = bool(wanted.mean() >= 0.5), None
        if 0 < wanted.mean() < 1:
            for column in range(rows.shape[1]):
                values = np.unique(rows[:, column])
                for cut in (values[1:] + values[:-1]) / 2:
                    low = rows[:, column] < cut
                    impurity = sum(part.sum() * (share := wanted[part].mean()) * (1 - share) for part in (low, ~low))
                    if best is None or impurity < best[0] - 1e-9:
                        best = (impurity, column, float(cut), low)
        self.split = None
        if best:
            _, column, cut, low = best
            self.split = (column, cut, Tree(rows[low], wanted[low]), Tree(rows[~low], wanted[~low]))

    def __call__(self, row: tuple) -> bool:
        node = self
        while node.split:
            column, cut, low, high = node.split
            node = low if row[column] < cut else high
        return node.answer


def fitted() -> Tree:
    table = np.array([(notice, *row) for notice, rows in enumerate((EXAMPLES, NOTICES)) for row in rows], float)
    return Tree(table[:, :-1], table[:, -1])


def part_of_names(attributes: str) -> int:
    """What the class names, id and role of an element say about its part of the page."""
    found = PLAIN
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())) - FILLING
            if words and words <= ASIDE_NAMES | LIKELY_NAMES:
                found = min(found, NAMED if words <= LIKELY_NAMES else ASIDE)
    return found


def part_of(tag: str, attributes: str, around: int) -> int:
    """Part of the page that an element opens. Inside something set aside everything is; an article may stand in a form or a named element."""
    if around == ASIDE:
        return ASIDE
    named = part_of_names(attributes) if len(attributes) > 1 else PLAIN
    if named == ASIDE:
        return ASIDE
    if tag == "header" and around == MAIN:  # an article's own heading
        return MAIN
    part = PART_OF_TAG.get(tag, PLAIN)
    return part if part in (MAIN, ASIDE) else min(named, part) if min(named, part) < PLAIN else around


def blocks(page: str) -> list[tuple[int, int, float, str]]:
    """(part of the page, words, share of words in links, text) of each block that has text, in page order."""
    found, holders = [], []
    pieces, linked, link_from, own = [], 0, None, PLAIN
    at, silent = 0, None
    opened, unclosed = Counter(), set()

    def close() -> None:
        nonlocal pieces, linked, link_from
        if pieces:
            words = "".join(pieces).split()
            if words:
                if link_from is not None:
                    linked += len("".join(pieces[link_from:]).split())
                found.append((own, len(words), min(1.0, linked / len(words)), " ".join(words)))
            pieces = []
        linked, link_from = 0, None if link_from is None else 0

    for token in TOKEN.finditer(page):
        if silent is None and token.start() > at:
            text = page[at : token.start()]
            pieces.append(html.unescape(text) if "&" in text else text)
        at = token.end()
        if token[2] is None:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if silent is not None:
            if closing and tag == silent:
                silent = None
        elif tag in SILENT:
            # Script and style hold anything but their own end tag; others without one are skipped as if empty.
            if closing or token[3].endswith("/>") or tag in unclosed:
                continue
            if tag in ("script", "style") or re.compile(rf"</{tag}\b", re.I).search(page, at):
                silent = tag
            else:
                unclosed.add(tag)
        elif tag in BLOCKS:
            close()
            if tag in HOLDERS:
                if not closing:
                    opened[tag] += 1
                    holders.append((tag, part_of(tag, token[3], holders[-1][1] if holders else PLAIN)))
                elif opened[tag]:
                    name = None
                    while name != tag:
                        name, _ = holders.pop()
                        opened[name] -= 1
            own = holders[-1][1] if holders else PLAIN
        elif tag == "a":
            if link_from is not None:
                linked += len("".join(pieces[link_from:]).split())
            link_from = None if closing else len(pieces)
        elif tag == "br":
            pieces.append(" ")
    if silent is None:
        pieces.append(html.unescape(page[at:]))
    close()
    return found


def main_text(page: str, tree: Tree) -> str:
    """The page's main blocks, joined by line breaks."""
    found = blocks(page)
    around = [(-1, 0.0), *((words, links) for _, words, links, _ in found), (-1, 0.0)]
    return "\n".join(text for i, (part, words, links, text) in enumerate(found) if tree((bool(NOTICE.search(text)), part, words, links, *around[i], *around[i + 2])))


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = fitted()
    for batch in slices(batches):
        found = [main_text(page, tree) for page in texts(batch.column(2))]
        columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one line break. NULL and empty pages, and pages without
    main text, have the empty text. Broken markup is read as far as it goes. Other
    columns are ignored. An empty table gives no rows.
    """
    return map_batches(pages.select("page_id", "url", "html"), _text_rows, "page_id long, url string, text string, n_chars long")
