"""Main text of web pages, by classifying flat text blocks.

A page is cut into the blocks of text between its block-level tags. Each block is
described by its word count and link density, those of the block before and after it,
and whether it stands inside an element that is marked as page furniture or as the
article. A decision tree, trained on the small labelled table below, tells main text from
the rest. Short blocks between main ones belong to them, as does a heading right before, unless
they are links or furniture. The main blocks are joined in page order.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrkit.sources.tables import read_table

# Comments, elements whose content is no page text, tags, declarations.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|math|iframe|object)\b"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)"
    r"(?P<attributes>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that give the text inside them a role, by name or by their class, id or role.
FURNITURE = set("nav header footer aside menu dialog button head".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ARTICLE = set("article main".split())
# Their labels describe the whole page.
PAGE = set("html body".split())
LABELS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# A label counts as furniture as a whole: `site-footer` does, but `has-sidebar` and
# `content-sidebar` tell how a page is laid out and stand on elements around all of it.
_KINDS = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?(?:list)?|complementary|consent|contentinfo|cookies?|"
          r"disclaimer|footer|gdpr|header|login|masthead|menu|modal|nav[a-z]*|newsletter|notice|notification|"
          r"pagination|popup|promo[a-z]*|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|"
          r"sponsor[a-z]*|subscribe|toolbar|widget)")
_OWNERS = r"(?:site|page|main|global|top|bottom|primary|secondary|user|blog|post|entry|article|story)"
_FORMS = (r"(?:area|author|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|links?|list|meta|posts|section|slot|"
          r"text|title|unit|wrap|wrapper)")
FURNITURE_LABELS = re.compile(
    rf"(?<!\S)(?:{_OWNERS}[^a-z\s]+)*{_KINDS}(?:[^a-z\s]+(?:{_KINDS}|{_FORMS}))*[^a-z\s]*(?!\S)", re.I)
ARTICLE_LABELS = re.compile(r"(?<![a-z])(?:article|body-?text|content|entry|post|story)(?![a-z])", re.I)

# The labelled table: made-up pages, their main blocks marked with a leading "+".
LABELLED = [
    "<nav><a>Home</a> <a>News</a></nav><article><h1>+A title</h1><p>+Short.<p>+A longer paragraph of "
    "the article with a good number of words in it, as usual.</article><footer>Copyright by us. "
    "All rights reserved by the owners of this page.</footer>",
    "<div class=menu><ul><li><a>One</a><li><a>Two</a></ul></div><div class=ad>Buy the best shoes in "
    "town today and save a lot of money on the second pair.</div><article><p>+Yes.<p>+No.<p>+See "
    "<a>this page</a> for more.</article><div class=comments><p>I liked this text very much and "
    "will read it again some day soon.<p>Me too.</div>",
    "<header><h1>The Site</h1><a>Log in</a></header><main><h2>+Part one</h2><p>+<a>A linked line</a>"
    "<p>+This is the text that people came for, and it goes on for a while.<aside>Related: a story "
    "about something else that happened last week in town.</aside></main><footer><a>Terms</a></footer>",
    "<div><a>Start</a> <a>About</a> <a>Contact</a></div><div><p>+An old page without any helpful "
    "markup still has long paragraphs that hold its text, and few links.<p>+Another long paragraph "
    "follows the first one, so that both can be told from the menu above.</div><div><a>Imprint</a></div>",
    "<table><tr><td><a>Products</a><td><a>Prices</a><tr><td>+The main cell of a layout table holds "
    "the longest text on the page, far longer than any entry of the menu.</table><div>Page 1</div>",
    "<form>Your name and your address, please fill in all of the fields before you go on.</form>"
    "<div id=cookie-notice>We use cookies to make this site better for you and for all others.</div>"
    "<article><p>+Text.</article><div>Share</div><div>Back to top</div>",
    "<div class=post><h1>+News</h1><p>+It rained.<p>+Then the sun came out again.</div>"
    "<div class=sidebar><p>Popular stories of the week that many of our readers liked.</div>",
    "<article><h1>+On rivers</h1><p>+Rivers carry water from the hills to the sea, and with it sand, "
    "stones and whatever people throw into them.<p>+Why?<p>+Because water runs downhill, as everybody "
    "has seen who ever stood in the rain on a sloping road or field.<h2>+Floods</h2><p>+Rare.<p>+After "
    "long rain the river leaves its bed and covers the meadows on both sides for a few days.<p>+So be "
    "it.</article><div>Print</div><div>Top</div>",
    "<body class='single has-sidebar'><div id=page class=no-sidebar><nav><a>Home</a></nav><article class='post "
    "has-comments'><h1>+Rain</h1><p>+It fell all day long on the roofs of the town.</article><div class="
    "site-footer>Written and printed by us in this town for all of our readers.</div></div>",
    "+Just a few words.",
    "<p>+One line.</p>",
    "<h1>+A page</h1><p>+Nothing else here.</p>",
]
DEPTH, LEAF = 6, 1


def blocks(page: str) -> list[tuple[str, int, int, bool, bool, bool]]:
    """The text blocks of a page: text, words, words in links, in furniture, in the article, heading.

    A form is furniture unless it holds most of the page's words: some pages are one form.
    """
    out: list = []
    forms: list[int] = []  # the outermost form of each block by number, 0 for none
    form = form_level = 0
    parts: list[str] = []
    open_tags: list[tuple[str, int, int]] = []
    furniture = article = in_link = linked = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            heading = bool(open_tags) and open_tags[-1][0] in HEADINGS
            out.append((text, words, min(linked, words), furniture > 0, article > 0, heading))
            forms.append(form if form_level else 0)
        parts.clear()
        linked = 0

    for m in TAG.finditer(page):
        if m.start() > at:
            piece = page[at:m.start()]
            parts.append(piece)
            if in_link:
                linked += len(piece.split())
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not m["close"]
            elif name == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = 0
        if name == "form":
            form += not (m["close"] or form_level)
            form_level = max(0, form_level + (-1 if m["close"] else 1))
        if m["close"]:
            # Close up to the matching element; an end tag without a start is ignored.
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    for _, f, a in open_tags[i:]:
                        furniture, article = furniture - f, article - a
                    del open_tags[i:]
                    break
        elif name not in VOID:
            f, a = name in FURNITURE, name in ARTICLE
            if m["attributes"] and not a and name not in PAGE:
                labels = " ".join(x for t in LABELS.findall(m["attributes"]) for x in t if x)
                f = f or bool(FURNITURE_LABELS.search(labels))
                a = a or not f and bool(ARTICLE_LABELS.search(labels))
            if f or a or open_tags and open_tags[-1][0] == name or name not in ("p", "li", "td", "tr"):
                open_tags.append((name, f, a))
                furniture, article = furniture + f, article + a
    parts.append(page[at:])
    close_block()
    sizes = np.bincount(forms, [b[1] for b in out], form + 1) if out else np.zeros(1)
    small = 2 * sizes <= sizes.sum()
    return [(*b[:3], b[3] or bool(f and small[f]), *b[4:]) for b, f in zip(out, forms)]


def block_features(found: list) -> list[tuple]:
    """Words and link density of each block and both neighbors, and its surroundings."""
    sizes = [(0, 0.0), *((w, k / w) for _, w, k, *_ in found), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], b[3], b[4]) for i, b in enumerate(found)]


def grow(x: np.ndarray, y: np.ndarray, depth: int = DEPTH):
    """A decision tree by Gini impurity: nested (feature, threshold, low, high), or a verdict."""
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = (np.inf, 0, 0.0)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < cut
            sides = [y[low], y[~low]]
            if min(map(len, sides)) >= LEAF:
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                best = min(best, (impurity, f, cut))
    if best[0] == np.inf:
        return bool(2 * y.sum() > len(y))
    _, f, cut = best
    low = x[:, f] < cut
    return f, cut, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def tree():
    """The tree of the labelled table; training takes milliseconds."""
    found = [blocks(page) for page in LABELLED]
    x = np.array([f for b in found for f in block_features(b)], float)
    return grow(x, np.array([t.startswith("+") for b in found for t, *_ in b]))


def main_text(page: str | None) -> str:
    """The page's main blocks, one per line; empty for a null page or one without any."""
    found, root, main = blocks(page or ""), tree(), []
    for features in block_features(found):
        node = root
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] < node[1] else node[3]
        main.append(node)
    if True in main and not any(b[4] for b in found):
        first, last = main.index(True), len(main) - main[::-1].index(True)
        if first and found[first - 1][5]:
            first -= 1
        for i in range(first, last):
            _, words, linked, furniture, _, _ = found[i]
            main[i] = main[i] or not furniture and 2 * linked < words
    return "\n".join(b[0] for b, m in zip(found, main) if m)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; a column of that name is replaced."""
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
