"""The main text of web pages by the distribution of text over their lines.

Markup is stripped to one line for each block, with empty lines where menus,
forms and other page furniture stood. Text lengths are summed over a sliding
window of lines. The article lies around the places where these sums surge, up
to where they dive to nothing; everything between is kept, short lines too.
Article and main elements only hint at its borders, as pages also mark teasers
that way, or leave part of the text outside.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines whose lengths are summed together.
WINDOW = 3
#: Characters in a window at which text surges, and in a line that is a paragraph.
SURGE = 80

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td
tfoot th thead title tr ul""".split())
#: Elements that never hold article text.
FURNITURE = frozenset("aside button datalist dialog footer form header iframe menu nav object select".split())
#: Elements that part the article from the rest of the page.
BORDERS = frozenset("footer header nav".split())
#: Words that mark page furniture wherever they stand in a class, id or role.
FURNITURE_NAMES = frozenset("""ads advert advertisement advertising advertorial adverts alertdialog breadcrumb breadcrumbs
complementary contentinfo disqus gdpr masthead nav navbar newsletter outbrain pagination popup promo sidebar signup
sponsored taboola toolbar""".split())
#: Words that do so alone or beside others of these lists. An article may well have ``related-work`` or a ``notice-period``.
AMBIGUOUS_NAMES = frozenset("""ad alert banner comment comments consent cookie cookies footer header menu modal navigation
notice notices notification related replies reply respond share sharing skip social sponsor subscribe widget""".split())
COMPANIONS = frozenset("""area articles bar block bottom box btn button buttons column container content footer form global icons
inner items left link links list main media message module outer overlay page pages panel policy posts primary right row
secondary section site slot stories sub text thread to top unit us wrap wrapper""".split())
#: Words that make a header part of the article, and those of names that only describe a page's layout.
ARTICLE_NAMES = frozenset("article entry post story title".split())
LAYOUT_NAMES = frozenset("has no with without".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_HIDDEN = "script|style|noscript|template|svg|math|textarea"
#: What is dropped from a page: with its title, and without.
_DROPPED, _DROPPED_BUT_TITLE = (
    re.compile(rf"<!--.*?(?:-->|\Z)|<({names})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<[a-z/][^>]*\Z", re.S | re.I)
    for names in (f"{_HIDDEN}|title", _HIDDEN))
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE and not (tag == "header" and in_article):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for values in _NAMED.findall(attributes):
        for name in "".join(values).lower().split():
            words = set(_WORD.findall(name))
            if in_article or words & ARTICLE_NAMES:
                words.discard("header")
            known = words & AMBIGUOUS_NAMES and words <= AMBIGUOUS_NAMES | FURNITURE_NAMES | COMPANIONS
            if (known or words & FURNITURE_NAMES) and not words & LAYOUT_NAMES:
                return True
    return False


def page_lines(html: str, furniture: bool = False) -> tuple[list[str], list[bool]]:
    """A page's lines of text, and which of them lie in an article or main element.

    Page furniture leaves empty lines behind, or its text if ``furniture`` is true, as does the title. Menus, headers and
    footers leave as many as a window has, which parts the text around them. Adverts and the like leave one fewer, however
    many follow each other.
    """
    lines: list[str] = []
    inside: list[bool] = []
    parts: list[str] = []
    article = skipped = at = 0
    skipping = ""

    def end_line() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            lines.append(text)
            inside.append(article > 0)
        parts.clear()

    html = (_DROPPED_BUT_TITLE if furniture else _DROPPED).sub("", html)
    for tag in _TAG.finditer(html):
        if not skipping:
            parts.append(html[at:tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if skipping == "p" and name in BLOCKS:  # any block ends a paragraph
            skipping = ""
        if skipping:
            if name == skipping:
                skipped += -1 if closing else 1
                if not skipped:
                    skipping = ""
            continue
        if not (closing or furniture or name in VOID) and _is_furniture(name, attributes, article > 0):
            end_line()
            wanted = WINDOW if name in BORDERS else WINDOW - 1
            while lines[-wanted:] != [""] * wanted:
                lines.append("")
                inside.append(article > 0)
            skipping, skipped = name, 1
        elif name in BLOCKS:
            end_line()
            if name in ("article", "main"):
                article = max(0, article - 1) if closing else article + 1
        elif name == "br":
            parts.append(" ")
    if not skipping:
        parts.append(html[at:])
    end_line()
    return lines, inside


def main_text(html: str) -> str:
    """The article's blocks, joined by newlines; "" if the page has none."""
    lines, inside = page_lines(html)
    lengths, marked = np.array([len(text) for text in lines], np.int64), np.array(inside, bool)
    if not lengths.any():
        return ""
    paragraphs = np.where(lengths >= SURGE, lengths, 0)
    bordered = lengths[marked].any() and 2 * paragraphs[~marked].sum() <= paragraphs[marked].sum()
    if bordered:  # the marked elements hold the article, not just a teaser
        lengths[~marked] = 0
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))  # of each line and those before it
    high = np.flatnonzero(sums >= min(SURGE, int(sums.max())))
    dives = np.flatnonzero(sums == 0)
    before, after = dives[dives < high[0]], dives[dives > high[-1]]
    first, last = before[-1] if len(before) else 0, after[0] if len(after) else len(lines)
    if bordered:  # a few words between the text and the element's border belong to it, long clutter doesn't
        first = 0 if lengths[:first].sum() < SURGE else first
        last = len(lines) if lengths[last:].sum() < SURGE else last
    return "\n".join(text for text, length in zip(lines[first:last], lengths[first:last]) if length)


def extract_main_text(html: Column) -> Column:
    """The main text of each page. Null, empty and text-free pages give ""; pages are independent rows."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py() or "") for p in pages], pa.string()), "string")(html)
