"""Main text of web pages by two passes of block rules.

A page is cut into blocks, and those in menus, forms, notices and the like are left out. The first
pass decides the others by their share of link text and of stop words; short ones and those with
few stop words stay open. In the second pass these take the label of the nearest decided blocks
before and after them. Marked articles follow the same rules as pages without the mark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is never text.
SILENT = frozenset("script style template noscript title textarea iframe svg object".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in the class, id or role of any element, that aren't part of an article.
ASIDE = frozenset("nav footer aside form menu dialog select button head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Of these, words that the layout around a whole page can have too, as in `has-sidebar`.
LAYOUT_NAMES = frozenset("menu nav navbar navigation search share sharing sidebar social toolbar widget".split())
#: Words beside which these still name a part of the layout. With others, as in `share-price`, they say what the text is about.
LAYOUT_PARTS = frozenset(
    "area bar block bottom box btn button buttons container desktop fixed form global group has header icon icons inner item items left link links "
    "list main mobile no outer page panel primary right row secondary section site sticky top with wrap wrapper".split()
)
#: How the line below a page begins that says who owns it.
OWNER_LINE = re.compile(r"(?:copyright\s*)?(?:©|\(c\))\s*(?:copyright\s*)?(?:19|20)\d\d\b|copyright\s+(?:19|20)\d\d\b", re.I)
#: What readers wrote; an article element in it isn't the page's.
REPLIES = frozenset("comment comments disqus respond".split())
#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on as with be by this are from or an at not have "
    "der die das und den von zu mit ist im nicht ein eine auf für des dem sich auch "
    "le la les de et un une des en du que qui est dans pour par sur pas au ne "
    "el los las y se del al por con no una su para es lo como "
    "il di che e per non sono della o os do da em um uma não het een van dat niet".split()
)


class Place(NamedTuple):
    """Whether an element is in an article, and the elements around it that aren't part of one."""

    article: bool = False
    asides: tuple[Aside, ...] = ()


class Aside(NamedTuple):
    """`layout` if it can also hold the whole page, `replies` if readers wrote it."""

    number: int
    layout: bool
    replies: bool


class Block(NamedTuple):
    text: str
    link_chars: int
    aside: bool
    heading: bool


def page_blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, character references decoded, white space joined.

    Forms and layout elements that hold most of the page's text don't set their blocks aside.
    What stands in notices, comments and the like doesn't count for that. Outside a marked article,
    short lines that say who owns the page are set aside too.
    """
    found = list(_placed_blocks(html))
    held, total = Counter(), 0
    for text, _, place, _ in found:
        if all(x.layout for x in place.asides):
            held.update({x.number: len(text) for x in place.asides})
            total += len(text)

    def aside(text: str, place: Place) -> bool:
        owner = not place.article and len(text) <= 200 and OWNER_LINE.match(text)
        return bool(owner) or any(not x.layout or 2 * held[x.number] <= total for x in place.asides)

    return [Block(text, links, aside(text, place), heading) for text, links, place, heading in found]


def _placed_blocks(html: str) -> Iterator[tuple[str, int, Place, bool]]:
    opened: list[tuple[str, Place]] = []
    parts: list[str] = []
    links = at = 0
    heading = False

    def block() -> Iterator[tuple[str, int, Place, bool]]:
        text = " ".join("".join(parts).split())
        if text:
            yield text, links, opened[-1][1] if opened else Place(), heading

    while at < len(html):
        found = MARKUP.search(html, at)
        text = unescape(html[at : found.start() if found else len(html)])
        parts.append(text)
        if any(name == "a" for name, _ in opened):
            links += len("".join(text.split()))
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            yield from block()
            parts, links, heading = [], 0, bool(re.fullmatch("h[1-6]", name)) and not found[1]
        if not name or name in VOID:
            continue
        if found[1]:
            places = [k for k, (x, _) in enumerate(opened) if x == name]
            if places:
                del opened[places[-1] :]
        elif name in SILENT:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif not found[3].endswith("/"):
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and any(x == name for x, _ in opened[-3:]):
                # Its own kind ends where the next one begins.
                del opened[max(k for k, (x, _) in enumerate(opened) if x == name) :]
            opened.append((name, _place(name, found[3], opened[-1][1] if opened else Place(), at)))
    yield from block()


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role, without those that only say what its text is about."""
    names: set[str] = set()
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            names |= words if words <= ASIDE_NAMES | LAYOUT_PARTS else words - LAYOUT_NAMES
    return names


def _place(name: str, attributes: str, outer: Place, number: int) -> Place:
    names = _names(attributes)
    if name in ("html", "body"):
        return outer
    if name in ("article", "main") and not (outer.asides and names & ASIDE_NAMES or any(x.replies for x in outer.asides)):
        return Place(True)
    found = names & ASIDE_NAMES if name not in ("article", "main") else frozenset()
    if name in ASIDE or found or name == "header" and not outer.article:
        layout = (name == "form" or name not in ASIDE and name != "header") and found <= LAYOUT_NAMES
        return Place(outer.article, (*outer.asides, Aside(number, layout, bool(names & REPLIES))))
    return Place(outer.article or bool(names & {"article", "main"}), outer.asides)


def first_labels(blocks: list[Block], short: int, long: int, stop_share: float, link_share: float) -> list[bool | None]:
    """True for text, False for what isn't, None for blocks that the rules leave open."""
    labels: list[bool | None] = []
    for b in blocks:
        words = b.text.lower().split()
        linked = b.link_chars / len("".join(words))
        stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
        if linked > link_share:
            # A sentence around a link may belong to the text; a link alone doesn't.
            sentence = linked < 1 and stops >= 2 * stop_share and b.text.rstrip("\"')”’»")[-1:] in (".", "!", "?")
            labels.append(None if sentence else False)
        elif len(b.text) < short or b.heading or stops < stop_share:
            labels.append(None)
        else:
            labels.append(True if len(b.text) > long or stops >= 2 * stop_share else None)
    return labels


def last_labels(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Open blocks follow their decided neighbours; between unlike ones, a heading the next one and the others the nearer one.

    If no block was found to be text, as in short pages and languages without known stop words,
    open ones without neighbours are all the text there is.
    """
    alone = True not in labels

    def nearest(labels: list[bool | None]) -> list[tuple[int, bool]]:
        return list(accumulate(enumerate(labels), lambda last, x: last if x[1] is None else x, initial=(-len(labels), alone)))[1:]

    before = nearest(labels)
    after = [(len(labels) - 1 - k, label) for k, label in nearest(labels[::-1])][::-1]
    found = []
    for k, (b, label) in enumerate(zip(blocks, labels, strict=True)):
        if label is None:
            nearer = after[k][1] if b.heading or after[k][0] - k < k - before[k][0] else before[k][1]
            label = before[k][1] if before[k][1] == after[k][1] else nearer
        found.append(bool(label))
    return found


def main_text(html: Column, short: int = 70, long: int = 200, stop_share: float = 0.05, link_share: float = 0.2) -> Column:
    """The main text of a page, its blocks joined by an empty line.

    Menus, forms, notices and the like go first. Of the other blocks, those with more than
    `link_share` of link text go unless they are sentences, and those with at least `stop_share` of stop words that are
    longer than `long` characters, or have twice that share and `short` characters, stay. The
    rest is open and follows its neighbours. NULL and empty pages give an empty text; long pages are
    read whole.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for page in pages:
            blocks = [b for b in page_blocks(page.as_py() or "") if not b.aside]
            labels = last_labels(blocks, first_labels(blocks, short, long, stop_share, link_share))
            texts.append("\n\n".join(b.text for b, keep in zip(blocks, labels, strict=True) if keep))
        return pa.array(texts, pa.string())

    return extract(html)
