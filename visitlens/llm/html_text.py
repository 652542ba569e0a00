"""The main text of web pages, by two passes over their blocks.

The first pass decides blocks by stop-word density, length and link density,
inside articles and outside them. The second gives short and unclear blocks the
label of their nearest decided neighbours; that they stand in an article is a
hint there. All text of kept blocks is returned, in page order.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, BAD, UNCLEAR = "good", "bad", "unclear"

#: Blocks with a larger share of their characters in links are menus.
MOST_LINKED = 0.5
#: Shorter blocks are decided by their neighbours.
SHORT_CHARS = 70
#: Running text has at least this share of stop words.
STOP_WORD_SHARE = 0.3
#: Long blocks with a smaller share aren't running text outside articles. Pages with a smaller share are in other languages.
LEAST_STOP_WORDS = 0.15
#: An element named like a part around the main text may be the main text's own wrapper from so many characters of running text.
MUCH_TEXT = 250

#: Common words of running text in English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or our she that the their they this to was we were which will with would you your
    aber als am an auch auf aus bei bin das dass dem den der des die du ein eine einem einen einer er es für hat ich im in ist mit nach nicht noch nur oder sich sie sind so über um und von war wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses son sont sur un une vous
    al como con de del el en es esta este la las lo los más me mi no para pero por que se sin sobre su sus un una y ya
    che con da dei del della di e gli il in la le lo ma nel non per più si sono un una
    as com da das do dos e em mais na não no nos o os para por que se um uma
    aan bij dat de die een en er het hij ik is maar met niet of om op te van voor was ze zijn
    """.split()
)

#: Elements that never hold a page's main text.
SKIPPED = frozenset("aside button dialog footer iframe menu nav noscript object select svg template textarea head".split())
#: Elements that may stand in a page's head; any other one ends a head left open.
IN_HEAD = frozenset("noscript object template".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style title textarea".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag is often left out, and what opening one of them closes.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Words in class, id and role attributes that name parts around the main text, or an element that also holds such parts.
PARTS_AROUND = frozenset(
    """
    ad ads adsense advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog disclaimer disqus footer gdpr hidden masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted
    promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: The same for headers, which may also be an article's own.
HEADERS = frozenset("header topbar".split())
#: With one of these, a name such as "has-sidebar" or "comments-open" tells an element's state, not what it is.
STATES = frozenset("closed disabled enabled has no open with without".split())

#: What starts a comment, a declaration, or a tag; anything else after "<" is text.
MARKUP = re.compile(r"<!--|<[!?]|</?(?=[a-zA-Z])")
TAG_NAME = re.compile(r"[^\s/>]+")
END_OR_QUOTE = re.compile("[>\"']")
HEADING = re.compile("h[1-6]")
#: Prices and percentages, and web addresses; adverts have both.
OFFER = re.compile(r"\d\s?[%$€£]|[$€£]\s?\d")
ADDRESS = re.compile(r"\b[\w-]+\.[a-z]{2,}\b")
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?:\s|=|/|$)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    linked: float
    stop_words: float
    around: bool
    suspect: int
    article: int
    heading: bool
    preformatted: bool
    n_words: int

    @property
    def running(self) -> bool:
        """Whether it reads like a paragraph."""
        return len(self.text) >= SHORT_CHARS and self.linked <= MOST_LINKED and self.stop_words >= STOP_WORD_SHARE


class Suspect:
    """An element named like a part around the main text, and which telling elements it holds."""

    def __init__(self, parent: int, tag: str):
        self.parent = parent
        self.holds = {tag}


class Element(NamedTuple):
    """An open element; ``suspect``, ``article`` and ``block`` number the nearest such element, 0 or -1 if none."""

    tag: str
    around: bool
    suspect: int
    article: int
    block: int


#: What stands for the nearest open element where there is none.
OUTSIDE = Element("", False, -1, 0, -1)


def _named_around(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name, class, id or role is that of a part around the main text."""
    if tag == "form" or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for _, value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in NAME_WORD.findall(name)}
            if not words & STATES and (words & PARTS_AROUND or words & HEADERS and not in_article):
                return True
    return False


def _confirmed(found: list[Block], suspects: list[Suspect]) -> list[bool]:
    """Which suspects are, or lie in, parts around the main text that don't hold it.

    One holds it that has the page's main element, or its title with running
    text, or most of the running text while no article stands beside it.
    """
    running = [b for b in found if b.running and not b.around]
    total = sum(len(b.text) for b in running)
    own = [0] * (len(suspects) + 1)  # the last entry is for what lies in no suspect
    for block in running:
        own[block.suspect] += len(block.text)
    for i in range(len(suspects) - 1, -1, -1):  # inner ones come after outer ones
        parent = suspects[i].parent
        own[parent] += own[i]
        if parent >= 0:
            suspects[parent].holds |= suspects[i].holds
    with_article = {b.suspect for b in running or found if b.article}
    beside, confirmed = [], []
    for i, suspect in enumerate(suspects):
        parent = suspect.parent
        beside.append(parent in with_article or parent >= 0 and beside[parent])
        holds_text = "main" in suspect.holds or own[i] and "h1" in suspect.holds
        most = 2 * own[i] >= total and (own[i] >= MUCH_TEXT or "article" in suspect.holds)
        confirmed.append(parent >= 0 and confirmed[parent] or not holds_text and (not most or beside[i]))
    return confirmed


def _tag_end(page: str, at: int, quotes: bool) -> int:
    """Where the tag that starts before ``at`` ends, or -1; an end inside quotes doesn't count if ``quotes``."""
    while quotes and (match := END_OR_QUOTE.search(page, at)):
        if match[0] == ">":
            return match.start()
        at = page.find(match[0], match.end()) + 1
        if not at:
            return -1
    return -1 if quotes else page.find(">", at)


def tags(page: str) -> Iterator[tuple[str, str, str, str]]:
    """The text before each tag, then ``/`` if it closes an element, its name and its attributes; the last has no name.

    Once a quote is left open for good, quotes no longer matter to the end of the
    page; so no part of a page is read more than twice.
    """
    at, quotes, raw = 0, True, ""
    text = []
    while match := (re.compile(f"</(?={raw}(?![^\\s/>]))", re.I) if raw else MARKUP).search(page, at):
        if match[0] == "<!--":
            text.append(page[at : match.start()])
            end = page.find("-->", match.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        end = _tag_end(page, match.end(), quotes and match[0] not in ("<!", "<?"))
        if end < 0 and quotes:
            quotes = False
            end = page.find(">", match.end())
        if end < 0:
            break
        if not raw:
            text.append(page[at : match.start()])
        at = end + 1
        if match[0] in ("<!", "<?"):
            continue
        if raw:
            raw = ""
            continue
        name = TAG_NAME.match(page, match.end())
        tag = name[0].lower()
        yield "".join(text), match[0][1:], tag, page[name.end() : end]
        text = []
        if tag in RAW and match[0] == "<":
            raw = tag
    yield "".join(text) + (page[at:] if not raw else ""), "", "", ""


def blocks(page: str) -> list[Block]:
    """Texts between block-level tags, with character references decoded and white space made single."""
    found: list[Block] = []
    parts: list[str] = []
    linked = articles = 0
    stack: list[Element] = []
    opened: Counter[str] = Counter()
    suspects: list[Suspect] = []
    heading = False

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            inner = stack[-1] if stack else OUTSIDE
            words = re.findall(r"\w+", text.lower())
            stop_words = sum(w in STOP_WORDS for w in words) / max(1, len(words))
            found.append(Block(text, min(1.0, linked / len(text)), stop_words, inner.around, inner.suspect, inner.article, heading, opened["pre"] > 0, len(words)))
        parts.clear()
        linked = 0

    def end(at: int) -> None:
        """Close the open elements from one on."""
        if stack[-1].block >= at:
            close()
        opened.subtract(e.tag for e in stack[at:])
        del stack[at:]

    for text, closing, tag, attributes in tags(page):
        if text:
            if stack and stack[-1].tag == "head" and text.strip():
                end(len(stack) - 1)
            text = html.unescape(text)
            parts.append(text)
            if opened["a"] > 0:
                linked += len(" ".join(text.split()))
        if not tag:
            continue
        if closing:
            if opened[tag] > 0:
                end(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            elif tag not in INLINE:
                close()
            heading = heading and not HEADING.fullmatch(tag)
            continue
        if tag in RAW:
            continue
        if tag in VOID:
            if tag in ("br", "hr", "img", "input"):
                parts.append(" ")
            continue
        if opened["head"] > 0 and tag not in IN_HEAD:
            head = next((i for i, e in enumerate(stack[:3]) if e.tag == "head"), None)
            if head is not None:
                end(head)
        if tag not in INLINE:
            close()
            closes = CLOSED_BY_NEXT.get(tag, ())
            at = stack[-1].block if stack else -1
            while at >= 0 and stack[at].tag == "p" and "p" not in closes:
                at = stack[at - 1].block if at else -1
            if at >= 0 and stack[at].tag in closes:
                end(at)
            heading = bool(HEADING.fullmatch(tag))
        inner = stack[-1] if stack else OUTSIDE
        suspect, article = inner.suspect, inner.article
        around = inner.around or tag in SKIPPED or bool(attributes) and tag not in ("html", "body", "main") and bool(HIDDEN.search(attributes))
        named = not around and _named_around(tag, attributes, bool(article) or tag in INLINE)
        if suspect >= 0 and (tag in ("main", "h1") or tag == "article" and not named):
            suspects[suspect].holds.add(tag)
        if named:
            suspects.append(Suspect(suspect, tag))
            suspect = len(suspects) - 1
        if tag in ("article", "main") and not around and not article:
            articles += 1
            article = articles
        stack.append(Element(tag, around, suspect, article, inner.block if tag in INLINE else len(stack)))
        opened[tag] += 1
    close()
    long = [b for b in found if len(b.text) >= SHORT_CHARS and b.linked <= MOST_LINKED and not b.around]
    if sum(b.stop_words * b.n_words for b in long) < LEAST_STOP_WORDS * sum(b.n_words for b in long):
        found = [b._replace(stop_words=1.0) for b in found]  # stop words say nothing here: length and links decide
    confirmed = _confirmed(found, suspects)
    return [b._replace(around=True) if b.suspect >= 0 and confirmed[b.suspect] else b for b in found]


def first_pass(block: Block) -> str:
    """The label that a block gets by itself."""
    if block.around or block.linked > MOST_LINKED:
        return BAD
    if block.running:
        return GOOD
    if len(block.text) < SHORT_CHARS or block.heading or block.preformatted:
        return UNCLEAR
    # Lists, tables and names have few stop words too, so inside an article an advert needs to show what it is.
    advert = block.stop_words < LEAST_STOP_WORDS and OFFER.search(block.text) and ADDRESS.search(block.text)
    return UNCLEAR if block.article and not advert else BAD


def second_pass(found: list[Block], labels: list[str]) -> list[bool]:
    """Which blocks are kept: unclear ones follow their nearest decided neighbours.

    Neighbours are sought within the same article, or between articles. The
    edges of an article count as good if it has a good block, other edges as
    bad. On a page without good blocks, the edges of articles count as good, or
    the page's where it has none. Where neighbours at equal distance differ, the
    block is kept; headings follow what comes after them.
    """
    articles = {b.article for b in found if b.article and not b.around}
    whole = {b.article for b, label in zip(found, labels) if b.article and label == GOOD} if GOOD in labels else articles or {0}
    count = len(found)
    before, after = [(count, BAD)] * count, [(count, BAD)] * count
    for near, order in ((before, range(count)), (after, range(count - 1, -1, -1))):
        last, article = (None, BAD), None
        for i in order:
            if found[i].around:
                continue
            if found[i].article != article:
                article = found[i].article
                last = (None, GOOD if article in whole else BAD)
            near[i] = (abs(i - last[0]) if last[0] is not None else count, last[1])
            if labels[i] != UNCLEAR:
                last = (i, labels[i])
    kept = []
    for block, label, back, ahead in zip(found, labels, before, after):
        if label == UNCLEAR:
            if block.article:
                label = GOOD if GOOD in (back[1], ahead[1]) else BAD
            elif block.heading or back[1] == ahead[1]:
                label = ahead[1]
            else:
                label = BAD if min(back, ahead)[1] == BAD and back[0] != ahead[0] else GOOD
        kept.append(label == GOOD)
    return kept


def page_text(page: str | None) -> str:
    """The main text of one page; empty for null and empty pages and where no block is kept."""
    found = blocks(page or "")
    labels = [first_pass(b) for b in found]
    return " ".join(b.text for b, keep in zip(found, second_pass(found, labels)) if keep)


def main_text(page: Column) -> Column:
    """``page_text`` of a column of HTML."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([page_text(p.as_py()) for p in pages], pa.string())

    return extracted.asNondeterministic()(page)
