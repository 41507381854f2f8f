"""Cutting a web page into flat text blocks with the features that tell article text from the rest."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Start and end tags, with quoted attribute values, comments, and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*+)(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not markup; they end at their own end tag only.
RAW = frozenset(("script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"))
# Elements that run along with the text around them; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and words of class, id and role that name article text or something else.
ARTICLE_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header menu nav noscript object select svg template video".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup privacy promo promotion related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
ARTICLE, OTHER, COMMENTS = 1, -1, -2
# A class, id or role that names something else.  Such names also stand on elements around the whole page.
CALLED_OTHER = -0.5
# First words of a name that says what a page has, not what the element is.
ABOUT_PAGE = frozenset("has is js no not with without".split())
# Inside an article: under a heading or section whose id, often made from its title, has a word for something else.
NAMED = 0.5
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    place: float
    share: float = 0.0  # of the page's words, in the element that a name calls something else; 0 for other places

    @property
    def link_density(self) -> float:
        return self.link_words / self.words


def _called(name: str) -> float:
    """What one name says: ``post-content`` is article text, ``post-share`` is not, ``post-header`` may hold the title."""
    words = [w.lower() for w in NAME_PART.findall(name)]
    if not words or words[0] in ABOUT_PAGE:
        return 0
    other, article = OTHER_WORDS.intersection(words), ARTICLE_WORDS.intersection(words)
    if COMMENT_WORDS.intersection(words):
        return COMMENTS
    if other:
        return 0 if article and other == {"header"} else CALLED_OTHER
    return ARTICLE if article else 0


def _place(tag: str, attributes: str, inside: float) -> float:
    """What the element says about its text: article, something else, reader comments, a doubtful name, or nothing (0)."""
    if tag in ("html", "body"):
        return 0
    named: set[float] = set()
    titled = False
    for name, *values in ATTRIBUTE.findall(attributes) if attributes.strip(" /") else ():
        value = "".join(values)
        if name.lower() in ("class", "id", "role"):
            says = {_called(v) for v in value.split()}
            from_title = name.lower() == "id" and inside > 0 and (
                tag in HEADINGS or tag == "section" and not COMMENT_WORDS.issuperset(w.lower() for w in NAME_PART.findall(value))
            )
            if from_title:
                titled = min(says, default=0) < 0
            else:
                named |= says
        elif name.lower() == "hidden" or name.lower() == "style" and re.search(r"display\s*:\s*none", value):
            return OTHER
    if COMMENTS in named:
        return COMMENTS
    if tag == "header" and inside > 0:
        return 0
    if tag in OTHER_TAGS:
        return OTHER
    if tag in ARTICLE_TAGS:
        return ARTICLE
    if CALLED_OTHER in named:
        return CALLED_OTHER
    return ARTICLE if ARTICLE in named else NAMED if titled else 0


def text_blocks(page: str) -> list[Block]:
    """The page's blocks that hold text, in page order, with character references decoded and white space collapsed.

    The innermost element that says something about its text decides a block's ``place``; reader comments
    stay comments whatever they hold.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, float, int]] = []
    place, element, links, link_words, at = 0, 0, 0, 0, 0
    words_in: list[int] = [0]
    element_of: list[int] = []

    def add(text: str) -> None:
        nonlocal link_words
        if text:
            text = html.unescape(text)
            pieces.append(text)
            link_words += len(text.split()) if links else 0

    def close() -> None:
        nonlocal link_words
        words = "".join(pieces).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(link_words, len(words)), place))
            element_of.append(element)
            words_in[element] += len(words)
        pieces.clear()
        link_words = 0

    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), found[1]
        if tag == "a":
            links = 0 if ends else 1
        elif tag == "br":
            pieces.append(" ")
        if tag in RAW and not ends:
            end = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        says = 0 if ends or tag in VOID else _place(tag, found[3], place)
        if tag in INLINE and not says and not (ends and any(t == tag for t, *_ in open_tags)):
            continue
        close()
        if ends:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    _, place, element = open_tags[i]
                    del open_tags[i:]
                    break
        elif tag not in VOID and tag != "p" or says:
            open_tags.append((tag, place, element))
            if says and place != COMMENTS:
                place, element = says, len(words_in)
                words_in.append(0)
    add(page[at:])
    close()
    for block, element in zip(blocks, element_of):
        if block.place == CALLED_OTHER:
            block.share = words_in[element] / sum(words_in)
    return blocks
