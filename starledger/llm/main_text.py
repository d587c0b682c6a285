"""The main text of web pages: blocks of text, classified in two passes.

The first pass decides blocks by what stands in them: mostly links, or a menu, form, notice,
advert or comment section, is boilerplate; enough text with the density of function words
that running prose has is content. Short blocks and blocks with few function words stay
open; in a language whose function words aren't known, length alone decides. The second pass
gives an open block the label of its nearest decided neighbour. If the page marks its article,
both passes run over the article alone, where links only speak for themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A block is content from this many characters on, with at least this share of function words.
LEAST_CHARS, LEAST_FUNCTION_WORDS = 70, 0.20
#: A block with more than this share of its characters in links is boilerplate.
MOST_LINKED = 0.5

#: The most frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    """
    a an and are as at be by for from had has have he her his i in is it its not of on or she that the their they this to was we were which with you
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour que qui sa se ses son sur un une vous
    als am auch auf aus bei bin das dass dem den der des die ein eine einen einer es für hat ich ihr im ist mit nach nicht sich sie sind und von war wie wir zu zum zur
    al como con del el ella ellos era es esta este está ha han hay la las lo los más me no nos o para pero por se si sin su sus te y ya yo
    """.split()
)

#: Chinese, Japanese and Korean characters; each says about as much as three letters.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
UNREAD = frozenset("script style template noscript svg math head title iframe object canvas".split())
#: What a head can contain; anything else ends it.
IN_HEAD = frozenset("title base link meta style script noscript template".split())
#: Elements whose end tag is often left out: which ones the next such element ends, and what those can't reach out of.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}
BOILERPLATE = frozenset("nav footer aside button select textarea dialog menu".split())
#: Words that a class name or id of boilerplate consists of, ...
MARKS = frozenset(
    """
    ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header menu
    nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: ... and those that may stand beside them: ``site-footer`` is one, ``has-sidebar`` and ``social-science`` aren't.
PLACES = frozenset(
    """
    area author bar block body bottom box buttons column container content desktop footer form global google group holder icons inner item items js left links
    list main media message meta mobile modal outer overlay page panel placeholder posts primary region reply respond right row secondary section side signup
    site slot static sticky text thread title top unit wp wrap wrapper x zone
    """.split()
)


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_article: bool = False
    is_doubtful: bool = False  #: in an article inside an element whose class or id marks it as boilerplate
    is_boilerplate: bool = False
    in_form: bool = False
    is_heading: bool = False


def is_marked(name: str) -> bool:
    """Whether a class name or id says that its element is boilerplate."""
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - {""}
    return bool(words & MARKS) and words <= MARKS | PLACES


class BlockParser(HTMLParser):
    """Cuts a page into blocks; repairs what browsers repair (missing end tags, stray ones)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []  # open elements, and what holds inside each
        self.counts: Counter[str] = Counter()  # open elements by name
        self.blocks = [Block()]
        self.link: int | None = None  # how many elements were open where the open link began
        self.in_paragraph = self.link_in_paragraph = False

    @property
    def inside(self) -> frozenset[str]:
        return self.open[-1][1] if self.open else frozenset()

    def _close(self, length: int) -> None:
        """Leave only so many elements open."""
        self.counts.subtract(name for name, _ in self.open[length:])
        del self.open[length:]

    def _close_last(self, names: set[str], limits: set[str] = frozenset()) -> bool:
        """Close the last open element of one of these names, unless one of the limits was opened after it."""
        if any(self.counts[name] > 0 for name in names):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in names:
                    self._close(i)
                    return True
                if self.open[i][0] in limits:
                    break
        return False

    def _role(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        """What an element says about its contents: unread, article, form, boilerplate, marked or nothing."""
        named = {k: v or "" for k, v in attributes}
        names = [name for name in (*named.get("class", "").split(), named.get("id"), named.get("role")) if name]
        if tag in UNREAD or "hidden" in named:
            return "unread"
        if tag in ("article", "main") or named.get("role") == "main":
            return "boilerplate" if any("comment" in name.lower() and is_marked(name) for name in names) else "article"
        if tag in BOILERPLATE or tag == "header" and "article" not in self.inside:
            return "boilerplate"
        if tag == "form":
            return "form"
        if tag in ("html", "body") or not any(map(is_marked, names)):
            return ""
        if "article" in self.inside and (tag in INLINE or all(name.lower() == "header" for name in names if is_marked(name))):
            return ""
        return "marked"

    def _begin_block(self, tag: str = "") -> None:
        inside = self.inside
        new = Block(
            in_article="article" in inside,
            is_doubtful="article" in inside and "marked" in inside,
            is_boilerplate=bool(inside & {"boilerplate", "marked in article"}) or "marked" in inside and "article" not in inside,
            in_form="form" in inside,
            is_heading=bool(re.fullmatch("h[1-6]", tag)),
        )
        if self.blocks[-1].parts:
            self.blocks.append(new)
        else:
            self.blocks[-1] = new

    def _end_link(self, tag: str) -> None:
        """Close a link that was left open when the block around it ends, at the start or end of the block-level ``tag``."""
        if self.link is not None and tag not in INLINE and (self.link_in_paragraph or len(self.open) < self.link):
            self.link = None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID - {"hr"}:
            return
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self._close_last({"head"})
        if tag in ENDS:
            self._close_last(*ENDS[tag])
        self._end_link(tag)
        if tag not in INLINE:
            self.in_paragraph = tag == "p"
        if tag == "a":  # links can't be nested: a new one ends the last
            self.link, self.link_in_paragraph = len(self.open), self.in_paragraph
        role = self._role(tag, attributes)
        if tag not in INLINE | {"p", "hr"} or role:
            says = "marked in article" if role == "marked" and "article" in self.inside else role
            self.open.append((tag, self.inside | {says} if says else self.inside))
            self.counts[tag] += 1
        if tag not in INLINE or role:
            self._begin_block(tag)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # outside void elements the slash has no meaning

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        ends = self._close_last({tag})
        self._end_link(tag)
        self.in_paragraph = self.in_paragraph and tag in INLINE
        if ends or tag not in INLINE:
            self._begin_block()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close_last({"head"})
            self._begin_block()
        if "unread" in self.inside:
            return
        self.blocks[-1].parts.append(data)
        if self.link is not None:
            self.blocks[-1].linked += len("".join(data.split()))


def _settle_doubtful(blocks: list[tuple[str, Block]]) -> None:
    """An article inside an element marked as boilerplate is the page's own if it is longer than all text outside.

    ``has-sidebar`` marks a wrapper of the whole page, ``related`` one of short teasers.
    """
    sure = any(b.in_article and not b.is_doubtful and not b.is_boilerplate for _, b in blocks)
    inside = sum(len(text) for text, b in blocks if b.is_doubtful and not b.is_boilerplate)
    outside = sum(len(text) - b.linked for text, b in blocks if not b.is_doubtful and not b.is_boilerplate and b.in_article == sure)
    for _, block in blocks:
        block.is_boilerplate |= block.is_doubtful and inside <= outside


def _settle_forms(blocks: list[tuple[str, Block]]) -> None:
    """A form is boilerplate, unless it wraps the page: then most of the page's text stands in it."""
    inside, outside = (sum(len(text) - b.linked for text, b in blocks if b.in_form == side and not b.is_boilerplate) for side in (True, False))
    for _, block in blocks:
        block.is_boilerplate |= block.in_form and inside <= outside


def _first_pass(blocks: list[tuple[str, Block]]) -> list[bool | None]:
    """For each block content, boilerplate, or None while it is open."""
    decided: list[bool | None] = []
    long: dict[int, tuple[int, int]] = {}  # function words and all words
    for i, (text, block) in enumerate(blocks):
        ruled_out = block.is_boilerplate or block.linked > MOST_LINKED * len(text.replace(" ", ""))
        decided.append(False if ruled_out else None)
        if not ruled_out and len(text) + 2 * len(DENSE.findall(text)) >= LEAST_CHARS:
            words = re.findall(r"\w+", text.lower())
            long[i] = sum(w in FUNCTION_WORDS for w in words), len(words)
    language_known = sum(n for n, _ in long.values()) >= LEAST_FUNCTION_WORDS * sum(n for _, n in long.values())
    for i, (known, words) in long.items():
        if not language_known or known >= LEAST_FUNCTION_WORDS * max(words, 1):
            decided[i] = True
    return decided


def _neighbours(decided: list[bool | None]) -> list[tuple[float, bool]]:
    """For each block the distance and label of the last decided block up to it."""
    found, distance, label = [], math.inf, False
    for own in decided:
        distance, label = (distance + 1, label) if own is None else (0, own)
        found.append((distance, label))
    return found


def _second_pass(blocks: list[tuple[str, Block]], decided: list[bool | None]) -> list[bool]:
    """Open blocks follow the nearest decided one, content if two are equally near; headings go with what they head."""
    labels = []
    for (_, block), left, right in zip(blocks, _neighbours(decided), reversed(_neighbours(decided[::-1])), strict=True):
        if block.is_heading and right[0] < math.inf:
            labels.append(right[1])
        else:
            labels.append(left[1] or right[1] if left[0] == right[0] else min(left, right)[1])
    return labels


def extract(html: str) -> str:
    """The main text of a page, one line for each block."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = [(text, b) for b in parser.blocks if (text := " ".join("".join(b.parts).split()))]
    _settle_doubtful(blocks)
    _settle_forms(blocks)
    article = [(text, b) for text, b in blocks if b.in_article and not b.is_boilerplate]
    if article:  # the page says where its article is
        decided = _first_pass(article)
        by_prose = _second_pass(article, [label or None for label in decided])
        has_prose = True in decided  # if not, what is marked as the article is taken as such
        labels = [own is not False and (near or not has_prose) for own, near in zip(decided, by_prose)]
        blocks = article
    else:
        labels = _second_pass(blocks, _first_pass(blocks))
    return "\n".join(text for (text, _), label in zip(blocks, labels, strict=True) if label)


@F.arrow_udf(T.StringType())
def _main_text(html: pa.Array) -> pa.Array:
    return pa.array([extract(page.as_py() or "") for page in html], pa.string())


def main_text(html: Column) -> Column:
    """The article of an HTML page without menus, headers, footers, adverts, forms, scripts and comments.

    Character references are decoded, white space inside a block becomes one space, blocks
    are joined by newlines. If the page marks its article, all of it is content except
    boilerplate inside. A null, empty or textless page gives an empty text.
    """
    return _main_text(html)
