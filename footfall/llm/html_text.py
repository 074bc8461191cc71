"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with a weight
that decays with distance. An element's score is discounted by its link density. The top-scoring element is
kept, along with any siblings that belong to the same content.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# HTML elements grouped by their effect on text flow. Any other element is treated as inline.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
_BLOCKS = _PARAGRAPHS | frozenset(
    """html body main article section div center blockquote ul ol dl table thead tbody tfoot tr td th figure details
    hgroup header footer nav aside form fieldset dialog menu hr""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Boilerplate is never main text. It is detected by tag, by ARIA role, or by a word in the class or id.
_BOILERPLATE_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object audio video nav menu aside header footer
    dialog form button select textarea label""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead footer sidebar widget related share sharing social
    cookie cookies consent notice popup modal newsletter subscribe comment comments reply replies""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story text".split())
# A class such as "has-sidebar" or "tag-social" describes an element's context or topic, not its role.
_MODIFIER_WORDS = frozenset("has with without no and tag category open closed".split())
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?((reader )?comments|kommentare|commentaires|comentarios)( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fraction of a paragraph's score added to each ancestor, starting with its container.
_ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SHARE = 0.2
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the ``main_text`` of each row's ``html``.

    Each page is parsed independently and in full, in linear time and without a shuffle, so other columns,
    their nulls and duplicate rows are preserved. A null or empty page produces an empty string.
    """

    @F.arrow_udf(StringType())
    def extract(html_column: pa.Array) -> pa.Array:
        return pa.array((main_text(html.as_py()) for html in html_column), pa.string())

    return pages.withColumn("text", extract("html"))


def main_text(html: str | None) -> str:
    """Return a page's main content as its text blocks, in document order and joined by spaces.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a best-effort
    basis. If several containers tie for the top score, the first is used.
    """
    page = _Page(html or "")
    blocks = [block for block in page.blocks if not block.owner.is_furniture]
    if not blocks:
        return ""
    for block in blocks:
        block.pass_points()
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars

    best = max(
        (element for element in page.elements if element.points), key=_Element.score
    )
    if not best.score():
        return ""
    best, threshold = best.article or best, _SIBLING_SHARE * best.score()
    for element in page.elements:
        if element.parent is best.parent:
            element.is_kept = element is best or element.continues(best, threshold)
        elif element.parent:
            element.is_kept = element.parent.is_kept and not element.is_link_list()
    return " ".join(block.text for block in blocks if block.owner.is_kept)


@dataclass(eq=False, slots=True)
class _Element:
    """A block-level HTML element and its scoring state."""

    tag: str
    parent: "_Element | None"
    is_furniture: bool = False
    emphasis: float = 1.0
    article: "_Element | None" = None
    classes: str = ""
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    is_kept: bool = False
    blocks_before: int = 0

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * self.emphasis * (1 - self.link_density())

    def is_link_list(self) -> bool:
        return (
            self.tag in ("ul", "ol", "div", "section")
            and self.link_density() > _MAX_LINK_DENSITY
        )

    def continues(self, best: "_Element", threshold: float) -> bool:
        """Return whether this sibling of ``best`` is its title, a standalone paragraph, or a similar container."""
        if self.link_density() > _MAX_LINK_DENSITY / 2:
            return False
        if self.tag in _PARAGRAPHS:
            return self.tag == "h1" or best.article is None
        if self.classes and (self.tag, self.classes) == (best.tag, best.classes):
            return True
        return (
            self.tag == best.tag or best.article is None
        ) and self.score() >= threshold


@dataclass(slots=True)
class _Block:
    """A contiguous span of text between block boundaries."""

    owner: _Element
    text: str
    link_chars: int

    def pass_points(self) -> None:
        self.owner.chars += len(self.text) - self.text.count(" ")
        self.owner.link_chars += self.link_chars
        score = min(1, len(self.text) / _FULL_PARAGRAPH_CHARS) + min(
            3, len(self.text) // 100
        )
        score += sum(map(self.text.count, ",，、"))
        ancestor = self.owner.parent if self.owner.tag in _PARAGRAPHS else self.owner
        for weight in _ANCESTOR_SHARES:
            if ancestor is None:
                break
            ancestor.points += weight * score
            ancestor = ancestor.parent


@dataclass(slots=True)
class _OpenTag:
    tag: str
    block: _Element
    is_hidden: bool = False
    is_link: bool = False


class _Page(HTMLParser):
    """Parses a page into block-level ``elements`` and text ``blocks``, both in document order.

    Parsing is iterative, so deeply nested pages cannot hit the recursion limit.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks = []
        self._open = [_OpenTag("", self.elements[0])]
        self._depths = defaultdict(list)
        self._pieces, self._link_chars = [], 0
        # HTMLParser raises on unknown marked sections and huge numeric references, so treat them as browsers do.
        self.feed(
            _OVERLONG_CHAR_REFERENCE.sub(
                "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!_[")
            )
        )
        self.close()
        self._end_block()
        self._settle_furniture()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(open_tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID:
            self._start(tag, {name: value or "" for name, value in attributes})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        depths = self._depths[tag]
        if depths and (tag in _BLOCKS or self._may_close(self._open[depths[-1]])):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += (
                sum(map(len, data.split())) if self._open[-1].is_link else 0
            )

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, ignoring layout classes on wrappers of the main content."""
        wrapper = next(
            (element for element in self.elements if element.tag == "main"), None
        )
        while wrapper:
            wrapper.is_furniture, wrapper = False, wrapper.parent
        titled_articles = {
            element.article
            for element in self.elements
            if element.tag == "h1" and element.article
        }
        wrapper = titled_articles.pop() if len(titled_articles) == 1 else None
        while wrapper:
            wrapper.is_furniture, wrapper = (
                wrapper.is_furniture and wrapper.tag in _BOILERPLATE_TAGS,
                wrapper.parent,
            )
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        outer = self._open[-1]
        words = _class_and_id_words(attributes)
        block = outer.block
        is_hidden = outer.is_hidden
        is_boilerplate = _is_boilerplate(tag, attributes, words)
        if tag in _BLOCKS:
            weight = (
                4
                if tag == "article"
                else 1.5 if tag == "main" or words & _CONTENT_WORDS else 1
            )
            # An article's header is boilerplate, except for its title.
            parent = (
                block.article
                if tag == "h1" and block.tag == "header" and block.article
                else block
            )
            block = _Element(
                tag,
                parent,
                is_boilerplate,
                weight,
                parent.article,
                attributes.get("class", ""),
            )
            block.article = block if tag == "article" else block.article
            block.blocks_before = len(self.blocks)
            self.elements.append(block)
        elif is_boilerplate:
            is_hidden = True
        if tag in ("main", "article", "h1") and self._depths["form"]:
            # Some sites wrap the whole page in one form.
            self._open[self._depths["form"][-1]].block.is_furniture = False
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenTag(
                tag,
                block,
                is_hidden,
                outer.is_link or tag == "a" and "href" in attributes,
            )
        )

    def _may_close(self, inline_tag: _OpenTag) -> bool:
        """Return whether an inline tag can be closed here.

        A formatting end tag, such as a misplaced ``</b>``, must not close blocks opened after its start tag.
        """
        return (
            inline_tag.block is self._open[-1].block
            or inline_tag.is_hidden
            or inline_tag.is_link
        )

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if self._open[depth - 1].block is not self._open[-1].block:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            owner = self._open[-1].block
            if self._heads_a_section(owner) and _is_comments_heading(text, owner):
                owner.parent.is_furniture = True
            self.blocks.append(_Block(owner, text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _heads_a_section(self, element: _Element) -> bool:
        """Return whether ``element`` is a subheading holding the first text of its container, but not of the page."""
        is_subheading = element.tag in _HEADINGS and element.tag != "h1"
        is_first = is_subheading and 0 < element.parent.blocks_before == len(
            self.blocks
        )
        return is_first and element.parent.tag in ("div", "section")


def _is_comments_heading(text: str, heading: _Element) -> bool:
    """Return whether the heading starts a reader comment section.

    An article may have its own section about comments, so a heading inside one must also include a count.
    """
    return bool(_COMMENTS_HEADING.fullmatch(text)) and (
        heading.article is None or any(map(str.isdigit, text))
    )


def _class_and_id_words(attributes: dict[str, str]) -> set[str]:
    """Split an element's classes and id into lowercase words, skipping names that contain a modifier word."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return {
        word
        for name_words in word_sets
        if not name_words & _MODIFIER_WORDS
        for word in name_words
    }


def _is_boilerplate(tag: str, attributes: dict[str, str], words: set[str]) -> bool:
    if tag in ("html", "body", "main"):
        return False
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    has_marker = (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    )
    return bool(
        has_marker or is_hidden or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
