"""Segment an HTML page into text blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Element roles inferred from markup. Positive values rank confidence that the element holds the main
# content. Negative values mark boilerplate (FURNITURE), headers and forms.
FURNITURE, HEADER, FORM, UNMARKED, MAIN, STORY, ARTICLE = range(-3, 4)

# Elements whose content is not page text, void elements, and elements that end a block.
_UNRENDERED_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_CONTROL_TAGS = frozenset("button select svg".split())
_WRAPPER_TAGS = frozenset("article div form section table td".split())
_ENDED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Roles implied by tag names and by keywords in role, class or id attributes.
_TAG_ROLES = {
    "article": ARTICLE,
    "main": MAIN,
    "header": HEADER,
    "form": FORM,
} | dict.fromkeys("aside button dialog footer menu nav select svg".split(), FURNITURE)
_WORD_ROLES = {"content": MAIN, "main": MAIN, "header": HEADER}
_WORD_ROLES |= dict.fromkeys("article entry post story".split(), STORY)
_WORD_ROLES |= dict.fromkeys(
    "ad ads advert advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split(),
    FURNITURE,
)
# Boilerplate keywords that can also describe a topic, as in "side-effects".
_AMBIGUOUS_WORDS = frozenset(
    "complementary consent foot modal related reply search share sharing side social".split()
)
# Comment section headings in English, French, German, Spanish and Portuguese.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|commentaires?|kommentare?|coment[aá]rios?)(?: \(\d+\))?:?"
    r"|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<unrendered>{_UNRENDERED_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=unrendered)[^>]*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LAYOUT_SWITCH = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]+")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A run of text between two block boundaries.

    Sibling blocks share a ``parent``. ``role`` marks blocks inside boilerplate or an article header.
    """

    text: str
    link_density: float
    tag: str
    parent: int
    role: int = UNMARKED
    in_article: bool = False


class Region(NamedTuple):
    """An element's block range, with a role indicating how likely it is to be the main content."""

    role: int
    blocks: range


class _RoleHints(NamedTuple):
    """The lowest and highest roles implied by an element's tag and attributes.

    If compound names are the only boilerplate signal, ``subject`` holds their tokens, and ``is_everyday``
    indicates whether all matched boilerplate keywords are ambiguous.
    """

    worst: int = UNMARKED
    best: int = UNMARKED
    subject: frozenset[str] = frozenset()
    is_everyday: bool = False
    is_hidden: bool = False


class _Section(NamedTuple):
    """The content after ``heading``, until a heading of equal or higher rank or the end of the element at ``depth``."""

    heading: str
    depth: int


class _Element(NamedTuple):
    tag: str
    names: _RoleHints
    position: int
    first_block: int
    # The remaining fields are inherited from ancestor elements.
    block_tag: str = ""
    container: int = 0
    is_mute: bool = False
    in_content: bool = False
    article_position: int = 0


class _BoilerplateCandidate(NamedTuple):
    """A closed element whose markup suggests boilerplate, with a summary of its contents."""

    element: _Element
    blocks: range
    last_title: int
    holds_content: bool


def extract_blocks(page: str) -> tuple[list[Block], list[Region]]:
    """Return a page's visible blocks in document order and its regions, innermost first.

    Names such as ``content-sidebar-wrap`` or ``related-work`` can cause false positives. A form or boilerplate
    candidate is treated as a wrapper if it contains a title and either is an article or holds at least a quarter
    of the non-link text. It is treated as a content section if it is structured like one and named after its topic.
    """
    parser = _BlockParser().read(page)
    return parser.blocks_with_roles(), parser.regions


class _BlockParser:
    def __init__(self) -> None:
        self.regions: list[Region] = []
        self._blocks: list[Block] = []
        self._marked: list[_BoilerplateCandidate] = []
        self._open = [_Element("", _RoleHints(), 0, 0)]
        self._depths = Counter([""])
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False
        self._last_title = self._last_main = self._last_content = 0
        self._comments: _Section | None = None

    def read(self, page: str) -> _BlockParser:
        position = 0
        for match in _MARKUP.finditer(page):
            if position < match.start():
                self.text(page[position : match.start()])
            position = match.end()
            if match["closing"]:
                self.close(match["tag"].lower())
            elif match["tag"]:
                self.open(match["tag"].lower(), match["attributes"], position)
        self.text(page[position:])
        self.close("")
        return self

    def blocks_with_roles(self) -> list[Block]:
        """Return the blocks, assigning each the lowest role among its enclosing elements."""
        blocks = self._blocks
        cum_chars = list(
            accumulate(
                (len(block.text) * (1 - block.link_density) for block in blocks),
                initial=0,
            )
        )
        cum_links = list(accumulate(map(_is_link, blocks), initial=0))
        deltas_by_role = {
            role: [0] * (len(blocks) + 1) for role in (FURNITURE, HEADER, UNMARKED)
        }
        for candidate in self._marked:
            start = candidate.blocks.start
            stop = candidate.blocks.stop
            is_large = 4 * (cum_chars[stop] - cum_chars[start]) >= cum_chars[-1]
            deltas = deltas_by_role[
                self._role_of(
                    candidate, is_large, has_links=cum_links[stop] > cum_links[start]
                )
            ]
            deltas[start] += 1
            deltas[stop] -= 1
        return [
            (
                block._replace(
                    role=min(block.role, FURNITURE if in_boilerplate else HEADER)
                )
                if in_boilerplate or in_header
                else block
            )
            for block, in_boilerplate, in_header in zip(
                blocks,
                accumulate(deltas_by_role[FURNITURE]),
                accumulate(deltas_by_role[HEADER]),
            )
        ]

    def text(self, raw_text: str) -> None:
        if not self._open[-1].is_mute:
            self._pieces.append(
                text := html.unescape(_OVERLONG_NUMBER.sub("�", raw_text))
            )
            self._link_chars += len(" ".join(text.split())) if self._depths["a"] else 0
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if (tag in _BLOCK_TAGS and self._open[-1].block_tag == "p") or tag == "a":
            self.close("a" if tag == "a" else "p")
        if self._open[-1].block_tag in _ENDED_BY_SIBLING.get(tag, ()):
            self.close(self._open[-1].block_tag)
        is_non_link_anchor = tag == "a" and "href" not in attributes.lower()
        if (
            tag in _VOID_TAGS
            or is_non_link_anchor
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return

        parent = self._open[-1]
        hints = _infer_role_hints(tag, attributes)
        # An article nested in the article that contains the title is a comment or a teaser.
        if tag == "article" and 0 < parent.article_position < self._last_title:
            hints = _RoleHints(FURNITURE, ARTICLE)
        self._last_title = position if tag == "h1" else self._last_title
        self._last_main = position if tag == "main" else self._last_main
        self._last_content = (
            position if hints.worst == UNMARKED < hints.best else self._last_content
        )
        self._open.append(
            _Element(
                tag,
                hints,
                position,
                len(self._blocks),
                block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
                container=(
                    position if tag in ("div", "section", "td") else parent.container
                ),
                is_mute=parent.is_mute
                or hints.is_hidden
                or self._is_inline_furniture(tag, hints),
                in_content=parent.in_content or hints.best > UNMARKED,
                article_position=parent.article_position
                or (position if tag == "article" else 0),
            )
        )
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        for _ in range(len(self._open) if self._depths[tag] else 0):
            if (element := self._open[-1]).tag == element.block_tag:
                self._end_block()
                self.regions.append(
                    Region(
                        element.names.best,
                        range(element.first_block, len(self._blocks)),
                    )
                )
            if element.names.worst < UNMARKED and element.first_block < len(
                self._blocks
            ):
                content_pos = (
                    self._last_content
                    if element.names.worst == FORM
                    else self._last_main
                )
                span = range(element.first_block, len(self._blocks))
                self._marked.append(
                    _BoilerplateCandidate(
                        element, span, self._last_title, element.position <= content_pos
                    )
                )
            self._depths[self._open.pop().tag] -= 1
            if self._comments and len(self._open) < self._comments.depth:
                self._comments = None
            if element.tag == tag:
                break

    def _is_inline_furniture(self, tag: str, hints: _RoleHints) -> bool:
        # Inside code, a class such as "comment" is only used for syntax highlighting.
        in_code = self._depths["code"] or self._depths["pre"]
        return tag in _CONTROL_TAGS or (
            tag == "span"
            and hints.worst == FURNITURE
            and not (hints.is_everyday or in_code)
        )

    def _role_of(
        self, candidate: _BoilerplateCandidate, is_large: bool, has_links: bool
    ) -> int:
        element = candidate.element
        hints = candidate.element.names
        has_title = element.position < candidate.last_title
        if candidate.holds_content or (
            has_title
            and element.tag in _WRAPPER_TAGS
            and (is_large or element.tag == "article")
        ):
            return UNMARKED
        if hints.worst == HEADER:
            # A header that contains the page's last title and directly precedes body text is not the site header.
            next_blocks = self._blocks[
                candidate.blocks.stop : candidate.blocks.stop + 1
            ]
            precedes_text = not has_links and any(
                block.tag not in HEADING_TAGS and not _is_link(block)
                for block in next_blocks
            )
            is_article_header = (
                has_title and candidate.last_title == self._last_title and precedes_text
            )
            return HEADER if element.in_content or is_article_header else FURNITURE
        first_block = self._blocks[candidate.blocks.start]
        heading_matches = (
            first_block.tag in HEADING_TAGS
            and hints.subject <= _tokenize_name(first_block.text)
        )
        is_section = (
            (first_block.tag in HEADING_TAGS or first_block.tag == "p")
            and hints.is_everyday
            and element.in_content
        )
        return (
            UNMARKED
            if hints.subject and not has_links and (heading_matches or is_section)
            else FURNITURE
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            if element.block_tag in HEADING_TAGS and (
                not self._comments or element.block_tag <= self._comments.heading
            ):
                starts_comments = (
                    element.block_tag != "h1"
                    and self._blocks
                    and _COMMENTS_HEADING.fullmatch(text)
                )
                self._comments = (
                    _Section(element.block_tag, len(self._open) - 1)
                    if starts_comments
                    else None
                )
            role = FURNITURE if self._comments else UNMARKED
            self._blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    element.block_tag,
                    element.container,
                    role,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _is_link(block: Block) -> bool:
    return block.link_density > 0.8 and block.tag != "h1"


@lru_cache(maxsize=1024)
def _infer_role_hints(tag: str, attributes: str) -> _RoleHints:
    if tag in ("html", "body", "a"):
        return _RoleHints()
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        return _RoleHints(is_hidden=True)
    names = _LAYOUT_SWITCH.sub(
        "",
        " ".join(attrs.get(name, "") for name in ("role", "class", "id", "itemprop")),
    )
    words = _tokenize_name(names)
    roles = [
        _TAG_ROLES.get(tag, UNMARKED),
        UNMARKED,
        *(_WORD_ROLES.get(word, UNMARKED) for word in words),
    ]
    boilerplate_words = {word for word in words if _WORD_ROLES.get(word) == FURNITURE}
    flagged_names = [
        tokens
        for tokens in map(_tokenize_name, names.split())
        if tokens & boilerplate_words
    ]
    is_explicit = roles[0] < UNMARKED or any(
        tokens <= boilerplate_words for tokens in flagged_names
    )
    subject = frozenset() if is_explicit else frozenset().union(*flagged_names)
    return _RoleHints(
        min(roles), max(roles), subject, boilerplate_words <= _AMBIGUOUS_WORDS
    )


def _tokenize_name(text: str) -> set[str]:
    return {word.lower() for word in _NAME_PART.findall(text)}
