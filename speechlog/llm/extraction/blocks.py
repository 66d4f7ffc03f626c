"""Parse HTML into a flat list of text blocks with word counts and markup hints."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from itertools import accumulate

BLOCK_SCHEMA = (
    "struct<text: string, words: int, link_words: int, heading: int, place: int>"
)

# Block placement according to the markup: inside the main content, outside it, or unknown.
INSIDE, OUTSIDE, UNMARKED = 1, -1, 0

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption "
        "figure hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead "
        "tr ul".split()
    )
)
_AUTO_CLOSING_TAGS = set("a dd dt li td th".split())

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer foot footer gdpr header legal login masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo recommended related replies "
    "reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_WORDS = set("article entry post story".split())
_CONTENT_PARTS = set("body content header main text".split())
# Prefixes of modifier classes such as "has-sidebar", which do not identify the element's role.
_MODIFIER_WORDS = set("category has is no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Thai, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_PATTERN = re.compile("[฀-๿぀-ヿ㐀-鿿]{2}")

# Content hint levels in increasing order of confidence: class name, <main>, <article>.
_BY_NAME, _MAIN, _ARTICLE = 1, 2, 3


def extract_blocks(html: str) -> list[dict]:
    """Return a page's visible blocks in order as `BLOCK_SCHEMA` records. Accepts malformed HTML."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections, so treat them as comments like browsers do.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()

    placements = _classify_placements(parser.blocks, parser.containers)
    return [
        {
            "text": block.text,
            "words": block.words,
            "link_words": block.link_words,
            "heading": int(block.context.heading > 0),
            "place": placement,
        }
        for block, placement in zip(parser.blocks, placements)
    ]


@dataclass(frozen=True)
class _Context:
    """Markup state that text inherits from its enclosing elements."""

    unseen: bool = False
    link: bool = False
    heading: int = 0
    furniture: bool = False
    in_form: bool = False
    content: int = 0


@dataclass(frozen=True)
class _Block:
    text: str
    words: int
    link_words: int
    context: _Context

    @property
    def is_furniture(self) -> bool:
        return self.context.furniture or self.context.in_form

    @property
    def is_title(self) -> bool:
        return self.context.heading == 1 and not self.is_furniture

    @property
    def prose(self) -> int:
        return 0 if self.is_furniture else self.words - self.link_words


def _count_words(text: str) -> int:
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSPACED_SCRIPT_PATTERN.findall(text))
    )


def _classify_placements(blocks: list[_Block], containers: list[range]) -> list[int]:
    if level := _select_content_level(blocks):
        placements = [
            INSIDE if block.context.content >= level else OUTSIDE for block in blocks
        ]
    elif title_range := _find_title_container(blocks, containers):
        placements = [
            INSIDE if index in title_range else OUTSIDE for index in range(len(blocks))
        ]
    else:
        placements = [UNMARKED] * len(blocks)
    return [
        OUTSIDE if block.is_furniture else placement
        for block, placement in zip(blocks, placements)
    ]


def _select_content_level(blocks: list[_Block]) -> int:
    """Return the highest hint level that covers the title or enough body text, not just teasers."""
    total_words = sum(block.prose for block in blocks)
    for level in (_ARTICLE, _MAIN, _BY_NAME):
        candidates = [block for block in blocks if block.context.content >= level]
        body_words = sum(block.prose for block in candidates if not block.is_title)
        if (
            5 * body_words > total_words
            or any(b.is_title for b in candidates)
            and (body_words or level > _BY_NAME)
        ):
            return level
    return 0


def _find_title_container(
    blocks: list[_Block], containers: list[range]
) -> range | None:
    """Find the innermost container with the title and enough body text, unless it has menus."""
    title_index = next(
        (index for index, block in enumerate(blocks) if block.is_title), -1
    )
    cum_words = list(accumulate((block.prose for block in blocks), initial=0))
    for span in containers:
        if (
            title_index in span
            and 3 * (cum_words[span.stop] - cum_words[title_index + 1]) > cum_words[-1]
        ):
            menu_items = sum(
                blocks[index].link_words == blocks[index].words for index in span
            )
            return span if menu_items < 3 and len(span) < len(blocks) else None
    return None


def _build_child_context(
    parent: _Context, tag: str, attributes: dict[str, str | None]
) -> _Context:
    """Derive an element's context from its parent context, tag and attributes."""
    if tag in ("html", "body"):
        return parent
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    ):
        return replace(parent, unseen=True)
    if tag == "a":
        return replace(parent, link="href" in attributes)
    if tag in _HEADING_TAGS:
        # Ignore heading ids: they are usually slugs of the text and do not indicate a role.
        parent = replace(parent, heading=int(tag[1]))
        attributes = attributes | {"id": None}

    role = (attributes.get("role") or "").lower()
    if "main" in (tag, role):
        return replace(
            parent, furniture=False, in_form=False, content=max(parent.content, _MAIN)
        )
    has_content_hint, has_boilerplate_hint = _match_class_and_id_hints(attributes)
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS - {"form"} and not (
        tag == "header" and parent.content == _ARTICLE
    )
    if (
        is_boilerplate_tag
        or role in _BOILERPLATE_ROLES
        or (has_boilerplate_hint and tag in _BLOCK_TAGS)
    ):
        return replace(parent, furniture=True)
    if "article" in (tag, role) or has_content_hint:
        level = _ARTICLE if "article" in (tag, role) else _BY_NAME
        # Some sites wrap the whole page in one form.
        return replace(parent, in_form=False, content=max(parent.content, level))
    return replace(parent, in_form=True) if tag == "form" else parent


def _match_class_and_id_hints(attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return ``(has_content_hint, has_boilerplate_hint)`` for an element's classes and id."""
    has_content_hint = has_boilerplate_hint = False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        tokens = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if not tokens or tokens[0] in _MODIFIER_WORDS:
            continue
        words = set(tokens)
        only_content_words = words <= _CONTENT_WORDS | _CONTENT_PARTS
        if only_content_words and (words & _CONTENT_WORDS or "header" not in words):
            has_content_hint = True
        elif words & _BOILERPLATE_WORDS:
            has_boilerplate_hint = True
    return has_content_hint, has_boilerplate_hint


class _BlockParser(HTMLParser):
    """Single-pass parser that collects ``blocks`` and auto-closes elements as browsers do.

    ``containers`` holds the block index range of each multi-block element, innermost first.
    """

    _MEANINGFUL = (
        _IGNORED_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS | {"article", "main"}
    )

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.containers: list[range] = []
        self._open: list[tuple[str, _Context, int]] = [("", _Context(), 0)]
        self._open_count: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_words = 0
        self._context: _Context | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and not self._open[-1][1].unseen:
            self.end_block()
            self._close("p")
        if tag == self._open[-1][0] and tag in _AUTO_CLOSING_TAGS:
            self._close(tag)
        if tag not in _VOID_TAGS:
            context = self._open[-1][1]
            if attrs or tag in self._MEANINGFUL:
                context = _build_child_context(context, tag, dict(attrs))
            self._open.append((tag, context, len(self.blocks)))
            self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][1].unseen:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.unseen:
            self._parts.append(data)
            if data.strip():
                self._context, self._after_break = self._context or context, False
                self._link_words += _count_words(data) if context.link else 0

    def end_block(self) -> None:
        if self._context is not None:
            text = " ".join("".join(self._parts).split())
            words = _count_words(text)
            self.blocks.append(
                _Block(text, words, min(words, self._link_words), self._context)
            )
        self._parts, self._link_words, self._context = [], 0, None

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_count[tag] else tag
        while closed_tag != tag:
            closed_tag, _, first_block = self._open.pop()
            self._open_count[closed_tag] -= 1
            if len(self.blocks) > first_block + 1:
                self.containers.append(range(first_block, len(self.blocks)))
