"""Parse an HTML page into text blocks in a single pass, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
# Elements that contain markup but no prose.
NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
BLOCK_TAGS = HEADING_TAGS.union(
    BOILERPLATE_TAGS,
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure form head "
    "header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in class, id or role attributes that identify page sections.
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_NAMES = frozenset("head header".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Keywords that indicate a layout, state or topic rather than a section, as in "has-sidebar" and "tag-cookies".
QUALIFIERS = frozenset("has with without no layout category tag".split())

# Every alternative can also terminate at the end of input, so unclosed markup never causes a rescan.
MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A text block and its features. ``depth`` is 2 in an article, 1 in a main or content area, and 0 elsewhere."""

    text: str
    words: int
    link_density: float
    depth: int
    in_furniture: bool
    is_heading: bool
    is_title: bool


class _ElementContext(NamedTuple):
    """Context inherited from the open elements. ``frame`` marks a header or form, which may wrap an article."""

    depth: int = 0
    furniture: bool = False
    frame: bool = False
    heading: str = ""
    link: bool = False
    silent: bool = False


def page_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks of ``page`` in order, with HTML entities decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(page, pos):
        parser.text(page[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
    parser.text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [("", _ElementContext())]
        self._open_count = Counter()
        self._runs: list[tuple[str, _ElementContext]] = []

    def text(self, text: str) -> None:
        context = self._open[-1][1]
        if text and not context.silent:
            self._runs.append(
                (
                    (
                        html.unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    context,
                )
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self._pop("p")
            if self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._pop(self._open[-1][0])
        elif tag == "a":
            self._pop("a")
        if tag not in VOID_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._open.append(
                (
                    tag,
                    _derive_child_context(
                        self._open[-1][1], tag, _classify_element(tag, attributes)
                    ),
                )
            )
            self._open_count[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._pop(tag)

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        if words := "".join([text for text, _ in runs]).split():
            link_word_count = sum(
                len(text.split()) for text, context in runs if context.link
            )
            context = runs[0][1]
            is_boilerplate = (
                context.furniture
                or context.frame
                and not (context.depth and context.heading)
            )
            features = len(words), min(1.0, link_word_count / len(words)), context.depth
            self.blocks.append(
                Block(
                    " ".join(words),
                    *features,
                    is_boilerplate,
                    bool(context.heading),
                    context.heading == "h1",
                )
            )

    def _pop(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        target_count = self._open_count[tag] - 1
        while self._open_count[tag] > target_count >= 0:
            self._open_count[self._open.pop()[0]] -= 1


def _classify_element(tag: str, attributes: str) -> frozenset[str]:
    """Return the traits implied by the attributes: any of link, hidden, furniture (boilerplate), header and content."""
    if not attributes or tag in ("html", "body"):
        return frozenset()
    attribute_values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    traits = {"link"} if tag == "a" and "href" in attribute_values else set()
    if "hidden" in attribute_values or "display:none" in attribute_values.get(
        "style", ""
    ).lower().replace(" ", ""):
        traits.add("hidden")
    if tag in BLOCK_TAGS:
        # Ignore heading IDs: they usually repeat the heading text, which could contain any keyword.
        hint_attributes = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        )
        for name in " ".join(
            attribute_values.get(key, "") for key in hint_attributes
        ).split():
            words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            trait_keywords = (
                ("furniture", BOILERPLATE_NAMES),
                ("header", HEADER_NAMES),
                ("content", CONTENT_NAMES),
            )
            traits.update(
                trait
                for trait, keywords in trait_keywords
                if words & keywords and not words & QUALIFIERS
            )
    return frozenset(traits)


@lru_cache(maxsize=4096)
def _derive_child_context(
    outer: _ElementContext, tag: str, traits: frozenset[str]
) -> _ElementContext:
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or "furniture" in traits
        or tag == "form"
        and outer.depth > 0
    )
    is_header_or_form = (
        tag in ("header", "form") or "header" in traits and tag not in HEADING_TAGS
    )
    is_landmark = tag in ("article", "main")
    return _ElementContext(
        depth=max(
            outer.depth,
            2 * (tag == "article"),
            int(tag == "main" or "content" in traits and not is_header_or_form),
        ),
        furniture=tag != "main" and (outer.furniture or is_boilerplate),
        frame=not is_landmark and (outer.frame or is_header_or_form),
        heading=tag if tag in HEADING_TAGS else outer.heading,
        link=outer.link or "link" in traits,
        silent=outer.silent or tag in NON_TEXT_TAGS or "hidden" in traits,
    )
