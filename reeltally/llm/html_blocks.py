"""Parse HTML into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Common class and id keywords that identify boilerplate and article content, respectively.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]?(body|content|text)"
)
# Modifier classes such as has-sidebar or tag-social describe an element's contents, not the element itself.
_MODIFIER_NAME_PATTERN = re.compile(r"(category|has|no|tag|with|without)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. The ``furniture`` (boilerplate), ``unseen``, ``link`` and ``in_main`` flags are inherited.

    ``article`` is the outermost enclosing article, and ``host`` is the nearest non-boilerplate ancestor.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    host: "Element | None" = None
    marks_article: bool = False
    in_main: bool = False
    furniture: bool = False
    unseen: bool = False
    link: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    characters: int = 0


@dataclass
class Block:
    """Whitespace-normalized text between block-level tags, with its innermost enclosing block-level element."""

    text: str
    link_density: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Malformed HTML is parsed much as in a browser and never raises."""
    parser = _BlockParser()
    # Drop a truncated tag at the end of the page so that it is not parsed as text.
    head, separator, tail = html.rpartition(">")
    parser.feed(head + separator + re.split("<[a-zA-Z/!?]", tail, maxsplit=1)[0])
    if not parser.rawdata.startswith("<!--"):
        parser.close()
    parser.end_block()
    _propagate_flags(parser.elements)
    return list(
        filter(None, (_build_block(element, parts) for element, parts in parser.runs))
    )


def is_heading(block: Block) -> bool:
    return block.element.tag in _HEADING_TAGS


class _BlockParser(HTMLParser):
    """Collects ``elements`` and the text ``runs`` between block-level tags, pairing each text part with its element."""

    def __init__(self):
        super().__init__()
        root = Element("")
        root.block = root
        self.elements, self.runs = [root], []
        self._open, self._open_tags = root, Counter()
        self._parts, self._after_break = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._parts.append((" ", self._open))
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        while tag in _BLOCK_TAGS and self._open.block.tag in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self.handle_endtag(self._open.block.tag)
        self._open = _build_element(
            tag,
            {name: _normalize_attribute(name, value or "") for name, value in attrs},
            self._open,
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open.tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._parts.append((data, self._open))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as a browser does, because the base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and not self._open.block.unseen:
            self.runs.append((self._open.block, self._parts))
            self._open.block.characters += sum(
                len(text.strip()) for text, _ in self._parts
            )
            self._parts, self._after_break = [], False


def _build_block(element: Element, parts: list[tuple[str, Element]]) -> Block | None:
    """Build a block from a text run, excluding inline boilerplate such as share buttons. Return None if it is empty."""
    content_parts = [
        (text, parent)
        for text, parent in parts
        if element.furniture or not parent.furniture
    ]
    text = " ".join("".join(part for part, _ in content_parts).split())
    link_length = sum(
        len(" ".join(part.split())) for part, parent in content_parts if parent.link
    )
    return Block(text, link_length / len(text), element) if text else None


def _normalize_attribute(attribute: str, value: str) -> str:
    """Lowercase an attribute value, first hyphenating camelCase classes and ids such as cookieBanner."""
    return (
        _CAMEL_CASE_BOUNDARY.sub("-", value) if attribute in ("class", "id") else value
    ).lower()


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        furniture=tag in _BOILERPLATE_TAGS,
        in_main=tag == "main",
        holds_headline=tag == "h1",
    )
    element.block = (
        element if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else parent.block
    )
    element.unseen = parent.unseen or tag in _NON_TEXT_TAGS
    element.link = parent.link or tag == "a" and "href" in attributes
    element.marks_article = tag == "article"
    if attributes.keys() - {"href"} and tag not in ("html", "body"):
        names = f"{attributes.get('class', '')} {'' if tag in _HEADING_TAGS else attributes.get('id', '')}".split()
        words = {
            word
            for name in names
            if not _MODIFIER_NAME_PATTERN.match(name)
            for word in re.findall("[a-z]+", name)
        }
        element.furniture |= attributes.get(
            "role"
        ) in _BOILERPLATE_ROLES or not words.isdisjoint(_BOILERPLATE_NAMES)
        element.in_main |= attributes.get("role") == "main"
        element.marks_article |= any(
            map(
                _ARTICLE_NAME_PATTERN.fullmatch,
                [*names, attributes.get("itemprop", "")],
            )
        )
        element.unseen |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    element.holds_main = element.in_main
    return element


def _propagate_flags(elements: list[Element]) -> None:
    """Aggregate subtree statistics bottom-up, then propagate flags top-down. Parents must precede their children.

    An element containing the page's main element, or a headline and most of the text, is treated as a wrapper rather
    than boilerplate regardless of its name, since some sites wrap the whole page in a form. A nested article is
    treated as a user comment.
    """
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.holds_main |= element.holds_main
        element.parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        parent = element.parent
        has_most_content = (
            element.holds_headline and 2 * element.characters > elements[0].characters
        )
        is_wrapper = element.holds_main or has_most_content and element.tag != "header"
        is_comment = (
            element.tag == "article"
            and parent.article is not None
            and parent.article.holds_headline
        )
        is_boilerplate = element.furniture or is_comment and not element.holds_headline
        element.furniture = parent.furniture or is_boilerplate and not is_wrapper
        element.host = parent.host if parent.furniture else parent
        element.in_main |= parent.in_main
        element.article = parent.article or (
            element if element.marks_article and not element.furniture else None
        )
