"""Parse an HTML page into text blocks and hashes of the DOM subtrees that contain them."""

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

from beatmart.session import ship_module_by_value

ship_module_by_value(__name__)

# HTML tags by category. Any other tag is treated as inline and does not start a new block.
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that identify an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe""".split()
)
# Classes such as ``has-sidebar`` describe a layout or a topic, not the element itself.
_QUALIFIERS = {
    "category",
    "closed",
    "enabled",
    "has",
    "no",
    "open",
    "tag",
    "with",
    "without",
}
# Bit flags for semantic content markup. Only blocks with the page's highest value are kept, so
# that a teaser in its own ``article`` does not displace the content in ``main``.
_IN_ARTICLE, _IN_MAIN = 1, 2


@dataclass(slots=True)
class _Element:
    tag: str
    first: int
    furniture: bool = False
    unseen: bool = False
    marked: int = 0
    # Non-link character counts for the element's own blocks and for its children's blocks.
    own_prose: int = 0
    child_prose: int = 0
    parts: list[bytes] = field(default_factory=list)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = "".join((attributes.get("style") or "").lower().split())
    return "hidden" in attributes or "display:none" in style


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], content_flags: int
) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return not (tag == "header" and content_flags & _IN_ARTICLE)
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    tokenized = (
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", n).lower())
        for n in names
    )
    return tag not in ("html", "body") and any(
        _BOILERPLATE_KEYWORDS.intersection(tokens) and _QUALIFIERS.isdisjoint(tokens)
        for tokens in tokenized
    )


class ParsedPage(HTMLParser):
    """A fully parsed page. In malformed HTML, unclosed elements end with their parent or the page.

    ``blocks`` holds the text blocks in document order, with None for those that the markup
    excludes from the article. ``subtrees`` holds the hash and block range of every block-level
    element that contains text, and ``core`` is the block range of the article body.
    """

    def __init__(self, html: str):
        super().__init__()
        self.subtrees: list[tuple[int, int, int]] = []
        self._blocks: list[tuple[str, int, bool, bool]] = []
        self._open, self._depths = [_Element("", 0)], {}
        self._words = []
        self._linked = 0
        self._densest = (0, 0, 0)
        # HTML treats marked sections as comments, but HTMLParser rejects unknown ones.
        self.feed(html.replace("<![", "<! ["))
        # If the page is truncated inside a tag or comment, close() would emit that markup as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        self._close_down_to(0)

        max_flags = max(
            (
                content_flags
                for _, content_flags, is_boilerplate, _ in self._blocks
                if not is_boilerplate
            ),
            default=0,
        )
        self.core = range(*self._densest[1:])
        self.blocks: list[str | None] = []
        for i, (text, content_flags, is_boilerplate, mostly_links) in enumerate(
            self._blocks
        ):
            is_menu = mostly_links and not max_flags and i not in self.core
            self.blocks.append(
                None if is_boilerplate or content_flags < max_flags or is_menu else text
            )
        if max_flags:
            article_indices = [i for i, text in enumerate(self.blocks) if text]
            self.core = range(article_indices[0], article_indices[-1] + 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(len(self._open) - 1)
        parent, attributes = self._open[-1], dict(attrs)
        is_main = "main" in (tag, attributes.get("role"))
        content_flags = (
            parent.marked | _IN_ARTICLE * (tag == "article") | _IN_MAIN * is_main
        )
        # Main is never boilerplate: some sites wrap the page in a form or a sidebar-named layout.
        is_boilerplate = not is_main and (
            parent.furniture or _is_boilerplate(tag, attributes, content_flags)
        )
        # Inline boilerplate has no block of its own to drop, so skip its text instead.
        skip_text = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        skip_text |= is_boilerplate and not parent.furniture and tag not in _BLOCK_TAGS
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _Element(tag, len(self._blocks), is_boilerplate, skip_text, content_flags)
        )

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            self._close_down_to(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._words.append(data)
            self._linked += len(data.strip()) if self._depths.get("a") else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._words).split()):
            element = self._open[-1]
            mostly_links = 2 * self._linked > len(text)
            self._blocks.append((text, element.marked, element.furniture, mostly_links))
            element.parts.append(text.encode(errors="replace"))
            element.own_prose += 0 if element.furniture else len(text) - self._linked
        self._words, self._linked = [], 0

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            is_block = element.tag in _BLOCK_TAGS or len(self._open) == 1
            if is_block:
                self._end_block()
            self._open.pop()
            span = element.first, len(self._blocks)
            if element.tag:
                self._depths[element.tag].pop()
            if not element.parts:
                continue
            content = b"\0".join([element.tag.encode(), *element.parts])
            digest = blake2b(content, digest_size=8).digest()
            if is_block:
                self.subtrees.append((int.from_bytes(digest, signed=True), *span))
                if (
                    non_link_chars := element.own_prose + element.child_prose
                ) >= self._densest[0]:
                    self._densest = non_link_chars, *span
            if self._open:
                parent = self._open[-1]
                parent.parts.append(digest)
                parent.child_prose += (
                    element.own_prose if is_block else element.child_prose
                )
                parent.own_prose += 0 if is_block else element.own_prose
