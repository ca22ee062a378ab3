"""Parse HTML into an element tree, flagging hidden, boilerplate and main content from the markup."""

import re
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the article and do not indicate boilerplate.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# These start tags implicitly close an open element of the same kind, unless a nested list or table
# was opened inside it.
_OPTIONAL_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ol", "ul", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}


class Element:
    """An HTML element with its own character and line break counts, excluding descendants."""

    def __init__(
        self, tag: str, parent: "Element | None", attributes: dict[str, str]
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.css_class = attributes.get("class")
        self.children: list[Element] = []
        self.in_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )
        self.article = self if tag == "article" else parent and parent.article
        self.is_unseen = bool(parent and parent.is_unseen) or _is_hidden(
            tag, attributes
        )
        self.is_furniture = _is_boilerplate(tag, attributes, self.article is not None)
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.chars = self.breaks = 0


class PageTree(HTMLParser):
    """A lenient HTML parser that tolerates unclosed tags, unmatched tags and arbitrary nesting.

    ``elements`` is in document order, starting with the body. ``pieces`` holds an
    ``(element, text)`` pair for each visible text fragment, and ``None`` at each block boundary.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", None, {})]
        self.pieces: list[tuple[Element, str] | None] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        # A truncated page may end with an incomplete tag.
        last_tag_end = html.rfind(">") + 1
        tail = re.split("<[!/A-Za-z]", html[last_tag_end:], maxsplit=1)[0]
        self.feed((html[:last_tag_end] + tail).removeprefix("\ufeff"))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close_from(self._depth("p"))
            self._break()
        if tag in _OPTIONAL_END_TAGS:
            open_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _OPTIONAL_END_TAGS[tag]
            )
            if open_depth > scope_depth:
                self._close_from(open_depth)
        self._open[-1].breaks += tag == "br"
        if tag not in VOID_TAGS:
            element = Element(
                tag, self._open[-1], {name: value or "" for name, value in attrs}
            )
            element.parent.children.append(element)
            self.elements.append(element)
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close_from(self._depth(tag))
        if tag in BLOCK_TAGS:
            self._break()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            element.chars += len(data.strip())
            self.pieces.append((element, data))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _break(self) -> None:
        if not self._open[-1].is_unseen:
            self.pieces.append(None)

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open ``tag`` element, or 0 if none is open."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.tag in BLOCK_TAGS:
                self._break()


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return tag in HIDDEN_TAGS or "hidden" in attributes or "display:none" in style


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    # A header inside an article contains the headline, so it is not boilerplate.
    if tag in BOILERPLATE_TAGS:
        return not (tag == "header" and in_article)
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
            return True
        if words - {"page", "site", "top"} == {"header"} and not in_article:
            return True
    return False
