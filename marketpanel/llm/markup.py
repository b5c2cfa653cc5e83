"""HTML tokenization into tags and text runs, each annotated with its context."""

import re
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

BOILERPLATE = "clutter"

# HTML tags grouped by their role in tokenization.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split())
_ITEM_TAGS = set("dl li ol td th tr ul".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form head label menu nav select".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body center details dialog div dl fieldset figure footer form head
    header hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr
    ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_WRAPPER_TAGS = {"article", "div", "form"}
_CONTENT_TAG_RANKS = {"main": 1, "article": 2}

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""display:\s*none|^[^"']*\shidden\b|\shidden(?:=\S*)?$""", re.IGNORECASE
)
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ad|advert\w*|banner|breadcrumb|comment|complementary"
    r"|consent|contentinfo|cookie\w*|disqus|foot|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share|sharing|side"
    r"|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)s?(?![a-z])"
)


class Token(NamedTuple):
    """A tag (`text` is None) or a text run. `feature` is the lookup key for its weight.

    `mark` ranks the enclosing content tag: 2 inside `<article>`, 1 inside `<main>`, otherwise 0.
    """

    feature: str
    text: str | None
    block: int
    mark: int


class _Element(NamedTuple):
    name: str
    context: str
    mark: int


def tokenize(html: str) -> list[Token]:
    """Tokenize `html`, skipping comments, scripts and styles. Accepts any string as input."""
    tokens = _read(html, is_wrapped=False)
    if any(
        token.feature != BOILERPLATE and token.text and token.text.strip()
        for token in tokens
    ):
        return tokens
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    unwrapped = _read(html, is_wrapped=True)
    has_article = any(
        token.mark or token.feature == "<h1> prose" for token in unwrapped
    )
    return unwrapped if has_article else tokens


def _read(html: str, is_wrapped: bool) -> list[Token]:
    tokens = []
    stack = [_Element("", "plain", 0)]
    open_counts = {}
    block = position = 0
    after_line_break = False

    def add_text(text: str) -> None:
        tokens.append(Token(stack[-1].context, unescape(text), block, stack[-1].mark))

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name == name:
                return element

    for match in _MARKUP_PATTERN.finditer(html):
        if text := html[position : match.start()]:
            add_text(text)
            after_line_break &= text.isspace()
        position = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        block += name in _BLOCK_TAGS or (name == "br" and after_line_break)
        if after_line_break := name == "br":
            add_text(" ")
        if slash:
            element = close_element(name) if open_counts.get(name) else stack[-1]
        else:
            for unclosed in ("p", "head") if name in _BLOCK_TAGS else ():
                if open_counts.get(unclosed):
                    close_element(unclosed)
            if name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
                close_element(name)
            element = _open_element(name, attributes, stack[-1])
            if (
                is_wrapped
                and name in _WRAPPER_TAGS
                and element.context != stack[-1].context
            ):
                element, is_wrapped = (
                    _Element(name, "plain", _CONTENT_TAG_RANKS.get(name, 0)),
                    False,
                )
            if name not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
                stack.append(element)
                open_counts[name] = open_counts.get(name, 0) + 1
        tokens.append(
            Token(f"<{slash}{name}> {element.context}", None, block, stack[-1].mark)
        )
    add_text(html[position:])
    return tokens


def get_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, trimmed and with whitespace collapsed."""
    runs_by_block: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            runs_by_block.setdefault(token.block, []).append(token.text)
    texts = {
        block: " ".join("".join(runs).split()) for block, runs in runs_by_block.items()
    }
    return {block: text for block, text in texts.items() if text}


def _open_element(name: str, attributes: str, parent: _Element) -> _Element:
    is_page_level = name in ("html", "body", "main")
    attr_values = (
        ""
        if is_page_level
        else " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).lower()
    )
    is_site_header = not parent.mark and (name == "header" or "header" in attr_values)
    has_boilerplate_attrs = _BOILERPLATE_NAME_PATTERN.search(
        attr_values
    ) or _HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    if name in _BOILERPLATE_TAGS or is_site_header or has_boilerplate_attrs:
        context = BOILERPLATE
    elif name == "main":
        context = "plain"
    elif parent.context == BOILERPLATE:
        context = BOILERPLATE
    elif name in _PROSE_TAGS:
        context = "prose"
    elif name == "a" and parent.context != "prose":
        context = "link"
    else:
        context = "item" if name in _ITEM_TAGS else parent.context
    content_rank = 0 if context == BOILERPLATE else _CONTENT_TAG_RANKS.get(name, 0)
    return _Element(name, context, max(content_rank, parent.mark))
