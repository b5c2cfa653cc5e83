"""Parse flat HTML tables with Spark's regular expressions.

Web pages are not XML, so `xpath` fails on them. The patterns here ignore the case of tag names,
the order and quoting of attributes, and comments. Nested tables are not supported, but no input
raises an error. Repeated groups use possessive quantifiers so that long pages cannot overflow the
stack.
"""

import json
import re
from collections.abc import Callable
from functools import partial
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token inside a tag. A quoted value is matched as a unit, since it may contain `>`.
_TAG_PIECE = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])"""
_TAG_END = rf"(?:[^<>=]+|{_TAG_PIECE})*+>"
# Matches a comment, script or style sheet after its opening `<`. None of them is page content.
_HIDDEN = (
    r"(?is:!--.*?(?:-->|\z)|(?:script|style)(?=[\s>]).*?(?:</(?:script|style)\s*>|\z))"
)

# Entities end in a semicolon, except for legacy names such as `&amp`, which use the longest match.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def _opening_tag_pattern(tag: str) -> str:
    return rf"<(?i:{tag})(?=[\s/>]){_TAG_END}"


def _until_tags_pattern(*tags: str) -> str:
    """Build a regex that matches all markup up to the next occurrence of any of `tags`."""
    other_tag = rf"(?!(?i:{'|'.join(tags)})[\s/>])(?:/?[A-Za-z]{_TAG_END})?"
    return f"(?:[^<]+|<(?:{_HIDDEN}|{other_tag}))*+"


def extract_table_column(page: Column, table_class: str, index: int = 0) -> Column:
    """Extract the inner HTML of cell `index` from each data row of the first `table_class` table.

    The class must match exactly. The first row is always treated as the header. Later rows are
    data rows if they contain a `td`; a row with too few cells yields an empty string.
    """
    name = re.escape(table_class)
    class_attr = r"""(?<=[\s"'])class\s*=\s*"""
    table = rf"""table\s(?:(?!{class_attr}){_TAG_PIECE})*+{class_attr}(?-i:"{name}"|'{name}')"""
    next_row = _until_tags_pattern("tr", "/table") + _opening_tag_pattern("tr")
    first_cell = _until_tags_pattern("td", "/table") + _opening_tag_pattern("td")
    next_cell = _until_tags_pattern("td", "tr", "/table") + _opening_tag_pattern("td")
    content = _until_tags_pattern("/?td", "/?tr", "/table")

    # Anchor the first match at the start of the page and each later one at the end of the previous
    # match, so the page is scanned once and matching stops at the end of the table.
    start = rf"\G(?:\A{_until_tags_pattern(table)}{_opening_tag_pattern(table)}{next_row}|(?!\A))"
    pattern = f"{start}{next_row}{first_cell}(?:{next_cell * index}({content}))?"
    return F.regexp_extract_all(page, F.lit(pattern))


def plain_text(markup: Column) -> Column:
    """Strip tags and line feeds from `markup` and decode entities. Whitespace is not trimmed."""
    text = F.regexp_replace(markup, f"<(?:{_HIDDEN}|/?[A-Za-z]{_TAG_END})", "")
    return F.replace(decode_entities(text), F.lit("\n"))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown names unchanged."""
    decoded = F.transform(
        F.split(text, "&"),
        lambda part, index: F.when(index == 0, part).otherwise(
            _decode_after_ampersand(part)
        ),
    )
    return F.array_join(decoded, "")


def _decode_after_ampersand(part: Column) -> Column:
    def try_decode(pattern: str, decoder: Callable[[Column], Column]) -> Column:
        entity = F.regexp_extract(part, f"^({pattern})", 1)
        return F.concat(decoder(entity), F.substr(part, F.length(entity) + 1))

    return F.coalesce(
        try_decode(r"\w+;", partial(_lookup, html5)),
        try_decode(
            "|".join(_LEGACY_ENTITY_NAMES),
            partial(_lookup, {name: html5[name] for name in _LEGACY_ENTITY_NAMES}),
        ),
        try_decode(r"#\d+;?|#[xX]\p{XDigit}+;?", _decode_numeric_entity),
        F.concat(F.lit("&"), part),
    )


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, r"^#[xX]?0*(\p{XDigit}{1,8});?\z", 1)
    code = (
        F.when(entity.rlike("^#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    # HTML interprets the codes 128 to 159 as Windows-1252.
    windows_1252 = {str(number): unescape(f"&#{number};") for number in range(128, 160)}
    is_valid_code_point = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        F.when(code.between(128, 159), _lookup(windows_1252, code.cast("string")))
        .when(
            is_valid_code_point,
            F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
        )
        .when(entity != "", _REPLACEMENT_CHARACTER)
    )


def _lookup(table: dict[str, str], key: Column) -> Column:
    # Spark constant-folds the JSON into a map literal and scans it linearly, so short keys go first.
    ordered = {name: table[name] for name in sorted(table, key=len)}
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(ordered)), "map<string,string>"), key
    )
