"""Extract visible text and the declared language from HTML."""

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

from shorecount.llm.columns import ascii_lower, null_to_empty

_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*+>|\z))"
)
_BOILERPLATE_ELEMENTS = "(nav|footer|aside)"
_BOILERPLATE_TAG = re.compile(
    rf"(?ai)<(?:{_BOILERPLATE_ELEMENTS}(?=[\s/>])|/{_BOILERPLATE_ELEMENTS}\s*+>)"
)
# No code point needs this many digits, and Python refuses to parse extremely long integers.
_TAG_OR_OVERLONG_REFERENCE = r"<[^<>]*+>|&#\d{32,}+;?"
_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)


def visible_text(html: Column | str) -> Column:
    """Extract a page's text, stripping tags, comments, scripts, styles, menus and footers.

    An unclosed menu or footer keeps its text, so that the content after it isn't lost. Character
    references such as ``&eacute;`` are left for ``decode_references``.
    """
    visible_html = regexp_replace(null_to_empty(html), _HIDDEN_CONTENT_PATTERN, " ")
    visible_html = arrow_udf(_strip_boilerplate_batch, "string")(visible_html)
    text = regexp_replace(visible_html, _TAG_OR_OVERLONG_REFERENCE, " ")
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def _strip_boilerplate_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_strip_boilerplate(page.as_py()) for page in pages),
        pages.type,
        size=len(pages),
    )


def _strip_boilerplate(page: str) -> str:
    """Replace each ``nav``, ``footer`` and ``aside`` that has a matching end tag with a space."""
    parts = []
    open_tags = []
    depths = Counter()
    position = 0
    for tag in _BOILERPLATE_TAG.finditer(page):
        parts.append(page[position : tag.start()])
        name = (tag[1] or tag[2]).lower()
        position = tag.start()
        if tag[1]:
            open_tags.append((name, len(parts)))
            depths[name] += 1
        elif depths[name]:
            # An end tag also closes any unclosed elements nested inside its element.
            closed_name = None
            while closed_name != name:
                closed_name, start = open_tags.pop()
                depths[closed_name] -= 1
            parts[start:], position = [" "], tag.end()
    return "".join([*parts, page[position:]])


def decode_references(texts: pa.Array) -> pa.Array:
    """Decode HTML character references in the output of ``visible_text``."""
    has_reference = pc.match_substring(texts, "&")
    decoded = [
        " ".join(unescape(text).split())
        for text in texts.filter(has_reference).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_reference, pa.array(decoded, texts.type))


def declared_language(html: Column | str) -> Column:
    """Return the primary language from ``<html lang>``, else a content-language tag, else null."""
    matches = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_PATTERNS
    ]
    return ascii_lower(coalesce(*matches))
