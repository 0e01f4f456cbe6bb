"""Tokenize free text and extract words, tags and links."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from html.entities import name2codepoint
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    conv,
    format_string,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    when,
)

from threadmill.functions import ColumnOrName, as_column, collection_literal

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_MAX_CODE_POINT = 0x10FFFF

# Percent-encodings for the escape character and for characters that would break a TSV line.
_FIELD_ESCAPES = (("%", "%25"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D"))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Much cheaper than a regex for a short list."""
    return reduce(or_, map(as_column(text).contains, substrings))


def trim_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing characters in the range U+0000 to U+0020."""
    space_trimmed = trim(text)
    # Fast path: trim only inspects the ends, while btrim scans the whole string. For markup, trim is usually enough.
    is_markup = space_trimmed.startswith("<") & space_trimmed.endswith(">")
    return when(is_markup, space_trimmed).otherwise(btrim(text, lit(_TRIM_CHARS)))


def tokens(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    # Fast path: splitting on a single literal character avoids the regex engine, and most text only uses spaces.
    raw_tokens = when(contains_any(text, "\t\n\v\f\r"), split(text, r"\s")).otherwise(
        split(text, " ")
    )
    return array_remove(raw_tokens, "")


def words(text: ColumnOrName) -> Column:
    """Extract sequences of ASCII letters after lowercasing, decoding entities and removing apostrophes."""
    normalized = replace(decode_entities(lower(text)), lit("'"))
    return regexp_extract_all(normalized, lit(r"\p{Alpha}+"), 0)


def tokenize_post(title: ColumnOrName = "title", body: ColumnOrName = "body") -> Column:
    """Extract the words of a post's title followed by those of its body, stripping HTML tags from the body."""
    return words(concat_ws(" ", title, regexp_replace(body, "<[^>]*+>", " ")))


def tag_names(tag_list: ColumnOrName) -> Column:
    """Extract distinct lowercase tags from a string such as ``<chain><Lube>``. Return null for null input."""
    return array_distinct(regexp_extract_all(lower(tag_list), lit("[^<>]+"), 0))


def extract_wiki_links(body: ColumnOrName, domain: str) -> Column:
    """Extract article URLs for any language edition of ``domain``, lowercased and without fragments."""
    pattern = rf'https?://[a-z]+\.{re.escape(domain.lower())}/wiki/[^#\s"<>]+'
    return regexp_extract_all(decode_entities(lower(body)), lit(pattern), 0)


def decode_entities(text: ColumnOrName) -> Column:
    """Decode HTML 4 named and numeric entities in one pass, leaving unknown or unterminated ones unchanged."""
    text = as_column(text)
    decoded = array_join(transform(split(text, "(?=&)"), _decode_leading_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity_lookup = collection_literal(name2codepoint, "map<string,int>")
    code_point = coalesce(
        try_element_at(entity_lookup, regexp_extract(piece, r"\A&(\w+);", 1)),
        regexp_extract(piece, r"\A&#(\d+);", 1).try_cast("int"),
        conv(
            regexp_extract(piece, r"\A&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
        ).try_cast("int"),
    )
    decoded = format_string("%c%s", code_point, substr(piece, instr(piece, ";") + 1))
    return when(code_point <= _MAX_CODE_POINT, decoded).otherwise(piece)


def escape_field(text: ColumnOrName) -> Column:
    """Percent-encode tabs, line breaks and percent signs so the text can be written as a single TSV field."""
    text = as_column(text)
    for char, escaped in _FIELD_ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape_field(text: ColumnOrName) -> Column:
    """Decode a field encoded by :func:`escape_field`."""
    text = as_column(text)
    for char, escaped in reversed(_FIELD_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return text
