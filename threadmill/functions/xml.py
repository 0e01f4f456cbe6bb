"""Parse and serialize line-delimited XML elements that store their data in attributes.

``from_xml`` handles well-formedness checks and decoding. Attributes are parsed into a map because struct
fields match names case-insensitively and cannot hold unknown attributes. ``from_xml`` only populates a map
for elements that have a child, so each element gets a marker child, which also appears in the map.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    from_xml,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    size,
    struct,
    substring,
    to_xml,
    translate,
    when,
)

from threadmill.functions import ColumnOrName, as_column
from threadmill.functions.text import contains_any
from threadmill.functions.times import format_time
from threadmill.schemas import DATE, INTEGER, TEXT, TIMESTAMP, Entity, to_attribute_name

END_MARKER = "end-of-attributes"
_READ_OPTIONS = {"attributePrefix": "", "ignoreSurroundingSpaces": "false"}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    INTEGER: r"-?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"T\d\d:\d\d:\d\d\.\d{3}",
}

_ATTRIBUTE_PATTERN = r"""[^\s=]++\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_PADDED_VALUE_PATTERN = (
    r"""(")[ \t]*+([^"]*[^" \t])?[ \t]*+"|(')[ \t]*+([^']*[^' \t])?[ \t]*+'"""
)
# Cheap pre-check: a value can only be padded if one of these substrings is present.
_PADDING_INDICATORS = ('=" ', ' "', "='", "= ", "\t")
_FORBIDDEN_CHARACTERS = "".join(
    chr(c) for c in (*range(0x20), 0xFFFE, 0xFFFF) if chr(c) not in "\t\n\r"
)
_UNICODE_LINE_BREAKS = "\x85\u2028\u2029"


def attribute_text(element: ColumnOrName, name: str) -> Column:
    """Extract the text between a leading ``<name`` and a trailing ``/>``, or null if either is missing."""
    element = as_column(element)
    # Slice by bytes to avoid counting the characters of the whole line.
    inner = substring(
        element.cast("binary"), len(name) + 2, octet_length(element) - (len(name) + 3)
    ).cast("string")
    return when(element.startswith(f"<{name}") & element.endswith("/>"), inner)


def trim_values(attributes: ColumnOrName) -> Column:
    """Trim spaces and tabs from both ends of each quoted attribute value. Entity-encoded whitespace is preserved."""
    attributes = as_column(attributes)
    may_be_padded = contains_any(attributes, _PADDING_INDICATORS)
    return when(
        may_be_padded, regexp_replace(attributes, _PADDED_VALUE_PATTERN, "$1$2$1$3$4$3")
    ).otherwise(attributes)


def decode_attributes(attribute_text: ColumnOrName) -> Column:
    """Parse attributes into a map of decoded values. Return null unless the text holds only well-formed attributes."""
    attribute_text = as_column(attribute_text)
    document = concat(lit("<d><e"), attribute_text, lit(f"><{END_MARKER}/></e></d>"))
    return when(
        ~attribute_text.contains("<"),
        from_xml(document, "e map<string,string>", _READ_OPTIONS)["e"],
    )


def strict_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string expression to ``data_type``, yielding null unless the format matches exactly."""
    if data_type == TEXT:
        return expr
    return rf"if({expr} rlike r'\A{_TYPE_PATTERNS[data_type]}\z', try_cast({expr} as {data_type}), null)"


def typed_columns_sql(map_column: str, entity: Entity) -> list[str]:
    """Build SQL expressions that extract and cast each entity column from the attribute map in ``map_column``."""
    raw_exprs = {
        column: f"{map_column}['{to_attribute_name(column)}']"
        for column in entity.columns
    }
    return [
        f"{strict_cast_sql(raw_exprs[column], data_type)} as `{column}`"
        for column, data_type in entity.types.items()
    ]


def drop_attributes(attributes: ColumnOrName, names: Iterable[str]) -> Column:
    """Remove the named attributes from well-formed attribute text, ignoring matches inside quoted values."""
    name_regex = "|".join(map(re.escape, names))
    return regexp_replace(
        attributes,
        rf"(\s++(?!(?:{name_regex})\s*+=){_ATTRIBUTE_PATTERN})|\s++(?:{_ATTRIBUTE_PATTERN})?",
        "$1",
    )


def escape_attribute_names(attributes: ColumnOrName, names: Sequence[str]) -> Column:
    """Prefix the named attributes with an underscore, including already prefixed variants to avoid collisions."""
    skip_regex = rf"(?:\s++(?!_*+(?:{'|'.join(map(re.escape, names))})\s*+=){_ATTRIBUTE_PATTERN})*+"
    escaped = regexp_replace(
        attributes, rf"\G({skip_regex}\s++)({_ATTRIBUTE_PATTERN})", "$1_$2"
    )
    return when(contains_any(attributes, names), escaped).otherwise(
        as_column(attributes)
    )


def element(
    name: str, attributes: ColumnOrName, children: ColumnOrName | None = None
) -> Column:
    """Build an XML element from attribute text and an optional array of child elements."""
    tag_prefix = concat(lit(f"<{name}"), rtrim(attributes))
    self_closing = concat(tag_prefix, lit(" />"))
    if children is None:
        return self_closing
    with_children = concat(
        tag_prefix, lit(">"), array_join(children, ""), lit(f"</{name}>")
    )
    return when(size(children) > 0, with_children).otherwise(self_closing)


def entity_to_xml(entity: Entity, name: str = "row") -> Column:
    """Serialize the entity's non-null columns as a self-closing XML element on a single line.

    Lossless, except that timestamps are truncated to milliseconds and characters invalid in XML 1.0 are removed.
    """

    def format_value(column: str, data_type: str) -> Column:
        if data_type == TEXT:
            return translate(column, _FORBIDDEN_CHARACTERS, "")
        return (
            format_time(column)
            if data_type == TIMESTAMP
            else col(column).cast("string")
        )

    fields = [
        format_value(column, data_type).alias(f"_{to_attribute_name(column)}")
        for column, data_type in entity.types.items()
    ]
    line = replace(to_xml(struct(*fields), {"rowTag": name, "indent": ""}), lit("\n"))
    for character in _UNICODE_LINE_BREAKS:
        line = replace(line, lit(character), lit(f"&#x{ord(character):X};"))
    return line
