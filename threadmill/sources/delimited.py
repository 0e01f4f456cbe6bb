"""Delimited text files with a header row, as exported by databases and spreadsheets (RFC 4180).

Quoted fields may contain delimiters, line breaks and doubled quotes. An unquoted empty field is null, and a quoted
one is the empty string. Because rows can span lines, files are not splittable and each is read by a single task.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from threadmill.schemas import COMMENTS, INTEGER, POSTS, USERS

SEPARATORS = ",\t;|"

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark also reads quoted empty fields as null unless nullValue is set. Use a noncharacter that never occurs in text.
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffff",
}

_COLUMN_TYPES = {**USERS.types, **POSTS.types, **COMMENTS.types, "comment_id": INTEGER}
_COLUMNS_BY_NORMALIZED_NAME = {
    column.replace("_", ""): column for column in _COLUMN_TYPES
}


@dataclass(frozen=True)
class Header:
    """The header row of a table's files. A mismatched header or a row with the wrong field count fails the scan."""

    separator: str
    names: tuple[str, ...]

    @classmethod
    def of(cls, text: str) -> Header | None:
        """Parse the first line as a header. Return None unless it contains at least two known columns."""
        first_line = re.match(r"[^\r\n\0]*", text)[0]
        candidates = (
            cls(sep, tuple(next(csv.reader([first_line], delimiter=sep))))
            for sep in SEPARATORS
        )
        best_match = max(
            candidates, key=lambda header: len(_match_known_columns(header.names))
        )
        return best_match if len(_match_known_columns(best_match.names)) >= 2 else None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.names])

    @property
    def options(self) -> dict[str, bool | str]:
        return {**_READ_OPTIONS, "sep": self.separator}


def cast_known_columns(df: DataFrame) -> DataFrame:
    """Select and cast the known columns of a batch or streaming DataFrame. As in dumps, invalid values become null."""
    matches = _match_known_columns(df.columns)
    return df.select(
        *(
            col(name).try_cast(_COLUMN_TYPES[column]).alias(column)
            for column, name in matches.items()
        )
    )


def _match_known_columns(names: Iterable[str]) -> dict[str, str]:
    """Map known columns to their source names, accepting variants such as ``post_id``, ``PostId`` or ``Post Id``."""
    normalized = ((re.sub("[ _]", "", name).lower(), name) for name in names)
    return {
        _COLUMNS_BY_NORMALIZED_NAME[key]: name
        for key, name in normalized
        if key in _COLUMNS_BY_NORMALIZED_NAME
    }
