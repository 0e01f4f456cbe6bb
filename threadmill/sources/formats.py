"""Detect a file's format from its leading bytes."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from threadmill.runtime.files import read_head_bytes

# Signature of each columnar format: its magic bytes, then a control character that rules out plain text.
TABLE_SIGNATURES = {
    "Parquet": ("PAR1", r"\x15"),
    "ORC": ("ORC", r"[\s\S]{0,15}[\x00-\x08]"),
}

# Magic bytes of each compression format, and the file extensions Spark uses to detect it.
_COMPRESSION_FORMATS = {
    "gzip": (rb"\x1f\x8b", (".gz",)),
    "bzip2": (rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)", (".bz2",)),
    "Zstandard": (rb"\x28\xb5\x2f\xfd", (".zst", ".zstd")),
}

# Leading patterns of formats that contain records the dump reader cannot parse.
_NON_DUMP_PATTERNS = {
    "nested posts, which flatten-nested-comments and nest-question-answers read": r"<post \w+=",
    "nested questions, which restore-questions reads": r"<question \w+=",
    "keyed lines, which join-keyed-files reads": r"[^\s<][^\t\n]*\t[ \t]*<row\s",
    "a join's pairs of lines without their _pairs note": r"[ \t]*<row\s[^<\n]*> *\t[ \t]*<row\s",
    "XML without line breaks, which needs one after each row": r"(?:<\?[^>]*>\s*)?<\w+>(?:[ \t]*<row\s[^<\r\n]*){2}",
    "an Avro table, which has to be turned into Parquet": r"Obj\x01",
    "a zip, 7z or xz archive, which has to be unpacked": r"PK\x03\x04|7z\xbc\xaf|\xfd7zXZ",
    "UTF-16 text, which has to be turned into UTF-8": r"\xff\xfe|\xfe\xff",
}

_SNIFF_BYTES = 2**14
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_file_head(spark: SparkSession, file: str) -> str:
    """Return a file's leading bytes, decompressed and without a BOM, decoded as Latin-1 (one character per byte)."""
    head = read_head_bytes(spark, file, _SNIFF_BYTES)
    for codec, (magic, extensions) in _COMPRESSION_FORMATS.items():
        if re.match(magic, head):
            if not file.endswith(extensions):
                reason = f"Spark unzips only names that end in {extensions[0]}"
                raise ValueError(f"{file} is compressed with {codec}, but {reason}")
            head = read_head_bytes(spark, file, _SNIFF_BYTES, unpacked=True)
            break
    return head.removeprefix(_BYTE_ORDER_MARK).decode("latin-1")


def table_format(start: str) -> str | None:
    """Return the Spark format name of a columnar file, or None if no signature matches."""
    return next(
        (
            name.lower()
            for name, signature in TABLE_SIGNATURES.items()
            if re.match("".join(signature), start)
        ),
        None,
    )


def is_json(start: str) -> bool:
    return bool(re.match(r'\s*\{\s*"', start))


def has_elements(start: str) -> bool:
    """Return whether any line starts with an XML tag, as every line of a dump or nested file does."""
    return any(line.lstrip().startswith("<") for line in re.split("[\r\n]", start))


def describe_non_dump_format(start: str) -> str | None:
    """Describe a known non-dump format and how to handle it, or return None if none matches."""
    return next(
        (
            description
            for description, pattern in _NON_DUMP_PATTERNS.items()
            if re.match(pattern, start)
        ),
        None,
    )
