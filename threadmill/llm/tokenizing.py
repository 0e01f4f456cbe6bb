"""Encode text as token IDs using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from codecs import charmap_decode
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from threadmill.llm.tasks import to_utf8_bytes

ID_BYTES = 4

# Config of a tokenizer that lowercases, drops whitespace and splits between letters and other characters.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, which normalization only lowercases, and punctuation that starts no contraction or special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?"()#$%&*'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# Byte-level vocabularies map bytes with no printable Latin-1 character to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Produces the same IDs as the tokenizer, without adding special tokens. Serialized to executors with each task.

    A tokenizer that drops whitespace encodes words independently. In that case each distinct word in a batch is
    encoded once, and plain Latin letters go directly to the BPE model. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _is_word_level_tokenizer(
            json.loads(self._tokenizer.to_str())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text. Null texts are encoded as empty bytes."""
        if not self._word_by_word:
            return self._encode_whole(texts)
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        ids = _map_distinct_values(self._encode_words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        letters = pc.utf8_lower(
            pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
        )
        remainder = pc.if_else(
            is_plain, pc.utf8_ltrim(pc.if_else(is_plain, words, ""), _LETTERS), words
        )
        encoded_parts = _map_distinct_values(
            self._merge, letters
        ), _map_distinct_values(self._encode_whole, remainder)
        return pc.binary_join_element_wise(*encoded_parts, b"")

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in to_utf8_bytes(texts))
        return pa.array(
            [
                pack_ids(self._tokenizer.encode(t, add_special_tokens=False).ids)
                for t in decoded
            ],
            "binary",
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = (
            charmap_decode(word, "strict", _BYTE_LEVEL_ALPHABET)[0]
            for word in to_utf8_bytes(words)
        )
        return pa.array(
            [
                pack_ids([token.id for token in tokenize(word)])
                for word in byte_level_words
            ],
            "binary",
        )


def _map_distinct_values(
    func: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return func(dict_array.dictionary).take(dict_array.indices)


def _is_word_level_tokenizer(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
