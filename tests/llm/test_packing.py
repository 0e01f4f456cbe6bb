import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, corpus, read_table_rows
from tests.support import get_query_plan
from threadmill.llm.packing import (
    assemble_sequences,
    cut,
    pack_harmonic_bins,
    pack_documents,
)
from threadmill.llm.queries import PACKING_VOCABULARY, packed_pieces
from threadmill.llm.tokenizing import Encoder, pack_ids, vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(vocabulary_path(PACKING_VOCABULARY))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    length_by_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


FRAGMENTS = [
    *" \n\t\x1c\x85 .,!?'-1ÀÿßµΣİ́",
    "'S",
    "'re",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, text):
    assert encoder.encode(pa.array([text]))[0].as_py() == pack_ids(
        encode_text(tokenizer, text)
    )


def test_fast_path_matches_tokenizer_for_latin_characters(tokenizer, encoder):
    text = " ".join(
        f"{chr(code_point)} a{chr(code_point)}b?!" for code_point in range(0x180)
    )
    assert encoder.encode(pa.array([text]))[0].as_py() == pack_ids(
        encode_text(tokenizer, text)
    )


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces\n and Capitals"
    assert Encoder(path).encode(pa.array([text]))[0].as_py() == pack_ids(
        encode_text(Tokenizer.from_file(path), text)
    )


def test_full_bin_holds_k_pieces_of_size_class_k():
    lengths = random.Random(0).choices(range(1, 65), k=3000)
    pieces = [
        piece
        for doc_id, n in enumerate(lengths)
        for piece in cut(doc_id, bytes(4 * n), 64, max_waste=64)
    ]
    assert [piece.length for piece in pieces] == lengths
    bins = list(pack_harmonic_bins(pieces, 64))
    class_counts = Counter(64 // length for length in lengths)
    num_full_bins = sum(
        count // size_class for size_class, count in class_counts.items()
    )
    assert all(
        {64 // piece.length for piece in bin_pieces} == {len(bin_pieces)}
        for bin_pieces in bins[:num_full_bins]
    )
    assert (
        len(bins) - num_full_bins < len(class_counts)
        and sorted(sum(bins, [])) == pieces
    )


def test_packing_is_lossless_and_dense_without_shuffle(spark, tables, tokenizer):
    report = packed_pieces(spark, tables)
    assert "Exchange" not in get_query_plan(report)
    pieces = report.collect()
    packed_counts = Counter()
    ids_by_doc = {
        doc["doc_id"]: [*encode_text(tokenizer, doc["text"]), 1]
        for doc in read_table_rows(tables, "documents")
    }
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            pack_ids(ids_by_doc[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths) > 0.98 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    pieces_df = pack_documents(
        corpus(spark, EDGE_CASE_ROWS), vocabulary_path(PACKING_VOCABULARY), capacity=100
    )
    sequence_lengths(pieces_df.collect(), 100)
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for _, token_ids, doc_ids, lengths in assemble_sequences(
        pieces_df, capacity=100, padding_id=-1
    ).collect():
        num_tokens = sum(lengths)
        assert token_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [-1] * (100 - num_tokens)
        )
        for doc_id, length in zip(doc_ids, lengths):
            actual[doc_id].update(token_ids[:length])
            token_ids = token_ids[length:]
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id].update([*encode_text(tokenizer, text), 1])
    assert actual == expected


def test_empty_input(spark):
    assert (
        assemble_sequences(
            pack_documents(corpus(spark, []), vocabulary_path(PACKING_VOCABULARY))
        ).collect()
        == []
    )
