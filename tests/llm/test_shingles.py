import random

import pyarrow as pa
import pytest

from tests.llm.support import prose
from threadmill.llm.minhash import MinHash
from threadmill.llm.repeated_windows import compute_minimizer_segments
from threadmill.llm.shingles import (
    hash_text_words,
    shingle_set,
    shingle_sets,
    word_counts,
)


def scrambled(seed: int) -> bytes:
    return bytes(
        random.Random(seed).choices(
            b"aAb  \t\n\v\f\r\x00\x08\x0e\x1c\x85\xa0\xff", k=seed
        )
    )


# Synthetic edge cases: blank texts, adjacent duplicates, control characters and invalid UTF-8.
TEXTS = [
    b"",
    b" \n",
    b"one",
    b"ONE",
    b"same " * 70,
    b"same " * 70,
    bytes(range(256)),
    prose(1, 3000).encode(),
]
BATCHES = [[], [b""], [b"two words"], [*TEXTS, *map(scrambled, range(300)), b""]]


def columns_to_rows(columns: list[pa.Array]) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in columns)))


@pytest.mark.parametrize("texts", BATCHES)
def test_word_counts_split_on_ascii_whitespace(texts):
    assert word_counts(texts).tolist() == [len(text.split()) for text in texts]


@pytest.mark.parametrize("width", [1, 2, 5, 256])
@pytest.mark.parametrize("texts", BATCHES)
def test_batched_shingle_sets_match_per_text_results(texts, width):
    batched_sets = shingle_sets(hash_text_words(texts), width).split()
    assert [shingles.tolist() for shingles in batched_sets] == [
        shingle_set(text, width).tolist() for text in texts
    ]


@pytest.mark.parametrize("width", [2, 9, 50])
@pytest.mark.parametrize("texts", BATCHES)
def test_minimizer_segments_do_not_cross_text_boundaries(texts, width):
    per_text_segments = [
        row
        for text in texts
        for row in columns_to_rows(
            compute_minimizer_segments(hash_text_words([text]), width)
        )
    ]
    assert (
        columns_to_rows(compute_minimizer_segments(hash_text_words(texts), width))
        == per_text_segments
    )


@pytest.mark.parametrize("texts", BATCHES)
def test_batched_minhash_sketches_match_per_text_results(texts):
    minhash = MinHash()
    per_text_sketches = [(len(text.split()), *minhash.sketch(text)) for text in texts]
    assert columns_to_rows(minhash.sketches(pa.array([*texts, None], pa.binary()))) == [
        *per_text_sketches,
        (0, 0, None, None),
    ]
