"""Count document tokens for a SentencePiece vocabulary without materializing the token sequence.

An Aho-Corasick automaton finds every piece that occurs in a word. A Viterbi pass over those matches tracks
only the best score and the piece count up to each character, so no backtracking is needed. Ties go to the
longer final piece, as in unigram tokenizers. Each distinct word in a batch is processed once.

For a unigram model, this reproduces the tokenizer. A BPE tokenizer does not take the highest-scoring path
through the matches, but the unique path whose adjacent pieces are preserved by its merges. The same pass
also tracks that path, so the count matches the tokenizer's for both model types.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.tasks import WORD_SLICE_BYTES, map_text_arrays

# The SentencePiece whitespace marker is stored as a single byte that never occurs in UTF-8.
_SPACE, _SPACE_BYTE = "▁".encode(), b"\xff"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10

_FLOAT_TRIPLE_DTYPE = np.float64, 3


class PieceCounter:
    """Token counter for a vocabulary of scored pieces. Input text must already be normalized.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it, consecutive
    unknown characters count as a single token.
    """

    def __init__(
        self, scores: dict[str, float], byte_fallback: bool, merging: bool = False
    ) -> None:
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._merging = merging
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, piece))
        self._automaton.make_automaton()
        self._cuts = self._safe_cuts()
        self._neighbours: dict[tuple[str | None, str], bool] = {}

    def count(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return per-text arrays of the tokenizer's token count, the Viterbi token count and the Viterbi score."""
        words, bounds = self._split([_encode_compact(text) for text in texts])
        self._neighbours.clear()
        distinct_words = (
            word.as_py().replace(_SPACE_BYTE, _SPACE).decode()
            for word in words.dictionary
        )
        word_stats = np.fromiter(
            map(self._count_word, distinct_words), _FLOAT_TRIPLE_DTYPE
        )
        word_indices = words.indices.to_numpy()
        text_stats = (
            word_stats.take(word_indices[start:end], axis=0).sum(axis=0)
            for start, end in pairwise(bounds)
        )
        token_counts, viterbi_counts, scores = np.fromiter(
            text_stats, _FLOAT_TRIPLE_DTYPE
        ).T
        return [
            token_counts.astype(np.int64),
            viterbi_counts.astype(np.int64),
            scores.copy(),
        ]

    def _split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts as one dictionary-encoded array, and the text boundaries within it."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        for start, end in pairwise(bounds):
            is_boundary[start + 1 : end] = self._cuts[
                data[start:end][:-1], data[start:end][1:]
            ]
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return words.dictionary_encode(), offsets.searchsorted(bounds)

    def _safe_cuts(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that no token can span. Texts are split into words at these pairs."""
        can_split = np.ones((256, 256), bool)
        for piece in map(_encode_compact, self._scores):
            can_split[list(piece[:-1]), list(piece[1:])] = False
        can_split[:, 0x80:0xC0] = False
        if not self._byte_fallback:
            known_bytes = [
                character[0]
                for character in map(_encode_compact, self._characters)
                if len(character) == 1
            ]
            can_split[:, np.setdiff1d(range(256), known_bytes)] = False
        return can_split

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, str]]]:
        """Return matching pieces ordered by end index, longest first. An unknown character matches an empty piece."""
        if self._characters.issuperset(word):
            return self._automaton.iter(word)
        unknown_matches = [
            (i, (1, self._unknown_score, ""))
            for i, char in enumerate(word)
            if char not in self._characters
        ]
        return iter(
            sorted(
                [*self._automaton.iter(word), *unknown_matches],
                key=lambda match: match[0],
            )
        )

    def _count_word(self, word: str) -> tuple[int, int, float]:
        # Entry i holds the path ending at character i. The extra entry at index -1 is a sentinel for the empty path.
        scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        pieces = [None] * (len(word) + 1)
        bpe_counts = counts.copy()
        bpe_pieces = pieces.copy()
        is_bpe = self._merging
        pair_cache = self._neighbours
        for end, (length, score, piece) in self._matches(word):
            prev_end = end - length
            if scores[prev_end] + score > scores[end]:
                scores[end], pieces[end] = scores[prev_end] + score, piece
                counts[end] = counts[prev_end] + (
                    1 if piece else self._unknown_tokens(word[end], pieces[prev_end])
                )
            if not is_bpe or bpe_pieces[end] is not None:
                continue
            pair = bpe_pieces[prev_end], piece
            if (is_valid_pair := pair_cache.get(pair)) is None:
                is_valid_pair = pair_cache[pair] = self._stay_apart(pair)
            if is_valid_pair:
                added_tokens = (
                    1
                    if piece
                    else self._unknown_tokens(word[end], bpe_pieces[prev_end])
                )
                bpe_pieces[end], bpe_counts[end] = (
                    piece,
                    bpe_counts[prev_end] + added_tokens,
                )
        return (bpe_counts if is_bpe else counts)[-2], counts[-2], scores[-2]

    def _unknown_tokens(self, character: str, previous_piece: str | None) -> int:
        return (
            len(character.encode())
            if self._byte_fallback
            else int(previous_piece != "")
        )

    def _stay_apart(self, pair: tuple[str | None, str]) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) rebuild the pair from its characters."""
        expected = [piece for piece in pair if piece]
        symbols = list("".join(expected))
        while merges := [
            (-self._scores[left + right], i)
            for i, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            _, i = min(merges)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == expected


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``viterbi_tokens`` and ``viterbi_score`` for each input row.

    ``n_tokens`` is the length of the tokenizer's encoding, excluding BOS and EOS tokens. The Viterbi columns describe
    the highest-scoring segmentation, with scores summed in double precision; for a unigram model the counts are equal.
    Null or empty texts have zero tokens and a score of 0, and long texts are never truncated. Runs in a single pass
    with no shuffle. User-defined symbols in the model are treated as ordinary pieces, so counts for texts that
    contain them may differ from the tokenizer's.
    """
    model = SentencePieceProcessor(model_file=model_path)
    piece_ids = range(model.get_piece_size())
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in special_checks)
    }
    counter = PieceCounter(
        scores,
        byte_fallback=any(map(model.is_byte, piece_ids)),
        merging=not _is_unigram(model),
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
        return counter.count(
            model.normalize(text.as_py().decode(errors="replace"))
            for text in binary_texts
        )

    output_ddl = "n_tokens long, viterbi_tokens long, viterbi_score double"
    return map_text_arrays(
        select_id_and_text(docs_df), count_batch, output_ddl, WORD_SLICE_BYTES
    )


def _encode_compact(text: str) -> bytes:
    return text.encode().replace(_SPACE, _SPACE_BYTE)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, as SentencePiece does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
