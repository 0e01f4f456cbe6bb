"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A chunk longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class k, and a sequence of class
k holds exactly k chunks. This needs no sorting and no coordination between workers: each task tokenizes its own
documents, keeps one open sequence per class, and emits it when it is full. There is no shuffle.

Plain harmonic packing would spend about a fifth of all tokens on padding. To reduce that, a document that would
leave much of its slot empty is split so that one chunk exactly fills a slot of the next size class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.tasks import map_batches, map_groups, slice_text_batches
from threadmill.llm.tokenizing import ID_BYTES, Encoder, pack_ids

DEFAULT_CAPACITY = 2048

_SEQUENCES_PER_TASK = 2**32
_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = 1,
    max_waste: int = 16,
    slice_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk.

    The columns are ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document is encoded as its token ids followed by ``end_id``; a null or empty text is just ``end_id``. Each token
    belongs to exactly one chunk, and ``ids`` stores them as little-endian uint32 values. A document is split until
    it leaves at most ``max_waste`` tokens of its slots unused; with ``max_waste=capacity``, only documents longer
    than a sequence are split. Every row is packed, including duplicates and rows with a null id.

    Offsets within a sequence are contiguous from 0. Sequence ids are unique but not consecutive. They follow the
    input order, so a task that reads from files produces the same sequences when it is retried.

    Text is encoded ``slice_bytes`` at a time, using about twelve times that much memory. Smaller slices are slower.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("the capacity must be positive and the waste not negative")
    encoder = Encoder(tokenizer_path)
    end_bytes = pack_ids([end_id])

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        for batch in slice_text_batches(batches, slice_bytes):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield from cut(doc_id, ids.as_py() + end_bytes, capacity, max_waste)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for sequence_id, sequence in enumerate(
            pack_harmonic_bins(iter_chunks(batches), capacity), first_id
        ):
            offset = 0
            for chunk in sequence:
                yield *chunk, sequence_id, offset
                offset += chunk.length

    return map_batches(select_id_and_text(docs), pack_partition, _CHUNK_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = DEFAULT_CAPACITY, padding_id: int = 0
) -> DataFrame:
    """Return one row per training sequence with ``sequence_id``, ``token_ids``, ``doc_ids`` and chunk ``lengths``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def assemble_sequence(rows: list[tuple]) -> Iterator[tuple]:
        (sequence_id, *_), _, doc_ids, lengths, id_buffers = zip(*sorted(rows))
        ids = np.frombuffer(b"".join(id_buffers), "<u4").astype(np.int32)
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        yield sequence_id, np.pad(
            ids, (0, padding), constant_values=padding_id
        ), doc_ids, lengths

    schema = "sequence_id long, token_ids array<int>, doc_ids array<long>, lengths array<long>"
    return map_groups(
        chunks.select("sequence_id", "offset", "doc_id", "length", "ids"),
        1,
        assemble_sequence,
        schema,
    )


def cut(
    doc_id: int | None, ids: bytes, capacity: int, max_waste: int
) -> Iterator[DocumentChunk]:
    """Split a document so that every chunk except the last exactly fills a slot of its size class."""
    start, doc_tokens = 0, len(ids) // ID_BYTES
    while start < doc_tokens:
        length = min(doc_tokens - start, capacity)
        size_class = capacity // length
        if capacity // size_class - length > max_waste:
            length = capacity // (size_class + 1)
        yield DocumentChunk(
            doc_id,
            start,
            length,
            ids[start * ID_BYTES : (start + length) * ID_BYTES],
            doc_tokens,
        )
        start += length


def pack_harmonic_bins(
    chunks: Iterable[DocumentChunk], capacity: int
) -> Iterator[list[DocumentChunk]]:
    """Yield bins of k chunks of size class k, then repack partial bins (at most one per class) first-fit decreasing."""
    open_bins = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // chunk.length
        open_bins[size_class].append(chunk)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    remaining = sorted(
        (chunk for open_bin in open_bins.values() for chunk in open_bin),
        key=lambda chunk: -chunk.length,
    )
    while remaining:
        free_space, packed, deferred = capacity, [], []
        for chunk in remaining:
            if chunk.length <= free_space:
                free_space -= chunk.length
                packed.append(chunk)
            else:
                deferred.append(chunk)
        yield packed
        remaining = deferred
