"""How Python code gets at texts inside a task: in Arrow batches, a bounded amount at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

# For work that is done once per distinct word of a slice: the more text, the more often a word is met again.
WORD_SLICE_BYTES = 40 * 2**20

# For many passes over the hashes of a slice's words, which should stay in the processor's cache.
HASH_SLICE_BYTES = 2**19

_ROW_BYTES = 256
_OUTPUT_BATCH_ROWS = 1024


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``slice_bytes`` of ``text``, apart from its last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers are reused, and their allocators would keep the peak of this task through all later ones.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8, null as empty. ``bytes.lower`` and ``bytes.split`` touch ASCII only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_text_arrays(
    rows: DataFrame,
    describe: Callable[[pa.Array], Sequence],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` by ``columns``. ``describe`` gets a slice of texts and gives one array per column."""
    schema = StructType(
        [
            *(field for field in rows.schema if field.name != "text"),
            *StructType.fromDDL(columns),
        ]
    )
    names = schema.names

    def describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*part.drop_columns("text").columns, *describe(part["text"])], names
            )

    return rows.mapInArrow(describe_texts, schema)


def map_texts(
    rows: DataFrame, describe: Callable[[list[bytes]], Iterable[tuple]], columns: str
) -> DataFrame:
    """Like :func:`map_text_arrays`, where ``describe`` gets the texts as bytes and gives one tuple for each."""
    row_type = to_arrow_type(StructType.fromDDL(columns))
    return map_text_arrays(
        rows,
        lambda texts: pa.array(
            list(describe(to_utf8_bytes(texts))), row_type
        ).flatten(),
        columns,
    )


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each partition's batches through a generator that yields rows of ``columns`` as tuples."""
    schema = StructType.fromDDL(columns)
    row_type = to_arrow_type(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(batches)
        while held := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(held, row_type))

    return rows.mapInArrow(transform_batches, schema)


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Like :func:`map_batches`, where the generator also gets its rows as tuples."""
    has_text = "text" in rows.columns

    def transform_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = slice_text_batches(batches) if has_text else batches
        return transform(
            row
            for part in parts
            for row in zip(*(column.to_pylist() for column in part.columns))
        )

    return map_batches(rows, transform_rows, columns)


def map_groups(
    rows: DataFrame,
    key_columns: int,
    transform: Callable[[list[tuple]], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Call ``transform`` on the rows of each value of the first columns. The caller bounds the groups' size.

    Many groups share one Arrow batch, which for tiny groups is several times cheaper than ``applyInArrow``.
    """
    keys = rows.columns[:key_columns]
    key_of = itemgetter(*range(key_columns))

    def transform_groups(ordered: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(ordered, key_of):
            yield from transform(list(group))

    return map_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys), transform_groups, columns
    )
