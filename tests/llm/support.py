"""Helpers for building small test corpora with edge-case rows."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id size shard slot _key spans score lang_pred text_hash kept component n n_words words place ids start row _row"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate random text that shares no word sequences with the text of other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with new ones."""
    return " ".join(
        f"new{positions}{i}".replace(" ", "") if i in positions else w
        for i, w in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (904, "Ünïcode ÀÉ İ ẞ 😀 no break space \x00 \x1c"),
    (905, prose(905, 60_000)),
    (906, "x" * 20_000),
    (907, prose(907, 60)),
    (907, prose(907, 60)),
    (None, prose(908, 60)),
    (None, None),
    (-(2**63), "lowest id"),
]


def corpus(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding extra columns to test for name collisions."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).repartition(partitions, "doc_id")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(tables_dir) / f"{name}.parquet").to_pylist()
