"""Find benchmark passages in documents, using a prefix-filtered set similarity join built from native Spark functions.

Items are split into sliding windows, each represented as a set of short shingles with their offsets. If a document
span must contain k of a window's n shingles, it must contain at least one of any n - k + 1 of them. That prefix uses
the shingles that are rarest across the corpus, so few positions become candidates. Only those positions and a few
words of context are ever shuffled.

The corpus is scanned twice regardless of benchmark size, and a window shared by several items is verified only once.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from threadmill.llm.corpus import KeySet, select_id_and_text, join_on_key_set
from threadmill.operators.joins import lookup_join
from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import materialize

WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"
SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    percent: int = 100,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length that has at least ``percent`` percent of its shingles at the same
    offsets, so 100 requires an exact match. ``spans`` gives each match's ``start`` and ``length`` in words, ``n_hit``
    counts the words covered by any match, and ``item_ids`` lists the matched items as sorted strings.

    A null text has no words, and texts are never truncated. An item with a null id produces hits but is not listed.
    Rows with the same id (including null) and text are deduplicated. ``max_broadcast_keys`` affects the query plan,
    not the result.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    documents, hits = _find_occurrences(
        docs, windows, window_words, percent, max_broadcast_keys
    )
    # Collect item ids into one array per window, so a window shared by many items adds only one array per document.
    items = windows.groupBy("passage").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    doc_matches = (
        lookup_join(materialize(hits), items, "passage")
        .unionByName(documents, allowMissingColumns=True)
        .groupBy(*documents.columns)
        .agg(
            flatten(collect_set("item_ids")).alias("item_ids"),
            sort_array(collect_set("span")).alias("spans"),
        )
    )
    covered = flatten(
        transform(
            "spans", lambda span: sequence(span.start, span.start + span.length - 1)
        )
    )
    n_hit = size(array_distinct(covered)).cast("long").alias("n_hit")
    item_ids = sort_array(array_distinct("item_ids")).alias("item_ids")
    return doc_matches.select(*documents.columns, n_hit, item_ids, "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, percent: int = 100
) -> DataFrame:
    """Drop rows that match a benchmark window anywhere in their text, and return the rest unchanged.

    Ids and texts may be null. Duplicate rows are either all kept or all dropped.
    """
    _, hits = _find_occurrences(
        docs, _build_benchmark_windows(benchmark, window_words), window_words, percent
    )
    return join_on_key_set(
        docs,
        hits,
        {"doc_id": docs["doc_id"], "text_hash": xxhash64(docs["text"])},
        "anti",
    )


def _find_occurrences(
    docs: DataFrame,
    windows: DataFrame,
    window_words: int,
    percent: int,
    max_broadcast_keys: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their ``n_words``, and the ``span`` of every match of each distinct window."""
    if window_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a window needs a word, and percent must lie between 1 and 100"
        )
    shingles = materialize(_explode_window_shingles(windows, percent))
    widths = sorted(row.width for row in shingles.select("width").distinct().collect())
    positions = _places(docs, widths or [SHINGLE_WORDS])

    def flag_positions(target_shingles: DataFrame) -> DataFrame:
        return KeySet(
            target_shingles.select("shingle"), max_broadcast_keys
        ).mark_suspects(positions, "marked")

    prefixes = materialize(
        _select_prefix_shingles(
            shingles,
            flag_positions(shingles).filter("marked").groupBy("shingle").count(),
        )
    )

    # Also keep each document's first position, which avoids another scan to count the words of clean documents.
    context_start = greatest(col("place") - window_words + 1, lit(0))
    context = when(
        col("marked"), F.slice("words", context_start + 1, 2 * window_words - 1)
    )
    candidates = materialize(
        flag_positions(prefixes)
        .filter("marked or coalesce(place, 0) = 0")
        .withColumns(
            {
                "n_words": size("words").cast("long"),
                "context_start": context_start,
                "context": context,
            }
        )
        .drop("words")
    )
    documents = candidates.filter("coalesce(place, 0) = 0").select(
        "doc_id", "text_hash", "n_words"
    )
    return documents, _verify(
        salted_join(candidates.filter("marked"), prefixes, "shingle")
    )


def _words() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _shingle_hash(words_col: str, place: str) -> Column:
    """Hash ``width`` words starting at ``place``. Collisions are harmless, as candidates are verified word by word."""
    tokens = [
        when(col("width") > offset, get(words_col, col(place) + offset))
        for offset in range(SHINGLE_WORDS)
    ]
    return xxhash64("width", *tokens).alias("shingle")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``item_id`` and window, with the window as a space-separated ``passage``."""
    items = benchmark.select(col("item_id").cast("string"), _words()).filter(
        "size(words) > 0"
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", explode(passages).alias("passage"))


def _explode_window_shingles(windows: DataFrame, percent: int) -> DataFrame:
    """Return one row per shingle of each distinct window, with the number of shingles ``needed`` for a match."""
    return (
        windows.select("passage")
        .distinct()
        .withColumn("window", split("passage", " "))
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
        .withColumn("shingles", size("window") - col("width") + 1)
        .withColumn("needed", ceil(col("shingles") * percent / 100))
        .withColumn("offset", explode(sequence(lit(0), col("shingles") - 1)))
        .select("*", _shingle_hash("window", "offset"))
    )


def _places(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word position and shingle width. Codegen passes ``words`` by reference, so it is not copied."""
    return (
        select_id_and_text(docs)
        .select("doc_id", xxhash64("text").alias("text_hash"), _words())
        .select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn(
            "width", explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
        )
        .select(
            "doc_id", "text_hash", "words", "place", _shingle_hash("words", "place")
        )
    )


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, taking one more than the number a match is allowed to miss."""
    by_frequency = Window.partitionBy("passage").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = salted_join(shingles, counts, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter("rank <= shingles - needed + 1 and count > 0").drop(
        "rank", "count"
    )


def _verify(pairs: DataFrame) -> DataFrame:
    """Keep candidate pairs whose aligned window lies within the document and matches enough shingles."""
    length = size("window")
    start = col("place") - col("offset")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    aligned = pairs.withColumn(
        "stretch",
        when(in_bounds, F.slice("context", start - col("context_start") + 1, length)),
    )
    matching_shingles = F.filter(
        sequence(lit(1), col("shingles")),
        lambda pos: F.slice("stretch", pos, col("width"))
        == F.slice("window", pos, col("width")),
    )
    span = struct(start.alias("start"), length.alias("length")).alias("span")
    verified = aligned.filter(in_bounds & (size(matching_shingles) >= col("needed")))
    return verified.select("doc_id", "text_hash", "n_words", "passage", span)
