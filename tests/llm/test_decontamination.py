import re

import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose
from tests.support import assert_matches_sql
from threadmill.llm import decontamination
from threadmill.llm.decontamination import drop_contaminated, find_contamination
from threadmill.llm.queries import benchmark_overlap

BENCHMARK_ITEMS = [
    (2, prose(1, 30)),
    (10, prose(1, 12)),
    (10, prose(1, 12)),
    (3, "Solo"),
    (4, "two, Words"),
    (5, "é 1 2 3 4"),
    (6, "la " * 12),
    (7, "?!"),
    (8, None),
    (None, prose(2, 10)),
]
DOCS = [
    *EDGE_CASE_ROWS,
    (1, f"{prose(1, 10).upper()}, then more"),
    (2, f"only nine: {prose(1, 9)}"),
    (3, f"{prose(905, 20_000)} {prose(1, 30).replace(' ', '_-')}"),
    (4, "solo two words SOLO words two"),
    (5, "É 1 2 3 4 é 1 2 3 4"),
    (6, "la " * 25),
    (7, " ".join(reversed(prose(1, 30).split()))),
    (None, prose(2, 11)),
    *((100 + n, f"{n} {prose(1, 11)}") for n in range(30)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        for window in (
            item[start : start + 10] for start in range(max(len(item) - 9, 1)) if item
        ):
            for start in (
                start for start, word in enumerate(words) if word == window[0]
            ):
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("max_broadcast_keys", [1000, 15])
def test_contamination_matches_brute_force(spark, as_if_large, max_broadcast_keys):
    result_df = find_contamination(
        corpus(spark, DOCS), benchmark(spark), max_broadcast_keys=max_broadcast_keys
    )
    assert sort_rows(result_df.drop("text_hash", "spans").collect()) == sort_rows(
        brute_force_contamination(*row) for row in set(DOCS)
    )


def test_corpus_is_scanned_twice_regardless_of_benchmark_size(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = corpus(spark, DOCS)
    find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark),
        max_broadcast_keys=15,
    ).collect()
    assert rows_read.value == 2 * len(DOCS)


def test_window_shared_by_many_items_is_verified_once(spark, monkeypatch):
    pair_counts = []
    original_verify = decontamination._verify
    shared_text = prose(1, 12)
    monkeypatch.setattr(
        decontamination,
        "_verify",
        lambda df: pair_counts.append(df.count()) or original_verify(df),
    )
    items = benchmark(
        spark, [(n, f"{shared_text} {prose(10 + n, 5)}") for n in range(1_000)]
    )
    docs = corpus(
        spark,
        [
            (n, f"{prose(2_000 + n, 9)} {shared_text} zzz {prose(4_000 + n, 9)}")
            for n in range(1_000)
        ],
    )
    result_df = (
        find_contamination(docs, items).selectExpr("n_hit", "size(item_ids)").distinct()
    )
    assert (
        sort_rows(result_df.collect()) == [(12, 1_000)]
        and 3_000 <= pair_counts[0] < 3_100
    )


def test_lower_containment_threshold_matches_edited_window(spark):
    docs = corpus(
        spark,
        [
            (1, "x a b c d e f g h ? y j"),
            (2, "a b c d y f g h i j"),
            (3, "b c d e f g h i j"),
        ],
    )
    result_df = find_contamination(
        docs, benchmark(spark, [(1, "a b c d e f g h i j")]), percent=75
    )
    assert {row.doc_id: list(map(tuple, row.spans)) for row in result_df.collect()} == {
        1: [(1, 10)],
        2: [],
        3: [],
    }


def test_uncontaminated_rows_are_unchanged(spark):
    docs = corpus(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        row for row in DOCS if not brute_force_contamination(*row)[2]
    )


def test_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(corpus(spark, []), benchmark(spark)).collect() == []
    assert (
        find_contamination(corpus(spark, [(1, "solo")]), benchmark(spark, []))
        .first()
        .n_hit
        == 0
    )


def test_report_matches_sql(spark, data):
    report = benchmark_overlap(spark, str(data / "sf0.001"))
    assert report.filter("contaminated").count()
    assert_matches_sql(report, "benchmark_overlap", data / "sf0.001")
