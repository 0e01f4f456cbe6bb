import re
from collections import Counter

import numpy as np

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose, read_table_rows
from threadmill.llm import quality
from threadmill.llm.isolation_forest import IsolationForest
from threadmill.llm.quality import UNCALIBRATED_THRESHOLD, score_document_quality
from threadmill.llm.queries import document_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")


def brute_force_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_edge_case_rows_and_rule_boundaries(spark):
    half_repeated = f"{prose(1, 15)} {prose(2, 30)} {prose(1, 15)}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 49)),
        (2, prose(1, 50)),
        (3, half_repeated),
        (4, "a a a a\n \n \n<b>\n<b>\n<b> "),
    ]
    scored_df = score_document_quality(
        corpus(spark, rows), labels(spark, [(2, 1), (3, None), (None, 0)])
    )
    assert sort_rows(scored_df.select(BASE_COLUMNS).collect()) == sort_rows(
        brute_force_statistics(*row) for row in rows
    )
    for row in scored_df.collect():
        assert row.threshold == UNCALIBRATED_THRESHOLD
        assert row.kept == (not row.base_failed and row.anomaly_score <= row.threshold)


def test_calibrated_threshold_drops_unlabelled_low_quality_documents(spark):
    # Synthetic texts, deliberately corrupted.
    low_quality_rows = [(n, prose(n, 80).upper().replace(" ", "!! ")) for n in range(8)]
    docs = corpus(
        spark, [*low_quality_rows, *((n, prose(n, 80)) for n in range(8, 200))]
    )
    scored_rows = score_document_quality(
        docs, labels(spark, [(0, 1), *((n, int(n >= 8)) for n in range(0, 200, 2))])
    ).collect()
    dropped_ids = {row.doc_id for row in scored_rows if not row.kept}
    assert set(range(8)) <= dropped_ids and len(dropped_ids) <= 10


def test_empty_input_and_no_passing_rows(spark):
    assert score_document_quality(corpus(spark, []), labels(spark, [])).collect() == []
    assert (
        not score_document_quality(corpus(spark, [(1, "short")]), labels(spark, []))
        .first()
        .kept
    )


def test_outlier_scores_highest_and_identical_points_tie():
    points = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[9, 9, 0]]])
    scores = IsolationForest.fit(points, 100, 128, seed=0).scores(points)
    assert scores.argmax() == 200 and np.median(scores) < 0.5
    assert np.allclose(
        IsolationForest.fit(np.ones((9, 3)), 5, 8, seed=0).scores(points), 0.5
    )


def test_scores_match_recursive_tree_traversal():
    points = np.random.default_rng(1).integers(4, size=(16, 3)).astype(float)
    forest = IsolationForest.fit(points, 20, 16, seed=0)

    def average_path_length(n_samples: int) -> float:
        return (
            2 * sum(1 / n for n in range(1, n_samples))
            - 2 * (n_samples - 1) / n_samples
        )

    def path_length(
        tree: int, node: int, depth: int, samples: np.ndarray, point: np.ndarray
    ) -> float:
        if depth == 4 or len(np.unique(samples, axis=0)) == 1:
            return depth + average_path_length(len(samples))
        feature = forest.features[tree, node]
        split = forest.splits[tree, node]
        is_right = point[feature] > split
        return path_length(
            tree,
            2 * node + 1 + is_right,
            depth + 1,
            samples[(samples[:, feature] > split) == is_right],
            point,
        )

    query_points = np.vstack([points, [[9, -9, 1.5]]])
    mean_lengths = np.array(
        [
            np.mean([path_length(tree, 0, 0, points, point) for tree in range(20)])
            for point in query_points
        ]
    )
    assert np.allclose(
        forest.scores(query_points), 2 ** (-mean_lengths / average_path_length(16))
    )


def test_calibration_selects_middle_of_tied_thresholds(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.25), (2, 0.75)], "doc_id long, anomaly_score double"
    )
    assert (
        quality._calibrate_threshold(scored_df, labels(spark, [(1, 1), (2, 0)])) == 0.5
    )


def test_report_matches_brute_force_and_held_out_labels(spark, tables):
    report = document_quality(spark, tables).select(BASE_COLUMNS).collect()
    assert sort_rows(report) == sort_rows(
        brute_force_statistics(d["doc_id"], d["text"])
        for d in read_table_rows(tables, "documents")
    )
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(tables, "labels")
    }
    train_labels = labels(spark, [item for item in label_by_id.items() if item[0] % 2])
    scored_rows = (
        score_document_quality(
            spark.read.parquet(f"{tables}/documents.parquet"), train_labels
        )
        .filter("not base_failed")
        .collect()
    )
    held_out_rows = [
        row for row in scored_rows if row.doc_id in label_by_id and row.doc_id % 2 == 0
    ]
    assert (
        np.mean([row.kept == label_by_id[row.doc_id] for row in held_out_rows]) > 0.95
    )
