"""Filter documents by quality, using two heuristic rules followed by an isolation forest.

The texts are scanned once. The forest is unsupervised; labels are only used to calibrate the anomaly score
threshold above which a document is dropped.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, count_if, expr, lit

from threadmill.functions.hashing import seeded_uniform
from threadmill.llm.corpus import select_id_and_text
from threadmill.llm.isolation_forest import IsolationForest
from threadmill.llm.shingles import ngram_hashes, hash_words
from threadmill.llm.tasks import map_texts
from threadmill.runtime.workspace import materialize, materialize_with_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
UNCALIBRATED_THRESHOLD = 0.6

# Byte values counted by each statistic. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_punctuation": set(string.punctuation.encode()),
    "n_digits": set(string.digits.encode()),
}
_BYTE_CLASSES = np.array(
    [[byte in members for byte in range(256)] for members in _COUNTED_BYTES.values()],
    np.int64,
)
_STATISTIC_COLUMNS = [
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_BYTES,
]

# Isolation forest features as (numerator, denominator), all independent of text length. Duplicate lines are
# captured by the repeated-word ratio; a per-line ratio would flag many good texts with few lines as outliers.
_RATIO_FEATURES = [
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_punctuation + n_digits", "n_words"),
    ("n_repeat_words", "n_words"),
]
_SCORE_STEPS = 1000


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text statistics and ``base_failed`` for each input row.

    Words are split on ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once. A document
    fails if it has fewer than 50 words or more than half are repeated. A null text is treated as empty, so it fails.
    """
    schema = ", ".join(f"{name} long" for name in _STATISTIC_COLUMNS)
    counts_df = map_texts(
        select_id_and_text(docs), lambda texts: map(_count, texts), schema
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def score_document_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    sample_size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the output of :func:`compute_rule_statistics` with ``anomaly_score``, ``threshold`` and ``kept`` added.

    The forest is fitted on at most ``num_trees * sample_size`` documents that pass the rules. Small samples prevent
    common kinds of junk from being scored as inliers. ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for
    bad). The threshold minimizes misclassifications over all labelled documents that pass the rules. Ties resolve
    to the median candidate, or the upper median for an even count. A document is kept if it passes the rules and
    its score does not exceed the threshold.

    Labels with a null are ignored, and the lowest label wins if an id has several. The threshold falls back to
    ``UNCALIBRATED_THRESHOLD`` unless both good and bad documents are labelled. Rows with a null id, duplicate rows
    and texts of any length are scored normally.
    """
    stats_df, metrics = materialize_with_metrics(
        compute_rule_statistics(docs), passing=count_if(~col("base_failed"))
    )
    features_df = stats_df.filter("not base_failed").select(
        seeded_uniform(seed, "doc_id", *_STATISTIC_COLUMNS).alias("lot"),
        _feature_vector().alias("features"),
    )
    # Prefilter before the limit; otherwise every task would return a full-size sample.
    candidates_df = features_df.filter(
        col("lot") * metrics["passing"] < 2 * num_trees * sample_size
    ).distinct()
    sample_df = candidates_df.orderBy("lot").limit(num_trees * sample_size)
    feature_matrix = np.array([row.features for row in sample_df.collect()]).reshape(
        -1, len(_RATIO_FEATURES)
    )
    forest = IsolationForest.fit(feature_matrix, num_trees, sample_size, seed)

    @arrow_udf("double")
    def anomaly_score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(
                features.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES))
            )
        )

    scored_df = materialize(
        stats_df.withColumn("anomaly_score", anomaly_score(_feature_vector()))
    )
    threshold = _calibrate_threshold(scored_df.filter("not base_failed"), labels)
    is_kept = ~col("base_failed") & (col("anomaly_score") <= threshold)
    return scored_df.withColumns({"threshold": lit(threshold), "kept": is_kept})


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, trigram_ids, trigram_counts = np.unique(
        ngram_hashes(hash_words(words), 3), return_inverse=True, return_counts=True
    )
    is_repeated = trigram_counts[trigram_ids] > 1
    n_repeat_words = (
        np.count_nonzero(np.convolve(is_repeated, [True] * 3))
        if is_repeated.any()
        else 0
    )
    byte_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        n_repeat_words,
        *byte_counts.tolist(),
    )


def _feature_vector() -> Column:
    return array(
        *(
            expr(f"({numerator}) / greatest({denominator}, 1)")
            for numerator, denominator in _RATIO_FEATURES
        )
    )


def _calibrate_threshold(scored_df: DataFrame, labels: DataFrame) -> float:
    """Return the median of the thresholds with the fewest errors, using a histogram of all labelled scores."""
    doc_labels_df = (
        labels.filter("quality is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    score_bin = ceil(col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, bin_index, count in (
        scored_df.join(doc_labels_df, "doc_id")
        .groupBy("good", score_bin)
        .count()
        .collect()
    ):
        histogram[int(is_good), bin_index] = count
    if not histogram.any(axis=1).all():
        return UNCALIBRATED_THRESHOLD
    bad_kept, good_kept = histogram.cumsum(axis=1)
    errors = bad_kept + good_kept[-1] - good_kept
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
