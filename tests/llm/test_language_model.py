import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, read_table_rows
from threadmill.llm import language_model
from threadmill.llm.language_model import (
    END_TOKEN,
    Lexicon,
    fit_language_model,
    score_documents,
)
from threadmill.llm.log_bilinear import LogBilinear
from threadmill.llm.queries import document_likelihoods


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def assert_unigram_metrics(
    scored_rows: list, rows: list[tuple], training_rows: list[tuple]
) -> None:
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score)
        )
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    ]
    assert sort_rows(actual) == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.fixture
def network():
    model = LogBilinear.random(np.arange(1, 6) / 15, 3, seed=0)
    return LogBilinear(
        model.frequencies, np.random.default_rng(0).normal(size=model.weights.shape)
    )


def test_probabilities_sum_to_one_for_every_context(network):
    log_probs = network.log_probabilities(
        np.indices((5, 5, 5)).reshape(3, -1), network.log_normalizers()
    )
    assert np.exp(log_probs).reshape(25, 5).sum(axis=1) == pytest.approx(1)


def test_contrastive_gradient_matches_finite_differences(network):
    ngrams = np.array([[0, 1, 1], [1, 1, 4], [2, 3, 2]])
    noise = np.array([4, 2, 4])

    def compute_loss() -> float:
        contexts, targets, position_weights, biases = network.parts(network.weights)
        logits = (
            (
                contexts[ngrams[0]] * position_weights[0]
                + contexts[ngrams[1]] * position_weights[1]
            )
            @ targets.T
            + biases
            - math.log(3)
        )
        return (
            np.logaddexp(0, -logits[range(3), ngrams[2]]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    for index, gradient in enumerate(network.gradient(ngrams, noise[None])):
        loss_before = compute_loss()
        network.weights[index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient, abs=1e-4
        )


@pytest.mark.parametrize("max_sent_words", [0, 1000])
def test_edge_case_rows_with_broadcast_or_joined_counts(
    spark, as_if_large, max_sent_words
):
    rows = [*EDGE_CASE_ROWS, (1, "never seen LOWEST")]
    model = fit_language_model(
        corpus(spark, EDGE_CASE_ROWS),
        own_symbols=8,
        classes=8,
        max_sent_words=max_sent_words,
    )
    assert_unigram_metrics(
        score_documents(corpus(spark, rows), model).collect(), rows, EDGE_CASE_ROWS
    )
    symbol_counts = Counter(range(len(model.lexicon.own_words), len(model.shares)))
    for word, count in model.counts.collect():
        has_own_symbol = word in model.lexicon.own_words
        symbol_counts[
            (
                model.lexicon.own_words.index(word)
                if has_own_symbol
                else model.lexicon.class_of(word)
            )
        ] += (count + 1)
    assert dict(enumerate(model.shares)) == symbol_counts


def test_learns_word_order(spark):
    training_df = corpus(
        spark, [(n, "one two three four " * 50) for n in range(300)], partitions=2
    )
    model = fit_language_model(training_df, own_symbols=8, classes=2)
    scored_df = score_documents(
        corpus(spark, [(1, "one two three four " * 9), (2, "four three two one " * 9)]),
        model,
    )
    original_order, reversed_order = sorted(scored_df.collect())
    assert original_order.base_score == pytest.approx(reversed_order.base_score)
    assert (
        original_order.score > original_order.base_score / 3
        and reversed_order.score < reversed_order.base_score
    )


def test_learns_order_of_less_frequent_words_with_shared_prefix(spark):
    frequent_words = " ".join(f"word{n}" for n in range(2000))
    phrase = ["worda", "wordb", "wordc", "wordd"]
    training_df = corpus(
        spark,
        list(enumerate([frequent_words] * 201 + [" ".join(phrase * 10)] * 20)),
        partitions=1,
    )
    docs = corpus(spark, [(1, " ".join(phrase * 9)), (2, " ".join(phrase[::-1] * 9))])
    original_order, reversed_order = sorted(
        score_documents(docs, fit_language_model(training_df)).collect()
    )
    assert original_order.base_score == pytest.approx(reversed_order.base_score)
    assert original_order.score > reversed_order.score + 10


def make_zipf_rows(count: int) -> list[tuple]:
    samples = np.random.default_rng(0).zipf(1.5, (count, 150))
    return [
        (doc_id, " ".join(f"w{rank} x{rank % 7}" for rank in ranks))
        for doc_id, ranks in enumerate(samples)
    ]


def test_scores_are_independent_of_partitioning_and_broadcast_limit(spark):
    rows = [*make_zipf_rows(150), *EDGE_CASE_ROWS]

    def fit_and_score(partitions: int, max_sent_words: int) -> list[tuple]:
        docs = corpus(spark, rows[:: (-1) ** partitions], partitions)
        model = fit_language_model(
            docs, 100, 8, max_sent_words=max_sent_words, lane_tokens=16_000
        )
        assert len(model.lexicon.own_words) == 100
        return sort_rows(
            score_documents(corpus(spark, rows), model)
            .select("doc_id", "score")
            .collect()
        )

    expected = [
        (doc_id, pytest.approx(score, rel=1e-6))
        for doc_id, score in fit_and_score(1, 250_000)
    ]
    assert fit_and_score(4, 10) == expected and fit_and_score(32, 250_000) == expected


def test_training_batches_contain_every_ngram_once(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a b c " * 1_500)]
    lexicon = Lexicon({b"a": 3, b"b": 2}, own_symbols=3, classes=5)
    chunks = language_model._chunk_texts(
        corpus(spark, rows).select("doc_id", "text"), lexicon, 0
    ).toArrow()
    ngrams = np.hstack(
        list(language_model._iter_ngram_batches(chunks.to_batches(), 5_000))
    )
    symbols = [
        [0, 0, *lexicon.read(pa.array([text], pa.string()))[1]] for _, text in rows
    ]
    assert Counter(zip(*ngrams)) == Counter(
        ngram for text in symbols for ngram in zip(text, text[1:], text[2:])
    )
    assert [len(stage) for stage in language_model._plan_training_stages(30)] == [
        1,
        4,
        16,
        9,
    ]


def test_score_matches_per_token_reference_softmax(spark):
    rows = make_zipf_rows(20)
    text = f"W1 x1 unseen w9 {'y' * 99} x2 w1"
    model = fit_language_model(corpus(spark, rows), own_symbols=6, classes=3)
    contexts, targets, position_weights, biases = model.network.parts(
        model.network.weights.astype(float)
    )
    counts = Counter(
        token for _, training_text in rows for token in tokens(training_text)
    )
    own_words = model.lexicon.own_words

    def to_symbol(word: bytes) -> int:
        return (
            own_words.index(word)
            if word in own_words
            else len(own_words) + zlib.crc32(word[:3]) % 3
        )

    expected, history = 0.0, [0, 0]
    for word in tokens(text):
        unnormalized = model.network.frequencies * np.exp(
            targets @ (contexts[history[-2:]] * position_weights).sum(axis=0) + biases
        )
        class_total = 1 + sum(
            count + 1
            for other, count in counts.items()
            if to_symbol(other) == to_symbol(word)
        )
        expected += math.log10(
            unnormalized[to_symbol(word)]
            / unnormalized.sum()
            * (word in own_words or (counts[word] + 1) / class_total)
        )
        history.append(to_symbol(word))
    assert score_documents(
        corpus(spark, [(1, text)]), model
    ).first().score == pytest.approx(expected, rel=1e-5)


def test_empty_training_set_and_empty_input(spark):
    model = fit_language_model(corpus(spark, []), own_symbols=8, classes=8)
    assert score_documents(corpus(spark, []), model).collect() == []
    assert_unigram_metrics(
        score_documents(corpus(spark, [(1, "a b")]), model).collect(), [(1, "a b")], []
    )


def test_beats_unigram_baseline_on_held_out_documents(spark, tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(tables, "documents")
    ]
    scored_rows = document_likelihoods(spark, tables).collect()
    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    assert held_out_ids == {
        doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    assert_unigram_metrics(
        scored_rows, rows, [row for row in rows if row[0] not in held_out_ids]
    )
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )
