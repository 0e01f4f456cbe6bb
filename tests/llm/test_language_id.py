import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose, read_table_rows
from threadmill.llm.gru import PADDING_ID, WINDOW_BYTES, ByteTagger, encode_windows
from threadmill.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
    filter_by_language_score,
)
from threadmill.llm.queries import document_languages


@pytest.fixture(scope="module")
def tagger():
    return ByteTagger(
        *(
            weights.astype(np.float64)
            for weights in ByteTagger.random(3, 4, np.random.default_rng(0))
        )
    )


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit on synthetic languages, two of which differ only in letter order and need a sequence model to distinguish."""
    rows = [(1, "abc" * 99, "up"), (2, "cba" * 99, "down"), (3, prose(3, 99), "prose")]
    rows += [(4, "zzz", None), (5, None, "unused")]
    return fit_language_identifier(corpus(spark, rows), max_samples=300, steps=60)


def test_backpropagation_matches_finite_differences(tagger):
    symbols = encode_windows([b"abcab", b"ca", b"bbca"])
    labels = np.array([0, 1, 2])

    def compute_loss() -> float:
        label_probs = tagger.label(tagger.sweep(0, symbols), tagger.sweep(1, symbols))[
            :, labels, np.arange(3)
        ]
        return -np.log(label_probs[symbols != PADDING_ID]).mean()

    for weights, gradients in zip(tagger, tagger.gradient(symbols, labels)):
        assert gradients.any()
        for index in zip(*gradients.nonzero()):
            loss_before = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_pooling_matches_bytewise_reference_gru(tagger):
    def compute_hidden_states(direction: int, text: bytes) -> list[np.ndarray]:
        states = [np.zeros(4)]
        for byte in text:
            input_proj = np.split(tagger.inputs[direction][:, byte], 3)
            hidden_proj = np.split(tagger.recurrent[direction] @ states[-1], 3)
            update, reset = (
                np.clip(input_proj[gate] + hidden_proj[gate], 0, 1) for gate in (0, 1)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    text = "grüße, 😀 et cætera".encode()
    state_pairs = zip(
        compute_hidden_states(0, text), compute_hidden_states(1, text[::-1])[::-1]
    )
    exp_logits = np.exp(
        [
            tagger.outputs[0] @ fwd + tagger.outputs[1] @ bwd + tagger.bias[:, 0]
            for fwd, bwd in state_pairs
        ]
    )
    assert tagger.pool([text.upper(), b"x" * 99])[0] == pytest.approx(
        (exp_logits / exp_logits.sum(axis=1)[:, None]).mean(axis=0)
    )


def test_ties_are_broken_alphabetically(tagger):
    uniform_tagger = tagger._replace(outputs=0 * tagger.outputs, bias=0 * tagger.bias)
    assert list(
        LanguageIdentifier(("de", "en", "fr"), uniform_tagger).predict([b"text"])
    ) == [("de", pytest.approx(1 / 3))]


def test_pooling_weights_bytes_equally_and_ignores_padding(tagger):
    head, tail = b"a" * WINDOW_BYTES, b"other bytes"
    batch_probs = tagger.pool([head, tail, head + tail, b""])
    single_probs = tagger.pool([tail])
    assert batch_probs[1] == pytest.approx(single_probs[0])
    assert batch_probs[2] == pytest.approx(
        np.average(batch_probs[:2], axis=0, weights=[len(head), len(tail)])
    )
    assert not batch_probs[3].any()


def test_learns_letter_order_and_scores_full_text(spark, identifier):
    assert identifier.languages == ("down", "prose", "up")
    rows = [(1, "BCA" * 20), (2, "acb" * 20), (3, "abc" * 3000 + "cba" * 7000)]
    predictions = sorted(identify_languages(corpus(spark, rows), identifier).collect())
    assert [row.lang_pred for row in predictions] == ["up", "down", "down"]
    assert 0.5 < predictions[2].score < 0.75 < predictions[1].score


def test_edge_case_rows(spark, identifier):
    docs = corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")])
    rows_with_letters = [row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()]
    predictions = identify_languages(docs, identifier).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sort_rows(
        row[:1] for row in predictions if row.lang_pred != "und"
    ) == sort_rows(row[:1] for row in rows_with_letters)
    filtered_df = filter_by_language_score(docs, identifier, min_score=0)
    assert filtered_df.columns == docs.columns and sort_rows(
        row[:2] for row in filtered_df.collect()
    ) == sort_rows(rows_with_letters)


def test_drops_evenly_mixed_language_document(spark, identifier):
    docs = corpus(spark, [(1, "abc" * 200), (2, "abc" * 200 + "cba" * 200)])
    assert [
        row.doc_id
        for row in filter_by_language_score(docs, identifier, min_score=0.7).collect()
    ] == [1]


def test_untrained_identifier_predicts_undetermined(spark):
    untrained = fit_language_identifier(corpus(spark, []))
    assert identify_languages(corpus(spark, []), untrained).collect() == []
    assert sort_rows(
        identify_languages(corpus(spark, [(1, "words")]), untrained).collect()
    ) == [(1, "und", 0.0)]


def test_held_out_accuracy(spark, tables):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(tables, "documents")
    }
    rows = document_languages(spark, tables).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
