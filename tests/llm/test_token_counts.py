import struct
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.support import EDGE_CASE_ROWS, corpus, sort_rows, prose, read_table_rows
from tests.support import get_query_plan
from threadmill.llm.queries import COUNTING_VOCABULARY, document_token_counts
from threadmill.llm.token_counts import PieceCounter, count_tokens
from threadmill.llm.tokenizing import vocabulary_path

EDGE_CASE_DOCS = [
    (1, "  two  spaces" + " " * 40),
    (2, "aaaaaaaaaaa ========= 𝔘 ▁x <s> <0x41>"),
    (3, "日本語のテキスト\n\nßç"),
]


def unigram(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    fallback_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [
            *((token, max(scores.values())) for token in fallback_tokens),
            *scores.items(),
        ],
        0,
        byte_fallback,
    )


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("ab▁é\n", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_unigram_tokenizer(
    scores, text, byte_fallback
):
    (token_count,), (viterbi_token_count,), _ = PieceCounter(
        scores, byte_fallback
    ).count([text])
    assert (
        token_count
        == viterbi_token_count
        == len(unigram(scores, byte_fallback).tokenize(text))
    )


def test_tie_break_prefers_longer_last_piece():
    assert PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0}, True).count(["ab"]) == [
        [1],
        [1],
        [-2.0],
    ]


def test_edge_case_counts_match_both_reference_tokenizers(spark):
    path = vocabulary_path(COUNTING_VOCABULARY)
    rows = [*EDGE_CASE_ROWS, *EDGE_CASE_DOCS]
    model = SentencePieceProcessor(model_file=path)
    viterbi_tokenizer = unigram(
        {model.id_to_piece(i): model.get_score(i) for i in range(259, len(model))},
        byte_fallback=True,
    )
    result = count_tokens(corpus(spark, rows), path).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(
        (i, len(model.encode(text or ""))) for i, text in rows
    )
    assert sort_rows(
        (row.doc_id, row.viterbi_tokens) for row in result if row.doc_id != 2
    ) == sort_rows(
        (i, len(viterbi_tokenizer.tokenize(model.normalize(text or ""))))
        for i, text in rows
        if i != 2
    )


def test_unigram_model_counts_use_piece_scores(spark, tmp_path):
    # The appended protobuf field sets the model type to unigram. SentencePiece sums scores in single precision,
    # so the -1e9 sentinel score of the whitespace pieces is replaced with one in the range of the other scores.
    model_bytes = Path(vocabulary_path(COUNTING_VOCABULARY)).read_bytes()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
        + b"\x12\x02\x18\x01"
    )
    model = SentencePieceProcessor(model_file=str(path))
    rows = [*EDGE_CASE_DOCS, *((n, prose(n, 20)) for n in range(4, 54))]
    result = count_tokens(corpus(spark, rows), str(path)).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        (i, *[len(model.encode(text))] * 2) for i, text in rows
    )


def test_corpus_token_counts_match_sentencepiece(spark, tables):
    model = SentencePieceProcessor(model_file=vocabulary_path(COUNTING_VOCABULARY))
    expected = [
        (doc["doc_id"], len(model.encode(doc["text"])))
        for doc in read_table_rows(tables, "documents")
    ]
    assert sort_rows(
        row[:2] for row in document_token_counts(spark, tables).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark):
    counts_df = count_tokens(
        spark.createDataFrame([], "doc_id long, text string"),
        vocabulary_path(COUNTING_VOCABULARY),
    )
    assert counts_df.collect() == [] and "Exchange" not in get_query_plan(counts_df)
