from functools import partial

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, corpus, replace_words, sort_rows, prose
from tests.support import write_parquet
from threadmill.llm.corpus import KeySet
from threadmill.llm.queries import PACKING_VOCABULARY
from threadmill.llm.tokenizing import pack_ids, vocabulary_path
from threadmill.runtime.workspace import materialize_and_clean_up

# The password is a dummy test value.
PIPELINE_DOCS = [
    (1, prose(1, 100)),
    (2, replace_words(prose(1, 100), 50)),
    (3, "12 + 3 = 15"),
    (4, f"{prose(4, 60)} {prose(40, 12)}"),
    (5, f"{prose(5, 60)} password=made-up-1"),
]


@pytest.fixture
def folder(tmp_path) -> str:
    write_parquet(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [dict(item_id=1, text=prose(40, 30))],
    )
    return str(tmp_path)


@pytest.mark.parametrize("max_broadcast_keys", [1_000_000, 0])
def test_each_stage_processes_previous_stage_output(
    spark, folder, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr("threadmill.llm.corpus.MAX_BROADCAST_KEYS", max_broadcast_keys)
    docs = corpus(
        spark,
        [
            (doc_id, text, None if doc_id == 5 else "xx")
            for doc_id, text in PIPELINE_DOCS + EDGE_CASE_ROWS
        ],
    )
    docs = docs.selectExpr("*", "bigint(length(text)) as n_chars")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, folder))
        stage_outputs.append(docs.collect())

    identified = [
        row
        for row in PIPELINE_DOCS + EDGE_CASE_ROWS
        if any(map(str.isalpha, row[1] or ""))
    ]
    deduplicated = set(identified) - {PIPELINE_DOCS[1]}
    decontaminated = deduplicated - {PIPELINE_DOCS[3]}
    redacted = decontaminated - {PIPELINE_DOCS[4]} | {(5, f"{prose(5, 60)} [REDACTED]")}
    for rows, expected in zip(
        stage_outputs, [identified, deduplicated, decontaminated, redacted]
    ):
        assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
        assert all(row.n_chars == len(row.text) for row in rows)

    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_VOCABULARY))
    chunks = sorted(stage_outputs[-1], key=lambda chunk: chunk.start)
    assert {chunk.doc_id for chunk in chunks} == {doc_id for doc_id, _ in redacted}
    for doc_id, text in redacted:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert b"".join(
            chunk.ids for chunk in chunks if chunk.doc_id == doc_id
        ) == pack_ids(token_ids)


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "secret_scan", "packing"]
)
def test_downstream_stages_preserve_null_and_empty_rows(spark, folder, name):
    docs = corpus(spark, [(1, None), (2, ""), (None, None)]).selectExpr(
        "*", "bigint(null) as n_chars"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert sort_rows(result.select("doc_id").collect()) == [(1,), (2,), (None,)]


def test_corpus_without_language_labels_raises_instead_of_dropping_all_rows(
    spark, folder
):
    for docs in corpus(spark, PIPELINE_DOCS), corpus(spark, PIPELINE_DOCS).drop("lang"):
        with pytest.raises(ValueError, match="no language can be learned"):
            corpus_pipeline.identify_language(spark, docs, folder)
    assert corpus_pipeline.identify_language(
        spark, corpus(spark, [(1, None), (2, "3")]), folder
    ).isEmpty()


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_rows_excluded_by_prefilter_are_not_shuffled(
    spark, as_if_large, monkeypatch, how
):
    docs = corpus(
        spark, [(None, "text"), *((n, "text") for n in range(5_000))]
    ).withColumn("_suspect", lit(1))
    keys = KeySet(
        spark.range(-1, 100).selectExpr("int(nullif(id, -1)) as key"),
        max_broadcast_keys=0,
    )
    left_df_by_join_type = {}
    original_join = type(docs).join
    monkeypatch.setattr(
        type(docs),
        "join",
        lambda left, *args: original_join(
            left_df_by_join_type.setdefault(args[-1], left), *args
        ),
    )
    result = keys.match(docs, {"key": docs["doc_id"]}, how)
    expected = {None, *range(100)} if how == "semi" else set(range(100, 5_000))
    assert result.columns == docs.columns and sort_rows(
        result.select("doc_id").collect()
    ) == sort_rows(zip(expected))
    assert left_df_by_join_type[how].count() < 250


def test_empty_corpus_returns_no_rows(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, folder).select("sequence_id", "ids").collect() == []
    )
