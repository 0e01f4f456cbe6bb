import random
from itertools import combinations, groupby
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_position, col, lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    replace_words,
    sort_rows,
    prose,
    read_table_rows,
)
from threadmill.llm.clustering import cluster_texts
from threadmill.llm.queries import documents_without_repeats
from threadmill.llm.repeated_passages import remove_repeated_passages
from threadmill.llm.repeated_windows import find_repeated_windows
from threadmill.runtime.workspace import get_workspace_dir

PARAGRAPH, PASSAGE = prose(1, 60), prose(2, 50)
ROWS = {
    1: f"intro é\n{PARAGRAPH}\nAll rights reserved.",
    2: f"other é\n{replace_words(PARAGRAPH, 30).upper()}\nAll rights reserved.",
    3: f"{replace_words(PARAGRAPH, 20, 40)}\nAll rights reserved.",
    4: f"{prose(4, 55)}\nbetween\n{prose(4, 55)}",
    5: f"{prose(5, 70)} {prose(2, 49)} {prose(6, 70)}",
    6: f"{replace_words(PARAGRAPH, 31).upper()}\nanother é\nAll rights reserved.",
    7: f"first {prose(30, 50)} second {prose(30, 50)} third {prose(30, 49)}",
    8: " ".join([prose(31, 10)] * 8),
    **{
        100 + n: f"{prose(100 + n, 30 + n)} {PASSAGE} {prose(200 + n, 40)}"
        for n in range(40)
    },
    200: PASSAGE.replace(" ", "\n"),
}


def chain() -> dict[int, str]:
    """Build paragraphs that each differ from the previous by one word, so only adjacent ones are near-duplicates."""
    words, texts = prose(3, 60).split(), {}
    for doc_id, position in (12, 0), (10, 20), (13, 30), (11, 40):
        words[position] = "changed"
        texts[doc_id] = " ".join(words)
    return texts


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(
        corpus(spark, [*ROWS.items(), *chain().items(), *EDGE_CASE_ROWS])
    ).collect()


@pytest.fixture(scope="module")
def by_id(cleaned):
    return {row.doc_id: row for row in cleaned}


def test_removes_only_near_duplicate_paragraphs(by_id):
    assert by_id[6].text == "another é\nAll rights reserved."
    assert (
        by_id[6].n_words,
        by_id[6].n_removed_words,
        by_id[6].n_removed_paragraphs,
    ) == (65, 60, 1)
    assert by_id[4].text == f"{prose(4, 55)}\nbetween\n"
    assert all(by_id[doc_id].text == ROWS[doc_id] for doc_id in (1, 3, 5))


def test_removes_short_duplicate_line_at_end_of_repeated_passage(by_id):
    assert by_id[2].text == "other é\n"
    assert (
        by_id[2].n_words,
        by_id[2].n_removed_words,
        by_id[2].n_removed_paragraphs,
    ) == (65, 63, 2)


def test_removes_near_duplicate_passage_spanning_short_paragraphs(spark):
    # Synthetic copies with one word replaced, so that no 50-word window matches exactly.
    a = prose(20, 25)
    b = prose(21, 48)
    c = prose(22, 2)
    d = prose(23, 21)
    rows = {
        1: f"{a}\n{b}\n{c}\n{d}\nend",
        2: f"before\n{a}\n\n{replace_words(b, 24)}\n \n{c}\n{d}\nafter",
        3: f"{replace_words(b, 23)}\n{c}",
        4: f"{replace_words(b, 22)}\nend",
        5: f"{a}\nsomething else\n{replace_words(b, 21)}",
    }
    result = sorted(
        remove_repeated_passages(corpus(spark, list(rows.items()))).collect()
    )
    assert [
        (row.text, row.n_removed_words, row.n_removed_paragraphs, row.has_repeats)
        for row in result
    ] == [
        (rows[1], 0, 0, True),
        ("before\nafter", 96, 4, True),
        ("", 50, 2, True),
        (rows[4], 0, 0, False),
        (rows[5], 0, 0, False),
    ]


def brute_force_paragraph_dedup(
    rows: list[tuple], min_words: int
) -> dict[int, list[str]]:
    """Deduplicate paragraphs by all-pairs comparison and return the retained words for each document."""
    paragraphs = [
        (doc_id, line.split())
        for doc_id, text in sorted(rows)
        for line in text.split("\n")
        if line.strip()
    ]
    shingle_sets = [
        {" ".join(words[i : i + 5]).lower() for i in range(max(len(words) - 4, 1))}
        for _, words in paragraphs
    ]
    cluster_ids = list(range(len(paragraphs)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if cluster_ids[a] != cluster_ids[b] and 100 * len(
            shingles_a & shingles_b
        ) >= 75 * len(shingles_a | shingles_b):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    retained_words = {doc_id: [] for doc_id, _ in rows}
    for (doc_id, is_duplicate), indices in groupby(
        range(len(paragraphs)), lambda i: (paragraphs[i][0], cluster_ids[i] < i)
    ):
        words = [word for i in indices for word in paragraphs[i][1]]
        retained_words[doc_id] += (
            words if not is_duplicate or len(words) < min_words else []
        )
    return retained_words


@pytest.mark.parametrize(
    ("max_keys", "max_bytes"), [(10**6, 2**20), (0, 2**20), (0, 64)]
)
def test_paragraph_dedup_matches_brute_force(spark, monkeypatch, max_keys, max_bytes):
    monkeypatch.setattr("threadmill.llm.corpus.MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr("threadmill.llm.corpus.MAX_BROADCAST_BYTES", max_bytes)
    rng = random.Random(0)
    base_paragraphs = [
        prose(seed, size)
        for seed, size in enumerate([1, 3, 5, 9, 20, 38, 39, 40, 50, 75, 120] * 2)
    ]

    def make_paragraph() -> str:
        text = rng.choice(
            [
                *base_paragraphs,
                "",
                " ",
                base_paragraphs[4].upper(),
                prose(rng.getrandbits(32), 30),
            ]
        )
        return replace_words(
            text, *rng.choices(range(len(text.split()) + 3), k=rng.randrange(3))
        )

    rows = [
        (doc_id, "\n".join(make_paragraph() for _ in range(rng.randint(1, 6))))
        for doc_id in range(150)
    ]
    result = remove_repeated_passages(
        corpus(spark, rows), paragraphs_only=True
    ).collect()
    assert {
        row.doc_id: row.text.split() for row in result
    } == brute_force_paragraph_dedup(rows, 50)
    assert (
        sum(row.n_paragraph_words for row in result)
        == sum(row.n_removed_words for row in result)
        > 5_000
    )


def test_removed_word_counts_are_reported_per_method(by_id):
    assert [by_id[doc_id][-2:] for doc_id in (1, 6, 101)] == [(0, 0), (60, 0), (0, 50)]


def test_keeps_only_first_paragraph_of_connected_component(by_id):
    assert [by_id[doc_id].text for doc_id in range(10, 14)] == [chain()[10], "", "", ""]


def test_detects_repeated_passage_regardless_of_line_breaks(by_id):
    assert by_id[100].text == ROWS[100]
    for n in range(1, 40):
        row = by_id[100 + n]
        assert row.n_removed_words == 50
        assert row.text == f"{prose(100 + n, 30 + n)} {prose(200 + n, 40)}"
    assert by_id[200].text == ""


def test_deduplicates_passages_within_document(by_id):
    assert by_id[7].text == f"first {prose(30, 50)} second third {prose(30, 49)}"
    assert by_id[8].text.split() == prose(31, 10).split()


@pytest.mark.parametrize("width", [2, 9, 50])
def test_repeated_windows_match_brute_force(spark, as_if_large, width):
    rng = random.Random(width)
    sources = [
        prose(7, 6 * width).split(),
        list("abcde" * 2 * width),
        ["same"] * 6 * width,
    ]

    def make_text() -> str:
        fragments = [
            rng.choice(sources)[rng.randrange(4 * width) :][: rng.randrange(3 * width)]
            for _ in range(3)
        ]
        return " ".join(
            f"{' '.join(fragment)} {prose(rng.getrandbits(32), rng.randrange(3))}"
            for fragment in fragments
        )

    texts = [make_text() for _ in range(60)]
    rows = sorted((rng.randrange(80), rng.choice(texts)) for _ in range(100))
    doc_ids_by_window, windows = {}, []
    for doc_id, text in rows:
        words, first_offsets = text.split(), {}
        for offset in range(len(words) - width + 1):
            window = tuple(words[offset : offset + width])
            doc_ids = doc_ids_by_window.setdefault(window, set())
            doc_ids.add(doc_id)
            windows.append(
                (
                    doc_id,
                    texts.index(text),
                    offset,
                    doc_ids,
                    first_offsets.setdefault(window, offset) < offset,
                )
            )

    text_index_col = array_position(lit(texts), col("text")) - 1
    result = find_repeated_windows(
        corpus(spark, rows).select("doc_id", text_index_col.alias("text_hash"), "text"),
        width,
    ).collect()
    assert {
        (doc_id, text_index, word_index)
        for doc_id, text_index, span in result
        if span
        for word_index in range(*span)
    } == {
        (doc_id, text_index, word_index)
        for doc_id, text_index, offset, doc_ids, repeats_in_text in windows
        if min(doc_ids) < doc_id or repeats_in_text
        for word_index in range(offset, offset + width)
    }
    assert {row[:2] for row in result} == {
        (doc_id, text_index)
        for doc_id, text_index, _, doc_ids, repeats_in_text in windows
        if len(doc_ids) > 1 or repeats_in_text
    }


def test_has_repeats_also_flags_first_occurrence(by_id):
    assert {doc_id for doc_id, row in by_id.items() if row.has_repeats} == {
        *ROWS,
        *chain(),
    } - {3, 5}


def test_spans_match_removed_text(by_id):
    for doc_id, text in ROWS.items():
        for start, end in reversed(by_id[doc_id].spans):
            text = text[:start] + text[end:]
        assert text == by_id[doc_id].text


def test_preserves_edge_case_rows(cleaned):
    assert sort_rows(
        row[:2] for row in cleaned if row.doc_id not in {**ROWS, **chain()}
    ) == sort_rows(EDGE_CASE_ROWS)


def test_intermediate_hash_files_are_deleted_before_paragraph_clustering(
    spark, monkeypatch
):
    workspace_dir = Path(urlparse(get_workspace_dir(spark)).path)
    existing_files = set(workspace_dir.rglob("part-*.parquet"))
    columns_during_clustering = set()

    def get_stored_columns() -> set[str]:
        return {
            name
            for file in set(workspace_dir.rglob("part-*.parquet")) - existing_files
            for name in pq.read_schema(file).names
        }

    def cluster_texts_spy(*args):
        columns_during_clustering.update(get_stored_columns())
        return cluster_texts(*args)

    monkeypatch.setattr(
        "threadmill.llm.repeated_passages.cluster_texts", cluster_texts_spy
    )
    result = remove_repeated_passages(corpus(spark, [(1, PARAGRAPH), (2, PARAGRAPH)]))
    assert [row.text for row in sorted(result.collect())] == [PARAGRAPH, ""]
    assert "text" in columns_during_clustering and not columns_during_clustering & {
        "shingle",
        "stretch",
    }
    assert not get_stored_columns() & {
        "shingle",
        "stretch",
        "signature",
        "text",
        "line",
        "words",
    }


def test_paragraph_batch_is_shingled_in_one_pass_per_width(spark, monkeypatch):
    lines = [prose(seed, 8) for seed in range(69)]
    docs = corpus(spark, [(n, "\n".join(lines[n : n + 20])) for n in range(50)])
    original_map_in_arrow = type(docs).mapInArrow
    pass_counts = []

    def map_in_arrow_spy(df, func, schema):
        if {"shingle", "signature"} & set(schema.names):
            with mock.patch("numpy.correlate", wraps=np.correlate) as correlate:
                list(func(df.toArrow().combine_chunks().to_batches()))
            pass_counts.append(correlate.call_count)
            assert correlate.call_count <= 2
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    result = sorted(remove_repeated_passages(docs).collect())
    assert [row.text for row in result] == ["\n".join(lines[:20]), *lines[20:]]
    assert pass_counts == [2, 1]


def test_empty_input(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_removes_only_repeated_passages_from_corpus(spark, tables):
    flagged_ids = {
        row.doc_id
        for row in documents_without_repeats(spark, tables).collect()
        if row.n_removed_words
    }

    def find_docs_with_repeats(width: int, include_within_doc: bool) -> set[int]:
        first_seen, doc_ids = {}, set()
        for doc_id, text in sorted(
            (doc["doc_id"], doc["text"]) for doc in read_table_rows(tables, "documents")
        ):
            words = text.encode().lower().split()
            for offset in range(len(words) - width + 1):
                location = doc_id, offset * include_within_doc
                if (
                    first_seen.setdefault(
                        hash(tuple(words[offset : offset + width])), location
                    )
                    != location
                ):
                    doc_ids.add(doc_id)
        return doc_ids

    assert (
        set()
        < find_docs_with_repeats(50, include_within_doc=False)
        <= flagged_ids
        <= find_docs_with_repeats(12, include_within_doc=True)
    )
