"""Test shared-token search and the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_tuples
from threadmill.operators import similarity
from threadmill.operators.cooccurrence import overlap_matrix
from threadmill.operators.graphs import connected_components, page_rank
from threadmill.operators.similarity import (
    OverlapConfig,
    shared_token_groups,
    shared_token_pairs,
    shared_token_pairs_within,
)
from threadmill.runtime.session import configured

# Each config exercises a different mix of the three matching strategies.
OVERLAP_CONFIGS = {
    "rare": OverlapConfig(3, max_block=1000),
    "combinations": OverlapConfig(3, max_block=0, max_combined_tokens=30),
    "long": OverlapConfig(3, max_block=0, max_combined_tokens=0, tile_size=7),
    "mixed": OverlapConfig(
        3, max_block=6, max_combined_tokens=4, max_paired_tokens=8, tile_size=2
    ),
    "two shared": OverlapConfig(
        2, max_block=6, max_combined_tokens=4, max_paired_tokens=8
    ),
}


def generate_texts(count: int, vocab_size: int) -> list[tuple[int, str | None]]:
    rng = random.Random(count)
    words = [f"w{i}" for i in range(vocab_size)]
    weights = [1 / (i + 3) for i in range(vocab_size)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.choice([1, 3, 4, 6, 9, 25])))
        for _ in range(count)
    ]
    return list(enumerate([*texts, *texts[:5], None, "", " \t"], -3))


def matches(texts, min_shared: int) -> list[tuple]:
    token_sets = [(key, set((text or "").split())) for key, text in texts]
    return [
        (a, b, sorted(x & y))
        for (a, x), (b, y) in combinations(token_sets, 2)
        if len(x & y) >= min_shared
    ]


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize("overlap", OVERLAP_CONFIGS.values(), ids=OVERLAP_CONFIGS)
def test_pairs_match_brute_force(spark, overlap):
    texts = generate_texts(120, 150)
    df = spark.createDataFrame(texts, "id bigint, text string").coalesce(1)
    pairs_df = shared_token_pairs(df, "id", "text", overlap)
    assert collect_tuples(pairs_df) == matches(texts, overlap.min_shared)


def test_pairs_stay_within_small_and_large_scopes(spark):
    texts = generate_texts(150, 40)
    scope_by_id = {
        key: None if key % 50 == 0 else 0 if key % 2 else key % 20 + 1
        for key, _ in texts
    }
    rows = [(key, scope_by_id[key], text) for key, text in texts + texts[:9]]
    rows = spark.createDataFrame(rows, "id bigint, post int, text string").coalesce(1)
    pairs_df = shared_token_pairs_within(
        rows,
        "post",
        "id",
        "text",
        OverlapConfig(3, max_block=20, max_combined_tokens=5),
    )
    expected = [
        pair
        for pair in matches(texts, 3)
        if scope_by_id[pair[0]] == scope_by_id[pair[1]] is not None
    ]
    assert (
        collect_tuples(pairs_df.select("left_id", "right_id", "shared_tokens"))
        == expected
    )


@pytest.mark.parametrize(
    "tile_size, indexed_scopes", [(500, []), (30, [0]), (2, [0, 1])]
)
def test_only_scopes_with_more_pairs_than_a_tile_are_indexed(
    spark, monkeypatch, tile_size, indexed_scopes
):
    texts = generate_texts(110, 40)
    scope_by_id = {key: 0 if key < 70 else 1 if key < 100 else 2 for key, _ in texts}
    rows = [(key, scope_by_id[key], text) for key, text in texts + texts[:9]]
    edge_case_rows = [
        (None, 1, "w0 w1 w2"),
        (500, 1, "x y z"),
        (500, 1, "x y z again"),
        (501, None, "w0 w1 w2"),
    ]
    rows = spark.createDataFrame(
        rows + edge_case_rows, "id bigint, post int, text string"
    ).coalesce(1)
    actual_indexed_scopes = []
    original_pairs_by_index = similarity._pairs_by_index

    def pairs_by_index_spy(texts_df, *args):
        actual_indexed_scopes.extend(
            post for (post,) in collect_tuples(texts_df.select("post").distinct())
        )
        return original_pairs_by_index(texts_df, *args)

    monkeypatch.setattr(similarity, "_pairs_by_index", pairs_by_index_spy)
    pairs_df = shared_token_pairs_within(
        rows, "post", "id", "text", OverlapConfig(3, max_block=20, tile_size=tile_size)
    )
    expected = [
        pair
        for pair in matches(texts, 3)
        if scope_by_id[pair[0]] == scope_by_id[pair[1]]
    ]
    assert (
        collect_tuples(pairs_df.select("left_id", "right_id", "shared_tokens"))
        == expected
    )
    assert actual_indexed_scopes == indexed_scopes


@pytest.mark.parametrize("route", ["combinations", "long", "mixed"])
def test_groups_match_brute_force(spark, route):
    texts = generate_texts(120, 900)
    groups = components(dict(texts), matches(texts, 3))
    df = spark.createDataFrame(texts, "id bigint, text string").coalesce(1)
    expected = [(key, min(group), len(group)) for key, group in sorted(groups.items())]
    assert (
        collect_tuples(shared_token_groups(df, "id", "text", OVERLAP_CONFIGS[route]))
        == expected
    )


def test_groups_large_spam_cluster_without_enumerating_pairs(spark):
    # Synthetic spam. Enumerating its 200 million matching pairs, or the 1.8 billion that share a token, is infeasible here.
    text_expr = "concat_ws(' ', 'FREE', if(id % 3 = 0, 'buy now', concat('x', id)), concat('y', id div 2))"
    groups_df = shared_token_groups(
        spark.range(60_000).selectExpr("id", f"{text_expr} as text"), "id", "text"
    )
    assert collect_tuples(groups_df.groupBy("group_size").count()) == [
        (1, 40_000),
        (20_000, 20_000),
    ]


def test_groups_large_spam_cluster_of_long_varied_texts(spark):
    # Synthetic spam: each text is a different random half of a 60-token template.
    text_expr = "array_join(filter(sequence(1, 60), token -> id = 0 or xxhash64(id, token) > 0), ' ')"
    groups_df = shared_token_groups(
        spark.range(20_000).selectExpr("id", f"{text_expr} as text"), "id", "text"
    )
    assert collect_tuples(groups_df.groupBy("group_id", "group_size").count()) == [
        (0, 20_000, 20_000)
    ]


def test_long_texts_of_common_words_shuffle_few_false_positive_candidates(
    spark, monkeypatch
):
    # Of the 4.5 million pairs, a third share a word and one in 150 shares three.
    text_expr = "array_join(transform(sequence(1, 20), place -> pmod(xxhash64(id, place), 1000)), ' ')"
    candidate_dfs = []
    original_verify = similarity._verify
    monkeypatch.setattr(
        similarity,
        "_verify",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_verify(pairs_df, *args),
    )
    df = spark.range(3_000).selectExpr("id", f"{text_expr} as text")
    pair_count = shared_token_pairs(
        df, "id", "text", OverlapConfig(max_block=20)
    ).count()
    assert 20_000 < pair_count <= candidate_dfs[0].count() < 1.5 * pair_count


def test_connected_components_handles_long_chains_across_partitions(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 600)
    edges = [
        (a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i not in (1, 99)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = dict(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            ).collect()
        )
    groups = components(nodes, edges)
    assert sorted(Counter(labels.values()).values()) == [2, 98, 500]
    assert all(label in groups[node] for node, label in labels.items())


def test_page_rank_with_skewed_source_matches_power_iteration(spark):
    rng = random.Random(2)
    edges = [
        (0 if i % 3 == 0 else rng.randrange(2_000), rng.randrange(3_000))
        for i in range(9_000)
    ]
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degrees[node]
        )
        previous_ranks, ranks = ranks, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
        )
        for source, target in edges:
            ranks[target] += 0.85 * previous_ranks[source] / out_degrees[source]
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        ranks_df = page_rank(
            spark.createDataFrame(edges, "source bigint, target bigint"), iterations=3
        )
    assert dict(ranks_df.collect()) == pytest.approx(ranks, rel=1e-9)


def test_paged_overlap_matrix_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"t{rng.randrange(12)}", rng.randrange(20)) for _ in range(90)] + [
        ("unused", None)
    ]
    users_by_tag = {
        tag: {user for row_tag, user in rows if row_tag == tag} - {None}
        for tag, _ in rows
    }
    expected = sorted(
        (a, b, len(x), len(y), len(x & y))
        for a, x in users_by_tag.items()
        for b, y in users_by_tag.items()
    )
    matrix_df = overlap_matrix(
        spark.createDataFrame(rows, "tag string, user int"), "tag", "user", page_size=3
    )
    assert collect_tuples(matrix_df) == expected
