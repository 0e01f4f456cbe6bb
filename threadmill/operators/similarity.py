"""Exact set-similarity join: find texts that share several distinct tokens, without an all-pairs comparison.

Common tokens are never dropped. Instead, each pair is found by the cheapest of three blocking strategies,
following the size-aware overlap join of Deng, Tao and Li (2018):

* Texts that share a **rare** token are paired within that token's small block.
* All other pairs share only common tokens. Texts with **few** common tokens are indexed by every
  combination of ``min_shared`` of them, so any two texts in the same block are a match.
* Texts with **many** common tokens would produce too many combinations. They are indexed by token pairs
  (the longest by single tokens), and each posting carries the text's more frequent tokens. Candidate
  pairs are checked in the task that generates them, and only matches are shuffled downstream.

As a result, the few tokens that occur in a large fraction of all texts never produce a candidate pair on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    isnotnull,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from threadmill.functions import collection_literal, prevent_inlining, all_not_null
from threadmill.functions.text import tokens
from threadmill.operators.aggregates import count_by, explode_items
from threadmill.operators.graphs import connected_components
from threadmill.operators.joins import lookup_join, prefix_columns
from threadmill.operators.nesting import collect_sorted_list
from threadmill.operators.skew import salted_join
from threadmill.runtime.sizing import get_shuffle_partitions
from threadmill.runtime.workspace import materialize, materialize_with_metrics

_SIDE_PREFIXES = ("left_", "right_")


@dataclass(frozen=True)
class OverlapConfig:
    """Match threshold and tuning parameters for the overlap join. Only ``min_shared`` affects the result."""

    min_shared: int = 3
    max_block: int = 48
    max_combined_tokens: int = 12
    max_paired_tokens: int = 64
    tile_size: int = 500

    def __post_init__(self) -> None:
        if self.min_shared < 1:
            raise ValueError("texts must share at least one token")


def shared_token_pairs(
    rows: DataFrame, key: str, text: str, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each pair of matching rows once, with the smaller key on the left. Keys must be unique integers.

    All columns except the text are returned as ``left_*`` and ``right_*``, along with the sorted ``shared_tokens``.
    """
    return _pairs_by_index(_tokenize(rows, key, text), overlap)


def shared_token_pairs_within(
    rows: DataFrame,
    scope: str,
    key: str,
    text: str,
    overlap: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Like :func:`shared_token_pairs`, but only among rows with the same non-null ``scope``. Duplicates count once.

    Scopes with no more pairs than a block or a tile skip the inverted index: their texts are shuffled once and
    compared directly, whereas the index shuffles every token, every candidate pair, and a text's tokens with each pair.
    """
    rows = rows.filter(all_not_null(scope, text))
    large_scopes = count_by(rows, [scope], "_size").filter(
        col("_size") > overlap.max_block
    )
    rows_with_size = lookup_join(rows, large_scopes, scope, "left")

    needs_index = zeroifnull("_size") > isqrt(2 * overlap.tile_size**2)
    texts_to_index = _tokenize(
        rows_with_size.filter(needs_index).select(*rows.columns).distinct(), key, text
    )

    def tokenize_row(row: Column) -> Column:
        return row.withField("_tokens", array_distinct(tokens(row[text]))).dropFields(
            text
        )

    small_scopes = rows_with_size.filter(~needs_index).groupBy(
        scope, isnotnull("_size").alias("crowded")
    )
    blocks = small_scopes.agg(
        transform(
            collect_sorted_list(struct(*rows.columns), key, distinct=True), tokenize_row
        ).alias("members")
    )
    fields = [*rows.drop(text).columns, "_tokens"]
    # As in the indexed path, rows in a scope larger than max_block pair only if their keys are non-null and differ.
    pairs = _explode_block_pairs(blocks, "crowded").filter(
        ~col("crowded") | (col("a")[key] < col("b")[key])
    )
    direct_pairs = pairs.selectExpr(
        *(
            f"{member}.`{name}` as `{prefix}{name}`"
            for member, prefix in zip("ab", _SIDE_PREFIXES)
            for name in fields
        )
    )
    return _pairs_by_index(texts_to_index, overlap, scope).unionByName(
        _filter_matching_pairs(direct_pairs, overlap)
    )


def shared_token_groups(
    rows: DataFrame, key: str, text: str, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Cluster transitively matching rows, returning each key's ``group_id`` (the smallest key) and ``group_size``.

    When all texts in a block are known to match, each is linked to a single hub, so a million duplicates
    produce a million edges instead of half a trillion.
    """
    texts = _tokenize(rows.select(key, text), key, text)
    index = _InvertedIndex.of(texts, overlap)
    edges = [_verify_candidates(_pairs_in_small_blocks(index.rare), texts, overlap)]
    if index.longest:
        representatives = materialize(
            index.common.groupBy("terms").agg(F.min("_doc").alias("_doc"))
        )
        term_set_postings = index.common.select(
            array_join("terms", " ").alias("block"), "_doc"
        )
        edges.append(
            _add_block_hubs(
                term_set_postings.union(
                    _block_by_token_combinations(representatives, overlap)
                )
            ).select("hub", "_doc")
        )
        if index.longest > overlap.max_combined_tokens:
            edges.append(
                _build_long_text_edges(representatives, index.longest, texts, overlap)
            )

    components = connected_components(reduce(DataFrame.union, edges)).toDF(
        key, "component"
    )
    members = (
        texts.select(key)
        .join(components, key, "left")
        .withColumn("component", coalesce("component", key))
    )
    groups = members.groupBy("component").agg(
        F.min(key).alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, "component").drop("component")


def _tokenize(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Replace the text with its distinct ``_tokens``, copy the key to ``_doc``, and materialize the result."""
    return materialize(
        rows.withColumns(
            {"_doc": col(key), "_tokens": array_distinct(tokens(text))}
        ).drop(text)
    )


@dataclass(frozen=True)
class _InvertedIndex:
    """Postings for rare tokens, plus each text's common ``terms`` in ascending order of frequency.

    ``common`` only includes texts with at least ``min_shared`` common tokens.
    """

    rare: DataFrame
    common: DataFrame
    longest: int

    @classmethod
    def of(
        cls, texts: DataFrame, overlap: OverlapConfig, *scopes: str
    ) -> _InvertedIndex:
        eligible_texts = texts.filter(F.size("_tokens") >= overlap.min_shared)
        postings = explode_items(
            eligible_texts, col("_tokens"), "_token", "_doc", *scopes
        )
        postings = postings.select(
            concat_ws("\t", *scopes, "_token").alias("block"), "_doc"
        )
        frequencies = count_by(postings, ["block"], "frequency").filter("frequency > 1")
        postings = materialize(salted_join(postings, frequencies, "block"))

        is_rare = col("frequency") <= overlap.max_block
        common_terms = (
            postings.filter(~is_rare)
            .groupBy("_doc")
            .agg(collect_sorted_list("block", "frequency").alias("terms"))
        )
        common_terms, metrics = materialize_with_metrics(
            common_terms.filter(F.size("terms") >= overlap.min_shared),
            longest=F.max(F.size("terms")),
        )
        return cls(postings.filter(is_rare), common_terms, metrics["longest"] or 0)


def _pairs_by_index(
    texts: DataFrame, overlap: OverlapConfig, *scopes: str
) -> DataFrame:
    index = _InvertedIndex.of(texts, overlap, *scopes)
    candidates = [_pairs_in_small_blocks(index.rare)]
    if index.longest:
        blocks = _block_by_token_combinations(index.common, overlap).toDF(
            "block", "member"
        )
        candidates.append(_tiled_block_join(blocks, blocks, overlap).filter("a < b"))
        candidates += _match_long_texts(
            index.common.withColumn("leader", col("_doc")), index.longest, overlap
        )
    return _verify(reduce(DataFrame.union, candidates), texts, overlap)


def _pairs_in_small_blocks(postings: DataFrame, member_col: str = "_doc") -> DataFrame:
    return _explode_block_pairs(
        postings.groupBy("block").agg(collect_list(member_col).alias("members"))
    )


def _explode_block_pairs(blocks: DataFrame, *carried: str) -> DataFrame:
    """Generate every pair where ``a`` precedes ``b`` in a block's ``members``. Blocks must be bounded in size."""
    exploded = blocks.selectExpr(
        *carried, "members", "posexplode_outer(members) as (place, b)"
    ).filter("place > 0")
    pairs = exploded.selectExpr("*", "explode(sequence(0, place - 1)) as earlier")
    return pairs.selectExpr(*carried, "members[earlier] as a", "b")


def _block_by_token_combinations(
    common_terms: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """For texts with few common tokens, emit one ``block`` key per combination of ``min_shared`` of those tokens."""
    combos_by_size = [
        list(combinations(range(size), overlap.min_shared))
        for size in range(overlap.max_combined_tokens + 1)
    ]
    combos_array = collection_literal(combos_by_size, "array<array<array<int>>>")
    terms_sql = ", ".join(f"terms[choice[{i}]]" for i in range(overlap.min_shared))
    return common_terms.select(
        "_doc", "terms", explode(get(combos_array, F.size("terms"))).alias("choice")
    ).selectExpr(f"concat_ws(' ', {terms_sql}) as block", "_doc")


def _add_block_hubs(postings: DataFrame) -> DataFrame:
    """Add the smallest document ID in each block as its ``hub``."""
    return salted_join(
        postings, postings.groupBy("block").agg(F.min("_doc").alias("hub")), "block"
    )


def _build_long_text_edges(
    common_terms: DataFrame, longest: int, texts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Build enough edges to connect every long text to its matches.

    Each text is first compared with the hub of each of its tokens, and the smallest matching hub becomes its leader.
    Texts with the same leader are already connected and are not compared. Near-duplicates all share one leader.
    """
    postings = common_terms.select(explode("terms").alias("block"), "_doc")
    hub_edges = materialize(
        _verify_candidates(
            _add_block_hubs(postings).selectExpr("hub as a", "_doc as b"),
            texts,
            overlap,
        )
    )
    leaders = hub_edges.groupBy(col("b").alias("_doc")).agg(F.min("a").alias("leader"))
    docs_with_leader = materialize(
        common_terms.join(leaders, "_doc", "left").withColumn(
            "leader", coalesce("leader", "_doc")
        )
    )
    return hub_edges.union(
        _verify_candidates(
            reduce(
                DataFrame.union, _match_long_texts(docs_with_leader, longest, overlap)
            ),
            texts,
            overlap,
        )
    )


def _match_long_texts(
    docs_with_leader: DataFrame, longest: int, overlap: OverlapConfig
) -> Iterator[DataFrame]:
    """Yield pairs (``a``, ``b``) that have different leaders, share enough common tokens, and include a long text."""
    hashed_docs = docs_with_leader.repartition(
        get_shuffle_partitions(docs_with_leader.sparkSession), "_doc"
    ).withColumn(
        "terms", prevent_inlining(transform("terms", lambda term: xxhash64(term)))
    )
    num_terms = F.size("terms")
    if min(longest, overlap.max_paired_tokens) > overlap.max_combined_tokens:
        pair_indexed_docs = hashed_docs.filter(num_terms <= overlap.max_paired_tokens)
        yield _matches(
            pair_indexed_docs,
            num_terms > overlap.max_combined_tokens,
            min(2, overlap.min_shared),
            overlap,
        )
    if longest > overlap.max_paired_tokens:
        yield _matches(hashed_docs, num_terms > overlap.max_paired_tokens, 1, overlap)


def _matches(
    docs_with_leader: DataFrame,
    is_long: Column,
    terms_per_block: int,
    overlap: OverlapConfig,
) -> DataFrame:
    """Block texts on combinations of ``terms_per_block`` terms, then compare their suffixes (``rest``) per block.

    Two matching texts always share a block whose suffixes have exactly ``min_shared - terms_per_block`` terms
    in common. Only such a block emits the pair.
    """
    suffix_overlap = overlap.min_shared - terms_per_block
    expanded = docs_with_leader.selectExpr("*", "0L as block", "0 as place")
    for min_suffix_size in range(overlap.min_shared - 1, suffix_overlap - 1, -1):
        expanded = expanded.withColumn(
            "place",
            expr(f"explode(sequence(place + 1, size(terms) - {min_suffix_size}))"),
        )
        expanded = expanded.withColumn(
            "block", expr("xxhash64(block, terms[place - 1])")
        )
    suffix = expr("slice(terms, place + 1, size(terms)) as rest")
    postings = expanded.select(
        "block",
        "leader",
        struct("_doc", "leader", is_long.alias("long"), suffix).alias("member"),
    )

    block_stats = postings.groupBy("block").agg(
        count("*").alias("size"), F.min("leader").alias("hub")
    )
    large_blocks, metrics = materialize_with_metrics(
        block_stats.filter(col("size") > overlap.max_block).drop("size")
    )
    if metrics["rows"]:
        postings_with_hub = lookup_join(postings, large_blocks, "block", "left")
        large_block_postings = postings_with_hub.filter("hub is not null")
        non_hub_postings = large_block_postings.filter("leader <> hub")
        hub_postings = large_block_postings.filter("leader = hub")
        pairs = (
            _pairs_in_small_blocks(postings_with_hub.filter("hub is null"), "member")
            .union(
                _tiled_block_join(
                    non_hub_postings.filter("member.long"),
                    large_block_postings,
                    overlap,
                )
            )
            .union(
                _tiled_block_join(
                    non_hub_postings.filter("not member.long"),
                    hub_postings.filter("member.long"),
                    overlap,
                )
            )
        )
    else:
        pairs = _pairs_in_small_blocks(postings, "member")
    candidates = pairs.filter("(a.long or b.long) and a.leader <> b.leader")
    return candidates.filter(
        f"size(array_intersect(a.rest, b.rest)) = {suffix_overlap}"
    ).selectExpr("a._doc as a", "b._doc as b")


def _tiled_block_join(
    first: DataFrame, second: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Join both inputs on ``block`` and return their members as ``a`` and ``b``.

    The cost of a block is quadratic in its size, so each block is split into a grid of tiles with
    about ``tile_size`` texts per side, and the tiles are distributed across all tasks.
    """
    both_sides = first.selectExpr("block", "member as a", "null as b").union(
        second.selectExpr("block", "null", "member")
    )
    grid_sizes = both_sides.groupBy("block").agg(
        ceil(count("a") / overlap.tile_size).alias("height"),
        ceil(count("b") / overlap.tile_size).alias("width"),
    )
    return (
        salted_join(both_sides, grid_sizes.filter("height > 0 and width > 0"), "block")
        .selectExpr(
            "*", "explode(sequence(0L, if(a is null, height, width) - 1)) as step"
        )
        .withColumn("y", expr("if(a is null, step, pmod(xxhash64(a), height))"))
        .withColumn("x", expr("if(b is null, step, pmod(xxhash64(b), width))"))
        .repartition(get_shuffle_partitions(first.sparkSession), "block", "y", "x")
        .groupBy("block", "y", "x")
        .agg(collect_list("a").alias("a"), collect_list("b").alias("b"))
        .selectExpr("explode(a) as a", "b")
        .selectExpr("a", "explode(b) as b")
    )


def _verify(
    candidates: DataFrame, texts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Deduplicate candidate pairs and keep those that share enough tokens.

    Pairs are small but expensive to process, so the partition count is set explicitly rather than by data size.
    Both joins are between plain shuffles, so adaptive query execution can split the skewed partitions that arise
    when one text appears in very many pairs.
    """
    pairs = candidates.filter("a <> b").selectExpr(
        "least(a, b) as left__doc", "greatest(a, b) as right__doc"
    )
    pairs = pairs.repartition(
        get_shuffle_partitions(texts.sparkSession), *pairs.columns
    ).distinct()
    for prefix in _SIDE_PREFIXES:
        pairs = pairs.join(prefix_columns(texts, prefix), f"{prefix}_doc").drop(
            f"{prefix}_doc"
        )
    return _filter_matching_pairs(pairs, overlap)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the candidate pairs that match, with the smaller document ID as ``a``."""
    keyed_texts = texts.selectExpr("_doc", "_doc as key", "_tokens")
    return _verify(candidates, keyed_texts, overlap).selectExpr(
        "left_key as a", "right_key as b"
    )


def _filter_matching_pairs(pairs: DataFrame, overlap: OverlapConfig) -> DataFrame:
    shared_tokens = prevent_inlining(array_intersect("left__tokens", "right__tokens"))
    matches = pairs.withColumn("shared_tokens", shared_tokens).filter(
        F.size("shared_tokens") >= overlap.min_shared
    )
    return matches.drop("left__tokens", "right__tokens").withColumn(
        "shared_tokens", sort_array("shared_tokens")
    )
