"""Cluster similar texts into connected components, without enumerating a bucket's pairs or capping its size.

1. Texts with identical shingle sets are deduplicated, so a million copies cost as much as one.
2. The remaining texts are assigned to one LSH bucket per band. Buckets with identical members are deduplicated.
3. In a hot bucket, all members are first compared with the shortest one (the leader). This merges a large group of
   near-duplicates in linear time, and its members are never compared with each other again.
4. If a bucket is still hot, e.g. for pages built from one template, its shingle frequencies are counted. Members that
   share a rare shingle are compared in a separate small bucket. All others overlap only in common shingles, and
   their common-shingle counts prune most members and pairs without false negatives.
5. The remaining work is split into tiles of bounded size. A task compares a tile's signatures, texts are fetched
   only for the members that pass, and only edges that connect two components are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from threadmill.llm.components import large_star, connected_components
from threadmill.llm.corpus import KeySet, filter_duplicate_key_candidates
from threadmill.llm.minhash import SKETCH_SCHEMA, MinHash
from threadmill.llm.shingles import shingle_set
from threadmill.llm.tasks import (
    HASH_SLICE_BYTES,
    map_groups,
    map_text_arrays,
    map_texts,
)
from threadmill.operators.joins import lookup_join
from threadmill.operators.skew import salted_join
from threadmill.runtime.workspace import materialize, materialize_with_metrics

MEMBERS_PER_TILE = 512

# A bucket is hot above the first threshold. A shingle is rare if its frequency among the members of all hot buckets
# does not exceed the second.
_HOT_BUCKET_THRESHOLD = 128
_RARE_SHINGLE_MAX_FREQ = 32

# A text with more shingles counts as several members of a tile, which bounds a tile's memory as well as its row count.
_SHINGLES_PER_MEMBER = 4096


def cluster_texts(
    texts: DataFrame, minhash: MinHash, tile_members: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Assign each (``id``, ``text``) row to a cluster of similar texts.

    Returns ``id``, ``length`` (word count), ``size`` (shingle set size) and ``component`` (the cluster's minimum id).
    Rows with a null id or no words are never linked. ``tile_members`` affects the query plan, not the result.
    """
    texts = texts.select("id", F.col("text").cast("binary"))
    sketches = materialize(
        map_text_arrays(texts, minhash.sketches, SKETCH_SCHEMA, HASH_SLICE_BYTES)
    )
    is_linkable = F.col("id").isNotNull() & (F.col("size") > 0)
    distinct_sets = materialize(
        sketches.filter(is_linkable)
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            first("size").alias("size"),
            first("signature").alias("signature"),
        )
    )
    labels = _find_components(distinct_sets, texts, minhash, tile_members)
    set_labels = _relabel_components(
        distinct_sets.selectExpr("fingerprint", "id"), labels
    ).drop("id")
    clustered = salted_join(
        sketches.filter(is_linkable).drop("signature"), set_labels, "fingerprint"
    ).drop("fingerprint")
    return clustered.unionByName(
        sketches.filter(~is_linkable).selectExpr(
            "id", "length", "size", "id as component"
        )
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, minhash: MinHash, tile_members: int
) -> DataFrame:
    hot_threshold = min(tile_members, _HOT_BUCKET_THRESHOLD)
    is_hot = F.col("bucket_rows") > hot_threshold
    members, metrics = materialize_with_metrics(
        _find_bucket_collisions(distinct_sets, minhash), crowded=count_if(is_hot)
    )
    member_ids = KeySet(members.select("id"))
    texts, signatures = (
        member_ids.match(df, {"id": df["id"]}, "semi") for df in (texts, distinct_sets)
    )
    texts, members = materialize(texts.distinct()), members.withColumn(
        "loose", lit(False)
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_signatures = tiles.join(signatures, ["id", "size"]).select(
            *tiles.columns, "signature"
        )
        schema = "bucket long, tile long, id long, component long, partners array<long>"
        candidates = map_groups(with_signatures, 2, minhash.screen, schema)
        return map_groups(
            candidates.join(texts, "id").select(*candidates.columns, "text"),
            2,
            minhash.confirm,
            "a long, b long",
        )

    if not metrics["crowded"]:
        return connected_components(
            find_edges(
                _build_tiles(members.withColumn("component", F.col("id")), tile_members)
            )
        )
    leader_edges = materialize(
        find_edges(_build_leader_tiles(members.filter(is_hot), tile_members))
    )
    labels = large_star(
        leader_edges.groupBy("a").agg(F.min("b")).toDF("node", "parent")
    ).toDF("node", "component")
    members = _prune_hot_buckets(
        materialize(_relabel_components(members, labels)), texts, minhash, hot_threshold
    )
    return connected_components(
        find_edges(_build_tiles(members, tile_members)).union(leader_edges)
    )


def _find_bucket_collisions(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of all multi-member buckets. Among buckets with identical members, keep the lowest band."""
    banded = distinct_sets.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    bucketed = banded.select(
        minhash.bucket("signature", "band").alias("bucket"), "band", "id", "size"
    )
    # Nearly all buckets are singletons, so filter them out before aggregating.
    bucketed = materialize(filter_duplicate_key_candidates(bucketed, "bucket"))
    buckets = (
        bucketed.groupBy("bucket")
        .agg(
            count("*").alias("bucket_rows"),
            F.min("id").alias("first"),
            bit_xor(xxhash64("id")).alias("membership"),
            F.min("band").alias("band"),
        )
        .filter("bucket_rows > 1")
        .groupBy("bucket_rows", "first", "membership")
        .agg(min_by("bucket", "band").alias("bucket"), F.min("band").alias("band"))
        .drop("first", "membership")
    )
    return lookup_join(bucketed.drop("band"), buckets, "bucket")


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.withColumnRenamed("node", "id"), "id", "left")
    return labelled.withColumn("component", coalesce("component", "id"))


def _member_load() -> Column:
    return greatest(F.col("size") / _SHINGLES_PER_MEMBER, lit(1.0))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that may still contain an edge, with their total ``load`` and probe-side ``outside_load``.

    Members of the same component need not be compared with each other, nor do ``loose`` members. The largest such
    group is excluded from the probe side: the ``main`` component, or the loose members if ``main`` is null.
    """
    loads = F.sum(_member_load()).alias("load"), F.sum(
        _member_load() * F.col("loose").cast("int")
    ).alias("loose_load")
    totals = (
        members.groupBy("bucket", "component")
        .agg(*loads, bool_and("loose").alias("all_loose"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component")).alias("largest"),
            *(F.sum(name).alias(name) for name in ("load", "loose_load")),
            expr("count(*) > 1 and not bool_and(all_loose) as is_open"),
        )
    )
    return totals.filter("is_open").selectExpr(
        "bucket",
        "if(largest.load >= loose_load, largest.component, null) as main",
        "load",
        "load - greatest(largest.load, loose_load) as outside_load",
    )


def _build_tiles(members: DataFrame, tile_members: int) -> DataFrame:
    """Build tiles that compare each probe-side member with every other member of its bucket."""
    with_loads = salted_join(members, _find_unresolved_buckets(members), "bucket")
    return _assign_grid_tiles(
        with_loads.withColumn(
            "outside", expr("coalesce(component <> main, not loose)")
        ),
        tile_members,
    )


def _build_leader_tiles(hot_members: DataFrame, tile_members: int) -> DataFrame:
    """Build tiles that compare each leader with the members of all buckets it leads.

    The shortest member is chosen as leader because it has the least unique content.
    """
    leaders = hot_members.groupBy("bucket").agg(
        F.min(struct("size", "id"))["id"].alias("leader")
    )
    followers = salted_join(hot_members, leaders, "bucket").selectExpr(
        "leader as bucket", "id", "size"
    )
    followers = materialize(followers.distinct())
    loads = followers.groupBy("bucket").agg(
        F.sum(_member_load()).alias("load"), lit(1).alias("outside_load")
    )
    role_exprs = (
        "cast(null as int) as band",
        "id as component",
        "id = bucket as outside",
    )
    return _assign_grid_tiles(
        salted_join(followers, loads, "bucket").selectExpr("*", *role_exprs),
        tile_members,
    )


def _assign_grid_tiles(members: DataFrame, tile_members: int) -> DataFrame:
    """Partition each bucket into a tile grid: ``outside`` members probe one row, and all are targets in one column."""
    n_rows = ceil(F.col("outside_load") / tile_members)
    n_cols = ceil(F.col("load") / tile_members)
    row = pmod(xxhash64("id"), n_rows)
    col = pmod(xxhash64("id"), n_cols)
    row_tiles = sequence(row * n_cols, (row + 1) * n_cols - 1)
    col_tiles = sequence(col, n_rows * n_cols - 1, n_cols)
    tiled = members.withColumn(
        "tile",
        explode(
            when(F.col("outside"), array_union(row_tiles, col_tiles)).otherwise(
                col_tiles
            )
        ),
    )
    is_probe = F.col("outside") & (floor(F.col("tile") / n_cols) == row)
    is_target = F.col("tile") % n_cols == col
    return tiled.select(
        "bucket",
        "tile",
        "band",
        "id",
        "component",
        "size",
        "outside",
        is_probe.alias("probe"),
        is_target.alias("target"),
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, minhash: MinHash, hot_threshold: int
) -> DataFrame:
    """Prune hot buckets to the members that can match on common shingles alone, and add buckets for rare shingles.

    The number of shingles a text can share bounds the size of any text it matches. A text is ``loose`` if that bound
    is below its own size. Two loose texts never match, as each would have to be shorter than the other.
    """
    hot_buckets, metrics = materialize_with_metrics(
        _find_unresolved_buckets(members).filter(F.col("outside_load") > hot_threshold)
    )
    if not metrics["rows"]:
        return members

    def max_match_size(overlap_col: str) -> Column:
        return expr(
            f"{100 + minhash.percent} * {overlap_col} div {minhash.percent} - size"
        )

    def filter_by_overlap(df: DataFrame, overlap_col: str) -> DataFrame:
        candidates = df.filter(
            100 * F.col(overlap_col) >= minhash.percent * F.col("size")
        )
        return candidates.withColumn(
            "loose", max_match_size(overlap_col) < F.col("size")
        )

    flagged = lookup_join(
        members, hot_buckets.selectExpr("bucket", "true as in_crowd"), "bucket", "left"
    )
    hot_members = flagged.filter("in_crowd")
    overlaps = materialize(
        _count_shingle_overlaps(
            hot_members,
            texts,
            minhash.width,
            min(hot_threshold, _RARE_SHINGLE_MAX_FREQ),
        )
    )
    retained = materialize(
        filter_by_overlap(
            hot_members.join(overlaps.select("id", "size", "common"), ["id", "size"]),
            "common",
        )
    )
    min_sizes = retained.groupBy("bucket").agg(F.min("size").alias("shortest"))
    retained = salted_join(retained, min_sizes, "bucket").filter(
        max_match_size("common") >= F.col("shortest")
    )
    rare_members = filter_by_overlap(overlaps, "shared").withColumns(
        {"bucket": explode("rare"), "band": lit(None).cast("int")}
    )
    parts = flagged.filter("in_crowd is null"), retained, rare_members
    columns = "bucket", "band", "id", "component", "size", "loose"
    return materialize(reduce(DataFrame.union, (df.select(*columns) for df in parts)))


def _count_shingle_overlaps(
    members: DataFrame, texts: DataFrame, width: int, max_rare_freq: int
) -> DataFrame:
    """Count the shingles each member has ``shared`` with other components, and how many of those are ``common``.

    ``rare`` holds a bucket id for each remaining shared shingle. Shingles that occur in the same members get the same id.
    """

    def extract_shingles(batch: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (len(hashes), hashes.view(np.int64))
            for hashes in (shingle_set(text, width) for text in batch)
        )

    member_texts = members.select("id", "component").distinct().join(texts, "id")
    shingle_sets = materialize(
        map_texts(member_texts, extract_shingles, "size long, shingles array<long>")
    )
    occurrences = shingle_sets.select(
        explode("shingles").alias("shingle"), "id", "size", "component"
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("spread"),
        when(count("*") <= max_rare_freq, bit_xor(xxhash64("id"))).alias("holders"),
    )
    agg_exprs = (
        "count(*) as shared",
        "count_if(holders is null) as common",
        "collect_set(holders) as rare",
    )
    shared = lookup_join(
        occurrences, shingle_stats.filter("spread").drop("spread"), "shingle"
    )
    return shared.groupBy("id", "component", "size").agg(*map(expr, agg_exprs))
