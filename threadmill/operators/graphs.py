"""Iterative graph algorithms. Each iteration is saved to shared storage, so executor loss causes no recomputation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by

from threadmill.functions.hashing import seeded_hash
from threadmill.operators.skew import NO_HOT_KEYS, HotKeys, SaltingPlan, salted_join
from threadmill.runtime.sizing import partitions_for
from threadmill.runtime.workspace import (
    cached,
    checkpoint,
    materialize,
    materialize_with_metrics,
)

# Number of Arrow batches that a task merges at a time (one million edges at the default batch size).
_BATCHES_PER_MERGE = 100


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of every ``node`` from ``source`` to ``target`` edges. Duplicate edges add weight.

    The rank of dangling nodes (no outgoing edges) is redistributed uniformly, so the ranks always sum to 1.
    """
    links = materialize(
        edges.groupBy(col("source").alias("node"), "target").agg(
            count("*").alias("weight")
        )
    )
    endpoints = links.selectExpr(
        "inline(array(struct(node, weight), struct(target as node, 0L as weight)))"
    )
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing")),
        idle=expr("count_if(outgoing = 0)"),
    )
    uniform_rank = 1 / max(metrics["rows"], 1)
    ranks = nodes.withColumn("rank", lit(uniform_rank))
    dangling_mass = metrics["idle"] * uniform_rank
    zero_contribs = nodes.selectExpr("node", "outgoing", "0D as received")

    # Salt, partition and sort the links once, so that the join in each iteration only shuffles the ranks.
    salting = SaltingPlan("node", HotKeys.of(links, "node"), NO_HOT_KEYS)
    partitioned_links = salting.left(links).repartition(
        partitions_for(links), *salting.columns
    )
    with cached(
        partitioned_links.sortWithinPartitions(*salting.columns)
    ) as cached_links:
        for _ in range(iterations if metrics["rows"] else 0):
            contribs = salting.join(
                cached_links, salting.right(ranks), "inner"
            ).selectExpr(
                "target as node",
                "0L as outgoing",
                "rank * weight / outgoing as received",
            )
            rank = (1 - damping) * uniform_rank + damping * (
                F.sum("received") + dangling_mass * uniform_rank
            )
            ranks = (
                contribs.union(zero_contribs)
                .groupBy("node")
                .agg(F.max("outgoing").alias("outgoing"), rank.alias("rank"))
            )
            observation = Observation()
            ranks = checkpoint(
                ranks.observe(
                    observation, expr("sum(if(outgoing = 0, rank, 0)) as idle")
                )
            )
            dangling_mass = observation.get["idle"]
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with a representative of its ``component``, given edges between integers ``a`` and ``b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node gets a random priority and
    merges into the reachable node with the lowest one, then the contracted graph is processed again until no
    edges remain. Even a long chain needs only a logarithmic number of iterations. Each task follows all of its
    local edges rather than a single hop, which resolves small and dense components in the first iteration.
    """
    edges, metrics = materialize_with_metrics(_normalize_edges(edges))
    mappings = []
    while metrics["rows"]:
        seed = len(mappings)
        prioritized = edges.select(
            "a",
            "b",
            seeded_hash(seed, "a").alias("lot_a"),
            seeded_hash(seed, "b").alias("lot_b"),
        )
        local_labels = prioritized.mapInArrow(
            _make_min_priority_finder(), "node bigint, component bigint"
        )
        mapping = materialize(
            local_labels.groupBy("node").agg(
                min_by("component", seeded_hash(seed, "component")).alias("component")
            )
        )
        mappings.append(mapping)
        edges, metrics = materialize_with_metrics(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("bigint(least(a, b)) as a", "bigint(greatest(a, b)) as b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = salted_join(df, labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _make_min_priority_finder() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return the task function as a closure, so it is pickled by value and executors need not import this package."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            a, b, priority_a, priority_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Hashing a single 64-bit integer is one-to-one, so indexing the priorities also indexes the nodes.
            _, first_seen, endpoints = np.unique(
                np.concatenate([priority_a, priority_b]),
                return_index=True,
                return_inverse=True,
            )
            nodes = np.concatenate([a, b])[first_seen]
            endpoints = endpoints.reshape(2, -1)
            parents = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(grandparents := parents[parents], parents):
                    parents = grandparents
                endpoints = parents[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch({"node": nodes, "component": nodes[parents]})

    return find_local_components
