"""Cluster exact and near-duplicate documents, and keep one document per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, min_by, struct

from threadmill.llm.clustering import MEMBERS_PER_TILE, cluster_texts
from threadmill.llm.corpus import select_id_and_text, join_on_key_set
from threadmill.llm.minhash import MinHash
from threadmill.runtime.workspace import materialize_with_metrics


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    By default, documents match if their sets of 5-word shingles have a Jaccard similarity of at least 0.75, after
    ASCII lowercasing and splitting on ASCII whitespace. Each connected component is identified by its smallest id,
    and that document is kept. Null or blank texts never match. Neither do rows with a null id, which are kept and
    have a null component. Rows with the same id are treated as one document and share a component.
    Texts are never truncated.
    """
    clustered = cluster_texts(
        select_id_and_text(docs).toDF("id", "text"), minhash or MinHash(), tile_members
    )
    return clustered.selectExpr(
        "id as doc_id",
        "size as n_shingles",
        "component as component_id",
        "id <=> component as kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Remove near-duplicate documents and return the remaining rows unchanged.

    Among rows with the same id, the one whose text sorts first is kept. Ties are broken by the other columns,
    compared as strings.
    """
    groups = group_near_duplicates(docs, minhash).filter("doc_id is not null")
    duplicate_ids, metrics = materialize_with_metrics(
        groups.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("n"))
        .filter("not kept or n > 1"),
        repeated=count_if("kept"),
    )
    join_keys = {"doc_id": docs["doc_id"]}
    unique_docs = join_on_key_set(docs, duplicate_ids, join_keys, "anti")
    if not metrics["repeated"]:
        return unique_docs
    repeated_id_docs = join_on_key_set(
        docs, duplicate_ids.filter("kept"), join_keys, "semi"
    )
    min_row = min_by(struct("*"), struct("text", struct("*").cast("string"))).alias(
        "row"
    )
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(min_row).select("row.*")
    )
