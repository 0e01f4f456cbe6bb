"""Find comments that share at least three tokens, a sign of copied text or spam campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2

from threadmill.functions import all_not_null
from threadmill.operators.joins import prefix_columns
from threadmill.operators.ranking import last_per_key
from threadmill.operators.similarity import (
    OverlapConfig,
    shared_token_groups,
    shared_token_pairs,
    shared_token_pairs_within,
)
from threadmill.operators.skew import NO_HOT_KEYS, HotKeys, salted_join
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.workspace import materialize
from threadmill.schemas import COMMENTS
from threadmill.sources.dumps import Dump
from threadmill.sources.sinks import write_tsv
from threadmill.sources.tables import read_table


def find_similar_line_pairs(
    comments: Dump, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every ordered pair of records with different ids and similar text, including both raw lines.

    Records are deduplicated by id and text for the search, then joined back so each duplicate gets its own pairs.
    """
    records_df = comments.records.filter(all_not_null("id", "text"))
    version_hash = sha2(concat_ws(" ", "id", "text"), 256).alias("version")
    records_df = materialize(
        records_df.select("line_no", "line", "id", "text", version_hash)
    )
    deduplicated_df = records_df.groupBy("version", "id", "text").agg(
        F.min("line_no").alias("first_line")
    )
    pairs_df = shared_token_pairs(deduplicated_df, "first_line", "text", config).filter(
        "left_id <> right_id"
    )

    hot_keys = HotKeys.of(records_df, "version")
    for prefix in ("left_", "right_"):
        lines_df = prefix_columns(
            records_df.select("version", "line_no", "line"), prefix
        )
        pairs_df = salted_join(
            pairs_df, lines_df, f"{prefix}version", "inner", NO_HOT_KEYS, hot_keys
        )

    def build_pair_sql(first: str, second: str) -> str:
        return (
            f"struct({first}_line_no as left_line_no, {second}_line_no as right_line_no, "
            f"{first}_id as left_id, {second}_id as right_id, shared_tokens, "
            f"{first}_line as left_line, {second}_line as right_line)"
        )

    return pairs_df.selectExpr(
        f"inline(array({build_pair_sql('left', 'right')}, {build_pair_sql('right', 'left')}))"
    )


def similar_comment_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairs of flagged comments that share at least three tokens, each pair in both orders."""
    return find_similar_line_pairs(Dump.from_table(spark, tables, "flagged_dump"))


@batch_job
def similar_comment_pairs_job(
    spark: SparkSession, comments: str, output: str, min_shared: int = 3
) -> Report:
    """Write the comma-separated shared tokens and both lines for every pair of similar comments in a dump."""
    counters = Counters()
    pairs_df = find_similar_line_pairs(
        Dump.from_files(spark, comments, COMMENTS, counters), OverlapConfig(min_shared)
    )
    write_tsv(
        pairs_df.select(
            array_join("shared_tokens", ",").alias("shared"), "left_line", "right_line"
        ),
        output,
    )
    return counters.report()


def group_into_campaigns(
    comments: Dump, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each comment's campaign ``group_id`` and ``group_size``, based on the text of its last record."""
    records_df = comments.records.select("id", "line_no", "text").filter(
        all_not_null("id")
    )
    groups_df = shared_token_groups(
        last_per_key(records_df, ["id"], "line_no"), "id", "text", config
    )
    return groups_df.withColumnRenamed("id", "comment_id")


def similar_comment_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group flagged comments into campaigns, the connected components of the similarity graph."""
    return group_into_campaigns(Dump.from_table(spark, tables, "flagged_dump"))


@batch_job
def similar_comment_groups_job(
    spark: SparkSession, comments: str, output: str, min_shared: int = 3
) -> Report:
    """Write comment id, campaign id and campaign size as TSV for a comment dump."""
    counters = Counters()
    dump = Dump.from_files(spark, comments, COMMENTS, counters, numbered=True)
    write_tsv(group_into_campaigns(dump, OverlapConfig(min_shared)), output)
    return counters.report()


def similar_comments_within_post(spark: SparkSession, tables: str) -> DataFrame:
    """Return all pairs of site comments that are on the same post and share at least three tokens."""
    comments_df = read_table(spark, tables, "site_comments").select(
        "id", "post_id", "text"
    )
    pairs_df = shared_token_pairs_within(comments_df, "post_id", "id", "text")
    return pairs_df.selectExpr(
        "left_id", "right_id", "left_post_id as post_id", "shared_tokens"
    )
