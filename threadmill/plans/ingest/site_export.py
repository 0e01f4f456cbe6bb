"""Atomically publish the three dumps of a site export as tables, enforcing referential integrity.

Every record and malformed line is assigned the first ``status`` that applies:

* ``malformed``;
* ``no_id``;
* ``superseded``, if a later record in the dump has the same id;
* ``orphan``, for an answer without a loaded question or a comment without a loaded post;
* ``loaded``.

A loaded post or comment whose author is not a loaded user is published with a null author id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from threadmill.functions import all_not_null
from threadmill.operators.skew import salted_join
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import publishing
from threadmill.runtime.workspace import materialize
from threadmill.schemas import ANSWER, COMMENTS, POSTS, QUESTION, USERS
from threadmill.sources.dumps import FRAMING, MALFORMED, Dump

STATUSES = _, NO_ID, SUPERSEDED, ORPHAN, LOADED = (
    MALFORMED,
    "no_id",
    "superseded",
    "orphan",
    "loaded",
)

_AUTHOR_COLUMNS = {POSTS.name: "owner_user_id", COMMENTS.name: "user_id"}


def assign_line_statuses(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> Sequence[DataFrame]:
    """Return ``line_no``, ``id``, ``status`` and ``author_id`` for each dump's parsed lines. Only ids are shuffled."""
    users = materialize(_mark_superseded(users))
    posts = _mark_superseded(posts, "post_type_id", "parent_id", "owner_user_id")
    questions = posts.filter(col("post_type_id") == QUESTION)
    posts = materialize(
        _mark_orphans(posts, "parent_id", questions, col("post_type_id") == ANSWER)
    )
    comments = _mark_orphans(
        _mark_superseded(comments, "post_id", "user_id"), "post_id", posts, lit(True)
    )
    status_dfs = (
        users.withColumn("author_id", lit(None).cast("bigint")),
        _resolve_authors(posts, "owner_user_id", users),
        _resolve_authors(materialize(comments), "user_id", users),
    )
    return [
        status_df.select("line_no", "id", "status", "author_id")
        for status_df in status_dfs
    ]


def _mark_superseded(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    lines_df = materialize(
        parsed_df.filter(col("kind") != FRAMING).select(
            "line_no", "kind", "id", *extra_columns
        )
    )
    latest_df = (
        lines_df.filter(all_not_null("id"))
        .groupBy("id")
        .agg(F.max("line_no").alias("last_line_no"))
    )
    status = (
        when(col("kind") == MALFORMED, MALFORMED)
        .when(col("id").isNull(), NO_ID)
        .when(col("line_no") < col("last_line_no"), SUPERSEDED)
        .otherwise(LOADED)
    )
    return salted_join(lines_df, latest_df, "id", "left").select(
        "line_no", "id", *extra_columns, status.alias("status")
    )


def _resolve_foreign_key(
    df: DataFrame, foreign_key: str, target_df: DataFrame
) -> DataFrame:
    """Add ``target_id``: the foreign key value if it references a loaded target row, otherwise null."""
    loaded_df = target_df.filter(col("status") == LOADED).selectExpr(
        f"id as {foreign_key}", "id as target_id"
    )
    return salted_join(df, loaded_df, foreign_key, "left")


def _mark_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, needs_parent: Column
) -> DataFrame:
    is_orphan = (col("status") == LOADED) & needs_parent & col("target_id").isNull()
    status = when(is_orphan, ORPHAN).otherwise(col("status"))
    return (
        _resolve_foreign_key(df, foreign_key, parent_df)
        .withColumn("status", status)
        .drop("target_id")
    )


def _resolve_authors(df: DataFrame, foreign_key: str, users: DataFrame) -> DataFrame:
    author_id = when(col("status") == LOADED, col("target_id"))
    return _resolve_foreign_key(df, foreign_key, users).withColumn(
        "author_id", author_id
    )


def load_site_export(spark: SparkSession, tables: str) -> DataFrame:
    """Return the status that :func:`load_site_export_job` assigns to each line of the user, post and comment dumps."""
    dump_names = ("user_dump", "post_dump", "comment_dump")
    status_dfs = assign_line_statuses(
        *(Dump.from_table(spark, tables, name).parsed for name in dump_names)
    )
    labeled_dfs = (
        status_df.select(lit(name).alias("dump_name"), "*")
        for name, status_df in zip(dump_names, status_dfs)
    )
    return reduce(DataFrame.union, labeled_dfs)


@batch_job
def load_site_export_job(
    spark: SparkSession, users: str, posts: str, comments: str, output: str
) -> Report:
    """Atomically publish three dumps as the ``users``, ``posts`` and ``comments`` tables.

    Rejected lines are written to ``quarantine`` with their file name, line number and status.
    """
    counters = Counters()
    sources = zip((users, posts, comments), (USERS, POSTS, COMMENTS))
    dumps = [
        Dump.from_files(spark, path, entity, counters, numbered=True)
        for path, entity in sources
    ]
    parsed_dfs = [
        materialize(dump.parsed.select(*dump.raw.columns, "kind", *dump.entity.columns))
        for dump in dumps
    ]
    with publishing(spark, output) as staging_path:
        for dump, lines_df, status_df in zip(
            dumps, parsed_dfs, assign_line_statuses(*parsed_dfs)
        ):
            name, status = dump.entity.name, col("status")
            status_df = materialize(
                counters.watch(
                    status_df.drop("id"), {f"{name}_{s}": status == s for s in STATUSES}
                )
            )
            loaded_df = lines_df.join(status_df.filter(status == LOADED), "line_no")
            if name in _AUTHOR_COLUMNS:
                loaded_df = loaded_df.withColumn(
                    _AUTHOR_COLUMNS[name], col("author_id")
                )
            loaded_df.select(*dump.entity.columns).write.parquet(
                f"{staging_path}/{name}"
            )
            rejected_df = lines_df.join(status_df.filter(status != LOADED), "line_no")
            rejected_df.select(*dump.raw.columns, "status").write.parquet(
                f"{staging_path}/quarantine/dump={name}"
            )
    return counters.report()
