"""Join users with their comments, using one of four strategies depending on input size.

* a **shuffle** join for two large inputs;
* a **Bloom** join, which pre-filters the comments when only a few users are needed;
* a **lookup** join, which avoids shuffling the comments if the user table is small;
* a **presorted** join, which shuffles once up front so that later joins need no shuffle.

Each strategy accepts raw dumps, returning pairs of raw lines, or loaded tables, returning all columns with
the prefixes ``u_`` and ``c_``. A dump joined with a table contributes the typed columns of its parsed records.
Files that are already **keyed** are joined on those keys, without parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmill.functions.xml import strict_cast_sql
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.joins import (
    LOOKUP_TYPES,
    equi_join,
    normalize_join_type,
    lookup_join,
    prefix_columns,
)
from threadmill.operators.ranking import last_per_key
from threadmill.operators.skew import HotKeys
from threadmill.plans import batch_job
from threadmill.plans.filtering.lines import key_lines_by_attribute_job
from threadmill.runtime.counters import Counters, Report
from threadmill.runtime.files import exists
from threadmill.runtime.sizing import sample_for_skew
from threadmill.runtime.workspace import materialize, new_scratch_path
from threadmill.schemas import COMMENTS, INTEGER, USERS, Entity
from threadmill.sources.discovery import Source, discover_source
from threadmill.sources.dumps import Dump
from threadmill.sources.lines import list_files, read_keyed_lines
from threadmill.sources.presorted import (
    PRESORTED_JOIN_TYPES,
    join_presorted,
    read_presorted_origin,
    save_presorted,
)
from threadmill.sources.sinks import write_pairs, write_table
from threadmill.sources.tables import read_table, table_path

JOIN_KEY = "user_id"
REPUTATION_THRESHOLD = 1500

LINE_PAIR_COLUMNS = (
    JOIN_KEY,
    "user_line_no",
    "comment_line_no",
    "user_line",
    "comment_line",
)
ROW_PAIR_COLUMNS = (
    *(f"u_{name}" for name in USERS.columns),
    *(f"c_{name}" for name in COMMENTS.columns),
)


@dataclass(frozen=True)
class JoinSide:
    """Users or comments keyed by ``user_id``, with a sample for hot key detection if the input is large."""

    rows: DataFrame
    sample: DataFrame | None

    @classmethod
    def of_dump(cls, dump: Dump) -> JoinSide:
        sampled_dump = dump.sampled()
        side = cls(dump.records, sampled_dump and sampled_dump.records)
        if dump.entity is USERS:
            return side.select(
                f"id as {JOIN_KEY}",
                "line_no as user_line_no",
                "line as user_line",
                "reputation",
            )
        return side.select(
            JOIN_KEY, "line_no as comment_line_no", "line as comment_line"
        )

    @classmethod
    def of_table(cls, df: DataFrame, entity: Entity) -> JoinSide:
        return cls(df, None if entity is USERS else sample_for_skew(df))._as_columns(
            entity
        )

    @classmethod
    def of_records(cls, dump: Dump) -> JoinSide:
        """Build a join side from a dump's parsed records, as if it had been loaded into a table."""
        sampled_dump = dump.sampled()
        side = cls(dump.records, sampled_dump and sampled_dump.records)
        return side.select("line_no", *dump.entity.columns)._as_columns(dump.entity)

    @classmethod
    def of_keyed_lines(
        cls, lines: DataFrame, entity: Entity, counters: Counters
    ) -> JoinSide:
        """Build a join side from keyed lines. Non-integer keys never match and count as ``<entity>_without_key``."""
        line_col = "user_line" if entity is USERS else "comment_line"
        side = cls(lines, sample_for_skew(lines)).select(
            f"{strict_cast_sql('key_text', INTEGER)} as {JOIN_KEY}",
            f"line as {line_col}",
        )
        conditions = {
            f"{entity.name}_read": col(JOIN_KEY).isNotNull(),
            f"{entity.name}_without_key": col(JOIN_KEY).isNull(),
        }
        return cls(counters.watch(side.rows, conditions), side.sample)

    def _as_columns(self, entity: Entity) -> JoinSide:
        if entity is not USERS:
            return self.apply(lambda df: prefix_columns(df, "c_")).select(
                "*", f"c_user_id as {JOIN_KEY}"
            )
        users = self.apply(
            lambda df: prefix_columns(df, "u_").withColumnRenamed(
                "u_line_no", "user_line_no"
            )
        )
        return users.select("*", f"u_id as {JOIN_KEY}", "u_reputation as reputation")

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> JoinSide:
        return JoinSide(
            transform(self.rows),
            None if self.sample is None else transform(self.sample),
        )

    def select(self, *columns: str) -> JoinSide:
        return self.apply(lambda df: df.selectExpr(*columns))

    def hot_keys(self) -> HotKeys:
        return HotKeys.in_sample(self.sample, JOIN_KEY)


def _read_dump_sides(spark: SparkSession, tables: str) -> tuple[JoinSide, JoinSide]:
    users, comments = (
        Dump.from_table(spark, tables, name) for name in ("user_dump", "comment_dump")
    )
    return JoinSide.of_dump(users), JoinSide.of_dump(comments)


def _read_table_sides(spark: SparkSession, tables: str) -> tuple[JoinSide, JoinSide]:
    users, comments = (
        read_table(spark, tables, name) for name in ("site_users", "site_comments")
    )
    return JoinSide.of_table(users, USERS), JoinSide.of_table(comments, COMMENTS)


def _read_input_sides(
    spark: SparkSession,
    users: str,
    comments: str,
    counters: Counters,
    number_users: bool = False,
) -> tuple[JoinSide, JoinSide]:
    """Read all records of both inputs, as raw lines if both are dumps and as typed rows otherwise."""
    user_source = discover_source(spark, users, USERS)
    comment_source = discover_source(spark, comments, COMMENTS)

    def read_side(source: Source, entity: Entity, numbered: bool) -> JoinSide:
        if not source.has_lines:
            return JoinSide.of_table(
                source.as_entity(source.complete_table, entity), entity
            )
        dump = Dump.from_files(spark, source.path, entity, counters, numbered)
        return (
            JoinSide.of_dump(dump)
            if user_source.has_lines and comment_source.has_lines
            else JoinSide.of_records(dump)
        )

    return read_side(user_source, USERS, number_users), read_side(
        comment_source, COMMENTS, False
    )


def _write(
    joined_df: DataFrame,
    output: str,
    counters: Counters,
    lines: Sequence[str] = ("user_line", "comment_line"),
) -> Report:
    """Write raw lines as pairs, leaving a missing side empty, or write typed rows as a table."""
    if "user_line" in joined_df.columns:
        write_pairs(counters.watch_all(joined_df).select(*lines), output)
    else:
        write_table(counters.watch_all(joined_df).selectExpr(*ROW_PAIR_COLUMNS), output)
    return counters.report()


def shuffle_join(users: JoinSide, comments: JoinSide, how: str) -> DataFrame:
    return equi_join(
        users.rows, comments.rows, JOIN_KEY, how, users.hot_keys(), comments.hot_keys()
    )


def join_users_comments_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join the dumps, pairing each user line with each of that user's comment lines."""
    return shuffle_join(*_read_dump_sides(spark, tables), "inner").selectExpr(
        *LINE_PAIR_COLUMNS
    )


def join_users_comments_full(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join the user and comment dumps, keeping unmatched lines from both."""
    return shuffle_join(*_read_dump_sides(spark, tables), "full").selectExpr(
        *LINE_PAIR_COLUMNS
    )


def join_users_comments_left(spark: SparkSession, tables: str) -> DataFrame:
    """Return every user with their comments, including users who never commented."""
    return shuffle_join(*_read_table_sides(spark, tables), "left").selectExpr(
        *ROW_PAIR_COLUMNS
    )


def join_users_comments_right(spark: SparkSession, tables: str) -> DataFrame:
    """Return every comment that has a user id with its author, including comments with no matching user."""
    return shuffle_join(*_read_table_sides(spark, tables), "right").selectExpr(
        *ROW_PAIR_COLUMNS
    )


def join_users_comments_anti(spark: SparkSession, tables: str) -> DataFrame:
    """Return users who never commented and comments with no matching user."""
    return shuffle_join(*_read_table_sides(spark, tables), "anti").selectExpr(
        *ROW_PAIR_COLUMNS
    )


@batch_job
def join_users_comments_job(
    spark: SparkSession, users: str, comments: str, output: str, how: str
) -> Report:
    """Join users and comments of any size: inner, leftouter, rightouter, fullouter or anti."""
    how = normalize_join_type(how)
    counters = Counters()
    return _write(
        shuffle_join(*_read_input_sides(spark, users, comments, counters), how),
        output,
        counters,
    )


def join_keyed_lines(
    spark: SparkSession, users: str, comments: str, how: str, counters: Counters
) -> DataFrame:
    """Join two directories of text files whose lines start with a user id and a tab."""
    user_side = JoinSide.of_keyed_lines(read_keyed_lines(spark, users), USERS, counters)
    comment_side = JoinSide.of_keyed_lines(
        read_keyed_lines(spark, comments), COMMENTS, counters
    )
    return shuffle_join(user_side, comment_side, how)


def join_keyed_files(spark: SparkSession, tables: str, how: str = "inner") -> DataFrame:
    """Write the user and comment dumps as keyed files, then read those files back and join them."""
    how = normalize_join_type(how, PRESORTED_JOIN_TYPES)
    keyed_dir = new_scratch_path(spark, "keyed-lines")
    for dump_name, key_attribute in (("user_dump", "Id"), ("comment_dump", "UserId")):
        key_lines_by_attribute_job(
            spark,
            table_path(tables, dump_name),
            f"{keyed_dir}/{dump_name}",
            key_attribute,
        )
    return join_keyed_lines(
        spark, f"{keyed_dir}/user_dump", f"{keyed_dir}/comment_dump", how, Counters()
    )


@batch_job
def join_keyed_files_job(
    spark: SparkSession, users: str, comments: str, output: str, how: str
) -> Report:
    """Inner or outer join the user and comment files written by key-lines-by-attribute."""
    how = normalize_join_type(how, PRESORTED_JOIN_TYPES)
    counters = Counters()
    return _write(
        join_keyed_lines(spark, users, comments, how, counters), output, counters
    )


def bloom_join(
    users: JoinSide,
    comments: JoinSide,
    how: str,
    filter_path: str,
    above: int = REPUTATION_THRESHOLD,
) -> DataFrame:
    """Join users whose reputation exceeds ``above`` with the comments that pass a Bloom filter of their ids.

    The filter is loaded from ``filter_path``, or built and saved there if missing. Rejected comments are never
    shuffled. False positives match no user, so they appear only in right, full and anti joins. A saved
    filter that is missing one of the users raises ``ValueError``, since it would drop their comments.
    """
    spark = users.rows.sparkSession
    reputable_users = users.apply(lambda df: df.filter(col("reputation") > above))
    reputable_users = JoinSide(
        materialize(reputable_users.rows), reputable_users.sample
    )
    if exists(spark, filter_path):
        bloom_filter = BloomFilter.load(spark, filter_path)
        if (
            rejected_user := bloom_filter.mark(
                reputable_users.rows.select(JOIN_KEY).dropna(), JOIN_KEY
            )
            .filter("not accepted")
            .first()
        ):
            raise ValueError(
                f"the filter in {filter_path} rejects user {rejected_user[JOIN_KEY]}; it was trained on other users"
            )
    else:
        bloom_filter = BloomFilter.train(reputable_users.rows, JOIN_KEY).save(
            filter_path
        )
    if how in ("inner", "left") and not bloom_filter.fits_broadcast:
        # Skip pre-filtering: a filter this large needs a shuffle, and these join types drop the same comments anyway.
        return shuffle_join(reputable_users, comments, how)
    return shuffle_join(
        reputable_users,
        comments.apply(lambda df: bloom_filter.screen(df, JOIN_KEY)),
        how,
    )


def bloom_join_reputable_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join the dumps' reputable users with their comments. The result is exact."""
    joined_df = bloom_join(
        *_read_dump_sides(spark, tables),
        "inner",
        new_scratch_path(spark, "user-filter"),
    )
    return joined_df.selectExpr(*LINE_PAIR_COLUMNS, "reputation")


def bloom_join_reputable_left(spark: SparkSession, tables: str) -> DataFrame:
    """Return every reputable user with their comments, including users with none. The result is exact."""
    return bloom_join(
        *_read_table_sides(spark, tables),
        "left",
        new_scratch_path(spark, "user-filter"),
    ).selectExpr(*ROW_PAIR_COLUMNS)


def bloom_join_reputable_full(spark: SparkSession, tables: str) -> DataFrame:
    """Return reputable users with their comments, plus the filter's false positives with null user columns."""
    return bloom_join(
        *_read_table_sides(spark, tables),
        "full",
        new_scratch_path(spark, "user-filter"),
    ).selectExpr(*ROW_PAIR_COLUMNS)


def bloom_join_reputable_right(spark: SparkSession, tables: str) -> DataFrame:
    """Return every comment line that passes the filter, with its author's line if the author is reputable."""
    joined_df = bloom_join(
        *_read_dump_sides(spark, tables),
        "right",
        new_scratch_path(spark, "user-filter"),
    )
    return joined_df.selectExpr(*LINE_PAIR_COLUMNS, "reputation")


def bloom_join_reputable_anti(spark: SparkSession, tables: str) -> DataFrame:
    """Return reputable users who never commented and comments that are Bloom filter false positives."""
    return bloom_join(
        *_read_table_sides(spark, tables),
        "anti",
        new_scratch_path(spark, "user-filter"),
    ).selectExpr(*ROW_PAIR_COLUMNS)


@batch_job
def bloom_join_reputable_job(
    spark: SparkSession,
    users: str,
    comments: str,
    output: str,
    how: str,
    saved_filter: str,
    above: int = REPUTATION_THRESHOLD,
) -> Report:
    """Join reputable users with comments pre-filtered by a Bloom filter, building the filter if it is missing."""
    how = normalize_join_type(how)
    counters = Counters()
    return _write(
        bloom_join(
            *_read_input_sides(spark, users, comments, counters),
            how,
            saved_filter,
            above,
        ),
        output,
        counters,
    )


def look_up_authors(users: JoinSide, comments: JoinSide, how: str) -> DataFrame:
    """Join each comment to at most one author, deduplicating users by keeping their last record."""
    authors_df = (
        last_per_key(users.rows, [JOIN_KEY], "user_line_no")
        if "user_line_no" in users.rows.columns
        else users.rows
    )
    return lookup_join(comments.rows, authors_df, JOIN_KEY, how, comments.hot_keys)


def lookup_comment_authors_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Return every comment that has a matching user, with that user's profile."""
    return look_up_authors(*_read_table_sides(spark, tables), "inner").selectExpr(
        *ROW_PAIR_COLUMNS
    )


def lookup_comment_authors_left(spark: SparkSession, tables: str) -> DataFrame:
    """Return every comment line in the dump, with its author's line if there is one."""
    joined_df = look_up_authors(*_read_dump_sides(spark, tables), "left")
    return joined_df.select(
        "comment_line_no", "comment_line", JOIN_KEY, "user_line_no", "user_line"
    )


@batch_job
def lookup_comment_authors_job(
    spark: SparkSession, comments: str, users: str, output: str, how: str
) -> Report:
    """Join each comment to its author from a lookup table: inner or leftouter."""
    how = normalize_join_type(how, LOOKUP_TYPES)
    counters = Counters()
    joined_df = look_up_authors(
        *_read_input_sides(spark, users, comments, counters, number_users=True), how
    )
    return _write(joined_df, output, counters, lines=("comment_line", "user_line"))


def presorted_join(
    users: JoinSide, comments: JoinSide, how: str, path: str, origin: str = ""
) -> DataFrame:
    """Save both sides co-partitioned and sorted by the join key, then merge join the saved copies."""
    save_presorted(
        users.rows,
        comments.rows,
        JOIN_KEY,
        path,
        None,
        users.hot_keys(),
        comments.hot_keys(),
        origin,
    )
    return join_presorted(users.rows.sparkSession, path, how)


def presorted_join_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join the dumps' user and comment lines using presorted copies."""
    return presorted_join(
        *_read_dump_sides(spark, tables), "inner", new_scratch_path(spark, "presorted")
    ).selectExpr(*LINE_PAIR_COLUMNS)


def presorted_join_outer(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join users with the comments that have a user id, using presorted copies."""
    return presorted_join(
        *_read_table_sides(spark, tables), "full", new_scratch_path(spark, "presorted")
    ).selectExpr(*ROW_PAIR_COLUMNS)


@batch_job
def presorted_join_job(
    spark: SparkSession, users: str, comments: str, prepared: str, output: str, how: str
) -> Report:
    """Inner or outer join the presorted copies in ``prepared``, reading the inputs only if the copies are missing.

    Once the copies exist, the inputs may be deleted. If both remain but their fingerprint has changed, the job fails.
    """
    how = normalize_join_type(how, PRESORTED_JOIN_TYPES)
    counters = Counters()
    if not exists(spark, prepared):
        sides = _read_input_sides(spark, users, comments, counters)
        return _write(
            presorted_join(
                *sides, how, prepared, _fingerprint_inputs(spark, users, comments)
            ),
            output,
            counters,
        )
    inputs_exist = exists(spark, users) and exists(spark, comments)
    if inputs_exist and read_presorted_origin(spark, prepared) != _fingerprint_inputs(
        spark, users, comments
    ):
        raise ValueError(
            f"{prepared} was prepared from other files; name a new folder for these"
        )
    return _write(join_presorted(spark, prepared, how), output, counters)


def _fingerprint_inputs(spark: SparkSession, users: str, comments: str) -> str:
    """Return a checksum of the input files' names, sizes and modification times."""
    files_df = list_files(spark, users).union(list_files(spark, comments))
    return files_df.selectExpr("hex(bit_xor(xxhash64(file, version)))").first()[0]
