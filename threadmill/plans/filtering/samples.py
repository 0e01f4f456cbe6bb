"""Random samples for review. Results are deterministic for a given input and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from threadmill.functions import all_not_null
from threadmill.operators.joins import lookup_join
from threadmill.operators.sampling import sample_fraction, sample_per_group
from threadmill.plans import batch_job
from threadmill.runtime.counters import Counters, Report
from threadmill.schemas import COMMENTS
from threadmill.sources.lines import fixed_splits, read_lines
from threadmill.sources.sinks import write_lines
from threadmill.sources.tables import deduplicate_comments, read_table


def sample_dump_lines(
    spark: SparkSession, tables: str, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return a simple random sample of the comment dump lines."""
    lines_df = read_table(spark, tables, "comment_dump").select("line_no", "line")
    return sample_fraction(lines_df, "line_no", fraction, seed)


@batch_job
def sample_dump_lines_job(
    spark: SparkSession, source: str, output: str, fraction: float, seed: int = 0
) -> Report:
    """Sample each line with probability ``fraction`` (0 to 1) and write the sampled lines unchanged."""
    counters = Counters()
    with fixed_splits(spark):
        sampled_df = sample_fraction(
            read_lines(spark, source), "line_no", fraction, seed
        )
        write_lines(counters.watch_all(sampled_df, "kept"), output)
    return counters.report()


def sample_comments_by_year(
    spark: SparkSession, tables: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` comments per year. Ids are sampled before text is joined in."""
    comments_df = read_table(spark, tables, "site_comments").filter(
        all_not_null("creation_date")
    )
    ids_df = deduplicate_comments(
        comments_df, year("creation_date").alias("comment_year")
    )
    sampled_ids_df = sample_per_group(ids_df, "comment_year", "id", size, seed)
    sampled_comments_df = lookup_join(comments_df, sampled_ids_df, "id").distinct()
    return sampled_comments_df.selectExpr(
        *COMMENTS.columns, "comment_year", "group_size as year_size"
    )
