"""Buffer streamed pages until all pages of their element have arrived.

Pages are buffered in files rather than in the state store, which would send all pages of an element to one task.
Each page is written once; only the page numbers of pending pages are carried over between micro-batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit

from threadmill.operators.skew import salted_join
from threadmill.runtime.files import exists, list_names, publishing
from threadmill.runtime.workspace import materialize
from threadmill.sources.pages import PAGE_NUMBER_COLUMNS, has_valid_page_number
from threadmill.sources.tables import create_small_dataframe

_PENDING_PAGES_SCHEMA = (
    "element string, id bigint, part_no bigint, part_count bigint, batch bigint"
)


@dataclass(frozen=True)
class PageBuffer:
    """A file-backed buffer for the pages of incomplete elements. Each batch commits one subfolder atomically."""

    spark: SparkSession
    path: str

    def waiting(self, before: float = math.inf) -> DataFrame:
        """Return the page numbers pending before the given batch (default: now), each with its arrival ``batch``."""
        batch_ids = [
            int(name)
            for name in list_names(self.spark, self.path)
            if name.isdigit() and int(name) < before
        ]
        if not batch_ids:
            return create_small_dataframe(self.spark, [], _PENDING_PAGES_SCHEMA)
        return self.spark.read.schema(_PENDING_PAGES_SCHEMA).parquet(
            f"{self.path}/{max(batch_ids)}/waiting"
        )

    def exchange(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """Buffer new pages and return all pages of each ``element`` they complete.

        ``pages`` must be materialized and exclude previously seen pages. Pages are grouped by ``id`` and
        ``part_count``. Replaying a batch returns the same pages.
        """
        pages = pages.withColumn("element", format_string("%d/%d", "id", "part_count"))
        pending = self.waiting(before=batch_id)
        page_numbers = pending.union(
            pages.select("element", *PAGE_NUMBER_COLUMNS, lit(batch_id))
        )
        page_counts = (
            page_numbers.filter(has_valid_page_number())
            .groupBy("element", "part_count")
            .count()
        )
        complete_elements = materialize(
            page_counts.filter("count = part_count").select("element")
        )

        def filter_complete(df: DataFrame) -> DataFrame:
            return salted_join(
                df.filter(has_valid_page_number()), complete_elements, "element", "semi"
            )

        def filter_pending(df: DataFrame) -> DataFrame:
            incomplete = salted_join(
                df.filter(has_valid_page_number()), complete_elements, "element", "anti"
            )
            return incomplete.unionByName(df.filter(~has_valid_page_number()))

        if not exists(self.spark, f"{self.path}/{batch_id}"):
            with publishing(self.spark, f"{self.path}/{batch_id}") as staging_path:
                filter_pending(pages).write.parquet(f"{staging_path}/pages")
                filter_pending(page_numbers).write.parquet(f"{staging_path}/waiting")
        folders = [
            f"{self.path}/{row.batch}/pages"
            for row in filter_complete(pending).select("batch").distinct().collect()
        ]
        return filter_complete(
            pages.union(self.spark.read.schema(pages.schema).parquet(*folders))
            if folders
            else pages
        )


def get_page_buffer(spark: SparkSession, output: str) -> PageBuffer:
    return PageBuffer(spark, f"{output}/buffer")
