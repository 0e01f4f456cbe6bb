"""Analyses of the site's data, organized by topic. Each has up to three entry points that share one plan:

* a composable transformation from DataFrames to a DataFrame;
* a **query**, ``name(spark, tables)``, that reads from the directory of the site's tables;
* a **job**, ``name_job(spark, inputs..., output)``, that reads and writes files, returns a report of
  counts, and is also available as a ``python -m threadmill`` command.

The ``.sql`` file named after each query is its DuckDB reference implementation; the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

from threadmill.runtime.counters import Report
from threadmill.runtime.files import exists
from threadmill.runtime.workspace import discarding_intermediates
from threadmill.sources.lines import stable_splits


def batch_job(job: Callable[..., Report]) -> Callable[..., Report]:
    """Decorate a job to fail fast if ``output`` already exists and to clean up its intermediate data."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Report:
        output = (
            inspect.signature(job).bind(spark, *args, **kwargs).arguments.get("output")
        )
        if output is not None and exists(spark, output):
            raise FileExistsError(f"{output} already exists")
        with discarding_intermediates(spark), stable_splits(spark):
            return job(spark, *args, **kwargs)

    return wrapper
