"""Row count metrics collected during a job's existing actions, without an extra pass over the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

Report = dict[str, object]


class JobFailed(RuntimeError):
    """Raised when some outputs of a multi-output job fail. ``report`` identifies the failed outputs."""

    def __init__(self, report: Report) -> None:
        super().__init__(
            "; ".join(f"{name}: {outcome}" for name, outcome in report.items())
        )
        self.report = report


class Counters:
    """Named counters for rows that match a condition.

    These are task metrics, so a task retried after executor loss may be counted twice.
    Use them only in job reports, never in output data.
    """

    def __init__(self) -> None:
        self._watched: list[tuple[Observation, DataFrame, list[Column]]] = []

    def watch(self, df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
        """Return the DataFrame with an observation that counts matching rows during its first action."""
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        observation = Observation()
        self._watched.append((observation, df, count_exprs))
        return df.observe(observation, *count_exprs)

    def watch_all(self, df: DataFrame, name: str = "written") -> DataFrame:
        """Count every row."""
        return self.watch(df, {name: lit(True)})

    def watch_values(
        self, df: DataFrame, column: str, values: Iterable[str]
    ) -> DataFrame:
        """Count the rows matching each of the given column values."""
        return self.watch(df, {value: col(column) == value for value in values})

    def report(self) -> Report:
        """Return all counts. Call only after an action has run on every observed DataFrame."""
        report: Report = {}
        for observation, df, count_exprs in self._watched:
            # Spark drops observed metrics for a plan branch that turns out to be empty, so recompute those counts.
            has_metrics = observation._jo.getRow().length() > 0
            report.update(
                observation.get
                if has_metrics
                else df.agg(*count_exprs).first().asDict()
            )
        return report
