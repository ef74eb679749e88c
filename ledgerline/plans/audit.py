"""A cleaned table together with the per-rule counts of what its cleaning flagged or removed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class Cleaned:
    """Rows before the final filter, the filter, and one aggregate per logged rule.

    ``table`` is the cleaned result. ``observed`` returns the same result with
    the rule counts attached as observed metrics, so the counts are computed by
    the very job that writes the table.
    """

    audit: DataFrame
    columns: Sequence[str]
    log_table: str
    rules: dict[str, Column] = field(default_factory=dict)
    keep: Column | None = None

    @property
    def table(self) -> DataFrame:
        kept = self.audit if self.keep is None else self.audit.where(self.keep)
        return kept.select(*self.columns)

    def observed(self, observation: Observation) -> DataFrame:
        metrics = [F.coalesce(expr, F.lit(0)).cast("bigint").alias(name) for name, expr in self.rules.items()]
        watched = self.audit.observe(observation, *metrics) if metrics else self.audit
        kept = watched if self.keep is None else watched.where(self.keep)
        return kept.select(*self.columns)

    def counts(self, observation: Observation) -> list[tuple[str, str, int]]:
        values = observation.get
        return [(self.log_table, name, int(values.get(name) or 0)) for name in self.rules]
