"""Build a design matrix from a model specification and a DataFrame, one batch at a time on the executors.

The highest-cardinality factor is index-encoded rather than one-hot encoded, so it can have any number of levels.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetmart.stats.bordered import EncodedRows
from fleetmart.stats.sums import StoredBatches, Sums, sum_over_batches


@dataclass(frozen=True)
class Model:
    """Specification of a regression with an intercept. All referenced columns must be non-null.

    Flags are boolean, covariates are numeric, and factors are dummy-encoded with the lowest observed level as
    the reference. `exposure` names the flag or covariate whose effect is of interest.
    """

    name: str
    outcome: str
    exposure: str | None = None
    flags: tuple[str, ...] = ()
    covariates: tuple[str, ...] = ()
    factors: tuple[str, ...] = ()
    offset: str | None = None

    @property
    def numeric_columns(self) -> list[str]:
        return [
            self.outcome,
            *self.flags,
            *self.covariates,
            *([self.offset] if self.offset else []),
        ]

    @property
    def inputs(self) -> list[str]:
        """The select list that `Design.encode` expects."""
        return [
            *(f"double({name}) AS {name}" for name in self.numeric_columns),
            *self.factors,
        ]


class Chunk(NamedTuple):
    """A batch of design matrix rows with their outcomes and offsets."""

    x: EncodedRows
    y: np.ndarray
    offset: np.ndarray


class LevelStats(NamedTuple):
    """Row count and outcome sum for one level of a factor or flag."""

    rows: int = 0
    events: float = 0.0


def level_term(factor: str, level: Any) -> str:
    return f"{factor}[{level}]"


@dataclass(frozen=True)
class Design:
    """A model and its factor levels. Dense terms come first, followed by the highest-cardinality factor's terms."""

    model: Model
    levels: Mapping[str, list]

    @cached_property
    def widest(self) -> str | None:
        return max(
            self.levels, key=lambda factor: len(self.levels[factor]), default=None
        )

    @property
    def coded_levels(self) -> int:
        return max(len(self.levels.get(self.widest, ())), 1)

    @property
    def _numbers(self) -> list[str]:
        return [*self.model.flags, *self.model.covariates]

    @property
    def _narrow(self) -> list[str]:
        return [factor for factor in self.levels if factor != self.widest]

    def _indicated(self, factors: list[str]) -> list[tuple[str, Any]]:
        return [
            (factor, level)
            for factor in factors
            for level in self.levels.get(factor, [])[1:]
        ]

    @cached_property
    def dense_width(self) -> int:
        return 1 + len(self._numbers) + len(self._indicated(self._narrow))

    @property
    def labels(self) -> list[tuple[str, str]]:
        """A (column name, level) pair for each term. The level is empty for non-factor columns."""
        factor_labels = (
            (factor, str(level))
            for factor, level in self._indicated([*self._narrow, self.widest])
        )
        return [*((name, "") for name in ("intercept", *self._numbers)), *factor_labels]

    @cached_property
    def terms(self) -> list[str]:
        return [
            level_term(name, level) if name in self.levels else name
            for name, level in self.labels
        ]

    def dense_columns(self) -> list[Column]:
        """Return the dense terms as Spark columns."""
        indicators = (
            (col(factor) == level).cast("double")
            for factor, level in self._indicated(self._narrow)
        )
        return [lit(1.0), *map(col, self._numbers), *indicators]

    def codes(self, values: pa.Array, factor: str | None = None) -> np.ndarray:
        """Return each value's level index in `factor`, which defaults to the highest-cardinality factor."""
        if not self.levels:
            return np.zeros(len(values), int)
        return pc.index_in(
            values, pa.array(self.levels[factor or self.widest], values.type)
        ).to_numpy()

    def with_codes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Select the model's columns, index-encoding each factor with the smallest integer type that fits."""
        codes = {
            f: self.codes(batch[f], f).astype(np.min_scalar_type(len(self.levels[f])))
            for f in self.levels
        }
        return pa.record_batch(
            {name: batch[name] for name in self.model.numeric_columns} | codes
        )

    def encode(self, batch: pa.RecordBatch) -> Chunk:
        return self.expand(self.with_codes(batch))

    def expand(self, batch: pa.RecordBatch) -> Chunk:
        """Build design matrix rows from a batch returned by `with_codes`."""
        model = self.model
        numeric_features = [batch[name].to_numpy() for name in self._numbers]
        indicators = [
            np.arange(1, len(self.levels[f]))[:, None] == batch[f].to_numpy()
            for f in self._narrow
        ]
        dense = np.vstack([np.ones(len(batch)), *numeric_features, *indicators]).T
        codes = batch[self.widest].to_numpy() if self.levels else np.zeros(len(batch))
        x = EncodedRows(dense, codes.astype(int), self.coded_levels)
        offset = (
            batch[model.offset].to_numpy() if model.offset else np.zeros(len(batch))
        )
        return Chunk(x, batch[model.outcome].to_numpy(), offset)


@dataclass(frozen=True)
class Sample:
    """Input data for one model. The rows are scanned on every pass, so they should be materialized."""

    rows: DataFrame
    design: Design
    overall: LevelStats
    cells: Mapping[str, Mapping[Any, LevelStats]]
    batches: StoredBatches | None = None

    def for_many_passes(self) -> "Sample":
        """Return a copy with the rows encoded once and materialized for reuse."""
        return replace(
            self, batches=StoredBatches.of(self.rows, self.design.with_codes)
        )

    def total(self, statistic: Callable[[Chunk], Sums]) -> Sums:
        design = self.design
        if self.batches:
            return self.batches.total(lambda batch: statistic(design.expand(batch)))
        return sum_over_batches(
            self.rows, lambda batch: statistic(design.encode(batch))
        )

    def sizes(self, flag: str) -> dict[str, int]:
        """Return row and event counts, overall and split by a flag."""
        exposed = self.cells[flag].get(1, LevelStats())
        return {
            "observations": self.overall.rows,
            "events": int(self.overall.events),
            "exposed": exposed.rows,
            "unexposed": self.overall.rows - exposed.rows,
            "exposed_events": int(exposed.events),
        }


def prepare(df: DataFrame, model: Model) -> Sample:
    """Build a `Sample`, collecting the observed levels and their row and event counts in one aggregation."""
    df = df.selectExpr(*model.inputs)
    group_cols = [*model.factors, *model.flags]
    grouped = (
        df.groupingSets([[], *([name] for name in group_cols)], *group_cols)
        if group_cols
        else df.groupBy()
    )
    marginal_totals = grouped.agg(F.count("*"), F.sum(model.outcome)).collect()

    overall = LevelStats()
    cells = {name: {} for name in group_cols}
    for *values, count, events in marginal_totals:
        stats = LevelStats(count, events or 0.0)
        group_keys = [
            (name, value)
            for name, value in zip(group_cols, values, strict=True)
            if value is not None
        ]
        for name, level in group_keys:
            cells[name][level] = stats
        if not group_keys:
            overall = stats
    return Sample(
        df,
        Design(model, {factor: sorted(cells[factor]) for factor in model.factors}),
        overall,
        cells,
    )
