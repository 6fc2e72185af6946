"""Running aggregates over ordered groups of any size.

A window processes each group in a single task, or the whole dataset if it has no keys. This module range-partitions
rows by group keys and sort order instead, so a large group can span multiple partitions (slices). Each partition
computes a local window and merges it with the group's aggregates from preceding partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from fleetmart.functions.frames import aggregate, add_columns
from fleetmart.sources.scratch import materialize

_SLICE = "_slice"
_GLOBAL_GROUP = "_only_group"

# SQL templates for merging the aggregate over preceding partitions with the partition-local result.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned by `order_within_groups`. Calls are chainable, and chained windows share one shuffle."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column | str, ...]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _GLOBAL_GROUP)

    @property
    def slice_keys(self) -> list[str]:
        """The group keys plus the partition ID column."""
        return [*self.keys, _SLICE]

    def running(
        self, *, include_current: bool = False, **aggregates: str
    ) -> "OrderedRows":
        """Add a running `sum(...)`, `max(...)` or `min(...)` over the group's preceding rows. An empty sum is 0."""
        agg_funcs = {name: expr.partition("(")[0] for name, expr in aggregates.items()}
        # A group has at most one summary row per partition, so this window is bounded by the partition count.
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        local_window = local_window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        prefix_aggs = aggregate(self.sliced, self.slice_keys, **aggregates).select(
            *self.slice_keys,
            F.expr("count(*)").over(prefix_window).alias("_slices_before"),
            *(
                F.expr(f"{func}({name})").over(prefix_window).alias(f"_{name}")
                for name, func in agg_funcs.items()
            ),
        )
        # Safe to broadcast: each partition boundary splits at most one group, so there are fewer rows than partitions.
        broadcast_aggs = broadcast(prefix_aggs.filter("_slices_before > 0"))
        local_df = self.sliced.withColumns(
            {name: F.expr(expr).over(local_window) for name, expr in aggregates.items()}
        )
        merged_df = local_df.join(broadcast_aggs, self.slice_keys, "left").withColumns(
            {
                name: F.expr(_MERGE_TEMPLATES[func].format(f"_{name}", name))
                for name, func in agg_funcs.items()
            }
        )
        return replace(self, sliced=merged_df.select(*local_df.columns))

    def with_totals(self, **exprs: str) -> "OrderedRows":
        """Add the group total of each expression to every row."""
        partial_sums = aggregate(
            self.sliced,
            self.slice_keys,
            **{name: f"sum({expr})" for name, expr in exprs.items()},
        )
        group_window = Window.partitionBy(*self.keys)
        totals = partial_sums.withColumns(
            {name: F.sum(name).over(group_window) for name in exprs}
        )
        return replace(self, sliced=self.sliced.join(totals, self.slice_keys))


def order_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedRows:
    """Range-partition rows by group keys and sort order. Without keys, all rows form one group.

    Keys must not be null. Rows with equal keys and sort values land in the same partition, so deduplicate first or
    end `order_by` with an ID. The result is materialized because range boundaries are sampled and could change
    on recomputation.
    """
    if not keys:
        df = add_columns(df, **{_GLOBAL_GROUP: "0"})
        keys = [_GLOBAL_GROUP]
    partitioned_df = add_columns(
        df.repartitionByRange(*keys, *order_by), **{_SLICE: "spark_partition_id()"}
    )
    return OrderedRows(materialize(partitioned_df), tuple(keys), tuple(order_by))
