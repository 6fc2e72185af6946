"""Overlap joins, counts and chains for time intervals defined by the `starts_at` and `ends_at` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    project,
    union_all,
)
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordered import order_within_groups
from fleetmart.sources.scratch import materialize

# A direct join is cheapest for keys with at most this many intervals on their smaller side.
FEW_INTERVALS = 64
STARTS_PER_CELL = 8

_OTHER_TIME_ALIASES = {"starts_at": "other_starts_at", "ends_at": "other_ends_at"}


def _join_overlapping(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: str = "true"
) -> DataFrame:
    pairs = left.join(right.withColumnsRenamed(_OTHER_TIME_ALIASES), list(on))
    overlap_condition = (
        f"starts_at < other_ends_at AND other_starts_at < ends_at AND {condition}"
    )
    return pairs.filter(overlap_condition).drop(
        *_OTHER_TIME_ALIASES, *_OTHER_TIME_ALIASES.values()
    )


def _rank_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each interval by start time within its side, and find the range of opposite-side ranks starting in it."""
    endpoints = explode_variants(
        ["moment", "turn"], [("starts_at", "if(is_left, 1, 2)"), ("ends_at", "0")]
    )
    timeline = order_within_groups(
        intervals.selectExpr(*keys, "is_left", "span_id", endpoints),
        keys,
        ["moment", "turn", "span_id"],
    )
    running_counts = timeline.running(
        lefts="sum(int(turn = 1))", rights="sum(int(turn = 2))"
    ).rows
    return aggregate(
        add_columns(
            running_counts,
            own="if(is_left, lefts, rights)",
            others="if(is_left, rights, lefts)",
        ),
        ["span_id"],
        rank="max(own) FILTER (WHERE turn > 0)",
        first_guest="max(others) FILTER (WHERE turn > 0)",
        last_guest="max(others) FILTER (WHERE turn = 0) - 1",
    )


def _join_overlapping_by_rank(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join overlapping intervals using a binned range join on their start ranks.

    When two intervals overlap, the later one starts within the earlier one; on a tie, the left one counts as earlier.
    Each interval is therefore emitted as a point in the bin of its own rank, and as a range over the bins of the ranks
    that start within it. Only a range's first and last bins can contain non-matching points.
    """
    sides = {True: left, False: right}
    intervals = union_all(
        project(
            df,
            *keys,
            *_OTHER_TIME_ALIASES,
            is_left=str(is_left),
            **{f"row_{is_left}": "struct(*)"},
        )
        for is_left, df in sides.items()
    )
    intervals = materialize(
        add_columns(intervals, span_id="monotonically_increasing_id()")
    )
    ranked = materialize(intervals.join(_rank_intervals(intervals, keys), "span_id"))
    bins_expr = (
        f"sequence(first_guest DIV {STARTS_PER_CELL}, last_guest DIV {STARTS_PER_CELL})"
    )

    def assign_bins(is_left: bool) -> DataFrame:
        side_df = ranked.filter(f"is_left = {is_left}")
        row_fields = f"row_{is_left}.*"
        points = project(
            side_df,
            row_fields,
            left_hosts="NOT is_left",
            cell=f"rank DIV {STARTS_PER_CELL}",
        )
        ranges = project(
            side_df.filter("first_guest <= last_guest"),
            row_fields,
            left_hosts="is_left",
            cell=f"explode({bins_expr})",
        )
        return points.union(ranges)

    range_starts_first = "left_hosts = (starts_at <= other_starts_at)"
    bin_keys = ("left_hosts", "cell")
    return _join_overlapping(
        *map(assign_bins, sides), [*keys, *bin_keys], range_starts_first
    ).drop(*bin_keys)


def overlap_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on `keys` where each interval starts strictly before the other ends, and drop the time columns.

    Cost scales with the number of intervals and matching pairs, regardless of interval density or length.
    """
    left, right = (
        df.dropna(subset=[*keys, *_OTHER_TIME_ALIASES]) for df in (left, right)
    )
    tagged_keys = union_all(
        [project(left, *keys, is_left="true"), project(right, *keys, is_left="false")]
    )
    key_counts = aggregate(
        tagged_keys, keys, fewer="least(count_if(is_left), count_if(NOT is_left))"
    )
    hot_keys = key_counts.filter(f"fewer > {FEW_INTERVALS}").drop("fewer")
    if hot_keys.isEmpty():
        return _join_overlapping(left, right, keys)
    hot_keys = materialize(hot_keys)
    direct_pairs = _join_overlapping(
        *(lookup_join(df, hot_keys, keys, "left_anti") for df in (left, right)), keys
    )
    return direct_pairs.unionByName(
        _join_overlapping_by_rank(
            *(lookup_join(df, hot_keys, keys) for df in (left, right)), keys
        )
    )


def _compute_sweep_line_counts(
    intervals: DataFrame, others: DataFrame, key: str
) -> DataFrame:
    """Return two rows per interval whose `overlaps` values sum to its overlap count.

    The count is the number of `others` that start before its end, minus those that end at or before its start.
    """
    sort_cols = ["moment", "turn"]
    deltas_expr = explode_variants(
        [*sort_cols, "begins", "ends"],
        [("ends_at", "0", "0", "1"), ("starts_at", "2", "1", "0")],
    )
    deltas = aggregate(
        others.selectExpr(key, deltas_expr),
        [key, *sort_cols],
        begins="sum(begins)",
        ends="sum(ends)",
    )
    endpoints = explode_variants(
        [*sort_cols, "is_end"], [("starts_at", "1", "false"), ("ends_at", "1", "true")]
    )
    probes = intervals.selectExpr("*", "xxhash64(*) AS tie_break", endpoints)
    timeline = order_within_groups(
        union_all([deltas, probes]), [key], [*sort_cols, "tie_break"]
    )
    running_counts = timeline.running(begun="sum(begins)", ended="sum(ends)").rows
    return project(
        running_counts.filter("turn = 1"),
        *intervals.columns,
        overlaps="if(is_end, begun, -ended)",
    )


def count_overlaps(intervals: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Count the pairs `overlap_join` would return, as `overlaps`, grouped by the non-time columns of `intervals`.

    Pairs grow quadratically for a hot key, so a sweep line counts them without generating them. Only the rare cases
    it cannot handle are joined: reversed intervals on either side, and zero-length intervals in `others`.
    """
    intervals = intervals.dropna(subset=key)
    others = others.dropna(subset=key)
    sweep_counts = _compute_sweep_line_counts(
        intervals.filter("starts_at <= ends_at"),
        others.filter("starts_at < ends_at"),
        key,
    )
    degenerate_pairs = overlap_join(
        project(
            others, key, "starts_at", "ends_at", other_has_length="starts_at < ends_at"
        ),
        add_columns(
            intervals,
            other_has_length="explode(if(starts_at > ends_at, array(false, true), array(false)))",
        ),
        key,
        "other_has_length",
    )
    group_cols = intervals.drop("starts_at", "ends_at").columns
    counts = aggregate(
        union_all([sweep_counts, add_columns(degenerate_pairs, overlaps="1L")]),
        group_cols,
        overlaps="sum(overlaps)",
    )
    return counts.filter("overlaps > 0")


def build_overlap_edges(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Build an edge from each interval that overlaps an earlier one in its group to the first interval of the chain.

    Intervals must have positive length. The edges (`id_col`, `opener`) yield the same connected components as all
    overlapping pairs would, with at most one outgoing edge per interval.
    """
    with_chain_start = (
        order_within_groups(intervals, keys, ["starts_at", id_col])
        .running(busy_until="max(ends_at)")
        .running(
            opening=f"max(if(starts_at < busy_until, NULL, struct(starts_at, {id_col})))"
        )
    )
    return project(
        with_chain_start.rows.filter("starts_at < busy_until"),
        id_col,
        opener=f"opening.{id_col}",
    )


def trim_overlaps(
    intervals: DataFrame, keys: Sequence[str], tie_break_col: str
) -> DataFrame:
    """Trim the intervals in each group so that they cover the same time without overlapping."""
    with_coverage = (
        order_within_groups(intervals, keys, ["starts_at", tie_break_col])
        .running(covered_until="max(ends_at)")
        .rows
    )
    trimmed = project(
        with_coverage,
        "* EXCEPT (starts_at, covered_until)",
        starts_at="greatest(starts_at, covered_until)",
    )
    return trimmed.filter("starts_at < ends_at")
