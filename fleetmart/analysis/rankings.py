"""Rankings built from the route, customer and vehicle scorecards.

Every ranking sorts null measures last and breaks ties by sample size descending, then ID ascending.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from fleetmart.analysis.summaries import LARGE_SAMPLE_FACTOR, MIN_GROUP_SIZE
from fleetmart.functions.frames import add_columns, explode_variants, union_all
from fleetmart.operators.ranking import with_row_number, top_n_per_group
from fleetmart.sources.scratch import materialize

TOP_N = 10
# Per-distance rates are unreliable for low-mileage vehicles.
MIN_RANKED_DISTANCE_KM = 10_000


@dataclass(frozen=True)
class RankingSpec:
    """Definition of a ranking. If `complete` is set, all rows matching `admits` are ranked, not just the top N."""

    name: str
    measure: str
    descending: bool
    sample_size: str = "deliveries_count"
    admits: str = "true"
    complete: bool = False


def get_route_ranking_specs(min_group_size: int = MIN_GROUP_SIZE) -> list[RankingSpec]:
    has_min_trips = f"deliveries_count >= {min_group_size}"
    has_min_delivered = f"delivered_count >= {min_group_size}"
    delivered_kwargs = {"sample_size": "delivered_count", "admits": has_min_delivered}
    return [
        RankingSpec("route_loss_ranking", "loss_amount", descending=True),
        RankingSpec(
            "route_margin_ranking",
            "group_margin_pct",
            descending=False,
            admits=has_min_trips,
        ),
        RankingSpec(
            "route_otd_ranking",
            "on_time_delivery_rate",
            descending=False,
            **delivered_kwargs,
        ),
        RankingSpec(
            "route_p90_ranking",
            "p90_delay_minutes",
            descending=True,
            **delivered_kwargs,
        ),
        RankingSpec(
            "route_breakdown_ranking",
            "breakdown_deliveries",
            descending=True,
            admits=has_min_trips,
        ),
    ]


def get_customer_ranking_specs(
    min_group_size: int = MIN_GROUP_SIZE,
) -> list[RankingSpec]:
    is_large_sample = f"deliveries_count >= {LARGE_SAMPLE_FACTOR * min_group_size}"
    is_small_sample = f"deliveries_count < {min_group_size}"
    return [
        RankingSpec("customer_loss_ranking", "loss_amount", descending=True),
        RankingSpec(
            "customer_negative_margin",
            "group_margin_pct",
            descending=False,
            admits="group_margin_pct < 0",
        ),
        RankingSpec(
            "customer_large_low_margin",
            "group_margin_pct",
            descending=False,
            admits=is_large_sample,
        ),
        RankingSpec("customer_high_express", "express_share", descending=True),
        RankingSpec(
            "customer_small_sample",
            "deliveries_count",
            descending=False,
            admits=is_small_sample,
            complete=True,
        ),
    ]


def get_vehicle_ranking_specs() -> list[RankingSpec]:
    return [
        RankingSpec(
            "vehicle_breakdown_count_ranking",
            "breakdown_count",
            descending=True,
            sample_size="double(deliveries_count)",
        ),
        RankingSpec(
            "vehicle_breakdown_ranking",
            "breakdowns_per_10k_km",
            descending=True,
            sample_size="double(actual_distance_km)",
            admits=f"actual_distance_km >= {MIN_RANKED_DISTANCE_KM}",
        ),
    ]


def build_rankings(
    scorecards: DataFrame, id_col: str, specs: Sequence[RankingSpec], top_n: int = TOP_N
) -> DataFrame:
    """Build all rankings in `specs` in a single pass over the scorecards."""
    variants = [
        (
            f"'{spec.name}'",
            f"double({spec.measure})",
            spec.sample_size,
            str(spec.descending),
            spec.admits,
            str(spec.complete),
        )
        for spec in specs
    ]
    fields = [
        "ranking",
        "measure_value",
        "sample_size",
        "descending",
        "admitted",
        "complete",
    ]
    eligible = scorecards.selectExpr(id_col, explode_variants(fields, variants)).filter(
        "admitted"
    )
    entries = add_columns(
        eligible, sort_value="if(descending, -measure_value, measure_value)"
    )
    order_by = [asc_nulls_last("sort_value"), desc("sample_size"), id_col]

    ranked_dfs = []
    if any(spec.complete for spec in specs):
        entries = materialize(entries)
        ranked_dfs.append(
            with_row_number(
                entries.filter("complete"), ["ranking"], order_by, "rank_no"
            )
        )
    ranked_dfs.append(
        top_n_per_group(
            entries.filter("NOT complete"), ["ranking"], order_by, top_n, "rank_no"
        )
    )
    return union_all(ranked_dfs).select(
        "ranking", "rank_no", id_col, "measure_value", "sample_size"
    )
