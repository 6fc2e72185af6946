"""Bootstrap intervals for the profit difference associated with breakdowns and for route loss ranks."""

import math

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project, union_all
from fleetmart.functions.numbers import safe_divide, total
from fleetmart.marts.measures import LOSS
from fleetmart.sources.scratch import materialize
from fleetmart.stats.bootstrap import REPLICATES, SEED, compute_bootstrap_totals

_TAIL_PROBABILITY = 0.025
_OBSERVED_REPLICATE = -1


def _prepare_bootstrap_input(
    trips: DataFrame, stratum: str, label: str, amount: str
) -> DataFrame:
    complete_trips = trips.filter("financial_data_complete")
    return materialize(
        project(
            complete_trips,
            stratum=stratum,
            row_id="delivery_id",
            label=label,
            amount=amount,
        )
    )


def bootstrap_profit_difference_ci(
    trips: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute the difference in mean profit (breakdown minus no breakdown) and its 95% stratified bootstrap CI."""
    df = _prepare_bootstrap_input(
        trips, stratum="int(has_breakdown)", label="0L", amount="delivery_profit"
    )
    n_exposed, n_unexposed = aggregate(
        df, [], exposed="count_if(stratum = 1)", unexposed="count_if(stratum = 0)"
    ).first()
    exposed_mean = safe_divide("sum(if(stratum = 1, total, 0))", f"{n_exposed}L")
    unexposed_mean = safe_divide("sum(if(stratum = 0, total, 0))", f"{n_unexposed}L")

    # A replicate that sampled only zeros has no total row, so pad with zeros to keep it in the distribution.
    zero_totals = project(
        df.sparkSession.range(0, replicates, numPartitions=1),
        stratum="0",
        replicate="id",
        total="0",
    )
    observed = project(
        df, "stratum", replicate=f"{_OBSERVED_REPLICATE}L", total="amount"
    )
    totals = union_all(
        [compute_bootstrap_totals(df, replicates, seed), zero_totals, observed]
    )
    differences = aggregate(
        totals, ["replicate"], difference=f"{exposed_mean} - {unexposed_mean}"
    )
    resampled_difference = (
        f"CASE WHEN replicate <> {_OBSERVED_REPLICATE} THEN difference END"
    )
    return aggregate(
        differences,
        [],
        exposed=f"{n_exposed}L",
        unexposed=f"{n_unexposed}L",
        mean_difference=f"max(CASE WHEN replicate = {_OBSERVED_REPLICATE} THEN difference END)",
        ci_low=f"percentile({resampled_difference}, {_TAIL_PROBABILITY}D)",
        ci_high=f"percentile({resampled_difference}, {1 - _TAIL_PROBABILITY}D)",
    )


def bootstrap_loss_rank_intervals(
    trips: DataFrame, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Rank routes by loss amount, with 95% rank intervals from resampling all trips with complete financial data.

    The observed data is ranked as an extra replicate. A route missing from a replicate has a loss of 0 in it.
    """
    df = _prepare_bootstrap_input(trips, stratum="0", label="route_id", amount=LOSS)
    observed = aggregate(df, ["label"], loss_amount=total("amount"))
    route_replicates = add_columns(
        observed,
        replicate=f"explode(sequence({_OBSERVED_REPLICATE}L, {replicates - 1}L))",
    )
    loss = f"if(replicate = {_OBSERVED_REPLICATE}, loss_amount, coalesce(total, 0))"
    ranked = add_columns(
        route_replicates.join(
            compute_bootstrap_totals(df, replicates, seed),
            ["replicate", "label"],
            "left",
        ),
        place=f"bigint(rank() OVER (PARTITION BY replicate ORDER BY {loss} DESC))",
    )
    sorted_ranks = f"sort_array(collect_list(CASE WHEN replicate <> {_OBSERVED_REPLICATE} THEN place END))"
    tail_index = math.ceil(_TAIL_PROBABILITY * replicates)
    return aggregate(
        ranked.withColumnRenamed("label", "route_id"),
        ["route_id"],
        loss_amount="max(loss_amount)",
        loss_rank=f"max(CASE WHEN replicate = {_OBSERVED_REPLICATE} THEN place END)",
        rank_low=f"element_at({sorted_ranks}, {tail_index})",
        rank_high=f"element_at({sorted_ranks}, {-tail_index})",
    )
