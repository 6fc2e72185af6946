"""Per-customer profit effects, shrunk towards zero more strongly for customers with fewer trips."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.functions.numbers import safe_divide
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import materialize

TRIP_MIX_COLUMNS = ["route_id", "priority", "cargo_type", "vehicle_type"]


def estimate_shrunk_customer_effects(model_trips: DataFrame) -> DataFrame:
    """Estimate each customer's raw and shrunk profit effect, with a 95% interval for the shrunk effect.

    Only trips with complete financial data are used. The raw effect is the customer's mean profit relative to
    trips with the same `TRIP_MIX_COLUMNS`. Within- and between-customer variances come from a one-way
    random-effects ANOVA. The shrinkage weight is the between-customer share of the variance of the customer's
    mean; it is null when the variance components cannot be estimated.
    """
    complete_trips = model_trips.filter("financial_data_complete")
    trips = materialize(
        complete_trips.select("customer_id", "delivery_profit", *TRIP_MIX_COLUMNS)
    )
    peer_totals = aggregate(
        trips, TRIP_MIX_COLUMNS, peers="count(*)", peer_profit="sum(delivery_profit)"
    )
    residuals = add_columns(
        lookup_join(trips, peer_totals, TRIP_MIX_COLUMNS),
        residual=safe_divide("delivery_profit * peers - peer_profit", "peers"),
    )
    customer_stats = aggregate(
        residuals,
        ["customer_id"],
        n="count(*)",
        mean_profit=safe_divide("sum(delivery_profit)", "count(*)"),
        raw_effect="avg(residual)",
        squares="var_pop(residual) * count(*)",
    ).transform(materialize)

    within_var = safe_divide("sum(squares)", "sum(n) - count(*)")
    effective_size = f"sum(n) - {safe_divide('sum(double(n) * n)', 'sum(n)')}"
    between_var = safe_divide(
        f"sum(n * raw_effect * raw_effect) - (count(*) - 1) * {within_var}",
        effective_size,
    )
    variance_components = f"struct({within_var} AS within, IF({between_var} < 0, 0, {between_var}) AS between)"
    return project(
        customer_stats.withColumn(
            "variance",
            aggregate(customer_stats, [], variance=variance_components).scalar(),
        ),
        *("customer_id", "n AS deliveries_count", "mean_profit", "raw_effect"),
        weight=safe_divide(
            "variance.between", "variance.between + variance.within / n"
        ),
        shrunk_effect="weight * raw_effect",
        margin="1.96D * sqrt(weight * variance.within / n)",
        ci_low="shrunk_effect - margin",
        ci_high="shrunk_effect + margin",
    ).drop("margin")
