"""Entry points for running individual statistical analyses on a directory of raw source tables.

Those with an `output_dir` also write every model's coefficients and diagnostics there, as CSV. Estimates are
null where the sample is below the protocol's minimums or the model has no unique finite fit.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import union_all
from fleetmart.hypotheses import fallback, protocol, resampling
from fleetmart.hypotheses.samples import (
    materialize_months,
    materialize_trips,
    with_exposures,
)
from fleetmart.hypotheses.shrinkage import estimate_shrunk_customer_effects
from fleetmart.hypotheses.tables import (
    CI_SCHEMA,
    FitsByHypothesis,
    build_coefficient_table,
    build_diagnostic_table,
    build_effect_table,
    summarize_fit,
)
from fleetmart.marts.dataset import Dataset
from fleetmart.session import map_concurrently, run_concurrently
from fleetmart.sources.reports import write_csv_tables
from fleetmart.sources.scratch import create_scratch_folder
from fleetmart.sources.versions import VersionedFolder
from fleetmart.stats.bootstrap import SEED
from fleetmart.stats.rank_sum import mann_whitney

_SAMPLE_SCHEMA = "observations bigint, events bigint"
_PER_TYPE_SCHEMA = "vehicle_type string, exposed bigint, exposed_events bigint"
_PRIMARY_MODELS = {name: models[0] for name, models in protocol.LOGISTIC_MODELS.items()}


def _load_model_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset.from_folder(spark, data_dir).model_trips


def _write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str | None
) -> None:
    with VersionedFolder(
        spark, output_dir or create_scratch_folder(spark, "models")
    ).new_version() as version:
        write_csv_tables(tables, version.path)


def _write_models(
    spark: SparkSession, fits: FitsByHypothesis, output_dir: str | None
) -> None:
    tables = {
        "coefficients": build_coefficient_table(spark, fits),
        "diagnostics": build_diagnostic_table(spark, fits),
    }
    _write_tables(
        spark, {name: df.coalesce(1) for name, df in tables.items()}, output_dir
    )


def breakdown_profit_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether trips with a breakdown are less profitable, using the outlier-robust Mann-Whitney U test."""
    complete_trips = _load_model_trips(spark, data_dir).filter(
        "financial_data_complete"
    )
    return mann_whitney(complete_trips, "delivery_profit", "has_breakdown")


def bootstrap_profit_difference(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute a bootstrap CI for the difference in mean profit between trips with and without a breakdown."""
    return resampling.bootstrap_profit_difference_ci(
        _load_model_trips(spark, data_dir), seed=seed
    )


def route_loss_rank_intervals(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute a bootstrap interval for each route's rank by loss amount."""
    return resampling.bootstrap_loss_rank_intervals(
        Dataset.from_folder(spark, data_dir).trips, seed=seed
    )


def sparse_model_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three logistic tests, simplifying the controls until each has at least ten events per parameter."""
    trips = materialize_trips(
        _load_model_trips(spark, data_dir), _PRIMARY_MODELS.values(), "route_class"
    )
    fallback_results = map_concurrently(
        spark, lambda name: fallback.fit_with_fallback(trips, name), _PRIMARY_MODELS
    )
    return build_effect_table(
        spark,
        (step for steps in fallback_results for step in steps),
        f"hypothesis_id string, step_no int, specification string, {_SAMPLE_SCHEMA}, parameter_count bigint, "
        f"events_per_parameter double, decision string, odds_ratio double, {CI_SCHEMA}, p_value double",
        estimate="odds_ratio",
    )


def customer_profit_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mix-adjusted profit per customer, with shrinkage so that small and large samples are comparable."""
    return estimate_shrunk_customer_effects(_load_model_trips(spark, data_dir))
