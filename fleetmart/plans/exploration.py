"""Exploratory data analysis (EDA) job that builds twelve tables and twelve rankings from a validated warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analysis import distributions, fleet, incidents, rankings, summaries
from fleetmart.errors import ParameterError
from fleetmart.functions.frames import create_small_df
from fleetmart.marts.tables import MART_KEYS, build_baseline_kpis
from fleetmart.marts.trips import INCIDENT_FLAGS, STATUS_FLAGS
from fleetmart.plans.warehouse import open_or_stage
from fleetmart.session import map_concurrently
from fleetmart.sources import files
from fleetmart.sources.parquet import count_rows, table_path
from fleetmart.sources.scratch import materialize, create_scratch_folder, store
from fleetmart.sources.versions import VersionedFolder
from fleetmart.warehouse.audit import require_valid
from fleetmart.warehouse.stored import Warehouse

Tables = dict[str, DataFrame]

# Trip columns required by the summaries. The two delivery marts are joined once, selecting only these columns.
_TRIP_INPUTS = (
    *("customer_id", "route_id", "priority", "calendar_date", "operational_overload"),
    *(*STATUS_FLAGS, "is_on_time", "is_late", "delay_minutes"),
    *(
        "event_count",
        "breakdown_event_count",
        "event_extra_cost",
        *INCIDENT_FLAGS,
        "has_route_deviation",
    ),
    *(
        "financial_data_complete",
        "net_revenue",
        "total_delivery_cost",
        "delivery_profit",
        "is_loss_making",
    ),
)


@dataclass(frozen=True)
class _AnalysisSections:
    """Independent analysis sections. Each writes its tables and returns DataFrames backed by the written files."""

    data: Warehouse
    trips: DataFrame
    path: str
    top_n: int
    min_group_size: int
    observation_year: int

    def _write(self, name: str, df: DataFrame) -> Tables:
        return {name: store(df, table_path(self.path, name))}

    def _write_parts(
        self, df: DataFrame, split_col: str, value_by_table: Mapping[str, str]
    ) -> Tables:
        """Split `df` on `split_col` and write one table per entry in `value_by_table`."""
        materialized_df = materialize(df)
        outputs = map_concurrently(
            self.data.spark,
            lambda name: self._write(
                name, materialized_df.filter(f"{split_col} = '{value_by_table[name]}'")
            ),
            value_by_table,
        )
        return {
            name: table_df for tables in outputs for name, table_df in tables.items()
        }

    def _write_ranked(
        self,
        name: str,
        scorecards: DataFrame,
        id_col: str,
        specs: Sequence[rankings.RankingSpec],
    ) -> Tables:
        outputs = self._write(name, scorecards)
        ranked_df = rankings.build_rankings(outputs[name], id_col, specs, self.top_n)
        return outputs | self._write_parts(
            ranked_df, "ranking", {spec.name: spec.name for spec in specs}
        )

    def customers(self) -> Tables:
        orders = self.data.table("freight_orders")
        customers = self.data.table("customers")
        scorecards = summaries.summarize_by_customer(
            self.trips, orders, customers, self.min_group_size
        )
        return self._write_ranked(
            "customers",
            scorecards,
            "customer_id",
            rankings.get_customer_ranking_specs(self.min_group_size),
        )

    def routes(self) -> Tables:
        scorecards = summaries.summarize_by_route(self.trips, self.data.table("routes"))
        return self._write_ranked(
            "routes",
            scorecards,
            "route_id",
            rankings.get_route_ranking_specs(self.min_group_size),
        )

    def vehicles(self) -> Tables:
        scorecards = fleet.summarize_by_vehicle(
            self.data.vehicle_months, self.data.table("vehicles"), self.observation_year
        )
        outputs = self._write_ranked(
            "vehicles", scorecards, "vehicle_id", rankings.get_vehicle_ranking_specs()
        )
        cohorts = {"vehicle_types": "vehicle_type", "vehicle_ages": "age_band"}
        return outputs | self._write_parts(
            fleet.summarize_by_cohort(outputs["vehicles"]), "dimension", cohorts
        )

    def calendar(self) -> Tables:
        return self._write_parts(
            summaries.summarize_by_period(self.trips),
            "grain",
            {"daily": "day", "monthly": "month"},
        )

    def incidents(self) -> Tables:
        comparisons = self._write(
            "event_comparisons", incidents.compare_incident_impact(self.trips)
        )
        return comparisons | self._write(
            "event_type_costs",
            incidents.summarize_costs_by_event_type(self.data.all_events()),
        )

    def profitability(self) -> Tables:
        segments = summaries.summarize_profitability_by_segment(
            self.trips, self.data.table("customers")
        )
        return (
            self._write(
                "profitability",
                distributions.select_trip_profitability(
                    self.data.table("delivery_financial_mart")
                ),
            )
            | self._write("profitability_segments", segments)
            | self._write("priority", summaries.summarize_by_priority(self.trips))
        )

    def summary(self) -> Tables:
        payload = {
            "parameters": {"top_n": self.top_n, "min_group_size": self.min_group_size},
            "observation_year": self.observation_year,
            "baseline": build_baseline_kpis(
                self.data.table("freight_orders"), self.trips
            )
            .first()
            .asDict(),
            "mart_row_counts": count_rows(
                {name: self.data.table(name) for name in MART_KEYS}
            ),
        }
        files.write_json(self.data.spark, f"{self.path}/summary.json", payload)
        return {}

    def write_all(self) -> Tables:
        sections = (
            self.customers,
            self.vehicles,
            self.routes,
            self.calendar,
            self.incidents,
            self.profitability,
            self.summary,
        )
        outputs = map_concurrently(self.data.spark, lambda section: section(), sections)
        return {name: df for tables in outputs for name, df in tables.items()}


def eda_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = rankings.TOP_N,
    min_group_size: int = summaries.MIN_GROUP_SIZE,
    observation_year: int | None = None,
) -> DataFrame:
    """Write 24 Parquet tables and `summary.json` from a warehouse, or from raw sources, and give their sizes.

    The marts are audited first, and the job stops if they fail. The warehouse is only read. Vehicles have their
    age in `observation_year`, by default the year in which the warehouse's period starts.
    """
    if top_n < 1 or min_group_size < 1:
        raise ParameterError("top_n and min_group_size must be positive")
    warehouse = require_valid(open_or_stage(spark, data_dir))
    trips = materialize(warehouse.mart_trips.selectExpr(*_TRIP_INPUTS))
    year = observation_year or warehouse.period.start.year
    with VersionedFolder(
        spark, output_dir or create_scratch_folder(spark, "exploration")
    ).new_version() as version:
        row_counts = count_rows(
            _AnalysisSections(
                warehouse, trips, version.path, top_n, min_group_size, year
            ).write_all()
        )
    records = (
        {"table_name": name, "row_count": row_count}
        for name, row_count in row_counts.items()
    )
    return create_small_df(spark, records, "table_name string, row_count bigint")
