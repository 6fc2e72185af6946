"""Intermediate DataFrames between raw sources and reports, built lazily on first use."""

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import choose_by_index
from fleetmart.functions.text import quote, quote_all
from fleetmart.marts import modeling, tables
from fleetmart.marts.trips import STATUS_FLAGS, build_journeys, build_trips
from fleetmart.operators.copies import loaded_in_place, loaded_rows
from fleetmart.sources.parquet import TableReader, table_reader
from fleetmart.sources.schema import ROUTE_EVENTS, SOURCES
from fleetmart.sources.scratch import materialize


class Dataset:
    """Provides the cleaned tables, trips and vehicle months derived from the raw sources.

    `reader` returns a raw source by table name, so `Dataset(spark.table)` reads from a catalog.
    """

    def __init__(self, reader: TableReader):
        self.raw = reader
        self._loaded: dict[tuple, DataFrame] = {}
        self._in_place: tuple[str, ...] = ()

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Dataset":
        return cls(table_reader(spark, data_dir))

    def loading_in_place(self, *table_names: str) -> "Dataset":
        """Return a copy of this dataset that loads the given sources with `loaded_in_place`.

        Use this when a job reads every column of these sources, making the rows too wide to shuffle.
        """
        clone = copy(self)
        clone._loaded, clone._in_place = {}, table_names
        return clone

    def loaded(self, name: str, **derived: str) -> DataFrame:
        """Return a source's validated, deduplicated rows, with the `derived` SQL expressions added as columns."""
        cache_key = (name, *derived.items())
        if cache_key not in self._loaded:
            load = loaded_in_place if name in self._in_place else loaded_rows
            self._loaded[cache_key] = load(self.raw(name), SOURCES[name], **derived)
        return self._loaded[cache_key]

    @cached_property
    def classified_events(self) -> DataFrame:
        """Cleaned events with unrecognized types mapped to `other`.

        Types are encoded as integers during deduplication to avoid shuffling strings.
        """
        accepted = ROUTE_EVENTS.field("event_type").accepted
        events = self.loaded(
            "route_events",
            type_no=f"int(array_position(array({quote_all(accepted)}), event_type))",
        )
        event_type = choose_by_index("type_no", map(quote, ("other", *accepted)))
        return events.selectExpr(
            "* EXCEPT (event_type, type_no)", f"{event_type} AS event_type"
        )

    def _journey_sources(self) -> tuple[DataFrame, ...]:
        return (
            self.loaded("deliveries", **STATUS_FLAGS),
            self.loaded("freight_orders"),
            self.loaded("vehicles"),
        )

    def store_trips(self, *columns: str) -> None:
        """Eagerly materialize the given columns of `trips` so that several outputs can reuse them."""
        self.trips = materialize(self.trips.selectExpr(*dict.fromkeys(columns)))

    @cached_property
    def journeys(self) -> DataFrame:
        return build_journeys(*self._journey_sources())

    @cached_property
    def trips(self) -> DataFrame:
        return build_trips(*self._journey_sources(), self.classified_events)

    @cached_property
    def vehicle_months(self) -> DataFrame:
        return tables.build_vehicle_reliability(self.trips, self.loaded("maintenance"))

    @cached_property
    def model_trips(self) -> DataFrame:
        return modeling.model_trips(
            self.trips, self.loaded("customers"), self.loaded("routes")
        )

    @cached_property
    def model_months(self) -> DataFrame:
        return modeling.model_months(
            modeling.build_vehicle_month_panel(
                self.vehicle_months, self.loaded("vehicles")
            )
        )
