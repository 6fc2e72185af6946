"""Incrementally refresh the route-day mart with upserts instead of a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import add_columns, project
from fleetmart.functions.text import quote
from fleetmart.marts.tables import MART_KEYS, build_route_daily
from fleetmart.marts.trips import STATUS_FLAGS, with_financial_metrics, with_incidents
from fleetmart.operators.joins import lookup_join
from fleetmart.session import map_concurrently
from fleetmart.sources.schema import DIRECT_COSTS
from fleetmart.sources.scratch import workspace
from fleetmart.sources.upserts import UpsertTable, id_range_partition_expr

_ROUTE_DAY_KEYS = list(MART_KEYS["route_daily_mart"])
_JOURNEY_FACTS = (
    *(
        "delivery_id",
        *_ROUTE_DAY_KEYS,
        *STATUS_FLAGS,
        "is_on_time",
        "is_late",
        "delay_minutes",
    ),
    *("quoted_revenue", "penalty_amount", *DIRECT_COSTS),
)
_EVENT_FACTS = ("event_id", "delivery_id", "event_type", "delay_minutes", "extra_cost")


class RouteDayMart:
    """The route-day mart, stored alongside the narrow journey and event fact tables it is derived from.

    Quantiles and losses are non-additive, so each route-day affected by new rows is recomputed from those facts.
    Raw rows from earlier batches are never reread, and other days are not rewritten. Journeys are partitioned by
    business date and the other supporting tables by ID range, so a merge reads only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journeys = UpsertTable(
            spark, f"{root}/journeys", ["delivery_id"], "unix_date(calendar_date)"
        )
        self.journey_days = UpsertTable(
            spark,
            f"{root}/journey_days",
            ["delivery_id"],
            id_range_partition_expr("delivery_id"),
        )
        self.events = UpsertTable(
            spark,
            f"{root}/events",
            ["event_id"],
            id_range_partition_expr("delivery_id"),
        )
        self.days = UpsertTable(
            spark,
            f"{root}/route_days",
            _ROUTE_DAY_KEYS,
            "unix_date(trunc(calendar_date, 'MONTH'))",
        )

    def merge(
        self, new_journeys: DataFrame, new_events: DataFrame, batch_id: str
    ) -> None:
        """Merge journeys and loaded events not seen in earlier batches. An event may arrive before its journey.

        Each step is applied once per `batch_id`, so the merge is idempotent and safe to restart.
        """
        if self.days.has_applied(batch_id):
            return
        with workspace(self.spark) as checkpoint:
            facts = [
                new_journeys.select(*_JOURNEY_FACTS),
                new_events.select(*_EVENT_FACTS),
            ]
            journeys, events = map_concurrently(self.spark, checkpoint, facts)
            journey_days = journeys.select("delivery_id", *_ROUTE_DAY_KEYS)
            updates = {
                self.journeys: journeys,
                self.journey_days: journey_days,
                self.events: events,
            }
            map_concurrently(
                self.spark,
                lambda table: table.upsert(updates[table], batch_id),
                updates,
            )
            if self.days.exists():
                event_delivery_ids = events.select("delivery_id").distinct()
                days_with_new_events = self.journey_days.read(near=events).join(
                    event_delivery_ids, "delivery_id"
                )
                affected_days = checkpoint(
                    journey_days.unionByName(days_with_new_events)
                    .select(_ROUTE_DAY_KEYS)
                    .distinct()
                )
                journeys = checkpoint(
                    lookup_join(
                        self.journeys.read(near=affected_days),
                        affected_days,
                        _ROUTE_DAY_KEYS,
                    )
                )
                events = lookup_join(
                    self.events.read(near=journeys),
                    journeys,
                    "delivery_id",
                    "left_semi",
                )
            daily_metrics = add_columns(
                build_route_daily(
                    with_financial_metrics(with_incidents(journeys, events))
                ),
                updated_in=quote(batch_id),
            )
            self.days.upsert(self._with_first_batch(daily_metrics, journeys), batch_id)

    def _with_first_batch(
        self, daily_metrics: DataFrame, journeys: DataFrame
    ) -> DataFrame:
        if not self.days.exists():
            return add_columns(daily_metrics, inserted_in="updated_in")
        joined_df = daily_metrics.join(
            self.days.read(near=journeys).select(*_ROUTE_DAY_KEYS, "inserted_in"),
            _ROUTE_DAY_KEYS,
            "left",
        )
        return project(
            joined_df,
            *daily_metrics.columns,
            inserted_in="coalesce(inserted_in, updated_in)",
        )

    def read(self) -> DataFrame:
        """Read the mart, including each row's `inserted_in` and latest `updated_in` batch IDs."""
        return self.days.read()

    def read_with_actions(self, batch_id: str) -> DataFrame:
        """Read the mart with each row's `merge_action` (inserted, updated or kept) for the latest merge, `batch_id`."""
        action_expr = f"CASE {quote(batch_id)} WHEN inserted_in THEN 'inserted' WHEN updated_in THEN 'updated' ELSE 'kept' END"
        return add_columns(self.read(), merge_action=action_expr)
