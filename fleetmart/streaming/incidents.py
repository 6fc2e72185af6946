"""Incrementally aggregate streaming route events into incident totals per delivery and per route day."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.functions.numbers import total
from fleetmart.functions.text import fingerprint
from fleetmart.functions.times import business_day
from fleetmart.marts.trips import EVENT_AGGREGATES
from fleetmart.operators.copies import filter_complete_rows
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.schema import ROUTE_EVENTS
from fleetmart.sources.scratch import create_scratch_folder
from fleetmart.sources.upserts import UpsertTable, id_range_partition_expr
from fleetmart.streaming.feeds import start

_ROUTE_DAY_KEYS = ["route_id", "calendar_date"]
_DAILY_AGGREGATIONS = {
    "event_count": "sum(event_count)",
    "breakdown_count": "sum(breakdown_count)",
    "delay_minutes": "sum(delay_minutes)",
    "extra_cost": total("extra_cost"),
}


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Drop incomplete events and exact duplicates, however late they arrive. Distinct rows sharing an id are kept.

    Stateful deduplication has no map-side step, so each Arrow batch is deduplicated first. Otherwise, all the
    duplicates from a stuck tracker would be shuffled to a single state partition.
    """
    dedup_keys = ["event_id", "event_at", "version"]
    complete_df = project(
        filter_complete_rows(events_df, ROUTE_EVENTS),
        *(
            "event_id",
            "event_at",
            "delivery_id",
            "event_type",
            "delay_minutes",
            "extra_cost",
        ),
        version=fingerprint(ROUTE_EVENTS.columns),
    )
    return complete_df.mapInArrow(
        _deduplicate_within_batches, complete_df.schema
    ).dropDuplicates(dedup_keys)


def _make_upsert_sink(
    table: UpsertTable, compute_updates: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Build a `foreachBatch` function that upserts each micro-batch's changed rows exactly once.

    Every batch, including a replayed one, is fully consumed first because Spark only commits state after that.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().write.format("noop").mode("append").save()
            table.upsert(compute_updates(batch_df), str(batch_id))
        finally:
            batch_df.unpersist()

    return upsert_batch


def get_delivery_totals_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{output_dir}/delivery_totals",
        ["delivery_id"],
        id_range_partition_expr("delivery_id"),
    )


def start_delivery_totals_stream(
    events_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream upserts into `delivery_totals`. Totals are kept in the state store, so batches never read the table."""
    table = get_delivery_totals_table(events_df.sparkSession, output_dir)
    totals_df = aggregate(
        deduplicate_events(events_df),
        ["delivery_id"],
        **EVENT_AGGREGATES,
        last_event_at="max(event_at)",
    )
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        _make_upsert_sink(table, lambda df: df)
    )
    return start(
        events_df.sparkSession,
        writer,
        f"{output_dir}/checkpoints/delivery_totals",
        trigger_interval,
    )


def get_route_day_costs_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{output_dir}/route_day_costs",
        _ROUTE_DAY_KEYS,
        "unix_date(trunc(calendar_date, 'MONTH'))",
    )


def start_route_day_costs_stream(
    events_df: DataFrame,
    deliveries_df: DataFrame,
    orders_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream upserts into `route_day_costs`. Business days follow event time, even for events that are weeks late.

    Routes are looked up in a snapshot of deliveries and orders taken at startup; unmatched events are dropped.
    Each batch is pre-aggregated by delivery and day so a hot key doesn't skew the join, and reads are pruned
    to the delivery id ranges and months present in the batch.
    """
    table = get_route_day_costs_table(events_df.sparkSession, output_dir)
    spark = deliveries_df.sparkSession
    route_lookup = UpsertTable(
        spark,
        create_scratch_folder(spark, "routes"),
        ["delivery_id"],
        id_range_partition_expr("delivery_id"),
    )
    route_lookup.upsert(
        lookup_join(deliveries_df, orders_df, "order_id").select(
            "delivery_id", "route_id"
        ),
        "start",
    )

    def compute_route_day_updates(batch_df: DataFrame) -> DataFrame:
        metrics_df = add_columns(
            batch_df,
            calendar_date=business_day("event_at"),
            event_count="1",
            breakdown_count="int(event_type = 'breakdown')",
        )
        delivery_day_df = aggregate(
            metrics_df, ["delivery_id", "calendar_date"], **_DAILY_AGGREGATIONS
        )
        joined_df = delivery_day_df.join(
            route_lookup.read(near=metrics_df), "delivery_id"
        )
        subtotals_df = add_columns(joined_df.drop("delivery_id"), is_new="true")
        if table.exists():
            subtotals_df = subtotals_df.unionByName(
                add_columns(table.read(near=metrics_df), is_new="false")
            )
        route_day_df = aggregate(
            subtotals_df, _ROUTE_DAY_KEYS, **_DAILY_AGGREGATIONS, touched="any(is_new)"
        )
        return route_day_df.filter("touched").drop("touched")

    writer = deduplicate_events(events_df).writeStream.foreachBatch(
        _make_upsert_sink(table, compute_route_day_updates)
    )
    return start(
        events_df.sparkSession,
        writer,
        f"{output_dir}/checkpoints/route_day_costs",
        trigger_interval,
    )
