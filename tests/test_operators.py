"""Compare the skew-resistant operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from fleetmart.functions.frames import aggregate, project, create_small_df
from fleetmart.operators.components import connected_components
from fleetmart.operators.copies import (
    deduplicate_with_counts,
    loaded_rows,
    explode_duplicates,
)
from fleetmart.operators.intervals import count_overlaps, overlap_join
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordered import order_within_groups
from fleetmart.operators.ranking import count_with_samples, top_n_per_group
from fleetmart.quality.timelines import find_conflict_groups
from fleetmart.session import session_settings
from fleetmart.sources.schema import DELIVERIES
from tests.builders import to_dataframe, delivery, hours_after_start
from tests.comparing import assert_same_rows, index_by_key, to_records


@pytest.fixture
def rng():
    return random.Random(5)


def table(spark, rows, ddl):
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), ddl
    )


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_loading_deduplicates_rows_and_drops_conflicting_keys(spark):
    raw_rows = [
        *[delivery(1)] * 3,
        *(delivery(2), delivery(2, toll_cost=101)),
        *(delivery(3), delivery(3, vehicle_id=None)),
        *(
            delivery(4, fuel_cost=None, driver_cost=7),
            delivery(4, fuel_cost=7, driver_cost=None),
        ),
        delivery(5, delivery_id=None),
    ]
    loaded_df = loaded_rows(
        to_dataframe(spark, "deliveries", raw_rows), DELIVERIES
    ).orderBy("delivery_id")
    assert to_records(loaded_df) == to_records(
        to_dataframe(spark, "deliveries", [delivery(1), delivery(3)])
    )


def test_explode_duplicates_restores_rows_and_balances_partitions(spark):
    values = [("a",)] * 1000 + [(None,)] * 10 + [("b",)]
    exploded_df = explode_duplicates(
        deduplicate_with_counts(table(spark, values, "value string")), chunk_rows=10
    )
    assert_same_rows(exploded_df, values)
    ideal_partition_size = len(values) / min(spark.sparkContext.defaultParallelism, 5)
    assert (
        exploded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1.9 * ideal_partition_size
    )


def test_running_aggregates_span_slices_of_hot_key(cluster_like, rng):
    rows = [
        (
            rng.choice([0, 1, 1, 1, 1, 1, 1, 2]),
            position,
            rng.choice([None, *range(-9, 9)]),
        )
        for position in range(400)
    ]
    ordered = order_within_groups(
        table(cluster_like, rows, "key int, place int, value int"),
        ["key"],
        [desc("place")],
    )
    assert (
        ordered.sliced.groupBy(ordered.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 120
    )

    aggregated = ordered.with_totals(whole="value").running(
        before="sum(value)", highest="max(value)"
    )
    expected = []
    for key, position, value in rows:
        group = [
            (pos, val)
            for row_key, pos, val in rows
            if row_key == key and val is not None
        ]
        preceding = [val for pos, val in group if pos > position]
        running_min = min((val for pos, val in group if pos >= position), default=None)
        expected.append(
            (
                key,
                position,
                value,
                sum(val for _, val in group),
                sum(preceding),
                max(preceding, default=None),
                running_min,
            )
        )
    assert_same_rows(
        aggregated.running(include_current=True, lowest="min(value)").rows, expected
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_handles_small_and_large_limits(cluster_like, limit):
    df = cluster_like.range(3000).selectExpr("id % 2 AS key", "id")
    expected = [
        (key, 2998 + key - 2 * index, index + 1)
        for key in (0, 1)
        for index in range(limit)
    ]
    assert_same_rows(
        top_n_per_group(df, ["key"], [desc("id")], limit, "place"), expected
    )


def test_samples_are_the_smallest_distinct_values(cluster_like):
    rows = [("many", value % 9000, 2) for value in range(20_000)] + [
        ("many", None, 1),
        ("unknown", None, 3),
    ]
    counts_df = count_with_samples(
        table(cluster_like, rows, "key string, id bigint, occurrences bigint"),
        ["key"],
        "id",
        5,
        "ids",
    )
    assert_same_rows(counts_df, [("many", 40_001, [0, 1, 2, 3, 4]), ("unknown", 3, [])])


@pytest.mark.parametrize(
    "few", [0, 64, 1000], ids=["all keys busy", "one key busy", "no key busy"]
)
def test_overlap_join_and_counts_match_brute_force_for_any_interval_length(
    cluster_like, rng, monkeypatch, few
):
    monkeypatch.setattr("fleetmart.operators.intervals.FEW_INTERVALS", few)

    def generate_intervals():
        starts = [hours_after_start(rng.randint(0, 2000)) for _ in range(150)]
        durations = [
            timedelta(hours=rng.choice([0, 1, 5, 96, 97, 800, 7000, -3, -900]))
            for _ in starts
        ]
        intervals = [
            *((start, start + duration) for start, duration in zip(starts, durations)),
            (datetime(1900, 1, 1), datetime(9999, 1, 1)),
        ]
        return [
            (rng.choice([1, 1, 1, 2, None]), interval_id, *interval)
            for interval_id, interval in enumerate(intervals)
        ]

    left = generate_intervals() * 2
    right = generate_intervals()
    ddl = "key int, {} int, starts_at timestamp_ntz, ends_at timestamp_ntz"
    input_dfs = table(cluster_like, left, ddl.format("one")), table(
        cluster_like, right, ddl.format("other")
    )
    expected = [
        (left_key, left_id, right_id)
        for left_key, left_id, left_start, left_end in left
        for right_key, right_id, right_start, right_end in right
        if left_key is not None
        and left_key == right_key
        and left_start < right_end
        and right_start < left_end
    ]
    assert_same_rows(overlap_join(*input_dfs, "key"), expected)
    counts = Counter((key, left_id) for key, left_id, _ in expected)
    assert_same_rows(
        count_overlaps(*input_dfs, "key"),
        ((*interval, count) for interval, count in counts.items()),
    )


def test_overlap_join_avoids_cartesian_product_on_hot_key(spark):
    def make_intervals(id_column: str, offset_deciseconds: int):
        start_expr = f"TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(0, 0, 0, (4 * id + {offset_deciseconds}) * 0.1)"
        end_expr = "starts_at + make_dt_interval(0, 0, 0, IF(id = 7, 0.25, 0.1))"
        return project(
            spark.range(200_000),
            "1 AS key",
            f"id AS {id_column}",
            starts_at=start_expr,
            ends_at=end_expr,
        )

    # Comparing all pairs would take hours.
    assert_same_rows(
        overlap_join(make_intervals("trip", 0), make_intervals("visit", 2), "key"),
        [(1, 7, 7), (1, 8, 7)],
    )


def test_connected_components_on_chain_star_and_random_edges(cluster_like, rng):
    edges = (
        [(node, node + 1) for node in range(900)]
        + [(2000, 2001 + leaf) for leaf in range(500)]
        + [(-4, -4)]
    )
    edges += [(rng.randint(3000, 3400), rng.randint(3000, 3400)) for _ in range(150)]
    rng.shuffle(edges)
    assert_same_rows(
        connected_components(table(cluster_like, edges, "a bigint, b bigint")),
        find_connected_components(edges),
    )


@pytest.mark.parametrize("count", [0, 300])
def test_conflict_groups_match_components_of_pairwise_overlaps(
    cluster_like, rng, count
):
    rows, busy_intervals = [], []
    for delivery_id in range(1, count + 1):
        start = rng.randint(0, 700)
        duration = rng.choice([None, -2, 0, 1, 3, 8])
        resources = {
            "vehicle_id": rng.choice([1, rng.randint(1, 15)]),
            "driver_id": rng.randint(1, 15),
        }
        arrival = None if duration is None else hours_after_start(start + duration)
        rows.append(
            delivery(
                delivery_id,
                actual_departure_at=hours_after_start(start),
                actual_delivery_at=arrival,
                **resources,
            )
        )
        if duration is None or duration > 0:
            busy_intervals.append(
                (delivery_id, start, start + (duration or 12), set(resources.items()))
            )
    conflicts = [
        (a[0], b[0])
        for a, b in combinations(busy_intervals, 2)
        if a[3] & b[3] and a[1] < b[2] and b[1] < a[2]
    ]
    assert_same_rows(
        find_conflict_groups(to_dataframe(cluster_like, "deliveries", rows)),
        find_connected_components(conflicts),
    )


def test_lookup_join_lets_aqe_split_hot_key_when_broadcast_is_disabled(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "64",
    }
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = aggregate(
        spark.range(60_000).selectExpr("id DIV 2 * 2 AS key"), ["key"], size="count(*)"
    )
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        key_stats_df = aggregate(
            joined_df,
            ["key"],
            matched="count(size)",
            tasks="collect_set(task)",
            top="max(payload)",
        )
        hot_key_stats = index_by_key(key_stats_df, "key")[0]
    assert hot_key_stats["matched"] == 20_000
    assert len(hot_key_stats["tasks"]) > 3
