"""Validate streaming deliveries with the same row rules as the batch checks."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    first_matching_label,
    union_all,
)
from fleetmart.quality.findings import WARNING
from fleetmart.quality.row_rules import all_row_rules, any_rule_violated
from fleetmart.sources.schema import DELIVERIES
from fleetmart.streaming.feeds import start

_SINK_FILTERS = {
    "accepted": "outcome = 'accepted'",
    "quarantine": "outcome <> 'accepted'",
}


def with_validation_outcome(deliveries_df: DataFrame) -> DataFrame:
    """Add `outcome` (the row's first error type, or `accepted`) and `has_warning`. Warnings never reject a row."""
    rules = all_row_rules(DELIVERIES)
    error_groups = groupby(
        (rule for rule in rules if rule.severity != WARNING),
        key=lambda rule: rule.issue_type,
    )
    return add_columns(
        deliveries_df,
        outcome=first_matching_label(
            {
                issue_type: any_rule_violated(list(group))
                for issue_type, group in error_groups
            },
            "accepted",
        ),
        has_warning=f"({any_rule_violated([rule for rule in rules if rule.severity == WARNING])}) IS TRUE",
    )


def start_delivery_validation_streams(
    deliveries_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append every row, unchanged and exactly once, to either the `accepted` or the `quarantine` table."""
    validated_df = with_validation_outcome(deliveries_df)
    return [
        start(
            deliveries_df.sparkSession,
            validated_df.filter(condition)
            .writeStream.format("parquet")
            .option("path", f"{output_dir}/{name}"),
            f"{output_dir}/checkpoints/{name}",
            trigger_interval,
        )
        for name, condition in _SINK_FILTERS.items()
    ]


def read_output_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current contents of the `accepted` or `quarantine` table."""
    return spark.read.schema(
        f"{DELIVERIES.ddl}, outcome string, has_warning boolean"
    ).parquet(f"{output_dir}/{name}")


def count_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the output rows and the rows with warnings for each outcome."""
    output_df = union_all(
        read_output_table(spark, output_dir, name) for name in _SINK_FILTERS
    )
    return aggregate(
        output_df,
        ["outcome"],
        row_count="count(*)",
        warning_rows="count_if(has_warning)",
    )
