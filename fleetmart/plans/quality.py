"""Jobs that validate a raw dataset and split it into valid and quarantined rows."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    project,
    create_small_df,
    union_all,
)
from fleetmart.functions.text import quote
from fleetmart.quality import profiles, quarantine
from fleetmart.quality.findings import MAX_SAMPLES
from fleetmart.quality.intake import Intake
from fleetmart.quality.report import QualityReport, assess_quality
from fleetmart.quality.row_rules import AS_OF_YEAR
from fleetmart.session import map_concurrently, run_concurrently, session_settings
from fleetmart.sources import files
from fleetmart.sources.parquet import TableReader, table_path, table_reader
from fleetmart.sources.reports import write_csv, write_csv_tables, write_json_lines
from fleetmart.sources.schema import SOURCES
from fleetmart.sources.scratch import materialize, create_scratch_folder, store
from fleetmart.sources.versions import VersionedFolder


def _write_profiles(raw: TableReader, output_dir: str, json_profiles: bool) -> None:
    """Write column profiles and top values as one sorted file each. Both have at most five rows per schema column."""
    value_counts = materialize(profiles.value_counts(raw))
    sort_cols = ("table_name", "column_name")
    exact_profile = materialize(profiles.compute_exact_profile(raw, value_counts))
    column_profiles = (
        profiles.with_types_and_null_shares(exact_profile)
        .coalesce(1)
        .sortWithinPartitions(*sort_cols)
    )
    top_values = (
        profiles.get_top_values(value_counts)
        .repartition(1)
        .sortWithinPartitions(*sort_cols, "rank_no")
    )
    write_csv_tables(
        {"column_profiles": column_profiles, "top_values": top_values}, output_dir
    )
    if json_profiles:
        write_json_lines(column_profiles, f"{output_dir}/column_profiles.json")


def run_quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_profiles: bool = False,
    as_of_year: int = AS_OF_YEAR,
    max_samples: int = MAX_SAMPLES,
) -> QualityReport:
    """Run all data quality checks on a Parquet or CSV directory and write the reports. Sources are not modified.

    Writes `issues.csv`, `summary.json`, `column_profiles.csv`, `top_values.csv` and, if `json_profiles` is set,
    `column_profiles.json`.
    """
    if max_samples < 1:
        raise ParameterError("max_samples must be positive")
    intake = Intake(spark, data_dir)
    with VersionedFolder(
        spark, output_dir or create_scratch_folder(spark, "quality")
    ).new_version() as version:
        tasks = {
            "report": lambda: assess_quality(intake, as_of_year, max_samples),
            "completeness": lambda: dict(
                sorted(profiles.compute_completeness(intake.raw).collect())
            ),
            "profiles": lambda: _write_profiles(
                intake.raw, version.path, json_profiles
            ),
        }
        report, completeness, _ = run_concurrently(spark, tasks).values()
        write_csv(report.issues.coalesce(1), f"{version.path}/issues.csv")
        summary = {
            "status": report.status,
            "input": data_dir,
            "row_counts": intake.row_counts,
            "severity_counts": report.severity_counts,
            "completeness": completeness,
        }
        files.write_json(spark, f"{version.path}/summary.json", summary)
    return report


def count_violations_by_check(report: QualityReport) -> DataFrame:
    totals = aggregate(
        report.issues, ["check_name", "severity"], violations="sum(affected_rows)"
    )
    return add_columns(totals, status=quote(report.status))


def quality_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a raw dataset for analysis and return violation counts by check and severity, with the overall status."""
    return count_violations_by_check(run_quality_checks(spark, data_dir, output_dir))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violated rule with its location, count and sample IDs, without writing reports.

    Missing tables and columns are included.
    """
    return assess_quality(Intake(spark, data_dir)).issues


def _get_unsorted_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that avoid sorts in joins and partitioned writes, even with skewed foreign keys.

    Spark would otherwise sort a task's rows for each join, and again by disposition. It uses a shuffled hash join
    only if the smaller side's partitions stay within the advisory partition size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
        # A task falls back to sorting once it has this many files open.
        "spark.sql.maxConcurrentOutputFileWriters": str(
            len(quarantine.DISPOSITIONS) + 1
        ),
    }


def quarantine_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Split each source into valid, invalid and orphaned rows, ensuring referential integrity among the valid rows.

    Each table is written once, partitioned by `disposition`, and no values are corrected. Parent tables are processed
    before their children, so quarantining a customer cascades to its orders, deliveries and events.
    """
    raw = table_reader(spark, data_dir)
    violations = quarantine.find_cross_row_violations(raw)
    sorter = TopologicalSorter(
        {
            name: {key.parent for key in table.foreign_keys}
            for name, table in SOURCES.items()
        }
    )
    sorter.prepare()
    written: dict[str, DataFrame] = {}
    with VersionedFolder(
        spark, output_dir or create_scratch_folder(spark, "quarantine")
    ).new_version() as version:

        def classify_and_write(name: str) -> DataFrame:
            valid_parents = {
                parent: df.filter(f"disposition = '{quarantine.KEPT}'")
                for parent, df in written.items()
            }
            classified_df = quarantine.classify_rows(
                raw(name), SOURCES[name], violations, valid_parents, as_of_year
            )
            return store(classified_df, table_path(version.path, name), "disposition")

        with session_settings(spark, _get_unsorted_write_settings(spark)):
            while ready_tables := sorter.get_ready():
                written.update(
                    zip(
                        ready_tables,
                        map_concurrently(spark, classify_and_write, ready_tables),
                        strict=True,
                    )
                )
                sorter.done(*ready_tables)
    return _count_dispositions(spark, written)


def _count_dispositions(
    spark: SparkSession, written: dict[str, DataFrame]
) -> DataFrame:
    count_exprs = {
        f"{disposition}_rows": f"count_if(disposition = '{disposition}')"
        for disposition in quarantine.DISPOSITIONS
    }
    dispositions = union_all(
        project(df, "disposition", table_name=quote(name))
        for name, df in written.items()
    )
    table_names = create_small_df(
        spark, ({"table_name": name} for name in written), "table_name string"
    )
    table_counts = aggregate(
        dispositions, ["table_name"], raw_rows="count(*)", **count_exprs
    )
    return table_names.join(broadcast(table_counts), "table_name", "left").fillna(0)


def valid_rows_reader(spark: SparkSession, output_dir: str) -> TableReader:
    """Return a reader for the valid rows of the latest quarantine split, suitable for passing to a `Dataset`."""
    path = VersionedFolder(spark, output_dir).current()

    def read_valid_rows(name: str) -> DataFrame:
        df = spark.read.schema(f"{SOURCES[name].ddl}, disposition string").parquet(
            table_path(path, name)
        )
        return df.filter(f"disposition = '{quarantine.KEPT}'").drop("disposition")

    return read_valid_rows
